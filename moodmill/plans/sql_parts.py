"""DuckDB SQL fragments shared by several queries.

They reimplement the logic without the library's patterns and constants, so that a bug in one
implementation is not reproduced in the other.
"""

WHITE_SPACE = r"\s\pZ\x0b\x1c-\x1f\x85"
PLAIN_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"

_MARKUP = (
    r"(?s)<!--.*?-->|<(?i:script)[\s/>].*?</(?i:script)\s*>"
    r"|<(?i:style)[\s/>].*?</(?i:style)\s*>|<[A-Za-z/!][^>]*>"
)


def plain_text(text: str) -> str:
    """Build an expression that strips HTML markup from `text` and decodes its entities."""
    return f"""replace(replace(replace(replace(replace(replace(replace(replace(replace(
        regexp_replace(coalesce({text}, ''), '{_MARKUP}', '', 'g'),
        '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#39;', ''''),
        '&nbsp;', chr(160)), '&copy;', '©'), '&middot;', '·'), '&amp;', '&')"""


def masked_text(
    text: str, url_mask: str = "URL", mention_mask: str = "USERTAGGING"
) -> str:
    """Build an expression that lowercases `text`, masks URLs and mentions, and unwraps hashtags."""
    non_whitespace = f"[^{WHITE_SPACE}]+"
    return rf"""regexp_replace(regexp_replace(regexp_replace(lower({plain_text(text)}),
        '(www\.|https?://){non_whitespace}', '{url_mask}', 'g'), '@{non_whitespace}', '{mention_mask}', 'g'),
        '#({non_whitespace})', '\1', 'g')"""


def _token_list(text: str, single_char_tokens: str, unwanted: str) -> str:
    return f"""list_filter(
        flatten(list_transform(
            regexp_extract_all({text}, '[{single_char_tokens}]|[^{single_char_tokens}{WHITE_SPACE}]+'),
            lambda t: if(t IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'),
                         [t[:3], t[4:]], [t]))),
        lambda t: NOT list_contains({unwanted}, t))"""


def with_stop_list(posts: str) -> str:
    """Build a subquery that adds the stop word list to `posts` as the ``stop`` column."""
    return f"(SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM {posts})"


def tokenized(posts: str) -> str:
    """Build a subquery that adds a ``tokens`` column to `posts`."""
    cleaned_text = f"regexp_replace({masked_text('tweet')}, '[[:punct:]]', '', 'g')"
    tokens = _token_list(cleaned_text, "‘’“”«»", "stop || ['URL', 'USERTAGGING']")
    return f"(SELECT * EXCLUDE (stop), {tokens} AS tokens FROM {with_stop_list(posts)})"


def lightly_cleaned_text(url_mask: str = "", mention_mask: str = "") -> str:
    """Build an expression over `with_stop_list` that cleans ``tweet`` but keeps punctuation."""
    tokens = _token_list(
        masked_text("tweet", url_mask, mention_mask), r"!-/:-@\[-^`{-~‘’“”«»", "stop"
    )
    return f"coalesce(array_to_string({tokens}, ' '), '')"


def contains_keyword(text: str, keyword: str) -> str:
    """Build a predicate for whether `text` contains the `keyword` expression as a whole word."""
    return f"""list_contains(
        list_transform(regexp_extract_all({text}, '[A-Za-z0-9]+'), lambda w: lower(w)),
        {keyword})"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left_uint32(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 1 << bits)} | ({value} >> {32 - bits}))"


def _hash_buckets(words: str) -> str:
    """Map each distinct ``word`` to the lowest 18 bits of its MurmurHash3 (x86_32, seed 42)."""
    return f"""(
    WITH padded AS (
        SELECT word, strlen(word) AS size, hex(word) || '00000000' AS digits
        FROM (SELECT DISTINCT word FROM {words})),
    blocks AS (
        SELECT word, size, list_transform(
            list_transform(regexp_extract_all(digits, '.{{8}}'),
                           lambda d: ('0x' || d[7:8] || d[5:6] || d[3:4] || d[1:2])::UBIGINT),
            lambda k: {_multiply_uint32(_rotate_left_uint32(_multiply_uint32("k", 0xCC9E2D51), 15), 0x1B873593)}) AS mixed
        FROM padded),
    folded AS (
        SELECT word, xor(xor(mixed[-1], size::UBIGINT), list_reduce(
            [42::UBIGINT] || mixed[:size // 4],
            lambda h, k: {_multiply_uint32(f"{_rotate_left_uint32('xor(h, k)', 13)} * 5 + {0xE6546B64}", 1)})) AS h
        FROM blocks),
    once AS (SELECT word, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM folded),
    twice AS (SELECT word, {_multiply_uint32("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM once)
    SELECT word, (xor(h, h >> 16) % 262144)::INT AS bucket FROM twice)"""


def bucket_counts(posts: str, key: str) -> str:
    """Build a subquery of the word count ``n`` for each `key` and hash ``bucket``."""
    return f"""(
    WITH words AS MATERIALIZED (
        SELECT {key}, lower(unnest(if(len(tokens) = 0, [''], tokens))) AS word
        FROM {tokenized(posts)})
    SELECT {key}, bucket, count(*) AS n FROM words JOIN {_hash_buckets("words")} USING (word)
    GROUP BY ALL)"""


TRAINING = "(SELECT * FROM labeled_posts WHERE polarity IN (0, 4))"

CLASS_SIZES = """(
    SELECT label AS polarity, (SELECT count(*) FROM labeled_posts WHERE polarity = label) AS size,
           (SELECT count(*) FROM labeled_posts WHERE polarity IN (0, 4)) AS total
    FROM (VALUES (0), (4)) AS labels(label))"""

CLASS_BUCKETS = f"""(
    SELECT polarity, bucket, sum(n)::BIGINT AS n FROM {bucket_counts(TRAINING, "row_no, polarity")}
    GROUP BY ALL)"""

CLASS_WORDS = f"""(
    WITH uses AS (SELECT row_no, polarity, unnest(tokens) AS word FROM {tokenized(TRAINING)})
    SELECT c.polarity, c.size, c.total, word,
           count(*) FILTER (uses.polarity = c.polarity) AS n_uses,
           count(DISTINCT row_no) FILTER (uses.polarity = c.polarity) AS n_posts
    FROM uses, {CLASS_SIZES} AS c GROUP BY ALL)"""


def _predictions(class_scores: str, key: str) -> str:
    return f"""(
    SELECT {key}, max(score) FILTER (class = 0) AS log_score_0,
           max(score) FILTER (class = 4) AS log_score_4,
           first(class ORDER BY score DESC, size DESC, class) AS best,
           1 / (1 + exp(min(score) - max(score))) AS probability
    FROM ({class_scores}) GROUP BY {key})"""


def hashed_scores(posts: str, key: str = "row_no", by_idf: bool = False) -> str:
    """Build a subquery of `posts` with hashed model class scores, ``best`` and ``probability``."""
    doc_frequencies = f"""(
        SELECT bucket, count(*) AS n_posts FROM {bucket_counts(TRAINING, "row_no")} GROUP BY ALL)"""
    class_scores = f"""
    WITH model AS MATERIALIZED {CLASS_BUCKETS},
    classes AS (
        SELECT *, (SELECT coalesce(sum(n), 0) FROM model WHERE polarity = c.polarity) AS words
        FROM {CLASS_SIZES} AS c)
    SELECT {key}, c.polarity AS class, c.size,
           ln((c.size + 1) / (c.total + 2)) + sum(
               post.n * {"ln((c.total + 1) / (coalesce(n_posts, 0) + 1))" if by_idf else "1"}
               * ln((coalesce(model.n, 0) + 1) / (c.words + 262144))) AS score
    FROM {bucket_counts("posts", key)} AS post
    {f"LEFT JOIN {doc_frequencies} USING (bucket)" if by_idf else ""}
    JOIN classes AS c ON true
    LEFT JOIN model ON model.bucket = post.bucket AND model.polarity = c.polarity
    GROUP BY {key}, c.polarity, c.size, c.total"""
    return f"""(
    WITH posts AS MATERIALIZED (SELECT * FROM {posts})
    SELECT * FROM posts JOIN {_predictions(class_scores, key)} USING ({key}))"""


def classified(posts: str, key: str = "row_no") -> str:
    """Extend `hashed_scores` with ``predicted``, which is neutral below a probability of 0.7."""
    scores = hashed_scores(posts, key)
    return f"(SELECT *, if(probability < 0.7, 2, best) AS predicted FROM {scores})"


def _word_scores(posts: str, key: str, tokens: str, intercept: str, weight: str) -> str:
    class_scores = f"""
    WITH model AS MATERIALIZED (
        SELECT *, (n_posts + 0.5) / (size + 1) AS p,
               sum(n_uses + 1) OVER (PARTITION BY polarity) AS smoothed
        FROM {CLASS_WORDS}),
    classes AS (SELECT *, {intercept} AS constant FROM {CLASS_SIZES} AS c),
    evidence AS (
        SELECT {key}, polarity, sum({weight}) AS weight
        FROM (SELECT {key}, unnest({tokens}) AS word FROM {tokenized("posts")})
        JOIN model USING (word) GROUP BY ALL)
    SELECT {key}, polarity AS class, size, constant + coalesce(weight, 0) AS score
    FROM (SELECT {key} FROM posts) JOIN classes ON true
    LEFT JOIN evidence USING ({key}, polarity)"""
    return f"""(
    WITH posts AS MATERIALIZED (SELECT * FROM {posts})
    SELECT * FROM posts JOIN {_predictions(class_scores, key)} USING ({key}))"""


def vocabulary_scores(posts: str, key: str = "row_no") -> str:
    """Build a subquery that scores `posts` by word counts over the explicit vocabulary."""
    log_prior = "ln((size + 1) / (total + 2))"
    return _word_scores(posts, key, "tokens", log_prior, "ln((n_uses + 1) / smoothed)")


def presence_scores(posts: str, key: str = "row_no") -> str:
    """Build a subquery that scores `posts` by the presence or absence of every vocabulary word."""
    all_absent_score = """ln((size + 0.5) / (total + 1))
        + (SELECT coalesce(sum(ln(1 - p)), 0) FROM model WHERE polarity = c.polarity)"""
    return _word_scores(
        posts, key, "list_distinct(tokens)", all_absent_score, "ln(p) - ln(1 - p)"
    )


SENTIMENT_COUNTS = """count(*) FILTER (predicted = 0) AS n_negative,
       count(*) FILTER (predicted = 2) AS n_neutral,
       count(*) FILTER (predicted = 4) AS n_positive"""
