import random
import time

import pytest
from pyspark.sql.functions import array_join, col

from moodmill.functions.ascii import fold_to_ascii
from moodmill.functions.text import contains_keyword
from moodmill.operators import cleaning
from moodmill.operators.features import explode_features, with_hashed_counts
from moodmill.operators.vocabulary import count_raw_words
from tests import brute_force
from tests.odd_rows import TEXTS
from tests.support import create_df, collect_sorted_tuples


def create_tweets_df(spark, texts):
    return create_df(spark, "tweet string", [(text,) for text in texts])


def collect_by_text(posts_df, column):
    return dict(posts_df.select("tweet", column).collect())


@pytest.fixture(scope="module")
def scrambled():
    """Return edge-case texts plus fuzz inputs built from fragments that trigger cleaning rules."""
    fragments = [
        *"<>&;#@!/-_.'\"“’«$\\ \t\n\r\x0b\x1c\x85\xa0\x00\x7f",
        *"\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}İß😀É",
        *"<b> <!-- --> <script> </SCRIPT> <style </style> <scripts> &amp; &lt; lt; &nbsp;".split(),
        *"www. HTTP:// https:// URL the not Gon na gonna cannot lemme a B 3 USERTAGGING".split(),
        *[" "] * 12,
    ]
    rng = random.Random(1)
    return [
        *TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(8000)),
    ]


def test_tokenizes_known_texts(spark, stop_words):
    expected = {
        "@ann Loving the #Sun http://x.example/a": "loving sun",
        "<b>Fish</b> &amp; chips": "fish chips",
        "I don't like it": "dont like",
        "not good": "good",
        "mail bob@example.com": "mail bobUSERTAGGING",
        "awww.so cute": "aURL cute",
        "URL broken": "url broken",
        "good good well-known": "good good wellknown",
        "gonna gonna win": "gon na gon na win",
        "love <3": "love 3",
        "“fine”": "“ fine ”",
        "the @ann": "",
        None: "",
    }
    cleaned_df = cleaning.with_tokens(create_tweets_df(spark, expected), stop_words)
    assert collect_by_text(cleaned_df, array_join("tokens", " ")) == expected


def test_strips_html_and_decodes_entities_once(spark):
    expected = {
        "a<!-- x > y -->b": "ab",
        "a<Style>\np > b {}</STYLE>b": "ab",
        "<script>never closed": "never closed",
        "1 < 2 > 0 <b": "1 < 2 > 0 <b",
        "&amp;lt; &lt;b&gt; &AMP; &euro;": "&lt; <b> &AMP; &euro;",
    }
    assert (
        collect_by_text(
            cleaning.with_plain_text(create_tweets_df(spark, expected)), "plain"
        )
        == expected
    )


def test_cleans_unclosed_html_in_linear_time_without_truncation(spark):
    repeats = 150_000
    expected = {
        "> " + "x<y z<!" * repeats: "> " + "x<y z<!" * repeats,
        "--> " + "a<!-- b>" * repeats + "<!--": "--> " + "a" * repeats + "<!--",
        "</script>" + "a<Script>" * repeats + "<style": "a" * repeats + "<style",
        "<style>a</style b>" * repeats: "a" * repeats,
    }
    start_time = time.monotonic()
    assert (
        collect_by_text(
            cleaning.with_plain_text(create_tweets_df(spark, expected)), "plain"
        )
        == expected
    )
    assert time.monotonic() - start_time < 60


def test_stripping_malformed_html_matches_brute_force(spark):
    fragments = "< > ! - -- <!-- --> <script <STYLE </script> </style </style> <s cript <b x".split()
    rng = random.Random(2)
    texts = [
        "".join(rng.choices([*fragments, " "], k=rng.randrange(12)))
        for _ in range(30_000)
    ]
    actual = collect_by_text(
        cleaning.with_plain_text(create_tweets_df(spark, texts)), "plain"
    )
    assert actual == {text: brute_force.to_plain_text(text) for text in texts}


def test_masking_ignores_bare_prefixes(spark):
    expected = {
        "Awww.so": "aURL",
        "#a#b": "a#b",
        "@ # www. x": "@ # www. x",
        "@www.a": "USERTAGGING",
    }
    assert (
        collect_by_text(
            cleaning.with_masked_text(create_tweets_df(spark, expected)), "masked"
        )
        == expected
    )


def test_masked_text_matches_brute_force(spark, scrambled):
    actual = collect_by_text(
        cleaning.with_masked_text(create_tweets_df(spark, scrambled)), "masked"
    )
    assert actual == {
        text: brute_force.mask_links_and_mentions(text) for text in scrambled
    }


def test_tokens_match_brute_force(spark, scrambled, stop_words):
    actual = collect_by_text(
        cleaning.with_tokens(create_tweets_df(spark, scrambled), stop_words), "tokens"
    )
    assert actual == {
        text: brute_force.tokenize(text, stop_words) for text in scrambled
    }


@pytest.mark.parametrize("link, mention", [("", ""), ("URL", "AT_USER"), ("$1", "\\")])
def test_lightly_cleaned_text_matches_brute_force(spark, scrambled, link, mention):
    excluded_terms = ("the", "not", "'", "\\", "$", "ß")
    posts_df = cleaning.with_lightly_cleaned_text(
        create_tweets_df(spark, scrambled), excluded_terms, link=link, mention=mention
    )
    expected = {
        text: brute_force.light_clean(text, excluded_terms, link, mention)
        for text in scrambled
    }
    assert collect_by_text(posts_df, "light") == expected


def test_tokens_hash_to_expected_buckets(spark):
    posts_df = cleaning.with_tokens(create_tweets_df(spark, ["good GOOD", None]), [])
    features_df = with_hashed_counts(posts_df).select(explode_features("bucket", "n"))
    assert collect_sorted_tuples(features_df) == [(113432, 2), (249180, 1)]
    assert (brute_force.hash_bucket("good"), brute_force.hash_bucket("")) == (
        113432,
        249180,
    )


def test_ascii_folding_transliterates_and_is_idempotent(spark):
    expected = {
        "Łódź, Œuvre, straße": "Lodz, OEuvre, strasse",
        "«a» – “b” — c…\n": '<<a>> - "b" -- c...\n',
        "e\N{COMBINING ACUTE ACCENT}\N{EM SPACE}Đ×привет😀": "e ",
    }
    posts_df = create_tweets_df(spark, expected).withColumn(
        "once", fold_to_ascii(col("tweet"))
    )
    assert collect_by_text(posts_df, "once") == expected
    assert collect_by_text(posts_df, fold_to_ascii(col("once"))) == expected


def test_keywords_match_as_literal_whole_words(spark):
    expected = {
        "#Covid-19": True,
        "é_COVID": True,
        "covid19": False,
        "c++!": True,
        "cxx": False,
    }
    has_keyword = contains_keyword(col("tweet"), "covid", "c++")
    assert collect_by_text(create_tweets_df(spark, expected), has_keyword) == expected


def test_raw_word_count_strips_non_ascii_after_aggregation(spark):
    lines_df = create_df(spark, "line string", [("a A a café caf é",), ("",)])
    assert collect_sorted_tuples(count_raw_words(lines_df)) == [
        ("A", 1),
        ("a", 2),
        ("caf", 1),
        ("caf", 1),
    ]
