"""Unoptimized pure-Python reference implementations used to verify the Spark jobs."""

import csv
import io
import math
import re
import string
import zipfile
from collections import Counter

_ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "#39": "'",
    "nbsp": "\xa0",
    "copy": "©",
    "middot": "·",
}


def to_plain_text(text):
    element_patterns = [rf"<{tag}[\s/>].*?</{tag}\s*>" for tag in ("script", "style")]
    markup_pattern = "|".join(["<!--.*?-->", *element_patterns, "<[a-z/!][^>]*>"])
    text = re.sub(
        markup_pattern, "", text or "", flags=re.DOTALL | re.IGNORECASE | re.ASCII
    )
    return re.sub(r"&([#\w]+);", lambda match: _ENTITIES.get(match[1], match[0]), text)


def _mask_from_prefix(word, prefixes, mask):
    for index in range(len(word)):
        if any(
            word.startswith(prefix, index) and len(word) > index + len(prefix)
            for prefix in prefixes
        ):
            return word[:index] + mask(word[index:])
    return word


def mask_links_and_mentions(text, link_mask="URL", mention_mask="USERTAGGING"):
    def mask_word(match):
        word = _mask_from_prefix(
            match[0], ["www.", "http://", "https://"], lambda rest: link_mask
        )
        return _mask_from_prefix(
            _mask_from_prefix(word, "@", lambda rest: mention_mask),
            "#",
            lambda rest: rest[1:],
        )

    return re.sub(r"\S+", mask_word, to_plain_text(text).lower())


def _split(text, standalone_chars, unwanted):
    padded_text = "".join(
        f" {char} " if char in standalone_chars + "‘’“”«»" else char for char in text
    )
    tokens = []
    for word in padded_text.split():
        is_contraction = word in ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")
        tokens += [word[:3], word[3:]] if is_contraction else [word]
    return [word for word in tokens if word not in unwanted]


def tokenize(text, stop_words):
    unpunctuated = "".join(
        char for char in mask_links_and_mentions(text) if char not in string.punctuation
    )
    return _split(unpunctuated, "", {"URL", "USERTAGGING", *stop_words})


def light_clean(text, stop_words, link_mask="", mention_mask=""):
    punctuation = string.punctuation.replace("_", "")
    return " ".join(
        _split(
            mask_links_and_mentions(text, link_mask, mention_mask),
            punctuation,
            stop_words,
        )
    )


def build_labeled_examples(rows, stop_words):
    """Return (label, tokens) pairs for the negative and positive rows."""
    training_rows = (row for row in rows if row["polarity"] in (0, 4))
    return [
        (row["polarity"], tokenize(row["tweet"], stop_words)) for row in training_rows
    ]


def hash_bucket(word):
    """Return the lowest 18 bits of the word's MurmurHash3 (x86, 32-bit, seed 42)."""

    def rotate_left(value, bits):
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    data, state = word.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state % 2**18


def buckets(words):
    return [hash_bucket(word.lower()) for word in words or [""]]


class _Bayes:
    def __init__(self, posts, extract_features):
        self.sizes = Counter(label for label, _ in posts)
        self.counts = {0: Counter(), 4: Counter()}
        for label, words in posts:
            self.counts[label].update(extract_features(words))
        self.vocabulary = {*self.counts[0], *self.counts[4]}
        self.totals = {label: counts.total() for label, counts in self.counts.items()}

    def log_prior(self, label, smoothing=1.0):
        return math.log(
            (self.sizes[label] + smoothing) / (self.sizes.total() + 2 * smoothing)
        )

    def verdict(self, words):
        """Return the predicted class and its probability."""
        scores = {label: self.score(label, words) for label in (0, 4)}
        predicted = max(
            scores, key=lambda label: (scores[label], self.sizes[label], -label)
        )
        return predicted, 1 / (1 + math.exp(-abs(scores[0] - scores[4])))


class HashedBayes(_Bayes):
    def __init__(self, posts, smoothing=1):
        super().__init__(posts, buckets)
        self.smoothing = smoothing

    def log_likelihood(self, label, bucket):
        denominator = self.totals[label] + 2**18 * self.smoothing
        return math.log((self.counts[label][bucket] + self.smoothing) / denominator)

    def log_prior(self, label):
        return super().log_prior(label, self.smoothing)

    def score(self, label, words):
        return self.log_prior(label) + sum(
            self.log_likelihood(label, b) for b in buckets(words)
        )


class PresenceBayes(_Bayes):
    def __init__(self, posts):
        super().__init__(posts, set)

    def score(self, label, words):
        log_score = self.log_prior(label, 0.5)
        present_words = set(words)
        for word in self.vocabulary:
            probability = (self.counts[label][word] + 0.5) / (self.sizes[label] + 1)
            log_score += math.log(
                probability if word in present_words else 1 - probability
            )
        return log_score


class WeightedBayes(_Bayes):
    """Multinomial Naive Bayes on mappings from term to weight."""

    def __init__(self, posts, n_terms):
        super().__init__(posts, dict)
        self.n_terms = n_terms

    def score(self, label, weights):
        denominator = self.totals[label] + self.n_terms
        return self.log_prior(label) + sum(
            weight * math.log((self.counts[label][term] + 1) / denominator)
            for term, weight in weights.items()
        )


def _parse_csv_post(line):
    field_pattern = r'(?:"(?:[^"]|"")*"|[^",]*)'
    if not re.fullmatch(",".join([field_pattern] * 6), line):
        return None
    # The csv module ends a record at a carriage return, so substitute a placeholder while parsing.
    values = [
        value.replace("␍", "\r")
        for value in next(csv.reader([line.replace("\r", "␍")]))
    ]
    if values[0] not in ("0", "2", "4") or not re.fullmatch("[0-9]+", values[1]):
        return None
    columns = (
        "polarity",
        "tweet_id",
        "created_at",
        "search_query",
        "screen_name",
        "tweet",
    )
    post = dict(
        zip(columns, [*map(int, values[:2]), *(value or None for value in values[2:])])
    )
    return post if post["tweet_id"] < 2**63 else None


def read_csv_members(zip_bytes):
    """Return the text of each CSV member by name, or None if the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes)) as archive:
            members = {
                name: archive.read(name).decode("latin-1")
                for name in archive.namelist()
            }
    except zipfile.BadZipFile:
        return None
    return {name: text for name, text in members.items() if name.endswith(".csv")}


def parse_archived_lines(archives):
    """Map (archive id, member name, line number) to (line, post or None) for non-empty lines."""
    return {
        (archive["archive_id"], name, line_no): (line, _parse_csv_post(line))
        for archive in archives
        for name, text in (read_csv_members(archive["zip_bytes"]) or {}).items()
        for line_no, line in enumerate(re.split("\r?\n", text), start=1)
        if line
    }


def parse_archived_posts(archives, prefix=""):
    """Return the valid posts, by line key, from members whose names start with `prefix`."""
    lines = parse_archived_lines(archives).items()
    return {key: post for key, (_, post) in lines if post and key[1].startswith(prefix)}
