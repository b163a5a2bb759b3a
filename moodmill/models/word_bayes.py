"""Bernoulli (word presence) and multinomial (word count) Naive Bayes over an explicit vocabulary.

The vocabulary grows with the data, so the model stays a table and is never collected. Scoring
looks up each token's weight and sums per post. For the Bernoulli model, the contribution of absent
words is precomputed as a single constant.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode_outer,
    lit,
    log,
    log1p,
    row_number,
    zeroifnull,
)

from moodmill.functions.polarity import (
    CLASSES,
    DEFAULT_THRESHOLD,
    has_training_label,
    predict_polarity,
)
from moodmill.models.bayes import (
    class_conditions,
    count_classes,
    read_model_metadata,
    with_best_class,
)
from moodmill.models.labels import rank_classes
from moodmill.operators.cleaning import with_tokens
from moodmill.operators.joins import join_lookup, estimate_table_bytes
from moodmill.operators.rows import stack
from moodmill.operators.vocabulary import count_words
from moodmill.storage.runs import Run, get_latest_run

_MODEL_TYPE = "word"
_VOCABULARY_SCHEMA = (
    "word string, negative_uses bigint, negative_posts bigint, "
    "positive_uses bigint, positive_posts bigint"
)


def _presence_probability(class_name: str, n_class_posts: int) -> Column:
    return (col(f"{class_name}_posts") + 0.5) / (n_class_posts + 1)


@dataclass(frozen=True)
class WordBayes:
    """A table of per-class word counts, with totals keyed by class name.

    `absence` is the log likelihood that a post of the class contains no vocabulary words.
    """

    vocabulary: DataFrame
    stop_words: Sequence[str]
    n_words: int
    n_bytes: int
    posts: dict[str, int]
    uses: dict[str, int]
    absence: dict[str, float]

    @classmethod
    def fit(
        cls, posts_df: DataFrame, stop_words: Sequence[str], run: Run
    ) -> "WordBayes":
        """Fit on the rows with a negative or positive ``polarity`` and save the model to `run`."""
        return cls.fit_tokens(with_tokens(posts_df, stop_words), stop_words, run)

    @classmethod
    def fit_tokens(
        cls, tokenized_df: DataFrame, stop_words: Sequence[str], run: Run
    ) -> "WordBayes":
        """Like `fit`, for posts that already have a ``tokens`` column."""
        training_df = tokenized_df.filter(has_training_label())
        post_counts = dict(zip(CLASSES, count_classes(training_df)))
        word_counts_df = count_words(training_df, class_conditions())
        metrics = {
            "n_words": count("*"),
            "n_bytes": estimate_table_bytes(word_counts_df),
        }
        for name in CLASSES:
            metrics[f"{name}_uses"] = zeroifnull(F.sum(f"{name}_uses"))
            metrics[f"{name}_absence"] = zeroifnull(
                F.sum(log1p(-_presence_probability(name, post_counts[name])))
            )
        run.write_table("vocabulary", word_counts_df, **metrics)
        metadata = {
            "stop_words": stop_words,
            "n_words": run.summary["n_words"],
            "n_bytes": run.summary["n_bytes"],
            "posts": post_counts,
            "uses": {name: run.summary[f"{name}_uses"] for name in CLASSES},
            "absence": {name: run.summary[f"{name}_absence"] for name in CLASSES},
        }
        run.write_json("model", {"kind": _MODEL_TYPE, **metadata})
        return cls.read(run)

    @classmethod
    def read(cls, run: Run) -> "WordBayes":
        """Load the model saved by `fit`."""
        metadata = read_model_metadata(run, _MODEL_TYPE)
        del metadata["kind"]
        return cls(run.read_table("vocabulary", _VOCABULARY_SCHEMA), **metadata)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "WordBayes":
        """Load the latest model published at `location`."""
        return cls.read(get_latest_run(spark, location, "model"))

    def score_presence(self, tokenized_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return ``best`` and ``probability`` per `key`, scoring ``tokens`` by Bernoulli NB."""
        weights, intercepts = [], []
        for name, n_posts in self.posts.items():
            p_present = _presence_probability(name, n_posts)
            weights.append(log(p_present) - log1p(-p_present))
            intercepts.append(math.log(n_posts + 0.5) + self.absence[name])
        return self._score(
            tokenized_df, key, array_distinct("tokens"), weights, intercepts
        )

    def score_counts(self, tokenized_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return ``best`` and ``probability`` per `key`, scoring ``tokens`` by multinomial NB."""
        weights = [
            log((col(f"{name}_uses") + 1) / (n_tokens + self.n_words))
            for name, n_tokens in self.uses.items()
        ]
        intercepts = [math.log(n_posts + 1) for n_posts in self.posts.values()]
        return self._score(tokenized_df, key, col("tokens"), weights, intercepts)

    def classify(
        self,
        posts_df: DataFrame,
        key: Sequence[str],
        threshold: float = DEFAULT_THRESHOLD,
    ) -> DataFrame:
        """Add ``predicted`` and ``probability`` using the Bernoulli model.

        Posts with a probability at or below `threshold` are neutral. Only `key`, which must be
        unique, is carried with the exploded tokens; the other columns are joined back afterwards.
        """
        scores_df = self.score_presence(with_tokens(posts_df, self.stop_words), key)
        predicted = predict_polarity(threshold, neutral_at_threshold=True).alias(
            "predicted"
        )
        return posts_df.join(scores_df, list(key)).select(
            *posts_df.columns, predicted, "probability"
        )

    def _score(
        self,
        tokenized_df: DataFrame,
        key: Sequence[str],
        tokens: Column,
        weights: Sequence[Column],
        intercepts: Sequence[float],
    ) -> DataFrame:
        weights_df = self.vocabulary.select(
            "word", (weights[1] - weights[0]).alias("weight")
        )
        words_df = tokenized_df.select(*key, explode_outer(tokens).alias("word"))
        margin = zeroifnull(F.sum("weight")) + (intercepts[1] - intercepts[0])
        weighted_df = join_lookup(
            words_df, weights_df, "word", self.n_bytes, costly=True
        )
        labels = rank_classes(list(self.posts.values()))
        return with_best_class(
            weighted_df.groupBy(*key).agg(margin.alias("margin")), labels
        )

    def presence_parameters(self) -> DataFrame:
        """Return the document frequency, presence probability and prior per class and word."""
        total_posts = sum(self.posts.values())
        records = [
            {
                "polarity": lit(CLASSES[name]),
                "word": col("word"),
                "n_posts": col(f"{name}_posts"),
                "p_present": _presence_probability(name, n_posts),
                "prior": lit((n_posts + 0.5) / (total_posts + 1)),
            }
            for name, n_posts in self.posts.items()
        ]
        return stack(self.vocabulary, records)

    def telling_words(self, top_n: int = 50) -> DataFrame:
        """Return the `top_n` most informative words per class, by presence likelihood ratio."""
        records = [
            {
                "polarity": lit(CLASSES[target]),
                "word": col("word"),
                "n_posts": col(f"{target}_posts"),
                "n_other": col(f"{other}_posts"),
                "ratio": _presence_probability(target, self.posts[target])
                / _presence_probability(other, self.posts[other]),
            }
            for target, other in zip(CLASSES, reversed(CLASSES))
        ]
        # Use a single division of exact counts so that equal fractions tie exactly. Spark applies
        # the rank limit within each task before the shuffle.
        odds = (col("n_posts") + 0.5) / (col("n_other") + 0.5)
        rank_window = Window.partitionBy("polarity").orderBy(odds.desc(), "word")
        return (
            stack(self.vocabulary, records)
            .withColumn("place", row_number().over(rank_window))
            .filter(col("place") <= top_n)
            .select("polarity", "place", "word", "n_posts", "n_other", "ratio")
        )
