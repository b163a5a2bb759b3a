"""The main sentiment model: multinomial Naive Bayes over hashed word counts.

The model has 262,144 buckets regardless of training set size, so it can be serialized with each
task. Scoring is a plain projection that works on batch and streaming DataFrames without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    posexplode_outer,
)

from moodmill.functions.polarity import (
    CLASSES,
    DEFAULT_THRESHOLD,
    has_training_label,
    predict_polarity,
)
from moodmill.models.bayes import (
    Multinomial,
    class_conditions,
    class_sums,
    count_classes,
    read_model_metadata,
    with_best_class,
)
from moodmill.models.labels import load_labels, rank_classes, save_labels
from moodmill.operators.cleaning import with_tokens
from moodmill.operators.features import (
    HASH_BUCKETS,
    explode_features,
    with_hashed_counts,
)
from moodmill.operators.rows import alias_columns, create_small_dataframe, stack
from moodmill.storage.runs import Run, get_latest_run

_MODEL_KIND = "hashed"
_COUNTS_SCHEMA = "bucket int, negative bigint, positive bigint"


def fit_groups(tokenized: DataFrame, group: Column, n_groups: int) -> list[Multinomial]:
    """Fit one model per zero-based `group` in a single pass over the training posts.

    Words are aggregated before hashing, so each distinct word is hashed only once per group.
    """
    is_first_token = coalesce("position", lit(0)) == 0
    counts = {}
    for name, in_class in class_conditions().items():
        counts |= {
            name: count_if(in_class),
            f"{name}_posts": count_if(in_class & is_first_token),
        }
    word_counts = (
        tokenized.filter(has_training_label())
        .select(
            "polarity",
            group.alias("group"),
            posexplode_outer("tokens").alias("position", "word"),
        )
        .groupBy("group", "word")
        .agg(*alias_columns(counts))
        .withColumn("tokens", array(coalesce("word", lit(""))))
    )
    bucket_counts = (
        with_hashed_counts(word_counts)
        .select("*", explode_features("feature", "one"))
        .groupBy("group", "feature")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .toArrow()
    )
    return [
        Multinomial.from_table(
            table,
            HASH_BUCKETS,
            [table[f"{name}_posts"].to_numpy().sum() for name in CLASSES],
        )
        for table in (
            bucket_counts.filter(pc.field("group") == i) for i in range(n_groups)
        )
    ]


@dataclass(frozen=True, eq=False)
class HashedBayes:
    """A hashed Naive Bayes model with its bucket counts, labels and training stop words."""

    counts: Multinomial
    labels: tuple[int, ...]
    stop_words: tuple[str, ...]

    @classmethod
    def from_counts(
        cls, counts: Multinomial, stop_words: Sequence[str]
    ) -> "HashedBayes":
        return cls(counts, rank_classes(counts.posts), tuple(stop_words))

    @classmethod
    def fit(cls, posts: DataFrame, stop_words: Sequence[str]) -> "HashedBayes":
        """Fit on the ``tweet`` column of rows with a negative or positive ``polarity``."""
        (counts,) = fit_groups(with_tokens(posts, stop_words), lit(0), 1)
        return cls.from_counts(counts, stop_words)

    @classmethod
    def from_idf_table(cls, run: Run, stop_words: Sequence[str]) -> "HashedBayes":
        """Build a model from the counts written by `save_idf`, without rescanning the posts."""
        return cls.from_counts(
            _read_counts(run, "idf", run.read_json("idf")["posts"]), stop_words
        )

    def updated(self, posts: DataFrame) -> "HashedBayes":
        """Return a model incrementally updated with `posts`, without rescanning earlier data."""
        batch_model = self.fit(posts, self.stop_words)
        return self.from_counts(self.counts + batch_model.counts, self.stop_words)

    def score(self, posts: DataFrame, scale: np.ndarray | float = 1.0) -> DataFrame:
        """Add the ``best`` class of each ``tweet`` and its ``probability``.

        `scale` optionally weights each bucket's count, e.g. with the weights from `load_idf`.
        """
        return self.score_tokens(with_tokens(posts, self.stop_words), scale).drop(
            "tokens"
        )

    def score_tokens(
        self, tokenized: DataFrame, scale: np.ndarray | float = 1.0
    ) -> DataFrame:
        """Like `score`, but for posts that already have a ``tokens`` column."""
        margins = self.counts.with_margin(with_hashed_counts(tokenized), scale=scale)
        return with_best_class(margins, self.labels).drop("features")

    def score_classes(self, posts: DataFrame) -> DataFrame:
        """Like `score`, but also add the raw ``log_score_<label>`` for both classes."""
        hashed = with_hashed_counts(with_tokens(posts, self.stop_words))
        scores = self.counts.with_class_scores(hashed)
        return with_best_class(scores, self.labels).drop("tokens", "features")

    def classify(
        self, posts: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add ``predicted`` (neutral below `threshold`) and the best class's ``probability``."""
        predicted = predict_polarity(threshold).alias("predicted")
        return self.score(posts).select(*posts.columns, predicted, "probability")

    def save(self, run: Run) -> None:
        """Write the counts, label table and model metadata to `run`."""
        nonzero = np.flatnonzero(self.counts.totals.any(axis=0))
        table = create_small_dataframe(
            run.spark, _COUNTS_SCHEMA, [nonzero, *self.counts.totals[:, nonzero]]
        )
        run.write_table("counts", table.coalesce(1))
        save_labels(run, self.labels)
        metadata = {"posts": self.counts.posts.tolist(), "stop_words": self.stop_words}
        run.write_json(
            "model",
            {"kind": _MODEL_KIND, "smoothing": self.counts.smoothing, **metadata},
        )

    @classmethod
    def read(cls, run: Run) -> "HashedBayes":
        """Read a model written to `run` by `save`."""
        metadata = read_model_metadata(run, _MODEL_KIND)
        counts = _read_counts(run, "counts", metadata["posts"])
        counts = replace(counts, smoothing=metadata["smoothing"])
        return cls(counts, load_labels(run), tuple(metadata["stop_words"]))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "HashedBayes":
        """Load the latest model published at `location`."""
        return cls.read(get_latest_run(spark, location, "model"))


def read_model_parameters(run: Run) -> DataFrame:
    """Return the saved model's count, log prior and log likelihood per class and nonzero bucket."""
    counts = HashedBayes.read(run).counts
    records = [
        {
            "polarity": lit(label),
            "bucket": col("bucket"),
            "n": col(name),
            "log_prior": lit(float(prior)),
            "log_likelihood": log((col(name) + counts.smoothing) / float(denominator)),
        }
        for (name, label), prior, denominator in zip(
            CLASSES.items(), counts.log_priors, counts.smoothed_sizes
        )
    ]
    return stack(run.read_table("counts", _COUNTS_SCHEMA), records)


def save_idf(run: Run, tokenized: DataFrame) -> DataFrame:
    """Compute each nonzero bucket's inverse document frequency and write it to `run` as ``idf``.

    The table also includes per-class bucket counts, which are computed in the same pass.
    """
    training = tokenized.filter(has_training_label())
    class_counts = count_classes(training)
    run.write_json("idf", {"n_posts": sum(class_counts), "posts": class_counts})
    weights = (
        with_hashed_counts(training)
        .select("polarity", explode_features("bucket", "n"))
        .groupBy("bucket")
        .agg(count("*").alias("n_posts"), *class_sums(col("n").cast("bigint")))
        .withColumn("idf", log((sum(class_counts) + 1) / (col("n_posts") + 1)))
    )
    return run.write_table("idf", weights)


def load_idf(run: Run) -> np.ndarray:
    """Load the weights written by `save_idf` as a dense array that includes unused buckets."""
    weights = np.full(HASH_BUCKETS, np.log(run.read_json("idf")["n_posts"] + 1))
    table = run.read_table("idf", "bucket int, idf double").toArrow()
    weights[table["bucket"].to_numpy()] = table["idf"].to_numpy()
    return weights


def _read_counts(run: Run, name: str, class_counts: Sequence[int]) -> Multinomial:
    table = (
        run.read_table(name, _COUNTS_SCHEMA)
        .toArrow()
        .rename_columns({"bucket": "feature"})
    )
    return Multinomial.from_table(table, HASH_BUCKETS, class_counts)
