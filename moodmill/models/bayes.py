"""Shared components for the binary Naive Bayes models.

Each model computes a *margin* per post: the positive class's log score minus the negative class's.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, when

from moodmill.functions.polarity import CLASSES, POSITIVE
from moodmill.models.labels import decode_label
from moodmill.operators.features import explode_features, with_linear_score
from moodmill.storage.runs import Run


def class_conditions() -> dict[str, Column]:
    """Map each class name to a predicate that matches its rows."""
    return {name: col("polarity") == label for name, label in CLASSES.items()}


def class_sums(value: Column) -> list[Column]:
    """Build the ``negative`` and ``positive`` aggregates that sum `value` per class."""
    conditions = class_conditions().items()
    return [
        F.sum(when(in_class, value).otherwise(0)).alias(name)
        for name, in_class in conditions
    ]


def count_classes(posts: DataFrame) -> tuple[int, ...]:
    """Return the negative and positive row counts."""
    return tuple(posts.agg(*map(count_if, class_conditions().values())).first())


def best_class(margin: Column, labels: Sequence[int]) -> Column:
    """Return the higher-scoring class. Ties resolve to the first entry in `labels`."""
    is_second_label = margin > 0 if labels[1] == POSITIVE else margin < 0
    return decode_label(is_second_label, labels)


def with_best_class(posts: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Replace ``margin`` with the ``best`` class and its ``probability``, avoiding overflow."""
    margin = col("margin")
    prediction = {
        "best": best_class(margin, labels),
        "probability": 1 / (1 + exp(-F.abs(margin))),
    }
    return posts.withColumns(prediction).drop("margin")


def read_model_metadata(run: Run, kind: str) -> dict:
    """Read the model metadata from `run` and validate that it matches the expected `kind`."""
    metadata = run.read_json("model")
    if metadata["kind"] != kind:
        raise ValueError(
            f"{run.folder} holds a {metadata['kind']} model, not a {kind} model"
        )
    return metadata


@dataclass(frozen=True, eq=False)
class Multinomial:
    """Multinomial Naive Bayes with additive `smoothing`, over a fixed number of features.

    Stores the sufficient statistics for each class: feature `totals` and the number of `posts`.
    Models fitted on disjoint data can therefore be merged exactly by addition.
    """

    totals: np.ndarray
    posts: np.ndarray
    smoothing: float = 1.0

    @classmethod
    def fit(cls, posts: DataFrame, n_features: int) -> "Multinomial":
        """Fit on ``polarity`` and sparse ``features``. Each task shuffles one row per feature."""
        exploded = posts.select("polarity", explode_features("feature", "value"))
        table = exploded.groupBy("feature").agg(*class_sums(col("value"))).toArrow()
        return cls.from_table(table, n_features, count_classes(posts))

    @classmethod
    def from_table(
        cls, table: pa.Table, n_features: int, class_counts: Sequence[int]
    ) -> "Multinomial":
        """Build a model from a table of ``negative`` and ``positive`` totals per ``feature``."""
        totals = np.zeros((len(CLASSES), n_features))
        totals[:, table["feature"].to_numpy()] = [
            table[name].to_numpy() for name in CLASSES
        ]
        return cls(totals, np.array(class_counts))

    def __add__(self, other: "Multinomial") -> "Multinomial":
        return Multinomial(
            self.totals + other.totals, self.posts + other.posts, self.smoothing
        )

    @property
    def log_priors(self) -> np.ndarray:
        smoothed = self.posts + self.smoothing
        return np.log(smoothed / smoothed.sum())

    @property
    def smoothed_sizes(self) -> np.ndarray:
        """The smoothed likelihood denominator for each class."""
        return self.totals.sum(axis=1) + self.totals.shape[1] * self.smoothing

    @property
    def log_likelihoods(self) -> np.ndarray:
        return np.log((self.totals + self.smoothing) / self.smoothed_sizes[:, None])

    def with_margin(
        self,
        posts: DataFrame,
        output_col: str = "margin",
        scale: np.ndarray | float = 1.0,
    ) -> DataFrame:
        """Add a margin column computed from ``features``, weighting each feature by `scale`."""
        (weights,), (intercept,) = np.diff(self.log_likelihoods, axis=0), np.diff(
            self.log_priors
        )
        return with_linear_score(posts, weights * scale, intercept, output_col)

    def with_class_scores(self, posts: DataFrame) -> DataFrame:
        """Add ``log_score_<label>`` for both classes, and the ``margin`` between them."""
        score_cols = [f"log_score_{label}" for label in CLASSES.values()]
        for name, weights, prior in zip(
            score_cols, self.log_likelihoods, self.log_priors
        ):
            posts = with_linear_score(posts, weights, prior, name)
        return posts.withColumn("margin", col(score_cols[1]) - col(score_cols[0]))
