"""L2-normalized TF-IDF vectors over the most frequent terms, and two classifiers that use them."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, broadcast, col, lit, unwrap_udt, when

from moodmill.functions.polarity import CLASSES
from moodmill.functions.text import find_all, has_non_ascii
from moodmill.models.bayes import (
    Multinomial,
    count_classes,
    read_model_metadata,
    with_best_class,
)
from moodmill.models.labels import decode_label, encode_label, rank_classes
from moodmill.models.trees import Trees
from moodmill.operators.cleaning import with_lightly_cleaned_text
from moodmill.operators.features import explode_features, scale_features
from moodmill.operators.rows import create_small_dataframe
from moodmill.operators.vocabulary import count_words, get_top_words
from moodmill.storage.runs import Run, get_latest_run

DEFAULT_VOCABULARY_SIZE = 2500

_MODEL_KIND = "TF-IDF"
_VOCABULARY_SCHEMA = "feature int, term string, idf double"

_TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
_ASCII_TERM_PATTERN = r"\w{2,}"


def with_terms(posts_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``tokens``: runs of 2+ letters, numbers or underscores in the lightly cleaned text."""
    cleaned_text = col("light")
    terms = when(has_non_ascii(cleaned_text), find_all(cleaned_text, _TERM_PATTERN))
    terms = terms.otherwise(find_all(cleaned_text, _ASCII_TERM_PATTERN))
    return (
        with_lightly_cleaned_text(posts_df, stop_words)
        .withColumn("tokens", terms)
        .drop("light")
    )


@dataclass(frozen=True, eq=False)
class TfIdf:
    """A vocabulary, capped in size by the caller, and its inverse document frequencies."""

    terms: list[str]
    idf: np.ndarray

    @classmethod
    def fit(
        cls, posts_df: DataFrame, vocab_size: int = DEFAULT_VOCABULARY_SIZE
    ) -> "TfIdf":
        """Compute IDF weights for the `vocab_size` most frequent terms in ``tokens``."""
        top_words = get_top_words(count_words(posts_df), vocab_size).toArrow()
        idf = np.log((posts_df.count() + 1) / (top_words["n_posts"].to_numpy() + 1)) + 1
        return cls(top_words["word"].to_pylist(), idf)

    @classmethod
    def read(cls, run: Run) -> "TfIdf":
        """Load the model from the ``vocabulary`` table in `run`."""
        vocabulary = (
            run.read_table("vocabulary", _VOCABULARY_SCHEMA)
            .toArrow()
            .sort_by("feature")
        )
        return cls(vocabulary["term"].to_pylist(), vocabulary["idf"].to_numpy())

    @property
    def n_features(self) -> int:
        """The vector size. Spark ML needs at least one feature, even for an empty vocabulary."""
        return max(len(self.terms), 1)

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return each term with its ``feature`` index and ``idf``."""
        columns = [range(len(self.terms)), self.terms, self.idf]
        return create_small_dataframe(spark, _VOCABULARY_SCHEMA, columns)

    def with_features(self, posts_df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with the sparse vector ``features``."""
        vectorizer = CountVectorizerModel.from_vocabulary(
            self.terms or [""], "tokens", "features"
        )
        idf = np.resize(self.idf, self.n_features)
        weighted_df = scale_features(vectorizer.transform(posts_df), idf, "weighted")
        normalizer = Normalizer(inputCol="weighted", outputCol="features")
        return normalizer.transform(weighted_df.drop("tokens", "features")).drop(
            "weighted"
        )

    def weights(self, posts_df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Explode the vectors into one row per post and ``term``, with its ``weight``."""
        entries_df = self.with_features(posts_df).select(
            *key, explode_features("feature", "weight")
        )
        joined_df = entries_df.join(
            broadcast(self.vocabulary(posts_df.sparkSession)), "feature"
        )
        return joined_df.select(*key, "term", "weight")


@dataclass(frozen=True)
class WeightedBayes:
    """Multinomial Naive Bayes on the weights in ``features``."""

    counts: Multinomial

    @classmethod
    def fit(cls, training_df: DataFrame, n_features: int) -> "WeightedBayes":
        return cls(Multinomial.fit(training_df, n_features))

    def predict(self, posts_df: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``probability``; ties go to class 0."""
        predictions_df = with_best_class(
            self.counts.with_margin(posts_df), list(CLASSES.values())
        )
        return predictions_df.withColumnRenamed("best", "predicted")

    def save(self, run: Run) -> dict:
        """Return the parameters for `read`, which are small enough for the model metadata."""
        return {
            "totals": self.counts.totals.tolist(),
            "posts": self.counts.posts.tolist(),
        }

    @classmethod
    def read(cls, run: Run, metadata: dict) -> "WeightedBayes":
        return cls(
            Multinomial(np.array(metadata["totals"]), np.array(metadata["posts"]))
        )


@dataclass(frozen=True)
class Forest:
    """A random forest on ``features``. `trees` is None if either class has no training posts."""

    trees: Trees | RandomForestClassificationModel | None
    labels: Sequence[int]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        key: Sequence[str],
        n_trees: int,
        max_depth: int,
        max_bins: int,
        seed: int,
    ) -> "Forest":
        """Train `n_trees` trees, choosing splits from up to `max_bins` weight bins per term."""
        posts_per_class = count_classes(training_df)
        labels = rank_classes(posts_per_class)
        if not all(posts_per_class):
            return cls(None, labels)
        labelled_df = training_df.withColumn(
            "label", encode_label(col("polarity"), labels)
        )
        return cls(
            Trees.grow(labelled_df, key, n_trees, max_depth, max_bins, seed), labels
        )

    def predict(self, posts_df: DataFrame) -> DataFrame:
        """Add the ``predicted`` column."""
        if self.trees is None:
            return posts_df.withColumn("predicted", lit(self.labels[0]))
        predicted = decode_label(col("prediction"), self.labels)
        return (
            self.trees.transform(posts_df)
            .withColumn("predicted", predicted)
            .drop("prediction")
        )

    def save(self, run: Run) -> dict:
        """Write the trees to `run` and return the metadata that `read` needs."""
        metadata = {"labels": self.labels, "has_trees": self.trees is not None}
        if isinstance(self.trees, Trees):
            self.trees.save(run)
            metadata["n_features"] = self.trees.n_features
        elif self.trees:
            self.trees.write().save(run.path("trees"))
        return metadata

    @classmethod
    def read(cls, run: Run, metadata: dict) -> "Forest":
        """Load a forest, including Spark ML models saved by earlier versions of the library."""
        if not metadata["has_trees"]:
            return cls(None, metadata["labels"])
        if "n_features" in metadata:
            return cls(Trees.read(run, metadata["n_features"]), metadata["labels"])
        return cls(
            RandomForestClassificationModel.load(run.path("trees")), metadata["labels"]
        )


_CLASSIFIERS = {
    classifier.__name__: classifier for classifier in (WeightedBayes, Forest)
}


@dataclass(frozen=True)
class TfIdfClassifier:
    """An inference pipeline of stop words, a TF-IDF model and a fitted classifier (`method`)."""

    stop_words: Sequence[str]
    tfidf: TfIdf
    method: WeightedBayes | Forest

    def classify(self, posts_df: DataFrame) -> DataFrame:
        """Add each ``tweet``'s prediction and its count of distinct known terms, ``n_terms``."""
        features_df = self.tfidf.with_features(with_terms(posts_df, self.stop_words))
        n_terms = array_size(unwrap_udt("features")["indices"]).cast("bigint")
        return self.method.predict(features_df.withColumn("n_terms", n_terms)).drop(
            "features"
        )

    def save(self, run: Run) -> None:
        """Save the classifier to `run`, which must already contain the ``vocabulary`` table."""
        metadata = {
            "method": type(self.method).__name__,
            "fitted": self.method.save(run),
        }
        run.write_json(
            "model", {"kind": _MODEL_KIND, "stop_words": self.stop_words, **metadata}
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "TfIdfClassifier":
        """Load the latest classifier published at `location`."""
        run = get_latest_run(spark, location, "model")
        metadata = read_model_metadata(run, _MODEL_KIND)
        classifier = _CLASSIFIERS[metadata["method"]].read(run, metadata["fitted"])
        return cls(metadata["stop_words"], TfIdf.read(run), classifier)
