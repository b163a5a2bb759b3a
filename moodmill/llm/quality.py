"""Classify text quality by comparing compression with two zstandard dictionaries.

One dictionary is trained on good text and the other on bad text. A text's margin is the difference
between its two compressed sizes, divided by its length. A logistic regression, fitted on labelled
texts held out from dictionary training, converts the margin to the probability that the text is
good. The compression ratio (``share``) is a second feature, because repetitive text compresses to
almost nothing with either dictionary and so always has a small margin.

Texts are compressed in full, block by block. A dictionary only helps at the start of an input, so
without splitting, a long text would have a smaller margin than a short one of the same quality.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from moodmill.llm.tables import bind, store, text_or_empty
from moodmill.llm.workers import prepare_workers
from moodmill.operators.rows import create_small_dataframe
from moodmill.storage.runs import Run, get_latest_run, publish

GOOD, BAD = 1, 0
DEFAULT_THRESHOLD = 0.3

_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3

# zstandard needs about 100 times the dictionary size in training samples.
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 100

_L2_PENALTY = 0.01
_CALIBRATION_STEPS = 2000

_SCHEMA = "good binary, bad binary, weights array<double>"


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the regression weights (margin, compression ratio, intercept)."""

    good: bytes
    bad: bytes
    weights: Sequence[float] = (0.0, 0.0, 0.0)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows_per_class: int = 5000,
        dictionary_bytes: int = 64 << 10,
        seed: int = 0,
    ) -> "QualityModel":
        """Train on the `docs` whose ``doc_id`` has a ``quality`` of 1 or 0 in `labels`.

        At most `max_rows_per_class` ids per class are sampled by a seeded hash; sample weights
        preserve the class proportions of the full label set. Null ids, other label values, ids with
        conflicting labels and empty texts are excluded. With few labels, scores stay near the
        fraction of good labels; with none, they are 0.5.
        """
        prepare_workers(docs.sparkSession)
        examples = _sample_examples(docs, labels, max_rows_per_class, seed)
        # Split by content hash so duplicates can't leak into calibration and cause overconfidence.
        in_dictionary_split = pmod(xxhash64("content", lit(seed)), lit(2)) == 0
        dictionary_examples = examples.where(in_dictionary_split)
        model = cls(
            _build_dictionary(
                dictionary_examples.where(col("quality") == GOOD), dictionary_bytes
            ),
            _build_dictionary(
                dictionary_examples.where(col("quality") == BAD), dictionary_bytes
            ),
        )
        calibration_examples = examples.where(~in_dictionary_split).select(
            "doc_id", "quality", "weight", model._measure(col("content")).alias("sizes")
        )
        table = calibration_examples.select(
            "doc_id", "quality", "weight", "sizes.*"
        ).toArrow()
        return replace(model, weights=_calibrate(table.sort_by("doc_id")))

    def classify(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Add a ``score`` for each ``text``, and ``predicted``: 1 if score >= `threshold`, else 0.

        Existing columns with those names are overwritten. Null or empty texts score 0. Scores
        depend only on the text, so duplicate rows and null ids are preserved.
        """
        prepare_workers(docs.sparkSession)
        margin_weight, ratio_weight, intercept = self.weights
        features = self._measure(text_or_empty().cast("binary"))
        log_odds = (
            features["margin"] * margin_weight
            + features["share"] * ratio_weight
            + intercept
        )
        scored = docs.withColumn("score", coalesce(1 / (1 + exp(-log_odds)), lit(0.0)))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def accepted(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Filter `docs` to rows scoring at least `threshold`, leaving their columns unchanged."""
        scored = self.classify(docs.select("text", struct("*").alias("row")), threshold)
        return scored.where(col("predicted") == GOOD).select("row.*")

    def save(self, spark: SparkSession, location: str) -> Run:
        """Publish the model at `location`."""
        columns = [self.good], [self.bad], [list(self.weights)]
        with publish(spark, location) as run:
            run.write_table("model", create_small_dataframe(spark, _SCHEMA, columns))
        return run

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "QualityModel":
        """Load the latest model published at `location`."""
        row = (
            get_latest_run(spark, location, "quality model")
            .read_table("model", _SCHEMA)
            .first()
        )
        return cls(bytes(row.good), bytes(row.bad), tuple(row.weights))

    def _measure(self, content: Column) -> Column:
        """Compute the ``margin`` and compression ratio (``share``); both null for empty content."""

        @arrow_udf("margin double, share double")
        def compute_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = _create_compressor(self.good), _create_compressor(self.bad)
            for batch in batches:
                ratios = [
                    _compression_ratios(value.as_py(), compressors) for value in batch
                ]
                good_ratios, bad_ratios = np.array(ratios).reshape(-1, 2).T
                columns = [
                    pa.array(values, from_pandas=True)
                    for values in (bad_ratios - good_ratios, good_ratios)
                ]
                yield pa.StructArray.from_arrays(columns, ["margin", "share"])

        return compute_features(content)


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _compression_ratios(
    content: bytes, compressors: Sequence[zstandard.ZstdCompressor]
) -> list[float]:
    """Return compressed / original size per compressor, capped at 1, using equal-sized blocks."""
    size = len(content)
    if not size:
        return [np.nan] * len(compressors)
    n_blocks = -(-size // _BLOCK_BYTES)
    blocks = [
        content[size * i // n_blocks : size * (i + 1) // n_blocks]
        for i in range(n_blocks)
    ]
    return [
        min(sum(map(len, map(compressor.compress, blocks))) / size, 1.0)
        for compressor in compressors
    ]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int, seed: int
) -> DataFrame:
    """Return a stratified sample of ids with ``content`` and ``weight`` (inverse sampling rate)."""
    quality = col("quality")
    valid_labels = labels.where(col("doc_id").isNotNull() & quality.isin(GOOD, BAD))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg(quality).alias("quality"))
    mean_labels = store(
        mean_labels, good=count_if(quality == GOOD), bad=count_if(quality == BAD)
    )

    def sample_class(label: int, class_size: int) -> DataFrame:
        df = mean_labels.rows.where(quality == label).orderBy(
            xxhash64("doc_id", lit(seed))
        )
        return df.limit(max_rows_per_class).withColumn(
            "weight", lit(max(class_size / max_rows_per_class, 1.0))
        )

    sampled = store(
        sample_class(GOOD, mean_labels.figures["good"]).union(
            sample_class(BAD, mean_labels.figures["bad"])
        )
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("content"))
    matched = texts.where(length("content") > 0).join(sampled.lookup, "doc_id")
    deduplicated = matched.groupBy("doc_id", "quality", "weight").agg(
        F.max("content").alias("content")
    )
    return store(deduplicated).rows


def _build_dictionary(examples: DataFrame, dictionary_bytes: int) -> bytes:
    def split_into_blocks(content: Column) -> Column:
        starts = sequence(lit(1), length(content), lit(_BLOCK_BYTES))
        return transform(starts, lambda start: substring(content, start, _BLOCK_BYTES))

    blocks = examples.select(
        explode(bind(col("content"), split_into_blocks)).alias("block")
    ).distinct()
    max_samples = dictionary_bytes * _SAMPLE_BYTES_PER_DICTIONARY_BYTE // _BLOCK_BYTES
    samples = [
        bytes(block) for (block,) in blocks.orderBy(xxhash64("block")).take(max_samples)
    ]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data: fall back to raw content, which is also a valid dictionary.
        return b"".join(samples)[:dictionary_bytes]


def _calibrate(examples: pa.Table) -> tuple[float, float, float]:
    """Fit a weighted logistic regression, with Platt's label smoothing for small samples."""
    if not len(examples):
        return 0.0, 0.0, 0.0
    is_good = examples["quality"].to_numpy() == GOOD
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    sample_weights = (
        examples["weight"].to_numpy() / examples["weight"].to_numpy().mean()
    )
    features = np.column_stack(
        [examples["margin"].to_numpy(), examples["share"].to_numpy()]
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-6
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    # The sigmoid's derivative is at most 1/4, so steps using this Hessian bound never overshoot.
    inv_hessian = np.linalg.inv(
        design.T * sample_weights @ design / 4 + _L2_PENALTY * np.eye(3)
    )
    weights = np.zeros(3)
    for _ in range(_CALIBRATION_STEPS):
        residuals = targets - (1 + np.tanh(design @ weights / 2)) / 2
        weights += inv_hessian @ (
            design.T @ (sample_weights * residuals) - _L2_PENALTY * weights
        )
    coefficients = weights[:2] / scale
    return *coefficients.tolist(), float(weights[2] - coefficients @ mean)
