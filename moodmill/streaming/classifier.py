"""Streaming classifier that keeps the latest scored version of each post in a collection.

Micro-batches are appended with `Collection.offer` rather than merged on write, so the cost scales
with the batch size, not the history. Reads keep the row with the highest ``arrival_id`` across all
batches, and replayed batches are not written again.
"""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when
from pyspark.sql.streaming import StreamingQuery

from moodmill import schemas
from moodmill.functions.polarity import DEFAULT_THRESHOLD, validate_threshold
from moodmill.jobs.post_store import to_documents, open_post_store
from moodmill.models.hashed_bayes import HashedBayes
from moodmill.operators.rows import latest_per_key
from moodmill.operators.search import Subscription
from moodmill.sources.delimited import RELAY_COLUMNS, parse_relay_lines
from moodmill.storage.collection import Collection
from moodmill.storage.runs import find_run, publish
from moodmill.streaming.relay import feed_count_metrics, relay_lines
from moodmill.streaming.runner import (
    DEFAULT_BATCH_SECONDS,
    handle_batches,
    stream_table,
)


def parse_classifier_input(lines: DataFrame) -> DataFrame:
    """Parse relayed lines for a `BatchClassifier`, keeping ``line`` only for rejected rows."""
    return parse_relay_lines(lines).withColumn(
        "line", when(~col("accepted"), col("line"))
    )


def line_count_metrics() -> dict[str, Column]:
    """Return the accepted and rejected metrics for a `BatchClassifier`. Null lines are neither."""
    return {"accepted": col("accepted"), "rejected": col("line").isNotNull()}


@dataclass(frozen=True)
class BatchClassifier:
    """Scores and stores a batch from `parse_classifier_input`. Invalid lines go to `rejected`."""

    model: HashedBayes
    store: Collection
    rejected: str
    threshold: float

    @classmethod
    def open(
        cls, model: str, store: Collection, state: str, threshold: float
    ) -> "BatchClassifier":
        """Create a classifier, loading the model once for the lifetime of the stream."""
        validate_threshold(threshold)
        return cls(
            HashedBayes.load(store.spark, model), store, f"{state}/rejected", threshold
        )

    def __call__(self, parsed: DataFrame, tag: str, counts: dict[str, int]) -> None:
        spark = self.store.spark
        version_columns = self.store.version
        if counts["rejected"] and not find_run(spark, self.rejected, tag):
            with publish(spark, self.rejected, tag=tag) as run:
                rejected = parsed.filter(col("line").isNotNull()).select(
                    *version_columns, "line"
                )
                run.write_table("lines", rejected)
                run.summary["rejected"] = counts["rejected"]
        if counts["accepted"]:
            posts = parsed.filter("accepted").select(*RELAY_COLUMNS, *version_columns)
            latest = latest_per_key(posts, "tweet_id", struct(*version_columns))
            self.store.offer(
                to_documents(self.model.classify(latest, self.threshold)), tag
            )


def classify_lines(
    spark: SparkSession,
    source: str,
    model: str,
    collection: str,
    state: str,
    threshold: float = DEFAULT_THRESHOLD,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Score a stream of relayed lines, and keep the latest result per post id."""
    classifier = BatchClassifier.open(
        model, open_post_store(spark, collection), state, threshold
    )
    lines = parse_classifier_input(stream_table(spark, source, schemas.ARRIVING_LINES))
    return handle_batches(
        lines, classifier, state, batch_seconds, **line_count_metrics()
    )


def classify_feed(
    spark: SparkSession,
    source: str,
    model: str,
    collection: str,
    state: str,
    keywords: Sequence[str],
    language: str = "en",
    box: Sequence[float] = (),
    threshold: float = DEFAULT_THRESHOLD,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Filter, relay, score and store the JSON feed in one query.

    Lines that aren't posts are counted as ``not_posts``. Posts without an id are counted as
    ``rejected`` and quarantined.
    """
    classifier = BatchClassifier.open(
        model, open_post_store(spark, collection), state, threshold
    )
    feed = stream_table(spark, source, schemas.ARRIVING_LINES)
    lines = parse_classifier_input(
        relay_lines(feed, Subscription(keywords, language, box))
    )
    return handle_batches(
        lines,
        classifier,
        state,
        batch_seconds,
        **feed_count_metrics(),
        **line_count_metrics(),
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Read a TCP socket as a stream of ``value`` and ``timestamp``, in arrival order."""
    return spark.readStream.load(
        format="socket", host=host, port=port, includeTimestamp=True, numPartitions=1
    )


def classify_received(
    received: DataFrame, classifier: BatchClassifier, state: str, batch_seconds: int
) -> StreamingQuery:
    """Classify `read_socket_stream` rows, assigning arrival ids that increase across restarts."""

    def classify_batch(batch: DataFrame, tag: str, counts: dict[str, int]) -> None:
        arrival_id = monotonically_increasing_id() + time.time_ns()
        classifier(batch.withColumn("arrival_id", arrival_id), tag, counts)

    lines = parse_classifier_input(received.select(col("value").alias("line")))
    return handle_batches(
        lines, classify_batch, state, batch_seconds, **line_count_metrics()
    )


def classify_socket(
    spark: SparkSession,
    host: str,
    port: int,
    model: str,
    collection: str,
    state: str,
    threshold: float = DEFAULT_THRESHOLD,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Score relayed lines from a TCP socket until stopped.

    Sockets are not replayable, so in-flight lines are lost on shutdown and each start creates a new
    checkpoint under `state`. Relay to a folder instead if data loss is unacceptable.
    """
    state = f"{state}/connection-{time.time_ns()}"
    classifier = BatchClassifier.open(
        model, open_post_store(spark, collection), state, threshold
    )
    return classify_received(
        read_socket_stream(spark, host, port), classifier, state, batch_seconds
    )
