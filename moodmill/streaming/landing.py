"""Streaming classification of raw files in a landing folder.

``.jsonl`` files contain the JSON feed and go through the relay first; ``.tsv`` files contain
relay lines. The latest version of each post is kept, ordered by file name and then line number.
This ordering depends only on the files, so arrival order and job restarts do not affect it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from moodmill import schemas
from moodmill.functions.polarity import DEFAULT_THRESHOLD
from moodmill.operators.ordering import number_lines_per_file
from moodmill.operators.search import Subscription
from moodmill.sources.inputs import decoded_line
from moodmill.storage.collection import Collection
from moodmill.streaming.classifier import (
    BatchClassifier,
    line_count_metrics,
    parse_classifier_input,
)
from moodmill.streaming.relay import feed_count_metrics, relay_lines
from moodmill.streaming.runner import DEFAULT_BATCH_SECONDS, handle_batches


def open_landed_posts(spark: SparkSession, location: str) -> Collection:
    """Open the collection that `classify_landed_files` maintains at `location`."""
    schema = f"{schemas.SCORED_POSTS}, file_name string, line_no bigint"
    return Collection(
        spark, location, schema, ["_id"], version=["file_name", "line_no"]
    )


def classify_landed_files(
    spark: SparkSession,
    landing: str,
    model: str,
    collection: str,
    state: str,
    keywords: Sequence[str],
    language: str = "en",
    box: Sequence[float] = (),
    threshold: float = DEFAULT_THRESHOLD,
    files_per_batch: int = 1000,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Relay, score and store posts from the UTF-8 ``.jsonl`` and ``.tsv`` files in `landing`.

    A file must be fully written before it gets either extension. Large files are split across
    tasks. Non-post lines and rejected lines are skipped and counted.
    """
    classifier = BatchClassifier.open(
        model, open_landed_posts(spark, collection), state, threshold
    )
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # Copied files keep their mtime, and by default Spark skips files a week older than the newest.
    reader = reader.option("maxFileAge", "36500d")
    text_df = reader.text(landing, lineSep="\n", pathGlobFilter="*.{jsonl,tsv}")

    raw_line = decoded_line("UTF-8").alias("raw")
    lines_df = text_df.select(
        "_metadata.file_name", "_metadata.file_block_start", raw_line
    )
    is_feed = col("file_name").endswith(".jsonl")
    feed_df = lines_df.withColumn("line", when(is_feed, col("raw")))
    relayed_df = relay_lines(feed_df, Subscription(keywords, language, box)).select(
        "file_name",
        "file_block_start",
        when(is_feed, col("is_post")).alias("is_post"),
        when(is_feed, col("line")).otherwise(col("raw")).alias("line"),
    )

    def classify_batch(batch_df: DataFrame, tag: str, counts: dict[str, int]) -> None:
        classifier(number_lines_per_file(batch_df, "line_no"), tag, counts)

    metrics = feed_count_metrics() | line_count_metrics()
    return handle_batches(
        parse_classifier_input(relayed_df),
        classify_batch,
        state,
        batch_seconds,
        **metrics,
    )
