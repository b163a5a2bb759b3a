"""Helpers for reading streams and for starting and awaiting streaming queries."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodmill.sources.inputs import require_columns
from moodmill.storage import folders
from moodmill.storage.runs import find_run, publish

log = logging.getLogger(__name__)

DEFAULT_BATCH_SECONDS = 60

# Pass as `batch_seconds` to process all available data and then stop (availableNow trigger).
UNTIL_CAUGHT_UP = 0

BATCH_BYTES_SETTING = "spark.moodmill.stream.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 64 << 30

# A handler receives the micro-batch DataFrame, its tag and its metric counts.
BatchHandler = Callable[[DataFrame, str, dict[str, int]], object]


def stream_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet folder or file as a stream, splitting any backlog into size-limited batches."""
    require_columns(spark, location, schema)
    if folders.is_file(spark, location):
        # The file source needs a directory or a glob, so use a glob that matches only this file.
        folder, separator, file_name = location.rpartition("/")
        location = f"{folder}{separator}{{{file_name}}}"
    max_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(location)
    )


def has_checkpoint(spark: SparkSession, state: str) -> bool:
    """Return whether `state` contains a checkpoint for a query to resume from."""
    return folders.is_folder(spark, f"{state}/checkpoint")


def _start_query(
    writer: DataStreamWriter, state: str, batch_seconds: int
) -> StreamingQuery:
    """Start a query named after its `state` path, so that `await_totals` can locate its counts."""
    if batch_seconds == UNTIL_CAUGHT_UP:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{batch_seconds} seconds")
    return (
        writer.queryName(state)
        .option("checkpointLocation", f"{state}/checkpoint")
        .start()
    )


def append_rows(
    df: DataFrame, output: str, state: str, batch_seconds: int
) -> StreamingQuery:
    """Append a stream to a Parquet folder exactly once. The folder is a valid streaming source."""
    return _start_query(
        df.writeStream.format("parquet").option("path", output), state, batch_seconds
    )


def append_batch(batch_df: DataFrame, output: str, tag: str) -> None:
    """Like `append_rows`, for a batch handler. Stage files under `tag`, then move them to `output`."""
    spark = batch_df.sparkSession
    staging_dir = f"{output}/_staged"
    run = find_run(spark, staging_dir, tag)
    if run is None:
        with publish(spark, staging_dir, tag=tag) as run:
            run.write_table("rows", batch_df)
    for file_name in folders.list_names(spark, run.path("rows")):
        if file_name.endswith(".parquet"):
            folders.move(
                spark, f"{run.path('rows')}/{file_name}", f"{output}/{file_name}"
            )


def handle_batches(
    df: DataFrame,
    handler: BatchHandler,
    state: str,
    batch_seconds: int,
    **metrics: Column,
) -> StreamingQuery:
    """Call `handler` with the new or updated rows of each non-empty micro-batch.

    After a restart, the last batch may be replayed with the same tag. Tags are otherwise unique,
    even when a new checkpoint resets batch ids to zero. Rows matching each condition in `metrics`
    are counted, and the running totals for the checkpoint are persisted with each batch.
    """
    aggregates = [F.count("*"), *map(count_if, metrics.values())]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_df.persist()
        try:
            row_count, *metric_values = batch_df.agg(*aggregates).first()
            tag = f"{query_id}-{batch_id}"
            counts = dict(zip(metrics, metric_values))
            if row_count:
                handler(batch_df, tag, counts)
            if row_count and counts:
                _add_to_totals(spark, f"{state}/counts/{query_id}", tag, counts)
        finally:
            batch_df.unpersist()

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(writer, state, batch_seconds)


def _read_totals(spark: SparkSession, location: str) -> dict[str, int]:
    run = find_run(spark, location)
    return run.summary if run else {}


def _add_to_totals(
    spark: SparkSession, location: str, tag: str, counts: dict[str, int]
) -> None:
    if not find_run(spark, location, tag):
        previous_totals = _read_totals(spark, location)
        with publish(spark, location, tag=tag) as run:
            run.summary = {
                name: previous_totals.get(name, 0) + count
                for name, count in counts.items()
            }


def await_totals(query: StreamingQuery) -> dict[str, int]:
    """Wait for `query` to terminate and return its metric totals across all batches and restarts."""
    query.awaitTermination()
    totals = _read_totals(SparkSession.active(), f"{query.name}/counts/{query.id}")
    log.info("stream %s ended: %s", query.id, totals)
    return totals
