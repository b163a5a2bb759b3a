"""Upsert a stream of full-document writes into the customer collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from moodmill import schemas
from moodmill.jobs.customers import KEY, open_customers
from moodmill.operators.rows import latest_per_key
from moodmill.streaming.runner import (
    DEFAULT_BATCH_SECONDS,
    handle_batches,
    stream_table,
)


def upsert_customers(
    spark: SparkSession,
    source: str,
    collection: str,
    state: str,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Upsert streamed writes by id, keeping the highest ``write_no`` regardless of arrival order."""
    store = open_customers(spark, collection)
    writes_df = stream_table(spark, source, schemas.CUSTOMER_WRITES).filter(
        col(KEY).isNotNull()
    )

    def upsert_batch(batch_df: DataFrame, tag: str, _: dict) -> None:
        store.offer(latest_per_key(batch_df, KEY, "write_no"), tag)

    return handle_batches(
        writes_df.drop("batch_id"), upsert_batch, state, batch_seconds
    )
