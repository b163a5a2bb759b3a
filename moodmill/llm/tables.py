"""Helpers for intermediate tables and row keys. All operations run inside the JVM."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    GroupedData,
    PandasCogroupedOps,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from moodmill.operators.joins import fits_broadcast, estimate_table_bytes
from moodmill.session import default_settings
from moodmill.storage.runs import Run, create_scratch_run

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table with its row count, in-memory size and extra metrics (`figures`)."""

    rows: DataFrame
    count: int
    size: int
    figures: dict

    @property
    def lookup(self) -> DataFrame:
        """The rows for the right side of a join, broadcast only if their measured size allows."""
        can_broadcast = fits_broadcast(self.rows.sparkSession, self.size)
        return broadcast(self.rows) if can_broadcast else self.rows


def store(
    df: DataFrame, run: Run | None = None, name: str = "rows", **metrics: Column
) -> MaterializedTable:
    """Materialize `df` in shared scratch space, or as table `name` of `run`, and collect metrics.

    A materialized table survives executor loss. Materializing an aggregate before joining it back
    also helps with skew: Spark splits a hot join key only if both sides are plain shuffles.
    """
    spark = df.sparkSession
    target = Run(spark, run.folder) if run else create_scratch_run(spark)
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df = target.write_table(
            name, df, count=F.count("*"), size=estimate_table_bytes(df), **metrics
        )
    return MaterializedTable(
        df, target.summary.pop("count"), target.summary.pop("size"), target.summary
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a key that sorts by ``doc_id``, with a content hash for null or duplicate ids."""
    return struct("doc_id", xxhash64("text", *extra_cols).alias("content"))


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return each document's `key`, with its columns nested in ``row`` to avoid name collisions."""
    return docs.select(key.alias("key"), struct("*").alias("row"))


def deduplicate_by_key(docs: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the output of `to_keyed_rows` with one row per key.

    Texts are shuffled only if `keys`, which holds one key per input row, contains duplicates.
    """
    has_duplicates = not keys.groupBy("key").count().where(col("count") > 1).isEmpty()
    return (
        to_keyed_rows(docs, key).dropDuplicates(["key"])
        if has_duplicates
        else to_keyed_rows(docs, key)
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if `func` uses it in a loop."""
    return transform(array(value), func)[0]


def cogroup_by_key(
    left: DataFrame, right: DataFrame, *key_cols: str
) -> PandasCogroupedOps:
    """Cogroup by `key_cols`. Re-aliasing avoids ambiguous columns if both sides share a source."""
    return left.groupBy(*key_cols).cogroup(
        right.toDF(*right.columns).groupBy(*key_cols)
    )


def bucket_count(spark: SparkSession, total: int, per_bucket: int) -> int:
    """Return the number of buckets needed to average at most `per_bucket` of `total` in each.

    The result is at least the number of shuffle partitions.
    """
    return max(math.ceil(total / per_bucket), _get_shuffle_partitions(spark))


def group_round_robin(df: DataFrame, group_col: str) -> GroupedData:
    """Group by the integer column `group_col`, assigning groups to partitions round-robin.

    With few groups per task, hash partitioning would give some tasks several and leave others idle.
    """
    return df.repartitionById(
        _get_shuffle_partitions(df.sparkSession), group_col
    ).groupBy(group_col)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_exclusive_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **value_cols: Column
) -> DataFrame:
    """Add a column for each of `value_cols` with its sum over all preceding rows in `order_by`.

    Rows are range-partitioned, and each range is summed in its own task. Only the range totals,
    one row per partition, are shuffled to a single partition. `order_by` must have no ties.
    """
    ranges = df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    ranges = store(ranges.withColumns(value_cols), last=zeroifnull(F.max("_range")))

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    totals = ranges.rows.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = totals.select(
        "_range",
        *(
            sum_preceding(name, Window.orderBy("_range")).alias(f"_{name}")
            for name in value_cols
        ),
    )
    range_window = Window.partitionBy("_range").orderBy(*order_by)
    partitioned = ranges.rows.repartitionById(ranges.figures["last"] + 1, "_range")
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns,
        *(
            (col(f"_{name}") + sum_preceding(name, range_window)).alias(name)
            for name in value_cols
        ),
    )
