"""Joins that handle large tables and skewed keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    desc,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from moodmill.storage.runs import materialize

BROADCAST_LIMIT_SETTING = "spark.moodmill.lookup.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 16

# Limits on the number and size of entries broadcast from a large table: 50 MB in total.
_MAX_HOT_KEYS = 100_000
_HOT_KEY_ENTRY_BYTES = 500
_HOT_KEY_SAMPLE_FRACTION = 0.01


def find_matching_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the keys of `df` that exist in `lookup`. If `df` is small, `lookup` isn't shuffled."""
    return lookup.select(key).join(df.select(key), key, "left_semi")


def find_unmatched_rows(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df`, which has one row per key, that have no match in `lookup`.

    A direct anti join would shuffle a large lookup table.
    """
    return df.join(find_matching_keys(df, lookup, key), key, "left_anti")


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        return zeroifnull(octet_length(value)).cast("bigint") + 16
    if isinstance(kind, ArrayType):
        return zeroifnull(array_size(value)).cast("bigint") * 8 + 24
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(16),
        )
    return lit(8)


def _estimate_row_bytes(df: DataFrame) -> Column:
    columns = (col(f"`{name.replace('`', '``')}`") for name in df.columns)
    data_types = (field.dataType for field in df.schema)
    return sum(map(_estimate_value_bytes, columns, data_types), _ROW_OVERHEAD_BYTES)


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory size of `df`. Assumes any arrays are numeric."""
    return zeroifnull(F.sum(_estimate_row_bytes(df)))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether `size_bytes` is within ``spark.moodmill.lookup.broadcastBytes``."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    size_bytes: int | None = None,
    costly: bool = False,
) -> DataFrame:
    """Left join `df` to a `lookup` table that has one row per `key`.

    The table is broadcast if `size_bytes`, estimated here when omitted, is within the limit.
    Otherwise only the entries for the most frequent keys are broadcast. Rows with those keys,
    which cover every hot key and most words of any text, are joined map-side, and only the rest
    are shuffled. This path scans `df` three times, so set `costly` to materialize an expensive
    input first.
    """
    if size_bytes is None:
        size_bytes = lookup.select(estimate_table_bytes(lookup)).first()[0]
    if fits_broadcast(df.sparkSession, size_bytes):
        return df.join(broadcast(lookup), key, "left")

    df = materialize(df) if costly else df
    hot_entries = _sample_hot_key_entries(df, lookup, key).withColumn(
        "_popular", lit(True)
    )
    broadcast_joined = df.join(broadcast(hot_entries), key, "left")
    is_resolved = col("_popular").isNotNull() | col(key).isNull()
    shuffle_joined = (
        broadcast_joined.filter(~is_resolved)
        .select(*df.columns)
        .join(lookup, key, "left")
    )
    return (
        broadcast_joined.filter(is_resolved)
        .drop("_popular")
        .unionByName(shuffle_joined)
    )


def _sample_hot_key_entries(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the most frequent keys in a sample of `df`, left joined to `lookup`.

    The sample only determines which join path a row takes. It is materialized so that all tasks
    see the same keys.
    """

    def drop_oversized(entries: DataFrame) -> DataFrame:
        return entries.filter(_estimate_row_bytes(entries) <= _HOT_KEY_ENTRY_BYTES)

    key_counts = (
        drop_oversized(df.select(key).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0))
        .groupBy(key)
        .count()
    )
    hot_keys = materialize(
        key_counts.orderBy(desc("count")).limit(_MAX_HOT_KEYS).select(key)
    )
    matched = lookup.join(broadcast(hot_keys), key, "left_semi")
    return materialize(drop_oversized(hot_keys.join(matched, key, "left")))
