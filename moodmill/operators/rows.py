"""General-purpose DataFrame operators shared by the other modules."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline_outer,
    max_by,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MERGE_GROUPS = 256


def create_small_dataframe(
    spark: SparkSession, schema: str, columns: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame from in-memory columns, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.table(dict(zip(arrow_schema.names, columns)), schema=arrow_schema)
    )


def ensure_parallelism(scan: DataFrame, *key: str) -> DataFrame:
    """Repartition `scan` to the default parallelism if it has fewer partitions than that."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism, *key)
        if scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown of later filters on it.

    Catalyst would otherwise inline the expression into each filter it pushes down. It cannot
    push a filter through the generator that produces the column.
    """
    return df.withColumn(output_col, explode(array(expr)))


def latest_per_key(df: DataFrame, key: str, order_by: Column | str) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order_by`. Null keys are dropped.

    Partial aggregation keeps one row per key in each task, so hot keys don't skew the shuffle.
    """
    value_cols = [name for name in df.columns if name != key]
    return (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(max_by(struct(*value_cols), order_by).alias("latest"))
        .select(key, "latest.*")
    )


def merge_group() -> Column:
    """Return a grouping key for merging sketches in two stages, so no task receives them all."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def stack(df: DataFrame, records: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Expand each input row into one row per record.

    Records of aggregate expressions each produce one row for the whole input, even if it is empty.
    """
    return df.select(
        inline_outer(array(*(struct(*alias_columns(record)) for record in records)))
    )
