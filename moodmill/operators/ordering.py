"""Ranking and row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from moodmill.storage.runs import materialize


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows sorted by `order_by`, with their 1-based rank as ``place``."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn("place", rank)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number, ordered by `order_by`, as `output_col`.

    `order_by` must end in a unique column, which also lets range partitioning split a skewed
    value across partitions.
    """
    return assign_global_row_numbers(
        materialize(sort_with_local_index(df, order_by)), output_col
    )


def number_lines(scan: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based line number across all scanned files, ordered by file path."""
    split = struct("_metadata.file_path", "_metadata.file_block_start")
    return assign_global_row_numbers(
        materialize(_with_local_index(scan, split)), output_col
    )


def number_lines_per_file(scan: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based line number within each file.

    `scan` must contain all lines of its files in read order, with the ``file_name`` and
    ``file_block_start`` of their split. The offset table has one row per split.
    """
    split_cols = ["file_name", "file_block_start"]
    indexed = scan.withColumn(output_col, monotonically_increasing_id())
    split_stats = indexed.groupBy(split_cols).agg(
        F.max(output_col).alias("last"), count("*").alias("size")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    offsets = split_stats.select(
        *split_cols, (running_count - col("last")).alias("_offset")
    )
    joined = indexed.join(broadcast(offsets), split_cols)
    return joined.withColumn(output_col, col(output_col) + col("_offset")).drop(
        "_offset"
    )


def number_sorted_table(scan: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a Parquet table that was written in sorted order."""
    file_name = col("_metadata.file_name")
    partition_key = struct(length(file_name).alias("digits"), file_name)
    index_cols = {"_stretch": partition_key, "_step": col("_metadata.row_index")}
    return assign_global_row_numbers(scan.withColumns(index_cols), output_col)


def sort_with_local_index(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort `df` and add each row's partition id and local index.

    Materialize the result before passing it to `assign_global_row_numbers`.
    """
    return _with_local_index(df.orderBy(*order_by), spark_partition_id())


def _with_local_index(df: DataFrame, partition_key: Column) -> DataFrame:
    return df.withColumns(
        {"_stretch": partition_key, "_step": monotonically_increasing_id()}
    )


def assign_global_row_numbers(materialized: DataFrame, output_col: str) -> DataFrame:
    """Convert local indexes (``_step``) to global row numbers in `output_col`.

    ``_stretch`` identifies and orders the partitions or file splits, so the offset table has only
    one row for each.
    """
    partition_stats = (
        materialized.groupBy("_stretch")
        .agg(F.min("_step").alias("first"), count("*").alias("size"))
        .toArrow()
        .sort_by("_stretch")
    )
    row_counts = partition_stats["size"].to_numpy()
    offsets = (
        np.cumsum(row_counts) - row_counts - partition_stats["first"].to_numpy() + 1
    )
    offset_table = partition_stats.select(["_stretch"]).append_column(
        "_offset", [offsets]
    )
    return (
        materialized.join(
            broadcast(materialized.sparkSession.createDataFrame(offset_table)),
            "_stretch",
        )
        .withColumn(output_col, col("_step") + col("_offset"))
        .drop("_stretch", "_step", "_offset")
    )
