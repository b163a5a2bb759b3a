from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id

from moodmill.llm.tables import group_round_robin, store, with_exclusive_prefix_sums
from moodmill.operators.joins import BROADCAST_LIMIT_SETTING
from moodmill.session import default_settings
from tests.support import collect_sorted_tuples

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_round_robin_distributes_groups_evenly_across_partitions(spark):
    def get_partition_id(_: pa.Table) -> pa.Table:
        return pa.table({"task": [TaskContext.get().partitionId()]})

    df = spark.range(1600).select((col("id") % 16).cast("int").alias("number"))
    partition_ids_df = group_round_robin(df, "number").applyInArrow(
        get_partition_id, "task bigint"
    )
    assert collect_sorted_tuples(partition_ids_df.groupBy("task").count()) == [
        (partition_id, 2) for partition_id in range(8)
    ]


def test_prefix_sums_are_exact_and_range_partitioned(spark):
    with default_settings(spark, NO_COALESCE_CONFIG):
        result_df = with_exclusive_prefix_sums(
            spark.range(4000), ["id"], before=col("id")
        )
        _, prefix_sums, partition_ids = zip(
            *collect_sorted_tuples(result_df.withColumn("task", spark_partition_id()))
        )
    assert list(prefix_sums) == list(accumulate(range(3999), initial=0))
    assert list(partition_ids) == sorted(partition_ids) and set(partition_ids) == set(
        range(8)
    )


def test_stored_table_is_broadcast_only_within_size_limit(spark):
    stored = store(spark.range(100))
    for limit, is_broadcast in (stored.size, True), (stored.size - 1, False):
        with default_settings(spark, {BROADCAST_LIMIT_SETTING: str(limit)}):
            assert (stored.lookup is not stored.rows) == is_broadcast
