"""Scalability tests: efficient physical plans and balanced partitions under data skew."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from moodmill.models.hashed_bayes import HashedBayes
from moodmill.operators.joins import join_lookup
from moodmill.operators.ordering import number_rows, sort_with_local_index
from moodmill.plans import (
    cleaning,
    customers,
    evaluation,
    features,
    feed,
    ratings,
    scoring,
)
from moodmill.plans.data_folder import table
from moodmill.session import default_settings
from moodmill.sources.inputs import read_posts
from tests.support import collect_sorted_tuples


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which half of the rows share one key.

    AQE partition coalescing is disabled to mimic large partitions, which are not coalesced.
    """
    key = when(col("id") % 2 == 0, 7).when(col("id") % 101 != 0, col("id") % 3000)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(40_000, numPartitions=8).withColumn("key", key)


def test_scoring_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, data_dir, hashed_model
):
    posts = read_posts(spark, table(data_dir, "test_posts"))
    plan = get_physical_plan(
        HashedBayes.load(spark, hashed_model).classify(posts).select("predicted")
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<tweet:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_posts,
        features.hashed_term_counts,
        features.approx_frequent_words,
        features.approx_vocabulary_size,
        features.presence_features,
        scoring.sentiment_by_author,
        scoring.vocabulary_bayes_scores,
        evaluation.threshold_sweep,
        feed.hashtag_sentiment,
    ],
)
def test_text_is_cleaned_once_without_cross_joins(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("(script|style)") == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan


def test_lines_are_parsed_once(spark, data_dir, written_plans):
    last_plan = get_physical_plan(feed.search_posts(spark, data_dir))
    assert "".join([*written_plans, last_plan]).count("from_json") == 1
    assert (
        get_physical_plan(ratings.movie_average_ratings(spark, data_dir)).count(
            "$1 $2 $3"
        )
        == 1
    )


def test_search_semi_joins_before_aggregating_without_changing_results(
    spark, data_dir, request
):
    prefiltered = feed.search_posts(spark, data_dir)
    assert "LeftSemi" in get_physical_plan(prefiltered).rpartition("partial_max_by")[2]
    request.getfixturevalue("without_broadcasts")
    assert (
        collect_sorted_tuples(prefiltered)
        == collect_sorted_tuples(feed.search_posts(spark, data_dir))
        != []
    )


def test_filters_and_limits_are_pushed_down(spark, data_dir):
    assert "EqualTo(address" in get_physical_plan(
        customers.find_customers_by_address(spark, data_dir)
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        customers.limit_customers(spark, data_dir)
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("first_key", [0, 100], ids=["listed", "unlisted"])
def test_large_lookup_join_mitigates_skew_and_preserves_rows(spark, skewed, first_key):
    lookup = spark.range(first_key, 2000).selectExpr(
        "int(id) AS key", "repeat('x', id) AS name"
    )
    baseline = skewed.join(lookup, "key", "left")
    joined = join_lookup(skewed, lookup, "key")
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(baseline)
    assert (
        largest_partition_fraction(joined) < 0.3 < largest_partition_fraction(baseline)
    )


def test_number_rows_splits_hot_key_across_partitions(skewed):
    numbered = number_rows(skewed, ["key", "id"], "place").select("key", "id", "place")
    assert [row_no for _, _, row_no in collect_sorted_tuples(numbered)] == list(
        range(1, 40_001)
    )
    partition_sizes = (
        sort_with_local_index(skewed, ["key", "id"]).groupBy("_stretch").count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 10_000


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "place").collect() == []
