"""Queries on the collection of scored posts."""

from pyspark.sql import DataFrame, SparkSession

from moodmill import schemas
from moodmill.jobs import post_store
from moodmill.jobs.training import update_hashed_model
from moodmill.plans import sql_parts
from moodmill.plans.data_folder import (
    fit_and_save_hashed_model,
    fit_and_save_word_model,
    table,
)
from moodmill.plans.feed import ASCII_TWEET, SEARCH_RESULTS_SQL
from moodmill.plans.streams import (
    FEED_STORE_SQL,
    RELAY_STORE_SQL,
    build_classified_feed_store,
    build_classified_relay_store,
)
from moodmill.storage.csv_files import read_csv
from moodmill.storage.folders import create_scratch_folder


def _run_search(spark: SparkSession, data_dir: str, collection: str) -> DataFrame:
    feed_path = table(data_dir, "post_feed")
    model_path = fit_and_save_word_model(spark, data_dir)
    post_store.search_and_store(
        spark,
        "vaccine",
        feed_path,
        model_path,
        collection,
        create_scratch_folder(spark),
    )
    return (
        post_store.open_post_store(spark, collection).read_outcomes().drop("arrival_id")
    )


def search_classify_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the search results for "vaccine", write them to a new collection and return it."""
    return _run_search(spark, data_dir, create_scratch_folder(spark)).drop("outcome")


_ASCII_RESULTS = (
    f"(SELECT * REPLACE ({ASCII_TWEET} AS tweet) FROM ({SEARCH_RESULTS_SQL}))"
)

SEARCH_STORE_SQL = f"""
SELECT tweet_id::VARCHAR AS _id, created_at AS date, 'vaccine' AS query, screen_name AS "user",
       tweet, if(scored.probability > 0.7, best, 2)::VARCHAR AS polarity,
       scored.probability::FLOAT AS probability
FROM {sql_parts.presence_scores(_ASCII_RESULTS, "tweet_id")} AS scored
"""


def merge_search_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the search results into the streaming classifier's collection and return it."""
    collection_path = build_classified_feed_store(
        spark, data_dir, fit_and_save_hashed_model(spark, data_dir)
    )
    return _run_search(spark, data_dir, collection_path)


MERGED_STORE_SQL = f"""
WITH streamed AS MATERIALIZED ({FEED_STORE_SQL}), searched AS MATERIALIZED ({SEARCH_STORE_SQL})
SELECT *, if(_id IN (SELECT _id FROM streamed), 'replaced', 'inserted') AS outcome FROM searched
UNION ALL
SELECT *, 'kept' FROM streamed ANTI JOIN searched USING (_id)
"""


def rescore_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored predictions before and after updating the model with archived posts."""
    model_path = fit_and_save_hashed_model(spark, data_dir)
    collection_path = build_classified_relay_store(spark, data_dir, model_path)
    update_hashed_model(spark, model_path, table(data_dir, "post_archives"))
    run = post_store.rescore_store(
        spark, model_path, collection_path, create_scratch_folder(spark)
    )
    return run.tables["verdicts"]


def export_store_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the streaming classifier's collection to CSV and read it back."""
    collection_path = build_classified_relay_store(
        spark, data_dir, fit_and_save_hashed_model(spark, data_dir)
    )
    run = post_store.export_store(spark, collection_path, create_scratch_folder(spark))
    return read_csv(spark, run.summary["export"], schemas.SCORED_POSTS)


EXPORTED_STORE_SQL = RELAY_STORE_SQL
