"""Batch jobs for the collection of scored posts, which is shared with the streaming classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from moodmill import schemas
from moodmill.functions.ascii import fold_to_ascii
from moodmill.functions.polarity import DEFAULT_THRESHOLD
from moodmill.models.hashed_bayes import HashedBayes
from moodmill.models.word_bayes import WordBayes
from moodmill.operators.documents import mark_upsert_outcomes
from moodmill.operators.search import check_keyword, search
from moodmill.sources import feed, inputs
from moodmill.storage.collection import INSERTED, REPLACED, Collection
from moodmill.storage.csv_files import export_csv
from moodmill.storage.runs import Run, publish


def open_post_store(spark: SparkSession, path: str) -> Collection:
    """Open the collection of scored posts at `path`, which keeps each post's latest arrival."""
    return Collection(spark, path, schemas.STORED_POSTS, ["_id"], version="arrival_id")


def to_documents(classified: DataFrame) -> DataFrame:
    """Convert classified posts to the storage schema: string id and label, float probability."""
    casts = {
        "tweet_id": col("tweet_id").cast("string"),
        "predicted": col("predicted").cast("string"),
        "probability": col("probability").cast("float"),
    }
    renames = {"tweet_id": "_id", "predicted": "polarity"}
    return classified.withColumns(casts).withColumnsRenamed(renames)


def search_and_store(
    spark: SparkSession,
    keyword: str,
    source: str,
    model: str,
    collection: str,
    output: str,
    fetch_size: int = 100,
    threshold: float = DEFAULT_THRESHOLD,
) -> Run:
    """Score and store the latest English posts matching a keyword, using the word-presence model.

    The posts are upserted into the collection by id and exported as CSV under `output`.
    """
    keyword = check_keyword(keyword)
    classifier = WordBayes.load(spark, model)
    feed_posts = feed.parse_deliveries(inputs.read_arrivals(spark, source))
    matches = search(feed_posts, keyword, fetch_size).select(
        "tweet_id",
        col("created_at").alias("date"),
        lit(keyword).alias("query"),
        col("screen_name").alias("user"),
        fold_to_ascii(col("tweet")).alias("tweet"),
        "arrival_id",
    )
    store = open_post_store(spark, collection)
    with publish(spark, output) as run:
        matches = run.write_table("found", matches, found=count("*"))
        classified = classifier.classify(matches, ["tweet_id"], threshold)
        documents = run.write_table("documents", to_documents(classified))
        upsert_run = store.apply(mark_upsert_outcomes(store.read(), documents, "_id"))
        run.summary.update(
            {name: upsert_run.summary[name] for name in (REPLACED, INSERTED)}
        )
        run.summary["export"] = export_csv(documents.drop("arrival_id"), output)
    return run


def rescore_store(
    spark: SparkSession,
    model: str,
    collection: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> Run:
    """Rescore every stored post with the hashed model and record which predictions changed."""
    classifier = HashedBayes.load(spark, model)

    def rescore(documents: DataFrame) -> DataFrame:
        posts = documents.withColumnsRenamed(
            {"_id": "tweet_id", "polarity": "old_polarity"}
        )
        return to_documents(classifier.classify(posts.drop("probability"), threshold))

    changed = ~col("polarity").eqNullSafe(col("old_polarity"))
    columns = "_id", "old_polarity", "polarity", "probability", changed.alias("changed")
    with publish(spark, output) as run:
        rescored = (
            open_post_store(spark, collection)
            .require()
            .rewrite(rescore)
            .tables["documents"]
        )
        counts = {"documents": count("*"), "changed": count_if("changed")}
        run.write_table("verdicts", rescored.select(*columns), **counts)
    return run


def export_store(spark: SparkSession, collection: str, output: str) -> Run:
    """Export the scored posts as a timestamped CSV under `output`, keeping earlier exports."""
    documents = open_post_store(spark, collection).require().read().drop("arrival_id")
    with publish(spark, output) as run:
        run.summary["export"] = export_csv(documents, output)
    return run


def push_store(
    spark: SparkSession, collection: str, data_source: str, options: Sequence[str] = ()
) -> None:
    """Append the scored posts to any Spark `data_source`, such as a document database connector.

    `options` are passed to the connector, each in the form ``name=value``.
    """
    documents = open_post_store(spark, collection).require().read().drop("arrival_id")
    writer_options = dict(option.split("=", 1) for option in options)
    documents.write.format(data_source).options(**writer_options).mode("append").save()
