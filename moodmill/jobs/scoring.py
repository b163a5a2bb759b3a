"""Jobs that evaluate a saved sentiment model on hand-labelled posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill import schemas
from moodmill.functions.polarity import DEFAULT_THRESHOLD, predict_polarity
from moodmill.jobs.loading import ingest_archives
from moodmill.models.hashed_bayes import HashedBayes, load_idf
from moodmill.models.tfidf import TfIdfClassifier
from moodmill.models.word_bayes import WordBayes
from moodmill.operators import evaluation
from moodmill.operators.rows import latest_per_key
from moodmill.sources import inputs
from moodmill.sources.archives import LINE_KEY
from moodmill.storage.collection import Collection
from moodmill.storage.runs import Run, get_latest_run, publish

# Name prefix of the archive members that contain test posts.
TEST_MEMBER_PREFIX = "test"


def write_predictions(run: Run, predictions_df: DataFrame) -> DataFrame:
    """Write ``predictions`` and add the total, correct and accuracy metrics to the run summary."""
    metrics = evaluation.build_accuracy_metrics() | {
        "shown": evaluation.format_accuracy()
    }
    return run.write_table("predictions", predictions_df, **metrics)


def write_evaluation_reports(run: Run, predictions_df: DataFrame) -> None:
    """Write the ``confusion_matrix`` and ``classification_report`` tables to `run`."""
    matrix_df = evaluation.confusion_matrix(
        predictions_df.filter(col("predicted").isNotNull())
    )
    matrix_df = run.write_table("confusion_matrix", matrix_df)
    run.write_table(
        "classification_report", evaluation.classification_report(matrix_df)
    )


def open_test_collection(spark: SparkSession, location: str) -> Collection:
    """Return the collection of scored test posts at `location`."""
    return Collection(spark, location, schemas.STORED_TEST_POSTS, ["_id"])


def _to_test_documents(predictions_df: DataFrame) -> DataFrame:
    return latest_per_key(predictions_df, "tweet_id", "row_no").select(
        col("tweet_id").cast("string").alias("_id"),
        col("created_at").alias("date"),
        col("screen_name").alias("user"),
        "tweet",
        col("predicted").cast("string").alias("label_predicted"),
        col("probability").cast("float"),
    )


def classify_test_posts(
    spark: SparkSession,
    model: str,
    posts: str,
    output: str,
    collection: str,
    threshold: float = DEFAULT_THRESHOLD,
    encoding: str = "UTF-8",
) -> Run:
    """Score test posts with the hashed model, then evaluate, export and upsert them by id."""
    classifier = HashedBayes.load(spark, model)
    with publish(spark, output) as run:
        labeled_df = inputs.read_posts_repartitioned(spark, posts, encoding, run).drop(
            "search_query"
        )
        predictions_df = write_predictions(
            run, classifier.classify(labeled_df, threshold)
        )
        run.write_csv("export", predictions_df.drop("row_no"))
        open_test_collection(spark, collection).put(_to_test_documents(predictions_df))
    return run


def report_on_test_posts(
    spark: SparkSession,
    model: str,
    posts: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> Run:
    """Score test posts once with the hashed model and write all evaluation reports."""
    scored_df = HashedBayes.load(spark, model).score(
        inputs.read_posts_repartitioned(spark, posts)
    )
    predicted = predict_polarity(threshold).alias("predicted")
    scored_df = scored_df.select(
        "row_no", "polarity", "search_query", "best", "probability", predicted
    )
    with publish(spark, output) as run:
        scored_df = write_predictions(run, scored_df)
        write_evaluation_reports(run, scored_df)
        run.write_table(
            "threshold_effect", evaluation.evaluate_threshold(scored_df, threshold)
        )
        run.write_table("threshold_sweep", evaluation.threshold_sweep(scored_df))
        run.write_table("accuracy_by_topic", evaluation.accuracy_by_topic(scored_df))
    return run


def classify_with_idf(
    spark: SparkSession, model: str, idf: str, posts: str, output: str
) -> Run:
    """Score test posts with the hashed model, weighting term counts by the saved `idf`."""
    idf_weights = load_idf(get_latest_run(spark, idf, "table of weights"))
    scored_df = HashedBayes.load(spark, model).score(
        inputs.read_posts_repartitioned(spark, posts), idf_weights
    )
    predicted = col("best").alias("predicted")
    with publish(spark, output) as run:
        write_predictions(
            run, scored_df.select("row_no", "polarity", predicted, "probability")
        )
    return run


def classify_with_tfidf(
    spark: SparkSession, model: str, posts: str, output: str
) -> Run:
    """Score posts with a saved TF-IDF classifier (Naive Bayes or random forest)."""
    classifier = TfIdfClassifier.load(spark, model)
    with publish(spark, output) as run:
        posts_df = inputs.read_posts_repartitioned(spark, posts, aside=run)
        scored_df = classifier.classify(posts_df.select("row_no", "polarity", "tweet"))
        write_predictions(run, scored_df.drop("tweet"))
    return run


def classify_archived_posts(
    spark: SparkSession,
    model: str,
    archives: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> Run:
    """Score the test files in zip archives by word presence, and write reports and a CSV export."""
    classifier = WordBayes.load(spark, model)
    with publish(spark, output) as run:
        posts_df = ingest_archives(
            run, inputs.read_archives(spark, archives), TEST_MEMBER_PREFIX
        )
        predictions_df = write_predictions(
            run, classifier.classify(posts_df, LINE_KEY, threshold)
        )
        write_evaluation_reports(run, predictions_df)
        run.write_csv("export", predictions_df.drop(*LINE_KEY))
    return run
