"""Queries that score posts with a model trained on the labelled posts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.polarity import predict_polarity
from moodmill.jobs import scoring, training
from moodmill.models.word_bayes import WordBayes
from moodmill.operators.cleaning import with_tokens
from moodmill.operators.profiles import confidence_quantiles, profile_authors
from moodmill.plans import sql_parts
from moodmill.plans.data_folder import (
    read_test_posts,
    fit_hashed_model,
    labeled_posts,
    fit_and_save_hashed_model,
    fit_and_save_word_model,
    table,
    get_training_paths,
)
from moodmill.storage.folders import create_scratch_folder


def classify_test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test posts with the saved hashed model; low-confidence predictions are neutral."""
    model_path = fit_and_save_hashed_model(spark, data_dir)
    posts_path = table(data_dir, "test_posts")
    work_dir = create_scratch_folder(spark)
    run = scoring.classify_test_posts(
        spark, model_path, posts_path, f"{work_dir}/output", f"{work_dir}/collection"
    )
    return run.tables["predictions"]


CLASSIFIED_TEST_POSTS_SQL = f"""
SELECT row_no, polarity, tweet_id, created_at, screen_name, tweet, predicted, probability
FROM {sql_parts.classified("test_posts")}
"""


def classify_test_posts_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test posts with the hashed model, using IDF-weighted features."""
    model_path = create_scratch_folder(spark)
    posts_path = table(data_dir, "test_posts")
    training.train_hashed_model_with_idf(
        spark, *get_training_paths(data_dir), model_path
    )
    run = scoring.classify_with_idf(
        spark, model_path, model_path, posts_path, create_scratch_folder(spark)
    )
    return run.tables["predictions"]


IDF_PREDICTIONS_SQL = f"""
SELECT row_no, polarity, best AS predicted, probability
FROM {sql_parts.hashed_scores("test_posts", by_idf=True)}
"""


def _predict_with_tfidf(
    spark: SparkSession, data_dir: str, train: Callable, **settings
) -> DataFrame:
    model_path = create_scratch_folder(spark)
    posts_path = table(data_dir, "test_posts")
    train(
        spark, *get_training_paths(data_dir), model_path, holdout_fraction=0, **settings
    )
    run = scoring.classify_with_tfidf(
        spark, model_path, posts_path, create_scratch_folder(spark)
    )
    return run.tables["predictions"]


def classify_with_tfidf_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test posts with a saved TF-IDF Naive Bayes model trained on all labelled posts."""
    return _predict_with_tfidf(spark, data_dir, training.train_tfidf_bayes)


def classify_with_tfidf_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test posts with a saved 200-tree random forest trained on all labelled posts."""
    return _predict_with_tfidf(
        spark, data_dir, training.train_tfidf_forest, max_training_rows=0
    )


def classify_archived_test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify archived test posts with the saved word presence model."""
    model_path = fit_and_save_word_model(spark, data_dir)
    archives_path = table(data_dir, "post_archives")
    run = scoring.classify_archived_posts(
        spark, model_path, archives_path, create_scratch_folder(spark)
    )
    return run.tables["predictions"].drop("created_at", "search_query", "screen_name")


def hashed_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed model's raw class scores and most likely class for each test post."""
    scored_df = fit_hashed_model(spark, data_dir).score_classes(
        read_test_posts(spark, data_dir)
    )
    return scored_df.select(
        "row_no", "log_score_0", "log_score_4", "best", "probability"
    )


HASHED_SCORES_SQL = f"""
SELECT row_no, log_score_0, log_score_4, best, probability
FROM {sql_parts.hashed_scores("test_posts")}
"""


def vocabulary_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test posts by word counts over the full vocabulary, avoiding hash collisions."""
    model = WordBayes.load(spark, fit_and_save_word_model(spark, data_dir))
    tokenized_df = with_tokens(read_test_posts(spark, data_dir), model.stop_words)
    return model.score_counts(tokenized_df, ["row_no"])


VOCABULARY_SCORES_SQL = f"""
SELECT row_no, best, probability FROM {sql_parts.vocabulary_scores("test_posts")}
"""


def sentiment_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's predicted sentiment and most frequent word across all labelled posts."""
    model = fit_hashed_model(spark, data_dir)
    scored_df = model.score_tokens(
        with_tokens(labeled_posts(spark, data_dir), model.stop_words)
    )
    return profile_authors(scored_df.withColumn("predicted", predict_polarity()))


AUTHOR_SENTIMENT_SQL = f"""
WITH uses AS (SELECT screen_name, unnest(tokens) AS word
              FROM {sql_parts.tokenized("labeled_posts")}),
favourites AS (
    SELECT screen_name, word AS top_word FROM uses GROUP BY screen_name, word
    QUALIFY row_number() OVER (PARTITION BY screen_name ORDER BY count(*) DESC, word) = 1)
SELECT screen_name, count(*) AS n_posts, {sql_parts.SENTIMENT_COUNTS},
       avg(probability) AS mean_probability, top_word
FROM {sql_parts.classified("labeled_posts")} LEFT JOIN favourites USING (screen_name)
WHERE screen_name IS NOT NULL GROUP BY screen_name, top_word
"""


def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed model's confidence quantiles on labelled posts, for threshold tuning."""
    return confidence_quantiles(
        fit_hashed_model(spark, data_dir).score(labeled_posts(spark, data_dir))
    )
