"""Queries that train sentiment models and return their predictions, metrics or parameters."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs import training
from moodmill.models.hashed_bayes import read_model_parameters
from moodmill.models.word_bayes import WordBayes
from moodmill.plans.data_folder import (
    fit_and_save_hashed_model,
    fit_and_save_word_model,
    table,
    get_training_paths,
)
from moodmill.plans.sql_parts import CLASS_BUCKETS, CLASS_SIZES, CLASS_WORDS
from moodmill.storage.folders import create_scratch_folder
from moodmill.storage.runs import get_latest_run


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the hashed model on about 70% of the posts and return holdout predictions."""
    run = training.train_hashed_model(
        spark, *get_training_paths(data_dir), create_scratch_folder(spark)
    )
    return run.tables["predictions"]


def tune_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the hashed model with five-fold cross-validation over four smoothing values.

    Return the accuracy on each fold and the selected value.
    """
    run = training.tune_hashed_model(
        spark, *get_training_paths(data_dir), create_scratch_folder(spark)
    )
    return run.tables["trials"]


def train_presence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the word presence model on half the archived posts and return holdout predictions."""
    input_paths = table(data_dir, "post_archives"), table(data_dir, "stop_words")
    run = training.train_word_model_on_archives(
        spark, *input_paths, create_scratch_folder(spark)
    )
    return run.tables["predictions"]


def train_tfidf_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train Naive Bayes on TF-IDF vectors and return predictions on a 25% holdout."""
    run = training.train_tfidf_bayes(
        spark, *get_training_paths(data_dir), create_scratch_folder(spark)
    )
    return run.tables["predictions"]


def train_tfidf_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 200-tree random forest on TF-IDF vectors and return predictions on a 20% holdout."""
    run = training.train_tfidf_forest(
        spark, *get_training_paths(data_dir), create_scratch_folder(spark)
    )
    return run.tables["predictions"]


def hashed_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the hashed model on all labelled posts, then reload its parameters."""
    return read_model_parameters(
        get_latest_run(spark, fit_and_save_hashed_model(spark, data_dir))
    )


HASHED_PARAMETERS_SQL = f"""
WITH model AS MATERIALIZED {CLASS_BUCKETS}
SELECT polarity, bucket, coalesce(model.n, 0) AS n, ln((size + 1) / (total + 2)) AS log_prior,
       ln((coalesce(model.n, 0) + 1)
          / (sum(coalesce(model.n, 0)) OVER (PARTITION BY polarity) + 262144)) AS log_likelihood
FROM (SELECT DISTINCT bucket FROM model) JOIN {CLASS_SIZES} ON true
LEFT JOIN model USING (polarity, bucket)
"""


def update_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the saved hashed model with the archived training posts and return its parameters."""
    model_path = fit_and_save_hashed_model(spark, data_dir)
    run = training.update_hashed_model(
        spark, model_path, table(data_dir, "post_archives")
    )
    return read_model_parameters(run)


def presence_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters of the word presence model trained on all labelled posts."""
    return WordBayes.load(
        spark, fit_and_save_word_model(spark, data_dir)
    ).presence_parameters()


PRESENCE_PARAMETERS_SQL = f"""
SELECT polarity, word, n_posts, (n_posts + 0.5) / (size + 1) AS p_present,
       (size + 0.5) / (total + 1) AS prior
FROM {CLASS_WORDS}
"""


def most_telling_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most informative words for each sentiment class."""
    return WordBayes.load(
        spark, fit_and_save_word_model(spark, data_dir)
    ).telling_words(50)


INFORMATIVE_WORDS_SQL = f"""
WITH model AS MATERIALIZED ({PRESENCE_PARAMETERS_SQL})
SELECT own.polarity,
       (row_number() OVER (PARTITION BY own.polarity
            ORDER BY (2 * own.n_posts + 1) / (2 * other.n_posts + 1) DESC, own.word))::INT AS place,
       own.word, own.n_posts, other.n_posts AS n_other, own.p_present / other.p_present AS ratio
FROM model AS own JOIN model AS other ON own.word = other.word AND own.polarity <> other.polarity
QUALIFY place <= 50
"""
