"""Helpers for reading the tables in a data directory and training models on them."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.polarity import has_training_label
from moodmill.jobs.training import train_hashed_model, train_word_model
from moodmill.models.hashed_bayes import HashedBayes
from moodmill.operators.cleaning import with_tokens
from moodmill.sources import inputs
from moodmill.storage.folders import create_scratch_folder


def table(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table `name`."""
    return f"{data_dir}/{name}.parquet"


def get_training_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the labelled posts and the stop words."""
    return table(data_dir, "labeled_posts"), table(data_dir, "stop_words")


def labeled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training set."""
    return inputs.read_posts_repartitioned(spark, table(data_dir, "labeled_posts"))


def read_test_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the test set."""
    return inputs.read_posts_repartitioned(spark, table(data_dir, "test_posts"))


def stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the stop words."""
    return inputs.read_stop_words(spark, table(data_dir, "stop_words"))


def read_training_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the negative and positive training posts and add a ``tokens`` column."""
    training_posts = labeled_posts(spark, data_dir).filter(has_training_label())
    return with_tokens(training_posts, stop_words(spark, data_dir))


def fit_hashed_model(spark: SparkSession, data_dir: str) -> HashedBayes:
    """Train the hashed model on all labelled posts."""
    return HashedBayes.fit(labeled_posts(spark, data_dir), stop_words(spark, data_dir))


def fit_and_save_hashed_model(spark: SparkSession, data_dir: str) -> str:
    """Train and save the hashed model on all labelled posts, and return its path."""
    model_path = create_scratch_folder(spark)
    train_hashed_model(
        spark, *get_training_paths(data_dir), model_path, holdout_fraction=0
    )
    return model_path


def fit_and_save_word_model(spark: SparkSession, data_dir: str) -> str:
    """Train and save the word model on all labelled posts, and return its path."""
    model_path = create_scratch_folder(spark)
    train_word_model(spark, *get_training_paths(data_dir), model_path)
    return model_path
