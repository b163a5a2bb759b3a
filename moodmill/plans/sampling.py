"""Queries that sample and split the labelled posts. Results are deterministic across runs."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs.preparation import split_posts
from moodmill.operators.sampling import sample_exact, samples_by_size
from moodmill.plans.data_folder import table
from moodmill.sources.inputs import read_posts
from moodmill.storage.folders import create_scratch_folder


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts(spark, table(data_dir, "labeled_posts")).select(
        "row_no", "polarity", "tweet"
    )


def _split(
    spark: SparkSession, data_dir: str, fraction: float, exact: bool
) -> DataFrame:
    posts_path = table(data_dir, "labeled_posts")
    run = split_posts(spark, posts_path, create_scratch_folder(spark), fraction, exact)
    return run.tables["posts"].select("row_no", "polarity", "holdout")


def sample_posts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random samples of approximately 2,000 and 20,000 posts."""
    return samples_by_size(_posts(spark, data_dir), ["row_no"], [2000, 20000])


def sample_posts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of exactly 10,000 posts."""
    return sample_exact(_posts(spark, data_dir), ["row_no"], 10000)


def split_posts_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts, assigning each to the holdout set with probability 0.3."""
    return _split(spark, data_dir, 0.3, exact=False)


def split_posts_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts, assigning exactly half to the holdout set."""
    return _split(spark, data_dir, 0.5, exact=True)
