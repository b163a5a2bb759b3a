"""Queries on the zip archives of labeled posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.jobs.loading import load_archives
from moodmill.plans.data_folder import table
from moodmill.sources.archives import (
    LINE_KEY,
    REJECTED,
    summarize_archives,
    select_valid_posts,
    unpack,
)
from moodmill.sources.inputs import read_archives
from moodmill.storage.folders import create_scratch_folder


def _read_archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpack(read_archives(spark, table(data_dir, "post_archives")))


def load_archived_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of all archived CSV files as typed posts."""
    run = load_archives(
        spark, table(data_dir, "post_archives"), create_scratch_folder(spark)
    )
    return select_valid_posts(run.tables["entries"])


def audit_post_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive is readable and how many of its lines are valid."""
    return summarize_archives(_read_archive_entries(spark, data_dir))


def rejected_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines and their source locations so they can be fixed upstream."""
    return (
        _read_archive_entries(spark, data_dir)
        .filter(col("status") == REJECTED)
        .select(*LINE_KEY, "line")
    )
