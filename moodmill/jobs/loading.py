"""Jobs that ingest raw lines and archives into typed tables.

Each job reads and parses its input once and writes one table partitioned by ``status``, so a
single write puts valid rows and rejected lines in separate partitions.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from moodmill.operators.ordering import number_rows
from moodmill.sources import delimited, feed, inputs
from moodmill.sources.archives import (
    GOOD,
    LINE_KEY,
    REJECTED,
    UNREADABLE,
    summarize_archives,
    select_valid_posts,
    unpack,
)
from moodmill.storage.runs import Run, publish

log = logging.getLogger(__name__)


def _status_counts(*statuses: str) -> dict[str, Column]:
    return {status: count_if(col("status") == status) for status in statuses}


def write_parsed_rows(
    run: Run,
    table_name: str,
    parsed: DataFrame,
    typed_cols: Sequence[str],
    lineage_col: str,
) -> DataFrame:
    """Write `typed_cols` for valid rows and the raw line for invalid ones; return valid rows."""
    is_valid = col("valid")
    status_df = parsed.select(
        lineage_col,
        *(when(is_valid, col(column)).alias(column) for column in typed_cols),
        when(~is_valid, col("line")).alias("line"),
        when(is_valid, GOOD).otherwise(REJECTED).alias("status"),
    )
    stored_df = run.write_table(
        table_name, status_df, "status", **_status_counts(GOOD, REJECTED)
    )
    return filter_valid_rows(stored_df)


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the valid, typed rows of a table written by one of these jobs."""
    return df.filter(col("status") == GOOD).drop("line", "status")


def write_ratings(run: Run, path: str) -> DataFrame:
    """Write the rating lines at `path` to `run` as ``ratings`` and return the valid rows."""
    parsed = inputs.read_ratings(run.spark, path)
    return write_parsed_rows(
        run, "ratings", parsed, delimited.RATING_COLUMNS, "file_name"
    )


def ingest_archives(
    run: Run, archives: DataFrame, member_prefix: str = ""
) -> DataFrame:
    """Unpack `archives` into `run` as ``entries`` and return the valid posts."""
    counts = _status_counts(GOOD, REJECTED, UNREADABLE)
    entries = run.write_table(
        "entries", unpack(archives, member_prefix), "status", **counts
    )
    if run.summary[REJECTED] or run.summary[UNREADABLE]:
        log.info(
            "skipped %d bad lines and %d unreadable archives; see %s",
            run.summary[REJECTED],
            run.summary[UNREADABLE],
            run.path("entries"),
        )
    return select_valid_posts(entries)


def load_ratings(spark: SparkSession, ratings: str, output: str) -> Run:
    """Parse rating lines and quarantine invalid ones with their file name."""
    with publish(spark, output) as run:
        write_ratings(run, ratings)
    return run


def load_titles(spark: SparkSession, titles: str, output: str) -> Run:
    """Build the lookup table from movie id to title and quarantine invalid lines."""
    parsed = delimited.parse_titles(inputs.read_numbered_lines(spark, titles))
    with publish(spark, output) as run:
        valid_df = write_parsed_rows(
            run, "listings", parsed, ("movie_id", "title"), "line_no"
        )
        run.write_table(
            "titles", delimited.get_latest_titles(valid_df), titles=count("*")
        )
    return run


def load_readings(spark: SparkSession, readings: str, output: str) -> Run:
    """Parse weather station readings and quarantine invalid lines with their file name."""
    parsed = inputs.read_readings(spark, readings)
    with publish(spark, output) as run:
        write_parsed_rows(
            run, "readings", parsed, delimited.READING_COLUMNS, "file_name"
        )
    return run


def load_feed(spark: SparkSession, source: str, output: str) -> Run:
    """Flatten a feed's JSON posts and quarantine lines that are not posts."""
    parsed = feed.parse_collected_posts(inputs.read_arrivals(spark, source))
    with publish(spark, output) as run:
        write_parsed_rows(run, "posts", parsed, feed.FLAT_COLUMNS, "arrival_id")
    return run


def load_post_files(
    spark: SparkSession, posts: str, output: str, encoding: str = inputs.LATIN_1
) -> Run:
    """Parse uncompressed CSV files of labelled posts and quarantine invalid lines."""
    lines = inputs.read_numbered_lines(spark, posts, encoding).filter(col("line") != "")
    parsed = delimited.parse_labeled_posts(lines.withColumnRenamed("line_no", "row_no"))
    with publish(spark, output) as run:
        write_parsed_rows(run, "posts", parsed, delimited.POST_COLUMNS, "row_no")
    return run


def load_archives(spark: SparkSession, archives: str, output: str) -> Run:
    """Unpack zip archives of labelled posts, quarantining invalid lines and unreadable archives."""
    with publish(spark, output) as run:
        ingest_archives(run, inputs.read_archives(spark, archives))
    return run


def extract_posts(
    spark: SparkSession, archives: str, output: str, member_prefix: str
) -> Run:
    """Extract zip members matching `member_prefix` into a ``posts`` table for training or tests."""
    with publish(spark, output) as run:
        posts = ingest_archives(
            run, inputs.read_archives(spark, archives), member_prefix
        )
        numbered = number_rows(posts, LINE_KEY, "row_no")
        run.write_table("posts", numbered.select("row_no", *delimited.POST_COLUMNS))
    return run


def audit_archives(spark: SparkSession, archives: str, output: str) -> Run:
    """Report whether each archive is readable and how many valid lines it contains."""
    report = summarize_archives(unpack(inputs.read_archives(spark, archives)))
    with publish(spark, output) as run:
        run.write_table(
            "audit", report, archives=count("*"), readable=count_if("readable")
        )
    return run
