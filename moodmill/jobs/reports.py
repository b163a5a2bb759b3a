"""Jobs that aggregate raw lines, or the tables loaded from them, into a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if

from moodmill.operators.ratings import count_by_rating, get_lowest_rated
from moodmill.operators.vocabulary import count_raw_words
from moodmill.operators.weather import DAILY_MINIMUM, min_temperature_per_station
from moodmill.sources import inputs
from moodmill.storage.runs import Run, publish


def _filter_valid_rows(run: Run, parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows and count the rest as ``rejected`` in the run summary."""
    return run.watch(parsed_df, rejected=count_if(~col("valid"))).filter("valid")


def count_words(spark: SparkSession, books: str, output: str) -> Run:
    """Write the word counts of the books, sorted by ascending frequency."""
    counts_df = count_raw_words(inputs.read_lines(spark, books))
    with publish(spark, output) as run:
        run.write_table("words", counts_df.orderBy("n", "word"), words=count("*"))
    return run


def count_ratings(spark: SparkSession, ratings: str, output: str) -> Run:
    """Write a histogram of the ratings, sorted by ascending rating."""
    with publish(spark, output) as run:
        counts_df = count_by_rating(
            _filter_valid_rows(run, inputs.read_ratings(spark, ratings))
        )
        run.write_table("histogram", counts_df.orderBy("rating"), ratings=F.sum("n"))
    return run


def list_lowest_rated(
    spark: SparkSession, ratings: str, titles: str, output: str, size: int = 10
) -> Run:
    """Write the `size` movies with the lowest mean rating, ranked and with their titles."""
    with publish(spark, output) as run:
        valid_df = _filter_valid_rows(run, inputs.read_ratings(spark, ratings))
        lowest_rated_df = get_lowest_rated(
            valid_df, inputs.read_titles(spark, titles), size
        )
        run.write_table("movies", lowest_rated_df.orderBy("place").limit(size))
    return run


def find_min_temperatures(spark: SparkSession, readings: str, output: str) -> Run:
    """Write each station's minimum temperature as a table and as tab-separated ``lines``.

    Raw lines without the daily minimum marker are filtered out before parsing, so they never
    count as rejected.
    """
    with publish(spark, output) as run:
        valid_df = _filter_valid_rows(
            run, inputs.read_readings(spark, readings, holding=DAILY_MINIMUM)
        )
        stations_df = run.write_table(
            "stations", min_temperature_per_station(valid_df), stations=count("*")
        )
        stations_df.select(concat_ws("\t", "station_id", "shown")).write.text(
            run.path("lines")
        )
    return run
