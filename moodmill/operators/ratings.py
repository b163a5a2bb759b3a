"""Movie rating aggregations. Titles are joined after aggregating to one row per movie."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc

from moodmill.operators.joins import join_lookup
from moodmill.operators.ordering import get_top_rows


def count_by_rating(ratings: DataFrame) -> DataFrame:
    """Count the occurrences of each ``rating``."""
    return ratings.groupBy("rating").agg(count("*").alias("n"))


def _aggregate_by_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        avg("rating").alias("avg_rating"), count("*").alias("n_ratings")
    )


def compute_movie_averages(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the title, mean rating and rating count of each rated movie."""
    with_titles = _aggregate_by_movie(ratings).join(titles, "movie_id", "left")
    return with_titles.select("movie_id", "title", "avg_rating", "n_ratings")


def get_lowest_rated(
    ratings: DataFrame, titles: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the `limit` movies with the lowest mean rating, breaking ties by lowest id."""
    lowest_rated = get_top_rows(
        _aggregate_by_movie(ratings), ["avg_rating", "movie_id"], limit
    )
    with_titles = lowest_rated.join(titles, "movie_id", "left")
    return with_titles.select("place", "movie_id", "title", "avg_rating", "n_ratings")


def find_most_active_user(ratings: DataFrame) -> int | None:
    """Return the user with the most ratings (lowest id on ties), or None if `ratings` is empty."""
    top_user = (
        ratings.groupBy("user_id").count().orderBy(desc("count"), "user_id").first()
    )
    return top_user.user_id if top_user else None


def get_user_history(
    ratings: DataFrame, titles: DataFrame, user_id: int | None
) -> DataFrame:
    """Return all ratings by `user_id`, with movie titles."""
    with_titles = join_lookup(
        ratings.filter(col("user_id") == user_id), titles, "movie_id", costly=True
    )
    return with_titles.select("user_id", "movie_id", "title", "rating")
