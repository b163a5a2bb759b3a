"""Queries on movie ratings: tables, reports and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodmill.jobs import loading, recommendations, reports
from moodmill.models.factors import FactorModel
from moodmill.operators.ratings import (
    find_most_active_user,
    get_user_history,
    compute_movie_averages,
)
from moodmill.plans.data_folder import table
from moodmill.plans.sql_parts import PLAIN_DECIMAL, WHITE_SPACE
from moodmill.sources import inputs
from moodmill.sources.delimited import RATING_COLUMNS, select_valid_ratings
from moodmill.storage.folders import create_scratch_folder
from moodmill.storage.runs import publish


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return table(data_dir, "rating_lines"), table(data_dir, "title_lines")


def _ratings(spark: SparkSession, data_dir: str, holding: str = "") -> DataFrame:
    return select_valid_ratings(
        inputs.read_ratings(spark, table(data_dir, "rating_lines"), holding)
    )


def _read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_titles(spark, table(data_dir, "title_lines"))


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid rating lines into a typed table."""
    run = loading.load_ratings(
        spark, table(data_dir, "rating_lines"), create_scratch_folder(spark)
    )
    return loading.filter_valid_rows(run.tables["ratings"]).drop("file_name")


VALID_RATINGS_SQL = f"""
SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
       try_cast(f[3] AS DOUBLE) AS rating
FROM (SELECT regexp_extract_all(line, '[^{WHITE_SPACE}]+') AS f FROM rating_lines)
WHERE regexp_full_match(f[1] || f[2], '[0-9]+') AND regexp_full_match(f[3], '{PLAIN_DECIMAL}')
  AND user_id IS NOT NULL AND movie_id IS NOT NULL
"""


def load_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup table that maps movie ids to titles."""
    run = loading.load_titles(
        spark, table(data_dir, "title_lines"), create_scratch_folder(spark)
    )
    return run.tables["titles"]


MOVIE_TITLES_SQL = """
SELECT try_cast(trim(f[1]) AS BIGINT) AS movie_id, arg_max(f[2], line_no) AS title
FROM (SELECT line_no, string_split(regexp_replace(line, '[^[:ascii:]]', '', 'g'), '|') AS f
      FROM title_lines)
WHERE len(f) >= 2 AND regexp_full_match(f[1], ' *[0-9]+ *') AND movie_id IS NOT NULL
GROUP BY movie_id
"""


def ratings_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value."""
    run = reports.count_ratings(
        spark, table(data_dir, "rating_lines"), create_scratch_folder(spark)
    )
    return run.tables["histogram"]


RATINGS_HISTOGRAM_SQL = (
    f"SELECT rating, count(*) AS n FROM ({VALID_RATINGS_SQL}) GROUP BY rating"
)


def movie_average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, average rating and rating count for each rated movie."""
    return compute_movie_averages(
        _ratings(spark, data_dir), _read_titles(spark, data_dir)
    )


MOVIE_AVERAGES_SQL = f"""
SELECT movie_id, title, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM ({VALID_RATINGS_SQL}) LEFT JOIN ({MOVIE_TITLES_SQL}) USING (movie_id) GROUP BY ALL
"""


def lowest_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movies with the lowest average rating."""
    run = reports.list_lowest_rated(
        spark, *_get_input_paths(data_dir), create_scratch_folder(spark)
    )
    return run.tables["movies"]


LOWEST_RATED_SQL = f"""
SELECT (row_number() OVER (ORDER BY avg_rating, movie_id))::INT AS place, *
FROM ({MOVIE_AVERAGES_SQL}) QUALIFY place <= 10
"""


def user_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating history of the user with the most ratings."""
    user_id = find_most_active_user(_ratings(spark, data_dir))
    # Pre-filter on the user id as a substring to avoid re-parsing lines that cannot match.
    candidates = _ratings(spark, data_dir, holding=str(user_id))
    return get_user_history(candidates, _read_titles(spark, data_dir), user_id)


USER_HISTORY_SQL = f"""
WITH ratings AS ({VALID_RATINGS_SQL})
SELECT user_id, movie_id, title, rating FROM ratings LEFT JOIN ({MOVIE_TITLES_SQL}) USING (movie_id)
WHERE user_id = (SELECT user_id FROM ratings GROUP BY ALL ORDER BY count(*) DESC, user_id LIMIT 1)
"""


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an ALS model and return the ten latent factors for each user and movie."""
    ratings_path = table(data_dir, "rating_lines")
    run = recommendations.train_factors(
        spark, ratings_path, create_scratch_folder(spark)
    )
    return run.tables["factors"].select("side", "id", "n_ratings", "factors")


def recommend_movies_for_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies for the user with the most ratings."""
    ratings_path, titles_path = _get_input_paths(data_dir)
    load_run = loading.load_ratings(spark, ratings_path, create_scratch_folder(spark))
    user_id = find_most_active_user(
        loading.filter_valid_rows(load_run.tables["ratings"])
    )
    run = recommendations.recommend_to_user(
        spark,
        user_id,
        load_run.path("ratings"),
        titles_path,
        create_scratch_folder(spark),
    )
    return run.tables["recommendations"]


def recommend_movies_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies for each user."""
    run = recommendations.recommend_to_everyone(
        spark, *_get_input_paths(data_dir), create_scratch_folder(spark)
    )
    return run.tables["recommendations"]


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every rating using a model trained on about 70% of the user-movie pairs."""
    ratings_path = table(data_dir, "rating_lines")
    run = recommendations.evaluate_factors(
        spark, ratings_path, create_scratch_folder(spark)
    )
    return run.tables["predictions"].select(*RATING_COLUMNS, "holdout", "predicted")


def als_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for `als_holdout_predictions` and for a training-mean baseline."""
    ratings_path = table(data_dir, "rating_lines")
    return recommendations.evaluate_factors(
        spark, ratings_path, create_scratch_folder(spark)
    ).tables["errors"]


def refresh_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all but the latest ratings file, then incrementally update the factors with it."""
    model_path = create_scratch_folder(spark)
    with publish(spark, model_path) as run:
        ratings = loading.write_ratings(run, table(data_dir, "rating_lines"))
        is_new = col("file_name").eqNullSafe(ratings.agg(F.max("file_name")).first()[0])
        FactorModel.fit(ratings.filter(~is_new), run)
    saved_model = FactorModel.load(spark, model_path)
    with publish(spark, model_path) as run:
        refreshed_model = saved_model.refreshed(
            ratings.filter(~is_new), ratings.filter(is_new), run
        )
    return refreshed_model.table.select(
        "side", "id", "n_ratings", "refreshed", "factors"
    )
