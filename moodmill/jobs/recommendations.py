"""Jobs that train, refresh, apply and evaluate the movie recommender."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, sqrt, when

from moodmill.jobs.loading import write_ratings
from moodmill.models.factors import FactorModel, FactorSettings
from moodmill.models.recommend import recommend_for_everyone, recommend_for_user
from moodmill.operators.ratings import get_user_history
from moodmill.operators.rows import create_small_dataframe
from moodmill.operators.sampling import DEFAULT_SEED, split_random
from moodmill.sources import inputs
from moodmill.sources.delimited import RATING_COLUMNS, select_valid_ratings
from moodmill.storage.runs import Run, publish


def train_factors(
    spark: SparkSession, ratings: str, output: str, seed: int = DEFAULT_SEED
) -> Run:
    """Fit latent factors for every user and movie, and save them keyed by the original ids."""
    with publish(spark, output) as run:
        FactorModel.fit(write_ratings(run, ratings), run, FactorSettings(seed=seed))
    return run


def refresh_factors(
    spark: SparkSession, model: str, earlier_ratings: str, new_ratings: str, output: str
) -> Run:
    """Update the factors of the users in a new ratings file without retraining.

    Movie factors stay fixed, and ratings of unknown movies are counted but not used. If a file
    name also appears in the earlier ratings, only the new file is used.
    """
    factor_model = FactorModel.load(spark, model)
    with publish(spark, output) as run:
        new_df = write_ratings(run, new_ratings)
        prior_df = inputs.read_ratings(spark, earlier_ratings)
        prior_df = prior_df.join(
            new_df.select("file_name").distinct(), "file_name", "left_anti"
        )
        factor_model.refreshed(
            select_valid_ratings(prior_df), new_df.select(*RATING_COLUMNS), run
        )
    return run


def recommend_from_factors(
    spark: SparkSession, model: str, titles: str, output: str, size: int = 10
) -> Run:
    """Write each user's top movie recommendations with titles, using a saved factor model."""
    factor_model = FactorModel.load(spark, model)
    titles_df = inputs.read_titles(spark, titles)
    with publish(spark, output) as run:
        run.write_table(
            "recommendations", recommend_for_everyone(factor_model, titles_df, size)
        )
    return run


def recommend_to_user(
    spark: SparkSession,
    user_id: int,
    ratings: str,
    titles: str,
    output: str,
    size: int = 10,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Train on all ratings, then write one user's history and top recommendations with titles."""
    titles_df = inputs.read_titles(spark, titles)
    with publish(spark, output) as run:
        valid_df = write_ratings(run, ratings)
        run.write_table(
            "history",
            get_user_history(valid_df, titles_df, user_id),
            rated_by_user=count("*"),
        )
        if not run.summary["rated_by_user"]:
            raise ValueError(f"user {user_id} has no valid rating in {ratings}")
        model = FactorModel.fit(valid_df, run, FactorSettings(seed=seed))
        recommendations = recommend_for_user(model, titles_df, user_id, size)
        run.write_table("recommendations", recommendations.orderBy("place").limit(size))
    return run


def recommend_to_everyone(
    spark: SparkSession,
    ratings: str,
    titles: str,
    output: str,
    size: int = 10,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Train on all ratings, then write each user's top movie recommendations with titles."""
    titles_df = inputs.read_titles(spark, titles)
    with publish(spark, output) as run:
        model = FactorModel.fit(
            write_ratings(run, ratings), run, FactorSettings(seed=seed)
        )
        run.write_table(
            "recommendations", recommend_for_everyone(model, titles_df, size)
        )
    return run


def evaluate_factors(
    spark: SparkSession,
    ratings: str,
    output: str,
    holdout_fraction: float = 0.3,
    seed: int = DEFAULT_SEED,
) -> Run:
    """Evaluate the recommender on held-out user-movie pairs against a training-mean baseline."""
    with publish(spark, output) as run:
        valid_df = write_ratings(run, ratings).select(*RATING_COLUMNS)
        split_df = split_random(
            valid_df, ["user_id", "movie_id"], holdout_fraction, seed
        )
        train_df = split_df.filter(~col("holdout")).drop("holdout")
        model = FactorModel.fit(train_df, run, FactorSettings(seed=seed))
        training_mean = train_df.agg(avg("rating")).first()[0]
        run.write_table(
            "predictions", model.predict(split_df), **_error_metrics(training_mean)
        )
        run.write_table("errors", _build_metrics_table(run, training_mean))
    return run


def _error_metrics(training_mean: float | None) -> dict[str, Column]:
    """Build per-split aggregates: RMSE over scored rows, plus total and unscored row counts."""
    holdout = col("holdout")
    scored = col("predicted").isNotNull()
    metrics = {}
    for split, in_split in (("training", ~holdout), ("holdout", holdout)):
        metrics[f"{split}_ratings"] = count_if(in_split)
        metrics[f"unscored_{split}"] = count_if(in_split & ~scored)
        for name, prediction in (
            ("rmse", col("predicted")),
            ("rmse_of_mean", lit(training_mean)),
        ):
            squared_error = when(
                in_split & scored, F.pow(col("rating") - prediction, 2)
            )
            metrics[f"{split}_{name}"] = sqrt(avg(squared_error))
    return metrics


def _build_metrics_table(run: Run, training_mean: float | None) -> DataFrame:
    """Build a table with one row per split from the `_error_metrics` in the run summary."""
    splits = ("training", "holdout")

    def get_split_values(key_template: str) -> list:
        return [run.summary[key_template.format(split)] for split in splits]

    schema = (
        "subset string, n_ratings bigint, n_unscored bigint, training_mean double, "
        "model_rmse double, baseline_rmse double"
    )
    counts = get_split_values("{}_ratings"), get_split_values("unscored_{}")
    errors = get_split_values("{}_rmse"), get_split_values("{}_rmse_of_mean")
    return create_small_dataframe(
        run.spark, schema, [splits, *counts, [training_mean] * 2, *errors]
    )
