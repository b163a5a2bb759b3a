"""Exact top-k recommendations by factor dot product. Already rated movies are not excluded."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from moodmill.models.factors import MOVIE, USER, FactorModel, dot_product
from moodmill.operators.ordering import get_top_rows

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECOMMENDATIONS_SCHEMA = (
    "user_id bigint, place int, movie_id bigint, title string, score double"
)

# Keep each batch of scores small enough to stay in the CPU cache during top-k selection.
_SCORES_PER_BATCH = 100_000


def recommend_for_user(
    model: FactorModel, titles: DataFrame, user_id: int, k: int = 10
) -> DataFrame:
    """Return one user's top `k` movies with titles, breaking ties by ascending movie id."""
    user = model.side(USER).filter(col("user_id") == user_id).first()
    if user is None:
        raise ValueError(f"user {user_id} has no factors")
    score = dot_product(lit(user.user_factors), col("movie_factors"), model.rank)
    scored = model.side(MOVIE).select(
        lit(user_id).cast("bigint").alias("user_id"), "movie_id", score.alias("score")
    )
    ranked = get_top_rows(scored, [desc("score"), "movie_id"], k).join(
        titles, "movie_id", "left"
    )
    return ranked.select("place", "user_id", "movie_id", "title", "score")


def recommend_for_everyone(
    model: FactorModel,
    titles: DataFrame,
    k: int = 10,
    users_per_tile: int = 100_000,
    movies_per_tile: int = 100_000,
) -> DataFrame:
    """Return every user's top `k` movies with titles, breaking ties by ascending movie id.

    Users and movies are hash-partitioned into blocks of bounded size. Each tile (one user block by
    one movie block) emits only its top `k` per user, so the full cross join is never materialized.
    """
    parallelism = titles.sparkSession.sparkContext.defaultParallelism
    user_blocks = max(math.ceil(model.sizes[USER] / users_per_tile), 2 * parallelism)
    movie_blocks = max(math.ceil(model.sizes[MOVIE] / movies_per_tile), 1)
    block_counts = {USER: user_blocks, MOVIE: movie_blocks}
    keys = [f"{USER}_block", f"{MOVIE}_block"]

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        block_id = pmod(xxhash64(f"{side}_id"), block_counts[side]).cast("int")
        other_block_id = explode(sequence(lit(0), lit(block_counts[other_side] - 1)))
        tiled = df.select(
            "*",
            block_id.alias(f"{side}_block"),
            other_block_id.alias(f"{other_side}_block"),
        )
        return tiled.repartition(
            math.ceil(user_blocks * movie_blocks / 2), *keys
        ).groupBy(*keys)

    def rank_movies(users: pa.Table, movies: pa.Table) -> pa.Table:
        return _rank_tile(users, movies, k)

    titled_movies = model.side(MOVIE).join(titles, "movie_id", "left")
    cogrouped = group_by_tile(model.side(USER), USER, MOVIE).cogroup(
        group_by_tile(titled_movies, MOVIE, USER)
    )
    ranked = cogrouped.applyInArrow(rank_movies, _RECOMMENDATIONS_SCHEMA)
    if movie_blocks == 1:
        return ranked
    user_window = Window.partitionBy("user_id").orderBy(desc("score"), "movie_id")
    return ranked.withColumn("place", row_number().over(user_window)).filter(
        col("place") <= k
    )


def _to_matrix(factors: pa.ChunkedArray) -> np.ndarray:
    return (
        factors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(factors), -1)
    )


def _rank_tile(users: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    movies = movies.sort_by("movie_id")
    k = min(k, len(movies))
    indices = np.zeros(0, dtype=int)
    scores = np.zeros(0)
    if k and len(users):
        factors = _to_matrix(users["user_factors"]), _to_matrix(movies["movie_factors"])
        batches = _top_k_dot_products(*factors, k)
        indices, scores = (np.concatenate(parts).ravel() for parts in zip(*batches))
    return pa.table(
        {
            "user_id": np.repeat(users["user_id"].to_numpy(), k),
            "place": np.tile(np.arange(1, k + 1, dtype=np.int32), len(users)),
            "movie_id": movies["movie_id"].take(indices),
            "title": movies["title"].take(indices),
            "score": scores,
        }
    )


def _top_k_dot_products(
    user_factors: np.ndarray, movie_factors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the top `k` movie indices and scores for each batch of users, highest score first."""
    batch_size = max(1, _SCORES_PER_BATCH // len(movie_factors))
    for start in range(0, len(user_factors), batch_size):
        scores = user_factors[start : start + batch_size] @ movie_factors.T
        rows = np.arange(len(scores))
        top_indices = np.empty((len(scores), k), dtype=int)
        top_scores = np.empty((len(scores), k))
        for i in range(k):
            top_indices[:, i] = scores.argmax(axis=1)
            top_scores[:, i] = scores[rows, top_indices[:, i]]
            scores[rows, top_indices[:, i]] = -np.inf
        yield top_indices, top_scores
