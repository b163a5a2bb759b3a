"""User and movie latent factors, fitted by alternating least squares (ALS) on explicit ratings.

An id's normal equations are sums over its ratings, so tasks pre-aggregate and shuffle only partial
sums. No task needs all the ratings of a popular movie, 64-bit ids are supported, and the same
algorithm runs at any data size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from moodmill.operators.joins import fits_broadcast, join_lookup
from moodmill.operators.rows import stack
from moodmill.storage.runs import Run, get_latest_run, materialize, create_scratch_run

USER = "user"
MOVIE = "movie"
SIDES = (USER, MOVIE)

_SCHEMA = "side string, id bigint, n_ratings bigint, factors array<float>"

# An id is a hot key when its rating count exceeds this fraction of the average partition size.
_HOT_KEY_FRACTION = 0.1


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. `regularization` is scaled by each id's rating count."""

    rank: int = 10
    iterations: int = 6
    regularization: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class Census:
    """Rating counts per id, plus each side's cardinality and hot keys.

    `members` has the columns ``side``, ``id`` and ``n_ratings``. A side has at most ten hot keys
    per shuffle partition.
    """

    members: DataFrame
    sizes: dict[str, int]
    hot_ids: dict[str, list[int]]

    @classmethod
    def take(cls, ratings: DataFrame) -> "Census":
        scratch = create_scratch_run(ratings.sparkSession)
        ids = stack(
            ratings, [{"side": lit(side), "id": col(f"{side}_id")} for side in SIDES]
        )
        id_counts = ids.groupBy("side", "id").agg(count("*").alias("n_ratings"))
        total = zeroifnull(F.sum("n_ratings")) / len(SIDES)
        id_counts = scratch.write_table(
            "members", id_counts, ratings=total, **_side_counts()
        )
        partition_size = scratch.summary["ratings"] / _get_shuffle_partitions(
            ratings.sparkSession
        )
        hot_keys = id_counts.filter(
            col("n_ratings") > _HOT_KEY_FRACTION * partition_size
        ).collect()
        return cls(
            id_counts,
            {side: scratch.summary[f"{side}s"] for side in SIDES},
            {
                side: sorted(row.id for row in hot_keys if row.side == side)
                for side in SIDES
            },
        )

    def is_hot(self, side: str) -> Column:
        """Return a predicate matching rows whose `side` id is a hot key."""
        return expr(f"{side}_id IN ({', '.join(map(str, self.hot_ids[side] or [0]))})")

    def lay_out(self, ratings: DataFrame, side: str) -> DataFrame:
        """Repartition `ratings` by the `side` id, salting hot keys to reduce skew."""
        salt = when(self.is_hot(side), col(f"{_other_side(side)}_id"))
        return ratings.repartition(
            _get_shuffle_partitions(ratings.sparkSession), f"{side}_id", salt
        )


@dataclass(frozen=True)
class FactorModel:
    """An ALS model over users and movies.

    `table` has the columns ``side``, ``id``, ``n_ratings`` and ``factors``. `sizes` holds the
    number of ids per side.
    """

    table: DataFrame
    sizes: dict[str, int]
    rank: int
    regularization: float = FactorSettings.regularization

    @classmethod
    def fit(
        cls, ratings: DataFrame, run: Run, settings: FactorSettings = FactorSettings()
    ) -> "FactorModel":
        """Fit the model and save it to `run` as ``factors``. Scans `ratings` three times."""
        stats = Census.take(ratings)
        solver = _FactorSolver(settings.rank, settings.regularization)
        ratings = ratings.select("user_id", "movie_id", "rating")
        partitioned = {
            side: materialize(
                stats.lay_out(ratings, side).sortWithinPartitions(*_sort_columns(side))
            )
            for side in SIDES
        }
        hashes = [
            xxhash64("id", lit(settings.seed), lit(i)) for i in range(settings.rank)
        ]
        initial = array(
            *((pmod(h, 1000) + 1) / 1000 / settings.rank**0.5 for h in hashes)
        )
        latest = {
            USER: stats.members.withColumn("factors", initial.cast("array<float>"))
        }
        for side in (MOVIE, USER) * settings.iterations:
            fixed = _select_factors(latest[_other_side(side)], _other_side(side))
            joined = _join_fixed_factors(
                partitioned[side], fixed, side, stats, settings.rank
            )
            latest[side] = materialize(solver.solve(joined, side))
        factors = latest[USER].unionByName(latest[MOVIE])
        return cls._save(run, factors, settings.rank, settings.regularization)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "FactorModel":
        """Load the latest model published at `location`."""
        run = get_latest_run(spark, location, "recommender")
        sizes = {side: run.summary[f"{side}s"] for side in SIDES}
        return cls(run.read_table("factors", _SCHEMA), sizes, **run.read_json("model"))

    @classmethod
    def _save(
        cls, run: Run, factors: DataFrame, rank: int, regularization: float
    ) -> "FactorModel":
        table = run.write_table(
            "factors", factors, partition_by="side", **_side_counts()
        )
        run.write_json("model", {"rank": rank, "regularization": regularization})
        return cls(
            table,
            {side: run.summary[f"{side}s"] for side in SIDES},
            rank,
            regularization,
        )

    def refreshed(self, history: DataFrame, new: DataFrame, run: Run) -> "FactorModel":
        """Recompute factors for users who rated a known movie in `new`, and save to `run`.

        This is idempotent: factors are fitted on all the user's ratings of known movies in
        `history` and `new`, regardless of previous values. Updated rows are flagged ``refreshed``.
        """
        movies = self.side(MOVIE).withColumnRenamed("movie_factors", "fixed")
        n_bytes = _estimate_factor_bytes(self.sizes[MOVIE], self.rank)
        has_factors = col("fixed").isNotNull()
        counts = {
            "new_ratings": count("*"),
            "of_unknown_movies": count_if(~has_factors),
        }
        scratch = create_scratch_run(run.spark)
        new = scratch.write_table(
            "new", join_lookup(new, movies, "movie_id", n_bytes), **counts
        )
        run.summary.update(scratch.summary)
        users = materialize(new.filter(has_factors).select("user_id").distinct())

        user_history = history.join(users, "user_id", "left_semi")
        joined = join_lookup(
            user_history, movies, "movie_id", n_bytes, costly=True
        ).unionByName(new)
        updated = _FactorSolver(self.rank, self.regularization).solve(
            joined.filter(has_factors), USER
        )
        is_updated = (col("side") == USER) & (col("id") == col("user_id"))
        unchanged = self.table.join(users, is_updated, "left_anti").withColumn(
            "refreshed", lit(False)
        )
        factors = unchanged.unionByName(updated.withColumn("refreshed", lit(True)))
        return self._save(run, factors, self.rank, self.regularization)

    def side(self, side: str) -> DataFrame:
        """Return one side's factors as ``<side>_id`` and ``<side>_factors``."""
        return _select_factors(self.table, side)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a ``predicted`` rating to each user-movie pair, or null if either has no factors."""
        for side in SIDES:
            n_bytes = _estimate_factor_bytes(self.sizes[side], self.rank)
            pairs = join_lookup(pairs, self.side(side), f"{side}_id", n_bytes)
        product = dot_product(col("user_factors"), col("movie_factors"), self.rank)
        return pairs.withColumn("predicted", product).drop(
            "user_factors", "movie_factors"
        )


def dot_product(left: Column, right: Column, rank: int) -> Column:
    """Compute the double-precision dot product of two arrays of length `rank`."""
    return sum(left[i].cast("double") * right[i] for i in range(rank))


def _other_side(side: str) -> str:
    return MOVIE if side == USER else USER


def _sort_columns(side: str) -> list[str]:
    """Return sort keys that make floating-point sums over the ratings bitwise reproducible."""
    return [f"{side}_id", f"{_other_side(side)}_id", "rating"]


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _side_counts() -> dict[str, Column]:
    return {f"{side}s": count_if(col("side") == side) for side in SIDES}


def _estimate_factor_bytes(n_ids: int, rank: int) -> int:
    return n_ids * (48 + 4 * rank)


def _select_factors(table: DataFrame, side: str) -> DataFrame:
    return table.filter(col("side") == side).select(
        col("id").alias(f"{side}_id"), col("factors").alias(f"{side}_factors")
    )


def _join_fixed_factors(
    ratings: DataFrame, fixed: DataFrame, side: str, stats: Census, rank: int
) -> DataFrame:
    """Join `ratings` to the other side's ``fixed`` factors, keeping them partitioned by `side`.

    If the factors are too large to broadcast, broadcast only hot keys and shuffle join the rest.
    """
    other_side = _other_side(side)
    join_key = f"{other_side}_id"
    fixed = fixed.withColumnRenamed(f"{other_side}_factors", "fixed")
    if fits_broadcast(
        ratings.sparkSession, _estimate_factor_bytes(stats.sizes[other_side], rank)
    ):
        return ratings.join(broadcast(fixed), join_key)
    is_hot = stats.is_hot(other_side)
    hot_rows = ratings.filter(is_hot).join(broadcast(fixed.filter(is_hot)), join_key)
    return hot_rows.unionByName(
        stats.lay_out(ratings.filter(~is_hot).join(fixed, join_key), side)
    )


class _FactorSolver:
    """Regularized least-squares solver for one side, given the other side's ``fixed`` factors."""

    def __init__(self, rank: int, regularization: float):
        rows, columns = np.triu_indices(rank)
        self._terms = [expr(f"double(fixed[{i}]) AS x{i}") for i in range(rank)]
        products = [f"sum(x{row} * x{column})" for row, column in zip(rows, columns)]
        products += [f"sum(x{i} * rating)" for i in range(rank)]
        self._sums = expr(f"array({', '.join(products)})").alias("sums")

        @arrow_udf("array<float>")
        def solve_normal_equations(sums: pa.Array, n_ratings: pa.Array) -> pa.Array:
            values = sums.flatten().to_numpy().reshape(len(sums), -1)
            gram = np.empty((len(sums), rank, rank))
            gram[:, rows, columns] = gram[:, columns, rows] = values[:, :-rank]
            gram += regularization * n_ratings.to_numpy()[:, None, None] * np.eye(rank)
            factors = (
                np.linalg.solve(gram, values[:, -rank:, None])
                .astype(np.float32)
                .ravel()
            )
            return pa.ListArray.from_arrays(np.arange(len(sums) + 1) * rank, factors)

        self._factors = solve_normal_equations("sums", "n_ratings").alias("factors")

    def solve(self, joined: DataFrame, side: str) -> DataFrame:
        return (
            joined.select(col(f"{side}_id").alias("id"), "rating", *self._terms)
            .groupBy("id")
            .agg(count("*").alias("n_ratings"), self._sums)
            .select(lit(side).alias("side"), "id", "n_ratings", self._factors)
        )
