"""Sharding of vectors into overlapping clusters of bounded size.

All vectors of the same dimension start in one shard. Oversized shards are split by k-means, fitted
on a bounded sample, until none remain. Vectors are centered on the shard mean and clustered by
direction, so even a dense group of near-duplicates splits evenly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from moodmill.llm.pruned_graph import normalize_vectors
from moodmill.llm.tables import cogroup_by_key, store

# Approximate number of vectors sampled from a shard to fit its clusters.
SAMPLE_VECTORS = 16_384

_MAX_CLUSTERS = 256
_KMEANS_ITERATIONS = 8
_VECTORS_PER_TASK = 16_384

# Scale of the noise that breaks ties between clusters, so that parallel vectors can be split too.
_TIE_BREAK_NOISE = 1e-9


def assign_shards(points_df: DataFrame, shard_size: int, overlap: int) -> DataFrame:
    """Return one row per ``point`` and assigned ``shard``, with its ``vector`` and ``is_home``.

    Each point has one home shard. When that shard is split, the point is assigned to the `overlap`
    nearest child shards, and the nearest becomes its home shard. When any of its other shards is
    split, it is assigned only to the nearest child shard.
    """
    initial_shard = array_size("vector").cast("bigint").alias("shard")
    members_df = points_df.select(
        "point", "vector", initial_shard, lit(True).alias("is_home")
    )
    while True:
        oversized = store(
            members_df.groupBy("shard").count().filter(col("count") > shard_size)
        )
        if not oversized.count:
            return members_df
        split_df = _split(
            members_df.join(oversized.lookup, "shard"), shard_size, overlap
        )
        members_df = store(
            members_df.join(oversized.lookup, "shard", "left_anti").unionByName(
                split_df
            )
        ).rows


def _split(members_df: DataFrame, shard_size: int, overlap: int) -> DataFrame:
    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("draw", "ascending"), ("point", "ascending")])
        replication_factor = np.where(sample["is_home"].to_numpy(), overlap, 1).mean()
        target_clusters = math.ceil(
            2 * sample["count"][0].as_py() * replication_factor / shard_size
        )
        n_clusters = max(min(target_clusters, _MAX_CLUSTERS), 2 * overlap + 2)
        centroids = _fit_spherical_kmeans(
            normalize_vectors(sample["vector"]), n_clusters
        )
        return sample.select(["shard", "count"])[:1].append_column(
            "centres", [[centroids.tobytes()]]
        )

    def assign_clusters(rows: pa.Table, model: pa.Table) -> pa.Table:
        rows = rows.sort_by("point")
        vectors = normalize_vectors(rows["vector"])
        centroids = np.frombuffer(model["centres"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        scores = (vectors - centroids[0]) @ centroids[1:].T
        scores += _TIE_BREAK_NOISE * np.random.default_rng(
            rows["point"][0].as_py()
        ).random(scores.shape)
        nearest = np.argsort(-scores, axis=1)[:, :overlap]
        was_home = rows["is_home"].to_numpy()
        row_indices, rank = np.nonzero(was_home[:, None] | (np.arange(overlap) == 0))
        assignments = rows.select(["point", "vector", "shard"]).take(row_indices)
        assignments = assignments.append_column(
            "is_home", [was_home[row_indices] & (rank == 0)]
        )
        return assignments.append_column("cluster", [nearest[row_indices, rank]])

    members_df = members_df.withColumn(
        "draw", pmod(xxhash64("point", "shard"), col("count"))
    )
    sample_by_shard = members_df.filter(col("draw") < SAMPLE_VECTORS).groupBy("shard")
    centroids_df = sample_by_shard.applyInArrow(
        fit_centroids, "shard bigint, count bigint, centres binary"
    )
    n_tiles = ceil(col("count") / _VECTORS_PER_TASK)
    centroids_df = centroids_df.withColumn(
        "tile", explode(sequence(lit(0), n_tiles - 1))
    )
    vector_type = members_df.schema["vector"].dataType.simpleString()
    schema = f"point bigint, vector {vector_type}, shard bigint, is_home boolean, cluster bigint"
    members_df = members_df.withColumn("tile", col("draw") % n_tiles)
    assignments_df = cogroup_by_key(
        members_df, centroids_df, "shard", "tile"
    ).applyInArrow(assign_clusters, schema)
    return assignments_df.withColumn("shard", xxhash64("shard", "cluster")).drop(
        "cluster"
    )


def _fit_spherical_kmeans(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit spherical k-means on centered `vectors`; return the mean, then the unit centroids."""
    mean = vectors.mean(axis=0)
    centered = vectors - mean
    sums = np.resize(centered, (n_clusters, centered.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), _TIE_BREAK_NOISE
        )
        nearest = (centered @ centroids.T).argmax(axis=1)
        sums[nearest] = 0
        np.add.at(sums, nearest, centered)
    return np.vstack([mean, centroids])
