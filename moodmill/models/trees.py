"""A random forest for binary classification, trained on sparse vectors without densifying them.

All trees are trained together, one level at a time. Tasks build class histograms per node,
candidate feature and weight bin, and Spark merges each node's histograms to choose its split. Only
stored entries are counted: counts for rows without a feature are derived from the node's totals.

A node's ``place`` encodes its path from the root: bit k is set if it branches right at level k. A
row without the split feature branches left, leaving its path unchanged, so a split only needs to
process the rows that have its feature.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    unwrap_udt,
    when,
    xxhash64,
    zip_with,
)

from moodmill.operators.rows import create_small_dataframe
from moodmill.storage.folders import short_lived_scratch
from moodmill.storage.runs import Run, materialize

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODES_SCHEMA = "tree int, level int, place int, n0 bigint, n1 bigint, feature int, threshold double"
_LEAF = -1
_MAX_DEPTH = 30

# These limit memory use per task. A level that needs more counters takes multiple passes.
_COUNTERS_PER_PASS = 1 << 24
_BATCHES_PER_BLOCK = 5
_NODES_AT_ONCE = 32

# Evenly spaced quantiles of the Poisson distribution with mean 1, indexed by a 16-bit hash.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def bootstrap_counts(row_hashes: np.ndarray, tree_id: int, n_trees: int) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample, or all ones if `n_trees` is 1."""
    if n_trees == 1:
        return np.ones(len(row_hashes), np.int64)
    hashes = row_hashes.view(np.uint64) + np.uint64(
        int(tree_id) * 0x9E3779B97F4A7C15 % 2**64
    )
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return _POISSON_LOOKUP[(hashes >> 48).view(np.int64)].astype(np.int64)


class _SparseEntries:
    """The stored entries of a block of sparse vectors, sorted by feature index."""

    def __init__(
        self,
        row_sizes: np.ndarray,
        features: np.ndarray,
        weights: np.ndarray,
        width: int,
    ):
        order = np.argsort(features.astype(np.min_scalar_type(width)), kind="stable")
        self.n_rows = len(row_sizes)
        self.rows = np.repeat(np.arange(len(row_sizes)), row_sizes)[order]
        self.features = features[order]
        self.weights = weights[order]
        self.starts = np.searchsorted(self.features, np.arange(width + 1))

    def find(
        self, features: np.ndarray, node_paths: np.ndarray, row_paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices (i, entry) for entries of `features[i]` in rows at `node_paths[i]`."""
        sizes = self.starts[features + 1] - self.starts[features]
        ends = np.cumsum(sizes)
        entry_indices = np.repeat(self.starts[features + 1] - ends, sizes) + np.arange(
            ends[-1]
        )
        matches = np.flatnonzero(
            row_paths[self.rows[entry_indices]] == np.repeat(node_paths, sizes)
        )
        match_counts = np.diff(np.searchsorted(matches, ends), prepend=0)
        return np.repeat(np.arange(len(features)), match_counts), entry_indices[matches]

    def descend(self, nodes: np.ndarray) -> np.ndarray:
        """Traverse one tree's `nodes` and return the path to each row's leaf."""
        row_paths = np.zeros(self.n_rows, np.int32)
        splits = nodes[nodes["feature"] != _LEAF]
        for level in np.unique(splits["level"]):
            level_splits = splits[splits["level"] == level]
            split_indices, entry_indices = self.find(
                level_splits["feature"], level_splits["place"], row_paths
            )
            right_entries = entry_indices[
                self.weights[entry_indices] > level_splits["threshold"][split_indices]
            ]
            row_paths[self.rows[right_entries]] |= 1 << int(level)
        return row_paths


@dataclass(frozen=True, eq=False)
class _Ranges:
    """Bins for each feature's positive weights. `cuts` holds the first cell of each bin, sorted.

    A cell packs a feature index and a weight, rounded up to one of `steps` values, into an integer.
    """

    cuts: np.ndarray
    steps: int
    width: int
    per_feature: int

    @classmethod
    def fit(
        cls, df: DataFrame, n_steps: int, width: int, bins_per_feature: int
    ) -> "_Ranges":
        """Compute up to `bins_per_feature` roughly equal-frequency bins from ``cells``."""
        cell_counts_df = (
            df.select(explode("cells").alias("cell")).groupBy("cell").count()
        )
        first_cell = col("cell") - col("cell") % n_steps
        feature_window = Window.partitionBy("lowest")
        preceding_count = F.sum("count").over(feature_window.orderBy("cell")) - col(
            "count"
        )
        bin_index = floor(
            preceding_count * bins_per_feature / F.sum("count").over(feature_window)
        )
        cut = when(col("range") == 0, col("lowest")).otherwise(F.min("cell"))
        binned_df = cell_counts_df.withColumn("lowest", first_cell).withColumn(
            "range", bin_index
        )
        cuts = (
            binned_df.groupBy("lowest", "range")
            .agg(cut.alias("cut"))
            .select("cut")
            .toArrow()
        )
        return cls(np.sort(cuts["cut"].to_numpy()), n_steps, width, bins_per_feature)

    def unpack(self, cells: pa.ListArray) -> tuple[_SparseEntries, np.ndarray]:
        """Decode a block of rows into sparse entries and the bin index of each entry."""
        features, quantized_weights = np.divmod(cells.flatten().to_numpy(), self.steps)
        row_sizes = cells.value_lengths().to_numpy()
        entries = _SparseEntries(
            row_sizes, features, (quantized_weights + 1) / self.steps, self.width
        )
        cell_ends = entries.features * self.steps + (
            entries.weights * self.steps
        ).astype(np.int64)
        bin_offsets = np.searchsorted(self.cuts, np.arange(self.width) * self.steps)
        return (
            entries,
            np.searchsorted(self.cuts, cell_ends) - 1 - bin_offsets[entries.features],
        )

    def thresholds(self, features: np.ndarray, bin_indices: np.ndarray) -> np.ndarray:
        """Return the exclusive lower bound on the weights in each of the given bins."""
        cuts = self.cuts[
            np.searchsorted(self.cuts, features * self.steps) + bin_indices
        ]
        return cuts % self.steps / self.steps


def _group_nodes_by_tree(nodes: pd.DataFrame) -> dict[int, np.ndarray]:
    records = np.asarray(nodes.to_records(index=False))
    return {
        tree_id: records[indices]
        for tree_id, indices in nodes.groupby("tree").indices.items()
    }


def _roots(df: DataFrame, n_trees: int) -> pd.DataFrame:
    """Return each tree's root node with the class counts of its bootstrap sample."""

    def count_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, n_trees), np.int64)
        for batch in batches:
            for label in (0, 1):
                row_hashes = batch["ticket"].to_numpy()[
                    batch["label"].to_numpy() == label
                ]
                totals[label] += [
                    bootstrap_counts(row_hashes, tree_id, n_trees).sum()
                    for tree_id in range(n_trees)
                ]
        yield pa.record_batch(
            [np.arange(n_trees, dtype=np.int32), *totals], ["tree", "n0", "n1"]
        )

    counts_df = df.select("ticket", "label").mapInArrow(
        count_labels, "tree int, n0 bigint, n1 bigint"
    )
    counts_by_root = counts_df.groupBy(
        "tree", lit(0).alias("level"), lit(0).alias("place")
    )
    totals_df = counts_by_root.agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    return totals_df.toArrow().sort_by("tree").to_pandas()


def _find_best_splits(
    df: DataFrame,
    bins: _Ranges,
    trees: dict[int, np.ndarray],
    nodes: pd.DataFrame,
    candidates: np.ndarray,
) -> pd.DataFrame:
    """Find each node's split on its `candidates` that most reduces Gini impurity, if any does.

    The result is indexed like `nodes`. ``n0`` and ``n1`` are the right child's class counts.
    """
    shape = (candidates.shape[1], bins.per_feature, 2)
    node_paths = nodes["place"].to_numpy()
    totals = nodes[["n0", "n1"]].to_numpy()
    nodes_by_tree = nodes.groupby("tree").indices

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros(len(node_paths) * math.prod(shape), np.int64)
        for block in map(pa.concat_batches, batched(batches, _BATCHES_PER_BLOCK)):
            row_hashes = block["ticket"].to_numpy()
            labels = block["label"].to_numpy()
            entries, bin_indices = bins.unpack(block["cells"])
            row_hashes = row_hashes[entries.rows]
            offsets = 2 * bin_indices + labels[entries.rows]
            for tree_id, node_indices in nodes_by_tree.items():
                row_paths = entries.descend(trees[tree_id])
                for node_batch in map(np.array, batched(node_indices, _NODES_AT_ONCE)):
                    slots = (
                        node_batch[:, None] * shape[0] + np.arange(shape[0])
                    ).ravel()
                    lookup_keys = candidates[node_batch].ravel(), np.repeat(
                        node_paths[node_batch], shape[0]
                    )
                    key_indices, entry_indices = entries.find(*lookup_keys, row_paths)
                    positions = (
                        slots[key_indices] * (2 * bins.per_feature)
                        + offsets[entry_indices]
                    )
                    np.add.at(
                        histograms,
                        positions,
                        bootstrap_counts(
                            row_hashes[entry_indices], tree_id, len(trees)
                        ),
                    )
        for node_indices in nodes_by_tree.values():
            tree_histograms = histograms.reshape(len(node_paths), -1)[node_indices]
            nonzero = [
                np.flatnonzero(counts).astype(np.int32) for counts in tree_histograms
            ]
            columns = [
                node_indices,
                nonzero,
                [counts[indices] for counts, indices in zip(tree_histograms, nonzero)],
            ]
            yield pa.record_batch(columns, ["node", "used", "counts"])

    def select_best_split(partial_histograms: pa.Table) -> pa.Table:
        node_index = partial_histograms["node"][0].as_py()
        histogram = np.zeros(math.prod(shape), np.int64)
        indices, counts = (
            partial_histograms[name].combine_chunks().flatten()
            for name in ("used", "counts")
        )
        np.add.at(histogram, indices.to_numpy(), counts.to_numpy())
        right = histogram.reshape(shape)[:, ::-1].cumsum(axis=1)[:, ::-1].reshape(-1, 2)
        left = totals[node_index] - right
        n_left = left.sum(axis=1)
        n_right = right.sum(axis=1)
        # For two classes, this is the impurity decrease scaled by a per-node constant.
        rate_diff = left[:, 1] / np.maximum(n_left, 1) - right[:, 1] / np.maximum(
            n_right, 1
        )
        gains = rate_diff**2 * n_left * n_right
        best = np.flatnonzero((gains == gains.max()) & (gains > 0))[:1]
        columns = [np.full(len(best), node_index), best, right[best, 0], right[best, 1]]
        return pa.table(columns, ["node", "choice", "n0", "n1"])

    best_splits = (
        df.mapInArrow(
            build_histograms, "node bigint, used array<int>, counts array<bigint>"
        )
        .groupBy("node")
        .applyInArrow(
            select_best_split, "node bigint, choice bigint, n0 bigint, n1 bigint"
        )
        .toArrow()
        .to_pandas()
    )
    node_indices = best_splits.pop("node").to_numpy()
    slots, bin_indices = np.divmod(
        best_splits.pop("choice").to_numpy(), bins.per_feature
    )
    features = candidates[node_indices, slots]
    splits = best_splits.assign(
        feature=features, threshold=bins.thresholds(features, bin_indices)
    )
    return splits.set_axis(nodes.index[node_indices])


def _grow_trees(
    df: DataFrame, bins: _Ranges, n_trees: int, max_depth: int, seed: int
) -> pd.DataFrame:
    rng = np.random.default_rng(seed % 2**64)
    n_candidates = math.ceil(math.sqrt(bins.width)) if n_trees > 1 else bins.width
    nodes_per_pass = max(_COUNTERS_PER_PASS // (2 * n_candidates * bins.per_feature), 1)
    nodes = _roots(df, n_trees).assign(feature=_LEAF, threshold=0.0)
    for level in range(max_depth):
        impure_nodes = nodes[
            (nodes["level"] == level) & (nodes["n0"] > 0) & (nodes["n1"] > 0)
        ]
        if impure_nodes.empty:
            break
        trees = _group_nodes_by_tree(nodes)
        split_batches = []
        for node_batch in batched(
            impure_nodes.sort_values(["tree", "place"]).index, nodes_per_pass
        ):
            candidates = np.array(
                [rng.choice(bins.width, n_candidates, False) for _ in node_batch]
            )
            split_batches.append(
                _find_best_splits(
                    df, bins, trees, nodes.loc[list(node_batch)], candidates
                )
            )
        splits = pd.concat(split_batches).sort_index()
        parents = nodes.loc[splits.index].assign(level=level + 1)
        left = parents.assign(
            n0=parents["n0"] - splits["n0"], n1=parents["n1"] - splits["n1"]
        )
        right = parents.assign(
            place=parents["place"] + 2**level, n0=splits["n0"], n1=splits["n1"]
        )
        for name in ("feature", "threshold"):
            nodes.loc[splits.index, name] = splits[name]
        nodes = pd.concat([nodes, left, right], ignore_index=True)
    return nodes


@dataclass(frozen=True, eq=False)
class Trees:
    """A forest over `n_features` features, stored as `nodes` with class counts ``n0`` and ``n1``."""

    nodes: pd.DataFrame
    n_features: int

    @classmethod
    def grow(
        cls,
        training: DataFrame,
        key: Sequence[str],
        trees: int,
        max_depth: int,
        max_bins: int,
        seed: int,
    ) -> "Trees":
        """Train on a binary ``label`` (0 or 1) and sparse ``features`` with weights in (0, 1].

        Each tree has its own bootstrap sample, which depends on `key` and not on partitioning or
        row order. Each node considers a random subset of sqrt(n_features) features.
        """
        if trees < 1 or max_bins < 2 or not 0 <= max_depth <= _MAX_DEPTH:
            raise ValueError(
                f"a forest needs a tree, two bins and a depth from 0 to {_MAX_DEPTH}"
            )
        spark = training.sparkSession
        vector = unwrap_udt("features")
        n_features = training.select(vector["size"]).first()[0]
        # A power of two ensures that quantization never moves a weight across a threshold.
        n_steps = 32 << (max_bins - 1).bit_length()
        cells = zip_with(
            vector["indices"],
            vector["values"],
            lambda feature, weight: (
                feature.cast("bigint") * n_steps
                + least(ceil(weight * n_steps), lit(n_steps))
                - 1
            ),
        )
        row_hash = xxhash64(lit(f"bootstrap:{seed}"), *key).alias("ticket")
        packed_df = training.select(
            row_hash, col("label").cast("tinyint"), cells.alias("cells")
        )
        with short_lived_scratch(spark):
            # Each task emits a histogram per node, so scale partitions with cores, not row count.
            df = materialize(packed_df).coalesce(
                4 * spark.sparkContext.defaultParallelism
            )
            bins = _Ranges.fit(df, n_steps, n_features, max_bins - 1)
            return cls(_grow_trees(df, bins, trees, max_depth, seed), n_features)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``: 1 if that label's mean probability across trees exceeds 0.5."""
        n_features = self.n_features
        trees = _group_nodes_by_tree(self.nodes.sort_values(["tree", "place"]))

        @arrow_udf("int")
        def predict(features: pa.Array, weights: pa.Array) -> pa.Array:
            arrays = features.value_lengths(), features.flatten(), weights.flatten()
            entries = _SparseEntries(
                *(array.to_numpy() for array in arrays), n_features
            )
            votes = np.zeros(entries.n_rows)
            for nodes in trees.values():
                leaves = nodes[nodes["feature"] == _LEAF]
                margins = (leaves["n1"] - leaves["n0"]) / np.maximum(
                    leaves["n0"] + leaves["n1"], 1
                )
                votes += margins[
                    np.searchsorted(leaves["place"], entries.descend(nodes))
                ]
            return pa.array((votes > 0).astype(np.int32))

        vector = unwrap_udt("features")
        return df.withColumn("prediction", predict(vector["indices"], vector["values"]))

    def save(self, run: Run) -> None:
        """Write the ``nodes`` table to `run`."""
        columns = [column.to_numpy() for _, column in self.nodes.items()]
        run.write_table(
            "nodes",
            create_small_dataframe(run.spark, _NODES_SCHEMA, columns).coalesce(1),
        )

    @classmethod
    def read(cls, run: Run, n_features: int) -> "Trees":
        """Load the trees from the ``nodes`` table in `run`."""
        return cls(
            run.read_table("nodes", _NODES_SCHEMA).toArrow().to_pandas(), n_features
        )
