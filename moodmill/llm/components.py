"""Task-local and distributed connected components."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from moodmill.llm.tables import store


class Forest:
    """Union-find over ``range(size)``, used to reduce the number of edges a task emits."""

    def __init__(self, size: int):
        self._roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing ``left[i]`` and ``right[i]`` for every i."""
        while True:
            left = self._roots[left]
            right = self._roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots. A root is the smallest node in its set."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return non_roots, self._roots[non_roots]


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    `pairs_df` is a two-column edge list. In each iteration every node takes its smallest neighbour
    as its parent; the parent edge is then shortcut to the grandparent, and the endpoints of all
    other edges are replaced by their parents (based on Liu and Tarjan, "Simple Concurrent Labeling
    Algorithms for Connected Components"). The edge count never grows, and each iteration halves
    the length of a chain.
    """
    edges_df = _distinct_edges(pairs_df, *map(col, pairs_df.columns))
    while True:
        is_unconverged = (col("parent") < col("node")) & (col("degree") > 1)
        nodes = store(_find_parents(edges_df), unsettled=count_if(is_unconverged))
        if not nodes.figures["unsettled"]:
            return edges_df.toDF("node", "root")
        parents_df = nodes.rows.select("node", "parent")
        joined_df = edges_df.join(parents_df.toDF("high", "above_high"), "high")
        joined_df = joined_df.join(parents_df.toDF("low", "above_low"), "low")
        is_parent_edge = col("low") == col("above_high")
        new_src = when(is_parent_edge, col("high")).otherwise(col("above_high"))
        edges_df = _distinct_edges(joined_df, new_src, col("above_low"))


def _distinct_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return store(df.filter(src != dst).select(*endpoints).distinct()).rows


def _find_parents(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints_df.groupBy("node").agg(
        F.min("low").alias("parent"), count("*").alias("degree")
    )
