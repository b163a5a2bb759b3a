"""Near-duplicate detection for embeddings, using range search on a robustly pruned graph.

1. Deduplicate identical vectors into points and assign the points to overlapping cluster shards.
2. Build a pruned graph per shard and merge each point's adjacency lists.
3. Query each point's shards: search greedily from the medoids, then expand while results stay in
   range. A match whose home shard is different triggers a follow-up query on that shard.
4. Verify every match in double precision. Each link is counted once, in the home shard of its
   lower-numbered point, and tasks emit links only as counts and spanning forest edges.
5. Estimate recall by brute force on a sample, and retry with a wider search if it is too low.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from moodmill.llm import pruned_graph
from moodmill.llm.arrays import flatten_lists, to_list_array, sizes_to_offsets
from moodmill.llm.cluster_shards import assign_shards
from moodmill.llm.components import Forest, connected_components
from moodmill.llm.pruned_graph import normalize_vectors
from moodmill.llm.tables import cogroup_by_key, store, with_exclusive_prefix_sums
from moodmill.llm.workers import prepare_workers

log = logging.getLogger(__name__)

_MAX_ATTEMPTS = 3
_RECALL_BATCH_SIZE = 1024

# The search also traverses points up to this far below the threshold, as they may lead to matches.
_SIMILARITY_MARGIN = 0.03

_DIGEST_COLUMNS = ["digest", "second_digest"]
_SEARCH_RESULT_SCHEMA = (
    "point bigint, n_links bigint, linked_to bigint, shard bigint, entry bigint"
)


@dataclass(frozen=True)
class GraphSettings:
    """Tuning parameters for the graph search and its recall check."""

    shard_size: int = 4096
    overlap: int = 3
    degree: int = 16
    beam: int = 24
    audit_points: int = 2000
    min_recall: float = 0.9

    def widened(self) -> "GraphSettings":
        """Return settings for a retry, with larger overlap, degree and beam width."""
        return replace(
            self, overlap=self.overlap + 2, degree=2 * self.degree, beam=2 * self.beam
        )


class VectorGroups(NamedTuple):
    """The result rows and the mean per-point link recall, measured on a sample."""

    rows: DataFrame
    recall: float


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> VectorGroups:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row, and the recall.

    Two rows are linked if the search finds that their ``embedding`` values have a cosine
    similarity of at least `threshold`. Each connected component is identified by its smallest id,
    and that row is kept. Raises RuntimeError if the estimated recall is still below the minimum
    after the search has been widened twice.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are pairs of vectors with different dimensions. Duplicate rows count as separate vectors.
    Equal ids do not create a link, and a component's id is null only if all of its ids are null.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    prepare_workers(embeddings.sparkSession)
    rows = embeddings.select("vec_id", col("embedding").alias("vector"))
    members, points = _index_distinct_vectors(rows)

    for _ in range(_MAX_ATTEMPTS):
        results = _search(_build_graph(points, settings), threshold, settings)
        counts = store(
            results.groupBy("point").agg(F.sum("n_links").alias("n_links"))
        ).rows
        recall = _estimate_recall(points, counts, threshold, settings.audit_points)
        log.info("recall %.4f with %s", recall, settings)
        if recall >= settings.min_recall:
            edges = results.select("point", "linked_to").dropna()
            return VectorGroups(
                _build_group_rows(members, points, counts, edges), recall
            )
        settings = settings.widened()
    raise RuntimeError(f"the search found only {recall:.1%} of the audited links")


def _is_valid_vector() -> Column:
    is_finite = forall(
        "vector", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return coalesce(is_finite & exists("vector", lambda value: value != 0), lit(False))


def _index_distinct_vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the row ids, and each distinct ``vector`` with its ``point`` id and ``copies`` count.

    Both DataFrames carry a 128-bit vector hash (null for invalid vectors), so only hashes are
    shuffled when assigning point ids and joining points back to their rows.
    """
    hashed = rows.withColumn("is_usable", _is_valid_vector()).withColumns(
        {
            name: when(col("is_usable"), xxhash64(lit(name), "vector"))
            for name in _DIGEST_COLUMNS
        }
    )
    members = store(hashed.drop("vector")).rows
    digest_counts = (
        members.filter("is_usable")
        .groupBy(_DIGEST_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    point_ids = with_exclusive_prefix_sums(digest_counts, _DIGEST_COLUMNS, point=lit(1))
    vectors = (
        hashed.filter("is_usable")
        .select(*_DIGEST_COLUMNS, "vector")
        .dropDuplicates(_DIGEST_COLUMNS)
    )
    return members, store(vectors.join(point_ids, _DIGEST_COLUMNS)).rows


def _build_graph(points: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return the points per ``shard``, with their ``home`` shard and merged ``neighbours``."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("point")
        vectors = normalize_vectors(shard["vector"])
        adjacency = pruned_graph.build_graph(vectors, settings.degree, settings.beam)
        neighbours = shard["point"].to_numpy()[adjacency[adjacency >= 0]]
        adjacency_lists = to_list_array(
            neighbours, sizes_to_offsets((adjacency >= 0).sum(axis=1))
        )
        return shard.select(["point", "shard", "is_home"]).append_column(
            "neighbours", adjacency_lists
        )

    members = assign_shards(points, settings.shard_size, settings.overlap)
    schema = "point bigint, shard bigint, is_home boolean, neighbours array<bigint>"
    adjacency_lists = members.groupBy("shard").applyInArrow(build_shard_graph, schema)
    merged = adjacency_lists.groupBy("point").agg(
        array_sort(array_distinct(flatten(collect_list("neighbours")))).alias(
            "neighbours"
        ),
        max_by("shard", "is_home").alias("home"),
        collect_list("shard").alias("shards"),
    )
    nodes = merged.join(points.drop(*_DIGEST_COLUMNS), "point")
    return store(nodes.withColumn("shard", explode("shards")).drop("shards")).rows


def _search(graph: DataFrame, threshold: float, settings: GraphSettings) -> DataFrame:
    """Search each point's own shards, then run follow-up queries on others until none remain."""

    def search_shard(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        if not len(queries):
            return _build_search_results(point=np.empty(0, np.int64))
        queries = queries.sort_by("point")
        nodes = nodes.sort_by("point")
        return _aggregate_matches(
            queries, nodes, _iter_matches(queries, nodes, threshold, settings.beam)
        )

    def search_own_shard(nodes: pa.Table) -> pa.Table:
        return search_shard(nodes.append_column("entry", nodes["point"]), nodes)

    query_points = graph.filter(col("shard") == col("home")).drop("shard", "neighbours")
    visited = graph.select("point", "shard")
    results = [
        store(
            graph.groupBy("shard").applyInArrow(search_own_shard, _SEARCH_RESULT_SCHEMA)
        ).rows
    ]
    while True:
        follow_ups = (
            results[-1].filter(col("entry").isNotNull()).groupBy("point", "shard")
        )
        follow_ups = follow_ups.agg(F.min("entry").alias("entry")).join(
            visited, visited.columns, "left_anti"
        )
        follow_ups = store(follow_ups)
        if not follow_ups.count:
            return reduce(DataFrame.union, results)
        visited = visited.union(follow_ups.rows.select("point", "shard"))

        n_tiles = ceil(count("*") / settings.shard_size).alias("tiles")
        tile_counts = store(follow_ups.rows.groupBy("shard").agg(n_tiles))
        query_tile = pmod(xxhash64("point"), col("tiles"))
        all_tiles = explode(sequence(lit(0), col("tiles") - 1))
        queries = query_points.join(follow_ups.lookup, "point").join(
            tile_counts.lookup, "shard"
        )
        nodes = graph.join(tile_counts.lookup, "shard").withColumn("tile", all_tiles)
        cogrouped = cogroup_by_key(
            queries.withColumn("tile", query_tile), nodes, "shard", "tile"
        )
        results.append(
            store(cogrouped.applyInArrow(search_shard, _SEARCH_RESULT_SCHEMA)).rows
        )


def _iter_matches(
    queries: pa.Table, nodes: pa.Table, threshold: float, beam: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query and node row indices whose cosine similarity meets `threshold`."""
    vectors = normalize_vectors(nodes["vector"])
    query_vectors = normalize_vectors(queries["vector"])
    point_ids = nodes["point"].to_numpy()
    neighbours, offsets = flatten_lists(nodes["neighbours"].combine_chunks())
    sources = np.repeat(np.arange(len(point_ids)), np.diff(offsets))
    edges = np.stack([sources, np.searchsorted(point_ids, neighbours)])[
        :, np.isin(neighbours, point_ids)
    ]
    adjacency = pruned_graph.build_adjacency_table(*edges, len(point_ids))
    medoids = pruned_graph.find_medoids(vectors)
    min_cosine = threshold - _SIMILARITY_MARGIN
    nearest, cosines = pruned_graph.greedy_search(
        vectors, adjacency, query_vectors, medoids, beam
    )

    # Add the greedy search results as edges, so each link can also be found from its other end.
    entry_nodes = np.searchsorted(point_ids, queries["entry"].to_numpy())
    rows, columns = np.nonzero(cosines >= min_cosine)
    edges = np.hstack([edges, [entry_nodes[rows], nearest[rows, columns]]])
    seeds = np.column_stack([entry_nodes, np.where(cosines >= min_cosine, nearest, -1)])
    for query_idx, node_idx, cosine in pruned_graph.expand_range(
        vectors, edges, query_vectors, seeds, min_cosine
    ):
        yield query_idx[cosine >= threshold], node_idx[cosine >= threshold]


def _aggregate_matches(
    queries: pa.Table, nodes: pa.Table, matches: Iterator[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Return counts and spanning edges for this shard's links, and follow-ups for other shards."""
    combined = pa.concat_tables(
        table.select(["point", "copies", "home"]) for table in (queries, nodes)
    )
    point_ids, first_idx, inverse = np.unique(
        combined["point"], return_index=True, return_inverse=True
    )
    copies = combined["copies"].to_numpy()[first_idx]
    home_shards = combined["home"].to_numpy()[first_idx]
    home_codes = np.unique(home_shards, return_inverse=True)[1]
    is_local = home_shards == nodes["shard"][0].as_py()

    counts = np.zeros(len(point_ids), np.int64)
    forest = Forest(len(point_ids))
    follow_ups = np.empty((2, 0), np.int64)
    for query_idx, node_idx in matches:
        query_idx = inverse[query_idx]
        node_idx = inverse[len(queries) + node_idx]
        endpoints = np.stack(
            [np.maximum(query_idx, node_idx), np.minimum(query_idx, node_idx)]
        )
        higher, lower = endpoints[:, (query_idx > node_idx) & is_local[node_idx]]
        np.add.at(counts, higher, copies[lower])
        np.add.at(counts, lower, copies[higher])
        forest.link(higher, lower)
        if (is_remote := (query_idx != node_idx) & ~is_local[endpoints[1]]).any():
            follow_ups = np.hstack([follow_ups, endpoints[:, is_remote]])
            _, unique_idx = np.unique(
                follow_ups[0] * len(point_ids) + home_codes[follow_ups[1]],
                return_index=True,
            )
            follow_ups = follow_ups[:, unique_idx]

    members, roots = forest.edges()
    results = [
        _build_search_results(point=point_ids[counts > 0], n_links=counts[counts > 0]),
        _build_search_results(point=point_ids[members], linked_to=point_ids[roots]),
        _build_search_results(
            point=point_ids[follow_ups[0]],
            shard=home_shards[follow_ups[1]],
            entry=point_ids[follow_ups[1]],
        ),
    ]
    return pa.concat_tables(results)


def _build_search_results(**columns: np.ndarray) -> pa.Table:
    """Build a search result table, filling omitted columns with nulls."""
    nulls = pa.nulls(len(columns["point"]), pa.int64())
    return pa.table(
        {name: columns.get(name, nulls) for name in _SEARCH_RESULT_SCHEMA.split()[::2]}
    )


def _estimate_recall(
    points: DataFrame, counts: DataFrame, threshold: float, size: int
) -> float:
    """Estimate recall by brute force on the first `size` points, which form a random sample."""
    is_sampled = col("point") < size
    sample = points.filter(is_sampled).select("point", "vector").toArrow()

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dimensions = pc.list_value_length(sample["vector"])
        for batch in batches:
            for dimension in dimensions.unique():
                queries = sample.filter(pc.equal(dimensions, dimension))
                candidates = batch.filter(
                    pc.equal(pc.list_value_length(batch["vector"]), dimension)
                )
                yield _count_links(queries, candidates, threshold)

    true_counts = points.mapInArrow(
        count_true_links, "point bigint, n_true bigint"
    ).filter(col("n_true") > 0)
    true_counts = true_counts.groupBy("point").agg(F.sum("n_true").alias("n_true"))
    point_recall = zeroifnull("n_links") / col("n_true")
    recall = (
        true_counts.join(counts.filter(is_sampled), "point", "left")
        .agg(avg(point_recall))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _count_links(
    queries: pa.Table, candidates: pa.RecordBatch, threshold: float
) -> pa.RecordBatch:
    point_ids = queries["point"].to_numpy()
    vectors = normalize_vectors(queries["vector"])
    counts = np.zeros(len(point_ids), np.int64)
    for start in range(0, len(candidates), _RECALL_BATCH_SIZE):
        batch = candidates[start : start + _RECALL_BATCH_SIZE]
        is_similar = vectors @ normalize_vectors(batch["vector"]).T >= threshold
        is_link = is_similar & (point_ids[:, None] != batch["point"].to_numpy())
        counts += is_link @ batch["copies"].to_numpy()
    return pa.record_batch({"point": point_ids, "n_true": counts})


def _build_group_rows(
    members: DataFrame, points: DataFrame, counts: DataFrame, edges: DataFrame
) -> DataFrame:
    point_roots = points.join(
        connected_components(edges).toDF("point", "root"), "point", "left"
    )
    point_roots = point_roots.join(counts, "point", "left").select(
        *_DIGEST_COLUMNS,
        coalesce("root", "point").alias("root"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    member_roots = store(
        members.join(point_roots, _DIGEST_COLUMNS).select("vec_id", "n_links", "root")
    ).rows
    component_ids = store(
        member_roots.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    ).rows
    valid_rows = member_roots.join(component_ids, "root").drop("root")
    invalid_rows = members.filter(~col("is_usable")).select("vec_id", lit(0), "vec_id")
    return valid_rows.union(invalid_rows).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )
