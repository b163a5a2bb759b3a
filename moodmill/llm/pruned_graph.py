"""A single-layer nearest-neighbour graph with robust pruning over one shard's unit vectors.

Based on Subramanya et al., "DiskANN". Queries traverse the graph in lockstep, so each hop is
vectorized across the batch. Adjacency tables have one row of neighbours per node, padded with -1.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodmill.llm.arrays import sizes_to_offsets, concat_ranges

# Prune a candidate if it is closer to a selected neighbour than to the node by this factor.
_ALPHA = 1.2
_NUM_MEDOIDS = 8
_INSERT_BATCH_SIZE = 512
_SEARCH_BATCH_SIZE = 512

# Squared distances below this are float32 rounding error.
_MIN_DISTANCE = 1e-5

# Range search uses a bitmask with one bit per query.
_WORD_BITS = 64


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors as float64. They must be finite, non-zero and of equal dimension."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_medoids(vectors: np.ndarray) -> np.ndarray:
    """Return the medoids of several well-separated regions, for use as search entry points.

    A single entry point could trap the search in a cluster with no outgoing edges.
    """
    similarities = vectors[:1] @ vectors.T
    for _ in range(_NUM_MEDOIDS - 1):
        similarities = np.vstack(
            [similarities, vectors @ vectors[similarities.max(axis=0).argmin()]]
        )
    in_region = similarities.argmax(axis=0) == np.arange(_NUM_MEDOIDS)[:, None]
    return np.unique((in_region @ vectors @ vectors.T).argmax(axis=1))


def build_adjacency_table(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Build an adjacency table of edges from `sources` to `targets`. `sources` must be sorted."""
    degrees = np.bincount(sources, minlength=n_nodes)
    adjacency = np.full((n_nodes, degrees.max(initial=1)), -1)
    adjacency[sources, concat_ranges(np.zeros_like(degrees), degrees)] = targets
    return adjacency


def build_graph(vectors: np.ndarray, max_degree: int, beam_width: int) -> np.ndarray:
    """Build the adjacency table by inserting the medoids, then the other nodes in growing batches.

    Each insertion searches for the node's own vector and prunes the results to select its
    neighbours. The reverse edges then become candidates when those neighbours are pruned again.
    """
    vectors = vectors.astype(np.float32)
    medoids = find_medoids(vectors)
    adjacency = np.full((len(vectors), max_degree), -1)
    adjacency[medoids] = _robust_prune(
        vectors, medoids, np.tile(medoids, (len(medoids), 1)), max_degree
    )
    pending = np.setdiff1d(np.arange(len(vectors)), medoids)
    while len(pending):
        batch, pending = np.split(
            pending, [min(len(vectors) - len(pending), _INSERT_BATCH_SIZE)]
        )
        nearest, _ = greedy_search(
            vectors, adjacency, vectors[batch], medoids, beam_width
        )
        adjacency[batch] = _robust_prune(vectors, batch, nearest, max_degree)

        rows, columns = np.nonzero(adjacency[batch] >= 0)
        targets, inverse = np.unique(
            adjacency[batch[rows], columns], return_inverse=True
        )
        rank_order = np.lexsort([columns, inverse])
        reverse_edges = build_adjacency_table(
            inverse[rank_order], batch[rows[rank_order]], len(targets)
        )
        candidates = np.hstack([adjacency[targets], reverse_edges[:, :max_degree]])
        adjacency[targets] = _robust_prune(vectors, targets, candidates, max_degree)
    return adjacency


def _robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """For each node, repeatedly select the nearest candidate and prune those it occludes."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.maximum(
            2 - 2 * (candidate_vectors @ centres[:, :, None])[:, :, 0], _MIN_DISTANCE
        )

    candidate_vectors = vectors[candidates]
    rows = np.arange(len(nodes))
    is_valid = (candidates >= 0) & (candidates != nodes[:, None])
    node_distances = np.where(is_valid, squared_distances(vectors[nodes]), np.inf)
    neighbours = np.full((len(nodes), max_degree), -1)
    for rank in range(max_degree):
        nearest = node_distances.argmin(axis=1)
        neighbours[:, rank] = np.where(
            node_distances[rows, nearest] < np.inf, candidates[rows, nearest], -1
        )
        node_distances[
            _ALPHA**2 * squared_distances(candidate_vectors[rows, nearest])
            <= node_distances
        ] = np.inf
        node_distances[rows, nearest] = np.inf
    return neighbours


def greedy_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top `beam_width` nodes found from `entry_points`, with cosine scores."""
    vectors, queries = np.asarray(vectors, np.float32), np.asarray(queries, np.float32)
    batch_results = [
        _search_batch(
            vectors,
            adjacency,
            queries[start : start + _SEARCH_BATCH_SIZE],
            entry_points,
            beam_width,
        )
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE)
    ]
    return tuple(map(np.vstack, zip(*batch_results)))


def _search_batch(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    best_nodes = np.full((len(queries), beam_width), -1)
    best_scores = np.full(best_nodes.shape, -np.inf, np.float32)
    # The last column is a sentinel for the -1 padding.
    is_visited, is_expanded = np.zeros((2, len(queries), len(vectors) + 1), bool)
    is_visited[:, -1] = is_expanded[:, -1] = True
    active = np.arange(len(queries))
    nodes = np.tile(entry_points, (len(queries), 1))
    while len(active):
        nodes = np.where(is_visited[active[:, None], nodes], -1, nodes)
        is_visited[active[:, None], nodes] = True
        scores = np.where(
            nodes < 0, -np.inf, (vectors[nodes] @ queries[active, :, None])[:, :, 0]
        )
        nodes = np.hstack([best_nodes[active], nodes])
        scores = np.hstack([best_scores[active], scores])
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :beam_width]
        best_nodes[active] = nodes = np.take_along_axis(nodes, top_indices, axis=1)
        best_scores[active] = np.take_along_axis(scores, top_indices, axis=1)

        in_frontier = ~is_expanded[active[:, None], nodes]
        unfinished = np.flatnonzero(in_frontier.any(axis=1))
        active = active[unfinished]
        next_nodes = nodes[unfinished, in_frontier[unfinished].argmax(axis=1)]
        is_expanded[active, next_nodes] = True
        nodes = adjacency[next_nodes]
    return best_nodes, best_scores


def expand_range(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run a range search, yielding batches of query indices, nodes and cosine similarities.

    Each query starts from its row of `seeds`. Every visited node with a similarity of at least
    `threshold` is yielded and expanded along `edges`, which are treated as undirected. The cost
    therefore grows with the number of matches, which is unbounded.
    """
    self_loops = np.arange(len(vectors))
    sources, targets = np.hstack([edges, edges[::-1], [self_loops, self_loops]])
    neighbours = targets[np.argsort(sources)]
    offsets = sizes_to_offsets(np.bincount(sources))[:-1]
    for start in range(0, len(queries), _WORD_BITS):
        batch = slice(start, start + _WORD_BITS)
        query_bits = np.uint64(1) << np.arange(len(queries[batch]), dtype=np.uint64)
        visited = np.zeros(len(vectors), np.uint64)
        rows, columns = np.nonzero(seeds[batch] >= 0)
        np.bitwise_or.at(visited, seeds[batch][rows, columns], query_bits[rows])
        frontier = visited.copy()
        while len(nodes := np.flatnonzero(frontier)):
            similarities = vectors[nodes] @ queries[batch].T
            is_match = (frontier[nodes, None] & query_bits != 0) & (
                similarities >= threshold
            )
            rows, columns = np.nonzero(is_match)
            yield start + columns, nodes[rows], similarities[rows, columns]
            match_bits = np.zeros_like(visited)
            match_bits[nodes] = (is_match * query_bits).sum(axis=1)
            frontier = (
                np.bitwise_or.reduceat(match_bits[neighbours], offsets) & ~visited
            )
            visited |= frontier
