"""Find pairs of 64-bit values within a Hamming distance, using a binary trie self-join.

The trie is stored as a sorted array: a node is the range of values that share a prefix, and its
children are the subranges where the next bit is 0 and 1. Nodes are traversed in pairs, and a pair
is pruned once the Hamming distance between its prefixes exceeds the maximum.
"""

from collections.abc import Iterator

import numpy as np

BITS = 64

_PAIR_BATCH_SIZE = 1 << 15


def find_close_pairs(
    values: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs from the same trie with Hamming distance <= `max_distance`.

    Each pair of consecutive `bounds` delimits one trie of sorted, distinct, unsigned `values`.
    """
    cumulative_ones = np.zeros((BITS, len(values) + 1), np.int32)
    for bit in range(BITS):
        cumulative_ones[bit, 1:] = np.cumsum(values >> np.uint64(bit) & np.uint64(1))

    # Each column is a node pair: left start, left end, right start, right end, prefix distance.
    starts, ends = bounds[:-1], bounds[1:]
    pending = [
        (BITS - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))
    ]
    while pending:
        bit, pairs = pending.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_close = (left != right) & (
            np.bitwise_count(values[left] ^ values[right]) <= max_distance
        )
        if is_close.any():
            yield left[is_close], right[is_close]
        child_pairs = _expand_child_pairs(
            pairs[:, ~is_leaf_pair], cumulative_ones[bit], max_distance
        )
        for offset in range(0, child_pairs.shape[1], _PAIR_BATCH_SIZE):
            pending.append(
                (bit - 1, child_pairs[:, offset : offset + _PAIR_BATCH_SIZE])
            )


def _expand_child_pairs(
    pairs: np.ndarray, cumulative_ones: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the pairs of non-empty children within `max_distance`, omitting mirrored pairs."""

    def split_node(
        start: np.ndarray, end: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split_idx = end - (cumulative_ones[end] - cumulative_ones[start])
        return [(start, split_idx), (split_idx, end)]

    left_children = split_node(pairs[0], pairs[1])
    right_children = split_node(pairs[2], pairs[3])
    child_pairs = []
    for left_bit, left in enumerate(left_children):
        for right_bit, right in enumerate(right_children):
            distances = pairs[4] + (left_bit != right_bit)
            is_non_empty = (left[0] < left[1]) & (right[0] < right[1])
            is_candidate = (
                is_non_empty & (left[0] <= right[0]) & (distances <= max_distance)
            )
            child_pairs.append(np.stack([*left, *right, distances])[:, is_candidate])
    return np.concatenate(child_pairs, axis=1)
