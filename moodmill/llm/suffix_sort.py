"""Deep-shallow suffix sorting (after Manzini and Ferragina), up to a given depth.

Suffixes are bucketed by their first two bytes, and multikey quicksort sorts each bucket up to a
shallow depth. Groups still tied at that depth share a long common prefix. Each is sorted with a
blind trie, which needs only one full comparison per suffix.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from moodmill.llm.arrays import sizes_to_offsets, concat_ranges

_BUCKET_BYTES = 2
_KEY_BYTES = 8
_SHALLOW_KEYS = 3


def sliding_byte_view(text: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of `text` whose item i is the integer or string starting at byte i."""
    size = max(len(text) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(size, dtype, np.ascontiguousarray(text), strides=1)


def sort_suffixes(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort `suffixes` of `text` by their first `depth` bytes. Each must be at least that long.

    Returns the suffix array and a mask of the entries that differ from their predecessor.
    """
    bucket_keys = sliding_byte_view(text, f">u{_BUCKET_BYTES}")[suffixes].astype(
        np.uint16
    )
    sizes = np.bincount(bucket_keys)
    sizes = sizes[sizes > 0]
    shallow_depth = _BUCKET_BYTES + _KEY_BYTES * min(
        _SHALLOW_KEYS, (depth - _BUCKET_BYTES) // _KEY_BYTES
    )
    bucketed = suffixes[np.argsort(bucket_keys, kind="stable")]
    order, is_group_start = _multikey_quicksort(text, bucketed, sizes, shallow_depth)
    if depth > shallow_depth:
        _sort_deep_groups(
            sliding_byte_view(text[shallow_depth:], f"V{depth - shallow_depth}"),
            order,
            is_group_start,
        )
    return order, is_group_start


def _multikey_quicksort(
    text: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort consecutive groups of `suffixes` on 8-byte keys, vectorized across groups.

    Each pass partitions every group three ways around a pivot, and suffixes equal to the pivot
    advance to their next key. A group is done when it has one suffix or reaches `max_depth`.
    """
    words = sliding_byte_view(text, f">u{_KEY_BYTES}")
    order = np.empty_like(suffixes)
    is_group_start = np.zeros(len(suffixes), bool)
    starts = sizes_to_offsets(sizes)[:-1]
    depths = np.full(len(sizes), _BUCKET_BYTES)
    keys = np.empty(len(suffixes), np.uint64)
    needs_key = np.ones(len(sizes), bool)
    rng = np.random.default_rng(0)
    while True:
        is_done = (sizes == 1) | (depths >= max_depth)
        is_suffix_done = np.repeat(is_done, sizes)
        order[concat_ranges(starts[is_done], sizes[is_done])] = suffixes[is_suffix_done]
        is_group_start[starts[is_done]] = True
        if is_done.all():
            return order, is_group_start
        active_indices = np.flatnonzero(~is_suffix_done)
        active_groups = np.flatnonzero(~is_done)
        suffixes = suffixes[active_indices]
        keys = keys[active_indices]
        starts = starts[active_groups]
        sizes = sizes[active_groups]
        depths = depths[active_groups]
        offsets = sizes_to_offsets(sizes)[:-1]
        needs_key = needs_key[active_groups]
        stale = concat_ranges(offsets[needs_key], sizes[needs_key])
        keys[stale] = words[
            suffixes[stale] + np.repeat(depths[needs_key], sizes[needs_key])
        ]

        pivots = np.repeat(
            keys[offsets + (sizes * rng.random()).astype(np.int64)], sizes
        )
        is_below, is_above = keys < pivots, keys > pivots
        n_below = np.add.reduceat(is_below, offsets)
        n_above = np.add.reduceat(is_above, offsets)
        partition_order = np.argsort(
            is_above.view(np.int8) - is_below.view(np.int8), kind="stable"
        )
        suffixes = suffixes[partition_order]
        keys = keys[partition_order]
        starts = np.concatenate([starts, starts + n_below, starts + sizes - n_above])
        needs_key = np.repeat([False, True, False], len(sizes))
        depths = np.concatenate([depths, depths + _KEY_BYTES, depths])
        sizes = np.concatenate([n_below, sizes - n_below - n_above, n_above])
        nonempty = np.flatnonzero(sizes)
        starts = starts[nonempty]
        sizes = sizes[nonempty]
        depths = depths[nonempty]
        needs_key = needs_key[nonempty]


def _sort_deep_groups(
    tails: np.ndarray, order: np.ndarray, is_group_start: np.ndarray
) -> None:
    """Sort tied groups in place by their `tails`, skipping groups whose tails are all equal."""
    bounds = np.flatnonzero(np.r_[is_group_start, True])
    tied = np.flatnonzero(~is_group_start)
    mismatches = tied[tails[order[tied]] != tails[order[tied - 1]]]
    groups = np.unique(np.searchsorted(bounds, mismatches) - 1)
    sizes = bounds[groups + 1] - bounds[groups]
    positions = concat_ranges(bounds[groups], sizes)
    keys = tails[order[positions]].tolist()
    offsets = sizes_to_offsets(sizes).tolist()
    sorted_indices, leaf_starts = [], []
    for group in map(range, offsets, offsets[1:]):
        for leaf in _blind_trie_order(keys, group):
            leaf_starts.append(len(sorted_indices))
            sorted_indices += leaf
    order[positions] = order[positions[sorted_indices]]
    is_group_start[positions[leaf_starts]] = True


def _blind_trie_order(keys: Sequence[bytes], indices: range) -> Iterator[list[int]]:
    """Yield `indices` sorted by their equal-length `keys`, one list per distinct key.

    An internal node is a (byte position, children by byte value) tuple, and a leaf is a list.
    Bytes between nodes are not stored. A blind search for a new key reaches the leaf with the
    longest common prefix, and one comparison with that leaf determines the insertion point.
    """
    sentinel = {0: [indices[0]]}
    for index in indices[1:]:
        key, node = keys[index], sentinel[0]
        while type(node) is tuple:
            position, children = node
            node = children.get(key[position]) or next(iter(children.values()))
        leaf_key = keys[node[0]]
        if leaf_key == key:
            node.append(index)
            continue
        diff_bits = int.from_bytes(key) ^ int.from_bytes(leaf_key)
        prefix_len = len(key) - (diff_bits.bit_length() + 7) // 8
        children, byte = sentinel, 0
        while type(node := children[byte]) is tuple and node[0] < prefix_len:
            children, byte = node[1], key[node[0]]
        if type(node) is tuple and node[0] == prefix_len:
            node[1][key[prefix_len]] = [index]
        else:
            children[byte] = prefix_len, {
                leaf_key[prefix_len]: node,
                key[prefix_len]: [index],
            }
    stack = [sentinel[0]]
    while stack:
        node = stack.pop()
        if type(node) is tuple:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            yield node
