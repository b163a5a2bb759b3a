"""Vectorized conversions between Arrow and NumPy for use inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text processing uses tens of bytes of memory per input byte, so batches are sliced to this size.
_SLICE_BYTES = 2 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items of the given sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of a batch, each exceeding `slice_bytes` by at most one text.

    Arrow's memory pool retains freed memory, so it is released to the OS after each slice.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // slice_bytes, prepend=-1)
    ).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the bytes of `items` between consecutive `offsets`."""
    items = np.ascontiguousarray(items)
    item_bytes = items.itemsize * int(np.prod(items.shape[1:]))
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * item_bytes).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(items.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a numeric list array, treating null lists as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(sizes)


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from the `items` between consecutive `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), items)
