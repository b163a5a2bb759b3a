"""Sliding windows (all fixed-length substrings) over a block of documents.

A window's anchor is its minimizer: the smallest hash among its substrings of about half its length.
It depends only on the window's bytes, so identical windows have the same anchor at any position.
Adjacent windows usually share an anchor too, so they can be shuffled together as one run of bytes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from moodmill.llm.arrays import flatten_bytes, concat_ranges
from moodmill.llm.suffix_sort import sliding_byte_view

MIN_WINDOW_BYTES = 8
MAX_RUN_WINDOWS = 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)
_WINDOW_BATCH_SIZE = 1 << 15


class Runs(NamedTuple):
    """Runs of consecutive windows, stored as start offsets, window counts and anchors."""

    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    def take(self, selector: np.ndarray) -> "Runs":
        """Select runs by boolean mask or index array."""
        return Runs(*(column[selector] for column in self))

    def windows(self) -> np.ndarray:
        """Return the start offset of every window in every run."""
        return concat_ranges(self.starts, self.sizes)


def _mix_hashes(hashes: np.ndarray, words: np.ndarray | int = 0) -> np.ndarray:
    hashes = (hashes ^ words) * _MULTIPLIER
    hashes ^= hashes >> _HALF_WORD_BITS
    return hashes


def _compute_anchors(text: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the anchor of every window in `text`, ignoring document boundaries."""
    ngram_size = max(window_size // 16, 1) * 8
    words = sliding_byte_view(text, "<u8").copy()
    n_ngrams = len(text) - ngram_size + 1
    hashes = np.full(n_ngrams, _MULTIPLIER)
    for start in range(0, ngram_size, 8):
        hashes = _mix_hashes(hashes, words[start : start + n_ngrams])
    covered = 1
    while step := min(covered, window_size - ngram_size + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def first_occurrence_indices(rows: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each row in a byte matrix."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows).reshape(-1))]
    values = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
    codes = values.dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


class Block:
    """Documents concatenated in ``doc_id`` order. The result is independent of input row order."""

    def __init__(self, documents: pa.Table, window_size: int):
        documents = documents.sort_by(
            [("doc_id", "ascending"), ("content", "ascending")]
        )
        self.window = window_size
        self.doc_ids = documents["doc_id"].combine_chunks()
        self.text, self.offsets = flatten_bytes(documents["content"].combine_chunks())
        self._ranks = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the document containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id at each byte position, mapping null ids to the maximum int64."""
        return self._ranks[self.rows_at(positions)]

    def runs(self) -> Runs:
        """Group windows into ordered runs sharing an anchor, excluding cross-document windows."""
        window_counts = np.maximum(np.diff(self.offsets) - self.window + 1, 0)
        limits = self.offsets[:-1] + window_counts
        is_start = np.zeros(len(self.text) + 1, bool)
        is_start[self.offsets] = is_start[limits] = True
        n_windows = max(len(self.text) - self.window + 1, 0)
        run_anchors = [np.empty(0, np.uint64)]
        for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
            batch_end = batch_start + _WINDOW_BATCH_SIZE + self.window - 1
            anchors = _compute_anchors(self.text[batch_start:batch_end], self.window)
            is_boundary = is_start[batch_start : batch_start + len(anchors)]
            is_boundary |= np.r_[True, anchors[1:] != anchors[:-1]]
            run_anchors.append(anchors[is_boundary])
        starts = np.flatnonzero(is_start[:n_windows])
        # Anchors are minima and so are skewed towards zero. Rehash them for a uniform distribution.
        runs = Runs(
            starts,
            np.diff(starts, append=n_windows),
            _mix_hashes(np.concatenate(run_anchors)),
        )
        return _split_runs(
            runs.take(starts < limits[self.rows_at(starts)]), MAX_RUN_WINDOWS
        )

    def single_windows(self, runs: Runs, mask: np.ndarray) -> Runs:
        """Split the masked runs into single windows, each anchored by a hash of all its bytes."""
        split_runs = _split_runs(runs, np.where(mask, 1, MAX_RUN_WINDOWS))
        is_single = np.repeat(mask, np.where(mask, runs.sizes, 1))
        words = sliding_byte_view(self.text, "<u8")
        starts = split_runs.starts[is_single]
        hashes = split_runs.anchors[is_single]
        for offset in [*range(0, self.window - 8, 8), self.window - 8]:
            hashes = _mix_hashes(hashes, words[starts + offset])
        split_runs.anchors[is_single] = _mix_hashes(hashes)
        return split_runs

    def snippets(self, runs: Runs) -> np.ndarray:
        """Encode each run as a fixed-width row: its bytes, zero padding, then its window count."""
        width = self.window + MAX_RUN_WINDOWS
        rows = sliding_window_view(np.pad(self.text, (0, width)), width)[runs.starts]
        is_used = (
            np.arange(width) < np.arange(MAX_RUN_WINDOWS + 1)[:, None] + self.window - 1
        )
        rows *= is_used.view(np.uint8)[runs.sizes]
        rows[:, -1] = runs.sizes
        return rows


def _split_runs(runs: Runs, max_windows: int | np.ndarray) -> Runs:
    """Split `runs` into chunks of at most `max_windows` windows."""
    chunk_counts = -(-runs.sizes // max_windows)
    run_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    step = np.broadcast_to(max_windows, len(chunk_counts))[run_indices]
    offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * step
    sizes = np.minimum(runs.sizes[run_indices] - offsets, step)
    return Runs(runs.starts[run_indices] + offsets, sizes, runs.anchors[run_indices])


class DeduplicatedRuns:
    """A block's runs deduplicated by content, keeping the first occurrence of each."""

    def __init__(self, block: Block, runs: Runs):
        first_idx = first_occurrence_indices(block.snippets(runs))
        self.is_first = first_idx == np.arange(len(first_idx))
        self.distinct = runs.take(self.is_first)
        self._block = block
        self._copies, self._originals = runs.take(~self.is_first), runs.take(
            first_idx[~self.is_first]
        )

    def extend(self, is_repeat: np.ndarray) -> None:
        """Propagate `is_repeat` in place from the distinct runs to their duplicates.

        A window is a repeat if it also occurs in a document with a smaller id.
        """
        ids, original_ids = map(
            self._block.ids_at, (self._copies.starts, self._originals.starts)
        )
        has_larger_id = np.repeat(ids > original_ids, self._copies.sizes)
        is_repeat[self._copies.windows()] = (
            is_repeat[self._originals.windows()] | has_larger_id
        )
