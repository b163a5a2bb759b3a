"""Remove passages duplicated from an earlier document, using a partitioned suffix array.

Documents are hash-partitioned into blocks once, and windows are assigned to buckets by anchor (see
`windows`). Each block sends two rounds of requests to the buckets and receives the responses in
request order:

1. Count anchors. A window with a unique anchor cannot be a duplicate. This costs a few bytes per
   dozen bytes of text and filters out most of a corpus.
2. Check whether the remaining windows occur in a document with a smaller id. Each bucket sorts the
   suffixes it receives into its partition of the suffix array, where equal windows are adjacent.

Requests are deduplicated within each block, which limits the cost of heavily duplicated text. To
avoid bucket skew, the windows of a hot anchor are partitioned individually by their full contents.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64, zeroifnull

from moodmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)
from moodmill.llm.suffix_sort import sort_suffixes
from moodmill.llm.tables import bucket_count, group_round_robin, text_or_empty
from moodmill.llm.windows import (
    MAX_RUN_WINDOWS,
    MIN_WINDOW_BYTES,
    Block,
    DeduplicatedRuns,
    Runs,
    first_occurrence_indices,
)
from moodmill.llm.workers import prepare_workers

_UNIQUE, _REPEATED, _CROWDED = range(3)

# Bucket sizes, in blocks' worth of anchors (count buckets) or snippets (sort buckets).
_BLOCKS_PER_COUNT_BUCKET = 4
_BLOCKS_PER_SORT_BUCKET = 1
_SUFFIX_BATCH_SIZE = 1 << 17

_RESPONSE_SCHEMA = "block int, bucket int, is_census boolean, answers binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def deduplicate_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 8 << 20,
    crowded_runs: int = 100_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` bytes that also
    occurs in a document with a smaller id. Spans are maximal ranges of removed bytes, from
    ``start`` (inclusive) to ``end`` (exclusive). They may split a multi-byte character, so ``kept``
    is binary. `block_bytes` and `crowded_runs` limit per-task memory and do not affect the result.

    Null texts are treated as empty, and texts are never truncated. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty
    input produces no rows.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"passages must have at least {MIN_WINDOW_BYTES} bytes")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("content")
    )
    total_bytes = texts.agg(zeroifnull(F.sum(length("content") + min_bytes))).first()[0]
    search = _DuplicatePassageSearch(
        min_bytes,
        crowded_runs,
        census_buckets=bucket_count(
            spark, total_bytes, block_bytes * _BLOCKS_PER_COUNT_BUCKET
        ),
        sort_buckets=bucket_count(
            spark, total_bytes, block_bytes * _BLOCKS_PER_SORT_BUCKET
        ),
    )
    n_blocks = bucket_count(spark, total_bytes, block_bytes)
    block_id = pmod(xxhash64("doc_id", "content"), lit(n_blocks)).cast("int")
    # All three passes over the blocks reuse the same shuffle output.
    blocks = group_round_robin(texts.withColumn("block", block_id), "block")

    # Spark inspects a function's parameter count, so bound methods are wrapped in lambdas.
    def apply_per_block(
        responses_df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        cogrouped = blocks.cogroup(group_round_robin(responses_df, "block"))
        return cogrouped.applyInArrow(
            lambda rows, responses: func(rows, responses), schema
        )

    def apply_per_bucket(requests_df: DataFrame, func: Callable) -> DataFrame:
        return group_round_robin(requests_df, "bucket").applyInArrow(
            lambda requests: func(requests), _RESPONSE_SCHEMA
        )

    base_schema = "block int, bucket int, tags binary"
    anchors = blocks.applyInArrow(
        lambda rows: search.list_anchors(rows), f"{base_schema}, counts binary"
    )
    anchor_classes = apply_per_bucket(anchors, search.count_anchors)
    snippets = apply_per_block(
        anchor_classes,
        search.list_snippets,
        f"{base_schema}, ids binary, snippets binary",
    )
    duplicate_flags = apply_per_bucket(snippets, search.find_repeats)
    return apply_per_block(
        anchor_classes.union(duplicate_flags), search.cut_out, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _DuplicatePassageSearch:
    """The search steps in execution order, alternating between per-block and per-bucket steps."""

    window: int
    crowded_runs: int
    census_buckets: int
    sort_buckets: int

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        anchors, counts = np.unique(
            Block(rows, self.window).runs().anchors, return_counts=True
        )
        return _build_requests(
            rows, anchors, self.census_buckets, counts=counts.astype(np.uint32)
        )

    def count_anchors(self, requests: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            _unpack(requests["tags"], np.uint32), return_inverse=True
        )
        totals = np.bincount(inverse, _unpack(requests["counts"], np.uint32))
        anchor_classes = np.select(
            [totals == 1, totals > self.crowded_runs], [_UNIQUE, _CROWDED], _REPEATED
        )
        return _build_responses(
            requests, anchor_classes.astype(np.uint8)[inverse], is_census=True
        )

    def list_snippets(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(rows, self.window)
        runs = _sort_runs_by_anchor(_find_candidate_runs(block, responses)[-1])
        payload = {"ids": block.ids_at(runs.starts), "snippets": block.snippets(runs)}
        return _build_requests(rows, runs.anchors, self.sort_buckets, **payload)

    def find_repeats(self, requests: pa.Table) -> pa.Table:
        tags = _unpack(requests["tags"], np.uint32)
        doc_ids = _unpack(requests["ids"], np.int64)
        snippets = _unpack(requests["snippets"], np.uint8).reshape(len(tags), -1)
        is_duplicate = np.zeros((len(tags), MAX_RUN_WINDOWS), bool)
        batch_ids = tags % np.uint32(snippets[:, -1].sum() // _SUFFIX_BATCH_SIZE + 1)
        order = np.argsort(batch_ids, kind="stable")
        for batch in np.split(order, np.flatnonzero(np.diff(batch_ids[order])) + 1):
            first_ids = self._first_ids(snippets[batch], doc_ids[batch])
            is_duplicate[batch] = first_ids < doc_ids[batch, None]
        return _build_responses(
            requests, np.packbits(is_duplicate, axis=1), is_census=False
        )

    def _first_ids(self, snippets: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the smallest id of a document containing each window of each snippet."""
        unique_indices, inverse = np.unique(
            first_occurrence_indices(snippets), return_inverse=True
        )
        snippets, width = snippets[unique_indices], snippets.shape[1]
        snippet_min_ids = doc_ids[unique_indices]
        np.minimum.at(snippet_min_ids, inverse, doc_ids)
        suffixes = concat_ranges(
            np.arange(len(snippets)) * width, snippets[:, -1].astype(np.int64)
        )
        suffix_array, is_group_start = sort_suffixes(
            snippets.ravel(), suffixes, self.window
        )
        snippet_indices, window_offsets = np.divmod(suffix_array, width)
        first_ids = np.zeros((len(snippets), MAX_RUN_WINDOWS), np.int64)
        window_min_ids = np.minimum.reduceat(
            snippet_min_ids[snippet_indices], np.flatnonzero(is_group_start)
        )
        first_ids[snippet_indices, window_offsets] = window_min_ids[
            np.cumsum(is_group_start) - 1
        ]
        return first_ids[inverse]

    def cut_out(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(rows, self.window)
        dedup_levels = _find_candidate_runs(block, responses)
        runs = _sort_runs_by_anchor(dedup_levels[-1])
        bits = np.unpackbits(_unpack_responses(responses, is_census=False)).reshape(
            -1, MAX_RUN_WINDOWS
        )
        is_duplicate = np.zeros(len(block.text), bool)
        is_duplicate[runs.windows()] = bits[
            np.arange(MAX_RUN_WINDOWS) < runs.sizes[:, None]
        ]
        for level in reversed(dedup_levels):
            level.extend(is_duplicate)
        return _remove_windows(block, np.flatnonzero(is_duplicate))


def _find_candidate_runs(
    block: Block, responses: pa.Table
) -> tuple[DeduplicatedRuns, DeduplicatedRuns]:
    """Return deduplicated runs with non-unique anchors, before and after splitting hot runs."""
    runs = block.runs()
    anchor_classes = _unpack_responses(responses, is_census=True)[
        np.unique(runs.anchors, return_inverse=True)[1]
    ]
    candidates = DeduplicatedRuns(block, runs.take(anchor_classes != _UNIQUE))
    is_hot = anchor_classes[anchor_classes != _UNIQUE][candidates.is_first] == _CROWDED
    return candidates, DeduplicatedRuns(
        block, block.single_windows(candidates.distinct, is_hot)
    )


def _sort_runs_by_anchor(runs: DeduplicatedRuns) -> Runs:
    return runs.distinct.take(np.argsort(runs.distinct.anchors, kind="stable"))


def _build_requests(
    rows: pa.Table, anchors: np.ndarray, n_buckets: int, **payload
) -> pa.Table:
    """Partition the sorted `anchors` and their `payload` into one request row per non-empty bucket.

    An anchor's high 32 bits select the bucket, and its low 32 bits are its tag within the bucket.
    A collision on both only causes extra sorting.
    """
    shift = np.uint64(32)
    buckets = ((anchors >> shift) * np.uint64(n_buckets) >> shift).astype(np.int32)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    offsets = np.append(starts, len(buckets))
    columns = {"tags": anchors.astype(np.uint32), **payload}
    return pa.table(
        {"block": pa.repeat(rows["block"][0], len(starts)), "bucket": buckets[starts]}
        | {name: to_binary_array(values, offsets) for name, values in columns.items()}
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return flatten_bytes(column.combine_chunks())[0].view(dtype)


def _build_responses(
    requests: pa.Table, results: np.ndarray, is_census: bool
) -> pa.Table:
    """Pack `results`, one per tag, into one response row per request row."""
    offsets = (
        flatten_bytes(requests["tags"].combine_chunks())[1]
        // np.dtype(np.uint32).itemsize
    )
    responses = requests.select(["block", "bucket"])
    responses = responses.append_column(
        "is_census", pa.repeat(is_census, len(requests))
    )
    return responses.append_column("answers", to_binary_array(results, offsets))


def _unpack_responses(responses: pa.Table, is_census: bool) -> np.ndarray:
    """Return one round's response bytes in request order; `is_census` selects anchor counting."""
    selected = responses.filter(responses["is_census"].to_numpy() == is_census)
    return _unpack(selected.sort_by("bucket")["answers"], np.uint8)


def _remove_windows(block: Block, window_starts: np.ndarray) -> pa.Table:
    """Remove the windows at the sorted `window_starts` and return the block's result rows."""
    row_indices = block.rows_at(window_starts)
    is_span_start = (np.diff(window_starts, prepend=0) > block.window) | (
        np.diff(row_indices, prepend=-1) > 0
    )
    starts = window_starts[is_span_start]
    ends = window_starts[np.roll(is_span_start, -1)] + block.window
    row_indices = row_indices[is_span_start]

    span_offsets = np.searchsorted(row_indices, np.arange(len(block.offsets)))
    spans = [starts - block.offsets[row_indices], ends - block.offsets[row_indices]]
    boundaries = np.r_[0, np.column_stack([starts, ends]).ravel(), len(block.text)]
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    output_offsets = block.offsets - sizes_to_offsets(ends - starts)[span_offsets]
    columns = {
        "doc_id": block.doc_ids,
        "n_bytes": np.diff(block.offsets),
        "removed": to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
        ),
        "kept": to_binary_array(block.text[keep_mask], output_offsets),
    }
    return pa.table(columns)
