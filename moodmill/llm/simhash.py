"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join.

A corpus-wide trie is too large for one task, so it is partitioned into subtrees. The bits are split
into `max_distance` + 1 blocks, so two matching fingerprints agree on at least one whole block and
share a subtree in the trie that reads this block first. Oversized subtrees are split recursively on
their remaining bits, which bounds the work per task without losing any matches.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from moodmill.llm.components import Forest, connected_components
from moodmill.llm.hamming_trie import BITS, find_close_pairs
from moodmill.llm.tables import (
    MaterializedTable,
    bucket_count,
    group_round_robin,
    document_key,
    deduplicate_by_key,
    store,
    text_or_empty,
)
from moodmill.llm.workers import prepare_workers

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_LEAVES = 100_000

_HASH_SEED = 42
_SUBTREE_KEYS = ["mask", "prefix"]

# Each word needs over 100 bytes during bit counting, so long texts are processed in chunks.
_STRETCH_BYTES = 1 << 16
_WHITE_SPACE = re.compile(rb"\s")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Text is ASCII-lowercased and split on ASCII whitespace into shingles of `shingle_words` words.
    A fingerprint bit is set if it is set in over half of the shingles' XXH64 hashes. Documents are
    connected if their fingerprints are within Hamming distance `max_distance`, and a component's id
    is its smallest ``doc_id``. `max_leaves` limits subtree size and does not affect the result.

    A text with too few words forms one shingle. Null or blank text has fingerprint zero and is
    matched like any other. Duplicate rows are all returned, and equal ids do not imply a match.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance, max_leaves)
    labels = store(
        members.groupBy("root").agg(F.min("key.doc_id").alias("component_id"))
    )
    return members.join(labels.rows, "root").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_leaves: int = MAX_LEAVES,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `group_near_duplicates` component.

    A row with the smallest ``doc_id`` is kept; null ids sort last.
    """
    members = _assign_components(docs, shingle_words, max_distance, max_leaves)
    min_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    canonical_keys = store(
        members.groupBy("root").agg(min_key.alias("key")).select("key")
    )
    keyed_docs = deduplicate_by_key(docs, document_key(), members)
    return keyed_docs.join(canonical_keys.lookup, "key", "left_semi").select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_leaves: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its component's ``root`` fingerprint."""
    if shingle_words < 1 or max_distance < 0 or max_leaves < 2**max_distance:
        raise ValueError(
            "need shingle_words >= 1 and max_leaves >= 2 ** max_distance >= 1"
        )
    prepare_workers(docs.sparkSession)

    @arrow_udf("bigint")
    def fingerprint_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(c.as_py(), shingle_words) for c in contents],
            pa.int64(),
        )

    fingerprint_col = fingerprint_udf(text_or_empty().cast("binary"))
    fingerprints = store(
        docs.select(document_key().alias("key"), fingerprint_col.alias("fingerprint"))
    ).rows
    leaves = _build_bounded_subtrees(
        fingerprints.select("fingerprint").distinct(), max_distance, max_leaves
    )
    roots = connected_components(_join_tries(leaves, max_distance, max_leaves))
    with_roots = fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return store(with_roots.withColumn("root", coalesce("root", "fingerprint"))).rows


def _compute_fingerprint(content: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.uint32)
    n_shingles = 0
    for shingles in _iter_shingles(content, shingle_words):
        digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
        bits = np.unpackbits(np.fromiter(digests, ">u8").view(np.uint8)).reshape(
            -1, BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), signed=True
    )


def _iter_shingles(content: bytes, size: int) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield all shingles of `size` words, one batch per chunk of text."""
    words, start, is_short = [], 0, True
    while start < len(content):
        separator = _WHITE_SPACE.search(content, start + _STRETCH_BYTES)
        end = separator.end() if separator else len(content)
        words, start = words + content[start:end].lower().split(), end
        if len(words) >= size:
            yield zip(*(words[offset:] for offset in range(size)))
            words, is_short = words[len(words) - size + 1 :], False
    if is_short and words:
        yield [words]


def _extend_mask(mask: Column, n_blocks: int) -> Column:
    """Split the unset bits of `mask` round-robin into blocks and return `mask` ORed with each."""
    bits = expr(f"transform(sequence(0, {BITS - 1}), n -> shiftleft(1L, n))")
    unset_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) == 0)

    def with_block(block: int) -> Column:
        block_bits = F.filter(unset_bits, lambda _, index: index % n_blocks == block)
        return aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return array(*map(with_block, range(n_blocks)))


def _assign_subtrees(df: DataFrame) -> DataFrame:
    exploded = df.select("fingerprint", explode("masks").alias("mask"))
    return exploded.withColumn("prefix", col("fingerprint").bitwiseAND(col("mask")))


def _build_bounded_subtrees(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> MaterializedTable:
    """Assign distinct fingerprints to size-limited subtrees keyed by ``mask`` and ``prefix``."""
    n_blocks = max_distance + 1
    initial_masks = (
        fingerprints.sparkSession.range(1)
        .select(_extend_mask(col("id"), n_blocks))
        .first()[0]
    )
    leaves = store(
        _assign_subtrees(
            fingerprints.withColumn("masks", lit(initial_masks).cast("array<bigint>"))
        )
    )
    while True:
        oversized = (
            leaves.rows.groupBy(_SUBTREE_KEYS).count().filter(col("count") > max_leaves)
        )
        oversized = store(
            oversized.withColumn("masks", _extend_mask(col("mask"), n_blocks))
        )
        if not oversized.count:
            return leaves
        masks = coalesce("masks", array("mask"))
        joined = leaves.rows.join(oversized.lookup, _SUBTREE_KEYS, "left")
        leaves = store(_assign_subtrees(joined.withColumn("masks", masks)))


def _join_tries(
    leaves: MaterializedTable, max_distance: int, max_leaves: int
) -> DataFrame:
    """Self-join each subtree and return spanning forest edges as fingerprint pairs.

    This preserves the connectivity of all matches with fewer edges than there are leaves.
    """

    def join_bucket(bucket: pa.Table) -> pa.Table:
        fingerprints = bucket["fingerprint"].to_numpy()
        subtrees = np.stack([bucket[name].to_numpy() for name in _SUBTREE_KEYS])
        order = np.lexsort([fingerprints.view(np.uint64), *subtrees])
        fingerprints, subtrees = fingerprints[order], subtrees[:, order]
        is_boundary = np.r_[
            True, (subtrees[:, 1:] != subtrees[:, :-1]).any(axis=0), True
        ]
        forest = Forest(len(fingerprints))
        for pairs in find_close_pairs(
            fingerprints.view(np.uint64), np.flatnonzero(is_boundary), max_distance
        ):
            forest.link(*pairs)
        return pa.table(
            [fingerprints[endpoints] for endpoints in forest.edges()], ["one", "other"]
        )

    n_buckets = bucket_count(
        leaves.rows.sparkSession, leaves.count, max(max_leaves, MAX_LEAVES)
    )
    bucket_id = pmod(xxhash64(*_SUBTREE_KEYS), lit(n_buckets)).cast("int")
    grouped = group_round_robin(leaves.rows.withColumn("bucket", bucket_id), "bucket")
    return grouped.applyInArrow(join_bucket, "one bigint, other bigint")
