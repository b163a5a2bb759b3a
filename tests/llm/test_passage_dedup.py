import hashlib
import math
import random
import re

import numpy as np
import pytest

from moodmill.llm import queries
from moodmill.llm.passage_dedup import deduplicate_passages
from moodmill.llm.suffix_sort import sort_suffixes
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    sort_rows,
    make_edge_case_documents,
    prose,
)
from tests.support import create_df, read_rows, collect_sorted_tuples


def dedup_by_brute_force(docs, min_length=50):
    docs = [
        (id_, math.inf if id_ is None else id_, (text or "").encode())
        for id_, text in docs
    ]
    first_seen_rank, rows = {}, []
    for id_, rank, content in sorted(docs, key=lambda doc: doc[1]):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if (
                first_seen_rank.setdefault(content[start : start + min_length], rank)
                < rank
            ):
                duplicate_mask[start : start + min_length] = b"x" * min_length
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        rows.append(
            (
                id_,
                len(content),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduped,
            )
        )
    return sort_rows(rows)


def make_overlapping_documents():
    """Generate overlapping excerpts of one text, periodic texts and repeats near the minimum length."""
    rng, source = random.Random(0), prose(0, 1500)

    def make_fragment():
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.choice([20, 45, 50, 55, 300])]
        return rng.choice(
            [excerpt, excerpt, prose(start, 8), "ab" * (start % 99), "\0" * 60]
        )

    docs = [
        (rng.randrange(800), "".join(make_fragment() for _ in range(6)))
        for _ in range(300)
    ]
    digits = "".join(rng.choices("0123456789", k=101))
    boundary_cases = [
        digits[:50],
        digits[50:100],
        digits[:49],
        digits[1:51],
        digits[:100],
        digits[25:75],
    ]
    return [
        *docs,
        *enumerate(boundary_cases, 1000),
        (None, source),
        (2000, prose(903, 60_000)[5:]),
    ]


@pytest.mark.parametrize("depth", [8, 10, 27, 50])
@pytest.mark.parametrize("rare_share", [0.0, 0.03, 0.6])
def test_suffixes_are_sorted_by_fixed_length_prefix(depth, rare_share):
    rng = np.random.default_rng(0)
    rare_bytes = rng.choice([1, 7, 200, 255], 4000)
    text = np.where(rng.random(4000) < rare_share, rare_bytes, 0).astype(np.uint8)
    suffixes = rng.permutation(len(text) - depth + 1)[:3000]
    sorted_suffixes, is_new_key = sort_suffixes(text, suffixes, depth)
    keys = [text[start : start + depth].tobytes() for start in sorted_suffixes]
    assert sorted(sorted_suffixes) == sorted(suffixes) and keys == sorted(keys)
    assert is_new_key.tolist() == [
        key != prev_key for key, prev_key in zip(keys, [None, *keys])
    ]


@pytest.mark.parametrize(
    "size, limits",
    [
        (50, {}),
        (50, {"block_bytes": 20_000, "crowded_runs": 3}),
        (8, {}),
        (131, {"crowded_runs": 2}),
    ],
)
def test_edge_case_documents_match_brute_force(spark, size, limits):
    docs = make_edge_case_documents() + make_overlapping_documents()
    result_df = deduplicate_passages(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, docs),
        size,
        **limits,
    )
    assert collect_sorted_tuples(result_df) == dedup_by_brute_force(docs, size)


def test_query_matches_brute_force(spark, small_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [
        (
            id_,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for id_, n_bytes, spans, deduped in dedup_by_brute_force(docs)
    ]
    assert (
        collect_sorted_tuples(queries.deduplicated_passages(spark, small_dir))
        == expected
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "short")], [(1, prose(1, 50))]])
def test_input_without_duplicates_is_unchanged(spark, docs):
    result_df = deduplicate_passages(create_df(spark, DOCUMENTS_SCHEMA, docs))
    assert collect_sorted_tuples(result_df) == dedup_by_brute_force(docs)
