import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moodmill.llm import queries, simhash
from moodmill.llm.components import connected_components
from moodmill.llm.hamming_trie import find_close_pairs
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    find_connected_components,
    sort_rows,
    make_edge_case_documents,
    prose,
    min_ids_by_component,
)
from tests.support import create_df, read_rows, collect_sorted_tuples


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles
        if shingle
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def links_by_brute_force(fingerprints, max_distance):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance
    ]


def groups_by_brute_force(docs):
    ids = [id_ for id_, _ in docs]
    fingerprints = [fingerprint(text) for _, text in docs]
    components = find_connected_components(
        len(docs), links_by_brute_force(fingerprints, 2)
    )
    return sort_rows(zip(ids, fingerprints, min_ids_by_component(ids, components)))


def make_clustered_fingerprints(size, seed=0):
    """Generate distinct 64-bit fingerprints, most within a small Hamming distance of each other."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(size // 4)]
    centre = rng.getrandbits(64) | 1 << 63
    for _ in range(size):
        fingerprints.append(
            centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(2, 4)))
        )
    return sorted(set(fingerprints))


def make_near_duplicate_documents():
    words, docs = prose(0, 600).split(), []
    for number in range(60):
        words[number * 10] = f"edit{number}"
        docs.append((100 - number, " ".join(words)))
    return docs


@pytest.mark.parametrize("stretch_bytes", [1, 7, 300])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, stretch_bytes):
    monkeypatch.setattr(simhash, "_STRETCH_BYTES", stretch_bytes)
    texts = [
        "",
        " \n ",
        "A",
        "  a \t\t B  ",
        "a b c",
        "a b c d  ",
        "x" * 999,
        prose(0, 500),
    ]
    for text in texts:
        assert simhash._compute_fingerprint(text.encode(), 3) % 2**64 == fingerprint(
            text
        )


@pytest.mark.parametrize("budget", [0, 1, 2, 4])
def test_trie_join_finds_each_close_pair_once(budget):
    fingerprints = make_clustered_fingerprints(500)
    batches = find_close_pairs(
        np.array(fingerprints, np.uint64), np.array([0, len(fingerprints)]), budget
    )
    pairs = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(pairs) == links_by_brute_force(fingerprints, budget)


def test_splits_oversized_subtrees_and_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    simhash.prepare_workers(spark)
    subtrees = simhash._build_bounded_subtrees(
        create_df(spark, "fingerprint bigint", zip(signed)), 2, 40
    )
    assert (
        subtrees.rows.groupBy("mask", "prefix").count().agg(F.max("count")).first()[0]
        <= 40
    )
    edges = [
        map(signed.index, edge)
        for edge in simhash._join_tries(subtrees, 2, 40).collect()
    ]
    expected = find_connected_components(
        len(fingerprints), links_by_brute_force(fingerprints, 2)
    )
    assert find_connected_components(len(fingerprints), edges) == expected


def test_connected_components_handles_chains_stars_and_self_loops(
    spark, without_broadcasts
):
    chain = random.Random(0).sample(range(60), 60)
    star = [(199, node) for node in range(100, 199)]
    edges = [*pairwise(chain), *pairwise(range(60, 90)), *star, (95, 95)]
    expected = [
        (n, root)
        for n, root in enumerate(find_connected_components(200, edges))
        if n != root
    ]
    assert (
        collect_sorted_tuples(
            connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_edge_case_documents_match_brute_force(spark, without_broadcasts):
    docs = (
        make_edge_case_documents()
        + make_near_duplicate_documents()
        + [(1, "ONE"), (2, "É x"), (3, "é\tX")]
    )
    rows = simhash.group_near_duplicates(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, docs)
    ).collect()
    unsigned_rows = sort_rows(
        (id_, value % 2**64, component_id) for id_, value, component_id in rows
    )
    assert unsigned_rows == groups_by_brute_force(docs)
    assert len({row.fingerprint for row in rows}) > len(
        {row.component_id for row in rows}
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = make_edge_case_documents() + make_near_duplicate_documents()
    docs_df = create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, docs)
    fingerprints = [fingerprint(text) for _, text in docs]
    components = find_connected_components(
        len(docs), links_by_brute_force(fingerprints, 2)
    )
    min_ids = dict(
        zip(components, min_ids_by_component([id_ for id_, _ in docs], components))
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df.select("doc_id")) == sort_rows(
        zip(min_ids.values())
    )


def test_query_matches_brute_force(spark, small_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    expected = [
        (id_, f"{value:016x}", component_id)
        for id_, value, component_id in groups_by_brute_force(docs)
    ]
    assert collect_sorted_tuples(queries.simhash_groups(spark, small_dir)) == expected


def test_empty_input_returns_no_groups(spark):
    assert (
        simhash.group_near_duplicates(create_df(spark, DOCUMENTS_SCHEMA, [])).collect()
        == []
    )
