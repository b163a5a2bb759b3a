import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

from moodmill.llm import queries
from moodmill.llm.exact_dedup import SnapshotStore, group_exact_duplicates
from moodmill.llm.fuse_filter import FuseFilter
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    sort_rows,
    make_edge_case_documents,
    prose,
)
from tests.support import assert_same_rows, create_df, run_sql, collect_sorted_tuples


def groups_by_brute_force(docs):
    ids_by_text, rows = defaultdict(list), []
    for id_, text in sort_rows(docs):
        ids_by_text[text or ""].append(id_)
    for text, ids in ids_by_text.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows += [
            (id_, ids[-1], len(ids), n == len(ids), digest)
            for n, id_ in enumerate(ids, 1)
        ]
    return sort_rows(rows)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000)
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 1.3 / 256
    assert len(fuse_filter.slots) <= 1.2 * size + 500


def test_edge_case_documents_match_brute_force_across_batches(
    spark, without_broadcasts
):
    docs = make_edge_case_documents() + [
        (n, prose(n % 7, 20) if n % 3 else "hot") for n in range(60)
    ]
    docs += [
        (1, prose(903, 60_000)),
        (2, prose(903, 60_000) + " "),
        (3, "One"),
        (4, ""),
    ]
    result_df = group_exact_duplicates(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, docs), batches=3
    )
    assert collect_sorted_tuples(result_df) == groups_by_brute_force(docs)


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), digest=length)
    batches = [[(1, "aa"), (2, "bb"), (3, "aa")], [(4, "bb"), (5, "cc"), (6, "cc")]]
    runs = [
        store.add(create_df(spark, DOCUMENTS_SCHEMA, rows), f"day {n}")
        for n, rows in enumerate(batches)
    ]
    assert runs[1].summary == {"documents": 3, "texts": 2, "positives": 1, "known": 1}
    assert collect_sorted_tuples(store.groups()) == groups_by_brute_force(
        batches[0] + batches[1]
    )


def test_add_skips_lookup_for_most_new_texts_and_is_idempotent(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path), keys_per_filter=100)
    first_batch = [(n, f"text {n}") for n in range(500)]
    second_batch = [(n + 1000, f"text {n}") for n in range(490, 3000)]
    store.add(create_df(spark, DOCUMENTS_SCHEMA, first_batch), "first")
    run = store.add(create_df(spark, DOCUMENTS_SCHEMA, second_batch), "second")
    assert run.summary["known"] == 10 and run.summary["positives"] < 40
    assert (
        store.add(create_df(spark, DOCUMENTS_SCHEMA, second_batch), "second").folder
        == run.folder
    )
    assert collect_sorted_tuples(store.groups()) == groups_by_brute_force(
        first_batch + second_batch
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, queries.EXACT_DUPLICATE_GROUPS_SQL)
    assert_same_rows(queries.exact_duplicate_groups(spark, small_dir), expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        group_exact_duplicates(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
    )
