import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.llm import embedding_dedup, queries
from moodmill.llm.cluster_shards import assign_shards
from moodmill.llm.embedding_dedup import GraphSettings, group_similar_vectors
from moodmill.llm.workers import prepare_workers
from tests.llm.samples import (
    create_df_with_conflicting_columns,
    find_connected_components,
    sort_rows,
)
from tests.support import create_df, read_rows, collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosines(rng, vectors, cosines):
    """Generate vectors with the given cosine similarities to the given unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def make_vectors_with_duplicates():
    """Generate random vectors, near-threshold pairs, exact duplicates and a dense cluster.

    The cluster contains about a third of all vectors.
    """
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(1200, 64)))
    near_threshold = make_vectors_at_cosines(
        rng, base[:300], rng.uniform(0.94, 0.97, 300)
    )
    cluster = make_vectors_at_cosines(
        rng, np.tile(base[-1], (750, 1)), rng.uniform(0.97, 0.999, 750)
    )
    return rng.permutation(
        np.vstack([base, near_threshold, base[:20], cluster])
    ).astype(np.float32)


def test_links_have_no_false_positives_and_high_recall(spark):
    vectors = make_vectors_with_duplicates()
    cosines = (
        normalize_vectors(vectors.astype(float))
        @ normalize_vectors(vectors.astype(float)).T
    )
    is_link = (cosines >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    components = np.array(
        find_connected_components(len(vectors), np.argwhere(np.triu(is_link)).tolist())
    )
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    groups = group_similar_vectors(
        embeddings_df, settings=GraphSettings(shard_size=400)
    )
    ids, n_links, group_ids, is_kept = np.array(collect_sorted_tuples(groups.rows)).T

    n_expected = is_link.sum(axis=1)
    assert (
        ids.tolist() == list(range(len(vectors)))
        and (is_kept == (ids == group_ids)).all()
    )
    assert (n_links <= n_expected).all() and (components[group_ids] == components).all()
    assert (
        n_links.sum() >= 0.99 * n_expected.sum()
        and n_links[n_expected == 1].mean() >= 0.95
    )
    assert (group_ids == components).mean() >= 0.99
    assert groups.recall == pytest.approx(
        (n_links[n_expected > 0] / n_expected[n_expected > 0]).mean(), abs=0.01
    )


def test_shard_size_is_bounded_for_parallel_vectors(spark, without_broadcasts):
    vectors = [[float(n), 0.0] for n in range(1, 400)] + [
        [-1.0, float(n)] for n in range(20)
    ]
    prepare_workers(spark)
    points_df = create_df(
        spark, "point bigint, vector array<float>", enumerate(vectors)
    )
    assignments_df = assign_shards(points_df, shard_size=100, overlap=2)
    assert assignments_df.groupBy("shard").count().agg(F.max("count")).first()[0] <= 100
    assert collect_sorted_tuples(
        assignments_df.filter("is_home").select("point")
    ) == collect_sorted_tuples(points_df.select("point"))


def test_handles_edge_case_vectors(spark, without_broadcasts):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    linked = [
        (20, [1.0, 0.0]),
        (21, [1e300, 1e299]),
        (22, [1e-300, -0.0]),
        (None, [1.0, 0.0]),
    ]
    others = [
        (30, [1.0, 0.0, 0.0]),
        (31, [0.0, 1.0]),
        (31, [0.0, 1.0]),
        (20, [-1.0, 0.0]),
    ]
    schema = "vec_id bigint, embedding array<double>"
    groups = group_similar_vectors(
        create_df_with_conflicting_columns(
            spark, schema, [*enumerate(invalid), *linked, *others]
        )
    )
    expected = [(id_, 0, id_, True) for id_ in [*range(len(invalid)), 20, 30]]
    expected += [(id_, 3, 20, id_ == 20) for id_, _ in linked] + [(31, 1, 31, True)] * 2
    assert (
        collect_sorted_tuples(groups.rows) == sort_rows(expected) and groups.recall == 1
    )


def test_null_elements_are_not_ignored_when_matching_duplicates(spark):
    rows = [(n, [1.0, None, 2.0]) for n in range(20)] + [
        (20, [1.0, 2.0]),
        (21, [1.0, 2.1]),
    ]
    groups = group_similar_vectors(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    assert collect_sorted_tuples(groups.rows.filter("n_links > 0")) == [
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]


def test_low_recall_retries_with_wider_beam_then_raises(spark, monkeypatch):
    beam_widths = []
    empty_df = create_df(spark, "point bigint, n_links bigint", [])
    monkeypatch.setattr(
        embedding_dedup,
        "_build_graph",
        lambda _, settings: beam_widths.append(settings.beam),
    )
    monkeypatch.setattr(embedding_dedup, "_search", lambda *_: empty_df)
    with pytest.raises(RuntimeError, match="only 0.0%"):
        group_similar_vectors(
            create_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0, 0.0]), (2, [1.0, 0.1])])
        )
    assert beam_widths == [24, 48, 96]


def test_query_matches_brute_force(spark, small_dir):
    rows = sorted(read_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = normalize_vectors(np.array([row["embedding"] for row in rows]))
    n_expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    result_df = queries.embedding_groups(spark, small_dir).select("vec_id", "n_links")
    assert collect_sorted_tuples(result_df) == [
        (row["vec_id"], n_links) for row, n_links in zip(rows, n_expected)
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        group_similar_vectors(create_df(spark, EMBEDDINGS_SCHEMA, [])).rows.collect()
        == []
    )
