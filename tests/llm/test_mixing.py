import random
import re
from collections import Counter

import pytest

from moodmill.llm import queries
from moodmill.llm.mixing import named_weights, plan_mix
from tests.llm.samples import (
    create_df_with_conflicting_columns,
    sort_rows,
    make_edge_case_documents,
    prose,
)
from tests.support import create_df, read_rows, collect_sorted_tuples

SOURCED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[index % 3] for index, source in enumerate(sources)}
    targets = {}
    budget = 1.5 * sum(source_sizes.values())
    while True:
        words_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def make_sourced_documents():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Z", "a", "é", "～", "😀", "", None]
    return [(n, prose(n, rng.randint(1, 20)), rng.choice(sources)) for n in range(1500)]


def assert_follows_targets(rows, docs):
    assert sort_rows(row[:2] for row in rows) == sort_rows(
        (doc[0], count_words(doc[1])) for doc in docs
    )
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_size = max(row.size for row in rows)
    for row in rows:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_targets(source_sizes)
    assert all(row.source_size == source_sizes[row.source] for row in rows)
    assert all(row.target == pytest.approx(targets[row.source]) for row in rows)
    assert 0 <= 1.5 * source_sizes.total() - sampled_sizes.total() < max_doc_size
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            row.size for row in rows if row.source == source
        )
        epochs = {
            row.taken / row.size for row in rows if row.source == source and row.size
        }
        assert epochs <= {0, 1} or epochs <= {1, 2}


def test_query_meets_targets_without_python_udfs(spark, medium_dir, written_plans):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    assert_follows_targets(queries.source_mix(spark, medium_dir).collect(), docs)
    assert written_plans and not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian", str(written_plans)
    )


def test_mix_with_edge_case_documents_is_independent_of_input_order(
    spark, without_broadcasts
):
    edge_cases = [
        (id_, text, "odd" if text else "blank")
        for id_, text in make_edge_case_documents()
        if id_ != 903
    ]
    docs = make_sourced_documents() + edge_cases
    docs_df = create_df_with_conflicting_columns(spark, SOURCED_DOCUMENTS_SCHEMA, docs)
    mix = queries.plan_standard_mix(docs_df)
    report = mix.report().collect()
    assert_follows_targets(report, docs)
    reversed_mix = queries.plan_standard_mix(
        create_df(spark, SOURCED_DOCUMENTS_SCHEMA, docs[::-1])
    )
    assert collect_sorted_tuples(reversed_mix.report()) == sort_rows(report)

    assert mix.documents().dtypes == docs_df.dtypes
    expected = [
        (row.doc_id,)
        for row in report
        if row.size
        for _ in range(row.taken // row.size)
    ]
    assert collect_sorted_tuples(mix.documents().select("doc_id")) == sort_rows(
        expected
    )


def test_long_document_does_not_cause_oversampling_of_other_sources(spark):
    docs = [(n, "word " * 5, "short") for n in range(400)]
    docs += [(400 + n, "word " * 1000, "long") for n in range(2)]
    mix = plan_mix(
        create_df(spark, SOURCED_DOCUMENTS_SCHEMA, docs),
        named_weights({}, default=1),
        budget_share=0.75,
    )
    sampled_sizes_df = mix.report().groupBy("source").sum("taken")
    assert collect_sorted_tuples(sampled_sizes_df) == [("long", 1000), ("short", 1500)]


def test_every_prefix_of_mix_respects_source_weights(spark):
    docs_df = create_df(
        spark,
        SOURCED_DOCUMENTS_SCHEMA,
        [*make_sourced_documents(), (903, prose(903, 60_000), "unwanted")],
    )
    mix = plan_mix(
        docs_df, named_weights({"hot": 3, None: 1}), budget_share=0.1, max_epochs=3
    )
    word_counts = Counter()
    for row in mix.documents("position").orderBy("position").collect():
        assert row.position == word_counts.total()
        word_counts[row.source] += count_words(row.text)
        assert abs(word_counts["hot"] / 3 - word_counts[None]) <= 20
    assert word_counts.keys() == {"hot", None} and word_counts.total() > 7000


def test_empty_input_returns_empty_mix(spark):
    mix = queries.plan_standard_mix(create_df(spark, SOURCED_DOCUMENTS_SCHEMA, []))
    assert mix.report().collect() == mix.documents().collect() == []
