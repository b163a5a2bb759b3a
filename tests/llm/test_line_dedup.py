import random
import re
import string
from functools import cache

import pytest
from pyspark.sql.functions import arrays_overlap, col

from moodmill.llm import queries
from moodmill.llm.edit_distance import is_within_edit_distance
from moodmill.llm.edit_sketches import is_candidate_pair, with_sketches
from moodmill.llm.line_dedup import deduplicate_lines, deduplicate_lines_with_stats
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    sort_rows,
    make_edge_case_documents,
    prose,
)
from tests.support import create_df, read_rows, collect_sorted_tuples

RESULT_COLUMNS = ["doc_id", "n_lines", "n_exact", "n_near", "text"]


def is_near(left, right, edits):
    if abs(len(left) - len(right)) > edits:
        return False
    first_mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    if first_mismatch is None:
        return True
    left, right = left[first_mismatch:], right[first_mismatch:]
    suffix_pairs = (left[1:], right[1:]), (left[1:], right), (left, right[1:])
    return edits > 0 and any(is_near(*suffixes, edits - 1) for suffixes in suffix_pairs)


def dedup_by_brute_force(docs, edits=2, min_length=20):
    seen = set()

    def classify_line(line):
        if not line.strip(" \t\r\x0b\x0c"):
            return "kept"
        if line in seen:
            return "exact"
        candidates = [
            other for other in seen if min(len(line), len(other)) >= min_length
        ]
        seen.add(line)
        return (
            "near"
            if any(is_near(line, other, edits) for other in candidates)
            else "kept"
        )

    @cache
    def deduplicate_document(id_, text):
        lines = text.split("\n") if text else []
        statuses = list(map(classify_line, lines))
        deduped_text = text and "\n".join(
            line for line, status in zip(lines, statuses) if status == "kept"
        )
        return (
            id_,
            len(lines),
            statuses.count("exact"),
            statuses.count("near"),
            deduped_text,
        )

    return sort_rows(deduplicate_document(*doc) for doc in sort_rows(docs))


def apply_random_edits(rng, line, edits):
    """Apply up to `edits` random insertions, deletions or substitutions to `line`."""
    for _ in range(edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def make_documents_with_near_duplicate_lines(edits):
    rng = random.Random(edits)
    originals = [prose(length, 60)[:length] for length in range(14, 134)]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, edits + 1))
        for line in originals * 5
    ]
    lines += ["", " \r", "ab" * 20, "ba" * 20, "a" * 30, "a" * 32] * 2
    rng.shuffle(lines)
    return [
        (start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    texts = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 1, 3, 9, 90])))
        for _ in range(1500)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, edits + 4)))
        for text in texts
    ]
    is_match = is_within_edit_distance(col("a"), col("b"), edits)
    result_df = create_df(spark, "a string, b string", pairs).select("a", "b", is_match)
    assert collect_sorted_tuples(result_df) == sorted(
        (*pair, is_near(*pair, edits)) for pair in pairs
    )


def filter_pairs_by_sketches(spark, pairs, edits):
    line_dfs = [
        create_df(spark, "place int, line string", enumerate(lines))
        for lines in zip(*pairs)
    ]
    left_df, right_df = (with_sketches(df, edits) for df in line_dfs)
    is_candidate = is_candidate_pair(left_df.sketch, right_df.sketch, edits)
    is_candidate &= arrays_overlap(left_df.readings, right_df.readings)
    return {
        pairs[row.place]
        for row in left_df.join(right_df, "place").where(is_candidate).collect()
    }


@pytest.mark.parametrize("edits", [1, 2, 5])
def test_sketch_filter_has_no_false_negatives(spark, edits):
    rng = random.Random(edits)
    texts = [prose(seed, rng.randint(1, 12)) for seed in range(1500)]
    pairs = [(text, apply_random_edits(rng, text, edits)) for text in texts]
    assert filter_pairs_by_sketches(spark, pairs, edits) == set(pairs)


def test_sketch_filter_prunes_most_pairs_that_differ_in_two_regions(spark):
    rng, line = random.Random(0), prose(0, 40)

    def make_variant():
        pos = rng.randrange(len(line))
        return (
            line[:pos] + "".join(rng.choices(string.ascii_lowercase, k=4)) + line[pos:]
        )

    pairs = [(make_variant(), make_variant()) for _ in range(2000)]
    assert len(filter_pairs_by_sketches(spark, pairs, 2)) < 0.05 * len(pairs)


@pytest.mark.parametrize("edits", [1, 3])
def test_custom_thresholds_match_brute_force(spark, edits):
    docs = make_documents_with_near_duplicate_lines(edits)
    result_df = deduplicate_lines_with_stats(
        create_df(spark, DOCUMENTS_SCHEMA, docs), edits, crowd=edits
    )
    assert collect_sorted_tuples(
        result_df.select(RESULT_COLUMNS)
    ) == dedup_by_brute_force(docs, edits)


def test_edge_case_documents_with_template_skew_match_brute_force(
    spark, without_broadcasts
):
    rng = random.Random(0)
    template = "This page was generated for request {:05d}\nThanks for reading"
    docs = make_edge_case_documents() + make_documents_with_near_duplicate_lines(2)
    docs += [(1000 + n, template.format(rng.randrange(10**5))) for n in range(300)]
    docs += [(2000, apply_random_edits(rng, prose(903, 60_000), 2))]
    result_df = deduplicate_lines_with_stats(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, docs), crowd=2
    )
    assert collect_sorted_tuples(
        result_df.select(RESULT_COLUMNS)
    ) == dedup_by_brute_force(docs)
    assert collect_sorted_tuples(
        result_df.select("line", "key", "`a.b`").distinct()
    ) == [("line", "key", "a.b")]


def test_drops_documents_left_blank_by_deduplication(spark):
    line = prose(0, 10)
    docs = [
        (1, line),
        (2, f"{line}!\n\n{line}"),
        (3, f"{line}\nnew"),
        (4, None),
        (5, " "),
    ]
    docs_df = create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, docs)
    deduped_df = deduplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df.select("doc_id", "text")) == [
        (1, line),
        (3, "new"),
        (4, None),
        (5, " "),
    ]


def test_query_matches_brute_force_without_python_udfs(spark, small_dir, written_plans):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    assert collect_sorted_tuples(
        queries.deduplicated_lines(spark, small_dir)
    ) == dedup_by_brute_force(docs)
    slow_operator_pattern = "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop"
    assert written_plans and not re.search(slow_operator_pattern, str(written_plans))


def test_empty_input_returns_no_rows(spark):
    assert (
        deduplicate_lines_with_stats(create_df(spark, DOCUMENTS_SCHEMA, [])).collect()
        == []
    )
