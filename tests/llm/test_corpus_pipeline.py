from collections import Counter

import pytest

import corpus_pipeline
from moodmill.llm.queries import read_table
from moodmill.llm.tables import store
from moodmill.storage import folders
from tests.llm.samples import (
    create_df_with_conflicting_columns,
    make_edge_case_documents,
)
from tests.support import add_parquet_file, create_arrow_table, read_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_applies_its_transformation(spark, medium_dir, tokenizer):
    docs = [tuple(row.values()) for row in read_rows(medium_dir, "documents")]
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    original_id, text, *_ = max(
        (doc for doc in docs if labels.get(doc[0])), key=lambda doc: doc[-1]
    )
    # This near-duplicate shares no lines with the original, so only its fingerprint can match.
    docs += [(5000, text.replace("\n", " "), None, None, None)]
    docs += [
        (id_ and id_ + 10_000, text, None, None, None)
        for id_, text in make_edge_case_documents()
    ]
    df = source_df = create_df_with_conflicting_columns(spark, SCHEMA, docs + docs[:5])
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == source_df.dtypes
        df = store(stage(spark, df, medium_dir)).rows
        outputs.append(df.collect())
    filtered, cleaned, deduplicated, mixed, encoded = outputs

    accepted_ids = {row.doc_id for row in filtered}
    for label, min_rate, max_rate in (1, 0.98, 1), (0, 0, 0.25):
        accepted_flags = [id_ in accepted_ids for id_ in labels if labels[id_] == label]
        assert min_rate <= sum(accepted_flags) / len(accepted_flags) <= max_rate

    lines = [
        line for row in set(cleaned) for line in row.text.split("\n") if line.strip()
    ]
    assert len(lines) == len(set(lines)) and len(cleaned) < len(filtered)
    assert all(row.n_chars == len(row.text) for row in cleaned)

    assert {original_id, 5000} <= {row.doc_id for row in cleaned}
    assert [
        row.doc_id for row in deduplicated if row.doc_id in (original_id, 5000)
    ] == [original_id]
    assert len(deduplicated) == len(set(deduplicated)) > 0.98 * len(cleaned)

    assert set(mixed) < set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    expected = Counter(tuple(tokenizer.encode(row.text).ids) for row in mixed)
    assert (
        Counter(tuple(row.token_ids) for row in encoded if row.is_lossless) == expected
    )


def test_interrupted_pipeline_resumes_and_removes_scratch_dirs(
    spark, small_dir, tmp_path, monkeypatch
):
    input_counts, scratch_dirs = [], []

    def halve_rows(spark, docs_df, data_dir):
        input_counts.append(docs_df.count())
        scratch_dirs.append(folders.create_scratch_folder(spark))
        if len(input_counts) == 2:
            raise InterruptedError
        return store(docs_df.limit(input_counts[-1] // 2)).rows

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", halve_rows), ("second", halve_rows)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_pipeline(spark, small_dir, str(tmp_path))
    results = corpus_pipeline.run_pipeline(spark, small_dir, str(tmp_path))
    total = len(read_rows(small_dir, "documents"))
    assert input_counts == [total, total // 2, total // 2]
    assert [result.summary["rows"] for result in results] == [total // 2, total // 4]
    assert not any(folders.is_folder(spark, folder) for folder in scratch_dirs)


def test_empty_input_produces_empty_output(spark, small_dir, tmp_path):
    add_parquet_file(tmp_path / "documents.parquet", create_arrow_table(SCHEMA, []))
    read_table(spark, small_dir, "labels").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
