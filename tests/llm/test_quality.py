import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from moodmill.llm import queries
from moodmill.llm.quality import QualityModel
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    make_edge_case_documents,
    prose,
)
from tests.support import create_df, read_rows, collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def shouted(seed, n_words):
    """Generate synthetic low-quality text in uppercase with excessive punctuation."""
    return prose(seed, n_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, (prose if n % 4 else shouted)(n, 100 + n)) for n in range(200)]
    edge_case_labels = [
        (None, 1),
        (900, 1),
        (901, 0),
        (905, None),
        (907, 1),
        (909, 0),
        (909, 1),
        (1, 1),
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + edge_case_labels
    docs_df = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, docs + make_edge_case_documents()
    )
    return QualityModel.fit(
        docs_df,
        create_df_with_conflicting_columns(spark, LABELS_SCHEMA, labels),
        max_rows_per_class=80,
    )


def test_held_out_scores_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    rows = queries.quality_scores(spark, data_dir).collect()
    assert len(rows) == len(read_rows(data_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    outcomes = [(labels[row.doc_id], row.score, row.predicted) for row in held_out]
    y_true, y_score, y_pred = np.array(outcomes).T
    assert (y_pred == y_true).mean() > 0.97
    assert y_pred[y_true == 1].mean() > 0.99
    assert (
        abs(y_score.mean() - y_true.mean()) < 0.02
        and ((y_score - y_true) ** 2).mean() < 0.025
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    docs_df = queries.read_table(spark, small_dir, "documents")
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = queries.read_table(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    flipped_label_model = queries.fit_quality_model(
        docs_df.repartition(5), str(tmp_path)
    )
    assert flipped_label_model == queries.fit_quality_model(docs_df, small_dir)


def test_prediction_uses_full_text_and_is_independent_of_length(spark, model):
    texts = [
        prose(500, 200),
        prose(501, 50_000),
        prose(502, 500) + shouted(503, 50_000),
    ]
    scored_df = model.classify(
        create_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))
    )
    assert collect_sorted_tuples(scored_df.select("doc_id", "predicted")) == [
        (0, 1),
        (1, 1),
        (2, 0),
    ]


def test_scores_all_edge_case_documents(spark, model):
    docs_df = create_df_with_conflicting_columns(
        spark, DOCUMENTS_SCHEMA, make_edge_case_documents()
    )
    scored_rows = model.classify(docs_df).collect()
    assert len(scored_rows) == len(make_edge_case_documents())
    assert all(
        0 <= row.score <= 1 if row.text else row.score == 0 for row in scored_rows
    )
    accepted_df = model.accepted(docs_df)
    assert accepted_df.dtypes == docs_df.dtypes
    assert [row.score for row in accepted_df.collect()] == ["score"] * sum(
        r.predicted for r in scored_rows
    )


@pytest.mark.parametrize("labels", [[], [(n, 1) for n in range(12)]])
def test_model_without_negative_labels_accepts_all_documents(spark, labels):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [(n, prose(n, 50)) for n in range(12)])
    assert (
        QualityModel.fit(docs_df, create_df(spark, LABELS_SCHEMA, labels))
        .accepted(docs_df)
        .count()
        == 12
    )


def test_model_round_trips_and_handles_empty_input(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    assert QualityModel.load(spark, str(tmp_path)) == model
    assert model.classify(create_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []
