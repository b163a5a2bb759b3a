import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from moodmill.llm import queries
from moodmill.llm.token_files import (
    FILES_SCHEMA,
    TokenFile,
    read_documents,
    write_token_files,
)
from moodmill.session import default_settings
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df_with_conflicting_columns,
    sort_rows,
    make_edge_case_documents,
    prose,
)
from tests.support import create_df, read_rows, collect_sorted_tuples


def encode_document(tokenizer, text, eos_id=2):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def read_token_ids(spark, path):
    rows = read_documents(spark, path).orderBy("start").collect()
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def test_query_offsets_and_checksums_match_reference_tokenizer(
    spark, small_dir, tokenizer
):
    expected, offset = [], 0
    for row in sorted(read_rows(small_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array(encode_document(tokenizer, row["text"]), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        collect_sorted_tuples(queries.token_file_contents(spark, small_dir)) == expected
    )


def test_edge_case_documents_round_trip_in_id_order(spark, tmp_path, tokenizer):
    docs = make_edge_case_documents()
    output_dir = str(tmp_path / "with space")
    write_token_files(
        create_df_with_conflicting_columns(spark, DOCUMENTS_SCHEMA, docs),
        output_dir,
        2,
        sequence_length=7,
    )
    actual = read_token_ids(spark, output_dir)
    assert sort_rows(actual) == sort_rows(
        (id_, encode_document(tokenizer, text)) for id_, text in docs
    )
    assert [id_ for id_, _ in actual] == [id_ for id_, _ in sort_rows(docs)]


def test_sequences_are_memory_mapped_and_padding_is_masked(spark, tmp_path, tokenizer):
    docs = [(doc_id, prose(doc_id, 30)) for doc_id in range(40)]
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        docs_df = create_df(spark, DOCUMENTS_SCHEMA, docs)
        run = write_token_files(
            docs_df, str(tmp_path), 2, sequence_length=16, tokens_per_file=300
        )
    Path(run.path("tokens"), "left-by-a-failed-task.arrows").write_bytes(b"cut off")
    manifest_rows = (
        run.read_table("files", FILES_SCHEMA).orderBy("first_sequence").collect()
    )
    assert len(manifest_rows) > 8 and len(read_token_ids(spark, str(tmp_path))) == len(
        docs
    )

    allocated_before = pa.total_allocated_bytes()
    token_files = [
        TokenFile(Path(run.path("tokens"), row.file).as_uri()) for row in manifest_rows
    ]
    sequences = [file[index] for file in token_files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask), ids.itemsize) for ids, mask in sequences} == {
        (16, 16, 2)
    }
    unmasked = np.concatenate([ids[np.array(mask)] for ids, mask in sequences])
    assert unmasked.tolist() == [
        id_ for _, text in docs for id_ in encode_document(tokenizer, text)
    ]
    assert run.summary["n_sequences"] == len(sequences)


def test_supports_custom_tokenizer_and_ids_above_uint16(spark, tmp_path):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = [(1, "Hello,  World's end"), (2, None)]
    write_token_files(
        create_df(spark, DOCUMENTS_SCHEMA, docs), str(tmp_path), 70_000, tokenizer_path
    )
    expected = [
        (id_, encode_document(Tokenizer.from_file(tokenizer_path), text, 70_000))
        for id_, text in docs
    ]
    assert read_token_ids(spark, str(tmp_path)) == expected


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        write_token_files(
            create_df(spark, DOCUMENTS_SCHEMA, []), str(tmp_path), 2
        ).summary["n_files"]
        == 0
    )
    assert read_token_ids(spark, str(tmp_path)) == []
