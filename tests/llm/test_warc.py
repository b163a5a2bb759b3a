import gzip
import hashlib
import io
from pathlib import Path

import pytest

from moodmill.llm import queries, warc, warc_records
from tests.llm.samples import create_df_with_conflicting_columns, sort_rows, prose
from tests.support import (
    add_parquet_file,
    create_arrow_table,
    assert_same_rows,
    create_df,
    read_rows,
    run_sql,
    collect_sorted_tuples,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic page payloads, one of which mimics WARC record headers.
LARGE_HTML = f"<p>{prose(1, 400)}</p>"
FAKE_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n" * 30
)
DUPLICATE_PAYLOADS = [LARGE_HTML] * 20 + [
    "é" * 500,
    "x" * 999,
    FAKE_WARC_HEADERS,
    "",
    None,
    prose(2, 200_000),
] * 2


def read_warc_records(run):
    for path in Path(run.path("archives")).iterdir():
        with gzip.open(path) as stream:
            yield from warc_records.read_records(stream)


def test_query_matches_reference_sql(spark, small_dir, tmp_path, without_broadcasts):
    pages = [tuple(row.values()) for row in read_rows(small_dir, "pages")]
    pages += [
        (1000 - n, f"http://example.com/{n}", html)
        for n, html in enumerate(DUPLICATE_PAYLOADS)
    ]
    add_parquet_file(
        tmp_path / "pages.parquet", create_arrow_table(PAGES_SCHEMA, pages)
    )
    expected = run_sql(tmp_path, queries.ARCHIVED_PAGES_SQL)
    assert expected["record_type"].to_pylist().count("revisit") == 22
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("page_id", [7, None])
def test_exact_duplicate_rows_share_one_response_record(spark, tmp_path, page_id):
    pages = (
        [(page_id, "u", LARGE_HTML)] * 9
        + [(1, "u", "small")] * 2
        + [(2, "u", FAKE_WARC_HEADERS)]
    )
    create_df(spark, PAGES_SCHEMA, pages).repartition(3).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = run_sql(tmp_path, queries.ARCHIVED_PAGES_SQL)
    assert expected["record_type"].to_pylist().count("revisit") == 8
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
    run = warc.write_archives(
        create_df(spark, PAGES_SCHEMA, pages), str(tmp_path / "archives")
    )
    record_ids = [headers["warc-record-id"] for headers, _ in read_warc_records(run)]
    assert len(set(record_ids)) == len(record_ids)


def test_headers_are_generated_per_record_and_revisits_reference_response(
    spark, tmp_path
):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://example.com/{n}", LARGE_HTML) for n in range(30)],
    )
    run = warc.write_archives(
        pages_df.repartition(2), str(tmp_path), bytes_per_file=2000
    )
    assert run.summary["files"] > 2
    assert (run.summary["responses"], run.summary["revisits"]) == (1, 29)
    records = list(read_warc_records(run))
    assert (
        len({headers["warc-record-id"] for headers, _ in records})
        == 30 + run.summary["files"]
    )
    (response,) = [
        headers for headers, block in records if LARGE_HTML.encode() in block
    ]
    for headers, block in records:
        block_digest = warc_records.parse_warc_digest(headers["warc-block-digest"])
        assert block_digest == hashlib.sha1(block).hexdigest()
        if headers["warc-type"] == "revisit":
            assert headers["warc-refers-to"] == response["warc-record-id"]
            assert headers["warc-refers-to-target-uri"] == "http://example.com/29"
            assert headers["warc-payload-digest"] == response["warc-payload-digest"]


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages = [(n, "u", html) for n, html in enumerate(DUPLICATE_PAYLOADS)]
    pages += [
        (None, "u", LARGE_HTML),
        (99, "a", LARGE_HTML),
        (99, "b", LARGE_HTML),
        (99, "b", LARGE_HTML),
        (-3, "ü", "x"),
    ]
    invalid_url_pages = [(200, None, "x"), (201, "a b\r\nWARC-Type: revisit", "x")]
    output_dir = str(tmp_path / "with space")
    run = warc.write_archives(
        create_df_with_conflicting_columns(
            spark, PAGES_SCHEMA, pages + invalid_url_pages
        ),
        output_dir,
    )
    expected = [(id_, url, html or "") for id_, url, html in pages]
    expected += [
        (200, "about:blank", "x"),
        (201, "a%20b%0D%0AWARC-Type:%20revisit", "x"),
    ]
    assert collect_sorted_tuples(
        warc.read_pages(spark, run.path("archives"))
    ) == sort_rows(expected)
    headers_df = warc.read_headers(spark, output_dir).filter(
        "page_id = 99 OR page_id IS NULL"
    )
    expected_headers = [
        ("a", "revisit", 99),
        ("b", "response", None),
        ("b", "revisit", 99),
    ]
    assert collect_sorted_tuples(
        headers_df.select("url", "record_type", "refers_to")
    ) == [*expected_headers, ("u", "revisit", 99)]


def test_external_revisit_without_response_is_unresolved(spark, tmp_path):
    raw_headers = f"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest:\r\n sha1:{'AB' * 20}\r\n"
    (tmp_path / "plain.warc").write_bytes(
        f"{raw_headers}Content-Length: 0\r\n\r\n\r\n\r\n".encode()
    )
    (row,) = warc.read_headers(spark, str(tmp_path)).collect()
    assert (row.payload_digest, row.payload_bytes, row.refers_to) == (
        "ab" * 20,
        None,
        None,
    )


@pytest.mark.parametrize(
    "content", [b"<html>\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"]
)
def test_corrupt_file_raises_value_error(content):
    with pytest.raises(ValueError):
        list(warc_records.read_records(io.BytesIO(content)))


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        warc.write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path)).summary[
            "files"
        ]
        == 0
    )
    assert warc.read_headers(spark, str(tmp_path)).collect() == []
