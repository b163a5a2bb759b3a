"""Read and write web pages as WARC archives with deduplicated payloads.

Headers are shuffled by payload digest to choose the record that stores each payload. Duplicates
become revisit records, which readers join back to their responses on the same digest.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha1,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodmill.llm import warc_records, workers
from moodmill.llm.arrays import iter_text_slices
from moodmill.llm.tables import MaterializedTable, store, text_or_empty
from moodmill.storage import folders
from moodmill.storage.runs import Run, find_run, publish

RESPONSE, REVISIT = "response", "revisit"

# Standard WARC profile for revisits whose payload digest matches an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "about:blank"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f\s]")

_FILES_SCHEMA = "file string, responses bigint, revisits bigint, bytes bigint"
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)
_READ_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 1000,
    bytes_per_file: int = 1 << 30,
    compression_level: int = 3,
) -> Run:
    """Publish archives at `location` with one record per row of ``page_id``, ``url`` and ``html``.

    Among rows with identical payloads of at least `min_revisit_bytes`, the largest id becomes the
    response and the rest become revisits. All records get new ids, dates and digests. The run
    contains the ``archives`` folder and the ``files`` manifest table, which lists valid archives.

    Null html becomes an empty payload, and payloads are never truncated. A null id sorts first and
    its header is omitted. Ties on id are broken by URL, and exact duplicates of the response row
    become revisits. A null URL becomes ``about:blank``, and whitespace in URLs is percent-encoded.
    Other columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    workers.prepare_workers(spark)
    records = _plan_records(pages, min_revisit_bytes)
    date = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    with publish(spark, location) as run:
        writer = _WarcWriter(
            folders.as_uri(spark, run.path("archives")), date, compression_level
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_text_slices(batch["payload"])
            )
            rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
            for file_index, first_row in enumerate(rows):
                name = workers.file_name(file_index, ".warc.gz")
                counts = writer.write_file(
                    name, chain([first_row], rows), bytes_per_file
                )
                yield pa.RecordBatch.from_pylist([{"file": name, **counts}])

        totals = {
            name: zeroifnull(F.sum(name)) for name in ("responses", "revisits", "bytes")
        }
        run.write_table(
            "files",
            records.mapInArrow(write_partition, _FILES_SCHEMA),
            files=count("*"),
            **totals,
        )
    return run


def read_headers(spark: SparkSession, location: str) -> DataFrame:
    """Read response and revisit headers from `location`, resolving each revisit to its response.

    `location` is the output of `write_archives`, or a folder of ``.warc`` or ``.warc.gz`` files.
    The columns are ``page_id``, ``url``, ``record_id``, ``record_type``, and the full payload's
    ``payload_bytes`` and hex ``payload_digest``. For revisits, ``refers_to`` and
    ``refers_to_record`` hold the response's page id and record id. If the response is missing, both
    are null, as is ``payload_bytes``. Other record types are skipped; corrupt files raise an error.
    """
    headers = store(_scan(spark, location, with_payloads=False).drop("payload")).rows
    responses = headers.where(col("record_type") == RESPONSE)
    original = F.max(struct("page_id", "record_id", "payload_bytes")).alias("original")
    originals = store(responses.groupBy("payload_digest").agg(original)).rows
    revisits = headers.where(col("record_type") == REVISIT)
    resolved = revisits.join(originals, "payload_digest", "left").withColumns(
        {
            "payload_bytes": col("original.payload_bytes"),
            "refers_to": col("original.page_id"),
            "refers_to_record": col("original.record_id"),
        }
    )
    return responses.unionByName(resolved.drop("original"), allowMissingColumns=True)


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``page_id``, ``url`` and ``html`` of each record listed by `read_headers`.

    A revisit gets its response's payload, or null if the response is missing. Pass the result to
    `write_archives` to merge several crawls into one deduplicated set of archives.
    """
    records = store(_scan(spark, location, with_payloads=True)).rows
    responses = records.where(col("record_type") == RESPONSE)
    revisits = records.where(col("record_type") == REVISIT).drop("payload")
    revisit_digests = store(revisits.select("payload_digest").distinct())
    payloads = responses.join(revisit_digests.lookup, "payload_digest").select(
        "payload_digest", "payload"
    )
    payloads = store(payloads.dropDuplicates(["payload_digest"])).rows
    resolved = responses.unionByName(revisits.join(payloads, "payload_digest", "left"))
    return resolved.select(
        "page_id", "url", col("payload").cast("string").alias("html")
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page``, its ``original`` if duplicated, and its payload (null for revisits)."""
    url = coalesce(make_valid_utf8(col("url").cast("string")), lit(_UNKNOWN_URL))
    page = struct(col("page_id").cast("bigint").alias("id"), url.alias("url"))
    records = pages.select(
        page.alias("page"), text_or_empty("html").cast("binary").alias("payload")
    )
    records = records.withColumns(
        {"digest": unhex(sha1("payload")), "size": length("payload")}
    )
    duplicates = _find_duplicate_payloads(
        records.where(col("size") >= min_revisit_bytes)
    )
    is_response = isnull("original") | (col("original") == col("page"))
    planned = records.join(duplicates.lookup, "digest", "left")
    planned = planned.withColumn("payload", when(is_response, col("payload")))
    if duplicates.figures["ties"]:
        is_tied_response = col("is_tied").eqNullSafe(True) & is_response
        planned = planned.where(~is_tied_response).unionByName(
            _break_ties(planned.where(is_tied_response))
        )
    return planned.drop("is_tied")


def _find_duplicate_payloads(records: DataFrame) -> MaterializedTable:
    """Return each duplicated ``digest`` with its ``original`` page and an ``is_tied`` flag.

    ``is_tied`` is true if that page has multiple rows, i.e. its first and last row numbers differ.
    """
    row_no = col("row_no")
    headers = records.select(
        "digest", "page", monotonically_increasing_id().alias("row_no")
    )
    first, last = (
        F.max(struct("page", order.alias("order"))) for order in (-row_no, row_no)
    )
    groups = headers.groupBy("digest").agg(
        last["page"].alias("original"),
        (last["order"] != -first["order"]).alias("is_tied"),
        count("*").alias("count"),
    )
    return store(groups.where(col("count") > 1).drop("count"), ties=count_if("is_tied"))


def _break_ties(tied_rows: DataFrame) -> DataFrame:
    """Keep the payload on one row per digest. Rows are materialized to give them stable ids."""
    tied_rows = store(
        tied_rows.withColumn("row_no", monotonically_increasing_id())
    ).rows
    first_rows = store(tied_rows.groupBy("digest").agg(F.min("row_no").alias("winner")))
    payload = when(col("row_no") == col("winner"), col("payload"))
    resolved = tied_rows.join(first_rows.lookup, "digest").withColumn(
        "payload", payload
    )
    return resolved.drop("row_no", "winner")


class _WarcWriter:
    """Writes the planned records of one run."""

    def __init__(self, folder: str, date: str, level: int):
        self._folder = folder
        self._date = date
        self._level = level
        self._namespace = uuid.uuid4()

    def write_file(
        self, name: str, rows: Iterator[dict], max_bytes: int
    ) -> dict[str, int]:
        """Write `rows` until the file reaches `max_bytes`, and return record and byte counts."""
        counts = {"responses": 0, "revisits": 0, "bytes": 0}
        with workers.create_file(f"{self._folder}/{name}") as sink:
            counts["bytes"] += sink.write(self._file_record(name))
            for row in rows:
                counts["bytes"] += sink.write(self._page_record(**row))
                counts["revisits" if row["payload"] is None else "responses"] += 1
                if counts["bytes"] >= max_bytes:
                    break
        return counts

    def _headers(self, record_type: str, record_id: uuid.UUID) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{record_id.urn}>",
            "WARC-Date": self._date,
        }

    def _file_record(self, name: str) -> bytes:
        headers = self._headers("warcinfo", uuid.uuid4())
        headers |= {"WARC-Filename": name, "Content-Type": "application/warc-fields"}
        block = b"software: moodmill\r\nformat: WARC File Format 1.1\r\n"
        return warc_records.compress_record(headers, block, self._level)

    def _page_record(
        self,
        page: dict,
        original: dict | None,
        digest: bytes,
        size: int,
        payload: bytes | None,
    ) -> bytes:
        # Derive the response id from the digest so revisits in other tasks can reference it.
        response_id = uuid.uuid5(self._namespace, digest) if original else uuid.uuid4()
        if payload is None:
            headers = self._headers(REVISIT, uuid.uuid4()) | {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": f"<{response_id.urn}>",
                "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
                "WARC-Refers-To-Date": self._date,
            }
        else:
            headers = self._headers(RESPONSE, response_id)
        headers |= {
            "WARC-Target-URI": _escape_header_url(page["url"]),
            "WARC-Page-ID": page["id"],
            "WARC-Payload-Digest": warc_records.format_warc_digest(digest),
            "Content-Type": "application/http;msgtype=response",
        }
        block = warc_records.build_http_header(size) + (payload or b"")
        return warc_records.compress_record(headers, block, self._level)


def _escape_header_url(url: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _list_files(spark: SparkSession, location: str) -> DataFrame:
    if run := find_run(spark, location):
        folder = folders.as_uri(spark, run.path("archives"))
        return run.read_table("files", _FILES_SCHEMA).select(
            concat(lit(f"{folder}/"), "file")
        )
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    return spark.read.load(location, "binaryFile", **options).select(
        "_metadata.file_path"
    )


def _scan(spark: SparkSession, location: str, with_payloads: bool) -> DataFrame:
    """Read records without resolving revisits. One task streams each file, regardless of size."""
    workers.prepare_workers(spark)
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for uri in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            with workers.open_input_stream(uri) as stream:
                for headers, block in warc_records.read_records(stream):
                    if headers.get("warc-type") in (RESPONSE, REVISIT):
                        rows.append(_parse_record(headers, block, with_payloads))
                        batch_bytes += len(block) + 1000
                    if batch_bytes >= _READ_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = store(_list_files(spark, location).toDF("uri"))
    return files.rows.repartition(max(files.count, 1)).mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def _parse_record(headers: dict[str, str], block: bytes, with_payload: bool) -> dict:
    page_id = headers.get("warc-page-id", "")
    row = {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
    }
    if row["record_type"] == REVISIT:
        digest_header = headers.get("warc-payload-digest", "")
        return row | {"payload_digest": warc_records.parse_warc_digest(digest_header)}
    payload = warc_records.extract_payload(headers, block)
    return row | {
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "payload_bytes": len(payload),
        "payload": payload if with_payload else None,
    }
