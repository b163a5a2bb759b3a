"""Read labelled posts from zip archives of Latin-1 CSV files.

Python only decompresses members, incrementally, into blocks of complete lines. The blocks are then
repartitioned and parsed in the JVM, so a single large archive doesn't cause task skew.
"""

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    decode,
    lit,
    posexplode_outer,
    replace,
    split,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from moodmill.sources.delimited import POST_COLUMNS, parse_labeled_posts

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_KEY = ("archive_id", "member_name", "line_no")

# Values of the ``status`` column returned by `unpack`.
GOOD = "good"
REJECTED = "rejected"
MEMBER = "member"
READABLE = "readable"
UNREADABLE = "unreadable"

_BLOCK_BYTES = 1 << 20

# Buffer members up to this total size during verification to avoid decompressing them twice.
_MAX_BUFFER_BYTES = 16 << 20

_BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "status": pa.string(),
        "file_name": pa.string(),
        "member_name": pa.string(),
        "n_bytes": pa.int64(),
        "first_line_no": pa.int64(),
        "content": pa.binary(),
    }
)

# Exceptions that zipfile raises for truncated, corrupt, encrypted and unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _read_archive_blocks(
    file_name: str, zip_bytes: bytes, member_prefix: str
) -> Iterator[dict]:
    try:
        status, blocks = READABLE, _read_verified_blocks(zip_bytes, member_prefix)
    except _CORRUPT_ARCHIVE_ERRORS:
        status, blocks = UNREADABLE, ()
    yield {"status": status, "file_name": file_name}
    yield from blocks


def _read_verified_blocks(zip_bytes: bytes, member_prefix: str) -> Iterable[dict]:
    """Verify all member checksums before returning blocks, so a corrupt archive yields no lines."""

    def is_matching_csv(member: zipfile.ZipInfo) -> bool:
        return member.filename.startswith(member_prefix) and member.filename.endswith(
            ".csv"
        )

    archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    csv_members = list(filter(is_matching_csv, archive.infolist()))
    fits_in_buffer = (
        sum(member.file_size for member in csv_members) <= _MAX_BUFFER_BYTES
    )
    for member in archive.infolist():
        if not (fits_in_buffer and is_matching_csv(member)):
            with archive.open(member) as stream:
                while stream.read(_BLOCK_BYTES):
                    pass
    blocks = _read_member_blocks(archive, csv_members)
    return list(blocks) if fits_in_buffer else blocks


def _read_member_blocks(
    archive: zipfile.ZipFile, members: list[zipfile.ZipInfo]
) -> Iterator[dict]:
    for member in members:
        name = member.filename
        yield {"status": MEMBER, "member_name": name, "n_bytes": member.file_size}
        with archive.open(member) as stream:
            line_no = 1
            while block := stream.read(_BLOCK_BYTES) + stream.readline():
                yield {"member_name": name, "first_line_no": line_no, "content": block}
                line_no += block.count(b"\n")


def _decompress_batches(
    batches: Iterator[pa.RecordBatch], member_prefix: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pending_rows, pending_bytes = [], 0
        for archive_id, file_name, zip_bytes in zip(*batch.columns):
            for block in _read_archive_blocks(
                file_name.as_py(), zip_bytes.as_py(), member_prefix
            ):
                pending_rows.append({"archive_id": archive_id.as_py(), **block})
                pending_bytes += len(block.get("content", b""))
                if pending_bytes >= _BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(pending_rows, _BLOCK_SCHEMA)
                    pending_rows, pending_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending_rows, _BLOCK_SCHEMA)


def decompress_archives(archives_df: DataFrame, member_prefix: str = "") -> DataFrame:
    """Decompress CSV members into ``content`` blocks of complete lines, plus metadata rows."""
    return archives_df.select("archive_id", "file_name", "zip_bytes").mapInArrow(
        partial(_decompress_batches, member_prefix=member_prefix),
        from_arrow_schema(_BLOCK_SCHEMA),
    )


def unpack(archives_df: DataFrame, member_prefix: str = "") -> DataFrame:
    """Extract and parse the CSV members whose names start with `member_prefix`.

    ``status`` identifies the row type. Each archive produces one readable or unreadable row with
    its ``file_name``. Each member produces one row with its ``n_bytes``. Each non-empty line
    produces either a good row with the post's fields or a rejected row with the raw ``line``.
    """
    blocks_df = decompress_archives(archives_df, member_prefix)
    text = replace(decode("content", "ISO-8859-1"), lit("\r\n"), lit("\n"))
    lines_df = (
        blocks_df.repartition("archive_id", "member_name", "first_line_no")
        .select("*", posexplode_outer(split(text, "\n")).alias("offset", "line"))
        .where(col("line").isNull() | (col("line") != ""))
    )
    is_valid = col("valid")
    return parse_labeled_posts(lines_df).select(
        "archive_id",
        "member_name",
        (col("first_line_no") + col("offset")).alias("line_no"),
        *POST_COLUMNS,
        when(~is_valid, col("line")).alias("line"),
        "file_name",
        "n_bytes",
        coalesce("status", when(is_valid, GOOD).otherwise(REJECTED)).alias("status"),
    )


def select_valid_posts(entries_df: DataFrame) -> DataFrame:
    """Select the valid, typed posts from the output of `unpack`."""
    return entries_df.where(col("status") == GOOD).select(*LINE_KEY, *POST_COLUMNS)


def summarize_archives(entries_df: DataFrame) -> DataFrame:
    """Return one row per archive with a ``readable`` flag and member, byte and line counts."""
    status = col("status")
    # Using file_name as a grouping key lets the pass over every line use a hash aggregate.
    counts_df = entries_df.groupBy("archive_id", "file_name", "status").agg(
        count("*").alias("entries"), F.sum("n_bytes").alias("n_bytes")
    )

    def count_entries(target_status: str) -> Column:
        return F.sum(when(status == target_status, col("entries")).otherwise(0))

    return counts_df.groupBy("archive_id").agg(
        F.max("file_name").alias("file_name"),
        bool_or(status == READABLE).alias("readable"),
        count_entries(MEMBER).alias("n_members"),
        zeroifnull(F.sum("n_bytes")).alias("n_bytes"),
        count_entries(GOOD).alias("n_good"),
        count_entries(REJECTED).alias("n_rejected"),
    )
