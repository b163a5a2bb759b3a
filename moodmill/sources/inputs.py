"""Readers for job inputs stored as Parquet tables or raw files.

A location is a path or a glob. It is treated as a table when its name, or that of its files, ends
in ``.parquet``. The output of a load job can be used in place of its raw input.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from moodmill import schemas
from moodmill.operators.ordering import number_lines
from moodmill.operators.rows import ensure_parallelism
from moodmill.sources import delimited
from moodmill.sources.archives import GOOD
from moodmill.storage import folders
from moodmill.storage.collection import Collection
from moodmill.storage.runs import Run, find_run

# Stop words are inlined into the cleaning expression, so their number is capped.
MAX_STOP_WORDS = 50_000

LATIN_1 = "ISO-8859-1"


def is_table(spark: SparkSession, location: str) -> bool:
    """Return whether `location` contains Parquet rather than raw files."""
    if location.rstrip("/").endswith(".parquet"):
        return True
    return (folders.find_first_file(spark, location) or "").endswith(".parquet")


def _get_table_columns(spark: SparkSession, location: str) -> set[str] | None:
    """Return a table's lowercased column names, or None if it has no files yet."""
    if not folders.find_first_file(spark, location):
        return None
    return {name.lower() for name in spark.read.parquet(location).columns}


def _check_columns(location: str, columns: set[str] | None, schema: str) -> None:
    missing = [
        name
        for name in StructType.fromDDL(schema).names
        if columns and name not in columns
    ]
    if missing:
        raise ValueError(
            f"the table at {location} lacks the columns {', '.join(missing)}"
        )


def require_columns(spark: SparkSession, location: str, schema: str) -> None:
    """Raise if the table is missing a column of `schema`, which Spark would read as all null."""
    _check_columns(location, _get_table_columns(spark, location), schema)


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet table with an explicit schema, validating that all columns exist."""
    require_columns(spark, location, schema)
    return spark.read.schema(schema).parquet(location)


def _resolve_table_path(spark: SparkSession, location: str, name: str) -> str:
    """Return the path of table `name` if `location` is a job output, otherwise `location`."""
    run = find_run(spark, location)
    return run.path(name) if run else location


def _read_typed(
    spark: SparkSession, location: str, columns: set[str], schema: str
) -> DataFrame:
    """Read a typed table as parsed lines, with ``valid`` false for rows a load job rejected."""
    _check_columns(location, columns, schema)
    df = spark.read.schema(f"{schema}, line string, status string").parquet(location)
    is_valid = col("status") == GOOD if "status" in columns else lit(True)
    return df.withColumn("valid", is_valid).drop("status")


def _read_parsed(
    spark: SparkSession,
    location: str,
    schema: str,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read rows of `schema` plus ``line`` and ``valid``, from raw lines or a typed table."""
    if not is_table(spark, location):
        return parse(read_lines(spark, location))
    columns = _get_table_columns(spark, location)
    if columns and columns.issuperset(StructType.fromDDL(schema).names):
        return _read_typed(
            spark, location, {*columns, "file_name"}, f"file_name string, {schema}"
        )
    _check_columns(location, columns, schemas.FILE_LINES)
    return parse(spark.read.schema(schemas.FILE_LINES).parquet(location))


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text as rows of ``file_name`` and ``line``."""
    if is_table(spark, location):
        return read_table(spark, location, schemas.FILE_LINES)
    return spark.read.text(location).select(
        "_metadata.file_name", col("value").alias("line")
    )


def read_ratings(spark: SparkSession, location: str, holding: str = "") -> DataFrame:
    """Read ratings with ``file_name``, ``line`` and ``valid``, from raw lines or a typed table.

    As an optimization, lines without the substring `holding` are filtered out before parsing.
    """

    def parse(lines: DataFrame) -> DataFrame:
        # Even a small file contains many lines, so parallelize the parsing.
        return delimited.parse_ratings(
            ensure_parallelism(_filter_containing(lines, holding), "line")
        )

    return _read_parsed(
        spark, _resolve_table_path(spark, location, "ratings"), schemas.RATINGS, parse
    )


def read_readings(spark: SparkSession, location: str, holding: str = "") -> DataFrame:
    """Read weather station readings. See `read_ratings` for the inputs and filtering."""

    def parse(lines: DataFrame) -> DataFrame:
        return delimited.parse_readings(_filter_containing(lines, holding))

    return _read_parsed(
        spark, _resolve_table_path(spark, location, "readings"), schemas.READINGS, parse
    )


def _filter_containing(lines: DataFrame, substring: str) -> DataFrame:
    return lines.filter(col("line").contains(substring)) if substring else lines


def read_titles(spark: SparkSession, location: str) -> DataFrame:
    """Read one ``title`` per ``movie_id``, from the movie list or the output of `load_titles`."""
    if run := find_run(spark, location):
        return read_table(spark, run.path("titles"), schemas.TITLES)
    return delimited.build_title_lookup(read_numbered_lines(spark, location))


def decoded_line(encoding: str) -> Column:
    """Decode the ``value`` column of LF-delimited text from `encoding`, stripping a trailing CR."""
    value = col("value")
    content = value.cast("binary")
    trimmed = F.substring(content, 1, length(content) - 1)
    content = when(value.endswith("\r"), trimmed).otherwise(content)
    if encoding.upper() == "UTF-8":
        return make_valid_utf8(content.cast("string"))
    return decode(content, encoding)


def read_encoded_lines(
    spark: SparkSession, location: str, encoding: str = LATIN_1
) -> DataFrame:
    """Read text files as rows of ``file_name`` and ``line``. Accepts LF or CRLF line endings."""
    lines = spark.read.text(location, lineSep="\n")
    return lines.select("_metadata.file_name", decoded_line(encoding).alias("line"))


def read_numbered_lines(
    spark: SparkSession, location: str, encoding: str = LATIN_1
) -> DataFrame:
    """Read text as rows of ``line_no`` and ``line``. Accepts LF or CRLF line endings."""
    if is_table(spark, location):
        return read_table(spark, location, schemas.NUMBERED_LINES)
    lines = read_encoded_lines(spark, location, encoding).select("line")
    return number_lines(lines, "line_no").select("line_no", "line")


def read_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Read received lines with ``arrival_id``, which is the line number for raw files."""
    if is_table(spark, location):
        return ensure_parallelism(
            read_table(spark, location, schemas.ARRIVING_LINES), "arrival_id"
        )
    lines = spark.read.text(location).select(
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("line"),
    )
    return number_lines(lines, "arrival_id").select("arrival_id", "received_at", "line")


def read_posts(
    spark: SparkSession,
    location: str,
    encoding: str = "UTF-8",
    aside: Run | None = None,
) -> DataFrame:
    """Read labelled posts with ``row_no``. Raw files are headerless CSV in `encoding`.

    Each raw post is a line of six fields whose label and id are valid or empty. Malformed lines
    are counted and written to the ``rejected`` table of the run `aside`. If no run is given, they
    raise a ValueError.
    """
    location = _resolve_table_path(spark, location, "posts")
    columns = "row_no", *delimited.POST_COLUMNS
    if is_table(spark, location):
        table_columns = _get_table_columns(spark, location) or set()
        posts = _read_typed(
            spark, location, table_columns, schemas.LABELED_POSTS
        ).filter("valid")
        # Sampling is keyed on row_no, so rows without one would all get the same random value.
        row_no_error = raise_error(
            "a table of labelled posts needs a row_no in every row"
        )
        return posts.select(*columns).withColumn(
            "row_no", coalesce("row_no", row_no_error)
        )

    lines = read_numbered_lines(spark, location, encoding).withColumnRenamed(
        "line_no", "row_no"
    )
    parsed = delimited.parse_labeled_posts(
        lines.filter(col("line") != ""), allow_empty=True
    )
    rejected = parsed.filter(~col("valid")).select("row_no", "line")
    if aside:
        aside.write_table("rejected", rejected, rejected=count("*"))
    elif first_rejected := rejected.first():
        raise ValueError(
            f"line {first_rejected.row_no} of {location} is not a post of six fields; "
            "load-post-files sets such lines aside"
        )
    return parsed.filter("valid").select(*columns)


def read_posts_repartitioned(
    spark: SparkSession,
    location: str,
    encoding: str = "UTF-8",
    aside: Run | None = None,
) -> DataFrame:
    """Like `read_posts`, but repartition so text-heavy jobs use every core even for one file."""
    return ensure_parallelism(read_posts(spark, location, encoding, aside), "row_no")


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read zip archives as rows. For raw files, ``archive_id`` is a stable hash of the path."""
    if is_table(spark, location):
        return read_table(spark, location, schemas.ARCHIVES)
    files = spark.read.load(location, format="binaryFile", pathGlobFilter="*.zip")
    return files.select(
        xxhash64("path").alias("archive_id"),
        "_metadata.file_name",
        col("content").alias("zip_bytes"),
    )


def read_documents(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read documents with an explicit schema from a collection, a table or JSON Lines files."""
    if collection := Collection.find(spark, location):
        return collection.read().select(StructType.fromDDL(schema).names)
    if is_table(spark, location):
        return read_table(spark, location, schema)
    return spark.read.json(location, schema=schema, mode="FAILFAST")


def read_stop_words(spark: SparkSession, location: str) -> tuple[str, ...]:
    """Return the sorted, deduplicated stop words. Raw files contain one word per line."""
    if is_table(spark, location):
        words = read_table(spark, location, schemas.STOP_WORDS)
    else:
        words = spark.read.text(location)
    rows = words.take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"{location} holds more than {MAX_STOP_WORDS} stop words")
    return tuple(sorted({word for (word,) in rows if word}))
