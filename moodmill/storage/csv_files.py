"""Read and write UTF-8 CSV with a header, in a dialect that round-trips losslessly."""

import uuid
from datetime import datetime, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from moodmill.storage import folders

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with quoted line breaks are not splittable on read, so cap their size.
_ROWS_PER_FILE = 1_000_000

# Export names consist of a prefix and the run timestamp.
_EXPORT_NAME_FORMAT = "outbound_%Y%m%d_%H%M%S"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, with nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_csv`, failing on any record that doesn't match `schema`."""
    # Use a null sentinel that matches no value, so only unquoted empty fields are read as null.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.csv(path, schema=schema, multiLine=True, mode="FAILFAST")


def export_csv(df: DataFrame, folder: str, timestamp: datetime | None = None) -> str:
    """Write `df` to a new timestamped export in `folder` and return its path."""
    stem = (timestamp or datetime.now(timezone.utc)).strftime(_EXPORT_NAME_FORMAT)
    existing_names = set(folders.list_names(df.sparkSession, folder))
    candidates = (f"{stem}_{attempt}" if attempt else stem for attempt in count())
    path = f"{folder}/{next(name for name in candidates if name not in existing_names)}"
    write_csv(df, path)
    return path
