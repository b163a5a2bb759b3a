"""Helpers for shipping this package to Python workers and accessing shared storage from tasks."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from moodmill.storage import folders

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_prepared_sessions = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers so they can import it without installing it.

    Also sets a small Arrow batch size for the session unless one is already configured. Whole
    documents fill batches to the limit, and the JVM and worker each hold several copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))
    package = Path(__file__).parents[1]
    if spark.sparkContext in _prepared_sessions or not package.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    # The archive must remain available because replacement executors fetch it on startup.
    folder = folders.create_scratch_folder(spark, lasting=True)
    path = f"{folder}/{package.name}-{uuid.uuid4().hex[:8]}.zip"
    folders.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(folders.as_uri(spark, path))
    _prepared_sessions.add(spark.sparkContext)


def file_name(file_index: int, suffix: str) -> str:
    """Build a file name for the current task. Names sort by partition, then `file_index`.

    Names are unique per task attempt. Tasks return the names and Spark commits only one attempt's
    rows, so readers that use the returned names never see files from a failed attempt.
    """
    return f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex[:12]}{suffix}"


def _locate(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a:// scheme for S3, while Arrow expects s3://.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing without compression, regardless of its extension."""
    filesystem, path = _locate(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_input_stream(uri: str) -> io.BufferedReader:
    """Open a file for sequential reads, decompressing it based on its extension."""
    filesystem, path = _locate(uri)
    return io.BufferedReader(filesystem.open_input_stream(path), 1 << 20)


def memory_map_file(uri: str) -> pa.NativeFile:
    """Memory-map a local file for zero-copy reads, or open a remote file for random access."""
    filesystem, path = _locate(uri)
    is_local = isinstance(filesystem, LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)
