"""File utilities for any Hadoop-compatible file system available to Spark."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress
from contextvars import ContextVar

from pyspark.sql import SparkSession

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("short_lived")


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _locate(spark: SparkSession, path: str):
    target = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, target = _locate(spark, path)
    return fs.isFile(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing folder."""
    fs, target = _locate(spark, path)
    return fs.isDirectory(target)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under `folder`, or an empty list if it doesn't exist."""
    fs, target = _locate(spark, folder)
    if not fs.isDirectory(target):
        return []
    target = fs.makeQualified(target)
    entries = fs.listStatus(target)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
    # Fetch all paths as one string, "{folder/a,folder/b}", to avoid a Py4J call per entry.
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return f",{listing[1:-1]}".split(f",{target.toString().rstrip('/')}/")[1:]


def find_first_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the first data file found at a path or glob `pattern`, or None."""
    fs, target = _locate(spark, pattern)

    def search(entries) -> str | None:
        for entry in entries:
            if entry.isFile():
                return entry.getPath().getName()
            children = fs.listStatus(entry.getPath())
            if name := search(
                child for child in children if child.getPath().getName()[0] not in "._"
            ):
                return name
        return None

    return search(fs.globStatus(target) or ())


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under `folder`."""
    fs, target = _locate(spark, folder)
    return fs.getContentSummary(target).getLength()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, which resolves the same way on every node."""
    fs, target = _locate(spark, path)
    return fs.makeQualified(target).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if it exists."""
    fs, target = _locate(spark, path)
    with closing(fs.create(target, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Fails if it exists."""
    write_bytes(spark, path, text.encode())


def claim(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small file if absent, and return whether its content equals `text`.

    Requires a rename that never overwrites, as on HDFS. Local file systems use a hard link instead.
    """
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    (fs, target), (_, temp_file) = _locate(spark, path), _locate(spark, temp_path)
    if fs.getScheme() == "file":
        with suppress(FileExistsError):
            os.link(
                *(
                    fs.makeQualified(file).toUri().getPath()
                    for file in (temp_file, target)
                )
            )
    else:
        fs.rename(temp_file, target)
    fs.delete(temp_file, False)
    return read_text(spark, path) == text


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file within the same file system."""
    fs, target = _locate(spark, destination)
    if not fs.rename(_locate(spark, source)[1], target):
        raise OSError(f"could not move {source} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, target = _locate(spark, path)
    if not fs.isFile(target):
        raise FileNotFoundError(f"{path} does not exist")
    with closing(fs.open(target)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_scratch_folder(spark: SparkSession, lasting: bool = False) -> str:
    """Create a folder that is shared by all executors and deleted on application exit.

    Inside `short_lived_scratch`, it is deleted when the block exits unless `lasting` is true. It is
    created under ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            _create_temp_folder(spark, tempfile.mkdtemp(prefix="moodmill-"))
        )
        checkpoint_dir = sc.getCheckpointDir()
    folder = _create_temp_folder(
        spark, f"{checkpoint_dir.rstrip('/')}/moodmill-{uuid.uuid4().hex}"
    )
    if not lasting:
        _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Write results elsewhere."""
    created_folders = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            fs, target = _locate(spark, folder)
            fs.delete(target, True)


def _create_temp_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder`, which must be uniquely named, and mark it for deletion on application exit."""
    fs, target = _locate(spark, folder)
    fs.mkdirs(target)
    fs.deleteOnExit(target)
    return folder
