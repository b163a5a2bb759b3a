"""Atomic publishing of job outputs.

Each job run writes to a new folder under its output location, then commits by creating the next
numbered marker in ``_published``. The latest marker points to the current outputs. As a result,
reruns supersede earlier or partial outputs without deleting anything, readers never see a
partially written model, and concurrent commits are serialized.

Markers are sharded into nested folders of up to 1,000 entries and indexed by tag in ``_tags``, so
the cost of publishing or looking up a run does not grow with the number of runs.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime, timezone
from threading import Thread
from typing import NamedTuple
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from moodmill.storage import folders
from moodmill.storage.csv_files import write_csv

log = logging.getLogger(__name__)

_MARKERS = "_published"
_MARKER_LEVELS = 3
_OBSERVATION_SECONDS = 60


def _wait_for_observed_metrics(observation: Observation) -> dict:
    """Return the observed metrics, or an empty dict if they aren't available within the timeout.

    Spark delivers metrics through listener events, which it can drop under load. It also reports
    none for a part of the plan that was pruned because it produced no rows.
    """
    metrics = {}

    def fetch_metrics() -> None:
        with suppress(Py4JJavaError):
            metrics.update(observation.get)

    thread = Thread(target=fetch_metrics, daemon=True)
    thread.start()
    thread.join(_OBSERVATION_SECONDS)
    return metrics


class Run:
    """A job run's output folder and the metrics saved in it as ``summary.json``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.summary: dict = {}
        self.tables: dict[str, DataFrame] = {}
        self._watched: list[tuple[Observation, DataFrame]] = []

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.folder}/{name}"

    def watch(self, df: DataFrame, **metrics: Column) -> DataFrame:
        """Return `df` with `metrics` observed. The next table write from it adds them to the summary."""
        observation = Observation()
        aggregates = [agg.alias(key) for key, agg in metrics.items()]
        self._watched.append((observation, df.agg(*aggregates)))
        return df.observe(observation, *aggregates)

    def write_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        **metrics: Column,
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back.

        `metrics` are aggregates that are computed during the write and added to the summary.
        """
        observation = Observation()
        aggregates = [agg.alias(key) for key, agg in metrics.items()]
        observed_df = df.observe(observation, *aggregates) if metrics else df
        observed_df.write.parquet(self.path(name), partitionBy=partition_by)
        stored_df = self.tables[name] = self.read_table(name, df.schema)
        if metrics:
            self.summary.update(
                _wait_for_observed_metrics(observation)
                or stored_df.agg(*aggregates).first().asDict()
            )
        while self._watched:
            observation, fallback_df = self._watched.pop()
            self.summary.update(
                _wait_for_observed_metrics(observation) or fallback_df.first().asDict()
            )
        return stored_df

    def read_table(self, name: str, schema: StructType | str) -> DataFrame:
        """Read one of the run's Parquet tables."""
        return self.spark.read.schema(schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a folder of CSV files with a header."""
        write_csv(df, self.path(name))

    def write_json(self, name: str, values: dict) -> None:
        """Write a small dict as ``<name>.json``."""
        folders.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(values, indent=1)
        )

    def read_json(self, name: str) -> dict:
        """Read a dict written by `write_json`."""
        return json.loads(folders.read_text(self.spark, self.path(f"{name}.json")))


class CommitMarker(NamedTuple):
    """The commit record of a run. If `covers` is set, it supersedes the runs up to that number."""

    number: int
    kind: str
    name: str
    tag: str | None
    covers: int | None

    def folder(self, location: str) -> str:
        """Return the run's output folder."""
        return f"{location}/{self.name}"

    def paths(self, location: str) -> list[str]:
        """Return the paths of the run's marker, output folder and tag index entry, if any."""
        tag_entries = (
            [f"{_tag_folder(location, self.tag)}/{self.name}.{self.number}"]
            if self.tag
            else []
        )
        return [
            _marker_path(location, self.number),
            self.folder(location),
            *tag_entries,
        ]


def _marker_path(location: str, number: int) -> str:
    parts = (
        f"{number // 1000**level % 1000:03d}"
        for level in reversed(range(_MARKER_LEVELS))
    )
    return "/".join([location, _MARKERS, *parts])


def _tag_folder(location: str, tag: str) -> str:
    return f"{location}/_tags/{quote(tag, safe='')}"


def _read_marker(spark: SparkSession, path: str) -> CommitMarker:
    return CommitMarker(**json.loads(folders.read_text(spark, path)))


def iter_commit_markers(spark: SparkSession, location: str) -> Iterator[CommitMarker]:
    """Lazily iterate over the commit markers at `location`, newest first."""

    def walk(folder: str, levels: int) -> Iterator[CommitMarker]:
        for name in sorted(
            filter(str.isdecimal, folders.list_names(spark, folder)), reverse=True
        ):
            if levels > 1:
                yield from walk(f"{folder}/{name}", levels - 1)
            else:
                yield _read_marker(spark, f"{folder}/{name}")

    return walk(f"{location}/{_MARKERS}", _MARKER_LEVELS)


@contextmanager
def publish(
    spark: SparkSession,
    location: str,
    kind: str = "run",
    tag: str | None = None,
    covers: int | None = None,
    check: Callable[[], None] | None = None,
) -> Iterator[Run]:
    """Open a new run at `location`, and publish it if the block exits without an error.

    `tag` identifies the unit of work so that `find_run` can detect it has completed. `check` may
    raise to abort the commit; no other run can commit between the final check and this commit.
    """
    name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S-%f}-{uuid.uuid4().hex[:6]}"
    run = Run(spark, f"{location}/{name}")
    yield run
    run.write_json("summary", run.summary)
    while True:
        latest = next(iter_commit_markers(spark, location), None)
        marker = CommitMarker(
            latest.number + 1 if latest else 1, kind, name, tag, covers
        )
        path, _, *tag_entries = marker.paths(location)
        if check:
            check()
        for entry in tag_entries:
            folders.write_text(spark, entry, "")
        if folders.claim(spark, path, json.dumps(marker._asdict())):
            break
    log.info("published %s: %s", run.folder, run.summary)


def _iter_tagged_markers(
    spark: SparkSession, location: str, tag: str
) -> Iterator[CommitMarker]:
    """Yield the markers with `tag`, newest first. Index entries only record commit attempts."""
    entries = folders.list_names(spark, _tag_folder(location, tag))
    for number in sorted(
        {int(entry.rpartition(".")[2]) for entry in entries}, reverse=True
    ):
        path = _marker_path(location, number)
        if (
            folders.is_file(spark, path)
            and (marker := _read_marker(spark, path)).tag == tag
        ):
            yield marker


def find_run(spark: SparkSession, location: str, tag: str | None = None) -> Run | None:
    """Return the latest committed run at `location`, optionally filtered by `tag`, or None."""
    marker = next(
        (
            _iter_tagged_markers(spark, location, tag)
            if tag
            else iter_commit_markers(spark, location)
        ),
        None,
    )
    if marker is None:
        return None
    run = Run(spark, marker.folder(location))
    run.summary = run.read_json("summary")
    return run


def get_latest_run(spark: SparkSession, location: str, what: str = "output") -> Run:
    """Return the latest committed run at `location`, or raise an error naming `what` as missing."""
    run = find_run(spark, location)
    if run is None:
        raise FileNotFoundError(f"no {what} has been published at {location}")
    return run


def create_scratch_run(spark: SparkSession) -> Run:
    """Create a run for intermediate tables in the session's shared scratch space."""
    return Run(spark, folders.create_scratch_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch space so that it is computed once and survives executor loss."""
    return create_scratch_run(df.sparkSession).write_table("rows", df)
