"""A merge-on-read table with one document per key, stored as plain Parquet.

Each write publishes only the affected documents, so its size scales with the change rather than
the collection. Reads merge these deltas into the latest snapshot with an anti join, which avoids
shuffling the snapshot as long as the deltas are small enough to broadcast. Compacting them into a
new snapshot is a separate job that can run concurrently with writers.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    exists,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from moodmill.operators.rows import create_small_dataframe
from moodmill.storage import folders, runs
from moodmill.storage.runs import CommitMarker, Run

# Per-document write outcomes.
KEPT = "kept"
INSERTED = "inserted"
REPLACED = "replaced"
MODIFIED = "modified"
UNCHANGED = "unchanged"
DELETED = "deleted"
_PUT = "put"
_OFFERED = "offered"

# Run kinds.
_CHANGES = "changes"
_OFFERS = "offers"
_SNAPSHOT = "snapshot"

_LAYOUT = "_layout.json"

# Compact once pending writes reach a fraction of the snapshot size, which bounds write
# amplification, or once there are so many that opening them slows down reads.
_COMPACTION_RATIO = 0.25
_MAX_PENDING_WRITES = 1024


class SnapshotConflictError(RuntimeError):
    """Raised when another snapshot is published during a rewrite."""


class Collection:
    """A document table at `location`, uniquely keyed by the `key` columns.

    `version` names the column or columns that order a document's writes; only `offer` requires
    it. If `adds_up` is true, `put` increments a key's numeric values instead of replacing them,
    and keys whose values are all zero are dropped. All write methods expect at most one row per
    key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        version: str | Sequence[str] = (),
        adds_up: bool = False,
    ):
        self.spark = spark
        self.location = location
        self.key = list(key)
        self.version = [version] if isinstance(version, str) else list(version)
        self._layout = dict(
            schema=schema, key=self.key, version=self.version, adds_up=adds_up
        )
        self._schema = StructType.fromDDL(f"{schema}, outcome string, run_name string")
        self.columns = self._schema.names[:-2]

    @classmethod
    def find(cls, spark: SparkSession, location: str) -> "Collection | None":
        """Open the collection at `location` with its stored layout, or return None if absent."""
        if not folders.is_file(spark, f"{location}/{_LAYOUT}"):
            return None
        return cls(
            spark,
            location,
            **json.loads(folders.read_text(spark, f"{location}/{_LAYOUT}")),
        )

    def require(self) -> "Collection":
        """Return self, raising if the location is missing so a mistyped path isn't read as empty."""
        if not folders.is_folder(self.spark, self.location):
            raise FileNotFoundError(f"there is no collection at {self.location}")
        return self

    def read(self) -> DataFrame:
        """Read the current documents."""
        return self.read_outcomes().drop("outcome")

    def read_outcomes(self) -> DataFrame:
        """Read the current documents, each with its ``outcome`` from the latest write."""
        return self._documents(*self._current())

    def find_write(self, tag: str | None = None) -> Run | None:
        """Return the latest write, optionally filtered by `tag`, or None if there is none."""
        return runs.find_run(self.spark, self.location, tag)

    def replace_all(self, documents: DataFrame, tag: str | None = None) -> Run:
        """Overwrite the collection with `documents`."""
        with self._publish(_SNAPSHOT, tag) as run:
            self._write(run, documents, KEPT)
        return run

    def clear(self, tag: str | None = None) -> Run:
        """Delete every document, leaving an empty collection that can still be read."""
        with self._publish(_SNAPSHOT, tag) as run:
            run.summary[DELETED] = self.read().count()
            self._write(run, self._scan([]), KEPT)
        return run

    def apply(
        self,
        changes: DataFrame,
        tag: str | None = None,
        side_outputs: Mapping[str, DataFrame] | None = None,
    ) -> Run:
        """Upsert or delete documents based on their ``outcome`` column, and count the outcomes.

        The tables in `side_outputs` are published atomically with the changes.
        """
        outcome = col("outcome")
        counts = {
            name: count_if(outcome == name)
            for name in (INSERTED, REPLACED, DELETED, MODIFIED)
        }
        counts["matched"] = count_if(outcome.isin(MODIFIED, UNCHANGED))
        with self._publish(_CHANGES, tag) as run:
            df = changes.select(*self._fields_of(changes), "outcome")
            run.write_table("documents", _with_run_name(df, run), **counts)
            for name, df in (side_outputs or {}).items():
                run.write_table(name, df, **{name: count("*")})
        return run

    def put(self, documents: DataFrame, tag: str | None = None) -> Run:
        """Upsert `documents` without reading existing data. Idempotent per `tag`."""
        return self._append(documents, _CHANGES, _PUT, tag)

    def offer(self, documents: DataFrame, tag: str | None = None) -> Run:
        """Upsert like `put`, but keep any stored document that has a higher version."""
        if not self.version:
            raise ValueError("only a collection with a version column takes offers")
        return self._append(documents, _OFFERS, _OFFERED, tag)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> Run:
        """Apply `transform` to all documents and publish the result as a new snapshot.

        Concurrent writes still apply on top of it. If another snapshot is published concurrently,
        the rewrite aborts with `SnapshotConflictError` to prevent a lost update.
        """
        snapshot, writes = self._current()
        last_commit = max((marker.number for marker in snapshot + writes), default=0)

        def check_no_conflict() -> None:
            if self._current()[0] != snapshot:
                raise SnapshotConflictError(
                    f"{self.location} was rewritten meanwhile; run the job again"
                )

        with self._publish(
            _SNAPSHOT, covers=last_commit, check=check_no_conflict
        ) as run:
            self._write(
                run, transform(self._documents(snapshot, writes).drop("outcome")), KEPT
            )
        return run

    def compact(self) -> Run | None:
        """Merge pending writes into a new snapshot, or return None on a snapshot conflict."""
        try:
            return self.rewrite(lambda documents: documents)
        except SnapshotConflictError:
            return None

    def is_compaction_due(self) -> bool:
        """Return whether pending writes have reached the count or size threshold for compaction."""
        snapshot, writes = self._current()
        if len(writes) >= _MAX_PENDING_WRITES:
            return True
        return bool(writes) and self._bytes(writes) >= _COMPACTION_RATIO * self._bytes(
            snapshot
        )

    def superseded_paths(self) -> list[str]:
        """List the markers and folders new readers don't need, for a retention policy to remove.

        Removing a marker also removes its tag, so keep the markers of jobs that may need to resume.
        """
        snapshot, _ = self._current()
        return [
            path
            for marker in runs.iter_commit_markers(self.spark, self.location)
            if snapshot and marker.number <= _get_last_compacted_run(snapshot[0])
            for path in marker.paths(self.location)
        ]

    def _current(self) -> tuple[list[CommitMarker], list[CommitMarker]]:
        """Return the latest snapshot, if any, and the uncompacted writes, oldest first."""
        snapshot, writes = [], []
        for marker in runs.iter_commit_markers(self.spark, self.location):
            if snapshot and marker.number <= _get_last_compacted_run(snapshot[0]):
                break
            (snapshot if marker.kind == _SNAPSHOT else writes).append(marker)
        return snapshot, writes[::-1]

    def _scan(self, markers: Sequence[CommitMarker]) -> DataFrame:
        paths = [f"{marker.folder(self.location)}/documents" for marker in markers]
        if not paths:
            nulls = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _documents(
        self, snapshot: Sequence[CommitMarker], writes: Sequence[CommitMarker]
    ) -> DataFrame:
        snapshot_df = self._scan(snapshot)
        if not writes:
            return snapshot_df.select(*self.columns, "outcome")
        df = self._scan(writes)
        if self._layout["adds_up"]:
            return self._sums(df.unionByName(snapshot_df))

        changed_keys = df.select(*self.key)
        compare_with_snapshot = snapshot and any(
            marker.kind == _OFFERS for marker in writes
        )
        if compare_with_snapshot:
            df = df.unionByName(snapshot_df.join(changed_keys, self.key, "left_semi"))
        if compare_with_snapshot or len(writes) > 1:
            df = self._winners(df, [*snapshot, *writes])
        df = df.filter(col("outcome") != DELETED)
        if snapshot:
            df = df.unionByName(snapshot_df.join(changed_keys, self.key, "left_anti"))
        outcome = when(col("run_name") == writes[-1].name, col("outcome")).otherwise(
            KEPT
        )
        return df.select(*self.columns, outcome.alias("outcome"))

    def _sums(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.columns if name not in self.key]
        sums = df.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )
        has_nonzero = exists(array(*value_columns), lambda value: value != 0)
        return sums.filter(has_nonzero).select(
            *self.columns, lit(KEPT).alias("outcome")
        )

    def _winners(self, df: DataFrame, markers: Sequence[CommitMarker]) -> DataFrame:
        """Keep each key's highest version among its last unconditional write and later offers.

        Writes are ordered by commit, not by start time. A key has at most one row per write, so
        the window partitions cannot be skewed.
        """
        names = [marker.name for marker in markers]
        commit_order_df = create_small_dataframe(
            self.spark, "run_name string, order int", [names, range(len(names))]
        )
        window = Window.partitionBy(*self.key)
        order = col("order")
        last_overwrite = F.max(
            when(col("outcome") != _OFFERED, order).otherwise(0)
        ).over(window)
        not_deleted = col("outcome") != DELETED
        version_order = [when(not_deleted, col(name)).desc() for name in self.version]
        return (
            df.join(broadcast(commit_order_df), "run_name")
            .withColumn("since", last_overwrite)
            .filter(order >= col("since"))
            .withColumn(
                "rank", row_number().over(window.orderBy(*version_order, order.desc()))
            )
            .filter(col("rank") == 1)
            .drop("order", "since", "rank")
        )

    def _fields_of(self, df: DataFrame) -> list[str]:
        """Return the collection's columns present in `df`. Missing ones are read back as null."""
        return [name for name in self.columns if name in df.columns]

    def _write(self, run: Run, documents: DataFrame, outcome: str) -> None:
        df = _with_run_name(documents.withColumn("outcome", lit(outcome)), run)
        run.write_table("documents", df, documents=count("*"))

    def _append(
        self, documents: DataFrame, kind: str, outcome: str, tag: str | None
    ) -> Run:
        if tag and (existing_run := self.find_write(tag)):
            return existing_run
        with self._publish(kind, tag) as run:
            self._write(run, documents.select(*self._fields_of(documents)), outcome)
        return run

    def _publish(
        self, kind: str, tag: str | None = None, **kwargs
    ) -> AbstractContextManager[Run]:
        """Open a run, raising if the location contains a collection with a different layout."""
        path = f"{self.location}/{_LAYOUT}"
        layout = json.dumps(self._layout)
        if not folders.claim(self.spark, path, layout):
            raise ValueError(
                f"{self.location} holds another kind of collection; see {path}"
            )
        return runs.publish(self.spark, self.location, kind, tag, **kwargs)

    def _bytes(self, markers: Sequence[CommitMarker]) -> int:
        return sum(
            folders.size_in_bytes(self.spark, marker.folder(self.location))
            for marker in markers
        )


def _with_run_name(df: DataFrame, run: Run) -> DataFrame:
    return df.withColumn("run_name", lit(run.folder.rpartition("/")[2]))


def _get_last_compacted_run(snapshot: CommitMarker) -> int:
    return snapshot.number - 1 if snapshot.covers is None else snapshot.covers


def compact_collection(
    spark: SparkSession, collection: str, force: bool = False
) -> Run | None:
    """Compact a collection's pending writes into a snapshot if due, without blocking writers."""
    store = Collection.find(spark, collection)
    if store is None:
        raise FileNotFoundError(f"there is no collection at {collection}")
    return store.compact() if force or store.is_compaction_due() else None
