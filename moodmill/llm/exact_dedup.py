"""Exact deduplication of a corpus that arrives in batches.

Each batch is written as an immutable snapshot of four tables:

- ``texts``: the batch's distinct texts, deduplicated within the batch and bucketed by digest;
- ``known``: the texts already stored in an earlier snapshot, with that snapshot as ``origin``;
- ``filters``: binary fuse filters over the digests of the new texts, one per digest shard;
- ``members``: the batch's rows, each with the SHA-256 that references its text in ``texts``.

A new batch's digests are checked against the filters of all snapshots, which take about one byte
per stored text. Only positives are joined to the stored texts, then verified byte for byte.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    sequence,
    sha2,
    struct,
    xxhash64,
)

from moodmill.llm.fuse_filter import FuseFilter
from moodmill.llm.tables import MaterializedTable, bucket_count, store, text_or_empty
from moodmill.llm.workers import prepare_workers
from moodmill.operators.rows import create_small_dataframe
from moodmill.storage import runs
from moodmill.storage.folders import create_scratch_folder
from moodmill.storage.runs import Run

_SCHEMAS = {
    "texts": "digest bigint, text string, text_sha256 string, snapshot string",
    "known": "text_sha256 string, origin string, snapshot string",
    "filters": "shard bigint, seed bigint, segment_length bigint, slots binary, "
    "shards bigint, snapshot string",
    "members": "doc_id bigint, text_sha256 string, row_no bigint, snapshot string",
}


class SnapshotStore:
    """An append-only snapshot store at `location`. Supports one writer at a time.

    `keys_per_filter` is the approximate maximum number of digests per filter. `digest` hashes a
    text to 64 bits and must not change for a given location. Digest collisions cost time but do
    not affect correctness.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys_per_filter: int = 1_000_000,
        digest: Callable[[Column], Column] = xxhash64,
    ):
        self.spark = spark
        self.location = location
        self._keys_per_filter = keys_per_filter
        self._digest = digest

    def add(self, batch: DataFrame, name: str) -> Run:
        """Publish the ``doc_id`` and ``text`` of `batch` as a snapshot, unless `name` exists.

        The run summary counts documents, distinct texts, filter positives and already stored texts.
        """
        if existing_run := runs.find_run(self.spark, self.location, name):
            return existing_run
        prepare_workers(self.spark)
        prior_snapshots = self._snapshots()
        rows = batch.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        metadata_cols = {"text_sha256": sha2("text", 256), "snapshot": lit(name)}
        digest = self._digest(col("text")).cast("bigint").alias("digest")
        with runs.publish(self.spark, self.location, tag=name) as run:
            numbered = rows.withColumns(
                {**metadata_cols, "row_no": monotonically_increasing_id()}
            )
            members = store(numbered.drop("text"), run, "members")
            texts = store(
                rows.select(digest, "text").distinct().withColumns(metadata_cols),
                run,
                "texts",
            )
            run.summary.update(documents=members.count, texts=texts.count, positives=0)
            known = self._read("known", [])
            if prior_snapshots:
                positives = store(
                    self._screen(texts, self._read("filters", prior_snapshots))
                )
                known = _verify_exact_matches(
                    texts.rows, self._read("texts", prior_snapshots), positives
                )
                run.summary["positives"] = positives.count
            known = store(known, run, "known")
            run.summary["known"] = known.count
            new_texts = texts.rows.join(known.rows, "text_sha256", "left_anti")
            filters = self._build_filters(new_texts, texts.count - known.count)
            store(filters.withColumn("snapshot", lit(name)), run, "filters")
        return run

    def groups(self) -> DataFrame:
        """Return the duplicate group of each row in all snapshots. See `group_exact_duplicates`."""
        snapshots = self._snapshots()
        members = self._read("members", snapshots)
        known = self._read("known", snapshots)
        keyed_rows = members.join(known, ["snapshot", "text_sha256"], "left").select(
            coalesce("origin", "snapshot").alias("origin"),
            "text_sha256",
            struct("doc_id", "snapshot", "row_no").alias("row"),
        )
        keyed_rows = store(keyed_rows).rows
        group_keys = ["origin", "text_sha256"]
        group_stats = keyed_rows.groupBy(group_keys).agg(
            F.max("row").alias("last"), count("*").alias("size")
        )
        return keyed_rows.join(store(group_stats).rows, group_keys).select(
            "row.doc_id",
            col("last.doc_id").alias("keep_id"),
            col("size").alias("group_size"),
            (col("row") == col("last")).alias("kept"),
            "text_sha256",
        )

    def _snapshots(self) -> list[str]:
        return [
            marker.folder(self.location)
            for marker in runs.iter_commit_markers(self.spark, self.location)
        ]

    def _read(self, table: str, snapshots: Sequence[str]) -> DataFrame:
        schema = _SCHEMAS[table]
        if not snapshots:
            return create_small_dataframe(
                self.spark, schema, [[] for _ in schema.split(",")]
            )
        return self.spark.read.schema(schema).parquet(
            *(f"{path}/{table}" for path in snapshots)
        )

    def _shard_count(self, n_keys: int) -> int:
        """Return a power-of-two shard count, so each finer shard nests within one coarser shard."""
        return 1 << math.ceil(
            math.log2(bucket_count(self.spark, n_keys, self._keys_per_filter))
        )

    def _build_filters(self, texts: DataFrame, n_texts: int) -> DataFrame:
        def build_shard_filter(shard: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.build(shard["digest"].to_numpy())
            return pa.Table.from_pylist(
                [{"shard": shard["shard"][0].as_py(), **fuse_filter._asdict()}]
            )

        n_shards = self._shard_count(n_texts)
        schema = "shard bigint, seed bigint, segment_length bigint, slots binary"
        filters = (
            _shard_digests(texts, n_shards)
            .groupBy("shard")
            .applyInArrow(build_shard_filter, schema)
        )
        return filters.withColumn("shards", lit(n_shards).cast("bigint"))

    def _screen(self, texts: MaterializedTable, filters: DataFrame) -> DataFrame:
        """Pair each ``digest`` in `texts` with every ``origin`` whose filter may contain it."""

        def probe_filters(shard: pa.Table, shard_filters: pa.Table) -> pa.Table:
            digests = np.unique(shard["digest"].to_numpy())
            positives = [
                pa.table({"digest": digests[:0], "origin": pa.array([], pa.string())})
            ]
            for row in shard_filters.to_pylist():
                hits = digests[
                    FuseFilter(*map(row.get, FuseFilter._fields)).may_contain(digests)
                ]
                origin = pa.repeat(row["snapshot"], len(hits))
                positives.append(pa.table({"digest": hits, "origin": origin}))
            return pa.concat_tables(positives)

        n_shards = max(
            self._shard_count(texts.count), filters.agg(F.max("shards")).first()[0] or 1
        )
        covered_shards = explode(sequence("shard", lit(n_shards - 1), "shards"))
        return (
            _shard_digests(texts.rows, n_shards)
            .groupBy("shard")
            .cogroup(filters.withColumn("shard", covered_shards).groupBy("shard"))
            .applyInArrow(probe_filters, "digest bigint, origin string")
        )


def _shard_digests(texts: DataFrame, n_shards: int) -> DataFrame:
    return texts.select(pmod("digest", lit(n_shards)).alias("shard"), "digest")


def _verify_exact_matches(
    texts: DataFrame, stored_texts: DataFrame, positives: MaterializedTable
) -> DataFrame:
    """Return the filter positives in `texts` that equal a text stored in their origin snapshot."""
    stored_texts = stored_texts.select(
        "digest", col("snapshot").alias("origin"), col("text").alias("held")
    )
    candidates = stored_texts.join(positives.lookup, ["digest", "origin"], "left_semi")
    pairs = texts.join(positives.lookup, "digest").join(
        candidates, ["digest", "origin"]
    )
    matches = pairs.filter(col("text") == col("held"))
    return matches.select("text_sha256", "origin", "snapshot")


def group_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows with identical texts form a group, and exactly one row with the group's largest id is
    kept. The input is loaded into a scratch store in up to `batches` contiguous id ranges, which
    reduces peak shuffle space without affecting the result.

    Null texts are treated as empty, and texts are compared in full. Null ids sort first. If a row
    is duplicated, only one copy is kept. Other columns are ignored, and empty input yields no rows.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    doc_id = col("doc_id")
    percentiles = [i / batches for i in range(batches)]
    lower_bounds = docs.agg(percentile_approx(doc_id, percentiles)).first()[0] or [0]
    snapshots = SnapshotStore(
        docs.sparkSession, create_scratch_folder(docs.sparkSession)
    )
    for batch_idx, (low, high) in enumerate(
        pairwise([None, *sorted(set(lower_bounds[1:])), None])
    ):
        batch = docs if low is None else docs.filter(doc_id >= low)
        batch = (
            batch if high is None else batch.filter(doc_id.isNull() | (doc_id < high))
        )
        snapshots.add(batch, f"batch-{batch_idx}")
    return snapshots.groups()
