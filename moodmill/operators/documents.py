"""Query and modify documents in a keyed table.

A change is represented by its affected rows, each with an ``outcome``; unaffected documents are
neither shuffled nor rewritten. Incoming writes are ordered by ``write_no``, and a retried write is
an exact duplicate row. Conditions are columns or Spark SQL expressions, and a condition that
evaluates to null doesn't match.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, md5, struct, to_json, when

from moodmill.operators.joins import (
    find_matching_keys,
    join_lookup,
    find_unmatched_rows,
)
from moodmill.operators.rows import latest_per_key
from moodmill.storage.collection import DELETED, INSERTED, MODIFIED, REPLACED, UNCHANGED
from moodmill.storage.runs import create_scratch_run

Condition = Column | str | None

# Estimated size of one rejected batch's entry in a lookup table.
_BATCH_ENTRY_BYTES = 32


def find(
    documents_df: DataFrame,
    condition: Condition = None,
    fields: Sequence[str] = ("*",),
    without: Sequence[str] = (),
) -> DataFrame:
    """Filter documents by `condition`, select `fields` and drop the columns in `without`."""
    matched_df = documents_df if condition is None else documents_df.filter(condition)
    return matched_df.select(*fields).drop(*without)


def first(
    documents_df: DataFrame, order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the first `limit` documents by `order_by`. Each task emits at most `limit` rows."""
    return documents_df.orderBy(*order_by).limit(limit)


def mark_upsert_outcomes(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Add ``outcome`` to each incoming document: replaced if its key exists, else inserted."""
    matched_keys_df = find_matching_keys(incoming_df, existing_df, key).withColumn(
        "outcome", lit(REPLACED)
    )
    return incoming_df.join(matched_keys_df, key, "left").fillna({"outcome": INSERTED})


@dataclass(frozen=True)
class ChangeResult:
    """The documents affected by a change, and named side outputs of writes it didn't apply."""

    changes: DataFrame
    aside: Mapping[str, DataFrame] = field(default_factory=dict)


class Change(Protocol):
    """A write operation on a collection."""

    def effect(self, existing_df: DataFrame, key: str) -> ChangeResult:
        """Compute the changes to apply to the existing documents."""


@dataclass(frozen=True)
class InsertWithoutIds:
    """Insert the writes that have no id, generating one for each.

    The id is a 128-bit digest of the whole write. It needs no coordination between tasks, is
    deterministic across retries, and identifies writes that are already stored.
    """

    writes: DataFrame

    def effect(self, existing_df: DataFrame, key: str) -> ChangeResult:
        digest = md5(to_json(struct(*sorted(self.writes.columns))))
        incoming_df = (
            self.writes.filter(col(key).isNull()).distinct().withColumn(key, digest)
        )
        return ChangeResult(
            find_unmatched_rows(incoming_df, existing_df, key).withColumn(
                "outcome", lit(INSERTED)
            )
        )


@dataclass(frozen=True)
class InsertWithIds:
    """Insert the writes that have an id, rejecting any ``batch_id`` with a key conflict.

    A write conflicts if its id already exists or was used by an earlier write, accepted or not.
    Rejected batches are returned as a side output, with a ``clashes`` flag on every write.
    """

    writes: DataFrame

    def effect(self, existing_df: DataFrame, key: str) -> ChangeResult:
        writes_df = self.writes.filter(col(key).isNotNull())
        # Join on write_no, which is unique, to avoid skew from hot keys.
        earliest_df = writes_df.groupBy(key).agg(F.min("write_no").alias("write_no"))
        valid_df = find_unmatched_rows(earliest_df, existing_df, key).select(
            "write_no", lit(False).alias("clashes")
        )
        scratch_run = create_scratch_run(existing_df.sparkSession)
        checked_df = scratch_run.write_table(
            "checked",
            writes_df.distinct()
            .join(valid_df, "write_no", "left")
            .fillna({"clashes": True}),
            clashes=count_if("clashes"),
        )
        rejected_batches_df = checked_df.filter("clashes").select(
            "batch_id", lit(True).alias("refused")
        )
        lookup_bytes = scratch_run.summary["clashes"] * _BATCH_ENTRY_BYTES
        flagged_df = join_lookup(
            checked_df, rejected_batches_df.distinct(), "batch_id", lookup_bytes
        )
        return ChangeResult(
            flagged_df.filter(col("refused").isNull()).withColumn(
                "outcome", lit(INSERTED)
            ),
            {"rejected": flagged_df.filter("refused").drop("refused")},
        )


@dataclass(frozen=True)
class Upsert:
    """Upsert the latest write for each id, replacing any existing document in full."""

    writes: DataFrame

    def effect(self, existing_df: DataFrame, key: str) -> ChangeResult:
        return ChangeResult(
            mark_upsert_outcomes(
                existing_df, latest_per_key(self.writes, key, "write_no"), key
            )
        )


def _find_matching_documents(
    existing_df: DataFrame, key: str, condition: Condition, only_first: bool
) -> DataFrame:
    """Return the documents matching `condition`, or just the first if `only_first` is set.

    The first match is the initial document with the lowest key, or else the oldest write.
    """
    matched_df = find(existing_df, condition)
    return first(matched_df, ["write_no", key]) if only_first else matched_df


@dataclass(frozen=True)
class Delete:
    """Delete the documents matching `condition`, or just the first if `only_first` is set."""

    condition: Condition = None
    only_first: bool = False

    @property
    def takes_everything(self) -> bool:
        return self.condition is None and not self.only_first

    def effect(self, existing_df: DataFrame, key: str) -> ChangeResult:
        matched_df = _find_matching_documents(
            existing_df, key, self.condition, self.only_first
        )
        return ChangeResult(matched_df.select(key, lit(DELETED).alias("outcome")))


@dataclass(frozen=True)
class Update:
    """Assign `values` to documents matching `condition`, or just the first if `only_first` is set."""

    condition: Condition
    values: Mapping[str, object]
    only_first: bool = False

    def effect(self, existing_df: DataFrame, key: str) -> ChangeResult:
        updatable_cols = set(existing_df.columns) - {key}
        if not self.values or not updatable_cols.issuperset(self.values):
            raise ValueError(
                f"an update sets some of {sorted(updatable_cols)}, not {list(self.values)}"
            )
        assignments = {
            name: lit(value).cast(existing_df.schema[name].dataType)
            for name, value in self.values.items()
        }
        is_unchanged = reduce(
            operator.and_,
            (col(name).eqNullSafe(value) for name, value in assignments.items()),
        )
        matched_df = _find_matching_documents(
            existing_df, key, self.condition, self.only_first
        )
        outcome = when(is_unchanged, UNCHANGED).otherwise(MODIFIED)
        return ChangeResult(
            matched_df.withColumn("outcome", outcome).withColumns(assignments)
        )
