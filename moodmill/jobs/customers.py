"""Jobs that maintain the customer collection."""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import asc_nulls_first, count, desc_nulls_last

from moodmill import schemas
from moodmill.operators.documents import (
    Change,
    Delete,
    InsertWithIds,
    InsertWithoutIds,
    Update,
    Upsert,
    find,
    first,
)
from moodmill.operators.ordering import number_sorted_table
from moodmill.sources import inputs
from moodmill.storage import folders
from moodmill.storage.collection import Collection
from moodmill.storage.runs import Run, publish

KEY = "customer_id"

_ACTIONS = {
    "insert_without_ids": InsertWithoutIds,
    "insert_with_ids": InsertWithIds,
    "upsert": Upsert,
    "delete": Delete,
    "update": Update,
}


def open_customers(spark: SparkSession, path: str) -> Collection:
    """Open the customer collection at `path`. ``write_no`` identifies each document's write."""
    return Collection(spark, path, schemas.STORED_CUSTOMERS, [KEY], version="write_no")


def create_customers(spark: SparkSession, documents: str, collection: str) -> Run:
    """Create a collection from `documents` with unique ids, unless it already exists."""
    store = open_customers(spark, collection)
    return store.find_write() or store.replace_all(
        inputs.read_documents(spark, documents, schemas.CUSTOMERS)
    )


def apply_changes(store: Collection, changes: Sequence[Change], name: str) -> list[Run]:
    """Apply and commit `changes` in order, and return one run with row counts per change.

    Each commit is tagged with `name` and the change's position, so calling again with the same
    name resumes after the last completed change. A run's ``documents`` table lists the affected
    ids, with each generated id alongside its ``write_no``.
    """
    runs = []
    for position, change in enumerate(changes, start=1):
        tag = f"{name}-{position}"
        run = store.find_write(tag)
        if run is None and isinstance(change, Delete) and change.takes_everything:
            run = store.clear(tag)
        elif run is None:
            effect = change.effect(store.read(), *store.key)
            run = store.apply(effect.changes, tag, effect.aside)
        runs.append(run)
    return runs


def maintain_customers(
    spark: SparkSession, collection: str, changes: str, name: str
) -> list[Run]:
    """Apply a JSON file's list of changes to the collection, using `name` as the idempotency key.

    Each entry has an ``action`` and its arguments, where ``writes`` is a path and ``condition``
    is a Spark SQL expression.
    """

    def build_change(action: str, **kwargs) -> Change:
        if action not in _ACTIONS:
            raise ValueError(
                f"unknown action {action!r}; choose from {', '.join(_ACTIONS)}"
            )
        if "writes" in kwargs:
            path = kwargs["writes"]
            kwargs["writes"] = inputs.read_documents(
                spark, path, schemas.CUSTOMER_WRITES
            )
        return _ACTIONS[action](**kwargs)

    parsed = [
        build_change(**entry) for entry in json.loads(folders.read_text(spark, changes))
    ]
    return apply_changes(open_customers(spark, collection), parsed, name)


def find_customers(
    spark: SparkSession,
    collection: str,
    output: str,
    condition: str = "true",
    fields: Sequence[str] = ("*",),
    without: Sequence[str] = (),
    limit: int = 0,
) -> Run:
    """Write the selected fields of the stored documents that match a Spark SQL condition.

    A positive `limit` keeps only that many documents, lowest ids first.
    """
    matches = find(open_customers(spark, collection).require().read(), condition)
    if limit:
        matches = first(matches, [KEY], limit)
    with publish(spark, output) as run:
        run.write_table(
            "found", find(matches, fields=fields, without=without), found=count("*")
        )
    return run


def sort_customers(spark: SparkSession, documents: str, output: str) -> Run:
    """Write the documents sorted by name in both directions, with both ranks in ``places``."""
    df = inputs.read_documents(spark, documents, schemas.CUSTOMERS)
    with publish(spark, output) as run:
        asc_df = run.write_table(
            "ascending", df.orderBy(asc_nulls_first("full_name"), KEY)
        )
        desc_df = run.write_table(
            "descending", df.orderBy(desc_nulls_last("full_name"), KEY)
        )
        desc_ranks = number_sorted_table(desc_df, "place_down").select(
            KEY, "place_down"
        )
        ranks = number_sorted_table(asc_df, "place_up").join(desc_ranks, KEY, "left")
        run.write_table("places", ranks, documents=count("*"))
    return run
