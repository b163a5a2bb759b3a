"""Queries on the customer collection. Mutating queries run against a scratch copy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from moodmill import schemas
from moodmill.jobs.customers import (
    KEY,
    apply_changes,
    create_customers,
    open_customers,
    sort_customers,
)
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
from moodmill.operators.rows import create_small_dataframe
from moodmill.plans.data_folder import table
from moodmill.sources.inputs import read_table
from moodmill.storage.collection import MODIFIED
from moodmill.storage.folders import create_scratch_folder
from moodmill.streaming import upserts
from moodmill.streaming.runner import UNTIL_CAUGHT_UP, await_totals

_FIELDS = (KEY, "full_name", "address")

# Predicates and new values for the delete and update queries.
_ADDRESS_STARTS_WITH_S = "address RLIKE '^S'"
_DELETE_ONE = Delete("address = 'Harnel Wharf 7'", only_first=True)
_DELETE_MANY = Delete(_ADDRESS_STARTS_WITH_S)
_UPDATE_ONE = Update(
    "address = 'Orvane Close 260'", {"address": "Canyon 123"}, only_first=True
)
_UPDATE_MANY = Update(_ADDRESS_STARTS_WITH_S, {"full_name": "Minnie"})


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table(data_dir, "customer_docs"), schemas.CUSTOMERS)


def _read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table(data_dir, "customer_inbox"), schemas.CUSTOMER_WRITES)


def _create_collection(spark: SparkSession, data_dir: str) -> str:
    collection_path = create_scratch_folder(spark)
    create_customers(spark, table(data_dir, "customer_docs"), collection_path)
    return collection_path


def _run_changes(
    spark: SparkSession, data_dir: str, changes: Sequence[Change]
) -> DataFrame:
    """Apply `changes` and return each document with its outcome from the last change."""
    store = open_customers(spark, _create_collection(spark, data_dir))
    apply_changes(store, changes, "change")
    return store.read_outcomes()


def _with_origin(documents: DataFrame) -> DataFrame:
    write_origin = concat(lit("write:"), col("write_no").cast("string"))
    origin = coalesce(write_origin, concat(lit("doc:"), KEY))
    return documents.select(origin.alias("origin"), *_FIELDS)


def _with_modified(documents: DataFrame) -> DataFrame:
    return documents.select(*_FIELDS, (col("outcome") == MODIFIED).alias("modified"))


def find_customers_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter customers by an exact address match."""
    return find(_documents(spark, data_dir), col("address") == "Quillon Row 12")


AT_ADDRESS_SQL = "SELECT * FROM customer_docs WHERE address = 'Quillon Row 12'"


def find_customers_address_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose address sorts after ``S``."""
    return find(_documents(spark, data_dir), col("address") > "S")


ADDRESS_AFTER_SQL = "SELECT * FROM customer_docs WHERE address > 'S'"


def find_customers_address_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and address of customers whose address matches a regular expression."""
    return find(
        _documents(spark, data_dir), _ADDRESS_STARTS_WITH_S, ["full_name", "address"]
    )


ADDRESS_PATTERN_SQL = (
    "SELECT full_name, address FROM customer_docs WHERE address LIKE 'S%'"
)


def drop_customer_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with the address column dropped."""
    return find(_documents(spark, data_dir), without=["address"])


WITHOUT_ADDRESS_SQL = "SELECT customer_id, full_name FROM customer_docs"


def limit_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five customers with the lowest ids."""
    return first(_documents(spark, data_dir), [KEY], 5)


FIRST_FIVE_SQL = "SELECT * FROM customer_docs ORDER BY customer_id LIMIT 5"


def find_first_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer with the lowest id."""
    return first(_documents(spark, data_dir), [KEY])


FIRST_CUSTOMER_SQL = "SELECT * FROM customer_docs ORDER BY customer_id LIMIT 1"


def sort_customers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by name in both ascending and descending order."""
    run = sort_customers(
        spark, table(data_dir, "customer_docs"), create_scratch_folder(spark)
    )
    return run.tables["places"]


RANKS_BY_NAME_SQL = """
SELECT *, row_number() OVER (ORDER BY full_name NULLS FIRST, customer_id) AS place_up,
       row_number() OVER (ORDER BY full_name DESC NULLS LAST, customer_id) AS place_down
FROM customer_docs
"""


def insert_customers_generated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate ids for inbox writes that lack one, insert them and return the collection."""
    return _with_origin(
        _run_changes(spark, data_dir, [InsertWithoutIds(_read_inbox(spark, data_dir))])
    )


def insert_customers_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the inbox batches that have no id conflicts and return the collection."""
    return _run_changes(
        spark, data_dir, [InsertWithIds(_read_inbox(spark, data_dir))]
    ).select(*_FIELDS)


_CHECKED_WRITES = """(
    SELECT *, customer_id IN (SELECT customer_id FROM customer_docs)
              OR write_no > min(write_no) OVER (PARTITION BY customer_id) AS clashes
    FROM (SELECT DISTINCT * FROM customer_inbox WHERE customer_id IS NOT NULL))"""

AFTER_INSERT_WITH_IDS_SQL = f"""
SELECT * FROM customer_docs
UNION ALL
SELECT customer_id, full_name, address FROM {_CHECKED_WRITES}
QUALIFY NOT bool_or(clashes) OVER (PARTITION BY batch_id)
"""


def rejected_customer_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all writes from rejected insert batches, flagging those with an id conflict."""
    effect = InsertWithIds(_read_inbox(spark, data_dir)).effect(
        _documents(spark, data_dir), KEY
    )
    return effect.aside["rejected"].select("write_no", "batch_id", *_FIELDS, "clashes")


REJECTED_WRITES_SQL = f"""
SELECT * FROM {_CHECKED_WRITES} QUALIFY bool_or(clashes) OVER (PARTITION BY batch_id)
"""


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest write for each id and return the collection."""
    return _run_changes(spark, data_dir, [Upsert(_read_inbox(spark, data_dir))])


AFTER_UPSERT_SQL = """
SELECT customer_id, full_name, address, write_no,
       if(customer_id IN (SELECT customer_id FROM customer_docs), 'replaced', 'inserted') AS outcome
FROM customer_inbox WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY write_no DESC) = 1
UNION ALL
SELECT *, NULL, 'kept' FROM customer_docs ANTI JOIN customer_inbox USING (customer_id)
"""


def stream_upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the inbox as a streaming upsert and return the collection."""
    collection_path = _create_collection(spark, data_dir)
    inbox_path = table(data_dir, "customer_inbox")
    state_dir = create_scratch_folder(spark)
    await_totals(
        upserts.upsert_customers(
            spark, inbox_path, collection_path, state_dir, UNTIL_CAUGHT_UP
        )
    )
    return open_customers(spark, collection_path).read()


AFTER_STREAMED_UPSERT_SQL = f"SELECT * EXCLUDE (outcome) FROM ({AFTER_UPSERT_SQL})"


def delete_one_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the first customer matching an address and return the collection."""
    return _run_changes(spark, data_dir, [_DELETE_ONE]).select(*_FIELDS)


AFTER_DELETE_ONE_SQL = """
SELECT * FROM customer_docs WHERE customer_id IS DISTINCT FROM
    (SELECT min(customer_id) FROM customer_docs WHERE address = 'Harnel Wharf 7')
"""


def delete_many_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the customers whose address starts with ``S`` and return the collection."""
    return _run_changes(spark, data_dir, [_DELETE_MANY]).select(*_FIELDS)


AFTER_DELETE_MANY_SQL = (
    "SELECT * FROM customer_docs WHERE address IS NULL OR address NOT LIKE 'S%'"
)


def update_one_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the address of the first matching customer and return the collection."""
    return _with_modified(_run_changes(spark, data_dir, [_UPDATE_ONE]))


AFTER_UPDATE_ONE_SQL = """
SELECT customer_id, full_name, if(modified, 'Canyon 123', address) AS address, modified
FROM (SELECT *, customer_id IN (SELECT customer_id FROM customer_docs
                                WHERE address = 'Orvane Close 260' ORDER BY 1 LIMIT 1) AS modified
      FROM customer_docs)
"""


def update_many_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the customers whose address starts with ``S`` and return the collection."""
    return _with_modified(_run_changes(spark, data_dir, [_UPDATE_MANY]))


AFTER_UPDATE_MANY_SQL = """
SELECT customer_id, if(address LIKE 'S%', 'Minnie', d.full_name) AS full_name, address,
       coalesce(address LIKE 'S%', false) AND d.full_name IS DISTINCT FROM 'Minnie' AS modified
FROM customer_docs AS d
"""


def _build_maintenance_changes(spark: SparkSession, data_dir: str) -> dict[str, Change]:
    """Return the two inserts, two deletes and two updates, keyed by query name."""
    inbox = _read_inbox(spark, data_dir)
    return {
        "insert_customers_generated_ids": InsertWithoutIds(inbox),
        "insert_customers_with_ids": InsertWithIds(inbox),
        "delete_one_customer": _DELETE_ONE,
        "delete_many_customers": _DELETE_MANY,
        "update_one_customer": _UPDATE_ONE,
        "update_many_customers": _UPDATE_MANY,
    }


def maintain_customer_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the inserts, deletes and updates, in that order, and return the collection."""
    return _with_origin(
        _run_changes(
            spark, data_dir, list(_build_maintenance_changes(spark, data_dir).values())
        )
    )


def customer_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affected documents by outcome for each step of `maintain_customer_collection`."""
    changes = _build_maintenance_changes(spark, data_dir)
    store = open_customers(spark, _create_collection(spark, data_dir))
    runs = apply_changes(store, list(changes.values()), "change")
    outcomes = ("inserted", "rejected", "deleted", "matched", "modified")
    schema = "step int, change string, " + ", ".join(
        f"n_{outcome} bigint" for outcome in outcomes
    )
    counts = ([run.summary.get(outcome, 0) for run in runs] for outcome in outcomes)
    return create_small_dataframe(
        spark, schema, [range(1, len(runs) + 1), list(changes), *counts]
    )
