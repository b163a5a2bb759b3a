import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from moodmill import schemas
from moodmill.jobs import customers
from moodmill.operators.documents import (
    Delete,
    InsertWithIds,
    InsertWithoutIds,
    Update,
    Upsert,
)
from moodmill.plans import customers as queries
from moodmill.plans.data_folder import table
from tests.support import create_df, read_rows, collect_sorted_tuples

STORED_CUSTOMERS = [
    ("9", "Ann", "Same"),
    ("10", None, "Same"),
    ("11", "Minnie", "Side"),
    ("12", "Bo", None),
]


@pytest.fixture
def store(spark, tmp_path):
    collection = customers.open_customers(spark, f"{tmp_path}/customers")
    collection.replace_all(create_df(spark, schemas.CUSTOMERS, STORED_CUSTOMERS))
    return collection


def counts(runs):
    return [
        {name: value for name, value in run.summary.items() if value} for run in runs
    ]


def ids(store):
    return sorted(row.customer_id for row in store.read().collect())


def expected_documents_after_inserts(data_dir, with_ids):
    """Return the expected documents keyed by origin, in first-match lookup order."""
    stored_docs = sorted(
        read_rows(data_dir, "customer_docs"), key=lambda row: row["customer_id"]
    )
    writes = {row["write_no"]: row for row in read_rows(data_dir, "customer_inbox")}
    writes = [writes[write_no] for write_no in sorted(writes)]
    seen_ids = {row["customer_id"] for row in stored_docs}
    rejected_batches = set()
    for write in (write for write in writes if write["customer_id"] is not None):
        if write["customer_id"] in seen_ids:
            rejected_batches.add(write["batch_id"])
        seen_ids.add(write["customer_id"])
    documents = {f"doc:{row['customer_id']}": row for row in stored_docs}
    for write in writes:
        if write["customer_id"] is None or (
            with_ids and write["batch_id"] not in rejected_batches
        ):
            documents[f"write:{write['write_no']}"] = write
    return documents


def assert_documents(rows, expected):
    assert sorted(row.origin for row in rows) == sorted(expected)
    assert len({row.customer_id for row in rows}) == len(rows)
    for row in rows:
        expected_doc = expected[row.origin]
        assert (row.full_name, row.address) == (
            expected_doc["full_name"],
            expected_doc["address"],
        )
        if expected_doc["customer_id"] is None:
            assert row.customer_id
        else:
            assert row.customer_id == expected_doc["customer_id"]


def test_generated_ids_are_unique_and_deterministic(spark, data_dir):
    result_df = queries.insert_customers_generated_ids(spark, data_dir)
    assert_documents(
        result_df.collect(), expected_documents_after_inserts(data_dir, with_ids=False)
    )
    assert collect_sorted_tuples(
        queries.insert_customers_generated_ids(spark, data_dir)
    ) == collect_sorted_tuples(result_df)


def test_maintenance_matches_brute_force(spark, data_dir):
    documents = expected_documents_after_inserts(data_dir, with_ids=True)

    def find_first_origin(address):
        return next(
            origin for origin, row in documents.items() if row["address"] == address
        )

    del documents[find_first_origin("Harnel Wharf 7")]
    documents = {
        key: row for key, row in documents.items() if (row["address"] or " ")[0] != "S"
    }
    documents[find_first_origin("Orvane Close 260")]["address"] = "Canyon 123"
    assert_documents(
        queries.maintain_customer_collection(spark, data_dir).collect(), documents
    )


def test_each_change_reports_row_counts(spark, store):
    writes = [(1, 1, "9", "X", None), (2, 1, "20", "Y", None), (3, 2, "21", "Z", None)]
    writes = create_df(
        spark, schemas.CUSTOMER_WRITES, [*writes, *writes, (4, 1, None, None, None)]
    )
    update_name = Update("address LIKE 'S%'", {"full_name": "Minnie"})
    insert_without_ids = InsertWithoutIds(writes)
    changes = [
        update_name,
        update_name,
        insert_without_ids,
        insert_without_ids,
        InsertWithIds(writes),
        Upsert(writes),
        Delete(),
    ]
    runs = customers.apply_changes(store, changes, "all")
    assert counts(runs) == [
        {"matched": 3, "modified": 2},
        {"matched": 3},
        {"inserted": 1},
        {},
        {"inserted": 1, "rejected": 2},
        {"inserted": 1, "replaced": 2},
        {"deleted": 7},
    ]
    rejected_df = runs[4].tables["rejected"].select("customer_id", "clashes")
    assert collect_sorted_tuples(rejected_df) == [("20", False), ("9", True)]
    assert ids(store) == []


def test_failed_job_resumes_without_reapplying_changes(store):
    delete_first = Delete("address = 'Same'", only_first=True)
    with pytest.raises(ValueError, match="an update sets some of"):
        customers.apply_changes(
            store, [delete_first, Update(None, {"customer_id": "1"})], "job"
        )
    corrected_changes = [delete_first, Update(None, {"address": None}, only_first=True)]
    runs = customers.apply_changes(store, corrected_changes, "job")
    assert counts(runs) == [{"deleted": 1}, {"matched": 1, "modified": 1}]
    assert collect_sorted_tuples(store.read().select("customer_id", "address")) == [
        ("11", None),
        ("12", None),
        ("9", "Same"),
    ]


def test_initial_documents_match_before_inserted_documents(spark, store):
    writes = [(7, 1, "0", None, "Side"), (5, 1, "1", None, "Side")]
    insert = InsertWithIds(create_df(spark, schemas.CUSTOMER_WRITES, writes))
    delete_first = Delete("address = 'Side'", only_first=True)
    customers.apply_changes(store, [insert, delete_first, delete_first], "job")
    assert ids(store) == ["0", "10", "12", "9"]


def test_creates_and_updates_collection_from_json_files(spark, tmp_path):
    (tmp_path / "documents.json").write_text('{"customer_id": "1", "address": "Sea"}\n')
    (tmp_path / "writes.json").write_text(
        '{"write_no": 1, "batch_id": 1, "customer_id": "2"}\n'
    )
    changes = [
        {"action": "upsert", "writes": f"{tmp_path}/writes.json"},
        {"action": "delete", "condition": "address RLIKE '^S'"},
    ]
    (tmp_path / "changes.json").write_text(json.dumps(changes))
    location = f"{tmp_path}/customers"
    for _ in range(2):
        customers.create_customers(spark, f"{tmp_path}/documents.json", location)
        runs = customers.maintain_customers(
            spark, location, f"{tmp_path}/changes.json", "night"
        )
        assert counts(runs) == [{"inserted": 1}, {"deleted": 1}]
        assert ids(customers.open_customers(spark, location)) == ["2"]


def test_find_customers_applies_filter_projection_and_limit(spark, store, tmp_path):
    def find_rows(**options):
        run = customers.find_customers(
            spark, store.location, f"{tmp_path}/out", **options
        )
        return collect_sorted_tuples(run.tables["found"])

    assert find_rows(condition="address > 'Same'", fields=["full_name"]) == [
        ("Minnie",)
    ]
    assert find_rows(without=["address", "write_no"], limit=2) == [
        ("10", None),
        ("11", "Minnie"),
    ]


def test_sorted_outputs_are_globally_ordered_across_files(spark, data_dir, tmp_path):
    run = customers.sort_customers(
        spark, table(data_dir, "customer_docs"), str(tmp_path)
    )
    ranks = run.tables["places"].collect()
    for name, rank_col in (("ascending", "place_up"), ("descending", "place_down")):
        files = sorted(Path(run.path(name)).glob("*.parquet"))
        written_ids = [
            key
            for path in files
            for key in pq.read_table(path)["customer_id"].to_pylist()
        ]
        assert written_ids == [
            key for _, key in sorted((row[rank_col], row[0]) for row in ranks)
        ]


def test_sorting_collection_drops_internal_columns(spark, store, tmp_path):
    run = customers.sort_customers(spark, store.location, f"{tmp_path}/sorted")
    for name in ("ascending", "descending"):
        assert spark.read.parquet(run.path(name)).columns == [
            "customer_id",
            "full_name",
            "address",
        ]
    ranks_df = spark.read.parquet(run.path("places")).drop("full_name", "address")
    assert collect_sorted_tuples(ranks_df) == [
        ("10", 1, 4),
        ("11", 4, 1),
        ("12", 3, 2),
        ("9", 2, 3),
    ]


def test_change_counts_match_brute_force(spark, data_dir):
    n_stored = len(read_rows(data_dir, "customer_docs"))
    n_writes = len({row["write_no"] for row in read_rows(data_dir, "customer_inbox")})
    n_generated_ids = (
        len(expected_documents_after_inserts(data_dir, with_ids=False)) - n_stored
    )
    documents = expected_documents_after_inserts(data_dir, with_ids=True).values()
    n_explicit_ids = len(documents) - n_stored - n_generated_ids
    n_prefix_matches = sum((row["address"] or "").startswith("S") for row in documents)
    assert collect_sorted_tuples(queries.customer_change_counts(spark, data_dir)) == [
        (1, "insert_customers_generated_ids", n_generated_ids, 0, 0, 0, 0),
        (
            2,
            "insert_customers_with_ids",
            n_explicit_ids,
            n_writes - n_generated_ids - n_explicit_ids,
            0,
            0,
            0,
        ),
        (3, "delete_one_customer", 0, 0, 1, 0, 0),
        (4, "delete_many_customers", 0, 0, n_prefix_matches, 0, 0),
        (5, "update_one_customer", 0, 0, 0, 1, 1),
        (6, "update_many_customers", 0, 0, 0, 0, 0),
    ]
