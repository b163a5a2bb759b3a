import random
import shutil
import threading
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import upper

from moodmill.storage import collection, folders, runs
from moodmill.storage.collection import Collection
from moodmill.storage.csv_files import export_csv, read_csv
from moodmill.storage.runs import get_latest_run, find_run, publish
from tests.support import create_df, collect_sorted_tuples

DOCUMENT_SCHEMA = "key string, value string, version bigint"


def open_collection(spark, folder):
    return Collection(spark, str(folder), DOCUMENT_SCHEMA, ["key"], version="version")


def test_interrupted_run_is_not_published(spark, tmp_path):
    location = f"{tmp_path}/a folder, oddly named"
    with publish(spark, location, tag="a/b.c:d") as run:
        run.summary["attempt"] = 1
    with pytest.raises(InterruptedError), publish(spark, location) as run:
        run.write_table("numbers", spark.range(3))
        raise InterruptedError
    assert get_latest_run(spark, location).summary == {"attempt": 1}
    with publish(spark, location) as run:
        run.summary["attempt"] = 3
    assert get_latest_run(spark, location).summary == {"attempt": 3}
    assert find_run(spark, location, "a/b.c:d").summary == {"attempt": 1}
    assert find_run(spark, location, "other") is None


def test_metrics_are_recomputed_when_observation_times_out(
    spark, tmp_path, monkeypatch
):
    unblock = threading.Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: unblock.wait() and {}))
    monkeypatch.setattr(runs, "_OBSERVATION_SECONDS", 0.01)
    with publish(spark, str(tmp_path)) as run:
        run.write_table("numbers", spark.range(5), total=F.sum("id"))
    unblock.set()
    assert run.summary == {"total": 10}


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    first = folders.create_scratch_folder(spark)
    second = folders.create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_short_lived_scratch_deletes_only_its_own_temporary_folders(spark):
    existing = folders.create_scratch_folder(spark)
    with folders.short_lived_scratch(spark):
        temporary = folders.create_scratch_folder(spark)
        persistent = folders.create_scratch_folder(spark, lasting=True)
        folders.write_text(spark, f"{temporary}/file", "text")
    paths = existing, temporary, persistent, folders.create_scratch_folder(spark)
    assert [folders.is_folder(spark, path) for path in paths] == [
        True,
        False,
        True,
        True,
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *',"\\\t\n\r #é😀\x00\x85\N{ZERO WIDTH NO-BREAK SPACE}',
        "\r\n",
        '""',
        "a",
        "null",
    ]

    def random_text():
        return (
            "".join(rng.choices(fragments, k=rng.randrange(5)))
            if rng.random() < 0.9
            else None
        )

    schema = "a string, n int, b string"
    df = create_df(
        spark, schema, [(random_text(), i, random_text()) for i in range(3000)]
    )
    assert collect_sorted_tuples(
        read_csv(spark, export_csv(df, str(tmp_path)), schema)
    ) == collect_sorted_tuples(df)


def test_exports_with_same_timestamp_get_unique_paths(spark, tmp_path):
    timestamp = datetime(2024, 3, 4, 5, 6, 7)
    paths = [export_csv(spark.range(size), str(tmp_path), timestamp) for size in (0, 2)]
    assert paths == [
        f"{tmp_path}/outbound_20240304_050607{suffix}" for suffix in ("", "_1")
    ]
    assert [read_csv(spark, path, "id bigint").count() for path in paths] == [0, 2]


def test_new_collection_is_empty(spark, tmp_path):
    documents_df = open_collection(spark, tmp_path).read()
    assert documents_df.dtypes == [
        ("key", "string"),
        ("value", "string"),
        ("version", "bigint"),
    ]
    assert documents_df.count() == 0


def test_collection_upserts_and_deletes_match_reference_dict(spark, tmp_path):
    store = open_collection(spark, tmp_path)
    expected = {}
    rng = random.Random(3)
    actions = "offer offer put offer delete offer offer put delete offer offer put offer".split()
    for step, action in enumerate(actions):
        rows = [
            (key, str(step), rng.randrange(4)) for key in rng.sample("abcdefghijkl", 6)
        ]
        if action == "delete":
            tombstones = [(*row, collection.DELETED) for row in rows]
            store.apply(
                create_df(spark, f"{DOCUMENT_SCHEMA}, outcome string", tombstones)
            )
        else:
            getattr(store, action)(create_df(spark, DOCUMENT_SCHEMA, rows))
        if step % 4 == 3:
            assert collection.compact_collection(spark, store.location)
        for key, value, version in rows:
            if action == "delete":
                expected.pop(key, None)
            elif action == "put" or key not in expected or version >= expected[key][2]:
                expected[key] = key, value, version
        assert collect_sorted_tuples(store.read()) == sorted(expected.values()), (
            step,
            action,
        )
    assert store.superseded_paths()


def test_superseded_paths_are_safe_to_delete(spark, tmp_path):
    store = open_collection(spark, tmp_path / "whole")
    store.put(create_df(spark, DOCUMENT_SCHEMA, [("a", "folded", 1)]))
    store.compact()
    store.put(
        create_df(spark, DOCUMENT_SCHEMA, [("b", "pending", 1), ("c", "pending", 1)])
    )
    superseded = list(map(Path, store.superseded_paths()))
    assert len(superseded) == 2

    def ignore_superseded(folder, names):
        return [name for name in names if Path(folder, name) in superseded]

    shutil.copytree(store.location, tmp_path / "lean", ignore=ignore_superseded)
    pruned_store = open_collection(spark, tmp_path / "lean")
    pruned_store.put(create_df(spark, DOCUMENT_SCHEMA, [("c", "later", 1)]))
    assert collect_sorted_tuples(pruned_store.read()) == [
        ("a", "folded", 1),
        ("b", "pending", 1),
        ("c", "later", 1),
    ]


def test_rewrite_preserves_concurrent_write(spark, tmp_path):
    store = open_collection(spark, tmp_path)
    store.offer(
        create_df(spark, DOCUMENT_SCHEMA, [("a", "early", 1), ("b", "early", 1)])
    )

    def uppercase_with_concurrent_write(df):
        store.offer(
            create_df(spark, DOCUMENT_SCHEMA, [("a", "newer", 2), ("b", "older", 0)])
        )
        return df.withColumn("value", upper("value"))

    store.rewrite(uppercase_with_concurrent_write)
    assert collect_sorted_tuples(store.read()) == [("a", "newer", 2), ("b", "EARLY", 1)]


def test_rewrite_fails_on_snapshot_conflict_and_can_be_retried(spark, tmp_path):
    store = open_collection(spark, tmp_path)
    store.put(create_df(spark, DOCUMENT_SCHEMA, [("a", "early", 1)]))

    def uppercase_values(df):
        return df.withColumn("value", upper("value"))

    def uppercase_with_concurrent_compaction(df):
        store.compact()
        return uppercase_values(df)

    with pytest.raises(collection.SnapshotConflictError):
        store.rewrite(uppercase_with_concurrent_compaction)
    assert collect_sorted_tuples(store.read()) == [("a", "early", 1)]
    store.rewrite(uppercase_values)
    assert collect_sorted_tuples(store.read()) == [("a", "EARLY", 1)]


def test_concurrent_writes_and_compaction_lose_no_data(spark, tmp_path, monkeypatch):
    store = open_collection(spark, tmp_path)
    original_claim = folders.claim
    store.put(create_df(spark, DOCUMENT_SCHEMA, [("a", "first", 1)]))

    def claim_after_concurrent_writes(session, path, text):
        if "_published" in path:
            monkeypatch.undo()
            store.put(
                create_df(
                    spark, DOCUMENT_SCHEMA, [("c", "quick", 1), ("both", "quick", 1)]
                )
            )
            store.compact()
            store.put(create_df(spark, DOCUMENT_SCHEMA, [("both", "quick again", 1)]))
        return original_claim(session, path, text)

    monkeypatch.setattr(folders, "claim", claim_after_concurrent_writes)
    run = store.put(
        create_df(spark, DOCUMENT_SCHEMA, [("b", "slow", 1), ("both", "slow", 1)]),
        "slow",
    )
    actual = dict(store.read().drop("version").collect())
    assert actual == {"a": "first", "b": "slow", "c": "quick", "both": "slow"}
    assert store.find_write("slow").folder == run.folder


def test_filesystem_calls_do_not_grow_with_run_history(spark, tmp_path, monkeypatch):
    original_locate = folders._locate
    calls = []
    call_counts = []
    monkeypatch.setattr(
        folders, "_locate", lambda *args: calls.append(args) or original_locate(*args)
    )
    for batch_id in range(30):
        assert not find_run(spark, str(tmp_path), f"batch-{batch_id}")
        with publish(spark, str(tmp_path), tag=f"batch-{batch_id}"):
            call_counts.append(len(calls))
            calls.clear()
    assert len(set(call_counts[2:])) == 1


def test_additive_collection_sums_values_by_key(spark, tmp_path):
    schema = "key string, n bigint, m bigint"
    store = Collection(spark, str(tmp_path), schema, ["key"], adds_up=True)
    store.put(create_df(spark, schema, [("a", 1, 0), ("b", 2, 1)]))
    collection.compact_collection(spark, store.location)
    assert collection.compact_collection(spark, store.location) is None
    for _ in range(2):
        store.put(create_df(spark, schema, [("a", -1, 0), ("b", -2, 1)]), "once")
    assert collect_sorted_tuples(store.read()) == [("b", 0, 2)]
    with pytest.raises(ValueError, match="another kind of collection"):
        open_collection(spark, tmp_path).clear()
