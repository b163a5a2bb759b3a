"""Test that streaming results are unaffected by batch boundaries, restarts and replays."""

import random
import shutil
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from moodmill import schemas
from moodmill.jobs.customers import create_customers, open_customers
from moodmill.jobs.post_store import open_post_store
from moodmill.jobs.preparation import build_vocabulary
from moodmill.plans import streams
from moodmill.plans.customers import AFTER_STREAMED_UPSERT_SQL
from moodmill.plans.data_folder import table
from moodmill.session import default_settings
from moodmill.storage import folders
from moodmill.storage.collection import Collection
from moodmill.streaming import classifier, landing, monitors, relay, upserts
from moodmill.streaming.runner import (
    BATCH_BYTES_SETTING,
    UNTIL_CAUGHT_UP,
    await_totals,
    stream_table,
)
from tests.odd_rows import make_arrival_rows, make_post_line, make_relay_line
from tests.support import (
    add_parquet_file,
    create_arrow_table,
    assert_same_rows,
    create_df,
    run_sql,
    collect_sorted_tuples,
)

KEYWORDS = ["covid", "vaccine"]
SUBSCRIPTION = {"keywords": KEYWORDS, "box": [-130.0, -20, 100, 50]}


def run_until_caught_up(job):
    return await_totals(job(batch_seconds=UNTIL_CAUGHT_UP))


def delete_last_commit(state_dir):
    """Delete the latest checkpoint commit to simulate a crash just before the last batch committed."""
    commits_dir = Path(state_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def feed_out_of_order(data_dir, table_name, source, state_dir, job):
    """Stream a table in two randomly ordered halves, with a restart and a batch replay in between."""
    arrow_table = pq.read_table(table(data_dir, table_name))
    shuffled_indices = random.Random(5).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    add_parquet_file(source, arrow_table.take(shuffled_indices[::2]))
    run_until_caught_up(job)
    delete_last_commit(state_dir)
    add_parquet_file(source, arrow_table.take(shuffled_indices[1::2]))
    run_until_caught_up(job)


@pytest.fixture
def places(tmp_path):
    """Return the source, output and state directory paths."""
    return [str(tmp_path / name) for name in ("source", "output", "state")]


def test_parsing_survives_restarts(spark, data_dir, places):
    source, output, state_dir = places
    job = partial(relay.parse_lines, spark, *places)
    feed_out_of_order(data_dir, "relay_lines", source, state_dir, job)
    assert_same_rows(
        spark.read.parquet(output), run_sql(data_dir, streams.PARSED_LINES_SQL)
    )


def test_relay_to_classifier_end_to_end(
    spark, data_dir, hashed_model, places, tmp_path
):
    source, relay_output, state_dir = places
    job = partial(relay.relay_feed, spark, *places, **SUBSCRIPTION)
    feed_out_of_order(data_dir, "post_feed", source, state_dir, job)
    relayed_df = spark.read.parquet(relay_output).drop("received_at")
    assert_same_rows(relayed_df, run_sql(data_dir, streams.RELAYED_LINES_SQL))

    store = open_post_store(spark, f"{tmp_path}/posts")
    locations = relay_output, hashed_model, store.location, f"{tmp_path}/classifier"
    run_until_caught_up(partial(classifier.classify_lines, spark, *locations))
    assert_same_rows(
        store.read().drop("arrival_id"), run_sql(data_dir, streams.FEED_STORE_SQL)
    )


def test_classifier_survives_restarts(spark, data_dir, hashed_model, places):
    source, output, state_dir = places
    job = partial(
        classifier.classify_lines, spark, source, hashed_model, output, state_dir
    )
    feed_out_of_order(data_dir, "relay_lines", source, state_dir, job)
    stored_df = open_post_store(spark, output).read().drop("arrival_id")
    assert_same_rows(stored_df, run_sql(data_dir, streams.RELAY_STORE_SQL))
    rejected_df = spark.read.parquet(f"{state_dir}/rejected/*/lines").select(
        "arrival_id"
    )
    rejected_sql = (
        f"SELECT arrival_id FROM ({streams.PARSED_LINES_SQL}) WHERE NOT accepted"
    )
    assert_same_rows(rejected_df, run_sql(data_dir, rejected_sql))


def test_invalid_feed_lines_are_counted_but_not_stored(spark, hashed_model, places):
    source, output, state_dir = places
    # Synthetic input: a keep-alive, truncated JSON, a post with no user and a post with no id.
    lines = [
        "",
        '{"id": 1, "te',
        make_post_line(id=1, text="covid", user=...),
        make_post_line(text="covid"),
    ]
    add_parquet_file(
        source, create_arrow_table(schemas.ARRIVING_LINES, make_arrival_rows(lines))
    )
    job = partial(
        classifier.classify_feed,
        spark,
        source,
        hashed_model,
        output,
        state_dir,
        ["covid"],
    )
    assert run_until_caught_up(job) == {
        "feed_lines": 4,
        "not_posts": 3,
        "accepted": 0,
        "rejected": 1,
    }
    assert not Path(output).exists()


def test_stream_fails_fast_on_invalid_arguments(spark, hashed_model, places, tmp_path):
    source, output, state_dir = places
    with pytest.raises(FileNotFoundError, match="no model"):
        classifier.classify_lines(
            spark, source, f"{tmp_path}/absent", output, state_dir
        )
    with pytest.raises(ValueError, match="threshold"):
        classifier.classify_lines(
            spark, source, hashed_model, output, state_dir, threshold=70
        )
    with pytest.raises(ValueError, match="four edges"):
        relay.relay_feed(spark, str(tmp_path), output, state_dir, KEYWORDS, box=[1, 2])


def test_processing_time_trigger_runs_until_stopped(spark, places):
    source, output, _ = places
    add_parquet_file(
        source,
        create_arrow_table(
            schemas.ARRIVING_LINES, make_arrival_rows(["a"], first_id=1)
        ),
    )
    query = relay.parse_lines(spark, *places, batch_seconds=1)
    try:
        query.processAllAvailable()
        add_parquet_file(
            source,
            create_arrow_table(
                schemas.ARRIVING_LINES, make_arrival_rows(["b"], first_id=2)
            ),
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_tuples(spark.read.parquet(output).select("tweet_id")) == [
        ("a",),
        ("b",),
    ]


def test_socket_stream_keeps_latest_record_within_and_across_batches(
    spark, hashed_model, places
):
    source, output, state_dir = places
    # Simulate the socket source with files of the same schema; no connection is opened.
    socket_schema = classifier.read_socket_stream(spark, "localhost", 9).schema.toDDL()
    store = open_post_store(spark, output)
    batch_classifier = classifier.BatchClassifier.open(
        hashed_model, store, state_dir, 0.7
    )
    timestamp = datetime(2024, 3, 4, tzinfo=timezone.utc)
    for batch in [(1, "old"), (1, "new"), (2, "old")], [(2, "new")]:
        add_parquet_file(
            source,
            create_arrow_table(
                socket_schema, [(make_relay_line(*post), timestamp) for post in batch]
            ),
        )
        stream_df = stream_table(spark, source, socket_schema)
        run_until_caught_up(
            partial(
                classifier.classify_received, stream_df, batch_classifier, state_dir
            )
        )
    assert collect_sorted_tuples(
        batch_classifier.store.read().select("_id", "tweet")
    ) == [("1", "new"), ("2", "new")]


def test_minute_summary_survives_restarts(spark, data_dir, hashed_model, places):
    source, output, _ = places
    job = partial(monitors.summarize_minutes, spark, source, hashed_model, output)
    feed_out_of_order(data_dir, "relay_lines", source, output, job)
    summary_df = monitors.open_minute_summary(spark, output).read()
    assert_same_rows(summary_df, run_sql(data_dir, streams.MINUTE_SUMMARY_SQL))


@pytest.mark.parametrize("vocabulary", ["small", "large"])
def test_unknown_words_survive_restarts(
    spark, data_dir, word_model, places, request, vocabulary
):
    if vocabulary == "large":
        request.getfixturevalue("without_broadcasts")
    source, output, _ = places
    stop_words_path = table(data_dir, "stop_words")
    job = partial(monitors.count_live_words, spark, source, stop_words_path, output)
    feed_out_of_order(data_dir, "relay_lines", source, output, job)
    unknown_words_df = monitors.find_unknown_words(spark, output, word_model)
    assert_same_rows(unknown_words_df, run_sql(data_dir, streams.UNKNOWN_WORDS_SQL))


def test_keyword_hours_survive_restarts(spark, data_dir, hashed_model, places):
    source, output, _ = places
    job = partial(
        monitors.track_keywords, spark, source, hashed_model, output, KEYWORDS
    )
    feed_out_of_order(data_dir, "relay_lines", source, output, job)
    hourly_counts_df = monitors.open_keyword_hours(spark, output).read()
    assert_same_rows(hourly_counts_df, run_sql(data_dir, streams.KEYWORD_HOURS_SQL))


def test_edit_retracts_previous_counts_exactly_once_after_crash(
    spark, hashed_model, places, monkeypatch
):
    source, output, _ = places
    job = partial(
        monitors.track_keywords, spark, source, hashed_model, output, KEYWORDS
    )

    def ingest_and_get_counts(arrival_id, text):
        lines = make_arrival_rows(
            [make_relay_line(1, f"{text} {'love happy ' * 9}")], arrival_id
        )
        add_parquet_file(source, create_arrow_table(schemas.ARRIVING_LINES, lines))
        run_until_caught_up(job)
        return collect_sorted_tuples(
            monitors.open_keyword_hours(spark, output).read().drop("hour_start")
        )

    def put_then_crash(*args, original_put=Collection.put):
        original_put(*args)
        raise InterruptedError("stopped after the counts were stored")

    assert ingest_and_get_counts(5, "covid") == [("covid", 0, 0, 1)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Collection, "put", put_then_crash)
        ingest_and_get_counts(7, "vaccine")
    assert ingest_and_get_counts(6, "covid again, but late") == [("vaccine", 0, 0, 1)]
    assert ingest_and_get_counts(8, "nothing tracked") == []


def test_keyword_hours_are_correct_after_checkpoint_loss(spark, hashed_model, places):
    source, output, _ = places
    job = partial(
        monitors.track_keywords, spark, source, hashed_model, output, KEYWORDS
    )
    for post_id in (1, 2):
        lines = make_arrival_rows(
            [make_relay_line(post_id, f"covid {'love happy ' * 9}")], post_id
        )
        add_parquet_file(source, create_arrow_table(schemas.ARRIVING_LINES, lines))
        run_until_caught_up(job)
        shutil.rmtree(f"{output}/checkpoint")
    hourly_counts_df = monitors.open_keyword_hours(spark, output).read()
    assert collect_sorted_tuples(hourly_counts_df.drop("hour_start")) == [
        ("covid", 0, 0, 2)
    ]


def test_customer_upserts_survive_restarts(spark, data_dir, places):
    source, output, state_dir = places
    create_customers(spark, table(data_dir, "customer_docs"), output)
    job = partial(upserts.upsert_customers, spark, *places)
    feed_out_of_order(data_dir, "customer_inbox", source, state_dir, job)
    expected = run_sql(data_dir, AFTER_STREAMED_UPSERT_SQL)
    assert_same_rows(open_customers(spark, output).read(), expected)

    paths_before = set(Path(output).iterdir())
    add_parquet_file(
        source,
        create_arrow_table(schemas.CUSTOMER_WRITES, [(1, 1, None, "no id", None)]),
    )
    run_until_caught_up(job)
    assert set(Path(output).iterdir()) == paths_before


def deliver_lines(source, lines, first_id=1):
    add_parquet_file(
        source,
        create_arrow_table(schemas.ARRIVING_LINES, make_arrival_rows(lines, first_id)),
    )


def test_keyword_hours_track_edits_with_native_stateful_aggregation(
    spark, hashed_model, places
):
    source, output, _ = places
    job = partial(
        monitors.track_keywords, spark, source, hashed_model, output, KEYWORDS
    )
    # Synthetic input: out-of-order edits, skewed so that about half target post id 0.
    rng, latest_by_post = random.Random(5), {}
    arrival_ids = rng.sample(range(1200), 1200)
    for batch_index in range(3):
        for file_index in range(4):
            lines = []
            for arrival_id in arrival_ids[4 * batch_index + file_index :: 12]:
                post_id = rng.randrange(300) * rng.randrange(2)
                text = rng.choice(["covid", "vaccine", "covid vaccine", "neither"])
                latest_by_post[post_id] = max(
                    latest_by_post.get(post_id, ()), (arrival_id, text)
                )
                lines += make_arrival_rows(
                    [make_relay_line(post_id, f"{text} {'love happy ' * 9}")],
                    arrival_id,
                )
            add_parquet_file(source, create_arrow_table(schemas.ARRIVING_LINES, lines))
        query = job(batch_seconds=UNTIL_CAUGHT_UP)
        await_totals(query)
        assert collect_sorted_tuples(
            monitors.open_keyword_hours(spark, output).read().drop("hour_start")
        ) == [
            (keyword, 0, 0, sum(keyword in text for _, text in latest_by_post.values()))
            for keyword in KEYWORDS
        ]
    assert [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ] == ["stateStoreSave"]
    state_df = (
        spark.read.format("statestore").load(f"{output}/checkpoint").select("value.*")
    )
    n_posts, max_state_bytes = state_df.agg(
        count("*"), F.max(length(state_df[0]))
    ).first()
    assert n_posts == len(latest_by_post) and max_state_bytes < 500


def test_counts_are_exact_across_batches_restarts_and_replays(spark, places):
    source, output, state_dir = places
    job = partial(relay.relay_feed, spark, *places, KEYWORDS)
    for i in range(6):
        deliver_lines(source, ["not a post", make_post_line(id=i, text="covid")], 2 * i)
    short_history_conf = {
        BATCH_BYTES_SETTING: "1",
        "spark.sql.streaming.numRecentProgressUpdates": "2",
    }
    with default_settings(spark, short_history_conf):
        assert run_until_caught_up(job) == {
            "feed_lines": 12,
            "not_posts": 6,
            "subscribed": 6,
        }
    delete_last_commit(state_dir)
    deliver_lines(source, [""], 100)
    assert run_until_caught_up(job) == {
        "feed_lines": 13,
        "not_posts": 7,
        "subscribed": 6,
    }
    assert spark.read.parquet(output).count() == 6


def test_replayed_batch_does_not_overwrite_later_write(spark, hashed_model, places):
    source, output, state_dir = places
    job = partial(
        classifier.classify_lines, spark, source, hashed_model, output, state_dir
    )
    deliver_lines(source, [make_relay_line(7, "streamed")])
    run_until_caught_up(job)
    store = open_post_store(spark, output)
    store.put(
        create_df(
            spark, "_id string, tweet string, arrival_id bigint", [("7", "searched", 1)]
        )
    )
    delete_last_commit(state_dir)
    assert run_until_caught_up(job) == {"accepted": 1, "rejected": 0}
    assert collect_sorted_tuples(store.read().select("tweet")) == [("searched",)]


def test_retraining_changes_which_words_are_unknown(spark, data_dir, places, tmp_path):
    source, output, vocabulary_dir = places
    stop_words_path = table(data_dir, "stop_words")

    def retrain_and_get_unknown_words(known_word, arrival_id):
        (tmp_path / f"{known_word}.csv").write_text(f"4,1,d,q,u,{known_word}")
        build_vocabulary(
            spark, f"{tmp_path}/{known_word}.csv", stop_words_path, vocabulary_dir
        )
        deliver_lines(source, [make_relay_line(1, "apple pear")], arrival_id)
        run_until_caught_up(
            partial(monitors.count_live_words, spark, source, stop_words_path, output)
        )
        return collect_sorted_tuples(
            monitors.find_unknown_words(spark, output, vocabulary_dir).drop(
                "first_seen"
            )
        )

    assert retrain_and_get_unknown_words("apple", 1) == [("pear", 1)]
    assert retrain_and_get_unknown_words("pear", 2) == [("apple", 2)]
    report = monitors.list_unknown_words(
        spark, output, vocabulary_dir, f"{tmp_path}/report"
    )
    assert report.summary == {"words": 1, "uses": 2}


@pytest.mark.parametrize("job", ["classifier", "keywords"])
def test_io_per_batch_does_not_grow_with_history(
    spark, hashed_model, places, monkeypatch, job
):
    source, output, state_dir = places
    common_args = spark, source, hashed_model, output
    jobs = {
        "classifier": partial(classifier.classify_lines, *common_args, state_dir),
        "keywords": partial(monitors.track_keywords, *common_args, KEYWORDS),
    }
    for i in range(6):
        date = f"Mon Mar 04 0{i}:17:42 +0000 2024"
        deliver_lines(source, [make_relay_line(i, "covid", date)], i)
    original_locate = folders._locate
    original_append = Collection._append
    locate_calls = []
    batch_costs = []

    def append_and_record_cost(*args):
        batch_costs.append(
            (original_append(*args).summary["documents"], len(locate_calls))
        )
        locate_calls.clear()

    monkeypatch.setattr(
        folders,
        "_locate",
        lambda *args: locate_calls.append(args) or original_locate(*args),
    )
    monkeypatch.setattr(Collection, "_append", append_and_record_cost)
    monkeypatch.setattr(
        Collection, "_scan", lambda *_: pytest.fail("a batch read the collection")
    )
    with default_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        run_until_caught_up(jobs[job])
    assert len(batch_costs) == 6 and len(set(batch_costs[2:])) == 1


def test_raw_file_ingestion_handles_out_of_order_files_and_input_splits(
    spark, hashed_model, places
):
    source, output, state_dir = places
    job = partial(
        landing.classify_landed_files, spark, source, hashed_model, output, state_dir
    )

    def ingest_files(files):
        Path(source).mkdir(exist_ok=True)
        for name, lines in files.items():
            Path(source, name).write_bytes(
                "".join(f"{line}\n" for line in lines).encode()
            )
        with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            return run_until_caught_up(partial(job, KEYWORDS, files_per_batch=2))

    edits = [
        "",
        *(make_relay_line(i % 2, f"edit {i}\r") for i in range(200)),
        "fragment",
    ]
    ingest_files(
        {
            "b.tsv": edits,
            "c.jsonl": ["", make_post_line(id=1, text="covid é")],
            "notes.txt": ["x"],
        }
    )
    delete_last_commit(state_dir)
    late_files = {
        "a.tsv": [make_relay_line(0, "old"), make_relay_line(2, "only")],
        "empty.tsv": [],
    }
    counts = ingest_files(
        late_files | {"d.jsonl": [make_post_line(id=2, text="off topic")]}
    )
    assert counts == {"feed_lines": 3, "not_posts": 1, "accepted": 203, "rejected": 2}
    stored_df = landing.open_landed_posts(spark, output).read()
    assert collect_sorted_tuples(
        stored_df.select("_id", "tweet", "file_name", "line_no")
    ) == [
        ("0", "edit 198", "b.tsv", 200),
        ("1", "covid é", "c.jsonl", 2),
        ("2", "only", "a.tsv", 2),
    ]
    rejected_df = spark.read.parquet(f"{state_dir}/rejected/*/lines")
    assert collect_sorted_tuples(rejected_df) == [
        ("b.tsv", 1, ""),
        ("b.tsv", 202, "fragment"),
    ]
