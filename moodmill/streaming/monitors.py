"""Streaming aggregations over relay lines. None uses a watermark, so late data is always counted."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    current_timestamp,
    desc,
    explode,
    from_json,
    inline,
    lit,
    size,
    stack,
    struct,
    timestamp_seconds,
    to_json,
    unix_millis,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from moodmill import schemas
from moodmill.functions.polarity import DEFAULT_THRESHOLD, POLARITIES, polarity_counts
from moodmill.functions.text import contains_keyword
from moodmill.functions.values import floor_time, parse_post_date
from moodmill.models.hashed_bayes import HashedBayes
from moodmill.operators.cleaning import with_tokens
from moodmill.operators.search import check_keyword
from moodmill.operators.vocabulary import explode_tokens
from moodmill.session import default_settings
from moodmill.sources import inputs
from moodmill.sources.delimited import parse_relay_lines
from moodmill.storage.collection import Collection
from moodmill.storage.runs import Run, get_latest_run, publish
from moodmill.streaming.runner import (
    DEFAULT_BATCH_SECONDS,
    handle_batches,
    has_checkpoint,
    stream_table,
)

_SENTIMENT_COUNTS_SCHEMA = "n_negative bigint, n_neutral bigint, n_positive bigint"

# State grows with the number of words or posts, so use RocksDB to keep it off the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of Arrow record batches a task deduplicates at once, which bounds its memory usage.
_PARTS_PER_BLOCK = 32


def open_minute_summary(spark: SparkSession, output: str) -> Collection:
    """Open the collection that `summarize_minutes` maintains at `output`."""
    schema = (
        f"minute_start timestamp, n_lines bigint, n_rejected bigint, {_SENTIMENT_COUNTS_SCHEMA}, "
        "mean_probability double"
    )
    return Collection(spark, f"{output}/minutes", schema, ["minute_start"])


def open_live_words(spark: SparkSession, output: str) -> Collection:
    """Open the collection that `count_live_words` maintains at `output`."""
    schema = "word string, n_uses bigint, first_seen timestamp"
    return Collection(spark, f"{output}/words", schema, ["word"])


def open_keyword_hours(spark: SparkSession, output: str) -> Collection:
    """Open the collection that `track_keywords` maintains at `output`."""
    schema = f"keyword string, hour_start timestamp, {_SENTIMENT_COUNTS_SCHEMA}"
    return Collection(
        spark, f"{output}/hours", schema, ["keyword", "hour_start"], adds_up=True
    )


def _read_parsed_lines(spark: SparkSession, source: str) -> DataFrame:
    return parse_relay_lines(stream_table(spark, source, schemas.ARRIVING_LINES))


def _upsert_batches(
    df: DataFrame, store: Collection, state: str, batch_seconds: int
) -> StreamingQuery:
    return handle_batches(
        df, lambda batch_df, tag, _: store.put(batch_df, tag), state, batch_seconds
    )


def summarize_minutes(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    threshold: float = DEFAULT_THRESHOLD,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Count lines, rejected lines and predicted sentiment per minute of arrival time."""
    is_accepted = col("accepted")
    summary_df = (
        HashedBayes.load(spark, model)
        .classify(_read_parsed_lines(spark, source), threshold)
        .groupBy(floor_time(col("received_at"), 60).alias("minute_start"))
        .agg(
            count("*").alias("n_lines"),
            count_if(~is_accepted).alias("n_rejected"),
            *polarity_counts(when(is_accepted, col("predicted"))),
            avg(when(is_accepted, col("probability"))).alias("mean_probability"),
        )
    )
    return _upsert_batches(
        summary_df, open_minute_summary(spark, output), output, batch_seconds
    )


def count_live_words(
    spark: SparkSession,
    source: str,
    stop_words: str,
    output: str,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Track the count and first-seen time of each word in the stream, for `list-unknown-words`.

    The counts do not depend on a vocabulary, so they remain valid when the model is retrained.
    """
    posts_df = _read_parsed_lines(spark, source).filter("accepted")
    words_df = explode_tokens(
        with_tokens(posts_df, inputs.read_stop_words(spark, stop_words)), "received_at"
    )
    counts_df = words_df.groupBy("word").agg(
        count("*").alias("n_uses"), F.min("received_at").alias("first_seen")
    )
    with default_settings(spark, _ROCKSDB_STATE_CONFIG):
        return _upsert_batches(
            counts_df, open_live_words(spark, output), output, batch_seconds
        )


def find_unknown_words(spark: SparkSession, counts: str, vocabulary: str) -> DataFrame:
    """Return the words counted at `counts` that are not in the latest published `vocabulary`."""
    vocabulary_df = get_latest_run(spark, vocabulary, "vocabulary").read_table(
        "vocabulary", "word string"
    )
    return (
        open_live_words(spark, counts).read().join(vocabulary_df, "word", "left_anti")
    )


def list_unknown_words(
    spark: SparkSession, counts: str, vocabulary: str, output: str
) -> Run:
    """Publish out-of-vocabulary words, most frequent first, to help decide when to retrain."""
    open_live_words(spark, counts).require()
    unknown_df = find_unknown_words(spark, counts, vocabulary).orderBy(
        desc("n_uses"), "word"
    )
    with publish(spark, output) as run:
        run.write_table(
            "words", unknown_df, words=count("*"), uses=zeroifnull(F.sum("n_uses"))
        )
    return run


def track_keywords(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    keywords: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Count sentiment per keyword and event-time hour. An edit retracts the previous version.

    Keyed state holds the contribution of a post's latest version from each batch. A batch looks up
    only its own posts in that state, and writes only the deltas for the affected hours.
    """
    keywords = sorted({check_keyword(keyword) for keyword in keywords})
    posts_df = _read_parsed_lines(spark, source).filter("accepted")
    deltas_df = _compute_contribution_deltas(
        _compute_version_contributions(
            posts_df, HashedBayes.load(spark, model), keywords, threshold
        )
    )
    store = open_keyword_hours(spark, output)
    if store.find_write() and not has_checkpoint(spark, output):
        store.clear()

    def apply_deltas(batch_df: DataFrame, tag: str, _: dict) -> None:
        signed_counts = (
            F.sum((col("predicted") == label).cast("int") * col("sign")).alias(
                f"n_{name}"
            )
            for name, label in POLARITIES.items()
        )
        per_keyword_df = batch_df.withColumn("keyword", explode("keywords"))
        store.put(per_keyword_df.groupBy(*store.key).agg(*signed_counts), tag)

    with default_settings(spark, _ROCKSDB_STATE_CONFIG):
        return handle_batches(deltas_df, apply_deltas, output, batch_seconds)


def _compute_version_contributions(
    posts_df: DataFrame, model: HashedBayes, keywords: Sequence[str], threshold: float
) -> DataFrame:
    """Encode each post version's contribution as JSON in ``counts_for``; empty if it has none."""
    matched_keywords = (
        when(contains_keyword(col("tweet"), keyword), keyword) for keyword in keywords
    )
    hour = unix_seconds(floor_time(parse_post_date(col("date")), 3600))
    posts_df = posts_df.withColumns(
        {"hour": hour, "keywords": array_compact(array(*matched_keywords))}
    )
    is_counted = col("hour").isNotNull() & (size("keywords") > 0)
    scored_df = model.classify(
        posts_df.withColumn("tweet", when(is_counted, col("tweet"))), threshold
    )
    contribution = when(
        is_counted, to_json(struct("hour", "keywords", "predicted"))
    ).otherwise("")
    return scored_df.select("tweet_id", "arrival_id", contribution.alias("counts_for"))


def _deduplicate_within_blocks(versions_df: DataFrame) -> DataFrame:
    """Keep each post's latest version within each block of a partition, without streaming state."""

    def keep_latest(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sort_columns = ["arrival_id", "counts_for"]
        for block in map(
            pa.Table.from_batches, batched(record_batches, _PARTS_PER_BLOCK)
        ):
            sorted_block = block.sort_by([(name, "ascending") for name in sort_columns])
            grouped = sorted_block.group_by("tweet_id", use_threads=False)
            latest = grouped.aggregate([(name, "last") for name in sort_columns])
            yield from latest.rename_columns(["tweet_id", *sort_columns]).to_batches()

    return versions_df.mapInArrow(
        keep_latest, "tweet_id string, arrival_id bigint, counts_for string"
    )


def _compute_contribution_deltas(versions_df: DataFrame) -> DataFrame:
    """Emit a post's old (``sign`` -1) and new (+1) contribution when a later version changes it."""
    # Deduplicate before the shuffle to avoid skew from heavily edited posts, and after to limit state.
    latest_df = _deduplicate_within_blocks(
        _deduplicate_within_blocks(versions_df).repartition("tweet_id")
    )
    # current_timestamp() is constant within a micro-batch, so it identifies the current batch.
    # It is negated so that the first delivery of a duplicate arrival id takes precedence.
    batch_marker = -unix_millis(current_timestamp())
    history_df = (
        latest_df.withColumn("batch", batch_marker)
        .groupBy("tweet_id")
        .agg(
            collect_list(struct("arrival_id", "batch", "counts_for")).alias("versions")
        )
        .withColumn("batch", batch_marker)
    )
    previous_versions = F.filter(
        "versions", lambda version: version["batch"] != col("batch")
    )
    before_after_df = history_df.select(
        coalesce(array_max(previous_versions)["counts_for"], lit("")).alias("before"),
        array_max("versions")["counts_for"].alias("after"),
    )
    signed_contributions = stack(lit(2), lit(-1), "before", lit(1), "after").alias(
        "sign", "counts_for"
    )
    changes_df = before_after_df.filter(col("before") != col("after")).select(
        signed_contributions
    )
    contribution = from_json(
        "counts_for", "hour bigint, keywords array<string>, predicted int"
    )
    deltas_df = changes_df.filter(col("counts_for") != "").select(
        "sign", inline(array(contribution))
    )
    return deltas_df.withColumn("hour_start", timestamp_seconds("hour"))
