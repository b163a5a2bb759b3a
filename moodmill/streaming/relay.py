"""Convert the live JSON feed to five-field relay lines, and parse those lines into columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when
from pyspark.sql.streaming import StreamingQuery

from moodmill import schemas
from moodmill.functions.text import replace_each
from moodmill.operators.cleaning import with_plain_text
from moodmill.operators.search import Subscription
from moodmill.sources.delimited import RELAY_COLUMNS, parse_relay_lines
from moodmill.sources.feed import parse_live_posts
from moodmill.streaming.runner import (
    DEFAULT_BATCH_SECONDS,
    append_batch,
    append_rows,
    handle_batches,
    stream_table,
)


def feed_count_metrics() -> dict[str, Column]:
    """Return the conditions to count in the output of `relay_lines`, by metric name."""
    return {"feed_lines": col("is_post").isNotNull(), "not_posts": ~col("is_post")}


def _parse_and_flag_posts(feed_df: DataFrame, subscription: Subscription) -> DataFrame:
    return subscription.mark(parse_live_posts(feed_df)).withColumnRenamed(
        "valid", "is_post"
    )


def relay_lines(feed_df: DataFrame, subscription: Subscription) -> DataFrame:
    """Rewrite each subscribed post's ``line`` as id, date, subscription, author and plain text.

    All rows are retained for metrics: ``is_post`` flags the valid posts, and ``line`` is null
    unless ``subscribed`` is true.
    """

    def sanitize_field(value: Column) -> Column:
        return replace_each(coalesce(value, lit("")), dict.fromkeys("\t\r\n", " "))

    fields = (
        col("tweet_id").cast("string"),
        col("created_at"),
        lit(str(subscription)),
        col("screen_name"),
        col("plain"),
    )
    is_subscribed = col("subscribed")
    posts_df = _parse_and_flag_posts(feed_df, subscription)
    posts_df = with_plain_text(
        posts_df.withColumn("tweet", when(is_subscribed, col("tweet")))
    )
    line = when(is_subscribed, concat_ws("\t", *map(sanitize_field, fields)))
    return posts_df.withColumn("line", line).select(
        *feed_df.columns, "is_post", "subscribed"
    )


def _append_subscribed(
    flagged_df: DataFrame,
    columns: Sequence[str],
    output: str,
    state: str,
    batch_seconds: int,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, tag: str, counts: dict[str, int]) -> None:
        if counts["subscribed"]:
            append_batch(batch_df.filter("subscribed").select(*columns), output, tag)

    projected_df = flagged_df.select(*columns, "is_post", "subscribed")
    metrics = feed_count_metrics() | {"subscribed": col("subscribed")}
    return handle_batches(projected_df, write_batch, state, batch_seconds, **metrics)


def filter_feed(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    keywords: Sequence[str],
    language: str = "en",
    box: Sequence[float] = (),
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Record which feed posts match a subscription, and whether by keyword or by location."""
    lines_df = stream_table(spark, source, schemas.ARRIVING_LINES)
    posts_df = _parse_and_flag_posts(lines_df, Subscription(keywords, language, box))
    columns = "arrival_id", "tweet_id", "by_keyword", "by_place"
    return _append_subscribed(posts_df, columns, output, state, batch_seconds)


def relay_feed(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    keywords: Sequence[str],
    language: str = "en",
    box: Sequence[float] = (),
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Write subscribed posts as relay lines to a folder that the classifier can read as a stream.

    Lines that aren't posts are skipped and counted.
    """
    lines_df = stream_table(spark, source, schemas.ARRIVING_LINES)
    relayed_df = relay_lines(lines_df, Subscription(keywords, language, box))
    return _append_subscribed(
        relayed_df, lines_df.columns, output, state, batch_seconds
    )


def parse_lines(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    batch_seconds: int = DEFAULT_BATCH_SECONDS,
) -> StreamingQuery:
    """Parse relay lines into fields, flag the valid ones and append all rows to a table."""
    parsed_df = parse_relay_lines(stream_table(spark, source, schemas.ARRIVING_LINES))
    output_df = parsed_df.select("arrival_id", *RELAY_COLUMNS, "accepted")
    return append_rows(output_df, output, state, batch_seconds)
