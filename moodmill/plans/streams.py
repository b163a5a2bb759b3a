"""Queries that run a streaming job over all available data in a table and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodmill import schemas
from moodmill.jobs import post_store
from moodmill.jobs.preparation import build_vocabulary
from moodmill.plans import sql_parts
from moodmill.plans.data_folder import (
    fit_and_save_hashed_model,
    table,
    get_training_paths,
)
from moodmill.plans.features import VOCABULARY_SQL
from moodmill.plans.feed import FEED_OBJECTS
from moodmill.sources.inputs import read_table
from moodmill.storage.folders import create_scratch_folder
from moodmill.streaming import classifier, monitors, relay
from moodmill.streaming.runner import UNTIL_CAUGHT_UP, await_totals

_Job = Callable[..., StreamingQuery]

# Subscription filters: keywords, language, and a bounding box (west, south, east, north).
_KEYWORDS = ("covid", "vaccine")
SUBSCRIPTION = {"keywords": _KEYWORDS, "language": "en", "box": (-130, -20, 100, 50)}


def _run_until_caught_up(
    job: _Job, spark: SparkSession, *locations: str, **settings
) -> None:
    await_totals(job(spark, *locations, **settings, batch_seconds=UNTIL_CAUGHT_UP))


def _run_and_read_output(
    job: _Job, spark: SparkSession, source: str, schema: str, **settings
) -> DataFrame:
    output_path = create_scratch_folder(spark)
    _run_until_caught_up(
        job, spark, source, output_path, create_scratch_folder(spark), **settings
    )
    return read_table(spark, output_path, schema)


def stream_filter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed posts that match the subscription, flagged by keyword and location match."""
    source = table(data_dir, "post_feed")
    return _run_and_read_output(
        relay.filter_feed, spark, source, schemas.MATCHES, **SUBSCRIPTION
    )


SUBSCRIBED_POSTS_SQL = f"""
SELECT arrival_id, (post ->> '$.id')::BIGINT AS tweet_id,
       {sql_parts.contains_keyword("post ->> '$.text'", "'covid'")}
       OR {sql_parts.contains_keyword("post ->> '$.text'", "'vaccine'")} AS by_keyword,
       coalesce((post ->> '$.lon')::DOUBLE BETWEEN -130 AND 100
                AND (post ->> '$.lat')::DOUBLE BETWEEN -20 AND 50, false) AS by_place
FROM {FEED_OBJECTS}
WHERE (post ->> '$.text') IS NOT NULL AND (post ->> '$.lang') = 'en' AND (by_keyword OR by_place)
"""


def stream_relay_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the feed posts that match the subscription as five-field, tab-separated lines."""
    source = table(data_dir, "post_feed")
    lines_df = _run_and_read_output(
        relay.relay_feed, spark, source, schemas.ARRIVING_LINES, **SUBSCRIPTION
    )
    return lines_df.drop("received_at")


RELAYED_LINES_SQL = rf"""
SELECT arrival_id, array_to_string(list_transform(
    [tweet_id::VARCHAR, post ->> '$.created_at',
     $$[{{'track': ['covid', 'vaccine']}}, {{'language': 'en'}}, $$
         || $${{'locations': '-130,-20,100,50'}}]$$,
     post ->> '$.user.screen_name', {sql_parts.plain_text("post ->> '$.text'")}],
    lambda field: regexp_replace(coalesce(field, ''), '[\t\r\n]', ' ', 'g')), chr(9)) AS line
FROM ({SUBSCRIBED_POSTS_SQL}) JOIN {FEED_OBJECTS} USING (arrival_id)
"""


def stream_parse_relay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each relay line into five fields and an ``accepted`` flag."""
    source = table(data_dir, "relay_lines")
    return _run_and_read_output(relay.parse_lines, spark, source, schemas.PARSED_LINES)


def _build_parsed_lines_sql(lines: str) -> str:
    return f"""
    SELECT arrival_id, f[1] AS tweet_id, f[2] AS date, f[3] AS query, f[4] AS "user",
           if(len(f) >= 5, array_to_string(f[5:], chr(9)), NULL) AS tweet,
           len(f) >= 5 AND f[1] <> '' AS accepted
    FROM (SELECT arrival_id, string_split(line, chr(9)) AS f FROM {lines})"""


def build_stored_posts_sql(lines: str) -> str:
    """Build SQL for the documents the classifier stores for `lines`, including ``arrival_id``."""
    latest_posts = f"""(
        SELECT * FROM ({_build_parsed_lines_sql(lines)}) WHERE accepted
        QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY tweet_id))"""
    return f"""
    SELECT tweet_id AS _id, date, query, "user", tweet, predicted::VARCHAR AS polarity,
           probability::FLOAT AS probability, arrival_id
    FROM {sql_parts.classified(latest_posts, "arrival_id")}"""


PARSED_LINES_SQL = _build_parsed_lines_sql("relay_lines")


def _build_classified_store(
    job: _Job, spark: SparkSession, source: str, model: str, **settings
) -> str:
    collection_path = create_scratch_folder(spark)
    state_path = create_scratch_folder(spark)
    _run_until_caught_up(
        job, spark, source, model, collection_path, state_path, **settings
    )
    return collection_path


def build_classified_relay_store(spark: SparkSession, data_dir: str, model: str) -> str:
    """Classify the relay lines into a new collection and return its path."""
    source = table(data_dir, "relay_lines")
    return _build_classified_store(classifier.classify_lines, spark, source, model)


def build_classified_feed_store(spark: SparkSession, data_dir: str, model: str) -> str:
    """Classify feed posts matching the subscription into a new collection and return its path."""
    source = table(data_dir, "post_feed")
    return _build_classified_store(
        classifier.classify_feed, spark, source, model, **SUBSCRIPTION
    )


def stream_classify_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scored document for each post id in the relay lines."""
    collection_path = build_classified_relay_store(
        spark, data_dir, fit_and_save_hashed_model(spark, data_dir)
    )
    return post_store.open_post_store(spark, collection_path).read().drop("arrival_id")


RELAY_STORE_SQL = (
    f"SELECT * EXCLUDE (arrival_id) FROM ({build_stored_posts_sql('relay_lines')})"
)


def stream_feed_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scored document for each feed post that matches the subscription."""
    collection_path = build_classified_feed_store(
        spark, data_dir, fit_and_save_hashed_model(spark, data_dir)
    )
    return post_store.open_post_store(spark, collection_path).read().drop("arrival_id")


FEED_STORE_SQL = f"SELECT * EXCLUDE (arrival_id) FROM ({build_stored_posts_sql(f'({RELAYED_LINES_SQL})')})"


def stream_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total lines, rejected lines and predicted sentiment by arrival minute."""
    model_path = fit_and_save_hashed_model(spark, data_dir)
    output_path = create_scratch_folder(spark)
    _run_until_caught_up(
        monitors.summarize_minutes,
        spark,
        table(data_dir, "relay_lines"),
        model_path,
        output_path,
    )
    return monitors.open_minute_summary(spark, output_path).read()


_ACCEPTED_LINES = f"(SELECT * FROM ({PARSED_LINES_SQL}) WHERE accepted)"

MINUTE_SUMMARY_SQL = f"""
SELECT date_trunc('minute', make_timestamp(epoch_us(received_at))) AS minute_start,
       count(*) AS n_lines, count(*) - count(accepted) AS n_rejected, {sql_parts.SENTIMENT_COUNTS},
       avg(probability) AS mean_probability
FROM relay_lines LEFT JOIN {sql_parts.classified(_ACCEPTED_LINES, "arrival_id")} USING (arrival_id)
GROUP BY minute_start
"""


def stream_keyword_sentiment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment counts by tracked keyword and event-time hour."""
    model_path = fit_and_save_hashed_model(spark, data_dir)
    output_path = create_scratch_folder(spark)
    source = table(data_dir, "relay_lines")
    _run_until_caught_up(
        monitors.track_keywords,
        spark,
        source,
        model_path,
        output_path,
        keywords=_KEYWORDS,
    )
    return monitors.open_keyword_hours(spark, output_path).read()


KEYWORD_HOURS_SQL = rf"""
SELECT keyword, date_trunc('hour', written) AS hour_start, {sql_parts.SENTIMENT_COUNTS}
FROM (SELECT tweet, polarity::INT AS predicted, unnest(['covid', 'vaccine']) AS keyword,
             try_strptime(date[5:], '%b %d %H:%M:%S +0000 %Y') AS written, date
      FROM ({RELAY_STORE_SQL}))
WHERE date[:4] IN ('Mon ', 'Tue ', 'Wed ', 'Thu ', 'Fri ', 'Sat ', 'Sun ')
  AND date[5:] = strftime(written, '%b %d %H:%M:%S +0000 %Y')
  AND {sql_parts.contains_keyword("tweet", "keyword")}
GROUP BY keyword, hour_start
"""


def stream_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary words in the relayed posts, with counts and first-seen times."""
    posts_path, stop_words_path = get_training_paths(data_dir)
    vocabulary_path = create_scratch_folder(spark)
    output_path = create_scratch_folder(spark)
    build_vocabulary(spark, posts_path, stop_words_path, vocabulary_path)
    source = table(data_dir, "relay_lines")
    _run_until_caught_up(
        monitors.count_live_words, spark, source, stop_words_path, output_path
    )
    return monitors.find_unknown_words(spark, output_path, vocabulary_path)


UNKNOWN_WORDS_SQL = f"""
SELECT word, count(*) AS n_uses, make_timestamp(epoch_us(min(received_at))) AS first_seen
FROM (SELECT arrival_id, unnest(tokens) AS word FROM {sql_parts.tokenized(_ACCEPTED_LINES)})
JOIN relay_lines USING (arrival_id) ANTI JOIN ({VOCABULARY_SQL}) USING (word)
GROUP BY word
"""
