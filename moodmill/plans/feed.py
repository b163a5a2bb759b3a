"""Queries on the collected JSON feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from moodmill.functions.ascii import fold_to_ascii
from moodmill.jobs import loading
from moodmill.operators.profiles import profile_hashtags
from moodmill.operators.search import get_latest_matching_posts, search
from moodmill.plans import sql_parts
from moodmill.plans.data_folder import fit_hashed_model, table
from moodmill.sources.feed import parse_deliveries
from moodmill.sources.inputs import read_arrivals
from moodmill.storage.folders import create_scratch_folder


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_deliveries(read_arrivals(spark, table(data_dir, "post_feed")))


def flatten_feed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the id, date, language, author and full text of each post in the feed."""
    run = loading.load_feed(
        spark, table(data_dir, "post_feed"), create_scratch_folder(spark)
    )
    return loading.filter_valid_rows(run.tables["posts"])


FEED_OBJECTS = """(
    SELECT * FROM (SELECT arrival_id, try_cast(line AS JSON) AS post FROM post_feed)
    WHERE json_type(post, '$.user') = 'OBJECT')"""

FLAT_POSTS_SQL = f"""
SELECT arrival_id, (post ->> '$.id')::BIGINT AS tweet_id, post ->> '$.created_at' AS created_at,
       post ->> '$.lang' AS lang, post ->> '$.user.screen_name' AS screen_name,
       coalesce(post ->> '$.full_text', post ->> '$.text') AS tweet
FROM {FEED_OBJECTS} WHERE tweet IS NOT NULL
"""

_LATEST_ENGLISH_POSTS = f"""(
    SELECT * FROM ({FLAT_POSTS_SQL}) WHERE tweet_id IS NOT NULL
    QUALIFY arrival_id = max(arrival_id) OVER (PARTITION BY tweet_id) AND lang = 'en')"""


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent English posts containing the word "vaccine"."""
    matching_posts = search(_read_deliveries(spark, data_dir), "vaccine")
    return matching_posts.select("tweet_id", "created_at", "screen_name", "tweet")


SEARCH_RESULTS_SQL = f"""
SELECT tweet_id, created_at, screen_name, tweet FROM {_LATEST_ENGLISH_POSTS}
WHERE {sql_parts.contains_keyword("tweet", "'vaccine'")} ORDER BY tweet_id DESC LIMIT 100
"""


def transliterate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate the text of each post in the feed to ASCII."""
    ascii_tweet = fold_to_ascii(col("tweet")).alias("ascii_tweet")
    return _read_deliveries(spark, data_dir).select("arrival_id", ascii_tweet)


ASCII_TWEET = """regexp_replace(coalesce(array_to_string(list_transform(
    regexp_extract_all(tweet, '(?s).'),
    lambda c: coalesce(
        MAP {'ß': 'ss', 'æ': 'ae', 'Æ': 'AE', 'œ': 'oe', 'Œ': 'OE', 'ø': 'o', 'Ø': 'O', 'ł': 'l',
             'Ł': 'L', '‘': '''', '’': '''', '“': '"', '”': '"', '«': '<<', '»': '>>', '–': '-',
             '—': '--', '…': '...'}[c],
        CASE WHEN unicode(c) BETWEEN 192 AND 383 THEN strip_accents(c)
             WHEN unicode(c) = 160 OR unicode(c) BETWEEN 8192 AND 8202 THEN ' ' ELSE c END)
    ), ''), ''), '[^[:ascii:]]', '', 'g')"""

ASCII_POSTS_SQL = (
    f"SELECT arrival_id, {ASCII_TWEET} AS ascii_tweet FROM ({FLAT_POSTS_SQL})"
)


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post, author and predicted sentiment counts by hashtag for English posts."""
    predicate = (col("lang") == "en") & (size("hashtags") > 0)
    posts = get_latest_matching_posts(_read_deliveries(spark, data_dir), predicate)
    return profile_hashtags(fit_hashed_model(spark, data_dir).classify(posts))


HASHTAG_SENTIMENT_SQL = f"""
SELECT hashtag, count(*) AS n_posts, count(DISTINCT screen_name) AS n_authors,
       {sql_parts.SENTIMENT_COUNTS}
FROM (SELECT DISTINCT arrival_id, lower(unnest(post ->> '$.hashtags[*].text')) AS hashtag
      FROM {FEED_OBJECTS})
JOIN {sql_parts.classified(_LATEST_ENGLISH_POSTS, "arrival_id")} USING (arrival_id)
WHERE hashtag <> '' GROUP BY hashtag
"""
