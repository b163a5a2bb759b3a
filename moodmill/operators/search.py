"""Post filtering: keyword search over collected posts, and subscriptions to live posts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, lit, max_by, struct, when

from moodmill.functions.text import contains_keyword
from moodmill.operators.joins import fits_broadcast
from moodmill.storage.runs import create_scratch_run

_BYTES_PER_ID = 24


def check_keyword(keyword: str | None) -> str:
    """Return `keyword` with whitespace trimmed. Raise ValueError if it is missing or blank."""
    if keyword is None or not keyword.strip():
        raise ValueError("a search needs a keyword that is not blank")
    return keyword.strip()


def get_latest_matching_posts(deliveries: DataFrame, condition: Column) -> DataFrame:
    """Return the posts whose latest delivery matches `condition`.

    A non-matching delivery still supersedes earlier ones, but only its ``tweet_id`` and
    ``arrival_id`` are shuffled.
    """
    return _get_latest_matches(_mark_matches(deliveries, condition))


def search(
    deliveries: DataFrame, keyword: str, limit: int = 100, language: str = "en"
) -> DataFrame:
    """Return the `limit` newest posts in `language` that contain `keyword` as a whole word.

    Few deliveries match, so deduplication is restricted to their ids if those can be broadcast.
    """
    spark = deliveries.sparkSession
    is_match = (col("lang") == language) & contains_keyword(
        col("tweet"), check_keyword(keyword)
    )
    scratch_run = create_scratch_run(spark)
    marked = scratch_run.write_table(
        "marked", _mark_matches(deliveries, is_match), n=count("content")
    )
    if fits_broadcast(spark, scratch_run.summary["n"] * _BYTES_PER_ID):
        matched_ids = marked.filter(col("content").isNotNull()).select("tweet_id")
        marked = marked.join(broadcast(matched_ids), "tweet_id", "left_semi")
    return _get_latest_matches(marked).orderBy(desc("tweet_id")).limit(limit)


def _mark_matches(deliveries: DataFrame, condition: Column) -> DataFrame:
    content = struct(*(name for name in deliveries.columns if name != "tweet_id"))
    with_ids = deliveries.filter(col("tweet_id").isNotNull())
    return with_ids.select(
        "tweet_id", "arrival_id", when(condition, content).alias("content")
    )


def _get_latest_matches(marked: DataFrame) -> DataFrame:
    latest = marked.groupBy("tweet_id").agg(
        max_by("content", "arrival_id").alias("content")
    )
    return latest.filter(col("content").isNotNull()).select("tweet_id", "content.*")


@dataclass(frozen=True)
class Subscription:
    """A filter for posts in `language` that contain a keyword or fall within a bounding box.

    `box` is given as (west, south, east, north).
    """

    keywords: Sequence[str]
    language: str = "en"
    box: Sequence[float] = ()

    def __post_init__(self):
        for keyword in self.keywords:
            check_keyword(keyword)
        if len(self.box) not in (0, 4):
            raise ValueError("a box has four edges: west, south, east and north")

    def __str__(self) -> str:
        filters = [{"track": list(self.keywords)}, {"language": self.language}]
        if self.box:
            filters.append({"locations": ",".join(f"{edge:.15g}" for edge in self.box)})
        return str(filters)

    def mark(self, posts: DataFrame) -> DataFrame:
        """Add ``by_keyword``, ``by_place`` and ``subscribed`` flags. Only ``valid`` posts match."""
        in_box = lit(False)
        if self.box:
            west, south, east, north = self.box
            in_box = col("lon").between(west, east) & col("lat").between(south, north)
        is_eligible = col("valid") & (col("lang") == self.language)
        conditions = {
            "by_keyword": contains_keyword(col("text"), *self.keywords),
            "by_place": in_box,
        }
        flags = {
            name: (is_eligible & condition).eqNullSafe(True)
            for name, condition in conditions.items()
        }
        is_subscribed = col("by_place") | col("by_keyword")
        return posts.withColumns(flags).withColumn("subscribed", is_subscribed)
