"""Parse posts from a JSON Lines feed that also has keep-alives, notices and truncated records."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, from_json, get, lit

from moodmill.operators.rows import with_pushdown_barrier

FLAT_COLUMNS = ("tweet_id", "created_at", "lang", "screen_name", "tweet")

_POST_FIELDS = """
    id: bigint, created_at: string, lang: string, text: string, full_text: string,
    lon: double, lat: double, user: struct<screen_name: string>,
    hashtags: array<struct<text: string>>
"""

# The sentinel field name is random so that input data cannot spoof it.
_SENTINEL = f"seal_{secrets.token_hex(12)}"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def _with_post_fields(lines_df: DataFrame, text: Column) -> DataFrame:
    """Add the parsed post fields and a ``valid`` flag that requires a user and non-null `text`."""
    # from_json ignores trailing content after the first object. To detect it, wrap the line in an
    # array that must contain only the post and a sentinel. A line that closes the array early
    # cannot spoof the sentinel.
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), "line", lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{_POST_FIELDS}, {_SENTINEL}: boolean>>, broken string"
    items = col("envelope")[_SENTINEL]
    is_single_object = get(items, 1)[_SENTINEL] & col("envelope.broken").isNull()
    post = get(items, 0)
    fields = {
        **{
            name: post[name]
            for name in ("created_at", "lang", "text", "full_text", "lon", "lat")
        },
        "tweet_id": post["id"],
        "screen_name": post["user"]["screen_name"],
        "hashtags": post["hashtags"]["text"],
        "valid": coalesce(is_single_object & post["user"].isNotNull(), lit(False)),
    }
    return (
        with_pushdown_barrier(
            lines_df, "envelope", from_json(wrapped_json, schema, _STRICT_JSON)
        )
        .withColumns(fields)
        .withColumns({"tweet": text, "valid": col("valid") & text.isNotNull()})
        .drop("envelope", "full_text")
    )


def parse_collected_posts(lines_df: DataFrame) -> DataFrame:
    """Parse collected lines, taking ``tweet`` from ``full_text`` and falling back to ``text``."""
    return _with_post_fields(lines_df, coalesce("full_text", "text"))


def parse_live_posts(lines_df: DataFrame) -> DataFrame:
    """Parse live lines, taking ``tweet`` from the short ``text`` field only."""
    return _with_post_fields(lines_df, col("text"))


def parse_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return the valid collected posts with their ``hashtags``, without deduplicating by id."""
    posts_df = parse_collected_posts(lines_df).filter("valid")
    return posts_df.select("arrival_id", *FLAT_COLUMNS, "hashtags")
