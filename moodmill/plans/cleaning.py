"""Queries that return the labelled posts at each stage of text cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from moodmill.functions.text import LINK_MASK, MENTION_TAG, lowercase_tokens
from moodmill.operators import cleaning
from moodmill.plans import sql_parts
from moodmill.plans.data_folder import labeled_posts, stop_words


def strip_post_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup and decode HTML entities in each post."""
    return cleaning.with_plain_text(labeled_posts(spark, data_dir)).select(
        "row_no", "plain"
    )


PLAIN_POSTS_SQL = (
    f"SELECT row_no, {sql_parts.plain_text('tweet')} AS plain FROM labeled_posts"
)


def mask_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each post, mask URLs and mentions, and strip the ``#`` from hashtags."""
    return cleaning.with_masked_text(labeled_posts(spark, data_dir)).select(
        "row_no", "masked"
    )


MASKED_POSTS_SQL = (
    f"SELECT row_no, {sql_parts.masked_text('tweet')} AS masked FROM labeled_posts"
)


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's cleaned text and tokens, as used for model input."""
    posts = cleaning.with_tokens(
        labeled_posts(spark, data_dir), stop_words(spark, data_dir)
    )
    tokens = col("tokens")
    return posts.select(
        "row_no",
        array_join(tokens, " ").alias("cleaned"),
        lowercase_tokens(tokens).alias("words"),
    )


CLEAN_POSTS_SQL = f"""
SELECT row_no, coalesce(array_to_string(tokens, ' '), '') AS cleaned,
       if(len(tokens) = 0, [''], list_transform(tokens, lambda t: lower(t))) AS words
FROM {sql_parts.tokenized("labeled_posts")}
"""


def clean_posts_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each post, keeping punctuation, in two variants: URLs and mentions removed or masked."""
    stop_list = stop_words(spark, data_dir)
    posts = cleaning.with_lightly_cleaned_text(
        labeled_posts(spark, data_dir), stop_list
    )
    posts = cleaning.with_lightly_cleaned_text(
        posts, stop_list, name="tagged", link=LINK_MASK, mention=MENTION_TAG
    )
    return posts.select("row_no", "light", "tagged")


LIGHT_POSTS_SQL = f"""
SELECT row_no, {sql_parts.lightly_cleaned_text()} AS light, {sql_parts.lightly_cleaned_text("URL", "AT_USER")} AS tagged
FROM {sql_parts.with_stop_list("labeled_posts")}
"""
