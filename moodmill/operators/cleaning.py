"""Text preprocessing for posts. All steps are projections, with no shuffles or Python UDFs."""

from collections.abc import Callable, Sequence
from functools import lru_cache, partial

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, lit, lower

from moodmill.functions import text

Step = Callable[[Column], Column]

_PLAIN_TEXT_STEPS = (text.strip_markup, text.decode_entities)


def _build_stages(source: str, name: str, steps: Sequence[Step]) -> list[Column]:
    first_step, *remaining_steps = steps
    output_col = col(name)
    return [
        first_step(coalesce(source, lit(""))),
        *(step(output_col) for step in remaining_steps),
    ]


def _apply_stages(
    posts_df: DataFrame, name: str, stages: Sequence[Column]
) -> DataFrame:
    for stage in stages:
        posts_df = posts_df.withColumn(name, stage)
    return posts_df


def rewrite(
    posts_df: DataFrame, source: str, name: str, steps: Sequence[Step]
) -> DataFrame:
    """Add the column `name` by applying `steps` to `source` in order, treating null as empty.

    Each step is a separate projection, so its input is evaluated once no matter how many times the
    step references it.
    """
    return _apply_stages(posts_df, name, _build_stages(source, name, steps))


def _build_masking_steps(link: str, mention: str) -> list[Step]:
    return [
        *_PLAIN_TEXT_STEPS,
        lower,
        partial(text.mask_links, mask=link),
        partial(text.mask_mentions, mask=mention),
    ]


def _build_tokenization_steps(unwanted: Sequence[str]) -> list[Step]:
    return [
        text.plain_separators,
        text.split_fused_words,
        partial(text.split_tokens, unwanted=unwanted),
    ]


@lru_cache(maxsize=8)
def _get_token_stages(
    context: SparkContext, source: str, name: str, stop_words: tuple[str, ...]
) -> list[Column]:
    """Return the tokenization stages, cached per `context`.

    Building them takes hundreds of JVM calls, and every batch needs them.
    """
    masks = (text.LINK_MASK, text.MENTION_MASK)
    steps = [
        *_build_masking_steps(*masks),
        text.delete_punctuation,
        *_build_tokenization_steps([*masks, *stop_words]),
    ]
    return _build_stages(source, name, steps)


def with_plain_text(
    posts_df: DataFrame, source: str = "tweet", name: str = "plain"
) -> DataFrame:
    """Add a text column with markup stripped and entities decoded."""
    return rewrite(posts_df, source, name, _PLAIN_TEXT_STEPS)


def with_masked_text(
    posts_df: DataFrame, source: str = "tweet", name: str = "masked"
) -> DataFrame:
    """Add the lowercased plain text, with links and mentions masked and hashtags unwrapped."""
    steps = [
        *_build_masking_steps(text.LINK_MASK, text.MENTION_MASK),
        text.unwrap_hashtags,
    ]
    return rewrite(posts_df, source, name, steps)


def with_tokens(
    posts_df: DataFrame,
    stop_words: Sequence[str],
    source: str = "tweet",
    name: str = "tokens",
) -> DataFrame:
    """Add a token column with markup, links, mentions, punctuation and stop words removed.

    Punctuation is removed before stop words, so ``don't`` is kept as ``dont``. Removing punctuation
    also strips the ``#`` from hashtags.
    """
    context = posts_df.sparkSession.sparkContext
    return _apply_stages(
        posts_df, name, _get_token_stages(context, source, name, tuple(stop_words))
    )


def with_lightly_cleaned_text(
    posts_df: DataFrame,
    stop_words: Sequence[str],
    source: str = "tweet",
    name: str = "light",
    link: str = "",
    mention: str = "",
) -> DataFrame:
    """Add a lightly cleaned string column that keeps punctuation marks as separate tokens.

    Links and mentions are replaced with `link` and `mention`; by default they are removed.
    """
    steps = [
        *_build_masking_steps(link, mention),
        text.unwrap_hashtags,
        text.detach_punctuation,
        *_build_tokenization_steps(stop_words),
        partial(array_join, delimiter=" "),
    ]
    return rewrite(posts_df, source, name, steps)
