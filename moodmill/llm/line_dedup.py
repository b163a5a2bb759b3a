"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame operations.

Identical lines are grouped by a 128-bit hash. The first line of each group is passed to the edit
distance join in `edit_join`, which also works on hashes until two lines share a bucket. Texts are
shuffled only when the lists of lines to fetch or remove are too large to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from moodmill.llm.edit_distance import MAX_EDITS
from moodmill.llm.edit_join import find_near_duplicates, probe_keys
from moodmill.llm.tables import bind, document_key, to_keyed_rows, store


def deduplicate_lines_with_stats(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, crowd: int = 64
) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, and add three count columns.

    Lines are split on LF and ordered by ``doc_id``, then by position in the text. A line is removed
    if it equals an earlier input line (``n_exact``), or otherwise if it is within `max_edits`
    character edits of one and both have at least `min_length` characters (``n_near``); in shorter
    lines a few edits change the meaning. Blank lines are always kept. ``n_lines`` counts all input
    lines. `crowd` is the hot bucket threshold: segment buckets with more lines than this are split,
    which does not affect the result.

    Null and empty texts are unchanged and have zero lines; a text with all its lines removed
    becomes empty. Lines are compared in full. Null ids sort first, and different texts with the
    same id are ordered by hash. Rows with the same id and text count as one document and get the
    same result. Other columns pass through, but any with a count column's name is overwritten.
    """
    marked = _mark_duplicate_lines(docs, max_edits, min_length, crowd)
    text = col("row.text")
    counts = {
        "n_lines": when(
            text != "", octet_length(text) - _byte_length_without_newlines(text) + 1
        ),
        "n_exact": array_size("removed") - col("n_near"),
        "n_near": col("n_near"),
    }
    row = col("row").withField("text", _remaining_text())
    for name, value in counts.items():
        row = row.withField(name, zeroifnull(value).cast("bigint"))
    return marked.select(inline(array(row)))


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, crowd: int = 64
) -> DataFrame:
    """Like `deduplicate_lines_with_stats`, but omit counts and drop documents that become blank."""
    marked = _mark_duplicate_lines(docs, max_edits, min_length, crowd)
    rows = marked.select(
        "row", "removed", explode(array(_remaining_text())).alias("text")
    )
    rows = rows.filter(isnull("removed") | _has_content(col("text")))
    return rows.select(inline(array(col("row").withField("text", col("text")))))


def _byte_length_without_newlines(text: Column) -> Column:
    return octet_length(replace(text, lit("\n")))


def _has_content(text: Column) -> Column:
    return text.rlike(r"\S")


def _split(text: Column) -> Column:
    return split(text, "\n")


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_idx = array_except(sequence(lit(0), array_size(lines) - 1), "removed")
        return array_join(transform(remaining_idx, lambda i: lines[i]), "\n")

    text = col("row.text")
    return when(isnull("removed"), text).otherwise(
        bind(_split(text), join_remaining_lines)
    )


def _mark_duplicate_lines(
    docs: DataFrame, max_edits: int, min_length: int, crowd: int
) -> DataFrame:
    """Return each ``row`` with its ``removed`` line indices and near-duplicate count ``n_near``."""
    if not 0 <= max_edits < min(min_length, MAX_EDITS + 1) or crowd < 1:
        raise ValueError(
            f"need 0 <= max_edits <= {MAX_EDITS}, below min_length, and crowd > 0"
        )
    texts = docs.select(document_key().alias("key"), "text")
    line = col("line")
    lines = _explode_lines(texts).select(
        "place",
        xxhash64(line).alias("digest"),
        xxhash64(lit(1), line).alias("second_digest"),
        probe_keys(line, max_edits, min_length).alias("probes"),
    )
    lines = store(lines).rows
    digest_cols = ["digest", "second_digest"]

    groups = lines.groupBy(digest_cols).agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    duplicate_groups = store(groups.filter(col("n") > 1).drop("n"))
    lines = lines.join(duplicate_groups.lookup, digest_cols, "left")
    is_exact_duplicate = coalesce(col("first") < col("place"), lit(False))
    near_duplicates = find_near_duplicates(
        lines.filter(~is_exact_duplicate), _explode_lines(texts), max_edits, crowd
    )

    duplicates = lines.filter(is_exact_duplicate).select(
        "place", lit(False).alias("is_near")
    )
    duplicates = duplicates.union(near_duplicates.select("place", lit(True)))
    duplicates_by_doc = duplicates.groupBy("place.key").agg(
        collect_set("place.number").alias("removed"),
        count_if("is_near").alias("n_near"),
    )
    return to_keyed_rows(docs, document_key()).join(
        store(duplicates_by_doc).lookup, "key", "left"
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its position ``place``, which sorts in corpus order."""
    lines = texts.select("key", posexplode(_split(col("text"))).alias("number", "line"))
    position = struct("key", "number").alias("place")
    return lines.filter(_has_content(col("line"))).select(position, "line")
