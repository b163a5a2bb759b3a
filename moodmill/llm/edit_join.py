"""Partition-based edit distance self-join on lines (see Li, Deng, Wang and Feng, "Pass-Join").

Each line is split into ``max_edits + 1`` segments, so any near duplicate contains one of them
unchanged, close to its original position. Segments are indexed by segment number and line length
class. A line probes the length classes of its possible near duplicates with the few substrings that
could match a segment. Lines that share an index bucket are verified with banded bit-parallel edit
distance. Hot buckets are split by removing the text their lines share and segmenting the remainder.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    ceil,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log2,
    overlay,
    pmod,
    posexplode,
    reverse,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from moodmill.llm.edit_distance import (
    to_char_array,
    common_prefix_length,
    is_within_edit_distance,
)
from moodmill.llm.edit_sketches import is_candidate_pair, with_sketches
from moodmill.llm.tables import bind, store

# Segment widths are rounded down to this many significant bits, so similar lengths share an index.
_WIDTH_BITS = 3

# Splitting a bucket multiplies its entries, so each round needs a larger bucket to be worthwhile.
_HOT_BUCKET_GROWTH_FACTOR = 3
_TILE_SIZE_FACTOR = 32


def probe_keys(line: Column, max_edits: int, min_length: int) -> Column:
    """Return the bucket keys a line probes. The first ``max_edits + 1`` index its own segments."""
    return _build_probes(
        line, max_edits, (lit(min_length), lit(None)), lambda key, *_: key
    )


def _build_probes(
    text: Column, max_edits: int, length_bounds: Sequence[Column], make_probe: Callable
) -> Column:
    """Return an array of ``make_probe(key, start, width)`` for the probe substrings of `text`.

    Probes target near duplicates whose lengths are within `length_bounds`. Each of those has an
    unchanged segment i preceded by at most i edits, and so shifted by at most i characters. For the
    last segment no edits remain to follow it, so it is located from the end of the text and indexed
    by a suffix of the same width as the other segments.
    """
    shifts = [
        (i, shift) for i in range(max_edits) for shift in range(-i, i + 1) if shift
    ]
    slots = [(i, 0) for i in range(max_edits + 1)] + shifts

    def segment_width(length: Column) -> Column:
        width = floor(length / (max_edits + 1))
        step = F.pow(2, greatest(floor(log2(width)) + 1 - _WIDTH_BITS, lit(0)))
        return (width - width % step).cast("int")

    def build_probes_for_length(length: Column) -> Column:
        def build_probe(width: Column, i: int, shift: int) -> Column:
            offset = length - width if i == max_edits else width * i + shift
            start = greatest(offset, lit(0)) + 1
            key = xxhash64(width, lit(i), substring(text, start, width))
            return make_probe(key, start, width)

        length_range = greatest(length - max_edits, length_bounds[0]), least(
            length + max_edits, length_bounds[1]
        )
        lengths = concat(array(length), sequence(*length_range))
        widths = array_distinct(transform(lengths, segment_width))
        probes = transform(
            widths, lambda width: array(*(build_probe(width, *slot) for slot in slots))
        )
        return when(length >= length_bounds[0], flatten(probes))

    return bind(F.length(text), build_probes_for_length)


def find_near_duplicates(
    keys: DataFrame, lines: DataFrame, max_edits: int, hot_threshold: int
) -> DataFrame:
    """Return the ``place`` of each line in `keys` within `max_edits` of an earlier line in `keys`.

    `keys` holds the `probe_keys` of distinct lines in ``probes``. Only lines that share a bucket
    are joined to `lines` on ``place`` to fetch their ``line`` text. Each line is first compared
    with the earliest line in each of its buckets, which resolves a cluster of near duplicates in
    linear time. It is compared with the remaining lines only if none of those match.
    """
    candidates = lines.join(
        store(_find_shared_buckets(keys, max_edits)).lookup, "place"
    )
    candidates = store(
        with_sketches(candidates.dropDuplicates(["place"]), max_edits)
    ).rows
    entries = candidates.withColumn("bucket", explode("probed")).select(
        "bucket",
        array_contains("indexed", col("bucket")).alias("is_indexed"),
        "sketch",
        "readings",
        col("line").alias("rest"),
    )
    entries = _split_hot_buckets(entries, max_edits, hot_threshold)

    index = entries.filter("is_indexed").withColumnRenamed("sketch", "earlier")
    bucket_heads = index.groupBy("bucket").agg(
        F.min("earlier").alias("earlier"), count("*").alias("n")
    )
    bucket_heads = store(bucket_heads).rows
    head_matches = store(
        _verify_candidates(entries.join(bucket_heads, "bucket"), candidates, max_edits)
    ).rows

    shared_buckets = bucket_heads.filter(col("n") > 1).select(
        "bucket",
        col("earlier.place").alias("head"),
        ceil(col("n") / (hot_threshold * _TILE_SIZE_FACTOR)).alias("tiles"),
    )
    unmatched = entries.join(
        head_matches, col("sketch.place") == col("place"), "left_anti"
    )
    bucket_pairs = _assign_tiles(
        unmatched.join(shared_buckets, "bucket"), "sketch", "row", "column"
    ).join(
        _assign_tiles(index.join(shared_buckets, "bucket"), "earlier", "column", "row"),
        ["bucket", "reading", "row", "column"],
    )
    return head_matches.union(_verify_candidates(bucket_pairs, candidates, max_edits))


def _find_shared_buckets(keys: DataFrame, max_edits: int) -> DataFrame:
    """Return the shared buckets each line probes (``probed``) and is indexed in (``indexed``)."""
    probes = keys.select("place", posexplode("probes").alias("slot", "bucket"))
    probes = probes.select(
        "place", "bucket", (col("slot") <= max_edits).alias("is_indexed")
    )
    bucket_stats = probes.groupBy("bucket").agg(
        count("*").alias("n"), F.max("is_indexed").alias("any")
    )
    shared_buckets = store(
        bucket_stats.filter((col("n") > 1) & col("any")).select("bucket")
    )
    indexed = collect_set(when(col("is_indexed"), col("bucket"))).alias("indexed")
    hits = probes.join(shared_buckets.lookup, "bucket", "left_semi")
    return hits.groupBy("place").agg(collect_set("bucket").alias("probed"), indexed)


def _split_hot_buckets(
    entries: DataFrame, max_edits: int, hot_threshold: int
) -> DataFrame:
    """Split buckets that index more than `hot_threshold` lines, as happens with templated text.

    Each entry holds the remaining text of its line in ``rest``. Removing a common prefix, suffix
    or unchanged segment from two texts does not increase their edit distance, so near duplicates
    still share one of the new buckets.
    """
    remaining_text, finished_parts = col("rest"), []

    def make_child_entry(key: Column, start: Column, width: Column) -> Column:
        without_segment = overlay(remaining_text, lit(""), start, width)
        return struct(
            xxhash64("bucket", key).alias("bucket"), without_segment.alias("rest")
        )

    while True:
        bucket_sizes = entries.filter("is_indexed").groupBy("bucket").count()
        hot_buckets = store(
            bucket_sizes.filter(col("count") > hot_threshold).select("bucket")
        )
        if not hot_buckets.count:
            return reduce(DataFrame.unionByName, finished_parts, entries).drop("rest")
        finished_parts.append(entries.join(hot_buckets.lookup, "bucket", "left_anti"))
        stripped = _strip_common_affixes(
            entries.join(hot_buckets.lookup, "bucket", "left_semi")
        )
        length_bounds = col("shortest"), col("longest")
        probes = posexplode(
            _build_probes(remaining_text, max_edits, length_bounds, make_child_entry)
        ).alias("slot", "probe")
        is_indexed = (col("is_indexed") & (col("slot") <= max_edits)).alias(
            "is_indexed"
        )
        entries = stripped.select("*", probes).select(
            "probe.*", is_indexed, "sketch", "readings"
        )
        entries = store(entries).rows
        hot_threshold = hot_threshold * _HOT_BUCKET_GROWTH_FACTOR


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from the ``rest`` of its entries.

    Also adds the ``shortest`` and ``longest`` resulting length per bucket. Templated text produces
    several buckets with identical entries, so buckets are deduplicated by content.
    """
    remaining_text = col("rest")
    length = F.length("rest")

    def bucket_prefix_length(texts: Column) -> Column:
        return common_prefix_length(
            to_char_array(F.min(texts)), to_char_array(F.max(texts))
        )

    affix_length = least(
        bucket_prefix_length(remaining_text)
        + bucket_prefix_length(reverse(remaining_text)),
        F.min(length),
    )
    checksum = F.sum(
        xxhash64("sketch", "is_indexed", remaining_text).cast("decimal(20)")
    )
    buckets = entries.groupBy("bucket").agg(
        bucket_prefix_length(remaining_text).alias("start"),
        affix_length.alias("cut"),
        (F.min(length) - affix_length).alias("shortest"),
        (F.max(length) - affix_length).alias("longest"),
        struct(F.min("sketch"), checksum).alias("contents"),
    )
    buckets = store(buckets.dropDuplicates(["contents"]).drop("contents"))
    stripped_text = substring(remaining_text, col("start") + 1, length - col("cut"))
    return entries.join(buckets.lookup, "bucket").withColumn("rest", stripped_text)


def _assign_tiles(
    entries: DataFrame, sketch_col: str, salted_axis: str, replicated_axis: str
) -> DataFrame:
    """Replicate each line after its bucket's ``head`` across one row or column of a tile grid."""
    position = col(f"{sketch_col}.place")
    return (
        entries.filter(position > col("head"))
        .withColumn("reading", explode("readings"))
        .withColumn(salted_axis, pmod(xxhash64(position), col("tiles")))
        .withColumn(replicated_axis, explode(sequence(lit(0), col("tiles") - 1)))
        .select("bucket", "reading", "row", "column", sketch_col)
    )


def _verify_candidates(
    bucket_pairs: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each line within `max_edits` of an ``earlier`` line paired with it.

    The cheap filters are pushed down into the final join of `bucket_pairs`, so the join never
    emits the pairs they reject.
    """
    current = col("sketch")
    earlier = col("earlier")
    is_candidate = is_candidate_pair(current, earlier, max_edits) & (
        earlier["place"] < current["place"]
    )
    pairs = bucket_pairs.filter(is_candidate).select(
        current["place"].alias("later_place"), earlier["place"].alias("earlier_place")
    )
    texts = candidates.select("place", "line")
    pairs = pairs.distinct().join(
        texts.toDF("earlier_place", "earlier_line"), "earlier_place"
    )
    is_near_duplicate = is_within_edit_distance(
        col("line"), col("earlier_line"), max_edits
    )
    is_match = (col("place") == col("later_place")) & is_near_duplicate
    return texts.join(pairs, is_match, "left_semi").select("place")
