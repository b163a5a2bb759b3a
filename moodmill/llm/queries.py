"""Predefined reports that apply each corpus operator to a full table in a data directory.

Every query is a function ``(spark, data_dir) -> DataFrame`` that returns one row per input row.
Large outputs are reported as digests so that runs can be compared cheaply; call the operator
directly for the texts, ids or files. Where a query can be expressed in SQL, a ``*_SQL`` constant
holds the DuckDB equivalent, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
)

from moodmill.llm import bpe, token_files, warc
from moodmill.llm.embedding_dedup import group_similar_vectors
from moodmill.llm.exact_dedup import group_exact_duplicates
from moodmill.llm.line_dedup import deduplicate_lines_with_stats
from moodmill.llm.mixing import MixPlan, cycling_weights, plan_mix
from moodmill.llm.passage_dedup import deduplicate_passages
from moodmill.llm.quality import QualityModel
from moodmill.llm.simhash import group_near_duplicates
from moodmill.operators.rows import ensure_parallelism
from moodmill.storage.folders import create_scratch_folder

END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of ids whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on `docs` using the labels in `data_dir`, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return QualityModel.fit(docs, labels.filter(~is_held_out()))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the total word count, with source weights 5, 2, 1 and up to two epochs."""
    return plan_mix(docs, cycling_weights([5, 2, 1]), budget_share=1.5, max_epochs=2)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    location = create_scratch_folder(spark)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), location, END_ID
    )
    return token_files.read_documents(spark, location).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag the documents in the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_quality_model(docs, data_dir).classify(
        ensure_parallelism(docs, "doc_id")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(
        ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and read back each page's record headers."""
    location = create_scratch_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), location)
    return warc.read_headers(spark, location).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, first_value(page_id) OVER same_payload AS original,
           strlen(payload) >= 1000 AND row_number() OVER same_payload > 1 AS is_revisit
    FROM payloads
    WINDOW same_payload AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM ranked
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mix and its source's target."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).report()


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of the token ids and decoded text."""
    tokenized = bpe.encode_and_decode(
        ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    )
    return tokenized.select(
        "doc_id",
        array_size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text, removing lines within edit distance 2 of an earlier line."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return deduplicate_lines_with_stats(docs).select(
        "doc_id", "n_lines", "n_exact", "n_near", "text"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's group and number of neighbours with cosine similarity >= 0.95."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings")).rows


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 50-byte passages seen in earlier documents."""
    return deduplicate_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
