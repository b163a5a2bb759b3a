"""Five-stage pipeline that turns raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` applied to the previous stage's
full output, and all but the last preserve their input columns. See the underlying operators for
how nulls, empty or long texts and duplicate rows are handled. Empty input produces empty output.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, length, lit

from moodmill.llm import bpe, line_dedup, simhash
from moodmill.llm.queries import fit_quality_model, read_table, plan_standard_mix
from moodmill.llm.tables import store
from moodmill.operators.rows import ensure_parallelism
from moodmill.session import build_session
from moodmill.storage.folders import create_scratch_folder, short_lived_scratch
from moodmill.storage.runs import Run, find_run, publish


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and empty ones."""
    return fit_quality_model(docs, data_dir).accepted(
        ensure_parallelism(docs, "doc_id")
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates of earlier lines, and documents that contain only such lines.

    Recomputes ``n_chars`` if the column is present.
    """
    deduplicated = line_dedup.deduplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 2."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight."""
    return plan_standard_mix(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ids and whether they round-trip. Null text is treated as empty."""
    return bpe.encode_and_decode(docs).select(
        "doc_id",
        "source",
        array_size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (col("decoded") == coalesce("text", lit(""))).alias("is_lossless"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, data_dir: str, output: str) -> list[Run]:
    """Publish each stage's result as the table ``rows`` under the stage's name in `output`.

    Each stage reads the previous stage's table, and its intermediate tables are deleted once its
    result is written. A rerun reuses completed stages, so use a new `output` when the tables in
    `data_dir` have changed.
    """
    docs = read_table(spark, data_dir, "documents")
    input_path = data_dir
    results = []
    for name, stage in STAGES:
        stage_path = f"{output}/{name}"
        tag = hashlib.sha256(input_path.encode()).hexdigest()
        result = find_run(spark, stage_path, tag)
        if result is None:
            with publish(spark, stage_path, tag=tag) as result, short_lived_scratch(
                spark
            ):
                result.summary["rows"] = store(
                    stage(spark, docs, data_dir), result
                ).count
        docs = spark.read.parquet(result.path("rows"))
        input_path = result.folder
        results.append(result)
    return results


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on `data_dir` in a scratch folder and return the final stage's output."""
    results = run_pipeline(spark, data_dir, create_scratch_folder(spark))
    return spark.read.parquet(results[-1].path("rows"))


def main() -> None:
    """Run or resume the pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to publish the results of the stages")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    for result in run_pipeline(spark, args.data_dir, args.output):
        print(result.summary["rows"], result.path("rows"))


if __name__ == "__main__":
    main()
