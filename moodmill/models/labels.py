"""Label encoding: index classes by frequency and map predicted indices back to labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_position, col, count, desc, get, lit, row_number

from moodmill import schemas
from moodmill.functions.polarity import CLASSES
from moodmill.operators.rows import create_small_dataframe
from moodmill.storage import folders
from moodmill.storage.csv_files import read_csv
from moodmill.storage.runs import Run


def index_labels(posts: DataFrame) -> DataFrame:
    """Index ``polarity`` values from 0 by descending frequency, breaking ties lexicographically."""
    window = Window.orderBy(desc("n_posts"), col("label_predicted").cast("string"))
    return (
        posts.filter(col("polarity").isNotNull())
        .groupBy(col("polarity").alias("label_predicted"))
        .agg(count("*").alias("n_posts"))
        .select((row_number().over(window) - 1).cast("double").alias("label_id"), "*")
    )


def rank_classes(class_counts: Sequence[int]) -> tuple[int, ...]:
    """Return the two class labels in the same order as `index_labels`."""
    ranked = sorted(
        zip(class_counts, CLASSES.values()), key=lambda pair: (-pair[0], pair[1])
    )
    return tuple(label for _, label in ranked)


def encode_label(label: Column, labels: Sequence[int]) -> Column:
    """Return the index of `label` as a double, as Spark ML expects."""
    return (array_position(lit(list(labels)), label) - 1).cast("double")


def decode_label(label_id: Column, labels: Sequence[int]) -> Column:
    """Return the label at index `label_id`."""
    return get(lit(list(labels)), label_id.cast("int"))


def save_labels(run: Run, labels: Sequence[int]) -> None:
    """Save the label table as CSV with a header."""
    label_ids = [float(i) for i in range(len(labels))]
    table = create_small_dataframe(run.spark, schemas.LABEL_TABLE, [label_ids, labels])
    run.write_csv("labels", table.coalesce(1))


def read_label_table(run: Run) -> DataFrame:
    """Read the label table saved in `run`."""
    if not folders.is_folder(run.spark, run.path("labels")):
        raise FileNotFoundError(f"the label table is missing from {run.folder}")
    return read_csv(run.spark, run.path("labels"), schemas.LABEL_TABLE)


def load_labels(run: Run) -> tuple[int, ...]:
    """Load the saved labels in index order."""
    return tuple(label for _, label in sorted(read_label_table(run).collect()))
