"""Queries on the books."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs import reports
from moodmill.plans.data_folder import table
from moodmill.plans.sql_parts import WHITE_SPACE
from moodmill.storage.folders import create_scratch_folder


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each whitespace-delimited word in the books."""
    run = reports.count_words(
        spark, table(data_dir, "book_lines"), create_scratch_folder(spark)
    )
    return run.tables["words"]


WORD_COUNT_SQL = f"""
SELECT regexp_replace(written, '[^[:ascii:]]', '', 'g') AS word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(line, '[{WHITE_SPACE}]+')) AS written FROM book_lines)
GROUP BY written HAVING word <> ''
"""
