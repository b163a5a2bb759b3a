"""Queries on weather station readings."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs import loading, reports
from moodmill.plans.data_folder import table
from moodmill.plans.sql_parts import PLAIN_DECIMAL
from moodmill.storage.folders import create_scratch_folder


def load_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid weather station lines as typed readings."""
    run = loading.load_readings(
        spark, table(data_dir, "weather_lines"), create_scratch_folder(spark)
    )
    return loading.filter_valid_rows(run.tables["readings"]).drop("file_name")


VALID_READINGS_SQL = f"""
SELECT f[1] AS station_id, f[3] AS element, trim(f[4], ' ')::DOUBLE AS reading
FROM (SELECT string_split(line, ',') AS f FROM weather_lines)
WHERE f[1] <> '' AND regexp_full_match(f[4], ' *{PLAIN_DECIMAL} *')
"""


def min_temperature_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's lowest daily minimum temperature in degrees Fahrenheit."""
    readings_path = table(data_dir, "weather_lines")
    return reports.find_min_temperatures(
        spark, readings_path, create_scratch_folder(spark)
    ).tables["stations"]


MIN_TEMPERATURE_SQL = f"""
SELECT station_id, min(reading) * 0.1 * 1.8 + 32 AS min_f, printf('%.2fF', min_f) AS shown
FROM ({VALID_READINGS_SQL}) WHERE contains(element, 'TMIN') GROUP BY station_id
"""
