"""Aggregations of weather station readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from moodmill.functions.values import format_measure, to_fahrenheit

# Elements with this in their name are daily minimum temperatures.
DAILY_MINIMUM = "TMIN"


def min_temperature_per_station(readings: DataFrame) -> DataFrame:
    """Return each station's lowest daily minimum in Fahrenheit, as a number and formatted text."""
    return (
        readings.filter(col("element").contains(DAILY_MINIMUM))
        .groupBy("station_id")
        .agg(to_fahrenheit(F.min("reading")).alias("min_f"))
        .withColumn("shown", format_measure(col("min_f"), "F"))
    )
