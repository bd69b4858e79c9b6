"""Hourly resampling of irregular time series, so lags span whole hours and slow-updating stations get labels."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.clock import HOUR, to_micros, period_index, shift_timestamp
from hazecast.operators.keyed import keep_last
from hazecast.operators.readings import STALE_READING_AGE, current_readings
from hazecast.schema import POLLUTANTS, READING_COLUMNS


def resample_hourly(
    silver: DataFrame, max_age: timedelta = STALE_READING_AGE
) -> DataFrame:
    """Resample each city to whole UTC hours, forward-filling the latest reading for up to ``max_age``.

    The grid runs from a city's first reading to its last, both rounded up to the hour. ``source_ts`` is the reading's
    original timestamp, and ``readings`` counts the readings in the hour ending at ``ts``. Each series is reduced to
    one row per hour before the window sort, so that sort's cost does not depend on the sampling rate.
    """
    readings_df = current_readings(silver.select("reading_id", *READING_COLUMNS))
    readings_df = readings_df.withColumn(
        "hour", period_index(shift_timestamp("ts", HOUR - timedelta.resolution), HOUR)
    )
    hourly_df = keep_last(readings_df, ["city", "hour"], "ts", readings=F.count("*"))
    gap_end_hour = F.coalesce(
        F.lead("hour").over(Window.partitionBy("city").orderBy("hour")) - 1,
        F.col("hour"),
    )
    fill_ranges_df = hourly_df.withColumn(
        "last_hour",
        F.least(gap_end_hour, period_index(shift_timestamp("ts", max_age), HOUR)),
    )
    filled_df = fill_ranges_df.filter("hour <= last_hour").withColumn(
        "slot", F.explode(F.sequence("hour", "last_hour"))
    )
    return filled_df.select(
        "city",
        F.timestamp_micros(F.col("slot") * to_micros(HOUR)).alias("ts"),
        F.col("ts").alias("source_ts"),
        F.when(F.col("slot") == F.col("hour"), F.col("readings"))
        .otherwise(0)
        .alias("readings"),
        "aqi",
        *POLLUTANTS,
    )
