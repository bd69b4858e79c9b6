"""Deduplication of cleaned readings, and summaries that do not require a model."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.bands import alert_level
from hazecast.functions.clock import (
    DAY,
    HOUR,
    LOCAL_OFFSET,
    Zone,
    local_date,
    is_older_than,
    shift_timestamp,
)
from hazecast.operators.keyed import join_by_city, keep_first, keep_last
from hazecast.operators.slices import max_of, with_preceding_aggregates
from hazecast.schema import KEY, READING_COLUMNS

# A reading older than this at fetch time suggests that its station has stopped updating.
STALE_READING_AGE = 6 * HOUR
CONTEXT_READINGS = 30


def arrival() -> Column:
    """Return the sort key for the arrival order of Silver rows. Null ids sort first."""
    return F.coalesce("reading_id", F.lit(-(2**63)))


def current_readings(silver: DataFrame) -> DataFrame:
    """Deduplicate by city and timestamp, keeping the last arrival because later rows are corrections."""
    return keep_last(silver, KEY, arrival())


def to_series(df: DataFrame) -> DataFrame:
    """Deduplicate with ``current_readings`` and drop ``reading_id``. Input without that column is already unique."""
    return current_readings(df).drop("reading_id") if "reading_id" in df.columns else df


def keep_first_readings(silver: DataFrame) -> DataFrame:
    """Deduplicate by city and timestamp, keeping the first arrival and counting dropped duplicates in ``removed``."""
    return keep_first(silver, KEY, arrival(), removed=F.count("*") - 1)


def get_recent_readings(silver: DataFrame, limit: int = CONTEXT_READINGS) -> DataFrame:
    """Return each city's latest ``limit`` deduplicated readings, numbered from oldest to newest.

    The latest timestamps are selected before deduplication, because Spark applies that limit ahead of the shuffle.
    """
    city_window = Window.partitionBy("city")
    recent_df = silver.withColumn(
        "age", F.dense_rank().over(city_window.orderBy(F.desc("ts")))
    ).filter(F.col("age") <= limit)
    return current_readings(recent_df).select(
        F.row_number().over(city_window.orderBy("ts")).alias("position"),
        *READING_COLUMNS
    )


def get_latest_conditions(
    silver: DataFrame, now: datetime, stale_after: timedelta = STALE_READING_AGE
) -> DataFrame:
    """Return each city's latest reading with its 24-hour features, alert level and staleness flag.

    Only a city's last 24 hours are shuffled in full. Older rows are aggregated map-side into one row, the 24-hour lag.
    """
    joined_df = join_by_city(
        silver, silver.groupBy("city").agg(F.max("ts").alias("newest"))
    )
    ts_in_window = F.when(
        F.col("ts") > shift_timestamp("newest", -DAY), F.col("ts")
    ).alias("at")
    readings_df = joined_df.groupBy("city", "newest", ts_in_window).agg(
        F.max_by("aqi", F.struct("ts", arrival())).alias("aqi")
    )
    city_stats_df = readings_df.groupBy("city", "newest").agg(
        F.max_by("aqi", "at").alias("current"),
        F.max_by("aqi", F.nullif("at", "newest")).cast("double").alias("previous"),
        F.max(F.when(F.col("at").isNull(), F.col("aqi")))
        .cast("double")
        .alias("aqi_lag_24h"),
        F.when(
            F.count("*") > 1, F.avg(F.when(F.col("at").isNotNull(), F.col("aqi")))
        ).alias("aqi_roll_mean_24h"),
    )
    return city_stats_df.select(
        "city",
        F.col("newest").alias("ts"),
        F.col("current").alias("aqi"),
        (F.col("current") - F.coalesce("previous", "aqi_lag_24h")).alias(
            "aqi_change_rate"
        ),
        "aqi_lag_24h",
        "aqi_roll_mean_24h",
        alert_level(F.col("current")).alias("alert_level"),
        is_older_than("newest", F.lit(now), stale_after).alias("is_stale"),
    )


def current_alerts(silver: DataFrame) -> DataFrame:
    """Return each city's latest reading and its alert level. ``silver`` may be a streaming DataFrame."""
    latest_df = keep_last(
        silver.select("city", "reading_id", "ts", "aqi"), ["city"], "ts", "reading_id"
    )
    return latest_df.withColumn("alert_level", alert_level(F.col("aqi")))


def count_readings_by_band(
    readings_df: DataFrame, zone: Zone = LOCAL_OFFSET
) -> DataFrame:
    """Compute the distribution of readings across health bands per city and local date."""
    band_counts_df = readings_df.groupBy(
        "city",
        local_date("ts", zone).alias("local_date"),
        alert_level(F.col("aqi")).alias("alert_level"),
    ).agg(F.count("*").alias("readings"), F.max("aqi").alias("max_aqi"))
    daily_total = F.sum("readings").over(Window.partitionBy("city", "local_date"))
    return band_counts_df.withColumn("share", F.col("readings") / daily_total)


def with_late_flag(silver: DataFrame) -> DataFrame:
    """Add ``is_late``, which is true if an earlier arrival for the same city has an equal or later timestamp."""
    running_max_df = with_preceding_aggregates(
        silver, "city", [arrival()], newest_seen=max_of(F.col("ts"))
    )
    return running_max_df.select(
        *silver.columns,
        F.coalesce(F.col("newest_seen") >= F.col("ts"), F.lit(False)).alias("is_late")
    )
