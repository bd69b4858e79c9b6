"""Health monitoring for the feed's stations, and city-to-station lookup."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import local_date, is_older_than
from hazecast.operators.cleaning import (
    DOCUMENT,
    is_accepted,
    parse_responses,
    with_parsed_document,
)
from hazecast.operators.keyed import join_lookup, keep_last
from hazecast.operators.readings import STALE_READING_AGE
from hazecast.schema import POLL_ORDER

STATUSES = ("active", "no_aqi", "inactive", "error")
_DATA = DOCUMENT["data"]


def _classify_status() -> Column:
    return (
        F.when(~DOCUMENT.is_object(), "error")
        .when(~DOCUMENT["status"].text().eqNullSafe("ok"), "inactive")
        .when(
            ~(_DATA["city"]["name"].is_present() & _DATA["time"].is_object()), "error"
        )
        .when(_DATA["aqi"].text() == "-", "no_aqi")
        .otherwise("active")
    )


def get_latest_status(responses_df: DataFrame) -> DataFrame:
    """Classify each station by its latest response.

    The latest responses are selected without the ``body`` column, and only their bodies are parsed.
    """
    polls_df = responses_df.filter(F.col("station_id").isNotNull()).select(
        "station_id", *POLL_ORDER, "body"
    )
    latest_ids_df = keep_last(
        polls_df.drop("body"), ["station_id"], *POLL_ORDER
    ).select("response_id")
    latest_df = join_lookup(polls_df, latest_ids_df, "response_id", "left_semi")
    classified_df = with_parsed_document(latest_df, "body").withColumn(
        "status", _classify_status()
    )
    is_active = F.col("status") == "active"
    return classified_df.select(
        "station_id",
        "fetched_at",
        "status",
        F.when(
            F.col("status").isin("active", "no_aqi"), _DATA["city"]["name"].string()
        ).alias("station_name"),
        F.when(is_active, _DATA["aqi"].number()).alias("aqi"),
        F.when(is_active, _DATA["time"]["iso"].string()).alias("updated"),
    ).distinct()


def compute_daily_uptime(responses_df: DataFrame) -> DataFrame:
    """Count distinct responses by status per station and UTC day. Bodies are classified before any shuffle."""
    parsed_df = with_parsed_document(
        responses_df.filter(F.col("station_id").isNotNull()), "body"
    )
    polls_df = parsed_df.select(
        "response_id",
        "station_id",
        local_date("fetched_at").alias("fetch_date"),
        _classify_status().alias("status"),
    ).distinct()
    daily_df = polls_df.groupBy("station_id", "fetch_date").agg(
        F.count("*").alias("polls"),
        *[
            F.count_if(F.col("status") == name).alias(f"{name}_polls")
            for name in STATUSES
        ],
    )
    return daily_df.withColumn("uptime", F.col("active_polls") / F.col("polls"))


def estimate_update_counts(
    responses_df: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Count each station's successful polls and estimate its distinct reading timestamps with HyperLogLog."""
    parsed_df = with_parsed_document(
        responses_df.filter(F.col("station_id").isNotNull()), "body"
    )
    reading_time = F.when(
        DOCUMENT["status"].text() == "ok", _DATA["time"]["iso"].string()
    )
    return (
        parsed_df.select("station_id", reading_time.alias("time"))
        .filter(F.col("time") != "")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("landed_rows"),
            F.approx_count_distinct("time", relative_error).alias("readings"),
        )
    )


def feed_status(
    responses_df: DataFrame, stale_after: timedelta = STALE_READING_AGE
) -> DataFrame:
    """Return each city's last poll time, latest reading time and staleness flag. ``responses_df`` may be a stream."""
    cities_df = (
        parse_responses(responses_df)
        .filter(F.col("city") != "")
        .groupBy("city")
        .agg(
            F.max("fetched_at").alias("last_poll"),
            F.max(F.when(is_accepted(), F.col("reported_ts"))).alias("last_reading"),
        )
    )
    return cities_df.withColumn(
        "is_stale",
        F.coalesce(
            is_older_than("last_reading", "last_poll", stale_after), F.lit(True)
        ),
    )


def resolve_stations(requests_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Look up the station to poll for each requested city, falling back to the raw city string if it is unmapped."""
    request_counts_df = (
        requests_df.dropna(subset="city")
        .groupBy("city")
        .agg(F.countDistinct("request_id").alias("requests"))
    )
    joined_df = request_counts_df.join(
        stations_df.withColumnRenamed("city", "name"),
        F.lower("city") == F.col("name"),
        "left",
    )
    return joined_df.select(
        "city",
        F.coalesce("station_id", "city").alias("station"),
        F.col("station_id").isNotNull().alias("is_mapped"),
        "requests",
    )
