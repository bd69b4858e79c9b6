"""Data completeness per city: gap detection, reporting cadence, hourly coverage, and imputation of missing hours."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    UTC_OFFSET,
    calendar_fields,
    elapsed_micros,
    to_micros,
    period_index,
    whole,
)
from hazecast.operators.slices import Slices, time_sort_key, apply_ordered, max_of
from hazecast.schema import KEY

# An interval between consecutive readings counts as a gap if it exceeds this threshold.
GAP_THRESHOLD = 3 * HOUR
BACKFILL_DAYS = 30

# Seasonal profile as a percentage of a city's base AQI, by inclusive UTC hour range and for weekends.
HOURLY_PROFILE_PERCENT = {(0, 5): 75, (7, 10): 125, (17, 21): 135}
WEEKEND_PROFILE_PERCENT = 90
DEFAULT_BASE_AQI = 80
LOWEST_IMPUTED_AQI, HIGHEST_IMPUTED_AQI = 15, 400


def find_gaps(silver_df: DataFrame, threshold: timedelta = GAP_THRESHOLD) -> DataFrame:
    """Return the gaps longer than ``threshold`` in each city's time series, numbered from 1.

    A gap cannot fit inside a bucket of width ``threshold``, so only each bucket's min and max timestamps are shuffled.
    """
    buckets_df = silver_df.groupBy(
        "city", period_index("ts", threshold).alias("bucket")
    ).agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
    city_window = Window.partitionBy("city").orderBy("bucket")
    gap_micros = elapsed_micros("gap_start", "gap_end")
    intervals_df = buckets_df.withColumn(
        "gap_start", F.lag("last_ts").over(city_window)
    )
    return intervals_df.filter(gap_micros > to_micros(threshold)).select(
        "city",
        "gap_start",
        "gap_end",
        (gap_micros / to_micros(HOUR)).alias("gap_hours"),
        F.row_number().over(city_window).cast("long").alias("gap_number"),
    )


def compute_cadence(silver_df: DataFrame) -> DataFrame:
    """Compute each city's exact median and maximum interval between readings, and its share of one-hour intervals.

    The median comes from a histogram of interval lengths. Distinct lengths sum to at most the time span covered, so
    even a month of data at microsecond resolution has fewer than three million of them.
    """
    return apply_ordered(
        silver_df.select(*KEY), "city", time_sort_key(), _compute_cadence
    )


def _compute_cadence(keys: DataFrame, timelines: Slices) -> DataFrame:
    lagged_df = timelines.preceding(
        timelines.assign(keys.distinct()), previous=max_of(F.col("ts"))
    )
    histogram_df = lagged_df.groupBy(
        "city", elapsed_micros("previous", "ts").alias("step")
    ).agg(F.count("previous").alias("steps"))
    city_window = Window.partitionBy("city")
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("steps").over(city_window.orderBy("step")),
            "total": F.sum("steps").over(city_window),
        }
    )
    lower_median = F.min(F.when(2 * F.col("reached") >= F.col("total"), F.col("step")))
    upper_median = F.min(F.when(2 * F.col("reached") > F.col("total"), F.col("step")))
    hourly_count = F.sum(
        F.when(F.col("step") == to_micros(HOUR), F.col("steps")).otherwise(0)
    )
    return cumulative_df.groupBy("city").agg(
        (F.sum("steps") + 1).alias("readings"),
        ((lower_median + upper_median) / (2 * to_micros(MINUTE))).alias(
            "median_step_minutes"
        ),
        (F.max("step") / to_micros(MINUTE)).alias("max_step_minutes"),
        F.try_divide(hourly_count, F.sum("steps")).alias("hourly_share"),
    )


@dataclass(frozen=True)
class Period:
    """A range of hourly slots from ``days`` days before ``end`` through ``end``, inclusive."""

    end: datetime
    days: int = BACKFILL_DAYS

    @property
    def slots(self) -> int:
        return self.days * DAY // HOUR + 1

    def start_of(self, slot: Column) -> Column:
        return F.timestamp_micros(
            F.unix_micros(F.lit(self.end)) + (slot - (self.slots - 1)) * to_micros(HOUR)
        )

    def slot_of(self, ts_col: str) -> Column:
        """Return the index of the slot containing the timestamp, or null if it is outside the period."""
        offset_micros = elapsed_micros(self.start_of(F.lit(0)), ts_col)
        is_in_period = offset_micros.between(0, self.slots * to_micros(HOUR) - 1)
        return F.when(is_in_period, whole(offset_micros, HOUR).cast("int"))


def _observed_slots(
    silver_df: DataFrame, cities_df: DataFrame, period: Period
) -> DataFrame:
    """Return the latest AQI and set of observed slots for each city in either input. The period bounds the set size."""
    combined_df = silver_df.select("reading_id", *KEY, "aqi").unionByName(
        cities_df.select("city"), allowMissingColumns=True
    )
    return combined_df.groupBy("city").agg(
        F.collect_set(period.slot_of("ts")).alias("observed"),
        F.max(F.struct("ts", "reading_id", "aqi"))["aqi"].alias("latest_aqi"),
    )


def slot_coverage(
    silver_df: DataFrame, cities_df: DataFrame, period: Period
) -> DataFrame:
    """Count each city's observed and missing slots, and find its longest run of consecutive missing slots."""
    observed_df = _observed_slots(silver_df, cities_df, period)
    padded_slots = F.concat(
        F.array(F.lit(-1)), F.sort_array("observed"), F.array(F.lit(period.slots))
    )
    padded_df = observed_df.select(
        "city", F.size("observed").alias("observed_slots"), padded_slots.alias("posts")
    )

    def get_gap_after(slot: Column, index: Column) -> Column:
        return F.struct(
            (F.get("posts", index + 1) - slot - 1).alias("length"),
            (-slot - 1).alias("negated_start"),
        )

    longest_gap_df = padded_df.withColumn(
        "hole", F.array_max(F.transform("posts", get_gap_after))
    )
    return longest_gap_df.select(
        "city",
        "observed_slots",
        (period.slots - F.col("observed_slots")).alias("missing_slots"),
        F.col("hole.length").alias("longest_hole"),
        F.when(
            F.col("hole.length") > 0, period.start_of(-F.col("hole.negated_start"))
        ).alias("longest_hole_start"),
    )


def profile_aqi(base_aqi: Column, ts: Column) -> Column:
    """Scale the base AQI by the hourly and weekend profiles and clamp it. Integer percentages keep the product exact."""
    fields = calendar_fields(ts, UTC_OFFSET)
    hour_percents = [
        F.when(fields["hour"].between(*hours), percent)
        for hours, percent in HOURLY_PROFILE_PERCENT.items()
    ]
    day_percent = F.when(fields["day_of_week"] >= 5, WEEKEND_PROFILE_PERCENT).otherwise(
        100
    )
    scaled_aqi = F.call_function(
        "div",
        base_aqi.cast("long") * F.coalesce(*hour_percents, F.lit(100)) * day_percent,
        F.lit(100 * 100),
    )
    return F.least(
        F.greatest(scaled_aqi, F.lit(LOWEST_IMPUTED_AQI)), F.lit(HIGHEST_IMPUTED_AQI)
    ).cast("int")


def impute_missing_hours(
    silver_df: DataFrame, cities_df: DataFrame, period: Period
) -> DataFrame:
    """Impute a reading for each of a city's missing slots from its latest AQI and the seasonal profile."""
    missing_slots = F.array_except(
        F.sequence(F.lit(0), F.lit(period.slots - 1)), "observed"
    )
    missing_df = _observed_slots(silver_df, cities_df, period).select(
        "city",
        F.explode(missing_slots).alias("slot"),
        F.coalesce("latest_aqi", F.lit(DEFAULT_BASE_AQI)).alias("base_aqi"),
    )
    timestamped_df = missing_df.select(
        "city", period.start_of(F.col("slot")).alias("ts"), "base_aqi"
    )
    return timestamped_df.withColumn("aqi", profile_aqi(F.col("base_aqi"), F.col("ts")))
