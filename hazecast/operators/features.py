"""Feature engineering for the Gold layer.

All lag and rolling features are computed in one sorted pass. The 24-hour mean uses the difference of two cumulative
sums, so its cost does not grow with the number of readings in the window.

A city too large for one task is partitioned by time of day into slices called *lanes*, so a reading and the timestamp
24 hours before it always fall in the same lane. Each lane receives one summary row per day for the readings in the
other lanes, so the same window expressions work for both split and unsplit cities.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.clock import (
    DAY,
    LOCAL_OFFSET,
    UTC_OFFSET,
    Zone,
    calendar_fields,
    to_micros,
    period_index,
    micros_into_period,
)
from hazecast.operators.history import History, any_within_days, day_window
from hazecast.operators.labels import MAX_LABEL_LOOKAHEAD, with_labels
from hazecast.operators.readings import to_series
from hazecast.operators.slices import (
    MAX_CUT_POINTS,
    SLICE_COLUMN,
    Slices,
    apply_ordered,
)
from hazecast.schema import CALENDAR_FEATURES, KEY
from hazecast.session import materialize

# Exceeds the maximum number of lanes per city, so day and lane can be encoded in a single sort key.
_LANE_STRIDE = 1000 * MAX_CUT_POINTS


def _summarize_other_lanes(assigned_df: DataFrame, lanes: Slices) -> DataFrame:
    """Return one row per lane and day summarizing other lanes' readings since this lane's previous daily interval.

    Each row holds the timestamp and AQI of the latest of those readings, plus their count and AQI sum.
    """
    last_reading = F.struct(
        F.max("ts").alias("ts"), F.max_by("aqi", "ts").alias("aqi")
    ).alias("last")
    daily_lane_stats = materialize(
        assigned_df.groupBy(
            "city", period_index("ts", DAY).alias("day"), SLICE_COLUMN
        ).agg(F.count("*").alias("n"), F.sum("aqi").alias("total"), last_reading)
    )
    days = daily_lane_stats.select(
        "city", F.explode(F.array("day", F.col("day") + 1)).alias("day")
    ).distinct()
    grid = lanes.replicate(days).unionByName(daily_lane_stats, allowMissingColumns=True)

    city_window = Window.partitionBy("city").orderBy("cell")
    preceding_window = city_window.rangeBetween(Window.unboundedPreceding, -1)
    lag_1d_window = city_window.rangeBetween(Window.unboundedPreceding, -_LANE_STRIDE)
    summaries = grid.withColumn(
        "cell", F.col("day") * _LANE_STRIDE + F.col(SLICE_COLUMN)
    ).select(
        "city",
        SLICE_COLUMN,
        "n",
        F.max("last").over(preceding_window).alias("last"),
        (
            F.sum("n").over(preceding_window)
            - F.zeroifnull(F.sum("n").over(lag_1d_window))
        ).alias("_count"),
        (
            F.sum("total").over(preceding_window)
            - F.zeroifnull(F.sum("total").over(lag_1d_window))
        ).alias("_sum"),
    )
    is_grid_row = F.col("n").isNull()
    return summaries.filter(is_grid_row & (F.col("_count") > 0)).select(
        "city", SLICE_COLUMN, "last.*", "_count", "_sum"
    )


def _with_history_features(readings: DataFrame, lanes: Slices) -> DataFrame:
    assigned_df = lanes.assign(readings)
    df = assigned_df.withColumns(
        {"_count": F.lit(1), "_sum": F.col("aqi"), "_is_reading": F.lit(True)}
    )
    if lanes.is_split:
        df = lanes.distribute(
            df.unionByName(
                _summarize_other_lanes(assigned_df, lanes), allowMissingColumns=True
            )
        )

    lane_window = Window.partitionBy("city", SLICE_COLUMN).orderBy("_micros")
    cumulative_window = lane_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lag_24h_window = lane_window.rangeBetween(
        Window.unboundedPreceding, -to_micros(DAY)
    )
    windowed_df = df.withColumn("_micros", F.unix_micros("ts")).withColumns(
        {
            "previous_ts": F.lag("ts").over(lane_window),
            "aqi_lag_1h": F.lag("aqi").over(lane_window).cast("double"),
            "lag_24h_ts": F.last("ts").over(lag_24h_window),
            "aqi_lag_24h": F.last("aqi").over(lag_24h_window).cast("double"),
            "readings": F.sum("_count").over(cumulative_window)
            - F.zeroifnull(F.sum("_count").over(lag_24h_window)),
            "_total": F.sum("_sum").over(cumulative_window)
            - F.zeroifnull(F.sum("_sum").over(lag_24h_window)),
        }
    )
    return windowed_df.filter("_is_reading").select(
        *readings.columns,
        "previous_ts",
        "aqi_lag_1h",
        (F.col("aqi") - F.col("aqi_lag_1h")).alias("aqi_change_rate"),
        "lag_24h_ts",
        "aqi_lag_24h",
        "readings",
        F.when(
            F.col("previous_ts").isNotNull(), F.col("_total") / F.col("readings")
        ).alias("aqi_roll_mean_24h"),
    )


def _apply_per_series(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return apply_ordered(
        df,
        "city",
        [micros_into_period("ts", DAY)],
        lambda part_df, lanes: transform(
            _with_history_features(to_series(part_df), lanes)
        ),
    )


def with_features(df: DataFrame, zone: Zone = LOCAL_OFFSET) -> DataFrame:
    """Add the seven stored features to the Silver time series, with calendar fields in ``zone``.

    ``aqi_lag_1h`` is the previous reading regardless of its age, and ``aqi_lag_24h`` is the latest reading at least
    24 hours earlier; ``previous_ts`` and ``lag_24h_ts`` hold their timestamps. The rolling mean covers the 24 hours
    ending at the current row, and ``readings`` counts the rows in that window. A city's first reading has calendar
    features only.
    """
    return _apply_per_series(
        df, lambda features_df: features_df.withColumns(calendar_fields("ts", zone))
    )


def with_features_and_labels(df: DataFrame, zone: Zone = LOCAL_OFFSET) -> DataFrame:
    """Add the ``with_features`` columns and the three labels. A city that fits in one task needs only one shuffle."""
    return _apply_per_series(
        df,
        lambda features_df: with_labels(features_df).withColumns(
            calendar_fields("ts", zone)
        ),
    )


def nullify_change_rate_after_zero(features_df: DataFrame) -> DataFrame:
    """Set the change rate to null where the previous AQI was 0, matching the hourly ingest job."""
    return features_df.withColumn(
        "aqi_change_rate", F.when(F.col("aqi_lag_1h") != 0, F.col("aqi_change_rate"))
    )


def get_recompute_context(
    silver: History, changed_df: DataFrame, neighbours: bool
) -> DataFrame:
    """Return the readings needed to recompute the days in ``changed_df``, flagging those days' rows ``is_affected``.

    With ``neighbours``, days on which other rows can change are flagged too: backward as far as the label lookahead,
    and forward until 24 hours after the next reading for features. Recomputing a day requires the previous day, the
    last day with readings before that and, with ``neighbours``, the days that supply its labels.
    """
    lookahead_days = MAX_LABEL_LOOKAHEAD // DAY + 1 if neighbours else 0
    days = silver.days_around(changed_df, margin=lookahead_days + 2).withColumn(
        "is_affected", F.col("is_changed")
    )
    if neighbours:
        days = days.withColumn(
            "may_hold_next", F.max("is_changed").over(day_window().rowsBetween(-1, 0))
        )
        days = days.withColumn(
            "is_affected",
            any_within_days("may_hold_next", 1, 0)
            | any_within_days("is_changed", 0, lookahead_days),
        )
    days = days.withColumn("is_near", any_within_days("is_affected", lookahead_days, 1))
    days = days.withColumn(
        "is_needed", F.max("is_near").over(day_window().rowsBetween(0, 1))
    )
    return silver.rows_of(days.filter("is_needed"), "is_affected").select(
        "reading_id", *KEY, "aqi", "is_affected"
    )


def find_calendar_mismatches(gold: DataFrame, zone: Zone = LOCAL_OFFSET) -> DataFrame:
    """Return the Gold rows whose calendar fields are wrong for ``zone``, with the expected values and the ``cause``."""
    stored_fields = F.array(*CALENDAR_FEATURES)
    expected_fields = calendar_fields("ts", zone)
    cause = (
        F.when(
            F.col("hour").isNull()
            | F.col("day_of_week").isNull()
            | F.col("month").isNull(),
            "missing",
        )
        .when(
            stored_fields == F.array(*calendar_fields("ts", UTC_OFFSET).values()), "utc"
        )
        .otherwise("other")
    )
    return gold.filter(stored_fields != F.array(*expected_fields.values())).select(
        "gold_id",
        *KEY,
        *[value.alias(name) for name, value in expected_fields.items()],
        cause.alias("cause"),
    )
