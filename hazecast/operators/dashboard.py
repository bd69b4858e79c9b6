"""User-facing outputs: dashboard cards, chart series, and alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.bands import alert_colour, alert_level
from hazecast.functions.clock import (
    DAY,
    HOUR,
    LOCAL_OFFSET,
    local_date,
    elapsed_micros,
    is_older_than,
    to_micros,
    format_local_time,
    whole,
)
from hazecast.functions.text import display_name
from hazecast.operators.coverage import GAP_THRESHOLD
from hazecast.operators.forecasts import FORECAST_DAY_COLUMNS, unpivot_forecasts
from hazecast.operators.keyed import get_latest_per_city
from hazecast.schema import HORIZONS, KEY

# A reading older than this is shown with a warning.
STALE_DISPLAY_AGE = 3 * HOUR
CHART_ROWS = 200
# Above this AQI the air is unhealthy at least for sensitive groups.
ALERT_ABOVE_AQI = 100


def build_city_cards(forecasts_df: DataFrame, now: datetime) -> DataFrame:
    """Build one card per city from the output of ``build_city_forecasts``.

    Each card has the current reading with its alert level, colour and age, and three forecast days with their levels.
    """
    current_aqi = F.col("current_aqi")
    return forecasts_df.select(
        "city",
        display_name("city").alias("display_name"),
        "as_of",
        current_aqi,
        alert_level(current_aqi).alias("current_level"),
        alert_colour(current_aqi).alias("current_colour"),
        whole(elapsed_micros("as_of", F.lit(now)), HOUR).alias("age_hours"),
        is_older_than("as_of", F.lit(now), STALE_DISPLAY_AGE).alias("is_stale"),
        *FORECAST_DAY_COLUMNS,
        *[
            alert_level(F.col(day_col)).alias(f"level_d{horizon}")
            for horizon, day_col in zip(HORIZONS, FORECAST_DAY_COLUMNS, strict=True)
        ],
    )


def build_chart_series(
    gold_df: DataFrame, forecasts_df: DataFrame, limit: int = CHART_ROWS
) -> DataFrame:
    """Build each city's chart series: recent history in segments, a separator row at each gap, and forecast days."""
    city_window = Window.partitionBy("city").orderBy("ts")
    recent_df = get_latest_per_city(gold_df.select(*KEY, "aqi"), limit)
    flagged_df = recent_df.withColumn(
        "after_gap", is_older_than(F.lag("ts").over(city_window), "ts", GAP_THRESHOLD)
    )
    series_names = F.when(F.col("after_gap"), F.lit(["gap", "history"])).otherwise(
        F.lit(["history"])
    )
    points_df = flagged_df.withColumn(
        "segment", (F.count_if("after_gap").over(city_window) + 1).cast("int")
    )
    is_history = F.col("series") == "history"
    history_df = points_df.withColumn("series", F.explode(series_names)).select(
        "city",
        "series",
        "ts",
        F.when(
            is_history, F.left(format_local_time("ts", LOCAL_OFFSET), F.lit(16))
        ).alias("label"),
        F.when(is_history, F.col("aqi")).alias("aqi"),
        F.when(is_history, F.col("segment")).alias("segment"),
    )
    forecast_days_df = unpivot_forecasts(forecasts_df).select(
        "city",
        F.lit("forecast").alias("series"),
        F.timestamp_micros(F.unix_date("forecast_date") * to_micros(DAY)).alias("ts"),
        F.col("forecast_date").cast("string").alias("label"),
        "aqi",
    )
    return history_df.unionByName(forecast_days_df, allowMissingColumns=True)


def alerts(
    inputs_df: DataFrame,
    forecasts_df: DataFrame,
    now: datetime,
    threshold: int = ALERT_ABOVE_AQI,
) -> DataFrame:
    """Build an alert for each current reading from ``get_serving_inputs`` and each forecast day above ``threshold``.

    Past forecast days and readings more than a day old are ignored. ``alert_id`` is a hash of city, kind, date and
    alert level, so a new reading at the same level keeps the id and a change of level produces a new one.
    """
    current_df = inputs_df.select(
        "city",
        F.lit("current").alias("kind"),
        local_date("as_of").alias("alert_date"),
        F.col("current_aqi").alias("aqi"),
        "as_of",
    )
    forecast_days_df = unpivot_forecasts(forecasts_df).select(
        "city",
        F.lit("forecast").alias("kind"),
        F.col("forecast_date").alias("alert_date"),
        "aqi",
        "as_of",
    )
    eligible_df = current_df.filter(
        ~is_older_than("as_of", F.lit(now), DAY)
    ).unionByName(
        forecast_days_df.filter(F.col("alert_date") >= local_date(F.lit(now)))
    )
    alerts_df = eligible_df.filter(F.col("aqi") > threshold).withColumn(
        "alert_level", alert_level(F.col("aqi"))
    )
    date_text = F.col("alert_date").cast("string")
    date_prefix = F.when(F.col("kind") == "current", "measured on").otherwise(
        "expected on"
    )
    message = F.format_string(
        "%s: AQI %d (%s) %s %s",
        display_name("city"),
        "aqi",
        "alert_level",
        date_prefix,
        date_text,
    )
    return alerts_df.select(
        F.sha2(F.concat_ws("|", "kind", date_text, "alert_level", "city"), 256).alias(
            "alert_id"
        ),
        "city",
        "kind",
        "alert_date",
        "aqi",
        "alert_level",
        alert_colour(F.col("aqi")).alias("colour"),
        "as_of",
        is_older_than("as_of", F.lit(now), STALE_DISPLAY_AGE).alias("is_stale"),
        message.alias("message"),
    )
