"""Generate three-day forecasts from a saved model and evaluate them against actual readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.bands import alert_level, forecast_aqi
from hazecast.functions.clock import (
    DAY,
    local_date,
    elapsed_micros,
    format_iso_timestamp,
    to_micros,
    parse_zone,
)
from hazecast.models.store import SavedModel
from hazecast.operators.examples import labelled
from hazecast.operators.keyed import join_by_city, keep_last
from hazecast.operators.labels import LABEL_TOLERANCE
from hazecast.operators.readings import arrival
from hazecast.schema import HORIZONS, KEY, LABELS, PREDICTIONS, STORED_FEATURES

# Values imputed for missing features at inference time. Training drops such rows instead.
FEATURE_DEFAULTS = dict.fromkeys(STORED_FEATURES, 0) | {"month": 1}
# Forecasts reuse the label columns to hold each day's published AQI.
FORECAST_DAY_COLUMNS = LABELS


def fill_feature_defaults(gold: DataFrame) -> DataFrame:
    """Fill missing features with defaults and record how many were filled in ``defaults_used``."""
    missing_count = sum(
        F.col(feature).isNull().cast("int") for feature in STORED_FEATURES
    )
    return gold.withColumn("defaults_used", missing_count).fillna(FEATURE_DEFAULTS)


def get_serving_inputs(gold: DataFrame) -> DataFrame:
    """Return the latest row for each city, prepared for scoring. ``gold`` may be a streaming DataFrame."""
    latest_df = keep_last(gold.select(*KEY, "aqi", *STORED_FEATURES), ["city"], "ts")
    return fill_feature_defaults(latest_df).withColumnsRenamed(
        {"ts": "as_of", "aqi": "current_aqi"}
    )


def with_outlook(scored_df: DataFrame) -> DataFrame:
    """Add each day's published AQI, their maximum as ``max_aqi``, and the corresponding ``alert_level``."""
    daily_aqi_df = scored_df.withColumns(
        {
            day_col: forecast_aqi(prediction_col)
            for day_col, prediction_col in zip(
                FORECAST_DAY_COLUMNS, PREDICTIONS, strict=True
            )
        }
    )
    max_aqi_df = daily_aqi_df.withColumn("max_aqi", F.greatest(*FORECAST_DAY_COLUMNS))
    return max_aqi_df.withColumn("alert_level", alert_level(F.col("max_aqi")))


def score_serving_inputs(inputs: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Score the output of ``get_serving_inputs``, dropping cities unknown to the model."""
    scored_df = saved_model.model.transform(
        saved_model.with_calendar(inputs, "as_of").join(saved_model.encoder, "city")
    )
    return with_outlook(scored_df).withColumn(
        "version", F.lit(saved_model.version).cast("string")
    )


def build_city_forecasts(gold: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Return one forecast per city known to the model, based on its latest Gold row."""
    return score_serving_inputs(get_serving_inputs(gold), saved_model)


def compare_outlooks(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare each city's outlook between two runs of ``build_city_forecasts``.

    ``change`` indicates whether the alert level is "worse", "better" or the "same", or the city is "new".
    """
    outlook_cols = ("as_of", "max_aqi", "alert_level")
    previous_outlooks = previous_df.select(
        "city", *[F.col(name).alias(f"previous_{name}") for name in outlook_cols]
    )
    change = (
        F.when(F.col("previous_as_of").isNull(), "new")
        .when(F.col("alert_level").eqNullSafe(F.col("previous_alert_level")), "same")
        .when(F.col("max_aqi") > F.col("previous_max_aqi"), "worse")
        .otherwise("better")
    )
    return (
        current_df.select("city", *outlook_cols)
        .join(previous_outlooks, "city", "left")
        .withColumn("change", change)
    )


def _forecast_date(horizon: int) -> Column:
    return F.date_add(local_date("as_of"), horizon)


def unpivot_forecasts(forecasts: DataFrame) -> DataFrame:
    """Unpivot city forecasts by ``horizon``, adding ``forecast_date``, published ``aqi`` and raw ``predicted``."""
    horizon_structs = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            _forecast_date(horizon).alias("forecast_date"),
            F.col(day_col).alias("aqi"),
            F.col(prediction_col).alias("predicted"),
        )
        for horizon, day_col, prediction_col in zip(
            HORIZONS, FORECAST_DAY_COLUMNS, PREDICTIONS, strict=True
        )
    ]
    return forecasts.select("*", F.inline(F.array(*horizon_structs)))


def forecast_records(forecasts: DataFrame) -> DataFrame:
    """Format the output of ``build_city_forecasts`` as the nested records served to clients."""
    horizon_structs = [
        F.struct(
            F.lit(horizon).alias("day"),
            _forecast_date(horizon).cast("string").alias("date"),
            F.col(day_col).alias("aqi"),
        )
        for horizon, day_col in zip(HORIZONS, FORECAST_DAY_COLUMNS, strict=True)
    ]
    return forecasts.select(
        "city",
        "version",
        format_iso_timestamp("as_of").alias("as_of"),
        F.array(*horizon_structs).alias("forecast"),
        "max_aqi",
        "alert_level",
    )


def score_history(gold: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Compute the three raw predictions for every Gold row whose city is known to the model."""
    scored_df = saved_model.model.transform(
        saved_model.encode(fill_feature_defaults(gold))
    )
    return scored_df.withColumn("used_defaults", F.col("defaults_used") > 0)


def local_predictions(gold: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Return every Gold row with ``ts_local``, calendar features and raw predictions in the model's time zone.

    Predictions are null for cities unknown to the model.
    """
    encoded_df = join_by_city(
        saved_model.with_calendar(fill_feature_defaults(gold)),
        saved_model.encoder,
        "left",
    )
    scored_df = saved_model.model.transform(
        encoded_df.withColumn("is_known", F.isnotnull("city_encoded")).fillna(
            {"city_encoded": 0}
        )
    )
    predictions = {name: F.when(F.col("is_known"), F.col(name)) for name in PREDICTIONS}
    return scored_df.withColumns(
        {
            "ts_local": format_iso_timestamp("ts", parse_zone(saved_model.zone)),
            **predictions,
        }
    ).drop("is_known")


def alert_confusion_matrix(gold: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted alert levels over all labelled rows."""
    labelled_df = labelled(gold).withColumn(
        "actual_level", alert_level(F.greatest(*LABELS))
    )
    counts_df = (
        with_outlook(score_history(labelled_df, saved_model))
        .groupBy("actual_level", F.col("alert_level").alias("predicted_level"))
        .agg(F.count("*").alias("n"), F.countDistinct("city").alias("cities"))
    )
    return counts_df.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("actual_level"))
    )


def verify_forecasts(forecasts: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare every forecast day with the reading that would have been its label. ``forecasts`` is read twice."""
    lead_micros = elapsed_micros("as_of", "ts")
    horizon = F.coalesce(
        *[
            F.when(
                lead_micros.isin(
                    [
                        to_micros(day * DAY + step * LABEL_TOLERANCE)
                        for step in (-1, 0, 1)
                    ]
                ),
                day,
            )
            for day in HORIZONS
        ]
    )
    actuals_df = (
        join_by_city(silver, forecasts.select("city", "as_of"))
        .withColumn("horizon", horizon)
        .filter(F.col("horizon").isNotNull())
        .groupBy("city", "horizon")
        .agg(F.max_by("aqi", F.struct(-lead_micros, arrival())).alias("actual_aqi"))
    )
    joined_df = unpivot_forecasts(forecasts).join(
        actuals_df, ["city", "horizon"], "left"
    )
    return joined_df.select(
        "city",
        "horizon",
        "as_of",
        F.col("aqi").alias("forecast_aqi"),
        "actual_aqi",
        (F.col("aqi").cast("long") - F.col("actual_aqi")).alias("error"),
        (alert_level(F.col("aqi")) == alert_level(F.col("actual_aqi"))).alias(
            "same_band"
        ),
    )
