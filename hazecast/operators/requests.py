"""Batch processing of service requests. Each city's response is computed once and reused across its requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import HOUR, is_older_than, period_start
from hazecast.functions.text import city_key
from hazecast.models.store import SavedModel
from hazecast.operators.dashboard import STALE_DISPLAY_AGE
from hazecast.operators.forecasts import (
    FORECAST_DAY_COLUMNS,
    build_city_forecasts,
    fill_feature_defaults,
    with_outlook,
)
from hazecast.operators.keyed import join_as_of, join_by_city, get_latest_per_city
from hazecast.schema import KEY, STORED_FEATURES

HISTORY_ROWS = 24
# Maps each forecast request outcome to its HTTP status code.
HTTP_STATUS = {
    "blank": 400,
    "no_model": 500,
    "unknown_city": 400,
    "no_data": 404,
    "ok": 200,
}


def get_endpoint_requests(requests_df: DataFrame, endpoint: str) -> DataFrame:
    """Return the requests to one endpoint, with city names normalised and redeliveries deduplicated."""
    endpoint_df = requests_df.filter(F.col("endpoint") == endpoint)
    return endpoint_df.select(
        "request_id", "requested_at", city_key("city").alias("city")
    ).distinct()


def get_servable_cities(saved_model: SavedModel, results_df: DataFrame) -> DataFrame:
    """Left-join the cities in the model's vocabulary to ``results_df``, flagging matches with ``has_data``."""
    known_cities_df = saved_model.vocabulary.select("city").distinct()
    return known_cities_df.join(
        results_df.withColumn("has_data", F.lit(True)), "city", "left"
    ).fillna({"has_data": False})


def with_outcome(
    requests_df: DataFrame, saved_model: SavedModel, cities_df: DataFrame
) -> DataFrame:
    """Join forecast requests to the output of ``get_servable_cities`` and add ``outcome`` and ``http_status``."""
    return classify_outcomes(
        join_by_city(requests_df, cities_df.filter(F.col("city") != ""), "left"),
        saved_model,
    )


def classify_outcomes(joined_df: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Add ``outcome`` and ``http_status`` to rows already left-joined to the output of ``get_servable_cities``."""
    outcome = (
        F.when(F.col("city") == "", "blank")
        .when(F.lit(saved_model.version is None), "no_model")
        .when(F.col("has_data").isNull(), "unknown_city")
        .when(~F.col("has_data"), "no_data")
        .otherwise("ok")
    )
    classified_df = joined_df.withColumn("outcome", outcome)
    status = F.coalesce(
        *[F.when(F.col("outcome") == name, code) for name, code in HTTP_STATUS.items()]
    )
    return classified_df.withColumn("http_status", status)


def build_forecast_responses(
    requests_df: DataFrame, gold: DataFrame, saved_model: SavedModel
) -> DataFrame:
    """Return one row per forecast request, with its city's forecast or the reason none is available."""
    forecast_columns = ("as_of", *FORECAST_DAY_COLUMNS, "max_aqi", "alert_level")
    cities_df = get_servable_cities(
        saved_model,
        build_city_forecasts(gold, saved_model).select("city", *forecast_columns),
    )
    responses_df = with_outcome(
        get_endpoint_requests(requests_df, "predict"), saved_model, cities_df
    )
    return responses_df.select(
        "request_id", "city", "outcome", "http_status", *forecast_columns
    )


def build_history_responses(
    requests_df: DataFrame, gold: DataFrame, limit: int = HISTORY_ROWS
) -> DataFrame:
    """Return the latest readings for each history request, or a single row at position 0 if there are none."""
    readings_df = get_latest_per_city(
        gold.filter(F.col("city") != "").select(*KEY, "aqi"), limit
    )
    return join_by_city(
        get_endpoint_requests(requests_df, "history"), readings_df, "left"
    ).select(
        "request_id",
        F.zeroifnull("position").alias("position"),
        "city",
        F.when(F.col("city") == "", HTTP_STATUS["blank"])
        .otherwise(HTTP_STATUS["ok"])
        .alias("http_status"),
        "ts",
        "aqi",
    )


def replay_forecast_requests(
    requests_df: DataFrame, gold: DataFrame, saved_model: SavedModel
) -> DataFrame:
    """Score each forecast request using its city's latest Gold row as of the request time."""
    history_df = gold.select(*KEY, *STORED_FEATURES)
    joined_df = join_as_of(
        get_endpoint_requests(requests_df, "predict"),
        "requested_at",
        F.col("request_id"),
        history_df,
        "city",
    )
    features_df = joined_df.filter(F.col("match").isNotNull()).select(
        "request_id", "requested_at", "city", "match.*"
    )
    return with_outlook(
        saved_model.model.transform(
            saved_model.encode(fill_feature_defaults(features_df))
        )
    ).select(
        "request_id",
        "city",
        F.col("ts").alias("as_of"),
        "max_aqi",
        "alert_level",
        is_older_than("ts", "requested_at", STALE_DISPLAY_AGE).alias("is_stale"),
    )


def hourly_outcomes(outcomes_df: DataFrame) -> DataFrame:
    hour_start = period_start("requested_at", HOUR).alias("hour_start")
    return outcomes_df.groupBy(hour_start, "outcome").agg(
        F.count("*").alias("requests")
    )
