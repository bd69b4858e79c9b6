"""Queries that serve forecasts, request responses, dashboard data and alerts from the stored champion model."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.jobs.ingest import ingest
from hazecast.jobs.serving import (
    bootstrap_forecasts,
    dispatch_alerts,
    publish_forecasts,
    publish_scored_history,
    get_recent_gold,
    score_in_zone,
    serve_cities,
)
from hazecast.models.store import ModelStore, SavedModel
from hazecast.operators import dashboard, forecasts, requests
from hazecast.schema import GOLD, REQUESTS, RESPONSES, SILVER
from hazecast.session import materialize, repartition_if_small
from hazecast.sources.inputs import read_table
from hazecast.sources.warehouse import Warehouse

# Default reference time for measuring the age of forecasts.
SERVING_AS_OF = datetime(2025, 2, 24, tzinfo=UTC)


def _load_champion(spark: SparkSession, folder: str) -> SavedModel:
    return ModelStore(Warehouse.scratch(spark, folder)).champion()


def _read_recent_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Gold data covering each city's latest rows: a small subset for a warehouse, all of a plain table."""
    warehouse = Warehouse(spark, folder)
    return (
        get_recent_gold(warehouse).read()
        if warehouse.gold.exists()
        else read_table(spark, folder, GOLD)
    )


def _build_city_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.build_city_forecasts(
        _read_recent_gold(spark, folder), _load_champion(spark, folder)
    )


def champion_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report the current champion model and whether it can be loaded."""
    return ModelStore(Warehouse.scratch(spark, folder)).health()


def serving_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's latest Gold row as scoring input, with defaults for missing features."""
    return forecasts.get_serving_inputs(_read_recent_gold(spark, folder))


def forecast_all_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Publish each known city's three-day forecast and return one row per city and day, with the alert level."""
    daily_df = forecasts.unpivot_forecasts(
        publish_forecasts(Warehouse.scratch(spark, folder))
    )
    return daily_df.select(
        "city",
        "horizon",
        "version",
        "as_of",
        "forecast_date",
        "aqi",
        "max_aqi",
        "alert_level",
    )


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish forecasts before and after ingesting the landed responses and return how each outlook changed."""
    warehouse = Warehouse.scratch(spark, folder)
    warehouse.gold.overwrite(warehouse.gold.read())
    previous_forecasts_df = publish_forecasts(warehouse)
    ingest(warehouse, read_table(spark, folder, RESPONSES))
    return forecasts.compare_outlooks(
        previous_forecasts_df, publish_forecasts(warehouse)
    )


def score_gold_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the champion model's raw predictions for every Gold row."""
    return publish_scored_history(Warehouse.scratch(spark, folder))


def feed_to_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end from raw responses and return a ridge forecast per city and day."""
    return bootstrap_forecasts(
        Warehouse.scratch(spark), read_table(spark, folder, RESPONSES)
    )


def answer_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast or the rejection reason for each forecast request."""
    gold_df = _read_recent_gold(spark, folder)
    return requests.build_forecast_responses(
        read_table(spark, folder, REQUESTS), gold_df, _load_champion(spark, folder)
    )


def answer_history_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 24 readings for each history request."""
    return requests.build_history_responses(
        read_table(spark, folder, REQUESTS), _read_recent_gold(spark, folder)
    )


def forecast_request_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay past requests against the current champion model, using the readings as of each request time."""
    gold_df = read_table(spark, folder, GOLD)
    return requests.replay_forecast_requests(
        read_table(spark, folder, REQUESTS), gold_df, _load_champion(spark, folder)
    )


def forecast_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the issued forecasts with the actual readings that arrived later."""
    return forecasts.verify_forecasts(
        materialize(_build_city_forecasts(spark, folder)),
        read_table(spark, folder, SILVER),
    )


def alert_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the champion model's confusion matrix of predicted and actual alert levels over all labelled history."""
    return forecasts.alert_confusion_matrix(
        repartition_if_small(read_table(spark, folder, GOLD)),
        _load_champion(spark, folder),
    )


def alert_dispatch(
    spark: SparkSession, folder: str, now: datetime = SERVING_AS_OF
) -> DataFrame:
    """Queue an alert for each unhealthy current reading and forecast day, and return the alerts to send."""
    return dispatch_alerts(Warehouse.scratch(spark, folder), now)


def dashboard_snapshot(
    spark: SparkSession, folder: str, now: datetime = SERVING_AS_OF
) -> DataFrame:
    """Return each city's dashboard cards."""
    return dashboard.build_city_cards(_build_city_forecasts(spark, folder), now)


def dashboard_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's chart series: recent history, segmented at gaps, followed by its forecast."""
    return dashboard.build_chart_series(
        read_table(spark, folder, GOLD), _build_city_forecasts(spark, folder)
    )


def serve_named_city(
    spark: SparkSession, folder: str, city: str = " Ozmerath "
) -> DataFrame:
    """Return one city's three-day forecast and latest 24 readings.

    The city name is matched ignoring case and surrounding whitespace.
    """
    # Serving is read-only, so a warehouse in ``folder`` is read in place, by daily partition.
    return serve_cities(Warehouse(spark, folder, folder), [city]).series


def named_zone_scoring(
    spark: SparkSession, folder: str, zone: str = "America/New_York"
) -> DataFrame:
    """Build features in a time zone with DST, train and save a ridge model, and score every reading in local time."""
    return score_in_zone(Warehouse.scratch(spark, folder), zone)
