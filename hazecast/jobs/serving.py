"""Publish forecasts from the champion model."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import parse_zone
from hazecast.functions.text import city_key
from hazecast.jobs.gold import build_gold
from hazecast.jobs.ingest import ingest
from hazecast.jobs.training import fit_and_save
from hazecast.models.store import ModelStore
from hazecast.operators.dashboard import ALERT_ABOVE_AQI, alerts
from hazecast.operators.examples import Examples
from hazecast.operators.forecasts import (
    build_city_forecasts,
    unpivot_forecasts,
    score_serving_inputs,
    forecast_records,
    local_predictions,
    score_history,
    get_serving_inputs,
)
from hazecast.operators.requests import (
    HISTORY_ROWS,
    classify_outcomes,
    get_servable_cities,
)
from hazecast.schema import (
    ALERT_OUTBOX,
    FORECAST_RECORDS,
    GOLD,
    LOCAL_PREDICTIONS,
    RAW_FORECASTS,
    SCORED_HISTORY,
    SILVER,
)
from hazecast.session import materialize, create_small_df, repartition_if_small
from hazecast.sources.day_index import read_latest_rows
from hazecast.sources.recent import RecentRowsCache
from hazecast.sources.warehouse import Warehouse


def get_recent_gold(warehouse: Warehouse) -> RecentRowsCache:
    """Return the cache of the latest ``HISTORY_ROWS`` Gold rows per city, which the forecast job refreshes."""
    return RecentRowsCache(warehouse.gold, HISTORY_ROWS)


def publish_forecasts(
    warehouse: Warehouse, cities: Sequence[str] | None = None
) -> DataFrame:
    """Write the champion model's forecasts as one JSON record per city and return the forecasts.

    By default, only the Gold day partitions written since the last all-city run are read. With ``cities``, only each
    city's latest day is read, and the records of other cities are left unchanged.
    """
    gold_df = (
        get_recent_gold(warehouse).refresh()
        if cities is None
        else read_latest_rows(warehouse.gold, cities, 1)
    )
    forecasts = materialize(
        build_city_forecasts(gold_df, ModelStore(warehouse).champion())
    )
    table = warehouse.table(FORECAST_RECORDS)
    (table.overwrite if cities is None else table.upsert)(forecast_records(forecasts))
    return forecasts


class ServingResult(NamedTuple):
    """The ``series`` of readings and daily forecasts for the requested cities, and the ``outcomes`` per city name."""

    series: DataFrame
    outcomes: DataFrame


def serve_cities(
    warehouse: Warehouse, city_names: Sequence[str], limit: int = HISTORY_ROWS
) -> ServingResult:
    """Return the latest readings and forecasts for a small list of user-entered city names.

    Only the latest day partitions of those cities are read.
    """
    names_df = create_small_df(
        warehouse.spark, [(name,) for name in city_names], "city string"
    )
    requested_df = names_df.select(city_key("city").alias("city"))
    latest_df = materialize(
        read_latest_rows(
            warehouse.gold, [city for [city] in requested_df.collect() if city], limit
        )
    )
    champion = ModelStore(warehouse).champion()
    history_df = latest_df.select(
        "city", F.lit("history").alias("series"), "position", "ts", "aqi"
    )
    forecast_df = unpivot_forecasts(build_city_forecasts(latest_df, champion)).select(
        "city",
        F.lit("forecast").alias("series"),
        F.col("horizon").alias("position"),
        F.col("as_of").alias("ts"),
        "aqi",
        "forecast_date",
        "alert_level",
    )
    servable_df = get_servable_cities(champion, latest_df.select("city").distinct())
    outcomes_df = classify_outcomes(
        requested_df.distinct().join(servable_df, "city", "left"), champion
    )
    return ServingResult(
        history_df.unionByName(forecast_df, allowMissingColumns=True),
        outcomes_df.drop("has_data"),
    )


def publish_scored_history(warehouse: Warehouse) -> DataFrame:
    """Score every Gold row with the champion model, then write and return the results."""
    table = warehouse.table(SCORED_HISTORY)
    table.overwrite(
        score_history(
            repartition_if_small(warehouse.read(GOLD)), ModelStore(warehouse).champion()
        )
    )
    return table.read()


def score_in_zone(warehouse: Warehouse, zone: str, version: str = "local") -> DataFrame:
    """Train and score in the local time of a named time zone, then write and return the ``local_predictions``.

    Hour, weekday and month use local time because traffic and heating follow daylight saving changes. Lags, means and
    labels still use elapsed time. A ridge model is fitted on these Gold features, saved with its time zone as
    ``version``, and reloaded for scoring. If there are too few training examples, all predictions are null. An unknown
    time zone fails before any work is done.
    """
    gold_df = materialize(build_gold(warehouse.read(SILVER), parse_zone(zone)))
    examples = Examples(gold_df)
    if examples.holdout.n_train and examples.has_enough_labels():
        saved_model = fit_and_save(warehouse, examples, "ridge", version, zone)
    else:
        saved_model = replace(ModelStore(warehouse).load(None), zone=zone)
    table = warehouse.table(LOCAL_PREDICTIONS)
    table.overwrite(local_predictions(gold_df, saved_model))
    return table.read()


def dispatch_alerts(
    warehouse: Warehouse, now: datetime, aqi_threshold: int = ALERT_ABOVE_AQI
) -> DataFrame:
    """Append due alerts to the outbox, skipping those already in it, and return the new alerts."""
    inputs = materialize(get_serving_inputs(get_recent_gold(warehouse).read()))
    due_alerts = alerts(
        inputs,
        score_serving_inputs(inputs, ModelStore(warehouse).champion()),
        now,
        aqi_threshold,
    )
    outbox = warehouse.table(ALERT_OUTBOX)
    new_alerts = materialize(due_alerts.join(outbox.read(), "alert_id", "left_anti"))
    outbox.append_new(new_alerts)
    return new_alerts


def bootstrap_forecasts(
    warehouse: Warehouse, responses: DataFrame, version: str = "bootstrap"
) -> DataFrame:
    """Populate all layers from feed responses, fit a ridge model, then write and return its raw forecasts."""
    ingest(warehouse, responses, relabel=True)
    gold_df = warehouse.read(GOLD)
    examples = Examples(gold_df)
    if examples.has_enough_labels():
        saved_model = fit_and_save(warehouse, examples, "ridge", version)
        warehouse.table(RAW_FORECASTS).overwrite(
            unpivot_forecasts(build_city_forecasts(gold_df, saved_model))
        )
    return warehouse.read(RAW_FORECASTS)
