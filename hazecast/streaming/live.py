"""Streams that maintain live status tables. Per-city streams hold one state row per city and emit only updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hazecast.models.store import ModelStore
from hazecast.operators.forecasts import score_serving_inputs, get_serving_inputs
from hazecast.operators.readings import current_alerts
from hazecast.operators.requests import (
    get_endpoint_requests,
    hourly_outcomes,
    get_servable_cities,
    with_outcome,
)
from hazecast.operators.stations import feed_status
from hazecast.schema import (
    CURRENT_ALERTS,
    FEED_STATUS,
    GOLD,
    HOURLY_OUTCOMES,
    LIVE_FORECASTS,
    REQUEST_OUTCOMES,
)
from hazecast.session import materialize
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.runner import start


def track_alerts(
    warehouse: Warehouse, silver: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each city's latest reading and AQI band. Corrections replace it; late-arriving older readings do not."""
    return start(
        current_alerts(silver),
        warehouse,
        "alerts",
        warehouse.table(CURRENT_ALERTS).upsert,
        interval,
    )


def track_feed_status(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per city indicating whether its station still delivers fresh readings."""
    return start(
        feed_status(responses),
        warehouse,
        "feed_status",
        warehouse.table(FEED_STATUS).upsert,
        interval,
    )


def refresh_forecasts(
    warehouse: Warehouse, gold: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update each city's forecast from its latest Gold row. The champion model is loaded once, at stream start."""
    champion = ModelStore(warehouse).champion().for_reuse()
    forecasts = warehouse.table(LIVE_FORECASTS)

    def process_batch(batch_df: DataFrame) -> None:
        # Materialize so that the batch's state is committed even when the join could skip reading it.
        forecasts.upsert(score_serving_inputs(materialize(batch_df), champion))

    return start(
        get_serving_inputs(gold), warehouse, "forecasts", process_batch, interval
    )


def count_request_outcomes(
    warehouse: Warehouse, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of forecast request outcomes, deduplicating redelivered requests.

    A duplicate has the original's timestamp, so only IDs in the batch's date partitions are checked, however late it is.
    """
    champion = ModelStore(warehouse).champion()
    cities_df = materialize(
        get_servable_cities(champion, warehouse.read(GOLD).select("city").distinct())
    )
    outcomes = warehouse.table(REQUEST_OUTCOMES)
    counts = warehouse.table(HOURLY_OUTCOMES)

    def process_batch(batch_df: DataFrame) -> None:
        classified_df = materialize(
            with_outcome(
                get_endpoint_requests(batch_df, "predict"), champion, cities_df
            )
        )
        outcomes.append_new(classified_df)
        counts.upsert(
            hourly_outcomes(outcomes.read(outcomes.partitions_of(classified_df)))
        )

    return start(requests, warehouse, "request_outcomes", process_batch, interval)
