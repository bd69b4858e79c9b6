"""Queries that replay stored tables through the streaming jobs and return the final state of each sink table."""

from pyspark.sql import DataFrame, SparkSession

from hazecast import schema
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming import layers, live
from hazecast.streaming.runner import replay_as_stream


def stream_ingest_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all responses into empty layers and return the labelled Gold table."""
    warehouse = Warehouse.scratch(spark)
    stream = replay_as_stream(
        spark, folder, schema.RESPONSES, "response_id", fan_out=True
    )
    layers.ingest_continuously(warehouse, stream).awaitTermination()
    return warehouse.read(schema.GOLD).select(*schema.GOLD_COLUMNS)


def stream_silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze through cleaning and return the saved and rejected document counts per city and day."""
    warehouse = Warehouse.scratch(spark)
    stream = replay_as_stream(spark, folder, schema.BRONZE, "ts")
    layers.clean_continuously(warehouse, stream).awaitTermination()
    return warehouse.read(schema.CLEANING_COUNTS)


def stream_frozen_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Gold and return the rows that remain flagged as stuck-sensor readings."""
    warehouse = Warehouse.scratch(spark)
    stream = replay_as_stream(spark, folder, schema.GOLD, "gold_id")
    layers.flag_frozen_rows(warehouse, stream).awaitTermination()
    return warehouse.read(schema.FROZEN_FLAGS)


def stream_horizon_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Silver and return the fully labelled examples."""
    warehouse = Warehouse.scratch(spark)
    stream = replay_as_stream(spark, folder, schema.SILVER, "reading_id")
    layers.label_continuously(warehouse, stream).awaitTermination()
    return warehouse.read(schema.LABELLED_EXAMPLES)


def stream_current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Silver and return each city's current AQI and alert level."""
    warehouse = Warehouse.scratch(spark)
    stream = replay_as_stream(spark, folder, schema.SILVER, "reading_id")
    live.track_alerts(warehouse, stream).awaitTermination()
    return warehouse.read(schema.CURRENT_ALERTS)


def stream_stale_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all responses and report whether each city's station feed is stale."""
    warehouse = Warehouse.scratch(spark)
    stream = replay_as_stream(
        spark, folder, schema.RESPONSES, "response_id", fan_out=True
    )
    live.track_feed_status(warehouse, stream).awaitTermination()
    return warehouse.read(schema.FEED_STATUS)


def stream_forecast_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Score the Gold stream with the champion model and return each known city's forecast."""
    warehouse = Warehouse.scratch(spark, folder)
    stream = replay_as_stream(spark, folder, schema.GOLD, "ts")
    live.refresh_forecasts(warehouse, stream).awaitTermination()
    return warehouse.read(schema.LIVE_FORECASTS)


def stream_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all forecast requests and return their counts per hour and outcome."""
    warehouse = Warehouse.scratch(spark, folder)
    stream = replay_as_stream(spark, folder, schema.REQUESTS, "request_id")
    live.count_request_outcomes(warehouse, stream).awaitTermination()
    return warehouse.read(schema.HOURLY_OUTCOMES)
