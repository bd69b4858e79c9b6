"""Queries for feed ingestion, document cleaning and station monitoring."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.jobs.ingest import clean_bronze, ingest, ingest_bronze
from hazecast.jobs.ingest_runs import get_run_history, run_ingest
from hazecast.operators import cleaning, stations
from hazecast.operators.keyed import with_merge_action
from hazecast.schema import (
    BRONZE,
    BRONZE_QUARANTINE,
    KEY,
    READING_COLUMNS,
    REQUESTS,
    RESPONSE_QUARANTINE,
    RESPONSES,
    STATIONS,
)
from hazecast.session import run_concurrently, new_scratch_dir, repartition_if_small
from hazecast.sources.inputs import (
    write_landing_responses,
    read_landed_responses,
    read_table,
)
from hazecast.sources.warehouse import Warehouse

# Default timestamps of the scheduled runs to replay.
SCHEDULED_RUNS = tuple(datetime(2025, 4, day, tzinfo=UTC) for day in (5, 10, 15, 20))


def ingest_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly ingest against the stored layers and return one unlabelled Gold row per reading written."""
    return ingest(
        Warehouse.scratch(spark, folder), read_table(spark, folder, RESPONSES)
    )


def ingest_run_history(
    spark: SparkSession, folder: str, clocks: Sequence[datetime] = SCHEDULED_RUNS
) -> DataFrame:
    """Ingest the responses in separate runs and return the run history.

    Each run processes the pending responses fetched before its timestamp in ``clocks``; the last run processes
    all that remain. The result has the counts per run and layer, and whether the replaced data has expired.
    """
    warehouse = Warehouse.scratch(spark, folder).at(clocks[0])
    pending_df = read_table(spark, folder, RESPONSES)
    layers = (warehouse.bronze, warehouse.silver, warehouse.gold)
    run_concurrently(
        spark, *[partial(layer.overwrite, layer.read()) for layer in layers]
    )
    for run_at in clocks:
        is_due = (
            F.lit(True) if run_at == clocks[-1] else F.col("fetched_at") < F.lit(run_at)
        )
        run_ingest(Warehouse(spark, warehouse.root), pending_df.filter(is_due), run_at)
        pending_df = pending_df.filter(~is_due)
    return get_run_history(warehouse, clocks[-1]).drop("expired_bytes")


def feed_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Build Bronze from responses landed as JSON Lines, keeping the latest poll per city and reading time."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = new_scratch_dir(spark)
    write_landing_responses(read_table(spark, folder, RESPONSES), landing_dir)
    ingest_bronze(warehouse, read_landed_responses(spark, landing_dir))
    return warehouse.read(BRONZE).select(*KEY, "response_id", "fetched_at", "raw_data")


def bronze_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the responses into Bronze and return the merged table with each row's merge action."""
    warehouse = Warehouse.scratch(spark, folder)
    existing_df = warehouse.read(BRONZE)
    upserted_df = ingest_bronze(warehouse, read_table(spark, folder, RESPONSES))
    merged_df = with_merge_action(warehouse.read(BRONZE), existing_df, upserted_df, KEY)
    return merged_df.select(*KEY, "action", "response_id", "raw_data")


def silver_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the stored Bronze rows into a new Silver table of typed readings."""
    warehouse = Warehouse.scratch(spark)
    clean_bronze(warehouse, read_table(spark, folder, BRONZE))
    return warehouse.silver.read().select(*READING_COLUMNS)


def silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the Bronze rows that fail validation and return them with their rejection reasons."""
    quarantine_table = Warehouse.scratch(spark).table(BRONZE_QUARANTINE)
    cleaned_df = cleaning.clean_documents(
        repartition_if_small(read_table(spark, folder, BRONZE))
    )
    quarantine_table.overwrite(cleaning.get_rejected_documents(cleaned_df))
    return quarantine_table.read()


def silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess Bronze, upsert it into Silver, and return the merged table with each row's merge action."""
    warehouse = Warehouse.scratch(spark, folder)
    existing_df = warehouse.silver.read()
    upserted_df = clean_bronze(warehouse, read_table(spark, folder, BRONZE))
    return with_merge_action(
        warehouse.silver.read().select(*READING_COLUMNS), existing_df, upserted_df, KEY
    )


def quarantined_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the raw responses that fail validation before Silver, with the failed stage and reason."""
    quarantine_table = Warehouse.scratch(spark).table(RESPONSE_QUARANTINE)
    cleaned_df = cleaning.clean_responses(
        repartition_if_small(read_table(spark, folder, RESPONSES))
    )
    quarantine_table.append_new(cleaning.get_quarantined_responses(cleaned_df))
    return quarantine_table.read()


def poll_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age of each accepted response's reading at fetch time."""
    parsed_df = cleaning.parse_responses(
        repartition_if_small(read_table(spark, folder, RESPONSES))
    )
    return cleaning.compute_poll_ages(parsed_df).drop("fetched_at")


def ingest_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the refused, rejected, superseded and saved responses per day."""
    return cleaning.compute_daily_funnel(
        cleaning.clean_responses(
            repartition_if_small(read_table(spark, folder, RESPONSES))
        )
    )


def station_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's status based on its latest response."""
    return stations.get_latest_status(read_table(spark, folder, RESPONSES))


def station_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's daily share of responses with a usable reading."""
    return stations.compute_daily_uptime(
        repartition_if_small(read_table(spark, folder, RESPONSES))
    )


def approx_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare poll counts with approximate distinct readings to find stations polled more often than they update."""
    return stations.estimate_update_counts(
        repartition_if_small(read_table(spark, folder, RESPONSES))
    )


def station_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each requested city name to the station that would be polled."""
    return stations.resolve_stations(
        read_table(spark, folder, REQUESTS), read_table(spark, folder, STATIONS)
    )
