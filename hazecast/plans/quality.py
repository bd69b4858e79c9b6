"""Queries for reading status and data quality: duplicates, stuck sensors, gaps and health bands."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import local_date
from hazecast.jobs import cleanup
from hazecast.jobs.audit import audit_layers
from hazecast.jobs.cleanup import remove_duplicate_readings, remove_frozen_rows
from hazecast.jobs.ingest import clean_bronze
from hazecast.operators import coverage, readings
from hazecast.operators.frozen import (
    count_frozen_rows,
    find_frozen_episodes,
    with_run_position,
)
from hazecast.plans.features import BACKFILL_END
from hazecast.schema import BRONZE, GOLD, KEY, READING_COLUMNS, SILVER, STATIONS
from hazecast.session import run_concurrently
from hazecast.sources.inputs import read_table
from hazecast.sources.table import Table
from hazecast.sources.warehouse import Warehouse

# Default reference time for measuring the age of readings.
READINGS_AS_OF = datetime(2025, 3, 27, tzinfo=UTC)


def silver_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate Silver, keeping each reading's first arrival, and return those rows with removed-duplicate counts."""
    return remove_duplicate_readings(Warehouse.scratch(spark, folder)).select(
        "reading_id", *READING_COLUMNS, "removed"
    )


def frozen_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Delete Gold rows from stuck sensors and return the remaining rows."""
    warehouse = Warehouse.scratch(spark, folder)
    remove_frozen_rows(warehouse)
    return warehouse.read(GOLD)


def frozen_cleanup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per city, the Gold rows that the stuck-sensor cleanup would remove."""
    return count_frozen_rows(with_run_position(read_table(spark, folder, GOLD)))


def frozen_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the episodes in which a city's sensor was stuck on one value."""
    return find_frozen_episodes(with_run_position(read_table(spark, folder, SILVER)))


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps longer than three hours in each city's series."""
    return coverage.find_gaps(read_table(spark, folder, SILVER))


def update_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Return statistics on each city's observed reporting interval."""
    return coverage.compute_cadence(read_table(spark, folder, SILVER))


def hourly_coverage(
    spark: SparkSession,
    folder: str,
    end: datetime = BACKFILL_END,
    days: int = coverage.BACKFILL_DAYS,
) -> DataFrame:
    """Return each city's number of missing hours and longest gap in the backfill period."""
    silver_df = read_table(spark, folder, SILVER)
    stations_df = read_table(spark, folder, STATIONS)
    return coverage.slot_coverage(silver_df, stations_df, coverage.Period(end, days))


def profile_fill(
    spark: SparkSession,
    folder: str,
    end: datetime = BACKFILL_END,
    days: int = coverage.BACKFILL_DAYS,
) -> DataFrame:
    """Impute a reading for each city's missing hours in the backfill period."""
    silver_df = read_table(spark, folder, SILVER)
    stations_df = read_table(spark, folder, STATIONS)
    return coverage.impute_missing_hours(
        silver_df, stations_df, coverage.Period(end, days)
    )


def recent_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's latest 30 readings, oldest first."""
    return readings.get_recent_readings(read_table(spark, folder, SILVER))


def current_conditions(
    spark: SparkSession, folder: str, now: datetime = READINGS_AS_OF
) -> DataFrame:
    """Return each city's latest reading with its 24-hour statistics, alert level and staleness flag."""
    return readings.get_latest_conditions(read_table(spark, folder, SILVER), now)


def daily_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings per city, local date and health band."""
    return readings.count_readings_by_band(
        readings.current_readings(read_table(spark, folder, SILVER))
    )


def layer_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the layers per city and day, counting total, duplicate, missing, orphaned and mismatched keys."""
    return audit_layers(Warehouse.scratch(spark, folder))


def _get_daily_storage_stats(table: Table, layer: str) -> DataFrame:
    """Return daily statistics for the table's live rows, alongside the row count across all its data files."""
    stored_df = table.spark.read.schema(table.layout.schema).parquet(
        f"{table.path}/data", recursiveFileLookup=True
    )
    combined_df = (
        table.read()
        .select(*KEY, "aqi")
        .unionByName(stored_df.select("ts"), allowMissingColumns=True)
    )
    return combined_df.groupBy(
        F.lit(layer).alias("layer"), local_date("ts").alias("reading_date")
    ).agg(
        F.count("city").alias("live_rows"),
        F.countDistinct("city").alias("cities"),
        F.sum("aqi").alias("aqi_sum"),
        F.count_if(F.col("city").isNull()).alias("stored_rows"),
    )


def reclaim_space(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite and clean Silver and Gold, vacuum the superseded files, and return daily live and stored row counts."""
    warehouse = Warehouse.scratch(spark, folder)
    silver, gold = warehouse.silver, warehouse.gold
    run_concurrently(
        spark,
        lambda: silver.overwrite(silver.read()),
        lambda: gold.overwrite(gold.read()),
    )
    run_concurrently(
        spark,
        lambda: clean_bronze(warehouse, warehouse.read(BRONZE)),
        lambda: remove_frozen_rows(warehouse),
    )
    cleanup.reclaim_space(warehouse, [SILVER, GOLD], timedelta(0))
    return _get_daily_storage_stats(silver, "silver").union(
        _get_daily_storage_stats(gold, "gold")
    )
