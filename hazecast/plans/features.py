"""Queries that build, merge, repair and export features and labels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.jobs import gold
from hazecast.jobs.backfill import backfill, preview_backfill
from hazecast.operators.coverage import BACKFILL_DAYS
from hazecast.operators.features import with_features
from hazecast.operators.keyed import with_merge_action
from hazecast.operators.labels import label_sources
from hazecast.operators.readings import current_readings, with_late_flag
from hazecast.schema import GOLD, KEY, SILVER
from hazecast.session import materialize, new_scratch_dir
from hazecast.sources.export import export_series
from hazecast.sources.inputs import read_table
from hazecast.sources.warehouse import Warehouse

# Default last hourly slot of the backfill period.
BACKFILL_END = datetime(2025, 3, 26, 23, tzinfo=UTC)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's previous AQI, 24-hour lag and change rate, with the timestamps of both lags."""
    lag_columns = (
        "previous_ts",
        "aqi_lag_1h",
        "aqi_change_rate",
        "lag_24h_ts",
        "aqi_lag_24h",
    )
    return with_features(read_table(spark, folder, SILVER)).select(
        *KEY, "aqi", *lag_columns
    )


def rolling_mean_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading's trailing 24-hour mean and the number of readings in the window."""
    return with_features(read_table(spark, folder, SILVER)).select(
        *KEY, "readings", "aqi_roll_mean_24h"
    )


def horizon_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the AQI one, two and three days after each reading, with each label's offset from its target time."""
    return label_sources(current_readings(read_table(spark, folder, SILVER)))


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and return the Gold table from the full Silver history."""
    return gold.rebuild_gold(
        Warehouse.scratch(spark), read_table(spark, folder, SILVER)
    ).read()


def gold_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert rows built from Silver into Gold and return the merged table with each row's merge action."""
    warehouse = Warehouse.scratch(spark, folder)
    existing_df = warehouse.read(GOLD)
    upserted_df = gold.merge_gold(warehouse)
    return with_merge_action(warehouse.read(GOLD), existing_df, upserted_df, KEY)


def backfill_history(
    spark: SparkSession,
    folder: str,
    end: datetime = BACKFILL_END,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Backfill each city's hourly history and return the fully labelled Gold rows written."""
    return backfill(Warehouse.scratch(spark, folder), end, days).rows


def backfill_counts(
    spark: SparkSession,
    folder: str,
    end: datetime = BACKFILL_END,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Count, per city, the Gold rows a backfill would save and those it would skip for missing history or labels."""
    return preview_backfill(Warehouse.scratch(spark, folder), end, days)


def label_maturation(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing labels in the Gold table and return the updated rows."""
    return gold.mature_labels(Warehouse.scratch(spark, folder))


def late_reading_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold from in-order readings, repair it for late-arriving readings, and return the changed rows."""
    silver_df = read_table(spark, folder, SILVER).select("reading_id", *KEY, "aqi")
    flagged_df = materialize(with_late_flag(silver_df))
    gold_table = gold.rebuild_gold(
        Warehouse.scratch(spark), flagged_df.filter(~F.col("is_late"))
    )
    return gold.repair_gold(gold_table, silver_df, flagged_df.filter("is_late"))


def calendar_zone_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Fix calendar features that are missing or in the wrong time zone and return the fixed rows with the cause."""
    return gold.repair_calendars(Warehouse.scratch(spark, folder))


def layer_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each city's Gold AQI series as text in chronological order and return the exported rows."""
    return export_series(read_table(spark, folder, GOLD), new_scratch_dir(spark))


def hourly_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each city's series resampled to an hourly grid, forward-filling for up to six hours."""
    return gold.resample(Warehouse.scratch(spark, folder))
