"""Jobs that build the Gold layer and keep it in sync with Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import LOCAL_OFFSET, Zone
from hazecast.jobs.numbering import upsert_with_surrogate_ids
from hazecast.operators.features import (
    get_recompute_context,
    with_features_and_labels,
    find_calendar_mismatches,
)
from hazecast.operators.history import History
from hazecast.operators.labels import fill_matured_labels
from hazecast.operators.resampling import resample_hourly
from hazecast.schema import (
    CALENDAR_FEATURES,
    GOLD_COLUMNS,
    HOURLY_SERIES,
    KEY,
    LABELS,
    REBUILT_GOLD,
    SILVER,
)
from hazecast.session import materialize
from hazecast.sources.table import Table
from hazecast.sources.warehouse import Warehouse


def build_gold(silver_df: DataFrame, zone: Zone = LOCAL_OFFSET) -> DataFrame:
    """Compute features and labels for a full Silver history, which may contain duplicate keys."""
    return with_features_and_labels(silver_df, zone).select(*GOLD_COLUMNS)


def compute_gold_changes(
    table: Table, silver_history: History, changed_df: DataFrame
) -> DataFrame:
    """Return the rows to upsert into ``table`` to match ``build_gold``, given inserted, updated or deleted readings.

    The result is materialized and has an ``action`` column of "inserted" or "updated". Only days near the readings in
    ``changed_df`` are read.
    """
    rebuilt_df = with_features_and_labels(
        get_recompute_context(silver_history, changed_df, neighbours=True)
    )
    rebuilt_df = materialize(rebuilt_df.filter("is_affected").select(*GOLD_COLUMNS))
    if not table.exists() and table.read().isEmpty():
        return rebuilt_df.withColumn("action", F.lit("inserted"))
    values = F.struct(*GOLD_COLUMNS[len(KEY) :])
    existing_df = table.read(table.partitions_of(rebuilt_df)).select(
        *KEY, values.alias("stored")
    )
    diff_df = rebuilt_df.join(existing_df, list(KEY), "left").filter(
        ~values.eqNullSafe(F.col("stored"))
    )
    action = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
    return materialize(diff_df.select(*GOLD_COLUMNS, action.alias("action")))


def rebuild_gold(warehouse: Warehouse, silver_df: DataFrame | None = None) -> Table:
    """Rebuild Gold from Silver alone into a separate table without surrogate ids."""
    table = warehouse.table(REBUILT_GOLD)
    table.overwrite(
        build_gold(warehouse.read(SILVER) if silver_df is None else silver_df)
    )
    return table


def merge_gold(warehouse: Warehouse) -> DataFrame:
    """Build Gold from all of Silver, upsert it into the Gold table and return the computed rows."""
    gold_df = materialize(build_gold(warehouse.read(SILVER)))
    upsert_with_surrogate_ids(warehouse.gold, gold_df)
    return gold_df


def repair_gold(table: Table, silver_df: DataFrame, late_df: DataFrame) -> DataFrame:
    """Incrementally update a ``rebuild_gold`` table after late-arriving readings were added to ``silver_df``.

    Only the rows from ``compute_gold_changes`` are upserted and returned.
    """
    changes_df = compute_gold_changes(table, History.of(silver_df), late_df)
    table.upsert(changes_df)
    return changes_df


def mature_labels(warehouse: Warehouse) -> DataFrame:
    """Fill missing labels from newly arrived readings and return the updated rows."""
    table = warehouse.gold
    updated_df = materialize(fill_matured_labels(table.read(), warehouse.read(SILVER)))
    table.update(updated_df, LABELS)
    return updated_df


def repair_calendars(warehouse: Warehouse, zone: Zone = LOCAL_OFFSET) -> DataFrame:
    """Recompute calendar features in the serving time zone and return the corrected rows."""
    table = warehouse.gold
    corrected_df = find_calendar_mismatches(table.read(), zone)
    table.update(corrected_df, CALENDAR_FEATURES)
    return corrected_df


def resample(warehouse: Warehouse) -> DataFrame:
    """Resample Silver to an hourly grid, then write and return it. ``build_gold`` accepts it in place of Silver."""
    table = warehouse.table(HOURLY_SERIES)
    table.overwrite(resample_hourly(warehouse.read(SILVER)))
    return table.read()
