"""Jobs that remove rows that would bias training from the stored layers, and vacuum superseded data."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import shift_timestamp
from hazecast.operators.frozen import MAX_REPEATS, is_frozen, with_run_position
from hazecast.operators.keyed import filter_cities
from hazecast.operators.readings import keep_first_readings
from hazecast.schema import CLEANUP_REPORT, KEY, SILVER, TableSpec
from hazecast.session import materialize, create_small_df
from hazecast.sources.retention import (
    REPLACED_DATA_SCHEMA,
    vacuum_replaced_data,
    list_replaced_data,
)
from hazecast.sources.table import Table
from hazecast.sources.warehouse import Warehouse


def remove_frozen_rows(
    warehouse: Warehouse,
    cities: Sequence[str] | None = None,
    max_repeats: int = MAX_REPEATS,
    run_id: str | None = None,
) -> DataFrame:
    """Delete Gold rows written while a sensor was stuck, and record and return the count removed per city.

    Features and labels of the remaining rows are not recomputed. Each run has its own report, so reruns never
    overwrite earlier ones. Reusing a ``run_id`` returns the counts originally recorded for it.
    """
    table = warehouse.gold
    gold_df = filter_cities(table.read(), cities).select(*KEY, "aqi")
    frozen_df = materialize(
        with_run_position(gold_df).filter(is_frozen(max_repeats)).select(*KEY)
    )
    checked_df = gold_df.select("city").unionByName(frozen_df, allowMissingColumns=True)
    report_table = warehouse.table(CLEANUP_REPORT)
    run_id = run_id or uuid.uuid4().hex
    report_table.append_new(
        checked_df.groupBy("city")
        .agg(F.count("ts").alias("removed"))
        .withColumn("run_id", F.lit(run_id))
    )
    table.delete(frozen_df)
    return report_table.read([run_id])


def remove_duplicate_readings(
    warehouse: Warehouse, cities: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate Silver, keeping each reading's first arrival, and return the kept rows with ``removed`` counts."""
    table = warehouse.table(SILVER)
    silver_df = table.read()
    deduped_df = materialize(keep_first_readings(filter_cities(silver_df, cities)))
    other_cities_df = silver_df.filter(
        F.lit(False) if cities is None else ~F.col("city").isin(list(cities))
    )
    table.overwrite(other_cities_df.unionByName(deduped_df.drop("removed")))
    return deduped_df


def _tables(
    warehouse: Warehouse, table_specs: Sequence[TableSpec] | None
) -> list[Table]:
    return (
        warehouse.stored_tables()
        if table_specs is None
        else list(map(warehouse.table, table_specs))
    )


def list_expired_data(
    warehouse: Warehouse,
    table_specs: Sequence[TableSpec] | None,
    retention: timedelta,
    now: datetime | None = None,
) -> DataFrame:
    """List data that any run replaced at least ``retention`` before ``now``, without deleting it.

    Covers all tables if ``table_specs`` is None. Returns one row per remaining directory, with its ``table``,
    ``location``, ``replaced_at``, ``files`` and ``bytes``. No table will reference these directories again, so they
    are safe to delete at any time. Uncommitted output from an interrupted job counts as replaced by the table's next
    write.
    """
    per_table_dfs = [
        list_replaced_data(table.spark, table.path).select(
            F.lit(table.layout.name).alias("table"), "*"
        )
        for table in _tables(warehouse, table_specs)
        if table.exists()
    ]
    replaced_df = reduce(
        DataFrame.union,
        per_table_dfs,
        create_small_df(warehouse.spark, [], f"table string, {REPLACED_DATA_SCHEMA}"),
    )
    return replaced_df.filter(
        shift_timestamp("replaced_at", retention) <= F.lit(warehouse.at(now).clock)
    )


def reclaim_space(
    warehouse: Warehouse,
    table_specs: Sequence[TableSpec] | None,
    retention: timedelta,
    now: datetime | None = None,
) -> DataFrame:
    """Vacuum the expired data (see ``list_expired_data``) that was written by the current process.

    Call this after a series of jobs or alongside a stream, with a retention period longer than the longest read. Table
    contents are unaffected. Returns the ``files`` and ``bytes`` freed per ``table``.
    """
    tables = _tables(warehouse, table_specs)
    cutoff = warehouse.at(now).clock - retention
    vacuum_stats = [
        (table.layout.name, *vacuum_replaced_data(table.spark, table.path, cutoff))
        for table in tables
    ]
    return create_small_df(
        warehouse.spark, vacuum_stats, "table string, files bigint, bytes bigint"
    )
