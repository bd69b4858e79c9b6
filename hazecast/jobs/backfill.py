"""Backfill of hourly history, so that new or sparsely covered cities have training examples."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import UTC_OFFSET, Zone
from hazecast.jobs.gold import compute_gold_changes
from hazecast.jobs.numbering import upsert_with_surrogate_ids
from hazecast.operators.coverage import BACKFILL_DAYS, Period, impute_missing_hours
from hazecast.operators.examples import all_not_null
from hazecast.operators.features import with_features_and_labels
from hazecast.operators.history import History
from hazecast.operators.keyed import filter_cities
from hazecast.schema import BACKFILL_REPORT, GOLD_COLUMNS, KEY, LABELS, SILVER, STATIONS
from hazecast.session import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    create_small_df,
)
from hazecast.sources.warehouse import Warehouse


class BackfillResult(NamedTuple):
    """The Gold ``rows`` written by a backfill, with ``saved`` and ``skipped`` totals across all its cities."""

    rows: DataFrame
    saved: int
    skipped: int


def _is_imputed() -> Column:
    return F.coalesce("is_imputed", F.lit(False)).alias("is_imputed")


def _has_lag_and_labels() -> Column:
    return all_not_null(("aqi_lag_1h", *LABELS))


def _build_imputed_rows(
    warehouse: Warehouse, period: Period, cities: Sequence[str] | None
) -> DataFrame:
    if cities is None:
        cities_df = warehouse.read(STATIONS)
    else:
        cities_df = create_small_df(
            warehouse.spark, [(city,) for city in cities], "city string"
        )
    observed_df = filter_cities(warehouse.read(SILVER), cities).filter(~_is_imputed())
    return materialize(
        impute_missing_hours(observed_df, cities_df, period).withColumn(
            "is_imputed", F.lit(True)
        )
    )


def _build_report(features_df: DataFrame) -> DataFrame:
    return features_df.groupBy("city").agg(
        F.count_if(_has_lag_and_labels()).alias("saved"),
        F.count_if(~_has_lag_and_labels()).alias("skipped"),
    )


def impute(
    warehouse: Warehouse,
    end: datetime,
    days: int = BACKFILL_DAYS,
    cities: Sequence[str] | None = None,
) -> None:
    """Upsert a reading flagged ``is_imputed`` into Silver for each city's missing hours in the period."""
    upsert_with_surrogate_ids(
        warehouse.silver, _build_imputed_rows(warehouse, Period(end, days), cities)
    )


def preview_backfill(
    warehouse: Warehouse, end: datetime, days: int = BACKFILL_DAYS
) -> DataFrame:
    """Return the report that ``backfill`` would write for all cities, without modifying any table."""
    # Use the maximum id so a newly imputed reading takes precedence over one from an earlier backfill of that hour.
    imputed_df = _build_imputed_rows(warehouse, Period(end, days), None).select(
        F.lit(2**63 - 1), *KEY, "aqi"
    )
    return _build_report(
        with_features_and_labels(
            warehouse.read(SILVER).select("reading_id", *KEY, "aqi").union(imputed_df)
        )
    )


def backfill(
    warehouse: Warehouse,
    end: datetime,
    days: int = BACKFILL_DAYS,
    cities: Sequence[str] | None = None,
    zone: Zone = UTC_OFFSET,
) -> BackfillResult:
    """Impute missing hours in Silver, then upsert and return the resulting fully labelled Gold rows.

    ``cities`` defaults to every city with a station or a reading. Observed readings are never overwritten, and
    imputed values are based only on observed readings. Calendar features are computed in ``zone``.
    """
    impute(warehouse, end, days, cities)
    filled_df = filter_cities(warehouse.silver.read(), cities).select(
        *KEY, "aqi", _is_imputed()
    )
    features_df, metrics = materialize_with_metrics(
        with_features_and_labels(filled_df, zone),
        saved=F.count_if(_has_lag_and_labels()),
        skipped=F.count_if(~_has_lag_and_labels()),
    )
    labelled_df = features_df.filter(_has_lag_and_labels()).select(
        *GOLD_COLUMNS, "is_imputed"
    )
    run_concurrently(
        warehouse.spark,
        lambda: upsert_with_surrogate_ids(warehouse.gold, labelled_df),
        lambda: warehouse.table(BACKFILL_REPORT).overwrite(_build_report(features_df)),
    )
    return BackfillResult(labelled_df, **metrics)


def purge_imputed(warehouse: Warehouse) -> DataFrame:
    """Remove all imputed readings from Silver, and everything derived from them from Gold.

    Returns the ``purged`` count per city. Silver is updated last, so an interrupted run can be resumed from it.
    """
    silver_df = warehouse.silver.read()
    gold_table = warehouse.gold
    imputed_df = materialize(silver_df.filter(_is_imputed()).select(*KEY))
    upsert_with_surrogate_ids(
        gold_table,
        compute_gold_changes(
            gold_table, History.of(silver_df.filter(~_is_imputed())), imputed_df
        ),
        deleted=imputed_df,
    )
    warehouse.silver.delete_where(_is_imputed())
    return imputed_df.groupBy("city").agg(F.count("*").alias("purged"))
