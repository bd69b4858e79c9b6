"""Scheduled ingestion with per-run metrics. Runs share only persisted state, so each can start in a new process."""

import logging
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.jobs.cleanup import list_expired_data
from hazecast.jobs.ingest import ingest
from hazecast.schema import INGEST_RUNS, LAYERS, RESPONSE_QUARANTINE
from hazecast.session import create_small_df
from hazecast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETENTION = timedelta(days=7)


def _build_run_metrics(warehouse: Warehouse) -> list[tuple]:
    """Build this run's ``INGEST_RUNS`` rows from the counts recorded by its writes."""
    quarantined = Counter(
        warehouse.table(RESPONSE_QUARANTINE).counts_at(warehouse.clock)
    )
    metrics = []
    for layer, layout in LAYERS.items():
        table = warehouse.table(layout)
        written = Counter(table.counts_at(warehouse.clock))
        skipped = (
            quarantined["refused"]
            if layer == "bronze"
            else quarantined["inserted"] + quarantined["replaced"]
        )
        metrics.append(
            (
                warehouse.clock,
                layer,
                written["inserted"],
                written["replaced"],
                skipped,
                table.key_count(),
            )
        )
    return metrics


def run_ingest(
    warehouse: Warehouse,
    responses: DataFrame,
    now: datetime | None = None,
    cities: Sequence[str] | None = None,
    relabel: bool = False,
) -> DataFrame:
    """Run ``ingest`` with the run timestamp ``now``, append its metrics to the run history and return them.

    For each layer, ``inserted`` and ``replaced`` count the distinct new and existing keys written, ``skipped`` counts
    the distinct responses that do not qualify for the layer, and ``live_keys`` is the key count after the run. Data
    that the run replaces is stamped with the run timestamp.

    The timestamp identifies the run, and a run that is already recorded is skipped. Retrying an interrupted run
    completes it and records the same metrics as an uninterrupted one, since each write stores its counts with its rows.
    """
    warehouse = warehouse.at(warehouse.at(now).clock.astimezone(UTC))
    runs_table = warehouse.table(INGEST_RUNS)
    days = [warehouse.clock.date().isoformat()]
    recorded_df = runs_table.read(days).filter(
        F.col("run_at") == F.lit(warehouse.clock)
    )
    if not recorded_df.isEmpty():
        log.warning(
            "The run of %s is recorded already, so nothing is ingested.",
            warehouse.clock,
        )
        return recorded_df
    ingest(warehouse, responses, cities, relabel)
    metrics_df = create_small_df(
        warehouse.spark, _build_run_metrics(warehouse), INGEST_RUNS.schema
    )
    runs_table.append_new(metrics_df, days)
    return metrics_df


def get_run_history(
    warehouse: Warehouse, now: datetime | None = None, retention: timedelta = RETENTION
) -> DataFrame:
    """Return all recorded runs with their ``expired_bytes`` per layer (see ``list_expired_data``).

    A write supersedes every day partition it touches, even if it only inserts. ``is_expired`` indicates whether the
    expired bytes contain rows that the run actually replaced.
    """
    layer_by_table = F.map_from_arrays(
        F.lit([layout.name for layout in LAYERS.values()]), F.lit(list(LAYERS))
    )
    expired_df = list_expired_data(warehouse, list(LAYERS.values()), retention, now)
    per_run = expired_df.groupBy(
        F.col("replaced_at").alias("run_at"),
        layer_by_table[F.col("table")].alias("layer"),
    )
    sizes_df = per_run.agg(F.sum("bytes").alias("expired_bytes"))
    runs_df = (
        warehouse.read(INGEST_RUNS)
        .join(sizes_df, ["run_at", "layer"], "left")
        .fillna({"expired_bytes": 0})
    )
    return runs_df.withColumn(
        "is_expired", (F.col("replaced") > 0) & (F.col("expired_bytes") > 0)
    )
