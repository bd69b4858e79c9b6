"""Streams whose state is the full history. It is too large for a state store, so it lives in date-partitioned tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazecast.functions.clock import local_date
from hazecast.jobs.cleanup import reclaim_space
from hazecast.jobs.ingest import clean_bronze, ingest
from hazecast.operators.examples import labelled
from hazecast.operators.frozen import MAX_REPEATS, is_frozen, update_run_positions
from hazecast.operators.labels import (
    MAX_LABEL_LOOKAHEAD,
    label_partition_key,
    with_labels,
)
from hazecast.schema import (
    BRONZE_QUARANTINE,
    CLEANING_COUNTS,
    FROZEN_FLAGS,
    KEY,
    LABEL_SOURCES,
    LABELLED_EXAMPLES,
    RUN_POSITIONS,
)
from hazecast.session import materialize
from hazecast.sources.day_index import DayIndex, collect_shards
from hazecast.sources.warehouse import Warehouse
from hazecast.streaming.runner import start


def ingest_continuously(
    warehouse: Warehouse,
    responses: DataFrame,
    interval: str | None = None,
    retention: timedelta | None = None,
) -> StreamingQuery:
    """Stream responses into Bronze, Silver and labelled Gold. Late or revised readings also update neighbouring rows.

    If ``retention`` is set, each batch first vacuums data that this stream wrote and replaced at least that long ago.
    """

    def process_batch(batch_df: DataFrame) -> None:
        if retention is not None:
            reclaim_space(warehouse, None, retention)
        ingest(warehouse, batch_df, relabel=True)

    return start(responses, warehouse, "ingest", process_batch, interval)


def clean_continuously(
    warehouse: Warehouse, bronze: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Clean Bronze documents into Silver, quarantine invalid ones, and maintain counts of both per city and day.

    Counts for the affected days are recomputed from the tables, so replaying a batch does not double count.
    """
    silver = warehouse.silver
    quarantine = warehouse.table(BRONZE_QUARANTINE)
    counts = warehouse.table(CLEANING_COUNTS)

    def process_batch(batch_df: DataFrame) -> None:
        clean_bronze(warehouse, batch_df)
        days = silver.partitions_of(batch_df)
        combined_df = silver.read(days).unionByName(
            quarantine.read(days), allowMissingColumns=True
        )
        totals_df = combined_df.groupBy(
            "city", local_date("ts").alias("reading_date")
        ).agg(
            F.count("aqi").alias("saved"),
            F.count("reason").alias("rejected"),
            F.max("aqi").alias("max_aqi"),
        )
        counts.replace_partitions(days, totals_df)

    return start(bronze, warehouse, "clean", process_batch, interval)


def flag_frozen_rows(
    warehouse: Warehouse,
    gold: DataFrame,
    max_repeats: int = MAX_REPEATS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of stuck-sensor rows. Flags are added and removed as late rows extend or split a run."""
    run_positions = warehouse.table(RUN_POSITIONS)
    flags = warehouse.table(FROZEN_FLAGS)

    def process_batch(batch_df: DataFrame) -> None:
        index = DayIndex(run_positions, collect_shards(batch_df))
        updated_df = update_run_positions(
            index.history(), batch_df.select("gold_id", *KEY, "aqi")
        )
        days = run_positions.partitions_of(updated_df)
        unchanged_flags_df = flags.read(days).join(updated_df, list(KEY), "left_anti")
        # Write flags first: once the run positions are committed, a replay of the batch finds nothing to update.
        flags.replace_partitions(
            days,
            unchanged_flags_df.unionByName(updated_df.filter(is_frozen(max_repeats))),
        )
        run_positions.upsert(updated_df, partitions=days)
        index.update(updated_df)

    return start(gold, warehouse, "frozen_flags", process_batch, interval)


def _expand_days(days: set[str], days_before: int, days_after: int) -> set[str]:
    ordinals = {
        date.fromisoformat(day).toordinal() + offset
        for day in days
        for offset in range(-days_before, days_after + 1)
    }
    return {
        date.fromordinal(ordinal).isoformat()
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def label_continuously(
    warehouse: Warehouse, silver: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of readings that have all three labels, updating them as corrections arrive.

    Each batch reads only the days within the label lookahead of its own, filtered to the label partition keys it has.
    """
    sources = warehouse.table(LABEL_SOURCES)
    examples = warehouse.table(LABELLED_EXAMPLES)
    lookahead_days = MAX_LABEL_LOOKAHEAD // timedelta(days=1) + 1

    def process_batch(batch_df: DataFrame) -> None:
        sources.upsert(batch_df, newest_by=["reading_id"])
        affected_days = _expand_days(sources.partitions_of(batch_df), lookahead_days, 0)
        affected_keys_df = batch_df.select(
            "city", label_partition_key().alias("grid")
        ).distinct()
        candidates_df = sources.read(
            _expand_days(affected_days, 0, lookahead_days)
        ).withColumn("grid", label_partition_key())
        labelled_df = labelled(
            with_labels(
                candidates_df.join(affected_keys_df, ["city", "grid"], "left_semi")
            )
        )
        examples.upsert(
            materialize(
                labelled_df.filter(local_date("ts").cast("string").isin(affected_days))
            )
        )

    return start(silver, warehouse, "labels", process_batch, interval)
