"""Labels: the AQI that a city reported one, two and three days after a reading.

A label comes from the reading exactly 30 minutes before the target time, falling back to exactly the target time and
then to exactly 30 minutes after. One reading can therefore label another only if they are a multiple of 30 minutes
apart. Partitioning by city and time modulo 30 minutes gives at most 48 rows per partition per day, however often a
city reports, and one window finds all labels without a join. ``labels_at_leads`` supports arbitrary lead times and
offsets, but requires a join.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.clock import (
    DAY,
    MINUTE,
    elapsed_micros,
    to_micros,
    micros_into_period,
    shift_timestamp,
    whole,
)
from hazecast.operators.readings import arrival
from hazecast.schema import HORIZONS, KEY, LABELS

LABEL_TOLERANCE = 30 * MINUTE
# Maximum time between a reading and the reading that supplies its last label.
MAX_LABEL_LOOKAHEAD = max(HORIZONS) * DAY + LABEL_TOLERANCE


def label_partition_key() -> Column:
    """Return the partition key that a city's readings must share to label each other."""
    return micros_into_period("ts", LABEL_TOLERANCE)


def _with_lead_values(
    readings: DataFrame, value: Column, output_cols: tuple[str, ...]
) -> DataFrame:
    """Add one column per horizon with ``value`` from the reading that supplies that horizon's label."""
    label_window = Window.partitionBy("city", "_grid").orderBy("_micros")
    lead_values = {
        name: F.first(value).over(
            label_window.rangeBetween(
                to_micros(horizon * DAY - LABEL_TOLERANCE),
                to_micros(horizon * DAY + LABEL_TOLERANCE),
            )
        )
        for horizon, name in zip(HORIZONS, output_cols, strict=True)
    }
    keyed_df = readings.withColumns(
        {"_grid": label_partition_key(), "_micros": F.unix_micros("ts")}
    )
    return keyed_df.withColumns(lead_values).drop("_grid", "_micros")


def with_labels(readings: DataFrame) -> DataFrame:
    """Add the three labels to readings that are unique on city and time."""
    return _with_lead_values(readings, F.col("aqi").cast("double"), LABELS)


def label_sources(readings: DataFrame) -> DataFrame:
    """Return one row per reading and horizon, with the label and its source reading's offset from the target time."""
    sources_df = _with_lead_values(
        readings.select(*KEY, "aqi"), F.struct("ts", "aqi"), LABELS
    )
    exploded_df = sources_df.select(
        *KEY, F.posexplode(F.array(*LABELS)).alias("index", "source")
    )
    horizon = F.col("index") + 1
    return exploded_df.select(
        *KEY,
        horizon.alias("horizon"),
        F.col("source.aqi").cast("double").alias("label"),
        whole(elapsed_micros("ts", "source.ts") - horizon * to_micros(DAY), MINUTE)
        .cast("int")
        .alias("offset_minutes"),
    )


def distinct_minutes(durations: Sequence[timedelta]) -> list[int]:
    """Convert durations to minutes and deduplicate them, preserving order."""
    if not durations or any(duration % MINUTE for duration in durations):
        raise ValueError("Expected one or more durations of whole minutes.")
    return list(dict.fromkeys(duration // MINUTE for duration in durations))


def labels_at_leads(
    readings: DataFrame, leads: Sequence[timedelta], offsets: Sequence[timedelta]
) -> DataFrame:
    """Return one row per reading and ``lead_minutes``, with ``label`` and ``offset_minutes``.

    ``readings`` must be unique on city and time. The label is the city's AQI at exactly the reading's time plus the
    lead plus an offset. ``offsets`` are tried in the order given, not by magnitude, and the first match is used. If
    none matches, both columns are null.

    Each reading is exploded into the target times it could label, and the best candidate per target is joined to the
    requested targets. The row count therefore scales with the number of leads plus offsets, not their product, and a
    high-volume city does not skew the join key.
    """
    lead_minutes = distinct_minutes(leads)
    offset_minutes = distinct_minutes(offsets)
    if min(lead_minutes) + min(offset_minutes) <= 0:
        raise ValueError(
            "Every lead plus every offset must lie in the future, or a label would be known already."
        )
    candidate_targets = F.posexplode(
        F.array(
            *[shift_timestamp("ts", -minutes * MINUTE) for minutes in offset_minutes]
        )
    ).alias("rank", "_target")
    candidates_by_target = readings.select("city", "aqi", candidate_targets).groupBy(
        "city", "_target"
    )
    best_matches = candidates_by_target.agg(
        F.min_by("aqi", "rank").cast("double").alias("label"),
        F.lit(offset_minutes)[F.min("rank")].alias("offset_minutes"),
    )
    requested_targets = [
        F.struct(
            F.lit(minutes).alias("lead_minutes"),
            shift_timestamp("ts", minutes * MINUTE).alias("_target"),
        )
        for minutes in lead_minutes
    ]
    return (
        readings.select("*", F.inline(F.array(*requested_targets)))
        .join(best_matches, ["city", "_target"], "left")
        .drop("_target")
    )


def fill_matured_labels(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Backfill missing labels from the available readings and return the Gold rows that gained at least one.

    Silver AQI values take precedence over Gold. Existing labels are never overwritten.
    """
    gold_cols = ("gold_id", *LABELS)
    combined_df = gold.select(
        *KEY, F.col("aqi").alias("gold_aqi"), *gold_cols
    ).unionByName(
        silver.select(*KEY, "aqi", arrival().alias("arrival")), allowMissingColumns=True
    )
    readings = combined_df.groupBy(*KEY).agg(
        F.coalesce(F.max_by("aqi", "arrival"), F.max("gold_aqi")).alias("aqi"),
        *[F.max(name).alias(name) for name in gold_cols],
    )
    labelled_df = _with_lead_values(
        readings, F.col("aqi").cast("double"), tuple(f"found_{name}" for name in LABELS)
    )
    labels_added = sum(
        (F.col(name).isNull() & F.col(f"found_{name}").isNotNull()).cast("int")
        for name in LABELS
    )
    return labelled_df.filter(F.col("gold_id").isNotNull() & (labels_added > 0)).select(
        "gold_id",
        *KEY,
        *[F.coalesce(name, f"found_{name}").alias(name) for name in LABELS],
        labels_added.alias("labels_added"),
    )
