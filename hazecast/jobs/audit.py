"""Reconciliation of readings across the Bronze, Silver and Gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import local_date
from hazecast.operators.cleaning import clean_documents, is_clean
from hazecast.operators.readings import arrival
from hazecast.schema import AUDIT_FINDINGS, BRONZE, GOLD, KEY, POLLUTANTS, SILVER
from hazecast.session import materialize, repartition_if_small
from hazecast.sources.warehouse import Warehouse

DISCREPANCY_TYPES = (
    "silver_repeats",
    "silver_missing",
    "silver_differs",
    "silver_orphans",
    "gold_missing",
    "gold_differs",
    "gold_orphans",
)
_VALUE_COLUMNS = ("aqi", *POLLUTANTS)


def reconcile_layers(
    bronze_df: DataFrame, silver_df: DataFrame, gold_df: DataFrame
) -> DataFrame:
    """Return one row per (city, ts) key in any layer, with counts for each layer and each of ``DISCREPANCY_TYPES``.

    The layers are unioned and aggregated rather than joined, so heavily duplicated keys are combined before the shuffle.
    """
    bronze_cols = [F.col(name).alias(f"bronze_{name}") for name in _VALUE_COLUMNS]
    combined_df = (
        clean_documents(bronze_df)
        .select(*KEY, is_clean().alias("is_clean"), *bronze_cols)
        .unionByName(
            silver_df.select(*KEY, arrival().alias("arrival"), *_VALUE_COLUMNS),
            allowMissingColumns=True,
        )
        .unionByName(
            gold_df.select(*KEY, F.col("aqi").alias("gold_aqi")),
            allowMissingColumns=True,
        )
    )
    per_key_df = combined_df.groupBy(*KEY).agg(
        F.count("arrival").alias("silver_rows"),
        *[F.max_by(name, "arrival").alias(name) for name in _VALUE_COLUMNS],
        *[
            F.max(name).alias(name)
            for name in (
                "is_clean",
                "gold_aqi",
                *(f"bronze_{name}" for name in _VALUE_COLUMNS),
            )
        ],
    )
    in_bronze = F.col("is_clean").isNotNull()
    in_gold = F.col("gold_aqi").isNotNull()
    in_silver = F.col("silver_rows") > 0
    values_differ = F.array(*_VALUE_COLUMNS) != F.array(
        *[f"bronze_{name}" for name in _VALUE_COLUMNS]
    )
    counts = {
        "bronze_keys": in_bronze,
        "silver_keys": in_silver,
        "gold_keys": in_gold,
        "silver_repeats": F.when(in_silver, F.col("silver_rows") - 1),
        "rejected": ~F.col("is_clean"),
        "silver_missing": F.col("is_clean") & ~in_silver,
        "silver_differs": F.col("is_clean") & in_silver & values_differ,
        "silver_orphans": in_silver & ~in_bronze,
        "gold_missing": in_silver & ~in_gold,
        "gold_differs": F.col("gold_aqi") != F.col("aqi"),
        "gold_orphans": in_gold & ~in_silver,
    }
    return per_key_df.select(
        *KEY,
        *[
            F.zeroifnull(count.cast("long")).alias(name)
            for name, count in counts.items()
        ],
    )


def audit_layers(warehouse: Warehouse) -> DataFrame:
    """Record duplicate, missing, orphaned and mismatched keys, and return counts per city and day.

    The layers themselves are not modified.
    """
    reconciled_df = materialize(
        reconcile_layers(
            repartition_if_small(warehouse.read(BRONZE)),
            warehouse.read(SILVER),
            warehouse.read(GOLD),
        )
    )
    findings = F.array_compact(
        F.array(*[F.when(F.col(name) > 0, name) for name in DISCREPANCY_TYPES])
    ).alias("findings")
    warehouse.table(AUDIT_FINDINGS).overwrite(
        reconciled_df.select(*KEY, findings).filter(F.size("findings") > 0)
    )
    by_city_day = reconciled_df.groupBy("city", local_date("ts").alias("reading_date"))
    return by_city_day.agg(
        *[F.sum(name).alias(name) for name in reconciled_df.columns if name not in KEY]
    )
