"""Deduplication and join operators that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.operators.slices import (
    SLICE_COLUMN,
    Slices,
    max_of,
    with_preceding_aggregates,
)
from hazecast.session import materialize_with_metrics

# Broadcast threshold for lookup tables, in bytes of serialized JSON.
BROADCAST_BYTES_SETTING = "spark.hazecast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: str,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in key and name not in extra_aggs
    ]
    extra_exprs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    if len(order_by) == 1:
        # Plain columns allow a hash aggregate; structs would force a sort aggregate.
        grouped = rows.withColumn(
            "_order",
            F.col(order_by[0]) if isinstance(order_by[0], str) else order_by[0],
        ).groupBy(*key)
        deduplicated_df = grouped.agg(
            *[
                F.expr(f"{agg_func}(`{name}`, _order) AS `{name}`")
                for name in value_cols
            ],
            *extra_exprs,
        )
    else:
        selected_row = F.call_function(
            agg_func, F.struct(*value_cols), F.struct(*order_by)
        ).alias("_row")
        deduplicated_df = (
            rows.groupBy(*key)
            .agg(selected_row, *extra_exprs)
            .select(*key, "_row.*", *extra_aggs)
        )
    return deduplicated_df.select(*dict.fromkeys([*rows.columns, *extra_aggs]))


def keep_last(
    rows: DataFrame, key: Sequence[str], *order_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus any extra aggregates.

    Partial aggregation removes duplicates before the shuffle.
    """
    return _deduplicate_by_key(rows, key, order_by, "max_by", extra_aggs)


def keep_first(
    rows: DataFrame, key: Sequence[str], *order_by: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any extra aggregates.

    Partial aggregation removes duplicates before the shuffle.
    """
    return _deduplicate_by_key(rows, key, order_by, "min_by", extra_aggs)


def get_latest_per_city(rows: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows per city, ranked by ``position`` with 1 as the latest.

    Spark applies the window group limit in each task before the shuffle, so even a skewed city shuffles few rows.
    """
    position = F.row_number().over(Window.partitionBy("city").orderBy(F.desc("ts")))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def filter_cities(rows: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    """Filter to the given cities, or return all rows if ``cities`` is None."""
    return rows if cities is None else rows.filter(F.col("city").isin(list(cities)))


class LookupTable:
    """A table with few ``rows`` per key, materialized once and sized in the same pass."""

    def __init__(self, rows: DataFrame):
        size_bytes = F.zeroifnull(
            F.sum(F.octet_length(F.to_json(F.struct(*rows.columns))))
        )
        self.rows, metrics = materialize_with_metrics(rows, size=size_bytes)
        broadcast_threshold = int(
            rows.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        self._is_small = metrics["size"] <= broadcast_threshold

    def join_to(self, rows: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join this lookup to a table with any number of rows per ``key``; ``how`` is an inner or left join type.

        A small lookup is broadcast. Otherwise each skewed key is salted across as many slices as it needs, and only
        the lookup rows for those keys are replicated.
        """
        if self._is_small:
            return rows.join(F.broadcast(self.rows), key, how)
        salt_slices = Slices(key, [F.xxhash64(*rows.columns)], measured=rows)
        join_keys = [key, SLICE_COLUMN] if salt_slices.is_split else [key]
        return (
            salt_slices.assign(rows)
            .join(salt_slices.replicate(self.rows).hint("merge"), join_keys, how)
            .drop(SLICE_COLUMN)
        )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    return LookupTable(lookup).join_to(rows, key, how)


def join_by_city(rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    return join_lookup(rows, lookup, "city", how)


def join_as_of(
    left_df: DataFrame,
    as_of_col: str,
    tiebreaker: Column,
    history_df: DataFrame,
    key: str | None,
) -> DataFrame:
    """Add ``match`` to each left row: its key's ``history_df`` row with the latest ``ts`` at or before ``as_of_col``.

    Both sides are unioned and sorted by time, which avoids generating the row pairs of a range join. ``tiebreaker``
    lets many left rows with the same timestamp spread across several slices.
    """
    key_cols = [key] if key else []
    value_cols = [name for name in history_df.columns if name not in (key, "ts")]
    right_df = history_df.select(
        *key_cols,
        F.col("ts").alias(as_of_col),
        F.struct("ts", *value_cols).alias("_known"),
    )
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    order_by = [
        F.unix_micros(as_of_col),
        F.col("_known").isNull().cast("int"),
        tiebreaker,
    ]
    matched_df = with_preceding_aggregates(
        combined_df, key, order_by, match=max_of(F.col("_known"))
    )
    return matched_df.filter(F.col("_known").isNull()).select(*left_df.columns, "match")


def with_merge_action(
    merged_df: DataFrame,
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
) -> DataFrame:
    """Add an ``action`` column marking each row of an upsert result as "inserted", "replaced" or "kept"."""
    key = list(key)
    existing_keys = existing_df.select(*key, F.lit("replaced").alias("action"))
    batch_actions = (
        batch_df.select(*key)
        .join(existing_keys, key, "left")
        .fillna({"action": "inserted"})
    )
    return (
        merged_df.join(batch_actions, key, "left")
        .select(*merged_df.columns, "action")
        .fillna({"action": "kept"})
    )
