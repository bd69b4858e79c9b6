"""Assign surrogate IDs to the rows of a layer."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from hazecast.operators.examples import time_order
from hazecast.sources.table import Table


def upsert_with_surrogate_ids(
    table: Table,
    df: DataFrame,
    version_cols: Sequence[str] = (),
    days: Collection[str] | None = None,
    deleted: DataFrame | None = None,
) -> None:
    """Upsert ``df``, keeping the IDs of existing keys and assigning higher IDs to new keys.

    ``df`` must be materialized and have one row per city and timestamp. Keys in ``deleted`` are removed in the same
    write.
    """
    table.upsert_in_order(df, time_order(), version_cols, days, deleted)
