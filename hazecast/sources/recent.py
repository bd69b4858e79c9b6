"""Cache each city's latest rows next to a table so that jobs needing only current data avoid a full scan.

Partition pruning does not help these jobs: with enough cities, nearly every date partition holds the last rows of some
city that stopped reporting. The cache instead stores the latest rows along with the source table's revision. Combining
them with the partitions that any job has changed since that revision gives the current latest rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators.keyed import get_latest_per_city
from hazecast.schema import KEY, TableSpec
from hazecast.sources.table import Table

_SOURCE_REVISION = "taken_from"


class RecentRowsCache:
    """Cache of the latest ``limit`` rows per city of a date-partitioned table. Allows many readers and one writer."""

    def __init__(self, table: Table, limit: int):
        self._table, self._limit = table, limit
        # The source revision is the cache's only partition value, so it is committed atomically with the rows.
        spec = TableSpec(
            f"newest_{limit}",
            f"{table.layout.schema}, {_SOURCE_REVISION} bigint",
            KEY,
            _SOURCE_REVISION,
        )
        self._copy = Table(
            table.spark, f"{table.path}_{spec.name}", spec, clock=table.clock
        )

    def read(self) -> DataFrame:
        """Return a subset of the table's current rows that includes each city's latest, without updating the cache.

        Falls back to the full table before the first refresh, or when a delete has made uncached rows the latest.
        """
        cached_revision = self._taken_from()
        if not cached_revision:
            return self._table.read()
        cached_df = self._copy.read().drop(_SOURCE_REVISION)
        changed = self._table.changed_since(cached_revision)
        if not changed:
            return cached_df
        df = cached_df.filter(~self._table.partition().isin(list(changed))).union(
            self._table.read(changed)
        )
        return self._table.read() if self._has_lost_rows(cached_df, df) else df

    def refresh(self) -> DataFrame:
        """Like ``read``, but also update the cache. A table that has never been written is not cached."""
        revision, df = self._table.revision(), self.read()
        # After a concurrent write to the table, the revision of these rows is unknown, so they cannot be cached.
        if revision == self._taken_from() or revision != self._table.revision():
            return df
        self._copy.overwrite(
            get_latest_per_city(df, self._limit).withColumn(
                _SOURCE_REVISION, F.lit(revision)
            )
        )
        return self._copy.read().drop(_SOURCE_REVISION)

    def _taken_from(self) -> int:
        return max(map(int, self._copy.changed_since(0)), default=0)

    def _has_lost_rows(self, before_df: DataFrame, after_df: DataFrame) -> bool:
        """Check whether any city that filled its cache limit now needs rows older than those cached."""

        def get_cutoff_timestamps(df: DataFrame, alias: str) -> DataFrame:
            latest_df = get_latest_per_city(df.select(*KEY), self._limit)
            return latest_df.filter(F.col("position") == self._limit).select(
                "city", F.col("ts").alias(alias)
            )

        joined_df = get_cutoff_timestamps(before_df, "was").join(
            get_cutoff_timestamps(after_df, "now"), "city", "left"
        )
        return not joined_df.filter("now IS NULL OR now < was").isEmpty()
