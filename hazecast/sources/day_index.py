"""An index of the date partitions that contain each city's rows, used for partition pruning when filtering by city.

The index has one row per city and is sharded by a hash of the city. A job reads only the shards for its cities and
writes only those in which a city has a new date. The index records the table revision it covers. Partitions changed
since then, by an interrupted job or one that does not maintain the index, are read from the table itself, so a stale
index affects performance but never correctness.
"""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.operators.history import History, merge_day_lists, city_days
from hazecast.operators.keyed import get_latest_per_city, filter_cities
from hazecast.schema import TableSpec
from hazecast.session import materialize_with_metrics, create_small_df
from hazecast.sources import folders
from hazecast.sources.table import Table

NUM_SHARDS = 16
_INDEX_SPEC = TableSpec(
    "city_days", "city string, days array<date>, shard string", ("city",), "shard"
)


def city_shard() -> Column:
    return F.pmod(F.xxhash64("city"), F.lit(NUM_SHARDS)).cast("string")


def collect_shards(df: DataFrame) -> list[str]:
    return [shard for [shard] in df.select(city_shard()).distinct().collect()]


class DayIndex:
    """Index of a date-partitioned table, scoped to the cities in the given ``shards``."""

    def __init__(self, table: Table, shards: Collection[str]):
        self._table = table
        self._shards = shards
        self._opened_at = table.revision()
        self.entries = Table(
            table.spark,
            f"{table.path}_{_INDEX_SPEC.name}",
            _INDEX_SPEC,
            clock=table.clock,
        )

    def history(self) -> History:
        """Return the table's ``History`` with dates for these shards' cities and possibly others. Writes nothing."""
        if not self._table.exists():
            return History.of(self._table.read())
        return History(self._days(self._shards), self._table.read)

    def possible_days(self, cities: Sequence[str]) -> dict[str, list[str]]:
        """Return the indexed dates plus all unindexed dates for each of a small set of cities, newest first."""
        index_df = filter_cities(self.entries.read(self._shards), cities).selectExpr(
            "city", "CAST(days AS array<string>)"
        )
        indexed_days = dict(index_df.collect())
        unindexed_days = self._table.changed_since(self._covered())
        return {
            city: sorted(unindexed_days.union(indexed_days.get(city, ())), reverse=True)
            for city in cities
        }

    def update(self, upserted_df: DataFrame) -> None:
        """Update the index to the table's current revision.

        Upserting ``upserted_df`` must be the only change made to the table since this index was opened.
        """
        revision = self._table.revision()
        indexed_revision = self._covered()
        if indexed_revision == revision:
            return
        if indexed_revision and indexed_revision == self._opened_at:
            self._add(upserted_df)
        else:
            index_df = (
                self._days(None)
                .groupBy("city")
                .agg(merge_day_lists())
                .filter(F.size("days") > 0)
            )
            self.entries.overwrite(index_df.withColumn("shard", city_shard()))
        folders.publish_text(self._table.spark, self._mark(revision), "")

    def _add(self, df: DataFrame) -> None:
        index_df = self.entries.read(self._shards).select(
            "city", "days", F.size("days").alias("listed")
        )
        combined_df = index_df.unionByName(city_days(df).withColumn("listed", F.lit(0)))
        changed_df = (
            combined_df.groupBy("city")
            .agg(merge_day_lists(), F.max("listed").alias("listed"))
            .filter("size(days) > listed")
        )
        updates_df, metrics = materialize_with_metrics(
            changed_df.withColumn("shard", city_shard()), shards=F.collect_set("shard")
        )
        self.entries.upsert(updates_df, partitions=metrics["shards"])

    def _days(self, shards: Collection[str] | None) -> DataFrame:
        unindexed_days = sorted(self._table.changed_since(self._covered()))
        unchanged_days = F.array_except(
            "days", F.lit(unindexed_days).cast("array<date>")
        ).alias("days")
        return (
            self.entries.read(shards)
            .select("city", unchanged_days)
            .union(city_days(self._table.read(unindexed_days)))
        )

    def _mark(self, revision: int) -> str:
        return f"{self.entries.path}/covers/{revision:08d}"

    def _covered(self) -> int:
        revisions_desc = (
            range(self._table.revision(), 0, -1) if self.entries.exists() else ()
        )
        return next(
            (
                revision
                for revision in revisions_desc
                if folders.exists(self._table.spark, self._mark(revision))
            ),
            0,
        )


def _find_latest_days(table: Table, cities: Sequence[str], limit: int) -> set[str]:
    """Return the date partitions that contain each city's latest ``limit`` rows.

    Scans from newest to oldest, doubling a city's batch size whenever a batch of dates has no rows for it.
    """
    shards = collect_shards(
        create_small_df(table.spark, [(city,) for city in cities], "city string")
    )
    pending_days = DayIndex(table, shards).possible_days(cities)
    batch_sizes = dict.fromkeys(cities, 1)
    row_counts, required_days = Counter(), set()
    while batches := {
        city: days[: batch_sizes[city]]
        for city, days in pending_days.items()
        if days and row_counts[city] < limit
    }:
        batch_df = filter_cities(
            table.read(set().union(*batches.values())), list(batches)
        )
        daily_counts = {
            (city, day): count
            for city, day, count in batch_df.groupBy("city", table.partition())
            .count()
            .collect()
        }
        for city, days in batches.items():
            pending_days[city], batch_sizes[city] = (
                pending_days[city][len(days) :],
                2 * batch_sizes[city],
            )
            for day in days:
                if (city, day) in daily_counts and row_counts[city] < limit:
                    required_days.add(day)
                    row_counts[city], batch_sizes[city] = (
                        row_counts[city] + daily_counts[city, day],
                        1,
                    )
    return required_days


def read_latest_rows(table: Table, cities: Sequence[str], limit: int) -> DataFrame:
    """Apply ``get_latest_per_city`` to a small set of cities, reading only the partitions that contain those rows.

    A table that has never been written has no date partitions, so it is scanned with a city filter instead.
    """
    days = _find_latest_days(table, cities, limit) if table.exists() else None
    return get_latest_per_city(filter_cities(table.read(days), cities), limit)
