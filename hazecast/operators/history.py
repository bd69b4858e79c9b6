"""Find the days of a layer affected by a change, so incremental jobs scale with batch size rather than history.

A city's previous or next reading may be arbitrarily far away. An index of the days on which each city has rows lets a
job read only the few days it needs.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazecast.functions.clock import local_date
from hazecast.operators.keyed import LookupTable


def city_days(df: DataFrame) -> DataFrame:
    """Return one row per ``city`` and UTC day with data, holding that day in a single-element ``days`` array.

    Deduplicate here with a hash aggregate, because collecting lists for many cities makes Spark sort all its input.
    """
    return (
        df.select("city", local_date("ts").alias("day"))
        .distinct()
        .select("city", F.array("day").alias("days"))
    )


def merge_day_lists(column: str = "days") -> Column:
    """Aggregate a group's day arrays into one array of distinct days in ascending order."""
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column)))).alias(
        column
    )


def day_window() -> WindowSpec:
    """Return a per-city window over the output of ``History.days_around``.

    Row frames count days that have or had readings; range frames count calendar days.
    """
    return Window.partitionBy("city").orderBy("day_number")


def any_within_days(flag_col: str, days_before: int, days_after: int) -> Column:
    """Return whether ``flag_col`` is true for the city within the given calendar days before or after this row."""
    return F.max(flag_col).over(day_window().rangeBetween(-days_before, days_after))


class History(NamedTuple):
    """A layer indexed by day.

    ``days`` holds one or more arrays per ``city`` of the days on which it has rows, and ``read`` loads the given days.
    """

    days: DataFrame
    read: Callable[[Collection[str]], DataFrame]

    @classmethod
    def of(cls, df: DataFrame) -> "History":
        """Build a history from rows that are not partitioned by day. Requires a full scan."""
        return cls(
            city_days(df),
            lambda days: df.filter(local_date("ts").cast("string").isin(list(days))),
        )

    def days_around(self, changed_df: DataFrame, margin: int) -> DataFrame:
        """Return one row per day for each city in ``changed_df``, with an ``is_changed`` flag.

        Only the nearest ``margin`` days with data before a city's first change and after its last are included.
        """
        changed_days = city_days(changed_df).withColumn("changed", F.col("days"))
        all_days = self.days.unionByName(changed_days, allowMissingColumns=True)
        changed_cities = (
            all_days.groupBy("city")
            .agg(merge_day_lists(), merge_day_lists("changed"))
            .filter(F.size("changed") > 0)
        )
        start_index = F.greatest(
            F.array_position("days", F.array_min("changed")) - margin, F.lit(1)
        )
        end_index = F.array_position("days", F.array_max("changed")) + margin
        days = changed_cities.select(
            "city",
            "changed",
            F.explode(F.slice("days", start_index, end_index - start_index + 1)).alias(
                "day"
            ),
        )
        is_changed = F.array_contains("changed", F.col("day")).alias("is_changed")
        return days.select(
            "city", "day", F.unix_date("day").alias("day_number"), is_changed
        )

    def rows_of(self, selected_days: DataFrame, *flag_cols: str) -> DataFrame:
        """Read the rows for the cities and days in ``selected_days``, adding each day's ``flag_cols``."""
        flags_by_day = F.map_from_entries(
            F.collect_list(F.struct("day", F.struct(*flag_cols)))
        ).alias("_days")
        city_lookup = LookupTable(selected_days.groupBy("city").agg(flags_by_day))
        iso_dates = [
            day.isoformat()
            for [day] in city_lookup.rows.select(F.explode(F.map_keys("_days")))
            .distinct()
            .collect()
        ]
        df = self.read(iso_dates)
        flagged_df = city_lookup.join_to(df, "city").withColumn(
            "_flags", F.try_element_at("_days", local_date("ts"))
        )
        return flagged_df.filter(F.col("_flags").isNotNull()).select(
            *df.columns, "_flags.*"
        )
