"""Skew-tolerant ordered processing of groups of any size.

A window partitioned by city sends each city to a single task, regardless of its row count. ``apply_ordered`` first
estimates group sizes from a bounded sample. Groups that fit in a task are shuffled once and processed whole. Larger
groups are split into contiguous slices at sampled cut points, like Spark's range partitioner. Windows then run per
slice, and one summary row per slice carries state across slice boundaries. Sampling affects only the cut points,
never the results.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from hazecast.functions.columns import with_count_at_most

SLICE_COLUMN = "_slice"
# Spark config key that overrides the number of rows per slice.
SLICE_ROWS_SETTING = "spark.hazecast.sliceRows"

SLICES_PER_CORE = 8
TASKS_PER_CORE = 2
MIN_SLICE_ROWS = 20_000
MAX_SLICE_ROWS = 2_000_000
# Slices grow to stay within this limit, which bounds the sample, the cut points and every broadcast in this module.
MAX_CUT_POINTS = 50_000
SAMPLES_PER_SLICE = 16
# Approximate maximum number of rows one task sorts and aggregates, unless a single group or slice is larger.
TASK_ROWS = 250_000


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be computed separately and then merged."""

    aggregate: Callable[[Column], Column]
    value: Column
    combine: Callable[[Column, Column], Column]


def row_count() -> MergeableAggregate:
    return MergeableAggregate(
        F.sum, F.lit(1), lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_of(value: Column) -> MergeableAggregate:
    return MergeableAggregate(F.max, value, F.greatest)


def _target_slice_rows(rows: DataFrame, total: int) -> int:
    spark = rows.sparkSession
    configured_rows = spark.conf.get(SLICE_ROWS_SETTING, None)
    rows_per_slice = total // (SLICES_PER_CORE * spark.sparkContext.defaultParallelism)
    target_rows = (
        int(configured_rows)
        if configured_rows
        else min(max(rows_per_slice, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
    )
    return max(target_rows, total // MAX_CUT_POINTS, 1)


def task_rows(rows: DataFrame, total: int) -> int:
    """Return the slice size to use when each slice gets its own task, and therefore its own output files."""
    rows_per_task = total // (
        TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
    return max(
        min(max(rows_per_task, MIN_SLICE_ROWS), TASK_ROWS), total // MAX_CUT_POINTS
    )


def _compute_cut_points(
    rows: DataFrame, total: int, slice_rows: int, keys: list[str], sort_key: Column
) -> list[Row]:
    """Sample and collect the sorted cut points (``cuts``) of every group larger than one slice."""
    if total <= slice_rows:
        return []
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    sample_df = rows.select(*keys, sort_key.alias("place")).sample(
        stride / slice_rows, seed=0
    )
    cut_points = F.filter(
        F.sort_array(F.collect_list("place")),
        lambda _, index: (index > 0) & (index % stride == 0),
    )
    return (
        sample_df.groupBy(*keys)
        .agg(cut_points.alias("cuts"))
        .filter(F.size("cuts") > 0)
        .collect()
    )


class Slices:
    """A range partitioning by ``order`` of the oversized ``key`` groups, or of the whole DataFrame if there is no key.

    ``order`` must contain integer or string expressions. Cut points are sampled from ``measured``; if it is omitted,
    nothing is split. ``size`` takes that DataFrame and its row count and returns the target rows per slice.
    """

    def __init__(
        self,
        key: str | None,
        order: Sequence[Column],
        measured: DataFrame | None = None,
        size: Callable[[DataFrame, int], int] = _target_slice_rows,
    ):
        self.keys = [key] if key else []
        self.order = list(order)
        self.place = F.struct(
            *[sort_col.alias(f"part_{index}") for index, sort_col in enumerate(order)]
        )

        self.measured_rows = total = 0 if measured is None else measured.count()
        groups = (
            []
            if measured is None
            else _compute_cut_points(
                measured, total, size(measured, total), self.keys, self.place
            )
        )
        self.is_split = bool(groups)
        self.split_groups = [group[key] for group in groups] if key else []
        # Flatten all cut points into one sorted list, identifying each group by the offset of its first cut point.
        offsets = [0, *accumulate(len(group.cuts) for group in groups)][:-1]
        self._cuts = [
            {"_first_cut": offset, "place": cut_point.asDict()}
            for offset, group in zip(offsets, groups, strict=True)
            for cut_point in group.cuts
        ]
        if self.split_groups:
            group_lookup = {
                key: self.split_groups,
                "_first_cut": pa.array(offsets, pa.int32()),
                "_cuts": pa.array([len(group.cuts) for group in groups], pa.int32()),
            }
            self._directory = F.broadcast(
                measured.sparkSession.createDataFrame(pa.table(group_lookup))
            )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice id, which increases with ``order`` within its group."""
        if self.split_groups:
            offset_df = rows.join(self._directory, self.keys, "left")
        elif self.keys:
            return rows.withColumn(SLICE_COLUMN, F.lit(0))
        else:
            offset_df = rows.withColumn("_first_cut", F.lit(0))
        bucketed_df = with_count_at_most(
            offset_df,
            "_passed",
            self._cuts,
            F.struct("_first_cut", self.place.alias("place")),
        )
        return bucketed_df.select(
            *rows.columns,
            F.zeroifnull(F.col("_passed") - F.col("_first_cut")).alias(SLICE_COLUMN),
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its group."""
        if not self.is_split:
            return rows.withColumn(SLICE_COLUMN, F.lit(0))
        slice_ids = F.explode(F.sequence(F.lit(0), F.zeroifnull("_cuts")))
        return rows.join(self._directory, self.keys, "left").select(
            *rows.columns, slice_ids.alias(SLICE_COLUMN)
        )

    def distribute(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition split data into as many partitions as slices, ignoring the session's shuffle partition count."""
        return (
            sliced_df.repartition(len(self._cuts) + 1, *self.keys, SLICE_COLUMN)
            if self.is_split
            else sliced_df
        )

    def one_per_task(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition so that each slice's id is its partition id. Only valid without a key."""
        return sliced_df.repartitionById(len(self._cuts) + 1, SLICE_COLUMN)

    def may_hold(self, slice_id: int) -> Column:
        """Return a cheap range predicate that matches all rows of a slice and few others. Only valid without a key."""
        first_key = self.order[0]
        bounds = [cut_point["place"]["part_0"] for cut_point in self._cuts]
        meets_lower_bound = (
            first_key >= bounds[slice_id - 1] if slice_id else F.lit(True)
        )
        return (
            meets_lower_bound & (first_key <= bounds[slice_id])
            if slice_id < len(bounds)
            else meets_lower_bound
        )

    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def preceding(
        self,
        sliced_df: DataFrame,
        is_distributed: bool = False,
        **aggregates: MergeableAggregate,
    ) -> DataFrame:
        """Add running aggregates over all preceding rows in the group, across slices and excluding the current row."""
        carry_values = dict.fromkeys(aggregates, F.lit(None))
        rows = sliced_df if is_distributed else self.distribute(sliced_df)
        if self.is_split:
            rows = rows.join(
                F.broadcast(self._carries(sliced_df, aggregates)),
                [*self.keys, SLICE_COLUMN],
                "left",
            )
            carry_values = {name: F.col(f"_carried_{name}") for name in aggregates}
        preceding_window = self.window().rowsBetween(Window.unboundedPreceding, -1)
        return rows.select(
            *sliced_df.columns,
            *[
                agg.combine(
                    carry_values[name], agg.aggregate(agg.value).over(preceding_window)
                ).alias(name)
                for name, agg in aggregates.items()
            ],
        )

    def _carries(
        self, sliced_df: DataFrame, aggregates: dict[str, MergeableAggregate]
    ) -> DataFrame:
        """Return one row per slice of a split group, with the aggregates over all preceding slices."""
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()
        ]
        preceding_aggs = [
            agg.aggregate(F.col(name)).over(preceding_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        return (
            sliced_df.groupBy(*self.keys, SLICE_COLUMN)
            .agg(*partial_aggs)
            .select(*self.keys, SLICE_COLUMN, *preceding_aggs)
        )


def _repartition_by_key(rows: DataFrame, key: str, num_rows: int) -> DataFrame:
    """Repartition by ``key``, deriving the partition count from the row count for large inputs.

    Spark sizes tasks by compressed bytes, but narrow rows take many times that much space in memory.
    """
    num_partitions = math.ceil(num_rows / TASK_ROWS)
    is_large = num_partitions > rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_partitions, key) if is_large else rows.repartition(key)


def apply_ordered(
    rows: DataFrame,
    key: str | None,
    order: Sequence[Column],
    transform: Callable[[DataFrame, Slices], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to the unsplit and split groups, and union the results.

    Unsplit groups are passed in already partitioned by ``key``, so grouping or windowing by it needs no extra shuffle.
    """
    slices = Slices(key, order, measured=rows)
    if key is None:
        return transform(rows, slices)
    if not slices.is_split:
        return transform(_repartition_by_key(rows, key, slices.measured_rows), slices)
    is_split = F.col(key).isin(slices.split_groups)
    unsplit_df = _repartition_by_key(
        rows.filter(~is_split | F.col(key).isNull()), key, slices.measured_rows
    )
    return transform(unsplit_df, Slices(key, order)).unionByName(
        transform(rows.filter(is_split), slices)
    )


def with_preceding_aggregates(
    rows: DataFrame,
    key: str | None,
    order: Sequence[Column],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add running aggregates over all preceding rows in the group, excluding the current row."""
    return apply_ordered(
        rows,
        key,
        order,
        lambda df, slices: slices.preceding(slices.assign(df), **aggregates).drop(
            SLICE_COLUMN
        ),
    )


def time_sort_key() -> list[Column]:
    return [F.unix_micros("ts")]
