"""Exact global row positions, computed without moving the whole table into a single partition."""

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hazecast.functions.columns import array_literal, with_count_at_most
from hazecast.operators.slices import SLICE_COLUMN, Slices, task_rows

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_IDS_PER_TASK = 2**33


def _literal_at(values: list[int], index: Column) -> Column:
    return F.get(array_literal(values, LongType()), index)


def _starts(sliced_df: DataFrame, slices: Slices) -> list[int]:
    """Return the starting row offset of each slice, up to the last non-empty one."""
    row_counts = (
        dict(sliced_df.groupBy(SLICE_COLUMN).count().collect())
        if slices.is_split
        else {}
    )
    return [
        0,
        *accumulate(
            row_counts.get(slice_id, 0)
            for slice_id in range(max(row_counts, default=0))
        ),
    ]


def rank_and_union(
    rows: DataFrame,
    others: DataFrame,
    order: Sequence[Column],
    like_others: DataFrame | None = None,
) -> DataFrame:
    """Rank ``rows`` and union them with ``others`` in a single shuffle.

    ``position`` matches ``Ranking`` for ``rows`` and is null for ``others``. The first expression in ``order`` must be
    a long. Each partition holds one slice, so grouping by ``SLICE_COLUMN`` and any other columns needs no further
    shuffle. If ``others`` is expensive to compute, pass ``like_others`` as a cheaper proxy for sizing the slices.
    """
    is_ranked, (first_key, *remaining_keys) = F.col("_is_ranked"), order
    union_df = others.withColumn("_is_ranked", F.lit(False)).unionByName(
        rows.withColumn("_is_ranked", F.lit(True))
    )
    sizing_df = (
        union_df
        if like_others is None
        else like_others.unionByName(rows, allowMissingColumns=True)
    )
    slices = Slices(None, order, measured=sizing_df, size=task_rows)
    ranked_first = [
        F.when(is_ranked, first_key).otherwise(2**63 - 1),
        *[F.when(is_ranked, key) for key in remaining_keys],
    ]
    sorted_df = slices.one_per_task(slices.assign(union_df)).sortWithinPartitions(
        *ranked_first
    )
    indexed_df = sorted_df.withColumn(
        "position", F.monotonically_increasing_id() % _IDS_PER_TASK
    )
    position = _literal_at(
        _starts(slices.assign(rows), slices), F.col(SLICE_COLUMN)
    ) + F.col("position")
    return indexed_df.withColumn("position", F.when(is_ranked, position)).drop(
        "_is_ranked"
    )


class Ranking:
    """A global ranking by ``order``, which must be non-null and unique. The constructor eagerly counts each slice."""

    def __init__(self, rows: DataFrame, order: Sequence[Column]):
        self.rows = rows
        self._slices = Slices(None, order, measured=rows)
        self._assigned = self._slices.assign(rows)
        self.count = self._slices.measured_rows
        self._starts = _starts(self._assigned, self._slices)

    def _numbered(self, sliced_df: DataFrame, output_col: str) -> DataFrame:
        position = (
            _literal_at(self._starts, F.col(SLICE_COLUMN))
            + F.row_number().over(self._slices.window())
            - 1
        )
        return sliced_df.withColumn(output_col, position).drop(SLICE_COLUMN)

    def numbered(self, output_col: str = "position") -> DataFrame:
        """Return all rows with their zero-based positions."""
        return self._numbered(self._slices.distribute(self._assigned), output_col)

    def places(self, positions: Iterable[int]) -> dict[int, Row]:
        """Collect the sort keys at a small set of positions, sorting only the slices that contain them."""
        valid_positions = sorted(
            {position for position in positions if 0 <= position < self.count}
        )
        slice_ids = {
            bisect_right(self._starts, position) - 1 for position in valid_positions
        }
        pruned_df = self.rows.filter(
            reduce(or_, map(self._slices.may_hold, slice_ids), F.lit(False))
        )
        ranked_df = self._numbered(
            self._slices.assign(pruned_df).filter(F.col(SLICE_COLUMN).isin(slice_ids)),
            "_position",
        )
        sort_keys_df = ranked_df.filter(
            F.col("_position").isin(valid_positions)
        ).select("_position", self._slices.place)
        return dict(sorted(sort_keys_df.collect()))

    def segmented(self, boundaries: Iterable[int]) -> DataFrame:
        """Add ``segment``, the last boundary at or before each row's position (0 if none), without a full shuffle.

        Comparing ``segment`` with any of the boundaries gives the same result as comparing the position itself.
        """
        boundary_keys = self.places(boundaries)
        bucketed_df = with_count_at_most(
            self.rows,
            "segment",
            [key.asDict() for key in boundary_keys.values()],
            self._slices.place,
        )
        return bucketed_df.withColumn(
            "segment", _literal_at([0, *boundary_keys], F.col("segment"))
        )
