"""Frozen sensor detection. A run is a city's consecutive readings with the same AQI, regardless of time gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.operators.history import History, day_window
from hazecast.operators.keyed import keep_last
from hazecast.operators.readings import to_series
from hazecast.operators.slices import SLICE_COLUMN, Slices, time_sort_key, apply_ordered
from hazecast.schema import KEY
from hazecast.session import materialize

# Maximum consecutive repeats of a value before the sensor is considered frozen.
MAX_REPEATS = 6


def with_run_position(df: DataFrame) -> DataFrame:
    """Add ``run_start`` and the 1-based ``run_position`` to a Silver or Gold time series.

    Rows that already have these values keep them, and their runs continue from the existing position.
    """
    return apply_ordered(
        df,
        "city",
        time_sort_key(),
        lambda part_df, time_slices: _with_run_position(
            to_series(part_df), time_slices
        ),
    )


def _with_run_position(df: DataFrame, time_slices: Slices) -> DataFrame:
    """Compute run positions within each slice, then offset the runs that started in an earlier slice."""
    if "run_start" not in df.columns:
        df = df.withColumns(
            {
                "run_start": F.lit(None).cast("timestamp"),
                "run_position": F.lit(None).cast("long"),
            }
        )
    slice_window = Window.partitionBy("city", SLICE_COLUMN).orderBy("ts")
    has_position = F.col("run_start").isNotNull()
    indexed_df = time_slices.distribute(time_slices.assign(df)).withColumns(
        {
            "_index": F.row_number().over(slice_window),
            "_differs": ~F.col("aqi").eqNullSafe(F.lag("aqi").over(slice_window)),
        }
    )
    run_info = F.struct(
        F.coalesce("run_start", "ts").alias("start"),
        (F.col("_index") - F.coalesce("run_position", F.lit(1))).alias("base"),
        ((F.col("_index") == 1) & ~has_position).alias("may_continue"),
    )
    is_boundary = (F.col("_index") == 1) | F.col("_differs") | has_position
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    positions_df = indexed_df.withColumn(
        "_run",
        F.last(F.when(is_boundary, run_info), ignorenulls=True).over(cumulative_window),
    ).withColumns(
        {
            "run_start": F.col("_run.start"),
            "run_position": F.col("_index") - F.col("_run.base"),
        }
    )
    if time_slices.is_split:
        continued_run = F.when(F.col("_run.may_continue"), F.col("_carried"))
        positions_df = positions_df.join(
            F.broadcast(_find_continued_runs(positions_df)),
            ["city", SLICE_COLUMN],
            "left",
        ).withColumns(
            {
                "run_start": F.coalesce(continued_run["start"], "run_start"),
                "run_position": F.col("run_position")
                + F.zeroifnull(continued_run["length"]),
            }
        )
    return positions_df.select(*df.columns)


def _find_continued_runs(positions_df: DataFrame) -> DataFrame:
    """For each slice whose first row continues a run, return that run's ``start`` and ``length`` before the slice."""
    slice_stats = positions_df.groupBy("city", SLICE_COLUMN).agg(
        F.min_by("aqi", "_index").alias("first_aqi"),
        F.max_by("_run.may_continue", "_index").alias("is_one_run"),
        *[
            F.max_by(name, "_index").alias(name)
            for name in ("aqi", "run_start", "run_position")
        ],
    )
    city_window = Window.partitionBy("city").orderBy(SLICE_COLUMN)
    slice_stats = slice_stats.withColumns(
        {
            "continues": F.col("first_aqi") == F.lag("aqi").over(city_window),
            "total": F.sum("run_position").over(city_window),
        }
    )
    run_info = F.struct(
        F.col("run_start").alias("start"),
        (F.col("total") - F.col("run_position")).alias("base"),
    )
    new_run = F.when(F.col("continues") & F.col("is_one_run"), None).otherwise(run_info)
    slice_stats = slice_stats.withColumn(
        "last_run", F.last(new_run, ignorenulls=True).over(city_window)
    )
    last_run = F.struct(
        "last_run.start", (F.col("total") - F.col("last_run.base")).alias("length")
    )
    return slice_stats.select(
        "city",
        SLICE_COLUMN,
        F.when(F.col("continues"), F.lag(last_run).over(city_window)).alias("_carried"),
    )


def is_frozen(max_repeats: int = MAX_REPEATS) -> Column:
    """Return whether a ``with_run_position`` row comes after its run's first reading and the allowed repeats."""
    return F.col("run_position") > max_repeats + 1


def find_frozen_episodes(
    positions_df: DataFrame, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Return one row per run that contains frozen rows, given the output of ``with_run_position``."""
    return (
        positions_df.filter(is_frozen(max_repeats))
        .groupBy("city", F.col("run_start").alias("first_ts"))
        .agg(
            F.max("ts").alias("last_ts"),
            F.min("ts").alias("frozen_from"),
            F.max("aqi").alias("aqi"),
            F.max("run_position").alias("readings"),
            F.count("*").alias("frozen_rows"),
        )
    )


def count_frozen_rows(
    positions_df: DataFrame, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Count, per city, the ``with_run_position`` rows that a cleanup would drop, as ``removed``."""
    return positions_df.groupBy("city").agg(
        F.count_if(is_frozen(max_repeats)).alias("removed")
    )


def update_run_positions(history: History, batch_df: DataFrame) -> DataFrame:
    """Return materialized run positions for the rows in ``batch_df`` and the ``history`` rows whose position changes.

    Recomputation resumes from a city's last day before each new row, where the stored positions are still valid, and
    looks a few days ahead. The lookahead is extended only if positions still change on its last day.
    """
    new_df = batch_df.withColumn("_is_new", F.lit(True))

    def read_with_new_rows(days) -> DataFrame:
        return (
            history.read(days)
            .withColumn("_is_new", F.lit(False))
            .unionByName(new_df, allowMissingColumns=True)
        )

    position = F.struct("run_start", "run_position")
    lookahead_days = 2
    while True:
        frames = {
            "is_needed": (-lookahead_days, 1),
            "is_open": (-lookahead_days, 0),
            "is_followed": (1 - lookahead_days, 1),
        }
        days = history.days_around(batch_df, margin=lookahead_days).withColumns(
            {
                name: F.max("is_changed").over(day_window().rowsBetween(*frame))
                for name, frame in frames.items()
            }
        )
        context_df = history._replace(read=read_with_new_rows).rows_of(
            days.filter("is_needed"), "is_open", "is_followed"
        )
        reset_positions = {
            name: F.when(~F.col("is_open"), F.col(name))
            for name in ("run_start", "run_position")
        }
        context_df = materialize(
            keep_last(context_df, KEY, "_is_new").withColumns(
                {"_before": position, **reset_positions}
            )
        )
        updated_df = materialize(
            with_run_position(context_df).filter(position != F.col("_before"))
        )
        if updated_df.filter(~F.col("is_followed")).isEmpty():
            return updated_df.select(*batch_df.columns, "run_start", "run_position")
        lookahead_days *= 4
