"""Select training examples from Gold, order them by time, and split them into a holdout and cross-validation folds."""

from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import shift_timestamp
from hazecast.operators.encoding import fit_encoder
from hazecast.operators.keyed import join_by_city, get_latest_per_city
from hazecast.operators.labels import MAX_LABEL_LOOKAHEAD
from hazecast.operators.ranking import Ranking
from hazecast.schema import LABELS, STORED_FEATURES
from hazecast.session import run_concurrently

TRAIN_PERCENT = 80
NUM_FOLDS = 5
EXPLAIN_WINDOW_ROWS = 50

# Minimum row count required to run each job.
MIN_LABELLED_ROWS = 100
MIN_EXPLAIN_ROWS = 5
MIN_CLEANUP_ROWS = 2


def all_not_null(columns: tuple[str, ...]) -> Column:
    return reduce(and_, [F.col(name).isNotNull() for name in columns])


def labelled(gold: DataFrame) -> DataFrame:
    return gold.filter(all_not_null(LABELS))


def complete(gold: DataFrame) -> DataFrame:
    """Return the rows with no null features or labels."""
    return gold.filter(all_not_null(STORED_FEATURES + LABELS))


def time_order() -> list[Column]:
    return [F.unix_micros("ts"), F.col("city")]


def rank_by_time(df: DataFrame) -> Ranking:
    """Rank rows globally by timestamp, breaking ties by city."""
    return Ranking(df, time_order())


class Split(NamedTuple):
    """Train on the first ``n_train`` examples and test on the next ``n_test``. ``fold`` is None for the holdout."""

    fold: int | None
    n_train: int
    n_test: int

    @property
    def end(self) -> int:
        return self.n_train + self.n_test

    def trains_on(self, position: Column | int) -> Column | bool:
        return position < self.n_train

    def tests_on(self, position: Column | int) -> Column | bool:
        return (position >= self.n_train) & (position < self.end)


def holdout_split(num_examples: int) -> Split:
    n_train = num_examples * TRAIN_PERCENT // 100
    return Split(None, n_train, num_examples - n_train)


def fold_splits(num_examples: int) -> list[Split]:
    """Return expanding-window folds with equal-sized test sets, or an empty list if there are too few examples.

    The last test set ends at the last example.
    """
    n_test = num_examples // (NUM_FOLDS + 1)
    return (
        [
            Split(fold, num_examples - (NUM_FOLDS - fold) * n_test, n_test)
            for fold in range(NUM_FOLDS)
        ]
        if n_test
        else []
    )


def _holdout_start(ranking: Ranking) -> tuple[Column, Column]:
    """Return the holdout's start timestamp and membership predicate for a ``rank_by_time`` ranking."""
    [(start, city)] = ranking.places(
        [holdout_split(ranking.count).n_train]
    ).values() or [(0, "")]
    start = F.timestamp_micros(F.lit(start))
    ts = F.col("ts")
    return start, (ts >= start) & ((ts > start) | (F.col("city") >= city))


def is_in_holdout(ranking: Ranking) -> Column:
    """Return whether a row from any table sorts at or after the first holdout row of a ``rank_by_time`` ranking."""
    return _holdout_start(ranking)[1]


def get_holdout_rows(ranking: Ranking) -> DataFrame:
    """Return the holdout rows of a ``rank_by_time`` ranking. Predicate pushdown lets the scan skip older row groups."""
    return ranking.rows.filter(is_in_holdout(ranking))


class Examples:
    """The rows of a Gold table with no null features or labels, ordered by time."""

    def __init__(self, gold: DataFrame):
        self.gold = gold
        self.order = rank_by_time(complete(gold))
        self.holdout = holdout_split(self.order.count)
        self.folds = fold_splits(self.order.count)

    @cached_property
    def encoder(self) -> DataFrame:
        """The city encoder, fitted on all labelled rows, including those with null features."""
        return fit_encoder(labelled(self.gold))

    def has_enough_labels(self) -> bool:
        return (
            self.order.count >= MIN_LABELLED_ROWS
            or labelled(self.gold).count() >= MIN_LABELLED_ROWS
        )

    def matrix(self, splits: list[Split]) -> DataFrame:
        """Return the encoded examples with a ``segment`` column that any of ``splits`` can use as the row position."""
        boundaries = [
            boundary for split in splits for boundary in (split.n_train, split.end)
        ]
        join_inputs = run_concurrently(
            self.gold.sparkSession,
            lambda: self.order.segmented(boundaries),
            lambda: self.encoder,
        )
        return join_by_city(*join_inputs)

    def with_holdout_sides(self) -> DataFrame:
        """Return the encoded examples with their exact ``position`` and a ``split`` of "train" or "test"."""
        split_name = F.when(
            self.holdout.trains_on(F.col("position")), "train"
        ).otherwise("test")
        return join_by_city(self.order.numbered(), self.encoder).withColumn(
            "split", split_name
        )

    def with_embargo(self) -> DataFrame:
        """Add a ``split`` column, set to "embargo" for training rows whose labels may fall in the test period."""
        holdout_start, is_test = _holdout_start(self.order)
        split_name = (
            F.when(is_test, "test")
            .when(
                shift_timestamp("ts", MAX_LABEL_LOOKAHEAD) >= holdout_start, "embargo"
            )
            .otherwise("train")
        )
        return self.order.rows.withColumn("split", split_name)

    def with_fold_roles(self) -> DataFrame:
        """Return one row per example and ``fold`` that uses it, with its ``position`` and train or test ``role``."""
        fold_bounds = [
            F.struct(
                F.lit(split.fold).alias("fold"),
                F.lit(split.n_train).alias("start"),
                F.lit(split.end).alias("end"),
            )
            for split in self.folds or [Split(0, 0, 0)]
        ]
        folds_df = (
            self.order.numbered()
            .select("*", F.inline(F.array(*fold_bounds)))
            .filter(F.col("position") < F.col("end"))
        )
        role = F.when(F.col("position") < F.col("start"), "train").otherwise("test")
        return folds_df.withColumn("role", role).drop("start", "end")


def estimate_split_cutoffs(gold: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the start times of the holdout and each fold's test set in one pass, using approximate quantiles."""
    fractions = {"holdout": TRAIN_PERCENT / 100} | {
        f"fold_{fold}": (fold + 1) / (NUM_FOLDS + 1) for fold in range(NUM_FOLDS)
    }
    quantiles = F.percentile_approx("ts", list(fractions.values()), int(1 / rank_error))
    summary_df = (
        complete(gold)
        .agg(F.count("*").alias("n"), quantiles.alias("cutoffs"))
        .filter(F.col("n") > 0)
    )
    cutoff_structs = [
        F.struct(
            F.lit(boundary).alias("boundary"),
            F.lit(fraction).alias("fraction"),
            "n",
            F.col("cutoffs")[index].alias("cutoff_ts"),
        )
        for index, (boundary, fraction) in enumerate(fractions.items())
    ]
    return summary_df.select(F.inline(F.array(*cutoff_structs)))


def get_explanation_window(gold: DataFrame) -> DataFrame:
    """Return each city's latest rows with no null features.

    Apart from the ``aqi_lag_1h`` check, nulls are filtered after the row limit, so dropped rows are not replaced.
    """
    latest_df = get_latest_per_city(
        gold.filter(F.col("aqi_lag_1h").isNotNull()), EXPLAIN_WINDOW_ROWS
    )
    return latest_df.filter(all_not_null(STORED_FEATURES))


def compute_readiness(gold: DataFrame) -> DataFrame:
    """Compute each city's row counts and whether they meet the minimums for training, explanation and cleanup."""
    counts_df = gold.groupBy("city").agg(
        F.count("*").alias("gold_rows"),
        F.count_if(all_not_null(LABELS)).alias("labelled_rows"),
        F.count_if(all_not_null(STORED_FEATURES + LABELS)).alias("trainable_rows"),
    )
    explain_counts_df = (
        get_explanation_window(gold)
        .groupBy("city")
        .agg(F.count("*").alias("explain_rows"))
    )
    cities_df = counts_df.join(explain_counts_df, "city", "left").fillna(
        {"explain_rows": 0}
    )
    return cities_df.withColumns(
        {
            "can_train": F.col("labelled_rows") >= MIN_LABELLED_ROWS,
            "can_explain": F.col("explain_rows") >= MIN_EXPLAIN_ROWS,
            "can_clean": F.col("gold_rows") >= MIN_CLEANUP_ROWS,
        }
    )
