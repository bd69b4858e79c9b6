"""Backtest daily retraining, with each run using only the labels available at its run time.

Every run reads a prefix of the same time-ordered examples, so it needs only the sums of products up to its two split
boundaries: the end of its training set and the end of its test set. These cumulative sums are shared by all runs. Only
city codes differ between runs, and since a code is constant within a city, its products can be derived from per-city
cumulative sums. The examples are therefore aggregated twice in total instead of once per run.
"""

from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.clock import DAY, elapsed_micros, to_micros, whole
from hazecast.models.kernels import Moments
from hazecast.models.linear import LINEAR_RECIPES, product_pairs, summed_products
from hazecast.operators.encoding import with_city_codes
from hazecast.operators.examples import (
    MIN_LABELLED_ROWS,
    Split,
    complete,
    all_not_null,
    holdout_split,
    rank_by_time,
    labelled,
)
from hazecast.operators.labels import MAX_LABEL_LOOKAHEAD
from hazecast.operators.promotion import PromotionGate
from hazecast.schema import LABELS, MODEL_FEATURES, STORED_FEATURES
from hazecast.session import materialize, create_small_df

_REPLAY_SCHEMA = (
    "run_at timestamp, n_train bigint, n_test bigint, model_type string, avg_rmse double, champion_rmse double, "
    "promoted boolean"
)
_CITY_CODE_COLUMN = "city_encoded"
_CITY_CODE_PAIRS = [
    pair for pair in product_pairs(MODEL_FEATURES) if _CITY_CODE_COLUMN in pair
]


def _iter_trainable_runs(
    labelled_df: DataFrame, num_runs: int
) -> Iterator[tuple[int, int, Split]]:
    """Yield the index, the earliest run with identical input rows, and the split of each trainable run."""
    counts = (
        labelled_df.groupBy("first_run")
        .agg(F.count("*"), F.count_if(all_not_null(STORED_FEATURES)))
        .collect()
    )
    new_counts = {
        run: (num_rows, num_examples) for run, num_rows, num_examples in counts
    }
    cum_rows, cum_examples = (
        list(accumulate(new_counts.get(run, (0, 0))[i] for run in range(num_runs)))
        for i in (0, 1)
    )
    for run in range(num_runs):
        split = holdout_split(cum_examples[run])
        if cum_rows[run] >= MIN_LABELLED_ROWS and split.n_train:
            yield run, bisect_left(cum_rows, cum_rows[run]), split


def _sum_city_code_products(
    labelled_df: DataFrame, segmented_df: DataFrame, splits: dict[int, Split]
) -> DataFrame:
    """Sum the products involving each run's city codes, up to each of that run's split boundaries.

    Each city's segments are unioned with the boundaries of the runs that include it and summed in one window, which
    avoids a many-to-many join.
    """
    cities_df = materialize(
        labelled_df.groupBy("city").agg(F.min("first_run").alias("since"))
    )
    vocab_df = cities_df.withColumn("run", F.explode(F.lit(list(splits)))).filter(
        F.col("run") >= F.col("since")
    )
    boundary_pairs = [[split.n_train, split.end] for split in splits.values()]
    boundaries_by_run = F.map_from_arrays(F.lit(list(splits)), F.lit(boundary_pairs))
    boundaries_df = with_city_codes(vocab_df, "run").withColumn(
        "segment", F.explode(boundaries_by_run[F.col("run")])
    )
    sum_cols = STORED_FEATURES + LABELS
    totals_df = segmented_df.groupBy("city", "segment").agg(
        F.count("*").alias("n"), *[F.sum(x).alias(x) for x in sum_cols]
    )
    preceding_window = (
        Window.partitionBy("city")
        .orderBy("segment")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cumulative_df = totals_df.unionByName(
        boundaries_df, allowMissingColumns=True
    ).withColumns(
        {name: F.sum(name).over(preceding_window) for name in ("n", *sum_cols)}
    )
    factors = {
        ("1", _CITY_CODE_COLUMN): "n",
        (_CITY_CODE_COLUMN, _CITY_CODE_COLUMN): f"{_CITY_CODE_COLUMN} * n",
    }
    sums = [
        f"sum(double({_CITY_CODE_COLUMN}) * {factors.get(pair, pair[1])})"
        for pair in _CITY_CODE_PAIRS
    ]
    return (
        cumulative_df.filter(F.col("run").isNotNull())
        .groupBy("run", "segment")
        .agg(F.expr(f"array({', '.join(sums)})"))
    )


def _select_best_candidates(
    labelled_df: DataFrame, splits: dict[int, Split]
) -> dict[int, tuple[str, float]]:
    """Return the best linear candidate and its average holdout RMSE for each run."""
    boundaries = [
        boundary for split in splits.values() for boundary in (split.n_train, split.end)
    ]
    segmented_df = rank_by_time(complete(labelled_df)).segmented(boundaries)
    segments = sorted(
        segmented_df.groupBy("segment").agg(summed_products(STORED_FEATURES)).collect()
    )
    starts = [start for start, _ in segments]
    shared_sums = np.cumsum([sums for _, sums in segments], axis=0)

    prefix_sums = {}
    for run, boundary, code_sums in _sum_city_code_products(
        labelled_df, segmented_df, splits
    ).collect():
        values = [*shared_sums[bisect_left(starts, boundary) - 1], *code_sums]
        sums = dict(
            zip(product_pairs(STORED_FEATURES) + _CITY_CODE_PAIRS, values, strict=True)
        )
        prefix_sums[run, boundary] = np.array(
            [sums[pair] for pair in product_pairs(MODEL_FEATURES)]
        )

    def select_best(run: int) -> tuple[str, float]:
        train_sums = prefix_sums[run, splits[run].n_train]
        total_sums = prefix_sums[run, splits[run].end]
        train, test = (
            Moments(sums, len(MODEL_FEATURES))
            for sums in (train_sums, total_sums - train_sums)
        )
        errors = {
            name: test.mean_squared_error(*recipe.solve(train))
            for name, recipe in LINEAR_RECIPES.items()
        }
        return min(
            ((name, float(np.sqrt(error).mean())) for name, error in errors.items()),
            key=lambda pair: pair[1],
        )

    return {run: select_best(run) for run in splits}


def replay_retraining(
    gold_df: DataFrame, first_run_at: datetime, last_run_at: datetime
) -> DataFrame:
    """Return the best linear candidate and the promotion decision for each daily run with enough examples."""
    num_runs = (last_run_at - first_run_at) // DAY + 1
    micros_past_cutoff = elapsed_micros(F.lit(first_run_at - MAX_LABEL_LOOKAHEAD), "ts")
    labelled_df = labelled(gold_df).filter(
        F.col("ts") <= F.lit(last_run_at - MAX_LABEL_LOOKAHEAD)
    )
    labelled_df = labelled_df.withColumn(
        "first_run",
        F.greatest(whole(micros_past_cutoff + (to_micros(DAY) - 1), DAY), F.lit(0)),
    )

    trainable_runs = list(_iter_trainable_runs(labelled_df, num_runs))
    best_by_run = (
        _select_best_candidates(
            labelled_df,
            {canonical_run: split for _, canonical_run, split in trainable_runs},
        )
        if trainable_runs
        else {}
    )
    gate, decisions = PromotionGate(), []
    for run, canonical_run, split in trainable_runs:
        candidate, score = best_by_run[canonical_run]
        outcome = (candidate, score, gate.score_to_beat, gate.admit(score))
        decisions.append(
            (first_run_at + run * DAY, split.n_train, split.n_test, *outcome)
        )
    return create_small_df(gold_df.sparkSession, decisions, _REPLAY_SCHEMA)
