"""Accuracy metrics for predictions in long format: one ``actual`` and ``predicted`` value per example and horizon."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.clock import local_date
from hazecast.schema import (
    CANDIDATES,
    HOLDOUT_METRICS,
    HORIZONS,
    LABELS,
    MEASURES,
    PREDICTIONS,
)
from hazecast.session import materialize

CANDIDATE_KEY = ("run_id", "model_type")
# A margin is significant above this many standard errors: the two-sided 95% critical value of the normal distribution.
SIGNIFICANCE_Z_SCORE = 1.96
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def unpivot_horizons(scored_df: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Unpivot the three label and prediction columns into long format, keeping ``id_cols``."""
    horizon_structs = [
        F.struct(
            F.lit(horizon).alias("horizon"),
            F.col(label).alias("actual"),
            F.col(prediction).alias("predicted"),
        )
        for horizon, label, prediction in zip(
            HORIZONS, LABELS, PREDICTIONS, strict=True
        )
    ]
    return scored_df.select(*id_cols, F.inline(F.array(*horizon_structs)))


def is_scorable() -> Column:
    """Return whether both values are finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return (F.abs("actual") < float("inf")) & (F.abs("predicted") < float("inf"))


def filter_holdout_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("fold").isNull() & is_scorable())


def filter_fold_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("fold").isNotNull() & is_scorable())


def error_metrics(*metric_names: str) -> list[Column]:
    """Return aggregate expressions for the requested metrics over a group's scorable rows.

    Supported metrics are ``n``, ``bias``, ``mae``, ``rmse``, ``r2`` and ``squared_error``. R squared is undefined for
    a constant target, in which case it is reported as 1 for a perfect forecast and 0 otherwise.
    """
    actual = F.when(is_scorable(), F.col("actual"))
    error = F.col("predicted") - actual
    mse = F.avg(error * error)
    r_squared = 1 - F.try_divide(mse, F.var_pop(actual))
    metrics = {
        "n": F.count(error),
        "bias": F.avg(error),
        "mae": F.avg(F.abs(error)),
        "rmse": F.sqrt(mse),
        "r2": F.when(
            F.min(actual) == F.max(actual), (F.max(F.abs(error)) == 0).cast("double")
        ).otherwise(r_squared),
        "squared_error": F.sum(error * error),
    }
    return [metrics[name].alias(name) for name in metric_names]


def average_rmse() -> Column:
    """Return the model selection score: the unweighted mean of the three horizons' RMSEs."""
    return sum(F.col(f"rmse_d{horizon}") for horizon in HORIZONS) / len(HORIZONS)


def candidate_sort_order(tie_order: Sequence[str] = CANDIDATES) -> list[Column]:
    """Return sort keys that rank candidates best first: by score, then by position in ``tie_order``, then by name."""
    tie_rank = F.array_position(F.lit(list(tie_order)), F.col("model_type"))
    return [
        F.col("avg_rmse"),
        F.when(tie_rank > 0, tie_rank).otherwise(len(tie_order) + 1),
        F.col("model_type"),
    ]


def score_candidates(predictions: DataFrame) -> DataFrame:
    """Compute all metrics for each run's candidates in one pass. A metric is null if a candidate has no rows for it.

    Rows with a null ``fold`` produce the nine holdout metrics and ``avg_rmse``. The others produce one RMSE per fold,
    pooled over horizons and summarized as ``cv_rmse_mean`` and the population standard deviation ``cv_rmse_std``.
    ``n`` counts the scorable predictions.
    """
    horizon_metrics = predictions.groupBy(*CANDIDATE_KEY, "fold", "horizon").agg(
        F.max("scored_at").alias("scored_at"),
        *error_metrics("n", "squared_error", *MEASURES),
    )
    is_holdout = F.col("fold").isNull()
    fold_metrics = horizon_metrics.groupBy(*CANDIDATE_KEY, "fold").agg(
        F.max("scored_at").alias("scored_at"),
        F.sum("n").alias("n"),
        F.when(
            ~is_holdout, F.sqrt(F.try_divide(F.sum("squared_error"), F.sum("n")))
        ).alias("fold_rmse"),
        *[
            F.max(
                F.when(is_holdout & (F.col("horizon") == horizon), F.col(metric))
            ).alias(f"{metric}_d{horizon}")
            for metric in MEASURES
            for horizon in HORIZONS
        ],
    )
    candidate_metrics = fold_metrics.groupBy(*CANDIDATE_KEY).agg(
        *[F.max(name).alias(name) for name in ("scored_at", *HOLDOUT_METRICS)],
        F.sum("n").alias("n"),
        F.count("fold_rmse").cast("int").alias("folds"),
        F.avg("fold_rmse").alias("cv_rmse_mean"),
        F.stddev_pop("fold_rmse").alias("cv_rmse_std"),
    )
    return candidate_metrics.withColumn("avg_rmse", average_rmse())


def build_leaderboard(
    scores: DataFrame, tie_order: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Rank each run's fully scored candidates, adding ``position`` and ``skill`` relative to the naive baseline."""
    run_window = Window.partitionBy("run_id")
    baseline_rmse = F.max(
        F.when(F.col("model_type") == "naive_baseline", F.col("avg_rmse"))
    ).over(run_window)
    position = F.row_number().over(run_window.orderBy(*candidate_sort_order(tie_order)))
    return scores.filter(F.col("avg_rmse").isNotNull()).withColumns(
        {"skill": 1 - F.try_divide("avg_rmse", baseline_rmse), "position": position}
    )


def margins(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE ``margin`` between each ``leader`` and lower-ranked ``rival`` in a run.

    ``is_clear`` marks statistically significant margins. ``std_error`` is the leave-one-out jackknife estimate over the
    holdout ``days``, and is null if leaving out a day would empty a horizon. The predictions are read once and
    aggregated per candidate and day.
    """
    error = F.col("predicted") - F.col("actual")
    squared_errors = {
        horizon: F.when(F.col("horizon") == horizon, error * error)
        for horizon in HORIZONS
    }
    holdout_df = filter_holdout_predictions(predictions).filter(
        F.col("horizon").isin(*HORIZONS)
    )
    daily_errors = holdout_df.groupBy(
        *CANDIDATE_KEY, local_date("ts").alias("day")
    ).agg(
        *[
            F.count(squared_error).alias(f"n{horizon}")
            for horizon, squared_error in squared_errors.items()
        ],
        *[
            F.zeroifnull(F.sum(squared_error)).alias(f"sum{horizon}")
            for horizon, squared_error in squared_errors.items()
        ],
    )

    def average_rmse_over(*frames: tuple[int, int]) -> Column:
        """Compute the average RMSE over the days in the given window frames.

        Summing the other days, rather than subtracting one from the total, avoids catastrophic cancellation when
        that day dominates.
        """

        def sum_over_frames(name: str) -> Column:
            candidate_window = Window.partitionBy(*CANDIDATE_KEY).orderBy("day")
            return sum(
                F.zeroifnull(F.sum(name).over(candidate_window.rowsBetween(*frame)))
                for frame in frames
            )

        return sum(
            F.sqrt(
                F.try_divide(
                    sum_over_frames(f"sum{horizon}"), sum_over_frames(f"n{horizon}")
                )
            )
            for horizon in HORIZONS
        ) / len(HORIZONS)

    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    scored_df = daily_errors.withColumns(
        {
            "avg_rmse": average_rmse_over((frame_start, frame_end)),
            "without": average_rmse_over((frame_start, -1), (1, frame_end)),
        }
    )
    leave_one_out_scores = F.map_from_entries(
        F.collect_list(F.struct("day", "without"))
    ).alias("without")
    leaderboard = build_leaderboard(
        scored_df.groupBy(*CANDIDATE_KEY).agg(
            F.max("avg_rmse").alias("avg_rmse"), leave_one_out_scores
        )
    )
    candidates = materialize(
        leaderboard.select(
            "run_id", F.struct("model_type", "position", "avg_rmse", "without")
        )
    )

    pairs = candidates.toDF("run_id", "leader").join(
        candidates.toDF("run_id", "rival"), "run_id"
    )
    days = F.array_union(F.map_keys("leader.without"), F.map_keys("rival.without"))
    daily_pairs = pairs.filter("leader.position < rival.position").withColumn(
        "day", F.explode(days)
    )
    leader_rmse, rival_rmse = (
        F.when(
            F.map_contains_key(side.without, F.col("day")), side.without[F.col("day")]
        ).otherwise(side.avg_rmse)
        for side in (F.col("leader"), F.col("rival"))
    )
    std_error = F.when(
        F.count(rival_rmse - leader_rmse) == F.count("*"),
        F.stddev_pop(rival_rmse - leader_rmse) * F.sqrt(F.count("*") - 1),
    )
    model_type_cols = [
        F.col(f"{side}.model_type").alias(side) for side in ("leader", "rival")
    ]
    margins_df = daily_pairs.groupBy("run_id", *model_type_cols).agg(
        F.count("*").cast("int").alias("days"),
        F.max(F.col("rival.avg_rmse") - F.col("leader.avg_rmse")).alias("margin"),
        std_error.alias("std_error"),
    )
    is_significant = F.col("margin") > SIGNIFICANCE_Z_SCORE * F.col("std_error")
    return margins_df.withColumn("is_clear", F.coalesce(is_significant, F.lit(False)))


def error_quantiles(predictions: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate quantiles of the absolute error per candidate and horizon."""
    absolute_error = F.abs(F.col("predicted") - F.col("actual"))
    quantiles_df = predictions.groupBy(*CANDIDATE_KEY, "horizon").agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            absolute_error, list(ERROR_QUANTILES.values()), int(1 / rank_error)
        ).alias("quantiles"),
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(ERROR_QUANTILES)
    }
    return quantiles_df.withColumns(quantile_cols).drop("quantiles")
