"""Select each run's best candidate and decide whether it replaces the champion model."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.clock import UTC_OFFSET, shift_timestamp, format_local_time
from hazecast.operators.keyed import join_as_of, keep_first
from hazecast.operators.metrics import (
    CANDIDATE_KEY,
    average_rmse,
    build_leaderboard,
    candidate_sort_order,
)
from hazecast.schema import CANDIDATES, HOLDOUT_METRICS

# Fallback score for a registered model with no ``avg_rmse`` metric, high enough that any reasonable model replaces it.
UNSCORED_RMSE = 999.0


@dataclass
class PromotionGate:
    """Accepts a model only if its score is strictly lower than the champion's; None means there is no champion."""

    score_to_beat: float | None = None

    def admit(self, score: float) -> bool:
        if self.score_to_beat is not None and not score < self.score_to_beat:
            return False
        self.score_to_beat = score
        return True


def registered_score() -> Column:
    return F.coalesce(
        F.try_element_at("metrics", F.lit("avg_rmse")), F.lit(UNSCORED_RMSE)
    )


def version_at(ts: Column | str) -> Column:
    """Return the version of a model trained at ``ts``: "v" followed by the UTC timestamp truncated to the minute."""
    return F.concat(
        F.lit("v"),
        F.translate(F.left(format_local_time(ts, UTC_OFFSET), F.lit(16)), "-: ", ""),
    )


def build_run_log_rows(scores: DataFrame) -> DataFrame:
    """Build run log entries for the candidates that were scored on all horizons."""
    scored_df = scores.filter(F.col("avg_rmse").isNotNull())
    return scored_df.select(
        *CANDIDATE_KEY, F.col("scored_at").alias("ts"), *HOLDOUT_METRICS
    )


def select_challengers(
    scores: DataFrame, tie_order: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Return each run's best candidate, with the run's end time as ``trained_at`` and the ``version`` it would get."""
    timestamped_df = scores.withColumn(
        "trained_at", F.max("scored_at").over(Window.partitionBy("run_id"))
    )
    return (
        build_leaderboard(timestamped_df, tie_order)
        .filter(F.col("position") == 1)
        .withColumn("version", version_at("trained_at"))
    )


def get_best_logged_candidates(run_log: DataFrame) -> DataFrame:
    """Return each logged run's best candidate, with its number of ``candidates`` and latest log time as ``run_at``."""
    scored_df = run_log.select(
        *CANDIDATE_KEY, average_rmse().alias("avg_rmse"), "ts"
    ).filter(F.col("avg_rmse").isNotNull())
    run_aggs = {
        "candidates": F.countDistinct("model_type").cast("int"),
        "run_at": F.max("ts"),
    }
    return keep_first(scored_df, ["run_id"], *candidate_sort_order(), **run_aggs).drop(
        "ts"
    )


def compute_gate_decisions(run_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Decide whether to promote each logged run by comparing it with the latest model registered before it."""
    runs = get_best_logged_candidates(run_log).withColumn(
        "just_before", shift_timestamp("run_at", -timedelta.resolution)
    )
    champions = registry.select(
        F.col("trained_at").alias("ts"),
        "version",
        (-registered_score()).alias("negated_score"),
    )
    matched_df = join_as_of(runs, "just_before", F.col("run_id"), champions, key=None)
    incumbent_rmse = -F.col("match.negated_score")
    return matched_df.select(
        "run_id",
        "run_at",
        F.col("avg_rmse").alias("new_rmse"),
        F.col("match.version").alias("incumbent_version"),
        incumbent_rmse.alias("incumbent_rmse"),
        F.coalesce(F.col("avg_rmse") < incumbent_rmse, F.lit(True)).alias("promote"),
    )
