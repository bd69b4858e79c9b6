"""Queries for backtest scoring, model comparison and the promotion gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.jobs.training import log_runs, promote_scored_runs
from hazecast.models.rescoring import boosting_curves, compare_versions
from hazecast.models.store import ModelStore
from hazecast.operators import metrics, promotion
from hazecast.operators.examples import complete, rank_by_time, get_holdout_rows
from hazecast.operators.metrics import CANDIDATE_KEY
from hazecast.schema import BACKTESTS, ENCODERS, GOLD, MEASURES, REGISTRY, RUN_LOG
from hazecast.sources.inputs import read_table
from hazecast.sources.warehouse import Warehouse


def horizon_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute holdout RMSE, MAE and R squared per run, candidate and horizon."""
    predictions_df = metrics.filter_holdout_predictions(
        read_table(spark, folder, BACKTESTS)
    )
    return predictions_df.groupBy(*CANDIDATE_KEY, "horizon").agg(
        *metrics.error_metrics("n", *MEASURES)
    )


def skill_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each run's candidates by average holdout RMSE, with their skill score against the naive baseline."""
    scores_df = metrics.score_candidates(
        metrics.filter_holdout_predictions(read_table(spark, folder, BACKTESTS))
    )
    return metrics.build_leaderboard(scores_df).select(
        *CANDIDATE_KEY, "avg_rmse", "skill", "position"
    )


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean and standard deviation of each candidate's RMSE across cross-validation folds."""
    scores_df = metrics.score_candidates(
        metrics.filter_fold_predictions(read_table(spark, folder, BACKTESTS))
    )
    return scores_df.select(*CANDIDATE_KEY, "folds", "cv_rmse_mean", "cv_rmse_std")


def city_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute backtest bias and error metrics per candidate and city."""
    predictions_df = metrics.filter_fold_predictions(
        read_table(spark, folder, BACKTESTS)
    )
    return predictions_df.groupBy(*CANDIDATE_KEY, "city").agg(
        *metrics.error_metrics("n", "bias", "mae", "rmse", "r2")
    )


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate backtest error quantiles per candidate and horizon, for use as forecast error bars."""
    return metrics.error_quantiles(
        metrics.filter_fold_predictions(read_table(spark, folder, BACKTESTS))
    )


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append backtested candidates that are missing from the run log, and return the appended rows."""
    return log_runs(
        Warehouse.scratch(spark, folder),
        metrics.score_candidates(read_table(spark, folder, BACKTESTS)),
    )


def best_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best candidate of each logged run."""
    return promotion.get_best_logged_candidates(
        read_table(spark, folder, RUN_LOG)
    ).drop("run_at")


def champion_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Determine whether each logged run outperformed the champion model as of its run time."""
    return promotion.compute_gate_decisions(
        read_table(spark, folder, RUN_LOG), read_table(spark, folder, REGISTRY)
    )


def register_champion(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the promotion gate to backtested runs in chronological order, and return the registered promotions."""
    scores_df = metrics.score_candidates(read_table(spark, folder, BACKTESTS))
    promoted_df = promote_scored_runs(Warehouse.scratch(spark, folder), scores_df)
    return promoted_df.select(
        "version",
        *CANDIDATE_KEY,
        "trained_at",
        "avg_rmse",
        "cv_rmse_mean",
        "cv_rmse_std"
    )


def _read_holdout(spark: SparkSession, folder: str) -> DataFrame:
    return get_holdout_rows(rank_by_time(complete(read_table(spark, folder, GOLD))))


def rescore_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate every stored model on the same current holdout set, since registry scores cover different periods."""
    store = ModelStore(Warehouse.scratch(spark, folder))
    return compare_versions(
        _read_holdout(spark, folder),
        store,
        F.lit(True),
        read_table(spark, folder, ENCODERS),
    )


def boosting_round_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored boosted model's holdout error per boosting round, to show where more trees stop helping."""
    registry_df = read_table(spark, folder, REGISTRY)
    boosted_versions_df = registry_df.filter(
        F.col("model_type").isin("boosted_depthwise", "boosted_histogram")
    ).select("version")
    store = ModelStore(Warehouse.scratch(spark, folder))
    is_boosted = F.col("version").isin(boosted_versions_df)
    return boosting_curves(
        _read_holdout(spark, folder),
        store,
        is_boosted,
        read_table(spark, folder, ENCODERS),
    )


def margin_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether the RMSE margin between each pair of a run's candidates is significant given its few test days."""
    return metrics.margins(read_table(spark, folder, BACKTESTS))
