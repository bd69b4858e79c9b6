"""Queries that prepare training examples and fit and backtest the candidate models."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import HOUR, MINUTE
from hazecast.jobs.backfill import impute
from hazecast.jobs.gold import merge_gold
from hazecast.jobs.training import (
    compare_lead_times,
    fit_and_save,
    retrain_without_imputed,
    train,
    train_per_city,
)
from hazecast.models.candidates import RECIPES, Contest
from hazecast.models.linear import LINEAR_RECIPES, LinearFits
from hazecast.models.pipelines import Ridge
from hazecast.models.retraining import replay_retraining
from hazecast.models.store import ModelStore
from hazecast.operators.coverage import BACKFILL_DAYS
from hazecast.operators.encoding import fit_encoder, with_city_codes
from hazecast.operators.examples import (
    Examples,
    estimate_split_cutoffs,
    labelled,
    get_holdout_rows,
    compute_readiness,
)
from hazecast.operators.forecasts import build_city_forecasts, unpivot_forecasts
from hazecast.operators.metrics import unpivot_horizons, error_metrics
from hazecast.plans.features import BACKFILL_END
from hazecast.schema import GOLD, HORIZONS, KEY, LABELS, MODEL_FEATURES
from hazecast.session import materialize, create_small_df, repartition_if_small
from hazecast.sources.inputs import read_table
from hazecast.sources.warehouse import Warehouse

# Default range of daily training runs to replay.
FIRST_REPLAYED_RUN = datetime(2025, 1, 18, 19, tzinfo=UTC)
LAST_REPLAYED_RUN = datetime(2025, 2, 24, 19, tzinfo=UTC)

_SPLIT_SCHEMA = "fold int, n_train bigint, n_test bigint"


def _load_examples(spark: SparkSession, folder: str) -> Examples:
    return Examples(read_table(spark, folder, GOLD))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete, encoded examples with an exact chronological 80/20 train/test split."""
    split_df = _load_examples(spark, folder).with_holdout_sides()
    return split_df.select(
        "gold_id", "position", "split", *KEY, *MODEL_FEATURES, *LABELS
    )


def embargoed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chronological split, embargoing training rows whose labels may fall in the test period."""
    return _load_examples(spark, folder).with_embargo().select("gold_id", *KEY, "split")


def cv_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each example's train/test role in the five expanding-window backtest folds."""
    return (
        _load_examples(spark, folder)
        .with_fold_roles()
        .select("fold", "gold_id", "position", "role")
    )


def approx_split_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the start time of the holdout set and of each backtest fold."""
    return estimate_split_cutoffs(read_table(spark, folder, GOLD))


def readiness_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each city has enough rows for training, explanation and cleaning."""
    return compute_readiness(read_table(spark, folder, GOLD))


def city_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a city encoder, and return its codes alongside the champion model's."""
    counts_df = materialize(
        labelled(read_table(spark, folder, GOLD)).groupBy("city").count()
    )
    ModelStore(Warehouse.scratch(spark)).save_encoder("candidate", counts_df)
    store = ModelStore(Warehouse.scratch(spark, folder))
    champion_codes_df = with_city_codes(
        store.vocabulary(store.champion_version()), "version"
    )
    joined_df = (
        fit_encoder(counts_df)
        .join(counts_df, "city")
        .join(
            champion_codes_df.select(
                "city", F.col("city_encoded").alias("champion_code")
            ),
            "city",
            "full",
        )
    )
    return joined_df.select(
        "city",
        "city_encoded",
        "champion_code",
        F.zeroifnull("count").alias("labelled_rows"),
    )


def naive_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics for a baseline that always predicts each label's training mean."""
    examples = _load_examples(spark, folder)
    split = examples.holdout
    segmented_df = examples.order.segmented([split.n_train])
    means = (
        segmented_df.filter(split.trains_on(F.col("segment")))
        .select(*map(F.avg, LABELS))
        .first()
    )
    predictions = {
        f"predicted_d{day}": F.lit(mean).cast("double")
        for day, mean in zip(HORIZONS, means, strict=True)
    }
    test_df = unpivot_horizons(
        segmented_df.filter(split.tests_on(F.col("segment"))).withColumns(predictions)
    ).dropna()
    return test_df.groupBy("horizon").agg(
        F.lit(split.n_train).cast("long").alias("n_train"),
        F.count("*").alias("n_test"),
        F.max("predicted").alias("prediction"),
        *error_metrics("rmse", "mae", "r2"),
    )


def ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the ridge candidate, and return the reloaded model's intercept and coefficients per horizon."""
    saved = fit_and_save(
        Warehouse.scratch(spark), _load_examples(spark, folder), "ridge", "candidate"
    )
    terms = [
        (horizon, term, value)
        for horizon in (HORIZONS if saved.version else ())
        for term, value in {
            "intercept": saved.model.intercept_of(horizon),
            **saved.model.weights_of(horizon),
        }.items()
    ]
    return create_small_df(spark, terms, "horizon int, term string, coefficient double")


def _predict_holdout(spark: SparkSession, folder: str, model_type: str) -> DataFrame:
    examples = _load_examples(spark, folder)
    saved = fit_and_save(Warehouse.scratch(spark), examples, model_type, "candidate")
    return unpivot_horizons(
        saved.model.transform(
            repartition_if_small(saved.encode(get_holdout_rows(examples.order)))
        ),
        "gold_id",
    )


def random_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the random forest, and return the reloaded model's holdout predictions."""
    return _predict_holdout(spark, folder, "random_forest")


def boosted_depthwise_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save deep boosted trees with a high learning rate; return the reloaded model's holdout predictions."""
    return _predict_holdout(spark, folder, "boosted_depthwise")


def boosted_histogram_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save small boosted trees with a low learning rate; return the reloaded model's holdout predictions."""
    return _predict_holdout(spark, folder, "boosted_histogram")


def backtest_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RMSE of the naive and ridge candidates on each of five expanding-window folds."""
    examples = _load_examples(spark, folder)
    fits = LinearFits(examples.matrix(examples.folds))
    fold_metrics = [
        (model_type, *split, fits.pooled_rmse(recipe, split))
        for model_type, recipe in LINEAR_RECIPES.items()
        for split in examples.folds
    ]
    return create_small_df(
        spark, fold_metrics, f"model_type string, {_SPLIT_SCHEMA}, rmse double"
    )


def backtest_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RMSE of the random forest and the naive baseline on each of five expanding-window folds."""
    examples = _load_examples(spark, folder)
    fold_metrics = []
    if examples.folds:
        model_types = ("random_forest", "naive_baseline")
        predictions_df = Contest(
            examples, {name: RECIPES[name] for name in model_types}, examples.folds
        ).predictions()
        scores = (
            predictions_df.groupBy("model_type", "fold")
            .agg(*error_metrics("rmse"))
            .collect()
        )
        rmse = {(row.model_type, row.fold): row.rmse for row in scores}
        fold_metrics = [
            (*split, *[rmse[name, split.fold] for name in model_types])
            for split in examples.folds
        ]
    return create_small_df(
        spark, fold_metrics, f"{_SPLIT_SCHEMA}, rmse double, naive_rmse double"
    )


def train_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily training job, and return each candidate's metrics and whether the best one was promoted."""
    return train(Warehouse.scratch(spark, folder))


def _build_median_ridge_pipeline() -> Pipeline:
    """Build a ridge pipeline with a ninth, outlier-robust feature: the median of the two lags and the 24-hour mean."""
    median_expr = "array_sort(array(aqi_lag_1h, aqi_lag_24h, aqi_roll_mean_24h))[1]"
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {median_expr} AS median FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=[*MODEL_FEATURES, "median"], outputCol="with_median"
            ),
            Ridge(features="with_median"),
        ]
    )


def train_own_candidate(spark: SparkSession, folder: str) -> DataFrame:
    """Train a custom Spark ML pipeline and the linear candidates with an empty registry, then serve the best model.

    Returns one row per city and horizon with the reloaded champion's raw forecast and metrics, and the runner-up's RMSE.
    """
    warehouse = Warehouse.scratch(spark)
    gold_df = read_table(spark, folder, GOLD)
    scores_df = train(
        warehouse,
        recipes=LINEAR_RECIPES | {"median_ridge": _build_median_ridge_pipeline},
        gold=gold_df,
    )
    best_df = scores_df.filter("is_best").select(
        F.struct("model_type", "avg_rmse", "cv_rmse_mean", "cv_rmse_std")
    )
    runner_up_df = scores_df.filter("NOT is_best").select(F.min("avg_rmse"))
    forecasts_df = unpivot_forecasts(
        build_city_forecasts(gold_df, ModelStore(warehouse).champion())
    ).withColumn("winner", best_df.scalar())
    return forecasts_df.select(
        "city",
        "horizon",
        "as_of",
        "predicted",
        "winner.*",
        runner_up_df.scalar().alias("runner_up_rmse"),
    )


def lead_time_skill(
    spark: SparkSession,
    folder: str,
    lead_hours: Sequence[int] = (6, 24, 48, 72, 168),
    offset_minutes: Sequence[int] = (0, -20, 45, 60, -30),
) -> DataFrame:
    """Label the history at several lead times; return label statistics and ridge and naive test errors for each."""
    leads = [hours * HOUR for hours in lead_hours]
    offsets = [minutes * MINUTE for minutes in offset_minutes]
    skill_df = compare_lead_times(Warehouse.scratch(spark, folder), leads, offsets)
    return skill_df.select(
        (F.col("lead_minutes") / (HOUR // MINUTE)).cast("int").alias("lead_hours"),
        *skill_df.columns[1:],
    )


def daily_retrain_replay(
    spark: SparkSession,
    folder: str,
    first_run: datetime = FIRST_REPLAYED_RUN,
    last_run: datetime = LAST_REPLAYED_RUN,
) -> DataFrame:
    """Simulate daily retraining of the linear candidates, and return the scores and promotion decisions."""
    return replay_retraining(read_table(spark, folder, GOLD), first_run, last_run)


def per_city_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a ridge model per city, and return its test RMSE alongside that of a city-mean baseline."""
    results_df = train_per_city(Warehouse.scratch(spark, folder))
    return results_df.select(
        "city", "horizon", "n_train", "n_test", "rmse", "naive_rmse"
    )


def purge_and_retrain(
    spark: SparkSession,
    folder: str,
    end: datetime = BACKFILL_END,
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Impute missing readings, then purge them; compare ridge errors on observed rows with and without imputation."""
    warehouse = Warehouse.scratch(spark, folder)
    impute(warehouse, end, days)
    standalone_warehouse = Warehouse(spark, warehouse.root)
    merge_gold(standalone_warehouse)
    return retrain_without_imputed(standalone_warehouse)
