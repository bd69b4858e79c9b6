"""Feature attribution queries for the stored models' next-day forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.models import explain
from hazecast.models.store import ModelStore
from hazecast.operators.examples import get_explanation_window
from hazecast.schema import GOLD, KEY, MODELS, STORED_FEATURES
from hazecast.session import repartition_if_small
from hazecast.sources.inputs import read_table
from hazecast.sources.warehouse import Warehouse

_EXPLAINED_COLUMNS = (
    "gold_id",
    "base_value",
    "prediction",
    *explain.ATTRIBUTION_COLUMNS,
)


def _open_model_store(spark: SparkSession, folder: str) -> ModelStore:
    return ModelStore(Warehouse.scratch(spark, folder))


def explain_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's recent rows with complete features, used as the background dataset for its explanation."""
    return get_explanation_window(read_table(spark, folder, GOLD)).select(
        "gold_id", *KEY, "position", *STORED_FEATURES
    )


def linear_shap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute SHAP values for every prediction of the latest linear model."""
    saved_model = _open_model_store(spark, folder).newest(F.size("weights") > 0)
    features_df = explain.get_explainable_rows(
        read_table(spark, folder, GOLD), saved_model
    )
    return explain.explain_linear(features_df, saved_model.model).select(
        *_EXPLAINED_COLUMNS
    )


def tree_shap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact SHAP values for every prediction of the latest tree model."""
    saved_model = _open_model_store(spark, folder).newest(F.size("nodes") > 0)
    features_df = repartition_if_small(
        explain.get_explainable_rows(read_table(spark, folder, GOLD), saved_model)
    )
    return explain.explain_trees(features_df, saved_model.model).select(
        *_EXPLAINED_COLUMNS
    )


def approx_tree_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the latest tree model's mean absolute attributions from a sample of the full history."""
    saved_model = _open_model_store(spark, folder).newest(F.size("nodes") > 0)
    return explain.sampled_tree_importance(
        explain.get_explainable_rows(read_table(spark, folder, GOLD), saved_model),
        saved_model.model,
    )


def model_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored model's built-in feature importances."""
    return explain.built_in_importance(read_table(spark, folder, MODELS))


def explain_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the champion model's features by attribution over the most recent 20% of examples."""
    return explain.holdout_importance(
        read_table(spark, folder, GOLD), _open_model_store(spark, folder).champion()
    )


def dashboard_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the champion model's features by importance for each city."""
    gold = read_table(spark, folder, GOLD)
    models_df = read_table(spark, folder, MODELS)
    return explain.city_importance(
        gold, _open_model_store(spark, folder).champion(), models_df
    )
