"""Feature attributions and feature importance for forecast models."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.models.kernels import TreeShapley
from hazecast.models.pipelines import Pipelines
from hazecast.models.portable import Model
from hazecast.models.store import SavedModel
from hazecast.operators.examples import (
    MIN_EXPLAIN_ROWS,
    get_explanation_window,
    all_not_null,
    rank_by_time,
    get_holdout_rows,
)
from hazecast.schema import (
    HORIZONS,
    MODEL_FEATURES,
    PREDICTIONS,
    STORED_FEATURES,
    build_fields_ddl,
)
from hazecast.session import create_small_df, repartition_if_small

NEXT_DAY_HORIZON = 1
ATTRIBUTION_COLUMNS = tuple(f"phi_{feature}" for feature in MODEL_FEATURES)

PILOT_SAMPLE_ROWS = 10_000
# A sampled importance estimate is accepted once its tolerance spans at least this many standard errors.
CONFIDENCE_Z_SCORE = 5


def get_explainable_rows(gold: DataFrame, saved: SavedModel) -> DataFrame:
    """Return the encoded rows that have no null features and a city in the model's vocabulary."""
    return saved.encode(gold.where(all_not_null(STORED_FEATURES)))


def with_tree_attributions(
    rows: DataFrame, model: Model, horizon: int = NEXT_DAY_HORIZON
) -> DataFrame:
    """Add the exact Shapley values of the model's trees and the ``base_value`` they are relative to."""
    explainer = TreeShapley(model.leaves_of(horizon), len(MODEL_FEATURES))
    base_df = rows.withColumn(
        "base_value", F.lit(model.intercept_of(horizon) + explainer.expected_value)
    )
    if not model.nodes:
        return base_df.withColumns(dict.fromkeys(ATTRIBUTION_COLUMNS, F.lit(0.0)))

    @F.pandas_udf(build_fields_ddl(ATTRIBUTION_COLUMNS, "double"))
    def shapley_values(features: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            explainer.explain(np.asarray(features, float)), columns=ATTRIBUTION_COLUMNS
        )

    explained_df = base_df.withColumn(
        "_phi", shapley_values.asNondeterministic()(F.struct(*MODEL_FEATURES))
    )
    return explained_df.select(*base_df.columns, "_phi.*")


def _feature_means(rows: DataFrame) -> dict[str, float]:
    return (
        rows.select(
            *[F.zeroifnull(F.avg(feature)).alias(feature) for feature in MODEL_FEATURES]
        )
        .first()
        .asDict()
    )


def _linear_attributions(
    model: Model, horizon: int, means: dict[str, Column | float]
) -> dict[str, Column]:
    weights = model.weights_of(horizon)
    return {
        name: (F.col(feature) - means[feature]) * weights.get(feature, 0.0)
        for name, feature in zip(ATTRIBUTION_COLUMNS, MODEL_FEATURES, strict=True)
    }


def _with_path_attributions(
    rows: DataFrame, model: Pipelines, means: dict[str, Column | float], horizon: int
) -> DataFrame:
    """Add each feature's marginal contribution as features are switched one by one from ``means`` to the row's values.

    Contributions are averaged over one permutation and its reverse, and sum to the total change in prediction. They
    are exact Shapley values unless three or more features interact.
    """
    n = len(MODEL_FEATURES)
    coalitions = [MODEL_FEATURES[:i] for i in range(n + 1)] + [
        MODEL_FEATURES[i:] for i in range(1, n)
    ]
    prediction_cols = {
        coalition: f"_worth_{index}" for index, coalition in enumerate(coalitions)
    }
    scored_df = rows.withColumns(
        {f"_mean_{feature}": F.lit(mean) for feature, mean in means.items()}
    )
    for coalition, name in prediction_cols.items():
        inputs = [
            F.col(feature if feature in coalition else f"_mean_{feature}")
            for feature in MODEL_FEATURES
        ]
        scored_df = model.predict(scored_df, horizon, name, inputs)

    def delta(before: tuple[str, ...], after: tuple[str, ...]) -> Column:
        return F.col(prediction_cols[after]) - F.col(prediction_cols[before])

    attributions = [
        (
            delta(MODEL_FEATURES[:i], MODEL_FEATURES[: i + 1])
            + delta(MODEL_FEATURES[i + 1 :], MODEL_FEATURES[i:])
        )
        / 2
        for i in range(n)
    ]
    return scored_df.select(
        *rows.columns,
        *[
            col.alias(name)
            for col, name in zip(attributions, ATTRIBUTION_COLUMNS, strict=True)
        ],
    )


def _needs_feature_means(model: Model | Pipelines) -> bool:
    return isinstance(model, Pipelines) or bool(model.weights)


def with_attributions(
    rows: DataFrame,
    model: Model | Pipelines,
    means: dict[str, Column | float],
    horizon: int,
) -> DataFrame:
    """Add one attribution column per feature.

    Built-in models use tree Shapley values plus ``weight * (value - mean)``; custom models are treated as black boxes.
    """
    if isinstance(model, Pipelines):
        return _with_path_attributions(rows, model, means, horizon)
    linear_terms = _linear_attributions(model, horizon, means)
    tree_df = with_tree_attributions(rows, model, horizon).drop("base_value")
    return tree_df.withColumns(
        {name: F.col(name) + term for name, term in linear_terms.items()}
    )


def explain_linear(
    rows: DataFrame, model: Model, horizon: int = NEXT_DAY_HORIZON
) -> DataFrame:
    """Decompose each linear ``prediction`` into ``base_value`` (the mean over ``rows``) and eight attributions."""
    scored_df = model.transform(rows).withColumnRenamed(
        PREDICTIONS[HORIZONS.index(horizon)], "prediction"
    )
    means = scored_df.select(
        *[
            F.zeroifnull(F.avg(name)).alias(name)
            for name in (*MODEL_FEATURES, "prediction")
        ]
    ).first()
    return scored_df.withColumns(
        {
            "base_value": F.lit(means.prediction),
            **_linear_attributions(model, horizon, means),
        }
    )


def explain_trees(
    rows: DataFrame, model: Model, horizon: int = NEXT_DAY_HORIZON
) -> DataFrame:
    """Decompose each tree model ``prediction`` into ``base_value`` (the cover-weighted mean) and eight attributions."""
    explained_df = with_tree_attributions(rows, model, horizon)
    return explained_df.withColumn(
        "prediction", sum(map(F.col, ATTRIBUTION_COLUMNS), F.col("base_value"))
    )


def _mean_abs_attributions() -> list[Column]:
    return [
        F.avg(F.abs(name)).alias(feature)
        for name, feature in zip(ATTRIBUTION_COLUMNS, MODEL_FEATURES, strict=True)
    ]


def _rank_features(importances: dict[str, Column]) -> Column:
    """Explode into one row per feature with its ``importance`` and rank (``position``), breaking ties by name."""
    entries = [
        F.struct((-value).alias("negated"), F.lit(name).alias("feature"))
        for name, value in importances.items()
    ]

    def to_ranked_struct(entry: Column, index: Column) -> Column:
        return F.struct(
            entry.feature.alias("feature"),
            (-entry.negated).alias("importance"),
            (index + 1).alias("position"),
        )

    return F.inline(F.transform(F.sort_array(F.array(*entries)), to_ranked_struct))


def holdout_importance(
    gold: DataFrame, saved: SavedModel, horizon: int = NEXT_DAY_HORIZON
) -> DataFrame:
    """Rank features by mean absolute attribution over the latest 20% of the rows labelled for ``horizon``."""
    time_order = rank_by_time(
        get_explainable_rows(gold.where(F.col(f"aqi_d{horizon}").isNotNull()), saved)
    )
    holdout_df = get_holdout_rows(time_order)
    means = (
        _feature_means(holdout_df)
        if _needs_feature_means(saved.model)
        else dict.fromkeys(MODEL_FEATURES, 0.0)
    )
    explained_df = with_attributions(
        repartition_if_small(holdout_df), saved.model, means, horizon
    )
    summary_df = explained_df.agg(
        F.count("*").alias("n_rows"), *_mean_abs_attributions()
    ).where(F.col("n_rows") > 0)
    return summary_df.select(
        _rank_features({feature: F.col(feature) for feature in MODEL_FEATURES}),
        "n_rows",
    )


def built_in_importance(models: DataFrame) -> DataFrame:
    """Rank each stored model's features without data: by normalised split gain, else by absolute next-day weight."""
    splits_df = models.select("version", F.inline("nodes")).where(
        F.col("feature").isNotNull()
    )
    gains = [
        F.sum(F.when(F.col("feature") == feature, F.col("gain")).otherwise(0.0))
        for feature in MODEL_FEATURES
    ]
    gain_df = (
        splits_df.groupBy("version", "horizon", "tree")
        .agg(
            *[
                (gain / F.sum("gain")).alias(feature)
                for gain, feature in zip(gains, MODEL_FEATURES, strict=True)
            ]
        )
        .groupBy("version", "horizon")
        .agg(*[F.avg(feature).alias(feature) for feature in MODEL_FEATURES])
        .groupBy("version")
        .agg(
            *[
                (F.sum(feature) / len(HORIZONS)).alias(feature)
                for feature in MODEL_FEATURES
            ]
        )
    )
    next_day_terms = F.filter("weights", lambda term: term.horizon == NEXT_DAY_HORIZON)
    abs_weights = F.map_from_arrays(
        next_day_terms.feature,
        F.transform(next_day_terms.weight, lambda weight: F.abs(weight)),
    )
    weight_df = models.select(
        "version", F.when(F.size("nodes") == 0, abs_weights).alias("sizes")
    )
    importances = {
        name: F.coalesce(name, F.col("sizes")[name], F.lit(0.0))
        for name in MODEL_FEATURES
    }
    return weight_df.join(gain_df, "version", "left").select(
        "version", _rank_features(importances)
    )


def city_importance(
    gold: DataFrame,
    saved: SavedModel,
    models: DataFrame,
    horizon: int = NEXT_DAY_HORIZON,
) -> DataFrame:
    """Rank features for each city in the model's vocabulary by mean absolute attribution over its recent rows.

    Cities with too few recent rows fall back to the model's built-in importances; ``method`` records which was used.
    """
    built_in_df = built_in_importance(
        models.where(F.col("version") == F.lit(saved.version))
    )
    fallback = dict(built_in_df.select("feature", "importance").collect())

    recent_df = repartition_if_small(
        saved.with_calendar(get_explanation_window(gold)).join(saved.encoder, "city"),
        "city",
    )
    city_means = {
        feature: F.avg(feature).over(Window.partitionBy("city"))
        for feature in MODEL_FEATURES
    }
    means = (
        city_means
        if _needs_feature_means(saved.model)
        else dict.fromkeys(MODEL_FEATURES, 0.0)
    )
    explained_df = with_attributions(recent_df, saved.model, means, horizon)
    summary_df = explained_df.groupBy("city").agg(
        F.count("*").alias("sample_rows"), *_mean_abs_attributions()
    )

    cities_df = (
        gold.select("city")
        .distinct()
        .join(saved.vocabulary, "city", "left_semi")
        .join(summary_df, "city", "left")
    )
    has_enough_rows = F.col("sample_rows") >= MIN_EXPLAIN_ROWS
    importances = {
        name: F.when(has_enough_rows, F.col(name)).otherwise(fallback.get(name, 0.0))
        for name in MODEL_FEATURES
    }
    method = F.when(has_enough_rows, "attribution").otherwise("model")
    ranked_df = cities_df.select(
        "city", method.alias("method"), _rank_features(importances)
    )
    return ranked_df.select("city", "feature", "method", "importance", "position")


def sampled_tree_importance(
    rows: DataFrame,
    model: Model,
    tolerance: float = 0.03,
    horizon: int = NEXT_DAY_HORIZON,
) -> DataFrame:
    """Estimate the mean absolute attributions over ``rows``, each to within ``tolerance`` times their sum.

    A pilot sample estimates the standard deviation, then the sample size grows until the tolerance is met.
    """
    total_rows = rows.count()
    sample_size = PILOT_SAMPLE_ROWS
    estimates = []
    while total_rows and not estimates:
        sample_df = repartition_if_small(
            rows.sample(min(1.0, sample_size / total_rows), seed=0)
        )
        abs_attributions = [F.abs(name) for name in ATTRIBUTION_COLUMNS]
        means, max_stddev = (
            with_tree_attributions(sample_df, model, horizon)
            .select(
                F.array(*map(F.avg, abs_attributions)),
                F.greatest(*map(F.stddev_pop, abs_attributions)),
            )
            .first()
        )
        required_size = (
            math.ceil((CONFIDENCE_Z_SCORE * max_stddev / (tolerance * sum(means))) ** 2)
            if max_stddev
            else 0
        )
        if min(required_size, total_rows) <= sample_size:
            estimates = [
                (feature, total_rows, mean)
                for feature, mean in zip(MODEL_FEATURES, means, strict=True)
            ]
        sample_size = 2 * required_size
    return create_small_df(
        rows.sparkSession, estimates, "feature string, n_rows bigint, importance double"
    )
