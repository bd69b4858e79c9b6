"""Evaluate stored models on the current holdout set without refitting. Versions are grouped to share each pass."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.models.portable import Model
from hazecast.models.store import ModelStore, SavedModel
from hazecast.operators.encoding import with_city_codes
from hazecast.operators.keyed import join_by_city
from hazecast.operators.metrics import average_rmse, unpivot_horizons, error_metrics
from hazecast.schema import HORIZONS, LABELS, MODEL_FEATURES
from hazecast.session import materialize, create_small_df, repartition_if_small

_ERRORS_SCHEMA = "version string, horizon int, rounds int, is_whole boolean, n_rows bigint, rmse double"


def _compute_staged_errors(
    test_df: DataFrame, models: dict[str, Model], codes_df: DataFrame
) -> DataFrame:
    """Compute the RMSE per version and horizon using the first ``rounds`` trees, from zero to all (``is_whole``)."""
    model_params = {
        version: [
            (
                model.intercept_of(horizon),
                np.array(
                    [
                        model.weights_of(horizon).get(feature, 0.0)
                        for feature in MODEL_FEATURES
                    ]
                ),
                model.trees_of(horizon),
            )
            for horizon in HORIZONS
        ]
        for version, model in models.items()
    }

    def compute_squared_errors(batches):
        for batch in batches:
            for version, version_pdf in batch.groupby("version"):
                features = np.asarray(version_pdf[list(MODEL_FEATURES)], float)
                for horizon, label, (intercept, weights, trees) in zip(
                    HORIZONS, LABELS, model_params[version], strict=True
                ):
                    residuals = (
                        version_pdf[label].to_numpy() - intercept - features @ weights
                    )
                    errors = trees.staged_squared_errors(features, residuals)
                    stages_pdf = pd.DataFrame(
                        {"rounds": np.arange(len(errors)), "squared_error": errors}
                    )
                    yield stages_pdf.assign(
                        version=version,
                        horizon=horizon,
                        trees=trees.count,
                        n=len(version_pdf),
                    )

    model_codes_df = codes_df.where(F.col("version").isin(list(models)))
    encoded_df = repartition_if_small(
        join_by_city(test_df, model_codes_df).select(
            "version", *MODEL_FEATURES, *LABELS
        )
    )
    schema = "version string, horizon int, rounds int, trees int, n bigint, squared_error double"
    return (
        encoded_df.mapInPandas(compute_squared_errors, schema)
        .groupBy(
            "version",
            "horizon",
            "rounds",
            (F.col("rounds") == F.col("trees")).alias("is_whole"),
        )
        .agg(
            F.sum("n").alias("n_rows"),
            F.sqrt(F.sum("squared_error") / F.sum("n")).alias("rmse"),
        )
    )


def _compute_pipeline_errors(
    test_df: DataFrame, saved: SavedModel, codes_df: DataFrame
) -> DataFrame:
    """Compute a black-box model's RMSE, one row per horizon, in the same schema as ``_compute_staged_errors``."""
    scored_df = saved.model.transform(
        join_by_city(test_df, codes_df.where(F.col("version") == saved.version))
    )
    stage_cols = (F.lit(0).alias("rounds"), F.lit(True).alias("is_whole"))
    errors_df = (
        unpivot_horizons(scored_df, "version")
        .groupBy("version", "horizon")
        .agg(*error_metrics("n", "rmse"))
    )
    return errors_df.select(
        "version", "horizon", *stage_cols, F.col("n").alias("n_rows"), "rmse"
    )


def _compute_group_errors(
    test_df: DataFrame, group: list[SavedModel], codes_df: DataFrame
) -> Iterator[DataFrame]:
    """Yield the errors for a group of models. Built-in models with the same time zone are scored in a single pass."""
    for zone, representative in {saved.zone: saved for saved in group}.items():
        zone_df, zone_models = representative.with_calendar(test_df), [
            saved for saved in group if saved.zone == zone
        ]
        if built_in := {
            saved.version: saved.model
            for saved in zone_models
            if isinstance(saved.model, Model)
        }:
            yield _compute_staged_errors(zone_df, built_in, codes_df)
        yield from (
            _compute_pipeline_errors(zone_df, saved, codes_df)
            for saved in zone_models
            if saved.version not in built_in
        )


def _compute_all_errors(
    test_df: DataFrame, store: ModelStore, predicate: Column, codes_df: DataFrame
) -> DataFrame:
    """Compute staged errors group by group, materializing each result so only one group's models are in memory."""
    error_dfs = (
        df
        for group in store.in_groups(predicate)
        for df in _compute_group_errors(test_df, group, codes_df)
    )
    return reduce(
        DataFrame.union,
        map(materialize, error_dfs),
        create_small_df(test_df.sparkSession, [], _ERRORS_SCHEMA),
    )


def compare_versions(
    test_df: DataFrame, store: ModelStore, predicate: Column, encoders_df: DataFrame
) -> DataFrame:
    """Return the RMSE per horizon of each model matching ``predicate``, on the cities common to all their encoders."""
    versions_df = store.versions(predicate)
    codes_df = with_city_codes(
        encoders_df.join(versions_df, "version", "left_semi"), "version"
    )
    common_cities_df = (
        codes_df.groupBy("city").count().where(F.col("count") == versions_df.count())
    )
    errors_df = _compute_all_errors(
        test_df, store, predicate, codes_df.join(common_cities_df, "city", "left_semi")
    ).where("is_whole")
    rmse_cols = [
        F.max(F.when(F.col("horizon") == horizon, F.col("rmse"))).alias(
            f"rmse_d{horizon}"
        )
        for horizon in HORIZONS
    ]
    versions_df = errors_df.groupBy("version").agg(
        F.max("n_rows").alias("n_rows"), *rmse_cols
    )
    return versions_df.withColumn("avg_rmse", average_rmse())


def boosting_curves(
    test_df: DataFrame, store: ModelStore, predicate: Column, encoders_df: DataFrame
) -> DataFrame:
    """Return the RMSE per horizon after each tree of each model matching ``predicate``, on its encoder's cities."""
    codes_df = with_city_codes(
        encoders_df.join(store.versions(predicate), "version", "left_semi"), "version"
    )
    errors_df = _compute_all_errors(test_df, store, predicate, codes_df)
    return errors_df.where(F.col("rounds") > 0).select(
        "version", "horizon", "rounds", "rmse"
    )
