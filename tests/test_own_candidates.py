"""Tests for custom Spark ML regressors, from model selection to serving."""

import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import functions as F

from hazecast import schema
from hazecast.models import explain
from hazecast.models.pipelines import Pipelines, Ridge, fit_pipeline
from hazecast.plans import training
from hazecast.schema import GOLD, LABELS, MODEL_FEATURES
from hazecast.session import run_concurrently
from hazecast.sources.inputs import read_table
from tests import brute_force
from tests.support import make_df


def make_formula_pipeline(prediction_expr: str) -> Pipeline:
    """Build a pipeline that predicts with a fixed SQL expression and has no trainable stages."""
    return Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {prediction_expr} AS prediction FROM __THIS__"
            )
        ]
    )


class UnsaveableTransformer(Estimator, Transformer):
    def _fit(self, dataset):
        return self

    def _transform(self, dataset):
        return dataset.withColumn("prediction", F.lit(1.0))


class ParamStateEstimator(
    Estimator, Transformer, DefaultParamsReadable, DefaultParamsWritable
):
    """Predicts twice the maximum label. The value is stored in a Param, which Spark ML persists."""

    level = Param(Params._dummy(), "level", "what it predicts")

    def _fit(self, dataset):
        return ParamStateEstimator()._set(
            level=2 * dataset.select(F.max("label")).first()[0]
        )

    def _transform(self, dataset):
        return dataset.withColumn("prediction", F.lit(self.getOrDefault("level")))


class AttributeStateEstimator(
    Estimator, Transformer, DefaultParamsReadable, DefaultParamsWritable
):
    """Predicts the mean label. The value is stored in a plain attribute, which Spark ML silently drops on save."""

    level = 0.0

    def _fit(self, dataset):
        self.level = dataset.select(F.avg("label")).first()[0]
        return self

    def _transform(self, dataset):
        return dataset.withColumn("prediction", F.lit(self.level))


@pytest.fixture(scope="module")
def gold(spark, awkward):
    return read_table(spark, awkward, GOLD)


def test_selected_pipeline_backtest_and_forecasts_match_closed_form(
    spark, awkward, tmp_path
):
    def with_median(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(
            middle=pdf[["aqi_lag_1h", "aqi_lag_24h", "aqi_roll_mean_24h"]].median(
                axis=1
            )
        )

    def compute_mse(split, features=(*MODEL_FEATURES, "middle")) -> np.ndarray:
        return brute_force.mean_squared_errors("ridge", *split, features)

    gold_pdf = pd.read_parquet(f"{awkward}/gold_features.parquet")
    gold_pdf[list(LABELS)] = gold_pdf[list(LABELS)].add(
        9 * with_median(gold_pdf).middle.fillna(0), axis=0
    )
    gold_pdf.astype(dict.fromkeys(schema.CALENDAR_FEATURES, "Int32")).to_parquet(
        tmp_path / "gold_features.parquet"
    )
    examples = with_median(brute_force.examples(gold_pdf))
    holdout = brute_force.holdout(examples)
    fold_rmses = [
        compute_mse(fold).mean() ** 0.5 for fold in brute_force.folds(examples)
    ]
    latest_pdf = (
        with_median(brute_force.build_serving_features(gold_pdf))
        .dropna(subset="city_encoded")
        .groupby("city")
        .tail(1)
    )

    forecasts = (
        training.train_own_candidate(spark, str(tmp_path))
        .toArrow()
        .to_pandas()
        .sort_values(["city", "horizon"])
    )

    assert (
        set(forecasts.model_type) == {"median_ridge"}
        and forecasts.as_of[::3].tolist() == latest_pdf.ts.tolist()
    )
    expected = brute_force.predict_ridge(
        holdout[0], latest_pdf, (*MODEL_FEATURES, "middle")
    )
    np.testing.assert_allclose(forecasts.predicted, expected.ravel(), atol=1e-6, rtol=0)
    scores = [
        np.sqrt(compute_mse(holdout)),
        np.mean(fold_rmses),
        np.std(fold_rmses),
        np.sqrt(compute_mse(holdout, MODEL_FEATURES)),
    ]
    np.testing.assert_allclose(
        forecasts.iloc[:, -4:].drop_duplicates(),
        [list(map(np.mean, scores))],
        atol=1e-7,
        rtol=0,
    )


def test_attributions_are_model_agnostic(spark):
    row = dict.fromkeys([*MODEL_FEATURES, *LABELS], 1.0) | {
        "hour": 5.0,
        "month": 4.0,
        "aqi_lag_1h": 11.0,
    }
    df = make_df(spark, schema.build_fields_ddl(tuple(row), "double"), [row])
    model = Pipelines(
        [fit_pipeline(df, make_formula_pipeline("hour * month + 2 * aqi_lag_1h"), 1)]
    )

    attributions_df = explain.with_attributions(
        df, model, dict.fromkeys(MODEL_FEATURES, 1.0), horizon=1
    )

    assert attributions_df.select(*explain.ATTRIBUTION_COLUMNS).first() == (
        0,
        4 * 2.5,
        0,
        3 * 3,
        20,
        0,
        0,
        0,
    )
    assert (
        Pipelines([fit_pipeline(df, Ridge(), 1)]).predict(df, 1, "mean").first().mean
        == 1
    )


def test_failure_cancels_pending_actions(spark):
    started = []

    def slow_action() -> None:
        started.append(threading.Event().wait(0.2))

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, *[slow_action] * 20, at_once=1)

    assert len(started) < 10
