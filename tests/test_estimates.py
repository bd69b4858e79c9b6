"""Sketch- and sample-based estimates stay within their error bounds on data large enough to need approximation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazecast.plans import evaluation, explanation, feed, training
from hazecast.schema import MODEL_FEATURES
from tests import brute_force
from tests.support import collect_records, run_sql


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward) -> str:
    return f"{data_root}/sf0.1" if request.param == "large" else awkward


def assert_quantile(
    values: pd.Series, estimate, fraction: float, rank_error: float
) -> None:
    assert (values < estimate).sum() <= (fraction + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (fraction - rank_error) * len(values) - 1
    assert (values == estimate).any()


def test_split_cutoffs(spark, folder):
    timestamps = brute_force.examples(
        pd.read_parquet(f"{folder}/gold_features.parquet")
    ).ts

    cutoffs = collect_records(training.approx_split_cutoffs(spark, folder), "boundary")

    assert [row["fraction"] for row in cutoffs] == [
        1 / 6,
        2 / 6,
        3 / 6,
        4 / 6,
        5 / 6,
        0.8,
    ]
    for row in cutoffs:
        assert row["n"] == len(timestamps)
        assert_quantile(timestamps, row["cutoff_ts"], row["fraction"], 0.001)


def test_error_quantiles(spark, folder):
    predictions = pd.read_parquet(f"{folder}/backtest_predictions.parquet").dropna(
        subset="fold"
    )
    predictions = predictions.assign(
        error=(predictions.predicted - predictions.actual).abs()
    )
    groups = (
        predictions[np.isfinite(predictions.error)]
        .groupby(["run_id", "model_type", "horizon"])
        .error
    )

    quantiles = evaluation.approx_error_quantiles(spark, folder).collect()

    assert len(quantiles) == len(groups)
    for row in quantiles:
        errors = groups.get_group((row.run_id, row.model_type, row.horizon))
        assert row.n == len(errors)
        for name, fraction in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_quantile(errors, row[name], fraction, 0.005)


def test_distinct_readings(spark, folder):
    exact = run_sql(
        folder,
        """SELECT station_id, count(*) AS landed_rows, count(DISTINCT doc ->> '$.data.time.iso') AS readings
        FROM (SELECT station_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM feed_responses)
        WHERE station_id IS NOT NULL AND (doc ->> '$.status') = 'ok' AND (doc ->> '$.data.time.iso') != ''
            AND json_type(doc, '$.data.time.iso') = 'VARCHAR'
        GROUP BY ALL ORDER BY ALL""",
    )

    estimated = collect_records(
        feed.approx_distinct_readings(spark, folder), "station_id"
    )

    assert estimated == [
        row | {"readings": pytest.approx(row["readings"], 0.05, 2)}
        for row in exact.to_pylist()
    ]


def test_tree_importance(spark, folder):
    attributions_df = explanation.tree_shap(spark, folder)
    *exact, row_count = attributions_df.select(
        *[F.avg(F.abs(f"phi_{name}")) for name in MODEL_FEATURES], F.count("*")
    ).first()

    estimated = {
        row.feature: row
        for row in explanation.approx_tree_importance(spark, folder).collect()
    }

    assert {row.n_rows for row in estimated.values()} == {row_count}
    np.testing.assert_allclose(
        [estimated[name].importance for name in MODEL_FEATURES],
        exact,
        atol=0.03 * sum(exact),
    )
