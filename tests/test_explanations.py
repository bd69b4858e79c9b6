import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from hazecast.models import explain
from hazecast.plans import explanation, explanation_sql
from hazecast.schema import MODEL_FEATURES, STORED_FEATURES
from tests import brute_force
from tests.made_up import CHAMPION
from tests.support import collect_records, run_sql

FEATURES = list(MODEL_FEATURES)


@pytest.fixture(scope="module")
def champion(awkward) -> dict:
    [model] = pq.read_table(
        f"{awkward}/model_store.parquet", filters=[("version", "=", CHAMPION)]
    ).to_pylist()
    return model


@pytest.fixture(scope="module")
def known(awkward) -> pd.DataFrame:
    """Return the Gold rows for cities in the champion model's encoder, with the city label-encoded."""
    cities = sorted(
        pd.read_parquet(f"{awkward}/encoder_cities.parquet")
        .query("version == @CHAMPION")
        .city
    )
    gold = pd.read_parquet(f"{awkward}/gold_features.parquet").query("city in @cities")
    return (
        gold.assign(city_encoded=gold.city.map(cities.index))
        .set_index("gold_id")
        .sort_values(["ts", "city"])
    )


@pytest.fixture(scope="module")
def exact(champion, known) -> pd.DataFrame:
    return brute_force.compute_shapley_values(
        champion["nodes"], known.dropna(subset=list(STORED_FEATURES))
    )


def compute_expected_ranking(
    champion: dict, rows: pd.DataFrame, tree_shap: pd.DataFrame
) -> list[tuple]:
    weights = pd.Series(
        {
            term["feature"]: term["weight"]
            for term in champion["weights"]
            if term["horizon"] == 1
        }
    )
    linear_shap = (rows[FEATURES] - rows[FEATURES].mean()) * weights.reindex(
        FEATURES, fill_value=0
    )
    importances = (tree_shap.loc[rows.index, FEATURES] + linear_shap).abs().mean()
    ranked = sorted(importances.items(), key=lambda pair: (-pair[1], pair[0]))
    return [
        (name, pytest.approx(value, abs=1e-10), rank)
        for rank, (name, value) in enumerate(ranked, 1)
    ]


def to_ranking_tuples(rows: list[dict]) -> list[tuple]:
    return [(row["feature"], row["importance"], row["position"]) for row in rows]


def test_tree_shap_matches_brute_force_shapley_values(spark, awkward, champion, exact):
    result = explanation.tree_shap(spark, awkward).toPandas().set_index("gold_id")

    assert sorted(result.index) == sorted(exact.index)
    result = result.loc[exact.index]
    np.testing.assert_allclose(
        result[list(explain.ATTRIBUTION_COLUMNS)], exact[FEATURES], atol=1e-10
    )
    np.testing.assert_allclose(
        result.base_value, champion["intercepts"][0] + exact["empty"]
    )
    np.testing.assert_allclose(
        result.prediction, champion["intercepts"][0] + exact["full"]
    )
    assert (result.phi_month == 0).all()


def test_holdout_importance_uses_latest_20_percent_of_rows(
    spark, awkward, champion, known, exact, any_size
):
    holdout_rows = brute_force.holdout(
        known.dropna(subset=[*STORED_FEATURES, "aqi_d1"])
    )[1]

    result = collect_records(explanation.explain_holdout(spark, awkward), "position")

    assert to_ranking_tuples(result) == compute_expected_ranking(
        champion, holdout_rows, exact
    )
    assert {row["n_rows"] for row in result} == {len(holdout_rows)}


def test_city_importance_falls_back_to_built_in_importance_for_short_histories(
    spark, awkward, champion, known, exact
):
    sql = f"FROM ({explanation_sql.BUILT_IN_IMPORTANCE}) WHERE version = '{CHAMPION}' ORDER BY position"
    built_in_ranking = [
        (name, pytest.approx(value), rank)
        for name, value, rank in to_ranking_tuples(run_sql(awkward, sql).to_pylist())
    ]

    result = collect_records(
        explanation.dashboard_importance(spark, awkward), "position"
    )

    assert {row["city"] for row in result} == set(known.city)
    for city, rows in known.groupby("city"):
        recent_rows = rows.dropna(subset="aqi_lag_1h").tail(50).dropna(subset=FEATURES)
        city_result = [row for row in result if row["city"] == city]
        assert {row["method"] for row in city_result} == {
            "model" if city == "lone" else "attribution"
        }
        assert to_ranking_tuples(city_result) == (
            built_in_ranking
            if city == "lone"
            else compute_expected_ranking(champion, recent_rows, exact)
        )


def test_sample_size_grows_until_importances_meet_tolerance(
    spark, awkward, exact, monkeypatch
):
    monkeypatch.setattr(explain, "PILOT_SAMPLE_ROWS", 20)
    importances = exact[FEATURES].abs().mean()

    result = (
        explanation.approx_tree_importance(spark, awkward)
        .toPandas()
        .set_index("feature")
        .loc[FEATURES]
    )

    assert set(result.n_rows) == {len(exact)}
    np.testing.assert_allclose(
        result.importance, importances, atol=0.03 * importances.sum()
    )
    assert result.importance["month"] == 0
