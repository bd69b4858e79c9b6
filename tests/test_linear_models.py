from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hazecast.operators.examples import Split, fold_splits, holdout_split
from hazecast.plans import quality_sql, serving, shared_sql, streams_sql, training
from hazecast.schema import GOLD, HORIZONS, LABELS, MODEL_FEATURES, STORED_FEATURES
from hazecast.sources.inputs import read_table
from tests import brute_force
from tests.support import assert_same_rows, at, collect_records, run_sql, settings


@pytest.fixture(scope="module")
def gold(awkward) -> pd.DataFrame:
    return pd.read_parquet(f"{awkward}/gold_features.parquet")


def test_holdout_and_fold_split_sizes():
    assert holdout_split(103) == Split(None, 82, 21)
    assert fold_splits(103) == [
        Split(fold, start, 17) for fold, start in enumerate([18, 35, 52, 69, 86])
    ]
    assert fold_splits(5) == []


def test_ridge_coefficients_match_penalised_least_squares(
    spark, awkward, gold, any_size
):
    expected = brute_force.ridge(brute_force.holdout(brute_force.examples(gold))[0])

    coefficients = {
        (row.horizon, row.term): row.coefficient
        for row in training.ridge_fit(spark, awkward).collect()
    }

    assert len(coefficients) == 27
    actual = [
        [coefficients[horizon, term] for horizon in HORIZONS]
        for term in ("intercept", *MODEL_FEATURES)
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-8)


def test_backtests_refit_on_every_fold(spark, awkward, gold, as_if_huge):
    folds = brute_force.folds(brute_force.examples(gold))

    rows = training.backtest_linear(spark, awkward).collect()

    assert len({(row.model_type, row.fold) for row in rows}) == len(rows) == 10
    for row in rows:
        train, test = folds[row.fold]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.rmse == pytest.approx(
            brute_force.mean_squared_errors(row.model_type, train, test).mean() ** 0.5,
            1e-9,
        )


def test_city_models_do_not_depend_on_adaptive_execution(spark, awkward):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        no_aqe_df = training.per_city_ridge(spark, awkward)

    assert_same_rows(no_aqe_df, training.per_city_ridge(spark, awkward))


def test_retrain_replay_matches_daily_training_from_scratch(
    spark, awkward, gold, any_size
):
    first_run = at(19, days=-6)
    last_run = at(19, days=9)
    expected, champion_rmse = [], None
    for run_at in pd.date_range(first_run, last_run):
        labelled_pdf = gold[gold.ts <= run_at - timedelta(hours=72.5)].dropna(
            subset=list(LABELS)
        )
        train, test = brute_force.holdout(brute_force.examples(labelled_pdf))
        if len(labelled_pdf) >= 100:
            model_types = ("naive_baseline", "ridge")
            best_rmse, best_model_type = min(
                (
                    np.sqrt(brute_force.mean_squared_errors(name, train, test)).mean(),
                    name,
                )
                for name in model_types
            )
            promoted = champion_rmse is None or best_rmse < champion_rmse
            previous_rmse = champion_rmse and pytest.approx(champion_rmse, 1e-9)
            expected.append(
                (
                    run_at,
                    len(train),
                    len(test),
                    best_model_type,
                    pytest.approx(best_rmse, 1e-9),
                    previous_rmse,
                    promoted,
                )
            )
            champion_rmse = best_rmse if promoted else champion_rmse

    replayed = collect_records(
        training.daily_retrain_replay(spark, awkward, first_run, last_run), "run_at"
    )

    assert [tuple(row.values()) for row in replayed] == expected
    assert replayed[-1]["avg_rmse"] == replayed[-2]["avg_rmse"]


def test_feed_to_forecast_end_to_end(spark, awkward):
    gold_pdf = run_sql(awkward, streams_sql.GOLD_FROM_FEED).to_pandas()
    cities = sorted(set(gold_pdf.dropna(subset=list(LABELS)).city))
    latest_pdf = (
        gold_pdf.sort_values("ts")
        .drop_duplicates("city", keep="last")
        .set_index("city")
        .loc[cities]
    )
    inputs = (
        latest_pdf.assign(city_encoded=range(len(cities)))[list(MODEL_FEATURES)]
        .fillna(0)
        .to_numpy(float)
    )
    coefs = brute_force.ridge(brute_force.holdout(brute_force.examples(gold_pdf))[0])

    rows = collect_records(serving.feed_to_forecast(spark, awkward), "city", "horizon")

    assert [(row["city"], row["as_of"], row["forecast_date"]) for row in rows] == [
        (city, ts, ts.tz_convert("UTC").date() + timedelta(days=day))
        for city, ts in latest_pdf.ts.items()
        for day in HORIZONS
    ]
    np.testing.assert_allclose(
        [row["predicted"] for row in rows],
        (coefs[0] + inputs @ coefs[1:]).ravel(),
        atol=1e-7,
    )


def test_models_with_and_without_imputed_history_share_observed_test_set(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.001"
    observed_sql = f"SELECT city, ts, aqi FROM ({shared_sql.CURRENT_SILVER})"
    mixed_sql = f"{observed_sql} UNION ALL SELECT city, ts, aqi FROM ({quality_sql.IMPUTED_READINGS})"
    mixed_pdf, observed_pdf = (
        run_sql(data_dir, shared_sql.build_gold_sql(sql)).to_pandas()
        for sql in (mixed_sql, observed_sql)
    )
    test = brute_force.holdout(brute_force.examples(observed_pdf))[1]

    result = (
        training.purge_and_retrain(spark, data_dir).toPandas().sort_values("horizon")
    )

    for history, gold_pdf in {"mixed": mixed_pdf, "real": observed_pdf}.items():
        examples, cities = brute_force.examples(gold_pdf), sorted(
            set(gold_pdf.dropna(subset=list(LABELS)).city)
        )
        train = examples[
            [
                key < (test.ts.iloc[0], test.city.iloc[0])
                for key in zip(examples.ts, examples.city)
            ]
        ]
        mse = brute_force.mean_squared_errors(
            "ridge", train, test.assign(city_encoded=test.city.map(cities.index))
        )
        actual = result[result.history == history]
        assert set(zip(actual.gold_rows, actual.n_train, actual.n_test)) == {
            (len(gold_pdf), len(train), len(test))
        }
        np.testing.assert_allclose(actual.rmse, np.sqrt(mse), 1e-8)
