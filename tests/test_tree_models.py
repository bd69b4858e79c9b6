import numpy as np
import pandas as pd
import pytest
from hazecast.operators.examples import Examples
from hazecast.plans import training
from hazecast.schema import CANDIDATES, GOLD, GOLD_COLUMNS, LABELS, MODEL_FEATURES
from hazecast.sources.inputs import read_table
from tests import brute_force
from tests.support import at

ALL_FEATURES = frozenset(MODEL_FEATURES)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def sample_examples(sample) -> pd.DataFrame:
    return brute_force.examples(pd.read_parquet(f"{sample}/gold_features.parquet"))


@pytest.fixture(scope="module")
def coarse() -> pd.DataFrame:
    """Return examples with low-cardinality features, so that binning is lossless."""
    rng = np.random.default_rng(1)
    features_pdf = pd.DataFrame(
        rng.integers(0, 6, (600, len(MODEL_FEATURES))), columns=MODEL_FEATURES
    ).assign(month=3, segment=0)
    signal = features_pdf.hour * features_pdf.aqi_lag_1h + 9 * (
        features_pdf.city_encoded > 2
    )
    return features_pdf.assign(
        **{
            label: horizon * signal + rng.normal(size=len(features_pdf))
            for horizon, label in enumerate(LABELS, 1)
        }
    )


def predict_greedy_tree(
    pdf: pd.DataFrame, residuals: pd.Series, depth: int, min_leaf_rows: int
) -> pd.Series:
    """Fit a regression tree by exhaustive split search and return its in-sample predictions."""
    candidate_splits = [
        pdf[feature] <= threshold
        for feature in MODEL_FEATURES
        for threshold in sorted(set(pdf[feature]))
    ]
    valid_splits = [
        left
        for left in candidate_splits
        if min(left.sum(), (~left).sum()) >= min_leaf_rows
    ]
    if depth == 0 or not valid_splits:
        return residuals * 0 + residuals.mean()
    left = max(
        valid_splits,
        key=lambda left: sum(
            residuals[mask].sum() ** 2 / mask.sum() for mask in (left, ~left)
        ),
    )
    return pd.concat(
        [
            predict_greedy_tree(pdf[mask], residuals[mask], depth - 1, min_leaf_rows)
            for mask in (left, ~left)
        ]
    )


@pytest.mark.parametrize(
    "fit",
    [
        training.random_forest_fit,
        training.boosted_depthwise_fit,
        training.boosted_histogram_fit,
    ],
)
def test_tree_candidates_beat_naive_baseline_on_holdout(
    spark, sample, sample_examples, fit
):
    train, test = brute_force.holdout(sample_examples)

    result = fit(spark, sample).toPandas().pivot(index="gold_id", columns="horizon")

    assert sorted(result.index) == sorted(test.gold_id)
    actual = result.actual.loc[test.gold_id].to_numpy()
    predicted = result.predicted.loc[test.gold_id].to_numpy()
    np.testing.assert_array_equal(actual, test[list(LABELS)])
    naive_rmse = np.sqrt(
        brute_force.mean_squared_errors("naive_baseline", train, test)
    ).mean()
    assert np.sqrt(((predicted - actual) ** 2).mean(axis=0)).mean() < 0.6 * naive_rmse
    if fit is training.random_forest_fit:
        labels = train[list(LABELS)].to_numpy()
        assert (
            (labels.min(axis=0) <= predicted) & (predicted <= labels.max(axis=0))
        ).all()


def test_random_forest_beats_naive_baseline_across_folds(spark, awkward):
    folds = brute_force.folds(
        brute_force.examples(pd.read_parquet(f"{awkward}/gold_features.parquet"))
    )

    result = training.backtest_forest(spark, awkward).toPandas().sort_values("fold")

    assert list(zip(result.n_train, result.n_test)) == [
        (len(train), len(test)) for train, test in folds
    ]
    naive_rmses = [
        brute_force.mean_squared_errors("naive_baseline", *fold).mean() ** 0.5
        for fold in folds
    ]
    np.testing.assert_allclose(result.naive_rmse, naive_rmses)
    assert result.rmse.mean() < result.naive_rmse.mean()


def test_train_and_promote_evaluates_all_five_candidates(
    spark, sample, sample_examples
):
    train, test = brute_force.holdout(sample_examples)
    registry = pd.read_parquet(f"{sample}/model_registry.parquet").sort_values(
        "trained_at"
    )

    result = (
        training.train_and_promote(spark, sample).toPandas().set_index("model_type")
    )

    assert sorted(result.index) == sorted(CANDIDATES)
    assert set(zip(result.n_train, result.n_test)) == {(len(train), len(test))}
    for name in CANDIDATES[:2]:
        fold_rmses = [
            brute_force.mean_squared_errors(name, *fold).mean() ** 0.5
            for fold in brute_force.folds(sample_examples)
        ]
        expected = [
            np.sqrt(brute_force.mean_squared_errors(name, train, test)).mean(),
            np.mean(fold_rmses),
            np.std(fold_rmses),
        ]
        assert result.loc[
            name, ["avg_rmse", "cv_rmse_mean", "cv_rmse_std"]
        ].tolist() == pytest.approx(expected, 1e-9)
    for name in CANDIDATES[2:]:
        assert result.avg_rmse[name] < result.avg_rmse["naive_baseline"]
        assert result.cv_rmse_mean[name] < result.cv_rmse_mean["naive_baseline"]
    assert result.index[result.is_best].tolist() == [result.avg_rmse.idxmin()]
    beats_champion = result.avg_rmse.min() < dict(registry.metrics.iloc[-1])["avg_rmse"]
    assert result.promoted.equals(result.is_best & beats_champion)
