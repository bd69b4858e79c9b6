"""Query tests on small synthetic inputs with hand-computed results: ties, constant targets and boundary values."""

from datetime import UTC, date, datetime, timedelta

import pytest

from hazecast import schema
from hazecast.models.store import ModelStore
from hazecast.plans import (
    evaluation,
    explanation,
    features,
    feed,
    quality,
    serving,
    training,
)
from hazecast.sources.warehouse import Warehouse
from tests.support import at, response, collect_tuples, write_table

SENSITIVE = "Unhealthy for Sensitive Groups"
INPUTS = {
    "responses": schema.RESPONSES,
    "stations": schema.STATIONS,
    "requests": schema.REQUESTS,
    "backtests": schema.BACKTESTS,
    "silver": schema.SILVER,
    "gold": schema.GOLD,
    "runs": schema.RUN_LOG,
    "registry": schema.REGISTRY,
    "models": schema.MODELS,
    "encoders": schema.ENCODERS,
}
# Champion model with two encoded cities. It predicts the 1-hour AQI lag for day 1 and 0 for later horizons.
CHAMPION = {
    "registry": [{"version": "v1", "model_type": "ridge", "trained_at": at()}],
    "models": [
        {
            "version": "v1",
            "intercepts": [0.0] * 3,
            "weights": [{"horizon": 1, "feature": "aqi_lag_1h", "weight": 1.0}],
            "nodes": [],
        }
    ],
    "encoders": [{"version": "v1", "city": city} for city in ("a", "l'île-b")],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return the selected columns as sorted tuples. Omitted tables are empty."""

    def run_query(query, columns: str, **tables) -> list[tuple]:
        for name, table_spec in INPUTS.items():
            write_table(tmp_path, table_spec, tables.get(name, []))
        return collect_tuples(query(spark, str(tmp_path)), *columns.split())

    return run_query


def example(gold_id: int, ts: datetime, city: str = "a", **overrides) -> dict:
    return (
        dict.fromkeys(schema.GOLD_COLUMNS, 1)
        | {"gold_id": gold_id, "city": city, "ts": ts}
        | overrides
    )


def readings(*rows: tuple[datetime, int], city: str = "a") -> list[dict]:
    return [
        {"reading_id": i, "city": city, "ts": ts, "aqi": aqi}
        for i, (ts, aqi) in enumerate(rows)
    ]


def make_requests(endpoint: str, *rows: tuple[datetime, str | None]) -> list[dict]:
    return [
        {"request_id": i, "requested_at": ts, "endpoint": endpoint, "city": city}
        for i, (ts, city) in enumerate(rows)
    ]


def predicted(
    model_type: str, horizon: int, actual: float, prediction: float | None, **overrides
) -> dict:
    row = {
        "run_id": "r",
        "model_type": model_type,
        "city": "a",
        "ts": at(),
        "horizon": horizon,
    }
    return row | {"actual": actual, "predicted": prediction} | overrides


def make_run_log_entry(
    run_id: str, model_type: str, ts: datetime, *rmses: float | None
) -> dict:
    return {"run_id": run_id, "model_type": model_type, "ts": ts} | dict(
        zip(("rmse_d1", "rmse_d2", "rmse_d3"), rmses)
    )


def leaf(horizon: int, tree: int, value: float, node: int = 0) -> dict:
    return {
        "horizon": horizon,
        "tree": tree,
        "node": node,
        "leaf_value": value,
        "cover": 1,
    }


def make_tree_model(version: str, *nodes: dict) -> dict:
    return {
        "version": version,
        "intercepts": [0.0] * 3,
        "weights": [],
        "nodes": list(nodes),
    }


def test_model_without_splits_has_zero_importances_sorted_by_feature_name(run):
    split = leaf(1, 1, None) | {
        "feature": "month",
        "threshold": 1.0,
        "left_node": 1,
        "right_node": 2,
        "gain": 4.0,
    }
    models = [
        make_tree_model("flat", leaf(1, 0, 5.0)),
        make_tree_model("split", leaf(1, 0, 5.0), split, leaf(2, 0, 5.0)),
    ]

    result = run(
        explanation.model_importance,
        "version position feature importance",
        models=models,
    )

    assert result[:8] == [
        ("flat", position, name, 0.0)
        for position, name in enumerate(sorted(schema.MODEL_FEATURES), 1)
    ]
    assert result[8:10] == [
        ("split", 1, "month", pytest.approx(1 / 3)),
        ("split", 2, "aqi_change_rate", 0.0),
    ]


def test_linear_shap_equals_weighted_deviation_from_mean(run):
    gold = [example(1, at(1), aqi_lag_1h=10), example(2, at(2), aqi_lag_1h=30, hour=9)]
    gold += [example(3, at(3), "unknown"), example(4, at(4), month=None)]

    result = run(
        explanation.linear_shap,
        "gold_id base_value prediction phi_aqi_lag_1h phi_hour",
        gold=gold,
        **CHAMPION,
    )

    assert result == [(1, 20, 10, -10, 0), (2, 20, 30, 10, 0)]


def test_boosting_curve_adds_one_tree_per_round_for_every_version(run):
    versions = [f"v{i}" for i in range(9)]
    tables = {
        "gold": [example(i, at(i), aqi_d1=10 * i) for i in range(5)],
        "models": [
            make_tree_model(version, leaf(1, 0, 30.0), leaf(1, 1, 12.0))
            for version in versions
        ],
        "registry": [
            {"version": version, "model_type": "boosted_histogram"}
            for version in versions
        ],
        "encoders": [{"version": version, "city": "a"} for version in versions],
    }

    result = run(
        evaluation.boosting_round_curve, "version horizon rounds rmse", **tables
    )

    assert result == [
        (version, 1, *point) for version in versions for point in ((1, 10), (2, 2))
    ]


def test_promotion_requires_strictly_lower_rmse_than_model_registered_before_run(run):
    registry = [
        {"version": "v1", "trained_at": at(1), "metrics": {"avg_rmse": 2.0}},
        {"version": "v2", "trained_at": at(3), "metrics": {"avg_rmse": 1.0}},
        {"version": "v3", "trained_at": at(3), "metrics": {}},
    ]
    runs = [
        make_run_log_entry(run_id, "ridge", at(hour), 1, 2, 3)
        for run_id, hour in {"a": 1, "b": 3, "c": 4}.items()
    ]
    columns = "run_id incumbent_version incumbent_rmse promote"

    result = run(evaluation.champion_gate, columns, registry=registry, runs=runs)

    assert result == [
        ("a", None, None, True),
        ("b", "v1", 2, False),
        ("c", "v3", 999, True),
    ]


def test_best_candidate_breaks_ties_by_candidate_order(run):
    runs = [
        make_run_log_entry("r", name, at(), 3, 2, 1)
        for name in ("another", "boosted_depthwise", "ridge", "ridge")
    ]
    runs.append(make_run_log_entry("r", "naive_baseline", at(), 0, 0, None))

    assert run(
        evaluation.best_candidate, "model_type avg_rmse candidates", runs=runs
    ) == [("ridge", 2, 3)]


def test_leaderboard_averages_per_horizon_rmse_instead_of_pooling(run):
    errors_by_model = {
        "naive_baseline": (4, 4, 4),
        "ridge": (0, 0, 9),
        "random_forest": (3, 3, 3),
        "boosted_depthwise": (0, 0),
    }
    rows = [
        predicted(name, horizon, 0, error)
        for name, errors in errors_by_model.items()
        for horizon, error in enumerate(errors, 1)
    ]

    assert run(
        evaluation.skill_leaderboard,
        "position model_type avg_rmse skill",
        backtests=rows,
    ) == [
        (1, "ridge", 3, 0.25),
        (2, "random_forest", 3, 0.25),
        (3, "naive_baseline", 4, 0),
    ]


def test_margin_is_significant_only_if_robust_to_leave_one_day_out(run):
    errors_by_model = {
        "ridge": (1, 1),
        "random_forest": (1, 7),
        "naive_baseline": (9, 9),
        "boosted_depthwise": (20,),
    }
    rows = [
        predicted(name, horizon, 0, error, ts=at(24 * day))
        for name, errors in errors_by_model.items()
        for day, error in enumerate(errors)
        for horizon in schema.HORIZONS
    ]

    result = run(
        evaluation.margin_significance,
        "leader rival days margin std_error is_clear",
        backtests=rows,
    )

    assert result[-3:] == [
        ("ridge", "boosted_depthwise", 2, 19, None, False),
        ("ridge", "naive_baseline", 2, 8, 0, True),
        ("ridge", "random_forest", 2, 4, 3, False),
    ]


def test_r2_can_be_negative_and_is_zero_or_one_for_constant_target(run):
    pairs_by_horizon = {
        1: [(0, 4), (4, 0), (1, float("nan")), (1, None)],
        2: [(0.1, 0.1)] * 3,
        3: [(5, 8), (5, 2)],
    }
    rows = [
        predicted("ridge", horizon, *pair)
        for horizon, pairs in pairs_by_horizon.items()
        for pair in pairs
    ]

    assert run(evaluation.horizon_metrics, "horizon n rmse mae r2", backtests=rows) == [
        (1, 2, 4, 4, -3),
        (2, 3, 0, 0, 1),
        (3, 2, 3, 3, 0),
    ]


def test_city_errors_pool_folds_and_horizons_and_exclude_holdout(run):
    rows = [
        predicted("ridge", 1, 0, 7, fold=0),
        predicted("ridge", 2, 20, 19, fold=4),
        predicted("ridge", 1, 0, 99),
    ]

    assert run(evaluation.city_error_report, "n bias mae rmse r2", backtests=rows) == [
        (2, 3, 4, 5, 0.75)
    ]


def test_embargo_starts_exactly_max_label_lookahead_before_test_period(run):
    timestamps = [at(0), at(27.5, microseconds=-1), at(27.5), at(100)]
    gold = [
        *(example(i, ts) for i, ts in enumerate(timestamps)),
        example(4, at(100), "b"),
    ]

    result = run(training.embargoed_split, "gold_id split", gold=gold)

    assert [split for _, split in result] == [
        "train",
        "train",
        "embargo",
        "embargo",
        "test",
    ]


def test_readiness_flags_at_row_count_thresholds(run):
    gold = [example(i, at(i), hour=None if i >= 55 else 1) for i in range(100)]
    gold.append(example(100, at(), "b", aqi_d3=None))
    columns = "city gold_rows labelled_rows trainable_rows explain_rows can_train can_explain can_clean"

    assert run(training.readiness_counts, columns, gold=gold) == [
        ("a", 100, 100, 55, 5, True, True, True),
        ("b", 1, 0, 0, 1, False, False, False),
    ]


def test_city_vocabulary_is_saved_and_ordered_by_code_point(
    run, warehouse, monkeypatch
):
    original_scratch = Warehouse.scratch
    monkeypatch.setattr(
        Warehouse,
        "scratch",
        lambda spark, source=None: (
            original_scratch(spark, source) if source else warehouse
        ),
    )
    gold = [
        example(1, at(), "a", hour=None),
        example(2, at(), "Z"),
        example(3, at(), "c", aqi_d1=None),
    ]

    result = run(
        training.city_encode,
        "city city_encoded champion_code labelled_rows",
        gold=gold,
        **CHAMPION,
    )

    assert result == [("Z", 0, None, 1), ("a", 1, 0, 1), ("l'île-b", None, 1, 0)]
    assert collect_tuples(ModelStore(warehouse).vocabulary("candidate"), "city") == [
        ("Z",),
        ("a",),
    ]


def test_ingest_funnel_counts_superseded_response_on_its_fetch_date(run):
    polls = [
        (1, "a", 1, 10),
        (1, "a", 1, 10),
        (2, " ", 2, 10),
        (3, "a", 25, 11),
        (4, "a", 26, "-"),
    ]
    rows = [
        response(response_id, city, at(hour), at(), aqi)
        for response_id, city, hour, aqi in polls
    ]
    columns = "fetch_date landed_rows responses refused rejected superseded saved"

    result = run(feed.ingest_funnel, columns, responses=rows)

    assert result == [
        (date(2025, 3, 3), 3, 2, 1, 0, 1, 0),
        (date(2025, 3, 4), 2, 2, 0, 1, 0, 1),
    ]


def test_station_lookup_is_case_insensitive_but_does_not_trim_whitespace(run):
    rows = make_requests(
        "health", (at(), "ÉTÉ"), (at(), "ÉTÉ"), (at(), "été "), (at(), None)
    )
    stations = [{"city": "été", "station_id": "st-1"}]

    assert run(
        feed.station_lookup,
        "city station is_mapped requests",
        requests=rows * 2,
        stations=stations,
    ) == [("ÉTÉ", "st-1", True, 2), ("été ", "été ", False, 1)]


def test_median_update_interval_interpolates_between_middle_values(run):
    rows = readings(*((at(hour), 1) for hour in (0, 0, 0.5, 1.5, 3.5, 9.5))) + readings(
        (at(), 1), city="b"
    )
    columns = "city readings median_step_minutes max_step_minutes hourly_share"

    assert run(quality.update_cadence, columns, silver=rows) == [
        ("a", 5, 90, 360, 0.25),
        ("b", 1, None, None, None),
    ]


def test_hourly_coverage_reports_earliest_of_tied_longest_gaps(run):
    first_slot = datetime(2025, 2, 24, 23, tzinfo=UTC)
    rows = readings(
        (first_slot - timedelta.resolution, 1),
        (first_slot + timedelta(hours=360, minutes=59), 1),
    )
    columns = "city observed_slots missing_slots longest_hole longest_hole_start"

    assert run(
        quality.hourly_coverage,
        columns,
        silver=rows,
        stations=[{"city": "b", "station_id": "st-1"}],
    ) == [("a", 1, 720, 360, first_slot), ("b", 0, 721, 721, first_slot)]


def test_hourly_resample_forward_fills_up_to_six_hours(run):
    rows = readings(
        (at(0), 1), (at(9, microseconds=-1), 2), (at(19.25), 3), (at(19.5), 4)
    )

    result = run(features.hourly_resample, "ts aqi readings", silver=rows)

    hours_by_aqi = {1: range(7), 2: range(9, 15), 4: [20]}
    counts_by_hour = {0: 1, 9: 1, 20: 2}
    assert result == [
        (at(hour), aqi, counts_by_hour.get(hour, 0))
        for aqi, hours in hours_by_aqi.items()
        for hour in hours
    ]


def test_recent_readings_deduplicates_corrections_before_limiting_to_thirty(run):
    rows = readings(
        *((at(hour), hour) for hour in range(31)), (at(30), 99), (at(1), 98)
    )

    result = run(quality.recent_readings, "position aqi", silver=rows)

    assert result == [(1, 98), *((hour, hour) for hour in range(2, 30)), (30, 99)]


def test_current_conditions_at_six_hour_and_one_day_boundaries(run):
    latest_ts = datetime(2025, 3, 26, 18, tzinfo=UTC)
    rows = readings(
        (latest_ts - timedelta(days=1), 10),
        (latest_ts - timedelta(hours=1), 40),
        (latest_ts, 7),
        (latest_ts, 100),
    )
    rows += readings((latest_ts - timedelta.resolution, 101), city="b")
    columns = (
        "city aqi aqi_change_rate aqi_lag_24h aqi_roll_mean_24h alert_level is_stale"
    )

    assert run(quality.current_conditions, columns, silver=rows) == [
        ("a", 100, 60, 10, 70, "Moderate", False),
        ("b", 101, None, None, None, SENSITIVE, True),
    ]


def test_local_day_ends_at_19_utc(run):
    rows = readings(
        (at(1), -5),
        (at(2), 50),
        (at(3), 0),
        (at(19, microseconds=-1), 51),
        (at(19), 301),
    )

    assert run(
        quality.daily_band_counts,
        "local_date alert_level readings max_aqi share",
        silver=rows,
    ) == [
        (date(2025, 3, 3), "Good", 3, 50, 0.75),
        (date(2025, 3, 3), "Moderate", 1, 51, 0.25),
        (date(2025, 3, 4), "Hazardous", 1, 301, 1),
    ]


def test_history_requests_return_24_readings_or_one_empty_row(run):
    gold = [example(i, at(i), aqi=i) for i in range(25)]
    rows = make_requests("history", (at(), " A\t"), (at(), None), (at(), "elsewhere"))

    result = run(
        serving.answer_history_requests,
        "request_id position http_status aqi",
        gold=gold,
        requests=rows * 2,
    )

    assert result == [
        *((0, position, 200, 25 - position) for position in range(1, 25)),
        (1, 0, 400, None),
        (2, 0, 200, None),
    ]


def test_replayed_forecast_is_stale_only_when_older_than_three_hours(run):
    gold = [example(1, at(0), aqi_lag_1h=100.5), example(2, at(9), aqi_lag_1h=101.5)]
    rows = make_requests(
        "predict",
        *(
            (ts, "A")
            for ts in (at(microseconds=-1), at(3), at(3, microseconds=1), at(9))
        ),
    )
    columns = "request_id max_aqi alert_level is_stale"

    result = run(
        serving.forecast_request_replay, columns, gold=gold, requests=rows, **CHAMPION
    )

    assert result == [
        (1, 100, "Moderate", False),
        (2, 100, "Moderate", True),
        (3, 102, SENSITIVE, False),
    ]


def test_forecast_verification_uses_first_match_of_three_exact_timestamps(run):
    rows = readings(
        (at(24), 50), (at(23.5), 1), (at(23.5), 51), (at(48.5), 20), (at(72.25), 30)
    )
    gold = [example(1, at(), aqi_lag_1h=50)]

    result = run(
        serving.forecast_verification,
        "horizon actual_aqi error same_band",
        gold=gold,
        silver=rows,
        **CHAMPION,
    )

    assert result == [(1, 51, -1, False), (2, 20, -20, True), (3, None, None, None)]


def test_alert_levels_use_rounded_forecasts_and_unrounded_labels(run):
    gold = [
        example(i, at(i), aqi_lag_1h=lag, aqi_d2=50.25)
        for i, lag in enumerate((50.5, 1, 2, 51))
    ]

    assert run(
        serving.alert_confusion,
        "actual_level predicted_level n cities share",
        gold=gold,
        **CHAMPION,
    ) == [("Moderate", "Good", 3, 1, 0.75), ("Moderate", "Moderate", 1, 1, 0.25)]


def test_dashboard_snapshot_is_stale_only_when_older_than_three_hours(run):
    stale_cutoff = datetime(2025, 2, 23, 21, tzinfo=UTC)
    gold = [
        example(1, stale_cutoff, aqi=300),
        example(
            2, stale_cutoff - timedelta.resolution, "l'île-b", aqi=301, aqi_lag_1h=150
        ),
    ]
    columns = "display_name current_colour age_hours is_stale level_d1"

    result = run(serving.dashboard_snapshot, columns, gold=gold, **CHAMPION)

    assert result == [
        ("A", "#6a1b9a", 3, False, "Good"),
        ("L'Île-B", "#7e0023", 3, True, SENSITIVE),
    ]


def test_chart_series_splits_only_at_gaps_over_three_hours(run):
    post_gap_ts = at(6, microseconds=1)
    gold = [
        example(i, ts, aqi=i, aqi_lag_1h=70)
        for i, ts in enumerate((at(0), at(3), post_gap_ts))
    ]

    assert run(
        serving.dashboard_chart_series,
        "series ts label aqi segment",
        gold=gold,
        **CHAMPION,
    ) == [
        ("forecast", at(24), "2025-03-04", 70, None),
        ("forecast", at(48), "2025-03-05", 0, None),
        ("forecast", at(72), "2025-03-06", 0, None),
        ("gap", post_gap_ts, None, None, None),
        ("history", at(0), "2025-03-03 05:00", 0, 1),
        ("history", at(3), "2025-03-03 08:00", 1, 1),
        ("history", post_gap_ts, "2025-03-03 11:00", 2, 2),
    ]
