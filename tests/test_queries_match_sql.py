"""Check every query that can be expressed in SQL against its reference SQL."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow.compute as pc
import pytest

from hazecast.plans import (
    all_queries,
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    quality,
    quality_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from hazecast.schema import LAYERS
from tests.made_up import CHAMPION
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    copy_tables,
    run_sql,
    settings,
)

REFERENCE_SQL = {
    feed.ingest_layers: feed_sql.INGESTED_GOLD,
    feed.feed_to_bronze: feed_sql.BRONZE_FROM_FEED,
    feed.bronze_upsert: feed_sql.MERGED_BRONZE,
    feed.silver_clean: feed_sql.CLEAN_READINGS,
    feed.silver_rejects: feed_sql.REJECTED_DOCUMENTS,
    feed.silver_upsert: feed_sql.MERGED_SILVER,
    feed.quarantined_responses: feed_sql.QUARANTINED_RESPONSES,
    feed.poll_staleness: feed_sql.POLL_AGES,
    feed.ingest_funnel: feed_sql.DAILY_FUNNEL,
    feed.station_check: feed_sql.STATION_STATUS,
    feed.station_uptime: feed_sql.DAILY_UPTIME,
    feed.station_lookup: feed_sql.REQUESTED_STATIONS,
    features.lag_features: features_sql.LAGS,
    features.rolling_mean_24h: features_sql.ROLLING_MEANS,
    features.horizon_labels: features_sql.LABEL_SOURCES,
    features.gold_build: features_sql.BUILT_GOLD,
    features.backfill_history: features_sql.BACKFILLED_GOLD,
    features.backfill_counts: features_sql.BACKFILL_COUNTS,
    features.label_maturation: features_sql.MATURED_LABELS,
    features.late_reading_repair: features_sql.REPAIRED_GOLD_ROWS,
    features.calendar_zone_repair: features_sql.CORRECTED_CALENDARS,
    features.layer_export: features_sql.EXPORTED_SERIES,
    quality.silver_dedup: quality_sql.DEDUPLICATED_READINGS,
    quality.frozen_cleanup: quality_sql.GOLD_WITHOUT_FROZEN_ROWS,
    quality.frozen_cleanup_counts: quality_sql.FROZEN_ROW_COUNTS,
    quality.frozen_runs: quality_sql.FROZEN_EPISODES,
    quality.history_gaps: quality_sql.GAPS,
    quality.update_cadence: quality_sql.CADENCE,
    quality.hourly_coverage: quality_sql.SLOT_COVERAGE,
    quality.profile_fill: quality_sql.IMPUTED_READINGS,
    quality.recent_readings: quality_sql.RECENT_READINGS,
    quality.current_conditions: quality_sql.LATEST_CONDITIONS,
    quality.daily_band_counts: quality_sql.BAND_COUNTS,
    training.training_set: training_sql.TRAINING_MATRIX,
    training.embargoed_split: training_sql.EMBARGOED_SPLIT,
    training.cv_folds: training_sql.FOLD_ASSIGNMENTS,
    training.readiness_counts: training_sql.READINESS,
    training.city_encode: training_sql.COMPARED_CITY_CODES,
    training.naive_baseline: training_sql.NAIVE_SCORES,
    evaluation.horizon_metrics: evaluation_sql.HOLDOUT_METRICS,
    evaluation.skill_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.cv_summary: evaluation_sql.BACKTEST_SUMMARY,
    evaluation.city_error_report: evaluation_sql.CITY_ERRORS,
    evaluation.run_log_append: evaluation_sql.UNLOGGED_RUNS,
    evaluation.best_candidate: evaluation_sql.BEST_LOGGED_CANDIDATES,
    evaluation.champion_gate: evaluation_sql.GATE_DECISIONS,
    evaluation.register_champion: evaluation_sql.PROMOTIONS,
    evaluation.rescore_versions: evaluation_sql.RESCORED_VERSIONS,
    evaluation.boosting_round_curve: evaluation_sql.BOOSTING_CURVES,
    serving.champion_health: serving_sql.CHAMPION_HEALTH,
    serving.serving_features: serving_sql.SERVING_INPUTS,
    serving.forecast_all_cities: serving_sql.FORECAST_DAYS,
    serving.forecast_revisions: serving_sql.OUTLOOK_CHANGES,
    serving.score_gold_history: serving_sql.SCORED_HISTORY,
    serving.answer_forecast_requests: serving_sql.FORECAST_RESPONSES,
    serving.answer_history_requests: serving_sql.HISTORY_RESPONSES,
    serving.forecast_request_replay: serving_sql.REPLAYED_RESPONSES,
    serving.forecast_verification: serving_sql.VERIFIED_FORECASTS,
    serving.alert_confusion: serving_sql.LEVEL_CONFUSION,
    serving.dashboard_snapshot: serving_sql.DASHBOARD_CARDS,
    serving.dashboard_chart_series: serving_sql.CHART_SERIES,
    explanation.explain_sample: explanation_sql.EXPLANATION_WINDOW,
    explanation.linear_shap: explanation_sql.LINEAR_ATTRIBUTIONS,
    explanation.model_importance: explanation_sql.BUILT_IN_IMPORTANCE,
    feed.ingest_run_history: feed_sql.INGEST_RUN_COUNTS,
    features.hourly_resample: features_sql.HOURLY_SERIES,
    quality.layer_audit: quality_sql.AUDIT_COUNTS,
    quality.reclaim_space: quality_sql.STORED_ROW_COUNTS,
    evaluation.margin_significance: evaluation_sql.JACKKNIFED_MARGINS,
    streams.stream_ingest_layers: streams_sql.GOLD_FROM_FEED,
    streams.stream_silver_clean: streams_sql.CLEANING_COUNTS,
    streams.stream_frozen_flags: streams_sql.FROZEN_FLAGS,
    streams.stream_horizon_labels: streams_sql.LABELLED_EXAMPLES,
    streams.stream_current_alerts: streams_sql.CURRENT_ALERTS,
    streams.stream_stale_stations: streams_sql.FEED_STATUS,
    streams.stream_forecast_refresh: serving_sql.CITY_FORECASTS,
    streams.stream_request_outcomes: streams_sql.HOURLY_OUTCOMES,
}


@pytest.fixture(scope="class")
def outcomes(request, spark, tables) -> dict[Callable, Future]:
    """Return a future for each selected query in the class. Queries run concurrently, as one leaves most cores idle."""
    data_dir, conf = tables
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with settings(spark, conf), ThreadPoolExecutor(5) as pool:
        return {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in reversed(queries)
        }


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def tables(data_root):
        return f"{data_root}/sf0.01", {}

    @parametrize_queries(REFERENCE_SQL)
    def test_query(self, tables, outcomes, query):
        expected = run_sql(tables[0], REFERENCE_SQL[query])
        assert expected.num_rows > 0
        assert_same_rows(outcomes[query].result(), expected)


class TestAwkwardTablesAsIfHuge(TestSampleTables):
    @pytest.fixture(scope="class")
    @staticmethod
    def tables(awkward):
        return awkward, LARGE_INPUT_SETTINGS


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def tables(awkward, tmp_path_factory):
        return (
            copy_tables(
                awkward,
                tmp_path_factory.mktemp("empty"),
                lambda name, table: table.slice(0, 0),
            ),
            {},
        )

    @parametrize_queries(all_queries().values())
    def test_query(self, outcomes, query):
        no_champion = {
            "version": None,
            "model_type": None,
            "trained_at": None,
            "known_cities": 0,
            "model_loaded": False,
        }
        zero_counts = {
            "inserted": 0,
            "replaced": 0,
            "skipped": 0,
            "live_keys": 0,
            "is_expired": False,
        }
        runs = [
            {"run_at": run_at, "layer": layer}
            for run_at in feed.SCHEDULED_RUNS
            for layer in LAYERS
        ]
        empty_metrics = {
            "labelled": 0,
            "off_target": 0,
            "n_train": 0,
            "n_test": 0,
            "rmse": None,
            "naive_rmse": None,
        }
        expected = {
            serving.champion_health: [no_champion],
            feed.ingest_run_history: [run | zero_counts for run in runs],
            training.lead_time_skill: [
                {"lead_hours": hours} | empty_metrics for hours in (6, 24, 48, 72, 168)
            ],
        }.get(query, [])
        actual = outcomes[query].result().to_pylist()
        assert len(actual) == len(expected) and all(row in actual for row in expected)


class TestChampionWithoutStoredModel:
    @pytest.fixture(scope="class")
    @staticmethod
    def tables(awkward, tmp_path_factory):
        def drop_champion_model(name, table):
            return (
                table.filter(pc.field("version") != CHAMPION)
                if name == "model_store"
                else table
            )

        return (
            copy_tables(
                awkward, tmp_path_factory.mktemp("unloadable"), drop_champion_model
            ),
            {},
        )

    @parametrize_queries(
        [
            serving.champion_health,
            serving.answer_forecast_requests,
            serving.dashboard_chart_series,
            training.city_encode,
        ]
    )
    def test_query(self, tables, outcomes, query):
        assert_same_rows(
            outcomes[query].result(), run_sql(tables[0], REFERENCE_SQL[query])
        )


def test_gold_upsert_preserves_existing_ids_and_assigns_unique_new_ids(
    spark, awkward, as_if_huge
):
    merged_df = features.gold_upsert(spark, awkward)

    assert_same_rows(
        merged_df.drop("gold_id"),
        run_sql(awkward, features_sql.MERGED_GOLD_WITHOUT_IDS),
    )
    existing_df = merged_df.filter("action != 'inserted'").select(
        "gold_id", "city", "ts"
    )
    assert_same_rows(
        existing_df, run_sql(awkward, "SELECT gold_id, city, ts FROM gold_features")
    )
    assert merged_df.select("gold_id").dropna().distinct().count() == merged_df.count()


def test_serve_named_city_returns_readings_and_forecast(spark, data_root):
    data_dir = f"{data_root}/sf0.01"

    assert_same_rows(
        serving.serve_named_city(spark, data_dir),
        run_sql(data_dir, serving_sql.BUSIEST_CITY_SERIES),
    )
