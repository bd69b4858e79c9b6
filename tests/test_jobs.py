"""Tests for the tables that batch jobs write, including reruns after an interruption."""

import csv
import json
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hazecast import schema
from hazecast.jobs import audit, backfill, cleanup, gold, ingest, serving
from hazecast.models.portable import Model
from hazecast.models.store import ModelStore
from hazecast.operators.metrics import score_candidates
from hazecast.plans import features_sql
from hazecast.sources.export import export_series
from hazecast.sources.inputs import write_landing_responses, read_landed_responses
from hazecast.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    assert_same_tables,
    at,
    make_df,
    collect_records,
    response,
    run_sql,
    stopping_at,
    collect_tuples,
    write_table,
)

RESPONSES = [
    response(1, "Alpha", at(1), at(1), 0),
    response(2, "alpha", at(2), at(2), 40),
    response(3, "alpha", at(9), at(2), 45),
    response(4, "alpha", at(10), at(2), "-"),
    response(5, "beta", at(7), at(1), 70),
    response(6, None, at(1), at(1), 70),
]


@pytest.fixture
def stocked(spark, awkward) -> Warehouse:
    return Warehouse.scratch(spark, awkward)


def test_ingest_populates_all_tables_and_recovers_from_interruption(spark, warehouse):
    base_row = {"city": "alpha", "ts": at(-100), "aqi": 5}
    write_table(
        warehouse.source,
        schema.SILVER,
        [base_row | {"reading_id": 2}, base_row | {"reading_id": 1, "aqi": 4}],
    )
    write_table(
        warehouse.source,
        schema.GOLD,
        [
            base_row | {"gold_id": 50},
            base_row | {"gold_id": 7, "ts": at(2), "aqi_d1": 1},
        ],
    )
    responses_df = make_df(spark, schema.RESPONSES, RESPONSES)
    baseline = Warehouse.scratch(spark, warehouse.source)

    ingest.ingest(baseline, responses_df)
    with stopping_at(schema.GOLD):
        ingest.ingest(warehouse, responses_df)
    ingest.ingest(warehouse, responses_df)

    assert collect_tuples(baseline.read(schema.BRONZE), "response_id") == [
        (1,),
        (4,),
        (5,),
    ]
    assert collect_tuples(baseline.read(schema.SILVER), "aqi") == [
        (0,),
        (5,),
        (45,),
        (70,),
    ]
    assert collect_tuples(
        baseline.read(schema.STALE_POLLS), "response_id", "age_minutes"
    ) == [(3, 420), (4, 480)]
    quarantined = collect_tuples(
        baseline.read(schema.RESPONSE_QUARANTINE),
        "response_id",
        "stage",
        "reason",
        "body",
    )
    assert quarantined == [
        (4, "rejected", "no_aqi", RESPONSES[3]["body"]),
        (6, "refused", "no_city", RESPONSES[5]["body"]),
    ]
    assert collect_tuples(
        baseline.read(schema.GOLD),
        "gold_id",
        "aqi",
        "aqi_lag_24h",
        "aqi_change_rate",
        "aqi_d1",
    ) == [
        (7, 45, 5, None, None),
        (50, 5, None, None, None),
        (51, 0, 5, -5, None),
        (52, 70, None, None, None),
    ]
    layers = (schema.BRONZE, schema.SILVER, schema.GOLD)
    assert_same_tables(
        warehouse, baseline, *layers, schema.STALE_POLLS, schema.RESPONSE_QUARANTINE
    )


def test_ingest_filters_by_city(spark, warehouse):
    ingest.ingest_bronze(
        warehouse, make_df(spark, schema.RESPONSES, RESPONSES), cities=[" BETA"]
    )

    assert collect_tuples(warehouse.read(schema.BRONZE), "city") == [("beta",)]


def test_malformed_landing_records_are_quarantined(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_responses(
        make_df(
            spark, schema.RESPONSES, [response(1, "alpha", at(microseconds=7), None, 1)]
        ),
        str(landing_dir),
    )
    # Deliberately corrupt lines.
    (landing_dir / "torn.json").write_text('{"response_id": 2, "ci\n{"city": "beta"}\n')

    ingest.ingest_bronze(warehouse, read_landed_responses(spark, str(landing_dir)))

    assert collect_tuples(warehouse.read(schema.BRONZE), "city", "ts") == [
        ("alpha", at(microseconds=7))
    ]
    assert collect_tuples(warehouse.read(schema.RESPONSE_QUARANTINE), "body") == [
        ('{"city":"beta"}',),
        ('{"response_id": 2, "ci',),
    ]


def test_backfill_preserves_observed_readings_and_recovers_from_interruption(
    spark, warehouse
):
    observed = {
        "reading_id": 1,
        "city": "alpha",
        "ts": at(-30),
        "aqi": 100,
        "pm25": 1.0,
    }
    write_table(
        warehouse.source,
        schema.SILVER,
        [observed, observed | {"reading_id": 2, "city": "other"}],
    )
    baseline = Warehouse.scratch(spark, warehouse.source)
    backfill_args = (at(), 5, ["alpha", "new"])

    result = backfill.backfill(baseline, *backfill_args)
    with stopping_at(schema.GOLD):
        backfill.backfill(warehouse, *backfill_args)
    backfill.backfill(warehouse, *backfill_args)

    counts_df = (
        baseline.read(schema.SILVER).groupBy("city", "is_imputed", "pm25").count()
    )
    assert collect_tuples(counts_df, *counts_df.columns) == [
        ("alpha", True, None, 120),
        ("alpha", None, 1.0, 1),
        ("new", True, None, 121),
        ("other", None, 1.0, 1),
    ]
    assert collect_tuples(
        baseline.read(schema.BACKFILL_REPORT), "city", "saved", "skipped"
    ) == [("alpha", 48, 73), ("new", 48, 73)]
    assert baseline.read(schema.GOLD).count() == 96 and (
        result.saved,
        result.skipped,
    ) == (96, 146)
    assert_same_tables(
        warehouse, baseline, schema.SILVER, schema.GOLD, schema.BACKFILL_REPORT
    )


def test_silver_ids_are_unique_after_ingest_reclean_and_backfill(spark, warehouse):
    write_table(
        warehouse.source,
        schema.SILVER,
        [{"reading_id": 2, "city": "alpha", "ts": at(-100), "aqi": 5}],
    )
    write_table(
        warehouse.source,
        schema.BRONZE,
        [{"city": "gamma", "ts": at(), "raw_data": '{"aqi": 9}'}],
    )
    columns = ("reading_id", *schema.READING_COLUMNS)

    ingest.ingest(warehouse, make_df(spark, schema.RESPONSES, RESPONSES))
    ingested_rows = collect_tuples(warehouse.read(schema.SILVER), *columns)
    ingest.clean_bronze(warehouse, warehouse.read(schema.BRONZE))
    backfill.backfill(warehouse, at(), 1, ["alpha"])

    final_rows = collect_tuples(warehouse.read(schema.SILVER), *columns)
    assert [row[0] for row in final_rows] == list(range(2, 2 + 4 + 1 + 25))
    assert final_rows[:4] == ingested_rows


def test_purge_removes_all_imputed_data_after_interruption(warehouse):
    hours = [-400, -100, -77, -76, -28, -4, 3]
    rows = [
        {"reading_id": i, "city": "a", "ts": at(hour), "aqi": 7 * i}
        for i, hour in enumerate(hours)
    ]
    write_table(warehouse.source, schema.SILVER, rows)
    observed_df = warehouse.read(schema.SILVER)
    backfill.impute(warehouse, at(), 5, ["a", "never seen"])
    gold.merge_gold(warehouse)

    with stopping_at(schema.SILVER):
        backfill.purge_imputed(warehouse)
    purge_counts_df = backfill.purge_imputed(warehouse)

    assert collect_tuples(purge_counts_df, "city", "purged") == [
        ("a", 116),
        ("never seen", 121),
    ]
    assert_same_rows(warehouse.read(schema.SILVER), observed_df)
    assert_same_rows(
        warehouse.read(schema.GOLD).drop("gold_id"), gold.build_gold(observed_df)
    )
    assert backfill.purge_imputed(warehouse).isEmpty()


def test_audit_writes_findings_for_each_inconsistent_key(warehouse):
    rows = [
        {
            "city": "a",
            "ts": at(hour),
            "aqi": 1,
            "raw_data": '{"aqi": 1}',
            "reading_id": hour,
        }
        for hour in range(4)
    ]
    write_table(warehouse.source, schema.BRONZE, rows[:3])
    write_table(
        warehouse.source,
        schema.SILVER,
        [*rows[:2], rows[1] | {"reading_id": 9, "aqi": 2}],
    )
    write_table(warehouse.source, schema.GOLD, [*rows[:2], rows[3]])

    audit.audit_layers(warehouse)

    assert [
        (row["ts"], row["findings"])
        for row in collect_records(warehouse.read(schema.AUDIT_FINDINGS), "ts")
    ] == [
        (at(1), ["silver_repeats", "silver_differs", "gold_differs"]),
        (at(2), ["silver_missing"]),
        (at(3), ["gold_orphans"]),
    ]


def test_resampling_produces_labels_for_unaligned_timestamps(warehouse):
    rows = [
        {"reading_id": step, "city": "a", "ts": at(minutes=307 * step), "aqi": step}
        for step in range(20)
    ]
    write_table(warehouse.source, schema.SILVER, rows)

    assert (
        gold.build_gold(warehouse.read(schema.SILVER)).dropna(subset="aqi_d1").isEmpty()
    )
    assert (
        gold.build_gold(gold.resample(warehouse)).dropna(subset="aqi_d1").count()
        == 99 - 24
    )


def test_reclaim_space_deletes_only_current_run_superseded_files_past_retention(
    spark, warehouse
):
    rows = [
        {"gold_id": day, "city": "a", "ts": at(24 * day), "aqi": 1} for day in range(2)
    ]
    warehouse.gold.overwrite(make_df(spark, schema.GOLD, rows))
    warehouse.gold.upsert(make_df(spark, schema.GOLD, [rows[0] | {"aqi": 2}]))
    other_run_dir = Path(warehouse.gold.path, "data", "earlier", "part=2025-03-03")
    other_run_dir.mkdir(parents=True)

    reclaimed = [
        cleanup.reclaim_space(warehouse, [schema.GOLD], timedelta(days)).first()
        for days in (1, 0, 0)
    ]

    assert [(row.files, row.bytes > 0) for row in reclaimed] == [
        (0, False),
        (1, True),
        (0, False),
    ]
    assert collect_tuples(warehouse.read(schema.GOLD), "gold_id", "aqi") == [
        (0, 2),
        (1, 1),
    ]
    assert warehouse.superseded_folders() == [str(other_run_dir)]


def test_merge_gold_is_idempotent(stocked):
    gold.merge_gold(stocked)
    first_merge_df = stocked.read(schema.GOLD)

    gold.merge_gold(stocked)

    assert_same_rows(stocked.read(schema.GOLD), first_merge_df)


def test_late_data_repair_matches_full_rebuild(stocked, awkward):
    silver_df = stocked.read(schema.SILVER)
    is_late = (F.col("ts") == F.lit(at(-2000))) | (
        (F.col("ts") > F.lit(at(150))) & (F.col("aqi") % 4 == 0)
    )
    table = gold.rebuild_gold(stocked, silver_df.filter(~is_late))

    gold.repair_gold(table, silver_df, silver_df.filter(is_late))

    assert_same_rows(table.read(), run_sql(awkward, features_sql.BUILT_GOLD))


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (gold.mature_labels, schema.LABELS),
        (gold.repair_calendars, schema.CALENDAR_FEATURES),
    ],
)
def test_gold_updates_change_only_target_columns_and_are_idempotent(
    stocked, job, columns
):
    before_df = stocked.read(schema.GOLD)

    changed_df = job(stocked).select("gold_id", *columns)

    after_df = stocked.read(schema.GOLD)
    assert_same_rows(after_df.drop(*columns), before_df.drop(*columns))
    assert_same_rows(
        after_df.subtract(before_df).select("gold_id", *columns), changed_df
    )
    assert job(stocked).isEmpty()


def test_frozen_rows_are_removed_only_for_requested_cities(warehouse):
    rows = [
        {"city": city, "ts": at(20 * step), "aqi": 7 + step * (city == "c")}
        for city in "abc"
        for step in range(5)
    ]
    write_table(warehouse.source, schema.GOLD, rows)

    with stopping_at(schema.GOLD):
        cleanup.remove_frozen_rows(warehouse, ["a", "c"], max_repeats=1)
    first_df = cleanup.remove_frozen_rows(warehouse, ["a", "c"], max_repeats=1)
    second_df = cleanup.remove_frozen_rows(warehouse, ["a", "c"], max_repeats=1)

    assert collect_tuples(first_df, "city", "removed") == [("a", 3), ("c", 0)]
    assert collect_tuples(second_df, "city", "removed") == [("a", 0), ("c", 0)]
    assert_same_rows(
        cleanup.remove_frozen_rows(
            warehouse, ["a", "c"], 1, run_id=first_df.first().run_id
        ),
        first_df,
    )
    assert collect_tuples(
        warehouse.read(schema.GOLD).groupBy("city").count(), "city", "count"
    ) == [("a", 2), ("b", 5), ("c", 5)]


def test_reading_deduplication_is_idempotent(warehouse):
    rows = [
        {"reading_id": i, "city": city, "ts": at(), "aqi": i}
        for i, city in enumerate("aabb")
    ]
    write_table(warehouse.source, schema.SILVER, rows)

    assert collect_tuples(
        cleanup.remove_duplicate_readings(warehouse, ["a"]), "aqi", "removed"
    ) == [(0, 1)]
    assert collect_tuples(
        cleanup.remove_duplicate_readings(warehouse), "aqi", "removed"
    ) == [(0, 0), (2, 1)]
    assert collect_tuples(warehouse.read(schema.SILVER), "aqi") == [(0,), (2,)]


def test_export_is_sorted_by_city_and_timestamp(stocked, tmp_path, as_if_huge):
    silver_df = stocked.silver.read()
    cities = ["busy", "город"]

    export_series(silver_df, str(tmp_path / "export"), ["aqi", "pm25"], cities)

    files = sorted((tmp_path / "export").glob("*.csv"))
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    expected = collect_tuples(
        silver_df.filter(F.col("city").isin(cities)), "city", "ts", "aqi"
    )
    assert [
        (row["city"], at().fromisoformat(row["ts_local"]), int(row["aqi"]))
        for row in rows
    ] == expected
    assert list(rows[0]) == ["city", "position", "ts_utc", "ts_local", "aqi", "pm25"]


@pytest.fixture
def served(spark, warehouse) -> Warehouse:
    """Return a warehouse whose champion model forecasts 135, 146 and 90 for its only known city."""
    rows = [
        {"city": "d'alpha", "ts": at(23), "aqi": 160},
        {"city": "unknown", "ts": at(10), "aqi": 301},
    ]
    write_table(
        warehouse.source,
        schema.GOLD,
        [*rows, {"city": "silent", "ts": at(-30), "aqi": 400}],
    )
    write_table(
        warehouse.source,
        schema.REGISTRY,
        [{"version": "v1", "model_type": "naive_baseline", "trained_at": at()}],
    )
    ModelStore(warehouse).save(
        "v1", Model([134.6, 146.5, 90.0]), make_df(spark, "city string", rows[:1])
    )
    return warehouse


def test_forecasts_are_published_as_one_json_record_per_city(served):
    serving.publish_forecasts(served)

    [file] = served.read(schema.FORECAST_RECORDS).inputFiles()
    assert json.loads(Path(urlparse(file).path).read_text()) == {
        "city": "d'alpha",
        "version": "v1",
        "as_of": "2025-03-03T23:00:00Z",
        "forecast": [
            {"day": 1, "date": "2025-03-04", "aqi": 135},
            {"day": 2, "date": "2025-03-05", "aqi": 146},
            {"day": 3, "date": "2025-03-06", "aqi": 90},
        ],
        "max_aqi": 146,
        "alert_level": "Unhealthy for Sensitive Groups",
    }


def test_publishing_selected_cities_preserves_other_forecasts(served):
    serving.publish_forecasts(served)

    assert serving.publish_forecasts(served, ["unknown"]).isEmpty()
    assert collect_tuples(served.read(schema.FORECAST_RECORDS), "city") == [
        ("d'alpha",)
    ]


def test_serve_cities_returns_series_and_outcome_per_city(served):
    result = serving.serve_cities(served, [" D'Alpha\t", "Unknown", " "])

    assert collect_tuples(result.outcomes, "city", "outcome") == [
        ("", "blank"),
        ("d'alpha", "ok"),
        ("unknown", "unknown_city"),
    ]
    assert collect_tuples(result.series, "city", "series", "position", "aqi") == [
        ("d'alpha", "forecast", 1, 135),
        ("d'alpha", "forecast", 2, 146),
        ("d'alpha", "forecast", 3, 90),
        ("d'alpha", "history", 1, 160),
        ("unknown", "history", 1, 301),
    ]


def test_alert_is_resent_only_when_aqi_band_changes(spark, served):
    def upsert_and_dispatch(hour: float, aqi: int):
        served.gold.upsert(
            make_df(
                spark, schema.GOLD, [{"city": "d'alpha", "ts": at(hour), "aqi": aqi}]
            )
        )
        return collect_tuples(serving.dispatch_alerts(served, at(24)), "message")

    initial_alerts = collect_records(serving.dispatch_alerts(served, at(24)), "message")

    assert [(row["message"], row["is_stale"]) for row in initial_alerts] == [
        (
            "D'Alpha: AQI 135 (Unhealthy for Sensitive Groups) expected on 2025-03-04",
            False,
        ),
        (
            "D'Alpha: AQI 146 (Unhealthy for Sensitive Groups) expected on 2025-03-05",
            False,
        ),
        ("D'Alpha: AQI 160 (Unhealthy) measured on 2025-03-03", False),
        ("Unknown: AQI 301 (Hazardous) measured on 2025-03-03", True),
    ]
    assert upsert_and_dispatch(23.25, 170) == []
    assert upsert_and_dispatch(23.5, 210) == [
        ("D'Alpha: AQI 210 (Very Unhealthy) measured on 2025-03-03",)
    ]
