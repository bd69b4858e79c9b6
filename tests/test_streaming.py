"""Batch-by-batch tests of the streaming jobs. Each delivery restarts the stream from its checkpoint."""

import pytest

from hazecast import schema
from hazecast.jobs.gold import build_gold
from hazecast.models.portable import Model
from hazecast.models.store import ModelStore
from hazecast.streaming import layers, live
from hazecast.streaming.runner import landed_rows, replay_as_stream
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    response,
    stopping_at,
    collect_tuples,
    write_table,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    landing_path = str(tmp_path / "landing")

    def run_batch(job, table_spec: schema.TableSpec, rows: list[dict]) -> None:
        if rows:
            make_df(spark, table_spec, rows).coalesce(1).write.mode("append").parquet(
                landing_path
            )
        job(warehouse, landed_rows(spark, landing_path, table_spec)).awaitTermination()

    return run_batch


@pytest.fixture
def champion(spark, warehouse) -> None:
    """Register a champion model for cities "a" and "b" whose day-1 forecast equals the 1-hour AQI lag."""
    write_table(
        warehouse.source,
        schema.REGISTRY,
        [{"version": "v1", "model_type": "ridge", "trained_at": at()}],
    )
    model = Model(
        [0.0, 1.0, 2.0], [{"horizon": 1, "feature": "aqi_lag_1h", "weight": 1.0}]
    )
    ModelStore(warehouse).save(
        "v1", model, make_df(spark, "city string", [{"city": "a"}, {"city": "b"}])
    )


def make_reading(row_id: int, hour: float, aqi: int, city: str = "a") -> dict:
    return {
        "reading_id": row_id,
        "gold_id": row_id,
        "city": city,
        "ts": at(hour),
        "aqi": aqi,
        "aqi_lag_1h": aqi,
    }


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_all_rows_in_three_batches(spark, warehouse, files):
    silver_df = make_df(
        spark, schema.SILVER, [make_reading(i, i, 10) for i in range(60)]
    )
    silver_df.repartition(files).write.parquet(
        f"{warehouse.source}/silver_readings.parquet"
    )

    query = live.track_alerts(
        warehouse,
        replay_as_stream(spark, warehouse.source, schema.SILVER, "reading_id"),
    )
    query.awaitTermination()

    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 60)


def test_late_and_revised_responses_update_dependent_lags_and_labels(
    warehouse, deliver
):
    first_batch = [
        response(1, "a", at(0), at(0), 10),
        response(2, "a", at(30), at(24), 20),
        response(3, "a", at(500), at(500), 30),
    ]
    second_batch = [
        response(4, "a", at(25), at(24), 99),
        response(5, "a", at(501), at(0), "-"),
        response(6, "a", at(502), at(48), 25),
    ]

    deliver(layers.ingest_continuously, schema.RESPONSES, first_batch)
    with stopping_at(schema.GOLD):
        deliver(
            layers.ingest_continuously, schema.RESPONSES, second_batch + first_batch[2:]
        )
    deliver(layers.ingest_continuously, schema.RESPONSES, [])

    gold_df = warehouse.read(schema.GOLD)
    assert collect_tuples(gold_df, "aqi", "aqi_lag_24h", "aqi_d1", "aqi_d2") == [
        (10, None, 20, 25),
        (20, 10, 25, None),
        (25, 20, None, None),
        (30, 25, None, None),
    ]
    assert_same_rows(gold_df.drop("gold_id"), build_gold(warehouse.read(schema.SILVER)))
    assert collect_tuples(warehouse.read(schema.BRONZE), "response_id") == [
        (2,),
        (3,),
        (5,),
        (6,),
    ]
    assert collect_tuples(
        warehouse.read(schema.RESPONSE_QUARANTINE), "response_id"
    ) == [(5,)]


def test_cleaning_is_idempotent_when_batch_is_replayed(warehouse, deliver):
    def make_bronze_rows(*values):
        return [
            {"city": "a", "ts": at(hour), "raw_data": f'{{"aqi": {aqi}}}'}
            for hour, aqi in values
        ]

    deliver(
        layers.clean_continuously,
        schema.BRONZE,
        make_bronze_rows((1, 10), (30, "null")),
    )
    with stopping_at(schema.CLEANING_COUNTS):
        deliver(
            layers.clean_continuously,
            schema.BRONZE,
            make_bronze_rows((2, 20), (3, "[]")),
        )
    deliver(layers.clean_continuously, schema.BRONZE, [])

    assert collect_tuples(
        warehouse.read(schema.CLEANING_COUNTS), "saved", "rejected", "max_aqi"
    ) == [(0, 1, None), (2, 1, 20)]
    assert collect_tuples(warehouse.read(schema.SILVER), "aqi") == [(10,), (20,)]
    assert collect_tuples(warehouse.read(schema.BRONZE_QUARANTINE), "reason") == [
        ("bad_aqi",),
        ("no_aqi",),
    ]


def test_frozen_flags_are_inserted_extended_and_retracted(warehouse, deliver):
    def get_flags_after(rows):
        deliver(layers.flag_frozen_rows, schema.GOLD, rows)
        return collect_tuples(
            warehouse.read(schema.FROZEN_FLAGS), "gold_id", "run_start", "run_position"
        )

    assert get_flags_after([make_reading(i, 10 * i, 80) for i in range(8)]) == [
        (7, at(0), 8)
    ]
    assert get_flags_after([make_reading(8, 200, 80)]) == [(7, at(0), 8), (8, at(0), 9)]
    with stopping_at(schema.FROZEN_FLAGS):
        get_flags_after([make_reading(9, 5, 81)])
    assert get_flags_after([]) == [(8, at(10), 8)]


def test_examples_are_emitted_once_fully_labelled_and_updated_by_corrections(
    warehouse, deliver
):
    def get_examples_after(*rows):
        deliver(layers.label_continuously, schema.SILVER, list(rows))
        return collect_tuples(
            warehouse.read(schema.LABELLED_EXAMPLES), "aqi", *schema.LABELS
        )

    assert (
        get_examples_after(
            make_reading(1, 23.5, 1), make_reading(2, 47.5, 2), make_reading(8, 71.5, 3)
        )
        == []
    )
    assert get_examples_after(make_reading(4, 96, 4)) == [(1, 2, 3, 4)]
    with stopping_at(schema.LABELLED_EXAMPLES):
        get_examples_after(
            make_reading(5, 47, 20),
            make_reading(6, 71.5, 99),
            make_reading(7, 23.5, 10),
        )
    assert get_examples_after() == [(10, 20, 3, 4)]


def test_current_alert_updates_only_on_newer_reading_or_correction(warehouse, deliver):
    def get_alerts_after(*rows):
        deliver(live.track_alerts, schema.SILVER, list(rows))
        return collect_tuples(
            warehouse.read(schema.CURRENT_ALERTS), "city", "alert_level"
        )

    assert get_alerts_after(make_reading(1, 5, 40), make_reading(2, 5, 40, "b")) == [
        ("a", "Good"),
        ("b", "Good"),
    ]
    with stopping_at(schema.CURRENT_ALERTS):
        get_alerts_after(make_reading(3, 4, 400), make_reading(4, 5, 160, "b"))
    assert get_alerts_after() == [("a", "Good"), ("b", "Unhealthy")]


def test_station_becomes_stale_when_it_stops_reporting_timestamps(warehouse, deliver):
    def get_status_after(*rows):
        deliver(live.track_feed_status, schema.RESPONSES, list(rows))
        return collect_tuples(
            warehouse.read(schema.FEED_STATUS), "last_poll", "last_reading", "is_stale"
        )

    assert get_status_after(
        response(1, "a", at(6), at(0), 1), response(2, " ", at(9), at(9), 1)
    ) == [(at(6), at(0), False)]
    assert get_status_after(response(3, "A", at(7), None, 1)) == [(at(7), at(0), True)]


def test_late_row_does_not_overwrite_newer_forecast(warehouse, champion, deliver):
    def get_forecasts_after(*rows):
        deliver(live.refresh_forecasts, schema.GOLD, list(rows))
        return collect_tuples(warehouse.read(schema.LIVE_FORECASTS), "city", "aqi_d1")

    assert get_forecasts_after(
        make_reading(1, 5, 50), make_reading(2, 5, 60, "b"), make_reading(3, 5, 70, "c")
    ) == [("a", 50), ("b", 60)]
    assert get_forecasts_after(make_reading(4, 4, 51), make_reading(5, 6, 61, "b")) == [
        ("a", 50),
        ("b", 61),
    ]


def test_redelivered_requests_are_deduplicated(warehouse, champion, deliver):
    def get_counts_after(*requests):
        rows = [
            {
                "request_id": request_id,
                "requested_at": at(minutes=request_id),
                "endpoint": "predict",
                "city": city,
            }
            for request_id, city in requests
        ]
        deliver(live.count_request_outcomes, schema.REQUESTS, rows)
        return collect_tuples(
            warehouse.read(schema.HOURLY_OUTCOMES), "outcome", "requests"
        )

    write_table(warehouse.source, schema.GOLD, [make_reading(1, 0, 10)])

    assert get_counts_after((1, "A"), (1, "A"), (2, "b")) == [("no_data", 1), ("ok", 1)]
    with stopping_at(schema.HOURLY_OUTCOMES):
        get_counts_after((1, "A"), (3, "a"), (4, "c"), (5, None))
    assert get_counts_after() == [
        ("blank", 1),
        ("no_data", 1),
        ("ok", 2),
        ("unknown_city", 1),
    ]
