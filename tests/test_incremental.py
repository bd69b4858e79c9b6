"""Hourly ingest cost scales with batch size and lookup cost with result size, regardless of history length."""

import random
import re
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameReader

from hazecast import schema
from hazecast.jobs.gold import build_gold
from hazecast.jobs.ingest import ingest
from hazecast.jobs.serving import dispatch_alerts, publish_forecasts
from hazecast.operators.frozen import update_run_positions, with_run_position
from hazecast.operators.history import History
from hazecast.operators.keyed import get_latest_per_city, filter_cities
from hazecast.plans.serving import serve_named_city, serving_features
from hazecast.session import materialize
from hazecast.sources.day_index import NUM_SHARDS, DayIndex, read_latest_rows
from hazecast.sources.recent import RecentRowsCache
from hazecast.sources.table import Table
from hazecast.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_records,
    response,
    collect_tuples,
)

SERIES_SCHEMA = "city string, ts timestamp, aqi int"


def day(offset: int) -> str:
    return at(24 * offset).date().isoformat()


@contextmanager
def days_read():
    """Record the day partitions read from any table within the context."""
    days, original_load = set(), DataFrameReader.load

    def spy_load(reader, paths):
        days.update(re.findall(r"part=(\d{4}-\d\d-\d\d)", " ".join(paths)))
        return original_load(reader, paths)

    with patch.object(DataFrameReader, "load", spy_load):
        yield days


def test_batch_reads_nearby_partitions_and_rewrites_only_changed_ones(spark, warehouse):
    rng = random.Random(0)
    hours = [hour for hour in range(0, 24 * 60, 12) if not 24 * 30 <= hour < 24 * 45]

    def ingest_and_verify(city: str, *new_hours: float) -> set[str]:
        """Ingest readings, verify Gold against a full rebuild, and return the day partitions read."""
        rows = [
            response(int(2 * hour), city, at(2000), at(hour), rng.randrange(300))
            for hour in new_hours
        ]
        before_df = warehouse.read(schema.GOLD)
        revision = warehouse.gold.revision()
        with days_read() as days:
            written_df = ingest(
                warehouse, make_df(spark, schema.RESPONSES, rows), relabel=True
            )
        after_df = warehouse.read(schema.GOLD)
        assert_same_rows(
            after_df.drop("gold_id"), build_gold(warehouse.read(schema.SILVER))
        )
        assert_same_rows(written_df, after_df.subtract(before_df).drop("gold_id"))
        assert warehouse.gold.changed_since(revision) == {
            row["ts"].date().isoformat() for row in collect_records(written_df)
        }
        return days - {at(2000).date().isoformat()}

    ingest_and_verify("old", *hours)

    assert ingest_and_verify("old", 24 * 12 + 11.5) <= {
        day(offset) for offset in range(6, 19)
    }
    assert ingest_and_verify("old", 24 * 37) <= {
        day(offset) for offset in (29, 37, *range(45, 51))
    }
    assert ingest_and_verify("new", 24 * 59 + 1) == {day(59)}


def test_run_position_update_is_limited_to_affected_runs(spark, any_size):
    existing_rows = [
        {"city": "a", "ts": at(24 * offset), "aqi": 80 if 5 <= offset < 20 else offset}
        for offset in range(90)
    ]
    new_rows = [
        {"city": "a", "ts": at(24 * offset + 1), "aqi": 80} for offset in (6, 15, 85)
    ]
    before_df = materialize(
        with_run_position(make_df(spark, SERIES_SCHEMA, existing_rows))
    )
    history = History.of(before_df)
    requested_days = set()

    def spy_read(days):
        requested_days.update(days)
        return history.read(days)

    updated_df = update_run_positions(
        history._replace(read=spy_read), make_df(spark, SERIES_SCHEMA, new_rows)
    )

    after_df = with_run_position(
        make_df(spark, SERIES_SCHEMA, existing_rows + new_rows)
    )
    assert_same_rows(updated_df, after_df.subtract(before_df))
    assert requested_days.isdisjoint(
        day(offset) for offset in (*range(5), *range(30, 84))
    )


@contextmanager
def rows_moved():
    """Count the rows in all table directories read and written within the context."""
    row_counts = {"read": 0, "written": 0}
    original_load = DataFrameReader.load
    original_write = Table._write
    read_paths, written_paths = [], []

    def spy_load(reader, paths):
        read_paths.extend(paths)
        return original_load(reader, paths)

    def spy_write(table, *args):
        written, counts = original_write(table, *args)
        written_paths.extend(f"{table.path}/{folder}" for folder in written.values())
        return written, counts

    with patch.object(DataFrameReader, "load", spy_load), patch.object(
        Table, "_write", spy_write
    ):
        yield row_counts
    row_counts["read"], row_counts["written"] = (
        sum(ds.dataset(path).count_rows() for path in paths)
        for paths in (read_paths, written_paths)
    )


def test_single_response_io_is_independent_of_history_length(spark):
    def measure_ingest_io(history_days: int) -> dict:
        city_hours = [
            (f"city {city}", 24 * (50 - age))
            for city in range(40)
            for age in range(history_days)
        ]
        history = [
            response(i, city, at(2000), at(hour), 5)
            for i, (city, hour) in enumerate(city_hours)
        ]
        warehouse = Warehouse.scratch(spark)
        ingest(warehouse, make_df(spark, schema.RESPONSES, history))
        with rows_moved() as row_counts:
            ingest(
                warehouse,
                make_df(
                    spark,
                    schema.RESPONSES,
                    [response(-1, "city 7", at(24 * 51), at(24 * 51), 9)],
                ),
            )
        return row_counts

    short_history_io = measure_ingest_io(3)
    long_history_io = measure_ingest_io(30)

    # Expect one row per layer, plus the city's shard in each of the two indexes.
    assert (
        short_history_io == long_history_io
        and 5 <= long_history_io["written"] < 3 + 2 * 10
    )


@pytest.fixture
def gold(spark, warehouse) -> Table:
    """Create a Gold table with three cities: one reporting often, one every few days, and one long inactive."""
    hours_by_city = {
        "busy": range(0, 24 * 30, 2),
        "sparse": range(5, 24 * 30, 24 * 4),
        "retired": range(24, 24 * 4),
    }
    rows = [
        {"city": city, "ts": at(hour), "aqi": hour}
        for city, hours in hours_by_city.items()
        for hour in hours
    ]
    warehouse.gold.overwrite(make_df(spark, schema.GOLD, rows))
    return warehouse.gold


def make_full_index(table: Table) -> DayIndex:
    return DayIndex(table, list(map(str, range(NUM_SHARDS))))


def test_index_stays_consistent_after_writes_that_bypass_it(spark, gold):
    def assert_index_matches_table() -> None:
        indexed_days_df = (
            make_full_index(gold)
            .history()
            .days.selectExpr("city", "explode(days) AS day")
            .distinct()
        )
        assert set(collect_tuples(indexed_days_df, "city", "day")) == {
            (row["city"], row["ts"].date()) for row in collect_records(gold.read())
        }

    late_df = make_df(
        spark,
        schema.GOLD,
        [{"city": "retired", "ts": at(24 * 20)}, {"city": "new", "ts": at(24 * 40)}],
    )
    make_full_index(gold).update(gold.read())
    gold.delete(gold.read([day(2), day(4)]).filter("city != 'busy'"))
    assert_index_matches_table()

    index = make_full_index(gold)
    gold.upsert(late_df)
    index.update(late_df)
    assert_index_matches_table()

    index, revision = make_full_index(gold), index.entries.revision()
    gold.upsert(late_df)
    index.update(late_df)
    assert index.entries.revision() == revision and index.possible_days(["new"]) == {
        "new": [day(40)]
    }


def test_serving_a_city_reads_only_required_partitions(spark, warehouse, gold):
    with days_read() as days:
        result_df = serve_named_city(spark, warehouse.root, " Busy ")

    assert days == {day(28), day(29)}
    assert collect_tuples(result_df, "position", "aqi") == [
        (position, 24 * 30 - 2 * position) for position in range(1, 25)
    ]


@pytest.mark.parametrize("is_indexed", [False, True])
def test_multi_city_lookup_matches_full_scan_and_prunes_partitions(gold, is_indexed):
    cities = ["sparse", "retired", "unknown"]
    expected_days = {day(offset) for offset in (3, 20, 24, 28)}
    if is_indexed:
        make_full_index(gold).update(gold.read())

    with days_read() as days:
        result_df = read_latest_rows(gold, cities, 3)

    assert_same_rows(
        result_df, get_latest_per_city(filter_cities(gold.read(), cities), 3)
    )
    assert (
        set(re.findall(r"part=([\d-]+)", " ".join(result_df.inputFiles())))
        == expected_days
    )
    assert (days == expected_days) == is_indexed


def refresh_and_get_scanned_days(gold: Table, limit: int) -> set[str]:
    """Refresh the cache as a new process would, verify it against a full scan, and return the day partitions read."""
    with days_read() as days:
        cached_df = RecentRowsCache(gold, limit).refresh()
    assert_same_rows(
        cached_df, get_latest_per_city(gold.read(), limit).drop("position")
    )
    return days


def test_cache_refresh_reads_only_partitions_with_new_late_or_updated_rows(spark, gold):
    assert len(refresh_and_get_scanned_days(gold, 10)) == 30
    assert refresh_and_get_scanned_days(gold, 10) == set()

    city_hours = [
        ("busy", 24 * 31),
        ("busy", 24 * 30 - 2),
        ("busy", 24 * 7 + 1),
        ("sparse", 24 * 7),
        ("new", 24 * 7),
    ]
    for batch in (city_hours[:2], city_hours[2:]):
        gold.upsert(
            make_df(
                spark,
                schema.GOLD,
                [{"city": city, "ts": at(hour), "aqi": -1} for city, hour in batch],
            )
        )

    assert refresh_and_get_scanned_days(gold, 10) == {day(7), day(29), day(31)}


def test_cache_backfills_older_rows_when_latest_are_deleted(spark, gold):
    refresh_and_get_scanned_days(gold, 3)

    gold.delete(gold.read([day(10)]))
    assert refresh_and_get_scanned_days(gold, 3) == set()

    # The late reading brings the city back to three cached rows, but is not among its latest three.
    gold.delete(gold.read([day(28)]).filter("city = 'sparse'"))
    gold.upsert(
        make_df(spark, schema.GOLD, [{"city": "sparse", "ts": at(1), "aqi": 1}])
    )
    assert day(16) in refresh_and_get_scanned_days(gold, 3)

    gold.delete(gold.read([day(3)]))
    assert day(2) in refresh_and_get_scanned_days(gold, 3)

    gold.delete(gold.read())
    assert refresh_and_get_scanned_days(gold, 3) == set()


def test_serving_jobs_read_only_partitions_written_since_last_forecast_run(
    spark, warehouse, gold
):
    publish_forecasts(warehouse)
    gold.upsert(
        make_df(spark, schema.GOLD, [{"city": "busy", "ts": at(24 * 31), "aqi": 180}])
    )

    with days_read() as days:
        alerts_df = dispatch_alerts(warehouse, at(24 * 31 + 1))
        features_df = serving_features(spark, warehouse.root)
        publish_forecasts(warehouse, ["busy"])
        publish_forecasts(warehouse)

    assert days == {day(31)}
    assert collect_tuples(alerts_df, "city", "aqi") == [("busy", 180)]
    assert collect_tuples(features_df, "city", "current_aqi") == [
        ("busy", 180),
        ("retired", 95),
        ("sparse", 24 * 28 + 5),
    ]
