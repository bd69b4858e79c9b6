"""Example-based tests for the time series operators."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from hazecast.operators.coverage import find_gaps, profile_aqi
from hazecast.operators.examples import complete, labelled
from hazecast.operators.features import (
    with_features,
    with_features_and_labels,
    nullify_change_rate_after_zero,
)
from hazecast.operators.frozen import is_frozen, with_run_position
from hazecast.operators.labels import with_labels
from hazecast.schema import STORED_FEATURES
from tests.support import at, make_df, collect_records, collect_tuples

SERIES_SCHEMA = "city string, ts timestamp, aqi int"


def series(spark, **readings_by_city):
    return make_df(
        spark,
        SERIES_SCHEMA,
        [
            {"city": city, "ts": ts, "aqi": aqi}
            for city, readings in readings_by_city.items()
            for ts, aqi in readings
        ],
    )


def test_features_for_irregular_series(spark):
    times = [(1, 30, 19), (1, 30, 20), (1, 31, 1), (1, 31, 19), (2, 4, 0)]
    readings_df = series(
        spark,
        a=zip(
            [datetime(2024, *time, tzinfo=UTC) for time in times], [100, 0, 50, 70, 90]
        ),
    )

    features_df = with_features(readings_df)

    assert [row[1:] for row in collect_tuples(features_df, "ts", *STORED_FEATURES)] == [
        (0, 2, 1, None, None, None, None),
        (1, 2, 1, 100, None, 50, -100),
        (6, 2, 1, 0, None, 50, 50),
        (0, 3, 2, 50, 100, 40, 20),
        (5, 6, 2, 70, 70, 90, 20),
    ]
    change_rates = [
        row["aqi_change_rate"]
        for row in collect_records(nullify_change_rate_after_zero(features_df), "ts")
    ]
    assert change_rates == [None, -100, None, 20, 20]


def test_extreme_values_do_not_overflow(spark):
    low, high = -(2**31), 2**31 - 1

    last_row = collect_records(
        with_features(series(spark, a=[(at(0), high), (at(1), high), (at(2), low)])),
        "ts",
    )[-1]

    assert (last_row["aqi_change_rate"], last_row["aqi_roll_mean_24h"]) == (
        low - high,
        (2 * high + low) / 3,
    )


def test_labels_match_three_exact_offsets_in_priority_order(spark):
    def make_readings(*offset_minutes):
        return [
            (at(), 1),
            *[(at(24, minutes=offset), 100 + offset) for offset in offset_minutes],
        ]

    readings_df = series(
        spark,
        a=make_readings(-30, 0, 30),
        b=make_readings(0, 30),
        c=make_readings(30, 60),
        d=make_readings(-60, 10),
    )

    assert collect_tuples(
        with_labels(readings_df).filter("aqi = 1"), "city", "aqi_d1"
    ) == [("a", 70), ("b", 100), ("c", 130), ("d", None)]


def test_labelled_and_complete_counts_for_month_of_hourly_readings(spark, any_size):
    gold_df = with_features_and_labels(
        series(spark, a=[(at(hour), hour % 50) for hour in range(721)])
    )

    assert (labelled(gold_df).count(), complete(gold_df).count()) == (649, 625)


def test_run_is_flagged_frozen_from_eighth_identical_reading(spark):
    values = [80] * 9 + [81] + [80] * 7

    runs_df = with_run_position(
        series(spark, a=[(at(index**2), aqi) for index, aqi in enumerate(values)])
    )

    assert collect_tuples(
        runs_df.filter(is_frozen()), "ts", "run_start", "run_position"
    ) == [(at(49), at(), 8), (at(64), at(), 9)]


def test_exactly_three_hours_is_not_a_gap(spark):
    readings_df = series(
        spark,
        a=[(at(0), 1), (at(3), 1), (at(3), 2), (at(6, microseconds=1), 1)],
        b=[(at(50), 1)],
    )

    assert collect_tuples(
        find_gaps(readings_df), "city", "gap_start", "gap_number"
    ) == [("a", at(3), 1)]


def test_profile_aqi_is_exact_and_clamped(spark):
    cases = [
        (80, at(8)),
        (80, at(3, days=5)),
        (10, at(3)),
        (350, at(18)),
        (200, at(18, days=6)),
    ]
    df = make_df(
        spark, SERIES_SCHEMA, [{"aqi": base_aqi, "ts": ts} for base_aqi, ts in cases]
    )

    assert [
        row[0] for row in df.select(profile_aqi(F.col("aqi"), F.col("ts"))).collect()
    ] == [100, 54, 15, 400, 243]
