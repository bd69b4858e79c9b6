import random
from bisect import bisect_right
from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hazecast.functions.bands import alert_colour, alert_level, forecast_aqi
from hazecast.functions.clock import calendar_fields, format_iso_timestamp
from hazecast.functions.columns import with_count_at_most
from hazecast.functions.text import city_key, display_name
from tests.support import make_df, collect_records

INSTANTS = [
    datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    datetime(2025, 1, 31, 19, tzinfo=UTC),
    datetime(2024, 12, 31, 23, 59, 59, 120, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
]


def evaluate(spark, column_fn, sql_type: str, values) -> list:
    df = make_df(spark, f"value {sql_type}", [{"value": value} for value in values])
    return [
        row["result"]
        for row in collect_records(df.select(column_fn(F.col("value")).alias("result")))
    ]


def test_aqi_band_upper_bounds_are_inclusive(spark):
    levels = evaluate(
        spark, alert_level, "double", [-5, 50, 50.5, 100, 150, 200, 300, 301, None]
    )

    assert levels[:4] == ["Good", "Good", "Moderate", "Moderate"]
    assert levels[4:] == [
        "Unhealthy for Sensitive Groups",
        "Unhealthy",
        "Very Unhealthy",
        "Hazardous",
        None,
    ]
    assert evaluate(spark, alert_colour, "int", [0, 301, None]) == [
        "#00c853",
        "#7e0023",
        None,
    ]


def test_forecast_aqi_rounds_half_to_even_without_clamping(spark):
    assert evaluate(spark, forecast_aqi, "double", [100.5, 101.5, -3.2, 1200.7]) == [
        100,
        102,
        -3,
        1201,
    ]


def test_city_key_only_lowercases_and_trims_whitespace(spark):
    raw_names = ["\t Port  ÜNTER\xa0 ", "ГОРОД\n", "é​", " ", None]

    assert evaluate(spark, city_key, "string", raw_names) == [
        "port  ünter",
        "город",
        "é​",
        "",
        "",
    ]


def test_display_name_matches_python_title_case(spark):
    names = ["d'zake-on-vel", "PORT ünter", "город 3rd", "a\nb", ""]

    assert evaluate(spark, display_name, "string", names) == [
        name.title() for name in names
    ]


@pytest.mark.parametrize(
    "offset", [timedelta(0), timedelta(hours=5), timedelta(hours=-3.5)]
)
def test_timestamp_functions_apply_fixed_utc_offset(spark, offset):
    local_times = [instant.astimezone(timezone(offset)) for instant in INSTANTS]

    formatted = evaluate(
        spark, lambda ts: format_iso_timestamp(ts, offset), "timestamp", INSTANTS
    )
    fields = evaluate(
        spark,
        lambda ts: F.array(*calendar_fields(ts, offset).values()),
        "timestamp",
        INSTANTS,
    )

    assert formatted == [
        time.isoformat().replace("+00:00", "Z") for time in local_times
    ]
    assert fields == [[time.hour, time.weekday(), time.month] for time in local_times]


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 50_000])
def test_with_count_at_most_matches_bisect_right(spark, size):
    rng = random.Random(size)
    sorted_keys = sorted((rng.randrange(size), rng.choice("ab")) for _ in range(size))
    search_keys = [
        {"number": rng.randrange(-1, size + 1), "letter": rng.choice("ab")}
        for _ in range(200)
    ]
    pivots = [{"number": number, "letter": letter} for number, letter in sorted_keys]

    result_df = with_count_at_most(
        make_df(spark, "number int, letter string", search_keys),
        "n",
        pivots,
        F.struct("number", "letter"),
    )

    assert [row["n"] for row in collect_records(result_df.filter("n >= 0"))] == [
        bisect_right(sorted_keys, tuple(row.values())) for row in search_keys
    ]
