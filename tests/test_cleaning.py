"""Tests for feed payload parsing and validation. All documents are synthetic, and many are deliberately malformed."""

import json
from datetime import UTC, datetime
from decimal import Decimal

from hazecast.operators.cleaning import (
    clean_documents,
    clean_responses,
    parse_responses,
)
from hazecast.operators.stations import get_latest_status
from hazecast.schema import BRONZE, POLLUTANTS, RESPONSES
from tests.support import at, make_df, collect_records

FETCHED_AT = at(5)


def run_cleaning(spark, documents) -> dict[str, dict]:
    bronze_df = make_df(
        spark,
        BRONZE,
        [{"city": "a", "ts": at(), "raw_data": text} for text in documents],
    )
    return {row["raw_data"]: row for row in collect_records(clean_documents(bronze_df))}


def responses(spark, bodies, city="a"):
    rows = [
        {
            "response_id": i,
            "city": city,
            "station_id": f"{i:02d}",
            "fetched_at": FETCHED_AT,
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    return make_df(spark, RESPONSES, rows)


def test_aqi_values(spark):
    expected = {
        "42": 42,
        '"42"': 42,
        '" +007 "': 7,
        "12.7": 12,
        "-12.7": -12,
        "-5": -5,
        '1, "aqi": 2': 2,
        "1e2": 100,
        "2147483647.9": 2147483647,
        '"-2147483648"': -2147483648,
        "null": "no_aqi",
        '"-"': "no_aqi",
        '" - "': "bad_aqi",
        '"12.7"': "bad_aqi",
        '"1e2"': "bad_aqi",
        '""': "bad_aqi",
        '"42\\n"': "bad_aqi",
        '"٤٢"': "bad_aqi",
        "2147483648": "bad_aqi",
        '"2147483648"': "bad_aqi",
        "1e999": "bad_aqi",
        "true": "bad_aqi",
        "[42]": "bad_aqi",
        '{"aqi": 42}': "bad_aqi",
    }

    rows = run_cleaning(spark, [f'{{"aqi": {value}}}' for value in expected])

    assert {
        text[8:-1]: row["rejection"] or row["aqi"] for text, row in rows.items()
    } == expected


def test_pollutant_values(spark):
    expected = {
        '{"co": {"v": 1.5}}': 1.5,
        '{"co": {"v": "1.5"}}': 1.5,
        '{"co": {"v": 1e-7}}': 1e-7,
        '{"co": {"v": 0}}': 0.0,
        '{"co": {"v": -1}}': None,
        '{"co": {"v": "-1.5"}}': None,
        '{"co": {"v": "NaN"}}': None,
        '{"co": {"v": "1e999"}}': None,
        '{"co": {"v": null}}': None,
        '{"co": {"V": "-"}}': None,
        '{"CO": 3, "wind": {"v": "-"}}': None,
        '{"co": {"v": "-"}}': "bad_pollutant",
        '{"co": {"v": "1.5d"}}': "bad_pollutant",
        '{"co": {"v": "Infinity"}}': "bad_pollutant",
        '{"co": {"v": true}}': "bad_pollutant",
        '{"co": {"v": [1]}}': "bad_pollutant",
        '{"co": {"v": 1}, "so2": 3}': "bad_pollutant",
        '{"co": null}': "bad_pollutant",
        '{"co": "{}"}': "bad_pollutant",
        "null": "bad_pollutant",
        "[]": "bad_pollutant",
    }

    rows = run_cleaning(spark, [f'{{"aqi": 9, "iaqi": {value}}}' for value in expected])

    assert {
        text[19:-1]: row["rejection"] or row["co"] for text, row in rows.items()
    } == expected


def test_document_must_be_a_single_valid_json_object(spark):
    malformed = [
        "",
        "null",
        "7",
        '[{"aqi": 1}]',
        '{"aqi": 1',
        "{'aqi': 1}",
        '{"aqi": NaN}',
        '{"aqi": 1} x',
        '{"aqi": 1}]',
    ]
    malformed += ['{"aqi": 1}, 2', '{"aqi": 1}{"aqi": 2}', '"{\\"aqi\\": 1}"']
    missing_aqi = ["{}", '{"AQI": 1}', '{"outlook": {"aqi": 1}}']

    rows = run_cleaning(spark, [*malformed, *missing_aqi, '\n {\n"aqi": 1\n}\n'])

    assert [row["rejection"] for row in rows.values()] == ["bad_document"] * len(
        malformed
    ) + ["no_aqi"] * 3 + [None]


def test_cleans_response_into_silver_reading(spark):
    pollutants = {
        "pm25": {"v": 87},
        "pm10": {"v": 40.5},
        "no2": {"v": -1},
        "o3": {"v": 0},
    }
    data = {
        "aqi": 87,
        "time": {"iso": "2024-01-01T14:00:00+05:00"},
        "iaqi": pollutants,
        "note": 'ü\n"😀',
    }

    [row] = collect_records(
        clean_responses(
            responses(
                spark, [json.dumps({"status": "ok", "data": data})], "\xa0Port ÜNTER\n"
            )
        )
    )

    assert (row["city"], row["ts"], row["aqi"]) == (
        "port ünter",
        datetime(2024, 1, 1, 9, tzinfo=UTC),
        87,
    )
    assert [row[name] for name in POLLUTANTS] == [87.0, 40.5, None, 0.0, None, None]
    assert json.loads(row["raw_data"]) == data


def test_bronze_payload_is_lossless_and_reproduces_silver_values(spark):
    long_text = json.dumps('1e5 "-7" \\' * 20_000)
    bodies = [
        '{"status": "ok", "data": {"aqi": 5, "huge": 1e999, "tiny": -1E-999}}',
        '{"status": "ok", "data": {"aqi": 41.99999999999999999999, "fine": [12345678901234567890.5, true]}}',
        '{"status": "ok", "data": {"aqi": 5}, "data": {"aqi": 9}}',
        '{"data": 1, "status": "ok", "d\\u0061ta": {"aqi": 1, "aqi": 2e1, "iaqi": {"co": {"v": 0.1}}}}',
        f'{{"status": "ok",\n"data": {{"note": {long_text}, "aqi": 3}}}}',
    ]

    rows = collect_records(clean_responses(responses(spark, bodies)), "response_id")

    reprocessed = run_cleaning(spark, [row["raw_data"] for row in rows])
    for row, body in zip(rows, bodies, strict=True):
        assert (
            json.loads(row["raw_data"], parse_float=Decimal)
            == json.loads(body, parse_float=Decimal)["data"]
        )
        assert all(
            reprocessed[row["raw_data"]][name] == row[name]
            for name in ("aqi", *POLLUTANTS)
        )


def test_timestamp_parsing(spark):
    local_time = "2025-03-09 02:30:00"
    cases = [
        ({"iso": "2025-03-09T02:30:00-04:30", "s": "junk"}, "2025-03-09T07:00:00Z"),
        ({"iso": "2025-03-09T02:30:00.1234567+23:00"}, "2025-03-08T03:30:00.123456Z"),
        ({"iso": "2025-03-09 02:30:00.5Z"}, "2025-03-09T02:30:00.5Z"),
        ({"iso": "2024-02-29"}, "2024-02-29T00:00:00Z"),
        ({"iso": "", "s": local_time}, "2025-03-09T02:30:00Z"),
        ({"iso": None, "s": local_time}, "2025-03-09T02:30:00Z"),
        ({"s": local_time}, "2025-03-09T02:30:00Z"),
    ]
    invalid = [
        "junk",
        "2025",
        "2025-02-29",
        "2025-03-09T02:30",
        "2025-03-09T24:00:00",
        "2025-03-09T02:30:00+0500",
    ]
    invalid += [
        "2025-03-09\n",
        "2025-03-09Z",
        "0000-01-01",
        "9999-12-31T23:00:00-05:00",
        1741487400,
    ]
    cases += [({"iso": text, "s": local_time}, None) for text in invalid] + [
        ({}, None),
        (None, None),
        (local_time, None),
    ]

    parsed_df = parse_responses(
        responses(
            spark,
            [json.dumps({"status": "ok", "data": {"time": time}}) for time, _ in cases],
        )
    )

    assert [
        (row["ts"], row["refusal"]) for row in collect_records(parsed_df, "response_id")
    ] == [
        (datetime.fromisoformat(expected_ts) if expected_ts else FETCHED_AT, None)
        for _, expected_ts in cases
    ]


def test_response_rejection_reasons(spark):
    expected = {
        None: "bad_body",
        "<html>": "bad_body",
        '{"status":"ok","data":{"aqi":5}},"hazecast:end-of-document"': "bad_body",
        '{"data": {}}': "bad_status",
        '{"status": "OK", "data": {}}': "bad_status",
        '{"status": "ok"}': "bad_data",
        '{"status": "ok", "data": "{}"}': "bad_data",
        '{"data": {}, "status": "ok"}': None,
    }

    assert {
        row["body"]: row["refusal"]
        for row in collect_records(parse_responses(responses(spark, expected)))
    } == expected
    assert {
        row["refusal"]
        for row in collect_records(parse_responses(responses(spark, expected, " 　")))
    } == {"no_city"}


def test_station_status(spark):
    valid_data = {"aqi": 87, "city": {"name": "North"}, "time": {"iso": "soon"}}
    cases = [
        ("ok", valid_data, ("active", "North", 87.0, "soon")),
        (
            "ok",
            valid_data | {"aqi": "87", "city": {"name": None}, "time": {"iso": 5}},
            ("active", None, None, None),
        ),
        ("ok", valid_data | {"aqi": "-"}, ("no_aqi", "North", None, None)),
        ("ok", valid_data | {"city": {}}, ("error", None, None, None)),
        ("ok", valid_data | {"time": None}, ("error", None, None, None)),
        ("error", valid_data, ("inactive", None, None, None)),
    ]

    status_df = get_latest_status(
        responses(
            spark,
            [json.dumps({"status": status, "data": data}) for status, data, _ in cases],
        )
    )

    assert [
        tuple(row.values())[2:] for row in collect_records(status_df, "station_id")
    ] == [expected for _, _, expected in cases]
