"""Generate small synthetic test tables that cover edge cases.

The data is skewed: one city has a third of the readings, mostly in bursts of a few seconds. Other cities have
timestamps both aligned and misaligned with the half-hour grid, stuck values, multi-day gaps, or a single reading.
The date range spans a transition to daylight saving time in the test session's time zone.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from hazecast import schema
from hazecast.schema import CANDIDATES, HORIZONS, MODEL_FEATURES
from tests.support import at, response, write_table

# "ｚ" sorts before "😀" in code-point order but after it in UTF-16 order.
CITIES = ("busy", "hourly", "d'half-hour", "Ünter", "город", "ｚ", "😀", "lone")
CHAMPION = "v202503010000"
RIDGE = "v202502010000"
BOOSTED = "v202501010000"
NAIVE = "v202412010000"


def _generate_timestamps(rng: random.Random) -> dict[str, list[datetime]]:
    burst = [
        at(day * 24 + 7, microseconds=rng.randrange(40) * 50_000 + index)
        for day in (1, 2)
        for index in range(170)
    ]
    return {
        "busy": burst + [at(hour) for hour in range(150)],
        "hourly": [at(hour) for hour in range(240) if not 100 <= hour < 104],
        "d'half-hour": [at(step / 2) for step in range(400) if rng.random() < 0.8],
        "Ünter": [at(hour) for hour in range(0, 240, 3)] + [at(-2000)],
        "город": [at(seconds=rng.randrange(240 * 3600)) for _ in range(90)],
        "ｚ": [at(hour) for hour in (*range(90), *range(200, 220))],
        "😀": [at(hour) for hour in range(0, 240, 2)],
        "lone": [at(50)],
    }


def readings(rng: random.Random) -> list[dict]:
    rows = []
    for city_index, (city, timestamps) in enumerate(_generate_timestamps(rng).items()):
        aqi, repeats_left = 0, 0
        for ts in sorted(set(timestamps)):
            if repeats_left <= 0:
                is_normal = rng.random() < 0.95
                aqi = (
                    30 * city_index + 3 * ts.hour + rng.randrange(10)
                    if is_normal
                    else rng.choice([0, -4])
                )
                repeats_left = rng.choices([0, 6, 7, 60], [200, 2, 2, 1])[0] + 1
            repeats_left -= 1
            rows.append({"city": city, "ts": ts, "aqi": aqi})
    return rows


def silver(rng: random.Random, series: list[dict]) -> list[dict]:
    corrections = [
        row | {"aqi": row["aqi"] + rng.choice([0, 5])} for row in rng.sample(series, 60)
    ]
    duplicates = [series[200]] * 80

    def sample_arrival_time(row: dict) -> datetime:
        return row["ts"] + timedelta(days=rng.choices([0, 5], [30, 1])[0])

    arrivals = sorted(series + corrections + duplicates, key=sample_arrival_time)
    return [
        row | {"reading_id": 3 * index - 7, "pm25": rng.choice([None, 1.5])}
        for index, row in enumerate(arrivals)
    ]


def gold(rng: random.Random, series: list[dict]) -> list[dict]:
    def maybe_null(value, null_rate: float = 0.02):
        return None if rng.random() < null_rate else value

    rows = []
    for gold_id, row in zip(rng.sample(range(-50, 10_000), len(series)), series):
        local_ts = row["ts"] + timedelta(
            hours={"Ünter": 0, "ｚ": 2}.get(row["city"], 5)
        )
        mean_aqi = row["aqi"] + rng.uniform(-5, 5)
        features = (
            local_ts.hour,
            local_ts.weekday(),
            local_ts.month,
            row["aqi"] - 1,
            rng.randrange(200),
            mean_aqi,
            rng.randint(-9, 9),
        )
        labels = [
            maybe_null(
                round(mean_aqi + 40 * (local_ts.hour > 11) + horizon * rng.gauss(0, 2)),
                0.05,
            )
            for horizon in HORIZONS
        ]
        values = dict(
            zip(
                schema.STORED_FEATURES + schema.LABELS,
                [*map(maybe_null, features), *labels],
            )
        )
        rows.append(
            row | values | {"gold_id": gold_id, "ts": row["ts"] - timedelta(days=7)}
        )
    return rows


def responses(rng: random.Random, series: list[dict]) -> list[dict]:
    rows = []
    for response_id, row in enumerate(series + rng.sample(series, 300)):
        ts = row["ts"] + timedelta(days=8)
        raw_city = rng.choices(
            [row["city"], f"\t{row['city'].upper()}\xa0", " ", None], [90, 8, 1, 1]
        )[0]
        aqi = rng.choices(
            [row["aqi"], row["aqi"] + 1, f" {row['aqi']} ", "-", "12.7", None],
            [85, 6, 3, 2, 2, 2],
        )[0]
        pollutants = rng.choices(
            [{"pm25": {"v": 3}}, {"co": {"v": "-"}}, {"o3": None}], [96, 2, 2]
        )[0]
        fetched_at = ts + timedelta(hours=rng.choice([-1, 0, 6, 7]))
        response_row = response(
            response_id,
            raw_city,
            fetched_at,
            rng.choices([ts, None], [98, 2])[0],
            aqi,
            iaqi=pollutants,
        )
        # Deliberately invalid response bodies.
        invalid_bodies = [
            None,
            "",
            response_row["body"][:30],
            response_row["body"] + "x",
            '{"status":"error"}',
            '{"status":"ok","data":3}',
        ]
        body = (
            rng.choice(invalid_bodies) if rng.random() < 0.04 else response_row["body"]
        )
        rows.append(
            response_row
            | {
                "body": body,
                "station_id": rng.choice([None, f"st-{response_id % 150}"]),
            }
        )
    return rows + rng.sample(rows, 50)


def requests(rng: random.Random) -> list[dict]:
    raw_cities = [
        *CITIES,
        "busy",
        "busy",
        "busy",
        " BUSY\n",
        "retired",
        "nowhere",
        "",
        " ",
        None,
    ]
    rows = [
        {
            "request_id": request_id,
            "requested_at": at(rng.choice([-100, rng.randrange(-200, 90)])),
            "endpoint": rng.choice(
                ["predict", "predict", "history", "health", "Predict"]
            ),
            "city": rng.choice(raw_cities),
        }
        for request_id in range(600)
    ]
    return rows + rng.sample(rows, 60)


def backtests(rng: random.Random) -> list[dict]:
    """Generate seven backtest runs with non-monotonically improving errors and tied candidates.

    Two runs finish in the same minute, and one finishes in the same minute as a registered model version.
    """
    end_times = {
        "a": at(1),
        "b": at(1, seconds=20),
        "c": at(2),
        "d": at(3),
        "e": at(4),
        "f": at(-48),
        "g": at(5),
    }
    rows = [
        {
            "run_id": run * 8,
            "model_type": candidate,
            "scored_at": end_time - timedelta(seconds=rank),
            "fold": fold,
            "city": city,
            "ts": at(index),
            "horizon": horizon,
            "actual": (actual := 50.0 if city == "lone" else 10.0 * index),
            "predicted": actual + error * (-1) ** index * max(1, 3 - rank),
        }
        for (run, end_time), error in zip(end_times.items(), (8, 4, 6, 7, 2, 1, 0))
        for rank, candidate in enumerate((*CANDIDATES, "another"))
        for fold in ((None,) if run == "c" else (None, 0, 1))
        for city in ("hourly", "lone")
        for horizon in (
            HORIZONS[:2] if (run, candidate) == ("d", "naive_baseline") else HORIZONS
        )
        for index in range(3)
    ]
    invalid_overrides = [
        {"predicted": float("nan")},
        {"predicted": float("-inf")},
        {"actual": None},
        {"actual": float("inf")},
    ]
    return rows + [row | rng.choice(invalid_overrides) for row in rng.sample(rows, 80)]


def generate_run_log(rng: random.Random) -> list[dict]:
    timestamps = [
        datetime(2024, 11, 1, tzinfo=UTC),
        *(
            datetime(2025, month, day, tzinfo=UTC)
            for month in (1, 2, 3)
            for day in (1, 9)
        ),
    ]
    rows = [
        {"run_id": f"run{index:05d}", "model_type": candidate, "ts": ts}
        | {
            f"rmse_d{horizon}": rng.choices([20.0, 30.0, None], [5, 5, 1])[0]
            for horizon in HORIZONS
        }
        for index, ts in enumerate(timestamps * 3)
        for candidate in (*CANDIDATES, "another")
    ]
    return (
        rows
        + rng.sample(rows, 10)
        + [{"run_id": "aaaaaaaa", "model_type": "ridge", "ts": at()}]
    )


def registry() -> list[dict]:
    entries = [
        (NAIVE, "naive_baseline", {"avg_rmse": 60.0}),
        (BOOSTED, "boosted_histogram", {}),
        (RIDGE, "ridge", {"avg_rmse": 20.0}),
        (RIDGE, "ridge", {"avg_rmse": 25.0}),
        (CHAMPION, "random_forest", {"avg_rmse": 22.0}),
    ]
    return [
        {
            "version": version,
            "model_type": model_type,
            "trained_at": datetime.strptime(version, "v%Y%m%d%H%M").replace(tzinfo=UTC),
            "metrics": metrics,
            "feature_columns": list(MODEL_FEATURES),
            "lib_versions": "",
        }
        for version, model_type, metrics in entries
    ]


def tree(
    rng: random.Random, depth: int, node_id: int = 0, cover: int = 100_000
) -> list[dict]:
    """Generate the nodes of an unbalanced decision tree.

    Splits reuse features, never use `month`, and have thresholds that some feature values equal exactly.
    """
    if depth == 0 or cover < 2 or (node_id > 2 and rng.random() < 0.1):
        return [
            {"node": node_id, "cover": cover, "leaf_value": rng.randrange(-40, 160) / 4}
        ]
    feature = rng.choice([name for name in MODEL_FEATURES if name != "month"])
    upper_bound = {
        "city_encoded": 7,
        "hour": 24,
        "day_of_week": 7,
        "aqi_change_rate": 5,
    }.get(feature, 250)
    left_cover = max(1, int(cover * rng.uniform(0.2, 0.8)))
    split = {
        "node": node_id,
        "cover": cover,
        "feature": feature,
        "threshold": float(rng.randrange(upper_bound)),
    }
    return [
        split
        | {
            "left_node": 2 * node_id + 1,
            "right_node": 2 * node_id + 2,
            "gain": rng.uniform(1, 9),
        },
        *tree(rng, depth - 1, 2 * node_id + 2, cover - left_cover),
        *tree(rng, depth - 1, 2 * node_id + 1, left_cover),
    ]


def models(rng: random.Random) -> list[dict]:
    def generate_nodes(depths_by_horizon: dict[int, tuple[int, ...]]) -> list[dict]:
        return [
            node | {"horizon": horizon, "tree": tree_index}
            for horizon, depths in depths_by_horizon.items()
            for tree_index, depth in enumerate(depths)
            for node in tree(rng, depth)
        ]

    def generate_weights(features: tuple[str, ...]) -> list[dict]:
        return [
            {"horizon": horizon, "feature": name, "weight": rng.randint(-9, 9) / 16}
            for horizon in HORIZONS
            for name in features
        ]

    params_by_version = {
        NAIVE: ([], []),
        BOOSTED: ([], generate_nodes({1: (2, 3, 1), 3: (0, 2)})),
        RIDGE: (generate_weights(MODEL_FEATURES[:6]), []),
        CHAMPION: (
            generate_weights(("hour", "aqi_lag_1h")),
            generate_nodes({1: (8, 0, 4), 2: (3, 3), 3: (5,)}),
        ),
    }
    return [
        {
            "version": version,
            "intercepts": [70.5, 90.0, 110.25],
            "weights": weights,
            "nodes": nodes,
        }
        for version, (weights, nodes) in params_by_version.items()
    ]


def write_all(output_dir, seed: int = 7) -> None:
    rng = random.Random(seed)
    series = readings(rng)
    response_rows = responses(rng, series)
    bronze_rows = [
        row
        | {
            "ts": row["ts"] + timedelta(days=5),
            "raw_data": json.dumps({"aqi": rng.choice([row["aqi"], 9.9, "-", {}])}),
        }
        for row in series[::3]
    ]
    cities_by_version = {
        NAIVE: CITIES[:3],
        BOOSTED: CITIES[:5],
        RIDGE: CITIES,
        CHAMPION: (*CITIES[:4], *CITIES[5:], "retired"),
    }
    lineage_columns = ("fetched_at", "response_id")

    write_table(output_dir, schema.RESPONSES, response_rows)
    write_table(
        output_dir,
        schema.STATIONS,
        [{"city": city, "station_id": "st-1"} for city in ("busy", "город", "silent")],
    )
    write_table(output_dir, schema.BRONZE, bronze_rows, without=lineage_columns)
    write_table(
        output_dir,
        schema.SILVER,
        silver(rng, series),
        without=(*lineage_columns, "is_imputed"),
    )
    write_table(output_dir, schema.GOLD, gold(rng, series))
    write_table(output_dir, schema.REQUESTS, requests(rng))
    write_table(output_dir, schema.BACKTESTS, backtests(rng))
    write_table(output_dir, schema.RUN_LOG, generate_run_log(rng))
    write_table(output_dir, schema.REGISTRY, registry(), without=("run_id",))
    write_table(output_dir, schema.MODELS, models(rng))
    write_table(
        output_dir,
        schema.ENCODERS,
        [
            {"version": version, "city": city}
            for version, cities in cities_by_version.items()
            for city in cities
        ],
    )
