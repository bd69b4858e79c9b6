"""DuckDB SQL equivalents of the ``serving`` queries."""

from hazecast.plans.feed_sql import INGESTED_GOLD
from hazecast.plans.shared_sql import (
    CHAMPION,
    CHAMPION_CODES,
    CITY_KEY,
    CURRENT_SILVER,
    FEATURES,
    HAS_FEATURES,
    HAS_LABELS,
    HOUR,
    LABELS,
    band,
    label,
    build_merge_sql,
    build_scoring_sql,
    build_local_time_sql,
)

_LATEST_ROWS = (
    "SELECT * FROM gold_features QUALIFY ts = max(ts) OVER (PARTITION BY city)"
)
_ROUNDED_PREDICTIONS = [f"round_even(predicted_d{day}, 0)::INT" for day in (1, 2, 3)]
_MAX_AQI = f"greatest({', '.join(_ROUNDED_PREDICTIONS)})"
_AGE_MICROS = "epoch_us(TIMESTAMP '2025-02-24') - epoch_us(as_of)"


def _build_requests_sql(endpoint: str) -> str:
    return f"""
    SELECT DISTINCT request_id, requested_at, {CITY_KEY} AS city FROM forecast_requests WHERE endpoint = '{endpoint}'"""


CHAMPION_HEALTH = f"""
SELECT max(version) AS version, max(model_type) AS model_type, max(trained_at) AS trained_at,
    (SELECT count(*) FROM encoder_cities WHERE version = ({CHAMPION})) AS known_cities,
    EXISTS ({CHAMPION_CODES}) AS model_loaded
FROM (FROM model_registry ORDER BY trained_at DESC, version DESC, model_type DESC LIMIT 1)"""

SERVING_INPUTS = f"""
SELECT city, ts AS as_of, aqi AS current_aqi,
    {", ".join(f"coalesce({name}, {int(name == 'month')}) AS {name}" for name in FEATURES.split(", "))},
    (7 - list_count([{FEATURES}]))::INT AS defaults_used
FROM ({_LATEST_ROWS})"""


def _build_forecasts_sql(latest_rows_sql: str) -> str:
    day_columns = ", ".join(
        f"{prediction} AS aqi_d{day}"
        for day, prediction in enumerate(_ROUNDED_PREDICTIONS, 1)
    )
    return f"""
    SELECT city, version, ts AS as_of, {day_columns}, {_MAX_AQI} AS max_aqi, {band(_MAX_AQI)} AS alert_level
    FROM ({build_scoring_sql(f"FROM ({latest_rows_sql}) JOIN ({CHAMPION_CODES}) USING (city)")})"""


CITY_FORECASTS = _build_forecasts_sql(_LATEST_ROWS)

_LATEST_AFTER_INGEST = f"""
SELECT * REPLACE (dense_rank() OVER (ORDER BY city) AS gold_id) FROM ({build_merge_sql("FROM gold_features", INGESTED_GOLD)})
QUALIFY ts = max(ts) OVER (PARTITION BY city)"""

OUTLOOK_CHANGES = f"""
SELECT city, later.as_of, later.max_aqi, later.alert_level, earlier.as_of AS previous_as_of,
    earlier.max_aqi AS previous_max_aqi, earlier.alert_level AS previous_alert_level,
    CASE WHEN earlier.as_of IS NULL THEN 'new' WHEN later.alert_level = earlier.alert_level THEN 'same'
        WHEN later.max_aqi > earlier.max_aqi THEN 'worse' ELSE 'better' END AS change
FROM ({_build_forecasts_sql(_LATEST_AFTER_INGEST)}) later LEFT JOIN ({CITY_FORECASTS}) earlier USING (city)"""

FORECAST_DAYS = f"""
SELECT city, horizon, version, as_of, {build_local_time_sql("as_of")}::DATE + horizon AS forecast_date, [{LABELS}][horizon] AS aqi,
    max_aqi, alert_level
FROM (SELECT *, unnest([1, 2, 3]) AS horizon FROM ({CITY_FORECASTS}))"""

_SCORED_GOLD = build_scoring_sql(
    f"FROM gold_features JOIN ({CHAMPION_CODES}) USING (city)"
)

SCORED_HISTORY = f"""
SELECT gold_id, city, ts, predicted_d1, predicted_d2, predicted_d3, NOT {HAS_FEATURES} AS used_defaults
FROM ({_SCORED_GOLD})"""

FORECAST_RESPONSES = f"""
SELECT request_id, city, outcome,
    CASE outcome WHEN 'ok' THEN 200 WHEN 'no_data' THEN 404 WHEN 'no_model' THEN 500 ELSE 400 END AS http_status,
    as_of, {LABELS}, max_aqi, alert_level
FROM (
    SELECT *, CASE WHEN city = '' THEN 'blank'
        WHEN NOT EXISTS (FROM model_store WHERE version = ({CHAMPION})) THEN 'no_model'
        WHEN city NOT IN (SELECT city FROM ({CHAMPION_CODES})) THEN 'unknown_city'
        WHEN city NOT IN (SELECT city FROM gold_features) THEN 'no_data' ELSE 'ok' END AS outcome
    FROM ({_build_requests_sql("predict")}))
LEFT JOIN (FROM ({CITY_FORECASTS}) WHERE city != '') USING (city)"""

HISTORY_RESPONSES = f"""
SELECT request_id, coalesce(position, 0) AS position, city, CASE WHEN city = '' THEN 400 ELSE 200 END AS http_status,
    ts, aqi
FROM ({_build_requests_sql("history")})
LEFT JOIN (
    SELECT city, ts, aqi, row_number() OVER (PARTITION BY city ORDER BY ts DESC)::INT AS position
    FROM gold_features WHERE city != '' QUALIFY position <= 24) USING (city)"""

REPLAYED_RESPONSES = f"""
SELECT request_id, r.city, ts AS as_of, {_MAX_AQI} AS max_aqi, {band(_MAX_AQI)} AS alert_level,
    epoch_us(requested_at) - epoch_us(ts) > {3 * HOUR} AS is_stale
FROM ({_build_requests_sql("predict")}) r ASOF JOIN ({_SCORED_GOLD}) g ON r.city = g.city AND requested_at >= ts"""

VERIFIED_FORECASTS = f"""
WITH series AS MATERIALIZED ({CURRENT_SILVER})
SELECT *, forecast_aqi::BIGINT - actual_aqi AS error, {band("forecast_aqi")} = {band("actual_aqi")} AS same_band
FROM (
    SELECT city, horizon, as_of, aqi AS forecast_aqi, {label("series", "f.city", "f.as_of", "f.horizon")} AS actual_aqi
    FROM ({FORECAST_DAYS}) f)"""

LEVEL_CONFUSION = f"""
SELECT *, n / sum(n) OVER (PARTITION BY actual_level) AS share
FROM (
    SELECT {band(f"greatest({LABELS})")} AS actual_level, {band(_MAX_AQI)} AS predicted_level, count(*) AS n,
        count(DISTINCT city) AS cities
    FROM ({_SCORED_GOLD}) WHERE {HAS_LABELS} GROUP BY ALL)"""

DASHBOARD_CARDS = rf"""
SELECT city,
    array_to_string([upper(piece[1]) || lower(piece[2:]) FOR piece IN regexp_extract_all(city, '\pL+|\PL+')], '')
        AS display_name,
    as_of, aqi AS current_aqi, {band("aqi")} AS current_level,
    CASE WHEN aqi <= 50 THEN '#00c853' WHEN aqi <= 100 THEN '#ffd600' WHEN aqi <= 150 THEN '#ff6d00'
        WHEN aqi <= 200 THEN '#d50000' WHEN aqi <= 300 THEN '#6a1b9a' ELSE '#7e0023' END AS current_colour,
    ({_AGE_MICROS}) // {HOUR} AS age_hours, {_AGE_MICROS} > {3 * HOUR} AS is_stale, {LABELS},
    {", ".join(f"{band(f'aqi_d{day}')} AS level_d{day}" for day in (1, 2, 3))}
FROM ({CITY_FORECASTS}) JOIN (SELECT city, aqi FROM ({_LATEST_ROWS})) USING (city)"""

CHART_SERIES = f"""
WITH points AS (
    SELECT city, ts, aqi,
        coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY city ORDER BY ts)) > {3 * HOUR}, false) AS after_gap
    FROM (FROM gold_features QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC) <= 200))
SELECT city, 'history' AS series, ts, strftime({build_local_time_sql("ts", 5)}, '%Y-%m-%d %H:%M') AS label, aqi,
    (1 + sum(after_gap::INT) OVER (PARTITION BY city ORDER BY ts))::INT AS segment
FROM points
UNION ALL SELECT city, 'gap', ts, NULL, NULL, NULL FROM points WHERE after_gap
UNION ALL SELECT city, 'forecast', to_timestamp(epoch(forecast_date)), forecast_date::VARCHAR, aqi, NULL
    FROM ({FORECAST_DAYS})"""

BUSIEST_CITY_SERIES = f"""
SELECT city, 'history' AS series, row_number() OVER (ORDER BY ts DESC)::INT AS position, ts, aqi,
    NULL::DATE AS forecast_date, NULL::VARCHAR AS alert_level
FROM gold_features WHERE city = 'ozmerath' QUALIFY position <= 24
UNION ALL
SELECT city, 'forecast', horizon, as_of, aqi, forecast_date, alert_level
FROM ({FORECAST_DAYS}) WHERE city = 'ozmerath'"""
