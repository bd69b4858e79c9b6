"""DuckDB SQL equivalents of the ``feed`` queries."""

from hazecast.plans.shared_sql import (
    CITY_KEY,
    CURRENT_SILVER,
    HOUR,
    MINUTE,
    POLLUTANTS,
    build_gold_sql,
    build_merge_sql,
    build_local_time_sql,
)

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_TIME_PATTERN = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?"
_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN"


def _document(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN CASE WHEN json_type({column}) = 'OBJECT' THEN {column}::JSON END END"


def clean_documents_sql(documents_sql: str) -> str:
    """Build SQL that parses ``raw_data`` into typed columns and adds a rejection ``reason`` for invalid rows."""
    pollutants = POLLUTANTS.split(", ")
    value_exprs = [
        f"""CASE WHEN (doc ->> '$.iaqi.{name}.v') != 'NaN' AND try_cast(doc ->> '$.iaqi.{name}.v' AS DOUBLE) >= 0
            THEN try_cast(doc ->> '$.iaqi.{name}.v' AS DOUBLE) END AS {name}"""
        for name in pollutants
    ]
    invalid_conditions = [
        f"""json_type(doc, '$.iaqi.{name}') != 'OBJECT'
            OR NOT regexp_full_match(doc ->> '$.iaqi.{name}.v', '{_DECIMAL_PATTERN}')"""
        for name in pollutants
    ]
    return f"""
    SELECT * EXCLUDE (doc),
        CASE WHEN json_type(doc, '$.aqi') IN {_NUMBER_TYPES} THEN try_cast(trunc((doc ->> '$.aqi')::DOUBLE) AS INT)
            WHEN regexp_full_match(doc ->> '$.aqi', ' *[+-]?[0-9]+ *') THEN try_cast(doc ->> '$.aqi' AS INT) END AS aqi,
        {", ".join(value_exprs)},
        CASE WHEN doc IS NULL THEN 'bad_document'
            WHEN coalesce(doc ->> '$.aqi', '-') = '-' THEN 'no_aqi'
            WHEN aqi IS NULL THEN 'bad_aqi'
            WHEN json_type(doc, '$.iaqi') != 'OBJECT' OR {" OR ".join(invalid_conditions)} THEN 'bad_pollutant' END AS reason
    FROM (SELECT *, {_document("raw_data")} AS doc FROM ({documents_sql}))"""


_ENVELOPES = f"""
SELECT *, {_document("body")} AS envelope FROM (SELECT *, count(*) AS copies FROM feed_responses GROUP BY ALL)"""

PARSED_RESPONSES = f"""
SELECT response_id, fetched_at, copies, city_key AS city, (envelope -> '$.data')::VARCHAR AS raw_data,
    coalesce(city_key != '' AND (envelope ->> '$.status') = 'ok' AND json_type(envelope, '$.data') = 'OBJECT', false)
        AS is_accepted,
    CASE WHEN regexp_full_match(time_text, '{_TIME_PATTERN}') THEN try_cast(
        time_text || CASE WHEN length(time_text) = 10 THEN ' 00:00:00Z'
            WHEN regexp_matches(time_text[20:], '[Z+-]') THEN '' ELSE 'Z' END AS TIMESTAMPTZ) END AS reported_ts,
    coalesce(reported_ts, fetched_at) AS ts
FROM (
    SELECT *, {CITY_KEY} AS city_key,
        coalesce(nullif(envelope ->> '$.data.time.iso', ''), envelope ->> '$.data.time.s') AS time_text
    FROM ({_ENVELOPES}))"""

_IS_LATEST_POLL = "row_number() OVER (PARTITION BY city, ts ORDER BY fetched_at DESC, response_id DESC) = 1"

BRONZE_FROM_FEED = f"""
SELECT city, ts, response_id, fetched_at, raw_data FROM ({PARSED_RESPONSES}) WHERE is_accepted QUALIFY {_IS_LATEST_POLL}"""

SILVER_FROM_FEED = f"""
SELECT city, ts, aqi FROM ({clean_documents_sql(PARSED_RESPONSES)}) WHERE is_accepted AND reason IS NULL QUALIFY {_IS_LATEST_POLL}"""

INGESTED_GOLD = f"""
WITH written AS MATERIALIZED ({SILVER_FROM_FEED})
SELECT * EXCLUDE (aqi_d1, aqi_d2, aqi_d3)
    REPLACE (CASE WHEN aqi_lag_1h != 0 THEN aqi_change_rate END AS aqi_change_rate)
FROM ({build_gold_sql(build_merge_sql(CURRENT_SILVER, "FROM written"))}) SEMI JOIN written USING (city, ts)"""

INGEST_RUN_COUNTS = f"""
WITH runs AS (
    SELECT run, make_timestamptz(2025, 4, 5 * run, 0, 0, 0, 'UTC') AS run_at FROM range(1, 5) AS numbers(run)),
layers AS (SELECT unnest(['bronze', 'silver', 'gold']) AS layer),
offered AS MATERIALIZED (
    SELECT coalesce((SELECT min(run) FROM runs WHERE fetched_at < run_at), 4) AS run, layer, response_id, city, ts,
        is_accepted AND (layer = 'bronze' OR reason IS NULL) AS qualifies
    FROM ({clean_documents_sql(PARSED_RESPONSES)}), layers),
writes AS (
    SELECT *, run = min(run) OVER (PARTITION BY layer, city, ts) AS is_first FROM (
        SELECT run, layer, city, ts FROM offered WHERE qualifies
        UNION SELECT 0, 'bronze', city, ts FROM bronze_readings
        UNION SELECT 0, 'silver', city, ts FROM silver_readings
        UNION SELECT 0, 'gold', city, ts FROM gold_features))
SELECT run_at, layer,
    (SELECT count(*) FROM writes w WHERE w.layer = l.layer AND w.run = r.run AND is_first) AS inserted,
    (SELECT count(*) FROM writes w WHERE w.layer = l.layer AND w.run = r.run AND NOT is_first) AS replaced,
    (SELECT count(DISTINCT response_id) FROM offered o WHERE o.layer = l.layer AND o.run = r.run AND NOT qualifies)
        AS skipped,
    (SELECT count(*) FROM writes w WHERE w.layer = l.layer AND w.run <= r.run AND is_first) AS live_keys,
    5 * (4 - run) >= 7 AND EXISTS (FROM writes w WHERE w.layer = l.layer AND w.run = r.run AND NOT is_first)
        AS is_expired
FROM runs r, layers l"""

MERGED_BRONZE = f"""
SELECT city, ts, action, response_id, raw_data FROM ({build_merge_sql("FROM bronze_readings", BRONZE_FROM_FEED)})"""

CLEAN_READINGS = f"SELECT city, ts, aqi, {POLLUTANTS} FROM ({clean_documents_sql('FROM bronze_readings')}) WHERE reason IS NULL"

REJECTED_DOCUMENTS = f"""
SELECT city, ts, reason, raw_data FROM ({clean_documents_sql("FROM bronze_readings")}) WHERE reason IS NOT NULL"""

MERGED_SILVER = f"SELECT city, ts, aqi, {POLLUTANTS}, action FROM ({build_merge_sql(CURRENT_SILVER, CLEAN_READINGS)})"

QUARANTINED_RESPONSES = f"""
SELECT response_id, landed.city, station_id, landed.fetched_at, body,
    CASE WHEN is_accepted THEN 'rejected' ELSE 'refused' END AS stage,
    CASE WHEN is_accepted THEN opened.reason WHEN opened.city = '' THEN 'no_city' WHEN envelope IS NULL THEN 'bad_body'
        WHEN (envelope ->> '$.status') = 'ok' THEN 'bad_data' ELSE 'bad_status' END AS reason
FROM ({_ENVELOPES}) landed JOIN ({clean_documents_sql(PARSED_RESPONSES)}) opened USING (response_id)
WHERE NOT is_accepted OR opened.reason IS NOT NULL"""

POLL_AGES = f"""
SELECT response_id, city, ts, (epoch_us(fetched_at) - epoch_us(ts)) // {MINUTE} AS age_minutes,
    epoch_us(fetched_at) - epoch_us(ts) > {6 * HOUR} AS is_stale
FROM ({PARSED_RESPONSES}) WHERE is_accepted"""

DAILY_FUNNEL = f"""
SELECT {build_local_time_sql("fetched_at")}::DATE AS fetch_date, sum(copies)::BIGINT AS landed_rows, count(*) AS responses,
    count(*) FILTER (NOT is_accepted) AS refused,
    count(*) FILTER (is_accepted AND NOT is_valid) AS rejected,
    count(*) FILTER (is_valid AND recency > 1) AS superseded,
    count(*) FILTER (is_valid AND recency = 1) AS saved
FROM (
    SELECT *, is_accepted AND reason IS NULL AS is_valid,
        row_number() OVER (PARTITION BY city, ts, is_valid ORDER BY fetched_at DESC, response_id DESC) AS recency
    FROM ({clean_documents_sql(PARSED_RESPONSES)}))
GROUP BY ALL"""

_CLASSIFIED_RESPONSES = f"""
SELECT *, CASE WHEN envelope IS NULL THEN 'error'
    WHEN (envelope ->> '$.status') IS DISTINCT FROM 'ok' THEN 'inactive'
    WHEN json_type(envelope, '$.data.time') IS DISTINCT FROM 'OBJECT'
        OR json_type(envelope, '$.data.city.name') IS NULL THEN 'error'
    WHEN (envelope ->> '$.data.aqi') = '-' THEN 'no_aqi' ELSE 'active' END AS status
FROM ({_ENVELOPES}) WHERE station_id IS NOT NULL"""

STATION_STATUS = f"""
SELECT station_id, fetched_at, status,
    CASE WHEN status IN ('active', 'no_aqi') AND json_type(envelope, '$.data.city.name') = 'VARCHAR'
        THEN envelope ->> '$.data.city.name' END AS station_name,
    CASE WHEN status = 'active' AND json_type(envelope, '$.data.aqi') IN {_NUMBER_TYPES}
        THEN (envelope ->> '$.data.aqi')::DOUBLE END AS aqi,
    CASE WHEN status = 'active' AND json_type(envelope, '$.data.time.iso') = 'VARCHAR'
        THEN envelope ->> '$.data.time.iso' END AS updated
FROM ({_CLASSIFIED_RESPONSES})
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, response_id DESC) = 1"""

DAILY_UPTIME = f"""
SELECT station_id, {build_local_time_sql("fetched_at")}::DATE AS fetch_date, count(*) AS polls,
    count(*) FILTER (status = 'active') AS active_polls, count(*) FILTER (status = 'no_aqi') AS no_aqi_polls,
    count(*) FILTER (status = 'inactive') AS inactive_polls, count(*) FILTER (status = 'error') AS error_polls,
    count(*) FILTER (status = 'active') / count(*) AS uptime
FROM ({_CLASSIFIED_RESPONSES}) GROUP BY ALL"""

REQUESTED_STATIONS = """
SELECT r.city, coalesce(station_id, r.city) AS station, station_id IS NOT NULL AS is_mapped,
    count(DISTINCT request_id) AS requests
FROM forecast_requests r LEFT JOIN stations s ON lower(r.city) = s.city
WHERE r.city IS NOT NULL GROUP BY ALL"""
