"""DuckDB SQL equivalents of the ``quality`` queries."""

from hazecast.plans.feed_sql import CLEAN_READINGS, MERGED_SILVER
from hazecast.plans.shared_sql import (
    CURRENT_SILVER,
    HOUR,
    MINUTE,
    POLLUTANTS,
    band,
    build_history_sql,
    build_runs_sql,
    build_local_time_sql,
)

DEDUPLICATED_READINGS = """
SELECT *, count(*) OVER reading - 1 AS removed FROM silver_readings
WINDOW reading AS (PARTITION BY city, ts) QUALIFY reading_id = min(reading_id) OVER reading"""

GOLD_WITHOUT_FROZEN_ROWS = f"""
SELECT * EXCLUDE (run_start, run_position) FROM ({build_runs_sql("FROM gold_features")}) WHERE run_position <= 7"""

FROZEN_ROW_COUNTS = f"""
SELECT city, count(*) FILTER (run_position > 7) AS removed FROM ({build_runs_sql("FROM gold_features")}) GROUP BY city"""

FROZEN_EPISODES = f"""
SELECT city, run_start AS first_ts, max(ts) AS last_ts, max(ts) FILTER (run_position = 8) AS frozen_from, aqi,
    count(*) AS readings, count(*) - 7 AS frozen_rows
FROM ({build_runs_sql(CURRENT_SILVER)}) GROUP BY ALL HAVING count(*) >= 8"""

_READING_INTERVALS = """
SELECT city, ts, lag(ts) OVER (PARTITION BY city ORDER BY ts) AS previous_ts,
    epoch_us(ts) - epoch_us(previous_ts) AS step
FROM (SELECT DISTINCT city, ts FROM silver_readings)"""

GAPS = f"""
SELECT city, previous_ts AS gap_start, ts AS gap_end, step / {HOUR} AS gap_hours,
    row_number() OVER (PARTITION BY city ORDER BY ts) AS gap_number
FROM ({_READING_INTERVALS}) WHERE step > {3 * HOUR}"""

CADENCE = f"""
SELECT city, count(*) AS readings, median(step / {MINUTE}) AS median_step_minutes,
    max(step) / {MINUTE} AS max_step_minutes, avg((step = {HOUR})::INT) AS hourly_share
FROM ({_READING_INTERVALS}) GROUP BY ALL"""

_CITIES = "SELECT city FROM stations UNION SELECT city FROM silver_readings"

_MISSING_SLOTS = f"""
SELECT city, slot, to_timestamp(slot * 3600) AS ts
FROM (SELECT city, epoch_us(TIMESTAMP '2025-02-24 23:00') // {HOUR} + unnest(range(721)) AS slot FROM ({_CITIES}))
ANTI JOIN (SELECT city, epoch_us(ts) // {HOUR} AS slot FROM silver_readings) USING (city, slot)"""

SLOT_COVERAGE = f"""
WITH holes AS (
    SELECT city, count(*)::INT AS length, min(ts) AS first_ts
    FROM (SELECT *, slot - row_number() OVER (PARTITION BY city ORDER BY slot) AS hole FROM ({_MISSING_SLOTS}))
    GROUP BY city, hole)
SELECT city, (721 - coalesce(sum(length), 0))::INT AS observed_slots, coalesce(sum(length), 0)::INT AS missing_slots,
    coalesce(max(length), 0) AS longest_hole, first(first_ts ORDER BY length DESC, first_ts) AS longest_hole_start
FROM ({_CITIES}) LEFT JOIN holes USING (city) GROUP BY city"""

IMPUTED_READINGS = f"""
SELECT city, ts, base_aqi, least(400, greatest(15, trunc(base_aqi::DECIMAL(20, 0)
    * CASE WHEN hour(utc) <= 5 THEN 0.75 WHEN hour(utc) BETWEEN 7 AND 10 THEN 1.25
        WHEN hour(utc) BETWEEN 17 AND 21 THEN 1.35 ELSE 1.00 END
    * CASE WHEN isodow(utc) >= 6 THEN 0.9 ELSE 1.0 END)))::INT AS aqi
FROM (
    SELECT city, ts, {build_local_time_sql("ts")} AS utc, coalesce(latest, 80) AS base_aqi
    FROM ({_MISSING_SLOTS})
    LEFT JOIN (SELECT city, last(aqi ORDER BY ts, reading_id) AS latest FROM silver_readings GROUP BY city)
    USING (city))"""

RECENT_READINGS = f"""
SELECT row_number() OVER (PARTITION BY city ORDER BY ts)::INT AS position, city, ts, aqi, {POLLUTANTS}
FROM (FROM ({CURRENT_SILVER}) QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC) <= 30)"""

LATEST_CONDITIONS = f"""
SELECT city, ts, aqi, aqi_change_rate, aqi_lag_24h, aqi_roll_mean_24h, {band("aqi")} AS alert_level,
    ts < TIMESTAMPTZ '2025-03-26 18:00:00+00' AS is_stale
FROM ({build_history_sql(CURRENT_SILVER)}) QUALIFY ts = max(ts) OVER (PARTITION BY city)"""

BAND_COUNTS = f"""
SELECT *, readings / sum(readings) OVER (PARTITION BY city, local_date) AS share
FROM (
    SELECT city, {build_local_time_sql("ts", 5)}::DATE AS local_date, {band("aqi")} AS alert_level, count(*) AS readings,
        max(aqi) AS max_aqi
    FROM ({CURRENT_SILVER}) GROUP BY ALL)"""

_VALUES = f"SELECT city, ts, [aqi, {POLLUTANTS}]"
AUDIT_COUNTS = f"""
SELECT city, {build_local_time_sql("ts")}::DATE AS reading_date,
    count(raw_data) AS bronze_keys, count(stored) AS silver_keys, count(gold_aqi) AS gold_keys,
    coalesce(sum(copies - 1), 0)::BIGINT AS silver_repeats,
    count(raw_data) FILTER (cleaned IS NULL) AS rejected,
    count(cleaned) FILTER (stored IS NULL) AS silver_missing,
    count(cleaned) FILTER (stored IS NOT NULL AND stored IS DISTINCT FROM cleaned) AS silver_differs,
    count(stored) FILTER (raw_data IS NULL) AS silver_orphans,
    count(stored) FILTER (gold_aqi IS NULL) AS gold_missing,
    count(*) FILTER (gold_aqi != stored[1]) AS gold_differs,
    count(gold_aqi) FILTER (stored IS NULL) AS gold_orphans
FROM (SELECT DISTINCT * FROM bronze_readings)
    FULL JOIN (SELECT DISTINCT * FROM ({_VALUES} AS cleaned FROM ({CLEAN_READINGS}))) USING (city, ts)
    FULL JOIN ({_VALUES} AS stored FROM ({CURRENT_SILVER})) USING (city, ts)
    FULL JOIN (SELECT city, ts, count(*) AS copies FROM silver_readings GROUP BY ALL) USING (city, ts)
    FULL JOIN (SELECT city, ts, aqi AS gold_aqi FROM gold_features) USING (city, ts)
GROUP BY ALL"""

STORED_ROW_COUNTS = f"""
SELECT layer, {build_local_time_sql("ts")}::DATE AS reading_date, count(*) AS live_rows, count(DISTINCT city) AS cities,
    sum(aqi)::BIGINT AS aqi_sum, count(*) AS stored_rows
FROM (SELECT 'silver' AS layer, city, ts, aqi FROM ({MERGED_SILVER})
    UNION ALL SELECT 'gold', city, ts, aqi FROM ({GOLD_WITHOUT_FROZEN_ROWS}))
GROUP BY ALL"""
