"""DuckDB SQL equivalents of the ``features`` queries."""

from hazecast.plans.quality_sql import IMPUTED_READINGS
from hazecast.plans.shared_sql import (
    CURRENT_SILVER,
    DAY,
    HAS_LABELS,
    HOUR,
    MINUTE,
    POLLUTANTS,
    build_calendar_sql,
    build_gold_sql,
    build_history_sql,
    label,
    build_merge_sql,
    build_local_time_sql,
)

LAGS = f"SELECT * EXCLUDE (readings, aqi_roll_mean_24h) FROM ({build_history_sql(CURRENT_SILVER)})"

ROLLING_MEANS = f"SELECT city, ts, readings, aqi_roll_mean_24h FROM ({build_history_sql(CURRENT_SILVER)})"

LABEL_SOURCES = f"""
WITH series AS ({CURRENT_SILVER}),
probes AS (
    SELECT *, unnest([-30, 0, 30]) AS minutes FROM (SELECT city, ts, unnest([1, 2, 3]) AS horizon FROM series))
SELECT p.city, p.ts, horizon, (arg_min(aqi, minutes) FILTER (aqi IS NOT NULL))::DOUBLE AS label,
    min(minutes) FILTER (aqi IS NOT NULL) AS offset_minutes
FROM probes p LEFT JOIN series s
    ON s.city = p.city AND epoch_us(s.ts) = epoch_us(p.ts) + horizon * {DAY} + minutes::BIGINT * {MINUTE}
GROUP BY ALL"""

BUILT_GOLD = build_gold_sql(CURRENT_SILVER)

MERGED_GOLD_WITHOUT_IDS = f"SELECT * EXCLUDE (gold_id) FROM ({build_merge_sql('FROM gold_features', BUILT_GOLD)})"

_IMPUTED_GOLD = f"""
WITH completed AS MATERIALIZED (
    SELECT city, ts, aqi, false AS is_imputed FROM ({CURRENT_SILVER})
    UNION ALL SELECT city, ts, aqi, true FROM ({IMPUTED_READINGS}))
SELECT gold.*, is_imputed FROM ({build_gold_sql("FROM completed", 0)}) gold JOIN completed USING (city, ts)"""
_IS_SAVED = f"({HAS_LABELS} AND aqi_lag_1h IS NOT NULL)"

BACKFILLED_GOLD = f"SELECT * FROM ({_IMPUTED_GOLD}) WHERE {_IS_SAVED}"

BACKFILL_COUNTS = f"""
SELECT city, count(*) FILTER ({_IS_SAVED}) AS saved, count(*) FILTER (NOT {_IS_SAVED}) AS skipped
FROM ({_IMPUTED_GOLD}) GROUP BY city"""

MATURED_LABELS = f"""
WITH known AS MATERIALIZED (SELECT city, ts, aqi FROM ({build_merge_sql("FROM gold_features", CURRENT_SILVER)}))
SELECT * EXCLUDE (labels_before), (list_count([aqi_d1, aqi_d2, aqi_d3]) - labels_before)::INT AS labels_added
FROM (
    SELECT gold_id, city, ts, list_count([g.aqi_d1, g.aqi_d2, g.aqi_d3]) AS labels_before,
        {", ".join(f"coalesce(aqi_d{day}, {label('known', 'g.city', 'g.ts', day)}) AS aqi_d{day}" for day in (1, 2, 3))}
    FROM gold_features g)
WHERE labels_added > 0"""

_ON_TIME_READINGS = """
SELECT * FROM silver_readings s WHERE NOT EXISTS (
    FROM silver_readings earlier
    WHERE earlier.city = s.city AND earlier.reading_id < s.reading_id AND earlier.ts >= s.ts)"""

REPAIRED_GOLD_ROWS = f"""
WITH old_gold AS MATERIALIZED ({build_gold_sql(_ON_TIME_READINGS)})
SELECT changed.*, CASE WHEN old_gold.aqi IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM (FROM ({BUILT_GOLD}) EXCEPT FROM old_gold) changed LEFT JOIN old_gold USING (city, ts)"""

CORRECTED_CALENDARS = f"""
SELECT gold_id, city, ts, served.hour, served.day_of_week, served.month,
    CASE WHEN g.hour + g.day_of_week + g.month IS NULL THEN 'missing'
        WHEN (g.hour, g.day_of_week, g.month) = (utc.hour, utc.day_of_week, utc.month) THEN 'utc'
        ELSE 'other' END AS cause
FROM gold_features g
JOIN (SELECT gold_id, {build_calendar_sql("ts", 5)} FROM gold_features) served USING (gold_id)
JOIN (SELECT gold_id, {build_calendar_sql("ts", 0)} FROM gold_features) utc USING (gold_id)
WHERE (g.hour, g.day_of_week, g.month) IS DISTINCT FROM (served.hour, served.day_of_week, served.month)"""

EXPORTED_SERIES = f"""
SELECT city, row_number() OVER (PARTITION BY city ORDER BY ts) AS position,
    replace(strftime({build_local_time_sql("ts")}, '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '') AS ts_utc,
    replace(strftime({build_local_time_sql("ts", 5)}, '%Y-%m-%dT%H:%M:%S.%f+05:00'), '.000000', '') AS ts_local, aqi
FROM gold_features"""

HOURLY_SERIES = f"""
WITH series AS (
    SELECT *, epoch_us(ts) AS instant, (epoch_us(ts) + {HOUR - 1}) // {HOUR} AS slot FROM ({CURRENT_SILVER})),
slots AS (SELECT city, unnest(generate_series(min(slot), max(slot))) AS slot FROM series GROUP BY city)
SELECT slots.city, make_timestamptz(slots.slot * {HOUR}) AS ts, source.ts AS source_ts,
    (SELECT count(*) FROM series WHERE series.city = slots.city AND series.slot = slots.slot) AS readings,
    aqi, {POLLUTANTS}
FROM slots ASOF JOIN series source ON slots.city = source.city AND slots.slot * {HOUR} >= source.instant
WHERE slots.slot * {HOUR} - source.instant <= {6 * HOUR}"""
