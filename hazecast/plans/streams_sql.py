"""Batch DuckDB SQL equivalents of the final tables produced by the ``streams`` queries."""

from hazecast.plans.features_sql import BUILT_GOLD
from hazecast.plans.feed_sql import (
    PARSED_RESPONSES,
    SILVER_FROM_FEED,
    clean_documents_sql,
)
from hazecast.plans.serving_sql import FORECAST_RESPONSES
from hazecast.plans.shared_sql import (
    HAS_LABELS,
    HOUR,
    LABELS,
    band,
    build_gold_sql,
    build_runs_sql,
    build_local_time_sql,
)

GOLD_FROM_FEED = build_gold_sql(SILVER_FROM_FEED)

CLEANING_COUNTS = f"""
SELECT city, {build_local_time_sql("ts")}::DATE AS reading_date, count(*) FILTER (reason IS NULL) AS saved,
    count(reason) AS rejected, max(aqi) FILTER (reason IS NULL) AS max_aqi
FROM ({clean_documents_sql("FROM bronze_readings")}) GROUP BY ALL"""

FROZEN_FLAGS = f"""
SELECT gold_id, city, ts, aqi, run_start, run_position FROM ({build_runs_sql("FROM gold_features")}) WHERE run_position >= 8"""

LABELLED_EXAMPLES = (
    f"SELECT city, ts, aqi, {LABELS} FROM ({BUILT_GOLD}) WHERE {HAS_LABELS}"
)

CURRENT_ALERTS = f"""
SELECT city, reading_id, ts, aqi, {band("aqi")} AS alert_level FROM silver_readings
QUALIFY row_number() OVER (PARTITION BY city ORDER BY ts DESC, reading_id DESC) = 1"""

FEED_STATUS = f"""
SELECT city, max(fetched_at) AS last_poll, max(reported_ts) FILTER (is_accepted) AS last_reading,
    coalesce(epoch_us(last_poll) - epoch_us(last_reading) > {6 * HOUR}, true) AS is_stale
FROM ({PARSED_RESPONSES}) WHERE city != '' GROUP BY city"""

HOURLY_OUTCOMES = f"""
SELECT to_timestamp(epoch_us(requested_at) // {HOUR} * 3600) AS hour_start, outcome, count(*) AS requests
FROM ({FORECAST_RESPONSES}) JOIN (SELECT DISTINCT request_id, requested_at FROM forecast_requests) USING (request_id)
GROUP BY ALL"""
