"""DuckDB SQL fragments shared by several queries, written for readability rather than scale."""

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

POLLUTANTS = "pm25, pm10, no2, o3, co, so2"
FEATURES = "hour, day_of_week, month, aqi_lag_1h, aqi_lag_24h, aqi_roll_mean_24h, aqi_change_rate"
LABELS = "aqi_d1, aqi_d2, aqi_d3"
FEATURE_NAMES = ["city_encoded", *FEATURES.split(", ")]

HAS_FEATURES = f"({FEATURES.replace(',', ' +')}) IS NOT NULL"
HAS_LABELS = f"({LABELS.replace(',', ' +')}) IS NOT NULL"
FEATURE_VECTOR = """[city_encoded, coalesce(hour, 0), coalesce(day_of_week, 0), coalesce(month, 1),
    coalesce(aqi_lag_1h, 0), coalesce(aqi_lag_24h, 0), coalesce(aqi_roll_mean_24h, 0), coalesce(aqi_change_rate, 0)]"""
CITY_KEY = r"coalesce(lower(regexp_replace(city, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '')"


def build_local_time_sql(ts: str, offset_hours: int = 0) -> str:
    return f"make_timestamp(epoch_us({ts}) + {offset_hours * HOUR})"


def band(aqi: str) -> str:
    return f"""CASE WHEN {aqi} <= 50 THEN 'Good' WHEN {aqi} <= 100 THEN 'Moderate'
        WHEN {aqi} <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN {aqi} <= 200 THEN 'Unhealthy'
        WHEN {aqi} <= 300 THEN 'Very Unhealthy' WHEN {aqi} > 300 THEN 'Hazardous' END"""


def build_calendar_sql(ts: str, offset_hours: int) -> str:
    local_ts = build_local_time_sql(ts, offset_hours)
    return f"hour({local_ts})::INT AS hour, (isodow({local_ts}) - 1)::INT AS day_of_week, month({local_ts})::INT AS month"


def label(readings_table: str, city: str, ts: str, horizon: int | str) -> str:
    """Return SQL for the city's first available AQI at -30, 0 or +30 minutes from the forecast horizon."""
    lookups = [
        f"""(SELECT later.aqi FROM {readings_table} later WHERE later.city = {city}
            AND epoch_us(later.ts) = epoch_us({ts}) + {horizon} * {DAY} + {minutes * MINUTE})"""
        for minutes in (-30, 0, 30)
    ]
    return f"coalesce({', '.join(lookups)})"


def build_history_sql(readings_sql: str) -> str:
    return f"""
    WITH series AS MATERIALIZED ({readings_sql})
    SELECT r.city, r.ts, r.aqi,
        lag(r.ts) OVER timeline AS previous_ts,
        (lag(r.aqi) OVER timeline)::DOUBLE AS aqi_lag_1h,
        r.aqi - (lag(r.aqi) OVER timeline)::DOUBLE AS aqi_change_rate,
        old.ts AS lag_24h_ts,
        old.aqi::DOUBLE AS aqi_lag_24h,
        count(*) OVER last_day AS readings,
        CASE WHEN row_number() OVER timeline > 1
            THEN (sum(r.aqi) OVER last_day)::DOUBLE / count(*) OVER last_day END AS aqi_roll_mean_24h
    FROM series r ASOF LEFT JOIN series old ON r.city = old.city AND epoch_us(r.ts) - {DAY} >= epoch_us(old.ts)
    WINDOW timeline AS (PARTITION BY r.city ORDER BY r.ts),
        last_day AS (PARTITION BY r.city ORDER BY epoch_us(r.ts) RANGE BETWEEN {DAY - 1} PRECEDING AND CURRENT ROW)"""


def build_gold_sql(readings_sql: str, offset_hours: int = 5) -> str:
    label_exprs = [
        f"{label('history', 'h.city', 'h.ts', horizon)}::DOUBLE AS aqi_d{horizon}"
        for horizon in (1, 2, 3)
    ]
    return f"""
    WITH history AS MATERIALIZED ({build_history_sql(readings_sql)})
    SELECT city, ts, aqi, {build_calendar_sql("ts", offset_hours)},
        aqi_lag_1h, aqi_lag_24h, aqi_roll_mean_24h, aqi_change_rate, {", ".join(label_exprs)}
    FROM history h"""


def build_runs_sql(source_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (run), min(ts) OVER one_run AS run_start, row_number() OVER one_run AS run_position
    FROM (
        SELECT *, row_number() OVER (PARTITION BY city ORDER BY ts)
            - row_number() OVER (PARTITION BY city, aqi ORDER BY ts) AS run
        FROM ({source_sql}))
    WINDOW one_run AS (PARTITION BY city, aqi, run ORDER BY ts)"""


def build_merge_sql(target_sql: str, batch_sql: str) -> str:
    return f"""
    WITH stored_rows AS ({target_sql}), batch_rows AS ({batch_sql})
    SELECT *, 'kept' AS action FROM stored_rows ANTI JOIN batch_rows USING (city, ts)
    UNION ALL BY NAME SELECT *, 'replaced' AS action FROM batch_rows SEMI JOIN stored_rows USING (city, ts)
    UNION ALL BY NAME SELECT *, 'inserted' AS action FROM batch_rows ANTI JOIN stored_rows USING (city, ts)"""


CURRENT_SILVER = "SELECT * FROM silver_readings QUALIFY reading_id = max(reading_id) OVER (PARTITION BY city, ts)"

EXAMPLES = f"""
SELECT *, row_number() OVER (ORDER BY ts, city) - 1 AS position, count(*) OVER () AS n,
    row_number() OVER (ORDER BY ts, city) > count(*) OVER () * 4 // 5 AS is_test
FROM gold_features WHERE {HAS_FEATURES} AND {HAS_LABELS}"""

CITY_CODES = """
SELECT DISTINCT *, (dense_rank() OVER (PARTITION BY version ORDER BY city) - 1)::INT AS city_encoded
FROM encoder_cities"""
CHAMPION = (
    "SELECT version FROM model_registry ORDER BY trained_at DESC, version DESC LIMIT 1"
)
CHAMPION_CODES = f"SELECT * FROM ({CITY_CODES}) SEMI JOIN model_store USING (version) WHERE version = ({CHAMPION})"
NODES = "SELECT version, unnest(nodes, recursive := true) FROM model_store"
WEIGHTS = "SELECT version, unnest(weights, recursive := true) FROM model_store"


def build_prediction_terms_sql(encoded_sql: str) -> str:
    """Return SQL for the additive terms of each prediction, given Gold rows with ``version`` and ``city_encoded``.

    Linear terms and intercepts are reported as tree -1.
    """
    feature_value = f"x[list_position({FEATURE_NAMES}, feature)]"
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED (SELECT gold_id, version, {FEATURE_VECTOR}::DOUBLE[] AS x FROM ({encoded_sql})),
    tree_nodes AS MATERIALIZED ({NODES}),
    walk AS (
        SELECT gold_id, version, x, horizon, tree, node FROM inputs JOIN tree_nodes USING (version) WHERE node = 0
        UNION ALL
        SELECT gold_id, version, x, horizon, tree, CASE WHEN {feature_value} <= threshold THEN left_node ELSE right_node END
        FROM walk JOIN tree_nodes USING (version, horizon, tree, node) WHERE feature IS NOT NULL)
    SELECT gold_id, version, horizon, tree, leaf_value AS term
    FROM walk JOIN tree_nodes USING (version, horizon, tree, node) WHERE feature IS NULL
    UNION ALL SELECT gold_id, version, horizon, -1, weight * {feature_value} FROM inputs JOIN ({WEIGHTS}) USING (version)
    UNION ALL SELECT gold_id, version, unnest([1, 2, 3]), -1, unnest(intercepts)
        FROM inputs JOIN model_store USING (version)"""


def build_scoring_sql(encoded_sql: str) -> str:
    sum_exprs = [
        f"sum(term) FILTER (horizon = {horizon}) AS predicted_d{horizon}"
        for horizon in (1, 2, 3)
    ]
    return f"""
    WITH to_score AS MATERIALIZED ({encoded_sql})
    SELECT * FROM to_score
    JOIN (SELECT gold_id, version, {", ".join(sum_exprs)} FROM ({build_prediction_terms_sql("FROM to_score")}) GROUP BY ALL)
    USING (gold_id, version)"""
