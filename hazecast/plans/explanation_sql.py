"""DuckDB reference SQL for the ``explanation`` queries that do not require tree SHAP values."""

from hazecast.plans.shared_sql import (
    CITY_CODES,
    FEATURE_NAMES,
    FEATURES,
    HAS_FEATURES,
    NODES,
    WEIGHTS,
    build_scoring_sql,
)

EXPLANATION_WINDOW = f"""
SELECT gold_id, city, ts, row_number() OVER (PARTITION BY city ORDER BY ts DESC)::INT AS position, {FEATURES}
FROM gold_features WHERE aqi_lag_1h IS NOT NULL QUALIFY position <= 50 AND {HAS_FEATURES}"""

_LINEAR_VERSION = "SELECT max(version) FROM model_store WHERE len(weights) > 0"
_LINEAR_INPUTS = f"""
FROM gold_features JOIN ({CITY_CODES}) USING (city) WHERE {HAS_FEATURES} AND version = ({_LINEAR_VERSION})"""
_LINEAR_ATTRIBUTION_COLUMNS = [
    f"coalesce((SELECT weight FROM terms WHERE feature = '{name}'), 0) * ({name} - avg({name}) OVER ()) AS phi_{name}"
    for name in FEATURE_NAMES
]

LINEAR_ATTRIBUTIONS = f"""
WITH terms AS (FROM ({WEIGHTS}) WHERE horizon = 1 AND version = ({_LINEAR_VERSION}))
SELECT gold_id, avg(predicted_d1) OVER () AS base_value, predicted_d1 AS prediction, {", ".join(_LINEAR_ATTRIBUTION_COLUMNS)}
FROM ({build_scoring_sql(_LINEAR_INPUTS)})"""

BUILT_IN_IMPORTANCE = f"""
WITH shares AS (
    SELECT version, feature, gain / sum(gain) OVER (PARTITION BY version, horizon, tree)
        / count(DISTINCT tree) OVER (PARTITION BY version, horizon) / 3 AS share
    FROM ({NODES}) WHERE feature IS NOT NULL)
SELECT version, feature, coalesce(CASE WHEN has_trees THEN by_gain ELSE abs(weight) END, 0) AS importance,
    row_number() OVER (PARTITION BY version ORDER BY importance DESC, feature)::INT AS position
FROM (SELECT version, len(nodes) > 0 AS has_trees, unnest({FEATURE_NAMES}) AS feature FROM model_store)
LEFT JOIN (SELECT version, feature, sum(share) AS by_gain FROM shares GROUP BY ALL) USING (version, feature)
LEFT JOIN (FROM ({WEIGHTS}) WHERE horizon = 1) USING (version, feature)"""
