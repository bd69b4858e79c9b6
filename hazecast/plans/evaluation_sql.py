"""DuckDB reference SQL for the ``evaluation`` queries."""

from hazecast.plans.shared_sql import (
    CITY_CODES,
    EXAMPLES,
    LABELS,
    build_scoring_sql,
    build_prediction_terms_sql,
    build_local_time_sql,
)

_RMSE = "sqrt(avg((predicted - actual) ** 2))"
ERROR_METRICS = f"""{_RMSE} AS rmse, avg(abs(predicted - actual)) AS mae,
    CASE WHEN min(actual) = max(actual) THEN bool_and(predicted = actual)::DOUBLE
        ELSE 1 - avg((predicted - actual) ** 2) / var_pop(actual) END AS r2"""

_SCORABLE_PREDICTIONS = (
    "backtest_predictions WHERE isfinite(actual) AND isfinite(predicted)"
)
_CANDIDATE_SORT_ORDER = """avg_rmse, list_position(
    ['naive_baseline', 'ridge', 'random_forest', 'boosted_depthwise', 'boosted_histogram'], model_type) NULLS LAST,
    model_type"""
_REGISTERED_SCORES = "SELECT version, trained_at, coalesce(metrics['avg_rmse'], 999) AS score FROM model_registry"

HOLDOUT_METRICS = f"""
SELECT run_id, model_type, horizon, count(*) AS n, {ERROR_METRICS} FROM {_SCORABLE_PREDICTIONS} AND fold IS NULL GROUP BY ALL"""

LEADERBOARD = f"""
SELECT *,
    1 - avg_rmse / nullif(max(avg_rmse) FILTER (model_type = 'naive_baseline') OVER (PARTITION BY run_id), 0) AS skill,
    row_number() OVER (PARTITION BY run_id ORDER BY {_CANDIDATE_SORT_ORDER})::INT AS position
FROM (
    SELECT run_id, model_type, sum(rmse ORDER BY horizon) / 3 AS avg_rmse FROM ({HOLDOUT_METRICS})
    WHERE horizon IN (1, 2, 3) GROUP BY ALL HAVING count(*) = 3)"""

BACKTEST_SUMMARY = f"""
SELECT run_id, model_type, count(*)::INT AS folds, avg(rmse) AS cv_rmse_mean, stddev_pop(rmse) AS cv_rmse_std
FROM (SELECT run_id, model_type, fold, {_RMSE} AS rmse FROM {_SCORABLE_PREDICTIONS} AND fold IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

CITY_ERRORS = f"""
SELECT run_id, model_type, city, n, bias, mae, rmse, r2
FROM (
    SELECT run_id, model_type, city, count(*) AS n, avg(predicted - actual) AS bias, {ERROR_METRICS}
    FROM {_SCORABLE_PREDICTIONS} AND fold IS NOT NULL GROUP BY ALL)"""

_METRIC_COLUMNS = [
    f"max({name}) FILTER (horizon = {day}) AS {name}_d{day}"
    for name in ("rmse", "mae", "r2")
    for day in (1, 2, 3)
]

UNLOGGED_RUNS = f"""
SELECT run_id, model_type, ts, {", ".join(_METRIC_COLUMNS)}
FROM ({HOLDOUT_METRICS})
JOIN (SELECT run_id, model_type, max(scored_at) AS ts FROM backtest_predictions GROUP BY ALL) USING (run_id, model_type)
ANTI JOIN (SELECT run_id, model_type FROM training_runs) USING (run_id, model_type)
WHERE horizon IN (1, 2, 3) GROUP BY ALL HAVING count(*) = 3"""

_LOGGED_SCORES = "SELECT *, (rmse_d1 + rmse_d2 + rmse_d3) / 3 AS avg_rmse FROM training_runs WHERE avg_rmse IS NOT NULL"

BEST_LOGGED_CANDIDATES = f"""
SELECT run_id, first(model_type ORDER BY {_CANDIDATE_SORT_ORDER}) AS model_type, min(avg_rmse) AS avg_rmse,
    count(DISTINCT model_type)::INT AS candidates
FROM ({_LOGGED_SCORES}) GROUP BY run_id"""

GATE_DECISIONS = f"""
SELECT run_id, run_at, new_rmse, version AS incumbent_version, score AS incumbent_rmse,
    coalesce(new_rmse < score, true) AS promote
FROM (SELECT run_id, max(ts) AS run_at, min(avg_rmse) AS new_rmse FROM ({_LOGGED_SCORES}) GROUP BY ALL)
LEFT JOIN ({_REGISTERED_SCORES}) ON trained_at < run_at
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY trained_at DESC, version DESC, score) = 1"""

PROMOTIONS = f"""
WITH RECURSIVE contenders AS MATERIALIZED (
    SELECT *, strftime({build_local_time_sql("trained_at")}, 'v%Y%m%d%H%M') AS version,
        row_number() OVER (ORDER BY trained_at, run_id) AS turn
    FROM ({LEADERBOARD})
    JOIN (SELECT run_id, max(scored_at) AS trained_at FROM backtest_predictions GROUP BY ALL) USING (run_id)
    WHERE position = 1),
gate AS (
    SELECT 0::BIGINT AS turn, '' AS version,
        coalesce(first(score ORDER BY trained_at DESC, version DESC, score), 'inf'::DOUBLE) AS bar
    FROM ({_REGISTERED_SCORES})
    UNION ALL
    SELECT min(c.turn), arg_min(c.version, c.turn), arg_min(c.avg_rmse, c.turn)
    FROM gate JOIN contenders c ON c.turn > gate.turn AND c.avg_rmse < gate.bar AND c.version != gate.version
    WHERE c.version NOT IN (SELECT version FROM model_registry) GROUP BY gate.turn)
SELECT version, run_id, model_type, trained_at, avg_rmse, cv_rmse_mean, cv_rmse_std
FROM contenders SEMI JOIN gate USING (turn) LEFT JOIN ({BACKTEST_SUMMARY}) USING (run_id, model_type)"""

_ENCODED_HOLDOUT = f"""
SELECT * FROM ({EXAMPLES}) JOIN (FROM ({CITY_CODES}) SEMI JOIN model_store USING (version)) USING (city)
WHERE is_test"""
_SHARED_HOLDOUT = f"""
{_ENCODED_HOLDOUT} QUALIFY count(*) OVER (PARTITION BY gold_id) = (SELECT count(*) FROM model_store)"""

RESCORED_VERSIONS = f"""
SELECT version, count(*) AS n_rows,
    {", ".join(f"sqrt(avg((predicted_d{day} - aqi_d{day}) ** 2)) AS rmse_d{day}" for day in (1, 2, 3))},
    (rmse_d1 + rmse_d2 + rmse_d3) / 3 AS avg_rmse
FROM ({build_scoring_sql(_SHARED_HOLDOUT)}) GROUP BY version"""

BOOSTING_CURVES = f"""
WITH holdout AS MATERIALIZED ({_ENCODED_HOLDOUT} AND version IN (
    SELECT version FROM model_registry WHERE model_type IN ('boosted_depthwise', 'boosted_histogram')))
SELECT version, horizon, tree + 1 AS rounds, {_RMSE} AS rmse
FROM (
    SELECT version, horizon, tree, [{LABELS}][horizon] AS actual,
        sum(term) OVER (PARTITION BY gold_id, version, horizon ORDER BY tree) AS predicted
    FROM ({build_prediction_terms_sql("FROM holdout")}) JOIN holdout USING (gold_id, version))
WHERE tree >= 0 GROUP BY ALL"""

JACKKNIFED_MARGINS = f"""
WITH tested AS (
    SELECT *, {build_local_time_sql("ts")}::DATE AS test_day FROM {_SCORABLE_PREDICTIONS} AND fold IS NULL AND horizon IN (1, 2, 3)),
pairs AS (
    SELECT run_id, one.model_type AS leader, other.model_type AS rival, other.avg_rmse - one.avg_rmse AS margin
    FROM ({LEADERBOARD}) one JOIN ({LEADERBOARD}) other USING (run_id) WHERE one.position < other.position),
omissions AS (
    SELECT DISTINCT pairs.*, test_day AS omitted FROM pairs JOIN tested USING (run_id)
    WHERE model_type IN (leader, rival)),
errors AS (
    SELECT run_id, leader, rival, omitted, model_type, horizon, {_RMSE} AS rmse
    FROM omissions JOIN tested USING (run_id) WHERE model_type IN (leader, rival) AND test_day != omitted GROUP BY ALL),
recomputed AS (
    SELECT run_id, leader, rival, omitted, sum(if(model_type = rival, rmse, -rmse)) / 3 AS other_margin
    FROM errors GROUP BY ALL HAVING count(*) = 6)
SELECT run_id, leader, rival, count(*)::INT AS days, margin,
    CASE WHEN count(other_margin) = count(*) THEN stddev_pop(other_margin) * sqrt(count(*) - 1) END AS std_error,
    coalesce(margin > 1.96 * std_error, false) AS is_clear
FROM omissions LEFT JOIN recomputed USING (run_id, leader, rival, omitted) GROUP BY run_id, leader, rival, margin"""
