"""DuckDB SQL equivalents of the ``training`` queries that do not require model fitting."""

from hazecast.plans.evaluation_sql import ERROR_METRICS
from hazecast.plans.explanation_sql import EXPLANATION_WINDOW
from hazecast.plans.shared_sql import (
    CHAMPION,
    CITY_CODES,
    EXAMPLES,
    FEATURES,
    HAS_FEATURES,
    HAS_LABELS,
    LABELS,
    MINUTE,
)

_NEW_CITY_CODES = f"""
SELECT city, (rank() OVER (ORDER BY city) - 1)::INT AS city_encoded, count(*) AS labelled_rows
FROM gold_features WHERE {HAS_LABELS} GROUP BY city"""

TRAINING_MATRIX = f"""
SELECT gold_id, position, CASE WHEN is_test THEN 'test' ELSE 'train' END AS split, city, ts, city_encoded,
    {FEATURES}, {LABELS}
FROM ({EXAMPLES}) JOIN ({_NEW_CITY_CODES}) USING (city)"""

EMBARGOED_SPLIT = f"""
SELECT gold_id, city, ts, CASE WHEN is_test THEN 'test'
    WHEN epoch_us(ts) + {(72 * 60 + 30) * MINUTE} >= epoch_us(min(ts) FILTER (is_test) OVER ()) THEN 'embargo'
    ELSE 'train' END AS split
FROM ({EXAMPLES})"""

FOLD_ASSIGNMENTS = f"""
SELECT fold, gold_id, position, CASE WHEN position < n - (5 - fold) * (n // 6) THEN 'train' ELSE 'test' END AS role
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM ({EXAMPLES}))
WHERE n >= 6 AND position < n - (4 - fold) * (n // 6)"""

READINESS = f"""
SELECT city, count(*) AS gold_rows, count(*) FILTER ({HAS_LABELS}) AS labelled_rows,
    count(*) FILTER ({HAS_LABELS} AND {HAS_FEATURES}) AS trainable_rows, count(position) AS explain_rows,
    labelled_rows >= 100 AS can_train, explain_rows >= 5 AS can_explain, gold_rows >= 2 AS can_clean
FROM gold_features LEFT JOIN (SELECT gold_id, position FROM ({EXPLANATION_WINDOW})) USING (gold_id) GROUP BY city"""

COMPARED_CITY_CODES = f"""
SELECT city, city_encoded, champion_code, coalesce(labelled_rows, 0) AS labelled_rows
FROM ({_NEW_CITY_CODES})
FULL JOIN (SELECT city, city_encoded AS champion_code FROM ({CITY_CODES}) WHERE version = ({CHAMPION})) USING (city)"""

NAIVE_SCORES = f"""
WITH targets AS (SELECT is_test, unnest([1, 2, 3]) AS horizon, unnest([{LABELS}]) AS actual FROM ({EXAMPLES}))
SELECT horizon, n_train, count(*) AS n_test, predicted AS prediction, {ERROR_METRICS}
FROM targets
JOIN (SELECT horizon, count(*) AS n_train, avg(actual) AS predicted FROM targets WHERE NOT is_test GROUP BY ALL)
USING (horizon)
WHERE is_test GROUP BY horizon, n_train, predicted"""
