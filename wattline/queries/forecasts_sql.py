"""DuckDB reference SQL for model-independent forecast query results, using default settings."""

from wattline.queries.features_sql import FUTURE_FEATURES
from wattline.queries.history_sql import STREAM_UPSERT
from wattline.queries.inputs_sql import (
    HAS_NEXT_DAY_INPUTS,
    HAS_NEXT_HOUR_INPUTS,
    HORIZON_SAMPLES,
    IS_PLACEHOLDER,
)

BACKTEST_HOURS = f"""
SELECT node_id, horizon, ts, pml AS actual, naive
FROM ({HORIZON_SAMPLES})
QUALIFY split = 'test' AND NOT mda_imputed
    AND bool_or(split = 'train') OVER (PARTITION BY node_id, horizon)
"""

POOLED_HOURS = f"""
SELECT
    node_id, horizon, ts,
    count(*) FILTER (split = 'train') OVER (PARTITION BY node_id, horizon) AS n_train,
    count(*) FILTER (split = 'train') OVER (PARTITION BY horizon) AS n_pooled,
    pml AS actual, naive
FROM ({HORIZON_SAMPLES})
QUALIFY split = 'test' AND NOT mda_imputed AND n_pooled > 0
"""

TRAINING_SETS = f"""
SELECT node_id, horizon, count(*) AS n_train, max(ts) AS train_end
FROM ({HORIZON_SAMPLES})
GROUP BY ALL
"""

FORECAST_HOURS = f"""
SELECT node_id, horizon, ts, origin
FROM (SELECT *, 0 AS pml FROM ({FUTURE_FEATURES}))
JOIN ({TRAINING_SETS}) USING (node_id)
WHERE if(
    horizon = 'h1',
    ts = origin + INTERVAL 1 HOUR AND {HAS_NEXT_HOUR_INPUTS},
    ts::DATE = origin::DATE + 1 AND {HAS_NEXT_DAY_INPUTS}
)
"""

SEASONAL_NAIVE_ERRORS = f"""
SELECT
    node_id, horizon, count(*) AS n, avg(abs(naive - pml)) AS mae,
    sqrt(avg((naive - pml) ** 2)) AS rmse,
    100 * avg(coalesce(2 * abs(naive - pml) / nullif(abs(pml) + abs(naive), 0), 0)) AS smape
FROM ({HORIZON_SAMPLES})
WHERE split = 'test' AND NOT mda_imputed
GROUP BY ALL
"""

# Requires a `published` table containing the stored forecasts and their baselines.
FORECAST_REVIEW = f"""
SELECT
    run_id, node_id, horizon, origin,
    list(forecast ORDER BY ts) AS forecasts,
    count(pml) AS n_scored,
    avg(abs(forecast - pml)) AS mae,
    sqrt(avg((forecast - pml) ** 2)) AS rmse,
    100 * avg(if(forecast = pml, 0, 2 * abs(forecast - pml) / (abs(pml) + abs(forecast)))) AS smape,
    avg(abs(naive - pml)) AS naive_mae,
    100 * (1 - mae / nullif(naive_mae, 0)) AS gain,
    100 * (
        1 - sum(sum(abs(forecast - pml))) OVER pool
            / nullif(sum(sum(abs(naive - pml))) OVER pool, 0)
    ) AS overall_gain
FROM published
LEFT JOIN (FROM ({STREAM_UPSERT}) WHERE process = 'MDA' AND NOT {IS_PLACEHOLDER})
    USING (node_id, ts)
GROUP BY run_id, node_id, horizon, origin
WINDOW pool AS (PARTITION BY horizon)
"""
