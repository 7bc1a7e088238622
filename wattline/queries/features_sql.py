"""DuckDB reference SQL for the feature queries, using default settings."""

from wattline.queries.inputs_sql import (
    CLEAN_DAY_AHEAD,
    LATEST_ROWS,
    FEATURE_ROWS,
    HORIZON_SAMPLES,
    SPLIT,
    TEST_START,
    clean_rows_sql,
    feature_rows_sql,
)
from wattline.queries.profiling_sql import PIVOT_DAY_HOURS

BUILD_FEATURES = FEATURE_ROWS

EXPORT_STAGE_TABLES = f'SELECT * RENAME (ts AS "timestamp") FROM ({FEATURE_ROWS})'

TRAILING_REPROCESS = f"""
WITH stored AS ({LATEST_ROWS}),
newest AS (SELECT max(ts)::DATE FROM stored),
recent AS (FROM stored WHERE ts::DATE >= (FROM newest) - 89)
FROM ({feature_rows_sql(clean_rows_sql("FROM recent"))})
WHERE fecha_dt >= (FROM newest) - 61
"""

LEAKAGE_AUDIT = f"""
WITH days AS (
    SELECT
        process, node_id, fecha_dt,
        any_value(roll24_frozen_mean) AS frozen_mean,
        avg(pml) AS own_mean,
        count(DISTINCT [roll24_frozen_mean]) = 1 AS is_constant
    FROM ({FEATURE_ROWS})
    GROUP BY ALL
)
SELECT
    process, node_id, fecha_dt, frozen_mean, own_mean, previous_mean, is_constant,
    abs(frozen_mean - previous_mean) < 1e-9 AS matches_previous,
    abs(frozen_mean - own_mean) > 1e-9 AS differs_from_own
FROM days
LEFT JOIN (SELECT process, node_id, fecha_dt + 1 AS fecha_dt, own_mean AS previous_mean FROM days)
    USING (process, node_id, fecha_dt)
"""

FUTURE_FEATURES = f"""
WITH prices AS (SELECT process, node_id, ts, pml FROM ({CLEAN_DAY_AHEAD})),
observed AS (
    SELECT *, (SELECT max(ts) FROM prices WHERE pml IS NOT NULL) AS origin
    FROM prices
    WHERE ts <= origin
),
future AS (
    SELECT *, unnest(generate_series(
        origin + INTERVAL 1 HOUR, origin::DATE + INTERVAL 47 HOUR, INTERVAL 1 HOUR
    )) AS ts
    FROM (SELECT DISTINCT process, node_id, origin FROM observed)
)
SELECT * EXCLUDE (process, pml, pml_log, split)
FROM ({feature_rows_sql("FROM observed UNION ALL BY NAME FROM future")})
WHERE ts > origin
"""

RATIO_FEATURES = f"""
WITH quotients AS (
    SELECT
        *,
        (pml + 1e-6) / nullif(pml_roll24_mean + 1e-6, 0) AS to_day,
        (pml + 1e-6) / nullif(pml_roll168_mean + 1e-6, 0) AS to_week,
        (pml + 1e-6) / nullif(pml_lag24 + 1e-6, 0) AS to_yesterday,
        (pml + 1e-6) / nullif(pml_lag168 + 1e-6, 0) AS to_last_week
    FROM ({FEATURE_ROWS})
    WHERE process = 'MTR'
)
SELECT
    node_id, ts,
    ln(if(to_day > 0, to_day, NULL)) AS f_ratio_roll24,
    ln(if(to_week > 0, to_week, NULL)) AS f_ratio_roll168,
    ln(if(to_yesterday > 0, to_yesterday, NULL)) AS f_ratio_lag24,
    ln(if(to_last_week > 0, to_last_week, NULL)) AS f_ratio_lag168,
    (pml - pml_lag1) / nullif(pml_roll24_mean + 1e-6, 0) AS f_delta1,
    pml_roll24_std / nullif(pml_roll24_mean + 1e-6, 0) AS f_vol_local,
    (pml_roll24_std + 1e-6) / (pml_roll168_std + 1e-6) AS f_vol_ratio,
    f_ratio_roll24 + f_ratio_roll168 + f_ratio_lag24 + f_ratio_lag168 + f_delta1 + f_vol_local
        + f_vol_ratio IS NOT NULL AS complete
FROM quotients
"""

VALIDATION_SPLIT = f"""
WITH prices AS ({CLEAN_DAY_AHEAD}),
training AS (
    SELECT
        node_id,
        make_timestamp(round(quantile_cont(epoch(ts), 0.85))::BIGINT * 1000000) AS val_start,
        list_sort(coalesce(list(DISTINCT ts::DATE) FILTER (pml IS NOT NULL), [])) AS days
    FROM prices
    WHERE ts < {TEST_START}
    GROUP BY node_id
)
SELECT
    node_id, val_start,
    count(*) FILTER (ts < {TEST_START} AND ts < val_start) AS n_fit,
    count(*) FILTER (ts < {TEST_START} AND ts >= val_start) AS n_val,
    count(*) FILTER (ts >= {TEST_START}) AS n_test,
    days[85 * len(days) // 100 + 1] AS val_start_day,
    85 * len(days) // 100 AS days_fit,
    len(days) - days_fit AS days_val
FROM prices
JOIN training USING (node_id)
GROUP BY node_id, val_start, days
"""

STANDARDIZE_PRICES = f"""
WITH prices AS ({CLEAN_DAY_AHEAD}),
training AS (
    SELECT node_id, avg(pml) AS train_mean, stddev_pop(pml) AS train_std
    FROM prices
    WHERE ts < {TEST_START}
    GROUP BY node_id
)
SELECT node_id, ts, pml, train_mean, train_std, (pml - train_mean) / nullif(train_std, 0) AS z
FROM prices
LEFT JOIN training USING (node_id)
"""

SEQUENCE_WINDOWS = f"""
SELECT
    node_id, seq_len, ts, list(pml) OVER past AS inputs, pml AS target, mda_imputed,
    {SPLIT} AS split
FROM (SELECT *, unnest([24, 48]) AS seq_len FROM ({CLEAN_DAY_AHEAD}))
WINDOW past AS (
    PARTITION BY node_id, seq_len ORDER BY ts ROWS BETWEEN seq_len PRECEDING AND 1 PRECEDING
)
QUALIFY len(inputs) = seq_len
"""

DAY_SEQUENCES = rf"""
WITH days AS (
    SELECT node_id, op_date, imputed_hours, list_value(*COLUMNS('^h\d\d$')) AS targets
    FROM ({PIVOT_DAY_HOURS})
)
SELECT
    node_id, seq_days, op_date, flatten(list(targets) OVER past) AS inputs, targets,
    len(imputed_hours) > 0 AS any_imputed,
    if(op_date >= {TEST_START}, 'test', 'train') AS split
FROM (SELECT *, unnest([7, 14]) AS seq_days FROM days)
WINDOW past AS (
    PARTITION BY node_id, seq_days ORDER BY op_date ROWS BETWEEN seq_days PRECEDING AND 1 PRECEDING
)
QUALIFY list_count(inputs) = 24 * seq_days AND list_count(targets) = 24
"""

EXPANDING_FOLDS = f"""
WITH training AS (
    SELECT node_id, horizon, list(ts ORDER BY ts) AS times, count(*) AS n, unnest(range(5)) AS fold
    FROM ({HORIZON_SAMPLES})
    WHERE split = 'train'
    GROUP BY node_id, horizon
)
SELECT
    node_id, horizon, fold::INT AS fold,
    n - (5 - fold) * (n // 6) AS n_train,
    n // 6 AS n_test,
    times[n_train] AS train_end,
    times[n_train + 1] AS test_start,
    times[n_train + n_test] AS test_end
FROM training
WHERE n >= 6
"""
