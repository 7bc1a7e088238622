"""DuckDB reference SQL for the history queries, using default settings."""

from wattline.queries.anomalies_sql import (
    WEEKLY_CHANGE_THRESHOLDS,
    weekly_change_scores_sql,
)
from wattline.queries.inputs_sql import (
    LATEST_ROWS,
    ZONE_MEMBERS,
    latest_rows_sql,
    imputed_rows_sql,
)
from wattline.queries.loading_sql import (
    CLASSIFY_RESPONSES,
    EXTRACT_PRICES,
    READ_PRICE_CSV,
    REQUESTED_NODES,
    RESPONSE_OUTCOMES,
)

UPSERT_LATEST = LATEST_ROWS

REVISION_REPORT = f"""
WITH rewrites AS (
    SELECT
        process, node_id, ts,
        abs(pml - lag(pml) OVER fetches) AS size,
        [pml, pml_ene, pml_per, pml_cng]
            IS DISTINCT FROM lag([pml, pml_ene, pml_per, pml_cng]) OVER fetches AS changed
    FROM ({latest_rows_sql("FROM raw_prices", "process, node_id, ts, fecha_extraccion")})
    WINDOW fetches AS (PARTITION BY process, node_id, ts ORDER BY fecha_extraccion)
    QUALIFY row_number() OVER fetches > 1
)
SELECT
    process, node_id, ts::DATE AS op_date,
    count(*) AS n_rewrites,
    count(*) FILTER (changed) AS n_changes,
    count(DISTINCT ts) FILTER (changed) AS n_hours_changed,
    max(size) AS max_change
FROM rewrites
GROUP BY ALL
"""

CORRECTION_DELAYS = f"""
WITH corrections AS (
    SELECT process, node_id, ts, fecha_extraccion, abs(pml - lag(pml) OVER fetches) AS size
    FROM ({latest_rows_sql("FROM raw_prices", "process, node_id, ts, fecha_extraccion")})
    WHERE fecha_extraccion IS NOT NULL
    WINDOW fetches AS (PARTITION BY process, node_id, ts ORDER BY fecha_extraccion)
    QUALIFY row_number() OVER fetches > 1 AND [pml, pml_ene, pml_per, pml_cng]
        IS DISTINCT FROM lag([pml, pml_ene, pml_per, pml_cng]) OVER fetches
),
hours AS (
    SELECT process, (max(fecha_extraccion)::DATE - ts::DATE)::INT AS age_days, max(size) AS size
    FROM corrections
    GROUP BY process, node_id, ts
)
SELECT
    process, age_days, count(*) AS n_hours, max(size) AS max_change,
    sum(count(*)) OVER (PARTITION BY process ORDER BY age_days)
        / sum(count(*)) OVER (PARTITION BY process) AS share_caught,
    age_days <= CASE process WHEN 'MTR' THEN 10 ELSE 2 END AS within_overlap
FROM hours
GROUP BY process, age_days
"""

LAST_TIMESTAMPS = """
SELECT process, node_id, max(ts) AS last_ts
FROM raw_prices
WHERE node_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""

HIGH_WATER_MARK = f"""
WITH believed AS (
    SELECT process, node_id, ultima_fecha_extraida AS state_mark
    FROM load_state
    QUALIFY row_number() OVER (
        PARTITION BY process, node_id ORDER BY corrida DESC, ultima_fecha_extraida DESC NULLS LAST
    ) = 1
)
SELECT
    process, node_id, last_ts, last_ts::DATE AS mark, state_mark,
    CASE
        WHEN mark IS NULL THEN 'no_data'
        WHEN state_mark IS NULL THEN 'no_state'
        WHEN state_mark > mark THEN 'state_ahead'
        WHEN state_mark < mark THEN 'state_behind'
        ELSE 'agree'
    END AS status
FROM ({LAST_TIMESTAMPS})
FULL JOIN believed USING (process, node_id)
"""

OVERLAP_WINDOW = f"""
SELECT
    process, node_id, last_ts::DATE AS last_date,
    CASE
        WHEN last_date IS NULL THEN DATE '2024-01-01'
        WHEN process = 'MDA' THEN last_date - 2
        ELSE least(last_date, DATE '2025-05-05' - 10)
    END AS from_date,
    DATE '2025-05-05' + if(process = 'MDA', 1, -7) AS to_date,
    greatest(to_date - from_date + 1, 0)::INT AS n_days,
    ceil(n_days / 7)::INT AS n_chunks
FROM (SELECT DISTINCT unnest(['MDA', 'MTR']) AS process, node_id FROM zone_nodes)
LEFT JOIN ({LAST_TIMESTAMPS}) USING (process, node_id)
"""

INCREMENTAL_LOAD = f"""
WITH windows AS ({OVERLAP_WINDOW}),
stored AS ({LATEST_ROWS}),
incoming AS (
    SELECT e.*
    FROM ({EXTRACT_PRICES}) e
    JOIN windows USING (process, node_id)
    WHERE TRY_CAST(fecha AS DATE) BETWEEN from_date AND to_date
),
effects AS (
    SELECT
        process, node_id, ts, offered, s.hora IS NULL AS is_new,
        [m.pml, m.pml_ene, m.pml_per, m.pml_cng]
            IS DISTINCT FROM [s.pml, s.pml_ene, s.pml_per, s.pml_cng] AS differs
    FROM ({latest_rows_sql("FROM stored UNION ALL FROM incoming")}) m
    LEFT JOIN stored s USING (process, node_id, ts)
    LEFT JOIN (SELECT DISTINCT process, node_id, ts, true AS offered FROM incoming)
        USING (process, node_id, ts)
),
failures AS (
    SELECT DISTINCT process, node_id, true AS failed
    FROM ({RESPONSE_OUTCOMES})
    JOIN ({REQUESTED_NODES}) USING (request_id)
    WHERE outcome = 'failed'
)
SELECT
    process, node_id, from_date, to_date,
    count(*) FILTER (offered AND is_new) AS n_inserted,
    count(*) FILTER (offered AND NOT is_new AND differs) AS n_changed,
    count(*) FILTER (offered AND NOT is_new AND NOT differs) AS n_unchanged,
    count(ts) AS n_rows,
    failed IS NOT NULL AS held,
    if(failed, last_date, max(ts)::DATE) AS mark
FROM windows
LEFT JOIN effects USING (process, node_id)
LEFT JOIN failures USING (process, node_id)
GROUP BY process, node_id, from_date, to_date, last_date, failed
"""

DATED_PRICES = f"SELECT *, fecha_extraccion::DATE AS run_date FROM ({EXTRACT_PRICES})"

GUARDED_LOADS = f"""
WITH versions AS (
    SELECT
        process, node_id, ts, run_date, [pml, pml_ene, pml_per, pml_cng] AS prices,
        row_number() OVER (
            PARTITION BY process, node_id, ts
            ORDER BY fecha_extraccion, fecha NULLS FIRST, hora, pml NULLS FIRST,
                pml_ene NULLS FIRST, pml_per NULLS FIRST, pml_cng NULLS FIRST
        ) AS precedence
    FROM (
        FROM ({LATEST_ROWS})
        UNION ALL BY NAME
        FROM ({latest_rows_sql(DATED_PRICES, "process, node_id, ts, run_date")})
    )
),
effects AS (
    SELECT
        process, run_date, ts,
        arg_max(prices, precedence) OVER (loads ROWS UNBOUNDED PRECEDING) AS kept,
        arg_max(prices, precedence) OVER (
            loads ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS found
    FROM versions
    WINDOW loads AS (PARTITION BY process, node_id, ts ORDER BY run_date NULLS FIRST)
),
runs AS (
    SELECT
        process, fecha_extraccion::DATE AS run_date,
        count(*) FILTER (outcome = 'failed') AS n_failed
    FROM ({RESPONSE_OUTCOMES})
    GROUP BY ALL
)
SELECT
    r.process, r.run_date, n_failed,
    count(*) FILTER (e.run_date = r.run_date AND found IS NULL) AS n_inserted,
    count(found) FILTER (e.run_date = r.run_date AND found IS DISTINCT FROM kept) AS n_changed,
    count(*) FILTER (e.run_date = r.run_date AND found IS NOT DISTINCT FROM kept) AS n_unchanged,
    count(ts) FILTER (found IS NULL) AS n_rows,
    max(ts) AS last_ts
FROM runs r
LEFT JOIN effects e ON e.process = r.process AND coalesce(e.run_date <= r.run_date, true)
GROUP BY ALL
"""

STREAM_UPSERT = latest_rows_sql(
    f"FROM raw_prices UNION ALL BY NAME FROM ({EXTRACT_PRICES})"
)

STREAM_RESPONSE_HEALTH = f"""
SELECT
    process, fecha_extraccion::DATE AS fetch_date,
    count(*) AS n_responses,
    count(*) FILTER (outcome = 'data') AS n_data,
    count(*) FILTER (outcome = 'no_data') AS n_no_data,
    count(*) FILTER (outcome = 'no_content') AS n_no_content,
    count(*) FILTER (outcome = 'rejected') AS n_rejected,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    n_failed / n_responses AS failed_share,
    max(fecha_extraccion) AS last_fetch
FROM ({RESPONSE_OUTCOMES})
GROUP BY process, fetch_date
"""

STREAM_DAILY_PRICES = f"""
SELECT
    process, node_id, ts::DATE AS op_date, count(*) AS n_hours, count(pml) AS n_priced,
    avg(pml) AS pml_mean, stddev_samp(pml) AS pml_std, max(fecha_extraccion) AS last_fetch
FROM ({LATEST_ROWS})
GROUP BY ALL
"""

MERGED_REALTIME_PRICES = (
    f"SELECT node_id, ts, pml FROM ({STREAM_UPSERT}) WHERE process = 'MTR'"
)

STREAM_ALERTS = f"""
SELECT node_id, ts, pml, resid, score, threshold
FROM ({weekly_change_scores_sql(MERGED_REALTIME_PRICES)})
JOIN ({WEEKLY_CHANGE_THRESHOLDS}) USING (node_id)
WHERE score - threshold > 1e-9
"""

IMPORT_ARCHIVE = latest_rows_sql(
    f"FROM raw_prices UNION ALL BY NAME SELECT * EXCLUDE (file_id) FROM ({READ_PRICE_CSV})"
)

SLICE_PRICES = f"""
SELECT zone_id, c.*
FROM ({LATEST_ROWS}) c
JOIN ({ZONE_MEMBERS}) USING (node_id)
WHERE process IN ('MDA', 'MTR') AND ts BETWEEN '2025-03-31 00:00:00' AND '2025-04-06 23:00:00'
"""

LOAD_ESCALATION = f"""
WITH merged AS MATERIALIZED ({STREAM_UPSERT}),
answered AS (
    SELECT request_id, sum(n_valid) = 0 AS failed, count(*) FILTER (outcome = 'failed') AS chunks
    FROM ({CLASSIFY_RESPONSES})
    GROUP BY ALL
),
runs AS (
    SELECT *, failed AND lag(failed) OVER series AS again
    FROM load_requests
    JOIN answered USING (request_id)
    JOIN ({REQUESTED_NODES}) USING (request_id)
    WINDOW series AS (PARTITION BY process, node_id ORDER BY requested_at, request_id)
),
missing AS (
    SELECT w.process, w.node_id, 24 * any_value(n_days) - count(ts) AS n_missing
    FROM ({OVERLAP_WINDOW}) w
    LEFT JOIN merged m ON m.process = w.process AND m.node_id = w.node_id
        AND ts::DATE BETWEEN from_date AND to_date AND ts = date_trunc('hour', ts)
    GROUP BY w.process, w.node_id
),
markets AS (
    SELECT
        process,
        if(
            process = 'MTR',
            bool_or(placeholder),
            100 * count(*) FILTER (placeholder AND NOT mda_imputed) > count(*)
        ) AS broken
    FROM ({imputed_rows_sql("FROM merged")})
    GROUP BY process
)
SELECT
    process, node_id, count(request_id) AS n_runs, coalesce(bool_or(again), false) AS failed_twice,
    coalesce(sum(chunks), 0)::BIGINT AS n_failed_chunks, n_missing,
    coalesce(broken, false) AS invariant_broken,
    CASE
        WHEN failed_twice OR invariant_broken OR n_missing > 0 THEN 'alert'
        WHEN bool_or(failed) OR n_failed_chunks > 0 THEN 'log'
        ELSE 'silent'
    END AS level
FROM missing
LEFT JOIN runs USING (process, node_id)
LEFT JOIN markets USING (process)
GROUP BY process, node_id, n_missing, broken
"""
