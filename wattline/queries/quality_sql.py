"""DuckDB SQL equivalents of the data quality queries, using default settings."""

from wattline.queries.inputs_sql import (
    CLEAN_ROWS,
    LATEST_ROWS,
    HORIZON_SAMPLES,
    IS_PLACEHOLDER,
    REALTIME_PRICES,
    TEST_START,
    IMPUTED_ROWS,
    ZONE_MEMBERS,
    finite_rows_sql,
    signed_log,
)
from wattline.queries.loading_sql import (
    EXTRACT_PRICES,
    EXTRACTION_COVERAGE,
    PUBLICATION_WINDOW,
    RESPONSE_OUTCOMES,
)

MISSING_HOURS = """
WITH present AS (
    SELECT DISTINCT process, node_id, ts, true AS found
    FROM raw_prices
    WHERE node_id IS NOT NULL AND ts IS NOT NULL
),
spans AS (
    SELECT process, node_id, min(ts) AS first_ts, max(ts) AS last_ts FROM present GROUP BY ALL
),
expected AS (SELECT *, unnest(generate_series(first_ts, last_ts, INTERVAL 1 HOUR)) AS ts FROM spans)
SELECT
    process, node_id, first_ts, last_ts,
    count(*) AS n_expected,
    count(*) FILTER (found IS NULL) AS n_missing,
    min(ts) FILTER (found IS NULL) AS first_missing
FROM expected
LEFT JOIN present USING (process, node_id, ts)
GROUP BY ALL
HAVING n_missing > 0
"""

INTEGRITY_AUDIT = f"""
SELECT
    process,
    count(*) AS n_rows,
    count(*) - count(DISTINCT (node_id, ts)) AS n_duplicates,
    count(*) - count(node_id) AS null_node_id,
    count(*) - count(fecha) AS null_fecha,
    count(*) - count(pml) AS null_pml,
    count(*) - count(pml_ene) AS null_pml_ene,
    count(*) - count(pml_per) AS null_pml_per,
    count(*) - count(pml_cng) AS null_pml_cng,
    count(*) - count(ts) AS null_ts,
    coalesce(any_value(gaps), 0)::BIGINT AS n_missing_hours,
    round(max(abs(pml - (pml_ene + pml_per + pml_cng))), 6) AS max_residual,
    count(*) FILTER (pml < 0) AS n_negative,
    n_negative / n_rows AS negative_share,
    count(*) FILTER ({IS_PLACEHOLDER}) AS n_placeholders
FROM ({finite_rows_sql("FROM raw_prices")})
LEFT JOIN (SELECT process, sum(n_missing) AS gaps FROM ({MISSING_HOURS}) GROUP BY ALL)
    USING (process)
GROUP BY process
"""

PREPROCESS_PRICES = CLEAN_ROWS

ZERO_PLACEHOLDERS = f"""
SELECT process, node_id, ts, donor_offset, pml FROM ({IMPUTED_ROWS}) WHERE placeholder
"""

IMPUTATION_STATS = f"""
SELECT
    node_id, coalesce(printf('t%+dh', donor_offset), 'unresolved') AS source,
    count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (pml < 0) AS n_negative,
    (sum(count(*)) OVER (PARTITION BY node_id))::BIGINT AS n_flagged
FROM ({ZERO_PLACEHOLDERS})
WHERE process = 'MDA'
GROUP BY node_id, source
"""

HARD_INVARIANTS = f"""
WITH traced AS ({IMPUTED_ROWS}),
checked AS (
    SELECT 'no_realtime_placeholders' AS rule, node_id, ts, placeholder AS offends
    FROM traced WHERE process = 'MTR'
    UNION ALL
    SELECT 'placeholders_handled', node_id, ts, NOT mda_imputed AND pml IS NOT NULL
    FROM traced WHERE process = 'MDA' AND placeholder
    UNION ALL
    SELECT 'unresolved_share', node_id, ts, placeholder AND NOT mda_imputed
    FROM traced WHERE process = 'MDA'
),
rules AS (
    SELECT
        *, unnest(['no_realtime_placeholders', 'placeholders_handled', 'unresolved_share']) AS rule
    FROM ({ZONE_MEMBERS})
)
SELECT
    zone_id, rule,
    count(ts) AS n_checked,
    count(*) FILTER (offends) AS n_offending,
    if(rule = 'unresolved_share', 100 * n_offending <= n_checked, n_offending = 0) AS passed,
    coalesce(
        list(node_id || strftime(ts, ' %Y-%m-%d %H:%M') ORDER BY node_id, ts) FILTER (offends), []
    )[:5] AS examples
FROM rules
LEFT JOIN checked USING (rule, node_id)
GROUP BY zone_id, rule
"""

NEGATIVE_PRICES = f"""
SELECT
    process, node_id,
    count(pml) AS n_priced,
    count(*) FILTER (pml < 0 AND NOT mda_imputed) AS n_original,
    count(*) FILTER (pml < 0 AND mda_imputed) AS n_imputed,
    (n_original + n_imputed) / n_priced AS negative_share,
    min(pml) AS lowest
FROM ({CLEAN_ROWS})
GROUP BY process, node_id
HAVING lowest < 0
"""

REGULARIZE_INTERPOLATE = f"""
WITH prices AS (SELECT *, {signed_log("pml")} AS known, true AS found FROM ({REALTIME_PRICES})),
grid AS (
    SELECT node_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM prices
    GROUP BY node_id
),
bracketed AS (
    SELECT
        node_id, ts, pml, found, known,
        last_value(known IGNORE NULLS) OVER past AS y0,
        first_value(known IGNORE NULLS) OVER future AS y1,
        max(ts) FILTER (known IS NOT NULL) OVER past AS t0,
        min(ts) FILTER (known IS NOT NULL) OVER future AS t1
    FROM grid
    LEFT JOIN prices USING (node_id, ts)
    WINDOW hours AS (PARTITION BY node_id ORDER BY ts),
        past AS (hours ROWS UNBOUNDED PRECEDING),
        future AS (hours ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT
    node_id, ts, pml,
    coalesce(known, y0 + (y1 - y0) * epoch(ts - t0) / epoch(t1 - t0), y0) AS y,
    found IS NULL AS inserted
FROM bracketed
"""

HISTORY_GUARD = f"""
SELECT *, available >= required AS eligible
FROM (
    SELECT node_id, 'decompose' AS task, count(y) AS available, 504::BIGINT AS required
    FROM ({REGULARIZE_INTERPOLATE})
    GROUP BY node_id
    UNION ALL
    SELECT node_id, horizon, count(ts), 1
    FROM (
        SELECT DISTINCT node_id, unnest(['h1', 'day_ahead']) AS horizon
        FROM ({LATEST_ROWS})
        WHERE process = 'MDA'
    )
    LEFT JOIN ({HORIZON_SAMPLES}) USING (node_id, horizon)
    GROUP BY node_id, horizon
)
"""

# The event and metric logs also include a run ID and free text, which SQL cannot reproduce.
EVENT_QUANTITIES = f"""
WITH names(kind, name) AS (
    VALUES ('no_data', '_sin_datos'), ('no_content', '_sin_contenido'),
        ('rejected', '_peticion_rechazada'), ('failed', '_chunks_fallidos'),
        ('unpublished', '_fuera_de_ventana'), ('clipped', '_rango_recortado')
),
occurrences AS (
    SELECT 'extract' AS stage, 'ALL' AS node_id, process || name AS event, 1 AS amount
    FROM (
        SELECT process, outcome AS kind FROM ({RESPONSE_OUTCOMES})
        UNION ALL
        SELECT process, status FROM ({PUBLICATION_WINDOW})
    )
    JOIN names USING (kind)
    UNION ALL
    SELECT 'extract', node_id, process || '_cobertura_incompleta', shortfall
    FROM ({EXTRACTION_COVERAGE})
    UNION ALL
    SELECT
        'preprocess', node_id, 'placeholder_MDA' || if(source = 'unresolved', '_sin_donante', ''), n
    FROM ({IMPUTATION_STATS})
)
SELECT stage, node_id, event, sum(amount)::BIGINT AS quantity
FROM occurrences
GROUP BY ALL
HAVING quantity > 0
"""

METRIC_AMOUNTS = f"""
WITH traced AS ({IMPUTED_ROWS}),
extraction AS (
    SELECT
        count(*) AS "rows",
        count(*) FILTER (process = 'MDA') AS rows_mda,
        count(*) FILTER (process = 'MTR') AS rows_mtr,
        count(DISTINCT node_id) AS nodes
    FROM ({EXTRACT_PRICES})
),
repairs AS (
    SELECT
        count(*) AS "rows",
        count(*) FILTER (process = 'MDA' AND placeholder) AS placeholders,
        count(*) FILTER (mda_imputed) AS imputed,
        placeholders - imputed AS unresolved,
        count(*) FILTER (process = 'MDA' AND pml < 0 AND NOT mda_imputed) AS negative_original,
        count(*) FILTER (pml < 0 AND mda_imputed) AS negative_imputed
    FROM traced
),
features AS (
    SELECT
        count(*) AS "rows",
        count(DISTINCT (process, node_id)) AS series,
        count(*) FILTER (ts < {TEST_START}) AS train_rows,
        count(*) FILTER (ts >= {TEST_START}) AS test_rows
    FROM traced
)
SELECT 'extract' AS stage, * FROM (UNPIVOT extraction ON * INTO NAME metric VALUE amount)
UNION ALL
SELECT 'preprocess', * FROM (UNPIVOT repairs ON * INTO NAME metric VALUE amount)
UNION ALL
SELECT 'build_features', * FROM (UNPIVOT features ON * INTO NAME metric VALUE amount)
"""
