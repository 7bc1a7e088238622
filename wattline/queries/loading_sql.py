"""DuckDB reference SQL for the loading queries, using default settings."""

from wattline.queries.inputs_sql import LATEST_ROWS


def _parse_double_sql(expr: str) -> str:
    return rf"""
    CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END
    """


def _parse_int_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, ' *[+-]?\d+ *') THEN TRY_CAST({expr} AS INT) END"


PUBLICATION_WINDOW = """
WITH asked AS (
    SELECT
        request_id, process,
        coalesce(start_date, DATE '2024-01-01') AS first_day,
        coalesce(end_date, DATE '2025-06-30') AS last_day,
        requested_at::DATE + if(process = 'MTR', -7, 1) AS published
    FROM load_requests
)
SELECT
    request_id, process,
    CASE
        WHEN last_day < first_day THEN 'invalid'
        WHEN first_day > published THEN 'unpublished'
        WHEN last_day > published THEN 'clipped'
        ELSE 'full'
    END AS status,
    if(status IN ('clipped', 'full'), first_day, NULL) AS window_start,
    if(status IN ('clipped', 'full'), least(last_day, published), NULL) AS window_end,
    coalesce(window_end - window_start + 1, 0)::INT AS n_days,
    ceil(n_days / 7)::INT AS n_chunks
FROM asked
"""

REQUESTED_NODES = """
SELECT DISTINCT request_id, node_id
FROM (SELECT request_id, unnest(nodes) AS node_id FROM load_requests)
WHERE node_id IS NOT NULL
"""

PLAN_EXTRACTION = f"""
WITH numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY node_id) - 1) // 20 AS batch
    FROM ({REQUESTED_NODES})
),
batches AS (
    SELECT
        request_id, batch, count(*) AS n_nodes, string_agg(node_id, ',' ORDER BY node_id) AS nodes
    FROM numbered
    GROUP BY ALL
),
chunks AS (
    SELECT *, window_start + 7 * unnest(range(n_chunks))::INT AS chunk_start
    FROM ({PUBLICATION_WINDOW})
)
SELECT
    request_id, process, chunk_start, least(chunk_start + 6, window_end) AS chunk_end,
    batch::INT AS batch, n_nodes::INT AS n_nodes,
    concat_ws(
        '/', 'https://prices.example/GRID', process, nodes,
        strftime(chunk_start, '%Y/%m/%d'), strftime(chunk_end, '%Y/%m/%d'), 'JSON'
    ) AS url
FROM chunks
JOIN batches USING (request_id)
"""

CALL_TOTALS = f"""
SELECT
    process,
    count(*) AS n_requests,
    count(*) FILTER (status = 'invalid') AS n_invalid,
    count(*) FILTER (status = 'unpublished') AS n_unpublished,
    count(*) FILTER (status = 'clipped') AS n_clipped,
    coalesce(sum(calls), 0)::BIGINT AS n_calls
FROM ({PUBLICATION_WINDOW})
LEFT JOIN (SELECT request_id, count(*) AS calls FROM ({PLAN_EXTRACTION}) GROUP BY ALL)
    USING (request_id)
GROUP BY process
"""

RESPONSE_OUTCOMES = """
SELECT
    *,
    CASE
        WHEN http_status = 200 AND json_type(document) = 'OBJECT'
            THEN if((document ->> 'status') = 'OK', 'data', 'no_data')
        WHEN http_status = 204 THEN 'no_content'
        WHEN http_status = 400 THEN 'rejected'
        ELSE 'failed'
    END AS outcome
FROM (SELECT DISTINCT *, if(json_valid(body), body, 'null') AS document FROM landed_responses)
"""

RESPONSE_ENTRIES = rf"""
WITH nodes AS (
    SELECT
        response_id, request_id, process, fecha_extraccion,
        unnest(json_extract(document, '$.Resultados[*]')) AS node
    FROM ({RESPONSE_OUTCOMES})
    WHERE outcome = 'data'
),
entries AS (
    SELECT
        * EXCLUDE (node), node ->> 'clv_nodo' AS node_id,
        unnest(json_extract(node, '$.Valores[*]')) AS entry
    FROM nodes
),
typed AS (
    SELECT
        response_id, request_id, process, node_id, entry ->> 'fecha' AS fecha,
        {_parse_int_sql("(entry ->> 'hora')")} AS hora,
        {_parse_double_sql("(entry ->> 'pml')")} AS pml,
        {_parse_double_sql("(entry ->> 'pml_ene')")} AS pml_ene,
        {_parse_double_sql("(entry ->> 'pml_per')")} AS pml_per,
        {_parse_double_sql("(entry ->> 'pml_cng')")} AS pml_cng,
        CASE WHEN regexp_full_match(fecha, '\d\d\d\d-\d\d-\d\d') AND hora BETWEEN 1 AND 25
            THEN TRY_CAST(fecha AS DATE) + to_hours(hora - 1) END AS ts,
        fecha_extraccion
    FROM entries
)
SELECT
    *,
    node_id IS NOT NULL AND ts IS NOT NULL AND pml + pml_ene + pml_per + pml_cng IS NOT NULL
        AS valid
FROM typed
"""

EXTRACT_PRICES = f"""
SELECT * EXCLUDE (response_id, request_id, valid) FROM ({RESPONSE_ENTRIES}) WHERE valid
"""

CLASSIFY_RESPONSES = f"""
SELECT
    response_id, r.request_id, r.process, outcome,
    count(*) FILTER (valid) AS n_valid,
    count(*) FILTER (NOT valid) AS n_invalid
FROM ({RESPONSE_OUTCOMES}) r
LEFT JOIN ({RESPONSE_ENTRIES}) USING (response_id)
GROUP BY ALL
"""

EXTRACTION_COVERAGE = f"""
SELECT
    request_id, node_id, w.process,
    24 * any_value(n_days)::BIGINT AS expected,
    count(DISTINCT ts) FILTER (valid AND ts::DATE BETWEEN window_start AND window_end) AS received,
    expected - received AS shortfall
FROM ({PUBLICATION_WINDOW}) w
JOIN ({REQUESTED_NODES}) USING (request_id)
LEFT JOIN ({RESPONSE_ENTRIES}) USING (request_id, node_id)
WHERE status IN ('full', 'clipped') AND request_id IN (SELECT request_id FROM landed_responses)
GROUP BY request_id, node_id, w.process
"""

READ_PRICE_CSV = rf"""
WITH files AS (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM archive_files),
lines AS (
    SELECT file_id, unnest(lines[2:]) AS line
    FROM files
    WHERE lines[1] = 'process,node_id,fecha,hora,pml,pml_ene,pml_per,pml_cng,timestamp'
),
fields AS (
    SELECT file_id, [
        if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1)
    ] AS f
    FROM lines
    WHERE regexp_full_match(line, '("[^"]*"|[^"])*')
),
typed AS (
    SELECT
        f, file_id, f[1] AS process, f[2] AS node_id, f[3] AS fecha, {_parse_int_sql("f[4]")} AS hora,
        {_parse_double_sql("f[5]")} AS pml,
        {_parse_double_sql("f[6]")} AS pml_ene,
        {_parse_double_sql("f[7]")} AS pml_per,
        {_parse_double_sql("f[8]")} AS pml_cng,
        try_strptime(f[9], '%Y-%m-%d %H:%M:%S') AS ts
    FROM fields
)
SELECT * EXCLUDE (f)
FROM typed
WHERE len(f) = 9 AND process <> '' AND node_id <> '' AND fecha <> '' AND hora IS NOT NULL
    AND strftime(ts, '%Y-%m-%d %H:%M:%S') = f[9]
    AND (pml IS NOT NULL OR f[5] IN ('', 'NaN'))
    AND (pml_ene IS NOT NULL OR f[6] IN ('', 'NaN'))
    AND (pml_per IS NOT NULL OR f[7] IN ('', 'NaN'))
    AND (pml_cng IS NOT NULL OR f[8] IN ('', 'NaN'))
"""

EXPORT_BY_MARKET = LATEST_ROWS

COMBINED_RAW_ROWS = f"""
FROM (FROM raw_prices UNION ALL BY NAME FROM ({EXTRACT_PRICES}))
WHERE node_id IS NOT NULL AND ts IS NOT NULL
"""

PLAN_RECOVERY = f"""
WITH pooled AS (
    SELECT *, ts::DATE AS day, ts = date_trunc('hour', ts) AS whole FROM ({COMBINED_RAW_ROWS})
),
inside AS (
    SELECT process, node_id, min(day) + unnest(range(1, max(day) - min(day)))::INT AS day
    FROM pooled
    GROUP BY process, node_id
),
asked AS (
    SELECT DISTINCT
        f.process, node_id, requested_at,
        chunk_start + unnest(range(chunk_end - chunk_start + 1))::INT AS day
    FROM (FROM ({RESPONSE_OUTCOMES}) WHERE outcome = 'failed') f
    JOIN load_requests USING (request_id)
    JOIN ({REQUESTED_NODES}) USING (request_id)
),
owed AS (
    SELECT DISTINCT process, node_id, day
    FROM (FROM inside UNION ALL BY NAME FROM asked)
    LEFT JOIN pooled USING (process, node_id, day)
    WHERE day <= if(process = 'MTR', DATE '2025-04-28', DATE '2025-05-06')
    GROUP BY process, node_id, day, requested_at
    HAVING
        count(DISTINCT ts) FILTER (whole AND coalesce(fecha_extraccion >= requested_at, true)) < 24
),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY process, node_id ORDER BY day))::INT AS run
    FROM owed
),
chunks AS (
    SELECT process, node_id, min(day) AS chunk_start, max(day) AS chunk_end
    FROM (SELECT *, min(day) OVER (PARTITION BY process, node_id, run) AS opening FROM runs)
    GROUP BY process, node_id, run, (day - opening) // 7
),
batched AS (
    SELECT *, ((row_number() OVER chunk - 1) // 20)::INT AS batch
    FROM chunks
    WINDOW chunk AS (PARTITION BY process, chunk_start, chunk_end ORDER BY node_id)
)
SELECT
    process, chunk_start, chunk_end, batch, list(node_id ORDER BY node_id) AS nodes,
    concat_ws(
        '/', 'https://prices.example/GRID', process, string_agg(node_id, ',' ORDER BY node_id),
        strftime(chunk_start, '%Y/%m/%d'), strftime(chunk_end, '%Y/%m/%d'), 'JSON'
    ) AS url
FROM batched
GROUP BY process, chunk_start, chunk_end, batch
"""

QUARANTINE_REPORT = rf"""
WITH rejects AS (
    SELECT
        process, fecha_extraccion, response_id, 'response' AS kind,
        CASE
            WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status = 200 THEN 'unreadable_body'
            ELSE 'http_' || http_status
        END AS reason
    FROM ({RESPONSE_OUTCOMES})
    WHERE outcome = 'failed'
    UNION ALL
    SELECT
        process, fecha_extraccion, response_id, 'entry',
        CASE
            WHEN node_id IS NULL THEN 'bad_clv_nodo'
            WHEN NOT regexp_full_match(fecha, '\d\d\d\d-\d\d-\d\d') THEN 'bad_fecha'
            WHEN TRY_CAST(fecha AS DATE) IS NULL THEN 'bad_fecha'
            WHEN hora IS NULL OR hora NOT BETWEEN 1 AND 25 THEN 'bad_hora'
            WHEN pml IS NULL THEN 'bad_pml'
            WHEN pml_ene IS NULL THEN 'bad_pml_ene'
            WHEN pml_per IS NULL THEN 'bad_pml_per'
            ELSE 'bad_pml_cng'
        END
    FROM ({RESPONSE_ENTRIES})
    WHERE NOT valid
)
SELECT
    process, fecha_extraccion::DATE AS fetch_date, kind, reason,
    count(*) AS n, count(DISTINCT response_id) AS n_responses
FROM rejects
GROUP BY ALL
"""
