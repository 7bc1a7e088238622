"""DuckDB SQL equivalent of the route coverage query, using default settings."""

from wattline.queries.loading_sql import EXTRACT_PRICES

ROUTE_COVERAGE = f"""
WITH ranges(route, process, first_day, last_day) AS (
    VALUES
        ('daily', 'MDA', DATE '2025-04-25', DATE '2025-05-06'),
        ('realtime', 'MTR', DATE '2025-04-14', DATE '2025-04-28'),
        ('full', 'MDA', DATE '2024-01-01', DATE '2025-05-06'),
        ('full', 'MTR', DATE '2024-01-01', DATE '2025-04-28')
),
hours AS (
    SELECT process, node_id, ts, TRY_CAST(fecha AS DATE) AS operating_day FROM ({EXTRACT_PRICES})
    UNION ALL
    SELECT process, node_id, ts, NULL FROM raw_prices
),
found AS (
    SELECT
        route, process, node_id, count(DISTINCT ts) AS n_present,
        count(DISTINCT ts) FILTER (operating_day IS NOT NULL) AS n_received
    FROM ranges
    JOIN hours USING (process)
    WHERE ts::DATE BETWEEN first_day AND last_day AND ts = date_trunc('hour', ts)
        AND coalesce(operating_day BETWEEN first_day AND last_day, true)
    GROUP BY ALL
)
SELECT
    route, process, node_id, 24 * (last_day - first_day + 1) AS expected,
    coalesce(n_received, 0) AS received, expected - received AS shortfall,
    expected - coalesce(n_present, 0) AS still_missing,
    CASE WHEN shortfall > 0 THEN process || '_cobertura_incompleta' END AS event
FROM (FROM ranges, (SELECT DISTINCT node_id FROM zone_nodes))
LEFT JOIN found USING (route, process, node_id)
"""
