"""DuckDB SQL equivalents of the profiling queries, using default settings."""

from wattline.queries.inputs_sql import (
    CLEAN_DAY_AHEAD,
    CLEAN_ROWS,
    LATEST_ROWS,
    SPLIT,
    ZONE_MEMBERS,
)

PRICED_ROWS = (
    f"SELECT process, node_id, ts, pml FROM ({LATEST_ROWS}) WHERE pml IS NOT NULL"
)

PANEL_SUMMARY = f"""
SELECT
    process, {SPLIT} AS split, count(*) AS n_rows, count(pml) AS n_priced,
    count(DISTINCT node_id) AS n_nodes, count(DISTINCT ts) AS n_hours,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM ({LATEST_ROWS})
GROUP BY ALL
"""

DISTRIBUTION_METRICS = f"""
SELECT
    process, count(*) AS n, avg(pml) AS mean, stddev_samp(pml) AS std, min(pml) AS minimum,
    quantile_cont(pml, 0.01) AS p01, quantile_cont(pml, 0.05) AS p05,
    quantile_cont(pml, 0.5) AS p50, quantile_cont(pml, 0.95) AS p95,
    quantile_cont(pml, 0.99) AS p99, quantile_cont(pml, 0.999) AS p999,
    max(pml) AS maximum,
    quantile_cont(pml, 0.75) - quantile_cont(pml, 0.25) AS iqr,
    if(maximum > minimum, avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skewness,
    if(maximum > minimum, avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS kurtosis
FROM (SELECT *, pml - avg(pml) OVER (PARTITION BY process) AS d FROM ({PRICED_ROWS}))
GROUP BY process
"""

DESCRIBE_COLUMNS = f"""
SELECT
    process, column_name, count(price) AS n, count(*) - count(price) AS n_null,
    avg(price) AS mean, stddev_samp(price) AS std, min(price) AS minimum,
    quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.75) AS p75, max(price) AS maximum
FROM ({LATEST_ROWS})
UNPIVOT INCLUDE NULLS (price FOR column_name IN (pml, pml_ene, pml_per, pml_cng))
GROUP BY ALL
"""

PRICE_HISTOGRAM = f"""
WITH prices AS ({PRICED_ROWS}),
bounds AS (
    SELECT
        process, count(*) AS total, if(min(pml) = max(pml), 0.5, 0) AS padding,
        min(pml) - padding AS lo, max(pml) + padding AS hi, (hi - lo) / 80 AS width
    FROM prices
    GROUP BY process
),
filled AS (
    SELECT process, least(floor(80 * (pml - lo) / (hi - lo)), 79)::INT AS bin, count(*) AS size
    FROM prices
    JOIN bounds USING (process)
    GROUP BY ALL
)
SELECT
    process, bin, lo + bin * width AS bin_start, lo + (bin + 1) * width AS bin_end,
    coalesce(size, 0) AS n, n / (total * width) AS density
FROM (SELECT *, unnest(range(80))::INT AS bin FROM bounds)
LEFT JOIN filled USING (process, bin)
"""

KERNEL_DENSITY = f"""
WITH prices AS ({PRICED_ROWS}),
points AS (
    SELECT
        process, unnest(range(200))::INT AS point, min(pml) AS lo, max(pml) AS hi,
        stddev_samp(pml) * count(*) ** -0.2 AS bandwidth
    FROM prices
    GROUP BY process
    HAVING hi > lo
),
heights AS (
    SELECT
        process, point, lo + point / 199 * (hi - lo) AS x, bandwidth,
        exp(-0.5 * ((x - pml) / bandwidth) ** 2) / (bandwidth * sqrt(2 * pi())) AS height
    FROM points
    JOIN prices USING (process)
)
SELECT process, point, x, if(avg(height) < 1e-12, 0, avg(height)) AS density, bandwidth
FROM heights
GROUP BY process, point, x, bandwidth
"""

BOX_STATS = f"""
WITH prices AS ({PRICED_ROWS}),
boxes AS (
    SELECT
        process, count(*) AS n, quantile_cont(pml, 0.25) AS q1, quantile_cont(pml, 0.5) AS q2,
        quantile_cont(pml, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM prices
    GROUP BY process
)
SELECT
    process, n, q1, q2, q3,
    min(pml) FILTER (pml BETWEEN low AND high) AS whisker_low,
    max(pml) FILTER (pml BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (pml < low) AS n_low,
    count(*) FILTER (pml > high) AS n_high
FROM prices
JOIN boxes USING (process)
GROUP BY ALL
"""

PRICE_ECDF = f"""
SELECT
    process, row_number() OVER (PARTITION BY process ORDER BY pml) - 1 AS pos, pml,
    pos / count(*) OVER (PARTITION BY process) AS probability
FROM ({PRICED_ROWS})
"""

DAILY_RESAMPLE = f"""
WITH hours AS (SELECT *, ts::DATE AS op_date FROM ({LATEST_ROWS})),
days AS (
    SELECT
        process, node_id,
        unnest(generate_series(min(op_date), max(op_date), INTERVAL 1 DAY))::DATE AS op_date
    FROM hours
    GROUP BY process, node_id
)
SELECT
    process, node_id, op_date, count(ts) AS n_hours, avg(pml) AS pml_mean,
    stddev_samp(pml) AS pml_std, avg(pml_ene) AS ene_mean, avg(pml_per) AS per_mean,
    avg(pml_cng) AS cng_mean
FROM days
LEFT JOIN hours USING (process, node_id, op_date)
GROUP BY ALL
"""

HOURLY_PROFILE = f"""
SELECT process, node_id, hour(ts)::INT AS hora_dia, count(pml) AS n, avg(pml) AS pml_mean
FROM ({LATEST_ROWS})
GROUP BY ALL
"""

WEEKDAY_PROFILE = f"""
SELECT
    process, node_id, (isodow(ts) - 1)::INT AS dia_semana, dayname(ts) AS day_name,
    count(pml) AS n, avg(pml) AS pml_mean
FROM ({LATEST_ROWS})
GROUP BY ALL
"""

PIVOT_DAY_HOURS = f"""
SELECT
    node_id, ts::DATE AS op_date,
    {", ".join(f"avg(pml) FILTER (hour(ts) = {hour}) AS h{hour:02d}" for hour in range(24))},
    list_sort(coalesce(list(DISTINCT hour(ts)::INT) FILTER (mda_imputed), [])) AS imputed_hours
FROM ({CLEAN_DAY_AHEAD})
GROUP BY node_id, op_date
HAVING count(pml) > 0
"""

PIVOT_ZONE_NODES = f"""
WITH hours AS (FROM ({LATEST_ROWS}) WHERE process = 'MDA'),
members AS ({ZONE_MEMBERS})
SELECT zone_id, ts, list(pml ORDER BY node_id) AS prices, count(pml)::INT AS n_priced
FROM (SELECT DISTINCT zone_id, ts FROM hours JOIN members USING (node_id))
JOIN members USING (zone_id)
LEFT JOIN hours USING (node_id, ts)
GROUP BY ALL
"""

NODE_CORRELATION = f"""
WITH listed AS (FROM ({PRICED_ROWS}) JOIN ({ZONE_MEMBERS}) USING (node_id) WHERE process = 'MDA'),
pairs AS (
    SELECT
        zone_id, a.node_id AS node_a, b.node_id AS node_b, count(*) AS n,
        if(max(a.pml) > min(a.pml) AND max(b.pml) > min(b.pml), corr(a.pml, b.pml), NULL)
            AS correlation
    FROM listed a
    JOIN listed b USING (zone_id, ts)
    WHERE a.node_id < b.node_id
    GROUP BY ALL
)
SELECT *, min(correlation) OVER in_zone AS zone_min, avg(correlation) OVER in_zone AS zone_mean
FROM pairs
WINDOW in_zone AS (PARTITION BY zone_id)
"""

AUTOCORRELATION = f"""
WITH series AS (
    SELECT
        node_id, count(*) AS n, max(pml) > min(pml) AS varies,
        list(pml - mean ORDER BY ts) AS d, unnest(range(1, least(169, count(*)))) AS k
    FROM (
        SELECT *, avg(pml) OVER (PARTITION BY node_id) AS mean
        FROM ({PRICED_ROWS})
        WHERE process = 'MDA'
    )
    GROUP BY node_id
)
SELECT
    node_id, k::INT AS lag_rows, n,
    if(varies, list_dot_product(d[k + 1:], d[:n - k]) / list_dot_product(d, d), NULL) AS acf,
    1.96 / sqrt(n) AS band
FROM series
"""

SEASONAL_DIFFERENCES = f"""
SELECT
    process, node_id, ts, pml,
    pml - lag(pml, 24) OVER hours AS seasonal24,
    pml - lag(pml, 168) OVER hours AS seasonal168
FROM ({CLEAN_ROWS})
WINDOW hours AS (PARTITION BY process, node_id ORDER BY ts)
"""
