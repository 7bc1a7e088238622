"""DuckDB reference SQL for the shared price history inputs, using default settings."""

TEST_START = "TIMESTAMP '2025-04-01'"
SPLIT = f"CASE WHEN ts >= {TEST_START} THEN 'test' ELSE 'train' END"
IS_PLACEHOLDER = (
    "coalesce(pml = 0 AND pml_ene = 0 AND pml_per = 0 AND pml_cng = 0, false)"
)

HAS_NEXT_HOUR_INPUTS = """
    pml + pml_lag1 + pml_lag2 + pml_lag3 + pml_lag24 + pml_lag48 + pml_lag72 + pml_lag168
    + pml_roll24_mean + pml_roll24_std + pml_roll168_mean + pml_roll168_std IS NOT NULL
"""

HAS_NEXT_DAY_INPUTS = """
    pml + pml_lag24 + pml_lag48 + pml_lag72 + pml_lag168 + roll24_frozen_mean + roll24_frozen_std
    + roll168_frozen_mean + roll168_frozen_std IS NOT NULL
"""


def signed_log(value: str) -> str:
    return f"(sign({value}) * ln(1 + abs({value})))"


def finite_rows_sql(raw_sql: str) -> str:
    return f"""
    SELECT * REPLACE (
        CASE WHEN isfinite(pml) THEN pml END AS pml,
        CASE WHEN isfinite(pml_ene) THEN pml_ene END AS pml_ene,
        CASE WHEN isfinite(pml_per) THEN pml_per END AS pml_per,
        CASE WHEN isfinite(pml_cng) THEN pml_cng END AS pml_cng
    )
    FROM ({raw_sql})
    """


def latest_rows_sql(raw_sql: str, key: str = "process, node_id, ts") -> str:
    return f"""
    SELECT *
    FROM ({finite_rows_sql(raw_sql)})
    WHERE node_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {key}
        ORDER BY fecha_extraccion DESC, fecha DESC NULLS LAST, hora DESC, pml DESC NULLS LAST,
            pml_ene DESC NULLS LAST, pml_per DESC NULLS LAST, pml_cng DESC NULLS LAST
    ) = 1
    """


def imputed_rows_sql(latest_sql: str) -> str:
    return f"""
    WITH marked AS (SELECT *, {IS_PLACEHOLDER} AS placeholder FROM ({latest_sql})),
    offsets(preference, hours) AS (
        VALUES (1, -168), (2, 168), (3, -336), (4, 336), (5, -504), (6, 504)
    ),
    wishes AS (
        SELECT process, node_id, ts, preference, hours, ts + to_hours(hours) AS donor_ts
        FROM marked, offsets
        WHERE placeholder AND process = 'MDA'
    ),
    donors AS (
        SELECT w.process, w.node_id, w.ts, w.hours, d.pml, d.pml_ene, d.pml_per, d.pml_cng
        FROM wishes w
        JOIN marked d ON d.process = w.process AND d.node_id = w.node_id AND d.ts = w.donor_ts
        WHERE NOT d.placeholder
        QUALIFY row_number() OVER (PARTITION BY w.node_id, w.ts ORDER BY preference) = 1
    )
    SELECT
        process, node_id, fecha, hora,
        if(placeholder AND process = 'MDA', d.pml, m.pml) AS pml,
        if(placeholder AND process = 'MDA', d.pml_ene, m.pml_ene) AS pml_ene,
        if(placeholder AND process = 'MDA', d.pml_per, m.pml_per) AS pml_per,
        if(placeholder AND process = 'MDA', d.pml_cng, m.pml_cng) AS pml_cng,
        ts, hours IS NOT NULL AS mda_imputed, placeholder, hours AS donor_offset
    FROM marked m
    LEFT JOIN donors d USING (process, node_id, ts)
    """


def clean_rows_sql(latest_sql: str) -> str:
    return f"SELECT * EXCLUDE (placeholder, donor_offset) FROM ({imputed_rows_sql(latest_sql)})"


def feature_rows_sql(clean_sql: str) -> str:
    return f"""
    WITH hourly AS ({clean_sql}),
    daily AS (
        SELECT process, node_id, ts::DATE AS day, avg(pml) AS mean, stddev_samp(pml) AS std
        FROM hourly
        GROUP BY ALL
    ),
    frozen AS (
        SELECT
            process AS day_process, node_id AS day_node, day,
            lag(mean) OVER days AS roll24_frozen_mean,
            lag(std) OVER days AS roll24_frozen_std,
            if(count(mean) OVER week = 7, avg(mean) OVER week, NULL) AS roll168_frozen_mean,
            if(count(mean) OVER week = 7, stddev_samp(mean) OVER week, NULL) AS roll168_frozen_std
        FROM daily
        WINDOW days AS (PARTITION BY process, node_id ORDER BY day),
            week AS (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    )
    SELECT
        hourly.*,
        lag(pml, 1) OVER hours AS pml_lag1,
        lag(pml, 2) OVER hours AS pml_lag2,
        lag(pml, 3) OVER hours AS pml_lag3,
        lag(pml, 24) OVER hours AS pml_lag24,
        lag(pml, 48) OVER hours AS pml_lag48,
        lag(pml, 72) OVER hours AS pml_lag72,
        lag(pml, 168) OVER hours AS pml_lag168,
        if(count(pml) OVER w24 = 24, avg(pml) OVER w24, NULL) AS pml_roll24_mean,
        if(count(pml) OVER w24 = 24, stddev_samp(pml) OVER w24, NULL) AS pml_roll24_std,
        if(count(pml) OVER w168 = 168, avg(pml) OVER w168, NULL) AS pml_roll168_mean,
        if(count(pml) OVER w168 = 168, stddev_samp(pml) OVER w168, NULL) AS pml_roll168_std,
        day AS fecha_dt,
        hour(ts)::INT AS hora_dia,
        (isodow(ts) - 1)::INT AS dia_semana,
        (isodow(ts) >= 6)::INT AS is_weekend,
        month(ts)::INT AS mes,
        sin(2 * pi() * hora_dia / 24) AS hora_sin,
        cos(2 * pi() * hora_dia / 24) AS hora_cos,
        sin(2 * pi() * dia_semana / 7) AS dow_sin,
        cos(2 * pi() * dia_semana / 7) AS dow_cos,
        {signed_log("pml")} AS pml_log,
        roll24_frozen_mean, roll24_frozen_std, roll168_frozen_mean, roll168_frozen_std,
        {SPLIT} AS split
    FROM hourly
    JOIN frozen ON day_process = process AND day_node = node_id AND day = ts::DATE
    WINDOW hours AS (PARTITION BY process, node_id ORDER BY ts),
        w24 AS (hours ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING),
        w168 AS (hours ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
    """


LATEST_ROWS = latest_rows_sql("FROM raw_prices")
IMPUTED_ROWS = imputed_rows_sql(LATEST_ROWS)
CLEAN_ROWS = clean_rows_sql(LATEST_ROWS)
FEATURE_ROWS = feature_rows_sql(CLEAN_ROWS)

REALTIME_PRICES = f"SELECT node_id, ts, pml FROM ({LATEST_ROWS}) WHERE process = 'MTR'"
CLEAN_DAY_AHEAD = f"FROM ({CLEAN_ROWS}) WHERE process = 'MDA'"
ZONE_MEMBERS = "SELECT DISTINCT zone_id, node_id FROM zone_nodes"

HORIZON_SAMPLES = f"""
WITH day_ahead AS (FROM ({FEATURE_ROWS}) WHERE process = 'MDA')
SELECT *, 'h1' AS horizon, pml_lag24 AS naive FROM day_ahead WHERE {HAS_NEXT_HOUR_INPUTS}
UNION ALL
SELECT *, 'day_ahead', pml_lag168 FROM day_ahead WHERE {HAS_NEXT_DAY_INPUTS}
"""
