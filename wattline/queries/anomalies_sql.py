"""DuckDB reference SQL for the rule-based anomaly queries, using default settings."""

from wattline.queries.inputs_sql import (
    CLEAN_ROWS,
    REALTIME_PRICES,
    SPLIT,
    ZONE_MEMBERS,
    signed_log,
)


def _with_mad(subquery: str, value_col: str) -> str:
    return f"""
    SELECT
        *,
        row_number() OVER hours >= 720 AND count({value_col}) OVER past >= 240 AS is_warm,
        if(is_warm, median({value_col}) OVER past, NULL) AS window_median,
        if(is_warm, mad({value_col}) OVER past, NULL) AS mad
    FROM ({subquery})
    WINDOW hours AS (PARTITION BY node_id ORDER BY ts),
        past AS (hours ROWS BETWEEN 720 PRECEDING AND 1 PRECEDING)
    """


def _with_scale(subquery: str, value_col: str) -> str:
    return f"""
    SELECT
        * EXCLUDE (is_warm, window_median, mad),
        if(1.4826 * mad >= 1e-9, 1.4826 * mad, NULL) AS scale
    FROM ({_with_mad(subquery, value_col)})
    """


def scores_sql(residuals: str) -> str:
    return f"SELECT *, abs(resid) / scale AS score FROM ({_with_scale(residuals, 'resid')})"


def weekly_change_scores_sql(prices: str) -> str:
    change_expr = "pml - lag(pml, 168) OVER (PARTITION BY node_id ORDER BY ts)"
    return scores_sql(f"SELECT *, {change_expr} AS resid FROM ({prices})")


SEASONAL_TEMPLATES = f"""
WITH logs AS (
    SELECT
        node_id, (isodow(ts) - 1)::INT AS dia_semana, hour(ts)::INT AS hora_dia,
        {signed_log("pml")} AS y
    FROM ({REALTIME_PRICES})
    WHERE pml IS NOT NULL
)
SELECT node_id, dia_semana, hora_dia, count(*) AS n, median(y) AS weekly_median, hourly_median
FROM logs
JOIN (SELECT node_id, hora_dia, median(y) AS hourly_median FROM logs GROUP BY ALL)
    USING (node_id, hora_dia)
GROUP BY ALL
"""

ROLLING_MAD_SCALE = f"""
SELECT node_id, ts, pml, window_median, mad, 1.4826 * nullif(mad, 0) AS scale, pml / scale AS z
FROM ({_with_mad(REALTIME_PRICES, "pml")})
"""

SAME_HOUR_RESIDUALS = f"""
SELECT
    *,
    list_median([
        lag(pml, 24) OVER hours, lag(pml, 48) OVER hours,
        lag(pml, 72) OVER hours, lag(pml, 168) OVER hours
    ]) AS expected,
    pml - expected AS resid
FROM ({REALTIME_PRICES})
WINDOW hours AS (PARTITION BY node_id ORDER BY ts)
"""

SCORE_SAME_HOUR = scores_sql(SAME_HOUR_RESIDUALS)

SCORE_SEASONAL_NAIVE = weekly_change_scores_sql(REALTIME_PRICES)

WEEKLY_CHANGE_THRESHOLDS = f"""
SELECT node_id, quantile_cont(score, 0.99) AS threshold FROM ({SCORE_SEASONAL_NAIVE}) GROUP BY ALL
"""

WEEKLY_CHANGE_FLAGS = f"""
SELECT
    *, quantile_cont(score, 0.99) OVER (PARTITION BY node_id) AS threshold,
    score - threshold > 1e-9 AS alert
FROM ({SCORE_SEASONAL_NAIVE})
WHERE score IS NOT NULL
"""

WEEKLY_CHANGE_ALERTS = f"""
SELECT
    node_id, ts, hour(ts)::INT AS hora_dia, (isodow(ts) - 1)::INT AS dia_semana, pml, resid, score,
    threshold, round_even(score / nullif(threshold, 0), 2) AS excess
FROM ({WEEKLY_CHANGE_FLAGS})
WHERE alert
"""

ALERT_ROLLUP = f"""
WITH flags AS ({WEEKLY_CHANGE_FLAGS}),
grains AS (
    SELECT 'total' AS grain, 'ALL' AS node_id, 'ALL' AS bucket, alert FROM flags
    UNION ALL SELECT 'node', node_id, 'ALL', alert FROM flags
    UNION ALL SELECT 'month', 'ALL', strftime(ts, '%Y-%m'), alert FROM flags
    UNION ALL SELECT 'node_quarter', node_id, year(ts) || 'Q' || quarter(ts), alert FROM flags
)
SELECT
    grain, node_id, bucket, count(*) AS n_scored, count(*) FILTER (alert) AS n_alerts,
    round_even(100000 * n_alerts / n_scored, 0) / 100000 AS alert_rate
FROM grains
GROUP BY grain, node_id, bucket
"""

PEAK_ALERT_MONTH = f"""
SELECT
    zone_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_alerts,
    (sum(n_alerts) OVER (PARTITION BY zone_id))::BIGINT AS zone_alerts
FROM ({WEEKLY_CHANGE_ALERTS})
JOIN ({ZONE_MEMBERS}) USING (node_id)
GROUP BY zone_id, month_start
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY n_alerts DESC, month_start) = 1
"""

PAIR_MARKETS = f"""
WITH clean AS ({CLEAN_ROWS})
SELECT
    node_id, ts, r.pml AS pml_mtr, d.pml AS pml_mda, d.mda_imputed,
    {signed_log("r.pml")} - {signed_log("d.pml")} AS surprise, {SPLIT} AS split
FROM clean r
JOIN clean d USING (node_id, ts)
WHERE r.process = 'MTR' AND d.process = 'MDA'
"""

CENTRED_SPREADS = f"""
SELECT
    node_id, ts, split, mda_imputed,
    surprise - median(surprise) FILTER (NOT mda_imputed) OVER (PARTITION BY node_id, hour(ts))
        AS centred
FROM ({PAIR_MARKETS})
"""

DIVERGENCE_LABEL = f"""
WITH divergences AS (
    SELECT * EXCLUDE (scale), centred / scale AS z
    FROM ({_with_scale(CENTRED_SPREADS, "centred")})
)
SELECT *, coalesce(NOT mda_imputed AND abs(z) - threshold > 1e-9, false)::INT AS label
FROM (
    SELECT
        *, (SELECT quantile_cont(abs(z), 0.98) FROM divergences WHERE NOT mda_imputed) AS threshold
    FROM divergences
)
"""

LABEL_SUMMARY = f"""
SELECT
    split, count(*) AS n_rows,
    count(*) FILTER (mda_imputed) AS n_imputed,
    count(*) FILTER (z IS NULL) AS n_unscored,
    count(*) FILTER (label = 1) AS n_labelled,
    n_labelled / n_rows AS label_rate,
    count(*) FILTER (label = 1 AND z > 0) AS n_above,
    count(*) FILTER (label = 1 AND z < 0) AS n_below
FROM ({DIVERGENCE_LABEL})
GROUP BY split
"""

RULE_SCORES = f"""
SELECT 'same_hour' AS detector, node_id, ts, score FROM ({SCORE_SAME_HOUR})
UNION ALL
SELECT 'seasonal_naive', node_id, ts, score FROM ({SCORE_SEASONAL_NAIVE})
"""


def flags_sql(pairs: str, scores: str) -> str:
    return f"""
    SELECT
        *,
        quantile_cont(score, 0.99) FILTER (split = 'train') OVER (PARTITION BY detector, node_id)
            AS alert_level,
        coalesce(score - alert_level > 1e-9, false) AS flag
    FROM ({pairs})
    JOIN ({scores}) USING (node_id, ts)
    """


DETECTOR_THRESHOLDS = f"""
SELECT
    detector, node_id, any_value(alert_level) AS threshold,
    count(*) FILTER (split = 'train') AS n_train,
    count(*) FILTER (split = 'test') AS n_test,
    count(*) FILTER (split = 'train' AND flag) AS train_flags,
    count(*) FILTER (split = 'test' AND flag) AS test_flags,
    train_flags / nullif(n_train, 0) AS train_rate,
    test_flags / nullif(n_test, 0) AS test_rate
FROM ({flags_sql(PAIR_MARKETS, RULE_SCORES)})
GROUP BY detector, node_id
"""

_PR_CURVE_SELECT = """
SELECT
    detector, node_id, row_number() OVER downwards AS step, cutoff,
    (sum(hours) OVER downwards)::BIGINT AS n_flagged,
    (sum(positives) OVER downwards)::BIGINT AS tp,
    tp / n_flagged AS precision,
    tp / nullif(sum(positives) OVER whole, 0) AS recall,
    sum(positives) OVER whole / sum(hours) OVER whole AS base_rate
FROM (
    SELECT detector, node_id, round(score, 6) AS cutoff, count(*) AS hours, sum(label) AS positives
    FROM judged
    GROUP BY ALL
)
WINDOW whole AS (PARTITION BY detector, node_id), downwards AS (whole ORDER BY cutoff DESC)
"""


def _evaluation_hours_sql(scores: str) -> str:
    return f"FROM ({flags_sql(DIVERGENCE_LABEL, scores)}) WHERE split = 'test' AND score IS NOT NULL"


def detection_metrics_sql(scores: str) -> str:
    return f"""
    WITH judged AS ({_evaluation_hours_sql(scores)}),
    rises AS (
        SELECT *, recall - lag(recall, 1, 0) OVER steps AS rise
        FROM ({_PR_CURVE_SELECT})
        WINDOW steps AS (PARTITION BY detector, node_id ORDER BY step)
    ),
    areas AS (SELECT detector, node_id, sum(precision * rise) AS area FROM rises GROUP BY ALL)
    SELECT
        detector, node_id, count(*) AS n_scored,
        count(*) FILTER (flag AND label = 1) AS tp,
        count(*) FILTER (flag AND label = 0) AS fp,
        count(*) FILTER (NOT flag AND label = 1) AS fn,
        coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        any_value(area) AS average_precision
    FROM judged
    JOIN areas USING (detector, node_id)
    GROUP BY detector, node_id
    """


PRECISION_RECALL_CURVE = (
    f"WITH judged AS ({_evaluation_hours_sql(RULE_SCORES)}) {_PR_CURVE_SELECT}"
)

DETECTION_METRICS = detection_metrics_sql(RULE_SCORES)
