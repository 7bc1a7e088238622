"""Tests for fitted anomaly detectors: row coverage and agreement with robust baselines."""

import pytest

from tests.comparison import assert_same_rows
from wattline.queries import anomalies, anomalies_sql
from wattline.queries.anomalies_sql import scores_sql
from wattline.queries.features_sql import RATIO_FEATURES
from wattline.queries.inputs_sql import REALTIME_PRICES, TEST_START
from wattline.queries.quality_sql import REGULARIZE_INTERPOLATE

DETRENDED = f"""
SELECT *, if(count(y) OVER week >= 48, median(y) OVER week, NULL) AS trend
FROM ({REGULARIZE_INTERPOLATE})
WINDOW week AS (PARTITION BY node_id ORDER BY ts ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
"""
HOUR_OF_WEEK = "(PARTITION BY node_id, isodow(ts), hour(ts))"


def test_decomposition_components_sum_to_each_eligible_series(dataset):
    expected_sql = f"""
    SELECT node_id, ts, y, y AS total FROM ({REGULARIZE_INTERPOLATE}) WHERE y IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY node_id) >= 504
    """
    actual_sql = "SELECT node_id, ts, y, trend + season_24 + season_168 + remainder AS total FROM r"
    assert_same_rows(
        dataset.sql(actual_sql, r=anomalies.seasonal_decompose),
        dataset.sql(expected_sql),
    )


def test_decomposition_explains_most_variation(sample):
    checks_sql = """
    SELECT
        abs(avg(season_24)) < 0.02 AND abs(avg(season_168)) < 0.02 AS seasons_centred,
        median(abs(remainder)) < 0.6 * median(abs(y - trend)) AS seasons_explain,
        median(abs(trend - level)) < 0.05 AS trend_follows_level
    FROM (
        SELECT *, median(y) OVER week AS level FROM r
        WINDOW week AS (PARTITION BY node_id ORDER BY ts ROWS BETWEEN 84 PRECEDING AND 84 FOLLOWING)
    )
    """
    sample.assert_all(checks_sql, r=anomalies.seasonal_decompose)


def test_variance_shares_match_decomposition(odd):
    shares_sql = r"""
    SELECT
        node_id, count(*) AS n, var_pop(y) AS y_variance,
        var_pop(COLUMNS('^(trend|season.*|remainder)$')) / nullif(var_pop(y), 0) AS "\1_share"
    FROM r GROUP BY node_id
    """
    expected = odd.sql(shares_sql, r=anomalies.seasonal_decompose)
    assert_same_rows(odd.result(anomalies.variance_share), expected)


def test_decomposition_scores_match_scores_recomputed_from_seasonality(dataset):
    residuals_sql = f"""
    WITH grid AS ({DETRENDED})
    SELECT node_id, ts, y, trend, season, y - trend - season AS resid
    FROM ({REALTIME_PRICES})
    LEFT JOIN grid USING (node_id, ts)
    LEFT JOIN (SELECT node_id, ts, max(season) OVER {HOUR_OF_WEEK} AS season FROM r)
        USING (node_id, ts)
    WHERE node_id IN (
        SELECT node_id FROM grid WHERE ts < {TEST_START} GROUP BY ALL HAVING count(y) >= 504
    )
    """
    expected = dataset.sql(
        f"SELECT * EXCLUDE (scale) FROM ({scores_sql(residuals_sql)})",
        r=anomalies.score_decomposition,
    )
    assert_same_rows(dataset.result(anomalies.score_decomposition), expected)


def test_fitted_seasonality_is_close_to_hour_of_week_medians(sample):
    deviation_sql = f"""
    SELECT median(abs(season - plain))
    FROM (
        SELECT *, median(y - trend) FILTER (ts < {TEST_START}) OVER {HOUR_OF_WEEK} AS plain FROM r
    )
    """
    assert sample.value(deviation_sql, r=anomalies.score_decomposition) < 0.05


def test_alerts_flag_top_one_percent_and_agree_with_baseline_detector(sample):
    residuals_sql = f"""
    SELECT node_id, ts, y - trend - median(y - trend) OVER {HOUR_OF_WEEK} AS resid
    FROM ({DETRENDED}) WHERE NOT inserted
    """
    checks_sql = f"""
    WITH plain AS (
        SELECT node_id, ts, percent_rank() OVER (PARTITION BY node_id ORDER BY score) AS standing
        FROM ({scores_sql(residuals_sql)}) WHERE score IS NOT NULL
    ),
    nodes AS (
        SELECT
            count(*) AS n, count(score) AS n_alerts,
            count(score) FILTER (standing >= 0.97) AS n_agreed,
            bool_and(score > threshold AND abs(excess - score / threshold) <= 0.005) AS exceed
        FROM plain LEFT JOIN r USING (node_id, ts) GROUP BY node_id
    )
    SELECT
        bool_and(n_alerts = n - 1 - floor(0.99 * (n - 1))) AS one_percent,
        sum(n_agreed) >= 0.8 * (SELECT count(*) FROM r) AS agree,
        bool_and(exceed) AS exceed
    FROM nodes
    """
    sample.assert_all(checks_sql, r=anomalies.run_anomaly_detection)


def test_alerts_match_alerts_recomputed_from_decomposition(odd):
    residuals_sql = f"""
    WITH typical AS (
        SELECT
            node_id, ts,
            median(season_24) OVER (PARTITION BY node_id, hour(ts))
                + median(season_168) OVER {HOUR_OF_WEEK} AS season
        FROM parts
    )
    SELECT node_id, ts, prices.pml, y - trend - season AS resid
    FROM ({REALTIME_PRICES}) prices
    LEFT JOIN ({DETRENDED}) USING (node_id, ts)
    LEFT JOIN typical USING (node_id, ts)
    """
    alerts_sql = f"""
    SELECT * EXCLUDE (scale), quantile_cont(score, 0.99) OVER (PARTITION BY node_id) AS threshold
    FROM ({scores_sql(residuals_sql)})
    QUALIFY score > threshold
    """
    expected = odd.sql(alerts_sql, parts=anomalies.seasonal_decompose)
    result = odd.result(anomalies.run_anomaly_detection)
    assert result.num_rows > 0
    assert_same_rows(result.select(expected.column_names), expected)


def test_reports_nodes_with_insufficient_history(spark, odd, run):
    anomalies.score_decomposition(spark, odd.path, workspace=run.workspace.path)
    expected = odd.sql(f"""
        SELECT node_id, 504 - count(y) FILTER (ts < {TEST_START}) AS quantity
        FROM ({REGULARIZE_INTERPOLATE}) GROUP BY node_id HAVING quantity > 0
    """)
    quality_df = spark.read.parquet(f"{run.workspace.path}/quality")
    assert_same_rows(quality_df.select("node_id", "quantity"), expected)


def test_isolation_forest_scores_all_complete_rows_of_trained_nodes(dataset):
    expected = dataset.sql(f"""
        SELECT
            node_id, ts, count(*) FILTER (ts < {TEST_START}) OVER (PARTITION BY node_id) AS n_train,
            true AS in_range
        FROM ({RATIO_FEATURES}) WHERE complete QUALIFY n_train >= 2
    """)
    actual_sql = (
        "SELECT node_id, ts, n_train, score > 0 AND score <= 1 AS in_range FROM r"
    )
    assert_same_rows(
        dataset.sql(actual_sql, r=anomalies.score_isolation_forest), expected
    )


def test_spikes_get_high_isolation_scores(sample):
    top_decile_share_sql = f"""
    SELECT avg((standing >= 0.9)::INT)
    FROM (SELECT *, percent_rank() OVER (PARTITION BY node_id ORDER BY score) AS standing FROM r)
    JOIN ({RATIO_FEATURES}) USING (node_id, ts)
    WHERE abs(f_ratio_roll24) > 1
    """
    assert sample.value(top_decile_share_sql, r=anomalies.score_isolation_forest) >= 0.8


FITTED_SCORES = {
    "forest": anomalies.score_isolation_forest,
    "seasons": anomalies.score_decomposition,
}
ALL_SCORES = f"""
{anomalies_sql.RULE_SCORES}
UNION ALL SELECT 'isolation_forest', node_id, ts, score FROM forest
UNION ALL SELECT 'decomposition', node_id, ts, score FROM seasons
"""


def test_detector_votes_match_reference_sql(odd):
    detectors = ("same_hour", "isolation_forest", "seasonal_naive", "decomposition")
    flag_columns = ", ".join(
        f"(count(*) FILTER (flag AND detector = '{name}'))::INT AS flag_{name}"
        for name in detectors
    )
    expected_sql = f"""
    SELECT node_id, ts, split, {flag_columns}, (count(*) FILTER (flag))::INT AS votes
    FROM ({anomalies_sql.flags_sql(anomalies_sql.PAIR_MARKETS, ALL_SCORES)})
    GROUP BY ALL
    """
    assert_same_rows(
        odd.result(anomalies.detector_votes), odd.sql(expected_sql, **FITTED_SCORES)
    )


def test_detector_comparison_matches_reference_sql(dataset):
    expected_sql = rf"""
    SELECT
        detector, count(*) AS n_nodes, sum(n_scored)::BIGINT AS n_scored,
        sum(tp + fn)::BIGINT AS n_positive,
        round_even(avg(COLUMNS('^(precision|recall|f1|average_precision)$')), 4) AS "mean_\1"
    FROM ({anomalies_sql.detection_metrics_sql(ALL_SCORES)})
    GROUP BY detector
    """
    result = dataset.result(anomalies.compare_detectors)
    assert_same_rows(result, dataset.sql(expected_sql, **FITTED_SCORES))


def test_average_precision_is_well_above_chance_for_every_detector(sample):
    for row in sample.result(anomalies.compare_detectors).to_pylist():
        assert row["mean_average_precision"] >= 3 * row["n_positive"] / row["n_scored"]


def test_approx_label_threshold_is_within_rank_error(dataset):
    [estimate] = dataset.result(anomalies.approx_label_threshold).to_pylist()
    eligible_sql = f"FROM ({anomalies_sql.DIVERGENCE_LABEL}) WHERE NOT mda_imputed AND z IS NOT NULL"
    abs_z_scores = dataset.sql(f"SELECT abs(z) {eligible_sql}")[0].to_numpy()
    assert estimate["n"] == len(abs_z_scores)
    assert (abs_z_scores < estimate["threshold"]).mean() == pytest.approx(
        0.98, abs=0.001
    )
    assert (
        estimate["n_labelled"] == (abs_z_scores > estimate["threshold"] + 1e-12).sum()
    )
