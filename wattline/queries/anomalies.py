"""Anomalies in real-time prices: scores, alerts, the divergence label and detector evaluation."""

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import (
    alerts,
    decomposition,
    detection_quality,
    detectors,
    forest,
    labels,
)
from wattline.operators.detectors import DETECTORS, RULE_DETECTORS
from wattline.operators.robust_scale import price_scales
from wattline.plans import (
    anomalies,
    detector_study,
    exports,
    preparation,
    routes,
    saved_models,
)
from wattline.plans.run import Run
from wattline.queries import inputs
from wattline.schemas import REAL_TIME
from wattline.settings import DEFAULTS, Settings
from wattline.sources.folders import materialize
from wattline.sources.node_buckets import materialize_by_node


def _read_realtime_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.prices(spark, data_dir, REAL_TIME).drop("process")


def _build_market_pairs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    hourly_df = labels.realtime_hours(inputs.clean(spark, data_dir, settings))
    return labels.market_pairs(hourly_df, settings)


def _weekly_change_flags(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    scores_df = score_seasonal_naive(spark, data_dir, settings)
    return alerts.flag_alerts(scores_df, settings.anomaly.alert_rate)


def _prepare_anomaly_run(
    spark: SparkSession, data_dir: str, settings: Settings, workspace: str | None
) -> Run:
    run, latest_df = inputs.start_run_with_latest_rows(
        spark, data_dir, settings, workspace, REAL_TIME
    )
    run = preparation.prepare(run, latest_df)
    routes.final_stage(run, REAL_TIME)
    return run


def run_anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Run the anomaly stage and return the top 1% of each node's hours by decomposition score."""
    return anomalies.published_alerts(
        _prepare_anomaly_run(spark, data_dir, settings, workspace)
    )


def export_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Run the anomaly stage, export its alerts as CSV with a header, and read them back."""
    return exports.export_alerts(
        _prepare_anomaly_run(spark, data_dir, settings, workspace)
    )


def seasonal_decompose(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each node's log price into trend, daily and weekly seasonality, and residual."""
    return decomposition.components(
        _read_realtime_prices(spark, data_dir), settings.anomaly.decomposition
    )


def variance_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each node's variance share for trend, daily and weekly seasonality, and residual."""
    return decomposition.variance_ratios(seasonal_decompose(spark, data_dir, settings))


def seasonal_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's median log price by hour of day and hour of week, robust to spikes."""
    return decomposition.median_seasonal_profiles(
        _read_realtime_prices(spark, data_dir)
    )


def rolling_mad_scale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each hour's median absolute deviation (MAD) scale over the preceding 30 days."""
    return price_scales(_read_realtime_prices(spark, data_dir), settings.anomaly.scale)


def score_same_hour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each hour against the median of the same hour on recent days."""
    return detectors.same_hour_scores(
        _read_realtime_prices(spark, data_dir), settings.anomaly
    )


def score_seasonal_naive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each hour by its week-over-week price change."""
    return detectors.seasonal_naive_scores(
        _read_realtime_prices(spark, data_dir), settings.anomaly
    )


def score_decomposition(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Score each hour against a trailing trend and seasonality fitted on the training period."""
    prices_df = materialize_by_node(
        _read_realtime_prices(spark, data_dir), "prices", settings.storage.stage_buckets
    )
    test_start = settings.features.test_start
    anomalies.log_short_histories(
        Run.start(spark, workspace, settings), prices_df, test_start
    )
    return detectors.decomposition_scores(prices_df, settings.anomaly, test_start).drop(
        "pml", "scale"
    )


def score_isolation_forest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Fit and save an isolation forest per node, then score each hour's ratio features."""
    features_df = inputs.materialize_features(spark, data_dir, settings, REAL_TIME)
    trees = saved_models.fit_forest(Run.start(spark, workspace, settings), features_df)
    return forest.tree_scores(trees, features_df)


def weekly_change_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Write and return the top 1% of each node's hours by week-over-week change score."""
    flags_df = _weekly_change_flags(spark, data_dir, settings)
    alerts_df = materialize(alerts.alert_table(flags_df), "alerts")
    return anomalies.publish_alerts(
        Run.start(spark, workspace, settings), alerts_df, "weekly_changes"
    )


def alert_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up weekly-change alert counts and rates overall and by node, month and node-quarter."""
    return alerts.rollup_alerts(_weekly_change_flags(spark, data_dir, settings))


def peak_alert_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the month with the most weekly-change alerts in each zone."""
    alerts_df = _weekly_change_flags(spark, data_dir, settings).filter("alert")
    return alerts.peak_months(alerts_df, inputs.members(spark, data_dir))


def pair_markets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair each real-time price with the day-ahead price for the same node and hour."""
    return _build_market_pairs(spark, data_dir, settings)


def divergence_label(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label the hours in which the real-time price diverges most from the day-ahead price."""
    return labels.labelled(
        _build_market_pairs(spark, data_dir, settings), settings
    ).select(
        "node_id", "ts", "split", "mda_imputed", "centred", "z", "threshold", "label"
    )


def label_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize divergence label frequency and direction for the train and test splits."""
    return labels.label_counts(divergence_label(spark, data_dir, settings))


def approx_label_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the grid-wide divergence threshold, trading a bounded rank error for lower cost."""
    return labels.sketched_threshold(
        _build_market_pairs(spark, data_dir, settings), settings
    )


def detector_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Calibrate rule-based detectors on training data and return thresholds and alert rates."""
    clean_df = inputs.read_clean_by_node(spark, data_dir, settings)
    pairs_df = detector_study.rule_scored_pairs(clean_df, settings)
    flags_df = detection_quality.calibrated(
        pairs_df, RULE_DETECTORS, settings.anomaly.alert_rate
    )
    return detection_quality.flag_rates(flags_df, RULE_DETECTORS)


def detector_votes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count how many of the four detectors flag each hour, so alerts can be ranked by agreement."""
    settings = inputs.resolve_stage_buckets(spark, data_dir, settings)
    clean_df = inputs.read_clean_by_node(spark, data_dir, settings)
    pairs_df = detector_study.fully_scored_pairs(clean_df, settings)
    flags_df = detection_quality.calibrated(
        pairs_df, DETECTORS, settings.anomaly.alert_rate
    )
    return detection_quality.votes(flags_df, DETECTORS)


def detection_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-node classification metrics for the rule-based detectors on the test period."""
    clean_df = inputs.read_clean_by_node(spark, data_dir, settings)
    flags_df = detector_study.labelled_rule_flags(clean_df, settings)
    return detection_quality.node_metrics(flags_df, RULE_DETECTORS)


def precision_recall_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-node precision and recall at every score threshold for rule-based detectors."""
    clean_df = inputs.read_clean_by_node(spark, data_dir, settings)
    flags_df = detector_study.labelled_rule_flags(clean_df, settings)
    return detection_quality.curves(flags_df, RULE_DETECTORS)


def compare_detectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate all four detectors against the divergence label at the same alert rate."""
    settings = inputs.resolve_stage_buckets(spark, data_dir, settings)
    clean_df = inputs.read_clean_by_node(spark, data_dir, settings)
    return detector_study.compare_detectors(clean_df, settings)
