"""Four anomaly detectors for hourly real-time prices. A higher `score` is more anomalous."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wattline.functions.numeric import row_median
from wattline.operators import decomposition, forest
from wattline.operators.partitioning import time_ordered_window
from wattline.operators.robust_scale import mad_scale, scale_by_mad, with_rolling_mad
from wattline.settings import AnomalySettings, Settings
from wattline.sources.node_buckets import materialize_without_shuffle

RULE_DETECTORS = ("same_hour", "seasonal_naive")
DETECTORS = ("same_hour", "isolation_forest", "seasonal_naive", "decomposition")


def _with_expected_prices(prices: DataFrame, settings: AnomalySettings) -> DataFrame:
    """Add each rule-based detector's expected price as `<detector>_expected`."""
    lags = {*settings.same_hour_lags, settings.seasonal_lag}
    lag_cols = {
        f"back_{lag}": F.lag("pml", lag).over(time_ordered_window())
        for lag in sorted(lags)
    }
    same_hour_prices = [col(f"back_{lag}") for lag in settings.same_hour_lags]
    expected_cols = {
        "same_hour_expected": row_median(same_hour_prices),
        "seasonal_naive_expected": col(f"back_{settings.seasonal_lag}"),
    }
    return prices.withColumns(lag_cols).withColumns(expected_cols).drop(*lag_cols)


def _score_residuals(df: DataFrame, settings: AnomalySettings) -> DataFrame:
    """Add the rolling `scale` of `resid`, and the absolute scaled residual as `score`."""
    return _with_scaled_scores(with_rolling_mad(df, ["resid"], settings.scale))


def _with_scaled_scores(df: DataFrame) -> DataFrame:
    scores = {"scale": mad_scale("resid"), "score": F.abs(scale_by_mad("resid"))}
    return df.withColumns(scores).drop("resid_median", "resid_mad")


def _residual(detector: str) -> Column:
    return col("pml") - col(f"{detector}_expected")


def same_hour_scores(prices: DataFrame, settings: AnomalySettings) -> DataFrame:
    """Score the deviation from the median price at the same hour on recent days."""
    residuals = _with_expected_prices(prices, settings).select(
        "node_id",
        "ts",
        "pml",
        col("same_hour_expected").alias("expected"),
        _residual("same_hour").alias("resid"),
    )
    return _score_residuals(residuals, settings)


def seasonal_naive_scores(
    prices: DataFrame, settings: AnomalySettings, *extra_cols: str
) -> DataFrame:
    """Score the change from the same hour a week earlier."""
    residuals = _with_expected_prices(prices, settings).select(
        "node_id", "ts", "pml", *extra_cols, _residual("seasonal_naive").alias("resid")
    )
    return _score_residuals(residuals, settings)


def decomposition_scores(
    prices: DataFrame,
    settings: AnomalySettings,
    fit_before: date | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Score residuals after removing the trailing trend and seasonality. Reads `prices` twice."""
    profiles = decomposition.fit_seasonal_profiles(
        prices, settings.decomposition, fit_before, in_place
    )
    return _with_scaled_scores(
        decomposition.residuals(prices, profiles, settings, in_place)
    )


def with_rule_scores(
    hours: DataFrame, settings: AnomalySettings, in_place: bool = False
) -> DataFrame:
    """Add a score column named after each rule-based detector to all real-time hours in one pass."""
    residuals = {name: _residual(name) for name in RULE_DETECTORS}
    df = _with_expected_prices(hours, settings).withColumns(residuals)
    df = df.select(*hours.columns, *residuals)
    mad_df = with_rolling_mad(df, RULE_DETECTORS, settings.scale, in_place)
    return mad_df.select(
        *hours.columns, *(F.abs(scale_by_mad(name)).alias(name) for name in residuals)
    )


def with_fitted_scores(
    hours: DataFrame, features: DataFrame, settings: Settings
) -> DataFrame:
    """Add isolation forest and decomposition scores, fitting only on training rows of `features`.

    An isolation forest needs all of a node's rows in one task, so all scores are computed there.
    They are written to the same buckets as `hours` and merged on read, which avoids a join.
    """
    keys = ["node_id", "ts"]
    test_start = settings.features.test_start
    prices = features.select(*keys, "pml")
    scores_by_detector = {
        "isolation_forest": forest.fitted_scores(features, settings.anomaly.forest),
        "decomposition": decomposition_scores(
            prices, settings.anomaly, test_start, in_place=True
        ),
    }
    df = hours.withColumn("is_hour", lit(True))
    for name, scores in scores_by_detector.items():
        renamed_scores = scores.select(*keys, col("score").alias(name))
        df = df.unionByName(renamed_scores, allowMissingColumns=True)
    bucketed_df = materialize_without_shuffle(
        df, "scores", settings.storage.stage_buckets
    )
    merged_scores = {
        name: F.max(name).over(Window.partitionBy(*keys)) for name in scores_by_detector
    }
    return bucketed_df.withColumns(merged_scores).filter("is_hour").drop("is_hour")
