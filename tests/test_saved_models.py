"""Tests for models trained once and persisted: pooled trees, ARIMAX filters, isolation forests."""

from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest

from tests.builders import make_df, hour, make_seasonal_prices
from tests.comparison import assert_same_rows
from wattline import cli
from wattline.operators.repair import clean_raw_prices
from wattline.plans import preparation
from wattline.queries import anomalies, forecasts, forecasts_sql
from wattline.settings import DEFAULTS, ForestSettings

FEBRUARY = datetime(2025, 2, 24)
N_TRAINING_HOURS = 36 * 24
PRICES = make_seasonal_prices(N_TRAINING_HOURS + 12 * 24, seed=0)

# Use few trees and a high learning rate, because each tree level triggers a Spark job.
FAST_SETTINGS = replace(
    DEFAULTS,
    **{
        name: replace(horizon, boosting=replace(horizon.boosting, trees=25, rate=0.3))
        for name, horizon in (
            ("next_hour", DEFAULTS.next_hour),
            ("next_day", DEFAULTS.next_day),
        )
    },
)


def publish_features(run, rows: list[dict], market: str = "MDA"):
    preparation.publish_features(
        run, clean_raw_prices(make_df(run.spark, rows), DEFAULTS.repair)
    )
    return run.features.read(market)


def make_later_run(run, day: int):
    return replace(run, run_id=f"202505{day:02d}T060000")


def command(run, *args: str) -> int:
    return cli.main([*args, "--workspace", run.workspace.path, "--run-id", run.run_id])


def quick_pooled_forecasting(spark, data_dir: str):
    return forecasts.pooled_forecasting(spark, data_dir, FAST_SETTINGS)


def test_pooled_models_beat_baseline_on_seen_and_unseen_nodes(sample):
    result = sample.result(quick_pooled_forecasting)
    expected = sample.sql(forecasts_sql.POOLED_HOURS)
    assert_same_rows(result.select(expected.column_names), expected)
    checks = """
    SELECT
        count(*) = 4 AS has_new_nodes, bool_and(is_same) AS replayed, bool_and(is_named) AS named,
        bool_and(relative < if(horizon = 'h1', 0.8, 1)) AS accurate
    FROM (
        SELECT
            horizon, n_train = 0, bool_and(forecast = replayed) AS is_same,
            bool_and(model = concat_ws('_', 'pooled', horizon, run_id)) AS is_named,
            avg(abs(forecast - actual)) / avg(abs(naive - actual)) AS relative
        FROM r
        GROUP BY ALL
    )
    """
    sample.assert_all(checks, r=quick_pooled_forecasting)


def test_isolation_scores_are_independent_of_tree_batch_size(spark, odd):
    anomaly_settings = replace(
        DEFAULTS.anomaly, forest=ForestSettings(trees_per_batch=37)
    )
    settings = replace(DEFAULTS, anomaly=anomaly_settings)
    rebatched_df = anomalies.score_isolation_forest(spark, odd.path, settings)
    sort_keys = [("node_id", "ascending"), ("ts", "ascending")]
    expected = odd.result(anomalies.score_isolation_forest)
    assert rebatched_df.toArrow().sort_by(sort_keys).equals(expected.sort_by(sort_keys))
