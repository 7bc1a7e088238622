"""Tests that hard invariant violations block writes to shared tables and stages report failures."""

from datetime import date

import pytest

from tests.builders import (
    make_df,
    make_price_rows,
    make_seasonal_prices,
    read_stage_metrics,
    write_table,
)
from wattline.operators.repair import repair
from wattline.plans import extraction, preparation
from wattline.queries import anomalies, forecasts, quality
from wattline.schemas import LANDED_RESPONSES

PRICES = make_seasonal_prices(24 * 45, seed=0)

# The same hours are placeholders in every week, so there is no donor value to impute them from.
NO_DONOR_INDICES = [
    index for index in range(len(PRICES)) if index % 168 in (100, 101, 102)
]


@pytest.mark.parametrize(
    ("job", "products", "stage"),
    [
        (
            forecasts.export_forecasts,
            ["models", "forecasts", "forecasts_csv"],
            "forecast",
        ),
        (
            forecasts.forecast_scorecard,
            ["models", "forecasts", "scorecard"],
            "forecast",
        ),
        (anomalies.export_alerts, ["alerts", "alerts_csv"], "detect_anomalies"),
        (quality.run_metrics, [], None),
    ],
)
def test_validation_failure_skips_shared_tables_but_writes_run_outputs(
    spark, tmp_path, job, products, stage
):
    invalid_rows = make_price_rows(
        PRICES, "N2", placeholders=NO_DONOR_INDICES + [103, 271, 439, 607, 775, 943]
    )
    realtime_rows = make_price_rows(PRICES, market="MTR", placeholders=[5])
    write_table(
        tmp_path, "raw_prices", make_price_rows(PRICES) + invalid_rows + realtime_rows
    )
    write_table(tmp_path, "landed_responses", [])
    workspace = tmp_path / "workspace"
    assert not job(spark, str(tmp_path), workspace=str(workspace)).isEmpty()
    assert {"clean", "features"}.isdisjoint(
        folder.name for folder in workspace.iterdir()
    )
    assert all(list(workspace.glob(f"{name}/run=*/_SUCCESS")) for name in products)
    preprocess_metrics = read_stage_metrics(workspace, "preprocess")
    assert preprocess_metrics["status"] == "failed"
    assert (
        stage is None
        or read_stage_metrics(workspace, stage)["warnings"]
        == preprocess_metrics["problems"]
    )


def test_failed_refresh_preserves_last_valid_features(spark, run):
    extraction.merge(run, make_df(spark, make_price_rows(PRICES[:48], market="MTR")))
    assert preparation.refresh(run).succeeded
    extraction.merge(
        run, make_df(spark, make_price_rows([1], "N2", "MTR", placeholders=[0]))
    )
    assert not preparation.refresh(run).succeeded
    assert run.features.read().count() == 48


@pytest.mark.parametrize(
    ("query", "stage", "other_market"),
    [
        (forecasts.run_forecasting, "forecast", "MTR"),
        (anomalies.run_anomaly_detection, "detect_anomalies", "MDA"),
    ],
)
def test_stage_fails_when_required_market_is_missing(
    spark, tmp_path, query, stage, other_market
):
    write_table(tmp_path, "raw_prices", make_price_rows([5], market=other_market))
    assert query(spark, str(tmp_path), workspace=str(tmp_path / "workspace")).isEmpty()
    metrics = read_stage_metrics(tmp_path / "workspace", stage)
    assert metrics["status"] == "failed" and "features" in metrics["problems"][0]
