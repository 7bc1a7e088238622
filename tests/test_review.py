"""Tests that the forecast review scores the runs stored in a workspace exactly as published."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.builders import (
    make_df,
    hour,
    make_price_row,
    make_price_rows,
    make_seasonal_prices,
    write_table,
)
from wattline.plans import extraction
from wattline.queries import forecasts
from wattline.schemas import FORECAST_INPUTS, FORECASTS


def write_forecasts(run, run_id: str, records: list[tuple]) -> None:
    """Write synthetic day-ahead forecasts from (node, hour, forecast, baseline) tuples."""
    rows = [
        {
            "node_id": node,
            "horizon": "day_ahead",
            "ts": hour(hour_index),
            "forecast": forecast,
            "naive": naive,
        }
        for node, hour_index, forecast, naive in records
    ]
    for name, schema in (
        ("forecast_inputs", FORECAST_INPUTS),
        ("forecasts", FORECASTS),
    ):
        replace(run, run_id=run_id).save(name, make_df(run.spark, rows, schema))


def test_historical_run_excludes_data_fetched_after_run_date(spark, tmp_path):
    rows = make_price_rows(make_seasonal_prices(24 * 14, seed=0))
    rows = [row | {"fecha_extraccion": row["ts"] - timedelta(days=1)} for row in rows]
    correction = make_price_row(
        hour(24 * 9), 9000, fecha_extraccion=datetime(2025, 1, 17)
    )
    write_table(tmp_path / "then", "raw_prices", rows[: 24 * 12])
    write_table(tmp_path / "now", "raw_prices", [*rows, correction])
    write_table(tmp_path / "now", "landed_responses", [])
    expected_df = forecasts.run_forecasting(spark, str(tmp_path / "then")).orderBy(
        "horizon", "ts"
    )
    days = [date(2025, 1, 16)]
    review_df = forecasts.review_published_forecasts(
        spark, str(tmp_path / "now"), days=days
    )
    day_ahead, next_hour = review_df.orderBy("horizon").collect()
    assert day_ahead.forecasts + next_hour.forecasts == [
        row.forecast for row in expected_df.collect()
    ]
    assert (day_ahead.run_id, day_ahead.n_scored, next_hour.n_scored) == (
        "20250116T060000",
        24,
        1,
    )
