"""Tests for run outputs: CSV exports, sorted tables and the forecast scorecard."""

from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    ZERO_PRICES,
    body,
    entry,
    hour,
    make_price_rows,
    response,
    make_seasonal_prices,
    write_table,
)
from tests.comparison import assert_same_rows
from wattline.queries import anomalies, forecasts
from wattline.schemas import ALERTS, FORECASTS

NODES = ["", " a,b ", 'say "x"', "#ñ\\", "two\nlines", "Z"]
FORECAST_HEADER = "nodo,horizonte,timestamp_objetivo,pml_pronosticado,modelo,corrida,ultimo_dato_observado"
ALERT_HEADER = (
    "node_id,timestamp,hora_dia,dia_semana,pml,m4_resid,m4_score,umbral,exceso"
)


@pytest.fixture
def several_files(session_option):
    session_option("spark.sql.adaptive.coalescePartitions.enabled", False)


def test_export_queries_match_stage_outputs(odd):
    odd.prepare([anomalies.export_alerts, forecasts.export_forecasts])
    exported = odd.result(anomalies.export_alerts).rename_columns(ALERTS.names)
    assert_same_rows(exported, odd.result(anomalies.run_anomaly_detection))
    columns = ["node_id", "ts", "forecast", "origin"]
    exported = odd.result(forecasts.export_forecasts).rename_columns(FORECASTS.names)
    assert_same_rows(
        exported.select(columns), odd.result(forecasts.run_forecasting).select(columns)
    )


@pytest.mark.parametrize(
    ("query", "output", "order"),
    [
        (anomalies.weekly_change_alerts, "weekly_changes", ["node_id", "ts"]),
        (anomalies.run_anomaly_detection, "alerts", ["node_id", "ts"]),
        (forecasts.compare_forecasters, "forecaster_comparison", ["horizon", "mae"]),
    ],
)
def test_output_tables_are_sorted_across_files(
    spark, odd, tmp_path, several_files, query, output, order
):
    query(spark, odd.path, workspace=str(tmp_path))
    files = sorted(tmp_path.glob(f"{output}/*/*.parquet"))
    table = pa.concat_tables(pq.read_table(file, columns=order) for file in files)
    assert len(files) > 1 and table.equals(
        table.sort_by([(name, "ascending") for name in order])
    )


def test_scorecard_compares_forecasts_with_landed_prices(spark, tmp_path):
    prices = make_seasonal_prices(24 * 20, seed=0)
    n = 24 * 20
    write_table(tmp_path, "raw_prices", make_price_rows(prices))
    initial_entries = [
        entry(hour(n), 1),
        entry(hour(n + 1), 600),
        entry(hour(n + 2), 0) | ZERO_PRICES,
    ]
    responses = [
        response(1, body({"N1": initial_entries})),
        response(2, body({"N1": [entry(hour(n), 400)]})),
    ]
    write_table(tmp_path, "landed_responses", responses)

    scored_df = forecasts.forecast_scorecard(spark, str(tmp_path))
    columns = ["node_id", "horizon", "ts", "forecast"]
    published_df = forecasts.run_forecasting(spark, str(tmp_path))
    assert_same_rows(scored_df.select(columns), published_df.select(columns))
    *day_ahead, next_hour = scored_df.orderBy("horizon", "ts").collect()
    assert (next_hour.naive, next_hour.actual, next_hour.n_scored) == (
        prices[-24],
        400,
        1,
    )
    assert [row.naive for row in day_ahead] == list(prices[-168:-144])
    assert [row.actual for row in day_ahead] == [400, 600] + [None] * 22
    errors = [day_ahead[0].forecast - 400, day_ahead[1].forecast - 600]
    naive_errors = [prices[-168] - 400, prices[-167] - 600]
    assert [row.error for row in day_ahead] == errors + [None] * 22
    summary = (
        2,
        *(sum(map(abs, model_errors)) / 2 for model_errors in (errors, naive_errors)),
    )
    assert {(row.n_scored, row.mae, row.naive_mae) for row in day_ahead} == {summary}
