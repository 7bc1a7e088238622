"""Tests for API call planning, extraction, archive import, CSV export and run logs."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pytest

from tests.builders import (
    body,
    entry,
    make_df,
    hour,
    make_price_row,
    make_price_rows,
    response,
)
from tests.comparison import assert_same_rows
from wattline.errors import MissingInputError
from wattline.plans import extraction
from wattline.queries import loading_sql, quality, quality_sql
from wattline.schemas import ARCHIVE_FILES, LANDED_RESPONSES, LOAD_REQUESTS
from wattline.sources import price_csv
from wattline.sources.dataset import read_table


def output(run, name):
    return run.spark.read.parquet(run.output(name).path)


def test_plan_reports_invalid_requests_and_calls_per_market(spark, run, odd):
    extraction.plan_api_calls(run, read_table(spark, odd.path, "load_requests"))
    assert {row.request_id for row in output(run, "invalid_requests").collect()} == {
        10,
        12,
    }
    assert_same_rows(output(run, "call_totals"), odd.sql(loading_sql.CALL_TOTALS))


def test_extraction_quarantines_with_reasons_and_is_idempotent(spark, run):
    # The malformed entries and response bodies are synthetic.
    entries = [entry(hour(0), "5"), entry(hour(1), "N/D"), entry(hour(2), "5", hora=0)]
    rows = [
        response(1, body({"N1": entries, None: entries[:1]})),
        response(2, "<html>"),
        response(3, None, "MTR", http_status=None),
        response(4, "busy", "MTR", http_status=503),
    ]
    for _ in range(2):
        report = extraction.extract(run, make_df(spark, rows * 2, LANDED_RESPONSES))
    assert report.counts == {"rows": 1, "rows_mda": 1, "rows_mtr": 0, "nodes": 1}
    assert extraction.read_extracted_prices(run).count() == 1
    quarantined = output(run, "quarantined_responses").collect()
    assert sorted(row.reason for row in quarantined) == [
        "HTTP 503",
        "invalid hora",
        "invalid pml",
        "missing node",
        "no answer",
        "unreadable body",
    ]
    assert all(
        "N/D" in row.content for row in quarantined if row.reason == "invalid pml"
    )
    checkpoints = Path(run.output("checkpoints").path).glob("valid=true/*")
    assert [partition_dir.name for partition_dir in checkpoints] == ["market=MDA"]


def test_empty_extraction_fails_and_preserves_earlier_run_logs(spark, run):
    landed_df = make_df(spark, [response(1, "", http_status=204)], LANDED_RESPONSES)
    later_run = replace(run, run_id="20250506T060000")
    for current_run in (run, later_run):
        assert not extraction.extract(current_run, landed_df).succeeded
    for current_run in (run, later_run):
        assert [(row.run_id, row.event) for row in current_run.events().collect()] == [
            (current_run.run_id, "MDA_sin_contenido")
        ]
        assert {
            (row.run_id, row.amount) for row in current_run.metrics().collect()
        } == {(current_run.run_id, 0)}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (quality.quality_events, quality_sql.EVENT_QUANTITIES),
        (quality.run_metrics, quality_sql.METRIC_AMOUNTS),
    ],
    ids=["events", "metrics"],
)
def test_logged_counts_match_reference_sql(dataset, query, statement):
    result = dataset.result(query)
    expected = dataset.sql(statement)
    assert_same_rows(result.select(expected.column_names), expected)
    assert result.drop_null().num_rows == result.num_rows
    assert len(result["run_id"].unique()) == 1


# The malformed lines are synthetic.
CSV_LINE = "MDA,N1,2024-01-01,1,4.5,4,0.5,NaN,2024-01-01 00:00:00"
CSV_TEXT = "\n".join(
    [price_csv.ARCHIVE_HEADER, CSV_LINE, "", "," * 30_000, CSV_LINE.replace("4.5", "x")]
)


def test_rejected_archives_and_lines_are_quarantined(spark, run):
    texts = [CSV_TEXT, f"a,b\n{CSV_LINE}", None]
    files = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    assert (
        extraction.read_archives(run, make_df(spark, files, ARCHIVE_FILES)).count() == 1
    )
    assert sorted(output(run, "quarantined_lines").drop("line").collect()) == [
        (0, 4, "wrong number of fields"),
        (0, 5, "invalid pml"),
        (1, 1, "unknown header"),
        (2, 1, "empty file"),
    ]


def test_import_csv_merges_file_into_price_history(run, tmp_path):
    (tmp_path / "old.csv").write_text(CSV_TEXT)
    extraction.import_csv(run, str(tmp_path / "old.csv"))
    [row] = run.prices.read().collect()
    assert (row.ts, row.pml, row.pml_cng) == (datetime(2024, 1, 1), 4.5, None)
    assert output(run, "quarantined_lines").count() == 2


def test_export_round_trips_special_strings(spark, tmp_path):
    texts = [
        "",
        " ",
        "\t",
        "\r",
        "a\r",
        "\n",
        "\r\n",
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        "#",
        ",",
    ]
    texts += ["\\N", "null", "NaN", "\0", "a\0b", "\ufeff", "\u2028", "é😀"]
    rows = [make_price_row(hour(0), 1, text, text, fecha=text) for text in texts]
    price_csv.export_prices(make_df(spark, rows), str(tmp_path))
    assert_same_rows(
        price_csv.read_exported_prices(spark, str(tmp_path)), make_df(spark, rows)
    )


def test_export_overwrites_only_its_market_partition_and_sorts_each_file(
    spark, tmp_path
):
    export_dir = tmp_path / "export"
    with pytest.raises(MissingInputError):
        price_csv.read_exported_prices(spark, str(export_dir))
    realtime = make_price_rows([1 / 3, 1e-300, None], market="MTR")
    day_ahead = (
        make_price_rows(range(40), node="B")[::-1]
        + make_price_rows(range(40), node="A")[::-1]
    )
    price_csv.export_prices(
        make_df(spark, realtime + make_price_rows([7, 8], node="gone")), str(export_dir)
    )
    price_csv.export_prices(make_df(spark, day_ahead), str(export_dir))
    exported_df = price_csv.read_exported_prices(spark, str(export_dir))
    assert set(exported_df.collect()) == set(
        make_df(spark, realtime + day_ahead).collect()
    )
    assert exported_df.count() == 83
    for file in export_dir.glob("*/*.csv"):
        assert (
            pd.read_csv(file).set_index(["node_id", "ts"]).index.is_monotonic_increasing
        )
