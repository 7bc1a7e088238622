"""Tests for the price history table: out-of-order merges, failure recovery and incremental loads."""

import shutil
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import pmod, raise_error, xxhash64

from tests.builders import (
    FETCHED_AT,
    body,
    entry,
    make_df,
    hour,
    make_price_row,
    make_price_rows,
    response,
    write_table,
)
from tests.comparison import assert_same_rows
from tests.plans import get_plan_operators
from wattline.errors import InvalidInputError
from wattline.plans import extraction, incremental
from wattline.queries.inputs_sql import LATEST_ROWS
from wattline.schemas import ARCHIVE_FILES, LANDED_RESPONSES, LOAD_REQUESTS, ZONE_NODES
from wattline.settings import DEFAULTS, StorageSettings
from wattline.sources import versioned_table
from wattline.sources.dataset import read_raw_prices
from wattline.sources.market_table import MarketTable
from wattline.sources.price_csv import ARCHIVE_HEADER

TODAY = date(2025, 1, 8)
CORRECTION = make_price_row(
    hour(3), 99, fecha_extraccion=FETCHED_AT + timedelta(days=1)
)


class SimulatedFailure(Exception):
    pass


@pytest.mark.parametrize(("max_change_batches", "n_compactions"), [(32, 0), (2, 1)])
def test_merging_out_of_order_and_duplicate_batches_yields_latest_rows(
    spark, run, odd, max_change_batches, n_compactions
):
    storage = StorageSettings(max_change_batches=max_change_batches)
    run = replace(run, settings=replace(DEFAULTS, storage=storage))
    raw_df = read_raw_prices(spark, odd.path)
    batch_col = pmod(xxhash64(*raw_df.columns), 3)
    for batch_id in (2, 0, 2, 1):
        extraction.merge(run, raw_df.filter(batch_col == batch_id))
    assert run.prices.generation() == n_compactions
    assert_same_rows(run.prices.read(), odd.sql(LATEST_ROWS))
    extraction.compact(run)
    assert_same_rows(run.prices.read(), odd.sql(LATEST_ROWS))


def test_quarantines_rows_with_null_node_or_timestamp(spark, run):
    rows = [CORRECTION, CORRECTION | {"node_id": None}, CORRECTION | {"ts": None}]
    extraction.import_history(run, make_df(spark, rows))
    quarantined_rows = spark.read.parquet(
        run.output("quarantined_prices").path
    ).collect()
    assert sorted(row.reason for row in quarantined_rows) == [
        "missing node",
        "missing time",
    ]
    assert run.prices.read().count() == 1


def list_stored_files(workspace: Path | str) -> set[Path]:
    return set(Path(workspace, "prices").rglob("*.parquet"))


@pytest.mark.parametrize(
    ("storage", "folder"),
    [
        (StorageSettings(), "week=2025-01-06"),
        (StorageSettings("day", node_buckets=4), "day=2025-01-06/bucket=*"),
    ],
)
def test_correction_appends_one_file_and_compaction_rewrites_one_partition(
    spark, run, storage, folder
):
    run = replace(run, settings=replace(DEFAULTS, storage=storage))
    rows = [
        row for node in ("N1", "N2", "N3") for row in make_price_rows([5] * 200, node)
    ]
    extraction.merge(
        run, make_df(spark, rows + make_price_rows([5] * 10, market="MTR"))
    )
    files_before = list_stored_files(run.workspace.path)
    extraction.merge(run, make_df(spark, [CORRECTION]))
    [added_file] = files_before ^ list_stored_files(run.workspace.path)
    assert pq.read_metadata(added_file).num_rows == 1
    assert read_stored_prices(run) == [5] * 609 + [99]
    for unchanged_df in (
        run.prices.read("MTR"),
        run.prices.read("MDA", start=date(2025, 1, 13)),
    ):
        assert "Exchange" not in get_plan_operators(unchanged_df)

    assert [extraction.compact(run).counts["partitions"] for _ in range(2)] == [1, 0]
    [rewritten_dir] = {
        file.parent
        for file in (files_before | {added_file})
        ^ list_stored_files(run.workspace.path)
    }
    assert rewritten_dir.match(f"market=MDA/{folder}")
    assert read_stored_prices(run) == [5] * 609 + [99]
    assert "Exchange" not in get_plan_operators(run.prices.read())


@pytest.mark.parametrize(("max_keys", "n_resolved"), [(2, 3), (1, 102)])
def test_read_deduplicates_only_changed_keys_when_within_broadcast_limit(
    spark, run, monkeypatch, max_keys, n_resolved
):
    def check_count_and_resolve(versions_df):
        assert versions_df.count() == n_resolved
        return run.prices.resolve(versions_df)

    monkeypatch.setattr(versioned_table, "MAX_BROADCAST_KEYS", max_keys)
    extraction.merge(run, make_df(spark, make_price_rows([5] * 100)))
    extraction.merge(run, make_df(spark, [CORRECTION, make_price_row(hour(100), 6)]))
    stored_rows = replace(run.prices, resolve=check_count_and_resolve).read().collect()
    assert sorted(row.pml for row in stored_rows) == [5] * 99 + [6, 99]


def test_batch_and_time_range_reads_prune_partitions(spark, run):
    extraction.merge(
        run,
        make_df(
            spark, make_price_rows([5] * 600) + make_price_rows([5] * 9, market="MTR")
        ),
    )
    extraction.merge(run, make_df(spark, [CORRECTION, CORRECTION | {"ts": hour(400)}]))
    partition_df = run.prices.read_beside(make_df(spark, [CORRECTION]))
    for df, n_rows in (
        (partition_df, 168),
        (run.prices.read("MDA", hour(2), hour(4)), 3),
    ):
        input_partitions = [file.split("/")[-3:-1] for file in df.inputFiles()]
        assert input_partitions == [["market=MDA", "week=2025-01-06"]] * 2
        assert sorted(row.pml for row in df.collect()) == [5] * (n_rows - 1) + [99]


def test_merge_and_compaction_handle_special_characters_in_market_names(spark, run):
    markets = ["", " ", "a/b=c", "50%", "*", "[x]", "ñ", "mda"]
    extraction.merge(
        run,
        make_df(
            spark, [make_price_row(hour(3), 5, market=market) for market in markets]
        ),
    )
    extraction.merge(
        run, make_df(spark, [CORRECTION | {"process": market} for market in markets])
    )
    for _ in range(2):
        stored_rows = run.prices.read().select("process", "pml").collect()
        assert sorted(stored_rows) == sorted((market, 99) for market in markets)
        extraction.compact(run)


def test_merge_rejects_mismatched_partition_layout(spark, run):
    extraction.merge(run, make_df(spark, [CORRECTION]))
    day_partitioned_run = replace(
        run, settings=replace(DEFAULTS, storage=StorageSettings("day"))
    )
    with pytest.raises(InvalidInputError, match="stored as week"):
        extraction.merge(day_partitioned_run, make_df(spark, [CORRECTION]))


def test_file_count_is_independent_of_task_count(spark, run):
    run.prices.base.write(
        make_df(spark, make_price_rows([5] * 3 * 168)).repartition(50)
    )
    assert len(list_stored_files(run.workspace.path)) == 3


def test_archives_backfill_gaps_in_any_order_without_overwriting_fetched_rows(
    spark, run
):
    extraction.merge(run, make_df(spark, [make_price_row(hour(0), None)]))
    line_template = "MDA,N1,2025-01-06,1,{},0,0,0,2025-01-06 0{}:00:00"
    for pml in (8, 9, 7):
        csv_text = "\n".join(
            [ARCHIVE_HEADER, line_template.format(pml, 0), line_template.format(pml, 1)]
        )
        archives_df = make_df(
            spark, [{"file_id": pml, "csv_text": csv_text}], ARCHIVE_FILES
        )
        extraction.import_archives(run, archives_df)
    stored_rows = {
        (row.ts, row.pml, row.fecha_extraccion) for row in run.prices.read().collect()
    }
    assert stored_rows == {(hour(0), None, FETCHED_AT), (hour(1), 9, None)}


@pytest.fixture
def interrupted(spark, run, monkeypatch):
    """Merge `CORRECTION` and fail its compaction after deleting a partition, before replacing it."""
    run = replace(
        run, settings=replace(DEFAULTS, storage=StorageSettings(max_change_batches=1))
    )
    extraction.merge(run, make_df(spark, make_price_rows([5] * 10)))

    def delete_partition_and_fail(table, _):
        shutil.rmtree(Path(table.folder.path) / "market=MDA")
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(MarketTable, "_replace_partitions", delete_partition_and_fail)
        extraction.merge(run, make_df(spark, [CORRECTION]))


def read_stored_prices(run) -> list[float]:
    return sorted(row.pml for row in run.prices.read().collect())


def test_interrupted_merge_causes_no_data_loss(spark, run, interrupted):
    assert read_stored_prices(run) == [5] * 9 + [99]
    assert not run.prices.base.has_market("MDA"), "reading must not write"
    extraction.merge(run, make_df(spark, [make_price_row(hour(20), 100)]))
    assert read_stored_prices(run) == [5] * 9 + [99, 100]
    assert (run.prices.generation(), run.prices.base.read().count()) == (1, 10)


def test_interrupted_merge_does_not_revert_later_write(spark, run, interrupted):
    run.prices.base.write(make_df(spark, make_price_rows([7])))
    assert [row.pml for row in run.prices.base.read().collect()] == [7]


def test_task_failure_during_merge_leaves_table_unchanged(spark, run):
    extraction.merge(run, make_df(spark, make_price_rows([5] * 10)))
    failing_df = make_df(spark, [CORRECTION]).withColumn(
        "pml", raise_error("lost").cast("double")
    )
    with pytest.raises(PySparkException):
        extraction.merge(run, failing_df)
    assert read_stored_prices(run) == [5] * 10
    extraction.merge(run, make_df(spark, [CORRECTION]))
    assert read_stored_prices(run) == [5] * 9 + [99]


@pytest.fixture
def load(spark, run):
    """Return a callable that runs an incremental load.

    The load corrects one hour for N1 and adds a day to both nodes. A failed request for N2
    keeps its watermark from advancing.
    """
    extraction.merge(
        run,
        make_df(
            spark, make_price_rows([5] * 24) + make_price_rows([5] * 24, node="N2")
        ),
    )
    new_entries = [entry(hour(30), "6")]
    responses = [
        response(
            1,
            body(
                {
                    "N1": [entry(hour(3), "99"), entry(hour(-100), "1"), *new_entries],
                    "N2": new_entries,
                }
            ),
        ),
        response(2, None, http_status=500, request_id=2),
    ]
    input_dfs = (
        make_df(spark, responses, LANDED_RESPONSES),
        make_df(spark, [{"request_id": 2, "nodes": ["N2"]}], LOAD_REQUESTS),
        make_df(
            spark,
            [{"zone_id": 1, "node_id": node} for node in ("N1", "N2")],
            ZONE_NODES,
        ),
    )
    return lambda run: incremental.load(
        run, *input_dfs, incremental.read_load_state(run), TODAY
    )


def test_watermark_advances_except_for_nodes_with_failed_requests(run, load):
    load(run)
    state_rows = incremental.read_load_state(run).filter("process = 'MDA'").collect()
    watermarks = {
        row.node_id: (row.ultima_fecha_extraida, row.filas) for row in state_rows
    }
    assert watermarks == {"N1": (date(2025, 1, 7), 1), "N2": (date(2025, 1, 6), 1)}
    assert {row.event for row in run.events().collect()} == {"MDA_no_state"}

    next_run = replace(run, run_id="20250506T060000")
    load(next_run)
    [warning] = next_run.events().collect()
    assert (warning.node_id, warning.event) == ("N2", "MDA_state_behind")
    assert next_run.prices.read().count() == 50


def test_load_can_be_retried_after_failing_before_state_write(
    spark, run, load, monkeypatch
):
    def fail_state_write(*_):
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(incremental, "write_state", fail_state_write)
        load(run)
    assert incremental.read_load_state(run).isEmpty()
    prices_before_retry = run.prices.read().toArrow()

    load(run)
    assert_same_rows(run.prices.read(), prices_before_retry)
    [change] = spark.read.parquet(run.output("changed_prices").path).collect()
    assert (change.ts, change.before.pml, change.after.pml) == (
        datetime(2025, 1, 6, 3),
        5,
        99,
    )
