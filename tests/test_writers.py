"""Tests for the exclusive writer lock and for failure recovery in scheduled loads."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.builders import (
    body,
    entry,
    make_df,
    hour,
    make_price_rows,
    response,
    write_table,
)
from wattline.errors import WorkspaceBusyError
from wattline.plans import extraction, scheduled_loads
from wattline.schemas import LANDED_RESPONSES
from wattline.sources import writer_lock
from wattline.sources.dataset import stream_table
from wattline.sources.writer_lock import WriterLock
from wattline.streaming import history


class SimulatedFailure(Exception):
    pass


def make_landed_response(
    day: int, number: int, entries: list | None, market: str = "MDA", **overrides
) -> dict:
    payload = entries and body({"N1": entries})
    fetched_at = datetime(2025, 5, day, number)
    return response(number, payload, market, fecha_extraccion=fetched_at, **overrides)


LANDED_ROWS = [
    make_landed_response(
        2, 1, [entry(hour(24), 7), entry(hour(25), 6), entry(hour(26), "n/a")]
    ),
    make_landed_response(
        1, 2, [entry(hour(3), 9), entry(hour(24), 6), entry(hour(25), 6)]
    ),
    *[make_landed_response(1, 3, None, http_status=500)] * 2,
    make_landed_response(1, 4, None, "MTR", http_status=204),
]
EXPECTED_LOAD_LOG = [
    ("MDA", date(2025, 5, 1), 1, 2, 1, 0, 26, hour(25)),
    ("MDA", date(2025, 5, 2), 0, 0, 1, 1, 26, hour(25)),
    ("MTR", date(2025, 5, 1), 0, 0, 0, 0, 0, None),
]


def list_workspace_files(run) -> set[Path]:
    return set(Path(run.workspace.path).rglob("*"))


def test_stream_releases_lock_between_batches_and_recovers_from_conflict(
    spark, run, tmp_path
):
    write_table(tmp_path, "landed_responses", LANDED_ROWS[:1])
    stream_df = stream_table(spark, str(tmp_path), "landed_responses")
    query = history.upsert_responses(run, stream_df, every="1 second")
    try:
        query.processAllAvailable()
        with replace(run, run_id="20250505T070000").lock.held():
            write_table(tmp_path, "landed_responses", LANDED_ROWS[1:])
            with pytest.raises(StreamingQueryException, match="WorkspaceBusyError"):
                query.awaitTermination(120)
    finally:
        query.stop()
    assert run.prices.read().count() == 2
    history.upsert_responses(run, stream_df).awaitTermination()
    assert sorted(row.pml for row in run.prices.read().collect()) == [6, 7, 9]


def test_lock_is_reentrant_only_within_owning_thread(run):
    with run.lock.held(), run.lock.held(), ThreadPoolExecutor() as pool:
        assert isinstance(
            pool.submit(run.lock.require_free).exception(), WorkspaceBusyError
        )


def test_lock_is_mutually_exclusive_under_contention(run):
    holders, holder_counts = [], []

    def acquire_lock(writer_id: int) -> None:
        time.sleep(writer_id % 7 / 50)
        with WriterLock(run.lock.folder, f"job{writer_id}", 60).held():
            holders.append(writer_id)
            time.sleep(0.01)
            holder_counts.append(len(holders))
            holders.remove(writer_id)

    with ThreadPoolExecutor(3) as pool:
        errors = [
            future.exception()
            for future in [pool.submit(acquire_lock, n) for n in range(60)]
        ]
    assert set(holder_counts) == {1}
    assert {type(error) for error in errors if error} <= {WorkspaceBusyError}


def test_lease_is_renewed_for_live_writer_and_expires_for_killed_writer(run):
    active_lock, other_lock = (
        WriterLock(run.lock.folder, name, lease_seconds=2) for name in ("one", "other")
    )
    with active_lock.held():
        time.sleep(3)
        with pytest.raises(WorkspaceBusyError):
            other_lock.require_free()

    orphaned_heartbeat = run.lock.folder / "killed" / "heartbeat"
    orphaned_heartbeat.write_text("alive")
    with pytest.raises(WorkspaceBusyError, match="killed"):
        run.lock.require_free()
    os.utime(orphaned_heartbeat.path, (0, time.time() - run.lock.lease_seconds - 1))
    run.lock.require_free()


def test_paused_writer_loses_expired_lock_to_another_writer(run, monkeypatch):
    monkeypatch.setattr(writer_lock, "_RENEWALS_PER_LEASE", 0.01)
    paused_lock, other_lock = (
        WriterLock(run.lock.folder, name, lease_seconds=1) for name in ("a", "b")
    )
    with pytest.raises(WorkspaceBusyError, match="taken over by b"), paused_lock.held():
        time.sleep(1.2)
        with other_lock.held(), pytest.raises(WorkspaceBusyError, match="held by b"):
            paused_lock.require_free()


def expire_lease(lock: WriterLock) -> None:
    """Backdate a held lock's heartbeat to simulate a pause of twice the lease duration."""
    [ticket] = lock._tickets.values()
    ticket.renewed -= 2 * lock.lease_seconds
    os.utime((ticket.folder / "heartbeat").path, (0, ticket.renewed))


@pytest.fixture
def no_heartbeat(monkeypatch):
    monkeypatch.setattr(writer_lock, "_RENEWALS_PER_LEASE", 0.01)


def test_writer_keeps_expired_lock_if_not_taken_over(run, no_heartbeat):
    with run.lock.held():
        expire_lease(run.lock)
        run.lock.confirm()
    run.lock.require_free()


def simulate_concurrent_writer(run, prices: list[int]) -> None:
    """Expire `run`'s lease, then have another run merge `prices`, compact and release the lock."""
    expire_lease(run.lock)
    other_run = replace(run, run_id="20250505T070000")
    extraction.merge(other_run, make_df(run.spark, make_price_rows(prices, node="N2")))
    extraction.compact(other_run)


def test_compaction_does_not_commit_stale_rows_after_losing_lock(
    spark, run, monkeypatch, no_heartbeat
):
    write_parquet = DataFrameWriter.parquet

    def stage_then_pause(writer, path):
        monkeypatch.setattr(DataFrameWriter, "parquet", write_parquet)
        write_parquet(writer, path)
        simulate_concurrent_writer(run, [8])

    for prices in ([5, 5], [6]):
        extraction.merge(run, make_df(spark, make_price_rows(prices)))
    monkeypatch.setattr(DataFrameWriter, "parquet", stage_then_pause)
    with pytest.raises(WorkspaceBusyError, match="taken over by run-20250505T070000"):
        extraction.compact(run)
    assert sorted(row.pml for row in run.prices.read().collect()) == [5, 6, 8]


def test_merge_fails_on_concurrent_compaction_and_can_be_retried(
    spark, run, monkeypatch, no_heartbeat
):
    write_parquet = DataFrameWriter.parquet

    def pause_then_append(*args):
        monkeypatch.setattr(DataFrameWriter, "parquet", write_parquet)
        simulate_concurrent_writer(run, [8])
        write_parquet(*args)

    extraction.merge(run, make_df(spark, make_price_rows([5, 5])))
    correction_df = make_df(spark, make_price_rows([6]))
    monkeypatch.setattr(DataFrameWriter, "parquet", pause_then_append)
    with pytest.raises(WorkspaceBusyError, match="taken over"):
        extraction.merge(run, correction_df)
    extraction.merge(run, correction_df)
    assert sorted(row.pml for row in run.prices.read().collect()) == [5, 6, 8]


@pytest.mark.parametrize(
    ("module", "step"), [(extraction, "merge"), (scheduled_loads, "_write_entry")]
)
def test_load_retry_is_idempotent_when_failing_before_or_after_merge(
    spark, run, monkeypatch, module, step
):
    def fail(*_):
        raise SimulatedFailure

    extraction.merge(run, make_df(spark, make_price_rows([5] * 24)))
    landed_df = make_df(spark, LANDED_ROWS, LANDED_RESPONSES)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(module, step, fail)
        scheduled_loads.work_off(run, landed_df)
    assert scheduled_loads.load_log(run).isEmpty()

    scheduled_loads.work_off(replace(run, run_id="20250505T070000"), landed_df)
    assert (
        sorted(map(tuple, scheduled_loads.load_log(run).collect())) == EXPECTED_LOAD_LOG
    )
    assert sorted(row.pml for row in run.prices.read().collect()) == [5] * 23 + [
        6,
        7,
        9,
    ]
    quarantined_rows = spark.read.parquet(
        (run.workspace / "loads" / "quarantine").path
    ).collect()
    assert sorted(row.reason for row in quarantined_rows) == ["HTTP 500", "invalid pml"]


def test_late_arriving_response_is_loaded_exactly_once(spark, run):
    early, late = (
        make_landed_response(1, number, [entry(hour(number), 6)]) for number in (1, 2)
    )
    for landed_rows in ([early], [early, late], [late, early]):
        scheduled_loads.work_off(run, make_df(spark, landed_rows, LANDED_RESPONSES))
    [row] = scheduled_loads.load_log(run).collect()
    assert tuple(row) == ("MDA", date(2025, 5, 1), 0, 2, 0, 0, 2, hour(2))
