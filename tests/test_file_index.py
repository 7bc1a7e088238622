"""Tests that FileIndex finds the rows for a lookback window without scanning older row counts."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import make_df, hour, make_price_rows
from wattline.plans import extraction
from wattline.sources.file_index import FileIndex

HOURS_PER_WEEK = 168
NOW = hour(40 * HOURS_PER_WEEK)


def make_weeks_of_prices(node_id: str, start_week: int, end_week: int) -> list[dict]:
    return make_price_rows(
        [5] * (end_week - start_week) * HOURS_PER_WEEK,
        node_id,
        "MTR",
        start=hour(start_week * HOURS_PER_WEEK),
    )


@pytest.fixture
def index(spark, run) -> FileIndex:
    rows = (
        make_weeks_of_prices("OLD", 1, 40)
        + make_weeks_of_prices("YOUNG", 39, 40)
        + make_weeks_of_prices("GAP", 2, 6)
        + make_weeks_of_prices("GAP", 39, 40)
    )
    extraction.merge(run, make_df(spark, rows))
    file_index = FileIndex(run.prices, "MTR", run.workspace / "counts")
    file_index.refresh()
    return file_index


def get_lookback_stats(
    index: FileIndex, *node_ids: str
) -> dict[str, tuple[datetime | None, int]]:
    """Return each node's start timestamp and row count for a lookback of two weeks of rows."""
    node_rows = [(node_id, NOW) for node_id in node_ids]
    nodes_df = index.folder.spark.createDataFrame(
        node_rows, "node_id string, since timestamp_ntz"
    )
    starts_df = index.with_starts(nodes_df, 2 * HOURS_PER_WEEK)
    lookback_df = (
        index.versions_for(starts_df)
        .join(starts_df, "node_id")
        .filter("start IS NULL OR ts >= start")
    )
    row_counts = dict(lookback_df.groupBy("node_id").count().collect())
    return {
        row.node_id: (row.start, row_counts.get(row.node_id, 0))
        for row in starts_df.collect()
    }


def test_lookback_prunes_old_index_partitions_even_for_new_and_unknown_nodes(index):
    # Corrupt the row count files for the first 30 weeks so that any read of them fails.
    for partition_dir in sorted(Path(index.folder.path).glob("market=MTR/*"))[:30]:
        for file in partition_dir.rglob("*.parquet"):
            file.write_bytes(b"unreadable")
    stats = get_lookback_stats(index, "OLD", "YOUNG", "UNKNOWN")
    assert stats.pop("UNKNOWN") == (None, 0)
    assert stats == {
        "OLD": (hour(38 * HOURS_PER_WEEK), 2 * HOURS_PER_WEEK),
        "YOUNG": (None, HOURS_PER_WEEK),
    }
    assert get_lookback_stats(index) == {}
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        get_lookback_stats(index, "GAP")


def test_lookback_extends_across_gaps_and_includes_backfilled_rows(spark, run, index):
    extraction.merge(run, make_df(spark, make_weeks_of_prices("YOUNG", 0, 1)[:5]))
    extraction.compact(run)
    index.refresh()
    stats = get_lookback_stats(index, "GAP", "YOUNG")
    assert stats == {
        "GAP": (hour(5 * HOURS_PER_WEEK), 2 * HOURS_PER_WEEK),
        "YOUNG": (None, HOURS_PER_WEEK + 5),
    }
