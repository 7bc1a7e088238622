"""Tests that a merge shuffles its batch once and compares it only with rows from the same days."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import FETCHED_AT, make_df, hour, make_price_row, make_price_rows
from tests.plans import get_plan_operators
from wattline.plans import extraction
from wattline.sources import market_table, versioned_table

LATER_FETCH = {"fecha_extraccion": FETCHED_AT + timedelta(days=1)}


def test_merge_deduplicates_and_partitions_batch_in_one_shuffle(
    spark, run, monkeypatch
):
    shuffle_counts = []
    original_write = DataFrameWriter.parquet

    def count_shuffles_and_write(writer, *args):
        shuffle_counts.append(get_plan_operators(writer._df).count("Exchange"))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_shuffles_and_write)
    extraction.merge(
        run, make_df(spark, make_price_rows([1, 2]) + make_price_rows([3]))
    )
    extraction.merge(run, make_df(spark, [make_price_row(hour(1), 0.5, **LATER_FETCH)]))
    assert shuffle_counts == [1, 1]
    assert [row.pml for row in run.prices.read().orderBy("ts").collect()] == [3, 0.5]


def test_large_partition_is_written_in_shards(spark, run, monkeypatch, session_option):
    session_option("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(market_table, "SHARD_ROWS", 24)
    rows = make_price_rows([9] * 168) + [
        row | LATER_FETCH for row in make_price_rows([1] * 168)
    ]
    extraction.merge(run, make_df(spark, rows))
    stored_df = run.prices.read()
    assert len(stored_df.inputFiles()) > 1
    assert [row.pml for row in stored_df.collect()] == [1] * 168


@pytest.mark.parametrize(("max_days", "n_rows"), [(1, 24), (0, 200)])
def test_read_matching_prunes_to_batch_days_within_broadcast_limit(
    spark, run, monkeypatch, max_days, n_rows
):
    monkeypatch.setattr(versioned_table, "MAX_BROADCAST_DAYS", max_days)
    extraction.merge(
        run,
        make_df(spark, make_price_rows([5] * 100) + make_price_rows([5] * 100, "N2")),
    )
    extraction.merge(run, make_df(spark, [make_price_row(hour(31), 6, **LATER_FETCH)]))
    matched_df = run.prices.read_matching(make_df(spark, [make_price_row(hour(30), 7)]))
    assert sorted(row.pml for row in matched_df.collect()) == [5] * (n_rows - 1) + [6]


@pytest.mark.parametrize("n_words", [1, 1 << 18])
def test_read_resolves_only_changed_weeks_above_broadcast_limit(
    spark, run, monkeypatch, n_words
):
    def check_count_and_resolve(versions_df):
        assert versions_df.count() == 2 * 168 + 2
        return run.prices.resolve(versions_df)

    monkeypatch.setattr(versioned_table, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(versioned_table, "BITMAP_WORDS", n_words, raising=False)
    rows = [
        row for node in ("N1", "N2", "N3") for row in make_price_rows([5] * 336, node)
    ]
    extraction.merge(run, make_df(spark, rows))
    updates = make_price_row(hour(1), 6, **LATER_FETCH), make_price_row(
        hour(200), 7, **LATER_FETCH
    ) | {"node_id": "N2"}
    extraction.merge(run, make_df(spark, list(updates)))
    stored_rows = replace(run.prices, resolve=check_count_and_resolve).read().collect()
    assert sorted(row.pml for row in stored_rows) == [5] * 1006 + [6, 7]
