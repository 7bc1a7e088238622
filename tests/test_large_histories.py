"""Tests that models reuse the existing partitioning when the history has a partition per core."""

import math
import re

import pytest

from tests.builders import make_df, make_price_rows, make_seasonal_prices
from tests.comparison import assert_same_rows
from tests.plans import get_plan_operators, get_query_plan
from wattline.operators import alerts, partitioning
from wattline.plans import preparation
from wattline.queries import anomalies, forecasts, inputs


@pytest.fixture
def history(spark, tmp_path) -> str:
    rows = make_price_rows(make_seasonal_prices(90 * 24, seed=0))
    rows += make_price_rows(make_seasonal_prices(90 * 24, seed=1), market="MTR")
    make_df(spark, rows).write.parquet(str(tmp_path / "raw_prices.parquet"))
    return str(tmp_path)


@pytest.fixture
def make_large(spark, monkeypatch):
    """Return a callable that lowers `ROWS_PER_TASK` so `history` is treated as large.

    The callable returns the resulting partition count.
    """

    def reduce_partition_size() -> int:
        rows_per_task = 2 * 90 * 24 // partitioning.task_count(spark)
        monkeypatch.setattr(partitioning, "ROWS_PER_TASK", rows_per_task)
        return math.ceil(2 * 90 * 24 / rows_per_task)

    return reduce_partition_size


def test_boosted_backtest_reuses_sample_partitioning(spark, history, make_large):
    repartitioned_df = forecasts.boosted_backtest(spark, history)
    make_large()
    colocated_df = forecasts.boosted_backtest(spark, history)
    assert [
        get_plan_operators(df).count("Exchange")
        for df in (repartitioned_df, colocated_df)
    ] == [3, 2]
    assert_same_rows(colocated_df, repartitioned_df)


def test_anomaly_scoring_reuses_storage_partitioning(
    spark, history, make_large, monkeypatch
):
    shuffle_counts = []
    original_noteworthy = alerts.noteworthy

    def record_shuffle_count(flags_df):
        shuffle_counts.append(
            len(re.findall(r"\) Exchange\nInput .*\bts#", get_query_plan(flags_df)))
        )
        return original_noteworthy(flags_df)

    monkeypatch.setattr(alerts, "noteworthy", record_shuffle_count)
    repartitioned_df = anomalies.run_anomaly_detection(spark, history)
    make_large()
    assert_same_rows(anomalies.run_anomaly_detection(spark, history), repartitioned_df)
    assert shuffle_counts == [3, 1] and not repartitioned_df.isEmpty()


def test_forecast_review_prepares_history_with_one_shuffle(
    spark, history, make_large, monkeypatch
):
    def capture_plan_and_abort(run, prices_df):
        raise InterruptedError(
            run.clean.count(), get_plan_operators(run.clean.deal(prices_df))
        )

    n_partitions = make_large()
    monkeypatch.setattr(preparation, "prepare", capture_plan_and_abort)
    monkeypatch.setattr(inputs, "entries", lambda *_: None)
    monkeypatch.setattr(forecasts, "valid_prices", lambda _: None)
    with pytest.raises(InterruptedError) as exc_info:
        forecasts.review_published_forecasts(spark, history)
    n_buckets, plan_operators = exc_info.value.args
    assert (n_buckets, plan_operators.count("Exchange")) == (n_partitions, 1)


def test_arimax_order_search_reuses_feature_partitioning(spark, history, make_large):
    repartitioned_df = forecasts.arimax_order_search(spark, history)
    make_large()
    colocated_df = forecasts.arimax_order_search(spark, history)
    assert [
        get_plan_operators(df).count("Exchange")
        for df in (repartitioned_df, colocated_df)
    ] == [4, 3]
    assert_same_rows(
        colocated_df.drop("beta", "ar", "ma"), repartitioned_df.drop("beta", "ar", "ma")
    )
