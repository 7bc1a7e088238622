"""Tests that partitioning history by node takes one shuffle and scales the partition count."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.builders import FETCHED_AT, make_df, hour, make_price_row, make_price_rows
from tests.plans import get_plan_operators, get_query_plan
from wattline.operators import partitioning, versions
from wattline.queries import inputs, quality
from wattline.settings import DEFAULTS


@pytest.fixture
def history(spark, tmp_path) -> str:
    """Write prices for a node fetched three times, one with a tie and a NaN, and null-key rows."""
    rows = (
        make_price_rows([7, float("nan"), 9])
        + make_price_rows([8])
        + make_price_rows([2], market="MTR")
    )
    rows += [
        make_price_row(hour(0), 1, node=None),
        make_price_row(hour(0), 1) | {"ts": None},
    ]
    for days in range(3):
        fetch_override = {"fecha_extraccion": FETCHED_AT + timedelta(days=days)}
        rows += [
            row | fetch_override for row in make_price_rows([days + 4] * 11, "HUB")
        ]
    make_df(spark, rows).write.parquet(str(tmp_path / "raw_prices.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    ("crowded", "max_nodes", "n_shuffles"), [(99, 9, 1), (9, 9, 2), (1, 1, 2)]
)
def test_only_skewed_nodes_are_shuffled_twice(
    spark, history, monkeypatch, crowded, max_nodes, n_shuffles
):
    monkeypatch.setattr(versions, "CROWDED_VERSIONS", crowded)
    monkeypatch.setattr(versions, "MAX_CROWDED_NODES", max_nodes)
    run, latest_df = inputs.start_run_with_latest_rows(spark, history, DEFAULTS, None)
    assert get_plan_operators(run.clean.deal(latest_df)).count("Exchange") == n_shuffles
    assert sorted(map(repr, latest_df.collect())) == sorted(
        map(repr, inputs.read_latest(spark, history).collect())
    )


def test_placeholder_detection_uses_one_shuffle(spark, history):
    assert (
        get_plan_operators(quality.zero_placeholders(spark, history)).count("Exchange")
        == 1
    )


def test_partition_count_scales_with_history_size(
    spark, history, monkeypatch, tmp_path
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 4)
    assert (
        get_query_plan(inputs.clean(spark, history, DEFAULTS)).count(
            ", 10), REPARTITION_BY_NUM"
        )
        == 2
    )
    clean_df = quality.preprocess_prices(
        spark, history, workspace=str(tmp_path / "workspace")
    )
    assert (tmp_path / "workspace/clean/_buckets/10").exists()
    assert tuple(clean_df.agg(count("*"), F.sum("pml")).first()) == (
        15,
        11 * 6 + 8 + 9 + 2,
    )
