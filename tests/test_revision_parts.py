"""Tests that the partition count for version comparison scales with the number of versions."""

from datetime import timedelta

from tests.builders import FETCHED_AT, make_df, make_price_rows
from tests.comparison import assert_same_rows
from tests.plans import get_query_plan
from wattline.operators import partitioning, versions
from wattline.settings import DEFAULTS


def test_partition_count_scales_with_refetched_rows(spark, monkeypatch):
    later_fetch = {"fecha_extraccion": FETCHED_AT + timedelta(days=1)}
    raw_df = make_df(
        spark,
        make_price_rows([1] * 24)
        + [row | later_fetch for row in make_price_rows(range(24))],
    )
    expected_df = versions.correction_ages(raw_df, DEFAULTS.extraction)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 4)
    ages_df = versions.correction_ages(raw_df, DEFAULTS.extraction)
    assert get_query_plan(ages_df).count(", 12), REPARTITION_BY_NUM") == 3
    assert_same_rows(ages_df, expected_df)
    assert ages_df.first().n_hours == 23
