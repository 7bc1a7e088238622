"""Test that no task sorts a whole input split or holds a table that grows with the grid size."""

from datetime import timedelta

from tests.builders import FETCHED_AT, make_df, hour, make_price_row, make_price_rows
from tests.plans import get_plan_operators
from wattline.operators import versions, zones
from wattline.settings import DEFAULTS
from wattline.sources.folders import materialize


def test_deduplication_sorts_once_after_shuffle(spark):
    raw_df = materialize(
        make_df(spark, make_price_rows([1, 2]) + make_price_rows([3])), "raw"
    )
    latest_df = versions.get_latest_rows(raw_df)
    assert [
        name for name in get_plan_operators(latest_df) if name in ("Exchange", "Sort")
    ] == [
        "Exchange",
        "Sort",
    ]
    assert [row.pml for row in latest_df.orderBy("ts").collect()] == [3, 2]


def test_salted_zone_members_are_not_broadcast(spark):
    members_df = spark.createDataFrame(
        [(1, "N1"), (2, "N1")], "zone_id bigint, node_id string"
    )
    joined_df = zones.join_zone_members(
        make_df(spark, make_price_rows([1, 2])), materialize(members_df, "zones")
    )
    assert "BroadcastExchange" not in get_plan_operators(joined_df)
    assert joined_df.count() == 4


def test_only_refetched_days_are_compared(spark, monkeypatch):
    row_counts = []
    latest_versions = versions.latest_versions

    def latest_versions_spy(df, keys):
        row_counts.append(df.count())
        return latest_versions(df, keys)

    monkeypatch.setattr(versions, "latest_versions", latest_versions_spy)
    rows = make_price_rows([1] * 10 * 24)
    rows.append(
        make_price_row(hour(30), 5, fecha_extraccion=FETCHED_AT + timedelta(days=1))
    )
    rows.append(make_price_row(hour(50), 3, fecha_extraccion=None))
    raw_df = make_df(spark, rows)
    days = versions.daily_revisions(raw_df).orderBy("op_date").collect()
    assert [(day.op_date.day, day.n_rewrites) for day in days] == [(7, 1), (8, 1)]
    assert days[0].max_change == 4
    [correction] = versions.correction_ages(raw_df, DEFAULTS.extraction).collect()
    assert (correction.n_hours, correction.max_change) == (1, 4)
    assert row_counts == [2 * 25, 25]
