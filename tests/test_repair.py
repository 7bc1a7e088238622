"""Tests for placeholder imputation, enforced table invariants and the preprocessing stage."""

import json
from pathlib import Path

import pytest

from tests.builders import make_df, hour, make_price_rows
from wattline.errors import MissingInputError
from wattline.operators import repair
from wattline.operators.invariants import check_table_invariants
from wattline.plans import extraction, preparation
from wattline.settings import DEFAULTS

HOURS_PER_WEEK = 168


def traced(spark, rows) -> dict:
    result = repair.impute_placeholders(make_df(spark, rows), DEFAULTS.repair).collect()
    return {row.ts: row for row in result}


def test_donor_search_tries_nearest_offsets_first_and_prefers_past(spark):
    offsets = [-168, 168, -336, 336, -504, 504]
    target_hours = [4 * HOURS_PER_WEEK + n_blocked for n_blocked in range(7)]
    placeholder_hours = [
        target + offset
        for count, target in enumerate(target_hours)
        for offset in [0, *offsets[:count]]
    ]
    rows_by_ts = traced(
        spark, make_price_rows([5] * 9 * HOURS_PER_WEEK, placeholders=placeholder_hours)
    )
    assert [rows_by_ts[hour(target)].donor_offset for target in target_hours] == [
        *offsets,
        None,
    ]


def test_imputation_uses_nearest_donor_and_never_reuses_imputed_values(spark):
    outage_hours = [10 + HOURS_PER_WEEK * week for week in range(1, 8)]
    rows_by_ts = traced(
        spark,
        make_price_rows(
            range(100, 100 + 9 * HOURS_PER_WEEK), placeholders=outage_hours
        ),
    )
    repaired = [rows_by_ts[hour(index)] for index in outage_hours]
    assert [row.donor_offset for row in repaired] == [
        -168,
        -336,
        -504,
        None,
        504,
        336,
        168,
    ]
    assert [row.pml for row in repaired] == [110] * 3 + [None] + [
        110 + 8 * HOURS_PER_WEEK
    ] * 3
    assert [row.mda_imputed for row in repaired] == [True] * 3 + [False] + [True] * 3
    assert repaired[3].pml_ene is repaired[3].pml_per is repaired[3].pml_cng is None


def test_donors_are_matched_by_timestamp_when_weeks_are_missing(spark):
    rows = make_price_rows(
        range(100, 100 + 6 * HOURS_PER_WEEK),
        placeholders=[5 * HOURS_PER_WEEK, 5 * HOURS_PER_WEEK + 1],
    )
    rows_with_gaps = (
        rows[: HOURS_PER_WEEK + 2]
        + [rows[2 * HOURS_PER_WEEK + 1]]
        + rows[5 * HOURS_PER_WEEK :]
    )
    rows_by_ts = traced(spark, rows_with_gaps)
    assert [
        rows_by_ts[hour(5 * HOURS_PER_WEEK + shift)].donor_offset for shift in (0, 1)
    ] == [None, -504]


def test_all_four_prices_come_from_one_donor_even_if_null(spark):
    rows = make_price_rows(
        [None] + [500] * 2 * HOURS_PER_WEEK, placeholders=[HOURS_PER_WEEK]
    )
    row = traced(spark, rows)[hour(HOURS_PER_WEEK)]
    assert (row.pml, row.pml_ene, row.pml_per, row.mda_imputed) == (
        None,
        None,
        2.0,
        True,
    )


def test_zero_price_with_nonzero_components_is_not_a_placeholder(spark):
    row = traced(spark, make_price_rows([0] + [500] * HOURS_PER_WEEK))[hour(0)]
    assert (row.pml, row.placeholder, row.mda_imputed) == (0, False, False)


def test_unhandled_placeholder_violates_invariant(spark):
    df = make_df(spark, make_price_rows([5.0] * 200, placeholders=[100]))
    invalid_df = repair.impute_placeholders(df, DEFAULTS.repair).fillna({"pml": 0.0})
    [violation] = (
        check_table_invariants(invalid_df, DEFAULTS.repair)
        .filter("NOT passed")
        .collect()
    )
    assert (violation.rule, violation.example) == (
        "placeholders_handled",
        "N1 2025-01-10 04:00",
    )


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        (make_price_rows([5.0] * 100, placeholders=[7]), None),
        (make_price_rows([5.0] * 99, placeholders=[7]), "unresolved_share"),
        (
            make_price_rows([5.0] * 400, market="MTR", placeholders=[200]),
            "no_realtime_placeholders",
        ),
    ],
    ids=["one percent unresolved", "over one percent", "real-time placeholder"],
)
def test_clean_table_is_written_only_if_invariants_hold(spark, run, rows, problem):
    extraction.merge(run, make_df(spark, rows))
    report = preparation.preprocess(run)
    assert [message.split(":")[0] for message in report.problems] == (
        [problem] if problem else []
    )
    assert run.clean.folder.exists() == (problem is None)
    metrics_path = Path(run.workspace.path, "metrics", f"preprocess_{run.run_id}.json")
    metrics = json.loads(metrics_path.read_text())
    assert metrics["status"] == ("failed" if problem else "succeeded")
    assert metrics["counts"]["rows"] == len(rows)


def test_stage_without_events_writes_no_quality_report(spark, run):
    extraction.merge(run, make_df(spark, make_price_rows([5.0] * 10)))
    assert preparation.preprocess(run).succeeded
    assert not list(Path(run.workspace.path).glob("quality/**/*.parquet"))


def test_preprocess_raises_without_stored_history(run):
    with pytest.raises(MissingInputError):
        preparation.preprocess(run)
