"""Tests for the rolling median absolute deviation (MAD)."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_df, make_price_rows
from wattline.operators.robust_scale import price_scales
from wattline.settings import ScaleSettings

SHORT_WINDOW_SETTINGS = ScaleSettings(window=48, min_values=24)
VALUES = np.random.default_rng(3).uniform(100, 900, 300)


def compute_scales(spark, rows) -> pd.DataFrame:
    result = (
        price_scales(make_df(spark, rows), SHORT_WINDOW_SETTINGS).toArrow().to_pandas()
    )
    return result.sort_values(["node_id", "ts"], ignore_index=True)


def mad(values) -> float:
    return np.median(np.abs(values - np.median(values)))


def test_window_ends_at_previous_row(spark):
    actual = compute_scales(spark, make_price_rows(VALUES))["mad"][48:].tolist()
    assert actual == [mad(VALUES[index - 48 : index]) for index in range(48, 300)]
    assert actual != [mad(VALUES[index - 47 : index + 1]) for index in range(48, 300)]


def test_scale_requires_full_window_and_min_non_null_values(spark):
    result = compute_scales(spark, make_price_rows([*VALUES[:60], *[None] * 40]))
    assert np.flatnonzero(result.scale.notna()).tolist() == list(range(47, 85))
    assert result["mad"][47] == mad(VALUES[:47])


def test_scale_is_null_for_constant_series_with_spike(spark):
    result = compute_scales(
        spark, make_price_rows([100.0] * 150 + [1e5] + [100.0] * 149)
    )
    assert (result["mad"][47:] == 0).all()
    assert result.scale.isna().all() and result.z.isna().all()


@pytest.mark.parametrize("batch_rows", [1, 7, 100])
def test_scales_are_independent_of_arrow_batch_size(spark, session_option, batch_rows):
    rows = [
        row
        for n in range(20)
        for row in make_price_rows(VALUES[n : 30 + 4 * n], node=f"N{n}")
    ]
    expected = compute_scales(spark, rows)
    session_option("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    pd.testing.assert_frame_equal(compute_scales(spark, rows[::-1]), expected)
