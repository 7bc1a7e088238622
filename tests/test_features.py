"""Tests for feature engineering: no look-ahead leakage and correct incremental refreshes."""

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import col, lit

from tests.builders import make_df, hour, make_price_rows, make_seasonal_prices
from tests.comparison import assert_same_rows
from wattline.errors import InvalidInputError, MissingInputError
from wattline.functions.numeric import signed_exp, signed_log
from wattline.operators.features import (
    build_features,
    feature_schema,
    build_future_features,
)
from wattline.operators.repair import clean_raw_prices
from wattline.plans import preparation
from wattline.settings import DEFAULTS

PRICES = make_seasonal_prices(24 * 12, seed=0)


def clean(spark, rows):
    return clean_raw_prices(make_df(spark, rows), DEFAULTS.repair)


def features(spark, rows, settings=DEFAULTS.features) -> pd.DataFrame:
    features_df = build_features(clean(spark, rows), settings)
    assert features_df.schema.simpleString() == feature_schema(settings).simpleString()
    return (
        features_df.toArrow()
        .to_pandas()
        .sort_values(["process", "node_id", "ts"], ignore_index=True)
    )


@pytest.fixture(scope="module")
def one_series(spark) -> pd.DataFrame:
    return features(spark, make_price_rows(PRICES))


def test_rolling_mean_excludes_current_row(one_series):
    assert one_series.pml_roll24_mean[100] == pytest.approx(PRICES[76:100].mean())
    assert one_series.pml_roll24_mean[100] != pytest.approx(PRICES[77:101].mean())


def test_frozen_mean_uses_previous_day(one_series):
    [frozen_mean] = one_series.roll24_frozen_mean[144:168].unique()
    assert frozen_mean == pytest.approx(PRICES[120:144].mean())
    assert frozen_mean != pytest.approx(PRICES[144:168].mean())


def test_frozen_weekly_std_uses_previous_seven_daily_means(one_series):
    daily_means = PRICES.reshape(-1, 24).mean(axis=1)
    assert one_series.roll168_frozen_std[:168].isna().all()
    assert one_series.roll168_frozen_std[200] == pytest.approx(
        daily_means[1:8].std(ddof=1)
    )


def test_cyclical_hour_encoding_wraps_at_midnight(one_series):
    hour_encoding = one_series[["hora_sin", "hora_cos"]].to_numpy()
    assert math.dist(hour_encoding[23], hour_encoding[0]) < math.dist(
        hour_encoding[12], hour_encoding[0]
    )


def test_lags_are_partitioned_by_market_and_node(spark):
    rows = (
        make_price_rows([1] * 30)
        + make_price_rows([2] * 30, "N2")
        + make_price_rows([3] * 30, market="MTR")
    )
    lagged = features(spark, rows).pml_lag24.to_numpy().reshape(3, 30)
    assert np.isnan(lagged[:, :24]).all()
    assert (lagged[:, 24:].T == [1, 2, 3]).all()


def test_future_prices_do_not_leak_into_features(spark, one_series):
    perturbed_pdf = features(
        spark, make_price_rows([*PRICES[:230], *(PRICES[230:] + 999)])
    )
    window_cols = one_series.filter(regex="lag|roll").columns
    assert perturbed_pdf[window_cols][:231].equals(one_series[window_cols][:231])
    assert (
        perturbed_pdf[window_cols].iloc[-1] != one_series[window_cols].iloc[-1]
    ).any()


@pytest.mark.parametrize("windows", [(24, 168), (2, 3, 9, 36, 50)])
def test_rolling_stats_are_numerically_stable_for_large_near_constant_prices(
    spark, windows
):
    prices = np.concatenate([PRICES / 1e4 + 1e6, [1e6 + 0.1] * 200])
    result = features(
        spark, make_price_rows(prices), replace(DEFAULTS.features, windows=windows)
    )
    for size in windows:
        frames = sliding_window_view(prices - 1e6, size)[:-1]
        mean = result[f"pml_roll{size}_mean"]
        std = result[f"pml_roll{size}_std"]
        np.testing.assert_allclose(mean[size:], frames.mean(axis=1) + 1e6, rtol=1e-14)
        np.testing.assert_allclose(std[size:], frames.std(axis=1, ddof=1), atol=1e-9)
        assert mean[:size].isna().all() and std.iloc[-1] == 0


def test_signed_log_preserves_sign_and_is_invertible(spark):
    df = spark.createDataFrame(
        pa.table({"x": [0, 1e-6, -1e-6, 45.3, -45.3, -5000, 9000]})
    )
    log_col = signed_log(col("x"))
    for x, y, restored in df.select("x", log_col, signed_exp(log_col)).collect():
        assert np.sign(y) == np.sign(x)
        assert restored == pytest.approx(x)


def test_future_features_cover_next_day_using_only_observed_prices(spark):
    rows = make_price_rows([*PRICES[:-14], None, None])
    future_pdf = (
        build_future_features(make_df(spark, rows), DEFAULTS.features)
        .toArrow()
        .sort_by("ts")
        .to_pandas()
    )
    assert future_pdf.ts.tolist() == [
        hour(len(PRICES) + step) for step in range(-14, 24)
    ]
    assert future_pdf.pml_lag1.dropna().tolist() == [PRICES[-15]]
    assert future_pdf.pml_lag24.dropna().tolist() == PRICES[-38:-14].tolist()
    assert future_pdf.pml_roll24_mean.dropna().tolist() == [
        pytest.approx(PRICES[-38:-14].mean())
    ]
    assert future_pdf.roll24_frozen_mean.iloc[-1] == pytest.approx(
        PRICES[-24:-14].mean()
    )


def test_future_features_are_empty_when_all_prices_are_null(spark):
    assert build_future_features(
        make_df(spark, make_price_rows([None] * 3)), DEFAULTS.features
    ).isEmpty()


def test_feature_stage_rejects_missing_or_uncleaned_input(spark, run):
    with pytest.raises(MissingInputError):
        preparation.build_features(run)
    make_df(spark, make_price_rows([1, 2])).write.parquet(run.clean.folder.path)
    with pytest.raises(InvalidInputError, match="mda_imputed"):
        preparation.build_features(run)


def test_refresh_overwrites_recent_days_and_preserves_older_days(spark, run):
    prices = make_seasonal_prices(24 * 110, seed=1)
    old_rows, new_rows = (
        make_price_rows(prices + shift, placeholders=[24 * 49]) for shift in (0, 7)
    )
    preparation.publish_features(run, clean(spark, old_rows))
    in_refresh_window = col("fecha_dt") >= lit(date(2025, 2, 23))
    unchanged_df = build_features(clean(spark, old_rows), DEFAULTS.features).where(
        ~in_refresh_window
    )
    refreshed_df = build_features(clean(spark, new_rows), DEFAULTS.features).where(
        in_refresh_window
    )
    expected = unchanged_df.union(refreshed_df).toArrow()
    for _ in range(2):
        assert (
            preparation.refresh_recent_features(run, make_df(spark, new_rows)).count()
            == 62 * 24
        )
        assert_same_rows(run.features.read(), expected)
