"""Tests of per-series models against naive reference implementations or synthetic ground truth."""

import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_seasonal_prices
from wattline.models import boosting, dependence, order_statistics
from wattline.settings import BoostingSettings


def _make_regression_sample(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 20, (n, 4)).astype(float)
    return x, 300 + 5 * x[:, 0] + 40 * (x[:, 1] > 9) + rng.normal(0, 3, n)


def _reference_tree(x, residuals, depth, min_leaf, gains):
    """Fit a regression tree by exhaustive split search and return each row's fitted value."""

    def sum_squared_errors(values):
        return ((values - values.mean()) ** 2).sum()

    splits = [
        (
            sum_squared_errors(residuals)
            - sum_squared_errors(residuals[left])
            - sum_squared_errors(residuals[~left]),
            column,
            left,
        )
        for column in range(x.shape[1] if depth else 0)
        for left in (x[:, column] <= threshold for threshold in np.unique(x[:, column]))
        if min(left.sum(), (~left).sum()) >= min_leaf
    ]
    fitted = np.full(len(x), residuals.mean())
    if splits:
        gain, _, left = max(splits, key=lambda split: split[0])
        gains.append(gain)
        for mask in (left, ~left):
            fitted[mask] = _reference_tree(
                x[mask], residuals[mask], depth - 1, min_leaf, gains
            )
    return fitted


@pytest.mark.parametrize(("depth", "min_leaf"), [(1, 1), (3, 5), (4, 1), (6, 10)])
def test_boosting_matches_exhaustive_split_search(depth, min_leaf):
    x, y = _make_regression_sample(150, seed=depth)
    expected, gains = np.full(len(y), y.mean()), []
    for _ in range(6):
        expected += 0.3 * _reference_tree(x, y - expected, depth, min_leaf, gains)

    params = BoostingSettings(
        trees=6, max_depth=depth, rate=0.3, row_share=1, min_leaf=min_leaf
    )
    [model] = boosting.fit([(x, y)], params)
    np.testing.assert_allclose(model.predict(x), expected, rtol=1e-6)
    assert model.gains.sum() == pytest.approx(sum(gains), rel=1e-4)
    assert model.gains.argmax() == 0


def test_batched_boosting_matches_individual_training():
    params = BoostingSettings(trees=30, column_share=0.6)
    samples = [_make_regression_sample(n, seed=n) for n in (1, 200, 37, 500)]
    for sample, batched in zip(samples, boosting.fit(samples, params), strict=True):
        [unbatched] = boosting.fit([sample], params)
        np.testing.assert_array_equal(
            unbatched.predict(samples[1][0]), batched.predict(samples[1][0])
        )
        np.testing.assert_array_equal(unbatched.gains, batched.gains)


def test_model_serialization_preserves_predictions():
    x, y = _make_regression_sample(300, seed=1)
    [model] = boosting.fit([(x + 1 / 3, y)], BoostingSettings(trees=20))
    reloaded = boosting.Ensemble.from_bytes(model.to_bytes())
    np.testing.assert_array_equal(reloaded.predict(x), model.predict(x))


def test_constant_target_produces_no_splits():
    x, _ = _make_regression_sample(70, seed=2)
    [model] = boosting.fit([(x, np.full(70, 0.1))], BoostingSettings(trees=5))
    assert not model.gains.any()
    assert (model.predict(x) == 0.1).all()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([math.nan, 0.0, 1.0]) | st.floats(-1e6, 1e6),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 12),
    st.integers(1, 4),
)
def test_rolling_statistics_match_per_window_computation(
    values, window_size, min_values
):
    padded = np.array([math.nan] * window_size + values)
    medians, deviations = np.full((2, len(values)), np.nan)
    for index in range(len(values)):
        window = padded[index : index + window_size]
        window = window[~np.isnan(window)]
        if len(window) >= min_values:
            medians[index] = np.median(window)
            deviations[index] = np.median(np.abs(window - medians[index]))

    all_rows_mask = np.ones(len(values), bool)
    actual = order_statistics.rolling_median_and_mad(
        padded, all_rows_mask, window_size, min_values
    )
    np.testing.assert_array_equal(actual, (medians, deviations))
    trailing = order_statistics.trailing_median(
        np.array(values), window_size, min_values
    )
    np.testing.assert_array_equal(trailing, medians)


def _reference_loess(y, weights, span, points):
    fitted = []
    for point in points:
        distance = np.abs(np.arange(len(y)) - point)
        radius = np.sort(distance)[:span][-1] + max(span - len(y), 0) // 2
        local_weights = weights * (1 - np.minimum(distance / radius, 1) ** 3) ** 3
        x = np.arange(len(y)) - point
        degree = int(np.cov(x, aweights=local_weights, ddof=0) > 1e-4)
        fitted.append(np.polyfit(x, y, degree, w=np.sqrt(local_weights))[-1])
    return np.array(fitted)


def _make_arma_sample(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(8)
    x = rng.normal(size=(n, 2))
    shocks = rng.normal(size=n)
    u = np.zeros(n)
    for t in range(2, n):
        u[t] = 1.1 * u[t - 1] - 0.3 * u[t - 2] + shocks[t] + 0.5 * shocks[t - 1]
    return x, x @ [4.0, -2.0] + u


SEQUENCES = {
    "noise": np.random.default_rng(1).normal(500, 10, 800),
    "walk": np.random.default_rng(2).normal(0, 10, 800).cumsum(),
    "seasonal": make_seasonal_prices(500, seed=4),
    "short": np.array([3.0, 1.0, 4.0, 1.5, 9.0, 2.6, 5.0]),
}


@pytest.mark.parametrize("x", SEQUENCES.values(), ids=SEQUENCES)
def test_partial_autocorrelations_solve_yule_walker_equations(x):
    max_lag = min(30, len(x) // 2)
    centered = x - x.mean()
    acf = np.array(
        [centered[k:] @ centered[: len(centered) - k] for k in range(max_lag + 1)]
    ) / (centered @ centered)
    expected = [
        np.linalg.solve(
            acf[np.abs(np.subtract.outer(range(k), range(k)))], acf[1 : k + 1]
        )[-1]
        for k in range(1, max_lag + 1)
    ]
    actual = dependence.partial_autocorrelations(acf[1:])
    np.testing.assert_allclose(actual, expected, atol=1e-10)


@pytest.mark.parametrize("x", SEQUENCES.values(), ids=SEQUENCES)
def test_adf_matches_separate_regressions(x):
    def fit_regression(order: int, start: int) -> tuple[float, float]:
        times = np.arange(start + 1, len(x))
        diffs = [x[times - lag] - x[times - lag - 1] for lag in range(order + 1)]
        design = np.column_stack([x[times - 1], np.ones(len(times)), *diffs[1:]])
        coefficients, (rss,), *_ = np.linalg.lstsq(design, diffs[0])
        variance = (
            rss / (len(times) - order - 2) * np.linalg.inv(design.T @ design)[0, 0]
        )
        return len(times) * math.log(rss) + 2 * order, coefficients[0] / math.sqrt(
            variance
        )

    max_lag = min(math.ceil(12 * (len(x) / 100) ** 0.25), len(x) // 2 - 2)
    order = min(range(max_lag + 1), key=lambda order: fit_regression(order, max_lag)[0])
    result = dependence.augmented_dickey_fuller(x)
    assert result[:2] == (
        order,
        pytest.approx(fit_regression(order, order)[1], rel=1e-8),
    )
    assert dependence.augmented_dickey_fuller(x + 1e5) == pytest.approx(
        result, rel=1e-6
    )


@pytest.mark.parametrize("regression", ["c", "ct"])
@pytest.mark.parametrize("x", SEQUENCES.values(), ids=SEQUENCES)
def test_kpss_matches_reference_formula(x, regression):
    n, position = len(x), np.arange(len(x))
    residuals = x - np.polyval(np.polyfit(position, x, len(regression) - 1), position)
    autocov = [residuals[lag:] @ residuals[: n - lag] / n for lag in range(n)]
    pilot_lags = [i for i in range(1, n) if i**9 <= n**2]
    ratio = (
        2
        * sum(i * autocov[i] for i in pilot_lags)
        / (autocov[0] + 2 * sum(autocov[i] for i in pilot_lags))
    )
    lags = min(int(1.1447 * (n * ratio**2) ** (1 / 3)), n - 1)
    variance = autocov[0] + 2 * sum(
        (1 - i / (lags + 1)) * autocov[i] for i in range(1, lags + 1)
    )
    statistic = (residuals.cumsum() ** 2).sum() / n**2 / variance
    assert dependence.kpss(x, regression)[:2] == (
        lags,
        pytest.approx(statistic, rel=1e-9),
    )


def test_kpss_bandwidth_at_ninth_power_length_boundary():
    assert dependence.kpss(SEQUENCES["walk"][:512], "c").lags == 15
    assert dependence.kpss(SEQUENCES["walk"][:511], "c").lags == 13


def test_adf_and_kpss_distinguish_white_noise_from_random_walk():
    noise = SEQUENCES["noise"]
    walk = SEQUENCES["walk"]
    assert dependence.augmented_dickey_fuller(noise).p_value < 0.01
    assert dependence.augmented_dickey_fuller(walk).p_value > 0.1
    assert dependence.kpss(noise, "c").p_value == 0.1
    assert dependence.kpss(walk, "c").p_value == 0.01


def test_adf_p_values_match_critical_values():
    p_values = [
        dependence.adf_p_value(statistic) for statistic in (-20, -3.43, -2.86, -2.57, 3)
    ]
    assert p_values == pytest.approx([0, 0.01, 0.05, 0.10, 1], abs=1e-3)


@pytest.mark.parametrize("x", [[], [1.0, 2.0, 4.0], [0.1] * 50, np.arange(50) * 0.1])
def test_adf_and_kpss_are_undefined_for_degenerate_series(x):
    assert (
        dependence.augmented_dickey_fuller(np.array(x))
        == dependence.HypothesisTestResult()
    )
    assert dependence.kpss(np.array(x), "ct") == dependence.HypothesisTestResult()


def test_adf_and_kpss_are_undefined_on_overflow():
    x = np.append(SEQUENCES["noise"], [1.7e308, -1.7e308, 1.0])
    with np.errstate(all="ignore"):
        results = {dependence.augmented_dickey_fuller(x), dependence.kpss(x, "ct")}
    assert results == {dependence.HypothesisTestResult()}
