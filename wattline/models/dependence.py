"""Pairwise correlation, autocorrelation, and the ADF and KPSS stationarity tests."""

import math
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval

_MIN_VALUES = 4
_CANCELLATION_THRESHOLD = 1e-4
_REGRESSION_ROWS = 8192

# Treat a column as linearly dependent if its residual norm is at most this fraction of its norm.
_RELATIVE_NOISE = 1e-10

# MacKinnon (1994), regression with a constant: polynomial coefficients (ascending powers) mapping
# the statistic to a z-score below and above the switch point, and the range where they are valid.
_ADF_LOWER = (2.1659, 1.4412, 0.038269)
_ADF_UPPER = (1.7339, 0.93202, -0.12745, -0.010368)
_ADF_LEAST = -18.83
_ADF_SWITCH = -1.61
_ADF_GREATEST = 2.74

# Kwiatkowski, Phillips, Schmidt and Shin (1992): significance levels, and the critical values for
# level ("c") and trend ("ct") stationarity.
_KPSS_LEVELS = (0.10, 0.05, 0.025, 0.01)
KPSS_CRITICAL = {"c": (0.347, 0.463, 0.574, 0.739), "ct": (0.119, 0.146, 0.176, 0.216)}


class HypothesisTestResult(NamedTuple):
    """Result of a hypothesis test. All fields are None if the test is undefined."""

    lags: int | None = None
    statistic: float | None = None
    p_value: float | None = None


def _demean(x: np.ndarray) -> np.ndarray:
    """Subtract the mean, returning exact zeros for a constant series."""
    shifted = x - x[0]
    return shifted - shifted.mean()


def pairwise_correlations(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return observation counts and correlations for all row pairs, excluding NaNs pairwise."""
    present = ~np.isnan(rows)
    x = np.nan_to_num(rows - np.nanmean(rows, axis=1, keepdims=True))
    mask = present.astype(float)
    n = mask @ mask.T
    sums = x @ mask.T
    sum_sq = x**2 @ mask.T
    with np.errstate(divide="ignore", invalid="ignore"):
        scatter = sum_sq - sums**2 / n
        correlations = (x @ x.T - sums * sums.T / n) / np.sqrt(scatter * scatter.T)
        # Near-constant rows cause catastrophic cancellation, so recompute those pairs directly.
        for pair in np.argwhere(scatter <= _CANCELLATION_THRESHOLD * sum_sq):
            a, b = map(_demean, rows[pair][:, present[pair].all(axis=0)])
            correlations[pair, pair[::-1]] = a @ b / np.sqrt((a @ a) * (b @ b))
    return n.astype(np.int64), correlations.clip(-1, 1)


def _autocovariances(deviations: np.ndarray, max_lag: int) -> np.ndarray:
    padded = np.concatenate([deviations, np.zeros(max_lag)])
    return np.correlate(padded, deviations) / len(deviations)


def partial_autocorrelations(acf: np.ndarray) -> np.ndarray:
    """Compute the PACF from autocorrelations at lags 1, 2, ... by Durbin-Levinson recursion.

    Each value is the last Yule-Walker coefficient of the corresponding order.
    """
    pacf = np.empty(len(acf))
    coefficients = np.empty(0)
    error_variance = 1.0
    for k in range(len(acf)):
        pacf[k] = (acf[k] - coefficients[::-1] @ acf[:k]) / error_variance
        coefficients = np.append(coefficients - pacf[k] * coefficients[::-1], pacf[k])
        error_variance *= 1 - pacf[k] ** 2
    return pacf


def augmented_dickey_fuller(x: np.ndarray) -> HypothesisTestResult:
    """Run the ADF unit-root test with a constant. A small p-value indicates mean reversion."""
    if len(x) < _MIN_VALUES:
        return HypothesisTestResult()
    order, mean = adf_max_order(len(x)), x.mean()
    starts = range(0, len(x), _REGRESSION_ROWS)
    blocks = (x[start : start + _REGRESSION_ROWS + order + 1] for start in starts)
    factors = np.array([regression_factor(block, mean, order) for block in blocks])
    return adf_from_factors(factors, x[: order + 1], mean, len(x))


def adf_max_order(n: int) -> int:
    """Return the maximum ADF lag order for `n` observations."""
    return max(min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2), 0)


def regression_factor(x: np.ndarray, mean: float, order: int) -> np.ndarray:
    """Summarize a block as the R factor from the QR decomposition of its ADF regression matrix.

    Stacking R factors sums their Gram matrices without losing half the precision to squaring.
    """
    padding = np.zeros((order + 3, order + 3))
    return np.linalg.qr(
        np.vstack([_regression_rows(x, mean, order), padding]), mode="r"
    )


def adf_from_factors(
    factors: np.ndarray, head: np.ndarray, mean: float, n: int
) -> HypothesisTestResult:
    """Run the ADF test on `n` values from each block's `regression_factor` at the maximum order.

    `head` holds the presample values for that order, which provide extra rows at lower orders.
    """
    max_order = adf_max_order(n)
    r_full = (
        None
        if n < _MIN_VALUES
        else _full_rank_factor(factors.reshape(-1, max_order + 3))
    )
    if r_full is None:
        return HypothesisTestResult()
    # The last column holds each regressor's incremental contribution, so one factorisation gives
    # the residual sum of squares for every lag order.
    rss = np.cumsum(r_full[::-1, -1] ** 2)[::-1][2:]
    aic = (n - 1 - max_order) * np.log(rss) + 2 * np.arange(max_order + 1)
    order = int(aic.argmin())
    rows = [r_full[:, [*range(order + 2), -1]], _regression_rows(head, mean, order)]
    r_best = _full_rank_factor(np.vstack(rows))
    if r_best is None:
        return HypothesisTestResult()
    level_row = np.linalg.inv(r_best[:-1, :-1])[1]
    residual_std = abs(r_best[-1, -1]) / math.sqrt(n - 1 - order - (order + 2))
    statistic = float(
        level_row @ r_best[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )
    return HypothesisTestResult(order, statistic, adf_p_value(statistic))


def _regression_rows(x: np.ndarray, mean: float, order: int) -> np.ndarray:
    """Build ADF rows: intercept, lagged level, `order` lagged differences, current difference."""
    if len(x) < order + 2:
        return np.zeros((0, order + 3))
    diffs = sliding_window_view(np.diff(x), order + 1)
    levels = x[order:-1] - mean
    return np.column_stack(
        [np.ones(len(levels)), levels, diffs[:, :-1][:, ::-1], diffs[:, -1]]
    )


def _full_rank_factor(rows: np.ndarray) -> np.ndarray | None:
    """Return the R factor, or None if the regression is singular or a perfect fit."""
    factor = np.linalg.qr(rows, mode="r")
    independent = np.abs(factor.diagonal()) > _RELATIVE_NOISE * np.linalg.norm(
        factor, axis=0
    )
    return factor if independent.all() else None


def adf_p_value(statistic: float) -> float:
    """Return the approximate p-value of a Dickey-Fuller statistic."""
    if not _ADF_LEAST <= statistic <= _ADF_GREATEST:
        return float(statistic > _ADF_GREATEST)
    z_score = polyval(statistic, _ADF_LOWER if statistic <= _ADF_SWITCH else _ADF_UPPER)
    return NormalDist().cdf(z_score)


def kpss(x: np.ndarray, regression: str) -> HypothesisTestResult:
    """Run the KPSS stationarity test with the bandwidth of Hobijn, Franses and Ooms (2004).

    A small p-value rejects level ("c") or trend ("ct") stationarity.
    """
    n = len(x)
    if n < _MIN_VALUES:
        return HypothesisTestResult()
    residuals = deviations = _demean(x)
    if regression == "ct":
        trend = _demean(np.arange(n, dtype=float))
        residuals = deviations - trend * (trend @ deviations) / (trend @ trend)
    if np.linalg.norm(residuals) <= _RELATIVE_NOISE * np.linalg.norm(deviations):
        return HypothesisTestResult()

    pilot = _autocovariances(residuals, _pilot_lags(n))
    s0 = 2 * pilot.sum() - pilot[0]
    s1 = 2 * np.arange(len(pilot)) @ pilot
    if s0 == 0 or not np.isfinite(s0):
        return HypothesisTestResult()
    lags = int(min(1.1447 * (n * (s1 / s0) ** 2) ** (1 / 3), n - 1))

    covariances = _autocovariances(residuals, lags)
    long_run_variance = (
        2 * (1 - np.arange(lags + 1) / (lags + 1)) @ covariances - covariances[0]
    )
    if long_run_variance == 0:
        return HypothesisTestResult()
    statistic = float(np.sum(residuals.cumsum() ** 2) / n**2 / long_run_variance)
    p_value = float(np.interp(statistic, KPSS_CRITICAL[regression], _KPSS_LEVELS))
    return HypothesisTestResult(lags, statistic, p_value)


def _pilot_lags(n: int) -> int:
    """Return floor(n ** (2/9)), correcting for floating-point error at exact ninth powers."""
    nearest = round(n ** (2 / 9))
    return nearest - (nearest**9 > n**2)
