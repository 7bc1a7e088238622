"""Exact rolling medians and median absolute deviations (MAD), ignoring NaNs."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_WINDOW_BATCH_SIZE = 2048


class _SortedWindows:
    """A batch of sliding windows over `values`, each sorted ascending with NaNs last.

    Windows store ranks instead of values because 32-bit integers sort several times faster. On
    most processors, NumPy does not use SIMD to sort narrower integer types.
    """

    def __init__(self, values: np.ndarray, starts: np.ndarray, size: int):
        order = np.argsort(values)
        ranks = np.empty(len(values), np.int32)
        ranks[order] = np.arange(len(values))
        self._ranks = sliding_window_view(ranks, size)[starts]
        self._ranks.sort(axis=1)
        self._ascending = values[order]
        self._window_start = np.arange(len(starts)) * size
        cumulative_counts = np.concatenate([[0], np.cumsum(~np.isnan(values))])
        self.counts = cumulative_counts[starts + size] - cumulative_counts[starts]
        self._last = (self.counts - 1).clip(0)

    def _value(self, index: np.ndarray) -> np.ndarray:
        index = np.minimum(index, self._last)
        return self._ascending.take(self._ranks.take(self._window_start + index))

    def median(self) -> np.ndarray:
        return (self._value(self._last // 2) + self._value(self.counts // 2)) / 2

    def median_distance(self, centre: np.ndarray) -> np.ndarray:
        lower, upper = (
            self._distance(centre, k) for k in (self._last // 2, self.counts // 2)
        )
        return (lower + upper) / 2

    def _distance(self, centre: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Return the `k`-th smallest (zero-based) absolute deviation from `centre`.

        The k + 1 nearest values are contiguous, so a binary search finds their start index.
        """
        low, high = np.zeros_like(k), self._last - k
        while (low < high).any():
            middle = (low + high) // 2
            too_low = (
                centre - self._value(middle) > self._value(middle + k + 1) - centre
            )
            too_low &= low < high
            low = np.where(too_low, middle + 1, low)
            high = np.where(too_low, high, middle)
        return np.maximum(centre - self._value(low), self._value(low + k) - centre)


def _iter_window_batches(values: np.ndarray, starts: np.ndarray, size: int):
    for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
        batch = starts[offset : offset + _WINDOW_BATCH_SIZE]
        yield batch, _SortedWindows(
            values[batch[0] : batch[-1] + size], batch - batch[0], size
        )


def trailing_median(
    values: np.ndarray, size: int, min_values: int, slots: np.ndarray | None = None
) -> np.ndarray:
    """Return the rolling median of up to `size` preceding values; NaN if fewer than `min_values`.

    If increasing `slots` are given, missing slots are linearly interpolated. Only the last `size`
    slots of each gap are materialized, regardless of its length.
    """
    indices = np.arange(len(values))
    if slots is not None and len(slots):
        counts = np.diff(slots, prepend=slots[0] - 1).clip(max=size + 1)
        indices = counts.cumsum() - 1
        values = np.interp(
            (slots - indices).repeat(counts) + np.arange(counts.sum()), slots, values
        )
    padded = np.concatenate([np.full(size, np.nan), values])
    medians = np.empty(len(values))
    for starts, windows in _iter_window_batches(padded, indices, size):
        medians[starts] = np.where(
            windows.counts >= min_values, windows.median(), np.nan
        )
    return medians[indices]


def rolling_median_and_mad(
    values: np.ndarray, mask: np.ndarray, size: int, min_values: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the median and MAD of `values[i : i + size]` where `mask[i]` is true, else NaN."""
    medians, mads = np.full((2, len(mask)), np.nan)
    for starts, windows in _iter_window_batches(values, np.flatnonzero(mask), size):
        medians[starts] = np.where(
            windows.counts >= min_values, windows.median(), np.nan
        )
        mads[starts] = windows.median_distance(medians[starts])
    return medians, mads
