"""Test that sliding windows are sorted as 32-bit ranks, which NumPy can sort with SIMD."""

import numpy as np

from wattline.models import order_statistics


def test_sorted_windows_use_32_bit_ranks_and_return_exact_medians():
    values = np.random.default_rng(0).normal(size=1000).round(1)
    values[::7] = np.nan
    windows = order_statistics._SortedWindows(values, np.arange(281), 720)
    reference_windows = np.lib.stride_tricks.sliding_window_view(values, 720)
    medians = np.nanmedian(reference_windows, axis=1)
    deviations = np.nanmedian(np.abs(reference_windows - medians[:, None]), axis=1)
    assert windows._ranks.itemsize == 4
    np.testing.assert_array_equal(windows.median(), medians)
    np.testing.assert_array_equal(windows.median_distance(medians), deviations)
