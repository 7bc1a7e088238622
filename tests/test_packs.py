"""Tests that training batches are just large enough to amortize NumPy's per-call overhead."""

import pytest

from wattline.operators import boosted, series


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(10, [48, 12]), (2000, [45, 15]), (9000, [10] * 6)]
)
def test_batch_size_is_bounded_by_row_and_model_counts(n_rows, sizes):
    batches = series._batch_series(
        [{"ts": range(n_rows)}] * 60, boosted._TRAINING_BATCH_ROWS
    )
    assert [len(batch) for batch in batches] == sizes
