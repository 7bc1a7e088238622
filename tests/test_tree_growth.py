"""Test that tree growth avoids large allocations and searches only splittable nodes."""

import tracemalloc

import numpy as np

from wattline.models import boosting
from wattline.settings import BoostingSettings


def test_histogram_buffers_are_reused_across_trees():
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 255, (11, 16 * 300), np.uint8)
    batch = boosting._TrainingBatch(
        bins, list(rng.normal(size=(16, 300))), BoostingSettings()
    )
    for tree_index in range(10):
        batch.add_tree(tree_index)
    tracemalloc.start()
    batch.add_tree(0)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 1 << 20


def test_split_search_skips_nodes_too_small_for_two_leaves(monkeypatch):
    node_sizes = []
    best_splits = boosting._TrainingBatch._best_splits

    def best_splits_spy(batch, sums, counts):
        node_sizes.extend(counts[:, -1])
        return best_splits(batch, sums, counts)

    monkeypatch.setattr(boosting._TrainingBatch, "_best_splits", best_splits_spy)
    x = np.random.default_rng(1).normal(size=(200, 3))
    boosting.fit(
        [(x, x[:, 0] ** 3)], BoostingSettings(trees=3, max_depth=8, min_leaf=5)
    )
    assert len(node_sizes) > 20 and min(node_sizes) >= 10


def test_column_subsampling_does_not_copy_full_bin_matrix():
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 255, (60, 20_000), np.uint8)
    settings = BoostingSettings(max_depth=2, row_share=0.05, column_share=0.9)
    batch = boosting._TrainingBatch(bins, [rng.normal(size=20_000)], settings)
    batch.add_tree(0)
    tracemalloc.start()
    batch.add_tree(1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < bins.nbytes
