"""Histogram-based gradient-boosted trees with squared-error loss (Friedman, 2002).

A single pricing node has too little history to vectorize efficiently, so several independent
models are trained as a batch. The results are identical to training each model separately.

Trees use a complete binary heap layout: the root is at index 1, and node `p` has children `2p`
and `2p + 1`. A node without a split routes every row to its left child.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np

from wattline.settings import BoostingSettings

Samples = Sequence[tuple[np.ndarray, np.ndarray]]

_NO_SPLIT = 255

# Process arrays in chunks of roughly this many elements so they fit in the CPU cache.
_CELL_BATCH_SIZE = 1 << 14
_GAIN_BATCH_SIZE = 1 << 16

# Pad histograms to a multiple of this many bins so most share a width and can be summed together.
_WIDTH_STEP = 16

# NumPy copies operands broadcast along a histogram if the ufunc buffer exceeds its length.
_UFUNC_BUFFER = 512

# Round features to this many decimals so floating-point noise (e.g. in sines) cannot cause a split.
_INPUT_DECIMALS = 7


@dataclass(frozen=True)
class Ensemble:
    """A fitted tree ensemble. `gains` holds the total squared-error reduction per feature."""

    base: np.ndarray
    edges: np.ndarray
    split_inputs: np.ndarray
    split_bins: np.ndarray
    leaves: np.ndarray
    gains: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        n_chunks = 1 + len(inputs) * len(self.leaves) // _CELL_BATCH_SIZE
        chunks = np.array_split(
            np.ascontiguousarray(bin_inputs(inputs, self.edges).T), n_chunks
        )
        return self.base + np.concatenate(
            [self._sum_of_leaves(chunk) for chunk in chunks]
        )

    def _sum_of_leaves(self, bins: np.ndarray) -> np.ndarray:
        n_trees, n_leaves = self.leaves.shape
        tree_start = np.arange(n_trees) * n_leaves
        row_start = np.arange(len(bins))[:, None] * bins.shape[1]
        position = np.ones((len(bins), n_trees), np.intp)
        for _ in range(n_leaves.bit_length() - 1):
            node_idx = tree_start + position
            value = bins.take(row_start + self.split_inputs.take(node_idx))
            position = 2 * position + (value > self.split_bins.take(node_idx))
        return self.leaves.take(tree_start + position - n_leaves).sum(
            axis=1, dtype=float
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Ensemble:
        return cls(**np.load(io.BytesIO(data), allow_pickle=False))


def fit(samples: Samples, settings: BoostingSettings) -> list[Ensemble]:
    """Fit one model per (feature matrix, targets) pair. Each pair must be non-empty."""
    return next(fit_trials(samples, [settings])) if samples else []


def fit_trials(
    samples: Samples, trials: Sequence[BoostingSettings]
) -> Iterator[list[Ensemble]]:
    """Yield fitted models for each trial, binning the inputs once. Trials must share `bins`."""
    inputs, targets = zip(*samples)
    edges = [compute_bin_edges(matrix, trials[0].bins) for matrix in inputs]
    bins = np.hstack([bin_inputs(*pair) for pair in zip(inputs, edges)])
    bases = [values[0] + (values - values[0]).mean() for values in targets]
    scales = np.array([np.ptp(values) or 1.0 for values in targets])
    residuals = [
        (values - base) / scale for values, base, scale in zip(targets, bases, scales)
    ]
    for settings in trials:
        batch = _TrainingBatch(bins, residuals, settings)
        with np.errstate(divide="ignore", invalid="ignore"):
            np.setbufsize(_UFUNC_BUFFER)
            trees = [batch.add_tree(tree_idx) for tree_idx in range(settings.trees)]
        split_inputs, split_bins, gains, leaves = (
            np.stack(arrs, axis=1) for arrs in zip(*trees)
        )
        yield [
            Ensemble(
                base=bases[i],
                edges=edges[i],
                split_inputs=split_inputs[i],
                split_bins=split_bins[i],
                leaves=(leaves[i] * scale).astype(np.float32),
                gains=np.bincount(split_inputs[i].flat, gains[i].flat, len(bins))
                * scale**2,
            )
            for i, scale in enumerate(scales)
        ]


def compute_bin_edges(inputs: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute ascending quantile bin edges per feature, at midpoints between distinct values."""
    edges = np.full((inputs.shape[1], n_bins - 1), np.inf)
    for column_edges, column in zip(edges, inputs.T):
        values, counts = np.unique(column.round(_INPUT_DECIMALS), return_counts=True)
        lower_idx = np.arange(len(values) - 1)
        if len(values) > n_bins:
            ranks = np.arange(1, n_bins) * len(column) / n_bins
            lower_idx = np.unique(
                np.searchsorted(counts.cumsum(), ranks).clip(max=len(values) - 2)
            )
        column_edges[: len(lower_idx)] = (values[lower_idx] + values[lower_idx + 1]) / 2
    return edges


def bin_inputs(inputs: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the bin index of every value, with shape (n_features, n_rows)."""
    columns = inputs.T.round(_INPUT_DECIMALS)
    return np.array([np.searchsorted(*pair) for pair in zip(edges, columns)], np.uint8)


class _ScratchBuffers:
    """Buffers reused across trees, since the OS zeroes each large allocation page by page."""

    def __init__(self) -> None:
        self._kept: dict[str, np.ndarray] = {}

    def array(
        self, name: str, shape: tuple[int, ...], dtype: type = np.float32
    ) -> np.ndarray:
        size = math.prod(shape)
        if name not in self._kept or len(self._kept[name]) < size:
            self._kept[name] = np.empty(size, dtype)
        return self._kept[name][:size].reshape(shape)


class _Histograms:
    """Flat histogram layout for the given columns: one cell per bin, one offset per column."""

    def __init__(self, widths: np.ndarray, columns: np.ndarray):
        self.columns = columns
        self.offsets = np.append(0, widths[columns].cumsum()).astype(np.uint16)
        self.n_cells = int(self.offsets[-1])
        self.runs = [
            (len(list(run)), width) for width, run in groupby(widths[columns].tolist())
        ]

    def accumulate(self, totals: np.ndarray, out: np.ndarray) -> None:
        """Write the cumulative sums of `totals` over bins to `out`, per node and column."""
        start = 0
        for n_columns, width in self.runs:
            run = slice(start, start + n_columns * width)
            shape = (len(totals), n_columns, width)
            np.add.accumulate(
                totals[:, run].reshape(shape), axis=2, out=out[:, run].reshape(shape)
            )
            start = run.stop


class _TrainingBatch:
    """Training rows and current residuals for a batch of models.

    The trees being built share one heap, whose top level holds a root for each model.
    """

    def __init__(
        self, bins: np.ndarray, residuals: list[np.ndarray], settings: BoostingSettings
    ):
        self.bins, self.settings = bins, settings
        self.widths = (bins.max(axis=1).astype(int) // _WIDTH_STEP + 1) * _WIDTH_STEP
        self.bins_by_row = np.ascontiguousarray(bins.T)
        self.scratch = _ScratchBuffers()
        self.residuals = np.concatenate(residuals)
        self.roots = len(residuals) + np.arange(len(residuals))
        self.root_of_row = self.roots.repeat([len(values) for values in residuals])
        self.rows = np.arange(len(self.residuals))
        self.row_in_model = np.concatenate(
            [np.arange(len(values)) for values in residuals]
        )
        self.most_rows = max(len(values) for values in residuals)
        self.heap_size = len(residuals) * 2 ** (settings.max_depth + 1)
        levels = [
            (self.roots[:, None] << depth) + np.arange(1 << depth)
            for depth in range(settings.max_depth + 1)
        ]
        # Map each model's heap indices to the shared heap. Index 0 is unused in both.
        self.branches = np.hstack([np.zeros_like(levels[0]), *levels[:-1]])
        self.leaves = levels[-1]

    def add_tree(self, tree_idx: int) -> tuple[np.ndarray, ...]:
        """Fit each model's next tree. Return split features, split bins, gains and leaf values."""
        settings = self.settings
        rng = np.random.default_rng((settings.seed, tree_idx))
        n_columns = max(1, int(settings.column_share * len(self.bins)))
        columns = np.sort(rng.permutation(len(self.bins))[:n_columns])
        is_sampled = rng.random(self.most_rows) < settings.row_share
        sampled = is_sampled.take(self.row_in_model).nonzero()[0]

        residuals = self.residuals.take(sampled)
        splits, leaf_of_row = self._grow(
            _Histograms(self.widths, columns), sampled, residuals
        )
        sampled_leaves = leaf_of_row.take(sampled)
        leaf_sums = np.bincount(sampled_leaves, residuals, self.heap_size)
        leaf_counts = np.bincount(sampled_leaves, minlength=self.heap_size)
        leaf_values = settings.rate * leaf_sums / np.maximum(leaf_counts, 1)
        self.residuals -= leaf_values.take(leaf_of_row, mode="clip")
        return *(arr[self.branches] for arr in splits), leaf_values[self.leaves].astype(
            np.float32
        )

    def _grow(
        self, histograms: _Histograms, sampled: np.ndarray, residuals: np.ndarray
    ) -> tuple[tuple, np.ndarray]:
        """Grow trees level-wise on the `sampled` rows. Return the splits and every row's leaf."""
        column = np.zeros(self.heap_size, np.intp)
        gain = np.zeros(self.heap_size, np.float32)
        split_bin = np.full(self.heap_size, _NO_SPLIT, np.uint8)
        nodes = self.roots
        node_of_row = self.root_of_row.copy()
        offsets = histograms.offsets
        n_cells = histograms.n_cells
        row_stats = residuals.astype(np.complex64)
        row_stats.imag = 1
        cum_hist = self.scratch.array("level 0", (2, len(nodes), n_cells))
        self._count(
            histograms,
            node_of_row.take(sampled) - len(nodes),
            sampled,
            row_stats,
            cum_hist,
        )
        for level in range(1, self.settings.max_depth + 1):
            cell, gain[nodes], child_sizes = self._best_splits(*cum_hist)
            split_idx = gain[nodes].nonzero()[0]
            parents, cell = nodes[split_idx], cell[split_idx]
            col_idx = offsets.searchsorted(cell, "right") - 1
            column[parents], split_bin[parents] = (
                histograms.columns[col_idx],
                cell - offsets[col_idx],
            )

            flat_idx = (column * len(self.rows)).take(node_of_row, mode="clip")
            flat_idx += self.rows
            threshold = split_bin.take(node_of_row, mode="clip")
            node_of_row += node_of_row
            node_of_row += self.bins.take(flat_idx, mode="clip") > threshold

            # Skip the split search for children with too few rows for two leaves. Those whose
            # histograms are still needed to derive a sibling's are placed first and dropped later.
            n_splittable = (child_sizes >= 2 * self.settings.min_leaf).sum(axis=0)
            one_splittable, both_splittable = (
                split_idx[n_splittable[split_idx] == n] for n in (1, 2)
            )
            split_idx = np.concatenate([one_splittable, both_splittable])
            if level == self.settings.max_depth or not len(split_idx):
                break

            # Histogram subtraction: scan only the smaller child; larger = parent - smaller.
            smaller = (
                2 * nodes[split_idx] + (child_sizes[0] > child_sizes[1])[split_idx]
            )
            node_idx = np.full(self.heap_size, -1)
            node_idx[smaller] = np.arange(len(smaller))
            node_idx = node_idx.take(
                node_of_row.take(sampled, mode="clip"), mode="clip"
            )
            selected = (node_idx >= 0).nonzero()[0]
            child_hist = self.scratch.array(
                f"level {level % 2}", (2, 2 * len(split_idx), n_cells)
            )
            small_hist = child_hist[:, : len(split_idx)]
            large_hist = child_hist[:, len(split_idx) :]
            child_data = (arr.take(selected) for arr in (node_idx, sampled, row_stats))
            self._count(histograms, *child_data, small_hist)
            for parent_stat, small_stat, large_stat in zip(
                cum_hist, small_hist, large_hist
            ):
                for chunk in _chunk_slices(len(split_idx), _GAIN_BATCH_SIZE // n_cells):
                    parent_stat.take(split_idx[chunk], 0, large_stat[chunk], "clip")
                    large_stat[chunk] -= small_stat[chunk]
            nodes = np.concatenate([smaller[len(one_splittable) :], smaller ^ 1])
            cum_hist = child_hist[:, len(one_splittable) :]
        node_of_row <<= self.settings.max_depth - level
        return (column.astype(np.uint8), split_bin, gain), node_of_row

    def _count(
        self,
        histograms: _Histograms,
        node_idx: np.ndarray,
        rows: np.ndarray,
        row_stats: np.ndarray,
        cum_hist: np.ndarray,
    ) -> None:
        """Fill `cum_hist` with cumulative residual sums and row counts per node, column and bin.

        Sums and counts are packed into complex numbers so one pass computes both. `node_idx`
        maps each of the `rows` to its node in `cum_hist`.
        """
        n_cells = histograms.n_cells
        totals = self.scratch.array("totals", cum_hist.shape[1:], np.complex64)
        totals.view(np.uint8).fill(0)
        first_cell = node_idx * n_cells
        cells = totals.ravel()
        cell_idx = self.scratch.array("targets", rows.shape, np.intp)
        bins = self.bins_by_row.take(rows, 0, mode="clip")
        for column, offset in zip(
            histograms.columns.tolist(), histograms.offsets.tolist()
        ):
            cell_idx[:] = bins[:, column]
            cell_idx += first_cell
            np.add.at(cells[offset:], cell_idx, row_stats)
        for chunk in _chunk_slices(len(totals), _GAIN_BATCH_SIZE // 2 // n_cells):
            cumulative = self.scratch.array("summed", totals[chunk].shape, np.complex64)
            histograms.accumulate(totals[chunk], cumulative)
            cum_hist[0, chunk], cum_hist[1, chunk] = cumulative.real, cumulative.imag

    def _best_splits(
        self, sums: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best cell to split after, its gain, and the left/right row counts."""
        min_leaf = self.settings.min_leaf
        n = counts[:, -1:].copy()
        mean = sums[:, -1:] / np.maximum(n, 1)
        min_size_product = min_leaf * np.maximum(n - min_leaf, min_leaf)
        nodes = np.arange(len(n))
        best = np.empty(len(n), np.intp)
        gain = np.empty(len(n), n.dtype)
        for chunk in _chunk_slices(len(n), _GAIN_BATCH_SIZE // counts.shape[1]):
            left_counts = counts[chunk]
            gains, size_product = self.scratch.array("gains", (2, *left_counts.shape))
            np.multiply(left_counts, mean[chunk], out=gains)
            gains -= sums[chunk]
            gains *= gains
            np.subtract(n[chunk], left_counts, out=size_product)
            size_product *= left_counts
            gains /= size_product
            # Faster than masking: -inf if a child is too small, else inf or NaN, which fmin skips.
            size_product -= min_size_product[chunk]
            size_product *= np.inf
            np.fmin(gains, size_product, out=gains)
            best[chunk] = gains.argmax(axis=1)
            gain[chunk] = gains[nodes[: len(gains)], best[chunk]]
        n_left = counts[nodes, best]
        return best, np.maximum(gain, 0) * n[:, 0], np.array([n_left, n[:, 0] - n_left])


def _chunk_slices(length: int, size: int) -> Iterator[slice]:
    return (
        slice(start, start + max(size, 1)) for start in range(0, length, max(size, 1))
    )
