"""Binary matrices in compressed sparse row (CSR) format, with row-wise multiplication.

Multiplication follows Gustavson ("Two Fast Algorithms for Sparse Matrices", 1978): row i of the
result is the sum of the right matrix's rows selected by the non-zeros in row i of the left matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wattline.llm import ragged

_TERMS_AT_ONCE = 1 << 18

# Non-zero entries in COO format (rows, columns, values), sorted by row and then by column.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class IncidenceMatrix:
    """Binary CSR matrix. Row i is non-zero at `columns[row_bounds[i] : row_bounds[i + 1]]`."""

    row_bounds: np.ndarray
    columns: np.ndarray
    n_columns: int

    @classmethod
    def of_ranges(cls, offsets: np.ndarray) -> IncidenceMatrix:
        """Build a matrix whose row i covers the columns in `[offsets[i], offsets[i + 1])`."""
        return cls(offsets, np.arange(offsets[-1], dtype=np.int32), int(offsets[-1]))

    @property
    def n_rows(self) -> int:
        return len(self.row_bounds) - 1

    def row_sizes(self) -> np.ndarray:
        return np.diff(self.row_bounds)

    def entry_rows(self) -> np.ndarray:
        """Return the row index of each entry in `columns`."""
        return np.arange(self.n_rows, dtype=np.int32).repeat(self.row_sizes())

    def transposed(self) -> IncidenceMatrix:
        offsets = ragged.sizes_to_offsets(
            np.bincount(self.columns, minlength=self.n_columns)
        )
        column_order = self.columns.argsort(kind="stable")
        return IncidenceMatrix(offsets, self.entry_rows()[column_order], self.n_rows)

    def terms_per_row(self, right: IncidenceMatrix) -> np.ndarray:
        """Count the terms summed into each row of the product (the symbolic phase of `times`)."""
        prefix_sums = np.append(
            0, right.row_sizes()[self.columns].cumsum(dtype=np.int64)
        )
        return np.diff(prefix_sums[self.row_bounds])

    def times(self, right: IncidenceMatrix) -> Iterator[SparseEntries]:
        """Yield the product in blocks of whole rows, bounding memory use even when it is dense."""
        term_counts = self.terms_per_row(right)
        right_sizes = right.row_sizes()
        for start, end in ragged.chunk_ranges(term_counts, _TERMS_AT_ONCE):
            right_rows = self.columns[self.row_bounds[start] : self.row_bounds[end]]
            cols = right.columns[
                ragged.ranges(right.row_bounds[right_rows], right_sizes[right_rows])
            ]
            coords = (np.arange(start, end) << 32).repeat(term_counts[start:end]) | cols
            coords.sort(kind="stable")
            run_starts = np.flatnonzero(np.diff(coords, prepend=-1) != 0)
            sums = np.diff(run_starts, append=len(coords))
            coords = coords[run_starts]
            yield (coords >> 32).astype(np.int32), coords.astype(np.int32), sums.astype(
                np.int32
            )
