"""Token alignment between two encodings of the same bytes, vectorized over a batch of texts.

The texts are concatenated. No link crosses a token boundary shared by both encodings, such as the
end of a text, so a batch of any length can be aligned in chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

from wattline.errors import InvalidInputError
from wattline.llm import ragged
from wattline.llm.incidence import SparseEntries, IncidenceMatrix

SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_group_links")

_STRETCH_TOKENS = 1 << 17

# Separators that can precede a token id in the group notation.
_SEPARATORS = ("", ",", "|", ";")


@dataclass(frozen=True)
class Encoding:
    """A contiguous slice of token `ids`, with each text's starting token offset relative to it.

    Texts that start before the slice have negative `text_starts`. `token_lengths` is indexed by id.
    """

    ids: np.ndarray
    text_starts: np.ndarray
    token_lengths: np.ndarray

    @classmethod
    def of(cls, packed: pa.BinaryArray, token_lengths: np.ndarray) -> Encoding:
        text_starts, ids = ragged.unpack_lists(packed, len(token_lengths))
        return cls(ids, text_starts, token_lengths)

    @cached_property
    def byte_bounds(self) -> np.ndarray:
        return ragged.sizes_to_offsets(self.token_lengths.take(self.ids))

    @property
    def text_bounds(self) -> np.ndarray:
        """The token offsets delimiting each text, clipped to this slice."""
        return self.text_starts.clip(0, len(self.ids))

    def split(self, n_tokens: int) -> tuple[Encoding, Encoding]:
        tail = replace(
            self, ids=self.ids[n_tokens:], text_starts=self.text_starts - n_tokens
        )
        return replace(self, ids=self.ids[:n_tokens]), tail


def alignments(a: Encoding, b: Encoding) -> Iterator[Alignment]:
    """Align two encodings in chunks, each ending at the last shared boundary in the lookahead."""
    lookahead = _STRETCH_TOKENS
    while n_remaining := max(len(a.ids), len(b.ids)):
        a_ends, b_ends = (
            encoding.split(lookahead)[0].byte_bounds for encoding in (a, b)
        )
        if n_a := np.flatnonzero(np.isin(a_ends, b_ends, kind="table"))[-1]:
            (a_head, a), (b_head, b) = a.split(n_a), b.split(
                b_ends.searchsorted(a_ends[n_a])
            )
            yield Alignment(a_head, b_head)
        elif lookahead >= n_remaining:
            raise InvalidInputError("the two encodings do not cover the same bytes")
        else:
            lookahead *= 2


class Alignment:
    """The token links and groups between encodings `a` and `b`.

    Given their token-by-byte incidence matrices A and B, `overlaps` is `A @ B.T`. Each entry is the
    number of bytes that two tokens share.
    """

    def __init__(self, a: Encoding, b: Encoding):
        self.a, self.b = a, b
        a_bytes, b_bytes = (
            IncidenceMatrix.of_ranges(encoding.byte_bounds) for encoding in (a, b)
        )
        self.overlaps = tuple(
            map(np.concatenate, zip(*a_bytes.times(b_bytes.transposed())))
        )

    @cached_property
    def groups(self) -> tuple[IncidenceMatrix, IncidenceMatrix]:
        """The group-by-token incidence matrices for `a` and `b`.

        A shared boundary occurs exactly where consecutive overlaps have no token in common.
        """
        rows, columns, _ = self.overlaps
        is_start = np.append(True, (np.diff(rows) > 0) & (np.diff(columns) > 0))
        a_members = IncidenceMatrix.of_ranges(
            np.append(rows[is_start], np.int32(len(self.a.ids)))
        )
        b_members = IncidenceMatrix.of_ranges(
            np.append(columns[is_start], np.int32(len(self.b.ids)))
        )
        return a_members, b_members

    def links(self, by_group: bool) -> Iterator[SparseEntries]:
        """Return the token pairs that share bytes, or that share a group if `by_group` is set."""
        if not by_group:
            return iter([self.overlaps])
        a_members, b_members = self.groups
        return a_members.transposed().times(b_members)

    def sizes(self) -> np.ndarray:
        """Return each text's `SIZE_COLUMNS`: counts of tokens, groups and within-group links."""
        (a_members, b_members), a_bounds = self.groups, self.a.text_bounds
        group_bounds = a_members.row_bounds.searchsorted(a_bounds)
        link_offsets = np.append(
            0, a_members.transposed().terms_per_row(b_members).cumsum()
        )
        return np.diff(
            [a_bounds, self.b.text_bounds, group_bounds, link_offsets[a_bounds]]
        )

    def notation(self, id_labels: pa.BinaryArray) -> pa.BinaryArray:
        """Format the token ids of each text's groups using labels from `build_group_id_labels`."""
        a_members, b_members = self.groups
        a_starts = a_members.row_bounds[:-1] + b_members.row_bounds[:-1]
        b_starts = a_starts + a_members.row_sizes()
        ids = np.empty(len(self.a.ids) + len(self.b.ids), np.int32)
        ids[ragged.ranges(a_starts, a_members.row_sizes())] = self.a.ids
        ids[ragged.ranges(b_starts, b_members.row_sizes())] = self.b.ids

        text_bounds = self.a.text_bounds + self.b.text_bounds
        separator_positions = {
            ";": a_starts,
            "|": b_starts,
            "": text_bounds[self.a.text_starts >= 0],
        }
        separators = np.full(len(ids) + 1, _SEPARATORS.index(","), np.int8)
        for separator, positions in separator_positions.items():
            separators[positions] = _SEPARATORS.index(separator)
        return ragged.decode_ids(
            id_labels, text_bounds, ids * len(_SEPARATORS) + separators[:-1]
        )


def build_group_id_labels(n_ids: int) -> pa.BinaryArray:
    """Build a lookup table of every decimal token id prefixed with each separator."""
    id_labels = (
        f"{separator}{token}" for token in range(n_ids) for separator in _SEPARATORS
    )
    return pa.array(id_labels, pa.binary())
