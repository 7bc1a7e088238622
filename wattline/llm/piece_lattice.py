"""Segment text into vocabulary pieces using suffix-array matching and edge relaxation.

A suffix array is built over each batch's text. Two binary searches per piece find all of its
occurrences, which form the edges of a lattice. Edges are sorted by position and relaxed from left
to right, so each position stores a backpointer to the last piece on the selected path to it.

Unigram models select the highest-scoring path (Viterbi). BPE scores are merge ranks, so summing
them is meaningless. However, a piece sequence is the BPE encoding of its text if and only if each
adjacent pair is the BPE encoding of that pair's text, so only one edge into a position is valid.
"""

import math
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wattline.llm.piece_model import PieceModel

# (start, end, piece id) for each occurrence of a piece.
Edges = Iterator[tuple[int, int, int]]

# Sentinel bytes that never occur in UTF-8: a text separator and an upper bound for prefix searches.
_BOUNDARY, _HIGHEST = b"\xfe", b"\xff"
_NO_PIECE = -1
_INDEX_CHUNK_BYTES = 1 << 17
_PAIR_CACHE_SIZE = 1 << 17


class PieceLattice:
    """Lattice-based segmenter for one model. Create once per task and reuse across batches."""

    def __init__(self, model: PieceModel):
        self.model = model
        pieces = sorted(model.pieces)
        self.width = max([8, *map(len, pieces)]) + 1
        self.ids = np.array([model.pieces[piece] for piece in pieces], np.int32)
        self.lengths = np.array([len(piece) for piece in pieces], np.int32)
        self.lowest = np.array(pieces, f"S{self.width}")
        self.highest = np.array(
            [piece + _HIGHEST for piece in pieces], f"S{self.width}"
        )
        self.may_follow = _make_adjacency_check(model)

    def segment(self, texts: list[bytes]) -> pa.ListArray:
        """Return each text's token ids, using byte fallback for out-of-vocabulary characters.

        A prefix shared by adjacent texts is relaxed only once, so sorted input is fastest.
        """
        text = _BOUNDARY.join([*texts, b""])
        nodes = _assign_lattice_nodes(text, np.fromiter(map(len, texts), np.int32) + 1)
        edges = chain.from_iterable(
            self._edges(text, chunk_start, nodes)
            for chunk_start in range(0, len(text), _INDEX_CHUNK_BYTES)
        )
        relax = self._relax_by_merges if self.model.is_bpe else self._relax_by_score
        backpointers = array("i", [_NO_PIECE]) * len(nodes)
        relax(edges, backpointers)
        ids = self._backtrack(text, np.asarray(backpointers)[nodes].data)
        is_boundary = ids == _NO_PIECE
        offsets = np.r_[0, np.flatnonzero(is_boundary) - np.arange(len(texts))]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids[~is_boundary])

    def _edges(self, text: bytes, chunk_start: int, nodes: np.ndarray) -> Edges:
        """Return the edges that end in the given chunk, sorted by end and then start position."""
        window_start = max(chunk_start - self.width, 0)
        suffix_array, suffixes = _build_suffix_array(
            text[window_start : chunk_start + _INDEX_CHUNK_BYTES], self.width
        )
        first_ranks = np.searchsorted(suffixes, self.lowest)
        counts = np.searchsorted(suffixes, self.highest) - first_ranks
        ranks = np.arange(counts.sum()) + np.repeat(
            first_ranks - (counts.cumsum() - counts), counts
        )
        starts = window_start + suffix_array[ranks]
        ends = starts + np.repeat(self.lengths, counts)
        edge_indices = np.flatnonzero((ends > chunk_start) & (nodes[ends] == ends))
        order = edge_indices[
            np.argsort(ends[edge_indices] * self.width + starts[edge_indices])
        ]
        ids = np.repeat(self.ids, counts)
        return zip(
            nodes[starts[order]].data, ends[order].data, ids[order].data, strict=True
        )

    def _relax_by_score(self, edges: Edges, backpointers: array) -> None:
        best_scores = array("d", [0]) * len(backpointers)
        piece_scores = self.model.scores
        for start, end, piece_id in edges:
            score = best_scores[start] + piece_scores[piece_id]
            if backpointers[end] == _NO_PIECE or score > best_scores[end]:
                backpointers[end], best_scores[end] = piece_id, score

    def _relax_by_merges(self, edges: Edges, backpointers: array) -> None:
        is_valid_pair = self.may_follow
        for start, end, piece_id in edges:
            if backpointers[end] == _NO_PIECE and is_valid_pair(
                backpointers[start], piece_id
            ):
                backpointers[end] = piece_id

    def _backtrack(self, text: bytes, backpointers: Sequence[int]) -> np.ndarray:
        """Return the token ids on the selected path, with `_NO_PIECE` at each text boundary."""
        surfaces = self.model.surfaces
        byte_ids = self.model.byte_ids.copy()
        byte_ids[_BOUNDARY[0]] = _NO_PIECE
        ids, end = array("i"), len(text)
        while end:
            if (piece_id := backpointers[end]) == _NO_PIECE:
                end -= 1
                ids.append(byte_ids[text[end]])
            else:
                end -= len(surfaces[piece_id])
                ids.append(piece_id)
        return np.asarray(ids)[::-1]


def _make_adjacency_check(model: PieceModel) -> Callable[[int, int], bool]:
    """Return a predicate that checks BPE builds two adjacent pieces with no cross-boundary merge."""

    def get_score(text: bytes) -> float:
        piece_id = model.pieces.get(text)
        return -math.inf if piece_id is None else model.scores[piece_id]

    @cache
    def get_merge_steps(piece_id: int) -> list[tuple[bytes, bytes, float]]:
        """Return (first symbol, last symbol, next merge score) for each BPE step of a piece.

        The list is empty if BPE cannot produce the piece. Ties go to the leftmost merge.
        """
        symbols = [
            character.encode() for character in model.surfaces[piece_id].decode()
        ]
        steps = []
        while True:
            scores = [get_score(left + right) for left, right in pairwise(symbols)]
            best_score = max(scores, default=-math.inf)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == -math.inf:
                return steps if len(symbols) == 1 else []
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    @lru_cache(maxsize=_PAIR_CACHE_SIZE)
    def is_valid_pair(left_id: int, right_id: int) -> bool:
        right_steps = get_merge_steps(right_id)
        if left_id == _NO_PIECE or not right_steps:
            return bool(right_steps)
        left_steps, i, j = get_merge_steps(left_id), 0, 0
        while True:
            _, left_symbol, left_score = left_steps[i]
            right_symbol, _, right_score = right_steps[j]
            boundary_score = get_score(left_symbol + right_symbol)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    return is_valid_pair


def _build_suffix_array(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the first `width` bytes of each suffix, in sorted order.

    No piece exceeds `width`, so later bytes are not compared. Presorting on the first eight bytes
    as integers reduces the cost of the string sort.
    """
    windows = sliding_window_view(
        np.frombuffer(text + _BOUNDARY * width, np.uint8), width
    )
    prefix_order = np.argsort(
        np.ascontiguousarray(windows[:, :8]).view(">u8").ravel().astype(np.uint64)
    )
    suffixes = windows[prefix_order].view(f"S{width}").ravel()
    order = np.argsort(suffixes, kind="stable")
    return prefix_order[order], suffixes[order]


def _assign_lattice_nodes(text: bytes, sizes: np.ndarray) -> np.ndarray:
    """Map each position to its lattice node: the earliest position with the same text prefix.

    `sizes` holds the length of each concatenated text, including its separator. Each text is
    compared only with the previous one.
    """
    data = np.frombuffer(text, np.uint8)
    nodes = np.arange(len(data) + 1, dtype=np.int32)
    prev_text_positions = nodes[:-1] - np.repeat(
        np.r_[0, sizes][:-1].astype(np.int32), sizes
    )
    mismatches = np.r_[0, np.cumsum(data != data[prev_text_positions], dtype=np.int32)]
    in_shared_prefix = mismatches[:-1] == np.repeat(
        mismatches[sizes.cumsum() - sizes], sizes
    )
    nodes[:-1][in_shared_prefix] = prev_text_positions[in_shared_prefix]
    while not np.array_equal(nodes, ancestors := nodes[nodes]):
        nodes = ancestors
    return nodes
