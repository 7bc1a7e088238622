"""Compile BPE merges into a deterministic automaton (DFA) that accepts only correct tokenizations.

Arcs are labelled with tokens. Construction starts from one state with a self-loop for every byte,
and each merge adds a gadget (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA", 2024). Each word matches exactly one path from the start state, and that path is its encoding.

All arcs with the same label share a target state, so the transition table only records which arcs
exist: one bit per state and equivalence class of tokens that no merge has distinguished.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattline.errors import InvalidInputError
from wattline.llm import ragged

START_STATE = 0
_NO_TOKEN = -1

# Below this many unfinished words, a vectorized step costs more than a scalar step for each word.
_SMALL_BATCH_WORDS = 32


@dataclass(frozen=True)
class _Trie:
    """Double-array trie of labels. A child is at `base[node] + byte` if its `parent` is `node`."""

    base: np.ndarray
    parent: np.ndarray
    longest: np.ndarray

    def longest_labels(self, data: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the longest token starting at each position without crossing a word boundary."""
        matches = np.empty(len(data), np.int32)
        starts = np.arange(len(data), dtype=np.int32)
        nodes, depth = np.zeros_like(starts), 0
        while len(starts):
            children = self.base.take(nodes) + data.take(starts + depth)
            has_child = self.parent.take(children) == nodes
            matches[starts] = self.longest.take(np.where(has_child, children, nodes))
            depth += 1
            active = np.flatnonzero(has_child & ~is_start.take(starts + depth))
            starts = starts.take(active)
            nodes = children.take(active)
        return matches


@dataclass(frozen=True)
class MergeAutomaton:
    """Lookup tables of a compiled automaton. Token-indexed tables end with a `_NO_TOKEN` entry.

    `missing` has a bitset per state, with the `column` bit set for each token that has no arc from
    that state. `shorter` maps each token to the longest token that is a proper prefix of it.
    """

    lengths: np.ndarray
    target: np.ndarray
    column: np.ndarray
    shorter: np.ndarray
    missing: np.ndarray
    trie: _Trie

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an outgoing arc for the corresponding token."""
        columns = self.column[tokens]
        return self.missing[states, columns >> 3] >> (columns & 7) & 1 == 0

    def paths(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids along the unique path that matches each non-empty word.

        Tries the longest matching arc first and backtracks at dead ends. Each prefix also has a
        unique path, so no position is entered twice and the search runs in linear time.
        """
        offsets, data = ragged.flatten_bytes(words)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        # Per position: the next candidate token, the outgoing arc and the incoming arc.
        candidates = self.trie.longest_labels(np.frombuffer(data, np.uint8), is_start)
        outgoing, incoming = np.full((2, len(data)), _NO_TOKEN, np.int32)

        pos, ends = offsets[:-1], offsets[1:]
        while len(pos) > _SMALL_BATCH_WORDS:
            token, prev = candidates[pos], incoming[pos]
            candidates[pos] = self.shorter[token]
            outgoing[pos] = accepted = np.where(
                self.has_arc(self.target[prev], token), token, _NO_TOKEN
            )
            pos = pos + np.where(
                token == _NO_TOKEN, -self.lengths[prev], self.lengths[accepted]
            )
            active = np.flatnonzero(pos < ends)
            pos = pos[active]
            ends = ends[active]
            accepted = accepted[active]
            incoming[pos] = np.where(accepted == _NO_TOKEN, incoming[pos], accepted)
        for word_pos, end in zip(pos.tolist(), ends.tolist(), strict=True):
            self._walk_on(
                word_pos, end, *map(memoryview, (candidates, outgoing, incoming))
            )

        starts = np.flatnonzero(outgoing != _NO_TOKEN)
        return pa.ListArray.from_arrays(starts.searchsorted(offsets), outgoing[starts])

    def _walk_on(
        self,
        pos: int,
        end: int,
        candidates: memoryview,
        outgoing: memoryview,
        incoming: memoryview,
    ) -> None:
        """Finish tokenizing one word with the scalar version of the loop in `paths`."""
        tables = self.lengths, self.target, self.column, self.shorter, self.missing
        lengths, target, column, shorter, missing = map(memoryview, tables)
        while pos < end:
            token, prev = candidates[pos], incoming[pos]
            candidates[pos], outgoing[pos] = shorter[token], token
            if token == _NO_TOKEN:
                pos -= lengths[prev]
            elif (
                not missing[target[prev], column[token] >> 3] >> (column[token] & 7) & 1
            ):
                pos += lengths[token]
                if pos < end:
                    incoming[pos] = token


def compile_merges(
    labels: Sequence[bytes], merges: Iterable[tuple[int, int]]
) -> MergeAutomaton:
    """Build the automaton from token `labels` and `merges` of token ids, highest priority first.

    A merge whose tokens can never be adjacent has no effect. A merge listed before the one that
    creates either of its tokens is rejected, since the merges could not be applied sequentially.
    """
    token_ids = {label: token for token, label in enumerate(labels)}
    builder = _AutomatonBuilder(
        token for token, label in enumerate(labels) if len(label) == 1
    )
    unresolved = set()
    for left, right in merges:
        if undefined := {part for part in (left, right) if part not in builder.target}:
            unresolved |= undefined
        elif builder.can_follow(left, right):
            builder.add_gadget(left, right, token_ids[labels[left] + labels[right]])
    if forward_refs := unresolved & builder.target.keys():
        raise InvalidInputError(
            f"{labels[min(forward_refs)]!r} is merged before it is made"
        )

    unusable_column = builder.add_unusable_class()
    trie, shorter = _build_trie({labels[token]: token for token in builder.target})

    def to_token_array(values: dict[int, int], default: int) -> np.ndarray:
        return np.array(
            [values.get(token, default) for token in range(len(labels) + 1)], np.int32
        )

    return MergeAutomaton(
        lengths=to_token_array(dict(enumerate(map(len, labels))), 0),
        target=to_token_array(builder.target, START_STATE),
        column=to_token_array(builder.column, unusable_column),
        shorter=to_token_array(shorter, _NO_TOKEN),
        missing=builder.table(),
        trie=trie,
    )


class _AutomatonBuilder:
    """Incremental automaton builder. Tokens share states and columns using copy-on-write."""

    def __init__(self, alphabet: Iterable[int]):
        self.target = dict.fromkeys(alphabet, START_STATE)
        self.column = dict.fromkeys(self.target, 0)
        self._state_users = Counter({START_STATE: len(self.target) + 1})
        self._column_users = Counter({0: len(self.target)})
        self._missing = np.zeros((1, 1), np.uint8)

    def can_follow(self, left: int, right: int) -> bool:
        byte, bit = divmod(self.column[right], 8)
        return not self._missing[self.target[left], byte] >> bit & 1

    def add_gadget(self, left: int, right: int, merged: int) -> None:
        """Replace each path `left`, `right` with a single arc `merged`.

        `left` is redirected to a copy of its target state without the arc `right`. Merges apply
        left to right, so if the two are the same token, `merged` cannot follow `left` either.
        """
        self.column[merged], self.target[merged] = self.column[left], self.target[right]
        self._column_users[self.column[merged]] += 1
        self._state_users[self.target[merged]] += 1
        state = self._own_state(left)
        for token in (right, merged) if left == right else (right,):
            byte, bit = divmod(self._own_column(token), 8)
            self._missing[state, byte] |= 1 << bit

    def add_unusable_class(self) -> int:
        """Add a column with no arc from any state, for tokens that no merge produces."""
        column = self._new(self._column_users)
        self._missing[:, column // 8] |= 1 << column % 8
        return column

    def table(self) -> np.ndarray:
        return self._missing[
            : len(self._state_users), : len(self._column_users) // 8 + 1
        ].copy()

    def _own_state(self, token: int) -> int:
        shared = self.target[token]
        if self._state_users[shared] > 1:
            self._state_users[shared] -= 1
            self.target[token] = new_state = self._new(self._state_users)
            self._missing[new_state] = self._missing[shared]
        return self.target[token]

    def _own_column(self, token: int) -> int:
        shared = self.column[token]
        if self._column_users[shared] > 1:
            self._column_users[shared] -= 1
            self.column[token] = new_col = self._new(self._column_users)
            states = self._missing[: len(self._state_users)]
            states[:, new_col // 8] |= (
                states[:, shared // 8] >> shared % 8 & 1
            ) << new_col % 8
        return self.column[token]

    def _new(self, ref_counts: Counter) -> int:
        """Allocate a new state or column and return its index, growing the table if needed."""
        index = len(ref_counts)
        ref_counts[index] = 1
        height, width = self._missing.shape
        if len(self._state_users) > height:
            self._missing = np.pad(self._missing, ((0, height), (0, 0)))
        if len(self._column_users) > 8 * width:
            self._missing = np.pad(self._missing, ((0, 0), (0, width)))
        return index


def _build_trie(token_ids: dict[bytes, int]) -> tuple[_Trie, dict[int, int]]:
    """Build the label trie and `shorter` mapping. Sorting visits prefixes before extensions."""
    next_bytes = defaultdict(set)
    for label in token_ids:
        for length, byte in enumerate(label):
            next_bytes[label[:length]].add(byte)

    # Pad both ends so that any base plus any byte stays in bounds.
    size = 2 * 256 + sum(max(edges) - min(edges) + 1 for edges in next_bytes.values())
    base = [0] * size
    parent = [-1] * size
    longest = [_NO_TOKEN] * size
    nodes, shorter, next_free = {b"": 0}, {}, 256
    for prefix, edges in sorted(next_bytes.items()):
        node = nodes[prefix]
        base[node], next_free = (
            next_free - min(edges),
            next_free + max(edges) - min(edges) + 1,
        )
        for byte in edges:
            label = prefix + bytes([byte])
            child = base[node] + byte
            nodes[label], parent[child] = child, node
            longest[child] = token_ids.get(label, longest[node])
            if label in token_ids:
                shorter[token_ids[label]] = longest[node]
    return _Trie(*np.array([base, parent, longest], np.int32)), shorter
