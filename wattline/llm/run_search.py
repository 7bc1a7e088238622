"""Find the maximal periodic runs in a batch of word id sequences.

In a run of at least k periods, every word occurs at least k times. A segment can therefore be split
at any rarer word, which may make other words rare in the subsegments. Two or three such passes
prune ordinary prose entirely, and only the remaining segments are scanned at each lag.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wattline.llm import ragged

_COUNT_BATCH_SIZE = _PROBES_AT_ONCE = 1 << 18
_DOUBLINGS_PER_LEVEL = 3

# Splitting is only an optimization. A sequence such as 1 2 1 3 2 4 3 loses just two words per pass,
# so counting is capped at this multiple of the batch size and pending segments are scanned as is.
_RECOUNTS = 64


def find_runs(
    words: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Return a (start, period, length) row for each run. Runs never cross `offsets`."""
    starts, sizes = find_candidate_segments(words, offsets, min_length, min_repeats)
    # Concatenate the candidate segments, ending each with a unique sentinel.
    source_indices = ragged.ranges(starts, sizes + 1)
    packed_offsets = ragged.sizes_to_offsets(sizes + 1)
    packed = np.append(words, np.int32(0))[source_indices]
    packed[packed_offsets[1:] - 1] = -1 - np.arange(len(sizes))

    block_index = _BlockIndex(packed)
    run_batches = [np.zeros((0, 3), np.int64)]
    for probes in _generate_probes(packed_offsets[:-1], sizes, min_length, min_repeats):
        run_batches.append(
            _keep_smallest_periods(_find_periodic_ranges(block_index, *probes))
        )
    runs = _keep_smallest_periods(np.concatenate(run_batches))
    runs[:, 0] = source_indices[runs[:, 0]]
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def find_candidate_segments(
    words: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split at rare words and return the starts and sizes of segments of at least `min_length`."""
    pending = [np.stack([offsets[:-1], np.diff(offsets)])]
    stable = []
    budget = _RECOUNTS * len(words)
    while pending:
        segments = pending.pop()
        segments = segments[:, segments[1] >= min_length]
        if not segments.size or budget <= 0:
            stable.append(segments)
            continue
        budget -= segments[1].sum()
        for start, end in ragged.chunk_ranges(segments[1], _COUNT_BATCH_SIZE):
            unchanged, subsegments = _split_at_rare_words(
                words, segments[:, start:end], min_repeats
            )
            stable.append(unchanged)
            pending.append(subsegments)
    return tuple(np.hstack(stable))


def _split_at_rare_words(
    words: np.ndarray, segments: np.ndarray, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and sizes of segments with no rare words and of the others' subsegments."""
    starts, sizes = segments
    positions = ragged.ranges(starts, sizes)
    offsets = ragged.sizes_to_offsets(sizes)
    segment_word_ids = _factorize_pairs(starts.repeat(sizes), words[positions])
    is_frequent = (np.bincount(segment_word_ids) >= min_repeats)[segment_word_ids]
    is_stable = np.logical_and.reduceat(is_frequent, offsets[:-1])

    is_frequent &= ~is_stable.repeat(sizes)
    continues = np.concatenate([[False], is_frequent[1:] & is_frequent[:-1], [False]])
    continues[offsets] = False
    first_pos = positions[is_frequent & ~continues[:-1]]
    last_pos = positions[is_frequent & ~continues[1:]]
    return segments[:, is_stable], np.stack([first_pos, last_pos + 1 - first_pos])


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode `(first, second)` pairs as dense integer ids."""
    pair_keys = first.astype(np.int64) << 32
    pair_keys += second
    return pa.array(pair_keys).dictionary_encode().indices.to_numpy()


def _generate_probes(
    starts: np.ndarray, sizes: np.ndarray, min_length: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of probe positions, lags and spacings for every lag of every segment.

    A run needs `spacing` consecutive words that match those one lag later, so probes that far apart
    cannot miss it. Covering all lags of n words takes O(n log n) probes.
    """
    n_lags = sizes // min_repeats
    lag_offsets = ragged.sizes_to_offsets(n_lags)
    for batch_start in range(0, lag_offsets[-1], _PROBES_AT_ONCE):
        flat_indices = np.arange(
            batch_start, min(batch_start + _PROBES_AT_ONCE, lag_offsets[-1])
        )
        segment_ids = lag_offsets.searchsorted(flat_indices, "right") - 1
        lags = flat_indices - lag_offsets[segment_ids] + 1
        spacings = np.maximum(min_length, min_repeats * lags) - lags
        counts = (sizes[segment_ids] - lags) // spacings
        for start, end in ragged.chunk_ranges(counts, _PROBES_AT_ONCE):
            lag_indices = np.arange(start, end).repeat(counts[start:end])
            offsets = ragged.ranges(1, counts[start:end]) * spacings[lag_indices] - 1
            yield starts[segment_ids[lag_indices]] + offsets, lags[
                lag_indices
            ], spacings[lag_indices]


class _BlockIndex:
    """An index of ids for all blocks of 1, 8, 64... words, for fast exact comparison of long ranges.

    Indexing wraps around, so the final sentinel also precedes the first word.
    """

    def __init__(self, words: np.ndarray):
        self.words, self.levels = words, [(1, words)]
        block_ids, size = words, 1
        while 2 * size << _DOUBLINGS_PER_LEVEL < len(words):
            for _ in range(_DOUBLINGS_PER_LEVEL):
                block_ids = _factorize_pairs(block_ids, np.roll(block_ids, -size))
                size = 2 * size
            if block_ids[-1] == len(block_ids) - 1:
                break
            self.levels.append((size, block_ids))

    def agreement(
        self,
        positions: np.ndarray,
        lags: np.ndarray,
        limits: np.ndarray,
        backwards: bool,
    ) -> np.ndarray:
        """Count the consecutive words from (or before) each position that match one lag later."""
        n_matched = np.zeros_like(positions)
        for size, block_ids in reversed(self.levels):
            active = np.arange(len(positions))
            while len(active := active[n_matched[active] + size <= limits[active]]):
                block_starts = positions[active] + (
                    -n_matched[active] - size if backwards else n_matched[active]
                )
                shifted_ids = block_ids.take(block_starts + lags[active], mode="wrap")
                active = active[
                    block_ids.take(block_starts, mode="wrap") == shifted_ids
                ]
                n_matched[active] += size
        return n_matched


def _find_periodic_ranges(
    block_index: _BlockIndex,
    positions: np.ndarray,
    lags: np.ndarray,
    spacings: np.ndarray,
) -> np.ndarray:
    """Return (start, lag, length) for each long enough periodic range, using its first probe."""
    probes = np.stack([positions, lags, spacings])
    probes = probes[
        :, block_index.words[positions] == block_index.words[positions + lags]
    ]
    n_before = block_index.agreement(*probes, backwards=True)
    is_first = n_before < probes[2]
    (positions, lags, spacings), n_before = probes[:, is_first], n_before[is_first]
    n_remaining = len(block_index.words) - positions - lags
    n_matched = n_before + block_index.agreement(
        positions, lags, n_remaining, backwards=False
    )
    return np.column_stack([positions - n_before, lags, n_matched + lags])[
        n_matched >= spacings
    ]


def _keep_smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate by start and length, since a run also matches at multiples of its period."""
    starts, lags, lengths = runs.T
    runs = runs[np.lexsort((lags, lengths, starts))]
    return runs[np.diff(runs[:, ::2], axis=0, prepend=-1).any(axis=1)]
