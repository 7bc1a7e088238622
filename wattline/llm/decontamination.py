"""Detect and remove benchmark contamination in training documents.

The hashes of the benchmark's word windows (n-grams) are broadcast and probed map-side, so the
lookup never shuffles the corpus. Every hash match is verified against the actual words.
A benchmark too large for one broadcast takes several scans. Only their matches are materialized,
and only the matching texts are joined to them for the final scan.
"""

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    sha2,
    struct,
    when,
)

from wattline.errors import InvalidInputError
from wattline.llm.bypass import split_by_keys
from wattline.llm.expressions import unique_column_name
from wattline.llm.texts import annotate, broadcast, refresh_char_counts, text_bytes
from wattline.sources.folders import materialize

WINDOW_WORDS = 10

# Maximum bytes of benchmark text per broadcast. The resulting index is about five times as large.
MAX_BROADCAST_BYTES = 32 << 20

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"
)
_MATCHES_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `hit_spans` to every row.

    Matching ignores ASCII case and the separators between words. A window is `window_words`
    consecutive words of an item in `benchmark` (`item_id`, `text`), or all the words of a shorter
    item. `n_hit` counts the document's words covered by any matching window, `item_ids` lists the
    matched items' ids as sorted strings, and `hit_spans` holds the runs of matched words as code
    point offsets from `start` (inclusive) to `end` (exclusive).

    Null document or item text has no words. Duplicate item ids are listed once, and an item with a
    null id is matched but not listed. Rows are evaluated independently, so null and duplicate
    document ids have no effect. A benchmark larger than `max_broadcast_bytes` is processed in
    several scans, with the same result. Empty input returns no rows.
    """
    spark = documents.sparkSession
    chunks = _chunk_benchmark(benchmark, max_broadcast_bytes)
    indexes = (broadcast(spark, WindowIndex(chunk, window_words)) for chunk in chunks)
    final_index = next(indexes)
    match_dfs = [
        materialize(_find_matches(documents, index), "contamination")
        for index in indexes
    ]
    return _scan_documents(_join_matches(documents, match_dfs), final_index)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows with no `find_contamination` matches, preserving the input columns."""
    annotated = find_contamination(_pack_columns(documents), benchmark, **options)
    return _unpack_columns(annotated.filter(col("n_hit") == 0))


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the spans matched by `find_contamination` from each text, keeping every row."""
    annotated = find_contamination(_pack_columns(documents), benchmark, **options)
    hit_input = when(col("n_hit") > 0, struct(text_bytes().alias("text"), "hit_spans"))
    cleaned = annotate(annotated, _remove_spans, "remainder string", hit_input)
    return refresh_char_counts(
        _unpack_columns(cleaned.withColumn("text", coalesce("remainder", "text")))
    )


class WindowIndex:
    """Index of benchmark windows: a hash table per window length, plus text to verify matches."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window_words: int):
        if window_words < 1:
            raise InvalidInputError("a window needs at least one word")
        self.item_ids = [item_id for item_id, _ in items]
        self.item_ends = np.zeros(len(items), np.int64)
        self.text = bytearray()
        hashes = defaultdict(list)
        offsets = defaultdict(list)
        for i, (_, item_text) in enumerate(items):
            words = _split_normalized_words(item_text)
            if words:
                *_, (length, window_hashes) = _iter_window_hashes(words, window_words)
                sizes = [len(word) + 1 for word in words[: len(window_hashes) - 1]]
                hashes[length].append(window_hashes)
                offsets[length].append(
                    np.cumsum([len(self.text), *sizes], dtype=np.uint32)
                )
                self.text += _join_words(words)
            self.item_ends[i] = len(self.text)
        self.tables = {
            length: _HashTable(
                np.concatenate(hashes[length]), np.concatenate(offsets[length])
            )
            for length in hashes
        }

    def search(self, words: list[bytes]) -> tuple[np.ndarray, set[str | None]]:
        """Return a mask of the `words` covered by a matching window, and the matched item ids."""
        is_hit = np.zeros(len(words), bool)
        verified: dict[bytes, list[int]] = {}
        for length, hashes in _iter_window_hashes(words, max(self.tables, default=0)):
            table = self.tables.get(length)
            for start in table.find(hashes) if table else ():
                window = _join_words(words[start : start + length])
                if window not in verified:
                    offsets = table.places_of(hashes[start])
                    verified[window] = [
                        pos for pos in offsets if self.text.startswith(window, pos)
                    ]
                if verified[window]:
                    is_hit[start : start + length] = True
        hit_offsets = [pos for offsets in verified.values() for pos in offsets]
        return is_hit, {
            self.item_ids[i] for i in self.item_ends.searchsorted(hit_offsets, "right")
        }


class _HashTable:
    """Sorted hashes and their text offsets, with a bitmap prefilter that rejects most misses."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.places = offsets[order]
        slot_bits = max(len(hashes).bit_length() + 3, 18)
        self.shift = np.uint64(64 - slot_bits)
        self.is_taken = np.zeros(1 << slot_bits, bool)
        self.is_taken[hashes >> self.shift] = True

    def find(self, hashes: np.ndarray) -> list[int]:
        """Return the indices of the `hashes` that are present in the table."""
        candidates = np.flatnonzero(self.is_taken[hashes >> self.shift])
        nearest = self.hashes.take(
            self.hashes.searchsorted(hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]].tolist()

    def places_of(self, hash_value: np.uint64) -> list[int]:
        start, end = (
            self.hashes.searchsorted(hash_value, side) for side in ("left", "right")
        )
        return self.places[start:end].tolist()


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_words(words: list[bytes]) -> bytes:
    return b" ".join(words) + b" "


def _iter_window_hashes(
    words: list[bytes], max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length that fits, up to `max_length`, with its hashes by start position."""
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    hashes = np.ones(len(words) + 1, np.uint64)
    for length in range(1, min(max_length, len(words)) + 1):
        hashes = (hashes[:-1] + word_hashes[length - 1 :]) * _HASH_MULTIPLIER
        yield length, hashes


def _chunk_benchmark(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield at least one chunk of items. Only a single-item chunk can exceed `max_bytes`."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes()).distinct()
    chunk, chunk_size = [], 0
    for item_id, text in items.toLocalIterator():
        item_size = len(text) + len(item_id or "")
        if chunk and chunk_size + item_size > max_bytes:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_size += item_size
    yield chunk


def _scan_documents(df: DataFrame, index: Broadcast) -> DataFrame:
    scan_input = struct(text_bytes().alias("text"), "item_ids", "hit_spans")
    return annotate(df, partial(_scan, index), _MATCHES_SCHEMA, scan_input)


def _find_matches(documents: DataFrame, index: Broadcast) -> DataFrame:
    """Return the matches for one index: a row per distinct matching text, keyed by `digest`."""
    matched = _scan_documents(
        _add_empty_matches(documents.select("text")), index
    ).filter("n_hit > 0")
    digests = matched.select(
        sha2(text_bytes(), 256).alias("digest"), "item_ids", "hit_spans"
    )
    return digests.dropDuplicates(["digest"])


def _add_empty_matches(documents: DataFrame) -> DataFrame:
    empty = {
        "item_ids": array().cast("array<string>"),
        "hit_spans": array().cast(_SPANS_TYPE),
    }
    return documents.withColumns(empty)


def _join_matches(documents: DataFrame, match_dfs: Sequence[DataFrame]) -> DataFrame:
    """Join the `item_ids` and `hit_spans` from earlier scans to each row by text digest.

    Matches are materialized before the join so AQE can handle skew from heavily duplicated texts.
    """
    df = _add_empty_matches(documents)
    if not match_dfs:
        return df
    join_key = unique_column_name(df, "digest")
    matches_col = unique_column_name(df, "found")
    fields = ("item_ids", "hit_spans")
    digest = sha2(text_bytes(), 256)
    merged = struct(*(flatten(collect_list(name)).alias(name) for name in fields))
    matches = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("digest")
        .agg(merged)
        .toDF(join_key, matches_col)
    )
    matches = materialize(matches, "contaminated-texts")
    candidates, bypassed = split_by_keys(df, digest, matches.select(join_key))
    joined = candidates.withColumn(join_key, digest).join(
        matches.hint("merge"), join_key, "left"
    )
    updates = {name: coalesce(col(matches_col)[name], name) for name in fields}
    return joined.withColumns(updates).drop(join_key, matches_col).union(bypassed)


def _scan(index: Broadcast, row: dict[str, Any]) -> tuple:
    """Search one index and merge the result with the row's existing matches."""
    is_hit, item_ids = index.value.search(_split_normalized_words(row["text"]))
    for span in row["hit_spans"]:
        is_hit[span["first_word"] : span["first_word"] + span["n_words"]] = True
    n_hit = int(is_hit.sum())
    spans = _compute_hit_spans(row["text"].decode(), is_hit) if n_hit else []
    return len(is_hit), n_hit, sorted(item_ids.union(row["item_ids"]) - {None}), spans


def _compute_hit_spans(
    text: str, is_hit: np.ndarray
) -> list[tuple[int, int, int, int]]:
    offsets = [match.span() for match in _WORD_PATTERN.finditer(text)]
    runs = (
        np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return [
        (offsets[start][0], offsets[end - 1][1], start, end - start)
        for start, end in runs
    ]


def _remove_spans(row: dict[str, Any] | None) -> tuple[str | None]:
    if row is None:
        return (None,)
    text = row["text"].decode()
    spans = row["hit_spans"]
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return ("".join(text[start:end] for start, end in zip(starts, ends, strict=True)),)


def _pack_columns(documents: DataFrame) -> DataFrame:
    """Nest the non-text columns in a struct so the match columns cannot overwrite them."""
    return documents.select("text", struct("*").withField("text", lit("")).alias("row"))


def _unpack_columns(df: DataFrame) -> DataFrame:
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
