"""Tests that peak memory for very long texts stays within a small multiple of the input size."""

import tracemalloc

import numpy as np
import pytest

from tests.llm.corpus import generate_text
from wattline.llm import host_quality, simhash, texts


def test_chunked_split_matches_builtin_split(monkeypatch):
    monkeypatch.setattr(texts, "_SPLIT_BYTES", 7)
    text = f" {generate_text(0, 300)}\v\f\r\n\x1c\x85{'x' * 30}\t".encode()
    assert list(texts.iter_words(text)) == text.split()


@pytest.mark.parametrize("compute", [simhash.fingerprint, host_quality.measure])
def test_peak_memory_is_below_ten_times_input_size(compute):
    text = generate_text(0, 200_000).encode() * 2
    tracemalloc.start()
    try:
        compute(text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 10 * len(text)


def test_window_hash_collisions_are_not_counted_as_repeats():
    words = np.array(
        [*range(8), *range(7, -1, -1), 9, *range(8), *range(20, 30)], np.uint32
    )
    assert (
        host_quality._count_repeated_words(words, weights=np.ones(8, np.uint64)) == 16
    )
