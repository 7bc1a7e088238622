"""Tests that periodic run detection matches a brute-force search over all lags and positions."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    collect_row_counts,
    sha256,
    stored,
    add_passthrough_columns,
)
from tests.plans import get_plan_operators
from wattline.errors import InvalidInputError
from wattline.llm import periodic_runs, queries, ragged, run_search


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list, min_length: int = 12, min_repeats: int = 2
) -> list[tuple]:
    """Return (start, length, period) for every run, sorted by start and period."""
    word_ids = {word: i for i, word in enumerate(words)}
    values = np.array([word_ids[word] for word in words])
    periods = {}
    for lag in range(1, len(words) // 2 + 1):
        mismatches = np.flatnonzero(np.r_[True, values[lag:] != values[:-lag], True])
        lengths = np.diff(mismatches) - 1 + lag
        for index in np.flatnonzero(lengths >= max(min_length, min_repeats * lag)):
            periods.setdefault((int(mismatches[index]), int(lengths[index])), lag)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_digests(words: list[str]) -> tuple:
    runs = reference_runs(words)
    removed_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = max(runs, key=lambda run: run[1], default=None)
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4),
        sha256(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        sha256(
            " ".join(word for i, word in enumerate(words) if i not in removed_indices)
        ),
    )


def search_runs(sequences: list[list[int]], *limits: int) -> list[tuple]:
    words = np.array([word for sequence in sequences for word in sequence], np.int32)
    runs = run_search.find_runs(
        words, ragged.sizes_to_offsets(list(map(len, sequences))), *limits
    )
    return [(start, length, period) for start, period, length in runs.tolist()]


def generate_nested_repeats(rng: random.Random, depth: int = 3) -> list[int]:
    if depth == 0:
        return rng.choices(range(rng.choice([2, 3, 50])), k=rng.randrange(4))
    unit = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, depth - 1
    )
    return (unit * 4)[: rng.randint(0, 4 * len(unit))] + generate_nested_repeats(rng, 0)


def test_query_matches_reference_without_shuffle(spark, sample):
    result = queries.periodic_run_digests(
        queries.read_table(spark, sample.path, "documents")
    )
    assert "Exchange" not in get_plan_operators(result)
    rows_by_id = collect_by_id(stored(sample.path, "documents"))
    expected = [
        (doc_id, *reference_digests(split_words(row["text"])))
        for doc_id, row in rows_by_id.items()
    ]
    assert collect_row_counts(result) == Counter(expected)


@pytest.mark.parametrize("limits", [(12, 2), (1, 2), (5, 3)])
def test_nested_and_overlapping_runs_in_adjacent_texts(limits, monkeypatch):
    monkeypatch.setattr(run_search, "_PROBES_AT_ONCE", 5000)
    rng = random.Random(0)
    sequences = [
        sequence
        for _ in range(600)
        for sequence in [generate_nested_repeats(rng)] * rng.randint(1, 2)
    ]
    offsets = ragged.sizes_to_offsets(list(map(len, sequences))).tolist()
    assert search_runs(sequences, *limits) == [
        (offset + start, length, period)
        for offset, sequence in zip(offsets, sequences)
        for start, length, period in reference_runs(sequence, *limits)
    ]


def test_pathological_sequences_match_reference():
    fibonacci, previous = [0], [1]
    while len(fibonacci) < 4000:
        fibonacci, previous = fibonacci + previous, fibonacci
    thue_morse = [number.bit_count() % 2 for number in range(4096)]
    chain = [0, 1] * 20 + [number for i in range(1500) for number in (i + 1, i)]
    for words in (
        fibonacci,
        thue_morse,
        chain,
        ([0] * 700 + [1]) * 3,
        [0] * 12,
        [0] * 11,
    ):
        assert search_runs([words], 12, 2) == reference_runs(words)


def test_splitting_on_rare_words_isolates_periodic_segment():
    run = [1, 2, 3] * 5
    rare_words = list(range(10, 30))
    words = np.array(
        [*rare_words, 99, *rare_words[:10], *run, *rare_words[10:]], np.int32
    )
    starts, sizes = run_search.find_candidate_segments(
        words, np.array([0, len(words)]), 12, 2
    )
    assert (starts.tolist(), sizes.tolist()) == ([31], [15])


def test_handles_edge_cases_ties_and_duplicate_rows(spark):
    tied_runs_text = "a b " * 6 + "x " + "c\td\x0be\n" * 4
    texts = [
        *EDGE_CASE_TEXTS,
        tied_runs_text,
        tied_runs_text,
        " \n" + "é\xa0é " * 12,
        "Go go " * 5 + "Go Go",
        "x " * 11,
    ]
    rows = [(None if i % 2 else 7, text) for i, text in enumerate(texts)]
    input_df = add_passthrough_columns(
        documents(spark, rows), "runs", "collapsed", "found", "start"
    )
    expected = [
        (doc_id, *reference_digests(split_words(text))) for doc_id, text in rows
    ]
    assert collect_row_counts(
        queries.periodic_run_digests(input_df.coalesce(1))
    ) == Counter(expected)
    assert collect_row_counts(
        queries.periodic_run_digests(input_df.repartition(20))
    ) == Counter(expected)


def test_very_long_texts_and_periods(spark):
    passage = " ".join(map(str, range(150_000)))
    texts = [
        "ha " * 300_000,
        f"once {passage} {passage} 0 1 end",
        ("ha " * 60_000 + "ho ") * 2,
    ]
    result = collect_by_id(periodic_runs.find_runs(documents(spark, enumerate(texts))))
    assert [[tuple(run.values()) for run in result[i]["runs"]] for i in range(3)] == [
        [(0, 300_000, 1)],
        [(1, 300_002, 150_000)],
        [(0, 60_000, 1), (0, 120_002, 60_001), (60_001, 60_000, 1)],
    ]
    assert [result[i]["collapsed"] for i in range(3)] == [
        "ha",
        f"once {passage} end",
        "ha ho",
    ]


def test_collapse_runs_preserves_clean_texts_and_other_columns(spark):
    clean_texts = [None, "", generate_text(0, 200)]
    rows = list(enumerate([*clean_texts, "Buy\n" + "it now " * 9 + "please"]))
    input_df = add_passthrough_columns(documents(spark, rows), "runs", "collapsed")
    result = periodic_runs.collapse_runs(input_df)
    assert_columns_preserved(result, input_df, "runs", "collapsed")
    assert collect_row_counts(result, "doc_id", "text") == Counter(
        enumerate([*clean_texts, "Buy it now please"])
    )


def test_collapse_runs_with_keep_layout_preserves_surrounding_whitespace(spark):
    rng = random.Random(0)
    separators = [" ", "\n", "\r\n\t", "  "]
    texts = [None, "", " \n", " a:\n\t" + "é b " * 9 + "\nc\n"]
    for _ in range(300):
        segments = (
            rng.choices("abé", k=rng.randint(1, 4)) * rng.randint(1, 8)
            for _ in range(3)
        )
        text = "".join(
            word + rng.choice(separators) for segment in segments for word in segment
        )
        texts.append(rng.choice([text, text.strip(), "\t" + text, ""]))
    input_df = documents(spark, enumerate(texts))
    runs_by_id = collect_by_id(periodic_runs.find_runs(input_df))
    collapsed_by_id = collect_by_id(
        periodic_runs.collapse_runs(input_df, keep_layout=True)
    )
    assert collapsed_by_id[3]["text"] == " a:\n\té b \nc\n"
    for doc_id, text in enumerate(texts):
        runs = (run.values() for run in runs_by_id[doc_id]["runs"])
        removed_indices = {
            start + i for start, length, period in runs for i in range(period, length)
        }
        tokens = enumerate(re.findall(r"\s*\S+|\s+", text or ""))
        expected = "".join(token for i, token in tokens if i not in removed_indices)
        assert collapsed_by_id[doc_id]["text"] == (text and expected)


def test_empty_table_and_invalid_limits(spark):
    assert queries.periodic_run_digests(documents(spark, [])).collect() == []
    with pytest.raises(InvalidInputError):
        periodic_runs.find_runs(documents(spark, []), min_repeats=1)
