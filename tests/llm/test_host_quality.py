"""Tests for quality rule counts and host blocking based on smoothed failure rates."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    generate_text,
    collect_row_counts,
    stored,
    table,
    add_passthrough_columns,
)
from wattline.llm import queries
from wattline.llm.host_quality import (
    BetaPrior,
    drop_rejected,
    fit_prior,
    evaluate_documents,
    measure,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
HOSTS_SCHEMA = "n bigint, n_failed bigint"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(WORD_PATTERN, text or "")
    line_counts = Counter(
        line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)
    )
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        i + k
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        line_counts.total() - len(line_counts),
        len(repeated_positions),
    )


def test_query_matches_reference_and_keeps_normal_hosts(sample):
    result = collect_by_id(sample.result(queries.quality_rules))
    rows = stored(sample.path, "documents").to_pylist()
    assert len(result) == len(rows)
    for row in rows:
        counts = reference_counts(row["text"])
        failed = counts[0] < 20 or 100 * counts[-1] > 30 * counts[0]
        assert tuple(result[row["doc_id"]].values())[1:8] == (
            *counts,
            failed,
            not failed,
        )


def test_counts_match_reference_for_edge_case_and_long_texts():
    passage = generate_text(0, 10)
    repetitive_texts = [
        f"{passage} {filler} {passage}" for filler in ("x", generate_text(1, 200_000))
    ]
    for text in [*EDGE_CASE_TEXTS[1:], "a " * 8, "a " * 9, *repetitive_texts]:
        assert measure(text.encode())[:5] == reference_counts(text)


def test_host_is_blocked_for_high_failure_rate_but_not_single_failure(spark):
    def make_pages(host: str | None, n_good: int, n_bad: int) -> list[tuple]:
        return [(1, generate_text(0, 40), host)] * n_good + [
            (None, generate_text(0, 40) + "#" * 9, host)
        ] * n_bad

    rows = [
        row
        for host in range(40)
        for row in make_pages(f"usual{host}", 19 - host % 3, 1 + host % 3)
    ]
    rows += (
        make_pages("spam", 5, 95)
        + make_pages("small", 0, 1)
        + make_pages("hot", 2000, 100)
    )
    rows += make_pages(None, 1, 50)
    input_df = add_passthrough_columns(
        table(spark, [*rows, (2, None, "hot")], DOCUMENTS_SCHEMA),
        "host",
        "kept",
        "salt",
    )
    verdicts = evaluate_documents(input_df).filter(
        "host IS NULL OR host NOT LIKE 'usual%'"
    )
    assert collect_row_counts(
        verdicts, "host", "host_blocked", "base_failed", "kept"
    ) == {
        ("spam", True, False, False): 100,
        ("small", False, False, True): 1,
        ("hot", False, False, True): 2100,
        ("hot", False, True, False): 1,
        (None, False, False, True): 51,
    }


def test_filter_distinguishes_rows_by_id_text_and_host(spark, either_plan):
    good_text = generate_text(0, 40)
    accepted_rows = [(1, good_text, "fine")] * 30 + [
        (None, good_text, None),
        (None, good_text, "fine"),
    ]
    rejected_rows = [(1, good_text, "spam"), (1, "short", "fine"), (None, None, None)]
    rejected_rows += [(2, "", "spam")] * 30
    passthrough_columns = ("document", "host", "kept")
    input_df = add_passthrough_columns(
        table(spark, accepted_rows + rejected_rows, DOCUMENTS_SCHEMA),
        *passthrough_columns,
    )
    result = drop_rejected(input_df)
    assert collect_row_counts(result, "doc_id", "text", "source") == Counter(
        accepted_rows
    )
    assert_columns_preserved(result, input_df, *passthrough_columns)


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    failures = rng.binomial(sizes, rng.beta(3, 17, len(sizes)))
    prior = fit_prior(
        table(spark, [*zip(sizes, failures), (10**9, 10**8)], HOSTS_SCHEMA)
    )
    assert (prior.failures, prior.passes) == pytest.approx((3, 17), rel=0.1)


@pytest.mark.parametrize(
    ("hosts", "prior"),
    [
        ([], (1, 1)),
        ([(4, 1)], (0.5, 1.5)),
        ([(1, 0), (1, 1)], (1, 1)),
        ([(5, 0), (9, 0)], (0, 2)),
    ],
)
def test_prior_is_weak_without_measurable_variance(spark, hosts, prior):
    assert fit_prior(table(spark, hosts, HOSTS_SCHEMA)) == BetaPrior(*prior)


def test_empty_table(spark):
    assert evaluate_documents(table(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
    assert drop_rejected(table(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
