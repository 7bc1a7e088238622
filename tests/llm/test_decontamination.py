"""Tests that benchmark passages are detected regardless of formatting, with no false positives."""

import random
import re
from collections import Counter

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    collect_row_counts,
    stored,
    table,
    add_passthrough_columns,
)
from tests.plans import get_plan_operators
from wattline.llm import decontamination, queries, queries_sql

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, "Short, É item"),
    (10, "lone"),
    (None, "no id"),
    (3, None),
    (4, "?!"),
]


def test_query_matches_sql_without_shuffle(spark, sample):
    tables = {name: stored(sample.path, name) for name in ("documents", "benchmark")}
    expected = run_sql(queries_sql.BENCHMARK_OVERLAP, sample.path, **tables)
    assert any(expected["contaminated"].to_pylist())
    result = queries.benchmark_overlap(spark, sample.path)
    assert "Exchange" not in get_plan_operators(result)
    assert_same_rows(result, expected)


def test_random_texts_match_brute_force_search(spark):
    rng = random.Random(0)
    alphabet = ["a", "A", "b", "é", "7", " ", " ", "-", "\n"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(300)]
    items = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(25)]

    def tokenize(text: str) -> list[str]:
        return re.findall("[abé7]+", text.lower())

    benchmark = table(spark, enumerate(items), BENCHMARK_SCHEMA)
    result = decontamination.find_contamination(
        documents(spark, enumerate(texts)), benchmark, 3
    )
    for row in result.collect():
        words, hit_positions, item_ids = tokenize(row.text), set(), set()
        for item_id, item in enumerate(map(tokenize, items)):
            size = min(3, len(item))
            windows = [item[i : i + size] for i in range(len(item) - size + 1) if size]
            for start in (
                i for i in range(len(words)) if words[i : i + size] in windows
            ):
                hit_positions |= set(range(start, start + size))
                item_ids.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )


@pytest.mark.parametrize("options", [{}, {"max_broadcast_bytes": 30}])
def test_window_and_item_edge_cases_with_single_or_multiple_scans(spark, options):
    cases = {
        "x ONE-two_three four\nfive six, seven eight nine ten! y": (12, 10, ["9"]),
        "one two three four five six seven eight nine": (9, 0, []),
        f"{QUESTION} short É item lone lonely": (17, 16, ["10", "9"]),
        "short é item": (3, 0, []),
        "no id no id": (4, 4, []),
        f"{generate_text(0, 200_000)} {QUESTION}": (200_012, 12, ["9"]),
        "": (0, 0, []),
        None: (0, 0, []),
    }
    input_df = add_passthrough_columns(
        documents(spark, enumerate(cases)), "n_hit", "item_ids", "hit_spans"
    )
    benchmark = table(spark, BENCHMARK_ITEMS * 2, BENCHMARK_SCHEMA)
    result = collect_by_id(
        decontamination.find_contamination(input_df, benchmark, **options)
    ).values()
    assert {
        r["text"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in result
    } == cases


def test_hash_collision_is_not_a_hit():
    # These two words have the same CRC-32.
    index = decontamination.WindowIndex([("1", b"plumless")], 10)
    is_hit, item_ids = index.search([b"buckeroo", b"plumless"])
    assert (is_hit.tolist(), item_ids) == ([False, True], {"1"})
    assert index.search([b"buckeroo"])[1] == set()


def test_removing_spans_or_documents_preserves_other_rows_and_columns(spark):
    contaminated_row = (
        None,
        f"\U0001f600 Before: {QUESTION.upper()}. And lone, after.",
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (1, "twice"), (1, "twice")]
    passthrough_columns = ("n_words", "row", "remainder", "hit_spans")
    input_df = add_passthrough_columns(
        documents(spark, [*clean_rows, contaminated_row, contaminated_row]),
        *passthrough_columns,
    )
    benchmark = table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)

    filtered_df = decontamination.drop_contaminated(input_df, benchmark)
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(clean_rows)
    assert get_plan_operators(filtered_df).count("ArrowEvalPython") == 1
    redacted_df = decontamination.remove_contaminated_spans(input_df, benchmark)
    redacted_rows = [(None, "\U0001f600 Before: . And , after.")] * 2
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(
        clean_rows + redacted_rows
    )
    for result in (filtered_df, redacted_df):
        assert_columns_preserved(result, input_df, *passthrough_columns)


def test_empty_tables(spark):
    corpus = documents(spark, [(1, QUESTION)])
    empty_benchmark = table(spark, [], BENCHMARK_SCHEMA)
    result = decontamination.find_contamination(corpus, empty_benchmark)
    assert collect_row_counts(result, "n_words", "n_hit") == {(12, 0): 1}
    assert decontamination.drop_contaminated(
        corpus.limit(0), table(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
