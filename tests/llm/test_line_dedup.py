"""Tests that line deduplication keeps only the first occurrence of each three-line window."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    documents,
    collect_row_counts,
    stored,
    add_passthrough_columns,
)
from wattline.llm import queries, queries_sql
from wattline.llm.line_dedup import deduplicate_lines, remove_repeated_lines


def reference_dedup(texts: list[str], size: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - size + 1):
            window_indices = nonblank_indices[start : start + size]
            window = tuple(lines[i].strip() for i in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def test_query_matches_sql(sample):
    corpus = stored(sample.path, "documents")
    expected = run_sql(queries_sql.DEDUPLICATED_LINES, sample.path, documents=corpus)
    assert any(expected["n_removed_lines"].to_pylist())
    assert_same_rows(sample.result(queries.deduplicated_lines), expected)


@pytest.mark.parametrize("size", [1, 3])
def test_random_lines_match_reference(spark, size):
    rng = random.Random(size)
    lines = ["a", "b", "ab", "c", " c\r", "é", "f", "g", "h", "i", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(300)]
    input_df = documents(spark, list(enumerate(texts))[::-1])
    result = collect_by_id(remove_repeated_lines(input_df, size))
    assert [result[i]["text"] for i in range(len(texts))] == reference_dedup(
        texts, size
    )


def test_overlapping_and_adjacent_windows_merge_into_ranges(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\ny\nz"),
        (3, "a\nb\nc\nd\nx\ny\nz\nown\nb\nc\nd\na\nb"),
    ]
    input_df = add_passthrough_columns(
        documents(spark, rows), "n_lines", "removed_lines"
    )
    last_row = collect_by_id(remove_repeated_lines(input_df))[3]
    assert last_row["removed_lines"] == [
        {"start": 0, "end": 7},
        {"start": 8, "end": 11},
    ]
    assert (last_row["text"], last_row["n_lines"], last_row["n_removed_lines"]) == (
        "own\na\nb",
        13,
        10,
    )


def test_handles_long_text_and_skewed_window(spark):
    long_text = "\n".join(f"own {i}\nsame\nold\nfooter" for i in range(25_000))
    texts = [long_text, *(f"page {i}\nsame\nold\nfooter" for i in range(3000))]
    result = collect_by_id(remove_repeated_lines(documents(spark, enumerate(texts))))
    assert [result[i]["text"] for i in range(len(texts))] == reference_dedup(texts, 3)


def test_filter_drops_emptied_documents_and_preserves_edge_cases(spark):
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS), (20, "a\nb\nc"), (20, "a\nb\nc")]
    rows = [*unchanged_rows, (21, "a\nb\nc\n"), (None, "a\nb\nc\nown")]
    input_df = add_passthrough_columns(
        documents(spark, rows), "ranges", "document", "n_lines", "salt"
    )
    input_df = input_df.withColumn("n_chars", length("text").cast("long"))
    result = deduplicate_lines(input_df)
    assert collect_row_counts(result, "doc_id", "text") == Counter(
        [*unchanged_rows, (None, "own")]
    )
    assert result.filter("NOT n_chars <=> length(text)").isEmpty()
    assert_columns_preserved(result, input_df, "ranges", "document", "n_lines", "salt")


def test_empty_table(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
