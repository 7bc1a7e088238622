"""Test that the key filter has no false negatives and iterative jobs keep minimal checkpoints."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_text,
    collect_row_counts,
    get_shuffled_columns,
    table,
    add_passthrough_columns,
)
from tests.plans import get_plan_operators
from wattline.llm.bypass import split_by_keys
from wattline.llm.components import connected_components
from wattline.llm.decontamination import find_contamination
from wattline.sources.folders import get_checkpoint_folder


def scratch(spark, pattern: str) -> set[Path]:
    return set(
        Path(get_checkpoint_folder(spark).path.removeprefix("file:")).glob(pattern)
    )


@pytest.mark.parametrize(
    ("n_keys", "n_blocks", "most_false_hits"),
    [(0, 4096, 0), (5000, 4096, 5), (5000, 1, 3200), (20_000, 1, 20_000)],
    ids=["empty", "roomy", "crowded", "full"],
)
def test_split_has_no_false_negatives_and_emits_each_row_once(
    spark, n_keys, n_blocks, most_false_hits
):
    splits = split_by_keys(
        spark.range(40_000), col("id"), spark.range(n_keys), n_blocks
    )
    candidate_ids, bypassed_ids = (df.toArrow()["id"].to_pylist() for df in splits)
    assert sorted(candidate_ids + bypassed_ids) == list(range(40_000))
    assert (
        set(range(n_keys)) <= set(candidate_ids)
        and len(candidate_ids) <= n_keys + most_false_hits
    )


def test_handles_null_and_duplicate_keys_without_python_udfs_or_text_shuffle(spark):
    matching_rows = [(None, "a"), (1, None), (1, None)]
    input_df = add_passthrough_columns(
        documents(spark, [*matching_rows, (2, "")]), "block", "bitmap", "bit", "key"
    )
    keys_df = table(spark, [(None,), (1,), (1,)], "doc_id bigint")
    candidates_df, bypassed_df = split_by_keys(input_df, col("doc_id"), keys_df)
    assert collect_row_counts(candidates_df, "doc_id", "text") == Counter(matching_rows)
    assert collect_row_counts(bypassed_df, "doc_id", "text") == Counter([(2, "")])
    assert_columns_preserved(bypassed_df, input_df, "block", "bitmap", "bit", "key")
    assert ["text#" in columns for columns in get_shuffled_columns(bypassed_df)] == [
        False
    ]
    assert not [
        name
        for name in get_plan_operators(candidates_df)
        if "Python" in name or "Arrow" in name
    ]


def test_multi_pass_benchmark_scan_matches_single_pass_without_checkpointing_text(
    spark,
):
    items = [(str(index), generate_text(1000 + index, 15)) for index in range(4)]
    texts = [
        " ".join(
            [
                generate_text(i, 30),
                *(text for n, (_, text) in enumerate(items) if i >> n & 1),
            ]
        )
        for i in range(16)
    ]
    input_df = add_passthrough_columns(
        documents(spark, enumerate([*texts, *texts, None])), "digest", "found"
    )
    benchmark_df = table(spark, items, "item_id string, text string")
    existing_files = scratch(spark, "*/*.parquet")
    multi_pass_result = collect_by_id(
        find_contamination(input_df, benchmark_df, max_broadcast_bytes=1)
    )
    assert multi_pass_result == collect_by_id(
        find_contamination(input_df, benchmark_df)
    )
    assert multi_pass_result[15]["item_ids"] == ["0", "1", "2", "3"]
    new_files = scratch(spark, "*/*.parquet") - existing_files
    assert new_files and not any(
        "text" in pq.read_schema(file).names for file in new_files
    )


def test_connected_components_keeps_only_last_checkpoint(spark, session_option):
    session_option("spark.sql.adaptive.enabled", False)
    existing_checkpoints = scratch(spark, "components-*")
    chain_df = spark.range(1, 40).select(
        col("id").alias("node"), (col("id") - 1).alias("parent")
    )
    assert collect_row_counts(connected_components(chain_df), "root") == {(0,): 39}
    assert len(scratch(spark, "components-*") - existing_checkpoints) == 1
