"""Tests that tables that grow with the corpus are never broadcast, regardless of planner size estimates."""

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text, table
from tests.plans import get_plan_operators
from wattline.llm import components, simhash


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Record the plan operators of every DataFrame materialized during the search."""
    operators, materialize = [], simhash.materialize

    def materialize_spy(df, *args):
        operators.extend(get_plan_operators(df))
        return materialize(df, *args)

    for module in (simhash, components):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return operators


def near_copies(spark):
    return documents(
        spark, [(doc_id, generate_text(doc_id % 5, 200)) for doc_id in range(20)]
    )


def test_drop_near_duplicates_does_not_broadcast_probes(spark, stored_plans):
    deduplicated_df = simhash.drop_near_duplicates(near_copies(spark))
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(5))
    assert "SortMergeJoin" in stored_plans and "BroadcastExchange" not in stored_plans


def test_oversized_bucket_search_does_not_broadcast(spark):
    fingerprints = table(
        spark, [(fingerprint,) for fingerprint in range(40)], "fingerprint bigint"
    )
    assert "BroadcastExchange" not in get_plan_operators(
        simhash.link_fingerprints(fingerprints, 3, 8)
    )


def test_group_near_duplicates_does_not_broadcast(spark):
    assert "BroadcastExchange" not in get_plan_operators(
        simhash.group_near_duplicates(near_copies(spark))
    )


def test_connected_components_iterations_do_not_broadcast(
    spark, stored_plans, session_option
):
    session_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])]
    roots = components.connected_components(table(spark, edges, components.EDGE_SCHEMA))
    assert sorted(map(tuple, roots.collect())) == [(node, 0) for node in range(1, 40)]
    assert "SortMergeJoin" in stored_plans and "BroadcastExchange" not in stored_plans
