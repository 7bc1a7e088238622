"""Tests that isolation trees are never shuffled, since they are larger than their training data."""

from dataclasses import replace

import pytest

from tests.builders import make_df, make_price_rows, make_seasonal_prices
from tests.plans import get_plan_operators
from wattline.operators import detectors
from wattline.operators.features import build_features
from wattline.operators.repair import clean_raw_prices
from wattline.settings import DEFAULTS, ForestSettings
from wattline.sources.node_buckets import materialize_by_node

SMALL_FOREST_SETTINGS = ForestSettings(trees=12, trees_per_batch=5)


@pytest.fixture(scope="module")
def features(spark):
    """Build features for one node with training and test rows and one with only test rows."""
    rows = make_price_rows(make_seasonal_prices(100 * 24, seed=0), "OLD", "MTR")
    rows += [row | {"node_id": "NEW"} for row in rows[-10 * 24 :]]
    clean_df = clean_raw_prices(make_df(spark, rows), DEFAULTS.repair)
    return materialize_by_node(build_features(clean_df, DEFAULTS.features), "features")


def test_fitted_scores_avoid_cogroup_with_tree_table(features):
    scored_df = detectors.with_fitted_scores(
        features.select("node_id", "ts"), features, DEFAULTS
    )
    assert "FlatMapCoGroupsInArrow" not in get_plan_operators(scored_df)
