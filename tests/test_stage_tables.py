"""Tests for the clean and feature tables, which are bucketed by node and exportable as CSV."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    make_df,
    make_price_rows,
    make_seasonal_prices,
    write_table,
)
from tests.comparison import assert_same_rows
from wattline.operators.features import build_features
from wattline.operators.repair import clean_raw_prices
from wattline.operators.versions import get_latest_rows
from wattline.plans import extraction, preparation
from wattline.settings import DEFAULTS

CLEAN_HEADER = (
    "process,node_id,fecha,hora,pml,pml_ene,pml_per,pml_cng,timestamp,mda_imputed"
)
PRICE_ROWS = [
    row
    for node in range(9)
    for market in ("MDA", "MTR")
    for row in make_price_rows(make_seasonal_prices(200, node), f"N{node}", market)
]


def expected_features(spark, rows: list[dict]):
    return build_features(
        clean_raw_prices(make_df(spark, rows), DEFAULTS.repair), DEFAULTS.features
    )


def test_market_rebuild_is_visible_to_readers_and_preserves_other_market(spark, run):
    extraction.merge(run, make_df(spark, PRICE_ROWS))
    preparation.preprocess(run)
    preparation.build_features(run)
    new_rows = make_price_rows([8.0] * 30, start=datetime(2025, 1, 31))
    extraction.merge(run, make_df(spark, new_rows))
    preparation.preprocess(run, "MDA")
    preparation.build_features(run, "MDA")
    assert_same_rows(
        run.features.read(), expected_features(spark, PRICE_ROWS + new_rows)
    )


def test_builds_features_from_unbucketed_clean_table(spark, run):
    clean_df = clean_raw_prices(
        make_df(spark, PRICE_ROWS), DEFAULTS.repair
    ).repartition(3)
    writer = clean_df.withColumn("market", col("process")).write.partitionBy("market")
    writer.parquet(run.clean.folder.path)
    extraction.merge(run, make_df(spark, PRICE_ROWS))
    preparation.preprocess(run, "MDA")
    preparation.build_features(run)
    assert_same_rows(run.features.read(), expected_features(spark, PRICE_ROWS))
