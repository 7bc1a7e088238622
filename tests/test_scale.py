"""Scalability tests for shuffle counts, scan pruning and data skew."""

import math
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    spark_partition_id,
    timestamp_add,
)

from tests.builders import (
    corrupt_partitions,
    make_df,
    hour,
    make_price_row,
    make_price_rows,
)
from tests.comparison import assert_same_rows
from tests.plans import get_plan_operators, get_query_plan
from wattline.operators.features import build_features
from wattline.operators.grid import interpolated_grid
from wattline.operators.ranks import with_positions
from wattline.operators.repair import clean_raw_prices
from wattline.operators.versions import get_latest_rows, daily_revisions
from wattline.plans import extraction, preparation
from wattline.queries import anomalies, forecasts, loading, profiling, quality
from wattline.settings import DEFAULTS
from wattline.sources.folders import materialize


@pytest.mark.parametrize(
    ("query", "n_shuffles", "n_python_steps"),
    [
        (loading.publication_window, 0, 0),
        (loading.classify_responses, 1, 0),
        (profiling.approx_panel_summary, 1, 0),
        (quality.imputation_stats, 2, 0),
        (quality.regularize_interpolate, 3, 0),
        (anomalies.pair_markets, 2, 0),
        (anomalies.score_same_hour, 3, 1),
        (anomalies.seasonal_decompose, 3, 1),
        (profiling.autocorrelation, 4, 0),
        (profiling.partial_autocorrelation, 5, 1),
        (profiling.adf_test, 4, 2),
        (forecasts.boosted_backtest, 3, 1),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_joins(
    spark, sample, query, n_shuffles, n_python_steps
):
    operators = get_plan_operators(query(spark, sample.path))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, n_shuffles)
    assert (
        sum("Arrow" in name or "Python" in name for name in operators) == n_python_steps
    )
    assert not [name for name in operators if "Join" in name or "Cartesian" in name]


def test_sequence_forecast_plan_has_two_scans_and_no_joins(spark, sample):
    operators = get_plan_operators(
        forecasts.sequence_forecast_day_ahead(spark, sample.path)
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (2, 5)
    assert not [name for name in operators if "Join" in name or "Cartesian" in name]


def test_features_from_materialized_table_use_one_shuffle_and_one_sort(spark):
    clean_df = materialize(
        clean_raw_prices(make_df(spark, make_price_rows([1])), DEFAULTS.repair), "clean"
    )
    operators = get_plan_operators(build_features(clean_df, DEFAULTS.features))
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


def test_scan_pushes_down_market_filter_and_prunes_columns(spark, sample):
    plan = get_query_plan(anomalies.rolling_mad_scale(spark, sample.path))
    assert "EqualTo(process,MTR)" in re.search("PushedFilters.*", plan)[0]
    assert "pml_ene" not in re.search("ReadSchema.*", plan)[0]


def test_merge_and_range_reads_prune_partitions(spark, run):
    extraction.merge(run, make_df(spark, make_price_rows([5] * 1000)))
    corrupt_partitions(run.prices, before=date(2025, 2, 3))
    batch_df = make_df(spark, make_price_rows([6], start=datetime(2025, 2, 5)))
    assert len(run.prices.read_beside(batch_df).collect()) == 7 * 24
    assert (
        len(
            run.prices.read(
                "MDA", datetime(2025, 2, 4, 23), date(2025, 2, 10)
            ).collect()
        )
        == 145
    )


def test_refresh_skips_partitions_before_its_window(spark, run):
    extraction.merge(run, make_df(spark, make_price_rows([5] * 24 * 140)))
    corrupt_partitions(run.prices, before=date(2025, 2, 10))
    assert preparation.refresh(run).counts["rows"] == 90 * 24
    assert run.features.read().count() == 62 * 24


def test_long_gap_interpolation_is_distributed_across_partitions(spark):
    n_hours = 50 * 8766
    filled_df = interpolated_grid(
        make_df(spark, [make_price_row(hour(0), 0), make_price_row(hour(n_hours), 99)])
    )
    partition_stats = (
        filled_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("y")).collect()
    )
    assert (
        sum(row[1] for row in partition_stats)
        == n_hours + 1
        > 5 * max(row[1] for row in partition_stats)
    )
    assert sum(row[2] for row in partition_stats) == pytest.approx(
        (n_hours + 1) * math.log(100) / 2
    )


def test_large_group_is_numbered_correctly_across_partitions(spark, session_option):
    session_option("spark.sql.adaptive.enabled", False)
    df = spark.range(5000).withColumn("group", (col("id") >= 10).cast("int"))
    numbered_df = with_positions(df, ["group"], ["id"])
    assert numbered_df.filter("position = id - 10 * group").count() == 5000


def test_deduplication_distributes_skewed_node_across_partitions(spark, session_option):
    session_option("spark.sql.adaptive.enabled", False)
    hub_df = make_df(spark, make_price_rows(range(2000), "HUB"))
    duplicated_df = hub_df.withColumn("copy", explode(sequence(lit(1), lit(100)))).drop(
        "copy"
    )
    sizes = (
        get_latest_rows(duplicated_df)
        .groupBy(spark_partition_id())
        .count()
        .toArrow()["count"]
    )
    assert sum(sizes.to_pylist()) == 2000 and max(sizes.to_pylist()) < 2000 / 6


def test_revision_counts_are_exact_for_hour_with_many_versions(spark):
    n = 100_000
    fetched_at = timestamp_add("SECOND", "version", "fecha_extraccion")
    versions_df = (
        make_df(spark, make_price_rows([1]))
        .withColumn("version", explode(sequence(lit(0), lit(n))))
        .withColumns(
            {"fecha_extraccion": fetched_at, "pml": floor(col("version") / 20) * 0.5}
        )
    )
    [day] = daily_revisions(versions_df.drop("version")).collect()
    assert (day.n_rewrites, day.n_changes, day.max_change) == (n, n // 20, 0.5)


@pytest.mark.parametrize(
    "query",
    [
        forecasts.boosted_backtest,
        anomalies.score_isolation_forest,
        profiling.sample_prices,
        profiling.approx_panel_summary,
        profiling.distribution_metrics,
        profiling.pivot_zone_nodes,
    ],
)
def test_results_are_independent_of_partitioning(spark, odd, session_option, query):
    expected = odd.result(query)
    session_option("spark.sql.shuffle.partitions", 29)
    session_option("spark.sql.adaptive.enabled", False)
    session_option("spark.sql.autoBroadcastJoinThreshold", -1)
    session_option("spark.sql.execution.arrow.maxRecordsPerBatch", 333)
    assert_same_rows(query(spark, odd.path), expected)


def test_materialize_writes_to_checkpoint_dir(spark):
    [file, *_] = materialize(spark.range(3), "example").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file
