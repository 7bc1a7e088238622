"""Tests for profiling queries with no SQL equivalent and operators that split very large groups."""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.comparison import assert_same_rows
from wattline.functions.normal import with_normal_quantile
from wattline.models import dependence
from wattline.operators import partitioning, ranks, zones
from wattline.queries import inputs, profiling, profiling_sql
from wattline.queries.profiling_sql import PRICED_ROWS
from wattline.sources.folders import materialize

DAY_AHEAD_PRICES = (
    f"SELECT node_id, ts, pml FROM ({PRICED_ROWS}) WHERE process = 'MDA' ORDER BY ts"
)


def test_approx_distinct_counts_are_within_five_percent(dataset):
    checks = """
    SELECT
        bool_and(n_rows IS NOT DISTINCT FROM n) AS rows_exact,
        bool_and(abs(approx_nodes - nodes) <= greatest(1, 0.05 * nodes)) AS nodes_close,
        bool_and(abs(approx_node_hours - hours) <= greatest(1, 0.05 * hours)) AS hours_close
    FROM (
        SELECT
            process, date_trunc('month', ts)::DATE AS month_start, count(*) AS n,
            count(DISTINCT node_id) AS nodes, count(DISTINCT (node_id, ts)) AS hours
        FROM raw_prices WHERE node_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    )
    FULL JOIN r USING (process, month_start)
    """
    dataset.assert_all(checks, r=profiling.approx_panel_summary)


def test_approx_quantiles_are_within_rank_error(dataset):
    checks = f"""
    SELECT
        bool_and(n IS NOT DISTINCT FROM size AND reached > below) AS are_prices,
        bool_and(below <= (permille + 1) / 1000 * n + 1) AS not_too_high,
        bool_and(reached >= (permille - 1) / 1000 * n - 1) AS not_too_low,
        count(*) = 8 * count(DISTINCT (process, month_start)) AS complete
    FROM (
        SELECT
            process, month_start, permille, n, count(*) AS size,
            count(*) FILTER (pml < estimate) AS below, count(*) FILTER (pml <= estimate) AS reached
        FROM (SELECT *, date_trunc('month', ts)::DATE AS month_start FROM ({PRICED_ROWS}))
        FULL JOIN r USING (process, month_start)
        GROUP BY ALL
    )
    """
    dataset.assert_all(checks, r=profiling.approx_price_quantiles)


def test_sample_is_uniform_and_drawn_without_replacement(dataset):
    sample = dataset.result(profiling.sample_prices).to_pandas()
    population = dataset.sql(DAY_AHEAD_PRICES).to_pandas()
    assert len(sample) == len(sample.drop_duplicates().merge(population)) == 5000
    for column in ("pml", "ts"):
        all_values, sample_values = np.sort(population[column]), np.sort(sample[column])
        ecdfs = [
            values.searchsorted(all_values, "right") / len(values)
            for values in (all_values, sample_values)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.04


def test_normal_qq_plot_uses_exact_quantiles(dataset):
    prices = np.sort(dataset.sql(DAY_AHEAD_PRICES)["pml"].to_numpy())
    n = len(prices)
    pos = np.arange(1, len(prices) + 1)
    probabilities = (pos - 0.3175) / (n + 0.365)
    probabilities[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
    quantiles = np.array([NormalDist().inv_cdf(p) for p in probabilities])
    slope, intercept = np.polyfit(quantiles, prices, 1)
    expected = {"pos": pos, "pml": prices, "normal_quantile": quantiles}
    expected |= {"slope": [slope] * n, "intercept": [intercept] * n}
    assert_same_rows(dataset.result(profiling.qq_normal), pa.table(expected))


def test_normal_quantiles_are_accurate_in_extreme_tails(spark):
    probabilities = [1e-300, 1e-13, 1e-5, 0.07, 0.5, 0.93, 1 - 1e-13]
    df = spark.createDataFrame(pa.table({"p": probabilities}))
    for row in with_normal_quantile(df, col("p"), "z").collect():
        assert row.z == pytest.approx(NormalDist().inv_cdf(row.p), rel=1e-14)


def _group_by_series(dataset):
    differences_pdf = dataset.sql(
        f"FROM ({profiling_sql.SEASONAL_DIFFERENCES}) ORDER BY ts"
    ).to_pandas()
    return differences_pdf.groupby(["process", "node_id"])


def _to_arrow_table(rows: list[tuple], template: pa.Table) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(template.column_names, row)) for row in rows], template.schema
    )


def test_each_series_is_tested_for_stationarity_in_time_order(dataset):
    adf, kpss, summary = [], [], []
    for key, group in _group_by_series(dataset):
        sequences = (group.pml, group.seasonal24, group.seasonal168)
        x, daily, weekly = (values.dropna().to_numpy() for values in sequences)
        adf.append((*key, len(x), *dependence.augmented_dickey_fuller(x)))
        kpss += [
            (*key, regression, len(x), *dependence.kpss(x, regression))
            for regression in ("c", "ct")
        ]
        p_values = [adf[-1][-1], kpss[-2][-1], kpss[-1][-1]]
        for diffs in (daily, weekly):
            p_values.append(dependence.augmented_dickey_fuller(diffs).p_value)
            p_values.append(dependence.kpss(diffs, "c").p_value)
        summary.append((*key, *p_values))
    queries = (profiling.adf_test, profiling.kpss_test, profiling.stationarity_report)
    for query, expected in zip(queries, (adf, kpss, summary), strict=True):
        assert_same_rows(
            dataset.result(query), _to_arrow_table(expected, dataset.result(query))
        )


def test_partial_autocorrelations_are_computed_per_node(dataset):
    expected = []
    correlations = dataset.sql(
        f"FROM ({profiling_sql.AUTOCORRELATION}) ORDER BY lag_rows"
    )
    for (node, n), group in correlations.to_pandas().groupby(["node_id", "n"]):
        values = dependence.partial_autocorrelations(group.acf.to_numpy()[: n // 2])
        assert not (np.abs(values) > 1).any()
        for lag, value in enumerate(values, start=1):
            expected.append(
                (node, lag, n, None if np.isnan(value) else value, 1.96 / n**0.5)
            )
    result = dataset.result(profiling.partial_autocorrelation)
    assert_same_rows(result, _to_arrow_table(expected, result))


@pytest.mark.parametrize("tile_nodes", [1, 3])
def test_zone_correlations_are_independent_of_tile_size(spark, odd, tile_nodes):
    prices_df = inputs.prices(spark, odd.path, "MDA")
    members_df = inputs.members(spark, odd.path)
    correlations_df = zones.zone_correlations(prices_df, members_df, tile_nodes)
    assert_same_rows(correlations_df, odd.sql(profiling_sql.NODE_CORRELATION))


def test_skewed_value_is_ranked_across_multiple_partitions(spark):
    value = when(col("id") < 450_000, 0.0).otherwise(col("id") - 475_000.5)
    df = spark.range(500_000).select(lit("MDA").alias("process"), value.alias("pml"))
    counts_df = ranks.value_counts(df, ["process"], col("pml"))
    ranked_df = ranks.explode_value_counts(
        ranks.rank_value_counts(counts_df, ["process"]), ["process"]
    )
    ranked_df = ranked_df.withColumn("task", spark_partition_id())
    result = ranked_df.toArrow().sort_by("position").to_pandas()
    np.testing.assert_array_equal(result.position, np.arange(500_000))
    np.testing.assert_array_equal(result.value, np.sort(df.toArrow()["pml"]))
    assert result.task[result.value == 0].nunique() > 1


@pytest.mark.parametrize("level", [0.0, 0.2, 1 / 3, 0.98, 1.0])
def test_single_quantile_is_exact_with_and_without_ties(spark, level):
    values = np.concatenate(
        [np.zeros(120_000), np.random.default_rng(0).lognormal(size=240_000)]
    )
    df = materialize(spark.createDataFrame(pa.table({"value": values})), "test-values")
    expected = pytest.approx(np.quantile(values, level), rel=1e-10)
    assert ranks.single_quantile(df, level) == expected


def test_join_summary_handles_summary_above_broadcast_limit(spark):
    n_groups = partitioning.MAX_BROADCAST_ROWS + 5
    summary_df = spark.range(n_groups).withColumn("twice", 2 * col("id"))
    joined_df = partitioning.join_summary(spark.range(n_groups), summary_df, ["id"])
    assert joined_df.where("twice = 2 * id").count() == n_groups
