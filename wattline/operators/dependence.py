"""Serial dependence of price series: correlograms and stationarity tests.

These need up to 168 lags of every price. Adding a window column per lag would make rows very wide,
so each series is split into overlapping blocks instead. Each block is reduced to a few partial
aggregates, and only those are merged.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from wattline import schemas
from wattline.functions.numeric import finite_or_null
from wattline.models import dependence
from wattline.operators.blocks import with_series_position, assign_overlapping_blocks
from wattline.operators.partitioning import time_ordered_window, spread, whole
from wattline.operators.series import Series, apply_per_series
from wattline.schemas import DOUBLE, INT, LONG, SERIES, TEXT

SEASONAL_LAGS = (24, 168)
BLOCK_ROWS = 8192

# Two-sided critical value of the standard normal distribution at the 5% significance level.
_Z_95 = 1.96

_REDUCED_BLOCK_SCHEMA = schemas.struct(
    n=LONG, mean=DOUBLE, head=ArrayType(DOUBLE), factor=ArrayType(DOUBLE)
)


def _drop_nans(values: np.ndarray) -> np.ndarray:
    return values[~np.isnan(values)]


def autocorrelations(
    prices: DataFrame, max_lag: int = 168, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compute one market's autocorrelation and its 95% significance `band` per node and lag.

    The autocorrelation is null for a node whose prices are constant.
    """
    # Subtract the first price so that a constant series has deviations of exactly zero.
    series_window = whole(time_ordered_window())
    centred_cols = {
        "d": col("d") - avg("d").over(series_window),
        "n": count("*").over(series_window),
    }
    non_null_prices = with_series_position(prices.filter(col("pml").isNotNull()))
    df = non_null_prices.withColumn(
        "d", col("pml") - first("pml").over(series_window)
    ).withColumns(centred_cols)

    keys = ["node_id", "block"]
    is_original = ~col("is_copy")
    lag = col("lag_rows")
    blocks = spread(
        assign_overlapping_blocks(df.filter("n > 1"), block_rows, max_lag), keys
    )
    block_arrays = blocks.groupBy(*keys, "n").agg(
        sort_array(collect_list(struct("position", "d")), False)["d"].alias(
            "newest_first"
        ),
        count_if(is_original).alias("n_own"),
        F.sum(when(is_original, col("d") * col("d"))).alias("scatter"),
    )
    n_pairs = greatest(least("n_own", size("newest_first") - lag), lit(0)).cast("int")
    current, lagged = (
        F.slice("newest_first", start, n_pairs) for start in (lit(1), lag + 1)
    )
    products = zip_with(current, lagged, lambda x, y: x * y)
    product_sum = F.sum(aggregate(products, lit(0.0), lambda acc, x: acc + x))
    lags = sequence(lit(1), least(col("n") - 1, lit(max_lag)).cast("int"))
    return (
        block_arrays.withColumn("lag_rows", explode(lags))
        .groupBy("node_id", "lag_rows", "n")
        .agg(finite_or_null(try_divide(product_sum, F.sum("scatter"))).alias("acf"))
        .withColumn("band", _Z_95 / sqrt("n"))
    )


def partial_autocorrelations(prices: DataFrame, max_lag: int = 168) -> DataFrame:
    """Compute one market's partial autocorrelation and its 95% `band` per node and lag.

    Only each node's autocorrelations are sent to Python workers, not its prices.
    """

    def compute_pacf(series: Series) -> Series:
        return series | {"pacf": dependence.partial_autocorrelations(series["acf"])}

    schema = schemas.struct(lag_rows=INT, n=LONG, pacf=DOUBLE, band=DOUBLE)
    correlations = autocorrelations(prices, max_lag).filter("2 * lag_rows <= n")
    return apply_per_series(
        correlations, ["node_id"], compute_pacf, schema, order="lag_rows"
    )


def with_seasonal_differences(
    prices: DataFrame, lags: Sequence[int] = SEASONAL_LAGS
) -> DataFrame:
    """Return each price with its difference from the price `lag` rows earlier, as `seasonal<lag>`."""
    differences = {
        f"seasonal{lag}": col("pml")
        - F.lag("pml", lag).over(time_ordered_window(SERIES))
        for lag in lags
    }
    return prices.select("process", "node_id", "ts", "pml").withColumns(differences)


def unit_root_tests(prices: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Run the augmented Dickey-Fuller test on every series, selecting the lag order by AIC.

    Each block is reduced to a small matrix and these are combined, so no task holds a series' full
    design matrix.
    """

    def reduce_block(block: Series) -> Series:
        n, mean = block["n"][0], block["mean"][0]
        max_order = dependence.adf_max_order(n)
        x = block["pml"][max(block["is_copy"].sum() - max_order - 1, 0) :]
        factor = dependence.regression_factor(x, mean, max_order)
        return {
            "n": n,
            "mean": mean,
            "head": [x[: max_order + 1]],
            "factor": [factor.ravel()],
        }

    def run_adf(blocks: Series) -> Series:
        n = blocks["n"][0]
        mean = blocks["mean"][0]
        head = max(blocks["head"], key=len)
        result = dependence.adf_from_factors(blocks["factor"], head, mean, n)
        return {"n": n, "used_lag": result.lags, **result._asdict()}

    series_window = whole(time_ordered_window(SERIES))
    series_stats = {
        "n": count("pml").over(series_window),
        "mean": avg("pml").over(series_window),
    }
    df = prices.withColumns(series_stats).filter("pml IS NOT NULL OR n = 0")
    overlap_rows = ceil(12 * (col("n") / 100) ** 0.25) + 2
    blocks = assign_overlapping_blocks(
        with_series_position(df, SERIES), block_rows, overlap_rows
    )
    blocks = blocks.select(*SERIES, "block", "ts", "pml", "is_copy", *series_stats)
    reduced = apply_per_series(
        blocks.repartition(*SERIES, "block"),
        [*SERIES, "block"],
        reduce_block,
        _REDUCED_BLOCK_SCHEMA,
    )
    schema = schemas.struct(n=LONG, used_lag=INT, statistic=DOUBLE, p_value=DOUBLE)
    test_results = apply_per_series(reduced, SERIES, run_adf, schema, order="block")
    return test_results.select("process", "node_id", *schema.names)


def stationarity_tests(prices: DataFrame) -> DataFrame:
    """Run the KPSS test for level and trend stationarity on every series."""

    def run_kpss(series: Series) -> Series:
        x = _drop_nans(series["pml"])
        regressions = list(dependence.KPSS_CRITICAL)
        results = [dependence.kpss(x, regression) for regression in regressions]
        columns = zip(dependence.HypothesisTestResult._fields, zip(*results))
        return {
            "regression": regressions,
            "n": len(x),
            **{k: list(v) for k, v in columns},
        }

    schema = schemas.struct(
        regression=TEXT, n=LONG, lags=INT, statistic=DOUBLE, p_value=DOUBLE
    )
    test_results = apply_per_series(
        prices.select(*SERIES, "ts", "pml"), SERIES, run_kpss, schema
    )
    return test_results.select("process", "node_id", *schema.names)


def stationarity_summary(prices: DataFrame) -> DataFrame:
    """Return ADF and KPSS p-values for each price series and its daily and weekly differences."""
    tests = {
        "adf_p_level": ("pml", dependence.augmented_dickey_fuller),
        "kpss_p_level_c": ("pml", lambda x: dependence.kpss(x, "c")),
        "kpss_p_level_ct": ("pml", lambda x: dependence.kpss(x, "ct")),
    }
    for column in (f"seasonal{lag}" for lag in SEASONAL_LAGS):
        tests[f"adf_p_{column}"] = (column, dependence.augmented_dickey_fuller)
        tests[f"kpss_p_{column}"] = (column, lambda x: dependence.kpss(x, "c"))

    def run_tests(series: Series) -> Series:
        return {
            name: test(_drop_nans(series[column])).p_value
            for name, (column, test) in tests.items()
        }

    schema = schemas.struct(**dict.fromkeys(tests, DOUBLE))
    summary = apply_per_series(
        with_seasonal_differences(prices), SERIES, run_tests, schema
    )
    return summary.select("process", "node_id", *schema.names)
