"""Price distributions per market: exact summary statistics and chart data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from wattline.functions.normal import normal_density, with_normal_quantile
from wattline.functions.numeric import exceeds
from wattline.functions.times import month_of
from wattline.operators.partitioning import spread, join_summary
from wattline.operators.ranks import (
    SKETCH_ACCURACY,
    explode_value_counts,
    quantile,
    rank_value_counts,
    value_counts,
    weighted_mean,
)
from wattline.schemas import PRICES

PERMILLES = (10, 50, 250, 500, 750, 950, 990, 999)

_MARKET_KEYS = ("process",)
_WHISKER_IQR_MULTIPLIER = 1.5
_MIN_DENSITY = 1e-12

# At this many bandwidths, the normal density underflows to 0 in double precision.
_KERNEL_CUTOFF = 39


def _price_counts(prices: DataFrame) -> DataFrame:
    return value_counts(prices.filter(col("pml").isNotNull()), _MARKET_KEYS, col("pml"))


def _central_moment(order: int) -> Column:
    """Return a central moment of value counts with a `mean` column; null if all values are equal."""
    has_variance = F.max("value") > F.min("value")
    return when(has_variance, weighted_mean(F.pow(col("value") - col("mean"), order)))


def _sample_std() -> Column:
    n = F.sum("weight")
    return sqrt(coalesce(_central_moment(2), lit(0.0)) * try_divide(n, n - 1))


def shape_statistics(prices: DataFrame) -> DataFrame:
    """Compute each market's mean, dispersion, exact quantiles, skewness and excess kurtosis."""
    levels = {
        "p01": 0.01,
        "p05": 0.05,
        "p50": 0.5,
        "p95": 0.95,
        "p99": 0.99,
        "p999": 0.999,
    }
    return (
        rank_value_counts(_price_counts(prices), _MARKET_KEYS)
        .groupBy(*_MARKET_KEYS)
        .agg(
            F.max("n").alias("n"),
            F.max("mean").alias("mean"),
            _sample_std().alias("std"),
            F.min("value").alias("minimum"),
            *(quantile(level).alias(name) for name, level in levels.items()),
            F.max("value").alias("maximum"),
            (quantile(0.75) - quantile(0.25)).alias("iqr"),
            try_divide(_central_moment(3), F.pow(_central_moment(2), 1.5)).alias(
                "skewness"
            ),
            (try_divide(_central_moment(4), F.pow(_central_moment(2), 2)) - 3).alias(
                "kurtosis"
            ),
        )
    )


def column_summaries(prices: DataFrame) -> DataFrame:
    """Compute counts, mean, stddev, min, max and exact quartiles per market and price column."""
    keys = ["process", "column_name"]
    unpivoted = prices.unpivot("process", list(PRICES), "column_name", "price")
    counts = value_counts(unpivoted, keys, col("price"))
    is_null = col("value").isNull()
    row_counts = counts.groupBy(*keys).agg(
        F.sum(when(is_null, 0).otherwise(col("weight"))).alias("n"),
        F.sum(when(is_null, col("weight")).otherwise(0)).alias("n_null"),
    )
    statistics = (
        rank_value_counts(counts, keys)
        .groupBy(*keys)
        .agg(
            F.max("mean").alias("mean"),
            _sample_std().alias("std"),
            F.min("value").alias("minimum"),
            *(quantile(percent / 100).alias(f"p{percent}") for percent in (25, 50, 75)),
            F.max("value").alias("maximum"),
        )
    )
    return row_counts.join(statistics, keys, "left")


def box_plot(prices: DataFrame) -> DataFrame:
    """Compute each market's quartiles, whiskers and outlier counts.

    Whiskers extend to the most extreme prices within the Tukey fences.
    """
    counts = _price_counts(prices)
    quartiles = (
        rank_value_counts(counts, _MARKET_KEYS)
        .groupBy(*_MARKET_KEYS)
        .agg(
            F.max("n").alias("n"), *(quantile(k / 4).alias(f"q{k}") for k in (1, 2, 3))
        )
    )
    value = col("value")
    fence_offset = _WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    is_low = exceeds(col("q1") - fence_offset, value)
    is_high = exceeds(value, col("q3") + fence_offset)
    inlier_value = when(~is_low & ~is_high, value)
    return (
        join_summary(counts, quartiles, _MARKET_KEYS)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(when(is_low, col("weight")).otherwise(0)).alias("n_low"),
            F.sum(when(is_high, col("weight")).otherwise(0)).alias("n_high"),
        )
    )


def _with_extent(counts: DataFrame) -> DataFrame:
    extent = counts.groupBy(*_MARKET_KEYS).agg(
        F.sum("weight").alias("total"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        weighted_mean(col("value")).alias("mean"),
    )
    return join_summary(counts, extent, _MARKET_KEYS)


def _explode_cells(first: Column, last: Column, n_cells: int) -> Column:
    """Explode to one row per cell index from `first` to `last`.

    The minimum price is exploded to every cell so that empty cells still appear in the output.
    """
    is_min = col("value") == col("least")
    first = when(is_min, 0).otherwise(greatest(first, lit(0)))
    last = when(is_min, n_cells - 1).otherwise(least(last, lit(n_cells - 1)))
    return explode(sequence(first.cast("int"), last.cast("int")))


def histogram(prices: DataFrame, n_bins: int = 80) -> DataFrame:
    """Compute each market's counts and densities in equal-width bins, including empty bins."""
    padding = when(col("least") == col("greatest"), 0.5).otherwise(0.0)
    bounds = {"lo": col("least") - padding, "hi": col("greatest") + padding}
    lo = col("lo")
    span = col("hi") - col("lo")
    assigned_bin = col("home")
    bin_index = least(floor(n_bins * (col("value") - lo) / span), lit(n_bins - 1))
    width = span / n_bins
    return (
        _with_extent(_price_counts(prices))
        .withColumns(bounds)
        .withColumn("home", bin_index)
        .withColumn("bin", _explode_cells(assigned_bin, assigned_bin, n_bins))
        .groupBy("process", "bin", "lo", "hi", "total")
        .agg(
            F.sum(when(col("bin") == assigned_bin, col("weight")).otherwise(0)).alias(
                "n"
            )
        )
        .select(
            "process",
            "bin",
            (lo + col("bin") * width).alias("bin_start"),
            (lo + (col("bin") + 1) * width).alias("bin_end"),
            "n",
            (col("n") / (col("total") * width)).alias("density"),
        )
    )


def density_curve(prices: DataFrame, n_points: int = 200) -> DataFrame:
    """Compute each market's Gaussian kernel density estimate on an evenly spaced grid.

    The bandwidth follows Scott's rule. Each distinct price contributes its weight only to grid
    points within the kernel cutoff.
    """
    counts = _with_extent(_price_counts(prices)).filter("greatest > least")
    bandwidths = counts.groupBy(*_MARKET_KEYS).agg(
        (_sample_std() * F.pow(F.sum("weight"), -1 / 5)).alias("bandwidth")
    )
    value = col("value")
    minimum = col("least")
    bandwidth = col("bandwidth")
    span = col("greatest") - minimum
    step = span / (n_points - 1)
    radius = _KERNEL_CUTOFF * bandwidth
    first = floor((value - radius - minimum) / step)
    last = ceil((value + radius - minimum) / step)
    kernel = normal_density((col("x") - value) / bandwidth) / bandwidth
    density = F.sum(col("weight") * kernel) / F.max("total")
    return (
        spread(join_summary(counts, bandwidths, _MARKET_KEYS), ["value"])
        .withColumn("point", _explode_cells(first, last, n_points))
        .withColumn("x", minimum + col("point") / (n_points - 1) * span)
        .groupBy("process", "point")
        .agg(
            F.max("x").alias("x"),
            when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density"),
            F.max(bandwidth).alias("bandwidth"),
        )
    )


def cumulative_distribution(prices: DataFrame) -> DataFrame:
    """Return each price's ascending rank in its market and the fraction of prices ranked before it."""
    return explode_value_counts(
        rank_value_counts(_price_counts(prices), _MARKET_KEYS), _MARKET_KEYS
    ).select(
        "process",
        col("position").alias("pos"),
        col("value").alias("pml"),
        (col("position") / col("n")).alias("probability"),
    )


def normal_probability_plot(prices: DataFrame) -> DataFrame:
    """Return each market's normal Q-Q plot points and their least-squares line.

    Plotting positions are the order-statistic medians of Filliben (1975).
    """
    n, pos = col("n"), col("pos")
    max_probability = F.pow(lit(0.5), 1 / n)
    probability = when(pos == n, max_probability).when(pos == 1, 1 - max_probability)
    ranked = explode_value_counts(
        rank_value_counts(_price_counts(prices), _MARKET_KEYS).filter(n > 1),
        _MARKET_KEYS,
    ).select(
        "process", "n", (col("position") + 1).alias("pos"), col("value").alias("pml")
    )
    points = with_normal_quantile(
        ranked, probability.otherwise((pos - 0.3175) / (n + 0.365)), "normal_quantile"
    ).drop("n")
    linear_fit = points.groupBy(*_MARKET_KEYS).agg(
        regr_slope("pml", "normal_quantile").alias("slope"),
        regr_intercept("pml", "normal_quantile").alias("intercept"),
    )
    return join_summary(points, linear_fit, _MARKET_KEYS)


def uniform_sample(prices: DataFrame, size: int = 5000, seed: int = 42) -> DataFrame:
    """Sample non-null prices without replacement, independently of partitioning and row order.

    Each task keeps only its `size` rows with the lowest hashes.
    """
    keys = ("process", "node_id", "ts")
    non_null_prices = prices.filter(col("pml").isNotNull())
    return non_null_prices.orderBy(xxhash64(lit(seed), *keys), *keys).limit(size)


def sketched_monthly_quantiles(prices: DataFrame) -> DataFrame:
    """Approximate quantiles per market and month using a mergeable sketch of bounded size."""
    levels = [permille / 1000 for permille in PERMILLES]
    return (
        prices.filter(col("pml").isNotNull())
        .groupBy("process", month_of().alias("month_start"))
        .agg(
            count("*").alias("n"),
            percentile_approx("pml", levels, SKETCH_ACCURACY).alias("estimate"),
        )
        .withColumn("permille", lit(list(PERMILLES)))
        .select(
            "process", "month_start", "n", inline(arrays_zip("permille", "estimate"))
        )
        .select("process", "month_start", "permille", "n", "estimate")
    )
