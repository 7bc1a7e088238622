"""Price profiling queries: row counts, distribution, seasonality, correlation and stationarity."""

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import dependence, distribution, profiles, zones
from wattline.plans.run import Run
from wattline.queries import inputs
from wattline.schemas import DAY_AHEAD
from wattline.settings import DEFAULTS, Settings
from wattline.sources.dataset import read_raw_prices


def panel_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the size of the price panel by market and train/test split."""
    return profiles.split_sizes(
        inputs.prices(spark, data_dir), settings.features.test_start
    )


def approx_panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly distinct counts of nodes and node-hours in the raw history."""
    return profiles.sketched_monthly_sizes(read_raw_prices(spark, data_dir))


def distribution_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, dispersion, quantiles, skewness and kurtosis of each market's prices."""
    return distribution.shape_statistics(inputs.prices(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the price and each of its components, per market."""
    return distribution.column_summaries(inputs.read_latest(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an 80-bin density histogram of each market's prices."""
    return distribution.histogram(inputs.prices(spark, data_dir))


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a kernel density estimate of each market's prices at 200 points."""
    return distribution.density_curve(inputs.prices(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts for each market's prices."""
    return distribution.box_plot(inputs.prices(spark, data_dir))


def price_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of each market's prices, with one row per price."""
    return distribution.cumulative_distribution(inputs.prices(spark, data_dir))


def qq_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normal Q-Q plot points and fitted line for all day-ahead prices."""
    prices_df = inputs.prices(spark, data_dir, DAY_AHEAD)
    return distribution.normal_probability_plot(prices_df).drop("process")


def sample_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of 5,000 day-ahead prices for plots and spot checks."""
    return distribution.uniform_sample(inputs.prices(spark, data_dir, DAY_AHEAD)).drop(
        "process"
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly price quantiles per market, with bounded rank error."""
    return distribution.sketched_monthly_quantiles(inputs.prices(spark, data_dir))


def daily_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series by day: price mean and standard deviation, and component means."""
    return profiles.daily_prices(inputs.read_latest(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per series and hour of day."""
    return profiles.mean_by_hour(inputs.prices(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per series and day of week."""
    return profiles.mean_by_weekday(inputs.prices(spark, data_dir))


def pivot_day_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot repaired day-ahead prices to one row per node and day, with 24 hour columns."""
    return profiles.day_hour_matrix(inputs.clean(spark, data_dir, settings, DAY_AHEAD))


def pivot_zone_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each zone's day-ahead prices to an hour-by-node matrix."""
    prices_df = inputs.prices(spark, data_dir, DAY_AHEAD)
    return zones.zone_matrix(prices_df, inputs.members(spark, data_dir))


def node_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise day-ahead price correlations between the nodes of each zone."""
    prices_df = inputs.prices(spark, data_dir, DAY_AHEAD)
    return zones.zone_correlations(prices_df, inputs.members(spark, data_dir))


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF of each node's day-ahead price for lags of up to one week."""
    return dependence.autocorrelations(inputs.prices(spark, data_dir, DAY_AHEAD))


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PACF of each node's day-ahead price for lags of up to one week."""
    return dependence.partial_autocorrelations(
        inputs.prices(spark, data_dir, DAY_AHEAD)
    )


def seasonal_differences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return repaired prices with their daily and weekly seasonal differences."""
    return dependence.with_seasonal_differences(inputs.clean(spark, data_dir, settings))


def adf_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the augmented Dickey-Fuller unit-root test on each repaired series."""
    return dependence.unit_root_tests(inputs.clean(spark, data_dir, settings))


def kpss_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the KPSS tests for level and trend stationarity on each repaired series."""
    return dependence.stationarity_tests(inputs.clean(spark, data_dir, settings))


def stationarity_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Write and return seven p-values per series, for the price and its seasonal differences."""
    summary_df = dependence.stationarity_summary(
        inputs.clean(spark, data_dir, settings)
    )
    return Run.start(spark, workspace, settings).save("stationarity", summary_df)
