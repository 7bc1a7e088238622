"""Data quality queries: raw history audits, the repair stage, quality events and run metrics."""

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import audits, grid, invariants, repair
from wattline.operators.partitioning import repartition_by_node
from wattline.plans import extraction, preparation
from wattline.plans.run import Run
from wattline.queries import inputs
from wattline.schemas import DAY_AHEAD, REAL_TIME
from wattline.settings import DEFAULTS, Settings
from wattline.sources import responses
from wattline.sources.dataset import read_raw_prices, read_table
from wattline.sources.folders import materialize


def _load_imputed_rows(
    spark: SparkSession, data_dir: str, settings: Settings, market: str | None = None
) -> DataFrame:
    latest_df = repartition_by_node(
        inputs.read_latest(spark, data_dir, market),
        inputs.estimate_history_partitions(spark, data_dir),
    )
    return repair.impute_placeholders(latest_df, settings.repair)


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data integrity issues in the raw history per market, before any cleaning."""
    return audits.audit_raw_integrity(read_raw_prices(spark, data_dir))


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing-hour count and first missing hour for each series with gaps."""
    return grid.series_gaps(read_raw_prices(spark, data_dir))


def preprocess_prices(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Run the repair stage and return its rows, even if an invariant violation blocks the write."""
    run, latest_df = inputs.start_run_with_latest_rows(
        spark, data_dir, settings, workspace
    )
    repair_result = preparation.repair_and_validate(run, latest_df)
    preparation.publish_clean(run, repair_result)
    return repair_result.clean


def zero_placeholders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each placeholder (all four prices zero) with its donor offset and imputed price."""
    imputed_df = repair.impute_placeholders(
        inputs.read_latest_by_node(spark, data_dir), settings.repair
    )
    placeholders_df = imputed_df.filter("placeholder")
    return placeholders_df.select("process", "node_id", "ts", "donor_offset", "pml")


def imputation_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count placeholders per node and weekly donor offset, including those with no donor."""
    return repair.count_imputations_by_offset(
        _load_imputed_rows(spark, data_dir, settings, DAY_AHEAD)
    )


def hard_invariants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the three post-repair invariants per zone and list the first violating rows."""
    imputed_df = repair.impute_placeholders(
        inputs.read_latest_by_node(spark, data_dir), settings.repair
    )
    return invariants.check_zone_invariants(
        imputed_df, inputs.members(spark, data_dir), settings.repair
    )


def negative_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count original and imputed negative prices per series. They are valid and are retained."""
    return audits.negative_price_counts(inputs.clean(spark, data_dir, settings))


def regularize_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex real-time series to a full hourly grid, linearly interpolating missing log prices."""
    interpolated_df = grid.interpolated_grid(inputs.prices(spark, data_dir, REAL_TIME))
    return interpolated_df.filter("on_grid").drop("on_grid")


def history_guard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each node has enough history for decomposition and each forecast horizon."""
    realtime_df = inputs.prices(spark, data_dir, REAL_TIME)
    day_ahead_df = inputs.features(spark, data_dir, settings, DAY_AHEAD)
    return audits.audit_model_eligibility(realtime_df, day_ahead_df, settings)


def quality_events(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Write the quality reports of the extraction and repair stages, and return their events."""
    run = Run.start(spark, workspace, settings)
    parsed_df = inputs.entries(spark, data_dir)
    load_requests_df = read_table(spark, data_dir, "load_requests")
    extraction.log_extraction_events(
        run, materialize(parsed_df, "entries"), load_requests_df
    )
    preparation.log_repair_events(
        run, _load_imputed_rows(spark, data_dir, settings, DAY_AHEAD)
    )
    return run.events()


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Write and return the metrics of the extraction, repair and feature stages."""
    run, latest_df = inputs.start_run_with_latest_rows(
        spark, data_dir, settings, workspace
    )
    parsed_df = inputs.entries(spark, data_dir)
    extraction.finish_extraction(run, responses.valid_prices(parsed_df))
    repair_result = preparation.repair_and_validate(run, latest_df)
    preparation.finish_repair(run, repair_result)
    preparation.finish_features(run, repair_result.clean)
    return run.metrics()
