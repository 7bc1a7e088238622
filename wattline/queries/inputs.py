"""Shared price history inputs for the queries."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattline.operators.features import build_features_prepartitioned
from wattline.operators.partitioning import estimate_partition_count
from wattline.operators.repair import repair, clean_raw_prices
from wattline.operators.versions import (
    get_latest_rows_by_node,
    get_latest_prices,
    get_latest_rows,
)
from wattline.operators.zones import zone_members
from wattline.plans.extraction import import_new_files
from wattline.plans.run import Run
from wattline.settings import Settings
from wattline.sources.dataset import read_raw_prices, read_table
from wattline.sources.node_buckets import materialize_by_node
from wattline.sources.responses import parse_responses

# Default as-of date for reading a directory of input tables.
SNAPSHOT_DAY = date(2025, 5, 5)


def estimate_history_partitions(spark: SparkSession, data_dir: str) -> int | None:
    """Estimate the partition count for the full history, using row counts from file footers."""
    return estimate_partition_count(
        spark, read_table(spark, data_dir, "raw_prices").count()
    )


def resolve_stage_buckets(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Settings:
    """Return `settings` with `stage_buckets` estimated from the history size if it is unset."""
    n_buckets = settings.storage.stage_buckets or estimate_history_partitions(
        spark, data_dir
    )
    return replace(settings, storage=replace(settings.storage, stage_buckets=n_buckets))


def read_latest(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Read the latest version of each node-hour."""
    return get_latest_rows(
        read_raw_prices(spark, data_dir, market),
        estimate_history_partitions(spark, data_dir),
    )


def read_latest_by_node(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Read the latest version of each node-hour, partitioned by node."""
    return get_latest_rows_by_node(
        read_raw_prices(spark, data_dir, market),
        estimate_history_partitions(spark, data_dir),
    )


def prices(spark: SparkSession, data_dir: str, market: str | None = None) -> DataFrame:
    """Read the latest total price for each node-hour, without the price components."""
    return get_latest_prices(
        read_raw_prices(spark, data_dir, market),
        estimate_history_partitions(spark, data_dir),
    )


def clean(
    spark: SparkSession, data_dir: str, settings: Settings, market: str | None = None
) -> DataFrame:
    """Read the latest rows and impute placeholder prices."""
    raw_df = read_raw_prices(spark, data_dir, market)
    return clean_raw_prices(
        raw_df, settings.repair, estimate_history_partitions(spark, data_dir)
    )


def read_clean_by_node(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Return cleaned rows for both markets, partitioned by node using the stage bucket count."""
    n_partitions = resolve_stage_buckets(
        spark, data_dir, settings
    ).storage.stage_buckets
    latest_df = get_latest_rows_by_node(read_raw_prices(spark, data_dir), n_partitions)
    return repair(latest_df, settings.repair, n_partitions)


def features(
    spark: SparkSession, data_dir: str, settings: Settings, market: str | None = None
) -> DataFrame:
    """Return the cleaned rows with all model features added."""
    return build_features_prepartitioned(
        clean(spark, data_dir, settings, market), settings.features
    )


def materialize_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    market: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Materialize `features` in a temporary table bucketed by node, for jobs that reuse them.

    Spark cannot push column pruning past the write, so pass `columns` if only a subset is needed.
    """
    features_df = features(spark, data_dir, settings, market).select(*columns)
    n_buckets = resolve_stage_buckets(spark, data_dir, settings).storage.stage_buckets
    return materialize_by_node(features_df, "features", n_buckets)


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed responses into entries and outcomes."""
    return parse_responses(read_table(spark, data_dir, "landed_responses"))


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct nodes in each zone."""
    return zone_members(read_table(spark, data_dir, "zone_nodes"))


def start_run_with_latest_rows(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    workspace: str | None,
    market: str | None = None,
) -> tuple[Run, DataFrame]:
    """Start a run and return it with the latest rows, partitioned to match its stage buckets."""
    run = Run.start(spark, workspace, resolve_stage_buckets(spark, data_dir, settings))
    return run, get_latest_rows_by_node(
        read_raw_prices(spark, data_dir, market), run.clean.count()
    )


def start_run_with_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    workspace: str | None,
    market: str | None = None,
) -> Run:
    """Start a run and ingest each `raw_prices` file into its stored history exactly once."""
    run = Run.start(spark, workspace, resolve_stage_buckets(spark, data_dir, settings))
    import_new_files(run, data_dir, market)
    return run
