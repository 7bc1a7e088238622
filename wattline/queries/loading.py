"""Queries for API call planning, price ingestion and export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import completeness, requests
from wattline.plans import extraction
from wattline.plans.run import Run
from wattline.queries import inputs
from wattline.queries.inputs import SNAPSHOT_DAY
from wattline.settings import DEFAULTS, Settings
from wattline.sources import price_csv, responses
from wattline.sources.dataset import read_raw_prices, read_table
from wattline.sources.folders import materialize


def _get_publication_windows(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    load_requests_df = read_table(spark, data_dir, "load_requests")
    return requests.publication_windows(load_requests_df, settings.extraction)


def publication_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the part of each load request's date range that was published at request time."""
    return _get_publication_windows(spark, data_dir, settings).select(
        "request_id",
        "process",
        "status",
        "window_start",
        "window_end",
        "n_days",
        "n_chunks",
    )


def plan_extraction(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Plan the API calls, including URLs, needed to fetch each request's published days."""
    run = Run.start(spark, workspace, settings)
    return extraction.plan_api_calls(run, read_table(spark, data_dir, "load_requests"))


def plan_recovery(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Plan API calls to retry failed chunks and backfill gaps outside the overlap windows."""
    parsed_df = materialize(inputs.entries(spark, data_dir).drop("content"), "entries")
    return completeness.recovery_calls(
        read_raw_prices(spark, data_dir).unionByName(responses.valid_prices(parsed_df)),
        parsed_df.filter("outcome = 'failed'"),
        read_table(spark, data_dir, "load_requests"),
        today,
        settings.extraction,
    )


def call_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each market's requests by status and the API calls they require."""
    return requests.call_totals(
        _get_publication_windows(spark, data_dir, settings), settings.extraction
    )


def extract_prices(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Run the extraction stage and return typed price rows from the landed responses."""
    run = Run.start(spark, workspace, settings)
    landed_df = read_table(spark, data_dir, "landed_responses")
    extraction.extract(run, landed_df, read_table(spark, data_dir, "load_requests"))
    return extraction.read_extracted_prices(run)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome with its valid and invalid entry counts."""
    return responses.summarize_response_outcomes(
        inputs.entries(spark, data_dir)
    ).select("response_id", "request_id", "process", "outcome", "n_valid", "n_invalid")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed responses and invalid entries by market, fetch date and reason."""
    return responses.count_rejected_records(inputs.entries(spark, data_dir))


def extraction_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare received and expected hours per requested node, including nodes with no data."""
    landed_df = read_table(spark, data_dir, "landed_responses")
    parsed_df = responses.parse_responses(landed_df)
    return requests.coverage(
        _get_publication_windows(spark, data_dir, settings), parsed_df, landed_df
    )


def read_price_csv(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Parse the archived CSV files into typed rows and quarantine invalid lines."""
    run = Run.start(spark, workspace)
    return extraction.read_archives(run, read_table(spark, data_dir, "archive_files"))


def export_by_market(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Export the latest prices as CSV, partitioned by market, and read them back."""
    export_dir = Run.start(spark, workspace).workspace / "export"
    price_csv.export_prices(
        inputs.read_latest_by_node(spark, data_dir), export_dir.path
    )
    return price_csv.read_exported_prices(spark, export_dir.path)
