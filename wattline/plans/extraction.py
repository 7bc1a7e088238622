"""Price ingestion: plan API calls, extract responses and archives, and merge the results."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from wattline.operators import completeness, events, requests, versions
from wattline.operators.completeness import LoadRange
from wattline.plans.run import Run, StageReport, exclusive
from wattline.schemas import LONG, MARKETS, RAW_PRICES, TEXT, TIMESTAMP, struct
from wattline.sources import dataset, price_csv, responses
from wattline.sources.folders import materialize, read_or_empty
from wattline.sources.market_table import market_partition_value

STAGE = "extract"

_IMPORTED_FILES_SCHEMA = struct(path=TEXT, length=LONG, modified=LONG, market=TEXT)


def plan_api_calls(run: Run, load_requests: DataFrame) -> DataFrame:
    """Return the API calls the requests need (dry run), and save totals and invalid requests."""
    settings = run.settings.extraction
    windows = requests.publication_windows(load_requests, settings)
    invalid = windows.filter(col("status") == "invalid").select(
        *load_requests.columns, "status"
    )
    run.save("invalid_requests", invalid)
    run.save("call_totals", requests.call_totals(windows, settings))
    return requests.service_calls(windows, settings)


def checkpoint_responses(run: Run, raw_responses: DataFrame) -> DataFrame:
    """Parse responses once, checkpoint them by market, and quarantine rejected records."""
    parsed = responses.parse_responses(raw_responses).withColumn(
        "market", market_partition_value()
    )
    parsed = run.save("checkpoints", parsed, "valid", "market").drop("market")
    run.save("quarantined_responses", responses.get_rejected_records(parsed))
    return parsed


def extract(
    run: Run, raw_responses: DataFrame, load_requests: DataFrame | None = None
) -> StageReport:
    """Extract raw price rows from landed responses and save them for `read_extracted_prices`.

    Coverage is checked against `load_requests` if provided. The stage fails if it yields no rows.
    """
    parsed = checkpoint_responses(run, raw_responses)
    prices = run.save("extracted", responses.valid_prices(parsed))
    log_extraction_events(run, parsed, load_requests)
    return finish_extraction(run, prices)


def extract_ranges(
    run: Run,
    raw_responses: DataFrame,
    row_filter: Column,
    ranges: Sequence[LoadRange],
    nodes: DataFrame | None,
) -> StageReport:
    """Extract rows matching `row_filter` and check coverage of a route's `ranges` for `nodes`.

    If `nodes` is None, the nodes found in the responses are checked. Coverage gaps are logged and
    counted, but do not fail the stage.
    """
    parsed = checkpoint_responses(run, raw_responses)
    prices = run.save("extracted", responses.valid_prices(parsed).filter(row_filter))
    stored = (
        run.prices.read(load_range.process, load_range.first_day, load_range.last_day)
        for load_range in ranges
    )
    nodes = parsed.select("node_id").dropna() if nodes is None else nodes
    coverage = completeness.range_coverage(
        ranges, nodes, prices, reduce(DataFrame.union, stored)
    )
    coverage = run.save("coverage", coverage)
    outcomes = responses.summarize_response_outcomes(parsed)
    run.log_events(
        STAGE, events.response_events(outcomes), events.coverage_events(coverage)
    )
    return finish_extraction(run, prices, **coverage_counts(coverage))


def coverage_counts(coverage: DataFrame) -> dict[str, int]:
    """Sum the hour counts of a `range_coverage` result, keyed by metric name."""
    count_cols = ("expected", "received", "still_missing")
    totals = coverage.agg(*(F.sum(name).alias(f"hours_{name}") for name in count_cols))
    return totals.fillna(0).first().asDict()


def read_extracted_prices(run: Run) -> DataFrame:
    """Read the raw price rows written by this run's extraction stage."""
    return read_or_empty(run.output("extracted"), RAW_PRICES)


def log_extraction_events(
    run: Run, parsed: DataFrame, load_requests: DataFrame | None
) -> None:
    """Log responses without prices and, given requests, unpublished days and missing hours."""
    event_dfs = [events.response_events(responses.summarize_response_outcomes(parsed))]
    if load_requests is not None:
        windows = requests.publication_windows(load_requests, run.settings.extraction)
        event_dfs.append(events.request_events(windows))
        event_dfs.append(
            events.coverage_events(requests.coverage(windows, parsed, parsed))
        )
    run.log_events(STAGE, *event_dfs)


def finish_extraction(run: Run, prices: DataFrame, **extra_counts: int) -> StageReport:
    """Write the metrics record for the extracted `prices`, including any `extra_counts`."""
    market_counts = (
        count_if(col("process") == market).alias(f"rows_{market.lower()}")
        for market in MARKETS
    )
    totals = prices.agg(
        count("*").alias("rows"),
        *market_counts,
        count_distinct("node_id").alias("nodes"),
    )
    counts = totals.first().asDict() | extra_counts
    return run.finish(
        STAGE, counts, [] if counts["rows"] else ["no response held a usable price"]
    )


@exclusive
def merge(run: Run, raw: DataFrame) -> None:
    """Upsert raw price rows into the stored history, keeping the latest version of each hour.

    The merge is idempotent and independent of batching and row order. Rows are appended as change
    files, which `compact` later merges into the base partitions.
    """
    run.prices.merge(versions.drop_null_keys(raw))


@exclusive
def compact(run: Run) -> StageReport:
    """Compact the history's change files into its partitions so that reads avoid a shuffle."""
    run.prices.folder.required()
    return run.finish("compact", {"partitions": run.prices.compact()})


@exclusive
def import_history(run: Run, raw: DataFrame) -> None:
    """Merge rows that bypassed extraction, quarantining any with a null node ID or timestamp."""
    quarantine_null_keys(run, raw)
    merge(run, raw)


@exclusive
def import_new_files(run: Run, data_dir: str, market: str | None = None) -> None:
    """Run `import_history` on the `raw_prices` files not yet imported into the workspace.

    Files are identified by path, size and mtime, and recorded only after their rows are stored.
    """
    manifest = run.workspace / "imported_files"
    imported = read_or_empty(manifest, _IMPORTED_FILES_SCHEMA)
    imported = imported.filter(col("market").isNull() | (col("market") == lit(market)))
    files = dataset.list_table_files(run.spark, data_dir, "raw_prices")
    new_files = files.join(imported, files.columns, "anti")
    if paths := [file.path for file in new_files.select("path").collect()]:
        raw = dataset.read_files(run.spark, data_dir, "raw_prices", paths)
        import_history(run, dataset.filter_prices(raw, market and [market]))
        new_files.withColumn("market", lit(market).cast(TEXT)).write.parquet(
            manifest.path, "append"
        )


def quarantine_null_keys(run: Run, raw: DataFrame) -> None:
    """Quarantine the rows that `merge` drops for having a null node ID or timestamp."""
    run.save("quarantined_prices", versions.get_null_key_rows(raw))


def read_archives(run: Run, files: DataFrame) -> DataFrame:
    """Return the valid lines of archived CSVs, quarantining rejected files and lines."""
    return price_csv.valid_lines(
        _quarantine_lines(run, price_csv.parse_archives(files))
    )


@exclusive
def import_archives(run: Run, files: DataFrame) -> None:
    """Merge archived CSVs into the stored history without overwriting fetched rows.

    Archived rows have a null fetch timestamp, so they rank below any version that has one.
    """
    lines = read_archives(run, files).drop("file_id")
    merge(run, lines.withColumn("fecha_extraccion", lit(None).cast(TIMESTAMP)))


@exclusive
def import_csv(run: Run, path: str) -> None:
    """Merge the valid lines of the price CSV files at `path` into the stored history."""
    parsed = _quarantine_lines(run, price_csv.parse_csv_files(run.spark, path))
    merge(run, price_csv.valid_lines(parsed, "fecha_extraccion").drop("file_id"))


def _quarantine_lines(run: Run, parsed: DataFrame) -> DataFrame:
    parsed = materialize(parsed, "csv-lines")
    run.save("quarantined_lines", price_csv.rejected_lines(parsed))
    return parsed
