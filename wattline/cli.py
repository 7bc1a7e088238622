"""Command-line interface for running a pipeline, a single stage, a stream or a query."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattline import queries
from wattline.errors import InvalidInputError, MissingInputError, WorkspaceBusyError
from wattline.plans import (
    anomalies,
    extraction,
    forecast_review,
    forecasting,
    incremental,
    pooled_models,
    preparation,
    routes,
    saved_models,
    scheduled_loads,
    stage_csv,
)
from wattline.plans.exports import export_alerts, export_forecasts
from wattline.plans.run import Run, StageReport
from wattline.schemas import DAY_AHEAD, MARKETS, REAL_TIME
from wattline.settings import DEFAULTS, load_settings
from wattline.sources.dataset import (
    read_optional_table,
    read_table,
    filter_prices,
    stream_table,
)
from wattline.sources.folders import Location
from wattline.sources.price_csv import export_prices
from wattline.streaming import alerts, health, history

log = logging.getLogger(__name__)

ROUTES = {"daily": routes.daily, "realtime": routes.realtime, "full": routes.full}
PRODUCTS = {"forecasts": export_forecasts, "alerts": export_alerts}
STREAMS = {
    "upsert": (history.upsert_responses, "landed_responses"),
    "daily-prices": (history.maintain_daily_prices, "raw_prices"),
    "health": (health.maintain_health, "landed_responses"),
    "alerts": (alerts.maintain_alerts, "landed_responses"),
}

Command = Callable[[Run, argparse.Namespace], list[StageReport] | None]


def _import_history(run: Run, args: argparse.Namespace) -> None:
    """Merge new files from the raw_prices table into the workspace's price history."""
    extraction.import_new_files(run, args.data)


def _import_archive(run: Run, args: argparse.Namespace) -> None:
    """Merge the archive_files table into the price history without overwriting fetched prices."""
    extraction.import_archives(run, read_table(run.spark, args.data, "archive_files"))


def _import_csv(run: Run, args: argparse.Namespace) -> None:
    """Merge price CSV files with headers into the workspace's price history."""
    extraction.import_csv(run, args.path)


def _export_csv(run: Run, args: argparse.Namespace) -> None:
    """Export the price history, optionally filtered, as CSV with one directory per market."""
    run.prices.folder.required()
    prices_df = run.prices.read(args.market, args.start, args.end)
    export_prices(filter_prices(prices_df, nodes=args.nodes), args.path)


def _export_stages(run: Run, args: argparse.Namespace) -> list[StageReport]:
    """Export the cleaned history and each market's features to the workspace as CSV."""
    run.prices.folder.required()
    return stage_csv.export_stages(run, run.prices.read())


def _import_clean(run: Run, args: argparse.Namespace) -> list[StageReport]:
    """Build the feature tables from a clean table stored as CSV with headers."""
    return [stage_csv.import_clean(run, Location(run.spark, args.path))]


def _import_features(run: Run, args: argparse.Namespace) -> None:
    """Import feature tables from CSV with headers, for forecasting or anomaly detection."""
    stage_csv.import_features(run, Location(run.spark, args.path))


def _deliver(run: Run, args: argparse.Namespace) -> None:
    """Export the forecasts or alerts of the run given by --run-id as CSV with headers."""
    run.output(args.name).required()
    PRODUCTS[args.name](run)


def _route(run: Run, args: argparse.Namespace) -> list[StageReport]:
    """Run every stage from landed responses to forecasts or alerts."""
    landed_df = read_table(run.spark, args.data, "landed_responses")
    nodes_df = read_optional_table(run.spark, args.data, "zone_nodes")
    return ROUTES[args.name](run, landed_df, args.today, args.start, args.end, nodes_df)


def _extract(run: Run, args: argparse.Namespace) -> list[StageReport]:
    """Extract prices from landed responses, check coverage and merge them into the history."""
    landed_df = read_table(run.spark, args.data, "landed_responses")
    report = extraction.extract(
        run, landed_df, read_table(run.spark, args.data, "load_requests")
    )
    extraction.merge(run, extraction.read_extracted_prices(run))
    return [report]


def _load(run: Run, args: argparse.Namespace) -> None:
    """Incrementally load each series' overlap window and update the saved load state."""
    table_names = ("landed_responses", "load_requests", "zone_nodes", "load_state")
    *tables, state_df = (read_table(run.spark, args.data, name) for name in table_names)
    incremental.load(
        run, *tables, state_df.unionByName(incremental.read_load_state(run)), args.today
    )


def _work_off(run: Run, args: argparse.Namespace) -> None:
    """Load unprocessed landed responses one day at a time and show the load log."""
    scheduled_loads.work_off(run, read_table(run.spark, args.data, "landed_responses"))
    scheduled_loads.load_log(run).orderBy("run_date", "process", ascending=False).show()


def _compact(run: Run, _: argparse.Namespace) -> list[StageReport]:
    """Compact the price history's change files into its partitions."""
    return [extraction.compact(run)]


def _preprocess(run: Run, args: argparse.Namespace) -> list[StageReport]:
    """Clean the price history and write the clean table."""
    return [preparation.preprocess(run, args.market)]


def _features(run: Run, args: argparse.Namespace) -> list[StageReport]:
    """Build the feature tables from the clean table."""
    return [preparation.build_features(run, args.market)]


def _refresh(run: Run, _: argparse.Namespace) -> list[StageReport]:
    """Rebuild only the most recent days of the feature tables from the price history."""
    return [preparation.refresh(run)]


def _forecast(run: Run, args: argparse.Namespace) -> list[StageReport]:
    """Train on the day-ahead features and publish forecasts."""
    horizons = [
        horizon
        for horizon in run.settings.horizons
        if args.horizon in (None, horizon.name)
    ]
    return [forecasting.forecast(run, horizons)]


def _train_pooled(run: Run, _: argparse.Namespace) -> list[StageReport]:
    """Train, save and evaluate one model per horizon on the day-ahead features of all nodes."""
    features_df = preparation.read_features(run, DAY_AHEAD, pooled_models.STAGE)
    return [pooled_models.train(run, features_df)]


def _forecast_pooled(run: Run, args: argparse.Namespace) -> list[StageReport]:
    """Publish forecasts for every node using pooled models from an earlier run."""
    return [pooled_models.forecast(run, args.models)]


def _train_arimax(run: Run, _: argparse.Namespace) -> None:
    """Fit and save every node's ARIMAX models on the day-ahead features."""
    features_df = preparation.read_features(run, DAY_AHEAD, "arimax_training")
    for horizon in run.settings.horizons:
        saved_models.fit_arimax(run, features_df, horizon)


def _forecast_arimax(run: Run, args: argparse.Namespace) -> list[StageReport]:
    """Update an earlier run's ARIMAX model state with new observations and publish forecasts."""
    return [saved_models.forecast_with_arimax(run, args.models)]


def _train_forest(run: Run, _: argparse.Namespace) -> None:
    """Fit and save an isolation forest for each node on the real-time features."""
    saved_models.fit_forest(
        run, preparation.read_features(run, REAL_TIME, "forest_training")
    )


def _score_forest(run: Run, args: argparse.Namespace) -> None:
    """Score hourly real-time prices using isolation forests from an earlier run."""
    saved_models.score_with_forest(run, args.models, args.start)


def _review(run: Run, _: argparse.Namespace) -> None:
    """Evaluate the forecasts of every run in the workspace against the price history."""
    forecast_review.review(run)


def _detect(run: Run, _: argparse.Namespace) -> list[StageReport]:
    """Score the real-time features and publish alerts."""
    return [anomalies.detect(run)]


def _stream(run: Run, args: argparse.Namespace) -> None:
    """Run a streaming query that updates a table as new input files arrive."""
    start_stream, table = STREAMS[args.name]
    start_stream(
        run, stream_table(run.spark, args.data, table), args.every
    ).awaitTermination()


def _query(run: Run, args: argparse.Namespace) -> None:
    """Run a query on the input tables and save its result in the workspace."""
    query = discover_queries()[args.name]
    available_kwargs = {"settings": run.settings, "today": args.today}
    kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(query).parameters
        if name in available_kwargs
    }
    run.save(f"queries/{args.name}", query(run.spark, args.data, **kwargs)).show(
        truncate=40
    )


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{area}") for area in queries.AREAS
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    date_option = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    options = {
        "data": {"required": True, "help": "folder of input tables"},
        "path": {
            "required": True,
            "help": "where the CSV files are, or are to be written",
        },
        "today": {**date_option, "default": date.today()},
        "start": date_option,
        "end": date_option,
        "market": {"choices": MARKETS, "help": "default: all markets"},
        "nodes": {"nargs": "+", "help": "default: all nodes"},
        "horizon": {
            "choices": [horizon.name for horizon in DEFAULTS.horizons],
            "help": "default: both",
        },
        "models": {
            "required": True,
            "metavar": "RUN_ID",
            "help": "the run that saved the models",
        },
        "every": {"help": "keep running at this interval, such as '5 minutes'"},
    }

    def add_command(
        name: str, command: Command, *option_names: str, choices: Sequence[str] = ()
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if choices:
            subparser.add_argument("name", choices=choices)
        subparser.add_argument(
            "--workspace", required=True, help="folder of stored tables and outputs"
        )
        subparser.add_argument(
            "--settings", help="TOML file of settings that differ from the defaults"
        )
        subparser.add_argument("--run-id", help="repeat the run with this id")
        for option in option_names:
            subparser.add_argument(f"--{option}", **options[option])

    add_command("import", _import_history, "data")
    add_command("import-archive", _import_archive, "data")
    add_command("import-csv", _import_csv, "path")
    add_command("export-csv", _export_csv, "path", "market", "nodes", "start", "end")
    add_command("export-stages", _export_stages)
    add_command("import-clean", _import_clean, "path")
    add_command("import-features", _import_features, "path")
    add_command("route", _route, "data", "today", "start", "end", choices=list(ROUTES))
    add_command("extract", _extract, "data")
    add_command("load", _load, "data", "today")
    add_command("work-off", _work_off, "data")
    add_command("compact", _compact)
    add_command("preprocess", _preprocess, "market")
    add_command("features", _features, "market")
    add_command("refresh", _refresh)
    add_command("forecast", _forecast, "horizon")
    add_command("train-pooled", _train_pooled)
    add_command("forecast-pooled", _forecast_pooled, "models")
    add_command("train-arimax", _train_arimax)
    add_command("forecast-arimax", _forecast_arimax, "models")
    add_command("train-forest", _train_forest)
    add_command("score-forest", _score_forest, "models", "start")
    add_command("review", _review)
    add_command("detect", _detect)
    add_command("deliver", _deliver, choices=list(PRODUCTS))
    add_command("stream", _stream, "data", "every", choices=list(STREAMS))
    add_command("query", _query, "data", "today", choices=sorted(discover_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return 0 (success), 1 (stage failed), 2 (bad input) or 3 (workspace busy)."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattline").setLevel(logging.INFO)
    try:
        settings = load_settings(args.settings) if args.settings else DEFAULTS
        spark = SparkSession.builder.appName("wattline").getOrCreate()
        reports = args.command(
            Run.start(spark, args.workspace, settings, args.run_id), args
        )
    except (MissingInputError, InvalidInputError) as error:
        log.error("%s", error)
        return 2
    except WorkspaceBusyError as error:
        log.error("%s", error)
        return 3
    return 0 if all(report.succeeded for report in reports or ()) else 1
