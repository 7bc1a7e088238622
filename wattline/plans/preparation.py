"""Repair and feature stages, which transform the stored price history into model inputs.

The repair stage partitions rows by node. All downstream tables are bucketed by node, so this is
the only shuffle between the history and the features.
"""

import json
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, to_json
from pyspark.sql.types import StructType

from wattline.errors import InvalidInputError, MissingInputError
from wattline.functions.times import day_of, in_range
from wattline.operators import events, invariants, repair
from wattline.operators.features import build_features_prepartitioned
from wattline.operators.versions import get_latest_rows, drop_null_keys
from wattline.plans.run import Run, StageReport, exclusive
from wattline.schemas import CLEAN_PRICES, DAY_AHEAD, SERIES, TEXT, struct
from wattline.sources.market_table import market_partition_value
from wattline.sources.node_buckets import materialize_by_node

REPAIR_STAGE = "preprocess"
FEATURE_STAGE = "build_features"

_VIOLATION_TEMPLATE = "{rule}: {n_offending} of {n_checked} rows, such as {example}"


@dataclass(frozen=True)
class RepairResult:
    """Repaired rows in a temporary table, with their counts and any hard invariant violations."""

    traced: DataFrame
    counts: dict[str, int]
    problems: list[str]

    @property
    def clean(self) -> DataFrame:
        return self.traced.select(*CLEAN_PRICES.names)


def repair_and_validate(run: Run, current: DataFrame) -> RepairResult:
    """Repair the latest rows, then count, validate and materialize them in a single pass."""
    settings = run.settings.repair
    observation = Observation()
    is_imputed = col("mda_imputed")
    is_negative = (col("process") == DAY_AHEAD) & (col("pml") < 0)
    observed_df = repair.impute_placeholders(run.clean.deal(current), settings).observe(
        observation,
        to_json(invariants.verdicts(settings)).alias("verdicts"),
        count("*").alias("rows"),
        count_if(repair.needs_imputation()).alias("placeholders"),
        count_if(is_imputed).alias("imputed"),
        count_if(repair.is_unresolved()).alias("unresolved"),
        count_if(is_negative & ~is_imputed).alias("negative_original"),
        count_if(is_negative & is_imputed).alias("negative_imputed"),
    )
    repaired_df = materialize_by_node(observed_df, "repairs", run.clean.count())
    counts = observation.get
    violations = [
        check for check in json.loads(counts.pop("verdicts")) if not check["passed"]
    ]
    return RepairResult(
        repaired_df,
        counts,
        [_VIOLATION_TEMPLATE.format(**check) for check in violations],
    )


def log_repair_events(run: Run, repaired_df: DataFrame) -> None:
    """Log quality events for each node's imputed and unresolved placeholders."""
    run.log_events(
        REPAIR_STAGE,
        events.repair_events(repair.count_imputations_by_offset(repaired_df)),
    )


def finish_repair(run: Run, repairs: RepairResult) -> StageReport:
    """Write the metrics record. The stage fails on an invariant violation or empty input."""
    problems = repairs.problems if repairs.counts["rows"] else ["no stored prices"]
    return run.finish(REPAIR_STAGE, repairs.counts, problems)


@exclusive
def publish_clean(run: Run, repairs: RepairResult) -> StageReport:
    """Write the repaired rows to the clean table, unless they violate a hard invariant."""
    if not repairs.problems:
        _write_clean(run, repairs)
    log_repair_events(run, repairs.traced)
    return finish_repair(run, repairs)


@exclusive
def preprocess(run: Run, market: str | None = None) -> StageReport:
    """Run the repair stage: build the clean table from the history of one or all markets."""
    run.prices.folder.required()
    return publish_clean(run, repair_and_validate(run, run.prices.read(market)))


@exclusive
def prepare(run: Run, current: DataFrame) -> Run:
    """Repair the `current` rows, write their features, and return the run to read them from.

    Returns `run` itself unless the rows violate a hard invariant; see `_isolate_run_if_invalid`.
    """
    repairs = repair_and_validate(run, current)
    finish_repair(run, repairs)
    run = _isolate_run_if_invalid(run, repairs)
    publish_features(run, repairs.clean)
    return run


@exclusive
def prepare_all(run: Run, current: DataFrame) -> Run:
    """Like `prepare`, but also write the clean table and build the features from it."""
    repairs = repair_and_validate(run, current)
    finish_repair(run, repairs)
    run = _isolate_run_if_invalid(run, repairs)
    if repairs.counts["rows"]:
        _write_clean(run, repairs)
        publish_features(run, read_clean(run))
    return run


def _isolate_run_if_invalid(run: Run, repairs: RepairResult) -> Run:
    """Return `run`, or a copy with private stage tables if validation failed.

    Rows that violate a hard invariant never reach the shared clean and feature tables. Downstream
    outputs are still written under the run id, with the violation noted in every metrics record.
    """
    return run.with_private_stages(*repairs.problems) if repairs.problems else run


def _write_clean(run: Run, repairs: RepairResult) -> None:
    run.clean.write(repairs.clean.withColumn("market", market_partition_value()))


def read_clean(run: Run, market: str | None = None) -> DataFrame:
    """Read the clean table. Check the file schema first: an explicit one hides missing columns."""
    folder = (
        run.clean.folder if market is None else run.clean.folder / f"market={market}"
    )
    _require_clean_columns(run.spark.read.parquet(folder.required()))
    return run.clean.read(
        StructType([*CLEAN_PRICES, *struct(market=TEXT)]), folder
    ).drop("market")


def _require_clean_columns(rows: DataFrame) -> None:
    missing = [name for name in CLEAN_PRICES.names if name not in rows.columns]
    if missing:
        raise InvalidInputError(
            f"features are built from repaired rows, but these lack {missing}"
        )


def publish_features(run: Run, clean_df: DataFrame) -> StageReport:
    """Write the feature table for each market in `clean_df`."""
    _require_clean_columns(clean_df)
    run.features.write(stage_features(run, clean_df))
    return finish_features(run, clean_df)


def stage_features(run: Run, clean_df: DataFrame) -> DataFrame:
    """Compute features for `clean_df`, partitioned to match the feature table's buckets."""
    return build_features_prepartitioned(
        run.features.buckets.deal(clean_df), run.settings.features
    )


def finish_features(run: Run, clean_df: DataFrame) -> StageReport:
    """Write the feature stage's metrics from `clean_df`, which has one row per feature row."""
    is_test = in_range("ts", run.settings.features.test_start, None)
    totals_df = clean_df.agg(
        count("*").alias("rows"),
        count_distinct(*SERIES).alias("series"),
        count_if(~is_test).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
    )
    return run.finish(FEATURE_STAGE, totals_df.first().asDict())


@exclusive
def build_features(run: Run, market: str | None = None) -> StageReport:
    """Run the feature stage: build feature tables from the clean table for one or all markets."""
    return publish_features(run, read_clean(run, market))


def read_features(run: Run, market: str, stage: str) -> DataFrame:
    """Read one market's feature table. If it is missing, record `stage` as failed and raise."""
    if not run.features.has_market(market):
        message = f"{run.features.folder.path} has no {market} features"
        run.finish(stage, {}, [message])
        raise MissingInputError(message)
    return run.features.read(market)


def refresh_recent_features(run: Run, raw: DataFrame) -> DataFrame:
    """Recompute repairs and features over a trailing window, and return the refreshed rows.

    The oldest days are a warm-up period used only for imputation and lags. The rest overwrite the
    matching days of the stored feature table, leaving earlier days unchanged. If the window
    violates a hard invariant, its features are still returned but the stored table is not updated.
    """
    return _refresh(run, raw)[0]


def refresh(run: Run) -> StageReport:
    """Like `refresh_recent_features`, but read from the stored history, pruning older files."""
    run.prices.folder.required()
    lookback = timedelta(days=run.settings.features.trailing_days)
    periods = run.prices.periods()
    start = periods[-1] - lookback if periods else None
    return _refresh(run, run.prices.read(start=start))[1]


@exclusive
def _refresh(run: Run, raw: DataFrame) -> tuple[DataFrame, StageReport]:
    settings = run.settings.features
    raw = drop_null_keys(raw)
    latest_date = raw.agg(F.max(day_of())).first()[0]
    if latest_date is None:
        return run.features.read().limit(0), finish_repair(
            run, repair_and_validate(run, raw)
        )
    window_start = latest_date - timedelta(days=settings.trailing_days - 1)
    publish_start = window_start + timedelta(days=settings.warm_up_days)
    in_publish_range = in_range("ts", publish_start, None)

    repairs = repair_and_validate(
        run, get_latest_rows(raw.filter(in_range("ts", window_start, None)))
    )
    table = _isolate_run_if_invalid(run, repairs).features
    refreshed_df = stage_features(run, repairs.clean).filter(in_publish_range)
    table.update(
        repairs.clean.filter(in_publish_range),
        lambda df: df.filter(~in_publish_range).unionByName(refreshed_df),
    )
    return table.read(start=publish_start), finish_repair(run, repairs)
