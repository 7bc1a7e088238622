"""Context for a job run: its id, its settings and the workspace it reads and writes.

    prices/, clean/, features/     shared tables, partitioned by market
    <output>/run=<id>/             per-run outputs: forecasts, models, alerts, quarantine...
    quality/run=<id>/stage=<name>/ data quality events
    metrics/<stage>_<id>.json      one metrics record per stage
    writers/                       writer lock for the shared tables

A run never modifies another run's outputs. Rerunning with the same id overwrites its own.
"""

from __future__ import annotations

import json
import logging
import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import cached_property, reduce, wraps
from typing import Any, Concatenate, ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.types import MapType, StructType

from wattline import schemas
from wattline.errors import InvalidInputError
from wattline.operators.features import feature_schema
from wattline.operators.versions import current_of_stored, greatest_versions
from wattline.settings import DEFAULTS, Settings, StorageSettings
from wattline.sources.folders import (
    UniqueFolder,
    Location,
    empty_dataframe,
    read_or_empty,
    get_checkpoint_folder,
)
from wattline.sources.market_table import MarketTable, partition_overwrite_writer
from wattline.sources.node_buckets import NodeBucketedTable, StageTable
from wattline.sources.versioned_table import VersionedTable
from wattline.sources.writer_lock import WriterLock

log = logging.getLogger(__name__)

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")

_RUN_PARTITION_SCHEMA = schemas.struct(run=schemas.TEXT)
_METRICS_SCHEMA = schemas.struct(
    run_id=schemas.TEXT, stage=schemas.TEXT, counts=MapType(schemas.TEXT, schemas.LONG)
)


@dataclass(frozen=True)
class StageReport:
    """A stage's counts and any `problems` that caused it to fail."""

    stage: str
    counts: dict[str, int]
    problems: tuple[str, ...] = ()

    @property
    def succeeded(self) -> bool:
        return not self.problems


@dataclass(frozen=True)
class Run:
    """Run context passed to every stage. Create one with `Run.start`.

    Uses the workspace's shared clean and feature tables unless `private_stages` is set. Its
    `warnings` are included in every metrics record it writes.
    """

    workspace: Location
    settings: Settings
    run_id: str
    started: float = field(default_factory=time.monotonic)
    private_stages: Location | None = None
    warnings: tuple[str, ...] = ()

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        workspace: str | None = None,
        settings: Settings = DEFAULTS,
        run_id: str | None = None,
    ) -> Run:
        """Start a run. `run_id` defaults to the current UTC timestamp.

        If `workspace` is omitted, use a temporary one in the checkpoint folder, removed on exit.
        """
        run_id = run_id or f"{datetime.now(UTC):%Y%m%dT%H%M%S}"
        if not re.fullmatch(r"\d{8}T\d{6}", run_id):
            raise InvalidInputError(
                f"a run id looks like 20250505T060000, not {run_id!r}"
            )
        if not workspace:
            temp_folder = UniqueFolder(get_checkpoint_folder(spark), "workspace")
            temp_folder.remove_at_exit()
            workspace = temp_folder.path
        log.info("run %s works in %s", run_id, workspace)
        return cls(Location(spark, workspace), settings, run_id)

    @property
    def spark(self) -> SparkSession:
        return self.workspace.spark

    @cached_property
    def lock(self) -> WriterLock:
        """The writer lock required to modify the stored history or its derived tables."""
        lease_seconds = self.settings.storage.lease_seconds
        return WriterLock(
            self.workspace / "writers", f"run-{self.run_id}", lease_seconds
        )

    @property
    def prices(self) -> VersionedTable:
        """The price history table, with the latest version of every node-hour."""
        folder = self.workspace / "prices"
        layout = self.settings.storage
        base_table = MarketTable(
            folder, schemas.RAW_PRICES, "ts", layout, self.lock.confirm
        )
        return VersionedTable(
            base_table, schemas.PRICE_KEY, current_of_stored, greatest_versions
        )

    @property
    def clean(self) -> NodeBucketedTable:
        folder = (self.private_stages or self.workspace) / "clean"
        return NodeBucketedTable(
            folder, ("market",), self.settings.storage.stage_buckets
        )

    @property
    def features(self) -> StageTable:
        """The feature table. It is bucketed like the clean table, so monthly partitions suffice."""
        folder = (self.private_stages or self.workspace) / "features"
        layout = StorageSettings("month", stage_buckets=self.clean.count())
        return StageTable(folder, feature_schema(self.settings.features), layout=layout)

    def with_private_stages(self, *warnings: str) -> Run:
        """Return a copy of this run with isolated, temporary clean and feature tables."""
        temp_folder = UniqueFolder(get_checkpoint_folder(self.spark), "stages")
        temp_folder.remove_at_exit()
        return replace(
            self, private_stages=temp_folder, warnings=(*self.warnings, *warnings)
        )

    def output(self, name: str) -> Location:
        return self.workspace / name / f"run={self.run_id}"

    def outputs_of_all_runs(self, name: str, schema: StructType) -> DataFrame:
        """Read all committed `run` partitions of the named output."""
        folder = self.workspace / name
        schema_with_run = StructType([*schema, *_RUN_PARTITION_SCHEMA])
        if not (
            paths := [child.path for child in folder.children() if child.is_committed()]
        ):
            return empty_dataframe(self.spark, schema_with_run)
        return (
            self.spark.read.schema(schema_with_run)
            .option("basePath", folder.path)
            .parquet(*paths)
        )

    def save(
        self, name: str, df: DataFrame, *partition_cols: str, **options: Any
    ) -> DataFrame:
        """Write `df` as one of this run's outputs and read it back."""
        folder = self.output(name)
        df.write.options(**options).parquet(
            folder.path, "overwrite", list(partition_cols)
        )
        return read_or_empty(folder, df.schema)

    def log_events(self, stage: str, *event_dfs: DataFrame) -> None:
        """Write a stage's data quality report. Nothing is written if there are no events."""
        run_id_col = lit(self.run_id)
        report_df = reduce(DataFrame.unionByName, event_dfs).withColumns(
            {"run": run_id_col, "run_id": run_id_col, "stage": lit(stage)}
        )
        writer = partition_overwrite_writer(report_df.hint("rebalance"), "run", "stage")
        writer.parquet((self.workspace / "quality").path)

    def events(self) -> DataFrame:
        """Read the data quality events logged by this run."""
        return read_or_empty(self.output("quality"), schemas.QUALITY_EVENTS)

    def finish(
        self,
        stage: str,
        counts: dict[str, int],
        problems: Sequence[str] = (),
        **details: Any,
    ) -> StageReport:
        """Write a stage's metrics record."""
        report = StageReport(stage, counts, tuple(problems))
        record = {
            "stage": stage,
            "run_id": self.run_id,
            "status": "succeeded" if report.succeeded else "failed",
            "problems": report.problems,
            "warnings": self.warnings,
            "seconds_into_run": round(time.monotonic() - self.started, 1),
            "counts": counts,
            **details,
        }
        record_json = json.dumps(record, default=str)
        (self.workspace / "metrics" / f"{stage}_{self.run_id}.json").write_text(
            record_json + "\n"
        )
        log.log(logging.INFO if report.succeeded else logging.ERROR, "%s", record_json)
        return report

    def metrics(self) -> DataFrame:
        """Read the counts from this run's metrics records, one row per stage and metric."""
        metrics_glob = self.workspace / "metrics" / f"*_{self.run_id}.json"
        return (
            self.spark.read.schema(_METRICS_SCHEMA)
            .json(metrics_glob.path)
            .select("run_id", "stage", explode("counts").alias("metric", "amount"))
        )


def exclusive(
    job: Callable[Concatenate[Run, _Arguments], _Result],
) -> Callable[Concatenate[Run, _Arguments], _Result]:
    """Decorate a job to hold the writer lock, failing fast if another run holds it."""

    @wraps(job)
    def wrapper(
        run: Run, *args: _Arguments.args, **kwargs: _Arguments.kwargs
    ) -> _Result:
        with run.lock.held():
            return job(run, *args, **kwargs)

    return wrapper
