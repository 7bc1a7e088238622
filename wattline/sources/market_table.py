"""A plain Parquet table partitioned by market, period and node bucket, updated per partition."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    pmod,
    url_encode,
    xxhash64,
)
from pyspark.sql.types import StructType

from wattline import schemas
from wattline.errors import InvalidInputError, WorkspaceBusyError
from wattline.functions.times import day_of, first_day_of_period, in_range, period_start
from wattline.operators.partitioning import (
    repartition_by_keys,
    estimate_partition_count,
)
from wattline.settings import StorageSettings
from wattline.sources.folders import (
    UniqueFolder,
    Location,
    empty_dataframe,
    read_or_empty,
)

# Partition values as strings: market, period start date and, if there are several buckets, bucket.
Partition = tuple[str, ...]

# Reduces rows to one per key. The input is already partitioned by a subset of the key columns.
Reduction = Callable[[DataFrame, Sequence[str]], DataFrame]

# Larger partitions are reduced and written in shards, sized so that several fit in one task.
SHARD_ROWS = 400_000

_STAGING_DIR = "_staging"
_LAYOUT_MARKER = "_layout"
_FALLBACK_LAYOUT = "month-1"
_PUBLISHED_MARKER = "_PUBLISHED"

# The folder name Spark uses for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def market_partition_value() -> Column:
    """Return the URL-encoded market partition value. The files keep the original `process`."""
    return url_encode("process")


def partition_overwrite_writer(rows: DataFrame, *partitions: str) -> DataFrameWriter:
    """Return a dynamic partition overwrite writer, which replaces only the partitions in `rows`."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partitions)


@dataclass(frozen=True)
class MarketTable:
    """A partitioned table whose read and update costs scale with the partitions accessed.

    Parquet cannot be modified in place, and overwriting a partition is not atomic, so an update
    first writes the new partition contents to a staging folder. If it is interrupted while
    publishing, readers use the staged rows and the next writer publishes them, so no data is lost.
    A table supports one writer at a time, and its `layout` cannot change. `confirm_writer` raises
    if it detects a concurrent writer, in which case the stale staged rows are discarded.
    """

    folder: Location
    schema: StructType
    time_column: str = "ts"
    layout: StorageSettings = StorageSettings(period="month")
    confirm_writer: Callable[[], None] = field(
        default=lambda: None, compare=False, repr=False
    )

    def has_market(self, market: str) -> bool:
        return self.folder_of((market,)).exists()

    def partitions(self, market: str | None = None) -> list[Partition]:
        """List the published partitions of one or all markets, based on folder names."""
        return self._listed(market, depth=len(self._partitions()))

    def partitions_of(self, batch: DataFrame) -> list[Partition]:
        """Return the partitions present in `batch`, collecting only one row per partition."""
        distinct_partitions = (
            batch.withColumns(self._partitions()).select(*self._partitions()).distinct()
        )
        return sorted(
            map(tuple, distinct_partitions.select(*self._partition_values()).collect())
        )

    def folder_of(self, partition: Partition) -> Location:
        """Return the folder for a partition or partition prefix."""
        folder = self.folder
        for name, value in zip(("market", self.layout.period, "bucket"), partition):
            folder /= f"{name}={quote(value, safe='+') or _HIVE_DEFAULT_PARTITION}"
        return folder

    def periods(self, market: str | None = None) -> list[date]:
        """Return the sorted start dates of non-empty periods, from folder names and staged rows."""
        partitions = self._listed(market, depth=2)
        if staged := self._unpublished():
            partitions += self.partitions_of(read_or_empty(staged, self.schema))
        return sorted({date.fromisoformat(start) for _, start, *_ in partitions})

    def read(
        self,
        market: str | None = None,
        start: date | None = None,
        end: date | None = None,
        without: Collection[Partition] = (),
    ) -> DataFrame:
        """Read one or all markets from `start` to `end`, with bounds as defined by `in_range`.

        Folders of other markets and periods are not listed. An unwritten table reads as empty.
        """
        if start is None and end is None:
            rows = self._stored([() if market is None else (market,)])
        else:
            rows = self._stored(self.within(self._listed(market, depth=2), start, end))
        if market is not None:
            rows = rows.filter(col("market") == market)
        if without:
            rows = rows.filter(~self._lies_in(without))
        return rows.filter(in_range(self.time_column, start, end)).select(
            *self.schema.names
        )

    def within(
        self, partitions: Iterable[Partition], start: date | None, end: date | None
    ) -> list[Partition]:
        """Return the `partitions` whose period overlaps the range from `start` to `end`."""
        first_day = first_day_of_period(start or date.min, self.layout.period)
        return [
            partition
            for partition in partitions
            if str(first_day) <= partition[1] <= str(end or date.max)
        ]

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing any other folders."""
        return (
            self._stored(partitions)
            .filter(self._lies_in(partitions))
            .select(*self.schema.names)
        )

    def read_beside(self, batch: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in `batch`."""
        return self.read_partitions(self.partitions_of(batch))

    def append_reduced(
        self, rows: DataFrame, key: Sequence[str], reduce: Reduction
    ) -> None:
        """Reduce `rows` to one per `key` and append them, leaving existing data files unchanged."""
        self.layout_marker().write_text("")
        reduced = self._reduced(rows, key, reduce)
        reduced.write.parquet(self.folder.path, "append", list(self._partitions()))

    def write_reduced(
        self, rows: DataFrame, key: Sequence[str], reduce: Reduction
    ) -> None:
        """Reduce `rows` to one per `key` and overwrite their partitions, as `write` does."""
        self._finish_interrupted_update()
        self.layout_marker().write_text("")
        reduced = self._reduced(rows, key, reduce)
        partition_overwrite_writer(reduced, *self._partitions()).parquet(
            self.folder.path
        )

    def write(self, rows: DataFrame) -> None:
        """Overwrite the partitions in `rows` without staging. Use only for recomputable data."""
        self._finish_interrupted_update()
        self._replace_partitions(rows)

    def update(self, batch: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Run `update_partitions` on the partitions present in `batch`."""
        self.update_partitions(self.partitions_of(batch), merge)

    def update_partitions(
        self, partitions: Collection[Partition], merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite `partitions` with the result of applying `merge` to their existing rows.

        If none of the partitions exist yet, there is no data to lose, so staging is skipped.
        """
        self._finish_interrupted_update()
        merged = merge(self.read_partitions(partitions))
        if not any(self.folder_of(partition).exists() for partition in partitions):
            self.confirm_writer()
            self._replace_partitions(merged)
            return
        staging_root = self.folder / _STAGING_DIR
        staged = UniqueFolder(
            staging_root, f"update-{len(staging_root.children()):06d}"
        )
        merged.write.parquet(staged.path)
        try:
            self.confirm_writer()
        except WorkspaceBusyError:
            staged.remove()
            raise
        self._replace_partitions(read_or_empty(staged, self.schema))
        staged.remove()

    def layout_marker(self) -> Location:
        """Return this layout's marker file, or raise if the table is stored in another layout."""
        layout_name = f"{self.layout.period}-{self.layout.node_buckets}"
        markers = (self.folder / _LAYOUT_MARKER).children()
        stored_layout = markers[0].name if markers else _FALLBACK_LAYOUT
        if stored_layout != layout_name and (markers or self.folder.has_partitions()):
            raise InvalidInputError(
                f"{self.folder.path} is stored as {stored_layout}, not {layout_name}"
            )
        return self.folder / _LAYOUT_MARKER / layout_name

    def _partitions(self) -> dict[str, Column]:
        period = self.layout.period
        n_buckets = self.layout.node_buckets
        start = period_start(day_of(self.time_column), period)
        bucket = {"bucket": pmod(F.hash("node_id"), n_buckets)} if n_buckets > 1 else {}
        return {"market": market_partition_value(), period: start, **bucket}

    def _partition_values(self) -> list[Column]:
        return [
            coalesce(col(name).cast("string"), lit("")) for name in self._partitions()
        ]

    def _lies_in(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate matching `partitions`, which may be prefixes of equal length."""
        depth = max(map(len, partitions), default=0)
        partition_key = concat_ws("/", *self._partition_values()[:depth])
        return partition_key.isin(["/".join(partition) for partition in partitions])

    def _listed(self, market: str | None, depth: int) -> list[Partition]:
        partitions = [() if market is None else (market,)]
        for _ in range(len(partitions[0]), depth):
            partitions = [
                (
                    *parent,
                    unquote(child.name.partition("=")[2]).replace(
                        _HIVE_DEFAULT_PARTITION, ""
                    ),
                )
                for parent in partitions
                for child in self.folder_of(parent).children()
                if "=" in child.name
            ]
        return partitions

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).withColumns(self._partitions())

    def _placed_schema(self) -> StructType:
        partition_types = dict(
            zip(self._partitions(), (schemas.TEXT, schemas.DATE, schemas.INT))
        )
        return StructType([*self.schema, *schemas.struct(**partition_types)])

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows, so file counts depend on partition size, not task count."""
        partition_columns = list(self._partitions())
        sort_columns = [
            name for name in ("node_id", self.time_column) if name in self.schema.names
        ]
        rebalanced = self._placed(rows).hint("rebalance", *partition_columns)
        return rebalanced.sortWithinPartitions(*partition_columns, *sort_columns)

    def _reduced(
        self, rows: DataFrame, key: Sequence[str], reduce: Reduction
    ) -> DataFrame:
        """Repartition and sort rows like `_arranged`, reducing them within the same shuffle.

        The input is read twice because it is counted first. Including the day in the shard key
        reduces skew from frequently fetched nodes while keeping adjacent hours together.
        """
        with_partitions = self._placed(rows)
        partition_columns = list(self._partitions())
        partition_sizes = with_partitions.groupBy(*partition_columns).count()
        n_rows, max_partition_rows = partition_sizes.agg(
            F.sum("count"), F.max("count")
        ).first()
        n_shards = math.ceil((max_partition_rows or 1) / SHARD_ROWS)
        shard = pmod(xxhash64("node_id", day_of(self.time_column)), n_shards)
        shuffle_keys = [*partition_columns, "shard"]
        n_partitions = estimate_partition_count(self.folder.spark, n_rows or 0)
        repartitioned = repartition_by_keys(
            with_partitions.withColumn("shard", shard), shuffle_keys, n_partitions
        )
        sort_columns = [*partition_columns, "node_id", self.time_column]
        group_keys = [
            *sort_columns,
            *(name for name in (*key, "shard") if name not in sort_columns),
        ]
        return (
            reduce(repartitioned, group_keys)
            .drop("shard")
            .sortWithinPartitions(*sort_columns)
        )

    def _replace_partitions(self, rows: DataFrame) -> None:
        self.layout_marker().write_text("")
        partition_overwrite_writer(self._arranged(rows), *self._partitions()).parquet(
            self.folder.path
        )

    def _scan(self, partitions: Collection[Partition]) -> DataFrame:
        spark = self.folder.spark
        schema = self._placed_schema()
        paths = [
            folder.path for folder in map(self.folder_of, partitions) if folder.exists()
        ]
        if not paths:
            return empty_dataframe(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _stored(self, partitions: Collection[Partition]) -> DataFrame:
        """Read `partitions`, overlaid with all unpublished rows from an interrupted update."""
        self.layout_marker()
        rows = self._scan(partitions)
        if staged := self._unpublished():
            staged_rows = read_or_empty(staged, self.schema)
            is_superseded = self._lies_in(self.partitions_of(staged_rows))
            rows = rows.filter(~is_superseded).unionByName(self._placed(staged_rows))
        return rows

    def _unpublished(self) -> Location | None:
        """Return the staging folder of a committed but unpublished update, if any.

        Every writer completes the previous update first, so only the latest can be unpublished.
        """
        for staged in (self.folder / _STAGING_DIR).children()[-1:]:
            if staged.is_committed() and not (staged / _PUBLISHED_MARKER).exists():
                return staged
        return None

    def _finish_interrupted_update(self) -> None:
        if staged := self._unpublished():
            self._replace_partitions(read_or_empty(staged, self.schema))
            (staged / _PUBLISHED_MARKER).write_text("")
