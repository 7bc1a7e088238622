"""Per-file row counts for each node of a stored table, used for row-based lookback reads.

Lags and windows are row-based, and series have gaps and different start times, so no fixed time
range is guaranteed to contain the required rows. The counts identify the files that do. The index
is read only as far back as needed: each node's first timestamp is stored separately and bounds the
search.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, substring_index, when

from wattline.functions.times import first_day_of_period
from wattline.schemas import LONG, SERIES, TEXT, TIMESTAMP, struct
from wattline.sources.folders import Location, empty_dataframe, read_or_empty
from wattline.sources.market_table import MarketTable
from wattline.sources.versioned_table import VersionedTable

_COUNTS_SCHEMA = struct(
    process=TEXT, node_id=TEXT, file=TEXT, first=TIMESTAMP, last=TIMESTAMP, n=LONG
)
_START_TIMES_SCHEMA = struct(node_id=TEXT, first=TIMESTAMP)


@dataclass(frozen=True)
class FileIndex:
    """Row count index for one `market` of `table`, stored in `folder` with the same partitioning.

    The index covers the base table, which changes only on compaction. Pending changes can only add
    rows, so a lookback computed without them still goes back far enough.
    """

    table: VersionedTable
    market: str
    folder: Location

    def refresh(self) -> None:
        """Reindex the partitions compacted since the last refresh, without listing any others."""
        base = self.table.base
        generation = self.table.generation()
        indexed_generation = self._counted_generation()
        if generation == indexed_generation or not base.has_market(self.market):
            return
        unindexed_changes = list(
            map(self.table.changes, range(indexed_generation or 0, generation))
        )
        if indexed_generation is not None and all(
            changes.folder.has_partitions() for changes in unindexed_changes
        ):
            partitions = {
                partition
                for changes in unindexed_changes
                for partition in changes.partitions(self.market)
            }
        else:
            partitions = base.partitions(self.market)

        rows = self._read(map(base.folder_of, partitions))
        relative_path = substring_index(
            "_metadata.file_path", f"/{self._market_folder.name}/", -1
        )
        time_column = base.time_column
        aggregations = (
            F.min(time_column).alias("first"),
            F.max(time_column).alias("last"),
            count("*").alias("n"),
        )
        by_file = rows.select(
            *SERIES, relative_path.alias("file"), time_column
        ).groupBy(*SERIES, "file")
        self._counts.write(by_file.agg(*aggregations))

        file_start_times = self._counts.read_partitions(partitions).select(
            *_START_TIMES_SCHEMA.names
        )
        by_node = file_start_times.unionByName(self._beginnings()).groupBy("node_id")
        start_times = by_node.agg(F.min("first").alias("first"))
        start_times.write.parquet(
            (self._beginnings_folder / str(generation)).path, "overwrite"
        )

    def with_starts(self, nodes: DataFrame, n_rows: int) -> DataFrame:
        """Add a `start` timestamp at least `n_rows` rows before each node's `since`.

        Only files that end before `since` are counted, so the lookback may include one extra
        period. If a node has fewer rows, `start` is null, meaning all of its rows are needed.
        The search starts with the periods a gapless series would need and widens only for gaps.
        """
        since = nodes.agg(F.min("since")).first()[0]
        if since is None:
            return nodes.withColumn("start", lit(None).cast(TIMESTAMP))
        lookback = timedelta(hours=2 * n_rows + 1)
        while True:
            search_start = since - min(lookback, since - datetime.min)
            nodes_with_start = _with_lookback_start(
                nodes, self._counts_from(search_start), n_rows
            )
            required_start = self._first_needed(nodes_with_start)
            if required_start is None or required_start >= search_start:
                return nodes_with_start
            lookback *= 4

    def versions_for(self, nodes: DataFrame) -> DataFrame:
        """Read pending changes and all files with rows for any of `nodes` from its `start` on."""
        files = []
        if required_start := self._first_needed(nodes):
            counts = self._counts_from(required_start).join(nodes, "node_id")
            matching_counts = counts.filter("start IS NULL OR last >= start")
            files = matching_counts.select("file").distinct().collect()
        base_rows = self._read(self._market_folder / file for [file] in files)
        return base_rows.unionByName(self.table.changes().read(self.market))

    def _first_needed(self, nodes: DataFrame) -> datetime | None:
        """Return the earliest base table timestamp needed by any of `nodes`, given its `start`."""
        indexed_nodes = nodes.join(self._beginnings(), "node_id")
        return indexed_nodes.agg(F.min(greatest("start", "first"))).first()[0]

    def _counts_from(self, start_time: datetime) -> DataFrame:
        first_day = first_day_of_period(start_time, self.table.base.layout.period)
        return self._counts.read(self.market, first_day)

    def _counted_generation(self) -> int | None:
        """Return the latest indexed generation. Start times, written last, mark it complete."""
        generation_folders = sorted(
            self._beginnings_folder.children(), key=lambda folder: -int(folder.name)
        )
        return next(
            (
                int(folder.name)
                for folder in generation_folders
                if folder.is_committed()
            ),
            None,
        )

    def _beginnings(self) -> DataFrame:
        generation = self._counted_generation()
        if generation is None:
            return empty_dataframe(self.folder.spark, _START_TIMES_SCHEMA)
        return read_or_empty(
            self._beginnings_folder / str(generation), _START_TIMES_SCHEMA
        )

    @property
    def _beginnings_folder(self) -> Location:
        return self.folder / "_beginnings"

    @property
    def _market_folder(self) -> Location:
        return self.table.base.folder_of((self.market,))

    @property
    def _counts(self) -> MarketTable:
        return MarketTable(self.folder, _COUNTS_SCHEMA, "first", self.table.base.layout)

    def _read(self, locations: Iterable[Location]) -> DataFrame:
        paths = (location.path for location in locations)
        return self.folder.spark.read.schema(self.table.base.schema).parquet(*paths)


def _with_lookback_start(nodes: DataFrame, counts: DataFrame, n_rows: int) -> DataFrame:
    newest_first = Window.partitionBy("node_id").orderBy(desc("first"))
    cumulative_rows = F.sum(when(col("last") < col("since"), col("n"))).over(
        newest_first
    )
    return (
        nodes.join(counts, "node_id", "left")
        .withColumn("far_enough", when(cumulative_rows >= n_rows, col("first")))
        .groupBy(*nodes.columns)
        .agg(F.max("far_enough").alias("start"))
    )
