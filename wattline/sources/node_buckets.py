"""Stage tables bucketed and sorted by node, so that the next stage can avoid a shuffle.

Spark reads bucketing metadata only from a catalog. Each folder therefore stores its own bucket
count, and is registered as an external table only while it is being opened or written.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattline.sources.folders import (
    UniqueFolder,
    Location,
    empty_dataframe,
    get_checkpoint_folder,
)
from wattline.sources.market_table import (
    MarketTable,
    Partition,
    partition_overwrite_writer,
)

_BUCKETS_MARKER = "_buckets"

# Stage tables are mostly floating-point data, which Snappy barely compresses.
_COMPRESSION = {"compression": "zstd"}


@dataclass(frozen=True)
class NodeBucketedTable:
    """A Parquet table partitioned by `partitions` and bucketed by node.

    The first write sets the bucket count to `n_wanted`, defaulting to the session's number of
    shuffle partitions. A table written without buckets stays unbucketed. Each node's rows are
    sorted by `order`.
    """

    folder: Location
    partitions: tuple[str, ...] = ()
    n_wanted: int | None = None
    order: str = "ts"

    def count(self) -> int:
        """Return the stored bucket count, or the count that the first write will use."""
        stored_counts = [
            int(marker.name) for marker in (self.folder / _BUCKETS_MARKER).children()
        ]
        default = int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
        return stored_counts[0] if stored_counts else self.n_wanted or default

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition by node, one bucket per task. Spark skips the shuffle if it is redundant."""
        return rows.repartition(self.count(), "node_id")

    def write(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows` with one sorted file per bucket."""
        self.write_dealt(self.deal(rows))

    def write_dealt(self, rows: DataFrame, **options: str) -> None:
        """Write without a shuffle. `rows` must still have the partitioning produced by `deal`."""
        n_buckets = self.count()
        writer = partition_overwrite_writer(rows, *self.partitions)
        writer = writer.options(**_COMPRESSION | options)
        if self._is_plain():
            writer.parquet(self.folder.path)
            return
        writer = writer.bucketBy(n_buckets, "node_id").sortBy("node_id", self.order)
        with _temp_table_name(self.folder.spark) as name:
            writer.saveAsTable(name, "parquet", path=self.folder.qualified())
        (self.folder / _BUCKETS_MARKER / str(n_buckets)).write_text("")

    def read(self, schema: StructType, subfolder: Location | None = None) -> DataFrame:
        """Read the table, or one `subfolder` of it, partitioned by node.

        `schema` must include the partition columns.
        """
        spark = self.folder.spark
        subfolder = subfolder or self.folder
        if not subfolder.exists():
            return empty_dataframe(spark, schema)
        base_path = self.folder.qualified()
        path = subfolder.qualified()
        if self._is_plain():
            return self.deal(
                spark.read.schema(schema).option("basePath", base_path).parquet(path)
            )
        with _temp_table_name(spark) as name:
            spark.sql(f"""
                CREATE TABLE {name} ({schema.toNullable().toDDL()})
                USING parquet OPTIONS (basePath {_quote_sql_string(base_path)})
                CLUSTERED BY (node_id) SORTED BY (node_id, {self.order}) INTO {self.count()} BUCKETS
                LOCATION {_quote_sql_string(path)}
            """)
            return spark.table(name)

    def has_buckets(self) -> bool:
        """Return whether a bucketed write has completed."""
        return (self.folder / _BUCKETS_MARKER).exists()

    def _is_plain(self) -> bool:
        return self.folder.has_partitions() and not self.has_buckets()


class StageTable(MarketTable):
    """A `MarketTable` bucketed by node. Writes are cheapest for input partitioned the same way."""

    @property
    def buckets(self) -> NodeBucketedTable:
        return NodeBucketedTable(
            self.folder, tuple(self._partitions()), self.layout.stage_buckets
        )

    def _replace_partitions(self, rows: DataFrame) -> None:
        self.layout_marker().write_text("")
        self.buckets.write(self._placed(rows))

    def _scan(self, partitions: Collection[Partition]) -> DataFrame:
        subfolder = self.folder_of(*partitions) if len(partitions) == 1 else None
        return self.buckets.read(self._placed_schema(), subfolder).filter(
            self._lies_in(partitions)
        )


def materialize_by_node(
    rows: DataFrame, purpose: str, n_buckets: int | None = None
) -> DataFrame:
    """Materialize `rows` bucketed by node, so that readers do not need to shuffle by node again."""
    table = NodeBucketedTable(
        UniqueFolder(get_checkpoint_folder(rows.sparkSession), purpose),
        n_wanted=n_buckets,
    )
    return _materialize_to_table(table.deal(rows), table)


def materialize_without_shuffle(
    rows: DataFrame, purpose: str, n_buckets: int | None = None
) -> DataFrame:
    """Like `materialize_by_node`, but skip the shuffle for rows already partitioned by bucket.

    This restores the partitioning metadata that Spark loses when rows pass through Python.
    """
    folder = UniqueFolder(get_checkpoint_folder(rows.sparkSession), purpose)
    return _materialize_to_table(rows, NodeBucketedTable(folder, n_wanted=n_buckets))


def _materialize_to_table(rows: DataFrame, table: NodeBucketedTable) -> DataFrame:
    table.write_dealt(rows)
    table.folder.remove_at_exit()
    return table.read(rows.schema)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Dropping it keeps the data files, so query plans that read them remain valid.
    """
    name = f"wattline_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
