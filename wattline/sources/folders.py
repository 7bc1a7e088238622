"""Folder utilities for any Spark file system, and scratch tables in the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wattline.errors import InvalidInputError, MissingInputError

# Spark leaves this file in a folder once a write has been committed.
SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A path, resolved through Hadoop so that local disks, HDFS and object stores all work."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _resolved(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, so that a catalog does not treat it as relative."""
        file_system, path = self._resolved()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolved()
        return file_system.exists(path)

    def required(self) -> str:
        """Return the path, or raise `MissingInputError` if it does not exist."""
        if not self.exists():
            raise MissingInputError(f"{self.path} does not exist")
        return self.path

    def is_committed(self) -> bool:
        """Return whether a Spark write to this folder was committed."""
        return (self / SUCCESS_MARKER).exists()

    def children(self) -> list[Location]:
        if not self.exists():
            return []
        file_system, path = self._resolved()
        names = sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )
        return [self / name for name in names]

    def modification_times(self) -> dict[str, float]:
        """Return the modification time, in epoch seconds, of each file matching this glob path."""
        file_system, pattern = self._resolved()
        matches = file_system.globStatus(pattern) or ()
        return {
            status.getPath().toString(): status.getModificationTime() / 1000
            for status in matches
        }

    def has_partitions(self) -> bool:
        """Return whether this folder has partition subfolders. An empty write creates none."""
        return any("=" in child.name for child in self.children())

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to `target`, which must not exist."""
        file_system, path = self._resolved()
        if target.exists() or not file_system.rename(path, target._resolved()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        file_system, path = self._resolved()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        file_system, path = self._resolved()
        stream = file_system.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class UniqueFolder(Location):
    """A folder with a generated unique name. Only these folders are ever deleted."""

    def __init__(self, parent: Location, purpose: str):
        super().__init__(parent.spark, f"{parent.path}/{purpose}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder, success marker first, so a partial delete never looks committed."""
        file_system, path = self._resolved()
        file_system.delete(path.suffix(f"/{SUCCESS_MARKER}"), False)
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        file_system, path = self._resolved()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """Return wattline's folder in the checkpoint directory, which all executors can access."""
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise InvalidInputError(
                "set spark.checkpoint.dir to a folder all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="wattline-"))
        path = context.getCheckpointDir()
    return Location(spark, path) / "wattline"


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure the SparkContext has a checkpoint directory so that MLlib can truncate lineage.

    MLlib reads the directory from the context, which does not see settings made after startup.
    """
    folder = get_checkpoint_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder.path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> UniqueFolder:
    """Create a unique checkpoint subfolder that lasts until removed or the application exits."""
    folder = UniqueFolder(get_checkpoint_folder(spark), purpose)
    folder.remove_at_exit()
    return folder


def materialize(
    rows: DataFrame, purpose: str, within: UniqueFolder | None = None
) -> DataFrame:
    """Write `rows` to a scratch table that lasts until the application exits, and read it back.

    Unlike a cache, the table survives executor loss. It also allows column pruning and gives the
    planner an accurate size for choosing a join strategy. Iterative jobs pass a folder from
    `create_scratch_folder` as `within`, to delete each step's tables once the next step is written.
    """
    folder = UniqueFolder(within or get_checkpoint_folder(rows.sparkSession), purpose)
    rows.write.parquet(folder.path)
    folder.remove_at_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_table(
    rows: DataFrame, purpose: str, spark: SparkSession
) -> Iterator[DataFrame]:
    """Materialize `rows` for a long-running stream: read via `spark` and delete after use."""
    folder = UniqueFolder(get_checkpoint_folder(spark), purpose)
    try:
        rows.write.parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()


def read_or_empty(folder: Location, schema: StructType) -> DataFrame:
    """Read an optional Parquet folder, returning an empty DataFrame if it does not exist."""
    if folder.exists():
        return (
            folder.spark.read.schema(schema).parquet(folder.path).select(*schema.names)
        )
    return empty_dataframe(folder.spark, schema)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the columns of `schema`."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns)
