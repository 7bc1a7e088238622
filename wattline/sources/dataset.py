"""Readers for the input tables, stored in a single directory as `<table_name>.parquet`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from wattline import schemas
from wattline.functions.times import in_range
from wattline.sources.folders import Location

TABLE_SCHEMAS = {
    "raw_prices": schemas.RAW_PRICES,
    "load_requests": schemas.LOAD_REQUESTS,
    "landed_responses": schemas.LANDED_RESPONSES,
    "load_state": schemas.LOAD_STATE,
    "archive_files": schemas.ARCHIVE_FILES,
    "zone_nodes": schemas.ZONE_NODES,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Raise an error if it does not exist."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        _table_location(spark, data_dir, table_name).required()
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame | None:
    """Read an input table, or return None if it does not exist."""
    return (
        read_table(spark, data_dir, table_name)
        if _table_location(spark, data_dir, table_name).exists()
        else None
    )


def list_table_files(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """List an input table's files (`path`, `length` and `modified` time) without opening them."""
    files_df = spark.read.format("binaryFile").load(
        _table_location(spark, data_dir, table_name).required()
    )
    return files_df.select(
        "path", "length", unix_micros("modificationTime").alias("modified")
    )


def read_files(
    spark: SparkSession, data_dir: str, table_name: str, paths: Sequence[str]
) -> DataFrame:
    """Read a subset of an input table's files, given paths from `list_table_files`."""
    location = _table_location(spark, data_dir, table_name)
    reader = spark.read.schema(TABLE_SCHEMAS[table_name])
    options = {"basePath": location.path} if location.has_partitions() else {}
    return reader.options(**options).parquet(*paths)


def read_raw_prices(
    spark: SparkSession, data_dir: str, market: str | None = None
) -> DataFrame:
    """Read all stored versions of each node-hour, optionally filtered to one market."""
    return filter_prices(read_table(spark, data_dir, "raw_prices"), market and [market])


def filter_prices(
    df: DataFrame,
    markets: Sequence[str] | None = None,
    nodes: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Filter prices by market, node and time range, using predicates that push down to the scan.

    Both bounds are inclusive, and a date covers its whole day. Passing None disables that filter.
    """
    if markets is not None:
        df = df.filter(col("process").isin(list(markets)))
    if nodes is not None:
        df = df.filter(col("node_id").isin(list(nodes)))
    return df.filter(in_range("ts", start, end))


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream, including files that arrive later."""
    base_dir = Location(spark, data_dir)
    _table_location(spark, data_dir, table_name).required()
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a single-file path, but a glob matches a file or a directory.
    return reader.parquet(f"{base_dir.path}/{{{table_name}.parquet}}")


def _table_location(spark: SparkSession, data_dir: str, table_name: str) -> Location:
    return Location(spark, data_dir) / f"{table_name}.parquet"
