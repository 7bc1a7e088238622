"""Price CSV files with headers: line-by-line archive parsing and lossless export by market."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    when,
)

from wattline.functions.parsing import (
    first_failed_check,
    parse_integer,
    parse_number,
    parse_timestamp,
)
from wattline.schemas import PRICES, RAW_PRICES
from wattline.sources import headed_csv
from wattline.sources.folders import Location
from wattline.sources.market_table import (
    market_partition_value,
    partition_overwrite_writer,
)

_TEXT_FIELDS = ("process", "node_id", "fecha")
_ARCHIVE_FIELDS = (*_TEXT_FIELDS, "hora", *PRICES, "timestamp")
ARCHIVE_HEADER = ",".join(_ARCHIVE_FIELDS)


def parse_archives(files: DataFrame) -> DataFrame:
    """Parse each `csv_text` into one typed row per non-blank data line, or one row if rejected.

    Rows for invalid lines and rejected files include a `reason` and the offending `line`.
    """
    return _parse_lines(_explode_archive_lines(files))


def parse_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse files on disk like `parse_archives`, reading in parallel splits to handle any size.

    Lines are validated independently, so in a file with a different header they are all invalid.
    The file's modification time is used as the fetch time.
    """
    lines = spark.read.text(Location(spark, path).required()).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fecha_extraccion"),
        col("value").alias("line"),
        lit(None).cast("int").alias("line_number"),
        lit(None).cast("string").alias("file_problem"),
    )
    return _parse_lines(lines.filter(~col("line").isin("", ARCHIVE_HEADER)))


def _parse_lines(lines: DataFrame) -> DataFrame:
    outside_quotes = regexp_replace("line", '"[^"]*+"', "")
    format_error = first_failed_check(
        {
            "unclosed quote": outside_quotes.contains('"'),
            "wrong number of fields": size(split(outside_quotes, ","))
            != len(_ARCHIVE_FIELDS),
        }
    )
    schema = ", ".join(f"{name} string" for name in _ARCHIVE_FIELDS)
    fields = when(
        col("reason").isNull(), from_csv("line", lit(schema), headed_csv.DIALECT)
    )
    raw_fields = col("text")
    typed_columns = {
        **{name: raw_fields[name] for name in _TEXT_FIELDS},
        "hora": parse_integer(raw_fields["hora"]),
        **{name: parse_number(raw_fields[name]) for name in PRICES},
        "ts": parse_timestamp(raw_fields["timestamp"]),
    }
    value_error = first_failed_check(
        {
            **{f"missing {name}": _is_empty(raw_fields[name]) for name in _TEXT_FIELDS},
            "invalid hora": col("hora").isNull(),
            **{f"invalid {name}": _is_malformed_price(name) for name in PRICES},
            "invalid timestamp": col("ts").isNull(),
        }
    )
    return (
        lines.withColumn("reason", coalesce("file_problem", format_error))
        .withColumn("text", fields)
        .withColumns(typed_columns)
        .withColumn("reason", coalesce("reason", value_error))
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
        .drop("text", "file_problem")
    )


def _explode_archive_lines(files: DataFrame) -> DataFrame:
    """Explode files into data lines, numbered from 1. A rejected file emits only its first line."""
    text = coalesce("csv_text", lit(""))
    file_error = first_failed_check(
        {
            "empty file": text == "",
            "unknown header": ~text.rlike(rf"\A{ARCHIVE_HEADER}(\r?\n|\z)"),
        }
    )
    lines = files.withColumn("file_problem", file_error).select(
        "file_id",
        "file_problem",
        posexplode(split(text, r"\r?\n")).alias("index", "line"),
    )
    is_first = col("index") == 0
    is_data = ~is_first & (col("line") != "")
    return (
        lines.filter(
            when(col("file_problem").isNull(), is_data).otherwise(is_first)
        ).select(
            "file_id", "file_problem", (col("index") + 1).alias("line_number"), "line"
        )
        # Repartition before parsing to avoid skew, since one file may hold much of the archive.
        .repartition("file_id", "line_number")
    )


def _is_empty(text: Column) -> Column:
    return text.isNull() | (text == "")


def _is_malformed_price(column_name: str) -> Column:
    """Flag non-numeric prices, except empty and `NaN`, which archives use for missing values."""
    return col(column_name).isNull() & ~col(f"text.{column_name}").isin("", "NaN")


def valid_lines(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid parsed lines as price rows, including any `extra_columns`."""
    columns = ("file_id", *_TEXT_FIELDS, "hora", *PRICES, "ts", *extra_columns)
    return parsed.filter(col("reason").isNull()).select(*columns)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines and the first line of each rejected file, with the rejection reason."""
    columns = ("file_id", "line_number", "reason", "line")
    return parsed.filter(col("reason").isNotNull()).select(*columns)


def export_prices(prices: DataFrame, path: str) -> None:
    """Write raw price rows as CSV partitioned by market, with each file sorted by node and time.

    Only the partitions of the markets present in `prices` are overwritten.
    """
    rows = prices.select(*RAW_PRICES.names, market_partition_value().alias("market"))
    sorted_rows = headed_csv.with_times_as_text(
        rows.sortWithinPartitions("market", "node_id", "ts")
    )
    partition_overwrite_writer(sorted_rows, "market").options(**headed_csv.OPTIONS).csv(
        path
    )


def read_exported_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `export_prices` from its root folder or a single market partition."""
    return headed_csv.read_csv(Location(spark, path), RAW_PRICES)
