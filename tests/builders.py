"""Builders for synthetic test data: price series, API responses and input files."""

import csv
import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattline.schemas import PRICES, RAW_PRICES
from wattline.sources.dataset import TABLE_SCHEMAS
from wattline.sources.versioned_table import VersionedTable

MONDAY = datetime(2025, 1, 6)
FETCHED_AT = datetime(2025, 4, 29, 6)
ZERO_PRICES = dict.fromkeys(PRICES, 0.0)


def hour(offset: float, start: datetime = MONDAY) -> datetime:
    return start + timedelta(hours=offset)


def make_price_row(
    ts: datetime, pml: float | None, node: str = "N1", market: str = "MDA", **overrides
) -> dict:
    pml = None if pml is None else float(pml)
    return {
        "process": market,
        "node_id": node,
        "fecha": f"{ts:%Y-%m-%d}",
        "hora": ts.hour + 1,
        "pml": pml,
        "pml_ene": None if pml is None else pml - 3,
        "pml_per": 2.0,
        "pml_cng": 1.0,
        "ts": ts,
        "fecha_extraccion": FETCHED_AT,
    } | overrides


def make_price_rows(
    prices: Iterable[float | None],
    node: str = "N1",
    market: str = "MDA",
    start: datetime = MONDAY,
    placeholders: Iterable[int] = (),
) -> list[dict]:
    """Build consecutive hourly rows, zeroing all four prices at the `placeholders` indices."""
    rows = [
        make_price_row(hour(index, start), pml, node, market)
        for index, pml in enumerate(prices)
    ]
    for index in placeholders:
        rows[index] |= ZERO_PRICES
    return rows


def make_seasonal_prices(n_hours: int, seed: int, noise_std: float = 12) -> np.ndarray:
    """Generate prices, rounded to cents, with a daily cycle, weekend dips and autocorrelated noise."""
    hours = np.arange(n_hours)
    shocks = np.random.default_rng(seed).normal(0, noise_std, n_hours)
    noise = np.convolve(shocks, 0.8 ** np.arange(40))[:n_hours]
    return (
        500 + 120 * np.sin(2 * np.pi * hours / 24) - 60 * (hours % 168 >= 120) + noise
    ).round(2)


def entry(ts: datetime, pml: object, **overrides) -> dict:
    fields = {"fecha": f"{ts:%Y-%m-%d}", "hora": str(ts.hour + 1), "pml": pml}
    return fields | {"pml_ene": pml, "pml_per": "0", "pml_cng": "0"} | overrides


def body(entries_by_node: dict[str | None, Sequence]) -> str:
    nodes = [
        {"clv_nodo": node, "Valores": values}
        for node, values in entries_by_node.items()
    ]
    return json.dumps({"status": "OK", "Resultados": nodes}, ensure_ascii=False)


def response(
    response_id: int, text: str | None, market: str = "MDA", **overrides
) -> dict:
    return {
        "response_id": response_id,
        "request_id": 1,
        "process": market,
        "chunk_start": MONDAY.date(),
        "chunk_end": MONDAY.date(),
        "http_status": 200,
        "body": text,
        "fecha_extraccion": FETCHED_AT + timedelta(days=1, minutes=response_id),
    } | overrides


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = RAW_PRICES
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Streaming queries ignore hidden files, so writing then renaming prevents partial reads.
    pq.write_table(table, table_dir / f".{name}")
    (table_dir / f".{name}").rename(table_dir / name)


def corrupt_partitions(table: VersionedTable, before: date) -> None:
    """Corrupt the partitions that start before the given date, so that reading one fails."""
    files = Path(table.folder.path).glob("market=*/*=*/*.parquet")
    old_files = [
        file for file in files if file.parent.name.partition("=")[2] < str(before)
    ]
    assert old_files
    for file in old_files:
        file.write_text("not Parquet")


def csv_lines(
    folder: Path | str, header: str, pattern: str = "*.csv"
) -> list[list[str]]:
    """Read the data rows of a folder's CSV files in filename order, without Spark."""
    rows = []
    files = sorted(Path(folder).glob(pattern))
    assert files
    for file in files:
        with file.open(newline="", encoding="utf-8") as handle:
            assert handle.readline() == header + "\n"
            rows += csv.reader(handle)
    return rows


def read_stage_metrics(workspace: Path | str, stage: str) -> dict:
    """Return the metrics record for the latest run of a stage."""
    return json.loads(
        max(Path(workspace, "metrics").glob(f"{stage}_2*.json")).read_text()
    )
