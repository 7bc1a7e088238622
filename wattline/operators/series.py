"""Apply NumPy functions to individual time series, for operations with no Spark built-in.

Each series is passed as a dict: key columns as scalars and other columns as time-ordered arrays,
with NaN for null. The function returns a dict in the same format, or None to emit no rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Series = dict[str, Any]

# Cap the batch size, since each model has a memory overhead regardless of series length.
_MAX_SERIES_PER_BATCH = 48


def apply_per_series(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Series], Series | None],
    result_schema: StructType,
    order: str = "ts",
) -> DataFrame:
    """Apply `func` to each series. The output columns are `keys` followed by `result_schema`."""
    schema = _build_output_schema(df, keys, result_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_group(table: pa.Table) -> pa.Table:
        series = _to_series(table.sort_by(order), keys)
        return _to_table(series, keys, func(series), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def apply_per_cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[Series, Series], Series | None],
    result_schema: StructType,
) -> DataFrame:
    """Cogroup two DataFrames and apply `func` for each key present in both.

    Only the right side is sorted by timestamp.
    """
    schema = _build_output_schema(left, keys, result_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        if not (left_table.num_rows and right_table.num_rows):
            return arrow_schema.empty_table()
        left_series = _to_series(left_table, keys)
        right_series = _to_series(right_table.sort_by("ts"), keys)
        return _to_table(
            left_series, keys, func(left_series, right_series), arrow_schema
        )

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def apply_per_series_batch(
    df: DataFrame,
    batch_keys: Sequence[str],
    func: Callable[[list[Series]], Iterable[Series | None]],
    result_schema: StructType,
    rows_per_batch: int,
) -> DataFrame:
    """Batched `apply_per_series`, for functions that run faster on several short series at once.

    No series in `df` may span partitions. Each batch holds complete node series with the same
    `batch_keys` values, about `rows_per_batch` rows in total. `func` must return one result per
    series, independent of the other series in the batch.
    """
    keys = (*batch_keys, "node_id")
    schema = _build_output_schema(df, keys, result_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        all_series = _iter_series(record_batches, keys)
        for _, group in groupby(
            all_series, lambda series: [series[key] for key in batch_keys]
        ):
            for series_batch in _batch_series(group, rows_per_batch):
                for series, result in zip(
                    series_batch, func(series_batch), strict=True
                ):
                    yield from _to_table(
                        series, keys, result, arrow_schema
                    ).to_batches()

    return df.sortWithinPartitions(*keys, "ts").mapInArrow(process_partition, schema)


def _iter_series(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Series]:
    chunks = (chunk for batch in batches for chunk in _split_by_key(batch, keys))
    for _, group in groupby(chunks, lambda chunk: [chunk[key][0] for key in keys]):
        yield _to_series(pa.Table.from_batches(list(group)), keys)


def _split_by_key(batch: pa.RecordBatch, keys: Sequence[str]) -> list[pa.RecordBatch]:
    key_changed = np.any(
        [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys], axis=0
    )
    bounds = [0, *(np.flatnonzero(key_changed) + 1), batch.num_rows]
    return [batch[start:end] for start, end in pairwise(bounds)]


def _batch_series(
    all_series: Iterable[Series], rows_per_batch: int
) -> Iterator[list[Series]]:
    batch, n_rows = [], 0
    for series in all_series:
        batch.append(series)
        n_rows += len(series["ts"])
        if n_rows >= rows_per_batch or len(batch) == _MAX_SERIES_PER_BATCH:
            yield batch
            batch, n_rows = [], 0
    if batch:
        yield batch


def _build_output_schema(
    df: DataFrame, keys: Sequence[str], result_schema: StructType
) -> StructType:
    return StructType(
        [df.schema[key] for key in keys] + result_schema.fields
    ).toNullable()


def _to_series(table: pa.Table, keys: Sequence[str]) -> Series:
    return {
        name: (
            table[name][0].as_py()
            if name in keys
            else _to_numpy(table[name].combine_chunks())
        )
        for name in table.column_names
    }


def _to_numpy(column: pa.Array) -> np.ndarray:
    """Convert a column to a 1-D array, or a 2-D array if it holds equal-length lists."""
    if pa.types.is_list(column.type) and len(column.value_lengths().unique()) == 1:
        return _to_numpy(column.flatten()).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def _to_table(
    series: Series, keys: Sequence[str], result: Series | None, layout: pa.Schema
) -> pa.Table:
    """Convert a result to an Arrow table, repeating scalars on each row and mapping NaN to null."""
    if result is None:
        return layout.empty_table()
    values = {key: series[key] for key in keys} | result
    array_cols = {
        name for name, value in values.items() if isinstance(value, np.ndarray | list)
    }
    n_rows = max((len(values[name]) for name in array_cols), default=1)
    columns = [
        (
            pa.array(values[field.name], field.type, from_pandas=True)
            if field.name in array_cols
            else pa.repeat(
                pa.scalar(values[field.name], field.type, from_pandas=True), n_rows
            )
        )
        for field in layout
    ]
    return pa.Table.from_arrays(columns, schema=layout)
