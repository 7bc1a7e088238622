"""Apply Python functions to whole texts in Arrow batches and add the results as columns."""

import pickle
import re
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, explode, length
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wattline.llm.expressions import unique_column_name, valid_text

_WHITESPACE = re.compile(rb"\s")
_SPLIT_BYTES = 1 << 18


def iter_words(text: bytes) -> Iterator[bytes]:
    """Iterate over words separated by ASCII whitespace, splitting long texts in chunks."""
    offsets = [0]
    while match := _WHITESPACE.search(text, offsets[-1] + _SPLIT_BYTES):
        offsets.append(match.start())
    return chain.from_iterable(
        text[start:end].split() for start, end in pairwise([*offsets, None])
    )


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return valid_text().cast("binary")


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size without requiring its class on the executors."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def annotate_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.StructArray]],
    schema_ddl: str,
    source: Column,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `func` to each task's batches of `source`.

    Only `source` is serialized to Python. Wrapping the result in `explode` prevents a downstream
    filter on the new columns from evaluating `func` a second time.
    """
    schema = StructType.fromDDL(schema_ddl)

    @arrow_udf(schema)
    def annotate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(batches)

    result_col = unique_column_name(rows, "found")
    annotated = rows.withColumn(result_col, explode(array(annotate_udf(source))))
    return annotated.drop(*schema.names).select("*", f"{result_col}.*").drop(result_col)


def annotate(
    rows: DataFrame,
    func: Callable[[Any], tuple],
    schema_ddl: str,
    source: Column | None = None,
) -> DataFrame:
    """Add the columns in `schema_ddl` by mapping `func` over `source` (default: `text_bytes`)."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_type)

    return annotate_batches(
        rows, map_batches, schema_ddl, text_bytes() if source is None else source
    )


def transform_texts(
    documents: DataFrame, func: Callable[[bytes], str | None]
) -> DataFrame:
    """Replace each text with `func(text)`, keeping the original when the result is None."""

    @arrow_udf("string")
    def transform_udf(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], pa.string())

    return refresh_char_counts(
        documents.withColumn("text", coalesce(transform_udf(text_bytes()), "text"))
    )


def refresh_char_counts(documents: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from `text`."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", length("text").cast("long"))
