"""Small synthetic test corpora, and helpers for inspecting results and query plans."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.plans import get_query_plan

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "ÄÖÜ İ ß\u00a0no\u2003break \U0001f600 \x00 \x1c\x85 中文",
    "line\r\nline\r\n\r\nline\n",
]


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words. Texts from different seeds share words but no passages."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ber",
        "co",
        "den",
        "el",
        "fi",
        "gor",
        "hu",
        "in",
        "ja",
        "ke",
        "lo",
        "mé",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    line_starts = range(0, n_words, words_per_line)
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "." for start in line_starts
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def add_passthrough_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a string column per name, plus two edge cases: a dotted column name and a map column."""
    extra_columns = {name: lit(f"own {name}") for name in (*names, "dotted.name")}
    return df.withColumns(extra_columns | {"tags": create_map(lit("key"), lit(1))})


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_by_id(data: DataFrame | pa.Table, key: str = "doc_id") -> dict:
    rows = (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def stored(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle exchange in the query plan."""
    return re.findall(
        r"^\(\d+\) Exchange\s+Input \[\d+\]: (.*)", get_query_plan(df), re.MULTILINE
    )


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, *names: str
) -> None:
    """Assert that the schemas match and the named passthrough columns kept their values."""
    assert result_df.dtypes == input_df.dtypes
    assert set(collect_row_counts(result_df, *names)) == {
        tuple(f"own {name}" for name in names)
    }
