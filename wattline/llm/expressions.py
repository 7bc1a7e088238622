"""Column expressions that several corpus operators need."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

_FOLD_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, computing `value` once.

    An expression named inside the lambda of an array function is otherwise computed again for
    every element, which takes quadratic time on long texts.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def fold(
    items: Column, empty: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Aggregate an array in order with an associative `combine`, of which `empty` is the identity.

    Blocks are folded first and their results afterwards, so an accumulator that grows is copied
    whole once per block and not once per item.
    """

    def by_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_FOLD_BLOCK_SIZE))
        blocks = transform(
            starts,
            lambda start: aggregate(
                F.slice(values, start, _FOLD_BLOCK_SIZE), empty, combine
            ),
        )
        return aggregate(blocks, empty, combine)

    return let(items, by_blocks)


def valid_text(name: str = "text") -> Column:
    """A column as well-formed text: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def document_key() -> Column:
    """What identifies and orders documents: the id, nulls last, and then a hash of the text."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that clashes with none of the caller's."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name
