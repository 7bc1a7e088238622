"""Split series into overlapping blocks to parallelize expensive per-series work across tasks.

Assigning row numbers takes a single pass that Spark can spill to disk. Later steps process one
block at a time, along with copies of the preceding rows needed for its lookback windows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, row_number, sequence

from wattline.functions.numeric import integer_divide
from wattline.operators.partitioning import time_ordered_window


def with_series_position(
    df: DataFrame, keys: Sequence[str] = ("node_id",)
) -> DataFrame:
    """Add each row's zero-based `position` within its series."""
    return df.withColumn("position", row_number().over(time_ordered_window(keys)) - 1)


def replicate_to_blocks(
    df: DataFrame, start: Column, end: Column, block_size: int
) -> DataFrame:
    """Replicate each row to every `block` overlapping positions `start` to `end`, inclusive."""
    block_ids = sequence(
        integer_divide(start, block_size), integer_divide(end, block_size)
    )
    return df.withColumn("block", explode(block_ids))


def assign_overlapping_blocks(
    df: DataFrame, block_size: int, overlap: Column | int
) -> DataFrame:
    """Assign rows from `with_series_position` to blocks, marking lookback copies with `is_copy`.

    Each row is copied to later blocks that start within `overlap` rows of it. Overlap is measured
    in rows rather than hours, so time gaps cannot truncate a window.
    """
    position = col("position")
    replicated = replicate_to_blocks(df, position, position + overlap, block_size)
    return replicated.withColumn(
        "is_copy", col("block") > integer_divide(position, block_size)
    )
