"""Partitioning and window helpers.

Price data has two kinds of group. A market, a zone or the versions of a frequently fetched node
are unbounded, so they are always partially aggregated or split. A deduplicated series is bounded
at 8,784 rows a year regardless of grid size, so it is the unit for Spark window functions. More
expensive operations split a series into overlapping `blocks` where the algorithm allows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, pmod

from wattline.sources.folders import materialize

MAX_BROADCAST_ROWS = 10_000
_TASKS_PER_CORE = 3

# A task can sort this many price rows in about 200 MB, without spilling to disk.
ROWS_PER_TASK = 1_000_000


def task_count(spark: SparkSession) -> int:
    """Return a partition count that keeps every core busy even when tasks are skewed.

    It never equals the session default, or Spark would reuse an earlier shuffle's partitioning.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions + 1, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count to sort `n_rows` in memory, or None if the default is enough.

    Adaptive query execution (AQE) coalesces small partitions, but does not split any for a sort.
    """
    n_parts = math.ceil(n_rows / ROWS_PER_TASK)
    return (
        n_parts
        if n_parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


def has_enough_parallelism(spark: SparkSession, n_parts: int | None) -> bool:
    """Return whether `n_parts` node partitions are enough to skip `spread` for expensive work."""
    return n_parts is not None and n_parts >= task_count(spark)


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], n_parts: int | None = None
) -> DataFrame:
    """Repartition by `keys` into `n_parts` partitions, or let Spark choose the count if omitted."""
    return rows.repartition(n_parts, *keys) if n_parts else rows.repartition(*keys)


def repartition_by_node(rows: DataFrame, n_parts: int | None = None) -> DataFrame:
    """Repartition deduplicated rows by node, so that all downstream windows share one shuffle."""
    return repartition_by_keys(rows, ["node_id"], n_parts)


def spread(rows: DataFrame, keys: Sequence[str] = ("node_id",)) -> DataFrame:
    """Repartition by `keys` for work that is compute-intensive relative to its data size.

    The partition count is explicit because AQE coalesces partitions by size in bytes, which
    would run many model fits on only a few cores.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)


def repartition_by_variant(
    rows: DataFrame, variant: Column, n_variants: int
) -> DataFrame:
    """Repartition by node and zero-based `variant`, so that each task handles only one variant."""
    n_shards = max(
        math.ceil(task_count(rows.sparkSession) / max(n_variants, 1)), _TASKS_PER_CORE
    )
    partition_id = variant * n_shards + pmod(F.hash("node_id"), n_shards)
    return rows.repartitionById(max(n_variants, 1) * n_shards, partition_id.cast("int"))


def time_ordered_window(keys: Sequence[str] = ("node_id",)) -> WindowSpec:
    """Return a window over each series, oldest first. The default keys assume a single market."""
    return Window.partitionBy(*keys).orderBy("ts")


def cumulative_window(order: WindowSpec) -> WindowSpec:
    """Return a window frame from the start of the partition through the current row."""
    return order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(order: WindowSpec) -> WindowSpec:
    """Return an unbounded window frame, keeping the ordering to share a sort with other windows."""
    return order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-group aggregates back to the rows of very large groups.

    The summary is broadcast if it has at most `MAX_BROADCAST_ROWS` rows. Otherwise it is
    materialized, because AQE can split a skewed partition only if both sides of the join come
    directly from a shuffle.
    """
    head = summary_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows <= MAX_BROADCAST_ROWS:
        summary_df = broadcast(
            rows.sparkSession.createDataFrame(head, summary_df.schema)
        )
    else:
        summary_df = materialize(summary_df, "summary")
    return rows.join(summary_df, list(keys))
