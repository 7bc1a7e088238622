"""Exact ranks and quantiles of groups that are far too large for one task.

Spark's `percentile` and ranking windows both move a group to a single partition, and a market is
half of all rows. This module instead counts distinct values, buckets them into ranges of similar
size, and ranks each range independently, offset by the cumulative count of the lower ranges.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    try_divide,
    when,
)

from wattline.operators.partitioning import cumulative_window, spread, task_count
from wattline.sources.folders import materialize

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_RANGES_PER_TASK = 4
_MAX_COLLECTED_VALUES = 2000
_POSITIONS_PER_CHUNK = 100_000


def value_counts(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count each distinct `value` per group as `weight`, and materialize the result for reuse."""
    counts_df = df.groupBy(*keys, value.alias("value")).agg(count("*").alias("weight"))
    return materialize(counts_df, "value-counts")


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based `position` within each group. The `order_by` columns must have no ties.

    A global sort range-partitions the rows, so that a large group is numbered in parallel.
    """
    sorted_df = df.sort(*keys, *order_by).withColumn("range", spark_partition_id())
    sorted_df = materialize(sorted_df, "sorted-rows")
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("range"))
    offsets_df = (
        sorted_df.groupBy(*keys, "range")
        .count()
        .withColumn("start", running_count - col("count"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "range").orderBy(*order_by)
    )
    position = (col("start") + row_number - 1).alias("position")
    return sorted_df.join(offsets_df, [*keys, "range"]).select(*df.columns, position)


def weighted_mean(value: Column) -> Column:
    """Return an aggregate over value counts for the mean of `value`, weighted by `weight`."""
    return try_divide(F.sum(value * col("weight")), F.sum("weight"))


def _with_range_ids(counts_df: DataFrame) -> DataFrame:
    """Bucket values into ranges. Boundaries are approximate, which affects balance, not results."""
    n_ranges = _RANGES_PER_TASK * task_count(counts_df.sparkSession)
    probabilities = [index / n_ranges for index in range(1, n_ranges)]
    edges = sorted(
        {0.0, *counts_df.approxQuantile("value", probabilities, 1 / n_ranges)}
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol="value", outputCol="range"
    )
    return bucketizer.transform(counts_df)


def rank_value_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank non-null values, adding `below` (count of smaller values) and group `n` and `mean`."""
    counts_df = _with_range_ids(counts_df.filter(col("value").isNotNull()))
    group_window = Window.partitionBy(*keys)
    range_stats_df = (
        counts_df.groupBy(*keys, "range")
        .agg(
            F.sum("weight").alias("size"), F.sum(expr("value * weight")).alias("total")
        )
        .select(
            *keys,
            "range",
            (F.sum("size").over(group_window.orderBy("range")) - col("size")).alias(
                "start"
            ),
            F.sum("size").over(group_window).alias("n"),
            (
                F.sum("total").over(group_window) / F.sum("size").over(group_window)
            ).alias("mean"),
        )
    )
    range_window = Window.partitionBy(*keys, "range").orderBy("value")
    running_count = F.sum("weight").over(cumulative_window(range_window))
    n_below = col("start") + running_count - col("weight")
    return (
        counts_df.join(range_stats_df, [*keys, "range"])
        .withColumn("below", n_below)
        .drop("range", "start")
    )


def quantile(probability: float) -> Column:
    """Aggregate a `rank_value_counts` group to the value interpolated at probability * (n - 1)."""

    def value_at(position: Column) -> Column:
        return F.max(when(col("below") <= position, col("value")))

    position = probability * (col("n") - 1)
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def single_quantile(values_df: DataFrame, probability: float) -> float | None:
    """Compute an exact, interpolated quantile of a stored `value` column, without shuffling it."""
    values_df = values_df.select("value").dropna()
    n = values_df.count()
    if n == 0:
        return None
    position = probability * (n - 1)
    values_by_rank = _values_at_ranks(
        values_df, n, {math.floor(position), math.ceil(position)}
    )
    lower = values_by_rank[math.floor(position)]
    upper = values_by_rank[math.ceil(position)]
    return lower + (upper - lower) * (position - math.floor(position))


def _values_at_ranks(values_df: DataFrame, n: int, ranks: set[int]) -> dict[int, float]:
    """Return the values at adjacent zero-based `ranks` among `n` values in ascending order.

    Approximate quantiles give tight lower and upper bounds, and exact counts then identify the
    bucket containing each rank. That bucket is thousands of times smaller, and is searched
    recursively until it holds a single distinct value or is small enough to collect.
    """
    if n <= _MAX_COLLECTED_VALUES:
        sorted_values = values_df.toArrow()["value"].sort()
        return {rank: sorted_values[rank].as_py() for rank in ranks}
    value = col("value")
    margin = 2 / SKETCH_ACCURACY
    probabilities = [
        max(min(ranks) / n - margin, 0.0),
        min(max(ranks) / n + margin, 1.0),
    ]
    low, high = values_df.agg(
        percentile_approx(value, probabilities, SKETCH_ACCURACY)
    ).first()[0]
    buckets = [
        (value < low, None),
        (value == low, low),
        ((value > low) & (value < high), None),
        ((value > low) & (value == high), high),
        (value > high, None),
    ]
    sizes = values_df.agg(*(count_if(predicate) for predicate, _ in buckets)).first()
    values_by_rank, offset = {}, 0
    for (predicate, constant_value), size in zip(buckets, sizes, strict=True):
        local_ranks = {
            rank - offset for rank in ranks if offset <= rank < offset + size
        }
        local_values = dict.fromkeys(local_ranks, constant_value)
        if local_ranks and constant_value is None:
            local_values = _values_at_ranks(
                values_df.filter(predicate), size, local_ranks
            )
        values_by_rank |= {offset + rank: local_values[rank] for rank in local_ranks}
        offset += size
    return values_by_rank


def explode_value_counts(ranked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand ranked value counts to one row per occurrence, with its zero-based `position`.

    Very frequent values are first split into chunks and distributed across tasks to avoid skew.
    """
    last_position = col("below") + col("weight") - 1
    chunk_start = explode(sequence("below", last_position, lit(_POSITIONS_PER_CHUNK)))
    chunk_end = least(col("piece") + (_POSITIONS_PER_CHUNK - 1), last_position)
    return spread(ranked_df.withColumn("piece", chunk_start), (*keys, "piece")).select(
        *keys, "value", "n", explode(sequence("piece", chunk_end)).alias("position")
    )
