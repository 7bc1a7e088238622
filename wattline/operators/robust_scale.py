"""Rolling median absolute deviation (MAD): an outlier-robust scale estimate without lookahead."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lag, when
from pyspark.sql.types import StructType

from wattline import schemas
from wattline.functions.numeric import TOLERANCE
from wattline.models.order_statistics import rolling_median_and_mad
from wattline.operators.blocks import with_series_position, assign_overlapping_blocks
from wattline.operators.partitioning import time_ordered_window
from wattline.settings import ScaleSettings

# Converts the MAD to a standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826


def with_rolling_mad(
    df: DataFrame,
    columns: Sequence[str],
    settings: ScaleSettings,
    skip_repartition: bool = False,
) -> DataFrame:
    """Add `<column>_median` and `<column>_mad` over the preceding rows of the same node.

    Deviations are taken from that same window's median, which no Spark window function supports.
    Both are null until a node has `window` rows, and wherever too few of them are non-null.

    A long series is distributed across tasks in blocks that overlap by the window size, unless
    `skip_repartition` keeps them in their node's partition. Rows are streamed in sorted batches,
    and only one window of values is buffered between batches.
    """
    window_size = settings.window
    input_cols = df.columns
    stat_cols = [
        f"{name}_{statistic}" for name in columns for statistic in ("median", "mad")
    ]

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = dict.fromkeys(columns, np.full(window_size - 1, np.nan))
        for batch in batches:
            warmed_up = batch["warmed_up"].to_numpy(zero_copy_only=False)
            results = []
            for name in columns:
                batch_values = batch[f"{name}_previous"].to_numpy(zero_copy_only=False)
                values = np.concatenate([buffers[name], batch_values])
                buffers[name] = values[len(batch_values) :]
                results += rolling_median_and_mad(
                    values, warmed_up, window_size, settings.min_values
                )
            stat_arrays = [
                pa.array(result, mask=np.isnan(result)) for result in results
            ]
            output_batch = pa.record_batch(
                batch.select(input_cols).columns + stat_arrays,
                names=input_cols + stat_cols,
            )
            yield output_batch.filter(pc.invert(batch["is_copy"]))

    # A warmed-up row's lookback window lies within its own block and the overlap rows before it,
    # so `compute_stats` does not need to track block boundaries.
    lag_cols = {
        f"{name}_previous": lag(name).over(time_ordered_window()) for name in columns
    }
    stats_schema = schemas.struct(**dict.fromkeys(stat_cols, schemas.DOUBLE))
    blocks_df = assign_overlapping_blocks(
        with_series_position(df.withColumns(lag_cols)), settings.block_rows, window_size
    )
    blocks_df = blocks_df.withColumn("warmed_up", is_warmed_up(settings))
    return (
        (blocks_df if skip_repartition else blocks_df.repartition("node_id", "block"))
        .sortWithinPartitions("node_id", "block", "position")
        .drop("block", "position")
        .mapInArrow(
            compute_stats,
            StructType(df.schema.fields + stats_schema.fields).toNullable(),
        )
    )


def is_warmed_up(settings: ScaleSettings) -> Column:
    """Match rows of overlapping blocks that are past the warm-up period and are not copies."""
    return ~col("is_copy") & (col("position") + 1 >= settings.window)


def mad_scale(column: str, floor: float = TOLERANCE) -> Column:
    """Convert the column's rolling MAD to a standard deviation; null if zero or below `floor`."""
    scale = MAD_TO_SIGMA * col(f"{column}_mad")
    return when((scale > 0) & (scale >= floor), scale)


def scale_by_mad(column: str, floor: float = TOLERANCE) -> Column:
    """Divide the column by its MAD scale, without centring it first."""
    return col(column) / mad_scale(column, floor)


def price_scales(prices_df: DataFrame, settings: ScaleSettings) -> DataFrame:
    """Return one market's prices with the median, MAD and scale of the preceding window."""
    return with_rolling_mad(
        prices_df.select("node_id", "ts", "pml"), ["pml"], settings
    ).select(
        "node_id",
        "ts",
        "pml",
        col("pml_median").alias("window_median"),
        col("pml_mad").alias("mad"),
        mad_scale("pml", floor=0).alias("scale"),
        scale_by_mad("pml", floor=0).alias("z"),
    )
