"""Gap detection and interpolation on a series' hourly grid, from its first to last timestamp."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    when,
)

from wattline.functions.numeric import pieces, integer_divide, signed_log
from wattline.functions.times import MICROS_PER_HOUR, add_hours, micros_between
from wattline.operators.partitioning import (
    time_ordered_window,
    cumulative_window,
    spread,
    whole,
)
from wattline.operators.versions import drop_null_keys
from wattline.schemas import PRICE_KEY, SERIES

_CHUNK_HOURS = 10_000


def with_slots(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the series' `first_ts`, whole hours elapsed as `slot`, and an `on_grid` flag."""
    elapsed = col("elapsed")
    return (
        df.withColumn("first_ts", F.min("ts").over(whole(time_ordered_window(keys))))
        .withColumn("elapsed", micros_between(col("first_ts"), col("ts")))
        .withColumns(
            {
                "slot": integer_divide(elapsed, MICROS_PER_HOUR),
                "on_grid": elapsed % MICROS_PER_HOUR == 0,
            }
        )
    )


def count_missing_slots() -> Column:
    """Return an aggregate counting missing grid hours over one series' distinct timestamps."""
    return F.max("slot") + 1 - count_if("on_grid")


def series_gaps(raw_df: DataFrame) -> DataFrame:
    """Return the series with missing hours, counting gaps without materializing the grid."""
    slots_df = with_slots(drop_null_keys(raw_df).select(*PRICE_KEY).distinct(), SERIES)
    running_count = count_if("on_grid").over(
        cumulative_window(time_ordered_window(SERIES))
    )
    is_contiguous = col("on_grid") & (running_count == col("slot") + 1)
    return (
        slots_df.withColumn("unbroken", is_contiguous)
        .groupBy("process", "node_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            (F.max("slot") + 1).alias("n_expected"),
            count_missing_slots().alias("n_missing"),
            add_hours(F.min("ts"), count_if("unbroken")).alias("first_missing"),
        )
        .filter(col("n_missing") > 0)
    )


def with_interpolated(prices_df: DataFrame) -> DataFrame:
    """Add `slot`, `on_grid` and the `y` of `interpolated_grid` to one market, inserting no rows."""
    y = when(col("on_grid"), _interpolate_y(col("slot"))).alias("y")
    return _with_interpolation_bounds(prices_df).select(
        *prices_df.columns, "slot", "on_grid", y
    )


def interpolated_grid(prices_df: DataFrame) -> DataFrame:
    """Fill the missing hours of one market's series, with `y` the interpolated signed log price.

    Gaps are linearly interpolated, trailing nulls are forward-filled, and hours before the first
    price stay null. Rows that are not `on_grid` are kept with a null `y` and are not used for
    interpolation.

    Gaps are split into chunks so that long ones are distributed across tasks.
    """
    # Each row expands to itself plus the missing grid hours before the next row.
    last_hour = coalesce(
        integer_divide(col("next_elapsed") - 1, MICROS_PER_HOUR), "slot"
    )
    chunks_df = (
        _with_interpolation_bounds(prices_df)
        .withColumn("piece", explode(sequence("slot", last_hour, lit(_CHUNK_HOURS))))
        .withColumn("stretch", integer_divide(col("piece"), _CHUNK_HOURS))
    )
    hours = sequence("piece", least(col("piece") + _CHUNK_HOURS - 1, last_hour))
    filled_df = spread(chunks_df, ["node_id", "stretch"]).withColumn(
        "hour", explode(hours)
    )

    hour = col("hour")
    is_inserted = hour > col("slot")
    is_on_grid = is_inserted | col("on_grid")
    return filled_df.select(
        "node_id",
        when(is_inserted, add_hours(col("first_ts"), hour))
        .otherwise(col("ts"))
        .alias("ts"),
        when(~is_inserted, col("pml")).alias("pml"),
        when(is_on_grid, _interpolate_y(hour)).alias("y"),
        is_inserted.alias("inserted"),
        is_on_grid.alias("on_grid"),
    )


def _with_interpolation_bounds(prices_df: DataFrame) -> DataFrame:
    """Add slots, the next row's elapsed time, and the nearest known values on either side."""
    window_spec = time_ordered_window()
    is_known = col("on_grid") & col("pml").isNotNull()
    known_cols = {
        "known_slot": when(is_known, col("slot")),
        "known_y": when(is_known, signed_log(col("pml"))),
    }
    bounds = {"next_elapsed": lead("elapsed").over(window_spec)}
    for name in ("slot", "y"):
        bounds[f"{name}_before"] = last(f"known_{name}", True).over(
            cumulative_window(window_spec)
        )
        bounds[f"{name}_after"] = expr(f"lead(known_{name}) IGNORE NULLS").over(
            window_spec
        )
    return (
        with_slots(prices_df, ["node_id"]).withColumns(known_cols).withColumns(bounds)
    )


def _interpolate_y(hour: Column) -> Column:
    y_before = col("y_before")
    fraction = (hour - col("slot_before")) / (col("slot_after") - col("slot_before"))
    return coalesce(y_before + (col("y_after") - y_before) * fraction, y_before)


def count_slots_before(first_ts: Column, day: date) -> Column:
    """Count the hours before `day` in the grid that starts at `first_ts`."""
    return pieces(
        micros_between(first_ts, lit(day).cast("timestamp_ntz")), MICROS_PER_HOUR
    )


def count_interpolated_hours(
    prices_df: DataFrame, before: date | None = None
) -> DataFrame:
    """Count each node's hours with a value in `interpolated_grid`, without materializing the grid.

    If `before` is given, only hours earlier than that day are counted.
    """
    first_priced_slot = F.min(
        when(col("on_grid") & col("pml").isNotNull(), col("slot"))
    )
    end_slot = F.max("slot") + 1
    if before is not None:
        end_slot = least(end_slot, count_slots_before(F.min("ts"), before))
    n_available = greatest(end_slot - first_priced_slot, lit(0))
    return (
        with_slots(prices_df, ["node_id"])
        .groupBy("node_id")
        .agg(n_available.alias("available"))
    )
