"""Per-node decomposition of one market's log prices into trend and daily and weekly seasonality.

Only observed rows are shuffled. Missing hours are interpolated inside the tasks, one block at a
time, so neither a long series nor an outlier timestamp can make a task run out of memory.
"""

from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    hour,
    lag,
    lead,
    least,
    lit,
    median,
    percentile,
    pmod,
    sort_array,
    struct,
    try_divide,
    var_pop,
    weekday,
    when,
)

from wattline import schemas
from wattline.functions.numeric import signed_log
from wattline.functions.times import HOURS_PER_WEEK, clock_hour, day_of
from wattline.models import stl
from wattline.models.order_statistics import rolling_median_and_mad, trailing_median
from wattline.operators.blocks import (
    replicate_to_blocks,
    with_series_position,
    assign_overlapping_blocks,
)
from wattline.operators.grid import count_slots_before, with_interpolated, with_slots
from wattline.operators.partitioning import (
    repartition_by_node,
    time_ordered_window,
    spread,
    whole,
)
from wattline.operators.robust_scale import is_warmed_up
from wattline.operators.series import Series, apply_per_series
from wattline.schemas import DOUBLE, INT, LONG, TIMESTAMP
from wattline.settings import AnomalySettings, DecompositionSettings

COMPONENT_COLUMNS = ("trend", "season_24", "season_168", "remainder")

_BLOCK_KEYS = ("node_id", "block")
_SEASONAL_COLUMNS = COMPONENT_COLUMNS[1:3]
_COMPONENT_SCHEMA = schemas.struct(
    ts=TIMESTAMP, y=DOUBLE, **dict.fromkeys(COMPONENT_COLUMNS[:-1], DOUBLE)
)
_SEASONAL_VALUE_SCHEMA = schemas.struct(
    season=INT, phase=INT, value=DOUBLE, weight=LONG
)
_RESIDUAL_SCHEMA = schemas.struct(
    ts=TIMESTAMP,
    **dict.fromkeys(("pml", "y", "trend", "season", "resid", "resid_mad"), DOUBLE),
)


def components(prices: DataFrame, settings: DecompositionSettings) -> DataFrame:
    """Decompose each grid hour's `y` into four additive components, skipping short histories."""
    decompose = partial(_decompose_block, settings=settings)
    decomposed = apply_per_series(
        _build_training_blocks(prices, settings),
        _BLOCK_KEYS,
        decompose,
        _COMPONENT_SCHEMA,
        "hour",
    )
    return decomposed.drop("block").withColumn(
        "remainder", expr("y - trend - season_24 - season_168")
    )


def variance_ratios(decomposed: DataFrame) -> DataFrame:
    """Return the ratio of each component's variance to that of `y`, per node.

    Components may be correlated, so the ratios need not sum to 1.
    """
    total_variance = var_pop("y")
    ratios = (
        try_divide(var_pop(name), total_variance).alias(f"{name}_share")
        for name in COMPONENT_COLUMNS
    )
    return decomposed.groupBy("node_id").agg(
        count("*").alias("n"), total_variance.alias("y_variance"), *ratios
    )


def fit_seasonal_profiles(
    prices: DataFrame,
    settings: DecompositionSettings,
    fit_before: date | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Return per-node arrays of each seasonal component's median at each `clock_hour` of its cycle.

    Profiles are fitted on data before `fit_before`, or on all history if it is None. Nodes with too
    little history are skipped. With `in_place`, blocks stay in their node's partition.
    """
    periods = settings.daily.period, settings.weekly.period

    def extract_seasonal_values(block: Series) -> Series:
        decomposed = _decompose_block(block, settings)
        columns = []
        hours = decomposed["ts"].astype("datetime64[h]").astype(np.int64)
        for season_index, (name, period) in enumerate(
            zip(_SEASONAL_COLUMNS, periods, strict=True)
        ):
            phases = hours % period
            values = decomposed[name]
            weights = np.ones(len(hours), np.int64)
            # Pre-aggregating to medians is exact if the block spans the series or all values are 0.
            if len(hours) == block["n_hours"][0] or not values.any():
                values = _median_cycle(values, period)
                phases, weights = phases[:period], np.bincount(phases)[phases[:period]]
            columns.append(
                (np.full(len(values), season_index), phases, values, weights)
            )
        return dict(
            zip(_SEASONAL_VALUE_SCHEMA.names, map(np.concatenate, zip(*columns)))
        )

    def collect_profile(season_index: int) -> Column:
        entries = collect_list(
            when(col("season") == season_index, struct("phase", "typical"))
        )
        return sort_array(entries)["typical"]

    blocks = _build_training_blocks(prices, settings, fit_before, in_place)
    return (
        repartition_by_node(
            apply_per_series(
                blocks,
                _BLOCK_KEYS,
                extract_seasonal_values,
                _SEASONAL_VALUE_SCHEMA,
                "hour",
            )
        )
        .groupBy("node_id", "season", "phase")
        .agg(percentile("value", 0.5, col("weight")).alias("typical"))
        .groupBy("node_id")
        .agg(
            *(
                collect_profile(season_index).alias(name)
                for season_index, name in enumerate(_SEASONAL_COLUMNS)
            )
        )
    )


def residuals(
    prices: DataFrame,
    profiles: DataFrame,
    settings: AnomalySettings,
    in_place: bool = False,
) -> DataFrame:
    """Compute each row's residual, `resid = y - trend - season`, and its rolling MAD.

    The seasonal component comes from `fit_seasonal_profiles`. The fitted trend would leak future
    data, so the trailing median over the previous week of the grid is used instead.
    """
    scale_settings = settings.scale
    fit_settings = settings.decomposition
    weekly_period = fit_settings.weekly.period
    window = time_ordered_window()

    def compute_block_residuals(block: Series) -> Series:
        y, on_grid = block["y"], block["on_grid"]
        trend = np.full(len(y), np.nan)
        slots = block["slot"][on_grid]
        trend[on_grid] = trailing_median(
            y[on_grid], weekly_period, fit_settings.min_trend_values, slots
        )
        resid = y - trend - block["season"]
        padded = np.concatenate([np.full(scale_settings.window, np.nan), resid])
        _, mad = rolling_median_and_mad(
            padded, block["warmed_up"], scale_settings.window, scale_settings.min_values
        )
        result = block | {"trend": trend, "resid": resid, "resid_mad": mad}
        return {
            name: result[name][~block["is_copy"]] for name in _RESIDUAL_SCHEMA.names
        }

    # A row affects the trend of the next week of on-grid rows, and each of those affects the scale
    # for one more window. The block overlap must cover both.
    last_position = F.max("position").over(whole(window))
    last_trend_position = expr(
        f"lead(if(on_grid, position, NULL), {weekly_period}) IGNORE NULLS"
    ).over(window)
    overlap_rows = least(
        last_trend_position + scale_settings.window, last_position
    ) - col("position")
    daily, weekly = (
        get(name, pmod(clock_hour(), F.size(name))) for name in _SEASONAL_COLUMNS
    )
    # Both sides are already partitioned by node. Without the sort-merge join hint, the planner may
    # broadcast the prices.
    df = (
        with_series_position(with_interpolated(prices.select("node_id", "ts", "pml")))
        .withColumn("reach", overlap_rows)
        .join(profiles.hint("merge"), "node_id")
        .withColumn("season", daily + weekly)
        .drop(*_SEASONAL_COLUMNS)
    )
    blocks = assign_overlapping_blocks(df, scale_settings.block_rows, col("reach"))
    blocks = blocks.withColumn("warmed_up", is_warmed_up(scale_settings)).drop(
        "reach", "position"
    )
    blocks = blocks if in_place else blocks.repartition(*_BLOCK_KEYS)
    return apply_per_series(
        blocks, _BLOCK_KEYS, compute_block_residuals, _RESIDUAL_SCHEMA
    ).drop("block")


def _build_training_blocks(
    prices: DataFrame,
    settings: DecompositionSettings,
    fit_before: date | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Return the observed `y` values needed to interpolate each block and its margins.

    `hour` is the offset from the node's first observation.
    """
    window = time_ordered_window()
    slot = col("slot")
    is_observed = col("on_grid") & col("pml").isNotNull()
    first_slot = F.min(when(is_observed, slot)).over(whole(window))
    end_slot = F.max(slot).over(whole(window)) + 1
    if fit_before is not None:
        end_slot = least(end_slot, count_slots_before(col("first_ts"), fit_before))
    observations = (
        with_slots(prices, ["node_id"])
        .withColumns({"hour": slot - first_slot, "n_hours": end_slot - first_slot})
        .filter(is_observed & (col("n_hours") >= settings.min_hours))
        .withColumn("since", lag("hour", default=0).over(window))
        .withColumn("until", lead("hour").over(window))
        .filter("since < n_hours")
    )
    margin = settings.margin_weeks * HOURS_PER_WEEK
    blocks = replicate_to_blocks(
        observations,
        greatest(col("since") - margin, lit(0)),
        least(col("until") + margin, col("n_hours") - 1),
        settings.block_weeks * HOURS_PER_WEEK,
    )
    blocks = blocks.select(
        *_BLOCK_KEYS, "ts", "hour", "n_hours", signed_log(col("pml")).alias("y")
    )
    return blocks if in_place else spread(blocks, _BLOCK_KEYS)


def _decompose_block(block: Series, settings: DecompositionSettings) -> Series:
    """Return the components of a block's grid hours, excluding its margins.

    If the block and its margins lie within a gap, `y` is linear and is treated as pure trend.
    """
    size = settings.block_weeks * HOURS_PER_WEEK
    margin = settings.margin_weeks * HOURS_PER_WEEK
    observed_hours = block["hour"]
    start = block["block"] * size
    hours = np.arange(
        max(start - margin, 0), min(start + size + margin, block["n_hours"][0])
    )
    y = np.interp(hours, observed_hours, block["y"])
    has_interior_point = (
        (observed_hours > hours[0]) & (observed_hours < hours[-1])
    ).any()
    decomposed = (
        stl.decompose(y, settings)
        if has_interior_point
        else (y, np.zeros_like(y), np.zeros_like(y))
    )
    ts = block["ts"][0] + (hours - observed_hours[0]).astype("timedelta64[h]")
    in_block = hours // size == block["block"]
    return {
        name: values[in_block]
        for name, values in zip(_COMPONENT_SCHEMA.names, (ts, y, *decomposed))
    }


def _median_cycle(values: np.ndarray, period: int) -> np.ndarray:
    """Return the median at each phase of the cycle covered by `values`."""
    padded = np.concatenate([values, np.full(-len(values) % period, np.nan)])
    return np.nanmedian(padded.reshape(-1, period)[:, : len(values)], axis=0)


def median_seasonal_profiles(prices: DataFrame) -> DataFrame:
    """Return each node's median log price by hour of week and by hour of day."""
    derived_cols = {
        "y": signed_log(col("pml")),
        "hora_dia": hour("ts"),
        "dia_semana": weekday(day_of()),
    }
    return (
        prices.filter(col("pml").isNotNull())
        .withColumns(derived_cols)
        .withColumn(
            "hourly_median", median("y").over(Window.partitionBy("node_id", "hora_dia"))
        )
        .groupBy("node_id", "dia_semana", "hora_dia")
        .agg(
            count("*").alias("n"),
            median("y").alias("weekly_median"),
            F.max("hourly_median").alias("hourly_median"),
        )
    )
