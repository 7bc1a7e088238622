"""Imputation of placeholders: hours that the source published as four zeros instead of a price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    format_string,
    least,
    lit,
    pmod,
    struct,
    when,
)

from wattline.functions.numeric import all_of
from wattline.functions.times import MICROS_PER_HOUR, hours_between, to_micros
from wattline.operators.partitioning import repartition_by_node
from wattline.operators.versions import get_latest_rows
from wattline.schemas import CLEAN_PRICES, DAY_AHEAD, PRICES, SERIES
from wattline.settings import RepairSettings


def is_zero_placeholder() -> Column:
    """Match rows whose four prices are all zero. A zero total with non-zero components is valid."""
    return all_of(col(name).eqNullSafe(0.0) for name in PRICES)


def needs_imputation() -> Column:
    """Match rows flagged as `placeholder` in the day-ahead market, the only one that is imputed."""
    return col("placeholder") & (col("process") == DAY_AHEAD)


def is_unresolved() -> Column:
    """Match day-ahead placeholders with no donor in the output of `impute_placeholders`."""
    return needs_imputation() & col("donor_offset").isNull()


def impute_placeholders(latest_df: DataFrame, settings: RepairSettings) -> DataFrame:
    """Impute each day-ahead placeholder from the same hour of the nearest week that has prices.

    Ties go to the earlier week. All four prices come from one donor row, and a placeholder is
    never a donor. If no donor is in range, the prices are set to null. The result has the clean
    columns plus a `placeholder` flag and the `donor_offset` in hours.

    A single window partitioned by hour of week finds every donor, whereas a self-join would
    shuffle the full history twice.
    """
    phase = pmod(to_micros(col("ts")), settings.period_hours * MICROS_PER_HOUR)
    hour_of_week_window = Window.partitionBy(*SERIES, "phase").orderBy("ts")
    is_day_ahead = col("process") == DAY_AHEAD
    helper_cols = {
        "phase": when(is_day_ahead, phase),
        "placeholder": is_zero_placeholder(),
        "offer": when(is_day_ahead & ~is_zero_placeholder(), struct("ts", *PRICES)),
    }
    candidates = {
        "past": expr("lag(offer) IGNORE NULLS").over(hour_of_week_window),
        "future": expr("lead(offer) IGNORE NULLS").over(hour_of_week_window),
    }
    candidate_offsets = {
        f"to_{side}": when(
            needs_imputation(), hours_between(col("ts"), col(f"{side}.ts"))
        )
        for side in candidates
    }
    min_distance = least(
        -col("to_past"), "to_future", lit(settings.tries * settings.period_hours)
    )
    offset = when(col("to_past") == -min_distance, -min_distance)
    offset = offset.when(col("to_future") == min_distance, min_distance)
    donor = when(col("donor_offset") < 0, col("past"))
    donor = donor.when(col("donor_offset") > 0, col("future"))
    price_cols = {
        name: when(needs_imputation(), donor[name]).otherwise(col(name))
        for name in PRICES
    }
    return (
        latest_df.withColumns(helper_cols)
        .withColumns(candidates)
        .withColumns(candidate_offsets)
        .withColumn("donor_offset", offset.cast("int"))
        .withColumns({**price_cols, "mda_imputed": col("donor_offset").isNotNull()})
        .select(*CLEAN_PRICES.names, "placeholder", "donor_offset")
    )


def repair(
    latest_df: DataFrame, settings: RepairSettings, n_parts: int | None = None
) -> DataFrame:
    """Impute placeholders and return clean rows, partitioned by node for downstream windows."""
    return impute_placeholders(
        repartition_by_node(latest_df, n_parts), settings
    ).select(*CLEAN_PRICES.names)


def clean_raw_prices(
    raw_df: DataFrame, settings: RepairSettings, n_parts: int | None = None
) -> DataFrame:
    """Deduplicate raw prices to their latest versions and impute placeholders."""
    return repair(get_latest_rows(raw_df, n_parts), settings, n_parts)


def count_imputations_by_offset(imputed_df: DataFrame) -> DataFrame:
    """Count placeholders by node and donor offset, labelling those with no donor `unresolved`."""
    offset = col("donor_offset")
    source = when(offset.isNull(), "unresolved").otherwise(
        format_string("t%+dh", offset)
    )
    return (
        imputed_df.filter(needs_imputation())
        .groupBy("node_id", source.alias("source"))
        .agg(
            count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(col("pml") < 0).alias("n_negative"),
        )
        .withColumn("n_flagged", F.sum("n").over(Window.partitionBy("node_id")))
    )
