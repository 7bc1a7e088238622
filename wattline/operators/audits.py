"""Data quality checks that report their findings without raising exceptions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    unix_date,
    when,
)

from wattline.functions.numeric import TOLERANCE, all_not_null, row_sum
from wattline.operators.grid import (
    count_interpolated_hours,
    count_missing_slots,
    with_slots,
)
from wattline.operators.repair import is_zero_placeholder
from wattline.operators.versions import nullify_non_finite_prices
from wattline.schemas import COMPONENTS, PRICE_KEY, PRICES, SERIES
from wattline.settings import Settings


def audit_raw_integrity(raw_prices: DataFrame) -> DataFrame:
    """Audit each market's duplicates, nulls, gaps, component sums, negatives and placeholders.

    Aggregates all record versions in a single pass: by hour, then by series, then by market.
    """
    null_check_cols = ("node_id", "fecha", *PRICES, "ts")
    count_conditions = {
        "n_rows": lit(True),
        **{f"null_{name}": col(name).isNull() for name in null_check_cols},
        "n_negative": col("pml") < 0,
        "n_placeholders": is_zero_placeholder(),
    }
    residual = F.abs(col("pml") - row_sum(col(name) for name in COMPONENTS))
    sum_exprs = [F.sum(name).alias(name) for name in count_conditions]
    missing_hours = when(col("node_id").isNotNull(), count_missing_slots())

    hourly_stats = (
        nullify_non_finite_prices(raw_prices)
        .groupBy(*PRICE_KEY)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.max(residual).alias("residual"),
        )
    )
    series_stats = (
        with_slots(hourly_stats, SERIES)
        .groupBy(*SERIES)
        .agg(
            *sum_exprs,
            F.sum(col("n_rows") - 1).alias("n_duplicates"),
            coalesce(missing_hours, lit(0)).alias("n_missing_hours"),
            F.max("residual").alias("residual"),
        )
    )
    market_stats = series_stats.groupBy("process").agg(
        *sum_exprs,
        F.sum("n_duplicates").alias("n_duplicates"),
        F.sum("n_missing_hours").alias("n_missing_hours"),
        bround(F.max("residual"), 6).alias("max_residual"),
    )
    return market_stats.select(
        "process",
        "n_rows",
        "n_duplicates",
        *(f"null_{name}" for name in null_check_cols),
        "n_missing_hours",
        "max_residual",
        "n_negative",
        (col("n_negative") / col("n_rows")).alias("negative_share"),
        "n_placeholders",
    )


def negative_price_counts(clean_prices: DataFrame) -> DataFrame:
    """Count original and imputed negative prices for each series that has any."""
    is_negative = col("pml") < 0
    return (
        clean_prices.groupBy("process", "node_id")
        .agg(
            count("pml").alias("n_priced"),
            count_if(is_negative & ~col("mda_imputed")).alias("n_original"),
            count_if(is_negative & col("mda_imputed")).alias("n_imputed"),
            avg(is_negative.cast("double")).alias("negative_share"),
            F.min("pml").alias("lowest"),
        )
        .filter(col("lowest") < 0)
    )


def audit_frozen_leakage(features: DataFrame) -> DataFrame:
    """Check each series' daily frozen mean for leakage against previous-day and same-day means."""
    frozen = col("roll24_frozen_mean")
    is_constant = (count(frozen) == count("*")) & (F.min(frozen) == F.max(frozen))
    daily_stats = features.groupBy("process", "node_id", "fecha_dt").agg(
        F.max(frozen).alias("frozen_mean"),
        avg("pml").alias("own_mean"),
        ((count(frozen) == 0) | is_constant).alias("is_constant"),
    )
    prev_day = (
        Window.partitionBy(*SERIES).orderBy(unix_date("fecha_dt")).rangeBetween(-1, -1)
    )
    return daily_stats.withColumn(
        "previous_mean", F.max("own_mean").over(prev_day)
    ).select(
        "process",
        "node_id",
        "fecha_dt",
        "frozen_mean",
        "own_mean",
        "previous_mean",
        "is_constant",
        (F.abs(expr("frozen_mean - previous_mean")) < TOLERANCE).alias(
            "matches_previous"
        ),
        (F.abs(expr("frozen_mean - own_mean")) > TOLERANCE).alias("differs_from_own"),
    )


def audit_model_eligibility(
    realtime_prices: DataFrame, day_ahead_features: DataFrame, settings: Settings
) -> DataFrame:
    """Compare available and required history for each node and modelling task."""
    decomposition = count_interpolated_hours(realtime_prices).select(
        "node_id",
        lit("decompose").alias("task"),
        "available",
        lit(settings.anomaly.decomposition.min_hours).cast("long").alias("required"),
    )
    complete_row_counts = (
        count_if(all_not_null(("pml", *horizon.inputs))).alias(horizon.name)
        for horizon in settings.horizons
    )
    forecasts = (
        day_ahead_features.groupBy("node_id")
        .agg(*complete_row_counts)
        .unpivot("node_id", None, "task", "available")
        .withColumn("required", lit(1))
    )
    return decomposition.unionByName(forecasts).withColumn(
        "eligible", col("available") >= col("required")
    )
