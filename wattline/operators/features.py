"""Model features without lookahead: lags, rolling and frozen statistics, and calendar features.

Offsets count rows of a series, not hours. All windows share one partitioning, and none needs a
join, so rows that are already partitioned by node are not shuffled again.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    log,
    row_number,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from wattline import schemas
from wattline.functions.numeric import all_not_null, finite_or_null, signed_log
from wattline.functions.times import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    add_hours,
    calendar_features,
    day_of,
    train_test_label,
)
from wattline.operators.partitioning import (
    repartition_by_node,
    time_ordered_window,
    whole,
)
from wattline.schemas import SERIES
from wattline.settings import CYCLIC_INPUTS, FROZEN_INPUTS, FeatureSettings

RATIO_INPUTS = (
    "f_ratio_roll24",
    "f_ratio_roll168",
    "f_ratio_lag24",
    "f_ratio_lag168",
    "f_delta1",
    "f_vol_local",
    "f_vol_ratio",
)

# Maximum number of sub-windows pooled into one rolling window.
_MAX_PARTS = 7

# Added to the numerator and denominator so that a ratio stays defined for a zero price.
_RATIO_EPSILON = 1e-6


def _hourly_feature_schema(settings: FeatureSettings) -> StructType:
    lag_names = (f"pml_lag{lag}" for lag in settings.lags)
    rolling_names = (
        f"pml_roll{size}_{stat}"
        for size in settings.windows
        for stat in ("mean", "std")
    )
    return schemas.struct(
        **dict.fromkeys((*lag_names, *rolling_names), schemas.DOUBLE),
        fecha_dt=schemas.DATE,
        **dict.fromkeys(("hora_dia", "dia_semana", "is_weekend", "mes"), schemas.INT),
        **dict.fromkeys(CYCLIC_INPUTS, schemas.DOUBLE),
    )


def feature_schema(settings: FeatureSettings) -> StructType:
    """Return the feature table schema for the configured lags and windows."""
    extra_schema = schemas.struct(
        **dict.fromkeys(("pml_log", *FROZEN_INPUTS), schemas.DOUBLE), split=schemas.TEXT
    )
    return StructType(
        schemas.CLEAN_PRICES.fields
        + _hourly_feature_schema(settings).fields
        + extra_schema.fields
    )


def build_features(clean_df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Build the feature table: clean rows with their features, signed log price and `split`."""
    return build_features_prepartitioned(repartition_by_node(clean_df), settings)


def build_features_prepartitioned(
    clean_df: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Like `build_features`, for input already partitioned by node, with any partition count."""
    return (
        _with_features(clean_df.select(*schemas.CLEAN_PRICES.names), settings, SERIES)
        .withColumns(
            {
                "pml_log": signed_log(col("pml")),
                "split": train_test_label(day_of(), settings.test_start),
            }
        )
        .select(*feature_schema(settings).names)
    )


def _with_features(
    prices_df: DataFrame, settings: FeatureSettings, keys: Sequence[str]
) -> DataFrame:
    """Add all model features. The input needs `keys`, `ts` and `pml`, partitioned by node."""
    # Ordering by day and then by time lets the daily windows share one sort with the others.
    window_spec = Window.partitionBy(*keys).orderBy("fecha_dt", "ts")
    df = _with_frozen_stats(
        prices_df.withColumn("fecha_dt", day_of()), keys, window_spec
    )
    for size in sorted(settings.windows):
        df = _with_rolling_stats(df, size, window_spec)
    lag_cols = {
        f"pml_lag{lag}": F.lag("pml", lag).over(window_spec) for lag in settings.lags
    }
    return df.withColumns(lag_cols).withColumns(calendar_features())


def _pooled_stats(
    prefix: str, means: Sequence[str], stds: Sequence[str], part_size: int
) -> dict[str, Column]:
    """Pool the statistics of equal-sized sub-windows into `<prefix>_mean` and `<prefix>_std`.

    The total sum of squares is the between-group plus the within-group sum of squares. It is null
    if any input is null. Means are shifted by the first mean, so that constant prices give a
    variance of exactly zero.
    """
    n_subwindows = len(means)
    deltas = [f"({mean} - {means[0]})" for mean in means[1:]]
    mean_delta = f"(({' + '.join(deltas)}) / {n_subwindows})"
    sum_squares = " + ".join(f"{delta} * {delta}" for delta in deltas)
    ss_between = f"{sum_squares} - {n_subwindows} * {mean_delta} * {mean_delta}"
    sum_variances = " + ".join(f"{std} * {std}" for std in stds) or "0"
    ss_total = f"{part_size} * ({ss_between}) + {part_size - 1} * ({sum_variances})"
    return {
        f"{prefix}_mean": expr(f"{means[0]} + {mean_delta}"),
        f"{prefix}_std": expr(f"sqrt(({ss_total}) / {n_subwindows * part_size - 1})"),
    }


def _with_rolling_stats(df: DataFrame, size: int, window_spec: WindowSpec) -> DataFrame:
    """Add the mean and sample standard deviation of the previous `size` rows.

    Both are null unless all of those rows have a price. Spark recomputes a sliding frame for every
    row, and running sums would lose precision. A long window is therefore pooled from a few
    sub-windows: 168 rows from seven of 24, and 24 from six of 4.
    """
    prefix = f"pml_roll{size}"
    if f"{prefix}_mean" in df.columns:
        return df
    n_subwindows = max(
        divisor for divisor in range(1, _MAX_PARTS + 1) if size % divisor == 0
    )
    if n_subwindows in (1, size):
        frame = window_spec.rowsBetween(-size, -1)
        is_full = count("pml").over(frame) == size
        mean, std = (
            when(is_full, agg("pml").over(frame)) for agg in (avg, stddev_samp)
        )
        return df.withColumns({f"{prefix}_mean": mean, f"{prefix}_std": std})

    part_size = size // n_subwindows
    means, stds = (
        {
            f"{stat}{index}": F.lag(
                f"pml_roll{part_size}_{stat}", index * part_size
            ).over(window_spec)
            for index in range(n_subwindows)
        }
        for stat in ("mean", "std")
    )
    return (
        _with_rolling_stats(df, part_size, window_spec)
        .withColumns(means | stds)
        .withColumns(_pooled_stats(prefix, list(means), list(stds), part_size))
        .drop(*means, *stds)
    )


def _with_frozen_stats(
    df: DataFrame, keys: Sequence[str], window_spec: WindowSpec
) -> DataFrame:
    """Add statistics as of the end of the previous day, held constant throughout the day.

    `roll24_frozen_*` summarize the prices of the previous day that has rows. `roll168_frozen_*`
    summarize the daily means of the seven previous such days.
    """
    day_window = whole(time_ordered_window([*keys, "fecha_dt"]))
    mean = avg("pml").over(day_window)
    std = stddev_samp("pml").over(day_window)
    daily_stats = struct(mean.alias("mean"), std.alias("std"))
    # Only the last row of a day holds its statistics, so IGNORE NULLS lags by whole days.
    daily_lags = {
        f"day{lag}": expr(f"lag(closing, {lag}) IGNORE NULLS").over(window_spec)
        for lag in range(1, DAYS_PER_WEEK + 1)
    }
    frozen_cols = {
        "roll24_frozen_mean": col("day1.mean"),
        "roll24_frozen_std": col("day1.std"),
        **_pooled_stats(
            "roll168_frozen", [f"{name}.mean" for name in daily_lags], [], part_size=1
        ),
    }
    return (
        df.withColumn(
            "closing", when(col("ts") == F.max("ts").over(day_window), daily_stats)
        )
        .withColumns(daily_lags)
        .withColumns(frozen_cols)
        .drop("closing", *daily_lags)
    )


def build_future_features(prices_df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Build each node's features for the hours after `origin`, through the end of the next day.

    `origin` is the market's last hour with a price. Future rows have no price, so features that
    depend on one are null: forecasts are never fed back. `prices_df` holds one market and is
    scanned twice.
    """
    origin = prices_df.filter(col("pml").isNotNull()).agg(F.max("ts")).scalar()
    observed_df = prices_df.select(
        "node_id", "ts", "pml", origin.alias("origin")
    ).filter("ts <= origin")
    recent_df = _recent_rows(
        observed_df, max((*settings.lags, *settings.windows)), DAYS_PER_WEEK + 1
    )

    # Explode each node's latest row into the future hours; step 0 is the original row.
    last_step = when(col("rows_back") == 1, 2 * HOURS_PER_DAY).otherwise(0)
    is_future = col("step") > 0
    future_ts = add_hours(col("origin"), col("step"))
    horizon_end = add_hours(
        day_of("origin").cast("timestamp_ntz"), 2 * HOURS_PER_DAY - 1
    )
    extended_df = (
        recent_df.withColumn("step", explode(sequence(lit(0), last_step)))
        .withColumns(
            {
                "ts": when(is_future, future_ts).otherwise(col("ts")),
                "pml": when(~is_future, col("pml")),
            }
        )
        .filter(col("ts") <= horizon_end)
    )
    return (
        _with_features(extended_df, settings, ["node_id"])
        .filter(is_future)
        .select(
            "node_id",
            "ts",
            "origin",
            *_hourly_feature_schema(settings).names,
            *FROZEN_INPUTS,
        )
    )


def _recent_rows(prices_df: DataFrame, n_rows: int, n_days: int) -> DataFrame:
    """Keep each node's last `n_rows` rows, plus all rows in its last `n_days` days with data."""
    node_window = Window.partitionBy("node_id")
    rank_cols = {
        "rows_back": row_number().over(node_window.orderBy(desc("day"), desc("ts"))),
        "days_back": dense_rank().over(node_window.orderBy(desc("day"))),
    }
    ranked_df = prices_df.withColumn("day", day_of()).withColumns(rank_cols)
    return ranked_df.filter((col("rows_back") <= n_rows) | (col("days_back") <= n_days))


def with_ratios(features_df: DataFrame) -> DataFrame:
    """Add scale-free ratios to recent prices, and a `complete` flag for when all are non-null."""

    def add_epsilon(name: str) -> Column:
        return col(name) + _RATIO_EPSILON

    def log_ratio(name: str) -> Column:
        return log(try_divide(add_epsilon("pml"), add_epsilon(name)))

    daily_mean = add_epsilon("pml_roll24_mean")
    ratios = {
        "f_ratio_roll24": log_ratio("pml_roll24_mean"),
        "f_ratio_roll168": log_ratio("pml_roll168_mean"),
        "f_ratio_lag24": log_ratio("pml_lag24"),
        "f_ratio_lag168": log_ratio("pml_lag168"),
        "f_delta1": try_divide(col("pml") - col("pml_lag1"), daily_mean),
        "f_vol_local": try_divide("pml_roll24_std", daily_mean),
        "f_vol_ratio": try_divide(
            add_epsilon("pml_roll24_std"), add_epsilon("pml_roll168_std")
        ),
    }
    finite_ratios = {name: finite_or_null(ratio) for name, ratio in ratios.items()}
    return features_df.withColumns(finite_ratios).withColumn(
        "complete", all_not_null(RATIO_INPUTS)
    )
