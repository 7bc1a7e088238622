"""Training samples for forecasting models, with chronological splits and cross-validation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lag,
    lit,
    nullif,
    percentile,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from wattline.functions.numeric import all_not_null, integer_divide
from wattline.functions.times import (
    HOURS_PER_DAY,
    MICROS_PER_SECOND,
    day_of,
    from_micros,
    train_test_label,
    to_micros,
)
from wattline.operators.partitioning import time_ordered_window, whole
from wattline.operators.profiles import HOUR_COLUMNS
from wattline.settings import Horizon

MODEL_KEY = ("node_id", "horizon")
TRAIN_FILTER = "split = 'train'"

# Imputed prices are copies of other observations, so they are excluded from evaluation.
EVALUATION_FILTER = "split = 'test' AND NOT mda_imputed"


def explode_horizons(
    features: DataFrame, horizons: Sequence[Horizon], *extra_cols: str
) -> DataFrame:
    """Explode each row into one per horizon, with `inputs`, a `complete` flag and `naive`."""
    horizon_structs = (
        struct(
            lit(horizon.name).alias("horizon"),
            array(*horizon.inputs).cast("array<double>").alias("inputs"),
            all_not_null(horizon.inputs).alias("complete"),
            col(horizon.naive).alias("naive"),
        )
        for horizon in horizons
    )
    return features.select(
        "node_id", "ts", *extra_cols, inline(array(*horizon_structs))
    )


def horizon_samples(features: DataFrame, horizons: Sequence[Horizon]) -> DataFrame:
    """Return train and test samples per horizon, dropping rows with a null price or input."""
    priced_rows = features.filter(col("pml").isNotNull())
    samples = explode_horizons(priced_rows, horizons, "pml", "mda_imputed", "split")
    return samples.filter("complete").drop("complete")


def with_folds(train_samples: DataFrame, n_folds: int) -> DataFrame:
    """Assign each sample a test `fold`; -1 marks the oldest samples, used only for training.

    Each fold trains on all earlier samples (an expanding window), so no future data leaks in.
    Nodes with too few samples to populate every fold are dropped.
    """
    window = time_ordered_window(MODEL_KEY)
    fold_size = integer_divide(col("n"), n_folds + 1)
    folds_after = integer_divide(col("n") - col("position"), nullif(fold_size, lit(0)))
    return (
        train_samples.withColumn("position", row_number().over(window))
        .withColumn("n", count("*").over(whole(window)))
        .filter(fold_size > 0)
        .withColumn("fold", greatest(n_folds - 1 - folds_after, lit(-1)).cast("int"))
        .drop("position", "n")
    )


def fold_summary(fold_samples: DataFrame) -> DataFrame:
    """Return train and test sizes and time bounds per node, horizon and fold."""
    preceding_folds = (
        Window.partitionBy(*MODEL_KEY)
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fold_samples.groupBy(*MODEL_KEY, "fold")
        .agg(
            count("*").alias("n_test"),
            F.min("ts").alias("test_start"),
            F.max("ts").alias("test_end"),
        )
        .select(
            *MODEL_KEY,
            "fold",
            F.sum("n_test").over(preceding_folds).alias("n_train"),
            "n_test",
            F.max("test_end").over(preceding_folds).alias("train_end"),
            "test_start",
            "test_end",
        )
        .filter(col("fold") >= 0)
    )


def with_validation_start(
    prices: DataFrame, test_start: date, fit_fraction: float
) -> DataFrame:
    """Add `split` and `val_start`, the `fit_fraction` quantile of a node's training timestamps."""
    train_micros = when(expr(TRAIN_FILTER), to_micros(col("ts")))
    cutoff_micros = percentile(train_micros, fit_fraction).over(
        Window.partitionBy("node_id")
    )
    rounded_seconds = floor(col("val_start") / MICROS_PER_SECOND + 0.5)
    return (
        prices.withColumn("split", train_test_label(day_of(), test_start))
        .withColumn("val_start", cutoff_micros)
        .withColumn("val_start", from_micros(rounded_seconds * MICROS_PER_SECOND))
    )


def with_validation_days(
    days: DataFrame, test_start: date, fit_fraction: float
) -> DataFrame:
    """Given one row per node and priced day, add `split` and flag early training days `in_fit`."""
    window = Window.partitionBy("node_id").orderBy("op_date")
    n_fit_days = floor(fit_fraction * count_if(expr(TRAIN_FILTER)).over(whole(window)))
    return days.withColumn(
        "split", train_test_label(col("op_date"), test_start)
    ).withColumn("in_fit", row_number().over(window) <= n_fit_days)


def validation_summary(
    prices: DataFrame, test_start: date, fit_fraction: float
) -> DataFrame:
    """Return the validation start and split sizes for each node with training rows."""
    is_train = expr(TRAIN_FILTER)
    is_fit = is_train & (col("ts") < col("val_start"))
    split_counts = (
        with_validation_start(prices, test_start, fit_fraction)
        .filter(col("val_start").isNotNull())
        .groupBy("node_id", "val_start")
        .agg(
            count_if(is_fit).alias("n_fit"),
            count_if(is_train & ~is_fit).alias("n_val"),
            count_if(~is_train).alias("n_test"),
            collect_set(when(is_train & col("pml").isNotNull(), day_of())).alias(
                "days"
            ),
        )
    )
    n_fit_days = floor(fit_fraction * size("days"))
    return split_counts.withColumns(
        {
            "val_start_day": get(sort_array("days"), n_fit_days.cast("int")),
            "days_fit": n_fit_days,
            "days_val": size("days") - n_fit_days,
        }
    ).drop("days")


def standardize_prices(prices: DataFrame, test_start: date) -> DataFrame:
    """Compute price z-scores per node, using only training statistics to avoid leakage."""
    node_window = Window.partitionBy("node_id")
    train_stats = {
        "train_mean": avg("training_price").over(node_window),
        "train_std": stddev_pop("training_price").over(node_window),
    }
    z_score = try_divide(col("pml") - col("train_mean"), "train_std")
    return (
        prices.withColumn(
            "training_price", when(day_of() < lit(test_start), col("pml"))
        )
        .withColumns(train_stats)
        .select("node_id", "ts", "pml", *train_stats, z_score.alias("z"))
    )


def build_hourly_sequences(
    clean_prices: DataFrame, lengths: Sequence[int], test_start: date
) -> DataFrame:
    """Pair each row of a single market with a sequence of preceding prices for each length."""
    window = time_ordered_window()
    max_length = max(lengths)
    history = array(
        *(lag("pml", offset).over(window) for offset in range(max_length, 0, -1))
    )
    seq_len = col("seq_len")
    return (
        clean_prices.withColumns(
            {"history": history, "position": row_number().over(window)}
        )
        .withColumn("seq_len", explode(lit(list(lengths))))
        .filter(col("position") > seq_len)
        .select(
            "node_id",
            "seq_len",
            "ts",
            F.slice("history", -seq_len, seq_len).alias("inputs"),
            col("pml").alias("target"),
            "mda_imputed",
            train_test_label(day_of(), test_start).alias("split"),
        )
    )


def build_daily_sequences(
    days: DataFrame, lengths: Sequence[int], test_start: date
) -> DataFrame:
    """Pair each complete day of a `day_hour_matrix` with a complete lookback of each length."""
    lookback = (
        Window.partitionBy("node_id").orderBy("op_date").rowsBetween(-max(lengths), -1)
    )
    n_hours = col("seq_days") * HOURS_PER_DAY
    return (
        days.withColumn("targets", array(*HOUR_COLUMNS))
        .withColumn("history", flatten(collect_list("targets").over(lookback)))
        .filter(all_not_null(HOUR_COLUMNS))
        .withColumn("seq_days", explode(lit(list(lengths))))
        .withColumn("inputs", F.slice("history", -n_hours, n_hours))
        .filter(size(array_compact("inputs")) == n_hours)
        .select(
            "node_id",
            "seq_days",
            "op_date",
            "inputs",
            "targets",
            (size("imputed_hours") > 0).alias("any_imputed"),
            train_test_label(col("op_date"), test_start).alias("split"),
        )
    )
