"""The production forecaster: one gradient-boosted tree model per node and horizon."""

import random
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrays_zip,
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    element_at,
    expr,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wattline import schemas
from wattline.functions.times import add_hours, day_of
from wattline.models import boosting
from wattline.operators.partitioning import (
    repartition_by_node,
    has_enough_parallelism,
    repartition_by_variant,
    task_count,
)
from wattline.operators.samples import (
    EVALUATION_FILTER,
    TRAIN_FILTER,
    MODEL_KEY,
    explode_horizons,
)
from wattline.operators.series import (
    Series,
    apply_per_series_batch,
    apply_per_series,
    apply_per_cogroup,
)
from wattline.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP
from wattline.settings import BoostingSettings, Horizon, Settings, TuningSettings

# Models are trained in batches of roughly this many training rows in total.
_TRAINING_BATCH_ROWS = 90_000

BACKTEST_SCHEMA = schemas.struct(
    ts=TIMESTAMP, actual=DOUBLE, naive=DOUBLE, forecast=DOUBLE
)

_FITTED_MODEL_SCHEMA = StructType(
    [schemas.MODELS[name] for name in ("n_train", "train_end", "gains", "ensemble")]
)
_PREDICTION_SCHEMA = schemas.struct(
    ts=TIMESTAMP, forecast=DOUBLE, model=TEXT, run_id=TEXT, origin=TIMESTAMP
)
_FOLD_ERROR_SCHEMA = schemas.struct(
    candidate=INT, fold=INT, n=LONG, absolute_error=DOUBLE
)


def _settings_by_name(horizons: Sequence[Horizon]) -> dict[str, BoostingSettings]:
    return {horizon.name: horizon.boosting for horizon in horizons}


def _horizon_index(horizons: Sequence[Horizon]) -> Column:
    return (
        array_position(lit([horizon.name for horizon in horizons]), col("horizon")) - 1
    )


def _repartition_for_training(
    df: DataFrame, horizons: Sequence[Horizon], n_partitions: int | None
) -> DataFrame:
    """Partition by node if `n_partitions` keeps every core busy, otherwise by node and horizon.

    Samples are the widest rows in a job, and the node partitions are small enough to sort in memory.
    """
    if has_enough_parallelism(df.sparkSession, n_partitions):
        return repartition_by_node(df, n_partitions)
    return repartition_by_variant(df, _horizon_index(horizons), len(horizons))


def fit_models(
    samples: DataFrame, horizons: Sequence[Horizon], n_partitions: int | None = None
) -> DataFrame:
    """Return one row per node and horizon, with the `ensemble` fitted on all of its samples."""
    settings = _settings_by_name(horizons)

    def fit_batch(batch: list[Series]) -> Iterator[Series]:
        train_sets = [(series["inputs"], series["pml"]) for series in batch]
        for series, model in zip(
            batch, boosting.fit(train_sets, settings[batch[0]["horizon"]])
        ):
            yield {
                "n_train": len(series["ts"]),
                "train_end": series["ts"][-1:],
                "gains": [model.gains],
                "ensemble": model.to_bytes(),
            }

    df = samples.select(*MODEL_KEY, "ts", "inputs", "pml")
    df = _repartition_for_training(df, horizons, n_partitions)
    return apply_per_series_batch(
        df, ["horizon"], fit_batch, _FITTED_MODEL_SCHEMA, _TRAINING_BATCH_ROWS
    )


def with_model_names(models: DataFrame, run_id: str) -> DataFrame:
    """Add the run ID and the model name that forecasts reference."""
    model_name = concat_ws("_", lit("boosted"), "horizon", "node_id", lit(run_id))
    named_models = models.withColumns({"model": model_name, "run_id": lit(run_id)})
    return named_models.select(*schemas.MODELS.names)


def select_forecast_hours(
    future: DataFrame, horizons: Sequence[Horizon], settings: Settings
) -> DataFrame:
    """Select the future rows that each horizon forecasts: the next hour or the whole next day."""
    is_next_hour = col("ts") == add_hours(col("origin"), 1)
    is_next_day = day_of() > day_of("origin")
    in_horizon = when(col("horizon") == settings.next_hour.name, is_next_hour)
    hours = explode_horizons(future, horizons, "origin").filter(
        in_horizon.otherwise(is_next_day)
    )
    return hours.select(*schemas.FORECAST_INPUTS.names)


def predict(models: DataFrame, forecast_inputs: DataFrame) -> DataFrame:
    """Forecast the hours that have a model and complete inputs, rounded to two decimal places."""

    def apply_model(model_record: Series, hours: Series) -> Series:
        ensemble = boosting.Ensemble.from_bytes(model_record["ensemble"][0])
        return {
            "ts": hours["ts"],
            "forecast": ensemble.predict(hours["inputs"]),
            "model": model_record["model"][0],
            "run_id": model_record["run_id"][0],
            "origin": hours["origin"],
        }

    saved_models = models.select(*MODEL_KEY, "model", "run_id", "ensemble")
    return (
        apply_per_cogroup(
            saved_models,
            forecast_inputs.filter("complete"),
            MODEL_KEY,
            apply_model,
            _PREDICTION_SCHEMA,
        )
        .withColumn("forecast", bround("forecast", 2))
        .select(*schemas.FORECASTS.names)
    )


def backtest(
    samples: DataFrame, horizons: Sequence[Horizon], n_partitions: int | None = None
) -> DataFrame:
    """Fit on the training period and predict every test hour that was not imputed."""
    settings = _settings_by_name(horizons)

    def backtest_batch(batch: list[Series]) -> Iterator[Series | None]:
        testable = [0 < series["trains"].sum() < len(series["ts"]) for series in batch]
        train_sets = [
            _select_samples(series, series["trains"])
            for series, ok in zip(batch, testable)
            if ok
        ]
        models = iter(boosting.fit(train_sets, settings[batch[0]["horizon"]]))
        for series, ok in zip(batch, testable):
            yield _backtest_model(next(models), series) if ok else None

    df = samples.filter(f"{TRAIN_FILTER} OR ({EVALUATION_FILTER})").select(
        *MODEL_KEY, "ts", "inputs", "pml", "naive", expr(TRAIN_FILTER).alias("trains")
    )
    df = _repartition_for_training(df, horizons, n_partitions)
    results = apply_per_series_batch(
        df, ["horizon"], backtest_batch, BACKTEST_SCHEMA, _TRAINING_BATCH_ROWS
    )
    return results.select(*MODEL_KEY, *BACKTEST_SCHEMA.names)


def _select_samples(series: Series, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return series["inputs"][mask], series["pml"][mask]


def _backtest_model(model: boosting.Ensemble, series: Series) -> Series:
    test_mask = ~series["trains"]
    inputs, actual = _select_samples(series, test_mask)
    return {
        "ts": series["ts"][test_mask],
        "actual": actual,
        "naive": series["naive"][test_mask],
        "forecast": model.predict(inputs),
    }


def input_importance(
    models: DataFrame, horizons: Sequence[Horizon], top_n: int = 12
) -> DataFrame:
    """Return the `top_n` features per horizon, ranked by mean share of total split gain."""
    feature_names = coalesce(
        *(
            when(col("horizon") == horizon.name, lit(list(horizon.inputs)))
            for horizon in horizons
        )
    )
    rank = row_number().over(
        Window.partitionBy("horizon").orderBy(desc("importance"), "feature")
    )
    return (
        models.withColumn("total", aggregate("gains", lit(0.0), lambda acc, x: acc + x))
        .filter(col("total") > 0)
        .withColumn("feature", feature_names)
        .select("horizon", "total", inline(arrays_zip("feature", "gains")))
        .groupBy("horizon", "feature")
        .agg(avg(col("gains") / col("total")).alias("importance"))
        .select("horizon", rank.alias("place"), "feature", "importance")
        .filter(col("place") <= top_n)
    )


def sample_candidates(tuning: TuningSettings) -> dict[int, dict[str, float]]:
    """Deterministically sample distinct hyperparameter sets from the grid, numbered from 1."""
    grid = asdict(tuning.grid)
    combinations = list(product(*grid.values()))
    sampled = random.Random(tuning.seed).sample(
        combinations, min(tuning.candidates, len(combinations))
    )
    return {
        candidate_id: dict(zip(grid, values))
        for candidate_id, values in enumerate(sampled, start=1)
    }


def cross_validate(
    samples: DataFrame, horizons: Sequence[Horizon], tuning: TuningSettings
) -> DataFrame:
    """Return the hyperparameters and per-fold MAE across all nodes for each horizon and candidate.

    Each series is shuffled once, and each of its folds is binned once for all candidates.
    """
    settings = _settings_by_name(horizons)
    candidates = sample_candidates(tuning)
    folds = list(range(tuning.folds))

    def evaluate_candidates(series: Series) -> Series:
        trials = [
            replace(settings[series["horizon"]], **params)
            for params in candidates.values()
        ]
        train_sets = [_select_samples(series, series["fold"] < fold) for fold in folds]
        validation_sets = [
            _select_samples(series, series["fold"] == fold) for fold in folds
        ]
        return {
            "candidate": [candidate_id for candidate_id in candidates for _ in folds],
            "fold": folds * len(trials),
            "n": [len(actual) for _, actual in validation_sets] * len(trials),
            "absolute_error": [
                np.abs(model.predict(inputs) - actual).sum()
                for models in boosting.fit_trials(train_sets, trials)
                for model, (inputs, actual) in zip(models, validation_sets, strict=True)
            ],
        }

    # Each series needs about a hundred fits, so use smaller tasks than usual to avoid stragglers.
    n_tasks = tuning.folds * task_count(samples.sparkSession)
    df = samples.select(*MODEL_KEY, "ts", "inputs", "pml", "fold").repartition(
        n_tasks, *MODEL_KEY
    )
    return _candidate_scores(
        apply_per_series(df, MODEL_KEY, evaluate_candidates, _FOLD_ERROR_SCHEMA), tuning
    )


def _candidate_scores(errors: DataFrame, tuning: TuningSettings) -> DataFrame:
    candidates = sample_candidates(tuning).values()
    param_cols = (
        element_at(
            lit([params[name] for params in candidates]), col("candidate")
        ).alias(name)
        for name in asdict(tuning.grid)
    )
    mae_by_fold = sort_array(collect_list(struct("fold", "mae")))["mae"]
    scores = {"n_scored": F.sum("n"), "fold_mae": mae_by_fold, "cv_mae": avg("mae")}
    return (
        errors.groupBy("horizon", "candidate", "fold")
        .agg(F.sum("n").alias("n"), (F.sum("absolute_error") / F.sum("n")).alias("mae"))
        .groupBy("horizon", "candidate")
        .agg(*(score.alias(name) for name, score in scores.items()))
        .select("horizon", "candidate", *param_cols, *scores)
    )
