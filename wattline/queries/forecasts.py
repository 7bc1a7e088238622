"""Day-ahead price forecasting queries: the production stage, backtests and model selection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import accuracy, arimax, boosted, sequence
from wattline.operators.samples import TRAIN_FILTER, MODEL_KEY, horizon_samples
from wattline.plans import (
    exports,
    forecast_review,
    forecaster_study,
    forecasting,
    pooled_models,
    preparation,
    routes,
    saved_models,
)
from wattline.plans.run import Run
from wattline.queries import inputs
from wattline.schemas import DAY_AHEAD
from wattline.settings import DEFAULTS, Horizon, Settings
from wattline.sources.dataset import read_raw_prices
from wattline.sources.responses import valid_prices

# Default as-of dates for publishing and reviewing forecasts.
REVIEWED_DAYS = (date(2025, 4, 1), date(2025, 4, 15), date(2025, 4, 29))


def _load_features(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return inputs.features(spark, data_dir, settings, DAY_AHEAD)


def _build_samples(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return horizon_samples(_load_features(spark, data_dir, settings), settings.horizons)


def _prepare_forecast_run(
    spark: SparkSession, data_dir: str, settings: Settings, workspace: str | None
) -> Run:
    run, latest_df = inputs.start_run_with_latest_rows(
        spark, data_dir, settings, workspace, DAY_AHEAD
    )
    run = preparation.prepare(run, latest_df)
    routes.final_stage(run, DAY_AHEAD)
    return run


def run_forecasting(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Run the forecast stage and return next-hour and next-day forecasts by node and model."""
    return forecasting.published_forecasts(
        _prepare_forecast_run(spark, data_dir, settings, workspace)
    )


def export_forecasts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Run the forecast stage, export the forecasts as CSV with a header, and read them back."""
    return exports.export_forecasts(
        _prepare_forecast_run(spark, data_dir, settings, workspace)
    )


def forecast_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Forecast from the stored history and score the results against newly landed prices."""
    landed_df = valid_prices(inputs.entries(spark, data_dir))
    run = _prepare_forecast_run(spark, data_dir, settings, workspace)
    return forecasting.score(
        run, read_raw_prices(spark, data_dir).unionByName(landed_df)
    )


def review_published_forecasts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: Sequence[date] = REVIEWED_DAYS,
    workspace: str | None = None,
) -> DataFrame:
    """Publish forecasts as of past dates, then score every stored run against the latest prices."""
    run = Run.start(
        spark, workspace, inputs.resolve_stage_buckets(spark, data_dir, settings)
    )
    raw_df = read_raw_prices(spark, data_dir)
    landed_df = valid_prices(inputs.entries(spark, data_dir))
    forecast_review.publish_as_of(run, raw_df, days)
    return forecast_review.review(run, raw_df.unionByName(landed_df))


def pooled_forecasting(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Train one model per horizon on all nodes, save and reload it, and backtest it per node."""
    run = Run.start(spark, workspace, settings)
    pooled_models.train(
        run, inputs.materialize_features(spark, data_dir, settings, DAY_AHEAD)
    )
    return pooled_models.backtest(run)


def replay_saved_models(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Run the forecast stage, then reload every saved model and reproduce its forecasts."""
    return forecasting.replay(
        _prepare_forecast_run(spark, data_dir, settings, workspace)
    )


def seasonal_naive_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute test errors for the seasonal naive baseline (a 24-hour or 168-hour lag)."""
    forecasts_df = accuracy.naive_forecasts(_build_samples(spark, data_dir, settings))
    return accuracy.forecast_errors(forecasts_df, MODEL_KEY)


def boosted_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the production forecaster on the training period and forecast every test hour."""
    samples_df = _build_samples(spark, data_dir, settings)
    return boosted.backtest(
        samples_df,
        settings.horizons,
        inputs.estimate_history_partitions(spark, data_dir),
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 12 most important features of the backtest models for each horizon."""
    train_df = _build_samples(spark, data_dir, settings).filter(TRAIN_FILTER)
    models_df = boosted.fit_models(
        train_df, settings.horizons, inputs.estimate_history_partitions(spark, data_dir)
    )
    return boosted.input_importance(models_df, settings.horizons)


def tune_forecaster(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Tune boosting hyperparameters with time-series CV, then refit and test the best model."""
    run = Run.start(spark, workspace, settings)
    return forecaster_study.tune_forecaster(
        run, _load_features(spark, data_dir, settings)
    )


def arimax_order_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit calendar regressions with ARMA errors for 12 orders per node and rank them by AIC."""
    features_df = _load_features(spark, data_dir, settings)
    return arimax.order_search(
        features_df,
        settings.arimax,
        inputs.estimate_history_partitions(spark, data_dir),
    )


def _stored_arimax(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    workspace: str | None,
    horizon: Horizon,
) -> tuple[DataFrame, DataFrame]:
    """Fit and save a horizon's ARIMAX models, and return them with the backtest features."""
    run = Run.start(
        spark, workspace, inputs.resolve_stage_buckets(spark, data_dir, settings)
    )
    columns = arimax.feature_columns(horizon, settings)
    features_df = inputs.materialize_features(
        spark, data_dir, run.settings, DAY_AHEAD, columns
    )
    return saved_models.fit_arimax(run, features_df, horizon), features_df


def arimax_one_step(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Fit and save next-hour ARIMAX models, then run a one-step backtest with the saved models."""
    models_df, features_df = _stored_arimax(
        spark, data_dir, settings, workspace, settings.next_hour
    )
    return arimax.one_step_backtest(models_df, features_df, settings)


def arimax_walk_forward(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Fit and save next-day ARIMAX models, then use them in a daily walk-forward backtest."""
    models_df, features_df = _stored_arimax(
        spark, data_dir, settings, workspace, settings.next_day
    )
    return arimax.walk_forward_backtest(models_df, features_df, settings)


def sequence_forecast_next_hour(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the next-hour sequence model, selecting the lookback hours on validation data."""
    return sequence.next_hour_backtest(
        inputs.clean(spark, data_dir, settings, DAY_AHEAD), settings
    )


def sequence_forecast_day_ahead(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the next-day sequence model, selecting the lookback days on validation data."""
    return sequence.next_day_backtest(
        inputs.clean(spark, data_dir, settings, DAY_AHEAD), settings
    )


def compare_forecasters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Rank boosted trees, ARIMAX, the sequence model and the baseline per node and horizon."""
    run = Run.start(
        spark, workspace, inputs.resolve_stage_buckets(spark, data_dir, settings)
    )
    return forecaster_study.compare_forecasters(
        run, _load_features(spark, data_dir, settings)
    )


def forecaster_leaderboard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    workspace: str | None = None,
) -> DataFrame:
    """Rank the four models per horizon across all nodes, using only the hours they all forecast."""
    run = Run.start(
        spark, workspace, inputs.resolve_stage_buckets(spark, data_dir, settings)
    )
    return forecaster_study.leaderboard(run, _load_features(spark, data_dir, settings))
