"""Tests for forecast queries: coverage of eligible hours and accuracy on held-out prices."""

import re
from dataclasses import replace

import numpy as np
import pytest

from tests.builders import hour, make_price_rows, make_seasonal_prices, write_table
from tests.comparison import assert_same_rows
from wattline.models import boosting
from wattline.operators import boosted
from wattline.queries import features_sql, forecasts, forecasts_sql
from wattline.queries.inputs_sql import FEATURE_ROWS, HORIZON_SAMPLES
from wattline.settings import DEFAULTS, SearchGrid, TuningSettings, load_settings

DAY_AHEAD_FEATURES = f"FROM ({FEATURE_ROWS}) WHERE process = 'MDA'"

ONE_STEP_HOURS = f"""
WITH priced AS (FROM ({DAY_AHEAD_FEATURES}) WHERE pml IS NOT NULL)
SELECT node_id, ts, pml AS actual, pml_lag24 AS naive
FROM priced
WHERE split = 'test' AND NOT mda_imputed AND node_id IN (
    SELECT node_id FROM priced WHERE split = 'train'
    GROUP BY node_id HAVING count(*) >= 168 AND max(pml) > min(pml)
)
"""

WALK_FORWARD_HOURS = f"""
WITH hours AS ({DAY_AHEAD_FEATURES})
SELECT
    node_id, ts, (row_number() OVER (day ORDER BY ts))::INT AS step,
    pml AS actual, pml_lag168 AS naive
FROM hours
WHERE split = 'test' AND node_id IN (
    SELECT node_id FROM hours WHERE split = 'train' AND pml + pml_lag24 + pml_lag168 IS NOT NULL
    GROUP BY node_id HAVING count(*) >= 168 AND max(pml) > min(pml)
)
WINDOW day AS (PARTITION BY node_id, fecha_dt)
QUALIFY count(*) OVER day = 24 AND count(pml_lag24 + pml_lag168) OVER day = 24
    AND pml IS NOT NULL AND NOT mda_imputed
"""

NEXT_HOUR_SEQUENCE_HOURS = f"""
WITH samples AS (
    FROM ({features_sql.SEQUENCE_WINDOWS}) WHERE list_count(inputs) = 48 AND target IS NOT NULL
)
SELECT node_id, ts, target AS actual, inputs[25] AS naive
FROM samples
QUALIFY split = 'test' AND NOT mda_imputed
    AND count(*) FILTER (split = 'train') OVER (PARTITION BY node_id) >= 168
"""

NEXT_DAY_SEQUENCE_HOURS = f"""
WITH samples AS (
    FROM ({features_sql.DAY_SEQUENCES})
    WHERE seq_days = 14
    QUALIFY split = 'test' AND NOT any_imputed
        AND count(*) FILTER (split = 'train') OVER (PARTITION BY node_id) >= 7
)
SELECT node_id, op_date + to_hours(h) AS ts, targets[h + 1] AS actual, inputs[169 + h] AS naive
FROM (SELECT *, unnest(range(24)) AS h FROM samples)
"""

BACKTESTS = [
    (forecasts.boosted_backtest, forecasts_sql.BACKTEST_HOURS),
    (forecasts.arimax_one_step, ONE_STEP_HOURS),
    (forecasts.arimax_walk_forward, WALK_FORWARD_HOURS),
    (forecasts.sequence_forecast_next_hour, NEXT_HOUR_SEQUENCE_HOURS),
    (forecasts.sequence_forecast_day_ahead, NEXT_DAY_SEQUENCE_HOURS),
    (forecasts.run_forecasting, forecasts_sql.FORECAST_HOURS),
]


@pytest.mark.parametrize(
    ("query", "hours"), BACKTESTS, ids=[q.__name__ for q, _ in BACKTESTS]
)
def test_forecasts_are_finite_and_cover_exactly_the_eligible_hours(
    dataset, query, hours
):
    result = dataset.result(query)
    expected = dataset.sql(hours)
    assert expected.num_rows > 0
    assert_same_rows(result.select(expected.column_names), expected)
    assert np.isfinite(result["forecast"].to_numpy()).all()


@pytest.mark.parametrize(
    ("query", "rows", "bound"),
    [
        (forecasts.boosted_backtest, "horizon = 'h1'", 0.8),
        (forecasts.boosted_backtest, "horizon = 'day_ahead'", 1.0),
        (forecasts.arimax_one_step, "naive IS NOT NULL", 1.0),
        (forecasts.arimax_walk_forward, "true", 1.1),
        (forecasts.sequence_forecast_next_hour, "true", 0.8),
        (forecasts.sequence_forecast_day_ahead, "true", 1.1),
    ],
)
def test_mae_relative_to_naive_baseline_is_within_bound(sample, query, rows, bound):
    relative_mae_sql = f"SELECT avg(abs(forecast - actual)) / avg(abs(naive - actual)) FROM r WHERE {rows}"
    assert sample.value(relative_mae_sql, r=query) < bound


def test_forecasts_follow_node_price_range_and_daily_profile(sample):
    checks_sql = f"""
    WITH training AS ({HORIZON_SAMPLES})
    SELECT
        bool_and(abs(forecast - (lo + hi) / 2) <= 0.75 * (hi - lo) + 0.01) AS bounded,
        bool_and(forecast = round(forecast, 2)) AS in_cents,
        bool_and(model = concat_ws('_', 'boosted', horizon, node_id, run_id)) AS named,
        corr(forecast, usual) FILTER (horizon = 'day_ahead') > 0.7 AS shaped
    FROM (SELECT *, hour(ts) AS hora_dia FROM r)
    JOIN (SELECT node_id, horizon, min(pml) AS lo, max(pml) AS hi FROM training GROUP BY ALL)
        USING (node_id, horizon)
    JOIN (SELECT node_id, horizon, hora_dia, avg(pml) AS usual FROM training GROUP BY ALL)
        USING (node_id, horizon, hora_dia)
    """
    sample.assert_all(checks_sql, r=forecasts.run_forecasting)
    [run_id] = sample.result(forecasts.run_forecasting)["run_id"].unique().to_pylist()
    assert re.fullmatch(r"\d{8}T\d{6}", run_id)


def test_every_saved_model_reproduces_its_forecasts(odd):
    expected = odd.sql(f"""
        SELECT
            node_id, horizon, n_train, train_end,
            count(ts) AS n_forecasts, count(ts) AS n_reproduced
        FROM ({forecasts_sql.TRAINING_SETS})
        LEFT JOIN ({forecasts_sql.FORECAST_HOURS}) USING (node_id, horizon)
        GROUP BY ALL
    """)
    result = odd.result(forecasts.replay_saved_models)
    assert_same_rows(result.select(expected.column_names), expected)
    assert len(result["model"].unique()) == result.num_rows


def test_feature_importances_are_normalized_and_lag1_ranks_first_for_h1(dataset):
    result = (
        dataset.result(forecasts.feature_importance).to_pandas().sort_values("place")
    )
    for horizon in DEFAULTS.horizons:
        rows = result[result.horizon == horizon.name]
        assert rows.place.tolist() == list(range(1, 13))
        assert (
            rows.importance.is_monotonic_decreasing and 0.7 < rows.importance.sum() <= 1
        )
        assert len(set(rows.feature) & set(horizon.inputs)) == 12
    assert result[result.horizon == "h1"].feature.iloc[0] == "pml_lag1"


def test_order_search_ranks_twelve_fits_competitive_with_random_walk(dataset):
    checks_sql = f"""
    WITH steps AS (
        SELECT node_id, pml, pml - lag(pml) OVER (PARTITION BY node_id ORDER BY ts) AS step
        FROM ({DAY_AHEAD_FEATURES}) WHERE split = 'train' AND pml IS NOT NULL
    ),
    eligible AS (
        SELECT node_id, count(*) AS n_rows, avg(step ** 2) AS walk_error FROM steps
        GROUP BY node_id HAVING n_rows >= 168 AND max(pml) > min(pml)
    ),
    fits AS (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY aic, p, q) AS rank FROM r)
    SELECT
        count(*) = 12 * (SELECT count(*) FROM eligible) AS complete,
        bool_and(n IS NOT DISTINCT FROM n_rows AND place = rank) AS ranked,
        bool_and(len(beta) = 5 AND len(ar) = p AND len(ma) = q) AS sized,
        max(abs(aic - n * (ln(2 * pi() * sigma2) + 1) - 2 * (p + q + 6))) < 1e-6 AS scored,
        bool_and(sigma2 < 1.05 * walk_error) AS fitted
    FROM fits
    FULL JOIN eligible USING (node_id)
    """
    dataset.assert_all(checks_sql, r=forecasts.arimax_order_search)


def test_comparison_scores_each_model_on_its_own_backtest(odd):
    expected = odd.sql(
        f"""
        WITH forecasts AS (
            SELECT node_id, horizon, 'boosted' AS model, actual, forecast FROM trees
            UNION ALL SELECT node_id, 'h1', 'arimax', actual, forecast FROM one_step
            UNION ALL SELECT node_id, 'day_ahead', 'arimax', actual, forecast FROM walk
            UNION ALL SELECT node_id, 'h1', 'sequence', actual, forecast FROM next_hour
            UNION ALL SELECT node_id, 'day_ahead', 'sequence', actual, forecast FROM next_day
        ),
        errors AS (
            SELECT node_id, horizon, model, count(*) AS n, avg(abs(forecast - actual)) AS mae
            FROM forecasts GROUP BY ALL
            UNION ALL
            SELECT node_id, horizon, 'naive', n, mae FROM ({forecasts_sql.SEASONAL_NAIVE_ERRORS})
        )
        SELECT
            *,
            100 * (1 - mae / nullif(max(mae) FILTER (model = 'naive') OVER contest, 0)) AS gain,
            (row_number() OVER (contest ORDER BY mae, model))::INT AS place
        FROM errors
        WINDOW contest AS (PARTITION BY node_id, horizon)
        """,
        trees=forecasts.boosted_backtest,
        one_step=forecasts.arimax_one_step,
        walk=forecasts.arimax_walk_forward,
        next_hour=forecasts.sequence_forecast_next_hour,
        next_day=forecasts.sequence_forecast_day_ahead,
    )
    result = odd.result(forecasts.compare_forecasters)
    assert_same_rows(result.select(expected.column_names), expected)


def test_leaderboard_scores_all_models_on_the_same_hours(odd):
    checks_sql = """
    SELECT count(*) = 2 AS horizons, bool_and(is_fair) AS fair
    FROM (
        SELECT
            list(place ORDER BY mae) = [1, 2, 3, 4] AND min(n) = max(n)
                AND sum(n_wins) = max(n_nodes) AS is_fair
        FROM r
        GROUP BY horizon
    )
    """
    odd.assert_all(checks_sql, r=forecasts.forecaster_leaderboard)


def test_samples_twenty_distinct_candidates_from_search_grid():
    candidates = boosted.sample_candidates(DEFAULTS.tuning)
    assert candidates == boosted.sample_candidates(DEFAULTS.tuning)
    assert list(candidates) == list(range(1, 21))
    assert len({tuple(params.values()) for params in candidates.values()}) == 20
    grid = vars(DEFAULTS.tuning.grid)
    assert all(
        value in grid[name]
        for params in candidates.values()
        for name, value in params.items()
    )


def test_tuning_matches_manual_cross_validation(spark, odd, tmp_path):
    tuning = TuningSettings(
        grid=SearchGrid(trees=(3, 12), rate=(0.1, 0.3)), candidates=3
    )
    settings = replace(DEFAULTS, tuning=tuning)
    trials = forecasts.tune_forecaster(
        spark, odd.path, settings, str(tmp_path)
    ).toPandas()
    [settings_path] = tmp_path.glob("tuned_settings/*/settings.toml")
    tuned_settings = {
        horizon.name: horizon.boosting
        for horizon in load_settings(str(settings_path)).horizons
    }
    samples = odd.sql(f"FROM ({HORIZON_SAMPLES}) ORDER BY ts").to_pandas()
    folds = odd.sql(features_sql.EXPANDING_FOLDS).to_pandas()
    assert len(trials) == 6

    def compute_absolute_errors(horizon, trial_settings, train_pdf, test_pdf):
        x_train, x_test = (
            pdf[list(horizon.inputs)].to_numpy(float) for pdf in (train_pdf, test_pdf)
        )
        [model] = boosting.fit([(x_train, train_pdf.pml.to_numpy())], trial_settings)
        return list(np.abs(model.predict(x_test) - test_pdf.pml))

    for horizon in settings.horizons:
        horizon_trials = trials[trials.horizon == horizon.name]
        assert (
            horizon_trials.is_best.tolist()
            == (horizon_trials.cv_mae == horizon_trials.cv_mae.min()).tolist()
        )
        assert (
            horizon_trials.test_mae.notna().tolist() == horizon_trials.is_best.tolist()
        )
        for trial in horizon_trials.itertuples():
            params = {name: getattr(trial, name) for name in vars(tuning.grid)}
            trial_settings = replace(horizon.boosting, **params)
            assert (trial_settings == tuned_settings[horizon.name]) == trial.is_best
            fold_errors = [[] for _ in range(5)]
            for fold in folds[folds.horizon == horizon.name].itertuples():
                node_samples = samples.groupby(["node_id", "horizon"]).get_group(
                    fold[1:3]
                )
                train_pdf = node_samples[node_samples.ts <= fold.train_end]
                test_pdf = node_samples[
                    node_samples.ts.between(fold.test_start, fold.test_end)
                ]
                fold_errors[fold.fold] += compute_absolute_errors(
                    horizon, trial_settings, train_pdf, test_pdf
                )
            assert trial.n_scored == sum(map(len, fold_errors))
            # These inputs come from SQL, so floating-point differences can change a value's bin.
            assert list(trial.fold_mae) == pytest.approx(
                [np.mean(e) for e in fold_errors], rel=0.02
            )
            assert trial.cv_mae == pytest.approx(np.mean(trial.fold_mae))


def test_default_tuning_mae_is_within_tolerance_of_naive_baseline(spark, tmp_path):
    price_rows = make_price_rows(
        make_seasonal_prices(24 * 42, seed=2), start=hour(24 * 49)
    )
    write_table(tmp_path, "raw_prices", price_rows)
    trials_df = forecasts.tune_forecaster(spark, str(tmp_path))
    assert trials_df.count() == 40
    baseline_df = forecasts.seasonal_naive_errors(spark, str(tmp_path))
    assert (
        trials_df.join(baseline_df, "horizon").where("test_mae < 1.1 * mae").count()
        == 2
    )
