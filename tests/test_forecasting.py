"""Test weekly series and Holt-Winters models with fixed and estimated parameters."""

import itertools
from functools import cache

import numpy as np
import pytest

from availcast.jobs.cell_forecast import forecast_from_stored_models, holt_winters_fit
from availcast.models.holt_winters import (
    fit_holt_winters,
    forecast_inventory,
    forecast_path,
)
from availcast.models.least_squares import estimate_batch
from availcast.models.series import weekly_series
from availcast.operators.rollups import weekly_supply
from availcast.plans.common import load_supply_series
from availcast.policy import SERIES_KEYS, STANDARD_SMOOTHING
from availcast.sources.inputs import LOG
from tests.support import (
    make_input_df,
    collect_by_key,
    make_log_row,
    collect_rows,
    get_week_start,
    make_weekly_log_rows,
)

PARAMETERS = ["alpha", "beta", "gamma", "start_level", "start_trend", "start_seasons"]


def run_reference_holt_winters(values, alpha, beta, gamma, level, trend, seasonals):
    """Return one-step errors and a six-step forecast using the textbook recurrence."""
    seasonals, errors, period = list(seasonals), [], len(seasonals)
    for t, value in enumerate(values):
        error = value - level - trend - seasonals[t % period]
        level, trend = level + trend + alpha * error, trend + alpha * beta * error
        seasonals[t % period] = seasonals[t % period] + gamma * error
        errors.append(error)
    forecasts = [
        level + h * trend + seasonals[(len(values) + h - 1) % period]
        for h in range(1, 7)
    ]
    return np.array(errors), forecasts


@cache
def error_maps(weeks):
    """Return matrices mapping a series to its residuals under the optimal initial state.

    There is one matrix for each point on a dense grid of smoothing parameters.
    """
    axes = (np.linspace(0, 1, num_points) for num_points in (31, 7, 11))
    alpha, b, g = np.array(list(itertools.product(*axes))).T[:, :, None]
    identity = np.eye(weeks + 5)[:, None, :] + 0 * alpha
    errors, _ = run_reference_holt_winters(
        identity[:weeks],
        alpha,
        b * alpha,
        g * (1 - alpha),
        0,
        identity[weeks],
        identity[-4:],
    )
    value_coeffs, initial_state_coeffs = np.split(
        errors.transpose(1, 0, 2), [weeks], axis=2
    )
    basis, _ = np.linalg.qr(initial_state_coeffs)
    return value_coeffs - basis @ (basis.transpose(0, 2, 1) @ value_coeffs)


def assert_near_min_squared_error(values, parameters):
    alpha, beta, gamma = parameters[:3]
    assert 0 <= beta <= alpha <= 1 and 0 <= gamma <= 1 - alpha
    min_sse = (
        np.square(error_maps(len(values)) @ np.asarray(values, float)).sum(axis=1).min()
    )
    errors, _ = run_reference_holt_winters(values, *parameters)
    assert errors @ errors <= 1 + 1.03 * min_sse


def make_network_series(spark, supply):
    return weekly_series(
        weekly_supply(make_input_df(spark, LOG, make_weekly_log_rows(supply)))
    )


def test_series_are_zero_filled_through_global_latest_week(spark):
    rows = make_weekly_log_rows([5, None, None, 7]) + make_weekly_log_rows(
        [9], first_week=2, user_segment="late"
    )
    rows += [
        make_log_row(week_start=get_week_start(5), user_segment=None),
        make_log_row(impressions_available=None),
    ]
    group_cols = ["user_segment"]
    series_df = weekly_series(
        weekly_supply(make_input_df(spark, LOG, rows), group_cols), group_cols
    )
    assert collect_by_key(
        series_df, "user_segment", "values", "n_obs", "last_week"
    ) == {
        "readers": ([5, 0, 0, 7, 0, 0], 6, get_week_start(5)),
        "late": ([9, 0, 0, 0], 4, get_week_start(5)),
    }


def test_fixed_smoothing_parameters_produce_expected_forecast(spark):
    series_df = make_network_series(
        spark, [10, 14, 8, 12, 13, 18, 10, 15, 15, 21, 13, 17]
    )
    models_df = fit_holt_winters(series_df, STANDARD_SMOOTHING)
    expected = [17.204955, 21.806288, 14.674643, 19.401219, 19.225533, 23.826866]
    forecast = collect_by_key(
        forecast_inventory(models_df), "week_start", "raw_forecast"
    )
    assert forecast == pytest.approx(
        {get_week_start(12 + i): value for i, value in enumerate(expected)}
    )
    assert models_df.first().sse == pytest.approx(23.949890)
    shifted_df = forecast_inventory(models_df, horizon=2, first_week=get_week_start(11))
    assert collect_by_key(shifted_df, "step", "week_start") == {
        1: get_week_start(11),
        2: get_week_start(12),
    }


@pytest.mark.parametrize("seasons", [[5, -3, -4, 2], [1, -1], [3, 0, 0, 9, -2, 4, -14]])
def test_estimation_recovers_noiseless_series(spark, seasons):
    values = [100 + 2 * (t + 1) + seasons[t % len(seasons)] for t in range(22)]
    model_df = fit_holt_winters(
        make_network_series(spark, values[:16]), period=len(seasons)
    )
    sse, forecasts = model_df.select("sse", forecast_path()).first()
    assert sse == pytest.approx(0, abs=1e-12) and forecasts == pytest.approx(
        values[16:]
    )


@pytest.mark.parametrize("weights", [None, STANDARD_SMOOTHING])
@pytest.mark.parametrize(
    ("weeks", "outcome"), [(7, ("too_short", None)), (8, ("ok", 0.0))]
)
def test_fit_requires_two_seasonal_cycles(spark, weights, weeks, outcome):
    forecast_df = forecast_inventory(
        fit_holt_winters(make_network_series(spark, [0] * weeks), weights)
    )
    actual = collect_by_key(forecast_df, "step", "fit_status", "raw_forecast")
    assert actual == dict.fromkeys(range(1, 7), outcome)


def generate_irregular_series(count):
    """Yield series with noise, random walks, trend or seasonal drift, spikes or a drop to zero."""
    rng = np.random.default_rng(3)
    for i in range(count):
        weeks = [8, 9, 13, 28, 60][i % 5]
        noise = rng.standard_t(3, weeks) * 1000
        yield 1e5 + [
            noise,
            noise.cumsum(),
            noise.cumsum().cumsum() / 5 + noise[::-1],
            np.resize(noise, (weeks, 4)).cumsum(axis=0).ravel()[:weeks],
            noise * (rng.random(weeks) < 0.1),
            np.where(np.arange(weeks) < rng.integers(weeks), noise, -1e5),
        ][i % 6]


def test_fitted_sse_is_near_grid_search_minimum():
    series = list(generate_irregular_series(300))
    for values, parameters in zip(
        series, estimate_batch(series, 4).values, strict=True
    ):
        assert_near_min_squared_error(values, parameters)


def test_fit_is_independent_of_batching():
    series = list(generate_irregular_series(30))
    batch_fits = estimate_batch(series, 4).values
    for values, parameters in zip(series, batch_fits, strict=True):
        (single_fit,) = estimate_batch([values], 4).values
        assert np.hstack(single_fit).tolist() == np.hstack(parameters).tolist()


def test_stored_models_are_near_optimal_and_reproduce_forecasts(
    spark, sample_dir, tmp_path
):
    models_df = holt_winters_fit(spark, sample_dir, str(tmp_path))
    series_df = load_supply_series(spark, sample_dir, SERIES_KEYS).select(
        *SERIES_KEYS, "values"
    )
    forecast_df = forecast_from_stored_models(spark, str(tmp_path), horizon=1).drop(
        "fit_status"
    )
    rows = collect_rows(
        models_df.join(series_df, list(SERIES_KEYS)).join(
            forecast_df, list(SERIES_KEYS)
        )
    )
    assert len(rows) == series_df.count()
    assert {row["fit_status"] for row in rows} == {"ok", "too_short"}
    for row in rows:
        parameters = [row[name] for name in PARAMETERS]
        if row["n_obs"] < 8:
            assert {*parameters, row["sse"], row["forecasts"], row["raw_forecast"]} == {
                None
            }
            continue
        assert_near_min_squared_error(row["values"], parameters)
        errors, forecasts = run_reference_holt_winters(row["values"], *parameters)
        assert [row["sse"], *row["forecasts"]] == pytest.approx(
            [errors @ errors, *forecasts]
        )
        assert row["raw_forecast"] == row["forecasts"][0]
