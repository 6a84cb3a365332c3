"""Least-squares estimation of Holt-Winters parameters, vectorised over an Arrow batch of series.

First and seasonal differencing removes a series' initial state and leaves a moving average of its
one-step errors (McKenzie, 1976): ``z = T e``, where the band matrix ``T`` depends only on the
smoothing weights. The minimum sum of squared errors (SSE) over all initial states is then
``z' (T T')^-1 z``, so only the three weights are optimised: by grid search, then compass search.

All arithmetic is element-wise, so a fit never depends on the other series in its batch.
"""

import itertools
import math
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from availcast.session import register_pickle_by_value

_SCALAR_PARAMETERS = ["alpha", "beta", "gamma", "start_level", "start_trend"]
_SCHEMA = ", ".join(
    [*(f"{name} double" for name in _SCALAR_PARAMETERS), "start_seasons array<double>"]
)

# Maximum grid spacing along each of the three axes of ``_to_smoothing_weights``.
_GRID_STEPS = (0.05, 0.17, 0.17)
_COMPASS_SEARCH_ITERATIONS = 5

# Number of series fitted per block, chosen to keep the working arrays in the CPU cache.
_BLOCK_SIZE = 512

register_pickle_by_value(__name__)


def estimate_parameters(values: Column, period: int) -> Column:
    """Return a struct of the smoothing weights and initial state that minimise a series' SSE."""

    @F.pandas_udf(_SCHEMA)
    def estimate(batch: pd.Series) -> pd.DataFrame:
        return estimate_batch(batch.tolist(), period)

    return estimate(values)


def estimate_batch(series: list[np.ndarray], period: int) -> pd.DataFrame:
    """Return one row of parameters per series, with NaN for series shorter than two seasons."""
    lengths = np.array([len(values) for values in series], dtype=int)
    params = np.full((len(series), len(_SCALAR_PARAMETERS) + period), np.nan)
    fittable_rows = [row for row in np.argsort(lengths) if lengths[row] >= 2 * period]
    for offset in range(0, len(fittable_rows), _BLOCK_SIZE):
        rows = fittable_rows[offset : offset + _BLOCK_SIZE]
        block = np.full((lengths[rows].max(), len(rows)), np.nan)
        for column, row in enumerate(rows):
            block[: lengths[row], column] = series[row]
        params[rows] = _estimate_block(block, period).T
    scalars, seasons = np.hsplit(params, [len(_SCALAR_PARAMETERS)])
    return pd.DataFrame(scalars, columns=_SCALAR_PARAMETERS).assign(
        start_seasons=list(seasons)
    )


def _estimate_block(block: np.ndarray, period: int) -> np.ndarray:
    """Estimate parameters for a NaN-padded block of shape (weeks, series)."""
    differences = np.diff(block[period:] - block[:-period], axis=0)
    observed = ~np.isnan(differences)
    differences = np.nan_to_num(differences)
    weights = _to_smoothing_weights(_search_weights(differences, observed, period))
    residuals = _initial_residuals(
        differences, observed, _moving_average_coefficients(weights, period)
    )
    return np.vstack(
        [*weights, *_estimate_initial_state(block, residuals, weights, period)]
    )


def _to_smoothing_weights(
    point: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map the unit cube onto the feasible weights: beta <= alpha and gamma <= 1 - alpha.

    The first axis is ``sqrt(alpha * beta)``, the frequency at which the trend oscillates. The error
    surface has narrow minima along that axis and varies slowly along the other two.
    """
    frequency = point[0]
    alpha = np.minimum(frequency + point[1] * (1 - frequency), 1)
    beta = frequency * np.divide(
        frequency, alpha, out=np.zeros_like(frequency), where=alpha > 0
    )
    return alpha, beta, point[2] * (1 - alpha)


def _build_search_grid() -> np.ndarray:
    """Return unit-cube points, one per column, that cover the feasible weights evenly."""

    def axis_points(width: float, max_step: float) -> np.ndarray:
        return np.linspace(0, 1, math.ceil(width / max_step) + 1)

    frequency_step, alpha_step, gamma_step = _GRID_STEPS
    points = [
        (frequency, alpha_fraction, gamma_fraction)
        for frequency in axis_points(1, frequency_step)
        for alpha_fraction in axis_points(1 - frequency, alpha_step)
        for gamma_fraction in axis_points(
            (1 - frequency) * (1 - alpha_fraction), gamma_step
        )
    ]
    return np.array(points).T


def _search_weights(
    differences: np.ndarray, observed: np.ndarray, period: int
) -> np.ndarray:
    def compute_sse(points: np.ndarray) -> np.ndarray:
        steps = _innovations(
            differences,
            _moving_average_coefficients(_to_smoothing_weights(points), period),
        )
        return sum(
            innovation * innovation * (is_observed / variance)
            for is_observed, (innovation, variance, _) in zip(
                observed, steps, strict=True
            )
        )

    grid = _build_search_grid()
    sse = compute_sse(grid[:, :, None])
    best_points = grid[:, sse.argmin(axis=0)]
    min_sse = sse.min(axis=0)

    half_steps = np.diag(_GRID_STEPS) / 2
    directions = np.hstack([half_steps, -half_steps])[:, :, None]
    step_scale = np.ones_like(min_sse)
    series_idx = np.arange(len(min_sse))
    for _ in range(_COMPASS_SEARCH_ITERATIONS):
        neighbours = np.clip(best_points[:, None] + directions * step_scale, 0, 1)
        sse = compute_sse(neighbours)
        best_idx = sse.argmin(axis=0)
        improved = sse[best_idx, series_idx] < min_sse
        best_points = np.where(
            improved, neighbours[:, best_idx, series_idx], best_points
        )
        min_sse = np.where(improved, sse[best_idx, series_idx], min_sse)
        step_scale = np.where(improved, step_scale, step_scale / 2)
    return best_points


def _moving_average_coefficients(
    weights: tuple[np.ndarray, ...], period: int
) -> list[np.ndarray]:
    """Return the moving-average coefficients of the differenced series, starting at lag 0."""
    alpha, beta, gamma = weights
    trend_gain = alpha * beta
    middle_terms = [trend_gain] * (period - 2)
    return [
        np.ones_like(alpha),
        trend_gain + alpha - 1,
        *middle_terms,
        trend_gain + gamma - 1,
        1 - alpha - gamma,
    ]


def _innovations(
    differences: np.ndarray, coefficients: list[np.ndarray]
) -> Iterator[tuple]:
    """Factor ``T T'`` as ``L D L'``, yielding ``L^-1 z``, ``D`` and ``L`` by lag, row by row."""
    covariances = [
        sum(a * b for a, b in zip(coefficients, coefficients[lag:], strict=False))
        for lag in range(len(coefficients))
    ]
    history: deque[tuple] = deque(maxlen=len(coefficients) - 1)
    for innovation in differences:
        variance, cross_covs, gains = covariances[0], {}, {}
        for lag in range(len(history), 0, -1):
            past_innovation, past_variance, past_gains = history[-lag]
            explained_cov = sum(
                cov * past_gains[older_lag - lag]
                for older_lag, cov in cross_covs.items()
            )
            cross_covs[lag] = covariances[lag] - explained_cov
            gains[lag] = cross_covs[lag] / past_variance
            variance = variance - gains[lag] * cross_covs[lag]
            innovation = innovation - gains[lag] * past_innovation
        history.append((innovation, variance, gains))
        yield history[-1]


def _initial_residuals(
    differences: np.ndarray, observed: np.ndarray, coefficients: list[np.ndarray]
) -> list[np.ndarray]:
    """Return the residuals for the first season plus one week, from ``T' (T T')^-1 z``."""
    steps = list(_innovations(differences, coefficients))
    solution = (
        np.array([innovation / variance for innovation, variance, _ in steps])
        * observed
    )
    for week, (_, _, gains) in reversed(list(enumerate(steps))):
        for lag, gain in gains.items():
            solution[week - lag] -= gain * solution[week]
    return [
        sum(c * v for c, v in zip(coefficients[-1 - week :], solution, strict=False))
        for week in range(len(coefficients) - 1)
    ]


def _estimate_initial_state(
    block: np.ndarray,
    residuals: list[np.ndarray],
    weights: tuple[np.ndarray, ...],
    period: int,
) -> list[np.ndarray]:
    """Recover the initial level, trend and seasonal terms by removing the residuals' effects."""
    alpha, beta, gamma = weights
    denoised = block[: period + 1] - residuals
    for past_week, week in itertools.combinations(range(period + 1), 2):
        lag = week - past_week
        denoised[week] -= (
            alpha + lag * alpha * beta + gamma * (lag == period)
        ) * residuals[past_week]
    trend = (denoised[period] - denoised[0]) / period
    detrended = [denoised[week] - (week + 1) * trend for week in range(period)]
    level = sum(detrended) / period
    return [level, trend, *(value - level for value in detrended)]
