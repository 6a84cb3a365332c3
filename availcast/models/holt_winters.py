"""Additive, undamped Holt-Winters smoothing of many weekly series at once (Winters, 1960).

Each week's one-step error ``e = y - level - trend - season`` corrects the state:

    level += trend + alpha * e;  trend += alpha * beta * e;  season += gamma * e

The recurrence is a fold over a series' array and runs in the JVM. Python is used only to
estimate weights.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions.dates import add_weeks, weeks_between
from availcast.models.least_squares import estimate_parameters
from availcast.models.series import split_holdout, array_slice_mean
from availcast.policy import Campaign, Smoothing


def fit_holt_winters(
    series: DataFrame,
    weights: Smoothing | None = None,
    period: int = policy.SEASON_WEEKS,
) -> DataFrame:
    """Add a model to every row of ``weekly_series``.

    Without ``weights``, they and the starting state are estimated by least squares. With them,
    the start is read off the first two seasons. The model is its parameters, its final ``level``,
    ``trend`` and ``seasons`` (next week's first) and its summed squared error ``sse``. A series
    shorter than two seasons gets nulls and the ``fit_status`` ``too_short``.
    """
    final_state = F.aggregate(
        "values",
        _initial_state(period),
        lambda state, value: _update_state(state, value, period),
    )
    started = _with_parameters(series, weights, period)
    return started.withColumn("state", F.when(is_fittable(period), final_state)).select(
        *started.columns,
        F.when(is_fittable(period), "ok").otherwise("too_short").alias("fit_status"),
        "state.*",
    )


def is_fittable(period: int = policy.SEASON_WEEKS) -> Column:
    """Whether a series has the two whole seasons that a fit needs."""
    return F.col("n_obs") >= 2 * period


def forecast_at(step: Column) -> Column:
    """A model's forecast so many weeks after its history."""
    return _forecast_at_step(F.struct("level", "trend", "seasons"), step)


def forecast_path(horizon: int = policy.HORIZON_WEEKS) -> Column:
    """A model's forecasts for the next weeks as an array; null without a fit."""
    steps = F.sequence(F.lit(1), F.lit(horizon))
    path = F.transform(steps, forecast_at)
    return F.when(F.col("level").isNotNull(), path)


def forecast_inventory(
    models: DataFrame,
    by: Sequence[str] = (),
    horizon: int = policy.HORIZON_WEEKS,
    first_week: date | None = None,
) -> DataFrame:
    """One row per model and ``step``, with a ``raw_forecast`` that may be negative.

    Steps are dated from the week after the history, unless ``first_week`` names another.
    """
    step = F.col("step")
    start = add_weeks("last_week", 1) if first_week is None else F.lit(first_week)
    return models.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        *by,
        "step",
        add_weeks(start, step - 1).alias("week_start"),
        forecast_at(step).alias("raw_forecast"),
        "fit_status",
    )


def forecast_series(
    series: DataFrame,
    by: Sequence[str] = (),
    weights: Smoothing | None = None,
    horizon: int = policy.HORIZON_WEEKS,
    campaign: Campaign | None = None,
) -> DataFrame:
    """Fit and forecast the series that are long enough, and leave out the others.

    With a ``campaign``, the steps are its weeks, only earlier weeks are fitted, and ``actual`` is
    added for the weeks that the series reaches.
    """
    if campaign is None:
        models = fit_holt_winters(series.filter(is_fittable()), weights)
        return forecast_inventory(models, by, horizon)
    first_week = F.lit(campaign.first_week)
    step = F.col("step")
    earlier = split_holdout(
        series, F.greatest(weeks_between(first_week, "last_week") + 1, F.lit(0))
    )
    return (
        fit_holt_winters(earlier.filter(is_fittable()), weights)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(campaign.weeks))))
        .withColumn("week_start", add_weeks(first_week, step - 1))
        .select(
            *by,
            "step",
            "week_start",
            forecast_at(weeks_between("last_week", "week_start")).alias("raw_forecast"),
            "fit_status",
            F.try_element_at("held_out", step).alias("actual"),
        )
    )


def rolling_origin_forecasts(
    series: DataFrame,
    by: Sequence[str] = (),
    weights: Smoothing = policy.STANDARD_SMOOTHING,
    horizon: int = policy.HORIZON_WEEKS,
    period: int = policy.SEASON_WEEKS,
) -> DataFrame:
    """The forecasts as they were after every week from the end of the second season on.

    Each has the ``moving_average`` of the season before it and, where the series reaches that far,
    the ``actual``. One fold keeps the state after each week, so no origin is fitted anew.
    """
    states = F.aggregate(
        "values",
        F.array(_initial_state(period)),
        lambda past, value: F.array_append(
            past, _update_state(F.element_at(past, -1), value, period)
        ),
    )

    def at_origin(state: Column, origin: Column) -> Column:
        outlook = F.struct(
            state.alias("state"),
            add_weeks("last_week", origin - F.col("n_obs")).alias("origin_week"),
            array_slice_mean("values", origin - period + 1, period).alias(
                "moving_average"
            ),
            F.slice("values", origin + 1, horizon).alias("future"),
        )
        return F.when(origin >= 2 * period, outlook)

    step = F.col("step")
    return (
        _with_parameters(series.filter(is_fittable(period)), weights, period)
        .select(*by, F.inline_outer(F.transform(states, at_origin)))
        .filter(F.col("state").isNotNull())
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            *by,
            "step",
            add_weeks("origin_week", step).alias("week_start"),
            _forecast_at_step(F.col("state"), step).alias("raw_forecast"),
            "moving_average",
            F.try_element_at("future", step).alias("actual"),
        )
    )


def backtest(
    series: DataFrame,
    by: Sequence[str] = (),
    weights: Smoothing = policy.STANDARD_SMOOTHING,
    horizon: int = policy.HORIZON_WEEKS,
    period: int = policy.SEASON_WEEKS,
) -> DataFrame:
    """Mean absolute error per step of Holt-Winters and of a one-season moving average."""
    actual = F.col("actual")
    return (
        rolling_origin_forecasts(series, by, weights, horizon, period)
        .filter(actual.isNotNull())
        .groupBy(*by, "step")
        .agg(
            F.count("*").alias("origins"),
            F.avg(F.abs(actual - F.col("raw_forecast"))).alias("holt_winters_mae"),
            F.avg(F.abs(actual - F.col("moving_average"))).alias("moving_average_mae"),
        )
    )


def _with_parameters(
    series: DataFrame, weights: Smoothing | None, period: int
) -> DataFrame:
    if period < 2:
        raise ValueError(f"A season needs at least two weeks, not {period}")
    if weights is None:
        parameters = estimate_parameters(F.col("values"), period)
    else:
        level = array_slice_mean("values", 1, period)
        parameters = F.struct(
            *(
                F.lit(float(weight)).alias(name)
                for name, weight in weights._asdict().items()
            ),
            level.alias("start_level"),
            ((array_slice_mean("values", period + 1, period) - level) / period).alias(
                "start_trend"
            ),
            F.transform(F.slice("values", 1, period), lambda y: y - level).alias(
                "start_seasons"
            ),
        )
    started = series.withColumn("parameters", F.when(is_fittable(period), parameters))
    return started.select(*series.columns, "parameters.*")


def _initial_state(period: int) -> Column:
    return F.struct(
        F.col("start_level").alias("level"),
        F.col("start_trend").alias("trend"),
        F.array(*(F.col("start_seasons")[week] for week in range(period))).alias(
            "seasons"
        ),
        F.lit(0.0).alias("sse"),
    )


def _update_state(state: Column, value: Column, period: int) -> Column:
    """The state one week on. The seasons rotate, so the coming week's is always first."""
    level = state["level"]
    trend = state["trend"]
    seasons = state["seasons"]
    alpha, beta, gamma = map(F.col, Smoothing._fields)

    def corrected(error: Column) -> Column:
        rotated = [
            *(seasons[week] for week in range(1, period)),
            seasons[0] + gamma * error,
        ]
        return F.struct(
            (level + trend + alpha * error).alias("level"),
            (trend + alpha * beta * error).alias("trend"),
            F.array(*rotated).alias("seasons"),
            (state["sse"] + error * error).alias("sse"),
        )

    # Passed as a lambda's argument, the error is computed once and not at each of its uses.
    return F.transform(F.array(value - level - trend - seasons[0]), corrected)[0]


def _forecast_at_step(state: Column, step: Column) -> Column:
    seasons = state["seasons"]
    return (
        state["level"]
        + step * state["trend"]
        + F.get(seasons, (step - 1) % F.size(seasons))
    )
