"""A conservative supply model: a smoothed level with multiplicative seasonality and no trend.

Audiences gain and lose placements abruptly, and Holt-Winters extrapolates these level shifts as a
trend. This model does not, and never forecasts below zero, so it is used for supply commitments
and reconciled forecasts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions.arithmetic import safe_divide
from availcast.models.series import array_sum, array_slice_mean

# Candidate level smoothing weights; each series uses the one with the lowest one-step error.
_LEVEL_WEIGHTS = (0.3, 0.5, 0.7)

# Prior strength, in seasons, for shrinking the seasonal indices toward 1.
_FLAT_SEASONS = 2


def fit_seasonal_level(
    series: DataFrame,
    horizon: int = policy.HORIZON_WEEKS,
    period: int = policy.SEASON_WEEKS,
) -> DataFrame:
    """Add ``level``, one-step error ``variance`` and ``forecasts``. Requires one full season."""
    n_seasons = F.floor(F.col("n_obs") / period).cast("int")
    full_season_values = F.slice("values", -n_seasons * period, n_seasons * period)

    def seasonal_index(phase: Column) -> Column:
        phase_values = F.filter(
            full_season_values, lambda _, week: week % period == phase
        )
        raw_index = F.coalesce(
            safe_divide(array_sum(phase_values) * period, "volume"), F.lit(1.0)
        )
        return (raw_index * n_seasons + _FLAT_SEASONS) / (n_seasons + _FLAT_SEASONS)

    def smooth(weight: Column) -> Column:
        def update_state(state: Column, value: Column) -> Column:
            error = value - state["level"]
            return _state_struct(
                state["sse"] + error * error, state["level"] + weight * error
            )

        initial_state = _state_struct(
            F.lit(0.0), array_slice_mean("adjusted", 1, period)
        )
        return F.aggregate("adjusted", initial_state, update_state)

    # The median of the last three weeks tracks level shifts quickly and ignores one missing report.
    recent_median = F.sort_array(F.slice("adjusted", -3, 3))[1]
    steps = F.sequence(F.lit(1), F.lit(horizon))
    forecasts = F.transform(
        steps, lambda step: F.col("level") * seasonal_index_at(step)
    )
    return (
        series.withColumn("volume", array_sum(full_season_values))
        .withColumn("shape", F.transform(F.lit(list(range(period))), seasonal_index))
        .withColumn("adjusted", seasonally_adjusted())
        .withColumn(
            "best", F.array_min(F.transform(F.lit(list(_LEVEL_WEIGHTS)), smooth))
        )
        .withColumn("level", (F.col("best.level") + recent_median) / 2)
        .select(
            *series.columns,
            "level",
            (F.col("best.sse") / F.col("n_obs")).alias("variance"),
            forecasts.alias("forecasts"),
        )
    )


def seasonal_index_at(weeks_ahead: Column) -> Column:
    """Look up a week's seasonal index in ``shape``, which starts at the first forecast week."""
    return F.get("shape", F.pmod(weeks_ahead - 1, F.size("shape")))


def seasonally_adjusted() -> Column:
    """Divide a series' ``values`` by their seasonal indices in ``shape``."""
    return F.transform(
        "values",
        lambda value, i: safe_divide(value, seasonal_index_at(i + 1 - F.col("n_obs"))),
    )


def _state_struct(sse: Column, level: Column) -> Column:
    return F.struct(sse.alias("sse"), level.alias("level"))
