"""Estimate the supply that can be committed at a given confidence, in place of a flat buffer.

A rolling-origin backtest forecasts from every past week, and the actual-to-forecast ratios are
pooled across series of similar size. Safe supply is the forecast times a low quantile of the ratio.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions.dates import add_weeks
from availcast.models.seasonal_level import fit_seasonal_level
from availcast.operators.skew import join_lookup
from availcast.session import materialize

# Half-life of the exponential decay that down-weights older backtest forecasts.
_HALF_LIFE_WEEKS = 26

# Prior strength, in observations, for shrinking a size class's ratio toward the global ratio.
_PRIOR_OUTCOMES = 200


def safe_supply(
    series: DataFrame,
    keep_cols: Sequence[str],
    confidence: float = 0.9,
    horizon: int = policy.HORIZON_WEEKS,
) -> DataFrame:
    """Return the ``forecast`` and its lower bound, ``safe_supply``, per series and future week."""
    series = materialize(series.filter(F.col("n_obs") >= policy.SEASON_WEEKS))
    ratio_quantiles = materialize(
        _forecast_ratio_quantiles(series, 1 - confidence, horizon)
    )
    global_ratio = (
        ratio_quantiles.filter(F.col("size_class").isNull()).select("fraction").scalar()
    )
    fitted = fit_seasonal_level(series, horizon).withColumn("size_class", _size_class())
    step = F.col("ahead") + 1
    class_weight = F.col("outcomes") / (F.col("outcomes") + _PRIOR_OUTCOMES)
    ratio = F.coalesce(
        global_ratio + class_weight * (F.col("fraction") - global_ratio),
        global_ratio,
        F.lit(0.0),
    )
    return (
        join_lookup(fitted, ratio_quantiles, ["size_class"])
        .select("*", F.posexplode_outer("forecasts").alias("ahead", "forecast"))
        .select(
            *keep_cols,
            step.alias("step"),
            add_weeks("last_week", step).alias("week_start"),
            "forecast",
            (F.col("forecast") * ratio).alias("safe_supply"),
        )
    )


def _forecast_ratio_quantiles(
    series: DataFrame, quantile: float, horizon: int
) -> DataFrame:
    """Compute a weighted quantile of the actual-to-forecast ratio, per size class and overall."""
    origin = F.col("n_obs") - F.col("weeks_back")
    backtest_folds = (
        series.withColumn("weeks_back", F.explode(F.sequence(F.lit(1), F.col("n_obs"))))
        .filter(origin >= policy.SEASON_WEEKS)
        .select(
            "weeks_back",
            origin.alias("n_obs"),
            F.slice("values", 1, origin).alias("values"),
            F.slice("values", origin + 1, horizon).alias("outcomes"),
        )
    )
    pairs = F.inline_outer(F.arrays_zip("outcomes", "forecasts")).alias(
        "outcome", "forecast"
    )
    # Rounding to whole percentages, capped at 200, keeps the exact quantile's state small.
    # Weighting by sqrt(forecast) is a compromise between counting shortfalls and impressions.
    ratio = F.least(
        F.rint(F.col("outcome") / F.col("forecast") * 100) / 100, F.lit(2.0)
    )
    weight = F.ceil(
        F.sqrt("forecast") * 0.5 ** (F.col("weeks_back") / _HALF_LIFE_WEEKS)
    )
    return (
        fit_seasonal_level(backtest_folds, horizon)
        .withColumn("size_class", _size_class())
        .select("size_class", "weeks_back", pairs)
        .filter(F.col("outcome").isNotNull() & (F.col("forecast") > 0))
        .rollup("size_class")
        .agg(
            F.count("*").alias("outcomes"),
            F.percentile(ratio, quantile, weight).alias("fraction"),
        )
    )


def _size_class() -> Column:
    """Bucket the level by order of magnitude. Larger series pool more placements and vary less."""
    return F.floor(F.log10(F.col("level") + 1))
