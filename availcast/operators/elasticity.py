"""Price elasticity: least-squares linear regression of sell-through percentage on CPM."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions.arithmetic import clamp, safe_divide


def price_points(valid_log: DataFrame) -> DataFrame:
    """Add the regression inputs ``cpm`` and ``sell_through_pct`` to each log row."""
    return valid_log.withColumns(
        {
            "cpm": F.col("cpm_inr").cast("double"),
            "sell_through_pct": F.col("sell_through_rate").cast("double") * 100,
        }
    )


def price_elasticity(
    points: DataFrame, by: Sequence[str] = (), with_totals: bool = False
) -> DataFrame:
    """Fit a regression per group, returning its coefficients, correlation, means and CPM range.

    A fit needs at least two distinct prices. If sell-through is constant, the slope is 0 and the
    correlation is undefined. ``with_totals`` adds rollup rows, whose rolled-up keys are null.
    """
    x, y = "cpm", "sell_through_pct"
    valid_points = points.dropna(subset=[x, y])
    moments = (
        valid_points.rollup(*by) if with_totals else valid_points.groupBy(*by)
    ).agg(
        F.count("*").alias("points"),
        F.avg(x).alias("avg_cpm"),
        F.avg(y).alias("avg_sell_through_pct"),
        F.min(x).alias("lowest_cpm"),
        F.max(x).alias("highest_cpm"),
        F.when(F.min(x) < F.max(x), F.var_pop(x)).alias("x_variance"),
        F.when(F.min(y) < F.max(y), F.var_pop(y)).alias("y_variance"),
        F.when(F.min(y) < F.max(y), F.covar_pop(x, y))
        .otherwise(0.0)
        .alias("covariance"),
    )
    slope = safe_divide("covariance", "x_variance")
    correlation = safe_divide(
        "covariance", F.sqrt(F.col("x_variance") * F.col("y_variance"))
    )
    return moments.withColumns(
        {
            "slope": slope,
            "intercept": F.col("avg_sell_through_pct") - slope * F.col("avg_cpm"),
            "r": clamp(correlation, -1.0, 1.0),
        }
    ).drop("x_variance", "y_variance", "covariance")


def trend_line(
    models: DataFrame,
    by: Sequence[str] = (),
    num_points: int = policy.TREND_LINE_POINTS,
) -> DataFrame:
    """Evaluate each fitted model at evenly spaced prices across its observed CPM range."""
    numbered = models.dropna(subset=["slope"]).withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    cpm_range = F.col("highest_cpm") - F.col("lowest_cpm")
    cpm = F.col("lowest_cpm") + F.col("point_no") * cpm_range / (num_points - 1)
    return numbered.select(
        *by,
        "point_no",
        cpm.alias("cpm"),
        _fitted_at(cpm).alias("fitted_sell_through_pct"),
    )


def price_cut_what_if(
    models: DataFrame,
    by: Sequence[str] = (),
    discount: Decimal = Decimal("0.12"),
    max_fill: Decimal = policy.MAX_FILL_RATE,
) -> DataFrame:
    """Predict each group's sell-through and revenue change after discounting its average CPM."""
    current_cpm = F.col("avg_cpm")
    current_pct = F.col("avg_sell_through_pct")
    discounted_cpm = current_cpm * float(1 - discount)
    expected_pct = clamp(_fitted_at(discounted_cpm), 0.0, float(max_fill * 100))
    revenue_ratio = safe_divide(
        discounted_cpm * expected_pct, current_cpm * current_pct
    )
    return models.dropna(subset=["slope"]).select(
        *by,
        current_cpm.alias("current_cpm"),
        current_pct.alias("current_pct"),
        discounted_cpm.alias("cut_cpm"),
        expected_pct.alias("expected_pct"),
        ((revenue_ratio - 1) * 100).alias("revenue_change_pct"),
    )


def _fitted_at(cpm: Column) -> Column:
    return F.col("avg_sell_through_pct") + F.col("slope") * (cpm - F.col("avg_cpm"))
