"""Revenue-maximising floor prices per placement, audience and day type (weekday or weekend).

Demand is modelled as a line through each series' mean price and sell-through. Elasticity is
estimated from their weekly covariance and shrunk toward the placement's, which is in turn shrunk
toward the ad format's. The weekly log has no daily granularity, so weekday and weekend adjustments
to price, sell-through and elasticity come from the request trace.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions.arithmetic import clamp, safe_divide
from availcast.operators.elasticity import price_points
from availcast.operators.requests import daily_price_points
from availcast.operators.skew import join_lookup
from availcast.policy import SERIES_KEYS
from availcast.session import materialize

# Prior weight of the parent level, as a sum of squared relative price changes (25 changes of 10%).
_PRIOR_EVIDENCE = 0.25

# Prior weight of the network's weekday/weekend pattern, in requests. A day with this many requests
# also gets half weight in the slope estimate, since mean prices from small samples are noisy.
_PRIOR_REQUESTS = 100


def optimal_floor_prices(
    valid_log: DataFrame,
    requests: DataFrame,
    ad_units: DataFrame,
    max_fill: float = float(policy.MAX_FILL_RATE),
) -> DataFrame:
    """Recommend a floor price and estimate its revenue impact for each series with paid sales.

    To avoid extrapolating the demand curve, the floor is clamped to the placement's observed price
    range (weekly, or daily for the same day type). Its relative change from the baseline price is
    also limited to the range observed across the placement's audiences. ``at_range_edge`` flags
    floors whose optimum lies outside these bounds, which makes them candidates for a price test.
    """
    curves = _fit_demand_curves(valid_log, ad_units).withColumn(
        "is_weekend", F.explode(F.lit([False, True]))
    )
    min_cpm = F.least("cheapest_week", "cheapest_day")
    max_cpm = F.greatest("dearest_week", "dearest_day")
    curves = _with_day_type_indices(curves, requests).withColumns(
        {
            "current_cpm": clamp(
                F.col("usual_cpm") * F.col("price_index"), min_cpm, max_cpm
            ),
            "current_sell_through": clamp(
                F.col("usual_fill") * F.col("fill_index"), 0.0, max_fill
            ),
        }
    )

    # Prices below are expressed as ratios to the current price.
    elasticity = F.col("elasticity")
    fill = F.col("current_sell_through")
    peak_ratio = (elasticity - 1) / (2 * elasticity)
    sellout_ratio = 1 + (safe_divide(F.lit(max_fill), fill) - 1) / elasticity
    optimal_ratio = F.when(
        elasticity < 0, F.greatest(peak_ratio, sellout_ratio)
    ).otherwise(float("inf"))
    min_ratio = F.greatest("lowest_tried", min_cpm / F.col("current_cpm"))
    price_ratio = clamp(
        optimal_ratio,
        min_ratio,
        F.least("highest_tried", max_cpm / F.col("current_cpm")),
    )
    expected_fill = clamp(fill * (1 + elasticity * (F.col("move") - 1)), 0.0, max_fill)
    return curves.withColumn("move", price_ratio).select(
        *SERIES_KEYS,
        "is_weekend",
        "current_cpm",
        "current_sell_through",
        "elasticity",
        clamp(F.col("current_cpm") * F.col("move"), min_cpm, max_cpm).alias(
            "floor_cpm"
        ),
        expected_fill.alias("expected_sell_through"),
        ((safe_divide(F.col("move") * expected_fill, fill) - 1) * 100).alias(
            "revenue_change_pct"
        ),
        (F.col("move") != optimal_ratio).alias("at_range_edge"),
    )


def _fit_demand_curves(valid_log: DataFrame, ad_units: DataFrame) -> DataFrame:
    """Estimate each series' mean price, mean fill, elasticity and placement price range."""
    price = F.col("cpm")
    fill = F.col("sell_through_pct") / 100
    points = price_points(valid_log.dropna(subset=SERIES_KEYS)).filter(
        (price > 0) & (fill > 0)
    )
    series = points.groupBy(*SERIES_KEYS).agg(
        F.avg(price).alias("usual_cpm"),
        F.avg(fill).alias("usual_fill"),
        F.min(price).alias("lowest"),
        F.max(price).alias("highest"),
        (F.regr_sxx(fill, price) / F.avg(price) ** 2).alias("evidence"),
        (F.regr_sxy(fill, price) / (F.avg(price) * F.avg(fill))).alias("response"),
    )
    series = materialize(
        join_lookup(series, ad_units.select("ad_unit", "ad_format"), ["ad_unit"])
    )

    pooled_sums = (F.sum("response"), F.sum("evidence"))
    network_elasticity = F.coalesce(
        series.agg(safe_divide(*pooled_sums)).scalar(), F.lit(0.0)
    )
    format_stats = series.groupBy("ad_format").agg(
        safe_divide(*pooled_sums).alias("format_elasticity")
    )
    unit_stats = series.groupBy("ad_unit", "ad_format").agg(
        *(F.sum(name).alias(name) for name in ("response", "evidence")),
        F.min("lowest").alias("cheapest_week"),
        F.max("highest").alias("dearest_week"),
        F.min(F.col("lowest") / F.col("usual_cpm")).alias("lowest_tried"),
        F.max(F.col("highest") / F.col("usual_cpm")).alias("highest_tried"),
    )
    regression_sums = (F.col("response"), F.col("evidence"))
    unit_stats = join_lookup(unit_stats, format_stats, ["ad_format"]).select(
        "ad_unit",
        "cheapest_week",
        "dearest_week",
        "lowest_tried",
        "highest_tried",
        _shrink_to_prior(
            *regression_sums, F.coalesce("format_elasticity", network_elasticity)
        ).alias("unit_elasticity"),
    )
    elasticity = _shrink_to_prior(*regression_sums, F.col("unit_elasticity"))
    return join_lookup(series, unit_stats, ["ad_unit"]).withColumn(
        "elasticity", elasticity
    )


def _with_day_type_indices(curves: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``price_index`` and ``fill_index`` relative to the full week; adjust ``elasticity``."""
    join_keys = ["ad_unit", "is_weekend"]
    unit_stats = materialize(_demand_stats_by_day_type(requests))
    index_cols = ("price_index", "fill_index")
    weight = F.col("all_requests")
    network_stats = unit_stats.groupBy("is_weekend").agg(
        *(
            (F.sum(weight * F.col(name)) / F.sum(weight)).alias(f"usual_{name}")
            for name in index_cols
        )
    )

    def blend_index(name: str) -> Column:
        prior = F.coalesce(f"usual_{name}", F.lit(1.0))
        unit_weight = weight / (weight + _PRIOR_REQUESTS)
        return F.coalesce(prior + unit_weight * (F.col(name) - prior), prior)

    # Safe to broadcast: the network statistics are grouped by a boolean, so have at most two rows.
    joined = join_lookup(curves, unit_stats, join_keys).join(
        F.broadcast(network_stats), "is_weekend", "left"
    )
    weekly = F.col("elasticity")
    daily = F.coalesce(
        _shrink_to_prior(F.col("day_response"), F.col("day_evidence"), weekly), weekly
    )
    # Cap elasticity at zero: a positive estimate reflects price following a shift in demand.
    elasticity = F.least(daily, F.lit(0.0))
    return joined.withColumns(
        {"elasticity": elasticity} | {c: blend_index(c) for c in index_cols}
    )


def _demand_stats_by_day_type(requests: DataFrame) -> DataFrame:
    """Aggregate daily mean prices and fill rates into demand stats per placement and day type."""
    n = F.col("requests")
    fill = F.col("sell_through_pct") / 100
    price = F.when(F.col("cpm") > 0, F.col("cpm"))
    weight = F.when(price.isNotNull(), n / (n + _PRIOR_REQUESTS))
    unit_window = Window.partitionBy("ad_unit")

    def day_type_index(num: Column, denom: Column) -> Column:
        return safe_divide(
            safe_divide(num, denom),
            safe_divide(F.sum(num).over(unit_window), F.sum(denom).over(unit_window)),
        )

    def sum_price_cross_products(value: Column) -> Column:
        """Sum the weighted products of the relative deviations of price and ``value``."""
        total_weight = F.sum(weight)
        mean_product = (
            F.sum(weight * price) / total_weight * F.sum(weight * value) / total_weight
        )
        return F.sum(weight * price * value) / mean_product - total_weight

    return (
        daily_price_points(requests)
        .groupBy("ad_unit", "is_weekend")
        .agg(
            F.sum(n).alias("all_requests"),
            day_type_index(
                F.sum(n * fill * price), F.sum(n * fill * F.signum(price))
            ).alias("price_index"),
            day_type_index(F.sum(n * fill), F.sum(n)).alias("fill_index"),
            F.min(price).alias("cheapest_day"),
            F.max(price).alias("dearest_day"),
            sum_price_cross_products(price).alias("day_evidence"),
            sum_price_cross_products(fill).alias("day_response"),
        )
        .dropna()
    )


def _shrink_to_prior(sxy: Column, sxx: Column, prior: Column) -> Column:
    return (sxy + prior * _PRIOR_EVIDENCE) / (sxx + _PRIOR_EVIDENCE)
