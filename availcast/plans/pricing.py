"""Queries for CPM, floor prices, price elasticity and private deals versus the open auction."""

from pyspark.sql import DataFrame, SparkSession

from availcast.functions.labels import scenario_name
from availcast.operators import elasticity, pricing, rollups
from availcast.operators.requests import daily_price_points
from availcast.plans.common import history, load_valid_log
from availcast.policy import CELL_KEYS
from availcast.sources.inputs import DEALS, REQUESTS

_UNIT = ["ad_unit"]


def cpm_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the minimum, mean and maximum CPM per ad unit, highest mean first."""
    return rollups.cpm_distribution(load_valid_log(spark, input_dir))


def cpm_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact CPM percentiles per ad unit, unweighted and weighted by served impressions."""
    return pricing.cpm_percentiles(load_valid_log(spark, input_dir))


def cpm_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate CPM quantiles per segment and for the whole network."""
    return pricing.cpm_quantile_estimates(load_valid_log(spark, input_dir))


def pricing_benchmarks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each audience's mean CPM, mean sell-through and floor price from weekly history."""
    return pricing.pricing_benchmarks(history(spark, input_dir, CELL_KEYS), CELL_KEYS)


def private_deal_break_even(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each audience's break-even fill rate and recommend a private deal or open auction."""
    return pricing.break_even(
        pricing_benchmarks(spark, input_dir).dropna(subset=CELL_KEYS)
    )


def floor_clearance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each audience's sales that cleared below its mean CPM and below its floor price."""
    return pricing.floor_clearance(load_valid_log(spark, input_dir))


def deal_price_review(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each deal's agreed CPM with the floor price and its revenue with the open auction."""
    benchmarks = pricing_benchmarks(spark, input_dir)
    return pricing.review_deal_prices(DEALS.read(spark, input_dir), benchmarks)


def cell_deal_scenarios(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare PMP and open auction revenue over six average weeks, per audience and fill rate."""
    cell_history = history(spark, input_dir, CELL_KEYS).dropna(subset=CELL_KEYS)
    return pricing.typical_campaign_scenarios(cell_history, CELL_KEYS).select(
        *CELL_KEYS,
        "scenario",
        scenario_name("scenario").alias("scenario_name"),
        "campaign_impressions",
        "open_auction_revenue_inr",
        "pmp_revenue_inr",
        "uplift_inr",
        "revenue_uplift_pct",
        "favourable",
    )


def price_elasticity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress sell-through on CPM per ad unit, plus an overall fit with a null ``ad_unit``."""
    regressions = _fit_unit_elasticity(spark, input_dir, with_totals=True)
    return regressions.select(*_UNIT, "points", "slope", "intercept", "r")


def price_trend_line(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each ad unit's regression line at 100 evenly spaced prices for plotting."""
    return elasticity.trend_line(_fit_unit_elasticity(spark, input_dir), _UNIT)


def floor_cut_what_if(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the effect of a 12% price cut on each ad unit's sell-through and revenue."""
    return elasticity.price_cut_what_if(_fit_unit_elasticity(spark, input_dir), _UNIT)


def weekend_price_elasticity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Regress daily sell-through on CPM per ad unit, separately for weekends and weekdays."""
    group_cols = [*_UNIT, "is_weekend"]
    regressions = elasticity.price_elasticity(
        daily_price_points(REQUESTS.read(spark, input_dir)), group_cols
    )
    return regressions.withColumnRenamed("points", "days").select(
        *group_cols, "days", "avg_cpm", "avg_sell_through_pct", "slope", "r"
    )


def _fit_unit_elasticity(
    spark: SparkSession, input_dir: str, with_totals: bool = False
) -> DataFrame:
    price_points = elasticity.price_points(load_valid_log(spark, input_dir))
    return elasticity.price_elasticity(price_points, _UNIT, with_totals)
