"""Compute floor prices and compare private marketplace (PMP) deals with the open auction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.arithmetic import (
    to_decimal,
    percent,
    safe_divide,
    round_measure,
)
from availcast.operators.deals import rename_targets_to_cell_keys
from availcast.operators.rollups import weekly_history
from availcast.operators.skew import join_lookup
from availcast.policy import CELL_KEYS

PERCENTILES = (25, 50, 75, 90)

# A price is below a benchmark only if the gap exceeds the benchmark's floating-point error.
_PRICE_TOLERANCE = 1e-6

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def benchmark_aggregates(quantile: float = policy.FLOOR_QUANTILE) -> list[Column]:
    """Return aggregates for a weekly history. The floor is a quantile of *weekly* mean CPMs."""
    return [
        F.count("*").alias("weeks"),
        F.avg("avg_cpm").alias("avg_cpm"),
        F.avg("sell_through").alias("avg_sell_through"),
        F.percentile("avg_cpm", quantile).alias("floor_cpm"),
    ]


def pricing_benchmarks(
    history: DataFrame, by: Sequence[str] = (), quantile: float = policy.FLOOR_QUANTILE
) -> DataFrame:
    """Compute mean CPM, mean sell-through and floor price over each group's weeks."""
    return history.groupBy(*by).agg(*benchmark_aggregates(quantile))


def deal_scenarios(
    benchmarks: DataFrame,
    by: Sequence[str] = (),
    scenarios: Sequence[tuple[str, float]] = policy.FILL_SCENARIOS,
) -> DataFrame:
    """Estimate PMP revenue for ``campaign_impressions`` at the floor price, per fill rate.

    The open auction baseline uses mean sell-through and mean CPM. Only final values are rounded.
    """
    scenario_structs = (
        F.struct(F.lit(name).alias("scenario"), F.lit(fill_rate).alias("fill_rate"))
        for name, fill_rate in scenarios
    )
    impressions_k = F.col("campaign_impressions") / 1000
    open_yield = F.col("avg_sell_through") * F.col("avg_cpm")
    pmp_yield = F.col("fill_rate") * F.col("floor_cpm")
    uplift = (safe_divide(pmp_yield, open_yield) - 1) * 100
    return benchmarks.select("*", F.inline(F.array(*scenario_structs))).select(
        *by,
        "scenario",
        "fill_rate",
        "campaign_impressions",
        _round_even(F.col("floor_cpm"), 2).cast("double").alias("pmp_cpm_floor_inr"),
        _round_even(impressions_k * open_yield, 0)
        .cast("long")
        .alias("open_auction_revenue_inr"),
        _round_even(impressions_k * pmp_yield, 0).cast("long").alias("pmp_revenue_inr"),
        _round_even(uplift, 1).cast("double").alias("revenue_uplift_pct"),
    )


def scenario_uplift(scenarios: DataFrame) -> DataFrame:
    """Add ``uplift_inr`` and ``favourable``, using the rounded values so they match the report."""
    return scenarios.withColumns(
        {
            "uplift_inr": F.col("pmp_revenue_inr") - F.col("open_auction_revenue_inr"),
            "favourable": F.col("revenue_uplift_pct") > 0,
        }
    )


def typical_campaign_scenarios(
    history: DataFrame, by: Sequence[str], weeks: int = policy.HORIZON_WEEKS
) -> DataFrame:
    """Run ``deal_scenarios`` at average weekly supply. The uplift rate is null without supply."""
    benchmarks = history.groupBy(*by).agg(
        *benchmark_aggregates(),
        measures.avg_committable_impressions(weeks).alias("campaign_impressions"),
    )
    uplift = F.when(F.col("campaign_impressions") != 0, F.col("revenue_uplift_pct"))
    return scenario_uplift(
        deal_scenarios(benchmarks, by).withColumn("revenue_uplift_pct", uplift)
    )


def break_even(
    benchmarks: DataFrame, expected_fill: float = policy.BASE_FILL_RATE
) -> DataFrame:
    """Add the fill rate above which PMP beats the open auction, and the recommended channel."""
    break_even_fill = safe_divide(
        F.col("avg_sell_through") * F.col("avg_cpm"), "floor_cpm"
    )
    break_even_fill = F.when(F.col("floor_cpm") > 0, break_even_fill)
    beats_auction = break_even_fill < expected_fill
    channel = F.when(beats_auction, "private").when(~beats_auction, "open_auction")
    return benchmarks.withColumns(
        {"break_even_fill": break_even_fill, "recommendation": channel}
    )


def review_deal_prices(deals: DataFrame, cell_benchmarks: DataFrame) -> DataFrame:
    """Compare each deal's CPM with its audience's floor, and its revenue with the open auction."""
    impressions_k = F.col("committed_impressions") / 1000
    deal_revenue = impressions_k * F.col("agreed_cpm_inr")
    auction_revenue = impressions_k * F.col("avg_sell_through") * F.col("avg_cpm")
    return join_lookup(
        rename_targets_to_cell_keys(deals), cell_benchmarks, CELL_KEYS
    ).select(
        "rfp_id",
        "deal_type",
        "floor_cpm",
        deal_revenue.alias("deal_revenue_inr"),
        auction_revenue.alias("open_auction_revenue_inr"),
        percent(deal_revenue - auction_revenue, auction_revenue).alias("uplift_pct"),
        _is_below("agreed_cpm_inr", "floor_cpm").alias("below_floor"),
    )


def floor_clearance(valid: DataFrame, by: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Compute the share of each group's impressions sold below its mean CPM and below its floor."""
    priced = valid.dropna(subset=[*by, "cpm_inr"])
    benchmarks = pricing_benchmarks(weekly_history(priced, by), by)
    sales_by_price = priced.groupBy(*by, "cpm_inr").agg(
        measures.sum_or_zero("impressions_served").alias("sold")
    )

    def pct_sold_below(benchmark_column: str) -> Column:
        sold_below = F.when(_is_below("cpm_inr", benchmark_column), F.col("sold"))
        return percent(measures.sum_or_zero(sold_below), F.sum("sold"))

    return (
        join_lookup(sales_by_price, benchmarks, by)
        .groupBy(*by, "avg_cpm", "floor_cpm")
        .agg(
            F.sum("sold").alias("served"),
            pct_sold_below("avg_cpm").alias("below_avg_pct"),
            pct_sold_below("floor_cpm").alias("below_floor_pct"),
        )
    )


def cpm_percentiles(valid: DataFrame, by: Sequence[str] = ("ad_unit",)) -> DataFrame:
    """Compute exact interpolated CPM percentiles over rows, and p75 weighted by served impressions.

    Rows are pre-aggregated by price, so even the largest group only sorts its distinct prices.
    """
    price_counts = (
        valid.dropna(subset=["cpm_inr"])
        .groupBy(*by, "cpm_inr")
        .agg(
            F.count("*").alias("rows"),
            measures.sum_or_zero("impressions_served").alias("sold"),
        )
    )
    cumulative_window = Window.partitionBy(*by).orderBy("cpm_inr")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = price_counts.withColumns(
        {
            "rows_so_far": F.sum("rows").over(cumulative_window),
            "sold_so_far": F.sum("sold").over(cumulative_window),
            "all_rows": F.sum("rows").over(full_window),
            "all_sold": F.sum("sold").over(full_window),
        }
    )

    def min_price_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("cpm_inr"))).cast("double")

    def interpolate_percentile(pct: int) -> Column:
        position = (F.col("all_rows") - 1) * pct / 100
        lower = min_price_where(F.col("rows_so_far") > F.floor(position))
        upper = min_price_where(F.col("rows_so_far") > F.ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    reaches_p75 = (F.col("all_sold") > 0) & (
        to_decimal("sold_so_far") * 4 >= to_decimal("all_sold") * 3
    )
    return cumulative_counts.groupBy(*by).agg(
        F.sum("rows").alias("prices"),
        *(interpolate_percentile(pct).alias(f"p{pct}") for pct in PERCENTILES),
        min_price_where(reaches_p75).alias("served_weighted_p75"),
    )


def cpm_quantile_estimates(valid: DataFrame) -> DataFrame:
    """Estimate CPM quantiles per segment and network-wide in one pass, using mergeable sketches."""
    probabilities = [pct / 100 for pct in PERCENTILES]
    estimates = (
        valid.dropna(subset=["cpm_inr"])
        .rollup("user_segment")
        .agg(
            F.when(F.grouping("user_segment") == 1, "all")
            .otherwise("segment")
            .alias("scope"),
            F.count("*").alias("prices"),
            F.percentile_approx(
                F.col("cpm_inr").cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantiles = (
        F.col("quantiles")[i].alias(f"p{pct}") for i, pct in enumerate(PERCENTILES)
    )
    return estimates.select("scope", "user_segment", "prices", *quantiles)


def _is_below(price_column: str, benchmark_column: str) -> Column:
    return F.col(benchmark_column) - F.col(price_column) > _PRICE_TOLERANCE


def _round_even(value: Column, places: int) -> Column:
    """Round a double half-even, casting to decimal first so float error does not hide a tie."""
    return round_measure(value.cast("decimal(38,9)"), places, "even")
