"""Check booked deals against logged or forecast supply.

Plan volumes stay unrounded because risk flags and totals need full precision: a shortfall of half
an impression counts as overbooked. ``truncate_plan`` truncates them to integers for display.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.arithmetic import scale_units, whole_impressions
from availcast.operators.deals import (
    active_weeks,
    rename_targets_to_cell_keys,
    demand_deltas,
    weekly_need,
    whole_weekly_demand,
    with_active_span,
    with_demand,
)
from availcast.operators.planning import with_week_factor
from availcast.operators.rollups import order_report
from availcast.operators.skew import join_lookup
from availcast.policy import CELL_KEYS

PLAN_VOLUMES = (
    "raw_forecast",
    "event_adjusted",
    "committable_after_buffer",
    "total_committed",
    "net_available_impressions",
)


def with_booking_status(weekly_df: DataFrame) -> DataFrame:
    """Add net availability (``weekly_available`` minus ``weekly_committed``) and booking status."""
    net = F.col("weekly_available") - F.col("weekly_committed")
    return weekly_df.withColumns(
        {"net_available": net, "booking_status": measures.booking_status(net)}
    )


def overbooking_check(
    valid_log: DataFrame, deals: DataFrame, pacing_weeks: int = policy.PACING_WEEKS
) -> DataFrame:
    """Compare each audience's logged weekly supply with all its deals, ignoring flight dates.

    Both sides are aggregated before the join to avoid fan-out when an audience has several deals.
    """
    supply = valid_log.groupBy("week_start", *CELL_KEYS).agg(
        measures.total_available().alias("weekly_available")
    )
    demand = (
        rename_targets_to_cell_keys(deals)
        .groupBy(*CELL_KEYS)
        .agg(F.sum(whole_weekly_demand(pacing_weeks)).alias("weekly_committed"))
    )
    with_status = with_booking_status(
        join_lookup(supply, demand, CELL_KEYS).fillna(0, ["weekly_committed"])
    )
    return order_report(with_status, ["week_start", *CELL_KEYS])


def apply_festival_uplift(
    forecast: DataFrame, factors: Sequence[float] = policy.FESTIVAL_UPLIFT
) -> DataFrame:
    """Multiply each forecast step by its uplift factor; steps without a factor are unchanged."""
    step_factors = F.lit([float(factor) for factor in factors]).cast("array<double>")
    factor = F.coalesce(F.try_element_at(step_factors, "step"), F.lit(1.0))
    return _apply_event_factor(forecast.withColumn("event_factor", factor))


def apply_event_uplift(forecast: DataFrame, calendar: DataFrame) -> DataFrame:
    """Multiply the forecast by the calendar's event factor for each row's ``market`` and week."""
    with_factor = with_week_factor(forecast, calendar)
    return _apply_event_factor(
        with_factor.select(
            *forecast.columns, F.col("week_factor").alias("event_factor")
        )
    )


def apply_buffer(
    adjusted_forecast: DataFrame, buffer: Decimal = policy.SAFETY_BUFFER
) -> DataFrame:
    """Reduce the adjusted forecast by the ``buffer`` fraction to get committable supply."""
    committable = F.col("event_adjusted") * float(1 - buffer)
    return adjusted_forecast.withColumn("committable_after_buffer", committable)


def inventory_plan(
    forecast: DataFrame,
    deals: DataFrame,
    by: Sequence[str] = (),
    uplift: Sequence[float] = policy.FESTIVAL_UPLIFT,
    buffer: Decimal = policy.SAFETY_BUFFER,
) -> DataFrame:
    """Apply uplift and buffer to a forecast, then compare each week with active deal demand.

    ``by`` lists the forecast's audience keys. If empty, all deals count regardless of targeting.
    """
    supply = apply_buffer(apply_festival_uplift(forecast, uplift), buffer)
    deltas = demand_deltas(
        deals, by, committed_impressions=F.col("committed_impressions")
    )
    net = F.col("committable_after_buffer") - weekly_need()
    return with_demand(supply, deltas, by).withColumns(
        {
            "total_committed": weekly_need(),
            "net_available_impressions": net,
            "overbooking_risk": net < 0,
            "status": measures.booking_status(net),
        }
    )


def truncate_plan(plan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the published plan columns, truncating each volume independently."""
    volumes = (whole_impressions(name).alias(name) for name in PLAN_VOLUMES)
    return plan.select(*by, "week_start", *volumes, "overbooking_risk", "status")


def deal_commitments(plan: DataFrame, deals: DataFrame) -> DataFrame:
    """Return each deal's committed impressions per active plan week; 0 if its volume is null."""
    date_range = plan.agg(
        F.min("week_start").alias("first"), F.max("week_start").alias("last")
    ).dropna()
    deals_with_range = join_lookup(deals, date_range, (), "inner")
    return active_weeks(deals_with_range, F.col("first"), F.col("last")).select(
        "week_start",
        "rfp_id",
        F.coalesce(weekly_need(), F.lit(0.0)).alias("weekly_committed"),
    )


def deal_charges(truncated_plan: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the charge per plan week for each deal active during a truncated network plan.

    The charge is 0 in inactive weeks, and null in active weeks if the deal's volume is null.
    """
    plan_weeks = truncated_plan.agg(
        F.collect_list(F.struct("week_start", "total_committed")).alias("weeks")
    )

    def is_active(week: Column) -> Column:
        return week.between(F.col("first_active"), F.col("last_active"))

    charge = F.when(is_active(F.col("week_start")), whole_weekly_demand()).otherwise(0)
    return (
        join_lookup(with_active_span(deals), plan_weeks, ())
        .filter(F.exists("weeks.week_start", is_active))
        .select("*", F.inline("weeks"))
        .select(
            "week_start", "rfp_id", charge.alias("weekly_charge"), "total_committed"
        )
    )


def with_deal_columns(
    plan: DataFrame, deals: DataFrame, deal_ids: Sequence[str]
) -> DataFrame:
    """Add one column per deal id to a network plan, holding its truncated weekly commitment."""
    commitments = deal_commitments(plan, deals.filter(F.col("rfp_id").isin(*deal_ids)))
    weekly_df = plan.select("week_start").join(commitments, "week_start", "left")
    volume = whole_impressions("weekly_committed")
    deal_cols = (
        measures.sum_or_zero(F.when(F.col("rfp_id") == deal_id, volume)).alias(deal_id)
        for deal_id in deal_ids
    )
    return plan.join(weekly_df.groupBy("week_start").agg(*deal_cols), "week_start")


def campaign_totals(plan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum an unrounded plan's volumes, truncate the totals and count its at-risk weeks."""
    committable = F.sum("committable_after_buffer")
    committed = F.sum("committed_impressions")
    return plan.groupBy(*by).agg(
        whole_impressions(committable).alias("total_committable"),
        whole_impressions(committed, policy.PACING_WEEKS).alias("total_committed"),
        whole_impressions(committable - committed / policy.PACING_WEEKS).alias(
            "total_net"
        ),
        F.sum(F.col("overbooking_risk").cast("int")).alias("risk_weeks"),
    )


def available_to_sell(plan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the largest new deal that could run for the whole plan, and its bottleneck week.

    Deals are paced evenly, so spare impressions in other weeks do not raise the limit.
    """
    net = F.col("net_available_impressions")
    bottleneck = F.min(F.struct(net.alias("net"), "week_start"))
    max_volume = F.greatest(bottleneck["net"], F.lit(0.0)) * policy.PACING_WEEKS
    return plan.groupBy(*by).agg(
        bottleneck["week_start"].alias("tightest_week"),
        whole_impressions(max_volume).alias("largest_new_deal"),
        whole_impressions(F.sum(F.greatest(net, F.lit(0.0)))).alias(
            "spare_impressions"
        ),
    )


def uplift_exposure(
    plan: DataFrame, by: Sequence[str] = (), buffer: Decimal = policy.SAFETY_BUFFER
) -> DataFrame:
    """Calculate the supply, commitments and safe weeks that depend on a plan's event uplift."""
    baseline = F.col("raw_forecast") * float(1 - buffer)
    uplifted = F.col("committable_after_buffer")
    committed = F.col("total_committed")
    zero = F.lit(0.0)
    committed_on_uplift = F.least(committed, uplifted) - F.greatest(baseline, zero)
    return plan.groupBy(*by).agg(
        F.sum(uplifted - baseline).alias("uplift_impressions"),
        F.sum(F.greatest(committed_on_uplift, zero)).alias("committed_on_uplift"),
        F.count_if((baseline < committed) & (committed <= uplifted)).alias(
            "weeks_safe_by_uplift"
        ),
    )


def forecast_summary(truncated_plan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report a truncated plan's committable and committed impressions, as counts and in millions."""
    return truncated_plan.select(
        *by,
        "week_start",
        F.col("committable_after_buffer").alias("committable"),
        F.col("total_committed").alias("committed"),
        F.col("net_available_impressions").alias("net"),
        "status",
        measures.status_is_safe("status").alias("is_safe"),
        scale_units("committable_after_buffer", "millions").alias(
            "committable_millions"
        ),
        scale_units("total_committed", "millions").alias("committed_millions"),
    )


def buffer_sensitivity(
    cell_plan: DataFrame, buffers_pct: Sequence[int] = range(0, 31, 5)
) -> DataFrame:
    """Count overbooked audiences and audience-weeks, and sum the shortfall, for each buffer size."""
    cell_aggs, scenarios = [], []
    for pct in buffers_pct:
        excess = F.col("total_committed") - F.col("event_adjusted") * (
            (100 - pct) / 100
        )
        weeks_col = f"weeks_{pct}"
        shortfall_col = f"shortfall_{pct}"
        cell_aggs += [
            F.count_if(excess > 0).alias(weeks_col),
            F.sum(F.when(excess > 0, excess)).alias(shortfall_col),
        ]
        scenarios.append(
            F.struct(
                F.lit(pct).alias("buffer_pct"),
                measures.sum_or_zero(weeks_col).alias("overbooked_cell_weeks"),
                F.count(shortfall_col).alias("overbooked_cells"),
                measures.sum_or_zero(shortfall_col).alias("shortfall"),
            )
        )
    network_totals = (
        cell_plan.groupBy(*CELL_KEYS)
        .agg(*cell_aggs)
        .agg(F.array(*scenarios).alias("outcomes"))
    )
    return network_totals.select(F.inline("outcomes"))


def deal_forecast_risk(cell_plan: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the at-risk week count and impressions for each deal active during the plan.

    An audience's shortfall is allocated pro rata by demand. A negative forecast counts as 0 supply.
    """
    supply = F.greatest("committable_after_buffer", F.lit(0.0))
    shortfall_ratio = F.when(
        F.col("total_committed") > supply, 1 - supply / F.col("total_committed")
    )
    shortfalls = cell_plan.select(
        *CELL_KEYS, "week_start", shortfall_ratio.alias("uncovered")
    )
    return (
        join_lookup(
            with_active_span(rename_targets_to_cell_keys(deals)),
            shortfalls,
            CELL_KEYS,
            "inner",
        )
        .filter(
            F.col("week_start").between(F.col("first_active"), F.col("last_active"))
        )
        .groupBy("rfp_id")
        .agg(
            F.count("uncovered").alias("risk_weeks"),
            measures.sum_or_zero(weekly_need() * F.col("uncovered")).alias(
                "impressions_at_risk"
            ),
        )
    )


def _apply_event_factor(forecast: DataFrame) -> DataFrame:
    return forecast.withColumn(
        "event_adjusted", F.col("raw_forecast") * F.col("event_factor")
    )
