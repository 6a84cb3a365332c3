"""Rate card pricing, top-down capacity planning, expected delivery and billing reconciliation."""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.arithmetic import (
    PER_MILLE,
    to_decimal,
    percent,
    round_measure,
    truncated_product,
    whole_impressions,
)
from availcast.functions.dates import is_weekend
from availcast.operators.skew import join_lookup
from availcast.operators.traffic import ivt_rules
from availcast.sources.schemas import MONEY

PLAN_KEYS = ("ad_unit", "device_type", "user_segment")

# A billed amount may be off by a paisa, and by half a paisa per thousand impressions because the
# stored price is rounded.
_BILLING_TOLERANCE = Decimal("0.01")
_BILLING_TOLERANCE_PER_IMPRESSION = Decimal("0.000005")


def with_week_factor(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar's ``event_factors`` for each row's ``market`` and week, and their product.

    Events can overlap. A week without events gets an empty array and a ``week_factor`` of 1.
    """
    factors = F.sort_array(F.collect_list("factor"))
    product = F.aggregate(factors, F.lit(1.0), lambda acc, factor: acc * factor)
    weekly_factors = calendar.groupBy("market", "week_start").agg(
        factors.alias("event_factors"), product.alias("week_factor")
    )
    return join_lookup(df, weekly_factors, ["market", "week_start"]).withColumns(
        {
            "event_factors": F.coalesce("event_factors", F.array()),
            "week_factor": F.coalesce("week_factor", F.lit(1.0)),
        }
    )


def has_event() -> Column:
    """Return whether a row has any ``event_factors``."""
    return F.size("event_factors") > 0


def is_lull() -> Column:
    """Return whether any of a row's ``event_factors`` is below 1, indicating reduced traffic."""
    return F.coalesce(F.array_min("event_factors") < 1, F.lit(False))


def capacity_split(
    ad_units: DataFrame, device_shares: DataFrame, segment_shares: DataFrame
) -> DataFrame:
    """Return one row per ad unit and planned audience, with its device and segment shares."""
    return join_lookup(
        segment_shares, ad_units.join(device_shares, "ad_unit"), ["ad_unit"], "inner"
    )


def planned_weekly_supply(capacity_shares: DataFrame) -> DataFrame:
    """Compute each audience's share of its ad unit's capacity in a week without events."""
    return capacity_shares.select(
        *PLAN_KEYS, whole_impressions(_baseline_weekly_supply()).alias("planned_weekly")
    )


def allocate_capacity(
    capacity_shares: DataFrame,
    calendar: DataFrame,
    first_week: date = policy.PLANNING_START,
    weeks: int = policy.HORIZON_WEEKS,
) -> DataFrame:
    """Plan each audience's weekly supply over the horizon as capacity * shares * event factors."""
    horizon = F.lit([first_week + timedelta(weeks=offset) for offset in range(weeks)])
    weekly = with_week_factor(
        capacity_shares.withColumn("week_start", F.explode(horizon)), calendar
    )
    factors = F.concat(F.array("device_share", "segment_share"), "event_factors")
    adjusted_supply = truncated_product(
        "weekly_capacity", factors, _baseline_weekly_supply() * F.col("week_factor")
    )
    supply = F.when(has_event(), adjusted_supply).otherwise(
        whole_impressions(_baseline_weekly_supply())
    )
    return weekly.select(
        *PLAN_KEYS, "week_start", "week_factor", supply.alias("planned_available")
    )


def plan_vs_actual(planned: DataFrame, valid: DataFrame) -> DataFrame:
    """Compare planned with mean logged weekly supply, keeping unmatched audiences on both sides."""
    supply = measures.sum_or_zero("impressions_available")
    actual = valid.groupBy(*PLAN_KEYS).agg(
        (supply / F.count_distinct("week_start")).alias("actual_weekly")
    )
    joined = planned.withColumn("is_planned", F.lit(True)).join(
        actual, list(PLAN_KEYS), "full"
    )
    found_in = (
        F.when(F.col("actual_weekly").isNull(), "plan")
        .when(F.col("is_planned"), "both")
        .otherwise("log")
    )
    return joined.select(
        *PLAN_KEYS,
        found_in.alias("found_in"),
        "planned_weekly",
        "actual_weekly",
        percent("actual_weekly", "planned_weekly").alias("attainment_pct"),
    )


def delivery_rules() -> list[tuple[Column, Decimal]]:
    """Return the planning rules as (condition, fill rate multiplier) pairs."""
    return [
        (F.col("device_type") == "mobile", policy.MOBILE_FILL_FACTOR),
        (F.col("ad_format") == "video", policy.VIDEO_FILL_FACTOR),
        (is_lull(), policy.LULL_FILL_FACTOR),
    ]


def with_unit_terms(
    df: DataFrame, ad_units: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add each weekly row's rate card entry and the event factors for its ad unit's market."""
    return with_week_factor(join_lookup(df, ad_units, ["ad_unit"]), calendar)


def expected_delivery(
    df: DataFrame,
    rules: Sequence[tuple[Column, Decimal]] | None = None,
    max_fill_rate: Decimal = policy.MAX_FILL_RATE,
) -> DataFrame:
    """Add expected delivery, and the gap to actual delivery, to ``with_unit_terms`` output."""
    rate = F.col("base_fill_rate")
    for condition, factor in delivery_rules() if rules is None else rules:
        rate = rate * F.when(condition, factor).otherwise(Decimal(1))
    # A precision of 18 leaves room to multiply by any count without rounding.
    capped_rate = (
        F.when(rate > max_fill_rate, max_fill_rate)
        .otherwise(rate)
        .cast("decimal(18,13)")
    )
    expected_served = whole_impressions(
        to_decimal("impressions_available") * capped_rate
    )
    return df.withColumns(
        {
            "expected_rate": capped_rate.cast("double"),
            "expected_served": expected_served,
            "served_gap": F.col("impressions_served") - expected_served,
        }
    )


def apply_rate_card(
    df: DataFrame,
    ad_units: DataFrame,
    date_column: str,
    weekend_factor: Decimal = policy.WEEKEND_PRICE_FACTOR,
) -> DataFrame:
    """Add ``list_cpm_inr``: the ad unit's list price, discounted on Saturdays and Sundays."""
    weekend = is_weekend(date_column)
    price = F.col("base_cpm_inr") * F.when(weekend, weekend_factor).otherwise(
        Decimal(1)
    )
    return join_lookup(
        df, ad_units.select("ad_unit", "base_cpm_inr"), ["ad_unit"]
    ).select(
        *df.columns,
        weekend.alias("is_weekend"),
        price.cast("decimal(20,4)").alias("list_cpm_inr"),
    )


def derive_revenue(log: DataFrame) -> DataFrame:
    """Add revenue derived from served impressions and CPM, rounded half-even to the paisa."""
    revenue = F.col("impressions_served") * F.col("cpm_inr") * PER_MILLE
    return log.withColumn(
        "derived_revenue_inr", round_measure(revenue, 2, "even").try_cast(MONEY)
    )


def reconcile_revenue(log: DataFrame) -> DataFrame:
    """Compare billed with derived revenue: ``unbilled``, ``unknown``, ``match`` or ``mismatch``."""
    revenue_diff = F.col("revenue_inr") - F.col("derived_revenue_inr")
    gap = F.col("gap_inr")
    tolerance = (
        F.col("impressions_served") * _BILLING_TOLERANCE_PER_IMPRESSION
        + _BILLING_TOLERANCE
    )
    status = (
        F.when(ivt_rules()["unbillable"], "unbilled")
        .when(gap.isNull(), "unknown")
        .when(F.abs(gap) <= tolerance, "match")
        .otherwise("mismatch")
    )
    return (
        derive_revenue(log)
        .withColumn("gap_inr", revenue_diff.try_cast(MONEY))
        .withColumn("billing_status", status)
    )


def _baseline_weekly_supply() -> Column:
    audience_share = (F.col("device_share") * F.col("segment_share")).cast(
        "decimal(18,8)"
    )
    return to_decimal("weekly_capacity") * audience_share
