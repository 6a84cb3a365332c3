"""Allocate deal demand to ad units or future weeks in booking order."""

from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.operators.allocation import BOOKING_ORDER
from availcast.operators.deals import (
    active_weeks,
    rename_targets_to_cell_keys,
    whole_weekly_demand,
)
from availcast.operators.deliveries import impressions_due_before
from availcast.operators.skew import join_lookup, running_totals
from availcast.operators.traffic import series_with_exclusions
from availcast.policy import CELL_KEYS
from availcast.session import materialize_as_table


def media_plan(
    flagged_log: DataFrame,
    deals: DataFrame,
    ad_units: DataFrame,
    first_week: date = policy.PLANNING_START,
    weeks: int = policy.HORIZON_WEEKS,
    buffer: Decimal = policy.SAFETY_BUFFER,
) -> DataFrame:
    """Allocate each deal's weekly demand to its audience's ad units, lowest CPM first.

    An ad unit's capacity is its average supply less the safety buffer. Ad units with too much
    invalid traffic are excluded. Unallocated demand has a null ``ad_unit``.
    """
    horizon = [first_week + timedelta(weeks=offset) for offset in range(weeks)]
    capacity = measures.committable_impressions(F.col("supply"), F.col("weeks"), buffer)
    eligible = (
        series_with_exclusions(flagged_log)
        .filter(F.col("excluded").isNull())
        .dropna(subset=CELL_KEYS)
    )
    slots = join_lookup(
        eligible, ad_units.select("ad_unit", "base_cpm_inr"), ["ad_unit"]
    ).select(
        *CELL_KEYS,
        "ad_unit",
        "base_cpm_inr",
        capacity.alias("capacity"),
        F.explode(F.lit(horizon)).alias("week_start"),
    )
    claims = active_weeks(
        rename_targets_to_cell_keys(deals), F.lit(horizon[0]), F.lit(horizon[-1])
    ).select(
        *CELL_KEYS, "week_start", *BOOKING_ORDER, whole_weekly_demand().alias("need")
    )
    price_order = [F.asc_nulls_last("base_cpm_inr"), "ad_unit"]
    allocations = allocate_in_order(
        claims, slots, [*CELL_KEYS, "week_start"], price_order
    )
    return allocations.select("week_start", "rfp_id", "ad_unit", "impressions")


def make_good_plan(
    delivered: DataFrame, cell_plan: DataFrame, next_week: Column
) -> DataFrame:
    """Allocate each deal's shortfall to date to its audience's earliest weeks with spare capacity.

    ``delivered`` comes from ``delivered_totals``. Unallocated shortfall has a null ``week_start``.
    """
    shortfall = impressions_due_before(next_week) - F.col("valid_impressions")
    claims = rename_targets_to_cell_keys(delivered).select(
        *CELL_KEYS, *BOOKING_ORDER, shortfall.alias("need")
    )
    spare_capacity = F.floor("net_available_impressions").alias("capacity")
    slots = cell_plan.select(*CELL_KEYS, "week_start", spare_capacity)
    allocations = allocate_in_order(claims, slots, CELL_KEYS, ["week_start"])
    return allocations.select("rfp_id", "week_start", "impressions")


def allocate_in_order(
    claims: DataFrame,
    slots: DataFrame,
    by: Sequence[str],
    slot_order: Sequence[Column | str],
) -> DataFrame:
    """Allocate each group's claims, in booking order, to its slots in ``slot_order``.

    A claim is a demand row with a ``need``; a slot is a supply row with a ``capacity``. Returns one
    row per allocated claim-slot pair with its ``impressions``. The slot's columns are null for
    demand that exceeds capacity.

    Running totals map claims and slots to intervals on the same cumulative axis, and allocations
    are their overlaps. Each overlap ends at a claim or slot endpoint, so counting the preceding
    endpoints gives both indexes. This avoids a range join, and no group is confined to one task.
    """
    group_key = F.struct(*by).alias("group")
    claims = claims.filter(F.col("need") > 0).select(group_key, "*")
    claims = materialize_as_table(
        running_totals(
            claims, ["group"], BOOKING_ORDER, claim=F.lit(1), claim_end=F.col("need")
        )
    )
    overflow_slots = claims.groupBy("group").agg(
        F.sum("need").alias("capacity"), F.lit(True).alias("is_overflow")
    )
    slots = slots.filter(F.col("capacity") > 0).select(group_key, "*").drop(*by)
    slots_with_demand = join_lookup(slots, overflow_slots, ["group"], "left_semi")
    slots = slots_with_demand.unionByName(overflow_slots, allowMissingColumns=True)
    slot_order = [F.asc_nulls_first("is_overflow"), *slot_order]
    slots = materialize_as_table(
        running_totals(
            slots, ["group"], slot_order, slot=F.lit(1), slot_end=F.col("capacity")
        )
    )

    is_claim = F.col("of_claim")
    endpoints = claims.select(
        "group", F.col("claim_end").alias("end"), F.lit(1).alias("of_claim")
    )
    endpoints = endpoints.union(slots.select("group", "slot_end", F.lit(0)))
    ranked = running_totals(
        endpoints, ["group"], ["end", is_claim], claim=is_claim, slot=1 - is_claim
    )
    intervals = ranked.select(
        "group",
        (F.col("claim") + 1 - is_claim).alias("claim"),
        (F.col("slot") + is_claim).alias("slot"),
    )
    claim_intervals = intervals.join(claims, ["group", "claim"])
    start = F.greatest(
        F.col("claim_end") - F.col("need"), F.col("slot_end") - F.col("capacity")
    )
    return (
        join_lookup(claim_intervals, slots, ["group", "slot"], "inner")
        .withColumn("impressions", F.least("claim_end", "slot_end") - start)
        .filter(F.col("impressions") > 0)
    )
