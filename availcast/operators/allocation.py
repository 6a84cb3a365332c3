"""Allocate actual logged supply among competing deals."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.arithmetic import clamp
from availcast.operators.deals import (
    active_weeks,
    rename_targets_to_cell_keys,
    weekly_need,
    whole_weekly_demand,
)
from availcast.operators.skew import join_lookup, running_totals
from availcast.policy import CELL_KEYS
from availcast.session import materialize

BOOKING_ORDER = ("booked_at", "rfp_id")

_CELL_WEEK_KEYS = (*CELL_KEYS, "week_start")


def proportional_shortfall(cell_supply: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute each deal's shortfall and revenue at risk when shortages are shared pro rata."""
    cell_supply = materialize(cell_supply)
    deal_weeks = _weekly_deal_demand(
        cell_supply, deals.filter(F.col("committed_impressions") > 0)
    )
    demand = deal_weeks.groupBy(*_CELL_WEEK_KEYS).agg(
        (F.sum("committed_impressions") / policy.PACING_WEEKS).alias("demand")
    )
    coverage_ratio = F.coalesce("avail", F.lit(0)) / F.col("demand")
    shortages = demand.join(cell_supply, list(_CELL_WEEK_KEYS), "left").select(
        *_CELL_WEEK_KEYS, F.greatest(1 - coverage_ratio, F.lit(0.0)).alias("uncovered")
    )
    shortfall = F.sum(weekly_need() * F.col("uncovered"))
    return (
        join_lookup(deal_weeks, shortages, _CELL_WEEK_KEYS)
        .groupBy("rfp_id")
        .agg(
            F.count("*").alias("weeks"),
            F.sum(weekly_need()).alias("due_impressions"),
            shortfall.alias("shortfall_impressions"),
            (shortfall * F.max("agreed_cpm_inr") / 1000).alias("revenue_at_risk_inr"),
        )
    )


def first_come_allocation(
    cell_supply: DataFrame, deals: DataFrame, buffer: Decimal = policy.SAFETY_BUFFER
) -> DataFrame:
    """Allocate each audience's buffered weekly supply to its deals in booking order."""
    cell_supply = materialize(cell_supply)
    deal_weeks = _weekly_deal_demand(
        cell_supply, deals.dropna(subset=["committed_impressions"])
    ).select(*_CELL_WEEK_KEYS, *BOOKING_ORDER, whole_weekly_demand().alias("requested"))
    cumulative_demand = running_totals(
        deal_weeks,
        _CELL_WEEK_KEYS,
        BOOKING_ORDER,
        queue_position=F.lit(1),
        claimed=F.col("requested"),
    )
    capacity = measures.committable_impressions(
        F.coalesce("avail", F.lit(0)), buffer=buffer
    )
    remaining_capacity = capacity - (F.col("claimed") - F.col("requested"))
    return join_lookup(cumulative_demand, cell_supply, _CELL_WEEK_KEYS).select(
        "rfp_id",
        "week_start",
        "queue_position",
        "requested",
        clamp(remaining_capacity, 0, F.col("requested")).alias("allocated"),
    )


def _weekly_deal_demand(cell_supply: DataFrame, deals: DataFrame) -> DataFrame:
    """Return one row per fully targeted deal and active week within the log's date range."""
    date_range = cell_supply.agg(
        F.min("week_start").alias("first"), F.max("week_start").alias("last")
    )
    targeted = join_lookup(
        rename_targets_to_cell_keys(deals).dropna(subset=CELL_KEYS),
        date_range.dropna(),
        (),
        "inner",
    )
    return active_weeks(targeted, F.col("first"), F.col("last"))
