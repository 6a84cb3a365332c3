"""Admission control: accept or reject whole deals in booking order without overbooking any week.

Most decisions are order-independent: a deal that exceeds its audience's capacity is rejected, and
if the audience's remaining deals all fit together they are accepted.

The other decisions are sequential, but an audience's queue may be too large for one task. Queues
are therefore range-partitioned into slices, and all pending slices are evaluated speculatively in
parallel, each against the finalised load only. The results are valid up to the first slice where
the cumulative accepted load exceeds capacity: before it, the accepted deals do fit, and a rejected
deal would have had even less capacity available. Those slices are finalised, as is any later deal
that does not fit on top of the finalised load alone. The rest are re-sliced and retried.

A queue's first pending slice is always valid, which guarantees termination. An audience within one
slice needs a single pass, and a long queue shrinks quickly once its weeks reach capacity.
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.operators.allocation import BOOKING_ORDER
from availcast.operators.deals import (
    rename_targets_to_cell_keys,
    whole_weekly_demand,
    with_active_span,
)
from availcast.operators.skew import join_lookup, assign_range_slices
from availcast.policy import CELL_KEYS
from availcast.session import materialize, materialize_as_table

_QUEUE_ORDER = (*CELL_KEYS, *BOOKING_ORDER)
_SLICE_KEYS = (*CELL_KEYS, "slice")
_DEAL_COLUMNS = (*BOOKING_ORDER, "first_monday", "last_monday", "weekly_need")


def admit_deals(
    cell_supply: DataFrame,
    deals: DataFrame,
    buffer: Decimal = policy.SAFETY_BUFFER,
    slice_rows: int = 50_000,
) -> DataFrame:
    """Accept or reject each deal against its audience's buffered average weekly supply.

    A deal missing either target, a volume or an active week is ``invalid``. The others are
    ``accepted`` if they fit the remaining capacity in all their weeks, otherwise ``rejected``.
    Each task processes about ``slice_rows`` of the order-dependent deals.
    """
    capacity = cell_supply.groupBy(*CELL_KEYS).agg(
        measures.avg_committable_impressions(buffer=buffer).alias("weekly_capacity")
    )
    deal_spans = with_active_span(rename_targets_to_cell_keys(deals))
    is_valid = measures.all_not_null(
        [*CELL_KEYS, "committed_impressions", "first_active"]
    )
    # Once the last deal has started the load only falls, so later weeks need no checking.
    last_start = deal_spans.agg(F.max("first_active")).scalar()
    queues = join_lookup(deal_spans.filter(is_valid), capacity, CELL_KEYS).select(
        *CELL_KEYS,
        *BOOKING_ORDER,
        F.unix_date("first_active").alias("first_monday"),
        F.unix_date(F.least("last_active", last_start)).alias("last_monday"),
        whole_weekly_demand().alias("weekly_need"),
        F.coalesce("weekly_capacity", F.lit(0)).alias("weekly_capacity"),
    )
    queues = materialize_as_table(
        _with_order_independent_decisions(materialize(queues))
    )
    is_pending = F.col("accepted").isNull()
    resolved = _resolve_admissions(
        queues.filter(is_pending).drop("accepted"), slice_rows
    ).select(*queues.columns)
    decisions = resolved.union(queues.filter(~is_pending)).select(
        "rfp_id",
        F.when(F.col("accepted"), "accepted").otherwise("rejected").alias("decision"),
        "weekly_need",
        "weekly_capacity",
    )
    invalid_deals = deal_spans.filter(~is_valid).select(
        "rfp_id", F.lit("invalid").alias("decision")
    )
    return decisions.unionByName(invalid_deals, allowMissingColumns=True)


def _with_order_independent_decisions(deals: DataFrame) -> DataFrame:
    """Add ``accepted``, leaving it null where the decision depends on booking order."""
    fits_alone = F.col("weekly_need") <= F.col("weekly_capacity")
    all_fit = F.sum("weekly_need") <= F.max("weekly_capacity")
    cells = deals.filter(fits_alone).groupBy(*CELL_KEYS).agg(all_fit.alias("all_fit"))
    accepted = F.when(~fits_alone, False).when(F.col("all_fit"), True)
    return join_lookup(deals, cells, CELL_KEYS).select(
        *deals.columns, accepted.alias("accepted")
    )


def _assign_slices(deals: DataFrame, slice_rows: int) -> DataFrame:
    return assign_range_slices(deals, _QUEUE_ORDER, deals.count() // slice_rows + 1)


def _resolve_admissions(deals: DataFrame, slice_rows: int) -> DataFrame:
    """Evaluate slices iteratively until every deal has a final ``accepted`` value."""
    is_deal = F.col("rfp_id").isNotNull()
    is_before_overflow = F.col("slice") < F.col("overflow")
    is_final = F.col("overflow").isNull() | is_before_overflow | F.col("hopeless")
    queues = _assign_slices(deals, slice_rows)
    finalised_dfs = []
    while True:
        tentative_df = materialize_as_table(_decide_slices(queues))
        overflows = materialize(_first_overflows(tentative_df))
        if overflows.isEmpty():
            return reduce(DataFrame.unionByName, [*finalised_dfs, tentative_df]).filter(
                is_deal
            )

        # Safe to broadcast: only a queue crossing a slice boundary can overflow, so there is at
        # most one row per slice.
        joined_df = tentative_df.join(F.broadcast(overflows), list(CELL_KEYS), "left")
        finalised_dfs.append(joined_df.filter(is_final).drop("overflow"))
        pending_deals = joined_df.filter(is_deal & ~is_final).select(*deals.columns)
        pending_slices = _assign_slices(pending_deals, slice_rows)
        reservations = _reserved_load_rows(
            joined_df.filter(is_before_overflow), pending_slices
        )
        queues = pending_slices.unionByName(reservations, allowMissingColumns=True)


def _decide_slices(queues: DataFrame) -> DataFrame:
    """Evaluate each slice's deals in booking order, tracking finalised and total load per week.

    A deal is flagged ``hopeless`` if it does not fit on top of the finalised load alone.
    """
    slices = queues.groupBy(*_SLICE_KEYS, "weekly_capacity").agg(
        F.sort_array(F.collect_list(F.struct(*_DEAL_COLUMNS))).alias("deals"),
        F.sequence(F.min("first_monday"), F.max("last_monday"), F.lit(7)).alias(
            "mondays"
        ),
    )
    zero_load = F.array_repeat(F.lit(0).cast("long"), F.size("mondays"))
    decision_codes = F.aggregate(
        "deals", _queue_state(zero_load, zero_load, F.lit("")), _decide_next_deal
    )["verdicts"]
    deal_decisions = F.inline_outer(
        F.arrays_zip("deals", F.split(decision_codes, ""))
    ).alias("deal", "verdict")
    return slices.select(*_SLICE_KEYS, "weekly_capacity", deal_decisions).select(
        *_SLICE_KEYS,
        "weekly_capacity",
        "deal.*",
        (F.col("verdict") == "a").alias("accepted"),
        (F.col("verdict") == "h").alias("hopeless"),
    )


def _decide_next_deal(state: Column, deal: Column) -> Column:
    """Update the load and append a decision code: a (accepted), r (rejected) or h (hopeless)."""
    bounds = deal["first_monday"], deal["last_monday"]
    first_idx, last_idx = (
        ((bound - F.get("mondays", 0)) / 7).cast("int") for bound in bounds
    )

    def has_capacity(load: Column) -> Column:
        peak_load = F.array_max(F.slice(load, first_idx + 1, last_idx - first_idx + 1))
        return peak_load + deal["weekly_need"] <= F.col("weekly_capacity")

    def add_demand(load: Column, week: Column) -> Column:
        return load + F.when(
            week.between(first_idx, last_idx), deal["weekly_need"]
        ).otherwise(0)

    updated_load = F.transform(state["load"], add_demand)
    finalised_load = F.when(deal["rfp_id"].isNull(), updated_load).otherwise(
        state["settled"]
    )
    rejection_code = F.when(has_capacity(state["settled"]), "r").otherwise("h")
    accepted_state = _queue_state(
        finalised_load, updated_load, F.concat(state["verdicts"], F.lit("a"))
    )
    rejected_state = _queue_state(
        state["settled"], state["load"], F.concat(state["verdicts"], rejection_code)
    )
    return F.when(has_capacity(state["load"]), accepted_state).otherwise(rejected_state)


def _queue_state(
    finalised_load: Column, load: Column, decision_codes: Column
) -> Column:
    return F.struct(
        finalised_load.alias("settled"),
        load.alias("load"),
        decision_codes.alias("verdicts"),
    )


def _weekly_loads(decisions: DataFrame) -> DataFrame:
    """Sum the carried-over (``handed``) and newly accepted (``added``) load per slice and week."""
    is_deal = F.col("rfp_id").isNotNull()
    demand = F.col("weekly_need")
    return (
        decisions.filter("accepted")
        .withColumn(
            "monday", F.explode(F.sequence("first_monday", "last_monday", F.lit(7)))
        )
        .groupBy(*_SLICE_KEYS, "weekly_capacity", "monday")
        .agg(
            measures.sum_or_zero(F.when(~is_deal, demand)).alias("handed"),
            measures.sum_or_zero(F.when(is_deal, demand)).alias("added"),
        )
    )


def _first_overflows(tentative_df: DataFrame) -> DataFrame:
    """Find the first slice per audience where the cumulative load exceeds weekly capacity."""
    cumulative_window = Window.partitionBy(*CELL_KEYS, "monday").orderBy("slice")
    return (
        _weekly_loads(tentative_df)
        .withColumn("load", F.col("handed") + F.sum("added").over(cumulative_window))
        .filter(F.col("load") > F.col("weekly_capacity"))
        .groupBy(*CELL_KEYS)
        .agg(F.min("slice").alias("overflow"))
    )


def _reserved_load_rows(
    finalised_slices: DataFrame, pending_slices: DataFrame
) -> DataFrame:
    """Copy the finalised load to each pending slice as one-week, null-id rows that sort first."""
    load = (
        _weekly_loads(finalised_slices)
        .groupBy(*CELL_KEYS, "weekly_capacity", F.col("monday").alias("first_monday"))
        .agg((F.max("handed") + F.sum("added")).alias("weekly_need"))
        .withColumn("last_monday", F.col("first_monday"))
    )
    return join_lookup(
        pending_slices.select(*_SLICE_KEYS).distinct(), load, CELL_KEYS, "inner"
    )
