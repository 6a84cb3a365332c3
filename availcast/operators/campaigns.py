"""Pre-sales availability checks for proposed deals and for campaigns with any start date."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.dates import (
    add_weeks,
    mondays,
    utc_date,
    week_of,
    weeks_between,
)
from availcast.models.holt_winters import forecast_at
from availcast.operators.booking import (
    apply_buffer,
    apply_festival_uplift,
    inventory_plan,
)
from availcast.operators.deals import (
    active_weeks,
    rename_targets_to_cell_keys,
    with_active_span,
)
from availcast.operators.skew import join_lookup
from availcast.policy import CELL_KEYS
from availcast.session import materialize


def check_proposals(
    cell_models: DataFrame,
    booked_deals: DataFrame,
    proposals: DataFrame,
    uplift: Sequence[float] = policy.FESTIVAL_UPLIFT,
    buffer: Decimal = policy.SAFETY_BUFFER,
) -> DataFrame:
    """Check each proposal independently against unbooked supply in its future active weeks.

    ``tightest_week`` has the least headroom (earliest on ties), and ``max_impressions`` is the
    largest volume whose weekly share fits in that week. The verdict is ``fits`` or ``overbooks``,
    or ``unknown`` if the proposal has no volume, no fitted audience model or no future active week.
    """
    flight_keys = [*CELL_KEYS, "first_active", "last_active"]
    spans = with_active_span(rename_targets_to_cell_keys(proposals)).select(
        "rfp_id", "committed_impressions", *flight_keys
    )
    future_weeks = mondays(
        F.greatest("first_active", add_weeks("last_week", 1)), "last_active"
    )
    forecast = (
        join_lookup(
            spans.select(*flight_keys).distinct(),
            cell_models.dropna(subset="level"),
            CELL_KEYS,
            "inner",
        )
        .withColumn("week_start", F.explode(future_weeks))
        .withColumn("step", weeks_between("last_week", "week_start"))
        .select(
            *flight_keys,
            "week_start",
            "step",
            forecast_at(F.col("step")).alias("raw_forecast")
        )
    )
    # Scale weekly supply up to a full flight instead of dividing booked volumes, so they stay exact.
    headroom = F.col("committable_after_buffer") * policy.PACING_WEEKS - F.col(
        "committed_impressions"
    )
    bottlenecks = (
        inventory_plan(forecast, booked_deals, CELL_KEYS, uplift, buffer)
        .groupBy(*flight_keys)
        .agg(F.min(F.struct(headroom.alias("room"), "week_start")).alias("tightest"))
    )
    volume = F.col("committed_impressions")
    can_evaluate = volume.isNotNull() & F.col("tightest").isNotNull()
    max_volume = F.floor(F.greatest("tightest.room", F.lit(0.0)))
    verdict = (
        F.when(~can_evaluate, "unknown")
        .when(volume <= max_volume, "fits")
        .otherwise("overbooks")
    )
    return join_lookup(spans, bottlenecks, flight_keys).select(
        "rfp_id",
        verdict.alias("verdict"),
        F.when(can_evaluate, F.col("tightest.week_start")).alias("tightest_week"),
        F.when(can_evaluate, max_volume).alias("max_impressions"),
    )


def replay_campaigns(
    forecasts: DataFrame,
    deals: DataFrame,
    uplift: Sequence[float] = policy.FESTIVAL_UPLIFT,
    buffer: Decimal = policy.SAFETY_BUFFER,
) -> DataFrame:
    """Backtest the point-in-time plan for each audience and campaign start.

    ``forecasts`` has each campaign week's ``step``, ``raw_forecast`` and, once logged, ``actual``.
    Only deals booked before the start are included. ``missed_weeks`` counts false negatives: weeks
    forecast as safe that were actually overbooked.
    """
    supply = materialize(apply_buffer(apply_festival_uplift(forecasts, uplift), buffer))
    date_range = supply.agg(
        F.min("week_start").alias("first"), F.max("week_start").alias("last")
    )
    targeted = join_lookup(
        rename_targets_to_cell_keys(deals).dropna(subset=CELL_KEYS),
        date_range.dropna(),
        (),
        "inner",
    )
    bookings = (
        active_weeks(targeted, F.col("first"), F.col("last"))
        .groupBy(
            *CELL_KEYS,
            "week_start",
            week_of(utc_date("booked_at")).alias("booking_week")
        )
        .agg(measures.sum_or_zero("committed_impressions").alias("volume"))
        .groupBy(*CELL_KEYS, "week_start")
        .agg(F.collect_list(F.struct("booking_week", "volume")).alias("bookings"))
    )
    prior_bookings = F.filter(
        "bookings", lambda booking: booking["booking_week"] < F.col("campaign_start")
    )
    volume = F.aggregate(
        prior_bookings["volume"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    demand = F.col("volume") / policy.PACING_WEEKS
    committable = F.col("committable_after_buffer")
    return (
        join_lookup(supply, bookings, [*CELL_KEYS, "week_start"])
        .withColumn("campaign_start", add_weeks("week_start", 1 - F.col("step")))
        .withColumn("volume", F.coalesce(volume, F.lit(0)))
        .groupBy(*CELL_KEYS, "campaign_start")
        .agg(
            F.sum(committable).alias("total_committable"),
            (F.sum("volume") / policy.PACING_WEEKS).alias("total_committed"),
            F.count_if(demand > committable).alias("risk_weeks"),
            F.count_if((demand <= committable) & (demand > F.col("actual"))).alias(
                "missed_weeks"
            ),
        )
    )
