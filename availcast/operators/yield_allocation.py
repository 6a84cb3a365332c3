"""Revenue-maximising allocation of each week's committable supply to deals.

Deals with the same targeting form a *pool*; a null target is a wildcard. Pools that target a
segment compete only within it, which is resolved by sorting on price. *Wide* pools target no
segment and therefore couple all segments. They are handled by price decomposition (Dantzig and
Wolfe, 1960):

1. Given an asking price per device, each segment releases the supply it cannot sell for more. This
   is one window over bids aggregated by price, never over individual deals.
2. ``AskingPriceOptimiser`` receives only the totals per week and device. It computes a weighted mix
   of the trials so far and proposes new prices, until the mix is provably within 1% of optimal.
3. Each pool's supply is allocated to its deals in descending price order by merging two running
   totals, which avoids joining each deal to every eligible audience.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.arithmetic import clamp
from availcast.operators.asking_prices import (
    PRICE_STEP,
    AskingPriceOptimiser,
    PriceTrial,
)
from availcast.operators.deals import (
    active_weeks,
    rename_targets_to_cell_keys,
    weekly_need,
)
from availcast.operators.skew import join_lookup, running_totals
from availcast.policy import CELL_KEYS
from availcast.session import materialize, run_concurrently

_TRIALS_BY_WEEK_SCHEMA = (
    "map<string, array<struct<base: double, premiums: map<string, double>, "
    "weight: double, device_shares: map<string, double>, serves_untargeted: boolean>>>"
)


def yield_optimal_allocation(
    cell_supply: DataFrame,
    deals: DataFrame,
    first_week: date = policy.PLANNING_START,
    num_weeks: int = policy.HORIZON_WEEKS,
    buffer: Decimal = policy.SAFETY_BUFFER,
) -> DataFrame:
    """Return allocated impressions and revenue per week, active deal and audience.

    An audience's capacity is its average weekly supply less the safety buffer. Each deal's
    allocation is capped at its weekly demand.
    """
    horizon = [first_week + timedelta(weeks=offset) for offset in range(num_weeks)]
    capacity = materialize(
        cell_supply.dropna(subset=CELL_KEYS)
        .groupBy(*CELL_KEYS)
        .agg((F.avg("avail") * float(1 - buffer)).alias("capacity"))
        .filter(F.col("capacity") > 0)
        .withColumn("week_start", F.explode(F.lit(horizon)))
    )
    paid_deals = rename_targets_to_cell_keys(deals).filter(
        "committed_impressions > 0 AND agreed_cpm_inr > 0"
    )
    bids = active_weeks(paid_deals, F.lit(horizon[0]), F.lit(horizon[-1])).select(
        "week_start",
        *CELL_KEYS,
        "rfp_id",
        F.col("agreed_cpm_inr").cast("double").alias("price"),
        weekly_need().alias("volume"),
    )
    # Drop bids on devices with no supply: they cannot win, and each misspelt device would add
    # rows to the totals collected on the driver.
    supplied_devices = capacity.select(
        "device_type", F.lit(True).alias("is_supplied")
    ).distinct()
    is_eligible = F.col("device_type").isNull() | F.col("is_supplied")
    eligible_bids = join_lookup(bids, supplied_devices, ["device_type"]).filter(
        is_eligible
    )
    market = materialize(_build_market(capacity, eligible_bids))
    offers = _build_pool_offers(
        _run_auction(market, _optimise_trial_mix(market, horizon))
    )
    return _allocate_offers_to_deals(bids, offers)


def _build_market(capacity: DataFrame, bids: DataFrame) -> DataFrame:
    """Aggregate volume by week, pool and price.

    Each audience's rows sum to its capacity: the volume its exactly targeted deals would fill in
    descending price order, plus any unsold remainder at price 0.
    """
    price_levels = bids.groupBy("week_start", *CELL_KEYS, "price").agg(
        F.sum("volume").alias("volume")
    )
    unsold_supply = capacity.withColumns(
        {"price": F.lit(0.0), "volume": F.col("capacity")}
    )
    pool_window = Window.partitionBy("week_start", *CELL_KEYS).orderBy(F.desc("price"))
    unbounded_window = pool_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    higher_priced_volume = F.sum("volume").over(
        pool_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_capacity = F.coalesce(
        F.max("capacity").over(unbounded_window), F.lit(0.0)
    ) - F.coalesce(higher_priced_volume, F.lit(0.0))
    volume = F.when(_is_supply(), F.least(remaining_capacity, "volume")).otherwise(
        F.col("volume")
    )
    return (
        price_levels.unionByName(unsold_supply, allowMissingColumns=True)
        .select("week_start", *CELL_KEYS, "price", volume.alias("volume"))
        .filter(F.col("volume") > 0)
    )


def _run_auction(
    market: DataFrame, trials_by_week: Mapping[date, Sequence[PriceTrial]]
) -> DataFrame:
    """For each trial, allocate each segment's supply by descending value, splitting ties pro rata.

    A unit of supply is valued at the greater of its exactly targeted deal's price and the asking
    price. It is ``sold`` to that deal, ``released`` to the wide pools, or ``outbid`` by the
    segment-only pool.
    """
    trials_json = json.dumps(
        {
            str(week): list(map(asdict, trials))
            for week, trials in trials_by_week.items()
        }
    )
    week_trials = F.from_json(F.lit(trials_json), _TRIALS_BY_WEEK_SCHEMA)[
        F.col("week_start").cast("string")
    ]
    premium = F.coalesce(F.col("trial.premiums")[F.col("device_type")], F.lit(0.0))
    asking_price = F.when(_is_supply(), F.col("trial.base") + premium).otherwise(0.0)

    value_window = Window.partitionBy("week_start", "trial_no", "user_segment").orderBy(
        F.desc("value")
    )
    unbounded_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    supply = F.sum(F.when(_is_supply(), F.col("volume")).otherwise(0.0)).over(
        unbounded_window
    )
    tied_volume = F.sum("volume").over(
        value_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    higher_ranked_volume = F.sum("volume").over(value_window) - tied_volume
    retained_volume = F.col("kept")
    is_above_asking = F.col("price") > F.col("asking")
    return (
        market.dropna(subset=["user_segment"])
        .select("*", F.posexplode(week_trials).alias("trial_no", "trial"))
        .withColumns(
            {"asking": asking_price, "value": F.greatest("price", asking_price)}
        )
        .withColumn(
            "kept",
            F.col("volume")
            * clamp((supply - higher_ranked_volume) / tied_volume, 0.0, 1.0),
        )
        .withColumns(
            {
                "sold": F.when(is_above_asking, retained_volume).otherwise(0.0),
                "released": F.when(is_above_asking, 0.0).otherwise(retained_volume),
                "outbid": F.col("volume") - retained_volume,
            }
        )
    )


def _optimise_trial_mix(
    market: DataFrame, horizon: Sequence[date]
) -> dict[date, list[PriceTrial]]:
    """Iterate on asking prices until each week's trial mix is within the optimality tolerance."""
    pending = {week: PriceTrial() for week in horizon}
    demand, totals = run_concurrently(
        market.sparkSession,
        lambda: _collect_wide_pool_demand(market),
        lambda: _collect_device_totals(market, pending),
    )
    optimisers = {
        week: AskingPriceOptimiser(
            [(row.device_type, row.volume, row.revenue) for row in demand[week]],
            {
                row.device_type: row.volume
                for row in totals[week]
                if row.device_type is not None
            },
        )
        for week in horizon
    }
    while True:
        for week, trial in pending.items():
            released = {row.device_type: row.released for row in totals[week]}
            optimisers[week].record(
                trial, sum(row.revenue for row in totals[week]), released
            )
        pending = {
            week: trial for week in pending if (trial := optimisers[week].next_trial())
        }
        if not pending:
            return {week: optimiser.mix() for week, optimiser in optimisers.items()}
        totals = _collect_device_totals(market, pending)


def _collect_wide_pool_demand(market: DataFrame) -> dict[date, list[Row]]:
    """Collect wide-pool demand by device and log-price bucket (about 900 per tenfold range)."""
    price_bucket = F.floor(F.log("price") / math.log(PRICE_STEP))
    return _collect_by_week(
        market.filter(F.col("user_segment").isNull())
        .groupBy("week_start", "device_type", price_bucket)
        .agg(
            F.sum("volume").alias("volume"),
            F.sum(F.col("volume") * F.col("price")).alias("revenue"),
        )
    )


def _collect_device_totals(
    market: DataFrame, trials: Mapping[date, PriceTrial]
) -> dict[date, list[Row]]:
    """Run one trial per week and collect the auction totals for each device."""
    return _collect_by_week(
        _run_auction(market, {week: [trial] for week, trial in trials.items()})
        .groupBy("week_start", "device_type")
        .agg(
            F.sum("volume").alias("volume"),
            F.sum("released").alias("released"),
            F.sum(F.col("sold") * F.col("price")).alias("revenue"),
        )
    )


def _collect_by_week(totals: DataFrame) -> dict[date, list[Row]]:
    rows_by_week = defaultdict(list)
    for row in totals.collect():
        rows_by_week[row.week_start].append(row)
    return rows_by_week


def _build_pool_offers(auction_results: DataFrame) -> DataFrame:
    """Return the trial-weighted volume each audience offers to each of its four matching pools."""
    segment, device, wildcard = *map(F.col, CELL_KEYS), F.lit(None).cast("string")
    device_share = F.coalesce(F.col("trial.device_shares")[device], F.lit(0.0))
    untargeted_share = F.when(F.col("trial.serves_untargeted"), 1 - device_share)
    pool_volumes = [
        (segment, device, F.col("sold")),
        (segment, wildcard, F.col("outbid")),
        (wildcard, device, F.col("released") * device_share),
        (wildcard, wildcard, F.col("released") * untargeted_share),
    ]
    offers = (
        F.struct(
            _pool_key(*targets).alias("pool"),
            (volume * F.col("trial.weight")).alias("volume"),
        )
        for *targets, volume in pool_volumes
    )
    return (
        auction_results.filter(_is_supply())
        .select(*CELL_KEYS, F.inline(F.array(*offers)))
        .filter(F.col("volume") > 0)
        .groupBy("pool", *CELL_KEYS)
        .agg(F.sum("volume").alias("volume"))
    )


def _allocate_offers_to_deals(bids: DataFrame, offers: DataFrame) -> DataFrame:
    """Match each pool's deals to its offers where their cumulative volume intervals overlap.

    Every overlap ends at the end of a deal or offer interval, and is matched to the first interval
    on the other side that has not yet ended. Volumes are truncated to six decimal places so that
    interval boundaries are exact.
    """
    demand = bids.select(
        _pool_key(*map(F.col, CELL_KEYS)).alias("pool"), "rfp_id", "price", "volume"
    )
    entries = (
        demand.unionByName(offers, allowMissingColumns=True)
        .withColumn("is_deal", F.col("rfp_id").isNotNull())
        .withColumn("volume", F.floor(F.col("volume").cast("decimal(28,9)"), 6))
        .filter(F.col("volume") > 0)
    )
    priority_order = [F.desc("price"), "rfp_id", *CELL_KEYS]
    intervals = running_totals(
        entries,
        ["pool", "is_deal"],
        priority_order,
        place=F.lit(1),
        end=F.col("volume"),
    )
    merged = materialize(
        running_totals(intervals, ["pool"], ["end", "is_deal"], ended=F.lit(1))
    )

    start = F.col("end") - F.col("volume")
    detail_columns = ["rfp_id", "price", *CELL_KEYS]
    counterparts = merged.select(
        "pool",
        (~F.col("is_deal")).alias("is_deal"),
        F.col("place").alias("partner_place"),
        F.struct(start.alias("start"), *detail_columns).alias("partner"),
    )
    impressions = (F.col("end") - F.greatest(start, "partner.start")).cast("double")
    return (
        merged.withColumn("partner_place", F.col("ended") - F.col("place") + 1)
        .join(counterparts, ["pool", "is_deal", "partner_place"])
        .withColumns(
            {name: F.coalesce(name, f"partner.{name}") for name in detail_columns}
        )
        .select(
            "pool.week_start",
            "rfp_id",
            *CELL_KEYS,
            impressions.alias("impressions"),
            (impressions * F.col("price") / 1000).alias("revenue_inr"),
        )
        .filter(F.col("impressions") > 0)
    )


def _pool_key(segment: Column, device: Column) -> Column:
    return F.struct("week_start", segment.alias("segment"), device.alias("device"))


def _is_supply() -> Column:
    return measures.all_not_null(CELL_KEYS)
