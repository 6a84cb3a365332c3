"""Deal queries: weekly schedules, booking conflicts and supply allocation strategies."""

from pyspark.sql import DataFrame, SparkSession

from availcast.operators import (
    admission,
    allocation,
    booking,
    deals,
    placement,
    restatements,
    traffic,
    yield_allocation,
)
from availcast.plans.common import load_flagged_log, load_weekly_supply, load_valid_log
from availcast.policy import CELL_KEYS, FESTIVAL_CAMPAIGN, PLANNING_WEEKS, Campaign
from availcast.sources.inputs import AD_UNITS, DEAL_CHANGES, DEALS, LOG, RESTATEMENTS


def overbooking_check(
    spark: SparkSession, input_dir: str, campaign: Campaign = FESTIVAL_CAMPAIGN
) -> DataFrame:
    """Compare logged supply with booked volume per audience and campaign week."""
    campaign_log = traffic.campaign_window(
        load_valid_log(spark, input_dir), campaign.start, campaign.end
    )
    return booking.overbooking_check(campaign_log, DEALS.read(spark, input_dir))


def restatement_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how ad server restatements change weekly valid supply, revenue and booking status."""
    tables = (table.read(spark, input_dir) for table in (LOG, RESTATEMENTS, DEALS))
    return restatements.restatement_impact(*tables)


def deal_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up whether each deal ID in the change feed is booked, with its buyer and amount."""
    return deals.select_deals(
        DEALS.read(spark, input_dir), DEAL_CHANGES.read(spark, input_dir)
    )


def campaign_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the six campaign weeks for each deal that has a start date."""
    weeks = deals.campaign_calendar(DEALS.read(spark, input_dir))
    return weeks.select("rfp_id", "week_no", "week_start")


def pace_commitments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pace each deal's volume across its flight weeks, both at one sixth per week and evenly."""
    return deals.pace_commitments(DEALS.read(spark, input_dir))


def deal_flight_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each deal, find other deals with the same target audience and an overlapping flight."""
    return deals.flight_conflicts(DEALS.read(spark, input_dir))


def deal_delivery_shortfall(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each deal's delivery shortfall when logged supply is allocated pro rata."""
    cell_supply = load_weekly_supply(spark, input_dir, CELL_KEYS)
    return allocation.proportional_shortfall(cell_supply, DEALS.read(spark, input_dir))


def first_come_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each audience's weekly supply, less the safety buffer, to deals in booking order."""
    cell_supply = load_weekly_supply(spark, input_dir, CELL_KEYS)
    return allocation.first_come_allocation(cell_supply, DEALS.read(spark, input_dir))


def deal_admission(spark: SparkSession, input_dir: str) -> DataFrame:
    """Accept or reject each deal in full, in booking order, so that no week is overbooked."""
    return admission.admit_deals(
        load_weekly_supply(spark, input_dir, CELL_KEYS), DEALS.read(spark, input_dir)
    )


def yield_optimal_allocation(
    spark: SparkSession, input_dir: str, campaign: Campaign = PLANNING_WEEKS
) -> DataFrame:
    """Allocate the next six weeks' supply to exact and wildcard deals to maximise revenue."""
    cell_supply = load_weekly_supply(spark, input_dir, CELL_KEYS)
    booked_deals = DEALS.read(spark, input_dir)
    return yield_allocation.yield_optimal_allocation(
        cell_supply, booked_deals, campaign.first_week, campaign.weeks
    )


def deal_media_plan(
    spark: SparkSession, input_dir: str, campaign: Campaign = PLANNING_WEEKS
) -> DataFrame:
    """Assign each deal's next six weeks to placements, cheapest first, avoiding invalid traffic."""
    booked_deals, ad_units = (
        table.read(spark, input_dir) for table in (DEALS, AD_UNITS)
    )
    return placement.media_plan(
        load_flagged_log(spark, input_dir),
        booked_deals,
        ad_units,
        campaign.first_week,
        campaign.weeks,
    )
