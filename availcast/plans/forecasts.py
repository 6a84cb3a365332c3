"""Supply forecasts with the standard smoothing parameters, and the booking plans built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.functions.dates import add_weeks
from availcast.models import holt_winters
from availcast.operators import booking, campaigns, deliveries, placement
from availcast.operators.changes import get_latest_versions
from availcast.operators.skew import join_lookup
from availcast.plans.common import load_flagged_log, load_supply_series, load_valid_log
from availcast.policy import (
    CELL_KEYS,
    SEASON_WEEKS,
    SERIES_KEYS,
    STANDARD_SMOOTHING,
    Campaign,
)
from availcast.sources.inputs import AD_UNITS, CALENDAR, DEAL_CHANGES, DEALS, DELIVERIES


def holt_winters_state(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the final level, trend, seasonal components and SSE per ad unit and audience."""
    series = load_supply_series(spark, input_dir, SERIES_KEYS)
    season_cols = (
        F.col("seasons")[i].alias(f"season_{i + 1}") for i in range(SEASON_WEEKS)
    )
    return holt_winters.fit_holt_winters(series, STANDARD_SMOOTHING).select(
        *SERIES_KEYS,
        "last_week",
        "n_obs",
        "fit_status",
        "level",
        "trend",
        *season_cols,
        "sse",
    )


def inventory_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast the next six weeks of supply per audience, or null if history is insufficient."""
    series = load_supply_series(spark, input_dir, CELL_KEYS)
    models = holt_winters.fit_holt_winters(series, STANDARD_SMOOTHING)
    return holt_winters.forecast_inventory(models, CELL_KEYS)


def forecast_backtest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Backtest Holt-Winters against a moving average, returning MAE per audience and step."""
    return holt_winters.backtest(
        load_supply_series(spark, input_dir, CELL_KEYS), CELL_KEYS
    )


def event_adjusted_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast supply per ad unit, then apply its market's event uplift and the safety buffer."""
    markets = AD_UNITS.read(spark, input_dir).select("ad_unit", "market")
    forecast = join_lookup(
        _build_forecast(spark, input_dir, ["ad_unit"]), markets, ["ad_unit"]
    )
    adjusted = booking.apply_event_uplift(forecast, CALENDAR.read(spark, input_dir))
    return booking.apply_buffer(adjusted).drop("step", "fit_status", "market")


def forecast_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare network-wide committable and committed impressions for the next six weeks."""
    return booking.forecast_summary(
        booking.truncate_plan(_build_inventory_plan(spark, input_dir, ()))
    )


def cell_inventory_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return weekly raw, adjusted and buffered forecasts, demand, net and status per audience."""
    column_renames = {
        "committable_after_buffer": "committable",
        "total_committed": "committed",
        "net_available_impressions": "net",
    }
    truncated_plan = booking.truncate_plan(
        _build_inventory_plan(spark, input_dir, CELL_KEYS), CELL_KEYS
    )
    return truncated_plan.drop("overbooking_risk").withColumnsRenamed(column_renames)


def campaign_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return six-week committable, committed and net totals and weeks at risk per audience."""
    return booking.campaign_totals(
        _build_inventory_plan(spark, input_dir, CELL_KEYS), CELL_KEYS
    )


def available_to_sell(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the largest new six-week deal each audience can support without overbooking."""
    return booking.available_to_sell(
        _build_inventory_plan(spark, input_dir, CELL_KEYS), CELL_KEYS
    )


def festival_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each audience's festival supply uplift and the commitments that depend on it."""
    return booking.uplift_exposure(
        _build_inventory_plan(spark, input_dir, CELL_KEYS), CELL_KEYS
    )


def buffer_sensitivity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure overbooking across all audiences for safety buffers from 0% to 30%."""
    return booking.buffer_sensitivity(
        _build_inventory_plan(spark, input_dir, CELL_KEYS)
    )


def rfp_forecast_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the forecast supply shortfall for each deal active in the next six weeks."""
    return booking.deal_forecast_risk(
        _build_inventory_plan(spark, input_dir, CELL_KEYS), DEALS.read(spark, input_dir)
    )


def proposed_deal_check(
    spark: SparkSession, input_dir: str, proposals: DataFrame | None = None
) -> DataFrame:
    """Return each proposed deal's feasibility verdict, most constrained week and maximum volume.

    ``proposals`` must contain each deal's ID, targeting, dates and volume. It defaults to the
    latest version of each deal in the change feed, excluding cancelled and already booked deals.
    This check does not book any deals.
    """
    booked_deals = DEALS.read(spark, input_dir)
    if proposals is None:
        change_feed = DEAL_CHANGES.read(spark, input_dir)
        latest_changes = get_latest_versions(
            change_feed, "rfp_id", "changed_at", "change_id"
        )
        proposals = latest_changes.filter(~F.col("is_cancel")).join(
            booked_deals, "rfp_id", "left_anti"
        )
    series = load_supply_series(spark, input_dir, CELL_KEYS)
    models = holt_winters.fit_holt_winters(series, STANDARD_SMOOTHING)
    return campaigns.check_proposals(models, booked_deals, proposals)


def rolling_campaign_plan(
    spark: SparkSession, input_dir: str, campaign: Campaign | None = None
) -> DataFrame:
    """Build each audience's plan as of the campaign start and count undetected overbooked weeks.

    If ``campaign`` is omitted, plan a six-week campaign from every Monday with enough history.
    """
    series = load_supply_series(spark, input_dir, CELL_KEYS)
    if campaign is None:
        forecasts = holt_winters.rolling_origin_forecasts(series, CELL_KEYS)
    else:
        forecasts = holt_winters.forecast_series(
            series, CELL_KEYS, STANDARD_SMOOTHING, campaign=campaign
        )
    return campaigns.replay_campaigns(forecasts, DEALS.read(spark, input_dir))


def make_good_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each deal's delivery shortfall to its audience's uncommitted future supply."""
    joined_deliveries = deliveries.join_deliveries_to_log(
        DELIVERIES.read(spark, input_dir), load_flagged_log(spark, input_dir)
    )
    delivery_totals = deliveries.delivered_totals(
        DEALS.read(spark, input_dir), joined_deliveries
    )
    next_week = (
        load_valid_log(spark, input_dir).agg(add_weeks(F.max("week_start"), 1)).scalar()
    )
    return placement.make_good_plan(
        delivery_totals, _build_inventory_plan(spark, input_dir, CELL_KEYS), next_week
    )


def _build_forecast(
    spark: SparkSession, input_dir: str, by: Sequence[str]
) -> DataFrame:
    return holt_winters.forecast_series(
        load_supply_series(spark, input_dir, by), by, STANDARD_SMOOTHING
    )


def _build_inventory_plan(
    spark: SparkSession, input_dir: str, by: Sequence[str]
) -> DataFrame:
    return booking.inventory_plan(
        _build_forecast(spark, input_dir, by), DEALS.read(spark, input_dir), by
    )
