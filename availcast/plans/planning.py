"""Queries that apply planning assumptions and compare them with logged and billed actuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.functions.dates import utc_date, week_of
from availcast.operators import events, planning
from availcast.operators.requests import deduplicate_requests
from availcast.plans.common import (
    load_capacity_split,
    load_weekly_supply,
    load_valid_log,
)
from availcast.sources.inputs import AD_UNITS, CALENDAR, LOG, REQUESTS


def capacity_allocation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allocate each ad unit's capacity across its audiences for the next six weeks."""
    calendar = CALENDAR.read(spark, input_dir)
    return planning.allocate_capacity(load_capacity_split(spark, input_dir), calendar)


def capacity_plan_vs_actual(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare planned and logged weekly supply, including audiences present in only one source."""
    planned_supply = planning.planned_weekly_supply(
        load_capacity_split(spark, input_dir)
    )
    return planning.plan_vs_actual(planned_supply, load_valid_log(spark, input_dir))


def expected_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute expected delivery per log row, adjusted for device, format and low-traffic weeks."""
    log_df = LOG.read(spark, input_dir).select(
        "log_id",
        "week_start",
        "ad_unit",
        "device_type",
        "impressions_available",
        "impressions_served",
    )
    enriched_df = planning.with_unit_terms(
        log_df.distinct(),
        AD_UNITS.read(spark, input_dir),
        CALENDAR.read(spark, input_dir),
    )
    return planning.expected_delivery(enriched_df).select(
        "log_id", "expected_rate", "expected_served", "served_gap"
    )


def event_uplift_measurement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare measured supply uplift with the calendar factor per market and event week."""
    return events.measure_event_uplift(
        load_weekly_supply(spark, input_dir, ["ad_unit"]),
        AD_UNITS.read(spark, input_dir),
        CALENDAR.read(spark, input_dir),
    )


def rate_card_pricing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each request's list CPM after any weekend discount, and the gap to the CPM paid."""
    requests = deduplicate_requests(
        REQUESTS.read(spark, input_dir), "ad_unit", "cpm_inr"
    )
    requests_with_date = requests.withColumn("request_date", utc_date("requested_at"))
    return planning.apply_rate_card(
        requests_with_date, AD_UNITS.read(spark, input_dir), "request_date"
    ).select(
        "request_id",
        "request_date",
        week_of("request_date").alias("week_start"),
        "is_weekend",
        "list_cpm_inr",
        (F.col("cpm_inr") - F.col("list_cpm_inr"))
        .cast("decimal(20,4)")
        .alias("price_gap_inr"),
    )


def revenue_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each log row's billed revenue with that derived from served impressions and CPM."""
    log_df = LOG.read(spark, input_dir).select(
        "log_id", "impressions_served", "cpm_inr", "revenue_inr"
    )
    return planning.reconcile_revenue(log_df.distinct()).select(
        "log_id", "derived_revenue_inr", "gap_inr", "billing_status"
    )
