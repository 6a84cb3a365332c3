"""Aggregate ad requests into weekly log rows, daily prices and hourly visitor activity."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.arithmetic import PER_MILLE, percent, safe_divide
from availcast.functions.dates import is_weekend, utc_date, utc_hour, week_of
from availcast.operators.traffic import flag_ivt
from availcast.sources.inputs import LOG_GRAIN

# Minimum impressions in an hour for a visitor's click-through rate to be meaningful.
MIN_HOURLY_IMPRESSIONS = 10

# approx_top_k is exact until it sees more distinct values than it tracks. A week has 168 hours, so
# this limit keeps its counts exact.
_TRACKED_HOURS = 256


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate redelivered requests, shuffling only the ID, timestamp and given columns."""
    return requests.select("request_id", "requested_at", *columns).distinct()


def requests_to_log(requests: DataFrame) -> DataFrame:
    """Aggregate requests into weekly log rows and flag invalid traffic.

    Velocity is the maximum number of ads served in one UTC clock hour. Hourly counts are computed
    within the weekly aggregation to avoid shuffling hourly rows.
    """
    is_served = F.col("is_served")
    # Requests with a null timestamp also have a null week, and all share one hourly bucket.
    hour = F.coalesce(utc_hour("requested_at"), F.timestamp_seconds(F.lit(0)))
    deduplicated = deduplicate_requests(
        requests, *policy.SERIES_KEYS, "is_served", "is_clicked", "cpm_inr"
    ).select(
        week_of(utc_date("requested_at")).alias("week_start"),
        *policy.SERIES_KEYS,
        F.when(is_served, hour).alias("hour_sold"),
        (is_served & F.col("is_clicked")).alias("clicked"),
        _price_paid().alias("price"),
    )
    request_count = F.count("*")
    served_count = F.count("hour_sold")
    peak_hour = F.expr(
        f"approx_top_k(hour_sold, 1, {_TRACKED_HOURS}) FILTER (WHERE hour_sold IS NOT NULL)"
    )
    velocity = F.coalesce(F.get(peak_hour, 0)["count"], F.lit(0))
    weekly = deduplicated.groupBy(*LOG_GRAIN).agg(
        request_count.alias("impressions_available"),
        served_count.alias("impressions_served"),
        (measures.sum_or_zero("price") * PER_MILLE).cast("double").alias("revenue_inr"),
        measures.mean("price").alias("cpm_inr"),
        safe_divide(served_count, request_count).alias("sell_through_rate"),
        safe_divide(F.count_if("clicked"), served_count).alias("ctr_simulated"),
        velocity.cast("double").alias("imp_velocity_per_hr"),
    )
    return flag_ivt(weekly)


def daily_price_points(
    requests: DataFrame, by: Sequence[str] = ("ad_unit",)
) -> DataFrame:
    """Compute the mean price paid and the percentage of requests served per group and UTC day."""
    return (
        deduplicate_requests(requests, *by, "is_served", "cpm_inr")
        .groupBy(*by, utc_date("requested_at").alias("day"))
        .agg(
            measures.rounded_mean(_price_paid()).alias("cpm"),
            percent(F.count_if("is_served"), F.count("*")).alias("sell_through_pct"),
            F.count("*").alias("requests"),
        )
        .withColumn("is_weekend", is_weekend("day"))
    )


def select_served_requests(requests: DataFrame) -> DataFrame:
    """Select served requests with a visitor ID, keeping only the columns the hourly rules need."""
    return requests.filter(F.col("is_served") & F.col("visitor_id").isNotNull()).select(
        "visitor_id",
        utc_hour("requested_at").alias("hour_start"),
        "request_id",
        "is_clicked",
    )


def flag_visitor_hours(
    served_requests: DataFrame,
    max_ctr: Decimal = policy.MAX_CTR,
    max_velocity: float = policy.MAX_VELOCITY,
) -> DataFrame:
    """Return visitor-hours with enough impressions to evaluate, with velocity and CTR flags.

    ``served_requests`` comes from ``select_served_requests``. Counts only increase, so a
    visitor-hour stays in the result as more requests arrive.
    """
    impressions = F.count("*")
    clicks = F.count_if("is_clicked")
    is_high_ctr = (impressions >= MIN_HOURLY_IMPRESSIONS) & (
        clicks > impressions * max_ctr
    )
    return (
        served_requests.distinct()
        .groupBy("visitor_id", "hour_start")
        .agg(
            impressions.alias("impressions"),
            clicks.alias("clicked"),
            (impressions > max_velocity).alias("high_velocity"),
            is_high_ctr.alias("high_ctr"),
        )
        .filter(
            F.col("high_velocity") | (F.col("impressions") >= MIN_HOURLY_IMPRESSIONS)
        )
    )


def _price_paid() -> Column:
    return F.when(F.col("is_served"), F.col("cpm_inr"))
