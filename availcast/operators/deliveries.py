"""Delivered and due impressions, pacing status and billing for each deal."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from availcast.functions import measures
from availcast.functions.arithmetic import (
    PER_MILLE,
    clamp,
    to_decimal,
    round_measure,
    whole_impressions,
)
from availcast.operators.skew import join_lookup
from availcast.sources.schemas import MONEY_TOTAL

DELIVERY_COLUMNS = ("delivery_id", "log_id", "rfp_id", "impressions_delivered")
LOG_FLAG_COLUMNS = ("log_id", "week_start", "is_ivt_flag")


def join_deliveries_to_log(deliveries: DataFrame, flagged_log: DataFrame) -> DataFrame:
    """Deduplicate deliveries and add the log row's week and IVT flag; both null if unmatched."""
    log_flags = flagged_log.select(*LOG_FLAG_COLUMNS).distinct()
    return join_lookup(
        deliveries.select(*DELIVERY_COLUMNS).distinct(), log_flags, ["log_id"]
    )


def delivered_totals(deals: DataFrame, flagged_deliveries: DataFrame) -> DataFrame:
    """Add each deal's valid, invalid and pending (no matching log row) impression totals."""
    flags = {
        "valid_impressions": 0,
        "invalid_impressions": 1,
        "pending_impressions": None,
    }
    totals = flagged_deliveries.groupBy("rfp_id").agg(
        *(_sum_delivered(flag).alias(name) for name, flag in flags.items())
    )
    return deals.join(totals, "rfp_id", "left").fillna(0, list(flags))


def impressions_due_before(cutoff_date: Column) -> Column:
    """Prorate a deal's volume by flight days before ``cutoff_date``, truncated; null if unknown."""
    flight_days = F.datediff("end_date", "start_date") + 1
    elapsed_days = clamp(F.datediff(cutoff_date, "start_date"), 0, flight_days)
    due = whole_impressions(
        to_decimal("committed_impressions") * elapsed_days, flight_days
    )
    return F.when(flight_days > 0, due)


def deal_pacing(deal_totals: DataFrame, next_week: Column) -> DataFrame:
    """Derive pacing status from ``delivered_totals`` and the impressions due before ``next_week``."""
    due = impressions_due_before(next_week)
    valid = F.col("valid_impressions")
    status = (
        F.when(due.isNull(), "unknown")
        .when(valid >= F.col("committed_impressions"), "complete")
        .when(valid < due, "behind")
        .otherwise("on_track")
    )
    return deal_totals.select(
        "rfp_id",
        "valid_impressions",
        "invalid_impressions",
        "pending_impressions",
        due.alias("due_impressions"),
        status.alias("pace_status"),
    )


def with_billing_terms(flagged_deliveries: DataFrame, deals: DataFrame) -> DataFrame:
    """Add the deal's booked volume and CPM to each delivery, and a ``reason`` if it is unbillable."""
    terms = deals.select(
        "rfp_id", "committed_impressions", "agreed_cpm_inr", "booked_at"
    )
    reasons = F.concat_ws(
        ", ",
        F.when(F.col("is_ivt_flag").isNull(), "no_log_row"),
        F.when(F.col("booked_at").isNull(), "no_booked_deal"),
    )
    return join_lookup(flagged_deliveries, terms, ["rfp_id"]).withColumn(
        "reason", F.nullif(reasons, F.lit(""))
    )


def monthly_invoices(matched_deliveries: DataFrame) -> DataFrame:
    """Bill valid impressions, earliest month first, capped at each deal's booked volume."""
    month = F.trunc("week_start", "month").alias("month_start")
    monthly_totals = matched_deliveries.groupBy(
        "rfp_id", month, "committed_impressions", "agreed_cpm_inr"
    ).agg(
        _sum_delivered(0).alias("valid"), _sum_delivered(1).alias("invalid_impressions")
    )
    valid = F.col("valid")
    running_window = Window.partitionBy("rfp_id").orderBy("month_start")
    cumulative_excess = F.sum(valid).over(running_window) - F.col(
        "committed_impressions"
    )
    billable = valid - F.col("over_delivered")
    amount = round_measure(
        to_decimal(billable) * F.col("agreed_cpm_inr") * PER_MILLE, 2, "even"
    )
    over_delivered = F.coalesce(clamp(cumulative_excess, 0, valid), F.lit(0))
    return monthly_totals.withColumn("over_delivered", over_delivered).select(
        "rfp_id",
        "month_start",
        (valid + F.col("invalid_impressions")).alias("delivered"),
        "invalid_impressions",
        billable.alias("billable"),
        "over_delivered",
        amount.cast(MONEY_TOTAL).alias("amount_inr"),
    )


def _sum_delivered(ivt_flag: int | None) -> Column:
    matches_flag = F.col("is_ivt_flag").eqNullSafe(ivt_flag)
    return measures.sum_or_zero(F.when(matches_flag, F.col("impressions_delivered")))
