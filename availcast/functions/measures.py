"""Aggregate and status expressions shared by the reports.

Means are computed from exact decimal sums, so results do not depend on partitioning.
Mean prices are always unweighted, not revenue divided by impressions.
"""

import operator
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions.arithmetic import (
    as_column,
    to_decimal,
    safe_divide,
    round_measure,
    rounded_ratio,
    whole_impressions,
)


def total_available() -> Column:
    """Sum the available impressions."""
    return F.sum("impressions_available")


def total_served() -> Column:
    """Sum the served impressions."""
    return F.sum("impressions_served")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def mean(value: Column | str) -> Column:
    """Return the unrounded mean as a double; decimal ``avg`` keeps only four extra places."""
    return safe_divide(F.sum(value), F.count(value))


def rounded_mean(value: Column | str, times: int = 1) -> Column:
    """Return the mean multiplied by ``times``, rounded to two decimal places."""
    return rounded_ratio(F.sum(value) * times, F.count(value), 2).cast("double")


def rounded_sell_through_pct() -> Column:
    """Return total served as a percentage of total available, rounded to two decimal places."""
    return rounded_ratio(to_decimal(total_served()) * 100, total_available(), 2).cast(
        "double"
    )


def rounded_revenue() -> Column:
    """Return total revenue rounded to whole rupees."""
    return round_measure(F.sum("revenue_inr"), 0).cast("long")


def committable_impressions(
    supply: Column, divisor: Column | int = 1, buffer: Decimal = policy.SAFETY_BUFFER
) -> Column:
    """Return ``supply / divisor`` less the safety buffer, truncated exactly to an integer."""
    return whole_impressions(to_decimal(supply) * (1 - buffer), divisor)


def avg_committable_impressions(
    weeks: int = 1, buffer: Decimal = policy.SAFETY_BUFFER
) -> Column:
    """Aggregate a weekly history into committable impressions for ``weeks`` of average supply."""
    return committable_impressions(
        to_decimal(sum_or_zero("avail")) * weeks, F.count("*"), buffer
    )


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in column_names), F.lit(True)
    )


def sell_through_band(
    sold: Column | str,
    supply: Column | str,
    high: int = policy.HIGH_SELL_THROUGH_PCT,
    medium: int = policy.MEDIUM_SELL_THROUGH_PCT,
) -> Column:
    """Classify the exact sell-through as ``high``, ``medium`` or ``low``; null if undefined."""
    scaled_sold = to_decimal(sold) * 100
    supply = F.nullif(to_decimal(supply), F.lit(0))
    return (
        F.when(scaled_sold >= supply * high, "high")
        .when(scaled_sold >= supply * medium, "medium")
        .when(scaled_sold < supply * medium, "low")
    )


def booking_status(net: Column | str) -> Column:
    """Classify supply minus demand as overbooked if negative, else safe, preserving nulls."""
    net = as_column(net)
    return F.when(net < 0, policy.OVERBOOKED).when(net >= 0, policy.SAFE)


def status_is_safe(status: Column | str) -> Column:
    """Check whether a booking status is safe."""
    return as_column(status).startswith("SAFE")
