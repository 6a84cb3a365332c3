"""Deterministic arithmetic, unaffected by floating-point error or partitioning."""

from decimal import Decimal
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

RoundingMode = Literal["away", "even"]
Unit = Literal["millions", "lakhs", "percent", "fraction"]

MILLION = 1_000_000
LAKH = 100_000

# CPM is the price per thousand impressions.
PER_MILLE = Decimal("0.001")

# Shares, rates and calendar factors have four decimal places.
_FACTOR_BASE = 10_000


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def to_decimal(count: Column | str) -> Column:
    """Cast an integer to a decimal to avoid overflow in multiplication."""
    return as_column(count).cast("decimal(19,0)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return safe_divide(as_column(part).cast("double") * 100, total)


def scale_units(value: Column | str, unit: Unit) -> Column:
    """Convert an amount to millions or lakhs, a fraction to percent, or a percent to a fraction."""
    number = as_column(value).cast("double")
    if unit == "percent":
        return (as_column(value) * 100).cast("double")
    return number / {"millions": MILLION, "lakhs": LAKH, "fraction": 100}[unit]


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_measure(
    value: Column | str, places: int, mode: RoundingMode = "away"
) -> Column:
    """Round to ``places`` decimal places, breaking ties away from zero or to even."""
    return {"away": F.round, "even": F.bround}[mode](value, places)


def rounded_ratio(
    numerator: Column,
    denominator: Column | int,
    places: int,
    mode: RoundingMode = "away",
) -> Column:
    """Divide a decimal by a count and return an exactly rounded decimal; null for a zero count.

    Decimal division already rounds, so rounding its result can cause a double-rounding error.
    Instead, floating-point division finds the two candidates (reliable up to 15 digits), and
    exact multiplication determines which side of the midpoint the quotient is on.
    """
    scaled = numerator.cast("decimal(30,4)") * 10**places
    lower = F.floor(safe_divide(scaled, F.lit(denominator)))
    midpoint_diff = scaled * 2 - (to_decimal(lower) * 2 + 1) * denominator
    round_up_on_tie = {"away": lower >= 0, "even": lower % 2 != 0}[mode]
    round_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & round_up_on_tie)
    return (to_decimal(lower) + round_up.cast("int")) * Decimal(1).scaleb(-places)


def whole_impressions(
    volume: Column | str, divisor: Column | int | None = None
) -> Column:
    """Truncate a volume toward zero, after dividing it exactly if a divisor is given."""
    if divisor is None:
        return as_column(volume).cast("long")
    return F.call_function("div", as_column(volume), F.lit(divisor))


def truncated_product(count: Column | str, factors: Column, estimate: Column) -> Column:
    """Multiply ``count`` by an array of scale-4 decimals and truncate the exact product.

    A few such factors already exceed the maximum decimal precision of 38 digits. Use the
    floating-point ``estimate``, falling back to long multiplication when it is near an integer.
    """
    is_near_integer = F.abs(estimate - F.rint(estimate)) <= F.abs(estimate) * 1e-12
    digits = F.aggregate(factors, F.array(count), _multiply_digits)
    return F.when(is_near_integer, F.element_at(digits, -1)).otherwise(
        estimate.cast("long")
    )


def _multiply_digits(digits: Column, factor: Column) -> Column:
    """Multiply a base-10,000 number by ``factor``.

    ``digits`` holds the fractional digits, least significant first, then the integer part.
    """
    multiplier = (factor * _FACTOR_BASE).cast("decimal(17,0)")

    def multiply_with_carry(acc: Column, digit: Column) -> Column:
        value = to_decimal(digit) * multiplier + F.element_at(acc, -1)
        digit_and_carry = F.array(
            (value % _FACTOR_BASE).cast("long"), whole_impressions(value, _FACTOR_BASE)
        )
        return F.concat(F.slice(acc, 1, F.size(acc) - 1), digit_and_carry)

    return F.aggregate(digits, F.array(F.lit(0).cast("long")), multiply_with_carry)
