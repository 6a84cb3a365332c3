"""Display text for charts and report tabs."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from availcast.functions.arithmetic import LAKH, MILLION, as_column, rounded_ratio

MeasureStyle = Literal[
    "thousands", "millions", "rupees", "lakhs", "percent", "signed_percent"
]

_DATE_PATTERNS = {"iso": "yyyy-MM-dd", "short": "MMM dd"}

# Style -> (prefix, unit size, decimal places, suffix).
_MEASURE_STYLES = {
    "thousands": ("", 1, 0, ""),
    "millions": ("", MILLION, 1, "M"),
    "rupees": ("₹", 1, 0, ""),
    "lakhs": ("₹", LAKH, 1, "L"),
    "percent": ("", 1, 1, "%"),
    "signed_percent": ("", 1, 1, "%"),
}


def capitalise(text: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def display_name(label: Column | str) -> Column:
    """``young_parents`` as ``Young Parents``."""
    return F.array_join(F.transform(F.split(label, "[_ ]"), capitalise), " ")


def scenario_name(scenario: Column | str) -> Column:
    """``Base (85% fill)`` as ``Base``."""
    return F.trim(F.substring_index(scenario, "(", 1))


def date_label(day: Column | str, style: Literal["iso", "short"] = "short") -> Column:
    """Format a date as ``Jul 01`` (short) or ``2024-07-01`` (ISO)."""
    return F.date_format(day, _DATE_PATTERNS[style])


def format_measure(
    value: Column | str, style: MeasureStyle, over: Column | int = 1
) -> Column:
    """Format a measure for display, rounding half to even.

    Examples: ``1,234``, ``1.2M``, ``₹1,234``, ``₹3.4L``, ``76.1%``, ``+1.5%``.
    To round a ratio exactly, pass its numerator as ``value`` and its denominator as ``over``.
    """
    prefix, unit, places, suffix = _MEASURE_STYLES[style]
    rounded = rounded_ratio(as_column(value), over * unit, places, "even")
    formatted = rounded.cast("string") if places else F.format_number(rounded, 0)
    if style == "signed_percent":
        formatted = F.when(rounded >= 0, F.concat(F.lit("+"), formatted)).otherwise(
            formatted
        )
    return F.concat(F.lit(prefix), formatted, F.lit(suffix))
