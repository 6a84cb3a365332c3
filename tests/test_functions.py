"""Test column expressions against exact Python arithmetic and known values."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from availcast.functions import arithmetic, dates, labels, measures
from tests.support import collect_rows


def evaluate(spark, expression, schema, rows):
    result_df = spark.createDataFrame(rows, schema).select(expression.alias("result"))
    return [row["result"] for row in collect_rows(result_df)]


def round_exactly(value, places, ties):
    scaled = value * 10**places
    half_up = int(abs(scaled) + Fraction(1, 2)) * (1 if scaled >= 0 else -1)
    return Fraction(round(scaled) if ties == "even" else half_up, 10**places)


@st.composite
def near_halves(draw):
    """Generate a (numerator, denominator) pair at or just beside a two-decimal rounding tie."""
    count = draw(st.integers(1, 10**15))
    paise = (2 * draw(st.integers(-(10**6), 10**6)) + 1) * count + draw(
        st.integers(-1, 1)
    )
    return Decimal(paise).scaleb(-2), 2 * count


@pytest.mark.parametrize("ties", ["away", "even"])
@settings(max_examples=4, deadline=None, database=None)
@given(cases=st.lists(near_halves(), min_size=60, max_size=60))
def test_ratios_are_rounded_exactly(spark, ties, cases):
    rounded = arithmetic.rounded_ratio(F.col("n"), F.col("d"), 2, ties)
    actual = evaluate(spark, rounded, "n decimal(28,2), d long", cases)
    assert actual == [round_exactly(Fraction(n) / d, 2, ties) for n, d in cases]


def test_division_by_zero_or_null_returns_null(spark):
    for quotient in (
        arithmetic.safe_divide("n", "d"),
        arithmetic.percent("n", "d"),
        arithmetic.rounded_ratio(F.col("n"), F.col("d"), 2),
    ):
        assert evaluate(spark, quotient, "n long, d long", [(1, 0), (1, None)]) == [
            None,
            None,
        ]


def build_truncated_product():
    estimate = F.aggregate(
        "f", F.col("n").cast("double"), lambda acc, factor: acc * factor
    )
    return arithmetic.truncated_product("n", F.col("f"), estimate)


def test_products_of_many_factors_are_truncated_exactly(spark):
    rng = random.Random(1)
    factors = [
        Decimal(text)
        for text in "0.29 0.57 1.25 0.8 -1.1 0.0625 16 0.9999 1.0001".split()
    ]
    cases = [
        (
            rng.choice([0, 100, 10**9, 10**12 + 1]),
            rng.choices(factors, k=rng.randrange(9)),
        )
        for _ in range(600)
    ]
    cases += [(100, [Decimal("0.29")]), (7, [Decimal("0.0625"), Decimal(16)] * 12)]
    actual = evaluate(
        spark, build_truncated_product(), "n long, f array<decimal(9,4)>", cases
    )
    assert actual == [
        int(n * math.prod(map(Fraction, case_factors))) for n, case_factors in cases
    ]


def test_product_propagates_nulls(spark):
    cases = [(None, [Decimal(1)]), (5, [None]), (0, [None]), (5, None)]
    assert (
        evaluate(
            spark, build_truncated_product(), "n long, f array<decimal(9,4)>", cases
        )
        == [None] * 4
    )


def test_volumes_are_truncated_toward_zero(spark):
    truncate = arithmetic.whole_impressions
    assert evaluate(spark, truncate("v"), "v double", [(2.7,), (-2.7,), (-0.5,)]) == [
        2,
        -2,
        0,
    ]
    assert evaluate(spark, truncate("v", 6), "v long", [(4_000_000,), (-7,)]) == [
        666_666,
        -1,
    ]


@pytest.mark.parametrize(
    ("unit", "expected"),
    [("millions", 0.25), ("lakhs", 2.5), ("percent", 25e6), ("fraction", 2500)],
)
def test_scales_units(spark, unit, expected):
    assert evaluate(
        spark, arithmetic.scale_units("v", unit), "v long", [(250_000,)]
    ) == [expected]


@pytest.mark.parametrize(
    ("style", "cases"),
    [
        ("thousands", {"1234567": "1,234,567", "0": "0"}),
        (
            "millions",
            {"1250000": "1.2M", "1350000": "1.4M", "1250001": "1.3M", "2e9": "2000.0M"},
        ),
        ("rupees", {"12344.50": "₹12,344", "-1234.51": "₹-1,235", "-0.50": "₹0"}),
        ("lakhs", {"345000": "₹3.4L", "-5000": "₹0.0L", "-5000.01": "₹-0.1L"}),
        ("percent", {"76.15": "76.2%", "0.25": "0.2%"}),
        ("signed_percent", {"1.5": "+1.5%", "-0.05": "+0.0%", "-7.4": "-7.4%"}),
    ],
)
def test_formats_measure_labels(spark, style, cases):
    values = [(Decimal(text),) for text in cases] + [(None,)]
    actual = evaluate(
        spark, labels.format_measure("v", style), "v decimal(28,2)", values
    )
    assert actual == [*cases.values(), None]


def test_formats_display_and_scenario_names(spark):
    texts = [("urban_MALE_25_44",), ("élan vital-x",), ("_ßa ",), ("",), (None,)]
    expected = ["Urban Male 25 44", "Élan Vital-x", " SSa ", "", None]
    assert evaluate(spark, labels.display_name("t"), "t string", texts) == expected
    scenarios = [("Base (85% fill)",), ("Plain",)]
    assert evaluate(spark, labels.scenario_name("t"), "t string", scenarios) == [
        "Base",
        "Plain",
    ]


def test_weeks_start_on_monday(spark):
    days = [(date(2024, 7, day),) for day in (1, 5, 6, 7)]

    def evaluate_on_days(expression):
        return evaluate(spark, expression, "day date", days)

    assert evaluate_on_days(dates.week_of("day")) == [date(2024, 7, 1)] * 4
    assert evaluate_on_days(dates.week_of("day", offset=-1)) == [date(2024, 6, 24)] * 4
    assert (
        evaluate_on_days(dates.monday_on_or_after("day"))
        == [date(2024, 7, 1)] + [date(2024, 7, 8)] * 3
    )
    assert evaluate_on_days(dates.is_weekend("day")) == [False, False, True, True]
    assert evaluate_on_days(labels.date_label("day"))[0] == "Jul 01"
    assert evaluate_on_days(labels.date_label("day", "iso"))[0] == "2024-07-01"


def test_days_and_hours_are_in_utc(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2024)
    ]
    rows = list(zip(timestamps))
    assert evaluate(spark, dates.utc_date("t"), "t timestamp", rows) == [
        t.date() for t in timestamps
    ]
    hours = [t.replace(minute=0, second=0, microsecond=0) for t in timestamps]
    assert evaluate(spark, dates.utc_hour("t"), "t timestamp", rows) == hours


def test_sell_through_band_lower_bounds_are_inclusive(spark):
    cases = [(sold, 10_000) for sold in (7800, 7799, 6500, 6499, None)] + [(1, 0)]
    actual = evaluate(
        spark, measures.sell_through_band("s", "a"), "s long, a long", cases
    )
    assert actual == ["high", "medium", "medium", "low", None, None]


def test_booking_at_exact_capacity_is_safe(spark):
    is_safe = measures.status_is_safe(measures.booking_status("net"))
    assert evaluate(spark, is_safe, "net double", [(0.0,), (-0.5,), (None,)]) == [
        True,
        False,
        None,
    ]
