"""Tests for the business rules, using small inputs with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from availcast.operators import (
    audiences,
    booking,
    elasticity,
    planning,
    pricing,
    rollups,
    traffic,
)
from availcast.operators.deals import pace_commitments
from availcast.policy import OVERBOOKED, SAFE
from availcast.sources.inputs import AD_UNITS, CALENDAR, DEALS, LOG
from tests.support import (
    ad_unit,
    assert_same_rows,
    deal,
    make_calendar_event,
    make_input_df,
    collect_by_key,
    make_log_row,
    collect_rows,
    get_week_start,
    make_weekly_log_rows,
)


def make_flat_forecast(spark, supply, weeks=6):
    rows = [(week + 1, get_week_start(week), float(supply)) for week in range(weeks)]
    return spark.createDataFrame(rows, "step int, week_start date, raw_forecast double")


@pytest.fixture
def festival_deals(spark):
    """Return two deals: A starts on Tuesday and is booked that week; B on Sunday and is not."""
    end = date(2024, 11, 30)
    rows = [
        deal(
            "A",
            start_date=date(2024, 10, 15),
            end_date=end,
            committed_impressions=6_000_000,
        ),
        deal(
            "B",
            start_date=date(2024, 10, 20),
            end_date=end,
            committed_impressions=4_000_000,
        ),
    ]
    return make_input_df(spark, DEALS, rows)


def test_ivt_thresholds_are_exclusive_and_ignore_nulls(spark):
    cases = [
        ({"ctr_simulated": 0.35}, 0),
        ({"ctr_simulated": 0.3501}, 1),
        ({"imp_velocity_per_hr": 400.0}, 0),
        ({"imp_velocity_per_hr": 400.1, "ctr_simulated": None}, 1),
        ({"revenue_inr": 0, "impressions_served": 1}, 1),
        ({"revenue_inr": 0, "impressions_served": 0}, 0),
        ({"revenue_inr": 0, "impressions_served": None}, 0),
        ({"revenue_inr": -1}, 0),
        (dict.fromkeys(["ctr_simulated", "imp_velocity_per_hr", "revenue_inr"]), 0),
    ]
    log_df = make_input_df(
        spark,
        LOG,
        [make_log_row(i, **overrides) for i, (overrides, _) in enumerate(cases)],
    )
    flags = collect_by_key(traffic.flag_ivt(log_df), "log_id", "is_ivt_flag")
    assert flags == {i: flag for i, (_, flag) in enumerate(cases)}


def test_existing_ivt_flag_overrides_default_rules(spark):
    log_df = make_input_df(
        spark,
        LOG,
        [
            make_log_row(1, ctr_simulated=0.2),
            make_log_row(2, imp_velocity_per_hr=450.0),
        ],
    )
    flagged_df = traffic.flag_ivt(log_df, max_ctr=Decimal("0.1"), max_velocity=500)
    assert [row.log_id for row in traffic.valid_traffic(log_df).collect()] == [1]
    assert [row.log_id for row in traffic.valid_traffic(flagged_df).collect()] == [2]


def test_weighted_and_unweighted_sell_through_differ(spark):
    rows = [
        make_log_row(
            impressions_available=100, impressions_served=50, sell_through_rate=0.5
        ),
        make_log_row(
            impressions_available=900, impressions_served=810, sell_through_rate=0.9
        ),
    ]
    log_df = make_input_df(spark, LOG, rows)
    assert rollups.segment_performance(log_df).first().avg_sell_through_pct == 86
    assert rollups.segment_analysis(log_df).first().avg_str_pct == 70


@pytest.mark.parametrize(
    "rollup",
    [
        rollups.weekly_sell_through,
        rollups.segment_performance,
        rollups.segment_analysis,
    ],
)
def test_grouped_rollup_matches_rollup_of_filtered_input(spark, awkward_dir, rollup):
    log_df = LOG.read(spark, awkward_dir)
    grouped_df = (
        rollup(log_df, by=["ad_unit"]).filter("ad_unit = 'rail'").drop("ad_unit")
    )
    assert_same_rows(
        collect_rows(grouped_df),
        collect_rows(rollup(log_df.filter("ad_unit = 'rail'"))),
    )


def test_deals_sharing_an_audience_do_not_double_count_supply(spark):
    log_rows = make_weekly_log_rows([119, 120])
    deals = [deal(rfp_id, committed_impressions=365) for rfp_id in "AB"]
    overbooking_df = booking.overbooking_check(
        make_input_df(spark, LOG, log_rows), make_input_df(spark, DEALS, deals)
    )
    assert collect_by_key(
        overbooking_df, "weekly_available", "weekly_committed", "booking_status"
    ) == {
        119: (120, OVERBOOKED),
        120: (120, SAFE),
    }


def test_fixed_six_week_pacing_underbooks_short_flight(spark, festival_deals):
    plan_df = booking.inventory_plan(
        make_flat_forecast(spark, 2_000_000), festival_deals
    )
    committed_by_week = collect_by_key(
        booking.truncate_plan(plan_df), "week_start", "total_committed"
    )
    assert committed_by_week == {get_week_start(0): 1_000_000} | {
        get_week_start(week): 1_666_666 for week in range(1, 6)
    }
    assert booking.campaign_totals(plan_df).first().total_committed == 9_333_333
    weeks_per_deal_df = (
        booking.deal_commitments(plan_df, festival_deals).groupBy("rfp_id").count()
    )
    assert collect_by_key(weeks_per_deal_df, "rfp_id", "count") == {"A": 6, "B": 5}


def test_adds_one_column_per_requested_deal(spark, festival_deals):
    plan_df = booking.with_deal_columns(
        make_flat_forecast(spark, 0, weeks=8), festival_deals, ["B", "C"]
    )
    committed_by_step = collect_by_key(plan_df, "step", "B", "C")
    assert committed_by_step == {
        step: (666_666 if 2 <= step <= 7 else 0, 0) for step in range(1, 9)
    }


def test_largest_new_deal_is_max_volume_without_overbooking(spark):
    def compute_totals(*volumes):
        deals = [
            deal(f"D{i}", committed_impressions=volume)
            for i, volume in enumerate(volumes)
        ]
        plan_df = booking.inventory_plan(
            make_flat_forecast(spark, 1001), make_input_df(spark, DEALS, deals)
        )
        return (
            booking.available_to_sell(plan_df).first(),
            booking.campaign_totals(plan_df).first(),
        )

    max_volume = compute_totals(600)[0].largest_new_deal
    assert [
        compute_totals(600, volume)[1].risk_weeks
        for volume in (max_volume, max_volume + 1)
    ] == [0, 2]


def test_even_pacing_books_full_committed_volume(festival_deals):
    (total_booked,) = (
        pace_commitments(festival_deals).agg(F.sum("even_committed")).first()
    )
    assert total_booked == pytest.approx(10_000_000)


def test_fractional_shortfall_is_overbooked(spark):
    deals_df = make_input_df(spark, DEALS, [deal(end_date=date(9999, 12, 31))])
    plan_df = booking.inventory_plan(
        make_flat_forecast(spark, 99.5), deals_df, uplift=(), buffer=Decimal(0)
    )
    truncated_row = booking.truncate_plan(plan_df).first()
    assert (truncated_row.net_available_impressions, truncated_row.status) == (
        0,
        OVERBOOKED,
    )
    assert tuple(booking.campaign_totals(plan_df).first()) == (597, 600, -3, 6)


def test_floor_cpm_is_quantile_of_weekly_aggregates(spark):
    prices = [(0, 1), (0, 1), (0, 1), (1, 2), (2, 4), (3, 10)]
    log_df = make_input_df(
        spark,
        LOG,
        [
            make_log_row(week_start=get_week_start(week), cpm_inr=cpm)
            for week, cpm in prices
        ],
    )
    assert (
        pricing.pricing_benchmarks(rollups.weekly_history(log_df)).first().floor_cpm
        == 5.5
    )


def test_private_deal_scenarios(spark):
    benchmarks_df = spark.createDataFrame(
        [(15_560_975, 0.76, 88.85, 89.37)],
        ["campaign_impressions", "avg_sell_through", "avg_cpm", "floor_cpm"],
    )
    scenarios_df = pricing.scenario_uplift(pricing.deal_scenarios(benchmarks_df))
    metric_cols = (
        "open_auction_revenue_inr",
        "pmp_revenue_inr",
        "revenue_uplift_pct",
        "favourable",
    )
    assert collect_by_key(scenarios_df, "fill_rate", *metric_cols) == {
        0.70: (1_050_770, 973_479, -7.4, False),
        0.85: (1_050_770, 1_182_082, 12.5, True),
        0.95: (1_050_770, 1_321_150, 25.7, True),
    }


def test_elasticity_regression_handles_regular_and_degenerate_inputs(spark):
    groups = {
        "rising": [(1, 2), (2, 3), (3, 7), (4, 8)],
        "one price": [(0.1, 1), (0.1, 2), (0.1, 4)],
        "flat": [(1, 0.1), (2, 0.1), (4, 0.1)],
    }
    rows = [
        (name, float(x), float(y)) for name, points in groups.items() for x, y in points
    ]
    points_df = spark.createDataFrame(rows, ["name", "cpm", "sell_through_pct"])
    fits = collect_by_key(
        elasticity.price_elasticity(points_df, ["name"]),
        "name",
        "slope",
        "intercept",
        "r",
    )
    assert fits == {
        "rising": pytest.approx((2.2, -0.5, 0.964764)),
        "one price": (None, None, None),
        "flat": (0, pytest.approx(0.1), None),
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_match_label_lists_all_deals_in_sorted_order_at_scale(spark):
    segments_df = rollups.segment_analysis(
        make_input_df(
            spark,
            LOG,
            [
                make_log_row(device_type=device)
                for device in ("mobile", "tv", "desktop")
            ],
        )
    )
    rfp_ids = [f"D{i}" for i in range(5000)]
    deals_df = make_input_df(
        spark,
        DEALS,
        [*map(deal, rfp_ids), *(deal(rfp_id, target_device="tv") for rfp_id in "eZ")],
    )
    matched_df = audiences.match_deals(segments_df, deals_df)
    assert collect_by_key(matched_df, "device_type", "matched_deals", "rfp_match") == {
        "mobile": (5000, "✓ " + ", ".join(sorted(rfp_ids))),
        "tv": (2, "✓ Z, e"),
        "desktop": (0, "—"),
    }


def test_delivery_multipliers_are_capped_and_can_be_overridden(spark):
    enriched_df = planning.with_unit_terms(
        make_input_df(
            spark, LOG, [make_log_row(1), make_log_row(2, week_start=get_week_start(1))]
        ),
        make_input_df(
            spark, AD_UNITS, [ad_unit(ad_format="video", base_fill_rate=0.9)]
        ),
        make_input_df(
            spark,
            CALENDAR,
            [
                make_calendar_event(1, get_week_start(1), 0.9),
                make_calendar_event(2, get_week_start(1), 0.5),
            ],
        ),
    )
    assert collect_by_key(
        planning.expected_delivery(enriched_df), "log_id", "expected_served"
    ) == {1: 980, 2: 841}
    custom_delivery_df = planning.expected_delivery(
        enriched_df, [(F.col("log_id") == 1, Decimal("0.5"))]
    )
    assert collect_by_key(custom_delivery_df, "log_id", "expected_served") == {
        1: 450,
        2: 900,
    }
