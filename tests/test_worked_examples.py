"""Query tests with hand-computed results, covering both sides of each boundary condition."""

from datetime import timedelta
from decimal import Decimal

import pytest

from availcast.jobs.billing import QUARANTINE, deal_invoices
from availcast.policy import OVERBOOKED, SAFE
from tests.restated import QUERIES
from tests.support import (
    TABLES,
    ad_unit,
    deal,
    make_deal_change,
    make_delivery,
    make_calendar_event,
    make_timestamp,
    collect_by_key,
    make_log_row,
    make_request,
    make_restatement,
    get_week_start,
    make_weekly_log_rows,
    write_inputs,
)

# Eight weeks of constant supply. Capacity for weeks 0 to 5 is 850, 850, 1037, 1037, 918 and 892.5.
FLAT_LOG = make_weekly_log_rows([1000] * 8, first_week=-8, first_id=100)
CELL = ("readers", "mobile")
INVALID_OVERRIDES = {"ctr_simulated": 0.9}


def make_date(day_offset):
    return get_week_start(0) + timedelta(days=day_offset)


def make_flight(start_day, end_day, volume):
    return {
        "start_date": make_date(start_day),
        "end_date": make_date(end_day),
        "committed_impressions": volume,
    }


def make_numbered_log_rows(row_overrides):
    return [
        make_log_row(log_id, **overrides)
        for log_id, overrides in enumerate(row_overrides)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query and collects its rows as a set of tuples.

    Doubles are rounded to six decimal places. Input tables default to empty.
    """

    def run_query(query_name, **tables):
        input_dir = write_inputs(tmp_path, **dict.fromkeys(TABLES, []) | tables)
        rows = QUERIES[query_name](spark, input_dir).collect()
        distinct_rows = {
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows
        }
        assert len(distinct_rows) == len(rows)
        return distinct_rows

    return run_query


def test_flights_conflict_when_overlapping_by_at_least_one_day(answer):
    deals = [
        deal("A", **make_flight(0, 5, 10)),
        deal("B", **make_flight(5, 9, None)),
        deal("C", **make_flight(6, 6, 300)),
        deal("D", **make_flight(10, 10, 4000)),
        deal("reversed", **make_flight(5, 4, 1)),
    ]
    actual = answer("deal_flight_conflicts", rfp_commitments=deals)
    assert actual == {("A", 1, 0, 2), ("B", 2, 310, 2), ("C", 1, 0, 2), ("D", 0, 0, 1)}


def test_first_come_allocation_orders_by_booking_time_then_id_code_point(answer):
    deals = [
        deal("z", committed_impressions=3005, booked_at=make_timestamp(-1)),
        deal("a", committed_impressions=600),
        deal("B", committed_impressions=1800),
        deal("b", **make_flight(3, 6, 60)),
        deal("three days", **make_flight(4, 6, 60)),
    ]
    log = [make_log_row(impressions_available=1001)]
    assert answer(
        "first_come_allocation", inventory_log=log, rfp_commitments=deals
    ) == {
        ("z", get_week_start(0), 1, 500, 500),
        ("B", get_week_start(0), 2, 300, 300),
        ("a", get_week_start(0), 3, 100, 50),
        ("b", get_week_start(0), 4, 10, 0),
    }


def test_shortfall_is_prorated_and_zero_when_supply_equals_demand(answer):
    deals = [deal("A", committed_impressions=1800), deal("B", agreed_cpm_inr=None)]
    log = make_weekly_log_rows([400, None, 100])
    assert answer(
        "deal_delivery_shortfall", inventory_log=log, rfp_commitments=deals
    ) == {
        ("A", 3, 900, 0 + 300 + 225, 47.25),
        ("B", 3, 300, 0 + 100 + 75, None),
    }


def test_deal_is_at_risk_only_when_demand_exceeds_forecast(answer):
    deals = [
        deal("A", **make_flight(0, 20, 6 * 850)),
        deal("B", **make_flight(7, 20, 6 * 150)),
    ]
    actual = answer("rfp_forecast_risk", inventory_log=FLAT_LOG, rfp_commitments=deals)
    assert actual == {("A", 1, 127.5), ("B", 1, 22.5)}


def test_buffer_causes_overbooking_only_when_capacity_falls_below_demand(answer):
    deals = [deal(**make_flight(0, 20, 6 * 750))]
    actual = answer("buffer_sensitivity", inventory_log=FLAT_LOG, rfp_commitments=deals)
    assert actual == {(pct, 0, 0, 0) for pct in range(0, 26, 5)} | {(30, 2, 1, 100)}


def test_festival_exposure_counts_only_demand_above_baseline_supply(answer):
    demand_by_week = {2: 850, 3: 900, 4: 1000}
    deals = [
        deal(f"D{week}", **make_flight(7 * week, 7 * week + 6, 6 * demand))
        for week, demand in demand_by_week.items()
    ]
    actual = answer("festival_exposure", inventory_log=FLAT_LOG, rfp_commitments=deals)
    assert actual == {(*CELL, 187 + 187 + 68 + 42.5, 0 + 50 + 68, 1)}


def test_private_deal_is_preferred_only_when_strictly_better_than_auction(answer):
    log = make_numbered_log_rows(
        {"device_type": f"d{n}", "impressions_served": n} for n in (849, 850)
    )
    actual = {
        (row[1], *row[-2:])
        for row in answer("private_deal_break_even", inventory_log=log)
    }
    assert actual == {("d849", 0.849, "private"), ("d850", 0.85, "open_auction")}


def test_backtest_runs_from_eighth_week_to_last_week(answer):
    # The jump to 180 raises the level to 140, the trend to 10 and the moving average to 120.
    log = make_weekly_log_rows([100] * 8 + [180, 200]) + make_weekly_log_rows(
        [5] * 8, 2, 50, device_type="tv"
    )
    assert answer("forecast_backtest", inventory_log=log) == {
        (*CELL, 1, 2, (80 + 50) / 2, (80 + 80) / 2),
        (*CELL, 2, 1, 100, 100),
    }


def test_weighted_p75_threshold_is_inclusive(answer):
    served_by_unit = {
        "reached": [50, 25, 0, 25],
        "missed": [50, 24, None, 26],
        "unsold": [0] * 4,
    }
    log = make_numbered_log_rows(
        {"ad_unit": unit, "cpm_inr": cpm, "impressions_served": served}
        for unit, served_counts in served_by_unit.items()
        for cpm, served in zip([1, 2, 4, 10], served_counts)
    )
    assert answer("cpm_percentiles", inventory_log=log) == {
        (unit, 4, 1.75, 3, 5.5, 8.2, weighted_p75)
        for unit, weighted_p75 in zip(served_by_unit, [2, 10, None])
    }


def test_cpm_equal_to_mean_or_floor_is_not_counted_as_below(answer):
    log = make_numbered_log_rows(
        {
            "week_start": get_week_start(week),
            "cpm_inr": 10 * (week + 1),
            "impressions_served": served,
        }
        for week, served in enumerate([1, 2, 4, 8, 85])
    )
    assert answer("floor_clearance", inventory_log=log) == {(*CELL, 30, 40, 100, 3, 7)}


def test_low_sell_through_run_ends_at_65_percent_or_missing_week(answer):
    served_by_week = {0: 649, 1: None, 2: 650, 3: 100, 5: 200}
    log = make_numbered_log_rows(
        {"week_start": get_week_start(week), "impressions_served": n}
        for week, n in served_by_week.items()
    )
    assert answer("low_sell_through_runs", inventory_log=log) == {
        ("banner", get_week_start(0), get_week_start(1), 2, 1351),
        ("banner", get_week_start(3), get_week_start(3), 1, 900),
        ("banner", get_week_start(5), get_week_start(5), 1, 800),
    }


def test_unsold_inventory_ignores_overserving_and_breaks_ties_by_code_point(answer):
    sales = [("a", 800), ("a", 1100), ("a", None), ("B", 800), ("c", 400)]
    log = make_numbered_log_rows(
        {"ad_unit": unit, "impressions_served": served} for unit, served in sales
    )
    actual = answer("unsold_inventory", inventory_log=log)
    assert actual == {
        ("c", 600, 60, 1, 60),
        ("B", 200, 20, 2, 80),
        ("a", 200, 20, 3, 100),
    }


def test_ad_unit_is_excluded_only_above_4_percent_invalid_traffic(answer):
    log = make_numbered_log_rows(
        {"ad_unit": unit} | ({} if i else INVALID_OVERRIDES)
        for unit, row_count in (("at limit", 25), ("above", 24))
        for i in range(row_count)
    )
    assert answer("ivt_unit_exclusion", inventory_log=log) == {
        (*CELL, 47_000, 23_000, 24_000, 1)
    }


def test_quality_audit_counts_violations_and_accepts_boundary_values(answer):
    log = make_numbered_log_rows(
        [
            {"impressions_served": 1000, "revenue_inr": 0},
            {"device_type": None, "impressions_served": 1001},
            {"device_type": None, "impressions_available": None},
            {"device_type": "Mobile", "ad_unit": "other", "revenue_inr": -0.01},
        ]
    )
    deals = [
        deal("A", **make_flight(0, 0, 0)),
        deal("B", **make_flight(1, 0, None)),
        deal("C", target_device=None, end_date=None),
    ]
    tables = {
        "inventory_log": [*log, log[0]],
        "rfp_commitments": deals,
        "ad_units": [ad_unit()],
    }
    single_failure_checks = "repeated_id missing_measure unknown_device unlisted_unit over_served negative_revenue"
    assert answer("input_quality_audit", **tables) == {
        *((check, 5, 1) for check in single_failure_checks.split()),
        ("repeated_grain", 5, 2),
        ("missing_label", 5, 2),
        ("missing_target", 3, 1),
        ("bad_flight", 3, 2),
        ("missing_terms", 3, 1),
    }


def test_targeting_validation_applies_rules_in_precedence_order(answer):
    targets = {
        "incomplete": ("readers", None),
        "misspelt": (" Readers", "MOBILE "),
        "device_missing": ("readers", "tv"),
        "unknown_segment": ("Readers", "tv"),
    }
    deals = [
        deal(rfp_id, target_segment=s, target_device=d)
        for rfp_id, (s, d) in targets.items()
    ]
    log = [
        *make_weekly_log_rows([100, None, 201]),
        make_log_row(8),
        make_log_row(9, device_type="tv", **INVALID_OVERRIDES),
    ]
    actual = answer(
        "rfp_targeting_validation", inventory_log=log, rfp_commitments=[*deals, deal()]
    )
    assert actual == {
        ("D1", "ok", 2, 1301, 650.5),
        *((status, status, None, None, None) for status in targets),
    }


def test_event_uplift_baseline_uses_non_event_weeks_of_participating_units(answer):
    supply_by_unit = {
        "banner": [100, None, 300, 500],
        "absent": [70, 70, 70],
        "new": [None] * 3 + [9],
    }
    north_events = [
        make_calendar_event(1, get_week_start(3), 2),
        make_calendar_event(2, get_week_start(3), 1.5),
    ]
    tables = {
        "inventory_log": [
            row
            for unit, supply in supply_by_unit.items()
            for row in make_weekly_log_rows(supply, ad_unit=unit)
        ],
        "ad_units": list(map(ad_unit, supply_by_unit)),
        "traffic_calendar": [
            *north_events,
            make_calendar_event(3, get_week_start(0), 9, "south"),
        ],
    }
    assert answer("event_uplift_measurement", **tables) == {
        ("north", get_week_start(3), 1, 3, 2.5)
    }


def test_revenue_reconciles_within_cpm_rounding_tolerance(answer):
    billing_rows = [(2000, 100, 200.02), (2000, 100, 199.97), (5, 1, 0), (15, 1, None)]
    columns = ("impressions_served", "cpm_inr", "revenue_inr")
    log = make_numbered_log_rows(dict(zip(columns, row)) for row in billing_rows)
    assert answer("revenue_reconciliation", inventory_log=log * 2) == {
        (0, 200, Decimal("0.02"), "match"),
        (1, 200, Decimal("-0.03"), "mismatch"),
        (2, 0, 0, "unbilled"),
        (3, Decimal("0.02"), None, "unknown"),
    }


def test_weekend_pricing_applies_on_saturday_and_sunday_utc(answer):
    hours = [119.99, 120, 167.99, 168]
    requests = [
        make_request(n, requested_at=make_timestamp(hour))
        for n, hour in enumerate(hours)
    ]
    requests += [make_request(4, ad_unit="unlisted"), requests[0]]
    assert answer("rate_card_pricing", ad_requests=requests, ad_units=[ad_unit()]) == {
        (0, make_date(4), get_week_start(0), False, 100, 0),
        (1, make_date(5), get_week_start(0), True, 82, 18),
        (2, make_date(6), get_week_start(0), True, 82, 18),
        (3, make_date(7), get_week_start(1), False, 100, 0),
        (4, make_date(0), get_week_start(0), False, None, None),
    }


def test_plan_vs_actual_keeps_unmatched_rows_from_both_sides(answer):
    shares = {"mobile": 0.29, "tv": 0.3333}
    tables = {
        "inventory_log": [
            *make_weekly_log_rows([1000, None, 450]),
            make_log_row(9, device_type=None),
        ],
        "ad_units": [ad_unit()],
        "device_shares": [
            {"ad_unit": "banner", "device_type": device, "device_share": share}
            for device, share in shares.items()
        ],
        "segment_shares": [
            {"ad_unit": "banner", "user_segment": "readers", "segment_share": 0.5}
        ],
    }
    assert answer("capacity_plan_vs_actual", **tables) == {
        ("banner", "mobile", "readers", "both", 1450, 725, 50),
        ("banner", "tv", "readers", "plan", 1666, None, None),
        ("banner", None, "readers", "log", None, 1000, None),
    }


def test_proposal_is_limited_by_minimum_weekly_remaining_capacity(answer):
    proposals = {
        "exact": make_flight(0, 20, 5099),
        "one more": make_flight(0, 20, 5100),
        "festival": make_flight(11, 30, 6000),
        "spring": make_flight(140, 160, 1),
        "past": make_flight(-14, 2, 1),
        "no volume": make_flight(0, 20, None),
        "withdrawn": make_flight(0, 20, 1),
        "D1": make_flight(0, 20, 1),
    }
    changes = [
        make_deal_change(n, rfp_id, **terms)
        for n, (rfp_id, terms) in enumerate(proposals.items())
    ]
    changes += [make_deal_change(9, "withdrawn", is_cancel=True)]
    tables = {
        "rfp_commitments": [deal(**make_flight(7, 10, 1))],
        "rfp_changes": changes,
    }
    assert answer("proposed_deal_check", inventory_log=FLAT_LOG, **tables) == {
        ("exact", "fits", get_week_start(1), 5099),
        ("one more", "overbooks", get_week_start(1), 5099),
        ("festival", "fits", get_week_start(2), 6222),
        ("spring", "fits", get_week_start(20), 5100),
        ("past", "unknown", None, None),
        ("no volume", "unknown", None, None),
    }


def test_rolling_plan_uses_only_prior_weeks_and_bookings(answer):
    deals = [
        deal("early", **make_flight(0, 13, 6 * 800), booked_at=make_timestamp(-0.01)),
        deal(
            "at the start", **make_flight(0, 13, 6 * 100), booked_at=make_timestamp(0)
        ),
    ]
    # The drop to 200 gives level 600, trend -100 and a seasonal term of -200 every fourth week.
    forecasts = [500, 400, 300 * 1.22, 0 * 1.22, 100 * 1.08, 0 * 1.05]
    log = [*FLAT_LOG, make_log_row(impressions_available=200)]
    assert answer(
        "rolling_campaign_plan", inventory_log=log, rfp_commitments=deals
    ) == {
        (*CELL, get_week_start(0), 5584.5, 1600, 0, 1),
        (*CELL, get_week_start(1), round(0.85 * sum(forecasts), 6), 900, 1, 0),
    }


def test_make_goods_use_earliest_spare_capacity_in_booking_order(answer):
    deals = [
        deal("A", **make_flight(-7, 6, 2401), booked_at=make_timestamp(-9)),
        deal("B", **make_flight(-14, -1, 5000)),
        deal("served", **make_flight(-14, -1, 100)),
        deal("untargeted", **make_flight(-14, -1, 7), target_device=None),
    ]
    deliveries = [
        make_delivery(1, log_id=100, rfp_id="A"),
        make_delivery(2, log_id=1, rfp_id="A"),
    ] * 2
    tables = {
        "inventory_log": [*FLAT_LOG, make_log_row(1, **INVALID_OVERRIDES)],
        "deal_deliveries": [*deliveries, make_delivery(3, log_id=100, rfp_id="served")],
    }
    # A's shortfall is 1200 - 100. Its own final-week commitment leaves 449 of that week's 850 free.
    assert answer("make_good_plan", rfp_commitments=deals, **tables) == {
        ("A", get_week_start(0), 449),
        ("A", get_week_start(1), 651),
        *(
            ("B", get_week_start(week), n)
            for week, n in enumerate([199, 1037, 1037, 918, 892], 1)
        ),
        ("B", None, 917),
        ("untargeted", None, 7),
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_media_plan_fills_cheapest_eligible_ad_unit_first(answer):
    cpm_by_unit = {"dear": 200, "cheap": 50, "bots": 1}
    units = [*cpm_by_unit, "unlisted"]
    log = make_numbered_log_rows(
        {"ad_unit": unit, "impressions_available": 100} for unit in units
    )
    demand_by_deal = {"A": 85, "B": 100, "C": 80}
    tables = {
        "inventory_log": [*log, make_log_row(9, ad_unit="bots", **INVALID_OVERRIDES)],
        "ad_units": [
            ad_unit(unit, base_cpm_inr=cpm) for unit, cpm in cpm_by_unit.items()
        ],
        "rfp_commitments": [
            deal(rfp_id, **make_flight(42, 55, 6 * n + 5))
            for rfp_id, n in demand_by_deal.items()
        ],
    }
    assert answer("deal_media_plan", **tables) == {
        (get_week_start(7), "A", "cheap", 85),
        (get_week_start(7), "B", "dear", 85),
        (get_week_start(7), "B", "unlisted", 15),
        (get_week_start(7), "C", "unlisted", 70),
        (get_week_start(7), "C", None, 10),
    }


def test_charges_and_their_total_are_truncated_independently(answer):
    volumes = {"A": 11, "B": 11, "unknown": None}
    deals = [
        deal(rfp_id, **make_flight(0, 9, volume)) for rfp_id, volume in volumes.items()
    ]
    deals.append(deal("too late", **make_flight(39, 60, 600)))
    assert answer(
        "forecast_tab_charges", inventory_log=FLAT_LOG, rfp_commitments=deals
    ) == {
        *(
            (get_week_start(0), rfp_id, charge, 3)
            for rfp_id, charge in zip(volumes, [1, 1, None])
        ),
        *(
            (get_week_start(week), rfp_id, 0, 0)
            for rfp_id in volumes
            for week in range(1, 6)
        ),
    }


def test_invoices_draw_down_commitment_monthly_and_quarantine_unmatched_deliveries(
    spark, tmp_path
):
    log = [
        make_log_row(1),
        make_log_row(2, **INVALID_OVERRIDES),
        make_log_row(3, week_start=get_week_start(3)),
    ]
    counts = [1, 5, 70, 600]
    deliveries = [
        make_delivery(n, log_id=n, impressions_delivered=count)
        for n, count in enumerate(counts)
    ]
    deliveries += [deliveries[1], make_delivery(8, rfp_id="d1")]
    tables = {
        "deal_deliveries": deliveries,
        "rfp_commitments": [deal(agreed_cpm_inr=1)],
    }
    data_dir = write_inputs(tmp_path, inventory_log=log, **tables)
    for _ in range(2):
        assert sorted(
            row[2:] for row in deal_invoices(spark, data_dir, data_dir).collect()
        ) == [
            (75, 70, 5, 0, Decimal("0.00")),
            (600, 0, 595, 5, Decimal("0.60")),
        ]
    reasons = collect_by_key(QUARANTINE.read(spark, data_dir), "delivery_id", "reason")
    assert reasons == {0: "no_log_row", 8: "no_booked_deal"}


def test_restatements_move_supply_between_cells_and_out_of_valid_traffic(answer):
    log = make_numbered_log_rows(
        {"impressions_available": supply} for supply in (99, 1, 40)
    )
    restatements = [
        make_restatement(
            1, log_id=1, device_type=None, impressions_available=1, revenue_inr=5
        ),
        make_restatement(2, log_id=2, **INVALID_OVERRIDES),
        make_restatement(3, log_id=2, restated_at=make_timestamp(0)),
    ]
    tables = {"inventory_log": log * 2, "log_restatements": restatements}
    assert answer("restatement_impact", rfp_commitments=[deal()], **tables) == {
        (
            "cell",
            get_week_start(0),
            *CELL,
            140,
            99,
            -41,
            240,
            80,
            -160,
            100,
            SAFE,
            OVERBOOKED,
        ),
        ("cell", get_week_start(0), "readers", None, 0, 1, 1, 0, 5, 5, 0, SAFE, SAFE),
        (
            "network",
            get_week_start(0),
            None,
            None,
            140,
            100,
            -40,
            240,
            85,
            -155,
            100,
            SAFE,
            SAFE,
        ),
    }


def test_audience_overlap_counts_distinct_visitors(answer):
    visitors_by_segment = {
        "a": [1, 1, 2, 3, None],
        "B": [3, 4, None],
        "apart": [5],
        None: [1],
    }
    requests = [
        make_request(visitor_id=v, user_segment=s)
        for s, visitor_ids in visitors_by_segment.items()
        for v in visitor_ids
    ]
    assert answer("audience_overlap", ad_requests=requests) == {
        ("B", "a", 2, 3, 1, 4, 25)
    }
