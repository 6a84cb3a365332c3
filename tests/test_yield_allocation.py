"""Test the revenue-maximising allocation against an exact maximum-flow solution."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from availcast.plans.common_sql import FLAGGED_CTE
from availcast.plans.deals import yield_optimal_allocation
from tests.max_flow import matches_targeting, compute_max_revenue
from tests.support import (
    get_active_mondays,
    deal,
    make_log_row,
    collect_rows,
    run_sql,
    get_week_start,
    write_inputs,
)

HORIZON = [get_week_start(7 + offset) for offset in range(6)]
CAPACITY_SQL = f"""
WITH {FLAGGED_CTE}
SELECT user_segment, device_type,
       0.85 * sum(coalesce(impressions_available, 0)) / count(DISTINCT week_start)
FROM valid_cells GROUP BY ALL"""


def assert_feasible_and_near_optimal(spark, input_dir):
    capacities = {
        (s, d): c for s, d, c in map(dict.values, run_sql(CAPACITY_SQL, input_dir))
    }
    eligible_deals_sql = (
        "FROM rfp_commitments WHERE committed_impressions > 0 AND agreed_cpm_inr > 0"
    )
    deals = run_sql(eligible_deals_sql, input_dir)
    allocation = collect_rows(yield_optimal_allocation(spark, input_dir))
    assert len({tuple(row.values())[:4] for row in allocation}) == len(allocation)
    assert {row["week_start"] for row in allocation} <= set(HORIZON)
    for week_start in HORIZON:
        active_deals = {
            row["rfp_id"]: row for row in deals if week_start in get_active_mondays(row)
        }
        limits = capacities | {
            rfp_id: row["committed_impressions"] / 6
            for rfp_id, row in active_deals.items()
        }
        allocated, revenue = Counter(), 0.0
        for row in (row for row in allocation if row["week_start"] == week_start):
            cell = (row["user_segment"], row["device_type"])
            deal_row = active_deals[row["rfp_id"]]
            assert matches_targeting(deal_row, cell) and row["impressions"] > 0
            cpm = float(deal_row["agreed_cpm_inr"])
            assert row["revenue_inr"] == pytest.approx(row["impressions"] * cpm / 1000)
            allocated.update(
                {cell: row["impressions"], row["rfp_id"]: row["impressions"]}
            )
            revenue += row["revenue_inr"]
        assert all(
            impressions <= limits[key] * (1 + 1e-9)
            for key, impressions in allocated.items()
        )
        assert revenue >= 0.99 * compute_max_revenue(active_deals.values(), capacities)


def test_allocation_is_near_optimal_on_sample_data(spark, sample_dir):
    assert_feasible_and_near_optimal(spark, sample_dir)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_allocation_is_near_optimal_on_edge_case_data(spark, awkward_dir):
    assert_feasible_and_near_optimal(spark, awkward_dir)


@pytest.mark.parametrize(
    ("segments", "deals", "size"), [(3, 25, 6000), (25, 300, 5000)]
)
def test_allocation_is_near_optimal_when_broadly_targeted_deals_compete(
    spark, tmp_path, segments, deals, size
):
    rng = random.Random(segments)
    segment_names = [f"s{n}" for n in range(segments)]
    devices = ["mobile", "desktop", "tablet", "tv"]
    log = [
        make_log_row(
            user_segment=segment,
            device_type=device,
            impressions_available=rng.randrange(2000),
        )
        for segment in segment_names
        for device in rng.sample(devices, 3)
    ]
    commitments = [
        deal(
            f"D{i}",
            target_segment=rng.choice(
                [rng.choice(segment_names), rng.choice(segment_names), None]
            ),
            target_device=rng.choice([*devices, None, None, None]),
            start_date=(start := rng.choice(HORIZON)),
            end_date=start + timedelta(rng.randrange(45)),
            committed_impressions=rng.randrange(size),
            agreed_cpm_inr=rng.randrange(100, 30_000) / 100,
        )
        for i in range(deals)
    ]
    input_dir = write_inputs(tmp_path, inventory_log=log, rfp_commitments=commitments)
    assert_feasible_and_near_optimal(spark, input_dir)


def test_high_cpm_flexible_deal_is_reallocated_along_augmenting_path(spark, tmp_path):
    cells = [("a", "mobile"), ("a", "tv"), ("b", "tv")]
    log = [
        make_log_row(user_segment=segment, device_type=device)
        for segment, device in cells
    ]
    terms = {
        "start_date": HORIZON[0],
        "end_date": HORIZON[1],
        "committed_impressions": 6 * 850,
    }
    commitments = [
        deal(
            "any_tv",
            target_segment=None,
            target_device="tv",
            agreed_cpm_inr=300,
            **terms,
        ),
        deal(
            "any_a", target_segment="a", target_device=None, agreed_cpm_inr=200, **terms
        ),
        deal(
            "any_mobile",
            target_segment=None,
            target_device="mobile",
            agreed_cpm_inr=90,
            **terms,
        ),
    ]
    input_dir = write_inputs(tmp_path, inventory_log=log, rfp_commitments=commitments)
    assert_feasible_and_near_optimal(spark, input_dir)
