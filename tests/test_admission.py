"""Test deal admission in booking order against a sequential reference implementation."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from availcast.operators.admission import admit_deals
from availcast.plans import common
from availcast.plans.common_sql import FLAGGED_CTE
from availcast.plans.deals import deal_admission
from availcast.policy import CELL_KEYS
from availcast.sources.inputs import DEALS
from tests.support import (
    get_active_mondays,
    deal,
    make_timestamp,
    collect_by_key,
    make_log_row,
    run_sql,
    get_week_start,
    write_inputs,
)

CAPACITY_SQL = f"""
WITH {FLAGGED_CTE}
SELECT user_segment, device_type,
       (85 * sum(coalesce(impressions_available, 0)) // (100 * count(DISTINCT week_start)))::BIGINT
FROM valid_cells GROUP BY ALL"""


def compute_reference_admissions(input_dir):
    capacities = Counter(
        {(s, d): c for s, d, c in map(dict.values, run_sql(CAPACITY_SQL, input_dir))}
    )
    decisions, booked = {}, Counter()
    for row in run_sql("FROM rfp_commitments ORDER BY booked_at, rfp_id", input_dir):
        cell, weeks = (row["target_segment"], row["target_device"]), get_active_mondays(
            row
        )
        if None in (*cell, row["committed_impressions"]) or not weeks:
            decisions[row["rfp_id"]] = ("invalid", None, None)
            continue
        demand = row["committed_impressions"] // 6
        fits = all(
            booked[cell, monday] + demand <= capacities[cell] for monday in weeks
        )
        booked.update({(cell, monday): demand * fits for monday in weeks})
        decisions[row["rfp_id"]] = (
            "accepted" if fits else "rejected",
            demand,
            capacities[cell],
        )
    return decisions


def collect_decisions(df):
    return collect_by_key(df, "rfp_id", "decision", "weekly_need", "weekly_capacity")


def run_deal_admission(spark, input_dir):
    return collect_decisions(deal_admission(spark, input_dir))


def test_matches_reference_on_sample_data(spark, sample_dir):
    assert run_deal_admission(spark, sample_dir) == compute_reference_admissions(
        sample_dir
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_reference_on_edge_cases(spark, awkward_dir):
    assert run_deal_admission(spark, awkward_dir) == compute_reference_admissions(
        awkward_dir
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("supply", [3_000, 40_000, 10**7])
def test_matches_reference_when_one_cell_spans_all_partitions(spark, tmp_path, supply):
    rng = random.Random(supply)
    start_dates = [
        get_week_start(0) + timedelta(rng.randrange(100)) for _ in range(1500)
    ]
    deals = [
        deal(
            f"D{i}",
            start_date=start,
            end_date=start + timedelta(rng.randrange(40)),
            committed_impressions=int(rng.lognormvariate(6, 1.5)),
            booked_at=make_timestamp(rng.randrange(3)),
        )
        for i, start in enumerate(start_dates)
    ]
    log_rows = [make_log_row(impressions_available=supply)]
    input_dir = write_inputs(tmp_path, inventory_log=log_rows, rfp_commitments=deals)
    multi_pass_df = admit_deals(
        common.load_weekly_supply(spark, input_dir, CELL_KEYS),
        DEALS.read(spark, input_dir),
        slice_rows=40,
    )
    assert (
        run_deal_admission(spark, input_dir)
        == collect_decisions(multi_pass_df)
        == compute_reference_admissions(input_dir)
    )


def test_open_ended_deals_reserve_capacity_and_rejected_deals_do_not(spark, tmp_path):
    max_date = date(9999, 12, 31)
    deals = [
        deal("A", committed_impressions=6 * 800, end_date=max_date),
        deal(
            "B",
            committed_impressions=6 * 51,
            start_date=get_week_start(50),
            end_date=max_date,
        ),
        deal(
            "C",
            committed_impressions=6 * 50 + 5,
            start_date=get_week_start(60),
            end_date=get_week_start(70),
        ),
    ]
    input_dir = write_inputs(
        tmp_path, inventory_log=[make_log_row()], rfp_commitments=deals
    )
    assert run_deal_admission(spark, input_dir) == {
        "A": ("accepted", 800, 850),
        "B": ("rejected", 51, 850),
        "C": ("accepted", 50, 850),
    }
