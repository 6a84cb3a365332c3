"""Test that samples and sketches stay within their stated error bounds."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from availcast.operators.sampling import sample_distinct_rows, sample_rows
from availcast.plans import audiences, audiences_sql, pricing, traffic
from availcast.plans.common_sql import FLAGGED_CTE
from tests.support import (
    deal,
    make_timestamp,
    make_request,
    collect_rows,
    run_sql,
    write_inputs,
)

VALID_ROWS_SQL = f"WITH {FLAGGED_CTE} FROM valid"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_are_close(estimated, exact):
    """Assert that keys match and the counts in the last column are within 5% or two visitors."""
    estimated_counts, exact_counts = (
        {tuple(row.values())[:-1]: list(row.values())[-1] for row in rows}
        for rows in (estimated, exact)
    )
    assert len(estimated) == len(exact)
    assert estimated_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert all(
        estimated_counts[key] == 0 for key, count in exact_counts.items() if count == 0
    )


def test_monthly_visitors_are_within_tolerance(spark, input_dir):
    estimated = collect_rows(audiences.monthly_unique_visitors(spark, input_dir))
    assert_counts_are_close(
        estimated, run_sql(audiences_sql.EXACT_MONTHLY_VISITORS, input_dir)
    )


def test_deal_reach_is_within_tolerance(spark, input_dir):
    estimated = collect_rows(audiences.deal_reach_approx(spark, input_dir))
    assert_counts_are_close(
        estimated, run_sql(audiences_sql.EXACT_DEAL_REACH, input_dir)
    )


def test_reach_deduplicates_returning_visitors_in_large_audience(spark, tmp_path):
    requests = [
        make_request(n, visitor_id=n % 30_011, requested_at=make_timestamp(n % 240))
        for n in range(90_000)
    ]
    data_dir = write_inputs(tmp_path, ad_requests=requests, rfp_commitments=[deal()])
    (row,) = audiences.deal_reach_approx(spark, data_dir).collect()
    assert (row.traced_days, row.reach) == (10, pytest.approx(30_011, rel=0.03))


def test_price_quantile_rank_error_is_within_one_percent(spark, input_dir):
    prices = defaultdict(list)
    for row in run_sql(
        f"{VALID_ROWS_SQL} WHERE cpm_inr IS NOT NULL ORDER BY cpm_inr", input_dir
    ):
        prices["all", None].append(float(row["cpm_inr"]))
        prices["segment", row["user_segment"]].append(float(row["cpm_inr"]))
    for row in pricing.cpm_quantiles_approx(spark, input_dir).collect():
        group_prices = prices.pop((row.scope, row.user_segment))
        assert (
            row.prices == len(group_prices) and row.p25 <= row.p50 <= row.p75 <= row.p90
        )
        for pct in (25, 50, 75, 90):
            price = row[f"p{pct}"]
            tolerance = 0.01 * len(group_prices) + 1
            min_rank = bisect.bisect_left(group_prices, price) + 1
            max_rank = bisect.bisect_right(group_prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= pct / 100 * len(group_prices)
                <= max_rank + tolerance
            )
    assert not prices


def test_sample_has_400_distinct_valid_rows_and_is_representative(spark, input_dir):
    population = {row["log_id"]: row for row in run_sql(VALID_ROWS_SQL, input_dir)}
    sample = collect_rows(traffic.valid_row_sample(spark, input_dir))
    assert len(sample) == len({row["log_id"] for row in sample}) == 400
    assert all(row["cpm_inr"] == population[row["log_id"]]["cpm_inr"] for row in sample)
    for column in ("device_type", "week_start"):
        sample_counts = Counter(population[row["log_id"]][column] for row in sample)
        for value, count in Counter(row[column] for row in population.values()).items():
            assert sample_counts[value] / 400 == pytest.approx(
                count / len(population), abs=0.1
            )


@pytest.mark.parametrize("keys", [0, 30, 50_000])
def test_sample_is_independent_of_duplicates_and_partitioning(spark, keys):
    distinct_df = spark.range(keys).select(F.col("id").alias("log_id"))
    duplicated_df = distinct_df.union(distinct_df.filter("log_id % 3 = 0")).repartition(
        5
    )
    sample = sample_distinct_rows(duplicated_df).collect()
    assert sample == sample_rows(distinct_df).collect() and len(sample) == min(
        keys, 400
    )
    assert not sample or sample != sample_rows(distinct_df, seed=1).collect()
