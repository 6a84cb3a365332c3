"""Test that every query expressible in SQL matches its DuckDB reference implementation."""

import pytest

from tests.restated import QUERIES, REFERENCE_SQL
from tests.support import assert_same_rows, collect_rows, run_sql

SORTED_REPORTS = {
    "weekly_sell_through",
    "segment_performance",
    "ad_unit_performance",
    "cpm_distribution",
    "overbooking_check",
    "segment_analysis",
}


def assert_matches_sql(spark, name, input_dir):
    actual = collect_rows(QUERIES[name](spark, input_dir))
    assert_same_rows(
        actual, run_sql(REFERENCE_SQL[name], input_dir), ordered=name in SORTED_REPORTS
    )
    return actual


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_matches_sql(spark, name, sample_dir)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases_across_many_partitions(spark, awkward_dir, name):
    assert assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - REFERENCE_SQL.keys() - {"presales_report"})
)
def test_queries_without_reference_sql_return_no_rows_on_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
