"""Tests that physical plans scale to large, skewed datasets."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from availcast.cli import discover_commands
from availcast.jobs.charts import chart_datasets
from availcast.jobs.merges import log_restatement_upsert
from availcast.operators.requests import requests_to_log
from availcast.operators.skew import (
    distinct_by_range,
    join_lookup,
    assign_range_slices,
    running_totals,
)
from availcast.plans import audiences, deals, performance
from availcast.sources.inputs import REQUESTS
from availcast.sources.versioned import VersionedTable
from availcast.streaming.traffic import stream_log_ingest
from tests.restated import REFERENCE_SQL
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_log_row,
    make_restatement,
    collect_rows,
    run_sql,
    write_inputs,
)


def collect_executed_operators(df):
    """Run a query and describe each executed operator, counting reused shuffles and subqueries once."""
    df.collect()

    def walk_plan(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        elif not node_type.startswith("Reused"):
            yield node.simpleString(100)
            for subplans in (node.children(), node.subqueries()):
                for i in range(subplans.size()):
                    yield from walk_plan(subplans.apply(i))

    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def find_log_scans(operators):
    return [
        op for op in operators if op.startswith("FileScan") and "ctr_simulated" in op
    ]


@pytest.mark.parametrize(
    "name",
    [
        "weekly_sell_through",
        "inventory_cube",
        "cpm_percentiles",
        "price_elasticity",
        "cell_deal_scenarios",
        "event_uplift_measurement",
        "holt_winters_state",
        "forecast_backtest",
        "event_adjusted_forecast",
        "forecast_summary",
        "cell_inventory_plan",
        "buffer_sensitivity",
        "rfp_forecast_risk",
    ],
)
@pytest.mark.usefixtures("as_on_a_cluster")
def test_query_scans_log_once_without_python_udfs_or_forced_broadcasts(
    spark, awkward_dir, name
):
    operators = collect_executed_operators(
        discover_commands()[name](spark, awkward_dir)
    )
    assert len(find_log_scans(operators)) == 1
    assert not [
        op
        for op in operators
        if re.match(r"\w*(Python|Pandas|Cartesian|Broadcast)", op)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_proposed_deal_check_scans_log_once(spark, sample_dir):
    assert (
        len(
            find_log_scans(
                collect_executed_operators(
                    discover_commands()["proposed_deal_check"](spark, sample_dir)
                )
            )
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, sql_settings
):
    sql_settings({"spark.sql.maxMetadataStringLength": "2000"})
    (scan,) = find_log_scans(
        collect_executed_operators(deals.overbooking_check(spark, awkward_dir))
    )
    pushed_filters, read_schema = scan.split("PushedFilters")[1].split("ReadSchema")
    assert "GreaterThanOrEqual(week_start,2024-10-14)" in pushed_filters
    assert "LessThanOrEqual(ctr_simulated,0.3500)" in pushed_filters
    assert "ad_unit" not in read_schema and "cpm_inr" not in read_schema


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the optimised plan of every DataFrame that a test checkpoints or writes."""
    plans = []

    def spy_on(cls, method, get_df):
        def record_plan(self, *args, original=getattr(cls, method), **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().optimizedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, record_plan)

    spy_on(type(spark.range(0)), "checkpoint", lambda df: df)
    for method in ("parquet", "csv"):
        spy_on(DataFrameWriter, method, lambda writer: writer._df)
    return plans


def test_chart_datasets_scan_log_twice(spark, awkward_dir, stored_plans):
    chart_datasets(spark, awkward_dir)
    assert (
        len(re.findall(r"Relation \[log_id.*ctr_simulated", "".join(stored_plans))) == 2
    )


def test_each_log_table_scans_only_its_own_batch_rows(spark, tmp_path, monkeypatch):
    scanned_row_counts = {}

    def append_new_spy(table, df, key, original=VersionedTable.append_new):
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts[table.path.rpartition("/")[2]] = (
            scan.metrics().apply("numOutputRows").value()
        )
        original(table, df, key)

    monkeypatch.setattr(VersionedTable, "append_new", append_new_spy)
    log_rows = [
        make_log_row(log_id, ctr_simulated=0.01 if log_id % 4 else 0.9)
        for log_id in range(40)
    ]
    stream_log_ingest(
        spark, write_inputs(tmp_path, inventory_log=log_rows + log_rows[:8])
    )
    assert scanned_row_counts == {"valid": 30, "invalid": 10}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_request_rollup_uses_two_shuffles_of_partial_aggregates(spark, awkward_dir):
    operators = collect_executed_operators(
        requests_to_log(REQUESTS.read(spark, awkward_dir))
    )
    shuffle_inputs = [
        operators[i + 1] for i, op in enumerate(operators) if op.startswith("Exchange")
    ]
    assert len(shuffle_inputs) == 2 and all("Aggregate" in op for op in shuffle_inputs)


def test_deal_admission_uses_no_python_udfs(spark, awkward_dir, stored_plans):
    plan_text = "".join(
        [
            *collect_executed_operators(deals.deal_admission(spark, awkward_dir)),
            *stored_plans,
        ]
    )
    assert "aggregate(" in plan_text and not re.search("Python|Pandas|Arrow", plan_text)


def test_deal_ids_are_aggregated_per_slice(spark, awkward_dir):
    operators = collect_executed_operators(
        audiences.segment_targeting_report(spark, awkward_dir)
    )
    collect_list_ops = [op for op in operators if "collect_list(rfp_id" in op]
    assert collect_list_ops and all(
        "slice#" in op.partition("functions=")[0] for op in collect_list_ops
    )


def test_inventory_cube_aggregates_before_expand(spark, awkward_dir):
    operators = collect_executed_operators(
        performance.inventory_cube(spark, awkward_dir)
    )
    expand_subtree = operators[[op.split()[0] for op in operators].index("Expand") :]
    assert any(op.startswith("HashAggregate") for op in expand_subtree)


def test_top_n_limits_are_applied_before_shuffle(spark, awkward_dir):
    per_unit_ops = collect_executed_operators(
        audiences.top_segments_per_unit(spark, awkward_dir)
    )
    assert any(re.match("WindowGroupLimit.*Partial", op) for op in per_unit_ops)
    overall_ops = collect_executed_operators(audiences.top_segments(spark, awkward_dir))
    assert any(op.startswith("TakeOrderedAndProject") for op in overall_ops)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_join_lookup_uses_skew_join_between_aggregations(spark, sql_settings):
    sql_settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).cast("string")
    )
    df = spark.range(90_000, numPartitions=8).withColumns(
        {"key": skewed_key, "v": F.xxhash64("id")}
    )
    key_counts_df = df.groupBy("key").count()
    operators = collect_executed_operators(
        join_lookup(df, key_counts_df, ["key"]).groupBy("key").max("v", "count")
    )
    assert any("Join(skew=true)" in op for op in operators)


def test_large_week_partition_is_written_in_bounded_slices(
    spark, tmp_path, monkeypatch, stored_plans
):
    monkeypatch.setattr("availcast.operators.skew._SLICE_ROWS", 400, raising=False)
    log_rows = [make_log_row(log_id) for log_id in [*range(3000), *range(0, 3000, 7)]]
    restatements = [
        make_restatement(1, 7),
        make_restatement(2, 8, is_void=True),
        make_restatement(3, 3000),
    ]
    input_dir = write_inputs(
        tmp_path / "in", inventory_log=log_rows, log_restatements=restatements
    )
    merged_df = log_restatement_upsert(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(
        collect_rows(merged_df),
        run_sql(REFERENCE_SQL["log_restatement_upsert"], input_dir),
    )
    files = (tmp_path / "out").glob("restated_log/base/data/**/*.parquet")
    row_counts = [pq.read_metadata(file).num_rows for file in files]
    assert sum(row_counts) == 3000 and max(row_counts) < 600
    (write_plan,) = [plan for plan in stored_plans if "logged_at" in plan]
    assert "Aggregate" not in write_plan[write_plan.index("Repartition") :]


def test_duplicate_rows_do_not_skew_range_partitions(spark, monkeypatch):
    repartitioned_dfs = []
    df_class = type(spark.range(0))

    def repartition_spy(df, *args, original=df_class.repartitionByRange):
        repartitioned_dfs.append(original(df, *args))
        return repartitioned_dfs[-1]

    monkeypatch.setattr("availcast.operators.skew._SLICE_ROWS", 400)
    monkeypatch.setattr(df_class, "repartitionByRange", repartition_spy)
    records = [(key, "a") for key in range(2000)] + [(5, "b"), (6, None), (None, "b")]
    df = spark.createDataFrame(
        records + [(5, "a"), (None, None)] * 1500, "key int, text string"
    )
    assert_same_rows(
        collect_rows(distinct_by_range(df, ["key"])), collect_rows(df.distinct())
    )
    slice_counts_df = (
        repartitioned_dfs[0]
        .select(F.spark_partition_id().alias("slice"))
        .groupBy("slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 600


def test_null_join_keys_do_not_match(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "id int, key string")
    lookup_df = spark.createDataFrame([("a", 10), (None, 20)], "key string, value int")
    assert collect_by_key(join_lookup(df, lookup_df, ["key"]), "id", "value") == {
        1: 10,
        2: None,
        3: None,
    }


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_split_skewed_group_and_match_window_sum(spark, by):
    rng = random.Random(2)
    records = [(rng.choice("aaaab"), i, rng.randrange(-9, 99)) for i in range(4000)]
    df = spark.createDataFrame(records, "key string, id long, amount long")
    order_by = [F.desc("amount"), "id"]
    slice_counts_df = assign_range_slices(df, [*by, *order_by]).groupBy("slice").count()
    assert slice_counts_df.agg(F.max("count")).first()[0] < 1000
    cumulative_window = Window.partitionBy(*by).orderBy(*order_by)
    expected_df = df.withColumn("total", F.sum("amount").over(cumulative_window))
    actual_df = running_totals(df, by, order_by, total=F.col("amount"))
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
