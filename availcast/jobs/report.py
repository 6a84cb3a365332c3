"""Build the pre-sales report: four tabs and their headline KPIs, as spreadsheet-ready CSV.

The ``is_safe``, ``band``, ``highlight`` and ``favourable`` columns replace conditional formatting.
Deals are listed as rows in separate datasets, so tab schemas do not depend on the number of deals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.functions import labels, measures
from availcast.functions.arithmetic import percent
from availcast.jobs import forecast
from availcast.jobs.prepare import read_inputs
from availcast.operators import audiences
from availcast.operators.booking import deal_charges
from availcast.operators.pricing import scenario_uplift
from availcast.operators.rollups import LogRollups, order_report
from availcast.operators.sell_through import sell_through_kpis
from availcast.operators.skew import join_lookup
from availcast.policy import CELL_KEYS, STANDARD_ASSUMPTIONS, Assumptions
from availcast.session import materialize, resolve_output_dir
from availcast.sources.datasets import Dataset, write_datasets
from availcast.sources.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, columns

FORECAST_TAB = Dataset(
    "report/forecast_tab", columns(**forecast.PLAN_COLUMNS, is_safe=BOOLEAN)
)
FORECAST_CHARGES = Dataset(
    "report/forecast_tab_charges",
    columns(week_start=DATE, rfp_id=TEXT, weekly_charge=LONG, total_committed=LONG),
)
SELL_THROUGH_TAB = Dataset(
    "report/sell_through_tab",
    columns(**forecast.HISTORY_COLUMNS, sell_through_pct=DOUBLE, band=TEXT),
)
SEGMENT_TAB = Dataset(
    "report/segment_tab",
    columns(
        segment_label=TEXT,
        device_label=TEXT,
        **forecast.SEGMENT_COLUMNS,
        estimated_revenue_inr=LONG,
        matched_deals=LONG,
        highlight=TEXT,
    ),
)
SEGMENT_DEALS = Dataset(
    "report/segment_tab_deals", columns(**forecast.CELL_COLUMNS, rfp_id=TEXT)
)
DEAL_MODEL_TAB = Dataset(
    "report/deal_model_tab",
    columns(**forecast.SCENARIO_COLUMNS, uplift_inr=LONG, favourable=BOOLEAN),
)
DEAL_ASSUMPTIONS = Dataset(
    "report/deal_model_assumptions",
    columns(**forecast.BENCHMARK_COLUMNS, total_committable=LONG),
)
HEADLINES = Dataset(
    "report/headlines",
    columns(
        avg_sell_through_pct=DOUBLE,
        peak_sell_through_pct=DOUBLE,
        lowest_sell_through_pct=DOUBLE,
        avg_cpm_inr=DOUBLE,
        floor_cpm_inr=DOUBLE,
        targeted_cells=LONG,
        total_committable=LONG,
        total_committed=LONG,
        net_buffer=LONG,
        overbooked_weeks=LONG,
    ),
)
OUTPUTS = (
    FORECAST_TAB,
    FORECAST_CHARGES,
    SELL_THROUGH_TAB,
    SEGMENT_TAB,
    SEGMENT_DEALS,
    DEAL_MODEL_TAB,
    DEAL_ASSUMPTIONS,
    HEADLINES,
)


def publish_report(deals: DataFrame, output_dir: str) -> None:
    """Rebuild and overwrite all report datasets from the deals and the forecast job's outputs."""
    spark = deals.sparkSession
    history_df, segments_df, plan_df, scenarios_df, summary_df = (
        dataset.read(spark, output_dir)
        for dataset in (
            forecast.HISTORY,
            forecast.SEGMENTS,
            forecast.PLAN,
            forecast.SCENARIOS,
            forecast.SUMMARY,
        )
    )
    deal_counts_df = materialize(audiences.count_deals(segments_df, deals))
    outputs = {
        FORECAST_TAB: plan_df.withColumn("is_safe", measures.status_is_safe("status")),
        FORECAST_CHARGES: deal_charges(plan_df, deals),
        SELL_THROUGH_TAB: history_df.withColumns(
            {
                "sell_through_pct": percent("served", "avail"),
                "band": measures.sell_through_band("served", "avail"),
            }
        ),
        SEGMENT_TAB: _build_segment_tab(deal_counts_df),
        SEGMENT_DEALS: audiences.deal_matches(segments_df, deals),
        DEAL_MODEL_TAB: scenario_uplift(scenarios_df),
        DEAL_ASSUMPTIONS: summary_df,
        HEADLINES: _build_headline_kpis(history_df, summary_df, deal_counts_df),
    }
    write_datasets(spark, outputs, output_dir)


def presales_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = STANDARD_ASSUMPTIONS,
) -> DataFrame:
    """Run the forecast and report jobs, and return the report's headline KPIs."""
    return HEADLINES.read(
        spark, _forecast_and_publish(spark, input_dir, output_dir, assumptions)
    )


def forecast_tab_charges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = STANDARD_ASSUMPTIONS,
) -> DataFrame:
    """Run the forecast and report jobs, and return the forecast tab's weekly charges per deal."""
    output_dir = _forecast_and_publish(spark, input_dir, output_dir, assumptions)
    return FORECAST_CHARGES.read(spark, output_dir)


def _forecast_and_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    assumptions: Assumptions,
) -> str:
    output_dir = resolve_output_dir(spark, output_dir)
    flagged_df, deals = read_inputs(spark, input_dir, assumptions)
    forecast.write_forecast(LogRollups(flagged_df), deals, output_dir, assumptions)
    publish_report(deals, output_dir)
    return output_dir


def _build_segment_tab(deal_counts_df: DataFrame) -> DataFrame:
    sorted_df = order_report(deal_counts_df, CELL_KEYS, highest="avg_cpm")
    return audiences.segment_highlight(
        audiences.segment_revenue_estimate(sorted_df)
    ).withColumns(
        {
            "segment_label": labels.display_name("user_segment"),
            "device_label": labels.capitalise("device_type"),
        }
    )


def _build_headline_kpis(
    history_df: DataFrame, summary_df: DataFrame, deal_counts_df: DataFrame
) -> DataFrame:
    return join_lookup(
        summary_df, sell_through_kpis(history_df).drop("weeks"), ()
    ).select(
        F.col("avg_pct").alias("avg_sell_through_pct"),
        F.col("peak_pct").alias("peak_sell_through_pct"),
        F.col("lowest_pct").alias("lowest_sell_through_pct"),
        F.col("avg_cpm").alias("avg_cpm_inr"),
        F.col("floor_cpm").alias("floor_cpm_inr"),
        deal_counts_df.agg(F.count_if(F.col("matched_deals") > 0))
        .scalar()
        .alias("targeted_cells"),
        "total_committable",
        "total_committed",
        F.col("total_net").alias("net_buffer"),
        F.col("risk_weeks").alias("overbooked_weeks"),
    )
