"""Network-level forecast of supply against booked deals, and of private versus auction revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.jobs.prepare import read_inputs
from availcast.models.holt_winters import forecast_series
from availcast.models.series import weekly_series
from availcast.operators import booking, pricing, rollups
from availcast.operators.skew import join_lookup
from availcast.operators.traffic import flag_ivt, valid_traffic
from availcast.policy import CELL_KEYS, STANDARD_ASSUMPTIONS, Assumptions
from availcast.session import materialize, resolve_output_dir
from availcast.sources.datasets import Dataset, write_datasets
from availcast.sources.inputs import DEALS, LOG
from availcast.sources.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    LONG,
    MONEY_TOTAL,
    TEXT,
    columns,
    empty_table,
)

CELL_COLUMNS = dict.fromkeys(CELL_KEYS, TEXT)
HISTORY_COLUMNS = {
    "week_start": DATE,
    "avail": LONG,
    "served": LONG,
    "revenue": MONEY_TOTAL,
    "avg_cpm": DOUBLE,
    "sell_through": DOUBLE,
}
SEGMENT_COLUMNS = {
    **CELL_COLUMNS,
    "total_avail": LONG,
    "avg_str_pct": DOUBLE,
    "avg_cpm": DOUBLE,
}
PLAN_COLUMNS = {
    "week_start": DATE,
    **dict.fromkeys(booking.PLAN_VOLUMES, LONG),
    "overbooking_risk": BOOLEAN,
    "status": TEXT,
}
SCENARIO_COLUMNS = {
    "scenario": TEXT,
    "fill_rate": DOUBLE,
    "campaign_impressions": LONG,
    "pmp_cpm_floor_inr": DOUBLE,
    "open_auction_revenue_inr": LONG,
    "pmp_revenue_inr": LONG,
    "revenue_uplift_pct": DOUBLE,
}
BENCHMARK_COLUMNS = {
    "weeks": LONG,
    "avg_cpm": DOUBLE,
    "avg_sell_through": DOUBLE,
    "floor_cpm": DOUBLE,
}

HISTORY = Dataset("forecast/weekly_history", columns(**HISTORY_COLUMNS))
SEGMENTS = Dataset(
    "forecast/segment_analysis", columns(**SEGMENT_COLUMNS, unrounded_cpm=DOUBLE)
)
PLAN = Dataset("forecast/forecast_results", columns(**PLAN_COLUMNS))
SCENARIOS = Dataset("forecast/pmp_model", columns(**SCENARIO_COLUMNS))
COMMITMENTS = Dataset(
    "forecast/deal_commitments",
    columns(week_start=DATE, rfp_id=TEXT, weekly_committed=DOUBLE),
)
SUMMARY = Dataset(
    "forecast/campaign_summary",
    columns(
        **BENCHMARK_COLUMNS,
        total_committable=LONG,
        total_committed=LONG,
        total_net=LONG,
        risk_weeks=LONG,
    ),
)
OUTPUTS = (HISTORY, SEGMENTS, PLAN, SCENARIOS, COMMITMENTS, SUMMARY)


def write_forecast(
    log_rollups: rollups.LogRollups,
    deals: DataFrame,
    output_dir: str,
    assumptions: Assumptions,
) -> None:
    """Overwrite all forecast outputs using a single log scan and a single model fit.

    With fewer than two seasons of history, the plan and scenarios are empty and totals are null.
    """
    history = log_rollups.history()
    segments = log_rollups.segments()
    plan = materialize(_build_network_plan(history, deals, assumptions))
    summary = _build_campaign_summary(history, plan, assumptions)
    outputs = {
        HISTORY: history.orderBy("week_start"),
        SEGMENTS: rollups.order_report(segments, CELL_KEYS, highest="avg_cpm"),
        PLAN: booking.truncate_plan(plan),
        SCENARIOS: _build_scenarios(summary, assumptions),
        COMMITMENTS: booking.deal_commitments(plan, deals),
        SUMMARY: summary,
    }
    write_datasets(deals.sparkSession, outputs, output_dir)


def presales_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = STANDARD_ASSUMPTIONS,
) -> DataFrame:
    """Run the forecast job and return its weekly plan: supply, commitments, net and status."""
    output_dir = resolve_output_dir(spark, output_dir)
    flagged_log, deals = read_inputs(spark, input_dir, assumptions)
    write_forecast(rollups.LogRollups(flagged_log), deals, output_dir, assumptions)
    return PLAN.read(spark, output_dir)


def pmp_revenue_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = STANDARD_ASSUMPTIONS,
) -> DataFrame:
    """Write projected PMP and open-auction revenue for the committable supply, per fill rate."""
    flagged_log = flag_ivt(
        LOG.read(spark, input_dir), assumptions.max_ctr, assumptions.max_velocity
    )
    history = materialize(rollups.weekly_history(valid_traffic(flagged_log)))
    unbooked_plan = _build_network_plan(
        history, empty_table(spark, DEALS.schema), assumptions
    )
    scenarios = _build_scenarios(
        _build_campaign_summary(history, unbooked_plan, assumptions), assumptions
    )
    return SCENARIOS.store(scenarios, resolve_output_dir(spark, output_dir))


def segment_analysis(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each audience's supply, mean reported sell-through and mean CPM, by descending CPM."""
    segments = rollups.segment_analysis(valid_traffic(LOG.read(spark, input_dir)))
    sorted_segments = rollups.order_report(segments, CELL_KEYS, highest="avg_cpm")
    stored_segments = SEGMENTS.store(
        sorted_segments, resolve_output_dir(spark, output_dir)
    )
    return rollups.order_report(
        stored_segments.drop("unrounded_cpm"), CELL_KEYS, highest="avg_cpm"
    )


def _build_network_plan(
    history: DataFrame, deals: DataFrame, assumptions: Assumptions
) -> DataFrame:
    forecast = forecast_series(
        weekly_series(history),
        weights=assumptions.smoothing,
        horizon=assumptions.horizon_weeks,
        campaign=assumptions.campaign,
    )
    return booking.inventory_plan(
        forecast, deals, (), assumptions.uplift, assumptions.buffer
    )


def _build_campaign_summary(
    history: DataFrame, plan: DataFrame, assumptions: Assumptions
) -> DataFrame:
    benchmarks = pricing.pricing_benchmarks(
        history, quantile=assumptions.floor_quantile
    )
    return join_lookup(booking.campaign_totals(plan), benchmarks, ())


def _build_scenarios(summary: DataFrame, assumptions: Assumptions) -> DataFrame:
    campaign = summary.filter(F.col("total_committable").isNotNull())
    campaign = campaign.withColumnRenamed("total_committable", "campaign_impressions")
    return pricing.deal_scenarios(campaign, scenarios=assumptions.scenarios)
