"""Audience queries: pricing, unique visitor reach and deal targeting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from availcast.operators import audiences, reach
from availcast.operators.rollups import segment_analysis
from availcast.plans.common import history, load_weekly_supply, load_valid_log
from availcast.policy import CELL_KEYS
from availcast.sources.inputs import DEALS, REQUESTS


def segment_targeting_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each audience's estimated revenue, matching deals and highlight category."""
    segments = audiences.segment_revenue_estimate(
        _load_segment_analysis(spark, input_dir)
    )
    matched = audiences.match_deals(segments, DEALS.read(spark, input_dir))
    return audiences.segment_highlight(matched).drop("matched_deals")


def top_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten audiences by mean CPM."""
    return audiences.top_segments(_load_segment_analysis(spark, input_dir))


def top_segments_per_unit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each placement's top ten audiences by mean CPM, for media planning."""
    segments = _load_segment_analysis(spark, input_dir, ["ad_unit"]).drop("avg_str_pct")
    return audiences.top_segments(segments, by=["ad_unit"])


def cpm_heatmap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot mean CPM to one row per segment and one column per device."""
    return audiences.cpm_heatmap(_load_segment_analysis(spark, input_dir))


def report_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each audience's weekly metrics as display labels."""
    return audiences.history_labels(history(spark, input_dir, CELL_KEYS))


def rfp_targeting_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each deal's targeting against valid traffic; report audience size or failure reason."""
    cell_supply = load_weekly_supply(spark, input_dir, CELL_KEYS)
    return audiences.validate_targeting(DEALS.read(spark, input_dir), cell_supply)


def monthly_unique_visitors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate monthly unique visitors per segment and for the whole network."""
    return reach.monthly_unique_visitors(REQUESTS.read(spark, input_dir))


def deal_reach_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the unique visitors in each deal's target audience during its flight."""
    return reach.deal_reach(
        REQUESTS.read(spark, input_dir), DEALS.read(spark, input_dir)
    )


def audience_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the visitor overlap per segment pair, to avoid selling the same visitors twice."""
    return reach.segment_overlap(REQUESTS.read(spark, input_dir))


def _load_segment_analysis(
    spark: SparkSession, input_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    return segment_analysis(load_valid_log(spark, input_dir), by).drop("unrounded_cpm")
