"""Invalid traffic (IVT) reports, input data quality checks and valid log extracts."""

from pyspark.sql import DataFrame, SparkSession

from availcast.functions.arithmetic import scale_units
from availcast.operators import audit, sampling, traffic
from availcast.operators.sell_through import with_sell_through
from availcast.plans.common import load_flagged_log, load_valid_log
from availcast.policy import FESTIVAL_CAMPAIGN, Campaign
from availcast.sources.inputs import AD_UNITS, DEALS, LOG, LOG_GRAIN


def flag_ivt(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each log row's IVT flag and which of the three rules it matched."""
    rule_cols = (rule.alias(name) for name, rule in traffic.ivt_rules().items())
    return load_flagged_log(spark, input_dir).select(
        "log_id", *rule_cols, "is_ivt_flag"
    )


def ivt_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare row count, impressions, revenue and CTR between invalid and valid traffic."""
    return traffic.ivt_impact(load_flagged_log(spark, input_dir))


def ivt_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count and percentage of valid and flagged rows."""
    return traffic.ivt_share(
        traffic.ivt_rate(load_flagged_log(spark, input_dir), by=())
    )


def ivt_rate_by_unit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the percentage of invalid rows per ad unit."""
    return traffic.ivt_rate(load_flagged_log(spark, input_dir))


def ivt_rule_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate traffic by week and combination of matched IVT rules."""
    return traffic.ivt_rule_breakdown(LOG.read(spark, input_dir))


def ivt_unit_exclusion(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return sellable supply per audience cell, excluding ad units with over 4% IVT."""
    return traffic.sellable_supply(load_flagged_log(spark, input_dir))


def valid_campaign_traffic(
    spark: SparkSession, input_dir: str, campaign: Campaign = FESTIVAL_CAMPAIGN
) -> DataFrame:
    """Return the valid rows in the campaign window with their sell-through."""
    campaign_df = traffic.campaign_window(
        load_valid_log(spark, input_dir), campaign.start, campaign.end
    )
    impressions_df = campaign_df.select(
        "log_id", *LOG_GRAIN, "impressions_available", "impressions_served"
    )
    return with_sell_through(impressions_df)


def valid_row_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a deterministic sample of 400 distinct valid rows for the price scatter plot."""
    valid_df = load_valid_log(spark, input_dir).select(
        "log_id",
        "device_type",
        "cpm_inr",
        scale_units("sell_through_rate", "percent").alias("sell_through_pct"),
    )
    return sampling.sample_distinct_rows(valid_df)


def input_quality_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the input schemas, then count failed rows for each of eleven quality checks."""
    log_df, deals_df, ad_units_df = (
        table.read(spark, input_dir) for table in (LOG, DEALS, AD_UNITS)
    )
    return audit.audit_log(log_df, ad_units_df).unionByName(audit.audit_deals(deals_df))
