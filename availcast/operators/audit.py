"""Data quality checks for the log and deal inputs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.operators.deals import TARGET_COLUMNS
from availcast.sources.inputs import LOG_GRAIN, LOG_MEASURES


def audit_log(log: DataFrame, ad_units: DataFrame) -> DataFrame:
    """Return one row per data quality check, with the number of log rows that fail it."""
    failure_conditions = {
        "missing_label": ~measures.all_not_null(policy.CELL_KEYS),
        "missing_measure": ~measures.all_not_null(LOG_MEASURES),
        "unknown_device": ~F.col("device_type").isin(*policy.DEVICES),
        "over_served": F.col("impressions_served") > F.col("impressions_available"),
        "negative_revenue": F.col("revenue_inr") < 0,
    }
    unit_counts = (
        log.groupBy(*LOG_GRAIN)
        .agg(
            F.count("*").alias("rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
        )
        .groupBy("ad_unit")
        .agg(
            F.count("*").alias("grains"),
            *(F.sum(name).alias(name) for name in ["rows", *failure_conditions]),
        )
        .join(
            ad_units.select("ad_unit", F.lit(True).alias("listed")), "ad_unit", "left"
        )
    )
    row_count = measures.sum_or_zero("rows")
    failure_counts = {
        "repeated_id": row_count - log.agg(F.count_distinct("log_id")).scalar(),
        "repeated_grain": row_count - measures.sum_or_zero("grains"),
        "unlisted_unit": measures.sum_or_zero(
            F.when(F.col("listed").isNull(), F.col("rows"))
        ),
        **{name: measures.sum_or_zero(name) for name in failure_conditions},
    }
    return _count_failures(unit_counts, row_count, failure_counts)


def audit_deals(deals: DataFrame) -> DataFrame:
    """Return one row per data quality check, with the number of deals that fail it."""
    failure_conditions = {
        "missing_target": ~measures.all_not_null(TARGET_COLUMNS),
        "bad_flight": F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(True)),
        "missing_terms": ~measures.all_not_null(
            ["committed_impressions", "agreed_cpm_inr"]
        ),
    }
    failure_counts = {
        name: F.count_if(condition) for name, condition in failure_conditions.items()
    }
    return _count_failures(deals, F.count("*"), failure_counts)


def _count_failures(
    df: DataFrame, row_count: Column, failure_counts: Mapping[str, Column]
) -> DataFrame:
    counts = df.agg(
        row_count.alias("checked_rows"),
        *(count.alias(name) for name, count in failure_counts.items()),
    )
    results = counts.unpivot(
        "checked_rows", list(failure_counts), "check_name", "failed_rows"
    )
    return results.select("check_name", "checked_rows", "failed_rows")
