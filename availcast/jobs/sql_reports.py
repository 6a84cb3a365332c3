"""Run a SQL report script against the log and deal tables."""

from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.jobs.prepare import DEAL_TABLE, LOG_TABLE, read_inputs
from availcast.policy import (
    FESTIVAL_CAMPAIGN,
    STANDARD_ASSUMPTIONS,
    Assumptions,
    Campaign,
)
from availcast.session import resolve_output_dir
from availcast.sources.datasets import Dataset, write_datasets
from availcast.sources.filesystem import StoragePath
from availcast.sources.sql_scripts import run_sql_script

# Candidate impression columns; the first one present in a report is summed as its control total.
_IMPRESSION_COLUMNS = (
    "total_available",
    "segment_inventory",
    "weekly_available",
    "impressions_affected",
)


def standard_reports() -> str:
    """Return the SQL script for the six standard reports."""
    return (resources.files(__package__) / "standard_reports.sql").read_text(
        encoding="utf-8"
    )


def write_sql_reports(
    spark: SparkSession,
    script: str,
    output_dir: str,
    campaign: Campaign = FESTIVAL_CAMPAIGN,
) -> dict[str, DataFrame]:
    """Run a script on the prepared tables, write the results under ``sql/`` and return them."""
    tables = {
        table.name: table.read(spark, output_dir) for table in (LOG_TABLE, DEAL_TABLE)
    }
    sql_params = {"campaign_start": campaign.start, "campaign_end": campaign.end}
    outputs = {
        Dataset(f"sql/{name}", result_df.schema, "parquet"): result_df
        for name, result_df in run_sql_script(
            spark, script, sql_params, **tables
        ).items()
    }
    if not outputs:
        raise ValueError("The script has no statement that returns a result")
    write_datasets(spark, outputs, output_dir)
    return {dataset.name: dataset.read(spark, output_dir) for dataset in outputs}


def sql_report_pack(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = STANDARD_ASSUMPTIONS,
    script_path: str | None = None,
) -> DataFrame:
    """Write the tables, run the standard or a custom script, and return control totals."""
    output_dir = resolve_output_dir(spark, output_dir)
    script = (
        StoragePath(spark, script_path).read_text()
        if script_path
        else standard_reports()
    )
    flagged_df, deals = read_inputs(spark, input_dir, assumptions)
    write_datasets(spark, {LOG_TABLE: flagged_df, DEAL_TABLE: deals}, output_dir)
    campaign = assumptions.campaign or FESTIVAL_CAMPAIGN
    reports = write_sql_reports(spark, script, output_dir, campaign)
    return reduce(
        DataFrame.unionByName,
        (_compute_control_totals(*report) for report in reports.items()),
    )


def _compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    impression_sums = (
        F.sum(column) for column in _IMPRESSION_COLUMNS if column in report.columns
    )
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        next(impression_sums, F.lit(None)).cast("long").alias("impressions"),
    )
