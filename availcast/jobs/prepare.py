"""Preparation job: flag invalid traffic and write the log and deals for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.operators.traffic import flag_ivt, log_summary
from availcast.policy import STANDARD_ASSUMPTIONS, Assumptions
from availcast.session import resolve_output_dir
from availcast.sources.datasets import Dataset, write_datasets
from availcast.sources.inputs import DEALS, LOG, LOG_RECORD
from availcast.sources.schemas import INSTANT, INT, columns

FLAGGED_LOG_SCHEMA = columns(**LOG_RECORD, logged_at=INSTANT, is_ivt_flag=INT)

LOG_TABLE = Dataset(
    "prepare/tables/inventory_log", FLAGGED_LOG_SCHEMA, "parquet", ("week_start",)
)
DEAL_TABLE = Dataset("prepare/tables/rfp_commitments", DEALS.schema, "parquet")
LOG_CSV = Dataset("prepare/csv/inventory_log", FLAGGED_LOG_SCHEMA)
DEAL_CSV = Dataset("prepare/csv/rfp_commitments", DEALS.schema)
OUTPUTS = (LOG_TABLE, DEAL_TABLE, LOG_CSV, DEAL_CSV)


def read_inputs(
    spark: SparkSession, input_dir: str, assumptions: Assumptions
) -> tuple[DataFrame, DataFrame]:
    """Read the log and deals from the input directory, flagging invalid traffic in the log."""
    flagged_df = flag_ivt(
        LOG.read(spark, input_dir), assumptions.max_ctr, assumptions.max_velocity
    )
    return flagged_df, DEALS.read(spark, input_dir)


def write_store(flagged_df: DataFrame, deals: DataFrame, output_dir: str) -> None:
    """Overwrite the log and deal tables and their CSV copies."""
    outputs = {
        LOG_TABLE: flagged_df,
        DEAL_TABLE: deals,
        LOG_CSV: flagged_df,
        DEAL_CSV: deals,
    }
    write_datasets(flagged_df.sparkSession, outputs, output_dir)


def prepare_inventory_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    assumptions: Assumptions = STANDARD_ASSUMPTIONS,
) -> DataFrame:
    """Write the flagged log and deals as Parquet and CSV, and return a summary of the output."""
    output_dir = resolve_output_dir(spark, output_dir)
    write_store(*read_inputs(spark, input_dir, assumptions), output_dir)
    deal_count = DEAL_TABLE.read(spark, output_dir).agg(F.count("*")).scalar()
    return log_summary(LOG_TABLE.read(spark, output_dir)).withColumn(
        "deal_rows", deal_count
    )


def deals_csv_exchange(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deals as CSV and read them back. The round trip is lossless."""
    return DEAL_CSV.store(
        DEALS.read(spark, input_dir), resolve_output_dir(spark, output_dir)
    )
