"""Ingest CSV exports and ad request traces into the inventory log schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.operators.requests import requests_to_log
from availcast.session import materialize_as_table, resolve_output_dir, run_concurrently
from availcast.sources.inputs import EXPORT_LINES, LOG_RECORD, REQUESTS
from availcast.sources.log_export import parse_export_lines
from availcast.sources.schemas import LONG, TEXT, columns
from availcast.sources.versioned import VersionedTable

_LINE = ("file_name", "line_id")


def open_export_tables(
    spark: SparkSession, output_dir: str
) -> tuple[VersionedTable, VersionedTable]:
    """Return the table of parsed CSV records and the quarantine table for rejected lines."""
    source_fields = {"file_name": TEXT, "line_id": LONG, "status": TEXT}
    exports_dir = f"{output_dir}/exports"
    return (
        VersionedTable(
            spark,
            f"{exports_dir}/records",
            columns(**source_fields, **LOG_RECORD),
            "week_start",
        ),
        VersionedTable(
            spark,
            f"{exports_dir}/quarantine",
            columns(**source_fields, line_text=TEXT),
            "status",
        ),
    )


def log_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV log lines, quarantine invalid ones, and return all stored lines with a status.

    Lines are keyed by file name and line ID, so a file can be delivered in parts or redelivered.
    """
    records_table, quarantine_table = open_export_tables(
        spark, resolve_output_dir(spark, output_dir)
    )
    parsed_df = materialize_as_table(
        parse_export_lines(EXPORT_LINES.read(spark, input_dir).distinct())
    )
    is_valid = F.col("status") == "ok"
    run_concurrently(
        spark,
        partial(records_table.append_new, parsed_df.filter(is_valid), _LINE),
        partial(quarantine_table.append_new, parsed_df.filter(~is_valid), _LINE),
    )
    stored_df = records_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return stored_df.select("line_id", "status", *LOG_RECORD)


def requests_to_inventory_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate requests into flagged weekly log rows, overwriting only the affected partitions."""
    log_df = requests_to_log(REQUESTS.read(spark, input_dir))
    path = f"{resolve_output_dir(spark, output_dir)}/traced_log"
    table = VersionedTable(spark, path, log_df.schema, "week_start")
    table.replace_partitions(log_df)
    return table.read()
