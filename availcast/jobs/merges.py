"""Incremental merge jobs for log restatements, deal changes and late-arriving log rows.

Each job creates its table on the first run and then processes only new input files. Every step is
atomic and idempotent.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.operators import rollups
from availcast.operators.changes import (
    CHANGE_TRACKING_SCHEMA,
    init_change_tracking,
    current_records,
)
from availcast.operators.traffic import flag_ivt, valid_traffic
from availcast.session import resolve_output_dir
from availcast.sources.arrivals import read_incremental_batch
from availcast.sources.inputs import (
    DEAL_CHANGES,
    DEAL_RECORD,
    DEALS,
    LOG,
    LOG_RECORD,
    RESTATEMENTS,
)
from availcast.sources.revised import ChangeTrackedTable
from availcast.sources.schemas import DATE, INSTANT, INT, TEXT, columns
from availcast.sources.versioned import VersionedTable

# The initial load of the history table covers rows logged before this timestamp.
FIRST_LOAD_END = datetime(2024, 11, 1, tzinfo=UTC)

_HISTORY_KEY = ("ad_unit", "week_start")


def restated_log(spark: SparkSession, output_dir: str) -> ChangeTrackedTable:
    """Open the change-tracked table of log rows and their restatements, keyed by log ID."""
    schema = columns(**LOG_RECORD, is_ivt_flag=INT, **CHANGE_TRACKING_SCHEMA)
    return ChangeTrackedTable(
        spark, f"{output_dir}/restated_log", schema, "log_id", "week_start"
    )


def log_restatement_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert new log rows and ad server restatements into the log table, recomputing IVT flags."""
    table = restated_log(spark, resolve_output_dir(spark, output_dir))
    if batch := read_incremental_batch(LOG, input_dir, table.base):
        table.add_originals(
            init_change_tracking(flag_ivt(batch.rows), "logged_at"), batch.progress
        )
    restatements_df = RESTATEMENTS.read(spark, input_dir).withColumnsRenamed(
        {
            "restated_at": "changed_at",
            "restatement_id": "change_id",
            "is_void": "is_removed",
        }
    )
    table.apply(table.pending(flag_ivt(restatements_df)))
    if compact:
        table.compact()
    merged_df = current_records(table.read(), untouched="logged", replaced="restated")
    return merged_df.select(*LOG_RECORD, "is_ivt_flag", "origin")


def open_deal_book(spark: SparkSession, path: str) -> ChangeTrackedTable:
    """Open the change-tracked deals table, partitioned by flight start month."""
    schema = columns(**DEAL_RECORD, **CHANGE_TRACKING_SCHEMA)
    return ChangeTrackedTable(
        spark, path, schema, "rfp_id", F.trunc("start_date", "month")
    )


def insert_new_bookings(deal_book: ChangeTrackedTable, input_dir: str) -> None:
    """Insert booked deals that are not yet in the deal book."""
    if batch := read_incremental_batch(DEALS, input_dir, deal_book.base):
        deal_book.add_originals(
            init_change_tracking(batch.rows, "booked_at"), batch.progress
        )


def get_pending_deal_changes(
    deal_book: ChangeTrackedTable, changes_df: DataFrame
) -> DataFrame:
    """Return the unapplied changes, each with the full deal record it replaces."""
    return deal_book.pending(changes_df.withColumnRenamed("is_cancel", "is_removed"))


def rfp_change_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Merge amendments, new bookings and cancellations into the stored deals and return them."""
    deal_book = open_deal_book(
        spark, f"{resolve_output_dir(spark, output_dir)}/deal_book"
    )
    insert_new_bookings(deal_book, input_dir)
    deal_book.apply(
        get_pending_deal_changes(deal_book, DEAL_CHANGES.read(spark, input_dir))
    )
    if compact:
        deal_book.compact()
    merged_df = current_records(
        deal_book.read(), untouched="booked", replaced="amended"
    )
    return merged_df.select(
        *DEAL_RECORD, "origin", F.col("changed_at").alias("updated_at")
    )


def open_history_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Open the table of totals and min/max ``logged_at`` per ad unit and week."""
    schema = columns(
        ad_unit=TEXT,
        week_start=DATE,
        **rollups.ADDITIVE_SUMS,
        first_logged_at=INSTANT,
        last_logged_at=INSTANT,
    )
    return VersionedTable(spark, f"{output_dir}/unit_history", schema, "week_start")


def weekly_history_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_load_end: datetime = FIRST_LOAD_END,
) -> DataFrame:
    """Incrementally refresh the weekly history per ad unit, including late-arriving rows.

    Totals from new log files are merged into the affected weeks. If a processed file has been
    modified or deleted, the history is fully rebuilt. A week's ``refresh_state`` is ``kept``,
    ``revised`` or ``added``, relative to the initial load.
    """
    table = open_history_table(spark, resolve_output_dir(spark, output_dir))
    if batch := read_incremental_batch(LOG, input_dir, table):
        increment_df = valid_traffic(batch.rows)
        if not batch.is_whole_table:
            table.merge(
                _aggregate_weekly(increment_df), _merge_weekly_totals, batch.progress
            )
        elif table.progress(LOG.name):
            table.replace(_aggregate_weekly(increment_df), batch.progress)
        else:
            in_first_load = F.col("logged_at") < first_load_end
            table.replace(_aggregate_weekly(increment_df.filter(in_first_load)))
            table.merge(
                _aggregate_weekly(increment_df.filter(~in_first_load)),
                _merge_weekly_totals,
                batch.progress,
            )
    refresh_state = (
        F.when(F.col("last_logged_at") < first_load_end, "kept")
        .when(F.col("first_logged_at") < first_load_end, "revised")
        .otherwise("added")
    )
    metrics = rollups.history_metrics()
    return table.read().select(
        *_HISTORY_KEY, *metrics, refresh_state.alias("refresh_state")
    )


def _aggregate_weekly(valid: DataFrame) -> DataFrame:
    agg_exprs = (*rollups.additive_sums(), *_logged_at_bounds("logged_at", "logged_at"))
    return valid.groupBy(*_HISTORY_KEY).agg(*agg_exprs)


def _merge_weekly_totals(stored: DataFrame, increment: DataFrame) -> DataFrame:
    agg_exprs = (
        *rollups.merged_sums(),
        *_logged_at_bounds("first_logged_at", "last_logged_at"),
    )
    return stored.unionByName(increment).groupBy(*_HISTORY_KEY).agg(*agg_exprs)


def _logged_at_bounds(min_col: str, max_col: str) -> list[Column]:
    return [
        F.min(min_col).alias("first_logged_at"),
        F.max(max_col).alias("last_logged_at"),
    ]
