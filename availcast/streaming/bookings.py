"""Streaming jobs that maintain booked demand and its booking status against logged supply."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.functions import measures
from availcast.jobs.merges import (
    open_deal_book,
    get_pending_deal_changes,
    insert_new_bookings,
)
from availcast.operators import deals
from availcast.operators.booking import with_booking_status
from availcast.operators.rollups import weekly_supply
from availcast.operators.traffic import valid_traffic
from availcast.policy import CELL_KEYS
from availcast.session import materialize, materialize_as_table, resolve_output_dir
from availcast.sources.inputs import DEAL_CHANGES, DEALS, LOG
from availcast.sources.schemas import DATE, LONG, TEXT, columns
from availcast.sources.versioned import VersionedTable
from availcast.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_STATUS_SCHEMA = columns(
    week_start=DATE,
    user_segment=TEXT,
    device_type=TEXT,
    active_deals=LONG,
    weekly_available=LONG,
    weekly_committed=LONG,
    net_available=LONG,
    booking_status=TEXT,
)
_DEMAND_SCHEMA = columns(
    target_segment=TEXT,
    target_device=TEXT,
    week_start=DATE,
    active_deals=LONG,
    committed_impressions=LONG,
)
_DEMAND_KEY = (*deals.TARGET_COLUMNS, "week_start")


def stream_overbooking_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the booking status of each audience and week with active deals.

    Deals are read once, when the stream starts.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/overbooking_monitor"
    status_table = VersionedTable(
        spark, f"{job_dir}/statuses", _STATUS_SCHEMA, "week_start"
    )
    metrics = {
        "active_deals": F.lit(1),
        "weekly_committed": deals.whole_weekly_demand(),
    }
    demand_df = materialize(
        deals.demand_deltas(DEALS.read(spark, input_dir), CELL_KEYS, **metrics)
    )

    def upsert_statuses(batch_df: DataFrame, _: int) -> None:
        supply_df = batch_df.withColumnRenamed("avail", "weekly_available")
        booked_df = deals.with_demand(supply_df, demand_df, CELL_KEYS).filter(
            F.col("active_deals") > 0
        )
        status_table.upsert(with_booking_status(booked_df), ["week_start", *CELL_KEYS])

    valid_df = valid_traffic(LOG.stream(spark, input_dir, pace.files_per_batch))
    run_stream(
        weekly_supply(valid_df.dropna(subset=CELL_KEYS), CELL_KEYS),
        upsert_statuses,
        job_dir,
        pace,
    )
    return status_table.read()


def stream_deal_book(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain demand per audience and week as deals are booked, amended and cancelled.

    Each change retracts the previous version's weekly demand and adds the new version's. Both are
    appended as signed deltas, so a batch rewrites neither the demand table nor the deal book.
    Demand is committed before the book, so a batch replayed after a failure still finds the
    versions it replaces.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/deal_demand"
    deal_book = open_deal_book(spark, f"{job_dir}/book")
    demand_table = VersionedTable(
        spark, f"{job_dir}/demand", _DEMAND_SCHEMA, F.lit("all"), _sum_demand
    )
    if not demand_table.version:
        insert_new_bookings(deal_book, input_dir)
        demand_table.replace(_sum_demand(_weekly_demand_deltas(deal_book.read(), 1)))

    def apply_deal_changes(batch_df: DataFrame, batch_id: int) -> None:
        pending_df = materialize_as_table(get_pending_deal_changes(deal_book, batch_df))
        if demand_table.progress("batch") != batch_id:
            retractions_df = _weekly_demand_deltas(pending_df.select("previous.*"), -1)
            deltas_df = _sum_demand(
                _weekly_demand_deltas(pending_df, 1).unionByName(retractions_df)
            )
            demand_table.append(deltas_df, {"batch": batch_id})
        deal_book.apply(pending_df)

    run_stream(
        DEAL_CHANGES.stream(spark, input_dir, pace.files_per_batch),
        apply_deal_changes,
        job_dir,
        pace,
    )
    weekly_committed = deals.weekly_need().alias("weekly_committed")
    return _sum_demand(demand_table.read()).select(
        *_DEMAND_KEY, "active_deals", weekly_committed
    )


def _weekly_demand_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    """Return a signed demand delta for each active week of each non-cancelled deal version."""
    active_df = versions_df.filter(~F.col("is_removed")).dropna(
        subset=deals.TARGET_COLUMNS
    )
    return deals.active_weeks(active_df).select(
        *_DEMAND_KEY,
        F.lit(sign).alias("active_deals"),
        (F.col("committed_impressions") * sign).alias("committed_impressions"),
    )


def _sum_demand(claims: DataFrame) -> DataFrame:
    """Sum signed demand deltas per audience and week, dropping groups that net to zero."""
    metric_cols = ("active_deals", "committed_impressions")
    totals_df = claims.groupBy(*_DEMAND_KEY).agg(
        *(measures.sum_or_zero(name).alias(name) for name in metric_cols)
    )
    return totals_df.filter(
        (F.col("active_deals") != 0) | (F.col("committed_impressions") != 0)
    )
