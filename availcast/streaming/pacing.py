"""Streaming job that maintains measured delivery and pacing for each deal."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.functions.dates import add_weeks, utc_date, week_of
from availcast.operators.changes import get_latest_versions
from availcast.operators.deliveries import (
    LOG_FLAG_COLUMNS,
    deal_pacing,
    delivered_totals,
)
from availcast.operators.skew import join_lookup
from availcast.operators.traffic import flag_ivt, valid_traffic
from availcast.session import materialize_as_table, resolve_output_dir, run_concurrently
from availcast.sources.filesystem import StoragePath
from availcast.sources.inputs import DEALS, DELIVERIES, LOG
from availcast.sources.schemas import DATE, INT, LONG, TEXT, columns
from availcast.sources.versioned import VersionedTable
from availcast.streaming.runner import AVAILABLE_NOW, Pace, run_stream

_VERDICTS = columns(log_id=LONG, week_start=DATE, is_ivt_flag=INT)
_PACING = columns(
    rfp_id=TEXT,
    valid_impressions=LONG,
    invalid_impressions=LONG,
    pending_impressions=LONG,
    due_impressions=LONG,
    pace_status=TEXT,
    revision=INT,
)


def stream_deal_pacing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each deal's delivery and pacing as reports and log rows arrive, in any order.

    A delivery stays pending until its log row arrives, however late. A stream-stream join would
    need unbounded state, so both sides are stored in narrow tables instead, and each batch
    recomputes only the affected deals. All deals are recomputed when a new week makes more
    impressions due. Deals are read once, when the stream starts.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/deal_pacing"
    ivt_flags_df = flag_ivt(LOG.stream(spark, input_dir, pace.files_per_batch)).select(
        *LOG_FLAG_COLUMNS
    )
    deliveries_df = DELIVERIES.stream(spark, input_dir, pace.files_per_batch)
    combined_df = deliveries_df.unionByName(ivt_flags_df, allowMissingColumns=True)
    tables = _PacingTables(spark, input_dir, folder)
    run_stream(combined_df, tables.take_in, folder, pace)
    # The deals may have changed even if no batch was processed.
    tables.recount_if_outdated(tables.next_week())
    return _newest(tables.pacing.read()).drop("revision")


class _PacingTables:
    """Tables backing the pacing stream. Steps are idempotent, so a failed batch can be replayed."""

    def __init__(self, spark: SparkSession, input_dir: str, folder: str) -> None:
        self.spark = spark
        self.deals = DEALS.read(spark, input_dir)
        self.deals_version = StoragePath(spark, DEALS.path(input_dir)).fingerprint()
        report_week = week_of(utc_date("reported_at"))
        self.deliveries = VersionedTable(
            spark, f"{folder}/deliveries", DELIVERIES.schema, report_week
        )
        self.verdicts = VersionedTable(
            spark, f"{folder}/log_rows", _VERDICTS, "week_start"
        )
        self.pacing = VersionedTable(
            spark, f"{folder}/pacing", _PACING, F.lit("all"), _newest
        )

    def take_in(self, batch: DataFrame, _: int) -> None:
        batch = materialize_as_table(batch.distinct())
        is_delivery = F.col("delivery_id").isNotNull()
        deliveries_df = batch.filter(is_delivery)
        ivt_flags_df = batch.filter(~is_delivery)
        *_, (batch_next_week,) = run_concurrently(
            self.spark,
            partial(self.deliveries.append_new, deliveries_df, ["delivery_id"]),
            partial(self.verdicts.append_new, ivt_flags_df, ["log_id"]),
            valid_traffic(ivt_flags_df).agg(add_weeks(F.max("week_start"), 1)).first,
        )
        next_week = max(filter(None, [self.next_week(), batch_next_week]), default=None)
        if not self.recount_if_outdated(next_week):
            matched_df = self.deliveries.read().join(
                ivt_flags_df, "log_id", "left_semi"
            )
            affected_ids_df = (
                deliveries_df.select("rfp_id")
                .union(matched_df.select("rfp_id"))
                .distinct()
            )
            self._recount(materialize_as_table(affected_ids_df), next_week)

    def next_week(self) -> date | None:
        """Return the Monday after the latest valid week reflected in the pacing table."""
        iso_date = self.pacing.progress("next_week")
        return date.fromisoformat(iso_date) if iso_date else None

    def recount_if_outdated(self, next_week: date | None) -> bool:
        expected_progress = {
            "next_week": str(next_week or ""),
            "deals": self.deals_version,
        }
        if all(
            self.pacing.progress(name) == value
            for name, value in expected_progress.items()
        ):
            return False
        pacing_df = self._paced(
            self.deals, self.deliveries.read(), self.verdicts.read(), next_week
        )
        self.pacing.replace(pacing_df, expected_progress)
        return True

    def _recount(self, affected_ids_df: DataFrame, next_week: date | None) -> None:
        deliveries_df = materialize_as_table(
            self.deliveries.read().join(affected_ids_df, "rfp_id", "left_semi")
        )
        ivt_flags_df = self.verdicts.read().join(deliveries_df, "log_id", "left_semi")
        deals = self.deals.join(affected_ids_df, "rfp_id", "left_semi")
        self.pacing.append(self._paced(deals, deliveries_df, ivt_flags_df, next_week))

    def _paced(
        self,
        deals: DataFrame,
        deliveries_df: DataFrame,
        ivt_flags_df: DataFrame,
        next_week: date | None,
    ) -> DataFrame:
        totals_df = delivered_totals(
            deals, join_lookup(deliveries_df, ivt_flags_df, ["log_id"])
        )
        pacing_df = deal_pacing(totals_df, F.lit(next_week).cast(DATE))
        return pacing_df.withColumn("revision", F.lit(self.pacing.version + 1))


def _newest(pacing: DataFrame) -> DataFrame:
    return get_latest_versions(pacing, "rfp_id", "revision")
