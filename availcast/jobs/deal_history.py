"""Deal version history with validity periods (SCD Type 2).

A late-arriving change can shift all of a deal's validity periods. The recomputed periods are
appended with a higher *revision* that supersedes the deal's earlier rows, so unaffected deals are
never rewritten.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from availcast.operators.changes import validity_periods
from availcast.operators.skew import join_lookup
from availcast.session import materialize_as_table, resolve_output_dir
from availcast.sources.arrivals import IncrementalBatch, read_incremental_batch
from availcast.sources.inputs import DEAL_CHANGES, DEAL_RECORD, DEALS, InputTable
from availcast.sources.schemas import (
    BOOLEAN,
    INSTANT,
    INT,
    LONG,
    TEXT,
    columns,
    empty_table,
)
from availcast.sources.versioned import VersionedTable

_PERIOD = {
    "version_no": INT,
    "valid_from": INSTANT,
    "valid_to": INSTANT,
    "is_current": BOOLEAN,
}
_HISTORY = {"rfp_id": TEXT, **_PERIOD, **DEAL_RECORD}
_TURN = columns(is_change=BOOLEAN, changed_at=INSTANT, change_id=LONG)
_VERSIONS = columns(**DEAL_RECORD, valid_from=INSTANT, is_removed=BOOLEAN, turn=_TURN)


def deal_version_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Incrementally update the deal history; return it in full or as a point-in-time snapshot.

    Only new input files are read, and only deals with new versions are recomputed. The history is
    committed before those versions are marked as processed, so a failure between the two commits
    only causes reprocessing.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    versions_table = VersionedTable(
        spark, f"{output_dir}/deal_history/versions", _VERSIONS, F.lit("all")
    )
    bookings, changes = (
        _read_new_arrivals(source, input_dir, versions_table)
        for source in (DEALS, DEAL_CHANGES)
    )
    if progress := {**bookings.progress, **changes.progress}:
        incoming_versions = _build_deal_versions(bookings.rows, changes.rows).distinct()
        new_versions = materialize_as_table(
            versions_table.unknown(incoming_versions, ["rfp_id", "turn"])
        )
        _append_revisions(
            _open_history_table(spark, output_dir), versions_table.read(), new_versions
        )
        versions_table.append(new_versions, progress)
    return (
        read_deals_as_of(spark, output_dir, as_of)
        if as_of
        else read_history(spark, output_dir)
    )


def read_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read every deal version that was ever in effect, with its validity period."""
    latest = _get_latest_revisions(_open_history_table(spark, output_dir).read())
    return latest.dropna(subset="version_no").select(*_HISTORY)


def read_deals_as_of(
    spark: SparkSession, output_dir: str, instant: datetime
) -> DataFrame:
    """Read the version of each deal in effect at ``instant`` from the stored history."""
    is_unexpired = F.col("is_current") | (F.col("valid_to") > instant)
    return read_history(spark, output_dir).filter(
        (F.col("valid_from") <= instant) & is_unexpired
    )


def _read_new_arrivals(
    source: InputTable, input_dir: str, versions_table: VersionedTable
) -> IncrementalBatch:
    empty_batch = IncrementalBatch(
        empty_table(versions_table.spark, source.schema),
        is_whole_table=False,
        progress={},
    )
    return read_incremental_batch(source, input_dir, versions_table) or empty_batch


def _append_revisions(
    history: VersionedTable, existing_versions: DataFrame, new_versions: DataFrame
) -> None:
    affected_ids = new_versions.select("rfp_id").distinct()
    versions = join_lookup(
        existing_versions, affected_ids, ["rfp_id"], "left_semi"
    ).unionByName(new_versions)
    periods = validity_periods(versions, "rfp_id", "turn").select(*_HISTORY)
    # A deal with no remaining validity periods needs a tombstone to supersede its earlier rows.
    tombstones = affected_ids.join(
        periods.select("rfp_id").distinct(), "rfp_id", "left_anti"
    )
    revisions = periods.unionByName(tombstones, allowMissingColumns=True)
    history.append(revisions.withColumn("revision", F.lit(history.version).cast(LONG)))


def _open_history_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    path = f"{output_dir}/deal_history/periods"
    schema = columns(**_HISTORY, revision=LONG)
    return VersionedTable(
        spark, path, schema, F.lit("all"), condense=_get_latest_revisions
    )


def _get_latest_revisions(periods: DataFrame) -> DataFrame:
    """Return the rows of each deal's latest revision.

    The initial load is revision 0, so the lookup only needs later revisions.
    """
    revision = F.col("revision")
    latest = (
        periods.filter(revision > 0)
        .groupBy("rfp_id")
        .agg(F.max(revision).alias("latest"))
    )
    return join_lookup(periods, latest, ["rfp_id"]).filter(
        revision == F.coalesce("latest", F.lit(0))
    )


def _build_deal_versions(deals: DataFrame, changes: DataFrame) -> DataFrame:
    """Union bookings and changes, adding a ``turn`` sort key that orders bookings first."""
    bookings = deals.withColumnRenamed("booked_at", "changed_at").withColumns(
        {"change_id": F.lit(0), "is_cancel": F.lit(False), "is_change": F.lit(False)}
    )
    return bookings.unionByName(changes.withColumn("is_change", F.lit(True))).select(
        *DEAL_RECORD,
        F.col("changed_at").alias("valid_from"),
        F.col("is_cancel").alias("is_removed"),
        F.struct(*_TURN.names).alias("turn"),
    )
