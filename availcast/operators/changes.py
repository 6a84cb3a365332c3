"""Apply a change data capture (CDC) feed in which each row is a full new version of a record.

Each record stores the change that produced it, and deleted records are kept as tombstones. This
makes applying changes idempotent and independent of their order and batching.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from availcast.operators.skew import running_totals
from availcast.sources.schemas import BOOLEAN, INSTANT, INT, LONG

# Metadata columns stored with each record. ``change_id`` is null if the record has never changed.
CHANGE_TRACKING_SCHEMA = {
    "changed_at": INSTANT,
    "change_id": LONG,
    "is_removed": BOOLEAN,
    "was_original": BOOLEAN,
}


def init_change_tracking(records: DataFrame, created_at_col: str) -> DataFrame:
    """Add the change tracking columns to records with no change history."""
    return records.withColumnRenamed(created_at_col, "changed_at").withColumns(
        {
            "change_id": F.lit(None).cast(LONG),
            "is_removed": F.lit(False),
            "was_original": F.lit(True),
        }
    )


def get_latest_versions(versions: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return the latest row per key by ``order_cols``. Each task shuffles only one row per key."""
    window = Window.partitionBy(key).orderBy(*map(F.desc, order_cols))
    ranked = versions.withColumn("rank", F.row_number().over(window))
    return ranked.filter("rank = 1").drop("rank")


def pending_changes(
    tracked: DataFrame, latest_changes: DataFrame, key: str
) -> DataFrame:
    """Filter ``latest_changes`` (one per key) to those newer than the tracked record.

    Versions are ordered by ``changed_at``, then ``change_id``; any change supersedes an original
    record. ``previous`` holds the record being replaced, or null if there is none.
    """
    version = F.struct("changed_at", "change_id")
    current = tracked.select(
        key,
        "was_original",
        F.when(F.col("change_id").isNotNull(), version).alias("applied"),
        F.struct("*").alias("previous"),
    )
    return (
        latest_changes.join(current, key, "left")
        .filter(F.col("applied").isNull() | (version > F.col("applied")))
        .fillna({"was_original": False})
        .drop("applied")
    )


def current_records(tracked: DataFrame, untouched: str, replaced: str) -> DataFrame:
    """Filter out tombstones and add an ``origin`` label.

    ``untouched`` and ``replaced`` are the labels for unchanged and updated original records.
    Inserted records are labelled ``"added"``.
    """
    origin = (
        F.when(F.col("change_id").isNull(), untouched)
        .when(F.col("was_original"), replaced)
        .otherwise("added")
    )
    return tracked.filter(~F.col("is_removed")).withColumn("origin", origin)


def validity_periods(versions: DataFrame, key: str, order_col: str) -> DataFrame:
    """Build an SCD Type 2 history with ``version_no``, ``valid_to`` and ``is_current``.

    A version is valid from its ``valid_from`` until that of the next version by ``order_col``, and
    is dropped if that interval is empty. A tombstone (``is_removed``) closes the previous version
    and leaves a gap. Versions are numbered in slices and self-joined on sequence number, so a
    key's history does not need to fit in a single task.
    """
    numbered = running_totals(versions, [key], [order_col], place=F.lit(1))
    period_ends = numbered.select(
        key, (F.col("place") - 1).alias("place"), F.col("valid_from").alias("valid_to")
    )
    is_current = F.col("valid_to").isNull()
    effective_versions = numbered.join(period_ends, [key, "place"], "left").filter(
        ~F.col("is_removed") & (is_current | (F.col("valid_to") > F.col("valid_from")))
    )
    return running_totals(
        effective_versions, [key], ["place"], version_no=F.lit(1)
    ).withColumns(
        {"version_no": F.col("version_no").cast(INT), "is_current": is_current}
    )
