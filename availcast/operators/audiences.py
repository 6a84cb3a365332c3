"""Audience segment reports: CPM rankings, revenue estimates and deal targeting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.arithmetic import to_decimal, safe_divide, whole_impressions
from availcast.functions.labels import (
    capitalise,
    date_label,
    display_name,
    format_measure,
)
from availcast.operators.deals import rename_targets_to_cell_keys
from availcast.operators.rollups import report_order
from availcast.operators.skew import join_lookup, assign_range_slices
from availcast.policy import CELL_KEYS
from availcast.session import materialize
from availcast.sources.schemas import MONEY


def top_segments(segments: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` audiences by average CPM, overall or per group, with ``cpm_rank``.

    Spark limits each task to its top ``k`` rows per group before the window shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(*report_order(CELL_KEYS, "avg_cpm"))
    )
    value_cols = [name for name in segments.columns if name not in by]
    return segments.select(*by, rank.alias("cpm_rank"), *value_cols).filter(
        F.col("cpm_rank") <= k
    )


def cpm_heatmap(
    segments: DataFrame, devices: Sequence[str] = policy.DEVICES
) -> DataFrame:
    """Pivot average CPM to one row per segment and one column per device; null if no CPM exists."""
    priced = segments.dropna(subset=["user_segment", "avg_cpm"])
    return (
        priced.filter(F.col("device_type").isin(*devices))
        .groupBy("user_segment")
        .pivot("device_type", list(devices))
        .avg("avg_cpm")
    )


def segment_revenue_estimate(segments: DataFrame) -> DataFrame:
    """Add estimated revenue in whole rupees, from supply, rounded sell-through and rounded CPM."""
    sell_through_pct, cpm = (
        F.col(name).cast(MONEY) for name in ("avg_str_pct", "avg_cpm")
    )
    estimate = whole_impressions(
        to_decimal("total_avail") * sell_through_pct * cpm, 100 * 1000
    )
    return segments.withColumn("estimated_revenue_inr", estimate)


def count_deals(segments: DataFrame, deals: DataFrame) -> DataFrame:
    """Add ``matched_deals``, the number of deals that target each audience."""
    counts = (
        rename_targets_to_cell_keys(deals)
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("matched_deals"))
    )
    return segments.join(counts, list(CELL_KEYS), "left").fillna({"matched_deals": 0})


def match_deals(segments: DataFrame, deals: DataFrame) -> DataFrame:
    """Add the ``matched_deals`` count and an ``rfp_match`` label listing the sorted deal ids.

    To handle skew, ids are sorted and concatenated in evenly sized range slices, then merged per
    audience. The label is still a single value, so prefer ``deal_matches`` for very long lists.
    """
    targeted = (
        rename_targets_to_cell_keys(deals)
        .dropna(subset=CELL_KEYS)
        .select(*CELL_KEYS, "rfp_id")
    )
    slice_label = F.array_join(F.sort_array(F.collect_list("rfp_id")), ", ")
    slice_labels = F.sort_array(F.collect_list(F.struct("slice", "piece")))["piece"]
    labels = (
        assign_range_slices(targeted, targeted.columns)
        .groupBy(*CELL_KEYS, "slice")
        .agg(F.count("*").alias("deals"), slice_label.alias("piece"))
        .groupBy(*CELL_KEYS)
        .agg(
            F.sum("deals").alias("matched_deals"),
            F.concat(F.lit("✓ "), F.array_join(slice_labels, ", ")).alias("rfp_match"),
        )
    )
    return segments.join(labels, list(CELL_KEYS), "left").fillna(
        {"matched_deals": 0, "rfp_match": "—"}
    )


def deal_matches(segments: DataFrame, deals: DataFrame) -> DataFrame:
    """Return one row for each deal that targets an audience in ``segments``."""
    return join_lookup(
        rename_targets_to_cell_keys(deals),
        segments.select(*CELL_KEYS),
        CELL_KEYS,
        "inner",
    ).select(*CELL_KEYS, "rfp_id")


def segment_highlight(
    matched: DataFrame, threshold_pct: int = policy.HIGH_SELL_THROUGH_PCT
) -> DataFrame:
    """Label audiences with a deal ``targeted``, and others ``high`` or ``normal`` by sell-through."""
    highlight = (
        F.when(F.col("matched_deals") > 0, "targeted")
        .when(F.col("avg_str_pct") >= threshold_pct, "high")
        .otherwise("normal")
    )
    return matched.withColumn("highlight", highlight)


def validate_targeting(deals: DataFrame, cell_supply: DataFrame) -> DataFrame:
    """Validate each deal's targeting against weekly supply and report its audience size.

    The verdicts are ``incomplete`` (a null target), ``ok``, ``misspelt`` (wrong case or surrounding
    spaces), ``device_missing`` (the segment exists on other devices) and ``unknown_segment``.
    """
    cells = materialize(
        cell_supply.dropna(subset=CELL_KEYS)
        .groupBy(*CELL_KEYS)
        .agg(F.count("*").alias("weeks_seen"), F.sum("avail").alias("cell_available"))
    )
    normalized_keys = {f"tidy_{key}": F.lower(F.trim(key)) for key in CELL_KEYS}
    normalized_cells = (
        cells.withColumns(normalized_keys)
        .select(*normalized_keys, F.lit(True).alias("similar"))
        .distinct()
    )
    segments = cells.select(
        "user_segment", F.lit(True).alias("segment_exists")
    ).distinct()

    joined = join_lookup(rename_targets_to_cell_keys(deals), cells, CELL_KEYS)
    joined = join_lookup(
        joined.withColumns(normalized_keys), normalized_cells, list(normalized_keys)
    )
    joined = join_lookup(joined, segments, ["user_segment"])
    verdict = (
        F.when(~measures.all_not_null(CELL_KEYS), "incomplete")
        .when(F.col("weeks_seen").isNotNull(), "ok")
        .when(F.col("similar"), "misspelt")
        .when(F.col("segment_exists"), "device_missing")
        .otherwise("unknown_segment")
    )
    return joined.select(
        "rfp_id",
        verdict.alias("verdict"),
        "weeks_seen",
        "cell_available",
        safe_divide("cell_available", "weeks_seen").alias("avg_weekly_available"),
    )


def history_labels(
    cell_history: DataFrame, target_pct: int = policy.HIGH_SELL_THROUGH_PCT
) -> DataFrame:
    """Format each audience's weekly metrics as display labels."""
    supply = to_decimal("avail")
    served_x100 = to_decimal("served") * 100
    metrics = cell_history.dropna(subset=CELL_KEYS).fillna(
        0, ["avail", "served", "revenue"]
    )
    return metrics.select(
        *CELL_KEYS,
        "week_start",
        display_name("user_segment").alias("segment_label"),
        capitalise("device_type").alias("device_label"),
        date_label("week_start").alias("week_label"),
        format_measure("avail", "millions").alias("supply_label"),
        format_measure("served", "thousands").alias("served_label"),
        format_measure("revenue", "rupees").alias("revenue_label"),
        format_measure("revenue", "lakhs").alias("lakh_label"),
        format_measure(served_x100, "percent", over=supply).alias("sell_through_label"),
        format_measure(
            served_x100 - supply * target_pct, "signed_percent", over=supply
        ).alias("target_gap_label"),
    )
