"""Measure the impact of ad server restatements on previously reported metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast.functions import measures
from availcast.operators.changes import get_latest_versions
from availcast.operators.deals import demand_deltas, whole_weekly_demand, with_demand
from availcast.operators.traffic import valid_traffic
from availcast.policy import CELL_KEYS
from availcast.session import materialize
from availcast.sources.schemas import MONEY_TOTAL

_METRICS = {
    "available": ("impressions_available", "long"),
    "revenue": ("revenue_inr", MONEY_TOTAL),
}
_SIDES = ("before", "after")


def restatement_impact(
    log: DataFrame, restatements: DataFrame, deals: DataFrame
) -> DataFrame:
    """Compare weekly valid supply, revenue and booking status before and after all corrections.

    Each week has one row per audience (``scope`` is ``cell``) and one for the ``network``. A
    correction can move a row to another week or audience, or between valid and invalid traffic.
    """
    required_columns = [
        "log_id",
        "week_start",
        *CELL_KEYS,
        "impressions_available",
        "revenue_inr",
    ]
    corrected_ids = restatements.select(
        "log_id", F.lit(False).alias("after")
    ).distinct()
    originals = (
        valid_traffic(log)
        .select(*required_columns)
        .distinct()
        .join(corrected_ids, "log_id", "left")
    )
    latest_restatements = get_latest_versions(
        restatements, "log_id", "restated_at", "restatement_id"
    )
    corrections = valid_traffic(latest_restatements.filter(~F.col("is_void")))
    corrections = corrections.select(*required_columns, F.lit(False).alias("before"))
    combined = originals.unionByName(corrections, allowMissingColumns=True)

    def sum_metric(metric: str, side: str) -> Column:
        source_column, data_type = _METRICS[metric]
        side_value = F.when(F.coalesce(side, F.lit(True)), F.col(source_column))
        return (
            measures.sum_or_zero(side_value).cast(data_type).alias(f"{metric}_{side}")
        )

    weekly_totals = materialize(
        combined.groupingSets(
            [["week_start", *CELL_KEYS], ["week_start"]], "week_start", *CELL_KEYS
        ).agg(
            F.when(F.grouping(CELL_KEYS[0]) == 1, "network")
            .otherwise("cell")
            .alias("scope"),
            *(sum_metric(metric, side) for metric in _METRICS for side in _SIDES),
        )
    )
    cells, network = (
        with_demand(
            weekly_totals.filter(F.col("scope") == scope),
            demand_deltas(deals, by, committed=whole_weekly_demand()),
            by,
        )
        for scope, by in (("cell", CELL_KEYS), ("network", ()))
    )
    return cells.unionByName(network).select(
        "scope",
        "week_start",
        *CELL_KEYS,
        *(column for metric in _METRICS for column in _comparison_columns(metric)),
        "committed",
        *map(_booking_status, _SIDES),
    )


def _comparison_columns(metric: str) -> list[Column]:
    before, after = (F.col(f"{metric}_{side}") for side in _SIDES)
    return [
        before,
        after,
        (after - before).cast(_METRICS[metric][1]).alias(f"{metric}_change"),
    ]


def _booking_status(side: str) -> Column:
    net_available = F.col(f"available_{side}") - F.col("committed")
    return measures.booking_status(net_available).alias(f"status_{side}")
