"""Hierarchical forecast reconciliation across audience cells, segments and the network.

Each node is forecast independently. Weighted least squares (Hyndman, Lee and Wang, 2016) then
adjusts each forecast in proportion to its error variance. On a tree this needs no matrix algebra:
estimates are blended bottom-up, and the corrections are distributed top-down.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions.dates import add_weeks
from availcast.models.seasonal_level import fit_seasonal_level
from availcast.models.series import weekly_series
from availcast.operators.skew import join_lookup
from availcast.policy import CELL_KEYS
from availcast.session import materialize

_NETWORK_WEEK_KEY = ("week_start",)
_SEGMENT_WEEK_KEY = ("user_segment", "week_start")

# Floor the forecast error at one impression, which also keeps every weight finite.
_MIN_VARIANCE = 1.0


def reconciled_cell_forecasts(
    cell_series: DataFrame, horizon: int = policy.HORIZON_WEEKS
) -> DataFrame:
    """Return the reconciled ``forecast`` per cell and future week, floored at zero."""
    base_forecasts = materialize(_base_forecasts(cell_series, horizon))
    cells, segments, network = (
        base_forecasts.filter(_hierarchy_scope() == scope)
        for scope in ("cell", "segment", "network")
    )
    segments = materialize(_blend_bottom_up(segments, cells, _SEGMENT_WEEK_KEY))
    segments = _reconcile_top_down(
        _blend_bottom_up(network, segments, _NETWORK_WEEK_KEY),
        segments,
        _NETWORK_WEEK_KEY,
    )
    return _reconcile_top_down(segments, cells, _SEGMENT_WEEK_KEY).select(
        *CELL_KEYS, "week_start", F.greatest("forecast", F.lit(0.0)).alias("forecast")
    )


def hierarchy_totals(cell_weeks: DataFrame, *value_cols: str) -> DataFrame:
    """Sum weekly values per cell, segment and network, labelling each level in ``scope``."""
    totals = _group_by_node(cell_weeks).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    return totals.select(
        _hierarchy_scope().alias("scope"), *CELL_KEYS, "week_start", *value_cols
    )


def _base_forecasts(cell_series: DataFrame, horizon: int) -> DataFrame:
    cell_weeks = (
        cell_series.filter(F.col("n_obs") >= policy.SEASON_WEEKS)
        .select("*", F.posexplode_outer("values").alias("at", "avail"))
        .withColumn(
            "week_start", add_weeks("last_week", F.col("at") + 1 - F.col("n_obs"))
        )
    )
    node_weeks = hierarchy_totals(cell_weeks, "avail").withColumn(
        "node", F.struct(*CELL_KEYS)
    )
    return (
        fit_seasonal_level(weekly_series(node_weeks, ["node"]), horizon)
        .select("*", F.posexplode_outer("forecasts").alias("ahead", "forecast"))
        .select(
            "node.*",
            add_weeks("last_week", F.col("ahead") + 1).alias("week_start"),
            "forecast",
            F.greatest("variance", F.lit(_MIN_VARIANCE)).alias("variance"),
        )
    )


def _blend_bottom_up(
    parents: DataFrame, children: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Blend each parent's forecast with its children's sum using inverse-variance weights."""
    child_totals = children.groupBy(*join_keys).agg(
        F.sum("forecast").alias("sum_below"), F.sum("variance").alias("variance_below")
    )
    parent_weight = F.col("variance_below") / (
        F.col("variance_below") + F.col("variance")
    )
    return parents.join(child_totals, list(join_keys)).withColumns(
        {
            "forecast": parent_weight * F.col("forecast")
            + (1 - parent_weight) * F.col("sum_below"),
            "variance": parent_weight * F.col("variance"),
        }
    )


def _reconcile_top_down(
    parents: DataFrame, children: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Adjust child forecasts in proportion to their variance so that they sum to the parent's."""
    adjustment = (F.col("forecast") - F.col("sum_below")) / F.col("variance_below")
    return (
        join_lookup(
            children, parents.select(*join_keys, adjustment.alias("gap")), join_keys
        )
        .withColumn("forecast", F.col("forecast") + F.col("gap") * F.col("variance"))
        .drop("gap")
    )


def _group_by_node(cell_weeks: DataFrame) -> GroupedData:
    grouping_sets = [
        [*CELL_KEYS, "week_start"],
        list(_SEGMENT_WEEK_KEY),
        list(_NETWORK_WEEK_KEY),
    ]
    return cell_weeks.groupingSets(grouping_sets, *CELL_KEYS, "week_start")


def _hierarchy_scope() -> Column:
    return (
        F.when(F.col("device_type").isNotNull(), "cell")
        .when(F.col("user_segment").isNotNull(), "segment")
        .otherwise("network")
    )
