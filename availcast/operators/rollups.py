"""Aggregate supply, sales, price and revenue of valid traffic by week, audience and ad unit.

Each rollup is a single aggregation with a map-side partial step, so hot keys do not cause skew.
``by`` lists additional grouping columns; without it a rollup covers the whole network.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast.functions import measures
from availcast.functions.arithmetic import percent, safe_divide
from availcast.operators.skew import join_lookup
from availcast.operators.traffic import ivt_rate, valid_traffic
from availcast.policy import CELL_KEYS
from availcast.session import materialize
from availcast.sources.schemas import LONG, MONEY_TOTAL

# Additive inputs to the weekly metrics. Unlike means and ratios, these can be re-aggregated.
ADDITIVE_SUMS = {
    "avail": LONG,
    "served": LONG,
    "revenue": MONEY_TOTAL,
    "price_sum": MONEY_TOTAL,
    "prices": LONG,
}

_CUBE_DIMENSIONS = {
    "week": "week_start",
    "format": "ad_format",
    "device": "device_type",
    "segment": "user_segment",
}


def report_order(keys: Sequence[str], highest: str | None = None) -> list[Column]:
    """Return sort expressions: ``highest`` descending if given, then ``keys``, all nulls last."""
    return [
        *([F.desc_nulls_last(highest)] if highest else []),
        *map(F.asc_nulls_last, keys),
    ]


def order_report(
    df: DataFrame, keys: Sequence[str], highest: str | None = None
) -> DataFrame:
    """Sort a report, using ``keys`` as tiebreakers for a deterministic order."""
    return df.orderBy(*report_order(keys, highest))


def weekly_sell_through(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute rounded weekly supply, sales, sell-through, CPM and revenue, oldest week first."""
    keys = [*by, "week_start"]
    weekly_metrics = valid.groupBy(*keys).agg(
        measures.total_available().alias("total_available"),
        measures.total_served().alias("total_served"),
        measures.rounded_sell_through_pct().alias("sell_through_pct"),
        measures.rounded_mean("cpm_inr").alias("avg_cpm_inr"),
        measures.rounded_revenue().alias("total_revenue_inr"),
    )
    return order_report(weekly_metrics, keys)


def segment_performance(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute performance per audience, highest mean CPM first. Sell-through is a ratio of sums."""
    keys = [*by, *CELL_KEYS]
    cell_metrics = valid.groupBy(*keys).agg(
        measures.total_available().alias("segment_inventory"),
        measures.total_served().alias("segment_served"),
        measures.rounded_sell_through_pct().alias("avg_sell_through_pct"),
        measures.rounded_mean("cpm_inr").alias("avg_cpm_inr"),
        measures.rounded_revenue().alias("total_revenue_inr"),
    )
    return order_report(cell_metrics, keys, highest="avg_cpm_inr")


def ad_unit_performance(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute supply, sell-through, CPM and revenue per ad unit, highest revenue first."""
    keys = [*by, "ad_unit"]
    unit_metrics = valid.groupBy(*keys).agg(
        measures.total_available().alias("total_available"),
        measures.rounded_sell_through_pct().alias("sell_through_pct"),
        measures.rounded_mean("cpm_inr").alias("avg_cpm_inr"),
        measures.rounded_revenue().alias("revenue_inr"),
    )
    return order_report(unit_metrics, keys, highest="revenue_inr")


def cpm_distribution(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute minimum, mean and maximum CPM per ad unit, highest mean first."""
    keys = [*by, "ad_unit"]
    unit_metrics = valid.groupBy(*keys).agg(
        F.min("cpm_inr").cast("double").alias("min_cpm"),
        measures.rounded_mean("cpm_inr").alias("avg_cpm"),
        F.max("cpm_inr").cast("double").alias("max_cpm"),
        F.count("*").alias("observations"),
    )
    return order_report(unit_metrics, keys, highest="avg_cpm")


def additive_sums() -> list[Column]:
    """Return expressions that aggregate log rows into ``ADDITIVE_SUMS``."""
    return [
        measures.total_available().alias("avail"),
        measures.total_served().alias("served"),
        F.sum("revenue_inr").alias("revenue"),
        F.sum("cpm_inr").alias("price_sum"),
        F.count("cpm_inr").alias("prices"),
    ]


def merged_sums() -> list[Column]:
    """Return expressions that re-aggregate rows of ``ADDITIVE_SUMS``."""
    return [
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in ADDITIVE_SUMS.items()
    ]


def history_metrics() -> list[Column | str]:
    """Return the unrounded weekly history columns, derived from ``ADDITIVE_SUMS``."""
    return [
        "avail",
        "served",
        "revenue",
        safe_divide("price_sum", "prices").alias("avg_cpm"),
        safe_divide("served", "avail").alias("sell_through"),
    ]


def weekly_history(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unrounded weekly metrics used by forecasts and price benchmarks."""
    sums = valid.groupBy(*by, "week_start").agg(*additive_sums())
    return sums.select(*by, "week_start", *history_metrics())


def weekly_supply(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute only the weekly history's ``avail``, treating null supply as 0."""
    return valid.groupBy(*by, "week_start").agg(
        measures.sum_or_zero("impressions_available").alias("avail")
    )


def segment_analysis(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute supply, mean CPM and mean *reported* sell-through per audience, unsorted."""
    return valid.groupBy(*by, *CELL_KEYS).agg(*_segment_aggregates())


class LogRollups:
    """Rollups computed in one pass over a flagged log. Ad unit rollups require ``with_units``."""

    def __init__(self, flagged_log: DataFrame, with_units: bool = False) -> None:
        grains = [
            ["week_start"],
            list(CELL_KEYS),
            *([["ad_unit"]] if with_units else []),
        ]
        log = flagged_log if with_units else valid_traffic(flagged_log)
        keys = [key for grain in grains for key in grain]
        grouped = log.groupingSets(
            [["is_ivt_flag", *g] for g in grains], "is_ivt_flag", *keys
        )
        grain = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key, *_ in grains))
        self._sums = materialize(
            grouped.agg(
                grain.alias("grain"),
                F.count("*").alias("log_rows"),
                *additive_sums(),
                F.struct(*_segment_aggregates()).alias("segment"),
            )
        )

    def history(self) -> DataFrame:
        """Return the network-wide ``weekly_history``."""
        return valid_traffic(self._by("week_start")).select(
            "week_start", *history_metrics()
        )

    def segments(self) -> DataFrame:
        """Return the ``segment_analysis`` rollup."""
        return valid_traffic(self._by(CELL_KEYS[0])).select(*CELL_KEYS, "segment.*")

    def ivt_rates(self) -> DataFrame:
        """Return the ``ivt_rate`` of each ad unit."""
        return ivt_rate(self._by("ad_unit"), rows=F.col("log_rows"))

    def _by(self, key: str) -> DataFrame:
        return self._sums.filter(F.col("grain") == key)


def inventory_cube(valid: DataFrame, ad_units: DataFrame) -> DataFrame:
    """Compute unrounded metrics for every combination of week, ad format, device and segment.

    ``grain`` lists a row's dimensions, distinguishing rolled-up dimensions from null values. The
    log is pre-aggregated to the finest grain, so only that result expands into 16 grouping sets.
    """
    dimensions = list(_CUBE_DIMENSIONS.values())
    with_format = join_lookup(
        valid, ad_units.select("ad_unit", "ad_format"), ["ad_unit"]
    )
    base_sums = with_format.groupBy(*dimensions).agg(*additive_sums())
    labels = (
        F.when(F.grouping(column) == 0, name)
        for name, column in _CUBE_DIMENSIONS.items()
    )
    cube = base_sums.cube(*dimensions).agg(
        F.concat_ws("+", *labels).alias("grain"), *merged_sums()
    )
    return cube.select(
        F.when(F.col("grain") == "", "all").otherwise(F.col("grain")).alias("grain"),
        *dimensions,
        F.col("avail").alias("total_available"),
        F.col("served").alias("total_served"),
        F.col("revenue").alias("revenue_inr"),
        percent("served", "avail").alias("sell_through_pct"),
        safe_divide("price_sum", "prices").alias("avg_cpm_inr"),
    )


def _segment_aggregates() -> list[Column]:
    return [
        measures.total_available().alias("total_avail"),
        measures.rounded_mean("sell_through_rate", times=100).alias("avg_str_pct"),
        measures.rounded_mean("cpm_inr").alias("avg_cpm"),
        measures.mean("cpm_inr").alias("unrounded_cpm"),
    ]
