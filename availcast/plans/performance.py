"""Sales performance by week, audience and ad unit, and unsold inventory."""

from pyspark.sql import DataFrame, SparkSession

from availcast.operators import rollups, sell_through
from availcast.plans.common import history, load_valid_log
from availcast.sources.inputs import AD_UNITS


def weekly_sell_through(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate network-wide supply, served impressions, sell-through, CPM and revenue by week."""
    return rollups.weekly_sell_through(load_valid_log(spark, input_dir))


def segment_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate supply, sell-through, CPM and revenue by segment and device, highest CPM first."""
    return rollups.segment_performance(load_valid_log(spark, input_dir))


def ad_unit_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate supply, sell-through, CPM and revenue by ad unit, highest revenue first."""
    return rollups.ad_unit_performance(load_valid_log(spark, input_dir))


def inventory_cube(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate sales metrics over every combination of week, format, device and segment."""
    return rollups.inventory_cube(
        load_valid_log(spark, input_dir), AD_UNITS.read(spark, input_dir)
    )


def sell_through_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each segment's weekly sell-through and band, with its period mean and the target."""
    group_cols = ["user_segment"]
    return sell_through.sell_through_trend(
        history(spark, input_dir, group_cols), group_cols
    )


def sell_through_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum weekly sell-through per ad unit."""
    group_cols = ["ad_unit"]
    return sell_through.sell_through_kpis(
        history(spark, input_dir, group_cols), group_cols
    )


def low_sell_through_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each ad unit's runs of consecutive weeks with sell-through below 65%."""
    group_cols = ["ad_unit"]
    return sell_through.low_sell_through_runs(
        history(spark, input_dir, group_cols), group_cols
    )


def unsold_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank ad units by unsold inventory value and compute the cumulative share."""
    return sell_through.unsold_inventory(load_valid_log(spark, input_dir))
