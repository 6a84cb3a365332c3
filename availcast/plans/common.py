"""Input loaders shared by most queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from availcast.models.series import weekly_series
from availcast.operators import planning, rollups, traffic
from availcast.sources.inputs import AD_UNITS, DEVICE_SHARES, LOG, SEGMENT_SHARES


def load_flagged_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the full log and add the invalid traffic flag."""
    return traffic.flag_ivt(LOG.read(spark, input_dir))


def load_valid_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the log's valid rows. Duplicates are not removed."""
    return traffic.valid_traffic(LOG.read(spark, input_dir))


def history(spark: SparkSession, input_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """Load historical weekly metrics for valid traffic."""
    return rollups.weekly_history(load_valid_log(spark, input_dir), by)


def load_weekly_supply(
    spark: SparkSession, input_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Load weekly supply for valid traffic."""
    return rollups.weekly_supply(load_valid_log(spark, input_dir), by)


def load_supply_series(
    spark: SparkSession, input_dir: str, by: Sequence[str] = ()
) -> DataFrame:
    """Load valid supply as gap-filled weekly time series."""
    return weekly_series(load_valid_log(spark, input_dir), by, "impressions_available")


def load_capacity_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load each placement's capacity split across its planned audiences."""
    tables = (AD_UNITS, DEVICE_SHARES, SEGMENT_SHARES)
    return planning.capacity_split(*(table.read(spark, input_dir) for table in tables))
