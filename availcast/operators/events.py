"""Measure the observed effect of calendar events on supply."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from availcast.functions.arithmetic import safe_divide
from availcast.operators.planning import has_event, with_unit_terms


def measure_event_uplift(
    unit_supply: DataFrame, ad_units: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the planned and measured uplift factors for each market and event week.

    An ad unit's baseline is its mean weekly supply outside its market's event weeks.
    """
    baseline = F.avg(F.when(~has_event(), F.col("avail"))).over(
        Window.partitionBy("ad_unit")
    )
    return (
        with_unit_terms(unit_supply, ad_units, calendar)
        .withColumn("baseline", baseline)
        .filter(has_event() & F.col("baseline").isNotNull())
        .groupBy("market", "week_start")
        .agg(
            F.count("*").alias("units"),
            F.max("week_factor").alias("planned_factor"),
            safe_divide(F.sum("avail"), F.sum("baseline")).alias("measured_factor"),
        )
    )
