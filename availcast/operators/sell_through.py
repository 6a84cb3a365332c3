"""Sell-through analysis: trends, KPIs, runs of low sell-through and unsold inventory value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.arithmetic import PER_MILLE, to_decimal, percent, safe_divide
from availcast.operators.skew import running_totals
from availcast.session import materialize


def with_sell_through(log: DataFrame) -> DataFrame:
    """Add each row's sell-through (served / available) as a fraction and as a percentage."""
    counts = ("impressions_served", "impressions_available")
    return log.withColumns(
        {"sell_through": safe_divide(*counts), "sell_through_pct": percent(*counts)}
    )


def sell_through_trend(
    history: DataFrame,
    by: Sequence[str] = (),
    target_pct: int = policy.HIGH_SELL_THROUGH_PCT,
) -> DataFrame:
    """Return each week's sell-through percentage and band, with the period mean and the target."""
    weekly_pct = percent("served", "avail")
    return history.select(
        *by,
        "week_start",
        weekly_pct.alias("sell_through_pct"),
        F.avg(weekly_pct).over(Window.partitionBy(*by)).alias("period_mean_pct"),
        F.lit(float(target_pct)).alias("target_pct"),
        measures.sell_through_band("served", "avail", high=target_pct).alias("band"),
    )


def sell_through_kpis(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, maximum and minimum of non-null weekly sell-through percentages."""
    weekly_pct = percent("served", "avail")
    return history.groupBy(*by).agg(
        F.count(weekly_pct).alias("weeks"),
        F.avg(weekly_pct).alias("avg_pct"),
        F.max(weekly_pct).alias("peak_pct"),
        F.min(weekly_pct).alias("lowest_pct"),
    )


def low_sell_through_runs(
    history: DataFrame,
    by: Sequence[str] = (),
    threshold_pct: int = policy.MEDIUM_SELL_THROUGH_PCT,
) -> DataFrame:
    """Find runs of consecutive weeks with sell-through below ``threshold_pct``.

    Uses gaps and islands: within a run, the week minus its row number among the low weeks is
    constant. A missing week ends a run.
    """
    low_weeks = history.fillna(0, ["avail", "served"]).filter(
        to_decimal("served") * 100 < to_decimal("avail") * threshold_pct
    )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("week_start"))
    return (
        low_weeks.withColumn("run", F.date_sub("week_start", row_number * 7))
        .groupBy(*by, "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").alias("weeks"),
            F.sum(F.col("avail") - F.col("served")).alias("unsold_impressions"),
        )
        .drop("run")
    )


def unsold_inventory(valid: DataFrame, by: Sequence[str] = ("ad_unit",)) -> DataFrame:
    """Rank groups by unsold inventory value, with their cumulative share of the total."""
    unsold = F.greatest(
        F.col("impressions_available") - F.col("impressions_served"), F.lit(0)
    )
    totals = materialize(
        valid.groupBy(*by).agg(
            F.sum(unsold).alias("unsold_impressions"),
            measures.sum_or_zero(unsold * F.col("cpm_inr")).alias("worth"),
        )
    )
    ranked = running_totals(
        totals,
        (),
        [F.desc("worth"), *by],
        value_rank=F.lit(1),
        worth_so_far=F.col("worth"),
    )
    return ranked.select(
        *by,
        "unsold_impressions",
        (F.col("worth") * PER_MILLE).cast("double").alias("unsold_value_inr"),
        "value_rank",
        percent("worth_so_far", totals.agg(F.sum("worth")).scalar()).alias(
            "cumulative_share_pct"
        ),
    )
