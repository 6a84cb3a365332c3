"""Invalid traffic (IVT) detection, filtering and metrics."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.arithmetic import percent
from availcast.operators.skew import join_lookup
from availcast.policy import CELL_KEYS
from availcast.session import materialize


def ivt_rules(
    max_ctr: Decimal = policy.MAX_CTR, max_velocity: float = policy.MAX_VELOCITY
) -> dict[str, Column]:
    """Return the three IVT rule predicates, keyed by name.

    Thresholds must be strictly exceeded, and a rule with a null input is false. The null checks
    are explicit so that the predicates can be pushed down to the Parquet scan.
    """
    ctr = F.col("ctr_simulated")
    velocity = F.col("imp_velocity_per_hr")
    revenue = F.col("revenue_inr")
    served = F.col("impressions_served")
    return {
        "high_ctr": ctr.isNotNull() & (ctr > max_ctr),
        "high_velocity": velocity.isNotNull() & (velocity > max_velocity),
        "unbillable": revenue.isNotNull()
        & served.isNotNull()
        & (revenue == 0)
        & (served > 0),
    }


def is_invalid(
    max_ctr: Decimal = policy.MAX_CTR, max_velocity: float = policy.MAX_VELOCITY
) -> Column:
    """Return a predicate that is true when any IVT rule matches."""
    high_ctr, high_velocity, unbillable = ivt_rules(max_ctr, max_velocity).values()
    return high_ctr | high_velocity | unbillable


def flag_ivt(
    log: DataFrame,
    max_ctr: Decimal = policy.MAX_CTR,
    max_velocity: float = policy.MAX_VELOCITY,
) -> DataFrame:
    """Set ``is_ivt_flag`` to 1 for invalid rows and 0 otherwise. Supports batch and streaming."""
    return log.withColumn("is_ivt_flag", is_invalid(max_ctr, max_velocity).cast("int"))


def valid_traffic(log: DataFrame) -> DataFrame:
    """Filter to valid rows, using ``is_ivt_flag`` if present and the default rules otherwise."""
    return log.filter(
        F.col("is_ivt_flag") == 0 if "is_ivt_flag" in log.columns else ~is_invalid()
    )


def campaign_window(
    rows: DataFrame,
    start: date = policy.CAMPAIGN_START,
    end: date = policy.CAMPAIGN_END,
) -> DataFrame:
    """Filter to rows whose ``week_start`` is between ``start`` and ``end``, inclusive."""
    return rows.filter(F.col("week_start").between(start, end))


def log_summary(flagged_log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise row count, IVT share, supply and revenue, plus mean sell-through of valid rows."""
    is_ivt = F.col("is_ivt_flag") == 1
    valid_sell_through = F.when(~is_ivt, F.col("sell_through_rate"))
    return flagged_log.groupBy(*by).agg(
        F.count("*").alias("log_rows"),
        F.count_if(is_ivt).alias("flagged_rows"),
        percent(F.count_if(is_ivt), F.count("*")).alias("flagged_pct"),
        measures.total_available().alias("total_available"),
        F.sum("revenue_inr").alias("total_revenue_inr"),
        (measures.mean(valid_sell_through) * 100).alias("avg_sell_through_pct"),
    )


def ivt_impact(flagged_log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare row count, impressions, revenue and mean CTR between invalid and valid traffic."""
    return flagged_log.groupBy(*by, "is_ivt_flag").agg(
        F.count("*").alias("row_count"),
        measures.total_served().alias("impressions_affected"),
        measures.rounded_revenue().alias("revenue_inr"),
        measures.rounded_mean("ctr_simulated", times=100).alias("avg_ctr_pct"),
    )


def ivt_rate(
    flagged_log: DataFrame, by: Sequence[str] = ("ad_unit",), rows: Column | int = 1
) -> DataFrame:
    """Return valid and flagged row counts and the IVT rate per group, weighted by ``rows``."""
    total_rows = measures.sum_or_zero(F.lit(rows))
    flagged_rows = measures.sum_or_zero(F.col("is_ivt_flag") * rows)
    return flagged_log.groupBy(*by).agg(
        (total_rows - flagged_rows).alias("valid_rows"),
        flagged_rows.alias("flagged_rows"),
        percent(flagged_rows, total_rows).alias("ivt_rate_pct"),
    )


def ivt_share(rates: DataFrame) -> DataFrame:
    """Roll up ``ivt_rate`` output to a count and share per traffic class, including empty ones."""
    class_columns = {"Valid Traffic": "valid_rows", "IVT Flagged": "flagged_rows"}
    counts = rates.agg(
        measures.sum_or_zero(F.col("valid_rows") + F.col("flagged_rows")).alias(
            "all_rows"
        ),
        *(
            measures.sum_or_zero(column).alias(label)
            for label, column in class_columns.items()
        ),
    )
    return counts.unpivot(
        "all_rows", list(class_columns), "traffic_class", "row_count"
    ).select(
        "traffic_class",
        "row_count",
        percent("row_count", "all_rows").alias("share_pct"),
    )


def ivt_rule_breakdown(log: DataFrame) -> DataFrame:
    """Aggregate weekly row count, supply and revenue for each combination of matched IVT rules."""
    rules = (rule.alias(name) for name, rule in ivt_rules().items())
    combinations = log.groupBy("week_start", *rules).agg(
        F.count("*").alias("row_count"),
        measures.sum_or_zero("impressions_available").alias("available"),
        measures.sum_or_zero("revenue_inr").alias("revenue_inr"),
    )
    weekly_supply = F.sum("available").over(Window.partitionBy("week_start"))
    return combinations.withColumn(
        "supply_share_pct", percent("available", weekly_supply)
    )


def series_with_exclusions(
    flagged_log: DataFrame, max_ivt_pct: float = policy.MAX_UNIT_IVT_PCT
) -> DataFrame:
    """Return valid ``supply`` and number of ``weeks`` per placement and audience with valid rows.

    ``excluded`` is true for placements whose IVT rate exceeds ``max_ivt_pct``, and null otherwise.
    """
    is_valid = F.col("is_ivt_flag") == 0
    series = materialize(
        flagged_log.groupBy("ad_unit", *CELL_KEYS).agg(
            F.size(F.collect_set(F.when(is_valid, F.col("week_start")))).alias("weeks"),
            F.count_if(~is_valid).alias("invalid_rows"),
            F.count("*").alias("all_rows"),
            measures.sum_or_zero(
                F.when(is_valid, F.col("impressions_available"))
            ).alias("supply"),
        )
    )
    excluded_units = (
        series.groupBy("ad_unit")
        .agg(
            (F.sum("invalid_rows") * 100 > F.sum("all_rows") * max_ivt_pct).alias(
                "excluded"
            )
        )
        .filter("excluded")
    )
    return join_lookup(series.filter(F.col("weeks") > 0), excluded_units, ["ad_unit"])


def sellable_supply(
    flagged_log: DataFrame, max_ivt_pct: float = policy.MAX_UNIT_IVT_PCT
) -> DataFrame:
    """Return each audience's valid supply before and after excluding high-IVT placements."""
    excluded_supply = measures.sum_or_zero(F.when(F.col("excluded"), F.col("supply")))
    return (
        series_with_exclusions(flagged_log, max_ivt_pct)
        .groupBy(*CELL_KEYS)
        .agg(
            measures.sum_or_zero("supply").alias("valid_available"),
            excluded_supply.alias("excluded_available"),
            (measures.sum_or_zero("supply") - excluded_supply).alias(
                "sellable_available"
            ),
            F.count("excluded").alias("excluded_units"),
        )
    )
