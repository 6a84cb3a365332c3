"""Flight dates, weekly demand and overlap detection for booked deals.

A flight runs from ``start_date`` to ``end_date``, inclusive. A deal is *active* in a Monday-based
week if its flight covers at least four days of that week.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from availcast import policy
from availcast.functions import measures
from availcast.functions.arithmetic import safe_divide, whole_impressions
from availcast.functions.dates import (
    add_weeks,
    monday_on_or_after,
    mondays,
    week_of,
    weeks_between,
)
from availcast.operators.skew import join_lookup
from availcast.policy import CELL_KEYS
from availcast.sources.schemas import TEXT, columns, records_table

TARGET_COLUMNS = ("target_segment", "target_device")


def rename_targets_to_cell_keys(deals: DataFrame) -> DataFrame:
    """Rename the deal targeting columns to match the log's cell keys."""
    return deals.withColumnsRenamed(dict(zip(TARGET_COLUMNS, CELL_KEYS, strict=True)))


def weekly_need(pacing_weeks: int = policy.PACING_WEEKS) -> Column:
    """Return a deal's unrounded demand per active week."""
    return F.col("committed_impressions") / pacing_weeks


def whole_weekly_demand(pacing_weeks: int = policy.PACING_WEEKS) -> Column:
    """Return a deal's demand per active week, truncated to whole impressions."""
    return whole_impressions("committed_impressions", pacing_weeks)


def select_deals(deals: DataFrame, deal_ids: DataFrame | Iterable[str]) -> DataFrame:
    """Look up deals from an iterable or DataFrame of ids; ``is_booked`` is false for unknown ids."""
    if not isinstance(deal_ids, DataFrame):
        deal_ids = records_table(
            deals.sparkSession, zip(deal_ids), columns(rfp_id=TEXT)
        )
    booked_deals = deals.withColumn("is_booked", F.lit(True))
    joined = deal_ids.select("rfp_id").distinct().join(booked_deals, "rfp_id", "left")
    return joined.select(
        "rfp_id",
        F.col("is_booked").isNotNull().alias("is_booked"),
        "advertiser",
        "committed_impressions",
        weekly_need().alias("weekly_impressions"),
    )


def campaign_calendar(
    df: DataFrame, start_col: str = "start_date", num_weeks: int = policy.HORIZON_WEEKS
) -> DataFrame:
    """Explode each row into consecutive Mondays from its start date on, numbered by ``week_no``."""
    numbered = df.dropna(subset=[start_col]).withColumn(
        "week_no", F.explode(F.sequence(F.lit(1), F.lit(num_weeks)))
    )
    return numbered.withColumn(
        "week_start", add_weeks(monday_on_or_after(start_col), F.col("week_no") - 1)
    )


def with_active_span(
    deals: DataFrame, min_days: int = policy.MIN_ACTIVE_DAYS
) -> DataFrame:
    """Add the ``first_active`` and ``last_active`` week starts; both null if no week is active."""
    first_week = monday_on_or_after(F.date_sub("start_date", 7 - min_days))
    last_week = week_of(F.date_sub("end_date", min_days - 1))
    has_active_week = (F.datediff("end_date", "start_date") >= min_days - 1) & (
        first_week <= last_week
    )
    return deals.withColumns(
        {
            "first_active": F.when(has_active_week, first_week),
            "last_active": F.when(has_active_week, last_week),
        }
    )


def active_weeks(
    deals: DataFrame, first_week: Column | None = None, last_week: Column | None = None
) -> DataFrame:
    """Return one row per deal and active week, optionally bounded by the given Mondays."""
    spans = with_active_span(deals).filter(F.col("first_active").isNotNull())
    if first_week is not None:
        spans = spans.withColumn("first_active", F.greatest("first_active", first_week))
    if last_week is not None:
        spans = spans.withColumn("last_active", F.least("last_active", last_week))
    week = F.explode(mondays("first_active", "last_active")).alias("week_start")
    return spans.select(*deals.columns, week)


def pace_commitments(
    deals: DataFrame,
    pacing_weeks: int = policy.PACING_WEEKS,
    min_days: int = policy.MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Allocate each deal's volume to the weeks its flight overlaps, using two pacing methods.

    ``weekly_committed`` allocates a fixed fraction per active week, as the booking checks do, so it
    over- or under-books flights not ``pacing_weeks`` long. ``even_committed`` sums to the volume.
    """
    flights = with_active_span(rename_targets_to_cell_keys(deals), min_days).filter(
        "start_date <= end_date"
    )
    flight_weeks = flights.withColumn(
        "week_start", F.explode(mondays(week_of("start_date"), week_of("end_date")))
    )
    last_day = F.least("end_date", F.date_add("week_start", 6))
    flight_days = F.datediff(last_day, F.greatest("start_date", "week_start")) + 1
    even_demand = safe_divide(
        "committed_impressions", weeks_between("first_active", "last_active") + 1
    )
    return flight_weeks.select(
        "rfp_id",
        "week_start",
        *CELL_KEYS,
        flight_days.alias("flight_days"),
        F.when(flight_days >= min_days, weekly_need(pacing_weeks))
        .otherwise(0.0)
        .alias("weekly_committed"),
        F.when(flight_days >= min_days, even_demand)
        .otherwise(0.0)
        .alias("even_committed"),
    )


def demand_deltas(deals: DataFrame, by: Sequence[str], **amounts: Column) -> DataFrame:
    """Collect, per group, the weekly deltas in the totals of ``amounts`` over active deals.

    Each deal emits two deltas regardless of flight length, summed to at most one per group and week.
    """

    def build_delta(week: Column, sign: int) -> Column:
        signed_amounts = (
            (amount * sign).alias(name) for name, amount in amounts.items()
        )
        return F.struct(week.alias("from_week"), *signed_amounts)

    deltas = F.array(
        build_delta(F.col("first_active"), 1),
        build_delta(add_weeks("last_active", 1), -1),
    )
    return (
        with_active_span(rename_targets_to_cell_keys(deals))
        .dropna(subset=[*by, "first_active"])
        .select(*by, F.inline(deltas))
        .groupBy(*by, "from_week")
        .agg(*(measures.sum_or_zero(name).alias(name) for name in amounts))
        .groupBy(*by)
        .agg(F.collect_list(F.struct("from_week", *amounts)).alias("demand_steps"))
    )


def with_demand(
    weekly_df: DataFrame, deltas: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the cumulative sums of ``demand_deltas`` as of each row's week; 0 if there are no deals."""
    amount_cols = deltas.schema["demand_steps"].dataType.elementType.names[1:]
    deltas_to_date = F.filter(
        "demand_steps", lambda delta: delta["from_week"] <= F.col("week_start")
    )
    zero = F.lit(0).cast("long")
    totals = {
        name: F.coalesce(
            F.aggregate(deltas_to_date[name], zero, lambda acc, x: acc + x), zero
        )
        for name in amount_cols
    }
    return join_lookup(weekly_df, deltas, by).withColumns(totals).drop("demand_steps")


def flight_conflicts(deals: DataFrame) -> DataFrame:
    """For each valid deal, count the other deals with the same audience and an overlapping flight.

    Uses each audience's daily running totals to avoid a pairwise self-join: the overlapping deals
    are those started by the deal's end date, minus those that ended before its start date.
    """
    flight_keys = [*CELL_KEYS, "start_date", "end_date"]
    valid_deals = (
        rename_targets_to_cell_keys(deals)
        .dropna(subset=CELL_KEYS)
        .filter("start_date <= end_date")
        .select(
            "rfp_id",
            *flight_keys,
            F.coalesce("committed_impressions", F.lit(0)).alias("volume"),
        )
    )
    start = F.col("start_date")
    end = F.col("end_date")
    days_in_flight = F.filter("days", lambda day: day["day"].between(start, end))
    first_day = F.element_at("during", 1)
    last_day = F.element_at("during", -1)
    overlaps = (
        valid_deals.select(*flight_keys)
        .distinct()
        .join(_cumulative_flight_counts(valid_deals), list(CELL_KEYS))
        .withColumn("during", days_in_flight)
        .select(
            *flight_keys,
            (last_day["started"] - first_day["ended"]).alias("deals"),
            (last_day["volume_started"] - first_day["volume_ended"]).alias(
                "impressions"
            ),
            F.array_max("during.running").alias("peak_concurrent"),
        )
    )
    return join_lookup(valid_deals, overlaps, flight_keys).select(
        "rfp_id",
        (F.col("deals") - 1).alias("rival_deals"),
        (F.col("impressions") - F.col("volume")).alias("rival_impressions"),
        "peak_concurrent",
    )


def _cumulative_flight_counts(flights: DataFrame) -> DataFrame:
    """Collect each audience's running totals of started and ended flights on the days they change."""
    events = F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(True).alias("begins")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(False).alias("begins")),
    )
    is_start = F.col("begins")
    volume = F.col("volume")
    daily_aggs = {
        "started": F.count_if(is_start),
        "ended": F.count_if(~is_start),
        "running": F.count_if(is_start) - F.count_if(~is_start),
        "volume_started": measures.sum_or_zero(F.when(is_start, volume)),
        "volume_ended": measures.sum_or_zero(F.when(~is_start, volume)),
    }
    running_window = Window.partitionBy(*CELL_KEYS).orderBy("day")
    return (
        flights.select(*CELL_KEYS, "volume", F.inline(events))
        .groupBy(*CELL_KEYS, "day")
        .agg(
            *(
                F.sum(delta).over(running_window).alias(name)
                for name, delta in daily_aggs.items()
            )
        )
        .groupBy(*CELL_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("day", *daily_aggs))).alias("days"))
    )
