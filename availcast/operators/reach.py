"""Count distinct visitors, exactly or with HyperLogLog sketches that merge without visitor IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast.functions.arithmetic import percent
from availcast.functions.dates import mondays, utc_date, week_of
from availcast.operators.deals import rename_targets_to_cell_keys
from availcast.operators.skew import join_lookup
from availcast.policy import CELL_KEYS
from availcast.session import materialize, materialize_as_table

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def monthly_unique_visitors(requests: DataFrame) -> DataFrame:
    """Estimate unique visitors per UTC month, for each segment and for the network."""
    month = F.trunc(utc_date("requested_at"), "month").alias("month_start")
    sketches = _visitor_sketches(requests, month, "user_segment")
    grouping_sets = [["month_start", "user_segment"], ["month_start"]]
    return (
        sketches.groupingSets(grouping_sets, "month_start", "user_segment")
        .agg(
            F.when(F.grouping("user_segment") == 1, "all")
            .otherwise("segment")
            .alias("scope"),
            _estimate_unique_visitors().alias("visitors"),
        )
        .select("month_start", "scope", "user_segment", "visitors")
    )


def deal_reach(requests: DataFrame, deals: DataFrame) -> DataFrame:
    """Count each deal's flight days with request data and estimate its audience's reach on them.

    Requests are aggregated to one sketch per audience and day. Deals with the same audience and the
    same flight dates, after clipping to the request data, share one merge of those sketches.
    """
    day = utc_date("requested_at").alias("day")
    daily_sketches = materialize(
        _visitor_sketches(requests.dropna(subset=CELL_KEYS), *CELL_KEYS, day)
    )
    date_bounds = daily_sketches.agg(
        F.min("day").alias("first_traced"), F.max("day").alias("last_traced")
    )

    flight_keys = [*CELL_KEYS, "first_day", "last_day"]
    has_valid_dates = F.col("start_date") <= F.col("end_date")
    clipped_deals = join_lookup(
        rename_targets_to_cell_keys(deals), date_bounds, ()
    ).withColumns(
        {
            "first_day": F.when(
                has_valid_dates, F.greatest("start_date", "first_traced")
            ),
            "last_day": F.when(has_valid_dates, F.least("end_date", "last_traced")),
        }
    )
    flight_weeks = (
        clipped_deals.select(*flight_keys)
        .distinct()
        .withColumn(
            "week", F.explode(mondays(week_of("first_day"), week_of("last_day")))
        )
    )
    flight_reach = (
        flight_weeks.join(
            daily_sketches.withColumn("week", week_of("day")), [*CELL_KEYS, "week"]
        )
        .filter(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .groupBy(*flight_keys)
        .agg(
            F.count("*").alias("traced_days"),
            _estimate_unique_visitors().alias("reach"),
        )
    )
    return (
        join_lookup(clipped_deals, flight_reach, flight_keys)
        .select("rfp_id", "traced_days", "reach")
        .fillna(0)
    )


def segment_overlap(requests: DataFrame) -> DataFrame:
    """Compute exact segment, intersection and union sizes for segment pairs that share a visitor.

    Pairs come from a self-join on ``visitor_id`` and are partially aggregated before the shuffle.
    """
    visits = requests.select("visitor_id", "user_segment").dropna()
    memberships = materialize_as_table(visits.distinct())
    segment_sizes = memberships.groupBy("user_segment").count()
    left, right = (memberships.toDF("visitor_id", f"segment_{side}") for side in "ab")
    pairs = (
        join_lookup(left, right, ["visitor_id"], "inner")
        .filter(F.col("segment_a") < F.col("segment_b"))
        .groupBy("segment_a", "segment_b")
        .agg(F.count("*").alias("shared_visitors"))
    )
    for side in "ab":
        join_key = f"segment_{side}"
        pairs = join_lookup(
            pairs, segment_sizes.toDF(join_key, f"visitors_{side}"), [join_key]
        )
    combined_reach = (
        F.col("visitors_a") + F.col("visitors_b") - F.col("shared_visitors")
    )
    return pairs.select(
        "segment_a",
        "segment_b",
        "visitors_a",
        "visitors_b",
        "shared_visitors",
        combined_reach.alias("combined_reach"),
        percent("shared_visitors", combined_reach).alias("overlap_pct"),
    )


def _visitor_sketches(requests: DataFrame, *by: Column | str) -> DataFrame:
    identified = requests.dropna(subset=["visitor_id"])
    return identified.groupBy(*by).agg(
        F.hll_sketch_agg("visitor_id", _HLL_LG_CONFIG_K).alias("sketch")
    )


def _estimate_unique_visitors() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))
