"""Weekly series: one row per series with its values in an array, oldest first.

Rows are aggregated by week before being collected, so the array size is bounded by the number of
calendar weeks, regardless of the number of log rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast.functions.dates import add_weeks, week_number, weeks_between
from availcast.functions.measures import all_not_null

# ``collect_list`` is slow compared with ``sum``, so weeks are first pivoted into blocks of this
# size using conditional sums, and only the blocks are collected.
_BLOCK_WEEKS = 13


def weekly_series(
    df: DataFrame, group_cols: Sequence[str] = (), value_col: str = "avail"
) -> DataFrame:
    """Sum a column per group and ``week_start`` into ``values``, with ``n_obs`` and ``last_week``.

    Every series runs from its own first week to the table's latest, because a skipped week would
    shift its seasonal phase. Gaps and nulls are filled with 0. Groups with a null key are dropped.
    """
    slot_sums = (
        f"coalesce(sum(if(slot = {slot}, `{value_col}`, 0)), 0)"
        for slot in range(_BLOCK_WEEKS)
    )
    block = F.struct(
        F.max("week_start").alias("last_week"),
        F.min("week_start").alias("first_week"),
        "start",
        F.expr(f"array({', '.join(slot_sums)})").alias("values"),
    )
    blocks = (
        df.withColumn("slot", F.pmod(week_number("week_start"), F.lit(_BLOCK_WEEKS)))
        .withColumn("start", add_weeks("week_start", -F.col("slot")))
        .groupBy(*group_cols, "start")
        .agg(block.alias("block"))
    )
    # Spark computes the blocks only once if both branches read the same rows and columns. That is
    # why the latest week is taken from the whole block struct and null keys are filtered late.
    global_last_week = blocks.agg(F.max("block")["last_week"]).scalar()
    last_week = global_last_week if group_cols else F.array_max("blocks.last_week")
    collected = (
        blocks.groupBy(*group_cols)
        .agg(
            F.collect_list(F.when(all_not_null(group_cols), F.col("block"))).alias(
                "blocks"
            )
        )
        .filter(F.size("blocks") > 0)
        .select(
            *group_cols,
            F.sort_array("blocks").alias("blocks"),
            last_week.alias("last_week"),
        )
    )

    def pad_block(block: Column, index: Column) -> Column:
        next_start = F.coalesce(
            F.get("blocks", index + 1)["start"], add_weeks("last_week", 1)
        )
        gap_weeks = weeks_between(block["start"], next_start) - _BLOCK_WEEKS
        return F.concat(block["values"], F.array_repeat(F.lit(0), gap_weeks))

    first_block = F.get("blocks", 0)
    offset = weeks_between(first_block["start"], first_block["first_week"])
    length = weeks_between(first_block["first_week"], "last_week") + 1
    values = F.slice(F.flatten(F.transform("blocks", pad_block)), offset + 1, length)
    return collected.select(
        *group_cols, "last_week", length.alias("n_obs"), values.alias("values")
    )


def split_holdout(series: DataFrame, weeks: Column | int) -> DataFrame:
    """Move the last ``weeks`` values to ``held_out``, dropping series with no training data."""
    train_length = F.col("n_obs") - weeks
    return series.filter(train_length > 0).withColumns(
        {
            "held_out": F.slice("values", train_length + 1, weeks),
            "values": F.slice("values", 1, train_length),
            "n_obs": train_length,
            "last_week": add_weeks("last_week", -weeks),
        }
    )


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def array_slice_mean(values: Column | str, start: Column | int, length: int) -> Column:
    """Average ``length`` values from ``start``, which is 1-based or, if negative, from the end."""
    return array_sum(F.slice(values, start, length)) / length
