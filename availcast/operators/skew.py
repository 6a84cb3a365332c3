"""Skew-resistant joins, deduplication and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from availcast.functions.measures import all_not_null
from availcast.session import materialize

# Target rows per deduplication partition, and how many of them are sampled to detect hot keys.
_SLICE_ROWS = 250_000
_SAMPLES_PER_SLICE = 100


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key. Null join keys never match.

    No join strategy is forced: Spark broadcasts ``lookup`` if it is small enough, and otherwise
    splits the hot keys of ``rows`` across tasks. Skew join optimisation only applies to a join
    with its own shuffles, so the keys use null-safe equality, which hashes them differently from
    an adjacent aggregation on the same keys.

    If ``keys`` is empty, ``lookup`` must have at most one row, which is attached to every row.
    """
    if not keys:
        with_lookup = rows.withColumn("_only", lookup.select(F.struct("*")).scalar())
        if how == "inner":
            with_lookup = with_lookup.filter(F.col("_only").isNotNull())
        return with_lookup.select(*rows.columns, "_only.*")
    key_aliases = {key: f"_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases), [*conditions, all_not_null(keys)], how
    )
    return joined.drop(*key_aliases.values())


def distinct_by_range(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate rows, range-partitioned by ``order`` with a partition count scaled to the input.

    A plain ``distinct`` keeps every row of an input split in a hash table, at many times its size
    on disk. This repartitions first, so ``order`` should be nearly unique per row. Only rows with
    enough duplicates to skew a partition are deduplicated before the shuffle. These hot keys, at
    most a few per partition, are found by sampling, which affects balance but never the result.
    """
    num_partitions = rows.count() // _SLICE_ROWS + 1
    if num_partitions > 1:
        key_hash = F.xxhash64(*order)
        sampled = rows.select(key_hash.alias("place")).sample(
            _SAMPLES_PER_SLICE / _SLICE_ROWS, 0
        )
        hot_key_counts = (
            sampled.groupBy("place")
            .count()
            .filter(F.col("count") > _SAMPLES_PER_SLICE / 4)
        )
        if hot_hashes := [row.place for row in hot_key_counts.collect()]:
            is_hot_key = key_hash.isin(hot_hashes)
            rows = rows.filter(~is_hot_key).union(rows.filter(is_hot_key).distinct())
    return rows.repartitionByRange(num_partitions, *order).distinct()


def assign_range_slices(
    rows: DataFrame, order: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows by ``order`` and materialize them with the partition ID in ``slice``."""
    partitioned = (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions
        else rows.repartitionByRange(*order)
    )
    return materialize(partitioned.withColumn("slice", F.spark_partition_id()))


def running_totals(
    rows: DataFrame, by: Sequence[str], order: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a per-group running total for each amount, including the current row.

    A plain window would sort a whole group in one task. Instead, each range partition of a group
    is summed independently and then offset by the totals of the preceding partitions. ``order``
    must have no ties, and neither the keys nor the amounts may be null.
    """
    if not by:
        single_group = rows.withColumn("_all", F.lit(0))
        return running_totals(single_group, ["_all"], order, **amounts).drop("_all")

    partitioned = assign_range_slices(rows.withColumns(amounts), [*by, *order])
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*by, "slice").agg(
        *(F.sum(F.sum(name)).over(offset_window).alias(f"_{name}") for name in amounts)
    )
    running_window = (
        Window.partitionBy(*by, "slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = (
        (F.sum(name).over(running_window) + F.coalesce(f"_{name}", F.lit(0))).alias(
            name
        )
        for name in amounts
    )
    # Safe to broadcast: only one group can span each partition boundary, so there is at most one
    # offset row per partition.
    broadcast_offsets = F.broadcast(offsets.dropna())
    return partitioned.join(broadcast_offsets, [*by, "slice"], "left").select(
        *rows.columns, *totals
    )
