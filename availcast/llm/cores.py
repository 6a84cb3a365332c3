"""Leader-based pruning of pairwise comparisons in large groups of near-duplicates.

Each member of a large group is first compared with one representative, the *leader*. Members close
to the leader form the group's *core* and are known to match each other without being compared. Only
pairs with a member outside the core remain, so run time and shuffle size are linear rather than
quadratic in the size of a highly similar group.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast.llm.tiles import PairPredicate, Tile, map_tiles, without_cores
from availcast.operators.skew import join_lookup
from availcast.session import materialize_as_table

_BLOCK_BYTES = 4 << 20

# The leader comparison pass is worthwhile once a group fills this fraction of a block.
MIN_CORE_FRACTION = 1 / 8


class Groups(NamedTuple):
    """Group members and their core assignments."""

    members: DataFrame  # all members, ready for ``map_tiles``
    cores: DataFrame  # each core ``node``, including the leader, with its leader as ``parent``


def required_block_count(
    n_rows: Column, n_bytes: Column, max_rows: Column | float
) -> Column:
    """Return the block count for the given rows and bytes, at up to about ``max_rows`` each."""
    return F.least(
        F.ceil(F.greatest(n_rows / max_rows, n_bytes / _BLOCK_BYTES)), n_rows
    )


def find_cores(
    members: DataFrame, closeness: Callable[[Tile], PairPredicate], block_rows: int
) -> Groups:
    """Find the core of each multi-block group and recompute the group's block counts.

    ``members`` is read several times. It must contain ``node``, ``n_bytes``, ``group``, the group's
    ``leader`` and number of ``blocks``, and any columns that ``closeness`` reads from a tile.
    """
    large_groups = members.filter(F.col("blocks") > 1)
    if large_groups.isEmpty():
        return Groups(members, _build_leader_edges(large_groups.limit(0)))

    # Treat all non-leaders as the core so that only pairs involving the leader are compared.
    is_leader = F.col("node") == F.col("leader")
    leader_pass_input = large_groups.withColumns(
        {"in_core": ~is_leader, "core_blocks": F.col("blocks"), "blocks": F.lit(1)}
    )
    leader_matches = map_tiles(
        leader_pass_input,
        partial(_find_members_near_leader, closeness),
        ["group", "node"],
    )
    flagged = materialize_as_table(
        large_groups.join(
            leader_matches.withColumn("is_close", F.lit(True)),
            ["group", "node"],
            "left",
        ).select(
            "group",
            "node",
            "leader",
            "n_bytes",
            F.coalesce("is_close", is_leader).alias("in_core"),
        )
    )
    assignments = join_lookup(
        flagged.drop("leader", "n_bytes"), _block_counts(flagged, block_rows), ["group"]
    )
    reassigned = large_groups.drop("blocks").join(assignments, ["group", "node"])
    small_groups = without_cores(members.filter(F.col("blocks") == 1))
    return Groups(
        small_groups.unionByName(reassigned),
        _build_leader_edges(flagged.filter("in_core")),
    )


def _find_members_near_leader(
    closeness: Callable[[Tile], PairPredicate], tile: Tile
) -> np.ndarray:
    is_close = closeness(tile)
    is_near_leader = np.zeros(len(tile.rows), bool)
    for members, leader in tile.pairs():
        is_near_leader[members] = is_close(members, leader)
    return np.column_stack([tile.column("group"), tile.column("node")])[is_near_leader]


def _block_counts(members: DataFrame, block_rows: int) -> DataFrame:
    # Spread a large group over a few dozen tiles before letting its blocks grow to full size.
    max_rows = F.least(
        F.greatest(F.count("*"), F.lit(block_rows)) * MIN_CORE_FRACTION,
        F.lit(block_rows),
    )

    def count_blocks(condition: Column) -> Column:
        n_bytes = F.sum(F.when(condition, F.col("n_bytes")).otherwise(0))
        return required_block_count(F.count_if(condition), n_bytes, max_rows)

    in_core = F.col("in_core")
    return members.groupBy("group").agg(
        count_blocks(~in_core).alias("blocks"),
        count_blocks(in_core).alias("core_blocks"),
    )


def _build_leader_edges(members: DataFrame) -> DataFrame:
    return members.select("node", F.col("leader").alias("parent"))
