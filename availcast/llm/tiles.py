"""Pairwise comparison within groups, split into tasks of bounded size.

Each group is hash-partitioned into blocks, and each pair of blocks forms a tile. Every pair of
members belongs to exactly one tile, and a large group's tiles are distributed across the cluster.
Pairs exist only as index arrays within a task and are never materialized as rows.

A group may have a *core*, whose members do not need to be compared with each other. Core members
go into separate blocks, numbered from -1 downwards, which are paired only with non-core blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Takes two arrays of member indices and returns a boolean mask of the pairs that pass.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_TILE_KEY = ("group", "low_block", "high_block")
_PAIRS_PER_BATCH = 1 << 16
_ROWS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Tile:
    """The members of one or two blocks, sorted by ascending ``node``."""

    rows: pa.RecordBatch

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy(zero_copy_only=False)

    def matrix(self, name: str) -> np.ndarray:
        """Return a fixed-length binary column as a byte matrix with one row per member."""
        return np.frombuffer(b"".join(self.column(name)), np.uint8).reshape(
            len(self.rows), -1
        )

    def pairs(
        self, labels: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the tile's index pairs in batches of bounded size.

        Pairs with equal ``labels`` are skipped. The caller may update the labels during iteration.
        """
        is_low = self.column("block") == self.column("low_block")
        is_high = self.column("block") == self.column("high_block")
        left_indices = np.flatnonzero(is_low)
        right_indices = np.flatnonzero(is_high)
        chunk_size = max(_PAIRS_PER_BATCH // max(len(right_indices), 1), 1)
        for start in range(0, len(left_indices), chunk_size):
            left_chunk = left_indices[start : start + chunk_size, None]
            pair_mask = (left_chunk < right_indices) | ~is_low[right_indices]
            if labels is not None:
                pair_mask &= labels[left_chunk] != labels[right_indices]
            left, right = np.nonzero(pair_mask)
            if len(left):
                yield left_chunk[left, 0], right_indices[right]


def map_tiles(
    members: DataFrame, function: Callable[[Tile], np.ndarray], outputs: list[str]
) -> DataFrame:
    """Apply ``function`` to each tile and return its integer rows with column names ``outputs``.

    ``members`` needs integer ``node``, ``group`` and ``blocks`` (the group's block count) columns.
    If ``in_core`` is present, core members are partitioned into ``core_blocks`` additional blocks.
    """
    if "in_core" not in members.columns:
        members = without_cores(members)
    in_core = F.col("in_core")
    node_hash = F.xxhash64("node")
    block = F.when(in_core, -1 - F.pmod(node_hash, "core_blocks")).otherwise(
        F.pmod(node_hash, "blocks")
    )
    first_paired_block = F.when(in_core, 0).otherwise(-F.col("core_blocks"))
    block_members = members.filter(F.col("blocks") > 0).withColumn("block", block)
    replicated = block_members.withColumn(
        "other", F.explode(F.sequence(first_paired_block, F.col("blocks") - 1))
    )
    tiles = replicated.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    ).drop("other", "blocks", "in_core", "core_blocks")
    # Most tiles have two or three rows, too few to justify the overhead of one UDF call per tile.
    sorted_tiles = tiles.repartition(*_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "node"
    )
    schema = ", ".join(f"{name} long" for name in outputs)
    return sorted_tiles.mapInArrow(partial(_apply_to_tiles, function, outputs), schema)


def without_cores(members: DataFrame) -> DataFrame:
    """Mark all members as non-core so that every pair within a group is compared."""
    return members.withColumns({"in_core": F.lit(False), "core_blocks": F.lit(0)})


def _apply_to_tiles(
    function: Callable[[Tile], np.ndarray],
    outputs: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    results, buffered_size = [], 0
    for slices in _split_tiles(batches):
        results.append(
            function(Tile(slices[0] if len(slices) == 1 else pa.concat_batches(slices)))
        )
        buffered_size += 1 + len(results[-1])
        if buffered_size >= _ROWS_PER_BATCH:
            yield pa.record_batch(list(np.concatenate(results).T), names=outputs)
            results, buffered_size = [], 0
    if results:
        yield pa.record_batch(list(np.concatenate(results).T), names=outputs)


def _split_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield the record batch slices for each tile. A tile may span multiple batches."""
    current_key, slices = None, []
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            key = keys[start].tolist()
            if slices and key != current_key:
                yield slices
                slices = []
            current_key = key
            slices.append(batch.slice(start, end - start))
    if slices:
        yield slices
