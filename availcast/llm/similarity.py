"""Similarity self-join with a pluggable similarity measure.

1. Compute a digest and a small sketch for each item. Deduplicate by digest, so exact duplicates
   need no comparisons regardless of how many there are.
2. Group sketches into hash buckets and prune pairs that cannot be similar. Keep only a spanning
   forest of the remaining candidate pairs; its connected components are the *neighbourhoods*.
3. Shuffle each item's full content to its single neighbourhood instead of to every bucket or pair.
   Verify the candidate pairs there to produce link counts and another spanning forest.

Large buckets and neighbourhoods are split into tiles, never truncated, and comparisons within
their cores are skipped. In a bucket, all candidate matches of the leader are already in its
component. In a neighbourhood, all members within half the maximum distance of the leader match
each other by the triangle inequality, so their links are counted exactly without enumeration.
"""

from collections.abc import Callable
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from availcast.llm.components import connected_components, union_components
from availcast.llm.cores import MIN_CORE_FRACTION, required_block_count, find_cores
from availcast.llm.tiles import PairPredicate, Tile, map_tiles
from availcast.operators.skew import join_lookup
from availcast.session import materialize_as_table

# Takes two arrays of member indices and returns the similarity of each pair.
PairSimilarity = Callable[[np.ndarray, np.ndarray], np.ndarray]

BLOCK_ROWS = 2048

# Prevents floating-point error from putting a pair of core members below the threshold.
_CORE_MARGIN = 1e-9


class SimilarityMeasure(Protocol):
    """Interface that a similarity measure must implement for the self-join."""

    threshold: float
    core_threshold: (
        float  # two items this similar to a third are guaranteed to meet the threshold
    )

    def summary(self, content: Column) -> Column:
        """Return a struct of ``digest`` (null if unmatchable), ``n_bytes`` and ``sketch``."""

    def buckets(self, summary: Column) -> Column:
        """Return an array of bucket keys; similar items very likely share one at the same index."""

    def screen(self, sketches: np.ndarray) -> PairPredicate:
        """Build a candidate pair filter from one row of sketch bytes per member."""

    def similarity(self, contents: pa.Array) -> PairSimilarity:
        """Build a function that computes exact pairwise similarity."""


def link_similar(
    items: DataFrame, measure: SimilarityMeasure, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Link items with similar ``content``; return ``n_links`` and ``root`` per integer ``node``.

    The root is the smallest node in the connected component. Rows with a null node are dropped.
    Rows with the same node are deduplicated, keeping the content with the smallest hash.
    """
    items = items.filter(F.col("node").isNotNull()).withColumn(
        "version", F.xxhash64("content")
    )
    summaries = materialize_as_table(
        items.select(
            "node", "version", measure.summary(F.col("content")).alias("summary")
        )
        .groupBy("node")
        .agg(F.min(F.struct("version", "summary")).alias("chosen"))
        .select("node", "chosen.*", "chosen.summary.digest")
    )
    representative = F.min(F.struct("node", "version", "summary"))
    unique_items = materialize_as_table(
        summaries.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(representative.alias("first"), F.count("*").alias("copies"))
        .select("digest", "first.*", "copies")
    )
    neighbourhoods = connected_components(
        _build_candidate_forest(unique_items, measure, block_rows)
    )
    links = materialize_as_table(
        _verify_links(items, unique_items, neighbourhoods, measure, block_rows)
    )
    roots = connected_components(links.filter(F.col("parent") < F.col("node")))
    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    results_by_digest = (
        unique_items.join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
            F.coalesce("root", "node").alias("root"),
        )
    )
    return join_lookup(
        summaries.select("node", "digest"), results_by_digest, ["digest"]
    ).select(
        "node",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "node").alias("root"),
    )


def _build_candidate_forest(
    unique_items: DataFrame, measure: SimilarityMeasure, block_rows: int
) -> DataFrame:
    bucket_keys = unique_items.select(
        "node", F.posexplode(measure.buckets(F.col("summary")))
    )
    node_buckets = bucket_keys.select("node", F.xxhash64("pos", "col").alias("bucket"))
    # Near-duplicates share many buckets. Key buckets by member set to process each set only once.
    group_id = F.bit_xor(F.xxhash64("node"))
    n_blocks = F.ceil(F.col("size") / (block_rows * MIN_CORE_FRACTION))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            group_id.alias("group"),
            F.min("node").alias("leader"),
        )
        .filter(F.col("size") > 1)
        .select("bucket", "group", "leader", n_blocks.alias("blocks"))
    )
    # Spark's size estimates ignore the explode, so hint sort-merge joins to prevent a broadcast.
    memberships = (
        join_lookup(node_buckets, shared_buckets.hint("merge"), ["bucket"], "inner")
        .groupBy("node")
        .agg(F.collect_set(F.struct("group", "leader", "blocks")).alias("groups"))
    )
    sketches = materialize_as_table(
        unique_items.join(memberships.hint("merge"), "node").select(
            "node", "summary.sketch", "groups"
        )
    )
    n_bytes = F.length("sketch").alias("n_bytes")
    members = sketches.select("node", "sketch", n_bytes, F.inline("groups"))
    members, cores = find_cores(
        members, partial(_build_candidate_filter, measure), block_rows
    )
    forest = map_tiles(
        members.drop("leader", "n_bytes"),
        partial(_screen_tile, measure),
        ["node", "parent"],
    )
    return forest.union(cores.filter(F.col("parent") < F.col("node")))


def _build_candidate_filter(measure: SimilarityMeasure, tile: Tile) -> PairPredicate:
    return measure.screen(tile.matrix("sketch"))


def _screen_tile(measure: SimilarityMeasure, tile: Tile) -> np.ndarray:
    nodes = tile.column("node")
    is_candidate = _build_candidate_filter(measure, tile)
    labels = np.arange(len(nodes))
    for left, right in tile.pairs(labels):
        mask = is_candidate(left, right)
        union_components(labels, left[mask], right[mask])
    return np.column_stack([nodes, nodes[labels]])[nodes != nodes[labels]]


def _verify_links(
    items: DataFrame,
    unique_items: DataFrame,
    neighbourhoods: DataFrame,
    measure: SimilarityMeasure,
    block_rows: int,
) -> DataFrame:
    leaders = neighbourhoods.select(F.col("root").alias("node"), "root").distinct()
    members = unique_items.join(
        neighbourhoods.union(leaders).toDF("node", "group"), "node"
    ).select("node", "version", "copies", "summary.sketch", "summary.n_bytes", "group")
    n_blocks = required_block_count(
        F.count("*"), F.sum("n_bytes"), block_rows * MIN_CORE_FRACTION
    )
    block_counts = members.groupBy("group").agg(n_blocks.alias("blocks"))
    members = materialize_as_table(
        join_lookup(members, block_counts, ["group"], "inner")
    )
    member_contents = items.join(members, ["node", "version"]).dropDuplicates(
        ["node", "version"]
    )
    member_contents = materialize_as_table(member_contents.drop("version")).withColumn(
        "leader", F.col("group")
    )
    build_core_filter = partial(
        _build_threshold_filter, measure, measure.core_threshold + _CORE_MARGIN
    )
    member_contents, cores = find_cores(member_contents, build_core_filter, block_rows)
    verified_links = map_tiles(
        member_contents, partial(_verify_tile, measure), ["node", "parent", "partners"]
    )
    return verified_links.union(
        _links_within_cores(cores.join(members.select("node", "copies"), "node"))
    )


def _links_within_cores(cores: DataFrame) -> DataFrame:
    core_sizes = cores.groupBy("parent").agg(F.sum("copies").alias("size"))
    return join_lookup(cores, core_sizes, ["parent"], "inner").select(
        "node", "parent", (F.col("size") - F.col("copies")).alias("partners")
    )


def _build_threshold_filter(
    measure: SimilarityMeasure, threshold: float, tile: Tile
) -> PairPredicate:
    similarity = measure.similarity(tile.rows["content"])
    return lambda left, right: similarity(left, right) >= threshold


def _verify_tile(measure: SimilarityMeasure, tile: Tile) -> np.ndarray:
    nodes = tile.column("node")
    copy_counts = tile.column("copies")
    predicates = _build_candidate_filter(measure, tile), _build_threshold_filter(
        measure, measure.threshold, tile
    )
    labels = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for left, right in tile.pairs():
        for predicate in predicates:
            mask = predicate(left, right)
            left, right = left[mask], right[mask]
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        union_components(labels, left, right)
    return np.column_stack([nodes, nodes[labels], link_counts])[link_counts > 0]
