"""Tests for tiling and connected components, which both similarity joins use."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from availcast.llm.components import connected_components, union_components
from availcast.llm.tiles import map_tiles
from tests.llm.corpus import brute_force_link_summary
from tests.support import collect_by_key


@pytest.mark.usefixtures("as_on_a_cluster")
def test_tiles_are_bounded_and_cover_each_group_pair_once(spark, sql_settings):
    sql_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def list_pairs(tile):
        nodes = tile.column("node")
        pairs = [
            [*sorted(nodes[[a, b]]), len(nodes)]
            for p in tile.pairs()
            for a, b in zip(*p)
        ]
        return np.array(pairs, np.int64).reshape(-1, 3)

    group = F.when(F.col("id") < 100, 0).otherwise(F.col("id") % 2 + 1)
    members_df = spark.range(106).select(
        F.col("id").alias("node"), group.alias("group")
    )
    members_df = members_df.withColumn(
        "blocks", F.get(F.lit([10, 1, 5]), F.col("group").cast("int"))
    )
    rows = map_tiles(members_df, list_pairs, ["left", "right", "size"]).collect()
    groups = [range(100), [100, 102, 104], [101, 103, 105]]
    assert sorted(row[:2] for row in rows) == sorted(
        p for g in groups for p in combinations(g, 2)
    )
    assert max(row.size for row in rows) < 40


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-30, 30), 60)
    pairs = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(100, 150)),
        (200, 201),
        (200, 202),
    ]
    edges = [(max(pair), min(pair)) for pair in pairs]
    nodes = sorted({node for pair in pairs for node in pair})
    summary = brute_force_link_summary(
        nodes, lambda a, b: (max(a, b), min(a, b)) in edges
    )
    roots = {node: root for node, (_, root) in summary.items()}

    result_df = connected_components(
        spark.createDataFrame(edges * 2, "node long, parent long")
    )
    assert collect_by_key(result_df, "node", "root") == {
        n: root for n, root in roots.items() if root != n
    }
    labels = np.arange(len(nodes))
    union_components(labels, *np.searchsorted(nodes, pairs).T)
    assert [nodes[label] for label in labels] == [roots[node] for node in nodes]
