"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from availcast.operators.skew import join_lookup
from availcast.session import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Every edge must point from a ``node`` to a smaller ``parent``. In each iteration, a node keeps
    only its smallest parent, transfers its other edges to that parent, and then shortcuts to its
    grandparent (Liu and Tarjan, 2019). Path lengths halve in each iteration, and the edge count
    never grows. Edges are only aggregated map-side or joined, so no task has to hold all the edges
    of a high-degree node.
    """
    edges = edges.select("node", "parent")
    while True:
        edges = materialize_as_table(edges.distinct())
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("root"))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "root")
        grandparents = min_parents.select(
            F.col("node").alias("parent"), F.col("root").alias("grandparent")
        )
        joined = join_lookup(
            join_lookup(edges, min_parents, ["node"], "inner"), grandparents, ["parent"]
        )
        src = F.when(F.col("parent") == F.col("root"), F.col("node")).otherwise(
            F.col("root")
        )
        dst = F.coalesce("grandparent", "parent")
        edges = joined.filter(src != dst).select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("is_parent").alias("is_root"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_root") == 0) & (F.col("n") > 1)).count() == 0


def union_components(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components connected by the given edges, updating ``labels`` in place.

    ``labels`` maps each index to the smallest index in its component.
    """
    while len(left):
        left, right = labels[left], labels[right]
        needs_merge = left != right
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents
