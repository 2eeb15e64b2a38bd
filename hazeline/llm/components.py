"""Connected components, computed in memory within a task or distributed over an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.llm.columns import salt_column
from hazeline.workspace import materialize


class DisjointSets:
    """Vectorized union-find over the integers in `range(size)`."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root (smallest member) of each node's set."""
        parent = self._parent
        roots = parent[nodes]
        while not np.array_equal(ancestors := parent[roots], roots):
            parent[roots] = parent[ancestors]
            roots = parent[roots]
        parent[nodes] = roots
        return roots

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            disjoint = left != right
            left, right = (
                np.minimum(left, right)[disjoint],
                np.maximum(left, right)[disjoint],
            )
            np.minimum.at(self._parent, right, left)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of the edges (`left`, `right`) to its component's minimum, `root`.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    2014), which takes a number of iterations logarithmic in the component size. The edge count
    never grows, each iteration is checkpointed, and the join on a star's centre is salted.
    """
    endpoints = F.greatest("left", "right").alias("node"), F.least(
        "left", "right"
    ).alias("root")
    stars = materialize(
        edges.select(*endpoints).filter(F.col("node") != F.col("root")).distinct()
    )
    while True:
        stars = materialize(_small_star(_large_star(stars)))
        if stars.filter("moved").count() == 0:
            return stars.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    salted = edges.withColumn("salt", salt_column(edges.sparkSession, "node"))
    candidates = edges.select(
        F.col("node").alias("root"), F.col("root").alias("beyond")
    )
    min_neighbours = (
        candidates.unionByName(salted.select("root", "salt"), allowMissingColumns=True)
        .groupBy("root")
        .agg(
            F.min("beyond").alias("beyond"),
            F.explode(F.collect_set("salt")).alias("salt"),
        )
    )
    return salted.join(
        min_neighbours.dropna().hint("merge"), ["root", "salt"], "left"
    ).select(
        "node",
        F.coalesce("beyond", "root").alias("root"),
        F.col("beyond").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to the node's minimum neighbour."""
    with_min_root = edges.withColumn(
        "lowest", F.min("root").over(Window.partitionBy("node"))
    )
    is_relinked = F.col("root") != F.col("lowest")
    return with_min_root.groupBy(
        F.when(is_relinked, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("root"),
    ).agg(F.bool_or(F.col("moved") | is_relinked).alias("moved"))
