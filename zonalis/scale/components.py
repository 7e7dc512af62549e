"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.scale.joins import join_skewed
from zonalis.scale.scratch import ScratchTable


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(node, root)`` pairs from a two-column edge list.

    ``root`` is the smallest node in the component. The roots themselves have no row.
    """
    pairs = input_edges.toDF("a", "b").filter("a != b")
    checkpoint = ScratchTable(input_edges.sparkSession)
    edges = checkpoint.store(
        pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint.store(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_skewed(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "ifnull(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = join_skewed(edges, _min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with a single edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("count(*) > 1 AND bool_or(is_high) AS is_inner")
    )
    return nodes.filter("is_inner").isEmpty()
