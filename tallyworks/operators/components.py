"""Connected components by alternating star contraction.

The algorithm is from Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components
in MapReduce and Beyond" (2014). The iteration count grows logarithmically with the length of the
longest path, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyworks.operators.joins import join_lookup
from tallyworks.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of undirected edges ``(a, b)`` to ``root``, its component's smallest node.

    Roots and isolated nodes are omitted from the result.
    """
    directed_edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        join_lookup(
            edges, min_neighbours.withColumnRenamed("high", "low"), "low", "left"
        )
        .selectExpr("high", "coalesce(lowest, low) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    return (
        join_lookup(edges, min_neighbours, "high")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, true AS points), struct(low AS node, false AS points)))"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("any(points) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
