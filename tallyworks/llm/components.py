"""Connected components over integer node ids, using iterative task-local graph contraction.

Each task contracts bounded batches of edges into stars. A node that appears in several stars
connects their centres, and the resulting, much smaller graph is solved recursively. Near-duplicate
edges have good locality, so two or three levels are usually enough, with one aggregation each.
High-degree nodes need no skew handling: each batch reduces them to one row before the shuffle.

Edges are sorted before batching to make task retries deterministic. A retried task produces the
same stars, so it does not matter which attempt a downstream task has read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_set,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from tallyworks.llm.frames import materialize_narrow
from tallyworks.operators.joins import join_lookup

EDGES_PER_BATCH = 1 << 20


def find_component_roots(
    edges: DataFrame, batch_size: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` of undirected edges ``(a, b)`` to ``root``, its component's lowest id."""
    return _find_roots_of_sorted_edges(
        edges.select("a", "b").sortWithinPartitions("b", "a"), batch_size
    )


def _find_roots_of_sorted_edges(edges: DataFrame, batch_size: int) -> DataFrame:
    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append([column.to_numpy() for column in batch.columns])
            n_buffered += len(batch)
            if n_buffered >= batch_size:
                yield _find_local_roots(np.hstack(buffer))
                buffer, n_buffered = [], 0
        if buffer:
            yield _find_local_roots(np.hstack(buffer))

    stars = edges.select("a", "b").mapInArrow(contract_edges, "node long, centre long")
    centres = stars.groupBy("node").agg(
        sort_array(collect_set("centre")).alias("centres")
    )
    nodes = materialize_narrow(centres)
    roots = nodes.selectExpr("node", "centres[0] AS root")

    centre_edges = nodes.selectExpr("centres[0] AS a", "explode(centres) AS b").filter(
        "a != b"
    )
    n_edges = centre_edges.count()
    if not n_edges:
        return roots
    # Assign each edge to the batches of both endpoints, so path lengths halve at every level.
    n_batches = -(-2 * n_edges // batch_size)
    batch_ids = array_distinct(
        array(*(pmod(xxhash64(end), lit(n_batches)) for end in "ab"))
    )
    partitioned = centre_edges.withColumn("batch", explode(batch_ids)).hint(
        "rebalance", "batch"
    )
    sorted_edges = partitioned.sortWithinPartitions("batch", "a", "b")
    centre_roots = _find_roots_of_sorted_edges(sorted_edges, batch_size).toDF(
        "root", "top"
    )
    return join_lookup(roots, centre_roots, "root", "left").selectExpr(
        "node", "nvl(top, root) AS root"
    )


def _find_local_roots(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node in a ``(2, n)`` edge array to the lowest node reachable through those edges."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    return pa.record_batch({"node": nodes, "centre": nodes[parents]})
