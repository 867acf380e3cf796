"""Find exact Jaccard similarity edges within each neighbourhood, using blocks of bounded size.

Nearly every neighbourhood fits in one block. A larger one is hash-partitioned into blocks twice
with different salts, which connects most of a near-duplicate cluster into one large component, the
core. Sets with too many exclusive members cannot match anything and are pruned, which eliminates
clusters that only share a template. Only the remaining sets outside the core are then compared
against every block, so no edge between two components is missed. Further edges inside the core are
redundant and are not searched for. Each block returns a spanning forest rather than all pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    length,
    lit,
)

from tallyworks.llm.components import find_component_roots
from tallyworks.llm.frames import materialize_with_cleanup, materialize_narrow
from tallyworks.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    run_start_mask,
    pack_by_target,
    hash_partition,
    unpack,
)
from tallyworks.operators.joins import join_lookup

SETS_PER_BLOCK = 400

# A set larger than this many bytes counts as multiple sets, which bounds memory usage per block.
_BYTES_PER_SET = 16_000
_MATRIX_CELLS = 1 << 22


def find_spanning_edges(
    sets: DataFrame, min_percent: int, block_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` that span the components of each neighbourhood's similarity graph.

    ``sets`` is a materialized DataFrame with ``neighbourhood``, ``doc_id`` and ``members``, an
    array of distinct 64-bit values packed as bytes.
    """
    sets = sets.withColumn("node", col("doc_id"))
    block_fraction = greatest(length("members") / _BYTES_PER_SET, lit(1.0)) / block_size
    block_counts_df = materialize_narrow(
        sets.groupBy("neighbourhood").agg(ceil(F.sum(block_fraction)).alias("blocks"))
    )
    blocks_df = (
        sets.join(block_counts_df, "neighbourhood")
        .withColumn("deal", expr("explode(sequence(1, least(blocks, 2)))"))
        .withColumn("block", expr("pmod(xxhash64(doc_id, deal), blocks)"))
    )
    edges_df = materialize_with_cleanup(
        _find_block_edges(blocks_df, ["deal", "block"], min_percent)
    )

    oversized_df = block_counts_df.filter("blocks > 1")
    (n_split_blocks,) = oversized_df.agg(F.sum("blocks")).first()
    if not n_split_blocks:
        return edges_df.select("a", "b")
    roots_df = materialize_narrow(
        find_component_roots(edges_df.join(oversized_df, "neighbourhood"))
    )
    candidates_df = (
        _prune_unmatchable_sets(
            sets.join(oversized_df, "neighbourhood"), min_percent, n_split_blocks
        )
        .join(roots_df, "node", "left")
        .withColumns({"node": coalesce("root", "node"), "share": block_fraction})
    )
    cross_block_edges_df = materialize_with_cleanup(
        _find_block_edges(
            _meetings(materialize_with_cleanup(candidates_df)),
            ["low", "high"],
            min_percent,
        )
    )
    return (
        edges_df.join(oversized_df, "neighbourhood", "left_anti")
        .unionByName(cross_block_edges_df)
        .select("a", "b")
        .union(roots_df)
    )


def _prune_unmatchable_sets(
    sets: DataFrame, min_percent: int, n_buckets: int
) -> DataFrame:
    """Drop the sets whose upper bound on Jaccard similarity is below the threshold.

    The best possible match contains all of a set's shared members, but its size and its exclusive
    member count are each at least the neighbourhood's minimum.
    """
    sizes_df = sets.selectExpr(
        "neighbourhood", "doc_id", "length(members) div 8 AS size"
    )
    counts_df = materialize_narrow(
        sizes_df.join(
            _count_exclusive_members(sets, n_buckets), "doc_id", "left"
        ).fillna(0)
    )
    minima_df = counts_df.groupBy("neighbourhood").agg(
        F.min("size").alias("least_size"), F.min("own").alias("least_own")
    )
    min_union_expr = "greatest(size + least_own, own + least_size)"
    matchable_df = join_lookup(counts_df, minima_df, "neighbourhood").filter(
        f"100 * (size - own) >= {min_percent} * {min_union_expr}"
    )
    return sets.join(matchable_df, "doc_id", "left_semi")


def _count_exclusive_members(sets: DataFrame, n_buckets: int) -> DataFrame:
    """Count the members found in no other set as ``own`` per ``doc_id``, omitting zero counts."""

    def partition_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SETS_PER_BLOCK):
                chunk = batch.slice(start, SETS_PER_BLOCK)
                members = _unpack_members(chunk)
                doc_ids = np.repeat(
                    chunk["doc_id"].to_numpy(), [len(values) for values in members]
                )
                unique = np.unique_all(np.concatenate(members))
                # Emit at most two entries per value, which is enough to mark it as shared.
                entries = np.repeat(
                    np.arange(len(unique.values)), np.minimum(unique.counts, 2)
                )
                values = unique.values[entries]
                yield pack_by_target(
                    hash_partition(values, n_buckets),
                    doc_ids[unique.indices[entries]],
                    values,
                )

    def count_exclusive(packed_rows: pa.Table) -> pa.Table:
        doc_ids, values = unpack(packed_rows)
        _, first_indices, counts = np.unique(
            values, return_index=True, return_counts=True
        )
        return pa.table(
            list(np.unique_counts(doc_ids[first_indices[counts == 1]])),
            ["doc_id", "own"],
        )

    return (
        sets.select("doc_id", "members")
        .mapInArrow(partition_members, PACKED_BATCH_SCHEMA)
        .groupBy("target")
        .applyInArrow(count_exclusive, "doc_id long, own long")
        .groupBy("doc_id")
        .agg(F.sum("own").alias("own"))
    )


def _unpack_members(sets: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.int64) for packed in sets["members"].to_pylist()]


def _meetings(sets: DataFrame) -> DataFrame:
    """Replicate sets to their block pairs ``(low, high)``, where ``low`` is a non-core block."""
    components_df = sets.groupBy("neighbourhood", "node").agg(
        F.sum("share").alias("share")
    )
    layout_df = (
        components_df.groupBy("neighbourhood")
        .agg(
            expr("max_by(node, struct(share, node)) AS core"),
            expr("ceil(sum(share) - max(share)) AS outer_blocks"),
            expr("ceil(max(share)) AS core_blocks"),
        )
        .filter("outer_blocks > 0")
    )
    block_expr = """IF(node = core, outer_blocks + pmod(xxhash64(doc_id), core_blocks),
                  pmod(xxhash64(doc_id), outer_blocks))"""
    other_blocks_expr = (
        "explode(sequence(0, outer_blocks + IF(node = core, 0, core_blocks) - 1))"
    )
    return (
        join_lookup(sets, layout_df, "neighbourhood")
        .withColumn("block", expr(block_expr))
        .withColumn("other", expr(other_blocks_expr))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )


def _find_block_edges(
    sets: DataFrame, block_keys: list[str], min_percent: int
) -> DataFrame:
    def build_spanning_forest(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        nodes = block["node"].to_numpy()
        members = _unpack_members(block)
        sizes = np.array([len(values) for values in members])
        overlaps = _intersection_sizes(members)
        is_similar = 100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
        roots = nodes[_label_components(is_similar | (nodes[:, None] == nodes))]
        edge_mask = (roots != nodes) & run_start_mask(nodes)
        edges = pa.table(
            {"neighbourhood": block["neighbourhood"], "a": nodes, "b": roots}
        )
        return edges.filter(edge_mask)

    return (
        sets.select("neighbourhood", *block_keys, "node", "members")
        .groupBy("neighbourhood", *block_keys)
        .applyInArrow(build_spanning_forest, "neighbourhood long, a long, b long")
    )


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying column chunks of the incidence matrix.

    Only the off-diagonal entries are valid.
    """
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
        order
    ]
    is_run_start = run_start_mask(values[order])
    is_shared = ~(is_run_start & np.r_[is_run_start[1:], True])
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_width = _MATRIX_CELLS // len(sets)
    for start in range(0, n_columns, chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        chunk = np.zeros((len(sets), min(chunk_width, n_columns - start)), np.float32)
        chunk[set_indices[cells], columns[cells] - start] = 1
        overlaps += (chunk @ chunk.T).astype(np.int64)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row with the lowest row index in its connected component.

    ``adjacency`` must be symmetric and include self-loops.
    """
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
