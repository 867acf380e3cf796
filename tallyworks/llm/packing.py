"""Pack tokenized pieces into as few training sequences as possible.

Pieces are assigned by hash to fixed-size shards, so every shard has a similar length distribution,
and each shard is packed by bin completion. This leaves a few underfilled sequences per shard. Their
pieces are pooled and repacked, and the new plan is used wherever it needs fewer sequences. Planning
shuffles only the lengths, not the token data.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from tallyworks.errors import TallyError
from tallyworks.llm.bin_completion import complete_bins
from tallyworks.llm.frames import materialize_with_cleanup, unique_column_name
from tallyworks.llm.tokens import SEQUENCE_TOKENS
from tallyworks.operators.numbering import number_rows

PIECES_PER_SHARD = 16_384
COMPLETIONS_PER_SHARD = 20_000

_PLAN_SCHEMA = (
    "row long, rank long, length long, sequence_id long, offset long, filled long"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_size: int = PIECES_PER_SHARD,
    max_completions: int = COMPLETIONS_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises :class:`TallyError`. No piece is split or dropped, even if its id is null or duplicated.
    The search tries at most ``max_completions`` bin completions per shard and is never worse than
    best-fit decreasing. Ties in length are broken by a hash of the id, so the plan does not depend
    on how the input is partitioned.
    """
    row_id_col = unique_column_name(pieces, "row")
    pieces = materialize_with_cleanup(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    if not pieces.filter(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise TallyError(f"Every piece must have a length from 1 to {capacity}")

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, max_completions)

    def repack_shard(shard: pa.Table) -> pa.Table:
        plans = shard.drop_columns("shard"), _pack_shard(
            shard, capacity, max_completions
        )
        return min(plans, key=lambda plan: len(plan["sequence_id"].unique()))

    lengths_df = pieces.selectExpr(
        f"{row_id_col} AS row", "doc_id", "piece", "CAST(length AS long)"
    )
    ranked_df = number_rows(
        lengths_df, "rank", [xxhash64("doc_id", "piece"), "length", "row"]
    )
    plan_df = materialize_with_cleanup(
        ranked_df.selectExpr("row", "rank", "length", f"rank div {shard_size} AS shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLAN_SCHEMA)
    )

    underfilled_df = plan_df.filter(col("filled") < capacity)
    repacked_df = (
        underfilled_df.join(
            _reshard_sequences(underfilled_df, shard_size), "sequence_id"
        )
        .groupBy("shard")
        .applyInArrow(repack_shard, _PLAN_SCHEMA)
    )
    assignments_df = plan_df.filter(col("filled") == capacity).unionByName(repacked_df)
    assignments_df = materialize_with_cleanup(
        assignments_df.selectExpr(f"row AS {row_id_col}", "sequence_id", "offset")
    )
    return pieces.join(assignments_df, row_id_col).drop(row_id_col)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, ready for a training data loader.

    Each row has the sequence's ``length``, its unpadded ``token_ids``, and the ``doc_ids`` and
    ``offsets`` of its pieces, which can be used to build attention masks.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _reshard_sequences(plan: DataFrame, shard_size: int) -> DataFrame:
    """Assign whole sequences to new shards of about ``shard_size`` pieces."""
    sort_cols = ["sequence_id", "offset"]
    first_pieces_df = number_rows(plan.select(sort_cols), "place", sort_cols).filter(
        "offset = 0"
    )
    return first_pieces_df.selectExpr("sequence_id", f"place div {shard_size} AS shard")


def _pack_shard(shard: pa.Table, capacity: int, max_completions: int) -> pa.Table:
    """Build the packing plan for one shard. A sequence's id is the rank of its first piece."""
    shard = shard.select(["row", "rank", "length"]).sort_by([("rank", "descending")])
    pieces_by_length = defaultdict(list)
    for piece in shard.to_pylist():
        pieces_by_length[piece["length"]].append(piece)

    plan_rows = []
    for lengths in complete_bins(
        shard["length"].to_pylist(), capacity, max_completions
    ):
        first_piece = pieces_by_length[lengths[0]][-1]
        assignment = {
            "sequence_id": first_piece["rank"],
            "offset": 0,
            "filled": sum(lengths),
        }
        for length in lengths:
            plan_rows.append(pieces_by_length[length].pop() | assignment)
            assignment["offset"] += length
    return pa.Table.from_pylist(plan_rows)
