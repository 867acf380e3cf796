"""Generate candidate pairs of similar sets using an LSH forest of MinHash signatures.

The method is from Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search"
(2005). A set has one path of MinHash labels in each tree. A tree is represented by its paths in
sorted order, so the sets with the longest common prefix are adjacent. Spark's range partitioning
spreads a dense region over many tasks.

For two sets of similarity s, the probability that their first :data:`MIN_DEPTH` labels match in no
tree is (1 - s**3)**24, which is 3e-8 at 0.8 and 4e-5 at 0.7. A pair can also be missed if so many
other sets share its prefix that the region depth increases. Sets in such dense regions are flagged
for an exact search.
"""

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, substring, transform

from tallyworks.llm.frames import materialize_with_cleanup

NUM_TREES = 24
TREE_DEPTH = 16
MIN_DEPTH = 3
REGION_SIZE = 8

_NUM_HASHES = NUM_TREES * TREE_DEPTH
_PATH_BYTES = 1 + TREE_DEPTH
_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 32, size=_NUM_HASHES, dtype=np.uint32) | 1
)
_MEMBERS_PER_BATCH = 256
# A pair at the threshold has about a one in a million chance of exceeding its expected sketch
# distance by this many standard deviations.
_TOLERATED_DEVIATIONS = 5

# A row is either a candidate pair or a partition boundary entry, which has a null partner.
_CANDIDATES_SCHEMA = "doc_id long, path binary, sketch binary, partner long"


def compute_signature(members: np.ndarray) -> tuple[bytes, bytes]:
    """Return the tree paths and one-bit MinHash sketch of a set of 64-bit hashes.

    Each path is prefixed with its tree index.
    """
    values = (members ^ members >> 32).astype(np.uint32) | 1
    min_hashes = np.full(_NUM_HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), _MEMBERS_PER_BATCH):
        permuted = values[start : start + _MEMBERS_PER_BATCH, None] * _MULTIPLIERS
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    # MinHash values are small, so rehash them before taking the top byte.
    labels = (min_hashes * _MULTIPLIERS >> 24).astype(np.uint8)
    paths = np.column_stack(
        [np.arange(NUM_TREES, dtype=np.uint8), labels.reshape(NUM_TREES, TREE_DEPTH)]
    )
    return paths.tobytes(), np.packbits(labels & 1).tobytes()


def explode_paths() -> Column:
    """Explode the ``paths`` column into one ``path`` row per tree."""
    starts = expr(f"sequence(1, {NUM_TREES * _PATH_BYTES}, {_PATH_BYTES})")
    paths = transform(starts, lambda start: substring("paths", start, _PATH_BYTES))
    return explode(paths).alias("path")


def candidate_pairs(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs ``(a, b)`` whose similarity may reach ``threshold``.

    ``signatures`` has columns ``doc_id``, ``paths`` and ``sketch``. In each tree, a set is paired
    with its two neighbours and with the rest of its region, unless the Hamming distance between
    their sketches is too large. A cluster of similar sets is therefore connected by a number of
    pairs that is linear in its size.

    When more than :data:`REGION_SIZE` sets share the first :data:`MIN_DEPTH` labels, less similar
    sets can sort between two matching ones. Each set in such a dense region also gets exactly one
    self-pair, which flags that its matches among these sets need a separate search.
    """
    mismatch_prob = (1 - threshold) / 2
    stddev = sqrt(_NUM_HASHES * mismatch_prob * (1 - mismatch_prob))
    max_distance = _NUM_HASHES * mismatch_prob + _TOLERATED_DEVIATIONS * stddev

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _scan_partition(batches, max_distance)

    entries_df = signatures.select("doc_id", explode_paths(), "sketch")
    candidates_df = materialize_with_cleanup(
        entries_df.orderBy("path", "doc_id").mapInArrow(
            find_candidates, _CANDIDATES_SCHEMA
        )
    )
    # Each partition emits a small, bounded number of boundary entries, regardless of input size.
    boundary_df = (
        candidates_df.filter("partner IS NULL")
        .drop("partner")
        .distinct()
        .repartition(1)
    )
    cross_partition_df = materialize_with_cleanup(
        boundary_df.sortWithinPartitions("path", "doc_id").mapInArrow(
            find_candidates, _CANDIDATES_SCHEMA
        )
    )
    pairs_df = candidates_df.unionByName(cross_partition_df).selectExpr(
        "doc_id AS a", "partner AS b"
    )
    return pairs_df.filter("a != b").union(pairs_df.filter("a = b").distinct())


def region_depths(prefix_lengths: np.ndarray) -> np.ndarray:
    """Return each path's shortest prefix length shared by at most :data:`REGION_SIZE` paths.

    ``prefix_lengths`` holds the common prefix lengths of consecutive sorted paths. The depth is
    :data:`MIN_DEPTH` in sparse regions and increases with density.
    """
    padded = np.pad(prefix_lengths, REGION_SIZE)
    window_minima = sliding_window_view(padded, REGION_SIZE).min(axis=1)
    return np.maximum(
        sliding_window_view(window_minima, REGION_SIZE + 1).max(axis=1) + 1, MIN_DEPTH
    )


def _scan_partition(
    batches: Iterator[pa.RecordBatch], max_distance: float
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs of one sorted partition, along with its boundary entries."""
    tail = None
    for batch in batches:
        entries = batch if tail is None else pa.concat_batches([tail, batch])
        if tail is None or len(tail) < REGION_SIZE:
            yield _with_null_partner(entries[:REGION_SIZE])
        yield _pair_entries(entries, max_distance)
        tail = entries[-REGION_SIZE:]
    if tail is not None:
        yield _with_null_partner(tail)


def _pair_entries(entries: pa.RecordBatch, max_distance: float) -> pa.RecordBatch:
    doc_ids = entries["doc_id"].to_numpy()
    paths = _to_matrix(entries["path"], np.uint8)
    sketches = _to_matrix(entries["sketch"], np.uint64)
    prefix_lengths = (
        np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1) - 1
    )
    depths = region_depths(prefix_lengths)

    dense_ids = doc_ids[depths > MIN_DEPTH]
    left_chunks = [dense_ids]
    right_chunks = [dense_ids]
    shared_depths = prefix_lengths
    required_depths = MIN_DEPTH
    for offset in range(1, REGION_SIZE):
        rows = np.flatnonzero(shared_depths >= required_depths)
        distances = np.bitwise_count(sketches[rows] ^ sketches[rows + offset]).sum(
            axis=1
        )
        rows = rows[distances <= max_distance]
        left_chunks.append(doc_ids[rows])
        right_chunks.append(doc_ids[rows + offset])
        shared_depths = np.minimum(shared_depths[:-1], prefix_lengths[offset:])
        required_depths = depths[: len(shared_depths)]

    left_ids = np.concatenate(left_chunks)
    right_ids = np.concatenate(right_chunks)
    nulls = pa.nulls(len(left_ids), pa.binary())
    return pa.record_batch(
        {"doc_id": left_ids, "path": nulls, "sketch": nulls, "partner": right_ids}
    )


def _with_null_partner(entries: pa.RecordBatch) -> pa.RecordBatch:
    return entries.append_column("partner", pa.nulls(len(entries), pa.int64()))


def _to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(len(values), -1)
