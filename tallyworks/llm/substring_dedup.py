"""Substring deduplication using Rabin-Karp hashes of all fixed-length word windows.

Each window has two hashes: one selects its bucket, and the other (the fingerprint) identifies it
within that bucket. The bucket count scales with the corpus to keep about a million windows per
bucket, so per-task memory and the false positive rate (below 1e-12 per window) stay constant.

Map-side deduplication limits skew: even a window found in a third of the corpus is sent to its
bucket only once per million-window chunk. Fingerprints are shuffled to their buckets in packed
batches, and the duplicates are then shuffled to document shards, which are also bounded in size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tallyworks.llm.frames import select_keyed_texts, materialize_with_cleanup
from tallyworks.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    run_start_mask,
    collect_lists_by_key,
    pack_by_target,
    hash_partition,
    unpack,
)
from tallyworks.llm.spans import SPAN_REMOVAL_SCHEMA, remove_spans, window_spans
from tallyworks.llm.tasks import annotate
from tallyworks.llm.words import SECOND_HASH_BASE, window_hashes, word_hashes

WINDOW_WORDS = 13
TEXT_BYTES_PER_BUCKET = 8 << 20

_WINDOWS_PER_CHUNK = 1 << 20
# Use several buckets per shuffle partition to balance partition sizes.
_MIN_BUCKETS_PER_PARTITION = 4


def remove_repeated_windows(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_bytes: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove runs of ``window`` whitespace-delimited words that also occur in a lower-id document.

    Returns the documents with deduplicated ``text``, plus ``n_words`` (before removal),
    ``n_removed`` and the merged ``removed_spans``. Matching uses the original text. Duplicates
    within a document and texts shorter than a window are kept; null text becomes an empty string.
    Rows with the same id never match each other. Rows with a null id are excluded from matching.
    """
    duplicates_df = materialize_with_cleanup(
        find_repeated_windows(docs, window, bucket_bytes)
    ).toDF("doc_id", "removed_spans")
    joined_df = docs.drop("removed_spans").join(duplicates_df, "doc_id", "left")
    return annotate(
        joined_df,
        partial(_remove_repeated_windows, window),
        SPAN_REMOVAL_SCHEMA,
        "removed_spans",
    )


def find_repeated_windows(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return, per ``doc_id``, the ``fingerprints`` of windows also found in a lower-id document."""
    texts_df = select_keyed_texts(docs).select("doc_id", "text")
    corpus_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(corpus_bytes // bucket_bytes, n_partitions)
    n_buckets = max(n_shards, _MIN_BUCKETS_PER_PARTITION * n_partitions)

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _hashed_chunks(batches, window):
            yield _partition_chunk(n_buckets, n_shards, *chunk)

    def find_duplicates(parcels: pa.Table) -> pa.Table:
        doc_ids, fingerprints = unpack(parcels)
        if parcels["target"][0].as_py() >= 0:
            _, duplicate_idx = _split_first_and_duplicates(doc_ids, fingerprints)
            doc_ids = doc_ids[duplicate_idx]
            fingerprints = fingerprints[duplicate_idx]
        return pa.table(
            pack_by_target(hash_partition(doc_ids, n_shards), doc_ids, fingerprints)
        )

    return (
        texts_df.mapInArrow(partition_windows, PACKED_BATCH_SCHEMA)
        .groupBy("target")
        .applyInArrow(find_duplicates, PACKED_BATCH_SCHEMA)
        .groupBy("target")
        .applyInArrow(_group_by_document, "doc_id long, fingerprints array<long>")
    )


def _hashed_chunks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[list[np.ndarray]]:
    """Yield chunks of ids, fingerprints and bucket hashes for each document's distinct windows."""
    parts, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            hashes = word_hashes(text.as_py().split())
            fingerprints, positions = np.unique(
                window_hashes(hashes, window), return_index=True
            )
            bucket_hashes = (
                window_hashes(hashes, window, SECOND_HASH_BASE)[positions] >> 32
            )
            doc_ids = np.full(len(positions), doc_id, np.int64)
            parts.append(
                (doc_ids, fingerprints.view(np.int64), bucket_hashes.view(np.int64))
            )
            # Include fixed array overhead so documents with no windows still count toward the limit.
            size += len(positions) + 32
            if size >= _WINDOWS_PER_CHUNK:
                yield [np.concatenate(column) for column in zip(*parts)]
                parts, size = [], 0
    if parts:
        yield [np.concatenate(column) for column in zip(*parts)]


def _partition_chunk(
    n_buckets: int,
    n_shards: int,
    doc_ids: np.ndarray,
    fingerprints: np.ndarray,
    bucket_hashes: np.ndarray,
) -> pa.RecordBatch:
    """Pack a chunk by bucket, routing known duplicates to negative pass-through targets."""
    first_idx, duplicate_idx = _split_first_and_duplicates(doc_ids, fingerprints)
    duplicate_idx = duplicate_idx[
        _distinct_pair_indices(doc_ids[duplicate_idx], fingerprints[duplicate_idx])
    ]
    targets = np.r_[
        bucket_hashes[first_idx] % n_buckets,
        -1 - hash_partition(doc_ids[duplicate_idx], n_shards),
    ]
    selected_idx = np.r_[first_idx, duplicate_idx]
    return pack_by_target(targets, doc_ids[selected_idx], fingerprints[selected_idx])


def _group_by_document(parcels: pa.Table) -> pa.Table:
    doc_ids, fingerprints = unpack(parcels)
    order = _distinct_pair_indices(doc_ids, fingerprints)
    return pa.table(
        collect_lists_by_key(doc_ids[order], fingerprints[order]),
        ["doc_id", "fingerprints"],
    )


def _distinct_pair_indices(doc_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Return one index per distinct (doc_id, fingerprint) pair, sorted by that pair."""
    order = np.lexsort((fingerprints, doc_ids))
    return order[run_start_mask(doc_ids[order]) | run_start_mask(fingerprints[order])]


def _split_first_and_duplicates(
    doc_ids: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one lowest-id entry per fingerprint, and of all higher-id entries."""
    order = np.argsort(fingerprints)
    is_run_start = run_start_mask(fingerprints[order])
    run_ids = np.cumsum(is_run_start) - 1
    sorted_doc_ids = doc_ids[order]
    is_duplicate = (
        sorted_doc_ids
        > np.minimum.reduceat(sorted_doc_ids, np.flatnonzero(is_run_start))[run_ids]
    )
    is_first = np.zeros(len(order), bool)
    is_first[order[~is_duplicate][run_start_mask(run_ids[~is_duplicate])]] = True
    return np.flatnonzero(is_first), order[is_duplicate]


def _remove_repeated_windows(
    window: int, text: bytes, repeated: list[int] | None
) -> tuple:
    if not repeated:
        return remove_spans(text, [])
    fingerprints = window_hashes(word_hashes(text.split()), window).view(np.int64)
    duplicates = np.sort(np.array(repeated, np.int64))
    is_duplicate = (
        duplicates.take(duplicates.searchsorted(fingerprints), mode="clip")
        == fingerprints
    )
    return remove_spans(text, window_spans(np.flatnonzero(is_duplicate), window))
