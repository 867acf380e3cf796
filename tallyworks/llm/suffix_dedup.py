"""Deduplication of long passages using a sparse suffix array.

The minimiser of a ``min_words``-word window is its lowest-hash seed (an n-gram of ``seed_words``
words). Selection depends only on content, so every copy of a passage selects the same positions,
and indexing about one suffix in eighteen is enough to find every duplicate.

1. Drop minimisers whose seed occurs in only one document.
2. Sort the suffixes at the remaining minimisers, truncated to the length needed for matching.
3. Compare adjacent suffixes and extend their matches left and right.

The sort avoids skew by spreading a passage over many tasks, even if a third of the corpus shares it.
Matches that may cross a slice boundary are resolved in a later aggregation, so none are missed.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, flatten

from tallyworks.errors import TallyError
from tallyworks.llm.frames import (
    select_keyed_texts,
    materialize_with_cleanup,
    text_key,
    unique_column_name,
)
from tallyworks.llm.spans import SPAN_REMOVAL_SCHEMA, remove_spans, merge_spans
from tallyworks.llm.tasks import annotate, map_rows
from tallyworks.llm.words import window_hashes, word_hashes
from tallyworks.operators.joins import join_lookup

MIN_WORDS = 50
SEED_WORDS = 16
SUFFIXES_PER_SLICE = 20_000

# Words in both contexts are space-terminated. ``before`` holds the preceding words in reverse order.
_SUFFIXES_SCHEMA = (
    "doc_id long, text_key long, positions array<int>, suffix binary, before binary"
)
# ``pending`` is null for a confirmed duplicate, or the window's digest if another slice may match it.
_MATCHES_SCHEMA = "doc_id long, text_key long, positions array<int>, back int, ahead int, pending binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    slice_size: int = SUFFIXES_PER_SLICE,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a lower-id document.

    Returns the documents with deduplicated ``text``, plus ``n_words`` (before removal),
    ``n_removed`` and the merged ``removed_spans``. Words are whitespace-delimited. The result does
    not depend on ``seed_words`` or ``slice_size``. Duplicates within a document and short texts are
    kept; null text becomes an empty string. Rows with the same id never match each other. Rows
    with a null id are excluded from matching.
    """
    if not 0 < seed_words <= min_words:
        raise TallyError("seed_words must lie between 1 and min_words")
    suffixes = materialize_with_cleanup(
        _sparse_suffixes(select_keyed_texts(docs), min_words, seed_words)
    )
    sorted_df = suffixes.orderBy("suffix", "before", "doc_id")
    compare = partial(_compare_neighbours, min_words, seed_words, slice_size)
    duplicates_df = materialize_with_cleanup(
        _resolve_pending_matches(
            materialize_with_cleanup(map_rows(sorted_df, compare, _MATCHES_SCHEMA))
        )
    )

    key_col = unique_column_name(docs, "text_key")
    joined_df = (
        docs.drop("removed_spans")
        .withColumn(key_col, text_key())
        .join(
            duplicates_df.toDF("doc_id", key_col, "removed_spans"),
            ["doc_id", key_col],
            "left",
        )
        .drop(key_col)
    )
    return annotate(joined_df, _remove_passages, SPAN_REMOVAL_SCHEMA, "removed_spans")


def minimisers(seeds: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` seed hashes (leftmost on ties)."""
    minima = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).astype(np.int64)


def _sparse_suffixes(texts_df: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    """Return the suffixes at minimisers whose seed occurs in more than one document."""

    def extract_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, _, text in rows:
            yield doc_id, list(
                {
                    seed
                    for seed, *_ in _find_anchors(text.split(), min_words, seed_words)
                }
            )

    def extract_suffixes(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, text, seeds in rows:
            words, shared_seeds, positions_by_context = text.split(), set(seeds), {}
            for seed, position, start, end in _find_anchors(
                words, min_words, seed_words
            ):
                if seed in shared_seeds:
                    context = _join_words(words[position:end]), _join_words(
                        words[start:position][::-1]
                    )
                    positions_by_context.setdefault(context, []).append(position)
            yield from (
                (doc_id, key, positions, *context)
                for context, positions in positions_by_context.items()
            )

    doc_seeds_df = materialize_with_cleanup(
        map_rows(texts_df, extract_seeds, "doc_id long, seeds array<long>")
    )
    seeds_df = doc_seeds_df.select("doc_id", explode("seeds").alias("seed"))
    seed_flags_df = seeds_df.groupBy("seed").agg(
        expr("min(doc_id) < max(doc_id) AS shared")
    )
    shared_seeds_df = (
        join_lookup(
            seeds_df, seed_flags_df.filter("shared").select("seed"), "seed", "left_semi"
        )
        .groupBy("doc_id")
        .agg(collect_set("seed").alias("seeds"))
    )
    return map_rows(
        texts_df.join(materialize_with_cleanup(shared_seeds_df), "doc_id"),
        extract_suffixes,
        _SUFFIXES_SCHEMA,
    )


def _find_anchors(
    words: list[bytes], min_words: int, seed_words: int
) -> Iterator[tuple]:
    """Return each minimiser's seed hash, its position, and the span of the windows selecting it."""
    seeds = window_hashes(word_hashes(words), seed_words)
    positions, starts, window_counts = np.unique(
        minimisers(seeds, min_words - seed_words + 1),
        return_index=True,
        return_counts=True,
    )
    columns = (
        seeds[positions].view(np.int64),
        positions,
        starts,
        starts + window_counts - 1 + min_words,
    )
    return zip(*(column.tolist() for column in columns))


def _join_words(words: list[bytes]) -> bytes:
    return b" ".join([*words, b""])


def _compare_neighbours(
    min_words: int, seed_words: int, slice_size: int, suffixes: Iterator[tuple]
) -> Iterator[tuple]:
    """Find each sorted suffix's left and right match lengths against lower-id documents.

    Suffixes sharing an n-word prefix form a contiguous run, as do left contexts when sorted
    separately. Two positions share ``left_len`` words to the left and ``min_words - left_len``
    words to the right if and only if they are in the same run in both sort orders.
    """
    for rows in batched(suffixes, slice_size):
        doc_ids, _, _, right_contexts, left_contexts = zip(*rows)
        doc_ids = np.array(doc_ids)
        left_order = sorted(range(len(rows)), key=left_contexts.__getitem__)
        left_rank = np.argsort(left_order)
        right_lcp = _common_prefix_lengths(right_contexts)
        left_lcp = _common_prefix_lengths([left_contexts[row] for row in left_order])
        n_right = np.array([words.count(b" ") for words in right_contexts])
        n_left = np.array([words.count(b" ") for words in left_contexts])

        match_lengths = np.zeros((len(rows), 2), int)
        for left_len in range(min_words - seed_words + 1):
            right_len = min_words - left_len
            right_run = np.cumsum(right_lcp < right_len)
            left_run = np.cumsum(left_lcp < left_len)[left_rank]
            is_duplicate = doc_ids > _min_by_group(doc_ids, right_run << 32 | left_run)
            match_lengths[is_duplicate] = np.maximum(
                match_lengths[is_duplicate], (left_len, right_len)
            )

            at_boundary = (right_run == right_run[0]) | (right_run == right_run[-1])
            for row in np.flatnonzero(
                at_boundary
                & ~is_duplicate
                & (n_left >= left_len)
                & (n_right >= right_len)
            ):
                words = (
                    left_contexts[row].split()[:left_len][::-1]
                    + right_contexts[row].split()[:right_len]
                )
                yield *rows[row][:3], left_len, right_len, xxhash.xxh3_128_digest(
                    _join_words(words)
                )
        for row, (left_len, right_len) in zip(rows, match_lengths.tolist()):
            if right_len:
                yield *row[:3], left_len, right_len, None


def _common_prefix_lengths(contexts: Sequence[bytes]) -> np.ndarray:
    """Return each context's longest common prefix (LCP) length with its predecessor, in words."""
    lengths = [0]
    for previous, current in pairwise(contexts):
        size = min(len(previous), len(current))
        difference = int.from_bytes(previous[:size]) ^ int.from_bytes(current[:size])
        lengths.append(
            previous.count(b" ", 0, size - (difference.bit_length() + 7) // 8)
        )
    return np.array(lengths)


def _min_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    _, first_idx, group_idx = np.unique(groups, return_index=True, return_inverse=True)
    minima = values[first_idx]
    np.minimum.at(minima, group_idx, values)
    return minima[group_idx]


def _resolve_pending_matches(matches_df: DataFrame) -> DataFrame:
    """Resolve pending matches across slices and collect each document's duplicate spans."""
    pending_df = matches_df.filter("pending IS NOT NULL")
    min_ids_df = pending_df.groupBy("pending").agg(F.min("doc_id").alias("earliest"))
    duplicates_df = (
        join_lookup(pending_df, min_ids_df, "pending")
        .filter("doc_id > earliest")
        .drop("earliest")
    )
    spans = expr("transform(positions, place -> array(place - back, place + ahead))")
    return (
        matches_df.filter("pending IS NULL")
        .unionByName(duplicates_df)
        .groupBy("doc_id", "text_key")
        .agg(flatten(collect_set(spans)).alias("spans"))
    )


def _remove_passages(text: bytes, spans: list[list[int]] | None) -> tuple:
    return remove_spans(text, merge_spans(spans or []))
