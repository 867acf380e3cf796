"""Benchmark contamination detection using word-level Wu-Manber multi-pattern search.

Based on Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The search tables are
broadcast and each document is searched within its partition. A benchmark that is too large for one
broadcast is split into shards of bounded size, each of which requires one scan of the corpus.
"""

from collections.abc import Iterator
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    sha2,
    size,
    struct,
)

from tallyworks.llm.frames import materialize_with_cleanup, unique_column_name
from tallyworks.llm.spans import SPANS_TYPE, count_covered_words, merge_spans
from tallyworks.llm.tasks import annotate
from tallyworks.llm.words import (
    PLAIN_WORD_PATTERN,
    find_words,
    lower_ascii,
    plain_words,
    text_or_empty,
)
from tallyworks.operators.frames import union_all
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.numbering import number_rows

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Search tables for this many windows use about 150 MB per Python worker.
WINDOWS_PER_SHARD = 250_000

_BLOCK_WORDS = 2
_HITS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
)

Block = tuple[bytes, ...]
# Shift table (block -> safe shift) and buckets (first word + last block -> patterns and item ids).
SearchTables = tuple[dict[Block, int], dict[Block, list[tuple[bytes, list[str]]]]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: float = MIN_HIT_PERCENT,
    shard_windows: int = WINDOWS_PER_SHARD,
) -> DataFrame:
    """Find the normalized words in each document that are covered by a benchmark window match.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item,
    or the entire item if shorter. Returns the documents with ``n_words``, ``n_hit``, the merged
    ``hit_spans``, the matched ``item_ids`` (as sorted strings) and ``contaminated``, which is true
    when ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.

    Results depend only on each row's text, so ids may be null or duplicated. A text without words
    is not contaminated, and an item without words matches nothing. Items that share an id count as
    one. An item with a null id contributes hits but is omitted from ``item_ids``.
    """
    windows = number_rows(_benchmark_windows(benchmark, window), "number")
    final_shard, *other_shards = (
        windows.filter(col("number").between(offset, offset + shard_windows - 1))
        for offset in range(0, max(windows.count(), 1), shard_windows)
    )
    hits_col = unique_column_name(docs, "earlier")
    with_hits = _with_shard_hits(docs, other_shards, hits_col)
    annotated = annotate(
        with_hits,
        partial(_search_text, _broadcast_tables(final_shard)),
        _HITS_SCHEMA,
        hits_col,
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    return annotated.drop(hits_col).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)
    )


def build_search_tables(patterns: dict[bytes, list[str]]) -> dict[int, SearchTables]:
    """Build a shift table and suffix buckets for each length of the space-separated ``patterns``.

    Shifts are bounded by the shortest pattern, so one very short item would slow a combined search.
    """
    by_length: dict[int, SearchTables] = {}
    vocabulary: dict[bytes, bytes] = {}
    for pattern, item_ids in patterns.items():
        words = tuple(vocabulary.setdefault(word, word) for word in pattern.split())
        shifts, buckets = by_length.setdefault(len(words), ({}, {}))
        block_size = min(_BLOCK_WORDS, len(words))
        for end in range(block_size, len(words) + 1):
            block = words[end - block_size : end]
            shift = len(words) - end
            shifts[block] = min(shift, shifts.get(block, shift))
        buckets.setdefault((words[0], *words[-block_size:]), []).append(
            (pattern, item_ids)
        )
    return by_length


def find_pattern_matches(
    words: Block, length: int, tables: SearchTables
) -> Iterator[tuple[int, list[str]]]:
    """Yield the start offset and item ids for each match of a pattern of ``length`` words."""
    shifts, buckets = tables
    block_size = min(_BLOCK_WORDS, length)
    max_shift = length - block_size + 1
    end = length
    while end <= len(words):
        block = words[end - block_size : end]
        shift = shifts.get(block, max_shift)
        if shift == 0 and (bucket := buckets.get((words[end - length], *block))):
            passage = b" ".join(words[end - length : end])
            yield from (
                (end - length, ids) for pattern, ids in bucket if pattern == passage
            )
        end += shift or 1


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"),
        find_words(lower_ascii(text_or_empty()), PLAIN_WORD_PATTERN).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    pattern = array_join(F.slice("words", col("start"), window), " ").cast("binary")
    return (
        items.filter("size(words) > 0")
        .withColumn("start", explode(starts))
        .select(pattern.alias("pattern"), "item_id")
        .distinct()
    )


def _broadcast_tables(shard: DataFrame) -> Broadcast:
    patterns: dict[bytes, list[str]] = {}
    for pattern, item_id in shard.select("pattern", "item_id").collect():
        item_ids = patterns.setdefault(bytes(pattern), [])
        if item_id is not None:
            item_ids.append(item_id)
    return shard.sparkSession.sparkContext.broadcast(build_search_tables(patterns))


def _with_shard_hits(
    docs: DataFrame, shards: list[DataFrame], output_col: str
) -> DataFrame:
    """Search the shards sequentially and collect each shard's hits in ``output_col``."""
    if not shards:
        return docs.withColumn(output_col, array().cast("array<int>"))
    join_key = unique_column_name(docs, "digest")
    digest = sha2(text_or_empty(), 256)
    shard_hits = []
    for shard in shards:
        tables = _broadcast_tables(shard)
        hits = annotate(
            docs.select("text"), partial(_search_text, tables), _HITS_SCHEMA
        )
        shard_hits.append(
            materialize_with_cleanup(
                hits.filter("n_hit > 0").withColumn(join_key, digest).drop("text")
            )
        )
        tables.destroy()
    hit_struct = struct("hit_spans", "item_ids")
    hits_by_text = (
        union_all(shard_hits)
        .groupBy(join_key)
        .agg(collect_set(hit_struct).alias(output_col))
    )
    return join_lookup(
        docs.withColumn(join_key, digest), hits_by_text, join_key, "left"
    ).drop(join_key)


def _search_text(
    tables: Broadcast, text: bytes, earlier: list[dict] | None = None
) -> tuple:
    words = tuple(plain_words(text))
    spans, item_ids = [], set()
    for hits in earlier or []:
        spans += [(span["start"], span["end"]) for span in hits["hit_spans"]]
        item_ids.update(hits["item_ids"])
    for length, search_tables in tables.value.items():
        for start, matched_ids in find_pattern_matches(words, length, search_tables):
            spans.append((start, start + length))
            item_ids.update(matched_ids)
    spans = merge_spans(spans)
    return len(words), count_covered_words(spans), spans, sorted(item_ids)
