"""License notice detection using an exact set-containment join of text blocks and templates.

A block matches a template if it contains enough of the template's distinct words, in any order. The
join follows Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Words are ranked by ascending corpus frequency, and three filters prune almost all candidate
pairs without false negatives:

- length filter: a block must contain at least as many template words as a match requires;
- prefix filter: a matching block and template must share one of the rarest words of each;
- positional filter: both must have enough words remaining after that word.

All matching uses column expressions. Document text is read once and never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyworks.errors import TallyError
from tallyworks.llm.frames import bind_once, materialize_with_cleanup
from tallyworks.llm.words import (
    PLAIN_WORD_PATTERN,
    find_words,
    lower_ascii,
    plain_words,
    text_or_empty,
)
from tallyworks.operators.frames import local_frame

# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# (label, text) pairs for the common wordings of public license notices.
TEMPLATES = (
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    (
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

MIN_CONTAINMENT_PERCENT = 90
# Capped because templates are broadcast and their words are embedded as query plan literals.
MAX_TEMPLATE_WORDS = 100_000

# Matches a block that is blank or ends a sentence, ignoring quotes, brackets and comment markers.
_SENTENCE_END_PATTERN = r"(?:^|[.!?])[^.!?,;:\p{L}\p{N}]*+\z"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = MIN_CONTAINMENT_PERCENT,
    block_separator: str = "\n",
    join_wrapped: bool = False,
) -> DataFrame:
    """Label each document with the licenses that its text names or quotes.

    Returns one row per input row, including rows with null or duplicate ids:

    - ``doc_id`` and ``n_words``, the number of normalized words;
    - ``n_base``, the number of exact matches of ``phrases``, with their ``first_word`` and
      ``last_word`` positions (null if there are none) and their ``base_labels``;
    - ``labels``, the base labels plus those of matching ``templates``; both label columns are
      sorted and comma-separated;
    - ``score``: 1 for a phrase match, else the highest containment of a matching template, else 0;
    - ``matches``, each ``(block, label, containment)`` that meets ``min_percent``.

    Text is split into blocks on the regex ``block_separator``. A match contributes no label if
    another match in its block covers a strict superset of its words, as the Lesser GPL does for the
    GPL. Tied matches are all kept. A text without words has no labels.

    With ``join_wrapped``, consecutive blocks up to one that is blank or ends a sentence are also
    merged and matched together, so a notice may wrap over any number of lines. Merged blocks are
    numbered after the text's last block.
    """
    word_sets = [(label, set(_tokenize_words(text))) for label, text in templates]
    if (
        not word_sets
        or not all(words for _, words in word_sets)
        or not 0 < min_percent <= 100
    ):
        raise TallyError(
            "Give templates that all have words, and a min_percent from 1 to 100"
        )
    if sum(len(words) for _, words in word_sets) > MAX_TEMPLATE_WORDS:
        raise TallyError(
            f"Scan for templates of at most {MAX_TEMPLATE_WORDS} words at a time"
        )
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))

    scanned = materialize_with_cleanup(
        _scan_texts(docs, vocabulary, phrases, block_separator)
    )
    candidates = (
        concat("blocks", _merge_wrapped_blocks()) if join_wrapped else col("blocks")
    )
    blocks = scanned.select("row", posexplode(candidates).alias("block", "words"))
    matches = _containment_join(
        blocks, word_sets, _rank_by_rarity(blocks, vocabulary), min_percent
    )
    return scanned.join(_aggregate_matches(matches), "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        _format_labels(col("places.label")).alias("base_labels"),
        _format_labels(concat("places.label", coalesce("labels", array()))).alias(
            "labels"
        ),
        expr(
            "IF(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score"
        ),
        coalesce("matches", array()).alias("matches"),
    )


def _tokenize_words(text: str) -> list[str]:
    return [word.decode() for word in plain_words(text.encode())]


def _scan_texts(
    docs: DataFrame,
    vocabulary: list[str],
    phrases: Mapping[str, str],
    block_separator: str,
) -> DataFrame:
    """Extract each text's word count, phrase matches and per-block template words."""

    def summarize(blocks: Column) -> Column:
        template_words = transform(
            blocks,
            lambda words: array_distinct(F.filter(words, lambda w: w.isin(vocabulary))),
        )
        return bind_once(
            flatten(blocks),
            lambda words: struct(
                size(words).cast("long").alias("n_words"),
                _find_phrase_occurrences(words, phrases).alias("places"),
                template_words.alias("blocks"),
            ),
        )

    blocks = split(lower_ascii(text_or_empty()), block_separator)
    block_words = transform(blocks, lambda block: find_words(block, PLAIN_WORD_PATTERN))
    ends_sentence = transform(
        blocks, lambda block: block.rlike(_SENTENCE_END_PATTERN)
    ).alias("finished")
    summaries = docs.select(
        "doc_id", ends_sentence, inline(array(bind_once(block_words, summarize)))
    )
    return summaries.withColumn("row", monotonically_increasing_id())


def _merge_wrapped_blocks() -> Column:
    """Merge the words of each run of multiple ``blocks`` up to a sentence or text boundary."""

    def merge_runs(ends: Column) -> Column:
        def merge_run(end: Column, i: Column) -> Column:
            start = coalesce(get(ends, i - 1), lit(0))
            words = array_distinct(flatten(F.slice("blocks", start + 1, end - start)))
            return when(end - start > 1, words)

        return array_compact(transform(ends, merge_run))

    ends = array_compact(transform("finished", lambda is_end, i: when(is_end, i + 1)))
    return bind_once(array_append(ends, size("blocks")), merge_runs)


def _find_phrase_occurrences(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the ``start`` and ``label`` of every phrase occurrence."""
    empty_array = array().cast("array<struct<start: int, label: string>>")

    def find_phrase(phrase: list[str], label: str) -> Column:
        def match_at(_: Column, start: Column) -> Column:
            is_match = F.slice(words, start + 1, len(phrase)) == lit(phrase)
            return when(
                is_match, struct(start.alias("start"), lit(label).alias("label"))
            )

        matches = F.filter(transform(words, match_at), lambda match: match.isNotNull())
        return when(array_contains(words, phrase[0]), matches).otherwise(empty_array)

    return concat(
        empty_array,
        *(find_phrase(_tokenize_words(text), phrases[text]) for text in phrases),
    )


def _rank_by_rarity(blocks: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Rank template words by the number of corpus blocks that contain them, rarest first."""
    counts = dict(blocks.select(explode("words")).groupBy("col").count().collect())
    sorted_words = sorted(vocabulary, key=lambda word: counts.get(word, 0))
    return {word: rank for rank, word in enumerate(sorted_words)}


def _containment_join(
    blocks: DataFrame,
    word_sets: list[tuple[str, set]],
    ranks: dict[str, int],
    min_percent: int,
) -> DataFrame:
    """Return one row per block and matching template, with the ranks of their shared words."""
    prefixes = []
    for label, words in word_sets:
        template = sorted(ranks[word] for word in words)
        required_overlap = -(-len(template) * min_percent // 100)
        for rank in template[: len(template) - required_overlap + 1]:
            prefixes.append((rank, label, template, required_overlap))
    schema = "rank int, label string, template array<int>, needed int"
    prefix_index = broadcast(local_frame(blocks.sparkSession, prefixes, schema))

    min_overlap = min(required_overlap for *_, required_overlap in prefixes)
    rank_map = map_from_arrays(
        split(lit(" ".join(ranks)), " "), sequence(lit(0), lit(len(ranks) - 1))
    )
    return (
        blocks.filter(size("words") >= min_overlap)
        .withColumn(
            "ranks", sort_array(transform("words", lambda word: rank_map[word]))
        )
        .selectExpr(
            "row",
            "block",
            "ranks",
            f"posexplode(slice(ranks, 1, size(ranks) - {min_overlap} + 1)) AS (position, rank)",
        )
        .join(prefix_index, "rank")
        .filter("size(ranks) - position >= needed")
        .withColumn("shared", array_intersect("ranks", "template"))
        # A pair can join on several prefix words; deduplicate by keeping only the rarest.
        .filter("size(shared) >= needed AND array_min(shared) = rank")
        .selectExpr(
            "row",
            "block",
            "label",
            "shared",
            "size(shared) / size(template) containment",
        )
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Collect each row's ``matches`` and the ``labels`` of those not subsumed by another match."""
    is_subsumed = """exists(found, other -> size(other.shared) > size(match.shared)
                                    AND size(array_except(match.shared, other.shared)) = 0)"""
    by_block = (
        matches.groupBy("row", "block")
        .agg(collect_list(struct("label", "shared", "containment")).alias("found"))
        .selectExpr(
            "row",
            "transform(found, match -> struct(block, match.label, match.containment)) AS matches",
            f"filter(found, match -> NOT {is_subsumed}).label AS labels",
        )
    )
    return by_block.groupBy("row").agg(
        sort_array(flatten(collect_list("matches"))).alias("matches"),
        flatten(collect_set("labels")).alias("labels"),
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
