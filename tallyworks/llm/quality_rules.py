"""Filter texts by heuristic rules and by their likelihood ratio between trusted and raw corpora.

The likelihood ratio is from Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via
Importance Resampling" (2023), with a threshold in place of resampling. Unigrams and bigrams are
hashed into a fixed number of buckets, so both multinomials have the same size for any corpus.
Everything is a column expression, and only each task's bucket counts are shuffled.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    explode_outer,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    log,
    pmod,
    posexplode_outer,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyworks.llm.frames import (
    bind_once,
    materialize_with_cleanup,
    unique_column_name,
)
from tallyworks.llm.words import SPACED_WORD_PATTERN, find_words, text_or_empty

NUM_BUCKETS = 1 << 15
PRIOR_COUNT = 10.0
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_LOG_RATIO = -0.07

SYMBOL_PATTERN = "[#*$%&|<>]"


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    n_buckets: int = NUM_BUCKETS,
    prior_count: float = PRIOR_COUNT,
) -> list[float]:
    """Return each bucket's log ratio of trusted to raw relative n-gram frequency.

    Raw counts are scaled to the size of the trusted corpus, and both counts are smoothed by adding
    ``prior_count``, so rare buckets have little effect. If either corpus has no words, all log
    ratios are 0. Duplicate rows are each counted.
    """
    labelled_df = trusted_docs.selectExpr("text", "1 AS is_trusted").union(
        raw_docs.selectExpr("text", "0")
    )
    words, pos = col("words"), col("pos")
    bigram_bucket = when(
        pos > 0, _hash_bucket(n_buckets, get(words, pos - 1), col("col"))
    )
    counts_df = materialize_with_cleanup(
        labelled_df.select(
            "is_trusted",
            find_words(text_or_empty(), SPACED_WORD_PATTERN).alias("words"),
        )
        .select("is_trusted", "words", posexplode_outer("words"))
        .filter(pos.isNotNull())
        .select(
            "is_trusted",
            explode(array(_hash_bucket(n_buckets, col("col")), bigram_bucket)),
        )
        .filter("col IS NOT NULL")
        .groupBy(col("col").alias("bucket"))
        .agg(expr("sum(is_trusted) AS trusted"), expr("sum(1 - is_trusted) AS raw"))
    )

    log_ratios = [0.0] * n_buckets
    n_trusted, n_raw = counts_df.selectExpr("sum(trusted)", "sum(raw)").first()
    if n_trusted and n_raw:
        expected_count = col("raw") * (n_trusted / n_raw)
        log_ratio = log((col("trusted") + prior_count) / (expected_count + prior_count))
        for bucket, ratio in counts_df.select(
            "bucket", F.round(log_ratio, 4)
        ).collect():
            log_ratios[bucket] = ratio
    return log_ratios


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add each text's quality metrics, its mean ``log_ratio`` per n-gram, and a ``kept`` flag.

    The metrics count whitespace-delimited words (``n_words``), their characters (``word_chars``),
    matches of :data:`SYMBOL_PATTERN` (``n_symbols``), non-blank lines that duplicate an earlier
    line (``n_dup_lines``), and words in any trigram that occurs more than once (``n_repeat_words``).

    ``base_failed`` flags texts with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them repeated. Other texts are kept if ``log_ratio`` is at least
    ``min_log_ratio``. All metrics are 0 for a text without words. Each row is evaluated on its text
    alone, so ids may be null or duplicated.
    """
    # Catalyst constant-folds this into a single array literal.
    log_ratio_array = from_json(lit(json.dumps(list(log_ratios))), "array<double>")

    def compute_metrics(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            regexp_count(text_or_empty(), lit(SYMBOL_PATTERN))
            .cast("long")
            .alias("n_symbols"),
            _count_duplicate_lines(text_or_empty()).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            _mean_log_ratio(words, log_ratio_array, len(log_ratios)).alias("log_ratio"),
        )

    metrics_col = unique_column_name(docs, "measures")
    # Explode a single-element array so the metrics are computed once, regardless of downstream
    # filters and projections.
    metrics_array = transform(
        array(find_words(text_or_empty(), SPACED_WORD_PATTERN)), compute_metrics
    )
    metrics_df = docs.withColumn(metrics_col, explode_outer(metrics_array))
    metric_names = metrics_df.schema[metrics_col].dataType.names
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    return (
        metrics_df.withColumns({name: col(metrics_col)[name] for name in metric_names})
        .drop(metrics_col)
        .withColumn("base_failed", (n_words < min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= min_log_ratio))
    )


def _hash_bucket(n_buckets: int, *words: Column) -> Column:
    return pmod(F.hash(*words), lit(n_buckets))


def _mean_log_ratio(words: Column, log_ratios: Column, n_buckets: int) -> Column:
    def sum_log_ratios(lookup: Column) -> Column:
        def score_ngrams_at(word: Column, pos: Column) -> Column:
            bigram_score = lookup[_hash_bucket(n_buckets, get(words, pos - 1), word)]
            return lookup[_hash_bucket(n_buckets, word)] + when(
                pos > 0, bigram_score
            ).otherwise(0.0)

        return aggregate(
            transform(words, score_ngrams_at), lit(0.0), lambda acc, x: acc + x
        )

    return bind_once(log_ratios, sum_log_ratios) / greatest(2 * size(words) - 1, lit(1))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(SPACED_WORD_PATTERN)
    )
    return bind_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Trigrams are sorted by hash, which is cheap. Only those that collide are compared word by word.
    """

    def hash_trigram(word: Column, start: Column) -> Column:
        return shiftleft(xxhash64(word, words[start + 1], words[start + 2]), 32) + start

    def extract_trigram(hash_and_start: Column) -> Column:
        start = hash_and_start.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(F.slice(words, start + 1, 3).alias("words"), start.alias("start"))

    leading_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    collisions = _find_duplicates_by_key(
        transform(leading_words, hash_trigram), lambda packed: shiftright(packed, 32)
    )
    starts = _find_duplicates_by_key(
        transform(collisions, extract_trigram), lambda trigram: trigram["words"]
    )["start"]
    positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(positions))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements that have the same ``key`` as an adjacent element in sorted order."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, pos: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, pos - 1)), key(get(sorted_values, pos + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return bind_once(sort_array(values), filter_duplicates)
