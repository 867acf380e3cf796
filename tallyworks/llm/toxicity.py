"""Toxicity scoring using ordinal regression on words and word stems.

Spark counts terms in the labelled documents and selects those associated with toxicity (markers).
Marker counts form the sparse features of a cumulative-link model, which is fitted on a bounded
sample of labelled documents and then applied to every document without a shuffle.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import log1p

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, when, xxhash64

from tallyworks.llm.frames import join_by_id, materialize_with_cleanup
from tallyworks.llm.lsh_forest import NUM_TREES, explode_paths, compute_signature
from tallyworks.llm.near_dedup import SHINGLE_WORDS, shingle_set
from tallyworks.llm.ordinal import SparseMatrix, fit_cumulative_link, sigmoid
from tallyworks.llm.parcels import run_start_mask
from tallyworks.llm.tasks import annotate
from tallyworks.llm.words import plain_text, text_bytes
from tallyworks.storage import short_lived_scratch

MAX_TRAINING_DOCS = 40_000
MAX_MARKERS = 2_000
# A term unrelated to toxicity reaches this G statistic with a probability of about 1 in 50,000.
MIN_EVIDENCE = 18.0
# Even common words are statistically significant in large samples, so also require a large effect size.
MIN_ODDS_RATIO = 4.0
PENALTY = 0.1

_NON_ASCII_MARK = re.compile(r"[^\x00-\x7f\w]")
_MIN_STEM_LENGTH = 3
_MAX_STEM_LENGTH = 7
_TEXTS_PER_BATCH = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted marker ``weights``, ascending ``grades``, and the ``thresholds`` between grades."""

    weights: dict[str, float]
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]


def fit_toxicity(
    docs: DataFrame,
    labels_df: DataFrame,
    split_top_grade: bool = False,
    max_training_docs: int = MAX_TRAINING_DOCS,
    max_markers: int = MAX_MARKERS,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Fit a model using ``labels_df``, which has ``doc_id`` and an integer ``grade`` (0 is non-toxic).

    Samples at most ``max_training_docs`` documents by id hash. For binary labels, use
    ``split_top_grade`` to derive an ordinal scale: top-grade documents that score above their
    group's median in an initial fit are moved up one grade.

    Rows with a null id or grade are ignored. Duplicate ids and texts are deduplicated, keeping the
    highest grade, and near-duplicates with the same grade count once. If there is only one grade,
    the model always predicts it; with no training examples, it predicts 0.
    """
    with short_lived_scratch():
        examples_df = _deduplicate_examples(
            materialize_with_cleanup(
                _sample_training_examples(docs, labels_df, max_training_docs)
            )
        )
        markers = _select_markers(examples_df, max_markers)
        counts, labels = _marker_counts(examples_df, markers)
    if not len(labels):
        return ToxicityModel({}, (0,), ())
    features = counts._replace(values=np.log1p(counts.values))

    def fit(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        grades, levels = np.unique(targets, return_inverse=True)
        return grades, *fit_cumulative_link(features, levels, penalty)

    grades, weights, thresholds = fit(labels)
    if split_top_grade:
        scores = features.times(weights)
        is_top = labels == grades[-1]
        grades, weights, thresholds = fit(
            labels + (is_top & (scores > np.median(scores[is_top])))
        )
    return ToxicityModel(
        dict(zip(markers, weights.tolist())),
        tuple(grades.tolist()),
        tuple(thresholds.tolist()),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (most likely grade), ``toxicity`` and ``toxic``.

    ``toxicity`` is the probability of a grade above 0, and ``toxic`` is true when it is at least
    ``cutoff``. Ties resolve to the lower grade. Texts with no markers, including empty texts, get
    the model's base rates. Scores depend only on each row's text, so null and duplicate ids are
    allowed.
    """
    weights = model.weights
    grades = np.array(model.grades)
    thresholds = np.array(model.thresholds)
    count_markers = _make_marker_counter(weights)

    def score_text(text: bytes) -> tuple[float, int, float, bool]:
        score = sum(
            weights[term] * log1p(count) for term, count in count_markers(text).items()
        )
        probs = np.diff(sigmoid(thresholds - score), prepend=0, append=1)
        toxicity = min(float(probs[grades > 0].sum()), 1.0)
        return (
            float(probs @ grades),
            int(grades[probs.argmax()]),
            toxicity,
            toxicity >= cutoff,
        )

    return annotate(
        docs, score_text, "severity double, grade int, toxicity double, toxic boolean"
    )


def _normalize_text(text: bytes) -> str:
    """Lowercase the text and replace each non-alphanumeric character with a space."""
    normalized = plain_text(text).decode(errors="replace")
    return (
        normalized
        if normalized.isascii()
        else _NON_ASCII_MARK.sub(" ", normalized.lower())
    )


def _extract_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (e.g. ``wor*``; empty for shorter words)."""
    yield words
    for length in range(_MIN_STEM_LENGTH, _MAX_STEM_LENGTH + 1):
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.less(pc.utf8_length(words), length), "", stems)


def _count_document_frequencies(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield each ``term`` with its document frequency in all ``texts`` and in ``toxic`` texts."""
    word_lists = pc.ascii_split_whitespace(
        pa.array(map(_normalize_text, batch["text"].to_pylist()))
    )
    words = word_lists.flatten().dictionary_encode()
    parent_idx = pc.list_parent_indices(word_lists).to_numpy()
    is_toxic = batch["grade"].to_numpy() > 0
    for terms in map(pc.dictionary_encode, _extract_terms(words.dictionary)):
        term_codes = terms.indices.take(words.indices).to_numpy().astype(np.int64)
        term_doc_keys = np.sort(term_codes * len(batch) + parent_idx)
        term_idx, doc_idx = np.divmod(
            term_doc_keys[run_start_mask(term_doc_keys)], len(batch)
        )
        doc_freq = np.bincount(term_idx)
        toxic_doc_freq = np.bincount(
            term_idx[is_toxic[doc_idx]], minlength=len(doc_freq)
        )
        yield pa.record_batch(
            {"term": terms.dictionary, "texts": doc_freq, "toxic": toxic_doc_freq}
        )


def _make_marker_counter(markers: Iterable[str]) -> Callable[[bytes], dict[str, int]]:
    """Return a function that counts all markers in a single pass over a text."""
    automaton = ahocorasick.Automaton()
    for marker in markers:
        automaton.add_word(f" {marker} ".removesuffix("* "), marker)
    automaton.make_automaton()

    def count_markers(text: bytes) -> dict[str, int]:
        matches = automaton.iter(f" {_normalize_text(text)} ") if len(automaton) else ()
        return Counter(marker for _, marker in matches)

    return count_markers


def _sample_training_examples(
    docs: DataFrame, labels_df: DataFrame, max_docs: int
) -> DataFrame:
    doc_labels_df = (
        labels_df.filter("grade IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_df = doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)
    return (
        join_by_id(docs.select("doc_id", text_bytes()), sample_df, "inner")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )


def _deduplicate_examples(examples_df: DataFrame) -> DataFrame:
    """Deduplicate texts that have the same grade and share a full MinHash path.

    Otherwise every word in a heavily duplicated toxic text would become a marker, displacing others.
    """
    keyed_df = examples_df.withColumn("doc_id", xxhash64("text"))
    signatures_df = annotate(
        keyed_df,
        lambda text: compute_signature(shingle_set(text, SHINGLE_WORDS))[:1],
        "paths binary",
    )
    canonical_ids_df = (
        signatures_df.select("doc_id", "grade", explode_paths())
        .groupBy(xxhash64("grade", "path"))
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
        .filter(col("count") == NUM_TREES)
    )
    return join_by_id(keyed_df, canonical_ids_df, "left_semi").drop("doc_id")


def _select_markers(examples_df: DataFrame, max_markers: int) -> list[str]:
    """Select the terms most significantly overrepresented in toxic texts, ranked by G statistic."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_BATCH):
                yield from _count_document_frequencies(
                    batch.slice(start, _TEXTS_PER_BATCH)
                )

    n_texts, n_toxic = examples_df.selectExpr("count(*)", "count_if(grade > 0)").first()
    if n_toxic in (0, n_texts):
        return []
    doc_freq = F.sum("texts")
    toxic_doc_freq = F.sum("toxic")
    base_rate = n_toxic / n_texts
    g_statistic = 2 * (
        _g_test_term(toxic_doc_freq, doc_freq * base_rate)
        + _g_test_term(doc_freq - toxic_doc_freq, doc_freq * (1 - base_rate))
    )
    meets_odds_ratio = (
        toxic_doc_freq * (1 - base_rate)
        >= MIN_ODDS_RATIO * (doc_freq - toxic_doc_freq) * base_rate
    )
    top_terms_df = (
        examples_df.mapInArrow(
            count_doc_frequencies, "term string, texts long, toxic long"
        )
        .filter("term != ''")
        .groupBy("term")
        .agg(when(meets_odds_ratio, g_statistic).alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(max_markers)
    )
    return [row.term for row in top_terms_df.collect()]


def _g_test_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)


def _marker_counts(
    examples_df: DataFrame, markers: list[str]
) -> tuple[SparseMatrix, np.ndarray]:
    """Return a sparse example-by-marker count matrix and the corresponding grades."""
    marker_to_idx = {term: idx for idx, term in enumerate(markers)}
    count_markers = _make_marker_counter(markers)

    def to_sparse_row(text: bytes) -> tuple[list[int], list[int]]:
        counts = count_markers(text)
        return [marker_to_idx[term] for term in counts], list(counts.values())

    counts_df = annotate(
        examples_df, to_sparse_row, "columns array<int>, counts array<int>"
    )
    table = counts_df.withColumn("text", xxhash64("text")).toArrow().sort_by("text")
    columns = table["columns"].combine_chunks()
    coo_arrays = (
        pc.list_parent_indices(columns),
        columns.flatten(),
        pc.list_flatten(table["counts"]),
    )
    matrix = SparseMatrix(
        *(array.to_numpy() for array in coo_arrays), len(table), len(markers)
    )
    return matrix, table["grade"].to_numpy()
