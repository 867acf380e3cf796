"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
has a random vector of +1 and -1. A trigram's vector is the element-wise product (binding) of its
letter vectors, each rotated by its position. A text's profile is the sum (bundle) of its distinct
trigram vectors, and a language's prototype is the sum of its text profiles. Profiles have a fixed
size, so training shuffles only one vector per task and language, regardless of corpus size.
"""

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from tallyworks.llm.tasks import annotate, map_rows
from tallyworks.llm.words import text_bytes
from tallyworks.operators.frames import collect_bounded

DIMENSIONS = 4096
UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_SPACE_CODE = ord(" ")
# Counts up to 255 fit in a byte, so eight dimensions can be summed in one 64-bit word.
_NGRAMS_PER_BATCH = 255
_MAX_PENDING_NGRAMS = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned ``languages`` in sorted order, and a unit-length prototype row for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing the profiles of its texts.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows count each time. Raises
    an error above ``max_languages`` languages, since each task holds all prototypes in memory.
    """

    def bundle_by_language(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder, sums = TrigramEncoder(), Counter()
        for batch in _trigrams_by_language(encoder, rows):
            for lang, ngrams in batch.items():
                unique_ngrams, counts = np.unique(
                    np.concatenate(ngrams), return_counts=True
                )
                sums[lang] += encoder.weighted_bundle(unique_ngrams, counts)
        yield from sums.items()

    labelled = docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), text_bytes()
    )
    totals = (
        map_rows(labelled, bundle_by_language, "lang string, profile array<long>")
        .select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(expr("sort_array(collect_list(struct(pos, total))).total"))
    )
    sums_by_lang = dict(sorted(collect_bounded(totals, "languages", max_languages)))
    sums = np.array(list(sums_by_lang.values()), float).reshape(-1, DIMENSIONS)
    return LanguageProfiles(
        tuple(sums_by_lang), sums / np.linalg.norm(sums, axis=1, keepdims=True)
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the nearest prototype's language, and its cosine similarity as ``score``.

    Negative similarities are clamped to 0, and ties go to the first language in sorted order. A
    text without letters is :data:`UNDETERMINED` with score 0, as is every text if ``profiles`` is
    empty. Results depend only on each row's text, so ids may be null or duplicated.
    """
    encoder = TrigramEncoder()
    languages = profiles.languages
    prototypes = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)

    def predict_language(text: bytes) -> tuple[str, float]:
        ngrams = encoder.trigrams(text)
        if not len(ngrams) or not languages:
            return UNDETERMINED, 0.0
        profile = encoder.bundle(ngrams).astype(float)
        cosines = np.einsum("ld,d->l", prototypes.value, profile) / np.sqrt(
            (profile**2).sum()
        )
        return languages[cosines.argmax()], min(max(float(cosines.max()), 0.0), 1.0)

    return annotate(docs, predict_language, "lang_pred string, score double")


class TrigramEncoder:
    """Encodes texts as profiles. Each letter's vector is determined by its code point alone.

    Vectors are stored as bits, with a set bit representing -1, so binding is an XOR.
    """

    def __init__(self):
        self._rows: np.ndarray | None = None
        self._rotated = np.empty((_NGRAM_SIZE, 0, DIMENSIONS // 8), np.uint8)

    def trigrams(self, text: bytes) -> np.ndarray:
        """Return the distinct lowercase trigrams, collapsing runs of non-letters to one space."""
        padded = f" {text.decode(errors='replace').lower()} "
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        keep_mask = is_letter | np.append(True, is_letter[:-1])
        letters = np.where(is_letter, code_points, _SPACE_CODE)[keep_mask].astype(
            np.int64
        )
        ngrams = (
            letters[:-2] << _LETTER_BITS | letters[1:-1]
        ) << _LETTER_BITS | letters[2:]
        ngrams.sort()
        return ngrams[np.diff(ngrams, prepend=0) != 0]

    def bundle(self, ngrams: np.ndarray) -> np.ndarray:
        """Sum the trigram vectors."""
        negatives = np.zeros(DIMENSIONS, np.int64)
        for _, bits in self._bind(ngrams):
            negatives += bits.view(np.uint64).sum(axis=0).view(np.uint8)
        return len(ngrams) - 2 * negatives

    def weighted_bundle(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum the trigram vectors weighted by ``counts``, which must total less than 2**24."""
        negatives = np.zeros(DIMENSIONS, np.float32)
        for batch, bits in self._bind(ngrams):
            negatives += counts[batch].astype(np.float32) @ bits.astype(np.float32)
        return counts.sum() - 2 * negatives.astype(np.int64)

    def _bind(self, ngrams: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice of ``ngrams`` and its vectors as rows of one byte per bit."""
        shifts = _LETTER_BITS * np.arange(_NGRAM_SIZE)[:, None]
        rows = self._rows_of(ngrams >> shifts & (1 << _LETTER_BITS) - 1)
        for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
            batch = slice(start, start + _NGRAMS_PER_BATCH)
            last, middle, first = (
                self._rotated[n].take(rows[n, batch], 0) for n in range(_NGRAM_SIZE)
            )
            yield batch, np.unpackbits(first ^ middle ^ last, axis=1)

    def _rows_of(self, letters: np.ndarray) -> np.ndarray:
        """Return each letter's row in the vector cache, generating vectors for unseen letters."""
        if self._rows is None:
            self._rows = np.full(sys.maxunicode + 1, -1, np.int32)
        unseen = letters[self._rows[letters] < 0]
        if len(unseen):
            new_codes = np.unique(unseen)
            bits = np.array(
                [
                    np.random.default_rng(code).random(DIMENSIONS) < 0.5
                    for code in new_codes
                ]
            )
            rotated = [
                np.packbits(np.roll(bits, n, axis=1), axis=1)
                for n in range(_NGRAM_SIZE)
            ]
            self._rows[new_codes] = self._rotated.shape[1] + np.arange(len(new_codes))
            self._rotated = np.concatenate([self._rotated, rotated], axis=1)
        return self._rows[letters]


def _trigrams_by_language(
    encoder: TrigramEncoder, rows: Iterator[tuple]
) -> Iterator[dict[str, list]]:
    """Batch trigrams across texts so each is encoded only once per batch and language."""
    buffer, n_buffered = {}, 0
    for lang, text in rows:
        ngrams = encoder.trigrams(text)
        if len(ngrams):
            buffer.setdefault(lang, []).append(ngrams)
            n_buffered += len(ngrams)
        if n_buffered >= _MAX_PENDING_NGRAMS:
            yield buffer
            buffer, n_buffered = {}, 0
    yield buffer
