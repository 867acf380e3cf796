"""Tests for language identification: vector operations and accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tallyworks.errors import TooManyValuesError
from tallyworks.llm import jobs
from tallyworks.llm.language import (
    DIMENSIONS,
    TrigramEncoder,
    fit_language_profiles,
    identify_language,
)
from tests.builders import make_data_folder
from tests.checks import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

LABELLED_SCHEMA = "lang string, text string"


def trigram_profile(text: str) -> np.ndarray:
    def encode_char(char: str, shift: int) -> np.ndarray:
        signs = np.where(
            np.random.default_rng(ord(char)).random(DIMENSIONS) < 0.5, -1, 1
        )
        return np.roll(signs, shift)

    trigrams = set(zip(text, text[1:], text[2:]))
    return sum(
        encode_char(a, 2) * encode_char(b, 1) * encode_char(c, 0)
        for a, b, c in trigrams
    )


def test_profile_is_sum_of_bound_trigram_vectors():
    words = generate_text(1, 400, "a b c d e f g h").replace(",", "").replace(".", "")
    encoder = TrigramEncoder()
    trigrams = encoder.trigrams(f"ÉTÉ, 42 漢字!{words}".encode())
    assert len(trigrams) > 255
    assert (encoder.bundle(trigrams) == trigram_profile(f" été 漢字 {words} ")).all()
    tripled = encoder.weighted_bundle(trigrams, np.full(len(trigrams), 3))
    assert (tripled == 3 * encoder.bundle(trigrams)).all()


def test_score_is_cosine_similarity_and_ties_break_alphabetically(frame, docs_of):
    rows = [(lang, text) for lang in "ba" for text in ("one two", "three")]
    rows += [(None, "x"), ("c", "12"), ("d", None)]
    profiles = fit_language_profiles(frame(rows, LABELLED_SCHEMA))
    assert profiles.languages == ("a", "b")
    prototype = trigram_profile(" one two ") + trigram_profile(" three ")
    doc_vector = trigram_profile(" two ")
    cosine = (
        prototype @ doc_vector / np.linalg.norm(prototype) / np.linalg.norm(doc_vector)
    )
    predictions = identify_language(docs_of("Two!"), profiles)
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [
        ("a", pytest.approx(cosine))
    ]


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs = jobs.read_corpus_table(spark, medium_data)
    masked_docs = docs.withColumn(
        "lang", expr("IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    )
    predictions = jobs.language_id(
        spark, make_data_folder(tmp_path, documents=masked_docs)
    )
    rows = predictions.join(docs, "doc_id").toPandas()
    assert 0.2 < rows["held_out"].mean() < 0.3
    assert rows["score"].between(0, 1).all() and "xx" not in set(rows["lang_pred"])
    assert rows.query("held_out").eval("lang == lang_pred").mean() > 0.98


def test_handles_edge_cases_and_empty_input(odd_docs):
    labelled = odd_docs.withColumn("lang", lit("xx"))
    predictions = identify_language(odd_docs, fit_language_profiles(labelled)).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred == ("xx" if has_letter else "und")
            and 0 <= row.score <= has_letter
        )

    empty_profiles = fit_language_profiles(labelled.limit(0))
    assert set(
        collect_sorted_rows(
            identify_language(odd_docs, empty_profiles), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert identify_language(odd_docs.limit(0), empty_profiles).collect() == []


def test_rejects_too_many_languages(frame):
    with pytest.raises(TooManyValuesError):
        fit_language_profiles(
            frame([(lang, "text") for lang in "abc"], LABELLED_SCHEMA), max_languages=2
        )
