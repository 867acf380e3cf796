"""Tests for ordinal regression parameter recovery and toxicity grading of held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyworks.llm import jobs
from tallyworks.llm.ordinal import SparseMatrix, fit_cumulative_link
from tallyworks.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.builders import make_data_folder
from tests.checks import assert_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, replace_random_words, generate_text

GRADES_SCHEMA = "doc_id long, grade int"
RESULT_COLUMNS = "severity", "grade", "toxicity", "toxic"
# Made-up insults, indexed by toxicity grade.
INSULTS = ["", "Blorf", "snargle snargles"]


def test_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.5, (20_000, 3)).astype(float)
    weights = [1.5, -1.0, 0.0]
    thresholds = [-0.5, 1.0, 3.0]
    levels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseMatrix(*dense.nonzero(), dense[dense != 0], *dense.shape)
    fitted = fit_cumulative_link(features, levels, penalty=0.1)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.08)


def test_scores_match_hand_computed_example(docs_of):
    model = ToxicityModel(
        {"blo*": np.log2(3)}, grades=(0, 1, 4), thresholds=(0.0, np.log(3))
    )
    scored = score_toxicity(docs_of("plain", "BLORFING"), model, cutoff=0.6)
    assert_rows(
        scored.select(*RESULT_COLUMNS), [(1.25, 0, 0.5, False), (2.25, 4, 0.75, True)]
    )


def test_markers_match_whole_words_or_prefixes(docs_of):
    model = ToxicityModel({"blé*": 1.0, "snarg": 1.0}, grades=(0, 1), thresholds=(0.0,))
    docs = docs_of(
        "abléd snargs unsnarg", "«BLÉRF»", "snarg snarg,snarg", "blé\N{EM DASH}Snarg"
    )
    scored = score_toxicity(docs, model).select("doc_id", "toxicity")
    assert_rows(scored, enumerate([1 / 2, 2 / 3, 4 / 5, 4 / 5]))


def test_predicts_grades_of_unseen_documents(frame, docs_of):
    docs = docs_of(*(f"{generate_text(n, 40)} {INSULTS[n % 3]}" for n in range(150)))
    grades = frame([(n, n % 3) for n in range(120)], GRADES_SCHEMA)
    model = fit_toxicity(docs, grades, max_training_docs=90)
    assert model.grades == (0, 1, 2) and model.thresholds[0] < model.thresholds[1]
    for row in score_toxicity(docs.where("doc_id >= 120"), model).collect():
        assert row.grade == row.doc_id % 3 == round(row.severity) and row.toxic == (
            row.grade > 0
        )


def test_toxic_near_duplicates_do_not_bias_marker_selection(frame, docs_of):
    texts = [f"{generate_text(n, 40)} {INSULTS[n % 4 == 0]}" for n in range(160)]
    original = generate_text("original", 300)
    texts += [f"{replace_random_words(original, n, 1)} {INSULTS[2]}" for n in range(80)]
    grades = frame(
        [(n, int(n % 4 == 0 or n >= 160)) for n in range(240)], GRADES_SCHEMA
    )
    model = fit_toxicity(docs_of(*texts), grades, max_markers=20)
    assert set(model.weights) == {"blo*", "blor*", "blorf*", "blorf"}
    scored = score_toxicity(docs_of(original, "such a blorf"), model)
    assert collect_sorted_rows(scored, "doc_id", "toxic") == [(0, False), (1, True)]


def test_job_detects_held_out_toxic_documents(spark, medium_data, tmp_path):
    labels = jobs.read_corpus_table(spark, medium_data, "labels")
    docs = jobs.read_corpus_table(spark, medium_data)
    is_held_out = col("doc_id") % 4 == 0
    folder = make_data_folder(
        tmp_path, documents=docs, labels=labels.where(~is_held_out)
    )
    ground_truth = labels.where(is_held_out).selectExpr("doc_id", "toxic AS label")
    rows = jobs.toxicity_grades(spark, folder).join(ground_truth, "doc_id").toPandas()
    assert set(rows["grade"]) == {0, 1, 2}
    positive_rates = rows.groupby("label")["toxic"].mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.7


def test_handles_edge_cases_and_empty_input(frame, odd_docs):
    grades = [(1, 1), (2, 0), (5, 0), (6, 0), (6, 1), (4, None), (None, 1), (99, 1)]
    model = fit_toxicity(odd_docs, frame(grades, GRADES_SCHEMA), split_top_grade=True)
    # Three distinct training texts remain, two of them toxic, and no term is predictive.
    for row in score_toxicity(odd_docs, model).collect():
        assert row.toxicity == pytest.approx(2 / 3, abs=0.01)

    single_grade_model = fit_toxicity(
        odd_docs, frame([(4, 3)], GRADES_SCHEMA), split_top_grade=True
    )
    assert set(
        collect_sorted_rows(
            score_toxicity(odd_docs, single_grade_model), *RESULT_COLUMNS
        )
    ) == {(3.0, 3, 1.0, True)}
    empty_model = fit_toxicity(odd_docs.limit(0), frame([], GRADES_SCHEMA))
    non_toxic_rows = [(0.0, 0, 0.0, False)] * len(EDGE_CASE_ROWS)
    assert (
        collect_sorted_rows(score_toxicity(odd_docs, empty_model), *RESULT_COLUMNS)
        == non_toxic_rows
    )
    assert score_toxicity(odd_docs.limit(0), model).collect() == []
