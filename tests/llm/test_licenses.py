"""Tests for license scanning against a brute-force comparison of every line with every template."""

import random
import textwrap

import pytest

from tallyworks.errors import TallyError
from tallyworks.llm import jobs
from tallyworks.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.checks import assert_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, normalized_words, windows


def expected_license_scan(doc_id, text, templates=TEMPLATES, min_percent=90) -> tuple:
    words = normalized_words(text)
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, window in enumerate(windows(words, len(phrase.split())))
        if " ".join(window) == phrase
    ]
    starts = [start for start, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    labels, matches = set(phrase_labels), []
    word_sets = [
        (label, set(normalized_words(template_text)))
        for label, template_text in templates
    ]
    for line_no, line in enumerate((text or "").split("\n")):
        line_words = set(normalized_words(line))
        line_matches = [
            (label, template_words & line_words, len(template_words))
            for label, template_words in word_sets
            if 100 * len(template_words & line_words)
            >= min_percent * len(template_words)
        ]
        matches += [
            (line_no, label, len(overlap) / size)
            for label, overlap, size in line_matches
        ]
        labels |= {
            label
            for label, overlap, _ in line_matches
            if not any(overlap < other[1] for other in line_matches)
        }
    score = 1.0 if phrase_matches else max((match[2] for match in matches), default=0.0)
    start_bounds = min(starts, default=None), max(starts, default=None)
    label_strings = ",".join(sorted(phrase_labels)), ",".join(sorted(labels))
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        *start_bounds,
        *label_strings,
        score,
        sorted(matches),
    )


def test_scan_matches_hand_computed_example(docs_of):
    docs = docs_of(
        "Under THE\nMIT-license; cc_by_nc, under the mit license",
        "notice\nThe GNU Lesser General Public License (version 3) applies.",
        "Released under the BSD license, mit Gruß".replace(",", "\n"),
    )
    assert collect_sorted_rows(scan_licenses(docs).drop("matches")) == [
        (0, 11, 3, 0, 7, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (1, 10, 0, None, None, "", "lgpl-3", 1.0),
        (2, 7, 0, None, None, "", "", 0.0),
    ]


@pytest.mark.parametrize("min_percent", [50, 75, 100])
def test_candidate_filters_have_no_false_negatives(docs_of, min_percent):
    rng = random.Random(min_percent)
    vocabulary = [f"w{n}" for n in range(16)]

    def generate_line(min_words: int) -> str:
        return " ".join(
            rng.choices(vocabulary, range(1, 17), k=rng.randint(min_words, 12))
        )

    templates = [(f"t{n}", generate_line(3)) for n in range(12)]
    texts = ["\n".join(generate_line(0) for _ in range(4)) for _ in range(150)]
    expected = [
        expected_license_scan(*row, templates, min_percent) for row in enumerate(texts)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(
        scan_licenses(docs_of(*texts), templates, min_percent=min_percent), expected
    )


def test_job_matches_brute_force(spark, medium_data, stored):
    expected = [
        expected_license_scan(row["doc_id"], row["text"])[:-1]
        for row in stored(medium_data)
    ]
    assert len({row[6] for row in expected}) > 4
    assert_rows(jobs.license_scan(spark, medium_data), expected)


def test_job_detects_multiline_notices(spark, docs_of, tmp_path):
    # These are synthetic documents built around the public license notice texts.
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version."
    )
    labels_by_text = {
        "GNU GENERAL PUBLIC LICENSE\nVersion 3": "gpl-3",
        textwrap.fill(header, 70): "gpl-3",
        "Intro.\r\n * "
        + "\r\n * ".join(textwrap.wrap(header, 20))
        + "\r\nmore\r\n": "gpl-3",
        "GNU\nLesser\nGeneral\nPublic\nLicense,\nversion\n3": "lgpl-3",
        "GNU General Public License version 3\nGNU Lesser General Public\nLicense version 3": (
            "gpl-3,lgpl-3"
        ),
        'They "all came."\nShe knew her rights\nand reserved a seat.': "",
        "# all rights\n#\n# reserved seats": "",
        "": "",
        None: "",
    }
    docs_of(*labels_by_text).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (n, label, float(bool(label)))
        for n, label in enumerate(labels_by_text.values())
    ]
    assert (
        collect_sorted_rows(
            jobs.license_scan(spark, str(tmp_path)), "doc_id", "labels", "score"
        )
        == expected
    )


def test_handles_edge_cases_and_empty_input(odd_docs):
    assert_rows(
        scan_licenses(odd_docs), [expected_license_scan(*row) for row in EDGE_CASE_ROWS]
    )
    assert scan_licenses(odd_docs.limit(0)).collect() == []


def test_rejects_template_without_words(docs_of):
    with pytest.raises(TallyError, match="templates"):
        scan_licenses(docs_of("text"), [("none", "...")])
