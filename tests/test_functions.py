"""Tests for name normalization and numeric column expressions."""

import sys
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tallyworks.functions import numbers, text
from tallyworks.operators.frames import local_frame
from tests.brute_force import without_case_or_accents


def evaluate(spark, column_fn, values) -> list:
    df = local_frame(spark, [(value,) for value in values], "value string")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def assert_maps(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    expected = {
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    }
    assert set(text.WHITE_SPACE) == expected


def test_candidate_name_removes_one_honorific_before_trimming(spark):
    cases = {
        "Mme ORME Lise \t\xa0": "ORME Lise",
        "M. M. ORME Luc": "M. ORME Luc",
        " M. ORME Luc": "M. ORME Luc",
        "MME ORME Lise": "MME ORME Lise",
        "Mx ORME": "Mx ORME",
        "M. ": "",
        None: None,
    }
    assert_maps(spark, text.candidate_name, cases)


def test_uppercase_words_are_parsed_as_family_name(spark):
    cases = {
        "DE LA HAIE Jean Noé": ["DE LA HAIE", "Jean Noé"],
        "D'ÉRABLE-PIN Élise": ["D'ÉRABLE-PIN", "Élise"],
        "Lise\xa0 ORME": ["ORME", "Lise"],
        "de ORME Lise 2": ["ORME", "de Lise 2"],
        "OBSERVATIONS": ["OBSERVATIONS", ""],
        "": ["", ""],
    }
    assert_maps(
        spark, lambda name: array(text.family_name(name), text.given_name(name)), cases
    )


def test_match_key_ignores_only_case_accents_and_trailing_spaces(spark):
    matching = ["Éloé ORME", "eloe orme  ", unicodedata.normalize("NFD", "ÉLOÉ Orme")]
    non_matching = [
        " eloe orme",
        "eloe\xa0orme",
        "eloe  orme",
        "eloe-orme",
        "eloe orme\t",
        "el%",
    ]
    assert set(evaluate(spark, text.match_key, matching)) == {"eloe orme"}
    assert evaluate(spark, text.match_key, non_matching) == non_matching
    literal_keys = (
        spark.range(1).select(*map(text.match_key_of, matching + non_matching)).first()
    )
    assert list(literal_keys) == evaluate(
        spark, text.match_key, matching + non_matching
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(st.text(st.characters(min_codepoint=1, max_codepoint=0x36F)), min_size=30)
)
def test_fold_matches_reference_case_and_accent_normalization(spark, texts):
    assert evaluate(spark, text.fold, texts) == list(
        map(without_case_or_accents, texts)
    )


def test_parses_whole_numbers(spark):
    invalid_cases = dict.fromkeys(["", " 1", "1\n", "+1", "1.0", "9" * 19, "١", None])
    valid_cases = {"007": 7, "-3": -3, "9" * 18: 10**18 - 1}
    assert_maps(spark, numbers.whole_number, valid_cases | invalid_cases)
    assert evaluate(
        spark, lambda value: numbers.whole_number(value, "int"), ["9" * 10]
    ) == [None]


def test_parses_vote_counts(spark):
    invalid_cases = dict.fromkeys(["-3", "n/c", "1O", "", "9" * 10, "5\n", " 5", "+5"])
    assert_maps(
        spark,
        numbers.vote_count,
        {"0": 0, "012": 12, "9" * 9: 10**9 - 1} | invalid_cases,
    )


def test_parses_decimal_commas(spark):
    invalid_cases = dict.fromkeys(
        ["", "12,", ",5", "-1", "1e2", "1,2,3", "12 %", "NaN"]
    )
    valid_cases = {"12,35": 12.35, " 7.5\xa0": 7.5, "100": 100.0}
    assert_maps(spark, numbers.decimal_comma, valid_cases | invalid_cases)


def test_parses_district_numbers(spark):
    invalid_cases = dict.fromkeys(
        ["Circonscription 3", " 3eme", "", "1" * 19 + "e", None]
    )
    valid_cases = {"1ere circonscription": 1, "12ème": 12, "0105": 105}
    assert_maps(spark, numbers.district_number, valid_cases | invalid_cases)


def test_safe_ratio_returns_zero_unless_denominator_is_positive(frame):
    df = frame(
        [(3, 4), (5, 4), (3, 0), (3, -4), (3, None)], "part bigint, whole bigint"
    )
    ratios = [
        value for (value,) in df.select(numbers.safe_ratio("part", "whole")).collect()
    ]
    assert ratios == [0.75, 1.25, 0.0, 0.0, 0.0]
