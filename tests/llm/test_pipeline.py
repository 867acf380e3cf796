"""Tests for the pipeline on a synthetic corpus with a targeted case for each stage."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tallyworks.storage import glob, materialize, shared_folder
from tests.builders import make_data_folder
from tests.checks import collect_sorted_rows
from tests.llm.corpus import replace_random_words, generate_text

PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("question", 30)
CLEAN = {n: generate_text(n, 200) for n in range(30)}
# "Blorf" is a made-up insult.
TOXIC = {n: f"{generate_text(n, 200)} blorf" for n in range(30, 50)}
PLANTED = {
    50: CLEAN[0],
    51: replace_random_words(CLEAN[1], 1, 2),
    52: f"{generate_text(52, 100)}\n{PASSAGE}",
    53: f"{PASSAGE}\n{generate_text(53, 100)}",
    54: PASSAGE,
    55: f"{generate_text(55, 100)} {QUESTION.upper()}",
    56: None,
}


@pytest.fixture
def folder(frame, tmp_path) -> str:
    docs = frame((CLEAN | TOXIC | PLANTED).items(), "doc_id long, text string")
    return make_data_folder(
        tmp_path,
        documents=docs.withColumns(
            {"lang": lit("xx"), "n_chars": length("text").cast("long")}
        ),
        labels=frame(
            [(n, int(n in TOXIC)) for n in range(5, 45)], "doc_id long, toxic int"
        ),
        benchmark=frame([(1, QUESTION)], "item_id long, text string"),
    )


def test_each_stage_affects_only_its_target_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes, texts = docs.dtypes, CLEAN | TOXIC | PLANTED
    expected_changes = [
        (TOXIC, {}),
        ({50, 51}, {}),
        ({54}, {53: generate_text(53, 100)}),
        ({55}, {}),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs = materialize(stage(spark, docs, folder))
        texts = {
            n: text
            for n, text in (texts | updated_texts).items()
            if n not in dropped_ids
        }
        assert docs.dtypes == expected_dtypes
        assert collect_sorted_rows(docs) == [
            (n, text, "xx", text and len(text)) for n, text in texts.items()
        ]


def test_end_to_end_run_packs_exactly_the_retained_documents(spark, folder):
    scratch_pattern = f"{shared_folder(spark)}/tallyworks-scratch/*"
    n_tables = len(glob(spark, scratch_pattern))
    packed = corpus_pipeline.run(spark, folder)
    assert len(glob(spark, scratch_pattern)) == n_tables + 1
    assert collect_sorted_rows(packed, "doc_id") == list(zip([*CLEAN, 52, 53, 56]))
    assert packed.filter(
        "offset + length > 2048 OR ids_crc32 != crc32(token_ids)"
    ).isEmpty()


@pytest.mark.parametrize("ids", [[None, None, -8, 1, 2, 3, 4, 5, 6, 2**62], []])
def test_handles_edge_cases_and_empty_input(spark, odd_docs, folder, ids):
    docs = odd_docs if ids else odd_docs.limit(0)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == odd_docs.dtypes
    assert docs.exceptAll(odd_docs).isEmpty()
    assert collect_sorted_rows(
        pack(spark, docs, folder).filter("piece = 0"), "doc_id"
    ) == list(zip(ids))
