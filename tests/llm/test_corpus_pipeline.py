"""Per-stage and end-to-end pipeline tests on a synthetic corpus with known cases for each filter."""

import random

import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import generate_text
from tests.llm.test_packing import assert_packed

CONFLICTING_COLUMNS = [
    "score",
    "lang_pred",
    "n_lines_removed",
    "component_id",
    "hit_words",
    "doc",
    "others",
]
SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    + ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
)
FOOTER = generate_text(100, 8)
QUESTION = generate_text(101, 30)
LONG = generate_text(102, 30_000)
FILTER_STAGES = corpus_pipeline.STAGES[:-1]

TEXTS = {
    0: f"{generate_text(0, 50)}\n\n{FOOTER}",
    1: f"{generate_text(1, 50)}\n\n{FOOTER}!",
    2: f"{generate_text(0, 50)}\n\n{FOOTER}",
    3: LONG,
    4: LONG.replace(" ", "  ", 5),
    5: f"{generate_text(5, 50)} {QUESTION[20:]} {generate_text(6, 50)}",
    6: f"{generate_text(7, 50)} {' '.join(QUESTION.split()[:9])}",
    7: " ".join(random.Random(0).choices(["zyx", "wyz", "xyzzy"], k=50)),
    8: "12345 !!!",
    9: "",
    10: None,
}
EXPECTED_DROPPED_IDS = {
    "language_id": {8, 9, 10},
    "line_dedup": {2},
    "simhash_near_dedup": {2, 4, 10},
    "benchmark_decontamination": {5},
}


def row(doc_id, text):
    lang = {6: None, 7: "zz"}.get(doc_id, "aa")
    return (
        doc_id,
        text,
        lang,
        None,
        text and len(text) or 0,
        *["extra"] * len(CONFLICTING_COLUMNS),
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([row(*item) for item in TEXTS.items()], SCHEMA)
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark = spark.createDataFrame([(0, QUESTION)], "item_id bigint, text string")
    benchmark.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("name, stage", FILTER_STAGES, ids=EXPECTED_DROPPED_IDS)
def test_filter_stage_drops_only_expected_documents(spark, data_dir, name, stage):
    invalid_key_rows = [row(0, TEXTS[0]), row(None, generate_text(8, 50))]
    docs = spark.createDataFrame(
        [*(row(*item) for item in TEXTS.items()), *invalid_key_rows], SCHEMA
    )
    texts = {
        doc_id: text
        for doc_id, text in TEXTS.items()
        if doc_id not in EXPECTED_DROPPED_IDS[name]
    }
    if name == "line_dedup":
        texts[1] = f"{generate_text(1, 50)}\n"
    expected = [row(*item) for item in texts.items()] + (
        invalid_key_rows if name == "language_id" else []
    )
    filtered = stage(spark, docs, data_dir)
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered) == collect_sorted_rows(
        spark.createDataFrame(expected, SCHEMA)
    )


def test_language_filter_without_labels_drops_only_non_alphabetic_texts(
    spark, data_dir
):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("doc_id IN (6, 8)")
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs, data_dir), "doc_id"
    ) == [(6,)]


def test_pipeline_packs_exactly_the_documents_that_pass_all_filters(spark, data_dir):
    expected_texts = {doc_id: TEXTS[doc_id] for doc_id in (0, 3, 6, 7)} | {
        1: f"{generate_text(1, 50)}\n"
    }
    assert_packed(corpus_pipeline.run(spark, data_dir).collect(), expected_texts, 2048)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert (
        stage(spark, spark.createDataFrame([], SCHEMA).coalesce(1), data_dir).collect()
        == []
    )
