"""Tests for language identification: held-out accuracy and n-gram backoff on a synthetic corpus."""

import zlib
from math import log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from passagework.llm import queries
from passagework.llm.language_id import identify_languages, train_language_model
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import documents

TRAINING_ROWS = [
    ("aa", "Kala kala, kalo 42 zuzu same"),
    ("zz", "zuzi zuzé ZUZÉ zuzuzu same"),
    ("zz", None),
    (None, "unlabelled"),
]


def train_model_from_rows(spark, rows, **options):
    return train_language_model(
        spark.createDataFrame(rows, "lang string, text string"), **options
    )


def test_model_stores_log_frequencies_above_min_frequency(spark, as_if_huge):
    model_df = train_model_from_rows(
        spark, TRAINING_ROWS * 2, min_frequency=0.25
    ).where("lang = 'aa'")
    assert collect_sorted_rows(model_df, "order", "feature", "score") == [
        (0, "kala", pytest.approx(log(2 / 5))),
        (1, "a", pytest.approx(log(6 / 20))),
    ]


def test_backs_off_from_words_to_shorter_ngrams(spark, as_if_large):
    expected = {
        "ZUZU": "aa",
        "zuzuz": "zz",
        "qzuq": "zz",
        "qéq": "zz",
        "kala " * 300_000 + "zuzé " * 400_000: "zz",
        "same": "aa",
        "日本語": "aa",
        None: "und",
        "": "und",
        "12 ❤️ ́ ²": "und",
    }
    docs_df = documents(
        spark, [(None, text) for text in [*expected] * 2], "score", "row", "a.b"
    )
    predictions_df = identify_languages(
        docs_df, train_model_from_rows(spark, TRAINING_ROWS)
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "row",
        "a.b",
        "lang_pred",
        "score",
    ]
    languages, scores = zip(*predictions_df.select("lang_pred", "score").collect())
    assert languages == (*expected.values(),) * 2
    assert all(0.5 < score <= 1 for score in scores[:5]) and scores[5:10] == (
        0.5,
        0.5,
        0,
        0,
        0,
    )


def test_handles_empty_model_or_empty_input(spark):
    predictions_df = identify_languages(
        documents(spark, [(1, "kala")]), train_model_from_rows(spark, [])
    )
    assert collect_sorted_rows(predictions_df) == [(1, "kala", "und", 0.0)]
    assert (
        identify_languages(
            documents(spark, []), train_model_from_rows(spark, TRAINING_ROWS)
        ).collect()
        == []
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    held_out_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1 for doc in docs]
    predictions = collect_sorted_rows(queries.predicted_languages(spark, sample_dir))
    assert [row[1] for row in predictions] == held_out_mask
    is_correct = [
        row[2] == doc["lang"] for row, doc in zip(predictions, docs) if row[1]
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    relabelled = [
        doc | {"lang": "xx"} if is_held_out else doc
        for doc, is_held_out in zip(docs, held_out_mask)
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert (
        collect_sorted_rows(queries.predicted_languages(spark, str(tmp_path)))
        == predictions
    )
