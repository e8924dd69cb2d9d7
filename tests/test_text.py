"""Tests for word splitting, tokenization, UTF-8 decoding and formatting."""

import sys
import unicodedata
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from passagework.functions import formatting, text
from passagework.models.tokens import tokenize_batch, token_set

UNICODE_CHARACTERS = [
    chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n <= 0xDFFF
]


def evaluate_column_function(spark, column_func, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(column_func(F.col("value"))).toArrow()[0].to_pylist()


def test_words_and_strip_match_python_whitespace_rules(spark):
    texts = [f"{c}a{c}{c}b{c}" for c in UNICODE_CHARACTERS[:0x3100] + ["\ufeff"]]
    assert evaluate_column_function(spark, text.words, texts) == [
        t.split() for t in texts
    ]
    assert evaluate_column_function(spark, text.strip, texts) == [
        t.strip() for t in texts
    ]


def test_strip_handles_long_run_of_inner_whitespace(spark):
    expected = "a" + " " * 1_000_000 + "b"
    assert evaluate_column_function(spark, text.strip, [f" {expected}\n"]) == [expected]


def test_invalid_utf8_is_replaced_by_maximal_subparts(spark):
    # Synthetic corrupt input: every four-byte combination of UTF-8 boundary values.
    byte_sequences = list(
        map(bytes, product(b"A\x80\x90\xa0\xc0\xc2\xe0\xed\xf0\xf4\xff", repeat=4))
    )
    expected = [sequence.decode(errors="replace") for sequence in byte_sequences]
    assert evaluate_column_function(spark, text.decode_utf8, byte_sequences) == expected


def test_tokens_contain_only_letters_and_numbers():
    lowercase_invariant_chars = [c for c in UNICODE_CHARACTERS if c.lower() == c]
    expected = {
        c for c in lowercase_invariant_chars if unicodedata.category(c)[0] in "LN"
    }
    assert token_set(" ".join(lowercase_invariant_chars)) == expected


def test_spark_and_python_tokenizers_match(spark):
    texts = ["ΟΔΟΣ Σ İstanbul STRAẞE x_y ½ Ⅷ éa ネルモ🙂42 𐐀", "", "?!"]
    assert list(map(set, evaluate_column_function(spark, text.tokens, texts))) == list(
        map(token_set, texts)
    )


@given(st.lists(st.text(st.sampled_from("aΣİ _.\n7") | st.characters(codec="utf-8"))))
def test_batch_tokenization_matches_per_row_tokenization(texts):
    tokenized = tokenize_batch(pa.array(["sliced off", *texts], pa.string())[1:])
    tokens_by_row = [set() for _ in texts]
    for row_index, token_id in zip(tokenized.text, tokenized.token):
        tokens_by_row[row_index].add(tokenized.vocabulary[token_id].as_py())
    assert tokens_by_row == list(map(token_set, texts))


def test_prompt_placeholders_are_substituted_in_one_pass(spark):
    def build_prompt(passages):
        return formatting.render_prompt(
            passages, F.lit("{context} $1"), "{question}|{context}|{x}"
        )

    prompts = evaluate_column_function(
        spark, build_prompt, [["{question}", "%s \\"], []]
    )
    assert prompts == ["{context} $1|{question}\n\n%s \\|{x}", "{context} $1||{x}"]


def test_template_requires_both_placeholders(spark):
    with pytest.raises(ValueError, match="context"):
        formatting.render_prompt(F.array(), F.lit("?"), "Question: {question}")


def test_distinct_sources_preserves_first_seen_order(spark):
    sources = evaluate_column_function(
        spark, formatting.distinct_sources, [["b", None, "b", "a"]]
    )
    assert sources == [["b", "unknown", "a"]]


def test_formatted_scores_round_half_to_even(spark):
    def format_with_score(score):
        return formatting.format_hit(score, F.lit("a.txt"), F.lit("🙂bc"), width=2)

    assert evaluate_column_function(
        spark, format_with_score, [0.03125, 0.00015, 1.0]
    ) == [
        f"Score: {score} | Source: a.txt\n  🙂b"
        for score in ("0.0312", "0.0002", "1.0000")
    ]
