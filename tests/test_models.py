"""Tests for the model adapters, using a minimal ONNX graph and a stubbed HTTP endpoint."""

import io
import json
import pickle
from urllib.error import HTTPError

import numpy as np
import pytest

from passagework.models import chat_endpoint
from passagework.models.generators import ExtractiveGenerator, Prompt
from passagework.models.onnx_embedder import OnnxEmbedder
from passagework.operators.generation import Generation
from passagework.plans import own_models
from passagework.plans.answering_sql import PROMPTS
from passagework.plans.common_sql import (
    LATEST_CHUNKS,
    LOGGED_ANSWERS,
    REFUSAL_TEXT,
    strip_sql,
)
from tests.comparing import assert_matches_sql
from tests.doubles import EchoGenerator

TOKEN_VECTORS = {
    "[UNK]": [0, 0, 1],
    "badge": [1, 0, 0],
    "pass": [1, 0, 0],
    "rule": [0, 1, 0],
}
PROMPT = Prompt("the whole prompt", "Is the badge rule new?", [])


def message(*fields):
    """Encode (field number, value) pairs as protobuf. Supports only small ints and short bytes."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += bytes([field_number << 3, value])
        else:
            encoded += (
                bytes([field_number << 3 | 2, len(value) & 127 | 128, len(value) >> 7])
                + value
            )
    return encoded


@pytest.fixture
def model_folder(tmp_path):
    """Write a tokenizer and an ONNX model that only looks up `TOKEN_VECTORS`.

    The field numbers follow the ONNX protobuf schema.
    """
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    vocab = {token: token_id for token_id, token in enumerate(TOKEN_VECTORS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocab, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    def encode_value_info(name, element_type):
        return message((1, name), (2, message((1, message((1, element_type))))))

    weights = np.array(list(TOKEN_VECTORS.values()), np.float32).tobytes()
    embedding_table = message((1, 4), (1, 3), (2, 1), (8, b"table"), (9, weights))
    gather_node = message(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    io_fields = (11, encode_value_info(b"input_ids", 7)), (
        12,
        encode_value_info(b"states", 1),
    )
    graph = message((1, gather_node), (5, embedding_table), *io_fields)
    (tmp_path / "model.onnx").write_bytes(
        message((1, 8), (7, graph), (8, message((2, 13))))
    )
    return str(tmp_path)


def test_long_texts_are_embedded_without_truncation(model_folder):
    embedder = OnnxEmbedder(model_folder, "tiny", max_tokens=3, batch_size=2)
    vectors = embedder.embed(["badge pass badge rule rule rule rule", "", "pass"])
    assert vectors == pytest.approx(np.array([[0.6, 0.8, 0], [0, 0, 0], [1, 0, 0]]))


def test_embedder_is_picklable_after_use(model_folder):
    embedder = OnnxEmbedder(model_folder, "tiny", pooling="first")
    assert embedder.embed(["rule badge"]).tolist() == [[0, 1, 0]]
    assert pickle.loads(pickle.dumps(embedder)).embed(["badge rule"]).tolist() == [
        [1, 0, 0]
    ]


def test_neural_model_embeds_all_passages_and_questions(
    spark, awkward_dir, model_folder
):
    embedder = OnnxEmbedder(model_folder, "tiny")
    vectors_df = own_models.embed_with_neural_model(
        spark, awkward_dir, embedder=embedder
    )
    expected_sql = f"""
    SELECT 'passage' AS kind, chunk_id AS id, 'tiny' AS model_id FROM ({LATEST_CHUNKS})
    UNION ALL
    SELECT 'question', query_id::VARCHAR, 'tiny' FROM questions WHERE {strip_sql("query")} > ''
    """
    embedded_df = vectors_df.where("size(embedding) = 3").drop("embedding")
    assert_matches_sql(embedded_df, expected_sql, awkward_dir)


def test_language_model_receives_every_prompt_with_generation_settings(
    spark, awkward_dir
):
    generation = Generation(EchoGenerator(spark), concurrency=4)
    answers_df = own_models.answer_with_language_model(
        spark, awkward_dir, generation=generation
    )
    expected_sql = f"SELECT query_id, '512 0.1 ' || prompt AS result FROM ({PROMPTS})"
    assert_matches_sql(answers_df.drop("error"), expected_sql, awkward_dir)


def test_parses_grades_from_response_with_surrounding_text(spark, awkward_dir):
    class Grader:
        def generate(self, prompt, max_tokens, temperature):
            if "Answer to grade: The café rule is new." not in prompt.text:
                return '{"correctness": 10, "faithfulness": 1}'
            return (
                'Here you are:\n```json\n{"faithfulness": "2", "correctness": 5}\n```'
            )

    grades_df = own_models.judge_answer_quality(
        spark, awkward_dir, generation=Generation(Grader())
    )
    expected_sql = f"""
    SELECT event_id, if(answer <> '...', 5, NULL) AS correctness,
           if(answer <> '...', 2, NULL) AS faithfulness,
           if(answer = '...', 'unreadable_grades', NULL) AS error
    FROM ({LOGGED_ANSWERS}) WHERE answer <> {REFUSAL_TEXT}
    """
    assert_matches_sql(grades_df, expected_sql, awkward_dir)


@pytest.fixture
def network(monkeypatch):
    """Stub `urlopen` to record requests and respond with the codes in `network.statuses`."""

    def fake_urlopen(request, timeout):
        fake_urlopen.requests.append(request)
        if (status := fake_urlopen.statuses.pop(0)) != 200:
            raise HTTPError(request.full_url, status, "failed", {}, None)
        return io.BytesIO(b'{"choices": [{"message": {"content": "Yes."}}]}')

    fake_urlopen.requests = []
    monkeypatch.setattr(chat_endpoint, "urlopen", fake_urlopen)
    # Dummy token, not a real credential.
    monkeypatch.setenv("MODEL_TOKEN", "not-a-real-token")
    return fake_urlopen


ENDPOINT = chat_endpoint.ChatEndpoint(
    "https://model.invalid/", "m", key_variable="MODEL_TOKEN", first_pause_seconds=0
)


def test_throttled_calls_are_retried(network):
    network.statuses = [429, 503, 200]
    assert ENDPOINT.generate(PROMPT, 512, 0.1) == "Yes."
    assert network.requests[-1].get_header("Authorization") == "Bearer not-a-real-token"
    assert json.loads(network.requests[-1].data) == {
        "model": "m",
        "messages": [{"role": "user", "content": "the whole prompt"}],
        "max_tokens": 512,
        "temperature": 0.1,
    }


@pytest.mark.parametrize("status, calls", [(401, 1), (503, 4)])
def test_raises_on_non_retryable_status_or_exhausted_retries(network, status, calls):
    network.statuses = [status] * 9
    with pytest.raises(HTTPError):
        ENDPOINT.generate(PROMPT, 512, 0.1)
    assert len(network.requests) == calls


def test_extractive_generator_returns_first_top_scoring_sentence():
    passages = ["Badges renew. A badge.rule here! New rule?", "The rule."]
    prompt = Prompt("", PROMPT.question, passages)
    assert (
        ExtractiveGenerator().generate(prompt, max_tokens=2, temperature=0)
        == "A badge.rule"
    )
