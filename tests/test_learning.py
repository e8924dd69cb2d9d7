"""Evaluate trained models on held-out data."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from passagework.learning import local_embedder
from passagework.learning.local_embedder import TokenEmbedder
from passagework.learning.refusal import predict_refusal, train_refusal_model
from passagework.learning.store import ModelStore
from passagework.plans import learning
from passagework.plans.common_sql import (
    NON_NULL_QUESTIONS,
    LATEST_CHUNKS,
    IS_NONZERO_VECTOR,
    LOGGED_ANSWERS,
    REFUSAL_TEXT,
)
from passagework.search.single import SingleSearch
from passagework.search.vector_index import VectorIndex
from passagework.sources.datasets import Dataset
from passagework.sources.tables import Table
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql

LABELED_PAIRS_SQL = """
SELECT query_id, chunk_id, max(relevant) AS label
FROM relevance_labels WHERE relevant IS NOT NULL GROUP BY ALL
"""

# The rows that each query must return, regardless of the predicted values.
HELD_OUT_SQL_BY_QUERY = {
    learning.train_reranker: f"FROM ({LABELED_PAIRS_SQL}) WHERE query_id % 5 = 0",
    learning.predict_refusal: f"""
        SELECT event_id, answer = {REFUSAL_TEXT} AS refused
        FROM ({LOGGED_ANSWERS}) WHERE sent_at >= '2025-03-24'
    """,
    learning.route_questions_to_folders: f"""
        SELECT query_id FROM questions WHERE model_id = 'emb-v2' AND {IS_NONZERO_VECTOR}
    """,
    learning.answer_with_local_embedder: NON_NULL_QUESTIONS,
    learning.train_local_embedder: f"""
        SELECT chunk_id FROM chunk_vectors JOIN ({LATEST_CHUNKS}) USING (chunk_id)
        WHERE model_id = 'emb-v2' AND {IS_NONZERO_VECTOR}
          AND content_hash = sha256(content) AND content_hash < '3'
    """,
}


def compute_roc_auc(labels, probability):
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = probability.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


@pytest.mark.parametrize(
    "query", HELD_OUT_SQL_BY_QUERY, ids=lambda query: query.__name__
)
@pytest.mark.usefixtures("as_if_large")
def test_every_held_out_row_gets_a_prediction(spark, awkward_dir, query):
    result = query(spark, awkward_dir)
    sql = HELD_OUT_SQL_BY_QUERY[query]
    non_null_df = result.drop("correct").dropna()
    assert_matches_sql(
        non_null_df.select(run_sql(sql, awkward_dir).column_names), sql, awkward_dir
    )


def test_reranker_outperforms_base_rate(spark, sample_dir):
    pairs = learning.train_reranker(spark, sample_dir).toPandas()
    training_sql = f"FROM ({LABELED_PAIRS_SQL}) WHERE query_id % 5 <> 0"
    base_rate = run_sql(f"SELECT avg(label) {training_sql}", sample_dir)
    assert compute_roc_auc(pairs["label"] == 1, pairs["probability"]) >= 0.8
    brier_score = ((pairs["probability"] - pairs["label"]) ** 2).mean()
    assert brier_score < ((base_rate[0][0].as_py() - pairs["label"]) ** 2).mean()


def test_refusal_model_meets_auc_threshold_and_matches_after_reload(
    spark, sample_dir, tmp_path
):
    events = learning.predict_refusal(spark, sample_dir, str(tmp_path)).toPandas()
    assert compute_roc_auc(events["refused"], events["probability"]) >= 0.7

    loaded_model = ModelStore(spark, f"{tmp_path}/refusal_model").load()
    chat_events = Dataset(spark, sample_dir).table("chat_events")
    messages = chat_events.select("event_id", "message").dropna()
    joined = events.merge(
        predict_refusal(messages, loaded_model).toPandas(), on="event_id"
    )
    assert joined["probability_x"].equals(joined["probability_y"])


def test_refusal_model_trains_without_positive_examples(spark):
    # Synthetic test messages.
    examples = spark.createDataFrame(
        [("hello", False)] * 20, "message string, refused boolean"
    )
    assert (
        0
        < predict_refusal(examples, train_refusal_model(examples)).first()[
            "probability"
        ]
        < 0.2
    )


def test_most_questions_are_routed_to_a_relevant_folder(spark, sample_dir):
    routes = learning.route_questions_to_folders(spark, sample_dir).collect()
    sql = """
    SELECT query_id, list(split_part(chunk_id, '/', 1))
    FROM relevance_labels WHERE relevant = 1 GROUP BY query_id
    """
    relevant_folders = dict(zip(*run_sql(sql, sample_dir).to_pydict().values()))
    for query_id, folder, judged, correct in routes:
        assert judged == (query_id in relevant_folders)
        assert correct == (folder in relevant_folders[query_id] if judged else None)
    assert np.mean([route.correct for route in routes if route.judged]) >= 0.65


def test_local_embedder_approximates_hosted_model_and_builds_index(
    spark, sample_dir, tmp_path
):
    data = Dataset(spark, sample_dir)
    predicted = learning.train_local_embedder(spark, sample_dir, str(tmp_path))
    joined = predicted.join(data.table("chunk_vectors"), "chunk_id").toPandas()
    hosted_vectors = np.stack(joined["embedding"])
    cosines = (np.stack(joined["predicted"]) * hosted_vectors).sum(
        axis=1
    ) / np.linalg.norm(hosted_vectors, axis=1)
    assert joined["similarity"].to_numpy() == pytest.approx(cosines, abs=1e-6)
    assert cosines.mean() >= 0.5

    embedder = TokenEmbedder.load(Table(spark, f"{tmp_path}/local_embedder"))
    index = VectorIndex(spark, f"{tmp_path}/index", embedder)
    index.build(data.table("doc_chunks"))
    text = (
        index.entries()
        .join(predicted.where("similarity > 0"), "chunk_id")
        .first()["content"]
    )
    top_hit = (
        SingleSearch(index, data.table("doc_chunks"))
        .search(text, num_results=1)
        .first()
    )
    assert (index.entries().first()["model_id"], top_hit["score"]) == (
        "emb-v2-local-1",
        1.0,
    )


def test_embedder_covers_all_tokens_at_model_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(local_embedder, "MAX_MODEL_VALUES", 64)
    examples = spark.range(1000).selectExpr(
        "'t' || id AS content", "array(1F, id) AS embedding"
    )
    embedder = local_embedder.train_token_embedder(
        examples, 2, Table(spark, str(tmp_path)), "m"
    )
    assert embedder.embed([f"t{number}" for number in range(1000)]).any(axis=1).all()


# Per query: (table, expressions that modify only its held-out rows, prediction columns).
HELD_OUT_PERTURBATIONS = {
    learning.train_reranker: (
        "relevance_labels",
        {"relevant": "if(query_id % 5 = 0, 1 - relevant, relevant)"},
        ["query_id", "chunk_id", "round(probability, 4)"],
    ),
    learning.predict_refusal: (
        "chat_events",
        {"body": "if(sent_at >= '2025-03-24', replace(body, 'enough', 'much'), body)"},
        ["event_id", "round(probability, 4)"],
    ),
    learning.train_local_embedder: (
        "chunk_vectors",
        {"embedding": "if(content_hash < '3', reverse(embedding), embedding)"},
        ["chunk_id", "round(predicted[0], 4)"],
    ),
}


@pytest.mark.parametrize(
    "query", HELD_OUT_PERTURBATIONS, ids=lambda query: query.__name__
)
def test_held_out_rows_do_not_leak_into_training(spark, awkward_dir, tmp_path, query):
    table, perturbations, columns = HELD_OUT_PERTURBATIONS[query]
    perturbed_dir = tmp_path / "data"
    shutil.copytree(
        awkward_dir, perturbed_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    original_df = Dataset(spark, awkward_dir).table(table)
    perturbed_df = original_df.withColumns(
        {name: F.expr(expr) for name, expr in perturbations.items()}
    )
    assert not perturbed_df.exceptAll(original_df).isEmpty()
    perturbed_df.write.parquet(f"{perturbed_dir}/{table}.parquet")
    before, after = (
        query(spark, path).selectExpr(columns)
        for path in (awkward_dir, str(perturbed_dir))
    )
    assert collect_sorted_rows(before) == collect_sorted_rows(after)


def test_ivf_answers_reach_90_percent_passage_recall(spark, sample_dir, tmp_path):
    answers = learning.answer_with_local_embedder(spark, sample_dir, str(tmp_path))
    assert_matches_sql(
        answers.dropna().select("query_id", "query"), NON_NULL_QUESTIONS, sample_dir
    )

    embedder = TokenEmbedder.load(Table(spark, f"{tmp_path}/local_embedder"))
    index = VectorIndex(spark, f"{tmp_path}/index", embedder)
    retrieved_ids = {
        answer.query_id: answer.chunk_ids.split("\n") for answer in answers.collect()
    }
    exact = collect_sorted_rows(index.search(answers), "query_id", "chunk_id")
    assert (
        np.mean([chunk_id in retrieved_ids[query_id] for query_id, chunk_id in exact])
        >= 0.9
    )
