"""Compare approximate search results and estimates with brute-force results."""

from collections import defaultdict
from math import ceil, floor, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from passagework.plans import approximate, chat
from passagework.plans.common_sql import (
    NON_NULL_QUESTIONS,
    ENDPOINT_CALLS,
    LATEST_CHANGES,
    VECTOR_HITS,
    VECTOR_PASSAGES,
    extractive_answers_sql,
    strip_sql,
)
from passagework.search import clustering
from passagework.search.answerer import VectorAnswerer
from passagework.search.cell_index import IVFIndex
from passagework.search.compressed import QuantizedIndex
from passagework.search.ranking import RankingSpec
from passagework.sources.datasets import Dataset
from passagework.sources.tables import Table
from passagework.streaming.batches import StreamConfig
from passagework.streaming.serving import start_answering
from tests.comparing import TOLERANCE, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def usable(data_dir, table):
    rows = pd.read_parquet(f"{data_dir}/{table}.parquet").dropna(subset="embedding")
    return rows[rows["embedding"].map(np.any)]


def get_unit_vectors(rows):
    vectors = np.stack(rows["embedding"]).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def validate_hits_and_compute_recall(hits, questions, entries, other_sources=False):
    """Validate the count, order and scores of each question's hits and return recall@4."""
    hits_by_query, in_top_k = defaultdict(list), []
    for query_id, *hit in collect_sorted_rows(hits):
        hits_by_query[query_id].append(hit)
    cosines = get_unit_vectors(questions) @ get_unit_vectors(entries).T
    column_by_id = {key: column for column, key in enumerate(entries["chunk_id"])}
    for question, exact_scores in zip(questions.itertuples(), cosines):
        exact_scores[entries["model_id"].to_numpy() != question.model_id] = -np.inf
        if other_sources:
            exact_scores[entries["source"].to_numpy() == question.source] = -np.inf
        top_scores = np.sort(exact_scores[np.isfinite(exact_scores)])[-4:]
        query_hits = hits_by_query.pop(question.query_id, [])
        assert [rank for rank, _, _ in query_hits] == list(
            range(1, len(top_scores) + 1)
        )
        assert [(-s, key) for _, key, s in query_hits] == sorted(
            {(-s, key) for _, key, s in query_hits}
        )
        assert all(
            abs(score - exact_scores[column_by_id[key]]) < TOLERANCE
            for _, key, score in query_hits
        )
        in_top_k += [score > top_scores[0] - TOLERANCE for _, _, score in query_hits]
    assert not hits_by_query
    return np.mean(in_top_k)


@pytest.mark.parametrize(
    "query", [approximate.retrieve_indexed, approximate.retrieve_compressed]
)
def test_approximate_search_reaches_90_percent_recall(spark, data_dir, query):
    questions = usable(data_dir, "questions")
    entries = usable(data_dir, "chunk_vectors")
    assert (
        validate_hits_and_compute_recall(query(spark, data_dir), questions, entries)
        >= 0.9
    )


def test_index_update_preserves_recall_and_is_idempotent(spark, data_dir, tmp_path):
    deleted = run_sql(
        f"FROM ({LATEST_CHANGES}) WHERE change_type = 'delete'", data_dir
    )["chunk_id"]
    entries = usable(data_dir, "chunk_vectors")
    remaining = entries[~entries["chunk_id"].isin(deleted.to_pylist())]
    hits, rerun_hits = (
        approximate.update_search_index(spark, data_dir, str(tmp_path)) for _ in "12"
    )
    assert (
        validate_hits_and_compute_recall(hits, usable(data_dir, "questions"), remaining)
        >= 0.9
    )
    assert collect_sorted_rows(rerun_hits) == collect_sorted_rows(hits)


def test_related_chunks_come_from_other_documents(spark, data_dir):
    entries = usable(data_dir, "chunk_vectors").dropna(subset="source")
    queries = entries.rename(columns={"chunk_id": "query_id"})
    related = approximate.find_related_chunks(spark, data_dir)
    assert (
        validate_hits_and_compute_recall(related, queries, entries, other_sources=True)
        >= 0.9
    )


def test_duplicate_vectors_and_source_skew_do_not_drop_hits(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(3000, 8)).astype(np.float32)
    vectors[:1000] = vectors[0]
    vectors[1000:2000, 0] += 6
    entries = pd.DataFrame(
        {
            "chunk_id": [f"{n:04d}" for n in range(3000)],
            "source": [
                "register" if 1000 <= n < 2000 else str(n // 6) for n in range(3000)
            ],
            "model_id": "model",
            "embedding": list(vectors),
        }
    )
    index = IVFIndex(spark, str(tmp_path)).build(
        spark.createDataFrame(pa.table(entries))
    )
    queries = entries.rename(columns={"chunk_id": "query_id"})
    assert (
        validate_hits_and_compute_recall(
            index.related(), queries, entries, other_sources=True
        )
        >= 0.9
    )
    assert index.open(RankingSpec()).map.cells["entries"].sum() == 2004


def test_quantization_compresses_vectors_16x(spark, sample_dir, tmp_path):
    entries = Dataset(spark, sample_dir).table("chunk_vectors")
    index = QuantizedIndex(spark, str(tmp_path)).build(entries)
    assert set(collect_sorted_rows(index.codes(), F.length("code"))) == {(16,)}


@pytest.mark.usefixtures("as_if_large")
def test_recall_curve_counts_all_exact_hits_and_is_monotonic(spark, awkward_dir):
    curve = collect_sorted_rows(
        approximate.compute_probe_recall_curve(spark, awkward_dir)
    )
    efforts, exact_hits, *metrics = zip(*curve)
    assert efforts == (1, 2, 3, 4)
    assert set(exact_hits) == {len(run_sql(VECTOR_HITS, awkward_dir))}
    assert all(0 < a <= b <= c <= d == 1 for a, b, c, d in metrics)


def test_scoring_a_quarter_of_pairs_reaches_90_percent_recall(
    spark, larger_sample_dir, tmp_path
):
    curve = collect_sorted_rows(
        approximate.compute_probe_recall_curve(spark, larger_sample_dir, str(tmp_path))
    )
    efforts, exact_hits, scan_fractions, recalls = map(list, zip(*curve))
    questions, entries = (
        usable(larger_sample_dir, t) for t in ("questions", "chunk_vectors")
    )
    assert (efforts, exact_hits) == ([1, 2, 3, 4], [4 * len(questions)] * 4)
    assert scan_fractions == sorted(scan_fractions) and recalls == sorted(recalls)
    assert scan_fractions[3] == recalls[3] == 1
    assert scan_fractions[2] <= 0.25 and recalls[2] >= 0.9

    search = IVFIndex(spark, f"{tmp_path}/cell_index").open(RankingSpec())
    probes = ceil(0.18 * len(search.map.centres))
    effort_3_hits = approximate.retrieve_indexed(
        spark, larger_sample_dir, str(tmp_path), probes
    )
    assert validate_hits_and_compute_recall(
        effort_3_hits, questions, entries
    ) == pytest.approx(recalls[2])

    questions_df = Dataset(spark, larger_sample_dir).table("questions")
    subset_df = questions_df.where(
        F.col("query_id").isin(questions["query_id"][:10].tolist())
    )
    routed_all, routed_subset = (
        search.route(df, F.lit(search.default_probes))
        for df in (questions_df, subset_df)
    )
    for routed in (routed_all, routed_subset):
        candidate_counts = [
            sum(row.entries) for row in routed.select("route.entries").collect()
        ]
        assert np.mean(candidate_counts) <= 0.25 * len(entries)
    assert (
        validate_hits_and_compute_recall(search.hits(routed_all), questions, entries)
        >= 0.9
    )
    expected_hits = search.hits(routed_all).join(subset_df, "query_id", "left_semi")
    assert collect_sorted_rows(search.hits(routed_subset)) == collect_sorted_rows(
        expected_hits
    )


def test_kmeans_trains_on_all_vectors_and_respects_cell_count(spark, tmp_path):
    df = spark.range(20_000).selectExpr("string(id)", "'s'", "'m'", "array(1F, id % 7)")
    df = df.toDF("chunk_id", "source", "model_id", "embedding")
    centroids = (
        IVFIndex(spark, str(tmp_path), cells=1)
        .build(df)
        .open(RankingSpec())
        .map.centres
    )
    mean = get_unit_vectors(df.toPandas()).mean(axis=0)
    assert centroids[0] == pytest.approx(mean / np.linalg.norm(mean), abs=1e-6)
    with pytest.raises(ValueError, match="too large to broadcast"):
        clustering.train_kmeans(df, 20_000, cells=clustering.MAX_CENTROID_VALUES)


def test_ivf_answers_mostly_match_exact_answers_in_batch_and_streaming(
    spark, data_dir, tmp_path
):
    answers = approximate.answer_with_ivf_index(spark, data_dir, str(tmp_path))
    exact = run_sql(
        f"SELECT query_id, result FROM ({extractive_answers_sql(NON_NULL_QUESTIONS, VECTOR_PASSAGES)})",
        data_dir,
    )
    actual = collect_sorted_rows(answers, "query_id", "result")
    expected = sorted(zip(*exact.to_pydict().values()))
    assert np.mean([a == b for a, b in zip(actual, expected, strict=True)]) >= 0.9

    data = Dataset(spark, data_dir)
    answerer = VectorAnswerer(
        IVFIndex(spark, f"{tmp_path}/cell_index"), data.table("doc_chunks")
    )
    streamed, rejects = (
        Table(spark, f"{tmp_path}/{name}") for name in ("streamed", "rejects")
    )
    questions = data.stream("questions")
    stream_config = StreamConfig(f"{tmp_path}/progress")
    start_answering(
        questions, answerer, streamed, rejects, stream_config
    ).awaitTermination()
    assert collect_sorted_rows(streamed.read(), "query_id", "result") == actual


def test_ivf_cells_are_compact_and_converged(spark, data_dir):
    entries = usable(data_dir, "chunk_vectors").query("model_id == 'emb-v2'")
    assignments = approximate.train_ivf_index(spark, data_dir).toPandas().merge(entries)
    points = get_unit_vectors(assignments)
    cells = assignments["cell"].to_numpy()
    centroids = np.stack(
        [points[cells == cell].mean(axis=0) for cell in range(cells.max() + 1)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), cells]

    assert len(assignments) == len(entries) and len(centroids) <= ceil(
        sqrt(len(entries))
    )
    assert assignments["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert (
        assignments.groupby(assignments["embedding"].map(bytes))["cell"].nunique().max()
        == 1
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (
        assigned_distances.sum() <= 0.75 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """
    SELECT sent_at::DATE, list(latency_ms ORDER BY latency_ms)
    FROM (SELECT DISTINCT * FROM chat_events) WHERE latency_ms IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    exact = zip(*run_sql(sql, data_dir).to_pydict().values())
    estimated = collect_sorted_rows(chat.latency_percentiles(spark, data_dir))
    for (day, calls, *estimates), (expected_day, latencies) in zip(
        estimated, exact, strict=True
    ):
        assert (day, calls) == (expected_day, len(latencies))
        for q, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(floor((q - 0.005) * calls), 1)
            max_rank = ceil((q + 0.005) * calls)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
    WITH calls AS (SELECT *, sent_at::DATE AS day, {strip_sql("message")} AS text FROM ({ENDPOINT_CALLS}))
    SELECT day, count(*), count(DISTINCT conv_id), count(DISTINCT text),
           (SELECT count(DISTINCT text) FROM calls week WHERE today.day - week.day BETWEEN 0 AND 6)
    FROM calls today GROUP BY day ORDER BY day
    """
    exact = zip(*run_sql(sql, data_dir).to_pydict().values())
    for row, expected in zip(
        collect_sorted_rows(chat.daily_distinct_usage(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
