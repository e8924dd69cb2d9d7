"""Approximate nearest neighbor queries that trade some recall for much less compute or I/O.

Returned scores are exact cosine similarities; only candidate selection is approximate.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.evaluation.search_effort import compute_recall_curve
from passagework.functions.binding import expand_struct
from passagework.functions.vectors import is_nonzero_vector
from passagework.jobs.serving import answer_questions
from passagework.operators.chunk_table import get_latest_changes
from passagework.operators.generation import DEFAULT_GENERATION_CONFIG, Generation
from passagework.plans.common import (
    HOSTED_MODEL_ID,
    format_answers,
    utc_midnight,
    load_hosted_embeddings,
)
from passagework.search.answerer import VectorAnswerer
from passagework.search.cell_index import IVFIndex
from passagework.search.clustering import train_kmeans
from passagework.search.compressed import QuantizedIndex
from passagework.sources.datasets import Dataset
from passagework.sources.tables import KeyedTable, Table
from passagework.sources.workspace import materialize, resolve_work_dir

FIRST_BUILD_TIME = utc_midnight(2025, 3, 1)


def retrieve_indexed(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    probes: int | None = None,
) -> DataFrame:
    """Retrieve four neighbors per question from the `probes` nearest cells of a saved IVF index.

    `probes` defaults to a fixed fraction of the cells. Use `compute_probe_recall_curve` to
    compare other values.
    """
    questions, chunk_vectors = load_hosted_embeddings(Dataset(spark, data_dir))
    index = IVFIndex(spark, f"{resolve_work_dir(spark, work_dir)}/cell_index", probes)
    return index.build(chunk_vectors).search(questions)


def answer_with_ivf_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    generation: Generation = DEFAULT_GENERATION_CONFIG,
    probes: int | None = None,
) -> DataFrame:
    """Answer each question using IVF search on its precomputed embedding, resuming on rerun."""
    data = Dataset(spark, data_dir)
    output_dir = resolve_work_dir(spark, work_dir)
    questions, chunk_vectors = load_hosted_embeddings(data)
    index = IVFIndex(spark, f"{output_dir}/cell_index", probes).build(chunk_vectors)
    answers_table = KeyedTable(spark, f"{output_dir}/answers", "query_id")
    answerer = VectorAnswerer(index, data.table("doc_chunks"), generation)
    answer_questions(questions, answerer, answers_table)
    return format_answers(answers_table.read())


def update_search_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build an IVF index from the initial vectors, update it without retraining, and search it.

    The update adds vectors synced from `FIRST_BUILD_TIME` onward and applies change feed deletes.
    """
    data = Dataset(spark, data_dir)
    questions, chunk_vectors = load_hosted_embeddings(data)
    is_initial = F.col("synced_at") < FIRST_BUILD_TIME
    index = _open_ivf_index(spark, work_dir, "updated_cell_index").build(
        chunk_vectors.where(is_initial)
    )
    index.update(
        chunk_vectors.where(~is_initial),
        get_latest_changes(data.table("chunk_feed")).where("deleted"),
    )
    return index.search(questions)


def find_related_chunks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find four similar chunks from other documents for each chunk with a non-null source."""
    chunk_vectors = (
        Dataset(spark, data_dir)
        .table("chunk_vectors", spread=True)
        .dropna(subset="source")
    )
    return (
        _open_ivf_index(spark, work_dir, "sourced_cell_index")
        .build(chunk_vectors)
        .related()
    )


def compute_probe_recall_curve(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute recall and the fraction of pairs compared at four probe counts, up to a full scan."""
    questions, chunk_vectors = load_hosted_embeddings(Dataset(spark, data_dir))
    return compute_recall_curve(
        _open_ivf_index(spark, work_dir).build(chunk_vectors), questions
    )


def retrieve_compressed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retrieve four neighbors per question using 16-byte codes, reranking with the full vectors."""
    questions, chunk_vectors = load_hosted_embeddings(Dataset(spark, data_dir))
    index = QuantizedIndex(spark, f"{resolve_work_dir(spark, work_dir)}/codes")
    return index.build(chunk_vectors).search(questions, chunk_vectors)


def train_ivf_index(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster the current model's n vectors into ~sqrt(n) cells; save centroids and assignments."""
    chunk_vectors = Dataset(spark, data_dir).table("chunk_vectors", spread=True)
    is_valid = (F.col("model_id") == HOSTED_MODEL_ID) & is_nonzero_vector("embedding")
    valid_vectors = materialize(
        chunk_vectors.where(is_valid).select("chunk_id", "embedding")
    )
    num_vectors = valid_vectors.count()
    kmeans_model = train_kmeans(
        valid_vectors, num_vectors, cells=ceil(sqrt(num_vectors))
    )
    output_dir = resolve_work_dir(spark, work_dir)
    Table(spark, f"{output_dir}/cell_centres").replace(kmeans_model.centre_table(spark))
    assignments_table = Table(spark, f"{output_dir}/cell_members")
    assignments_table.replace(
        valid_vectors.select(
            "chunk_id", expand_struct(kmeans_model.membership("embedding"))
        )
    )
    return assignments_table.read()


def _open_ivf_index(
    spark: SparkSession, work_dir: str | None, name: str = "cell_index"
) -> IVFIndex:
    return IVFIndex(spark, f"{resolve_work_dir(spark, work_dir)}/{name}")
