"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the output of the previous one, and all but the last preserve the input columns;
intermediate columns never collide with them. Stages that need a document key drop rows with a null
`doc_id` and deduplicate by `doc_id`, keeping the row with the maximum `text`.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagework.llm.corpus import deduplicate_by_id, read_table
from passagework.llm.decontamination import Decontamination
from passagework.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from passagework.llm.line_dedup import LineDedup, is_blank
from passagework.llm.queries import pack_for_training
from passagework.llm.simhash import SimHash
from passagework.operators.relational import broadcast_if_small
from passagework.session import build_session
from passagework.sources.workspace import materialize_as_parquet

# Low enough to keep documents that contain long quotations in another language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop those matching no known language.

    Null texts and texts with no letters are also dropped. If there are no labels to train on,
    only those are dropped.
    """
    model = train_language_model(docs)
    if model.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("doc")), model
    )
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.where(is_known_language).select("doc.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left blank as a result.

    `n_chars` is recomputed for modified texts. Documents with no lines removed pass through
    unchanged, even if their text is null.
    """
    passthrough_cols = docs.drop("doc_id", "text").columns
    deduped = LineDedup().apply(
        docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("others"))
    )
    is_modified = F.col("n_lines_removed") > 0
    column_exprs = {name: F.col("others")[name] for name in passthrough_cols}
    column_exprs["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
        column_exprs.get("n_chars")
    )
    filtered = deduped.where(~(is_modified & is_blank(F.col("text"))))
    return filtered.select(
        *(column_exprs.get(name, F.col(name)).alias(name) for name in docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` in each SimHash group. Texts with no words form a single group."""
    groups = SimHash(shingle_words=3, max_distance=2).groups(docs)
    return _exclude_docs(docs, groups.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain an entire item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    overlaps = Decontamination(window_words=10).overlaps(docs, benchmark)
    return _exclude_docs(docs, overlaps.where(F.size("hit_words") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per segment with its position and token ids."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _exclude_docs(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = broadcast_if_small(
        materialize_as_parquet(excluded_docs.select("doc_id")), 32
    )
    filtered = deduplicate_by_id(docs, "doc_id", "text").join(
        excluded_ids, "doc_id", "left_anti"
    )
    return filtered.select(docs.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
