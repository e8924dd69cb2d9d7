"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table with the token counts of the corpus's most frequent
pre-tokens. The second is a per-worker cache that calls the tokenizer on a miss.
Texts are counted within their partitions, and their pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.llm.batches import (
    lengths_to_offsets,
    iter_text_slices,
    iter_partial_counts,
    sum_counts,
)
from passagework.llm.corpus import sanitize_text
from passagework.llm.pretokens import KEY_BYTES, PretokenTable, pack_pretoken_keys
from passagework.llm.tokenizer import SharedTokenizer
from passagework.session import get_shuffle_partitions

# At this size the broadcast table takes 3 MB.
NUM_FREQUENT_PRETOKENS = 65_536
SUMMARY_SCHEMA = "pretokens array<binary>, counts array<bigint>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    count_col: str = "n_tokens",
    table_size: int = NUM_FREQUENT_PRETOKENS,
) -> DataFrame:
    """Add a column with the token count of each row's full text, without adding special tokens.

    Null and empty texts count as 0. Duplicate rows are counted independently. Other columns pass
    through, and an existing `count_col` is replaced. Empty input gives empty output.
    `table_size` limits the size of the broadcast table and only affects performance.
    """
    spark = docs.sparkSession
    text = sanitize_text(text_col)
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    frequent_pretokens = find_frequent_pretokens(
        docs.select(text.alias("text")), tokenizer, table_size
    )
    table = PretokenTable.with_room(len(frequent_pretokens), np.uint16)
    table.add(
        pack_pretoken_keys(frequent_pretokens),
        tokenizer.encoder().lengths(frequent_pretokens),
    )
    broadcast_table = spark.sparkContext.broadcast((table.keys, table.values))

    @F.arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup_table = PretokenTable(*broadcast_table.value)
        encoder = tokenizer.encoder()
        for texts in batches:
            for rows in iter_text_slices(texts):
                distinct, indices, offsets = encoder.pretokens(texts[rows])
                lengths = lookup_table.find(pack_pretoken_keys(distinct))
                misses = np.flatnonzero(lengths < 0)
                lengths[misses] = encoder.lengths(distinct.take(misses))
                yield pa.array(np.diff(lengths_to_offsets(lengths[indices])[offsets]))

    return docs.withColumn(count_col, token_count(text))


def find_frequent_pretokens(
    texts: DataFrame, tokenizer: SharedTokenizer, top_k: int
) -> pa.Array:
    """Return the approximate `top_k` most frequent pre-tokens across all texts.

    Each partition is reduced to one summary row of bounded size, and a tree aggregation merges
    those rows.
    """

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"]):
                distinct, indices, _ = tokenizer.encoder().pretokens(
                    batch["text"][rows]
                )
                counts = pa.table({"pretoken": distinct, "count": np.bincount(indices)})
                yield counts.filter(pc.binary_length(distinct).to_numpy() < KEY_BYTES)

    def unpack_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for pretokens, counts in zip(*batch.columns):
                yield pa.table({"pretoken": pretokens.values, "count": counts.values})

    summaries = texts.mapInArrow(
        lambda batches: _summarize_top_counts(count_pretokens(batches), top_k),
        SUMMARY_SCHEMA,
    )
    for num_partitions in (isqrt(get_shuffle_partitions(texts.sparkSession)), 1):
        summaries = summaries.repartition(num_partitions).mapInArrow(
            lambda batches: _summarize_top_counts(unpack_summaries(batches), top_k),
            SUMMARY_SCHEMA,
        )
    return summaries.toArrow()["pretokens"].combine_chunks().flatten()


def _summarize_top_counts(
    counts: Iterable[pa.Table], top_k: int
) -> Iterator[pa.RecordBatch]:
    top_counts: list[pa.Table] = []
    for table in iter_partial_counts(counts, ["pretoken"]):
        merged = sum_counts([*top_counts, table], ["pretoken"])
        top_counts = [merged.take(np.argsort(-merged["count"].to_numpy())[:top_k])]
    for table in top_counts:
        columns = table["pretoken"].cast(pa.binary()), table["count"]
        list_arrays = [
            pa.ListArray.from_arrays([0, len(c)], c.combine_chunks()) for c in columns
        ]
        yield pa.record_batch(list_arrays, ["pretokens", "counts"])
