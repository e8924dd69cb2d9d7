"""Tests for token counting and storage, using reference tokenizer libraries and round trips."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from passagework.llm import queries, tokenizer
from passagework.llm.frame_of_reference import (
    IDS_PER_BLOCK,
    decode_blocks,
    encode_blocks,
)
from passagework.llm.pretokens import PretokenTable, pack_pretoken_keys
from passagework.llm.token_counts import count_tokens, find_frequent_pretokens
from passagework.llm.token_files import TokenFiles
from passagework.llm.tokenizer import SharedTokenizer, resolve_tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

TOKENIZER_FILES = [queries.COUNTING_TOKENIZER, queries.TRAINING_TOKENIZER]
EDGE_CASE_FRAGMENTS = [*"aZé1 \n\t\r.,!?:;'s  　\u0085\x1c\x00́Σ日😀", "<|endoftext|>"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 300),
    generate_text(0, 300),
    generate_text(1, 200_000),
]


def get_reference_token_ids(tokenizer_name, texts):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch_fast([text or "" for text in texts], add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cached_pretoken_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_PRETOKENS", 200)
    encoder = SharedTokenizer(spark, resolve_tokenizer_path(name)).encoder()
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert len(encoder.pretokens(pa.array(["one two, two"]))[0]) == 3

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
            | st.text()
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["unused", *texts])[1:], end_id=7)
        for text, start, stop in zip(texts, offsets, offsets[1:]):
            assert ids[start:stop].tolist() == [
                *reference_tokenizer.encode(text).ids,
                7,
            ]

    assert_matches_reference()


def test_pretoken_table_distinguishes_keys_differing_only_in_length():
    keys = pack_pretoken_keys(
        pa.array([b"a", b"a\0", b"b" * 23, b"b" * 24, b"", b"absent"])
    )
    table = PretokenTable.with_room(3, np.uint16)
    table.add(keys[:5], np.arange(5))
    assert table.find(keys).tolist() == [0, 1, 2, -1, -1, -1]


@pytest.mark.parametrize("table_size", [0, 50])
def test_token_counts_are_independent_of_pretoken_table_size(
    spark, as_if_large, table_size
):
    tokenizer_name = queries.COUNTING_TOKENIZER
    rows = [*enumerate(TEXTS), (None, "no id"), (4, "one")]
    docs_df = documents(spark, rows, "n_tokens", "count")
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(tokenizer_name), table_size=table_size
    )
    expected = map(
        len, get_reference_token_ids(tokenizer_name, [text for _, text in rows])
    )
    assert counts_df.collect() == [(*row, n, "extra") for row, n in zip(rows, expected)]


def test_count_tokens_supports_sentencepiece_models(spark):
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    expected = SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    counts_df = count_tokens(documents(spark, enumerate(EDGE_CASE_TEXTS)), path)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(len, expected))
    )


def test_finds_most_frequent_pretokens(spark):
    texts_df = documents(spark, [(n, f"w{n} the the of") for n in range(9)]).select(
        "text"
    )
    shared_tokenizer = SharedTokenizer(
        spark, resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
    )
    assert find_frequent_pretokens(texts_df, shared_tokenizer, 2).to_pylist() == [
        b" the",
        b" of",
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.integers(1000, 1015) | st.integers(0, 2**32 - 1), min_size=1, max_size=60
    ),
    st.integers(1, 9),
    st.sampled_from([0.1, 50, 90, 100]),
    st.data(),
)
def test_block_encoding_round_trips_any_range(values, repeats, percentile, data):
    ids = np.repeat(np.array(values, np.uint32), repeats)
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    blocks, block_offsets = encode_blocks(ids, percentile)
    assert np.array_equal(decode_blocks(blocks, block_offsets, 0, len(ids)), ids)
    assert np.array_equal(
        decode_blocks(blocks, block_offsets, start, stop), ids[start:stop]
    )


def test_outlier_is_encoded_as_exception_without_increasing_bit_width():
    ids = 40_000 + np.arange(2 * IDS_PER_BLOCK) % 16
    ids[5] += 2**20
    header_bytes = 7
    bit_plane_bytes = 64
    exception_bytes = 4
    block_sizes = np.diff(encode_blocks(ids, 90)[1]).tolist()
    assert block_sizes == [
        header_bytes + bit_plane_bytes + exception_bytes,
        header_bytes + bit_plane_bytes,
    ]


def test_token_files_store_all_rows_in_doc_id_order(spark, as_if_huge, tmp_path):
    rows = [
        (None, "no id"),
        (-3, "again"),
        (-3, "again"),
        (-3, "later"),
        *enumerate(TEXTS),
    ]
    docs_df = documents(spark, rows[::-1], "id", "start")
    tokenizer_name = queries.TRAINING_TOKENIZER
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(
        docs_df, resolve_tokenizer_path(tokenizer_name), end_id=2, shards=4
    )

    token_ids = [
        [*ids, 2]
        for ids in get_reference_token_ids(tokenizer_name, [text for _, text in rows])
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), as_bytes(ids))
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert collect_sorted_rows(token_files.documents()) == expected
    range_bytes = b"".join(
        part for _, part in collect_sorted_rows(token_files.between(5, 2000))
    )
    assert range_bytes == b"".join(map(as_bytes, token_ids))[4 * 5 : 4 * 2000]
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write(docs_df, resolve_tokenizer_path(tokenizer_name), end_id=2)


def test_empty_input_yields_no_counts_and_empty_token_stream(spark, tmp_path):
    path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(documents(spark, []), path, end_id=2)
    assert (
        token_files.documents().collect()
        == count_tokens(documents(spark, []), path).collect()
        == []
    )


def test_token_queries_match_reference_tokenizer(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    doc_ids = table["doc_id"].to_pylist()
    texts = table["text"].to_pylist()
    counts = map(len, get_reference_token_ids(queries.COUNTING_TOKENIZER, texts))
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for doc_id, text, n in zip(doc_ids, texts, counts)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == expected

    token_ids = [
        [*ids, 2] for ids in get_reference_token_ids(queries.TRAINING_TOKENIZER, texts)
    ]
    docs_with_offsets = zip(
        doc_ids, accumulate(map(len, token_ids), initial=0), token_ids
    )
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(as_bytes(ids)))
        for doc_id, offset, ids in docs_with_offsets
    ]
    assert (
        collect_sorted_rows(queries.token_file_contents(spark, sample_dir)) == expected
    )
