"""Tests that sequence packing preserves every token ID, limits padding and uses bounded memory."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagework.llm.packing import SequencePacker, Piece, explode_pieces
from passagework.llm.queries import TRAINING_TOKENIZER
from passagework.llm.tokenizer import resolve_tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_tokens import as_bytes, get_reference_token_ids


def make_pieces(lengths):
    return (
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )


def assert_packed(pieces, texts, max_length):
    """Assert that the pieces cover every document and sequence without gaps or overlaps.

    Return the sequence lengths in ascending order.
    """
    ids_by_doc = dict(
        zip(
            texts,
            (
                [*ids, 1]
                for ids in get_reference_token_ids(TRAINING_TOKENIZER, texts.values())
            ),
        )
    )
    reassembled = defaultdict(bytes)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert len(reassembled[piece.doc_id]) == 4 * piece.start
        assert (piece.doc_tokens, 4 * piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        reassembled[piece.doc_id] += piece.ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert sequence_lengths[piece.sequence_id] == piece.offset and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert reassembled == {doc_id: as_bytes(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= max_length
    return sorted(sequence_lengths.values())


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 80)), st.integers(1, 5), st.integers(0, 40))
def test_packs_each_token_once_and_only_last_window_may_exceed_max_padding(
    lengths, open_windows, max_padding
):
    windows = list(
        SequencePacker(32, open_windows, max_padding).fill(make_pieces(lengths))
    )
    pieces = sorted(
        (p for w in windows for p in w.pieces), key=lambda p: (p.doc_id, p.start)
    )
    assert [i for piece in pieces for i in piece.ids] == [
        i for n in lengths for i in range(n)
    ]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert all(
        0 <= w.free == 32 - sum(len(p.ids) for p in w.pieces) < 32 for w in windows
    )
    assert all(window.free <= max_padding for window in windows[:-1])


def test_uses_best_fit_window_or_evicts_fullest():
    windows = SequencePacker(10, open_windows=2, max_padding=9).fill(
        make_pieces([5, 7, 2, 6, 5])
    )
    assert [[piece.doc_id for piece in window.pieces] for window in windows] == [
        [1, 2],
        [0, 4],
        [3],
    ]


def test_buffering_is_bounded_by_open_windows():
    lengths = iter([6] * 1000)
    next(SequencePacker(10, open_windows=3).fill(make_pieces(lengths)))
    assert len(list(lengths)) == 1000 - 4


def test_merges_partial_windows_across_partitions(spark, as_if_huge):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(n, n) for n in range(60)),
                generate_text(0, 20_000),
            ]
        )
    )
    packer = SequencePacker(128, open_windows=4, max_padding=3)
    docs_df = documents(spark, texts.items(), "ids", "offset", "sequence_id")
    sequences_df = packer.pack(
        docs_df, resolve_tokenizer_path(TRAINING_TOKENIZER), end_id=1
    )
    assert (
        assert_packed(explode_pieces(sequences_df).collect(), texts, 128)[1] >= 128 - 3
    )


@pytest.mark.parametrize(
    "rows, padded", [(0, []), (3, [[1] * 3 + [9] * 5]), (4, [[1] * 4])]
)
def test_packs_null_and_duplicate_rows_and_skips_padding_for_power_of_two_lengths(
    spark, rows, padded
):
    packer = SequencePacker(8, max_padding=0)
    docs_df = documents(spark, [(None, None)] * rows)
    sequences_df = packer.pack(
        docs_df, resolve_tokenizer_path(TRAINING_TOKENIZER), end_id=1
    )
    assert collect_sorted_rows(packer.padded(sequences_df, 9), "ids") == [
        (as_bytes(ids),) for ids in padded
    ]
