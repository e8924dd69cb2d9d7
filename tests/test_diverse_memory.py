"""Test that MMR selection processes candidate lists in small batches to bound memory use."""

import tracemalloc

import numpy as np
import pyarrow as pa

from passagework.models.matrices import dense_column, unit_rows
from passagework.search import diverse


def test_mmr_peak_memory_is_below_half_the_batch_size():
    rng = np.random.default_rng(0)
    scores = rng.random((2000, 20))
    vectors = rng.random((2000, 20, 64), np.float32)
    fields = [scores.ravel(), dense_column(vectors.reshape(-1, 64))]
    candidates = pa.StructArray.from_arrays(fields, ["score", "embedding"])
    candidate_lists = pa.ListArray.from_arrays(np.arange(2001) * 20, candidates)
    tracemalloc.start()
    try:
        selected = diverse._select_mmr_batch(candidate_lists, 4)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    expected = [
        diverse._select_mmr(s, unit_rows(v), 4) for s, v in zip(scores, vectors)
    ]
    assert selected.to_pylist() == expected
    assert peak < candidate_lists.nbytes / 2
