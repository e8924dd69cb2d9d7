"""Per-task accumulation of the top k entries for each question, using twelve bytes per hit."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagework.functions.vectors import SCORE_DECIMALS

if TYPE_CHECKING:
    from passagework.search.ranking import RankingSpec

SCORE_SCALE = 10.0**SCORE_DECIMALS
HIT_BYTES = 12
# Approximate batch size for sorting hits and materializing them with their ids.
HITS_AT_ONCE = 1 << 15

_EMPTY_SLOT = -1


class TopKAccumulator:
    """Tracks the top k entries for a fixed number of `questions`.

    Each hit is a score and an index into the pool, which stores the output columns once per entry.
    """

    def __init__(self, rules: RankingSpec, questions: int) -> None:
        self._rules = rules
        self._scores = np.full((questions, rules.k), -np.inf)
        self._places = np.full((questions, rules.k), _EMPTY_SLOT, np.int32)
        self._pool: pa.Table | None = None
        self._needed_rows = 0
        self._offers: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._offered = 0

    def floors(self, questions: np.ndarray) -> np.ndarray:
        """Return a lower bound on the score needed to enter each given question's top k."""
        return self._scores[questions, -1]

    def admit(self, entries: pa.Table) -> pa.Table:
        """Add entries to the pool and return them with their pool index in a `row` column.

        The indices can be passed to `offer` only until the next call, which may compact the pool.
        """
        tables = [entries.select([*self._rules.key, *self._rules.carry])]
        if self._pool is not None:
            if self._pool.num_rows > 2 * self._needed_rows + HITS_AT_ONCE:
                self._forget_losers()
            tables.insert(0, self._pool)
        self._pool = pa.concat_tables(tables)
        pool_indices = np.arange(
            self._pool.num_rows - entries.num_rows, self._pool.num_rows
        )
        return entries.append_column("row", pa.array(pool_indices, pa.int32()))

    def offer(
        self, questions: np.ndarray, pool_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        """Buffer (question, pool index) pairs and their exact scores as top-k candidates."""
        scores = np.rint(scores * SCORE_SCALE) / SCORE_SCALE + 0.0
        is_candidate = (scores >= self.floors(questions)) & np.isfinite(scores)
        self._offers.append(
            (questions[is_candidate], pool_indices[is_candidate], scores[is_candidate])
        )
        self._offered += np.count_nonzero(is_candidate)
        if self._offered >= min(self._scores.size // 2, 8 * HITS_AT_ONCE):
            self._settle()

    def hits(self, query_ids: pa.Array) -> Iterator[pa.Table]:
        """Yield batches of `query_id`, output columns and `score`, ordered by question and rank."""
        if self._pool is None:
            return
        self._forget_losers()
        pool_indices = self._places.ravel()
        scores = self._scores.ravel()
        for start in range(0, max(len(pool_indices), 1), HITS_AT_ONCE):
            filled = start + np.flatnonzero(
                pool_indices[start : start + HITS_AT_ONCE] != _EMPTY_SLOT
            )
            entries = self._pool.take(pool_indices[filled])
            columns = [
                query_ids.take(filled // self._rules.k),
                *entries.columns,
                scores[filled],
            ]
            yield pa.table(columns, ["query_id", *entries.column_names, "score"])

    def _settle(self) -> None:
        pending, self._offers, self._offered = self._offers, [], 0
        if not pending:
            return
        self._pool = self._pool.combine_chunks()
        questions, pool_indices, scores = map(np.concatenate, zip(*pending))
        pending.clear()
        order = np.argsort(questions)
        group_starts = np.flatnonzero(np.diff(questions[order], prepend=-1))
        for start, end in pairwise(
            [*group_starts[:: max(HITS_AT_ONCE // self._rules.k, 1)], len(order)]
        ):
            batch = order[start:end]
            self._merge(questions[batch], pool_indices[batch], scores[batch])

    def _merge(
        self, questions: np.ndarray, pool_indices: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_questions, local_ids = np.unique(questions, return_inverse=True)
        filled = self._places[unique_questions] != _EMPTY_SLOT
        # Cast to uint16 because NumPy's stable sort uses radix sort for 16-bit integers.
        local_ids = np.concatenate([np.nonzero(filled)[0], local_ids]).astype(np.uint16)
        pool_indices = np.concatenate(
            [self._places[unique_questions][filled], pool_indices]
        )
        scores = np.concatenate([self._scores[unique_questions][filled], scores])
        order = np.argsort(-scores)
        order = order[np.argsort(local_ids[order], kind="stable")]
        local_ids = local_ids[order].astype(np.int64)
        scores = scores[order]
        pool_indices = self._ties_by_key(
            pool_indices[order], (np.diff(local_ids) == 0) & (np.diff(scores) == 0)
        )
        if column := self._rules.one_per:
            groups = (
                self._pool[column]
                .take(pool_indices)
                .combine_chunks()
                .dictionary_encode("encode")
            )
            dedup_keys = local_ids << 32 | np.asarray(groups.indices)
            best = np.sort(np.unique(dedup_keys, return_index=True)[1])
            local_ids = local_ids[best]
            pool_indices = pool_indices[best]
            scores = scores[best]
        ranks = (
            np.arange(len(local_ids))
            - np.flatnonzero(np.diff(local_ids, prepend=-1))[local_ids]
        )
        in_top_k = ranks < self._rules.k
        slots = unique_questions[local_ids[in_top_k]], ranks[in_top_k]
        self._places[slots], self._scores[slots] = (
            pool_indices[in_top_k],
            scores[in_top_k],
        )

    def _ties_by_key(
        self, pool_indices: np.ndarray, ties_with_next: np.ndarray
    ) -> np.ndarray:
        """Sort each run of equal scores by key, reading only the keys of tied entries."""
        ties_with_prev = np.append(False, ties_with_next)
        tied = np.flatnonzero(ties_with_prev | np.append(ties_with_next, False))
        unique_indices, inverse = np.unique(pool_indices[tied], return_inverse=True)
        sort_keys = [(column, "ascending") for column in self._rules.key]
        key_order = np.asarray(
            pc.sort_indices(self._pool.take(unique_indices), sort_keys)
        )
        order = np.argsort(
            np.cumsum(~ties_with_prev[tied]) << 32 | np.argsort(key_order)[inverse]
        )
        pool_indices[tied] = pool_indices[tied[order]]
        return pool_indices

    def _forget_losers(self) -> None:
        self._settle()
        # The extra last element is a sentinel indexed by `_EMPTY_SLOT` (-1).
        is_referenced = np.zeros(self._pool.num_rows + 1, bool)
        is_referenced[self._places] = True
        new_indices = np.cumsum(is_referenced, dtype=np.int32) - 1
        new_indices[_EMPTY_SLOT] = _EMPTY_SLOT
        self._places = new_indices[self._places]
        self._pool = self._pool.filter(is_referenced[:-1]).combine_chunks()
        self._needed_rows = self._pool.num_rows
