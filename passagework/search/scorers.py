"""Score a block of queries against a block of index entries.

All pairs are screened in single precision, which is more than twice as fast. Only the candidate
pairs are then rescored in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagework.models.matrices import (
    SCORES_PER_BLOCK,
    ArrowColumn,
    paired_cosines_at,
    row_norms,
    split_row_blocks,
    split_by_size,
    to_matrix,
    unit_rows,
)

IndexPairs = tuple[np.ndarray, np.ndarray]
"""Parallel arrays of query indices and entry indices."""

ScoreTiles = Iterator[tuple[np.ndarray, int, np.ndarray]]
"""Tiles of (query indices, entry offset, approximate scores for consecutive entries)."""

ScreeningResult = tuple[Iterator[IndexPairs], ScoreTiles]

# Tile size for screening dense entries, chosen so that a tile stays in the CPU cache.
ENTRIES_PER_TILE = 2048
# Tile size for binary vectors. The first tiles are smaller, since their vector sizes vary most.
CACHED_SETS = 1024
# Binary vectors are compared through a slot-by-entry lookup table if it fits in this many bytes.
MAX_LOOKUP_TABLE_BYTES = 32 << 20
# Approximate cost of scoring one pair individually, relative to one cell of a full score row.
PAIR_COST = 40
# Approximate cost of accumulating one posting, relative to one multiplication in a matrix product.
POSTING_COST = 500
# Number of quantization levels used to sort posting lists by value.
QUANTIZATION_STEPS = 255

_SCORING_BATCH_SIZE = SCORES_PER_BLOCK // 8
_EPSILON = float(np.finfo(np.float32).eps)


class Scorer(Protocol):
    """Scores batches of queries against entries. A score of negative infinity means no match."""

    error: np.ndarray
    """Per-query bound on the difference between approximate and exact scores."""

    def assured(self, k: int) -> np.ndarray | float:
        """Return a lower bound on each query's k-th best score, without scoring any entries."""

    def screen(
        self, thresholds: np.ndarray, entry_limits: np.ndarray | None = None
    ) -> ScreeningResult:
        """Return all pairs that may exceed their query's threshold, as index pairs or score tiles.

        The caller may raise `thresholds` in place while consuming the tiles. If `entry_limits` is
        given, each query may skip the entries at or beyond its limit.
        """

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the exact score of each query in `rows` against its paired entry in `columns`."""


ScorerFactory = Callable[[ArrowColumn, ArrowColumn], Scorer]


class DenseCosineScorer:
    """Cosine similarity of dense vectors, computed by matrix multiplication."""

    def __init__(self, questions: np.ndarray, entries: np.ndarray) -> None:
        self._questions = questions
        self._entries = entries
        self._directions = unit_rows(entries, np.float32)
        self.error = np.full(len(questions), cosine_error_bound(entries.shape[1]))

    def assured(self, k: int) -> float:
        """See `Scorer`."""
        return -np.inf

    def screen(
        self, thresholds: np.ndarray, entry_limits: np.ndarray | None = None
    ) -> ScreeningResult:
        """See `Scorer`."""
        return iter(()), self._strips(entry_limits)

    def rough(self, batch: slice) -> np.ndarray:
        """Return approximate scores for a batch of queries against all entries."""
        return unit_rows(self._questions[batch], np.float32) @ self._directions.T

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """See `Scorer`."""
        return paired_cosines_at(self._questions, rows, self._entries, columns)

    def refine(self, batch: slice, candidates: np.ndarray) -> np.ndarray:
        """Return exact scores for a batch of queries against all entries in `candidates`."""
        questions = self._questions[batch]
        entries = self._entries[candidates]
        norms = np.outer(row_norms(questions), row_norms(entries))
        return questions.astype(np.float64) @ entries.astype(np.float64).T / norms

    def _strips(self, entry_limits: np.ndarray | None) -> ScoreTiles:
        for batch in split_row_blocks(len(self._questions), ENTRIES_PER_TILE):
            rows = np.arange(batch.start, batch.stop)
            unit_queries = unit_rows(self._questions[batch], np.float32)
            unit_entries = (
                self._directions
                if entry_limits is None
                else self._directions[: entry_limits[batch].max()]
            )
            for offset in range(0, len(unit_entries), ENTRIES_PER_TILE):
                yield rows, offset, unit_queries @ unit_entries[
                    offset : offset + ENTRIES_PER_TILE
                ].T


class BinaryCosineScorer:
    """Cosine similarity of binary vectors with few slots, such as hashed words.

    A lookup table stores one byte per slot and entry. Summing the rows for a query's slots gives
    its overlap with every entry, so no postings need to be sorted or multiplied.
    A query skips tiles whose entries are too large to reach its threshold even with full overlap
    (Bayardo et al., 2007). This pruning works best when entries are sorted by ascending size.
    """

    def __init__(
        self, questions: _BinaryCSRMatrix, entries: _BinaryCSRMatrix, width: int
    ) -> None:
        self._asked = questions
        self._sizes = entries.sizes
        self._table = np.zeros((width, len(entries.sizes)), np.uint8)
        for batch in split_by_size(entries.sizes, _SCORING_BATCH_SIZE):
            slots = entries.slot[
                entries.starts[batch.start] : entries.starts[batch.stop]
            ]
            self._table[
                slots, np.arange(batch.start, batch.stop).repeat(entries.sizes[batch])
            ] = 1
        self.error = np.full(len(questions.sizes), 4 * _EPSILON)

    def assured(self, k: int) -> float:
        """See `Scorer`."""
        return -np.inf

    def screen(
        self, thresholds: np.ndarray, entry_limits: np.ndarray | None = None
    ) -> ScreeningResult:
        """See `Scorer`."""
        return iter(()), self._strips(thresholds)

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """See `Scorer`."""
        queries = self._asked
        overlap = np.empty(len(rows))
        for batch in split_by_size(queries.sizes[rows], _SCORING_BATCH_SIZE):
            pairs, elements = _spans(
                queries.starts[rows[batch]], queries.starts[rows[batch] + 1]
            )
            overlap[batch] = np.bincount(
                pairs, self._table[queries.slot[elements], columns[batch][pairs]]
            )
        return overlap / np.sqrt(queries.sizes[rows] * self._sizes[columns])

    def _strips(self, thresholds: np.ndarray) -> ScoreTiles:
        sizes = self._asked.sizes
        num_entries = len(self._sizes)
        query_scales, entry_scales = (
            (1 / np.sqrt(nnz)).astype(np.float32) for nnz in (sizes, self._sizes)
        )
        largest_first = np.argsort(-sizes)
        offsets = [
            0,
            CACHED_SETS // 4,
            CACHED_SETS // 2,
            *range(CACHED_SETS, num_entries, CACHED_SETS),
        ]
        for offset, stop in pairwise(
            [*(offset for offset in offsets if offset < num_entries), num_entries]
        ):
            table = np.ascontiguousarray(self._table[:, offset:stop])
            tile_scales = entry_scales[offset:stop]
            batch_size = SCORES_PER_BLOCK // 2 // max(stop - offset, CACHED_SETS // 4)
            # Maximum score contribution of one shared slot. The thresholds allow for its rounding.
            max_gains = query_scales * tile_scales.max()
            active_rows = largest_first[(sizes * max_gains > thresholds)[largest_first]]
            for start in range(0, len(active_rows), batch_size):
                rows = active_rows[start : start + batch_size]
                overlap = self._shared(rows, table)
                passing = np.flatnonzero(
                    overlap.max(axis=1) * max_gains[rows] > thresholds[rows]
                )
                if len(passing):
                    rows = rows[passing]
                    approx_scores = overlap[passing].astype(np.float32)
                    approx_scores *= tile_scales
                    approx_scores *= query_scales[rows, None]
                    yield rows, offset, approx_scores

    def _shared(self, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Count the slots each query shares with each entry. `rows` must be sorted largest first."""
        slot = self._asked.slot
        starts = self._asked.starts[rows]
        sizes = self._asked.sizes[rows]
        overlap = table.take(slot[starts], axis=0).astype(
            np.min_scalar_type(sizes[0]), copy=False
        )
        for offset, num_active in enumerate(
            np.searchsorted(-sizes, -np.arange(1, sizes[0])), 1
        ):
            overlap[:num_active] += table.take(
                slot[starts[:num_active] + offset], axis=0
            )
        return overlap


class SparseDotProductScorer:
    """Dot product of sparse vectors, whose indices may be numbers or words.

    Entries that share no term with a query score 0 in cosine mode and do not match otherwise.
    The block is stored as an inverted index, and a query reads only the postings that can still
    put an entry above its threshold (Turtle and Flood, 1995; Bayardo et al., 2007). If there are
    too many, it is scored against all entries up to the last one with high enough values.
    """

    def __init__(
        self, questions: ArrowColumn, entries: ArrowColumn, cosine: bool = False
    ) -> None:
        terms = pc.unique(pc.list_flatten(pc.struct_field(questions, "indices")))
        self._cosine = cosine
        self._entry_count = len(entries)
        entry_matrix = _CSRMatrix.of(entries, terms, cosine)
        # Assign term IDs by ascending document frequency, dropping terms that occur in no entry.
        doc_freqs = np.bincount(entry_matrix.term, minlength=len(terms))
        rarest_first = np.argsort(doc_freqs)[np.count_nonzero(doc_freqs == 0) :]
        term_ids = np.zeros(len(terms), np.int64)
        term_ids[rarest_first] = np.arange(len(rarest_first))
        self._asked = queries = _CSRMatrix.of(
            questions, terms.take(rarest_first), cosine
        ).in_term_order()
        self._invert(
            entry_matrix._replace(term=term_ids[entry_matrix.term]),
            doc_freqs[rarest_first],
        )
        self._weights = np.bincount(queries.row, np.abs(queries.value), len(questions))
        max_score = self._weights * self._highest.max(initial=0)
        self.error = (np.diff(queries.starts) + 2) * _EPSILON * max_score

    def assured(self, k: int) -> np.ndarray:
        """Derive a lower bound from each term's k-th highest posting, if no values are negative."""
        queries = self._asked
        lower_bounds = np.full(len(self.error), -np.inf)
        if min(queries.value.min(initial=0), self._values.min()) >= 0:
            has_k_postings = np.diff(self._starts)[queries.term] >= k
            terms = queries.term[has_k_postings]
            steps = self._steps[self._starts[terms] + k - 1] % (QUANTIZATION_STEPS + 1)
            values = self._highest[terms] * (1 - (steps + 1) / QUANTIZATION_STEPS)
            np.maximum.at(
                lower_bounds,
                queries.row[has_k_postings],
                queries.value[has_k_postings] * values,
            )
        return lower_bounds

    def screen(
        self, thresholds: np.ndarray, entry_limits: np.ndarray | None = None
    ) -> ScreeningResult:
        """See `Scorer`."""
        depths = self._depths(thresholds)
        pair_counts = np.bincount(self._asked.row, depths, len(thresholds))
        with np.errstate(divide="ignore", invalid="ignore"):
            widths = np.searchsorted(
                -self._later_peak, -thresholds / self._weights, "right"
            )
        use_tiles = (pair_counts * PAIR_COST > widths) | (
            self._cosine & (thresholds <= 0)
        )
        rows = np.flatnonzero(use_tiles & (widths > 0))
        rows = rows[np.argsort(widths[rows])]
        tiles = (
            rows[batch] for batch in split_row_blocks(len(rows), self._entry_count)
        )
        pair_rows = np.flatnonzero(~use_tiles & (pair_counts > 0))
        return (
            (
                self._pairs(pair_rows[batch], depths)
                for batch in split_by_size(pair_counts[pair_rows], _SCORING_BATCH_SIZE)
            ),
            ((tile, 0, self._rough(tile, widths[tile].max())) for tile in tiles),
        )

    def exact(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """See `Scorer`."""
        scores = np.empty(len(rows))
        starts = self._asked.starts
        for batch in split_by_size(
            starts[rows + 1] - starts[rows], _SCORING_BATCH_SIZE
        ):
            pairs, terms, weights = self._asked.in_rows(rows[batch])
            values = self._value_at(terms, columns[batch][pairs])
            scores[batch] = np.bincount(
                pairs, weights * values, batch.stop - batch.start
            )
        return scores if self._cosine else np.where(scores == 0, -np.inf, scores)

    def _invert(self, matrix: _CSRMatrix, holders: np.ndarray) -> None:
        """Build posting lists sorted by entry and by value, plus dense rows for common terms."""
        num_entries = self._entry_count
        keys = matrix.term * num_entries + matrix.row
        order = np.argsort(keys)
        term = matrix.term[order]
        row = matrix.row[order]
        value = matrix.value[order]
        # Append a zero-valued sentinel that sorts last and represents missing postings.
        self._keys, self._values = np.append(
            keys[order], len(holders) * num_entries
        ), np.append(value, 0)
        self._starts = np.append(0, np.cumsum(holders))

        self._first_common = np.searchsorted(holders, num_entries / 16, "right")
        common = np.arange(self._starts[self._first_common], len(term), dtype=np.int32)
        self._places = np.full(
            (len(holders) - self._first_common, num_entries), len(term), np.int32
        )
        self._places[term[common] - self._first_common, row[common]] = common
        self._common = self._values.astype(np.float32)[self._places]

        magnitude = np.abs(value)
        entry_max = np.zeros(num_entries)
        np.maximum.at(entry_max, row, magnitude)
        self._later_peak = np.maximum.accumulate(entry_max[::-1])[::-1]
        self._highest = np.maximum.reduceat(magnitude, self._starts[:-1])
        # Per term, the largest ratio of an entry's maximum magnitude to its magnitude for the term.
        self._spread = np.maximum.reduceat(
            entry_max[row] / magnitude, self._starts[:-1]
        )
        by_value = np.sort(self._step(term, magnitude) << 32 | row)
        self._steps, self._holders = by_value >> 32, by_value.astype(np.int32)

    def _step(self, terms: np.ndarray, magnitudes: np.ndarray) -> np.ndarray:
        """Return sort keys: by term, then by descending magnitude quantized to the term's maximum."""
        levels = (1 - magnitudes / self._highest[terms]) * QUANTIZATION_STEPS
        return terms * (QUANTIZATION_STEPS + 1) + levels.astype(np.int64)

    def _depths(self, thresholds: np.ndarray) -> np.ndarray:
        """Return how many of the highest-valued postings must be read for each query term.

        An entry is retrieved by its rarest shared term, so only more common terms add to its score.
        """
        queries = self._asked
        depths = np.zeros(len(self._asked.term), np.int32)
        for batch in split_by_size(np.diff(queries.starts), _SCORING_BATCH_SIZE):
            span = slice(queries.starts[batch.start], queries.starts[batch.stop])
            rows = queries.row[span]
            terms = queries.term[span]
            weights = np.abs(queries.value[span])
            term_max = self._highest[terms]
            threshold = thresholds[rows]
            prefix_sums = np.cumsum([weights, weights * term_max], axis=1)
            # The last factor compensates for rounding error in the prefix sums.
            row_end_sums = prefix_sums[:, queries.starts[rows + 1] - 1 - span.start] * (
                1 + 1e-12
            )
            remaining_weight, remaining_score = row_end_sums - prefix_sums
            min_value = np.maximum(
                (threshold - remaining_score) / weights,
                threshold / (weights + self._spread[terms] * remaining_weight),
            )
            to_read = np.flatnonzero(min_value <= term_max)
            cutoff_keys = self._step(terms[to_read], np.maximum(min_value[to_read], 0))
            stops = np.searchsorted(self._steps, cutoff_keys, "right")
            depths[span][to_read] = stops - self._starts[terms[to_read]]
        return depths

    def _pairs(self, rows: np.ndarray, depths: np.ndarray) -> IndexPairs:
        queries = self._asked
        elements = _spans(queries.starts[rows], queries.starts[rows + 1])[1]
        starts = self._starts[queries.term[elements]]
        span_ids, postings = _spans(starts, starts + depths[elements])
        query_rows = queries.row[elements].astype(np.int64)[span_ids]
        pairs = np.sort(query_rows * self._entry_count + self._holders[postings])
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], self._entry_count)

    def _rough(self, batch: np.ndarray, width: int) -> np.ndarray:
        """Approximate scores by matrix product for widely shared terms, by postings for the rest."""
        query_rows, terms, weights = self._asked.in_rows(batch)
        unique_terms, inverse, query_counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        base_keys = unique_terms * self._entry_count
        starts, stops = np.searchsorted(self._keys, [base_keys, base_keys + width])
        pair_counts = query_counts * (stops - starts)
        is_dense = (unique_terms >= self._first_common) & (
            pair_counts * POSTING_COST > len(batch) * width
        )
        queries = np.zeros((len(batch), len(unique_terms)), np.float32)
        queries[query_rows, inverse] = weights
        scores = (
            queries[:, is_dense]
            @ self._common[unique_terms[is_dense] - self._first_common, :width]
        )
        is_sparse = ~is_dense[inverse]
        span_ids, postings = _spans(
            starts[inverse[is_sparse]], stops[inverse[is_sparse]]
        )
        flat_indices = (query_rows * width - base_keys[inverse])[is_sparse][
            span_ids
        ] + self._keys[postings]
        products = weights[is_sparse][span_ids] * self._values[postings]
        np.add.at(scores.reshape(-1), flat_indices, products.astype(np.float32))
        if not self._cosine:
            np.putmask(scores, scores == 0, -np.inf)
        return scores

    def _value_at(self, terms: np.ndarray, columns: np.ndarray) -> np.ndarray:
        is_rare = terms < self._first_common
        positions = np.empty(len(terms), np.int64)
        keys = terms * self._entry_count + columns
        found = np.searchsorted(
            self._keys[: self._starts[self._first_common]], keys[is_rare]
        )
        positions[is_rare] = np.where(self._keys[found] == keys[is_rare], found, -1)
        positions[~is_rare] = self._places.take(
            keys[~is_rare] - self._first_common * self._entry_count
        )
        return self._values[positions]


def cosine_error_bound(width: int) -> float:
    """Return the maximum error of a single-precision cosine of vectors with `width` dimensions."""
    return (width + 2) * _EPSILON


def dense_cosine(questions: ArrowColumn, entries: ArrowColumn) -> DenseCosineScorer:
    """Create a cosine similarity scorer for dense vectors."""
    return DenseCosineScorer(to_matrix(questions), to_matrix(entries))


def sparse_cosine(questions: ArrowColumn, entries: ArrowColumn) -> Scorer:
    """Create a cosine similarity scorer for sparse vectors."""
    if (query_matrix := _BinaryCSRMatrix.of(questions)) and (
        entry_matrix := _BinaryCSRMatrix.of(entries)
    ):
        width = int(max(query_matrix.slot.max(), entry_matrix.slot.max())) + 1
        if width * len(entries) <= MAX_LOOKUP_TABLE_BYTES:
            return BinaryCosineScorer(query_matrix, entry_matrix, width)
    return SparseDotProductScorer(questions, entries, cosine=True)


class _BinaryCSRMatrix(NamedTuple):
    """Binary vectors in CSR format: slot indices, row sizes and row offsets (`starts`)."""

    slot: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, vectors: ArrowColumn) -> _BinaryCSRMatrix | None:
        """Build the matrix, or return None unless every vector has ascending slots, all set to 1."""
        indices = pc.struct_field(vectors, "indices")
        values = pc.list_flatten(pc.struct_field(vectors, "values"))
        all_ones = pc.all(
            pc.equal(values, pa.scalar(1, values.type)), skip_nulls=False
        ).as_py()
        if not (all_ones and pa.types.is_integer(indices.type.value_type)):
            return None
        slot = np.asarray(pc.list_flatten(indices))
        sizes = np.asarray(pc.list_value_length(indices), np.int64)
        if not (sizes.all() and slot.min() >= 0):
            return None
        starts = np.append(0, np.cumsum(sizes))
        is_ascending = slot[1:] > slot[:-1]
        is_ascending[starts[1:-1] - 1] = True
        return cls(slot, sizes, starts) if is_ascending.all() else None


class _CSRMatrix(NamedTuple):
    """Sparse vectors in CSR format: each element's row, term and value, plus row offsets."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, vectors: ArrowColumn, terms: ArrowColumn, normalize: bool
    ) -> _CSRMatrix:
        """Build from the non-zero elements whose index is in `terms`; `term` is that position."""
        indices = pc.struct_field(vectors, "indices")
        row = np.arange(len(vectors), dtype=np.int32).repeat(
            pc.list_value_length(indices)
        )
        value = np.asarray(
            pc.list_flatten(pc.struct_field(vectors, "values")), np.float64
        )
        if normalize:
            value = value / np.sqrt(np.bincount(row, value * value))[row]
        term = np.asarray(pc.index_in(pc.list_flatten(indices), terms).fill_null(-1))
        valid = np.flatnonzero((term >= 0) & (value != 0))
        row, term, value = (field[valid] for field in (row, term, value))
        return cls(row, term, value, np.searchsorted(row, np.arange(len(vectors) + 1)))

    def in_term_order(self) -> _CSRMatrix:
        """Return a copy with each row's elements sorted by `term`."""
        order = np.argsort(self.row.astype(np.int64) << 32 | self.term)
        return self._replace(
            term=self.term[order].astype(np.int64), value=self.value[order]
        )

    def in_rows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position in `rows`, the term and the value of each element in those rows."""
        positions, elements = _spans(self.starts[rows], self.starts[rows + 1])
        return positions, self.term[elements], self.value[elements]


def _spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand [start, stop) ranges into parallel arrays of range index and value."""
    sizes = stops - starts
    span_ids = np.arange(len(sizes)).repeat(sizes)
    return span_ids, (stops - np.cumsum(sizes))[span_ids] + np.arange(len(span_ids))
