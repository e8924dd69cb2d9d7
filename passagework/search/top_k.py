"""The part of a search that runs inside a task: the best k entries of the blocks that it meets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from passagework.models.matrices import (
    SCORES_PER_BLOCK,
    ArrowColumn,
    paired_cosines_at,
    to_matrix,
    unit_rows,
)
from passagework.search.leaders import HITS_AT_ONCE, SCORE_SCALE, TopKAccumulator
from passagework.search.scorers import (
    ENTRIES_PER_TILE,
    ScorerFactory,
    IndexPairs,
    ScoreTiles,
    cosine_error_bound,
)

if TYPE_CHECKING:
    from passagework.search.ranking import RankingSpec

_NULL_CODE, _UNASKED_CODE = -1, -2

_CandidateBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
_PairFilters = list[tuple[np.ufunc, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BlockTopK:
    """The kernel that applies the rules of a `Ranking` to blocks of questions and entries."""

    rules: RankingSpec
    scorer: ScorerFactory

    def __call__(self, questions: pa.Table, entries: pa.Table) -> pa.Table:
        """At most k rows per question: `query_id`, the entry's returned columns and `score`."""
        return pa.concat_tables(self.sweep(questions, [entries]))

    def sweep(
        self, questions: pa.Table, blocks: Iterable[pa.Table]
    ) -> Iterator[pa.Table]:
        """The same over many blocks of entries. Each has to beat the best of the earlier ones."""
        leaders = TopKAccumulator(self.rules, questions.num_rows)
        numbered = _with_row_index(questions.drop_columns("query_id"))
        askers = list(
            _group_questions_by_filter(numbered, self.rules.same, self.rules.up_to)
        )
        pick = self._pick_among if self.rules.among else self._pick
        for turn, block in enumerate(blocks):
            entries = leaders.admit(block)
            for asked, wanted in askers:
                held = self._without_surplus_copies(_filter_entries(entries, wanted))
                numbers = np.asarray(asked["row"])
                for part in self._parts(held, is_first=not turn):
                    places = np.asarray(part["row"])
                    for rows, columns, scores in pick(
                        asked, part, leaders.floors(numbers)
                    ):
                        leaders.offer(numbers[rows], places[columns], scores)
        return leaders.hits(questions["query_id"].combine_chunks())

    def _parts(self, entries: pa.Table, is_first: bool) -> list[pa.Table]:
        """The entries as they are best scored: sparse ones shortest first, dense ones in parts."""
        if not entries.num_rows:
            return []
        if self.rules.among:
            return [entries]
        if pa.types.is_struct(entries["embedding"].type):
            lengths = pc.list_value_length(
                pc.struct_field(entries["embedding"], "indices")
            )
            entries = entries.take(pc.sort_indices(lengths))
            # Nothing can be skipped without floors, and the shortest entries give high ones.
            opening = entries.num_rows // 8 if is_first else 0
            return [
                part for part in (entries[:opening], entries[opening:]) if part.num_rows
            ]
        if column := self.rules.up_to:
            entries = entries.sort_by(column, null_placement="at_start")
        # Floors rise fast at first, so they are renewed whenever the entries seen have doubled.
        doublings = (
            ((entries.num_rows - 1) // ENTRIES_PER_TILE).bit_length() if is_first else 0
        )
        borders = [
            0,
            *(ENTRIES_PER_TILE << step for step in range(doublings)),
            entries.num_rows,
        ]
        return [entries[start:stop] for start, stop in pairwise(borders)]

    def _pick(
        self, questions: pa.Table, entries: pa.Table, floors: np.ndarray
    ) -> _CandidateBatches:
        """In portions: question row, entry row and exact score of the pairs that may be hits."""
        scorer = self.scorer(questions["embedding"], entries["embedding"])
        barred = self._barred(questions, entries)
        margins = 3 * (scorer.error + 1 / SCORE_SCALE)
        if not (barred or self.rules.one_per):
            floors = np.maximum(floors, scorer.assured(self.rules.k))
        floors = floors - margins
        singly, strips = scorer.screen(floors, self._ends(questions, entries))
        screened = self._screen(strips, entries, barred, floors, margins)
        for rows, columns in _coalesce_arrays(chain(singly, screened)):
            for compare, asked, held in barred:
                allowed = ~compare(asked[rows], held[columns])
                rows, columns = rows[allowed], columns[allowed]
            yield rows, columns, scorer.exact(rows, columns)

    def _screen(
        self,
        strips: ScoreTiles,
        entries: pa.Table,
        barred: _PairFilters,
        floors: np.ndarray,
        margins: np.ndarray,
    ) -> Iterator[IndexPairs]:
        """Per strip of questions, the pairs with a rough score above their floor.

        Where too many are, the floors are first raised to the best of these entries.
        """
        column = self.rules.one_per
        groups = _codes(entries[column], entries[column])[0] if column else None
        for strip, first, rough in strips:
            floor = floors[strip].astype(rough.dtype)
            run = slice(first, first + rough.shape[1])
            # Negated, so that a score that is not a number cannot hide the others of its row.
            near = np.flatnonzero(~(rough.max(axis=1) <= floor))
            if not len(near):
                continue
            if 2 * len(near) < len(strip):
                strip = strip[near]
                floor = floor[near]
                rough = rough[near]
            contends = rough > floor[:, None]
            if np.count_nonzero(contends) > 2 * self.rules.k * len(strip):
                for compare, asked, held in barred:
                    np.putmask(rough, compare(asked[strip, None], held[run]), -np.inf)
                rivals = (
                    np.unique(groups[run], return_index=True)[1]
                    if column
                    else slice(None)
                )
                bound = (
                    _kth_score_lower_bound(rough[:, rivals], self.rules.k)
                    - margins[strip]
                )
                floors[strip] = np.maximum(floors[strip], bound)
                contends = rough > floors[strip, None].astype(rough.dtype)
            rows, columns = np.divmod(_sparse_flatnonzero(contends), rough.shape[1])
            if column:
                _, rivalry = np.unique(
                    (rows << 32) + groups[run][columns], return_inverse=True
                )
                scores = rough[rows, columns]
                tops = np.full(len(rows), -np.inf, rough.dtype)
                np.maximum.at(tops, rivalry, scores)
                leads = scores > tops[rivalry] - margins[strip[rows]]
                rows, columns = rows[leads], columns[leads]
            yield strip[rows], first + columns

    def _pick_among(
        self, questions: pa.Table, entries: pa.Table, floors: np.ndarray
    ) -> _CandidateBatches:
        """Like `_pick`, for questions that each meet a few small groups of dense entries.

        Groups raise their questions' floor, and only pairs that stay above it are confirmed.
        """
        barred = self._barred(questions, entries)
        asked = to_matrix(questions["embedding"])
        held = to_matrix(entries["embedding"])
        asked_units = unit_rows(asked, np.float32)
        held_units = unit_rows(held, np.float32)
        margin = 3 * cosine_error_bound(asked.shape[1])
        floor = (floors - margin).astype(np.float32)

        def contenders() -> _CandidateBatches:
            for rows, columns in _iter_matching_pairs(
                questions[self.rules.among], entries[self.rules.among]
            ):
                rough = held_units[columns] @ asked_units.take(rows, axis=0).T
                near = np.flatnonzero(rough.max(axis=0) > floor[rows])
                rows = rows[near]
                rough = rough.take(near, axis=1).T
                for compare, own, other in barred:
                    rough[compare(own[rows, None], other[columns])] = -np.inf
                bound = _kth_score_lower_bound(rough, self.rules.k, groups=0) - margin
                floor[rows] = np.maximum(floor[rows], bound)
                column, row = np.divmod(
                    np.flatnonzero(rough.T > floor[rows]), len(rows)
                )
                yield rows[row], columns[column], rough[row, column]

        for rows, columns, rough in _coalesce_arrays(contenders(), SCORES_PER_BLOCK):
            stays = rough > floor[rows]
            rows, columns = rows[stays], columns[stays]
            yield rows, columns, paired_cosines_at(asked, rows, held, columns)

    def _ends(self, questions: pa.Table, entries: pa.Table) -> np.ndarray | None:
        """Per question, the row from which all entries exceed its `up_to`."""
        if not (column := self.rules.up_to):
            return None
        asked, held = (
            np.asarray(rows[column], np.float64) for rows in (questions, entries)
        )
        least_from_here = np.minimum.accumulate(
            np.where(np.isnan(held), -np.inf, held)[::-1]
        )[::-1]
        return np.searchsorted(least_from_here, asked, "right")

    def _barred(self, questions: pa.Table, entries: pa.Table) -> _PairFilters:
        """Comparisons of a question's value with an entry's that rule the entry out."""
        if column := self.rules.different:
            return [(np.equal, *_codes(questions[column], entries[column]))]
        bounds = {np.less: self.rules.up_to, np.greater_equal: self.rules.before}
        return [
            (compare, np.asarray(questions[column]), np.asarray(entries[column]))
            for compare, column in bounds.items()
            if column
        ]

    def _without_surplus_copies(self, entries: pa.Table) -> pa.Table:
        """Leave out the copies of a vector that always lose to k copies with smaller keys.

        They cannot change the result, but every one of them would have to be confirmed.
        """
        rules = self.rules
        if (
            rules.before
            or len(pc.unique(entries["fingerprint"])) >= 0.9 * entries.num_rows
        ):
            return entries
        entries = entries.sort_by([(column, "ascending") for column in rules.key])
        alike = ["fingerprint", rules.among] if rules.among else ["fingerprint"]
        group = rules.one_per or rules.different
        copies = entries.select(
            [*alike, *filter(None, (group, rules.up_to))]
        ).to_pandas()
        if rules.up_to:
            return entries.filter(
                _first_k_duplicates_mask(copies, alike, rules.up_to, rules.k)
            )
        if group:
            per_group = copies.groupby([*alike, group], dropna=False)
            copies = per_group.head(1 if rules.one_per else rules.k)
        useful = copies.groupby(alike).head(rules.useful_copies)
        return entries.take(useful.index.to_numpy())


def split_by_filter(
    questions: pa.Table, entries: pa.Table, same: Sequence[str]
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Split the questions by their values in `same`, each part with the entries it admits."""
    for asked, wanted in _group_questions_by_filter(questions, same):
        if (held := _filter_entries(entries, wanted)).num_rows:
            yield asked, held


def _group_questions_by_filter(
    questions: pa.Table, same: Sequence[str], order: str | None = None
) -> Iterator[tuple[pa.Table, dict[str, pa.Scalar]]]:
    """Split the questions by their values in `same`, each part with those that are not null."""
    if not questions.num_rows:
        return
    questions = questions.combine_chunks()
    parts = [
        (
            np.asarray(pc.sort_indices(questions[order]))
            if order
            else np.arange(len(questions))
        )
    ]
    for column in same:
        codes = _codes(questions[column], questions[column])[0]
        parts = [rows[np.argsort(codes[rows], kind="stable")] for rows in parts]
        cuts = (
            np.split(rows, np.flatnonzero(np.diff(codes[rows])) + 1) for rows in parts
        )
        parts = list(chain.from_iterable(cuts))
    for rows in parts:
        asked = questions.take(rows) if order or parts[1:] else questions
        yield asked, {
            column: asked[column][0] for column in same if asked[column][0].is_valid
        }


def _filter_entries(entries: pa.Table, wanted: dict[str, pa.Scalar]) -> pa.Table:
    matches = [pc.equal(entries[column], value) for column, value in wanted.items()]
    return entries.filter(reduce(pc.and_, matches)) if matches else entries


def _coalesce_arrays(
    portions: Iterable[tuple[np.ndarray, ...]], size: int = HITS_AT_ONCE
) -> Iterator[tuple[np.ndarray, ...]]:
    """Join consecutive portions of parallel arrays until they have `size` elements."""
    held, count = [], 0
    for portion in portions:
        if not len(portion[0]):
            continue
        held.append(portion)
        count += len(portion[0])
        if count >= size:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*held)))


def _iter_matching_pairs(
    listed: ArrowColumn, values: ArrowColumn
) -> Iterator[IndexPairs]:
    """Per value, the rows that list it, in bounded portions, with the rows that have it."""
    wanted = np.asarray(pc.list_flatten(listed))
    held = np.asarray(values)
    lengths = np.asarray(pc.list_value_length(listed))
    within = (wanted >= held.min()) & (wanted <= held.max())
    askers = np.arange(len(lengths), dtype=np.int32).repeat(lengths)[within]
    wanted = wanted[within]
    for value in np.unique(held):
        rows = askers[wanted == value]
        columns = np.flatnonzero(held == value)
        height = max(SCORES_PER_BLOCK // 2 // len(columns), 64)
        for start in range(0, len(rows), height):
            yield rows[start : start + height], columns


def _with_row_index(rows: pa.Table) -> pa.Table:
    return rows.append_column("row", pa.array(np.arange(rows.num_rows, dtype=np.int32)))


def _codes(asked: ArrowColumn, held: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Integers for two columns that are equal exactly where the non-null values are."""
    values = pc.unique(asked).drop_null()
    return (
        np.asarray(pc.index_in(asked, values).fill_null(_NULL_CODE)),
        np.asarray(pc.index_in(held, values).fill_null(_UNASKED_CODE)),
    )


def _first_k_duplicates_mask(
    copies: pd.DataFrame, alike: list[str], since: str, k: int
) -> np.ndarray:
    """False only for copies that come after k copies available `since` as early or earlier."""
    behind = copies
    for _ in range(k):
        earliest = behind.groupby(alike)[since].cummin()
        behind = behind[
            behind.assign(earliest=earliest).duplicated([*alike, "earliest"])
        ]
    return ~copies.index.isin(behind.index)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """`np.flatnonzero` of a mask that is mostly false, which is passed over eight at a time."""
    packed = np.packbits(mask)
    octets = np.flatnonzero(packed != 0)
    bits = np.flatnonzero(np.unpackbits(packed[octets]).view(bool))
    return octets[bits >> 3] << 3 | bits & 7


def _kth_score_lower_bound(scores: np.ndarray, k: int, groups: int = 256) -> np.ndarray:
    """A close lower bound of each row's k-th best score, from the maxima of column groups.

    There are at least 4k `groups`; more suit a matrix whose rows are contiguous.
    """
    rows, columns = scores.shape
    if columns < k or not rows:
        return np.full(rows, -np.inf, scores.dtype)
    groups = min(columns, max(4 * k, groups))
    maxima = (
        scores[:, : columns - columns % groups].reshape(rows, -1, groups).max(axis=1)
    )
    maxima[np.isnan(maxima)] = -np.inf
    return np.partition(maxima, -k, axis=1)[:, -k]
