"""Column expressions for an edit-distance join: segment keys, a sketch, and the distance itself.

Lengths and distances are measured in code points. All expressions run in the JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from passagework.functions.binding import let

# The band of 2 * MAX_DISTANCE + 1 diagonals, plus a carry bit, must fit in a signed long.
MAX_DISTANCE = 30
# Number of 64-bit words per sketch, and number of characters per n-gram.
SKETCH_WORDS = 8
NGRAM_CHARS = 3


def segment_keys(text: Column, length: Column, max_distance: int) -> Column:
    """Return a join key for each of the `max_distance + 1` near-equal segments of a text.

    By the pigeonhole principle, `max_distance` edits leave at least one segment unchanged.
    """
    segments = range(max_distance + 1)
    return F.array(
        *(_segment_key(text, length, segment, 0, max_distance) for segment in segments)
    )


def probe_keys(
    text: Column, length: Column, max_distance: int, longer_too: bool = False
) -> Column:
    """Return probe keys that include a segment key of every text within `max_distance` edits.

    Texts longer than `text` are covered only if `longer_too` is set. Some unchanged segment `i`
    has at most `i` edits before it and `max_distance - i` after it, which limits the positions to
    probe (Li, Deng, Wang and Feng, 2011).
    """
    keys = [
        _segment_key(text, length - length_diff, segment, shift, max_distance)
        for length_diff in range(-max_distance if longer_too else 0, max_distance + 1)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
    return F.array(*keys)


def recut_keys(key: Column, text: Column, borders: Column, max_distance: int) -> Column:
    """Like `segment_keys`, but re-segment the texts that share `key` at the given `borders`.

    `borders` ascends from 0 to the length of those texts. Segments may be uneven or empty.
    """
    segments = range(max_distance + 1)
    return F.array(
        *(_resegmented_key(key, text, borders, segment, 0) for segment in segments)
    )


def recut_probe_keys(
    key: Column, text: Column, borders: Column, max_distance: int
) -> Column:
    """Return probe keys for `recut_keys`, with nulls for shifts the length difference rules out."""
    length_diff = F.length(text) - borders[max_distance + 1]
    keys = [
        F.when(
            F.abs(length_diff - shift) <= max_distance - segment,
            _resegmented_key(key, text, borders, segment, shift),
        )
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
    ]
    return F.array(*keys)


def parity_sketch(text: Column) -> Column:
    """Return a bit array in which each character n-gram of a non-empty text flips one bit."""

    def hash_ngrams(utf32: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(utf32), F.lit(4))
        return F.transform(
            starts, lambda pos: F.hash(F.substring(utf32, pos, 4 * NGRAM_CHARS))
        )

    def build_word(hashes: Column, index: int) -> Column:
        word_hashes = F.filter(
            hashes, lambda h: h.bitwiseAND(64 * (SKETCH_WORDS - 1)) == 64 * index
        )
        return F.aggregate(
            word_hashes, _long_literal(0), lambda acc, h: acc.bitwiseXOR(_bit_mask(h))
        )

    return let(
        let(F.encode(text, "UTF-32"), hash_ngrams),
        lambda hashes: F.array(
            *(build_word(hashes, index) for index in range(SKETCH_WORDS))
        ),
    )


def may_be_within_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Return false only if two sketches prove their texts are over `max_distance` edits apart.

    Each edit removes at most NGRAM_CHARS n-grams and adds at most as many.
    """
    diff_counts = (
        F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_WORDS)
    )
    return reduce(add, diff_counts) <= 2 * NGRAM_CHARS * max_distance


def banded_edit_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Return the edit distance between two texts, capped at `max_distance + 1`.

    The common prefix and suffix do not affect the distance, so they are found by binary search and
    stripped. The remainder is compared using the bit-parallel algorithm on a diagonal band
    (Myers, 1999; Hyyrö, 2003).
    """

    def strip_and_split(pair: Column) -> Column:
        reversed_pair = F.transform(
            _strip_common_prefix(pair), lambda text: F.reverse(text)
        )
        stripped_pair = let(reversed_pair, _strip_common_prefix)
        return F.transform(
            stripped_pair, lambda text: F.array_remove(F.split(text, ""), "")
        )

    return let(
        let(F.array(left, right), strip_and_split),
        lambda pair: _bit_parallel_distance(pair[0], pair[1], max_distance),
    )


def _segment_key(
    text: Column, length: Column, segment: int, shift: int, max_distance: int
) -> Column:
    """Return one segment's key for a text of the given `length`, read at an offset of `shift`."""
    start, end = (
        (length.cast("bigint") * boundary / (max_distance + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    return F.xxhash64(
        length, F.lit(segment), F.substring(text, start + shift + 1, end - start)
    )


def _resegmented_key(
    key: Column, text: Column, borders: Column, segment: int, shift: int
) -> Column:
    start = borders[segment]
    end = borders[segment + 1]
    return F.xxhash64(
        key, F.lit(segment), F.substring(text, start + shift + 1, end - start)
    )


def _strip_common_prefix(pair: Column) -> Column:
    min_length = F.least(F.length(pair[0]), F.length(pair[1]))

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        candidate = prefix_length + _bit_mask(exponent).cast("int")
        return F.when(
            F.left(pair[0], candidate) == F.left(pair[1], candidate), candidate
        ).otherwise(prefix_length)

    exponents = F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0))
    return let(
        F.aggregate(exponents, F.lit(0), extend_prefix),
        lambda prefix_length: F.transform(
            pair, lambda text: F.substr(text, prefix_length + 1)
        ),
    )


def _bit_parallel_distance(
    row_chars: Column, col_chars: Column, max_distance: int
) -> Column:
    """Compute the edit-distance matrix column by column, storing its diagonal band as bit vectors.

    Bit `t` represents the row `t - max_distance` below the diagonal. `up` and `down` mark cells
    with a vertical delta of +1 and -1; `distance` tracks the diagonal that ends in the last cell.
    """
    band_mask = (1 << 2 * max_distance + 1) - 1
    length_diff = F.size(row_chars) - F.size(col_chars)

    def process_column(state: Column, col_index: Column) -> Column:
        up, down = state["up"], state["down"]
        match_bits = [
            F.when(
                F.get(row_chars, col_index + t - max_distance) == col_chars[col_index],
                _long_literal(1 << t),
            ).otherwise(0)
            for t in range(2 * max_distance + 1)
        ]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry_bits = (match_mask.bitwiseAND(up) + up).bitwiseXOR(up)
            return (
                carry_bits.bitwiseOR(match_mask).bitwiseOR(down).bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_plus = down.bitwiseOR(
                diagonal_zero.bitwiseOR(up).bitwiseXOR(band_mask)
            )
            shifted = F.shiftright(diagonal_zero, 1)
            return _make_state_struct(
                diagonal_zero.bitwiseAND(up).bitwiseOR(
                    shifted.bitwiseOR(horizontal_plus).bitwiseXOR(band_mask)
                ),
                shifted.bitwiseAND(horizontal_plus),
                state["distance"]
                + 1
                - F.getbit(diagonal_zero, length_diff + max_distance),
            )

        diagonal_zero = let(
            reduce(lambda acc, bit: acc.bitwiseOR(bit), match_bits),
            compute_diagonal_zero,
        )
        return F.when(state["distance"] > max_distance, state).otherwise(
            let(diagonal_zero, compute_next_state)
        )

    upper_band_mask = (1 << max_distance) - 1
    return F.aggregate(
        F.transform(col_chars, lambda _, col_index: col_index),
        _make_state_struct(
            _long_literal(band_mask - upper_band_mask),
            _long_literal(upper_band_mask),
            F.abs(length_diff),
        ),
        process_column,
        lambda state: F.least(state["distance"], F.lit(max_distance + 1)),
    )


def _make_state_struct(up: Column, down: Column, distance: Column) -> Column:
    return F.struct(up.alias("up"), down.alias("down"), distance.alias("distance"))


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", _long_literal(1), position)


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
