"""Bounded edit distance as a Spark expression, using the banded bit-vector algorithm of Myers (1999) and Hyyrö (2003)."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    bitwise_not,
    get,
    length,
    lit,
    log2,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

# The band has 2 * max_edits + 1 diagonals and must fit in a long with room for a carry bit.
MAX_SUPPORTED_EDITS = 30

# Most non-matching pairs can be rejected within this many characters of their first difference.
_PRECHECK_LENGTH = 8


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two strings, in code points, is at most `max_edits`.

    The common prefix and suffix do not affect the distance and are stripped first. Null input returns null.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}")

    def compare(texts: Column) -> Column:
        longer, shorter = texts[0], texts[1]
        length_diff = length(longer) - length(shorter)
        prefixes = array(
            F.left(longer, length_diff + _PRECHECK_LENGTH),
            F.left(shorter, lit(_PRECHECK_LENGTH)),
        )
        return _let(prefixes, is_within_limit) & _let(
            _strip_common_affix(texts, F.right, F.left), is_within_limit
        )

    def is_within_limit(texts: Column) -> Column:
        char_arrays = array(
            *(
                F.slice(split(texts[side], ""), 1, length(texts[side]))
                for side in (0, 1)
            )
        )
        return _let(
            char_arrays,
            lambda pair: _banded_distance(pair[0], pair[1], max_edits) <= max_edits,
        )

    def compare_with_length_filter(length_diff: Column) -> Column:
        longer_first = when(length_diff >= 0, array(left, right)).otherwise(
            array(right, left)
        )
        stripped = _let(
            longer_first, lambda texts: _strip_common_affix(texts, F.left, F.right)
        )
        return when(F.abs(length_diff) > max_edits, False).when(
            length_diff.isNotNull(), _let(stripped, compare)
        )

    return _let(length(left) - length(right), compare_with_length_filter)


def _banded_distance(row_chars: Column, column_chars: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays, or some value above `max_edits` if it exceeds that limit.

    `row_chars` must be longer by 0 to `max_edits`. One column of the distance matrix is encoded as two bit vectors,
    which mark vertical deltas of +1 (`rises`) and -1 (`falls`). They cover only the band around the main diagonal,
    and shift down one row per column. The distance is tracked along the diagonal that ends in the last cell. It
    never decreases there, so the remaining columns are skipped once it exceeds `max_edits`.
    """
    band_width = 2 * max_edits + 1
    band_mask = 2**band_width - 1
    length_diff = size(row_chars) - size(column_chars)

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        vectors = vertical_pos.cast("long").alias("rises"), vertical_neg.cast(
            "long"
        ).alias("falls")
        return struct(*vectors, distance.alias("distance"))

    def build_match_mask(column_index: Column) -> Column:
        matches = (
            get(row_chars, column_index + bit - max_edits)
            == get(column_chars, column_index)
            for bit in range(band_width)
        )
        return reduce(
            add,
            (
                when(is_match, 2**bit).otherwise(0)
                for bit, is_match in enumerate(matches)
            ),
        )

    def compute_diagonal_zero(state: Column, match_mask: Column) -> Column:
        carry_bits = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return (
            carry_bits.bitwiseOR(match_mask)
            .bitwiseOR(state.falls)
            .bitwiseAND(band_mask)
        )

    def advance_state(state: Column, diagonal_zero: Column) -> Column:
        horizontal_pos = state.falls.bitwiseOR(
            bitwise_not(diagonal_zero.bitwiseOR(state.rises))
        )
        horizontal_neg = diagonal_zero.bitwiseAND(state.rises)
        shifted = shiftright(diagonal_zero, 1)
        vertical_pos = horizontal_neg.bitwiseOR(
            bitwise_not(shifted.bitwiseOR(horizontal_pos))
        ).bitwiseAND(band_mask)
        return make_state(
            vertical_pos,
            shifted.bitwiseAND(horizontal_pos),
            state.distance + 1 - bit_get(diagonal_zero, length_diff + max_edits),
        )

    def process_column(state: Column, column_index: Column) -> Column:
        diagonal_zero = _let(
            build_match_mask(column_index),
            lambda match_mask: compute_diagonal_zero(state, match_mask),
        )
        return when(state.distance > max_edits, state).otherwise(
            _let(diagonal_zero, lambda bits: advance_state(state, bits))
        )

    above_matrix_mask = 2**max_edits - 1
    initial_state = make_state(
        lit(band_mask - above_matrix_mask), lit(above_matrix_mask), length_diff
    )
    final_distance = aggregate(
        sequence(lit(0), size(column_chars) - 1),
        initial_state,
        process_column,
        lambda state: state.distance,
    )
    return when(size(column_chars) == 0, length_diff).otherwise(final_distance)


def _strip_common_affix(
    texts: Column, take_affix: Callable, take_remainder: Callable
) -> Column:
    """Strip the common prefix or suffix from two strings (longer first), finding its length by binary search."""

    def find_affix_length(max_length: Column) -> Column:
        def extend_match(matched_length: Column, exponent: Column) -> Column:
            candidate = matched_length + F.pow(2, exponent).cast("int")
            return when(
                (candidate <= max_length)
                & (take_affix(texts[0], candidate) == take_affix(texts[1], candidate)),
                candidate,
            ).otherwise(matched_length)

        exponents = sequence(log2(max_length + 1).cast("int"), lit(0))
        return aggregate(exponents, lit(0), extend_match)

    def strip_affix(affix_length: Column) -> Column:
        return array(
            *(
                take_remainder(texts[side], length(texts[side]) - affix_length)
                for side in (0, 1)
            )
        )

    return _let(_let(length(texts[1]), find_affix_length), strip_affix)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it at every reference."""
    return transform(array(value), lambda bound: body(bound))[0]
