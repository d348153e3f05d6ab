"""Edit distance up to a threshold, and a cheap lower bound on it, from built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    call_function,
    concat,
    get,
    getbit,
    least,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    substring,
    when,
)

from pixelyard.functions.arrays import bind

# The band of 2 * edits + 1 diagonals, and the carry out of it, must fit in a signed 64-bit word.
MAX_EDITS = 30
# The sixteen characters that are most common in texts in Latin script.
COUNTED_CHARACTERS = " etaoinsrhldcumg"
# Four-bit codes of a count modulo 8. Neighbouring counts differ in one bit.
COUNT_CODES = (0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000)


def count_sketch(text: Column) -> Column:
    """64 bits that hold how often the common characters occur. Adding or removing a character flips at most one."""
    codes = array(*(lit(code).cast("long") for code in COUNT_CODES))
    counts = (
        octet_length(text) - octet_length(replace(text, lit(char)))
        for char in COUNTED_CHARACTERS
    )
    return _bitwise_or_all(
        *(shiftleft(codes[count % 8], 4 * place) for place, count in enumerate(counts))
    )


def may_be_within_distance(
    length_gap: Column, sketch: Column, other_sketch: Column, edits: int
) -> Column:
    """False only if two texts are more than ``edits`` apart: an edit moves two counts, or one and the length."""
    return bit_count(sketch.bitwiseXOR(other_sketch)) + F.abs(length_gap) <= 2 * edits


def is_within_distance(left: Column, right: Column, edits: int) -> Column:
    """Whether at most ``edits`` insertions, deletions and replacements of code points turn one text into the other."""
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"The number of edits must lie between 0 and {MAX_EDITS}")

    def characters(text: Column, head: Column, tail: Column) -> Column:
        # An equal last character changes no distance, and keeps both arrays from being empty.
        return split(
            concat(substring(text, head + 1, length(text) - head - tail), lit("$")), ""
        )

    def between(head: Column, tail: Column) -> Column:
        pair = array(characters(left, head, tail), characters(right, head, tail))
        return bind(pair, lambda both: _banded_distance(both[0], both[1], edits))

    def after(head: Column) -> Column:
        tail = _binary_search_max(
            shorter - head, lambda size: right.endswith(substring(left, -size, size))
        )
        return bind(tail, lambda bound: between(head, bound))

    # What the texts share at either end costs no edits, and is found much faster than it is aligned.
    shorter = least(length(left), length(right))
    distance = bind(
        _binary_search_max(
            shorter, lambda size: right.startswith(substring(left, 1, size))
        ),
        after,
    )
    return (F.abs(length(left) - length(right)) <= edits) & (distance <= edits)


def _binary_search_max(limit: Column, holds: Callable[[Column], Column]) -> Column:
    """The largest size up to ``limit`` for which a condition holds, by binary search."""

    def search(bound: Column) -> Column:
        def step(found: Column, bit: Column) -> Column:
            size = found + call_function("shiftleft", lit(1), bit)
            return when((size <= bound) & holds(size), size).otherwise(found)

        return aggregate(sequence(length(F.bin(bound)) - 1, lit(0)), lit(0), step)

    return bind(limit, search)


def _banded_distance(rows: Column, columns: Column, edits: int) -> Column:
    """The distance of two character arrays if it is at most ``edits``, and otherwise some larger number.

    This is Myers' bit-vector recurrence on a diagonal band (Hyyrö, 2003). Bit k of a word stands for the cell
    k - edits rows below the main diagonal. ``rises`` and ``falls`` mark the cells that are one more or one less
    than the cell above, and the distance is followed along the diagonal that ends in the last cell.
    """
    band = (1 << 2 * edits + 1) - 1
    above_start = (1 << edits) - 1
    overhang = F.size(rows) - F.size(columns)

    def state(rises: Column, falls: Column, distance: Column) -> Column:
        fields = {"rises": rises, "falls": falls, "distance": distance}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def advance(before: Column, column: Column) -> Column:
        rises, falls = before["rises"], before["falls"]

        def unchanged_diagonals(equal: Column) -> Column:
            return _bitwise_or_all(
                (equal.bitwiseAND(rises) + rises).bitwiseXOR(rises), equal, falls
            ).bitwiseAND(band)

        def following(same: Column) -> Column:
            grows = _bitwise_or_all(falls, bitwise_not(_bitwise_or_all(same, rises)))
            below = shiftright(same, 1)
            next_rises = _bitwise_or_all(
                same.bitwiseAND(rises), bitwise_not(_bitwise_or_all(below, grows))
            ).bitwiseAND(band)
            distance = before["distance"] + 1 - getbit(same, overhang + edits)
            return state(next_rises, below.bitwiseAND(grows), distance)

        matches = (
            when(
                get(rows, column + (bit - edits)) == get(columns, column), 1 << bit
            ).otherwise(0)
            for bit in range(2 * edits + 1)
        )
        return bind(bind(_bitwise_or_all(*matches), unchanged_diagonals), following)

    start = state(lit(band - above_start), lit(above_start), F.abs(overhang))
    return aggregate(sequence(lit(0), F.size(columns) - 1), start, advance)["distance"]


def _bitwise_or_all(*words: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), words)
