"""Helpers for Raydium's tick array bitmaps, where each set bit marks a tick array in use."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from poolscope.functions.numbers import UINT64_MAX, decimal_literal, parse_integer
from poolscope.functions.prices import floor_to
from poolscope.venues import RAYDIUM, SLOTS_PER_ARRAY

WORD_BITS = 64


def array_width(spacing: Column) -> Column:
    """Return the number of ticks spanned by one tick array."""
    return spacing.cast("bigint") * SLOTS_PER_ARRAY[RAYDIUM]


def tick_array_start(tick: Column, spacing: Column, compat: bool = False) -> Column:
    """Return the start tick of the array containing ``tick``.

    ``compat`` reproduces the value in legacy raw rows, which is one array too low for negative
    ticks that are not on an array boundary.
    """
    width = array_width(spacing)
    start = floor_to(tick, width)
    if compat:
        return F.when((tick < 0) & (tick != start), start - width).otherwise(start)
    return start


def flagged_starts(words: Column, spacing: Column) -> Column:
    """Return ascending start ticks of the arrays set in a main bitmap; its middle bit is tick 0."""

    def decode_word(word: Column, word_index: Column) -> Column:
        bit_indices = F.sequence(F.lit(0), F.lit(WORD_BITS - 1))
        set_bits = F.filter(bit_indices, lambda bit: F.getbit(word, bit) == 1)
        bit_offset = word_index * WORD_BITS - _bitmap_half_width(words)
        starts = F.transform(
            set_bits, lambda bit: (bit_offset + bit) * array_width(spacing)
        )
        return F.when(word == 0, F.array()).otherwise(starts)

    return F.coalesce(
        F.flatten(F.transform(F.transform(words, _parse_word_bits), decode_word)),
        F.array(),
    )


def is_outside_bitmap(start: Column, words: Column, spacing: Column) -> Column:
    """Check whether the array at ``start`` is outside the range covered by the main bitmap."""
    limit = _bitmap_half_width(words) * array_width(spacing)
    return (start < -limit) | (start >= limit)


def count_set_bits(words: Column) -> Column:
    """Count the set bits in an array of words, returning 0 for a null array."""
    total = F.aggregate(
        words, F.lit(0), lambda acc, word: acc + F.bit_count(_parse_word_bits(word))
    )
    return F.coalesce(total, F.lit(0))


def _bitmap_half_width(words: Column) -> Column:
    return F.size(words) * (WORD_BITS // 2)


def _parse_word_bits(word: Column) -> Column:
    """Parse a uint64 string into a bigint with the same bit pattern, or 0 if it is invalid."""
    in_bounds = parse_integer(word).between(1, decimal_literal(UINT64_MAX))
    return F.when(
        (word != "0") & in_bounds, F.conv(word, 10, -10).cast("bigint")
    ).otherwise(0)
