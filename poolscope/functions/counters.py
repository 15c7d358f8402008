"""Exact arithmetic on growth counters, which are scaled by 2^64 and wrap at 2^128.

A counter can have 39 digits but Spark decimals hold 38. A *growth* value (a sum or difference of
counters) is therefore a struct representing ``high * 2^16 + low``, and no intermediate result
exceeds 38 digits. These functions reference their arguments several times, so pass plain columns
rather than complex expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from poolscope.functions.columns import null_unless
from poolscope.functions.numbers import UINT64, UINT64_MAX, decimal_literal

_DIGITS = 39
# The low 16 bits depend only on the last 16 decimal digits, because 10^16 = 5^16 * 2^16.
_LOW_DIGITS = 16


def counter_digits(text: Column) -> Column:
    """Zero-pad a counter string to 39 digits; null unless it is an integer in [0, 2^128 - 1]."""
    padded = F.lpad(text, _DIGITS, "0")
    return F.when(
        text.rlike(rf"\A[0-9]{{1,{_DIGITS}}}\z") & (padded < str(2**128)), padded
    )


def wrapped_sum(terms: Sequence[tuple[Column | int, Column | str]]) -> Column:
    """Compute the growth ``sum(sign * counter) mod 2^128`` of (sign, ``counter_digits``) pairs."""

    def sum_slice(start: int, length: int, dtype: str) -> Column:
        return sum(
            F.substring(digits, start, length).cast(dtype) * sign
            for sign, digits in terms
        )

    leading = sum_slice(1, _DIGITS - _LOW_DIGITS, "decimal(23,0)")
    trailing = sum_slice(-_LOW_DIGITS, _LOW_DIGITS, "bigint")
    high = leading * decimal_literal(5**_LOW_DIGITS) + F.shiftright(
        trailing, _LOW_DIGITS
    )
    return F.struct(
        F.pmod(high, decimal_literal(2 ** (128 - _LOW_DIGITS))).alias("high"),
        trailing.bitwiseAND(2**_LOW_DIGITS - 1).alias("low"),
    )


def growth_per_unit(growth: Column) -> Column:
    """Convert a growth value to tokens earned per unit of liquidity, as a double.

    Returns null for values of 2^127 or more, which are negative deltas caused by a stale reading.
    """
    scaled = growth["high"].cast("double") * float(2**_LOW_DIGITS) + growth["low"]
    return F.when(
        growth["high"] < decimal_literal(2 ** (127 - _LOW_DIGITS)),
        scaled / float(2**64),
    )


def accrued_fees(owed: Column, liquidity: Column, growth: Column) -> Column:
    """Compute ``owed + floor(liquidity * growth / 2^64)`` exactly; null outside [0, 2^64 - 1].

    When ``liquidity`` is zero, ``growth`` is ignored and may be null.
    """
    # growth = top * 2^65 + middle * 2^16 + low, and liquidity = liquidity_hi * 2^64 + liquidity_lo.
    top, middle = _divmod_pow2(growth["high"], 65 - _LOW_DIGITS)
    liquidity_hi, liquidity_lo = _divmod_pow2(liquidity, 64)
    low = growth["low"]
    fees = owed
    for term in (
        F.try_multiply(liquidity, top * decimal_literal(2)),
        F.try_multiply(liquidity_hi, middle * 2**_LOW_DIGITS + low),
        _shift_right(
            liquidity_lo * middle + _shift_right(liquidity_lo * low, _LOW_DIGITS),
            64 - _LOW_DIGITS,
        ),
    ):
        fees = F.try_add(fees, term)
    fees = F.when(liquidity == 0, owed).otherwise(fees)
    return null_unless(
        fees, lambda total: total.between(0, decimal_literal(UINT64_MAX))
    ).cast(UINT64)


def _divmod_pow2(number: Column, bits: int) -> tuple[Column, Column]:
    """Return the quotient and remainder of ``number / 2^bits``; the quotient must fit a bigint."""
    return F.call_function(
        "div", number, decimal_literal(2**bits)
    ), number % decimal_literal(2**bits)


def _shift_right(number: Column, bits: int) -> Column:
    """Compute ``floor(number / 2^bits)`` in 16-bit steps, as division keeps only six decimals."""
    for _ in range(bits // _LOW_DIGITS):
        number = F.floor(number / 2**_LOW_DIGITS)
    return number
