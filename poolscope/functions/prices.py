"""Price and tick arithmetic.

A price is in base units of token B per base unit of token A, and each tick multiplies it by
1.0001. Token amounts are linear in the square root of the price (sqrt price), which pools store
multiplied by 2^64.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from poolscope.functions.columns import as_column

TICK_BASE = 1.0001


def from_x64(x64: Column | str) -> Column:
    """Convert a fixed-point number scaled by 2^64 to a double."""
    return as_column(x64).cast("double") / float(2**64)


def price(sqrt_price_x64: Column | str) -> Column:
    sqrt_price = from_x64(sqrt_price_x64)
    return sqrt_price * sqrt_price


def sqrt_price_at_tick(tick: Column | str) -> Column:
    return F.pow(F.lit(TICK_BASE), as_column(tick) / 2)


def tick_at_sqrt_price(sqrt_price: Column) -> Column:
    """Return the greatest tick at or below ``sqrt_price``, up to floating-point error."""
    return F.floor(F.log(sqrt_price) * (2 / math.log(TICK_BASE)))


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def unit_amounts(
    sqrt_price: Column, sqrt_lower: Column, sqrt_upper: Column
) -> tuple[Column, Column]:
    """Return the amounts of A and B per unit of liquidity in a range, at ``sqrt_price``."""
    clamped = clamp(sqrt_price, sqrt_lower, sqrt_upper)
    one = F.lit(1.0)
    return (
        F.try_divide(one, clamped) - F.try_divide(one, sqrt_upper),
        clamped - sqrt_lower,
    )


def floor_to(tick: Column, width: Column | int) -> Column:
    """Round ``tick`` down to a multiple of ``width``; return null if the width is 0."""
    tick = tick.cast("bigint")
    return tick - F.pmod(tick, F.nullif(F.lit(width), F.lit(0)))


def in_range() -> Column:
    """Return whether a position earns fees: ``tick_lower <= current_tick < tick_upper``."""
    return F.expr("tick_lower <= current_tick AND current_tick < tick_upper")
