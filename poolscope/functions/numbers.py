"""Lossless parsing and formatting of large integers stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from poolscope.functions.columns import as_column

WIDE_DECIMAL = "decimal(38,0)"
UINT64 = "decimal(20,0)"
INT64 = "bigint"

UINT64_MAX = 2**64 - 1

_INTEGER_PATTERN = r"\A-?[0-9]{1,38}\z"


def decimal_literal(number: int) -> Column:
    """Return a decimal literal for an integer of up to 38 digits."""
    return F.expr(f"{number}BD")


def parse_integer(text: Column | str, dtype: str = WIDE_DECIMAL) -> Column:
    """Parse an optional minus and 1 to 38 digits as ``dtype``; null if malformed or out of range.

    A plain cast would also accept ``1.5``, ``1e3`` and surrounding whitespace.
    """
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(dtype))


def parse_integer_sql(text: str, dtype: str = WIDE_DECIMAL) -> str:
    """Return the SQL equivalent of ``parse_integer``."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS {dtype}), NULL)"


def decimal_sql(text: str) -> str:
    """Return SQL that parses digits with an optional minus and fraction as a double, else null."""
    return rf"if({text} RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z', try_cast({text} AS DOUBLE), NULL)"


def parse_status_sql(text: str, dtype: str = WIDE_DECIMAL) -> str:
    """Return SQL for the ``parse_integer`` status: valid, missing, malformed or too_wide."""
    return rf"""CASE WHEN {text} IS NULL THEN 'missing'
        WHEN {text} = '0' OR {parse_integer_sql(text, dtype)} IS NOT NULL THEN 'valid'
        WHEN {text} RLIKE r'\A-?[0-9]+\z' THEN 'too_wide' ELSE 'malformed' END"""


def whole_tokens(base_units: Column, decimals: Column) -> Column:
    """Format a base-unit string as an exact token amount, e.g. (1500000, 6) gives ``1.5``."""
    width = F.greatest(F.length(base_units), decimals + 1)
    digits = F.lpad(base_units, width, "0")
    decimal_str = F.concat(
        F.left(digits, width - decimals), F.lit("."), F.right(digits, decimals)
    )
    return F.regexp_replace(decimal_str, r"\A0+(?=[0-9])|\.?0*\z", "")


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))
