"""General helpers for building column expressions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def null_unless(value: Column, condition: Callable[[Column], Column]) -> Column:
    """Return ``value`` if it meets ``condition``, else null; unlike ``when``, evaluate it once."""
    return F.get(F.filter(F.array(value), condition), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def window_by(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys``.

    Spark sorts by a prefix of the first key and compares whole rows only on a tie, so the
    low-cardinality ``venue`` column (two values) goes last.
    """
    return Window.partitionBy(*sorted(keys, key=lambda key: key == "venue"))
