"""Helpers for building SQL strings. Functions ending in ``_sql`` take and return SQL expressions.

A view must be defined in SQL to be re-resolved on each query. SQL strings also reach the JVM in
a single call, whereas a wide projection of Column objects takes thousands.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

# Chained select lists, each applied to the result of the previous one.
type Steps = Sequence[Sequence[str]]


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def project(df: DataFrame, steps: Steps) -> DataFrame:
    return reduce(lambda acc, step: acc.selectExpr(*step), steps, df)


def project_sql(query: str, steps: Steps) -> str:
    """Build the SQL equivalent of applying ``project`` to the result of ``query``."""
    return reduce(
        lambda inner, step: f"SELECT {', '.join(step)} FROM ({inner})", steps, query
    )
