"""Shared helpers for the staging models of both venues."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from poolscope.functions.json_text import extract_fields
from poolscope.functions.numbers import parse_integer_sql
from poolscope.functions.sql_text import Steps
from poolscope.operators.snapshots import SNAPSHOT_TIME
from poolscope.sources.schemas import RawTable
from poolscope.venues import TIMESTAMP_COL


@dataclass(frozen=True)
class StagedColumn:
    """A staging column's source field path and, for integer strings, its target type.

    For any other conversion, ``convert`` transforms the field's SQL expression.
    """

    path: str
    integer_type: str | None = None
    convert: Callable[[str], str] = str

    def value_sql(self, field: str) -> str:
        return (
            parse_integer_sql(field, self.integer_type)
            if self.integer_type
            else self.convert(field)
        )


def flatten_steps(columns: Mapping[str, StagedColumn]) -> Steps:
    """Return the projections that flatten a typed raw row to ``columns`` and the snapshot time."""
    field_exprs = [f"{column.path} AS {name}" for name, column in columns.items()]
    value_exprs = [
        f"{column.value_sql(name)} AS {name}" for name, column in columns.items()
    ]
    return [*field_exprs, TIMESTAMP_COL], [*value_exprs, SNAPSHOT_TIME]


def flatten(
    df: DataFrame, table: RawTable, columns: Mapping[str, StagedColumn]
) -> DataFrame:
    """Flatten raw rows as in ``flatten_steps``, also accepting nested columns as JSON strings."""
    paths = {name: column.path for name, column in columns.items()}
    return extract_fields(
        df, table.schema, paths | {TIMESTAMP_COL: TIMESTAMP_COL}
    ).selectExpr(*flatten_steps(columns)[-1])
