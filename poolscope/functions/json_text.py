"""Helpers for nested columns stored either as native Spark types or as JSON strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Overrides the JSON parser's default string length limit of 20 million characters.
MAX_STRING = 2**31 - 1
_STRICT_JSON_OPTIONS = f"""map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{MAX_STRING}', 'columnNameOfCorruptRecord', 'damage')"""


def is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def strict_from_json_sql(text: str, ddl: str) -> str:
    """Return SQL that parses exactly one JSON value of type ``ddl``, yielding null otherwise.

    ``from_json`` alone returns partial results for malformed input and ignores trailing content.
    The input is therefore parsed as the only element of an array in a wrapper object, and accepted
    only if the parser reaches the end of the wrapper without errors.
    """
    wrapped = f"""concat('{{"items":[', {text}, '],"closed":true}}')"""
    parsed = f"from_json({wrapped}, 'items array<{ddl}>, closed boolean, damage string', {_STRICT_JSON_OPTIONS})"
    is_valid = "it.closed AND it.damage IS NULL AND size(it.items) = 1"
    return f"get({_null_unless_sql(parsed, is_valid)}.items, 0)"


def records_sql(text: str, struct_ddl: str) -> str:
    """Return SQL that parses exactly one JSON array of ``struct_ddl`` objects, or yields null."""
    return _null_unless_sql(
        strict_from_json_sql(text, f"array<{struct_ddl}>"),
        "forall(it, r -> r IS NOT NULL)",
    )


def parse_json_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON string columns that ``schema`` declares as nested types."""
    return df.withColumns(
        {
            field.name: F.from_json(field.name, field.dataType)
            for field in _unparsed_fields(df, schema)
        }
    )


def serialize_json_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Serialize nested columns to JSON where ``schema`` declares them as strings."""
    return df.withColumns(
        {
            field.name: F.to_json(field.name, {"ignoreNullFields": "false"})
            for field in schema
            if isinstance(field.dataType, StringType) and not is_text(df, field.name)
        }
    )


def extract_fields(
    df: DataFrame, schema: StructType, paths: Mapping[str, str]
) -> DataFrame:
    """Select one flat column per entry of ``paths``, which maps names to dotted field paths.

    Typed columns are pruned to the requested fields at scan time. JSON strings are parsed once per
    row with a pruned schema. Parsed fields are projected through a single-row generator, since
    Spark would otherwise push later filters below the projection and reparse the JSON for each.
    """
    pruned_schema = _prune_schema(schema, [path.split(".") for path in paths.values()])
    json_columns = {field.name for field in _unparsed_fields(df, pruned_schema)}
    typed_exprs, json_exprs = [], []
    for name, path in paths.items():
        (json_exprs if path.split(".")[0] in json_columns else typed_exprs).append(
            f"{path} AS {name}"
        )
    if not json_exprs:
        return df.selectExpr(*typed_exprs)
    generator = f"inline(array(struct({', '.join(json_exprs)})))"
    return (
        parse_json_columns(df, pruned_schema)
        .selectExpr(*typed_exprs, generator)
        .selectExpr(*paths)
    )


def _null_unless_sql(value: str, condition: str) -> str:
    """Return SQL that yields ``value`` if it meets ``condition``, else null.

    ``condition`` refers to the value as ``it``. Unlike ``if``, this evaluates ``value`` once.
    """
    return f"get(filter(array({value}), it -> {condition}), 0)"


def _unparsed_fields(df: DataFrame, schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if not isinstance(field.dataType, StringType) and is_text(df, field.name)
    ]


def _prune_schema(schema: StructType, paths: Sequence[list[str]]) -> StructType:
    fields = []
    for field in schema:
        subpaths = [path[1:] for path in paths if path[0] == field.name]
        if subpaths:
            dtype = (
                _prune_schema(field.dataType, subpaths)
                if all(subpaths)
                else field.dataType
            )
            fields.append(StructField(field.name, dtype))
    return StructType(fields)
