"""Live views over a store: each query sees the latest commit, whichever application wrote it.

Spark re-resolves a SQL-defined view on every query. The view reads the commit markers before the
table directory, so the file listing includes every file of the commit it finds. It then selects
the visible versions with a filter on partition columns.

Creating a view also resolves it once, which would list the entire table. To avoid that, a session
variable points both sources at an empty placeholder until the view has been created.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from poolscope.functions.sql_text import (
    Steps,
    quote_identifier,
    quote_literal,
    project_sql,
)
from poolscope.runtime import empty_frame
from poolscope.sources.store import COMMITS_DIR, VERSION_COL, Store, row_visibility_sql

_COMMIT_MARKER_DDL = """version bigint, abandoned array<bigint>, tables map<string, array<bigint>>,
    replaced map<string, map<string, bigint>>"""
_LATEST_MARKER_SQL = "(SELECT marker FROM last_commit)"


def create_live_view(
    store: Store,
    view: str,
    table: str,
    schema: StructType,
    partition_col: str | None = None,
    steps: Steps = (),
) -> None:
    """Create a temporary ``view`` that applies ``steps`` to ``table``, without accessing storage.

    The table must contain at least one Parquet file by the time the view is queried.
    """
    spark = store.spark
    if is_live_view(store, view):
        return
    is_defined_var = f"session.{view}_is_defined"
    placeholder_view = f"{view}_stand_in"

    def source_sql(file_format: str, folder: str) -> str:
        identifier = f"{file_format}.{quote_identifier(f'{store.root}/{folder}')}"
        return f"IDENTIFIER(if({is_defined_var}, {quote_literal(identifier)}, '{placeholder_view}'))"

    if partition_col:
        fields = ("version", "abandoned", f"replaced['{table}']")
        visibility_filter = row_visibility_sql(
            partition_col, *(f"{_LATEST_MARKER_SQL}.{name}" for name in fields)
        )
    else:
        visibility_filter = (
            f"array_contains({_LATEST_MARKER_SQL}.tables['{table}'], {VERSION_COL})"
        )
    rows_sql = f"""SELECT {", ".join(schema.names)} FROM {source_sql("parquet", table)}
        WHERE {visibility_filter} AND assert_true({is_defined_var}, 'the view is being published') IS NULL"""
    latest_json_sql = "max_by(value, bigint(get_json_object(value, '$.version')))"
    marker_sql = f"SELECT from_json({latest_json_sql}, '{_COMMIT_MARKER_DDL}') AS marker FROM {source_sql('text', COMMITS_DIR)}"

    placeholder_df = empty_frame(spark, schema).selectExpr(
        "*", f"0 AS {VERSION_COL}", "'' AS value"
    )
    placeholder_df.createOrReplaceTempView(placeholder_view)
    spark.sql(f"DECLARE OR REPLACE VARIABLE {is_defined_var} BOOLEAN DEFAULT false")
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW {view} COMMENT {quote_literal(_live_view_comment(store))}
        AS WITH last_commit AS ({marker_sql}) {project_sql(rows_sql, steps)}"""
    )
    spark.sql(f"SET VARIABLE {is_defined_var} = true")
    spark.catalog.dropTempView(placeholder_view)


def is_live_view(store: Store, view: str) -> bool:
    return get_table_comment(store.spark, view) == _live_view_comment(store)


def get_table_comment(spark: SparkSession, name: str) -> str | None:
    """Return the comment on table or view ``name``: '' if it has none, None if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.catalog.getTable(name).description or ""


def _live_view_comment(store: Store) -> str:
    return f"Follows the commits of {store.root}"
