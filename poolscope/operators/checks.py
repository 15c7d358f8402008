"""Row counts, not-null checks and uniqueness checks, implemented as aggregations."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from poolscope.runtime import literal_frame, union_all


class TableProfile(NamedTuple):
    """A table's row count, null count per checked column, and count of rows that duplicate a key."""

    row_count: int
    null_rows: Sequence[int]
    extra_rows: int = 0


def profile_while_writing(
    df: DataFrame, not_null: Sequence[str], write: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, TableProfile]:
    """Call ``write`` on ``df`` and return its result with the observed row and null counts."""
    observation = Observation()
    null_exprs = {
        f"null_{i}": f"count_if(`{name}` IS NULL)" for i, name in enumerate(not_null)
    }
    metric_cols = (
        F.expr(f"{expr} AS {name}")
        for name, expr in {"n": "count(*)", **null_exprs}.items()
    )
    written = write(df.observe(observation, *metric_cols))
    metrics = observation.get
    return written, TableProfile(metrics["n"], [metrics[name] for name in null_exprs])


def profile_tables(
    tables: Mapping[str, DataFrame],
    not_null: Mapping[str, Sequence[str]],
    unique: Mapping[str, str],
) -> DataFrame:
    """Profile all tables in a single aggregation, returning one row per table.

    The columns are ``table_name``, ``row_count``, ``null_rows`` (an array that starts with one count
    per ``not_null`` column of the table) and ``extra_rows`` (rows that duplicate its ``unique`` key).
    """
    rule_indexes = range(max(1, *(len(not_null.get(name, ())) for name in tables)))

    def build_row_flags(name: str) -> DataFrame:
        null_checks = dict(
            enumerate(f"`{column}` IS NULL" for column in not_null.get(name, ()))
        )
        return tables[name].selectExpr(
            f"'{name}' AS table_name",
            f"string({unique.get(name, 'NULL')}) AS key",
            "true AS is_row",
            *(f"{null_checks.get(i, 'false')} AS null_{i}" for i in rule_indexes),
        )

    spark = next(iter(tables.values())).sparkSession
    empty_table_placeholders = literal_frame(
        spark, [{"table_name": n} for n in tables], "table_name string"
    )
    return (
        union_all([*map(build_row_flags, tables), empty_table_placeholders])
        .groupBy("table_name", "key")
        .agg(
            *(
                F.count_if(flag).alias(flag)
                for flag in ["is_row", *(f"null_{i}" for i in rule_indexes)]
            )
        )
        .groupBy("table_name")
        .agg(
            F.sum("is_row").alias("row_count"),
            F.array(*(F.sum(f"null_{i}") for i in rule_indexes)).alias("null_rows"),
            F.expr("sum(if(key IS NULL, 0, is_row - 1)) AS extra_rows"),
        )
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table."""
    return profile_tables(tables, {}, {}).select("table_name", "row_count")


def check_not_null(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``null_rows`` and ``passed`` for each column that ``rules`` lists for a table."""
    profile = profile_tables(tables, rules, {})
    rules_df = literal_frame(
        profile.sparkSession,
        [
            {"table_name": name, "column_name": column, "place": i}
            for name in tables
            for i, column in enumerate(rules[name])
        ],
        "table_name string, column_name string, place int",
    )
    return rules_df.join(profile, "table_name").selectExpr(
        "table_name",
        "column_name",
        "null_rows[place] AS null_rows",
        "null_rows[place] = 0 AS passed",
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` that occur more than once, with their ``extra_rows``."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg((F.count("*") - 1).alias("extra_rows"))
        .filter("extra_rows > 0")
    )


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Return one row listing all duplicate keys; use ``find_duplicate_keys`` if there may be very many."""
    return find_duplicate_keys(df, key).agg(
        F.sort_array(F.collect_list(key)).alias("repeated_keys"),
        F.coalesce(F.sum("extra_rows"), F.lit(0)).alias("extra_rows"),
        (F.count("*") == 0).alias("passed"),
    )
