"""Select, order and compare snapshots.

``extraction_timestamp`` is a string in the raw tables and sorts chronologically. Filters use the
string directly to allow partition and row group pruning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from poolscope.functions.columns import window_by
from poolscope.venues import TIMESTAMP_COL

SNAPSHOT_TIME = f"CAST({TIMESTAMP_COL} AS TIMESTAMP_NTZ) AS {TIMESTAMP_COL}"


def snapshot_time() -> Column:
    """``extraction_timestamp`` as a timestamp without zone, with or without a fraction."""
    return F.expr(SNAPSHOT_TIME)


def history_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by snapshot time.

    Intended for keys with one row per snapshot, so that the window size depends on the length of
    the history and not on the number of pools or positions.
    """
    return window_by(keys).orderBy(TIMESTAMP_COL)


def max_snapshot_time(df: DataFrame) -> DataFrame:
    """One row with the greatest ``extraction_timestamp``; null for an empty table."""
    return df.agg(F.max(TIMESTAMP_COL).alias(TIMESTAMP_COL))


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the table-wide latest snapshot. Records missed by that run are not included."""
    return df.filter(F.col(TIMESTAMP_COL) == max_snapshot_time(df).scalar())


def latest_snapshot_where(df: DataFrame, condition: Column) -> DataFrame:
    """Return all rows of the latest snapshot in which at least one row matches ``condition``.

    The condition may be expensive, and the latest snapshot nearly always matches. That snapshot is
    scanned up to its first match, and earlier snapshots are searched only if it has none.
    """

    def get_latest_timestamp(rows: DataFrame) -> str | None:
        latest_row = rows.select(TIMESTAMP_COL).orderBy(F.desc(TIMESTAMP_COL)).first()
        return latest_row and latest_row[TIMESTAMP_COL]

    timestamp = get_latest_timestamp(df)
    if df.filter((F.col(TIMESTAMP_COL) == timestamp) & condition).isEmpty():
        timestamp = get_latest_timestamp(
            df.filter((F.col(TIMESTAMP_COL) < timestamp) & condition)
        )
    return df.filter(F.col(TIMESTAMP_COL) == timestamp)


def latest_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key, using ``max_by`` to allow partial aggregation."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, TIMESTAMP_COL).alias("newest"))
        .select(*keys, "newest.*")
    )


def adjacent_snapshots(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and snapshot, with ``previous_timestamp`` and ``next_timestamp``.

    Rows are deduplicated first, so each key's window holds only one row per snapshot.
    """
    window = history_window(keys)
    return (
        df.select(*keys, TIMESTAMP_COL)
        .distinct()
        .withColumns(
            {
                "previous_timestamp": F.lag(TIMESTAMP_COL).over(window),
                "next_timestamp": F.lead(TIMESTAMP_COL).over(window),
            }
        )
    )


def number_snapshots(df: DataFrame) -> DataFrame:
    """Return each venue's snapshots with adjacent timestamps and a chronological ``run`` number."""
    window = history_window(["venue"])
    return adjacent_snapshots(df, ["venue"]).withColumn(
        "run", F.row_number().over(window)
    )


def compare_snapshots(
    df: DataFrame, group_keys: Sequence[str], item_keys: Sequence[str], column: str
) -> DataFrame:
    """Compare each item's ``column`` between consecutive snapshots of its group.

    Returns ``{column}_before`` and ``{column}_after`` for each item that ``was_present`` or
    ``is_present``, under the later snapshot's timestamp. A group's first snapshot produces no rows,
    and duplicate rows do not affect the result.

    Each row is emitted for both its own snapshot and the next, then paired up in one aggregation by
    item. This keeps a large group from being shuffled to a single task.
    """
    snapshot_pairs = F.expr(
        f"""inline(array(
            struct(previous_timestamp AS earlier, {TIMESTAMP_COL} AS later, false AS is_earlier),
            struct({TIMESTAMP_COL} AS earlier, next_timestamp AS later, true AS is_earlier)))"""
    )
    return (
        df.join(adjacent_snapshots(df, group_keys), [*group_keys, TIMESTAMP_COL])
        .select(*group_keys, *item_keys, column, snapshot_pairs)
        .filter("earlier IS NOT NULL AND later IS NOT NULL")
        .groupBy(*group_keys, *item_keys, "earlier", "later")
        .agg(
            F.expr(f"max({column}) FILTER (WHERE is_earlier) AS {column}_before"),
            F.expr(f"max({column}) FILTER (WHERE NOT is_earlier) AS {column}_after"),
            F.expr("bool_or(is_earlier) AS was_present"),
            F.expr("bool_or(NOT is_earlier) AS is_present"),
        )
        .withColumnsRenamed({"earlier": "previous_timestamp", "later": TIMESTAMP_COL})
    )


def counter_increase(counter: str, keys: Sequence[str]) -> Column:
    """Return a cumulative counter's increase over its previous maximum, or 0 for a stale value."""
    preceding_rows = history_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    return F.greatest(F.col(counter) - F.max(counter).over(preceding_rows), F.lit(0))
