"""Raw history retention: keep recent snapshots plus one per day, without affecting the marts."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.models.summaries import read_profiles
from poolscope.operators.joins import join_summary
from poolscope.plans.load import add_raw_rows, commit_raw_rows, stored_rows
from poolscope.runtime import materialize, union_all
from poolscope.sources.expiry import expire
from poolscope.sources.schemas import ORCA_POOLS, RAW_TABLES
from poolscope.sources.tables import RawHistory
from poolscope.venues import TIMESTAMP_COL


class RetentionResult(NamedTuple):
    """``snapshots`` lists each raw table's snapshots with their ``status``, ``rows_before`` and
    ``rows_after``. ``folders`` lists the superseded folders reported by ``expiry.expire``.
    """

    snapshots: DataFrame
    folders: DataFrame


def apply_retention(history: RawHistory, horizon: timedelta) -> RetentionResult:
    """Delete the rows of expired snapshots from ``history`` and expire their folders.

    Each Orca pool's rows in its latest snapshot are retained because they provide its tick spacing.
    Rows are deleted in a single commit before any files are removed, so an interrupted run leaves
    all retained rows readable and a rerun completes the cleanup. The ledger is preserved so that
    expired files are not reloaded.
    """
    if horizon < timedelta(0):
        raise ValueError("the horizon must not be negative")
    if not history.next_number():
        raise FileNotFoundError(f"there is no raw history under {history.root}")
    version = history.begin()
    statuses = materialize(
        snapshot_statuses(read_profiles(history), horizon), "statuses"
    )
    expired = statuses.filter("status = 'expired'")
    retained_rows = materialize(_spacing_rows_to_retain(history, expired), "spared")
    retained_counts = retained_rows.groupBy(
        F.lit(ORCA_POOLS.name).alias("raw_table"), TIMESTAMP_COL
    ).count()
    to_replace = expired.join(
        retained_counts, ["raw_table", TIMESTAMP_COL], "left"
    ).filter("NOT count <=> rows_before")
    for table_name, timestamps in (
        to_replace.groupBy("raw_table").agg(F.collect_set(TIMESTAMP_COL)).collect()
    ):
        version.replace_partitions(table_name, timestamps)
    if timestamps := version.replaced(ORCA_POOLS.name):
        add_raw_rows(
            version,
            ORCA_POOLS.name,
            retained_rows.filter(F.col(TIMESTAMP_COL).isin(timestamps)),
        )
    commit_raw_rows(version)

    folders = expire(history, RAW_TABLES)
    counts = union_all(
        [statuses, stored_rows(history).groupBy("raw_table", TIMESTAMP_COL).count()]
    )
    snapshots = counts.groupBy(
        "raw_table", F.col(TIMESTAMP_COL).try_cast("timestamp_ntz").alias(TIMESTAMP_COL)
    ).agg(
        F.max("status").alias("status"),
        F.sum("rows_before").alias("rows_before"),
        F.expr("coalesce(sum(count), 0) AS rows_after"),
    )
    return RetentionResult(snapshots, folders)


def snapshot_statuses(profiles: DataFrame, horizon: timedelta) -> DataFrame:
    """Assign each raw table's snapshots the first matching ``status``, using only their profiles:

    - 'recent': within ``horizon`` of the table's latest snapshot, regardless of wall-clock time;
    - 'daily': the table's last snapshot of a calendar day;
    - 'needed': the table's latest snapshot with staged rows (for ticks, with a tick array);
    - 'expired'.

    Rows without a parseable timestamp are marked 'undated' and retained.
    """
    table_window = "OVER (PARTITION BY raw_table)"
    age_expr = f"CAST(max(time) {table_window} - time AS DECIMAL(20, 6))"
    status_expr = f"""CASE
        WHEN time IS NULL THEN 'undated'
        WHEN {age_expr} <= {horizon.total_seconds():f} THEN 'recent'
        WHEN time = max(time) OVER (PARTITION BY raw_table, date(time)) THEN 'daily'
        WHEN time = max(if(staged_rows > 0, time, NULL)) {table_window} THEN 'needed'
        ELSE 'expired' END"""
    with_time = profiles.withColumn(
        "time", F.col(TIMESTAMP_COL).try_cast("timestamp_ntz")
    )
    return with_time.selectExpr(
        "raw_table",
        TIMESTAMP_COL,
        f"{status_expr} AS status",
        "row_count AS rows_before",
    )


def _spacing_rows_to_retain(history: RawHistory, expired: DataFrame) -> DataFrame:
    """Return the rows of each Orca pool's latest snapshot, if that snapshot is in ``expired``."""
    pool_rows = history.with_lineage(ORCA_POOLS.name)
    keyed_rows = pool_rows.withColumn("pool", F.col(ORCA_POOLS.pool_path))
    latest_per_pool = keyed_rows.groupBy("pool").agg(
        F.max(TIMESTAMP_COL).alias(TIMESTAMP_COL)
    )
    keys_to_retain = latest_per_pool.join(
        expired.filter(F.col("raw_table") == ORCA_POOLS.name),
        TIMESTAMP_COL,
        "left_semi",
    )
    return join_summary(
        keyed_rows, keys_to_retain, ["pool", TIMESTAMP_COL], "left_semi"
    ).select(pool_rows.columns)
