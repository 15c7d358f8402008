"""SCD Type 2 position history: one row per interval of runs in which a position was unchanged.

An incremental merge needs only the stored versions and the list of runs. Merges are idempotent and
independent of snapshot order and batching. Ended versions are stored separately, partitioned by the
run that ended them, so a chronological merge reads only the open versions.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolscope.functions.columns import window_by
from poolscope.models import unified
from poolscope.models.unified import POSITION_KEY
from poolscope.operators.snapshots import history_window
from poolscope.runtime import materialize, union_all
from poolscope.sources.schemas import POSITION_TABLES
from poolscope.sources.store import Store
from poolscope.sources.tables import TableSource
from poolscope.venues import TIMESTAMP_COL

OPEN = "open_position_versions"
ENDED = "ended_position_versions"
RUNS = "position_runs"

_STATE = ["pool", "tick_lower", "tick_upper", "liquidity"]
_VERSIONS_DDL = """venue string, position_id string, valid_from timestamp_ntz,
    valid_to timestamp_ntz, pool string, tick_lower int, tick_upper int, liquidity decimal(38,0),
    last_seen timestamp_ntz"""


def position_versions(store: Store) -> DataFrame:
    """Return the stored versions. ``valid_to`` is the first run without the version, or null."""
    return _load_versions(store).drop("last_seen")


def merge_position_snapshots(raw: TableSource, store: Store) -> DataFrame:
    """Merge position snapshots from ``raw``, including late arrivals, and return the full table."""
    observations = unified.positions(raw, *_STATE[1:]).selectExpr(
        *POSITION_KEY,
        *_STATE,
        f"{TIMESTAMP_COL} AS valid_from",
        f"{TIMESTAMP_COL} AS last_seen",
    )
    with store.writing() as writer:
        runs = writer.write(RUNS, _merge_runs(raw, store))
        batch_start = runs.filter("is_merged_now").agg(F.min(TIMESTAMP_COL)).scalar()
        # Versions that ended before the earliest snapshot in this batch cannot change.
        affected_runs = runs.filter(
            ~F.col("is_new") & (F.col(TIMESTAMP_COL) >= batch_start)
        )
        affected_partitions = affected_runs.agg(
            F.collect_set(F.col(TIMESTAMP_COL).cast("string"))
        ).first()[0]
        intervals = _split_at_new_runs(
            _load_versions(store, affected_partitions), runs
        ).unionByName(observations)
        merged = materialize(_merge_adjacent_versions(intervals, runs), "versions")
        ended_versions = merged.filter("valid_to IS NOT NULL").hint(
            "rebalance", "valid_to"
        )
        writer.write(OPEN, merged.filter("valid_to IS NULL"))
        writer.replace_partitions(ENDED, affected_partitions)
        writer.add_partitions(ENDED, ended_versions, "valid_to")
    return position_versions(store)


def _load_versions(
    store: Store, ended_partitions: Iterable[str] | None = None
) -> DataFrame:
    schema = StructType.fromDDL(_VERSIONS_DDL)
    return store.current(OPEN, schema).union(
        store.partitions(ENDED, schema, ended_partitions)
    )


def _merge_runs(raw: TableSource, store: Store) -> DataFrame:
    """Merge stored and incoming runs, adding the next run and a running count of new runs."""
    incoming = unified.distinct_snapshots(raw, POSITION_TABLES)
    stored = store.current(RUNS, incoming.schema)
    venue_window = history_window(["venue"])
    return (
        union_all(
            [
                stored.selectExpr("*", "false AS now"),
                incoming.selectExpr("*", "true AS now"),
            ]
        )
        .groupBy("venue", TIMESTAMP_COL)
        .agg(F.bool_and("now").alias("is_new"), F.bool_or("now").alias("is_merged_now"))
        .withColumns(
            {
                "next_run": F.lead(TIMESTAMP_COL).over(venue_window),
                "new_so_far": F.count_if("is_new").over(venue_window),
            }
        )
    )


def _split_at_new_runs(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Split versions that span a late-arriving run, since their state at that run is unknown."""
    run_segments = (
        runs.filter("NOT is_new")
        .groupBy("venue", "new_so_far")
        .agg(
            F.min(TIMESTAMP_COL).alias("first_run"),
            F.max(TIMESTAMP_COL).alias("last_run"),
        )
    )
    for bound in ("valid_from", "last_seen"):
        segment_ids = runs.selectExpr(
            "venue", f"{TIMESTAMP_COL} AS {bound}", f"new_so_far AS at_{bound}"
        )
        versions = versions.join(segment_ids, ["venue", bound])
    return (
        versions.withColumn(
            "new_so_far", F.explode(F.sequence("at_valid_from", "at_last_seen"))
        )
        .join(run_segments, ["venue", "new_so_far"])
        .selectExpr(
            *POSITION_KEY,
            *_STATE,
            "greatest(valid_from, first_run) AS valid_from",
            "least(last_seen, last_run) AS last_seen",
        )
    )


def _merge_adjacent_versions(intervals: DataFrame, runs: DataFrame) -> DataFrame:
    """Merge same-state intervals that overlap or cover consecutive runs into a single version."""
    end_times = runs.selectExpr(
        "venue", f"{TIMESTAMP_COL} AS last_seen", "next_run AS valid_to"
    )
    state_window = window_by([*POSITION_KEY, *_STATE]).orderBy("valid_from")
    max_previous_end = F.max(F.coalesce("valid_to", "last_seen")).over(
        state_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.join(end_times, ["venue", "last_seen"])
        .withColumn("follows_gap", F.col("valid_from") > max_previous_end)
        .withColumn("version_no", F.count_if("follows_gap").over(state_window))
        .groupBy(*POSITION_KEY, *_STATE, "version_no")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "last_seen").alias("valid_to"),
            F.max("last_seen").alias("last_seen"),
        )
        .drop("version_no")
    )
