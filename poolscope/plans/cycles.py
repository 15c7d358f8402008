"""End-to-end hourly pipelines, starting from account dumps or landed files.

Each pipeline keeps ``landing``, ``history`` and ``marts`` under its target path. Every step is
idempotent, so an interrupted pipeline can simply be rerun. A run writes all ten tables and the
results of all 78 checks. A failed check is reported, and with ``stop_on_failure`` it also blocks
its downstream tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.models.refresh import build_models
from poolscope.models.serving import register_tables
from poolscope.plans.load import load_landed, load_runs
from poolscope.plans.snapshot import run_snapshot
from poolscope.runtime import in_parallel, union_all
from poolscope.sources.landing import Landing
from poolscope.sources.store import Store
from poolscope.sources.tables import RawHistory, TableSource
from poolscope.sources.uploads import Uploads
from poolscope.venues import (
    DEFAULT_PROGRAMS,
    ORCA,
    RAYDIUM,
    TIMESTAMP_COL,
    VENUES,
    Programs,
)

_MINT_COLUMNS = {
    ORCA: ("token_mint_a", "token_mint_b"),
    RAYDIUM: ("token_mint_0", "token_mint_1"),
}


def accounts_to_marts(
    spark: SparkSession,
    dumps: TableSource,
    token: str,
    target: str,
    programs: Programs = DEFAULT_PROGRAMS,
    stop_on_failure: bool = False,
) -> TableSource:
    """Snapshot both venues' new or appended dumps, load them, and rebuild the models."""
    landing = Landing(spark, f"{target}/landing")
    history = RawHistory(spark, f"{target}/history")

    def snapshot_venue(venue: str) -> None:
        run_snapshot(dumps, venue, token, landing, programs, only_changed=True)

    in_parallel(spark, snapshot_venue, VENUES)
    load_runs(landing, history)
    return _publish_marts(history, target, stop_on_failure)


def files_to_marts(
    spark: SparkSession, uploads: Uploads, target: str, stop_on_failure: bool = False
) -> TableSource:
    """Load new uploads and completed runs, quarantine invalid files, and rebuild the models."""
    history = RawHistory(spark, f"{target}/history")
    load_landed(uploads, history)
    return _publish_marts(history, target, stop_on_failure)


def depth_curves(marts: TableSource) -> DataFrame:
    """Union both venues' liquidity distributions into one table."""
    return union_all(
        marts[f"{venue}_pools_liquidity_distribution"]
        .select(F.lit(venue), "*")
        .toDF("venue", "pool", "tick_index", "active_liquidity")
        for venue in VENUES
    )


def pool_overview(marts: TableSource) -> DataFrame:
    """Return each current pool's state with its live tick count and peak active liquidity."""
    pools = union_all(
        marts[f"{venue}_pools_metadata"]
        .select(F.lit(venue), "pool_address", TIMESTAMP_COL, *mints, "liquidity")
        .toDF("venue", "pool", TIMESTAMP_COL, "mint_a", "mint_b", "liquidity")
        for venue, mints in _MINT_COLUMNS.items()
    )
    curve_stats = (
        depth_curves(marts)
        .groupBy("venue", "pool")
        .agg(
            F.count("*").alias("live_ticks"),
            F.max("active_liquidity").alias("peak_liquidity"),
        )
    )
    return (
        pools.distinct()
        .join(curve_stats, ["venue", "pool"], "left")
        .fillna(0, ["live_ticks"])
    )


def _publish_marts(
    history: RawHistory, target: str, stop_on_failure: bool
) -> TableSource:
    with Store(history.spark, f"{target}/marts").writing() as version:
        marts = build_models(
            history, version, stop_on_failure=stop_on_failure, views=False
        )
    register_tables(version.store)
    return marts
