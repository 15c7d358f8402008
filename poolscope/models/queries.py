"""Entry points for each model and data quality check, given a session and the raw data location.

Staging models are published as views. Other models are written to ``target``, validated and read
back. ``target`` defaults to a new directory under the session's shared working directory.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolscope.models import integer_text, published, refresh, serving
from poolscope.models.catalog import MODELS, ModelTables
from poolscope.models.rules import NOT_NULL, UNIQUE
from poolscope.operators import checks
from poolscope.runtime import in_parallel, union_all
from poolscope.sources.store import open_store
from poolscope.sources.tables import open_tables


def _open_view(spark: SparkSession, source: str, name: str) -> DataFrame:
    serving.publish_staging_views(ModelTables(open_tables(spark, source)), [name])
    return spark.table(name)


def _build_table(
    spark: SparkSession, source: str, target: str | None, *names: str
) -> DataFrame:
    with open_store(spark, target, "marts").writing() as transaction:
        return refresh.build_models(open_tables(spark, source), transaction, names)[
            names[-1]
        ]


def _declare_models(
    spark: SparkSession, source: str, names: Collection[str]
) -> dict[str, DataFrame]:
    tables = ModelTables(open_tables(spark, source))
    return dict(zip(names, in_parallel(spark, lambda name: tables[name], names)))


def stg_orca_pools_raw(spark: SparkSession, source: str) -> DataFrame:
    """Return all Orca pool snapshots, flattened and typed."""
    return _open_view(spark, source, "stg_orca_pools_raw")


def stg_orca_pools_ticks_raw(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per Orca tick array and snapshot."""
    return _open_view(spark, source, "stg_orca_pools_ticks_raw")


def stg_orca_pools_position(spark: SparkSession, source: str) -> DataFrame:
    """Return all Orca position snapshots."""
    return _open_view(spark, source, "stg_orca_pools_position")


def stg_raydium_pools_raw(spark: SparkSession, source: str) -> DataFrame:
    """Return all Raydium pool snapshots, flattened and typed."""
    return _open_view(spark, source, "stg_raydium_pools_raw")


def stg_raydium_pools_ticks(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per Raydium tick array and snapshot."""
    return _open_view(spark, source, "stg_raydium_pools_ticks")


def stg_raydium_pools_positions_raw(spark: SparkSession, source: str) -> DataFrame:
    """Return all Raydium protocol position snapshots."""
    return _open_view(spark, source, "stg_raydium_pools_positions_raw")


def stg_raydium_personal_positions_raw(spark: SparkSession, source: str) -> DataFrame:
    """Return all Raydium personal position snapshots."""
    return _open_view(spark, source, "stg_raydium_personal_positions_raw")


def int_orca_pool_metadata(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the staged Orca pools from the latest snapshot."""
    return _build_table(spark, source, target, "int_orca_pool_metadata")


def int_orca_active_liquidity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the live ticks from the latest Orca snapshot, with net and gross liquidity."""
    return _build_table(spark, source, target, "int_orca_active_liquidity")


def int_raydium_pool_metadata(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the staged Raydium pools from the latest snapshot."""
    return _build_table(spark, source, target, "int_raydium_pool_metadata")


def int_raydium_active_liquidity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the live ticks from the latest Raydium snapshot, with net and gross liquidity."""
    return _build_table(spark, source, target, "int_raydium_active_liquidity")


def orca_pools_metadata(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the current state of each Orca pool."""
    return _build_table(
        spark, source, target, "int_orca_pool_metadata", "orca_pools_metadata"
    )


def orca_pools_tokens_amount(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each Orca pool's current token balances in base units."""
    return _build_table(spark, source, target, "orca_pools_tokens_amount")


def orca_pools_liquidity_distribution(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the current active liquidity at each live tick of each Orca pool."""
    return _build_table(spark, source, target, "orca_pools_liquidity_distribution")


def raydium_pools_metadata(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the current state of each Raydium pool."""
    return _build_table(
        spark, source, target, "int_raydium_pool_metadata", "raydium_pools_metadata"
    )


def raydium_pools_tokens_amount(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return each Raydium pool's current token balances in whole tokens."""
    return _build_table(spark, source, target, "raydium_pools_tokens_amount")


def raydium_pools_liquidity_distribution(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the current active liquidity at each live tick of each Raydium pool."""
    return _build_table(spark, source, target, "raydium_pools_liquidity_distribution")


def refresh_marts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild all 17 models, run their 78 checks and return each model's status and row count."""
    return refresh.refresh_marts(
        open_tables(spark, source), open_store(spark, target, "marts")
    )


def open_published_models(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Open the 17 models in a new session and list their columns, building them first if needed."""
    store = open_store(spark, target, "marts")
    if not store.versions(refresh.MODEL_REPORT):
        refresh.refresh_marts(open_tables(spark, source), store)
    tables = published.open_models(spark.newSession(), source, store.root)
    # Small enough to collect: one row per model column.
    return spark.createDataFrame(published.describe_models(tables).toArrow())


def live_staging_views(spark: SparkSession, source: str) -> DataFrame:
    """Publish the seven staging views and return their row counts per snapshot.

    Views over a stored history also reflect later loads.
    """
    published.open_staging_views(spark, source)
    return published.staged_snapshots(spark)


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Compute each model's row count without writing any tables."""
    return checks.table_row_counts(_declare_models(spark, source, MODELS))


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Return the result of each not-null check on the raw tables, staged pools and marts."""
    return checks.check_not_null(_declare_models(spark, source, NOT_NULL), NOT_NULL)


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Return the result of each uniqueness check, including any duplicate pool addresses."""
    tables = ModelTables(open_tables(spark, source))
    return union_all(
        checks.check_unique(tables[name], key).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, key in UNIQUE.items()
    )


def check_integer_text(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count valid, missing, malformed and overflowing liquidity and balance strings."""
    store = open_store(spark, target, "integer-text")
    return integer_text.check_integer_text(open_tables(spark, source), store)
