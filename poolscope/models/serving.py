"""Publish staging models as live views and stored models as catalog tables."""

from collections.abc import Collection
from threading import Lock

from pyspark.sql import DataFrame

from poolscope.functions.sql_text import quote_identifier, quote_literal
from poolscope.models.catalog import STAGING, STORED, ModelTables
from poolscope.runtime import in_parallel
from poolscope.sources import folders
from poolscope.sources.expiry import expire
from poolscope.sources.following import (
    get_table_comment,
    create_live_view,
    is_live_view,
)
from poolscope.sources.schemas import RAW_TABLES
from poolscope.sources.store import Store
from poolscope.sources.tables import RawHistory
from poolscope.venues import TIMESTAMP_COL

_TABLE_COMMENT = "A poolscope model. Every build points it at a new folder."
# Serializes publishing, because concurrent builds publish the same views.
_publish_lock = Lock()


def publish_staging_views(
    tables: ModelTables, names: Collection[str] = STAGING
) -> None:
    """Register staging models as views in the session without materializing them.

    Views over a ``RawHistory`` are live: each query sees all loads completed so far by any
    application, and publishing accesses no directories. Views over plain tables see the current files.
    """

    def publish_live_view(name: str) -> None:
        table = RAW_TABLES[STAGING[name].inputs[0]]
        create_live_view(
            tables.raw,
            name,
            table.name,
            table.schema,
            TIMESTAMP_COL,
            STAGING[name].view,
        )

    if isinstance(tables.raw, RawHistory):
        with _publish_lock:
            in_parallel(tables.raw.spark, publish_live_view, names)
    else:
        for name in names:
            tables[name].createOrReplaceTempView(name)


def register_tables(store: Store, names: Collection[str] = STORED) -> None:
    """Point the named catalog tables at the latest model versions committed to ``store``.

    Tables are registered in ``spark.poolscope.database`` (default: the current database). They are
    external, so dropping one deletes no files. A model never built in ``store`` gets no table.
    Raises ``ValueError`` if a name is taken by a table that this function did not create.
    """
    spark = store.spark
    committed_tables = store.last_commit().tables
    database = spark.conf.get(
        "spark.poolscope.database", spark.catalog.currentDatabase()
    )

    def register_table(name: str) -> None:
        table = f"{quote_identifier(database)}.{name}"
        comment = get_table_comment(spark, table)
        if comment not in (None, _TABLE_COMMENT):
            raise ValueError(f"{table} is taken; name another spark.poolscope.database")
        if not is_live_view(store, name):
            spark.catalog.dropTempView(name)
        if name not in committed_tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
            return
        path = folders.qualify_path(spark, store.path(name, committed_tables[name][-1]))
        if comment:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_literal(path)}")
        else:
            spark.catalog.createTable(
                table, path, "parquet", description=_TABLE_COMMENT
            )

    in_parallel(spark, register_table, [name for name in names if name in STORED])


def expire_model_versions(store: Store) -> DataFrame:
    """Expire superseded versions of the stored models, retaining reports from earlier builds."""
    return expire(store, STORED)
