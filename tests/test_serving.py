"""Catalog tables that track the latest load or build, and expiry of superseded versions."""

import json
import shutil

import duckdb
import pytest

from poolscope.models import published, serving
from poolscope.models.catalog import STORED
from poolscope.models.refresh import build_models, refresh_marts
from poolscope.sources import folders
from poolscope.sources.expiry import count_stored_versions
from poolscope.sources.store import Store
from tests.support.compare import collect_sorted_tuples
from tests.support.records import T1, InMemoryRawTables, orca_pool, orca_position

POSITIONS = "orca_positions_raw"
MART = "orca_pools_tokens_amount"


def make_single_pool_tables(spark, pool_address: str) -> InMemoryRawTables:
    return InMemoryRawTables(spark, orca_pools_raw=[orca_pool(pool_address, T1)])


def get_served_pool(session) -> str:
    (row,) = session.sql(f"SELECT pool_address FROM {MART}").collect()
    return row[0]


def count_discovered_files(spark) -> int:
    """Return the cumulative number of files Spark has discovered."""
    metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def test_readers_see_latest_committed_build(spark, tmp_path):
    store = Store(spark, tmp_path / "my marts")
    other_session = spark.newSession()
    refresh_marts(make_single_pool_tables(spark, "first"), store, [MART])
    published.open_stored_models(other_session, store.root)
    assert spark.catalog.getTable(MART).tableType == "EXTERNAL"
    build_models(make_single_pool_tables(spark, "unfinished"), store.begin(), [MART])
    assert get_served_pool(spark) == get_served_pool(other_session) == "first"
    refresh_marts(make_single_pool_tables(spark, "second"), store, [MART])
    assert get_served_pool(spark) == get_served_pool(other_session) == "second"

    # The latest version must also be readable without Spark or this package.
    commit_marker = json.loads(
        max(tmp_path.glob("my marts/_commits/[0-9]*")).read_text()
    )
    parquet_glob = (
        f"{store.root}/{MART}/version={commit_marker['tables'][MART][0]}/*.parquet"
    )
    assert duckdb.sql(f"SELECT pool_address FROM '{parquet_glob}'").fetchall() == [
        ("second",)
    ]


def test_expiry_retains_current_versions_and_in_progress_builds(spark, tmp_path):
    store = Store(spark, tmp_path)
    refresh_marts(
        make_single_pool_tables(spark, "old"), store, [MART, "int_orca_pool_metadata"]
    )
    build_models(make_single_pool_tables(spark, "abandoned"), store.begin(), [MART])
    refresh_marts(make_single_pool_tables(spark, "current"), store, [MART])
    build_models(
        make_single_pool_tables(spark, "in progress"), open_txn := store.begin(), [MART]
    )
    assert count_stored_versions(store, MART) == 4

    expected_removed = [(MART, store.path(MART, version), True) for version in (1, 2)]
    assert (
        collect_sorted_tuples(serving.expire_model_versions(store)) == expected_removed
    )
    assert (
        serving.expire_model_versions(store).isEmpty()
        and get_served_pool(spark) == "current"
    )
    assert collect_sorted_tuples(
        spark.table("int_orca_pool_metadata"), "pool_address"
    ) == [("old",)]
    open_txn.commit()
    assert collect_sorted_tuples(store.current(MART), "pool_address") == [
        ("in progress",)
    ]


def test_expiry_reports_but_retains_versions_from_earlier_application(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path)
    refresh_marts(make_single_pool_tables(spark, "old"), store, [MART])
    monkeypatch.setattr(folders, "_own_folders", set())
    refresh_marts(make_single_pool_tables(spark, "current"), store, [MART])
    assert collect_sorted_tuples(serving.expire_model_versions(store)) == [
        (MART, store.path(MART, 1), False)
    ]
    assert count_stored_versions(store, MART) == 2


def test_register_tables_drops_other_targets_models_and_rejects_name_conflicts(
    spark, tmp_path, settings
):
    spark.sql(f"CREATE DATABASE served LOCATION '{tmp_path}/database'")
    settings({"spark.poolscope.database": "served"})
    store = Store(spark, tmp_path / "marts")
    refresh_marts(make_single_pool_tables(spark, "p"), store, [MART])
    assert spark.table(f"served.{MART}").count() == 1
    serving.register_tables(Store(spark, tmp_path / "other"))
    assert not any(spark.catalog.tableExists(f"served.{name}") for name in STORED)
    assert store.current(MART).count() == 1

    spark.range(3).write.saveAsTable(f"served.{MART}")
    with pytest.raises(ValueError, match="is taken"):
        serving.register_tables(store)
    assert spark.table(f"served.{MART}").count() == 3
