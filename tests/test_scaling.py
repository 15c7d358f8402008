"""Tests for physical plan and storage properties that affect scalability on a cluster."""

import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from poolscope import runtime
from poolscope.analytics import markets, positions
from poolscope.functions.numbers import WIDE_DECIMAL
from poolscope.models import unified
from poolscope.models.catalog import ModelTables
from poolscope.models.refresh import build_models
from poolscope.operators.accounts import decode_accounts
from poolscope.operators.joins import join_summary
from poolscope.operators.running import cumulative_liquidity, running_sums
from poolscope.operators.ticks import tick_array_count
from poolscope.plans.maintenance import compact_history
from poolscope.sources import folders
from poolscope.sources.expiry import superseded_paths
from poolscope.sources.layouts import ORCA_POOL
from poolscope.sources.logs import LogTable
from poolscope.sources.schemas import RAW_TABLES
from poolscope.sources.store import Store
from poolscope.sources.tables import RawHistory, ParquetTableSource
from poolscope.venues import ORCA, TIMESTAMP_COL
from tests.support.compare import collect_sorted_tuples
from tests.support.records import (
    T1,
    InMemoryRawTables,
    orca_pool,
    orca_slot,
    orca_ticks,
)

# Disable auto-broadcast and lower AQE thresholds so a few thousand rows on one key count as skew.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def history(spark, rough_dir, tmp_path_factory) -> RawHistory:
    raw_history = RawHistory(spark, tmp_path_factory.mktemp("history"))
    compact_history(ParquetTableSource(spark, rough_dir), raw_history)
    return raw_history


def test_marts_prune_partitions_and_columns(history, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    models = ModelTables(history)
    for name in (
        "orca_pools_tokens_amount",
        "raydium_pools_metadata",
        "int_orca_active_liquidity",
    ):
        assert re.search(
            r"PartitionFilters: \[[^\]]*extraction_timestamp#\d+ = ",
            get_executed_plan(models[name]),
        )
    assert "sqrt_price" not in get_executed_plan(models["orca_pools_tokens_amount"])


def test_snapshot_filter_prunes_history_partitions(history, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    df = history["orca_positions_raw"]
    snapshot_df = df.filter(df[TIMESTAMP_COL] == df.first()[TIMESTAMP_COL])
    assert snapshot_df.collect()
    assert re.search(
        r"PartitionFilters: .*extraction_timestamp#\d+ = .*Pushed",
        get_executed_plan(snapshot_df),
    )
    scan = snapshot_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1 < len(df.inputFiles())


def test_tick_array_count_prunes_slot_fields(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    rows = [
        orca_ticks("p", T1, (None, None), (8, [orca_slot()])),
        orca_ticks("q", T1),
        {},
    ]
    typed_df = runtime.literal_frame(spark, rows, RAW_TABLES["orca_ticks_raw"].ddl)
    materialized_df = runtime.materialize(typed_df, "ticks")
    counts_df = materialized_df.select(tick_array_count(materialized_df, ORCA))
    assert [count for (count,) in counts_df.collect()] == [2, 0, 0]
    assert "liquidity_net" not in get_executed_plan(counts_df)


def test_materialize_writes_partitions_without_sorting(spark):
    df = spark.range(0, 100, numPartitions=1).selectExpr(
        "id", "id % 3 AS few", "id % 20 AS many"
    )
    for column in ("few", "many"):
        materialized_df = runtime.materialize(df, f"by-{column}", partition_by=[column])
        assert materialized_df.sparkSession is spark
        assert sorted(materialized_df.select(df.columns).collect()) == df.collect()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(20)
    )
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    write_plans = [plan for plan in plans if "WriteFiles" in plan and "by-few" in plan]
    assert write_plans and not any("Sort" in plan for plan in write_plans)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_json_is_parsed_once_per_row(spark, rough_dir):
    raw = ParquetTableSource(spark, rough_dir)
    states_df = unified.pool_states(raw, "liquidity", "sqrt_price").filter(
        "liquidity > 0 AND sqrt_price > 0"
    )
    assert get_executed_plan(states_df).count("from_json") == 2
    assert get_executed_plan(unified.live_ticks(raw)).count("from_json") == 3


def test_liquidity_curve_does_not_rescan_raw_ticks(spark, sample_dir):
    curve_df = ModelTables(ParquetTableSource(spark, sample_dir))[
        "raydium_pools_liquidity_distribution"
    ]
    assert curve_df.inputFiles() and not any(
        "ticks_raw" in path for path in curve_df.inputFiles()
    )


def test_latest_commit_is_found_without_directory_listing(spark, tmp_path, monkeypatch):
    with Store(spark, tmp_path).writing() as version:
        version.write("numbers", spark.range(2))
    commit_record = (tmp_path / "_commits/00000000").read_text()
    for number in range(1, 1000):
        (tmp_path / f"_commits/{number:08d}").write_text(commit_record)
    exists_calls, original_exists = [], folders.exists
    monkeypatch.setattr(folders, "child_names", None)
    monkeypatch.setattr(
        folders,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    store = Store(spark, tmp_path)
    assert store.current("numbers").count() == 2 and store.next_number() == 1000
    assert len(exists_calls) < 25


def test_change_log_is_compacted_at_version_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("poolscope.sources.logs.MAX_VERSIONS", 3)
    store = Store(spark, tmp_path)
    log = LogTable("log", "key int, value int", ("key",))
    version_counts = []
    for number in range(11):
        with store.writing() as version:
            log.add(
                version, spark.sql(f"SELECT {number % 4} AS key, {number} AS value")
            )
        version_counts.append(len(store.versions("log")))
    assert version_counts == [1, 2, 3, 1, 2, 3, 1, 2, 3, 1, 2]
    assert collect_sorted_tuples(log.read(store)) == [(0, 8), (1, 9), (2, 10), (3, 7)]
    assert len(superseded_paths(store, "log")) == 9


def test_account_keys_are_decoded_in_single_arrow_udf_pass(spark, rough_dir):
    decoded_df = decode_accounts(
        ParquetTableSource(spark, rough_dir)["accounts"], ORCA_POOL
    )
    assert get_executed_plan(decoded_df).count("ArrowEvalPython") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, rough_dir):
    for report in (positions.liquidity_concentration, markets.cross_venue_price_spread):
        assert re.search(
            "WindowGroupLimit .* Partial",
            get_executed_plan(report(ParquetTableSource(spark, rough_dir))),
        )


@pytest.mark.parametrize(
    "report",
    [
        positions.position_token_amounts,
        positions.position_time_in_range,
        positions.position_change_events,
        positions.position_divergence_loss,
    ],
)
def test_pool_join_splits_skewed_partition(spark, settings, report):
    settings(LARGE_DATA_CONF)
    pool_source = InMemoryRawTables(
        spark, orca_pools_raw=[orca_pool(str(i), T1) for i in range(40)]
    )
    skewed_df = spark.range(30_000).selectExpr(
        "md5(string(id)) AS pubkey",
        "string(if(id % 3 = 0, 0, id % 40)) AS whirlpool",
        "'5' AS liquidity",
        "-8 AS tick_lower_index",
        "8 AS tick_upper_index",
        f"if(id < 100, '2025-01-01 00:00:00', '{T1}') AS extraction_timestamp",
    )
    raw = ModelTables(pool_source)
    raw["orca_positions_raw"] = skewed_df
    result_df = report(raw)
    assert len(result_df.collect()) >= 29_900
    assert "skew=true" in get_executed_plan(result_df)


def test_join_to_aggregate_splits_skewed_partition(spark, settings):
    settings(LARGE_DATA_CONF)
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS key", "md5(string(id)) AS id"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_cumulative_liquidity_distributes_skewed_pool_across_tasks(spark, settings):
    settings(LARGE_DATA_CONF)
    ticks_df = spark.range(40_000).selectExpr(
        "'' AS pool",
        "id % 200 * 60 AS tick_index",
        "CAST(1 AS DECIMAL(38,0)) AS liquidity_net",
    )
    curve_df = cumulative_liquidity(ticks_df, "pool").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = collect_sorted_tuples(curve_df, "tick_index", "active_liquidity", "task")
    assert [total for _, total, _ in rows] == list(range(1, 40_001))
    assert max(Counter(task for _, _, task in rows).values()) < 10_000


def test_window_partitions_stay_small_for_pool_with_many_distinct_ticks(
    spark, settings
):
    settings(LARGE_DATA_CONF)
    ticks_df = spark.range(13_000).selectExpr(
        "'p' AS pool",
        "id * 64 AS tick_index",
        "CAST(1 AS DECIMAL(38,0)) AS liquidity_net",
    )
    curve_df = cumulative_liquidity(ticks_df, "pool")
    assert curve_df.filter("active_liquidity = tick_index / 64 + 1").count() == 13_000
    # The only window that spans the whole pool processes one row per block.
    block_sizes = dict(
        collect_sorted_tuples(
            spark.read.parquet(*curve_df.inputFiles()).groupBy("block").count()
        )
    )
    assert len(block_sizes) < 40 and max(block_sizes.values()) == 512


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_running_sum_fails_only_when_result_overflows(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})

    def compute_sums(*net_values: int) -> list[list[int]]:
        rows = [
            ("p", tick, Decimal(net))
            for tick, net in zip((0, 2**14, 2**14 + 1), net_values)
        ]
        ticks_df = spark.createDataFrame(
            rows, f"pool string, tick_index long, liquidity_net {WIDE_DECIMAL}"
        )
        running_sums_df = running_sums(
            ticks_df, ["pool"], {"active_liquidity": "liquidity_net"}
        )
        curves = (running_sums_df, cumulative_liquidity(ticks_df, "pool"))
        return [
            [row[-1] for row in collect_sorted_tuples(curve_df)] for curve_df in curves
        ]

    large, max_decimal = 9 * 10**37, 10**38 - 1
    assert compute_sums(-large, large, large) == [[-large, 0, large]] * 2
    assert compute_sums(-1, large, 10**37) == [[-1, large - 1, max_decimal]] * 2
    with pytest.raises(PySparkException):
        compute_sums(-max_decimal, -1)


def test_only_tables_within_row_limit_are_broadcast(spark, settings, monkeypatch):
    settings(LARGE_DATA_CONF)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 5)
    plans = [
        get_executed_plan(
            spark.range(9).join(runtime.broadcast_if_small(spark.range(n)), "id")
        )
        for n in (5, 6)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    materialized_df = runtime.materialize(spark.range(3), "numbers")
    monkeypatch.undo()
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert collect_sorted_tuples(materialized_df) == [(0,), (1,), (2,)]


def test_scope_cleans_up_only_its_own_working_tables(spark):
    outer_df = runtime.materialize(spark.range(3), "kept")
    with runtime.working_tables(spark):
        scoped_files = runtime.materialize(spark.range(3), "passing").inputFiles()
    assert scoped_files and not any(
        folders.exists(spark, path) for path in scoped_files
    )
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_work_folder(spark, "anything")


def test_concurrent_write_conflict_rejects_later_commit(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(
        RuntimeError, match="another job"
    ), store.writing() as slow_writer:
        slow_writer.write("numbers", spark.range(1))
        with store.writing() as fast_writer:
            fast_writer.write("numbers", spark.range(2))
    assert store.current("numbers").count() == 2
