"""Spark session settings, shared working folders and utilities common to all jobs."""

import json
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from itertools import batched

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolscope.sources import folders
from poolscope.venues import VENUES

MANY_FILES_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    # A load reads thousands of paths, and Spark would otherwise start one listing task per path.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}
# Once a task has this many partition writers open, it falls back to sorting the remaining rows.
FEW_PARTITIONS_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "12"}
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Exact sums must fail on overflow instead of returning null.
    "spark.sql.ansi.enabled": "true",
    # One pool can hold a large share of all positions, so always split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tick rows can reach 1 MB and compress about 80:1, so use small batches and input splits.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.files.maxPartitionBytes": "32m",
    **MANY_FILES_SETTINGS,
    # A refresh runs many small plans: cache their generated code and keep explain output short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression slows down wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12
MAX_BROADCAST_ROWS = 500_000

_scoped_work_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("poolscope")
    if master:
        builder = builder.master(master)
    if (master or "").startswith("local") and sys.platform == "linux":
        # Without its native library, Hadoop spawns a process for each local file it creates.
        vfork_option = "-Djdk.lang.Process.launchMechanism=vfork"
        builder = builder.config("spark.driver.defaultJavaOptions", vfork_option)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="poolscope-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def read_many_files(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a table or stream with ``read``, packing many small files per task in any session.

    This cannot be set through reader options, so ``read`` receives a configured clone of ``spark``.
    """
    return _move_to_session(read(_clone_session(spark, MANY_FILES_SETTINGS)), spark)


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers for ``df``, so writing a few partitions needs no sort.

    By default each task first sorts its rows by partition, and account data takes over ten times
    its on-disk size in memory. There is no writer option for this, so a cloned session is used.
    """
    return _move_to_session(
        df, _clone_session(df.sparkSession, FEW_PARTITIONS_SETTINGS)
    )


def _clone_session(spark: SparkSession, defaults: dict[str, str]) -> SparkSession:
    """Create a session with the settings of ``spark``, using ``defaults`` for unset keys."""
    cloned_session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - cloned_session.conf.getAll.items():
        # Spark rejects changes to application-level settings, which the clone inherits anyway.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    return cloned_session


def _move_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the ``_SUCCESS`` marker, for tables whose readers ignore it."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    The result survives executor loss, has no lineage, and gives Spark size statistics for choosing
    join strategies. It is kept until the application or enclosing ``working_tables`` block exits.
    """
    return materialize_all([df], purpose, partition_by)


def materialize_all(
    batches: Iterable[DataFrame], purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame | None:
    """Materialize ``batches`` as a single table, releasing each batch once it is written."""
    path = None
    for batch_df in batches:
        spark = batch_df.sparkSession
        schema = batch_df.schema
        path = path or new_work_folder(spark, purpose)
        writer = writer_without_success_marker(
            with_concurrent_writers(batch_df) if partition_by else batch_df
        )
        writer.partitionBy(*partition_by).parquet(path, mode="append")
    if path is None:
        return None
    if (scoped_paths := _scoped_work_folders.get()) is None:
        folders.delete_on_exit(spark, path)
    else:
        scoped_paths.append(path)
    return spark.read.schema(schema).parquet(path)


def in_few_files(df: DataFrame) -> DataFrame:
    """Coalesce a narrow DataFrame to at most two partitions per core before writing.

    Shuffle partitions are sized for a job's widest data. For a narrow table, the overhead of one
    file per partition can far exceed the cost of the rows themselves.
    """
    return df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, since a streaming job never terminates."""
    scoped_paths: list[str] = []
    reset_token = _scoped_work_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_work_folders.reset(reset_token)
        for path in scoped_paths:
            folders.discard(spark, path)


def ship_with_udfs(module_name: str) -> None:
    """Pickle a module by value with its UDFs, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is within ``MAX_BROADCAST_ROWS``."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def in_parallel[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, preserving order and propagating errors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as thread_pool:
        futures = [
            thread_pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_steps_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently using ``in_parallel``."""
    return in_parallel(spark, lambda step: step(), steps)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name, filling missing columns with null."""
    # Each union re-analyzes its whole subplan, so build a balanced tree rather than a chain.
    frames = list(frames)
    while len(frames) > 1:
        pairs = batched(frames, 2)
        frames = [
            first.unionByName(*rest, allowMissingColumns=True) if rest else first
            for first, *rest in pairs
        ]
    return frames[0]


def union_by_venue(build_df: Callable[[str], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for both venues, adding a leading ``venue`` column."""
    return union_all(
        build_df(venue).selectExpr(f"'{venue}' AS venue", "*") for venue in VENUES
    )


def literal_frame(spark: SparkSession, rows: Sequence[Mapping], ddl: str) -> DataFrame:
    """Build a single-partition DataFrame from a few report rows, with no Python worker needed."""
    parsed = F.from_json(F.lit(json.dumps(rows, default=str)), f"array<struct<{ddl}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
    )
