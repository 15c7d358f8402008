"""Read input tables by name from a directory of Parquet tables or a raw history store."""

from collections.abc import Iterable
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from poolscope.runtime import in_parallel
from poolscope.sources import folders
from poolscope.sources.logs import LogTable
from poolscope.sources.schemas import FEED_TABLE_SCHEMAS, RAW_TABLES
from poolscope.sources.store import COMMITS_DIR, Store, Transaction, partition_path
from poolscope.venues import TIMESTAMP_COL

ARRIVALS_TABLE = "snapshot_arrivals"
ARRIVAL_LOG = LogTable(
    ARRIVALS_TABLE, f"{FEED_TABLE_SCHEMAS[ARRIVALS_TABLE]}, token string"
)
# Lineage column stored on every raw history row: the ``object_key`` of its source file.
SOURCE_KEY_COL = "source_key"
COMMITS_PER_BATCH = 24

_FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"
# Can be cast to a timestamp, but is not inferred as one.
_SCHEMA_PARTITION = "1970-01"


class TableSource(Protocol):
    """Any object that maps table names to DataFrames, such as a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class ParquetTableSource:
    """A directory that stores each table as ``{name}.parquet``, with nested columns as JSON strings.

    A table may be partitioned by any of its columns. With ``streaming``, tables are read as file
    streams; each micro-batch reads at most ``max_bytes`` per table, or a single larger file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        streaming: bool = False,
        max_bytes: int | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.streaming = streaming
        self.limits = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}

    def __getitem__(self, name: str) -> DataFrame:
        table = RAW_TABLES.get(name)
        schema = (
            table.text_schema if table else StructType.fromDDL(FEED_TABLE_SCHEMAS[name])
        )
        if self.streaming:
            # By default, Spark skips files more than a week older than the newest file.
            reader = self.spark.readStream.options(maxFileAge="36500d", **self.limits)
        else:
            reader = self.spark.read
        return (
            reader.schema(schema)
            .parquet(f"{self.folder}/{name}.parquet")
            .select(schema.names)
        )


class RawHistory(Store):
    """The store written by the load jobs: the seven raw tables, typed and partitioned by snapshot,
    and the ``snapshot_arrivals`` events that the loads emit."""

    def __getitem__(self, name: str) -> DataFrame:
        return (
            ARRIVAL_LOG.read(self) if name == ARRIVALS_TABLE else self.snapshots(name)
        )

    def snapshots(
        self, name: str, timestamps: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a raw table, optionally limited to the given snapshot ``timestamps``."""
        return self.partitions(name, RAW_TABLES[name].schema, timestamps)

    def with_lineage(
        self, name: str, timestamps: Iterable[str] | None = None
    ) -> DataFrame:
        """Like ``snapshots``, but include the ``SOURCE_KEY_COL`` lineage column."""
        return self.partitions(name, lineage_schema(name), timestamps)

    def begin(self, num_pending: int = 0) -> Transaction:
        if not self.next_number():
            in_parallel(self.spark, self._declare, RAW_TABLES)
        return super().begin(num_pending)

    def _declare(self, name: str) -> None:
        """Write an empty Parquet file for readers that infer the schema. Its partition value also
        stops them from inferring the string snapshot column as a timestamp in their time zone.
        """
        file_schema = StructType(
            [field for field in lineage_schema(name) if field.name != TIMESTAMP_COL]
        )
        buffer = pa.BufferOutputStream()
        pq.write_metadata(to_arrow_schema(file_schema), buffer)
        folder = self.path(partition_path(name, TIMESTAMP_COL, _SCHEMA_PARTITION), 0)
        folders.write_atomic_if_absent(
            self.spark, f"{folder}/schema.parquet", buffer.getvalue().to_pybytes()
        )


class HistoryStream:
    """A stream of the loads committed to a ``RawHistory``, up to ``max_commits`` per micro-batch.

    When a snapshot is rewritten because a file or run was replaced, its retained rows are
    redelivered. The streaming jobs deduplicate those rows, but cannot retract deleted ones.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_commits: int = COMMITS_PER_BATCH
    ):
        self.history = RawHistory(spark, root)
        self.max_commits = max_commits

    def commits(self) -> DataFrame:
        return stream_commits(self.history, maxFilesPerTrigger=self.max_commits)

    def added_by(self, commits_df: DataFrame) -> TableSource:
        """Return the raw rows added by a batch of commits, plus all arrival events so far."""
        history = self.history
        markers = [
            history.commit(int(row.uri.rpartition("/")[2]))
            for row in commits_df.collect()
        ]

        def read_added_rows(name: str) -> DataFrame:
            paths = (
                path for marker in markers for path in history.added_paths(name, marker)
            )
            unexpired_paths = folders.filter_existing(history.spark, paths)
            return history.read(name, RAW_TABLES[name].schema, unexpired_paths)

        return {name: read_added_rows(name) for name in RAW_TABLES} | {
            ARRIVALS_TABLE: history[ARRIVALS_TABLE]
        }


type Streams = TableSource | HistoryStream


def lineage_schema(name: str) -> StructType:
    return StructType(
        [*RAW_TABLES[name].schema, StructField(SOURCE_KEY_COL, StringType())]
    )


def is_history_store(spark: SparkSession, location: str) -> bool:
    return folders.exists(spark, f"{location}/{COMMITS_DIR}")


def open_tables(spark: SparkSession, location: str) -> TableSource:
    """Open the tables at ``location``, either a raw history store or a plain Parquet directory."""
    return (RawHistory if is_history_store(spark, location) else ParquetTableSource)(
        spark, location
    )


def open_streams(
    spark: SparkSession, location: str, max_bytes: int | None = None
) -> Streams:
    """Open the tables at ``location`` as streams.

    ``max_bytes`` is ignored for a raw history store, whose loads are already bounded.
    """
    if is_history_store(spark, location):
        return HistoryStream(spark, location)
    return ParquetTableSource(spark, location, streaming=True, max_bytes=max_bytes)


def stream_file_metadata(spark: SparkSession, pattern: str, **limits: int) -> DataFrame:
    """Stream the ``uri``, ``size`` and ``modified`` time (epoch milliseconds) of new files matching
    ``pattern``, without opening them. Spark skips files more than a week older than the newest.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_DDL)
    return reader.load(pattern, recursiveFileLookup=True, **limits).selectExpr(
        "_metadata.file_path AS uri",
        "length AS size",
        "unix_millis(modificationTime) AS modified",
    )


def stream_commits(store: Store, **limits: int) -> DataFrame:
    """Stream file metadata for the commit markers of ``store``; see ``stream_file_metadata``."""
    return stream_file_metadata(
        store.spark, f"{store.root}/{COMMITS_DIR}/[0-9]*", **limits
    )
