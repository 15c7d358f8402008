"""Parquet tables with atomic multi-table commits.

A job claims a unique version number, writes to new directories named after it, and finally creates
the commit marker ``{root}/_commits/{number}``, a line of JSON recording which versions are visible.
Only one job can create a given marker. An interrupted job therefore leaves the tables unchanged,
and no data file is ever overwritten.

Tables are ordinary partitioned Parquet, with ``version`` as a partition column:

- ``{table}/version=7`` for full-refresh tables (``write``, ``current``);
- ``{table}/{column}={value}/version=7`` for incremental ones (``add_partitions``, ``partitions``).

Spark handles partition discovery and pruning. The marker only contributes a filter on ``version``.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from poolscope.functions.sql_text import quote_literal
from poolscope.runtime import (
    empty_frame,
    in_parallel,
    writer_without_success_marker,
    new_work_folder,
)
from poolscope.sources import folders

COMMITS_DIR = "_commits"
VERSION_COL = "version"

_VERSION_CLAIMS_DIR = "_versions"
# Spark's encoding of partition values in paths: the null sentinel and percent-encoded characters.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class WriteConflict(RuntimeError):
    """Raised when another job has committed to the store since this transaction began."""


@dataclass(frozen=True)
class Commit:
    """Contents of a commit marker. Partition values are strings, with '' representing null."""

    version: int = 0
    # Earlier versions that were started but never committed.
    abandoned: list[int] = field(default_factory=list)
    # The versions that make up each full-refresh table.
    tables: dict[str, list[int]] = field(default_factory=dict)
    # The partition column of each incremental table.
    partitioned: dict[str, str] = field(default_factory=dict)
    # Table -> partition value -> version that overwrote the partition, hiding its earlier versions.
    replaced: dict[str, dict[str, int]] = field(default_factory=dict)
    # Partitions written by this version (not cumulative), for jobs that stream the commits.
    added: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Transaction:
    """Pending table writes that become visible atomically, along with the ``notes`` metadata."""

    def __init__(self, store: "Store", commit_number: int, version: int):
        self.store = store
        self.number = commit_number
        self.id = version
        self._own = Commit(version)
        self._extended: set[str] = set()
        self._cleared: set[tuple[str, str]] = set()
        self.notes = self._own.notes

    def path(self, table: str) -> str:
        """Register an overwrite of ``table`` and return the output directory for this version."""
        self._own.tables[table] = [self.id]
        return folders.own(self.store.path(table, self.id))

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return a DataFrame over the written files."""
        writer_without_success_marker(df).partitionBy(*partition_by).parquet(
            self.path(table)
        )
        written_df = self.store.spark.read.schema(df.schema).parquet(self.path(table))
        return written_df.select(df.columns) if partition_by else written_df

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables in parallel."""
        written_dfs = in_parallel(
            self.store.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def extend(self, table: str, df: DataFrame) -> DataFrame:
        """Like ``write``, but append: earlier versions of the table remain visible."""
        self._extended.add(table)
        return self.write(table, df)

    def add_partitions(self, table: str, df: DataFrame, partition_col: str) -> None:
        """Append ``df`` to ``table``, partitioned by ``partition_col``."""
        table_path = f"{self.store.root}/{table}"
        observation = Observation()
        observed_df = df.observe(
            observation,
            F.expr(f"collect_set({_partition_value_sql(partition_col)}) AS partitions"),
        )
        # Jobs appending to the same path would otherwise share, and delete, one staging directory.
        staging_options = {
            "mapreduce.job.application.attempt.id": self.id,
            "mapreduce.fileoutputcommitter.cleanup.skipped": True,
        }
        writer = writer_without_success_marker(
            observed_df.withColumn(VERSION_COL, F.lit(self.id))
        ).options(**staging_options)
        writer.partitionBy(partition_col, VERSION_COL).parquet(
            table_path, mode="append"
        )
        folders.discard(self.store.spark, f"{table_path}/_temporary/{self.id}")
        self._own.partitioned[table] = partition_col
        self._own.added[table] = sorted(
            {*self.touched(table), *observation.get["partitions"]}
        )
        for path in self.store.added_paths(table, self._own):
            folders.own(path)

    def replace_partitions(self, table: str, values: Iterable[str]) -> None:
        """Mark partitions of ``table`` as overwritten, keeping only rows this transaction adds."""
        self._own.replaced.setdefault(table, {}).update(dict.fromkeys(values, self.id))

    def forget_replacements(self, table: str, values: Iterable[str]) -> None:
        """Drop marker entries for partitions whose superseded directories no longer exist."""
        self._cleared.update((table, value) for value in values)

    def take_back(self, table: str) -> None:
        """Roll back the partitions this transaction has appended to ``table`` so far."""
        for path in self.store.added_paths(table, self._own):
            folders.discard(self.store.spark, path)
        self._own.added.pop(table, None)

    def touched(self, table: str) -> list[str]:
        """Return the partitions of ``table`` that this transaction has appended to."""
        return self._own.added.get(table, [])

    def replaced(self, table: str) -> list[str]:
        return list(self._own.replaced.get(table, ()))

    def added(self, table: str, schema: StructType) -> DataFrame:
        """Read back the rows this transaction has appended to ``table``."""
        return self.store.read(table, schema, self.store.added_paths(table, self._own))

    def commit(self) -> None:
        previous = self.store.commit(self.number - 1)
        pending = self._own
        extended_tables = {
            table: [*previous.tables.get(table, ()), self.id]
            for table in self._extended
        }
        replaced = {
            table: {
                value: version
                for value, version in replacements.items()
                if (table, value) not in self._cleared
            }
            for table, replacements in previous.replaced.items()
        }
        replaced |= {
            table: replaced.get(table, {}) | updates
            for table, updates in pending.replaced.items()
        }
        marker = Commit(
            version=self.id,
            abandoned=[*previous.abandoned, *range(previous.version + 1, self.id)],
            tables=previous.tables | pending.tables | extended_tables,
            partitioned=previous.partitioned | pending.partitioned,
            replaced=replaced,
            added=pending.added,
            notes=previous.notes | pending.notes,
        )
        marker_path = self.store.marker_path(self.number)
        if not folders.write_atomic_if_absent(
            self.store.spark, marker_path, json.dumps(asdict(marker)).encode()
        ):
            raise WriteConflict(
                f"another job has written to {self.store.root} in the meantime"
            )


class Store:
    """Committed tables under one root directory. If two jobs write concurrently, one fails."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._known = 0
        self._last_read = -1, Commit()

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/{VERSION_COL}={version}"

    def marker_path(self, commit_number: int) -> str:
        return f"{self.root}/{COMMITS_DIR}/{commit_number:08d}"

    def next_number(self) -> int:
        """Return the next commit number, which equals the number of commits.

        Commit numbers have no gaps, so this uses exponential search instead of a directory listing.
        """

        def is_unused(commit_number: int) -> bool:
            return not folders.exists(self.spark, self.marker_path(commit_number))

        lower_bound, step = self._known, 1
        while not is_unused(lower_bound + step - 1):
            lower_bound, step = lower_bound + step, 2 * step
        self._known = commit_count = bisect_left(
            range(lower_bound + step - 1), True, lower_bound, key=is_unused
        )
        return commit_count

    def commit(self, commit_number: int) -> Commit:
        cached_number, marker = self._last_read
        if cached_number != commit_number:
            marker_json = (
                folders.read_text(self.spark, self.marker_path(commit_number))
                if commit_number >= 0
                else "{}"
            )
            self._last_read = _, marker = commit_number, Commit(
                **json.loads(marker_json)
            )
        return marker

    def last_commit(self) -> Commit:
        return self.commit(self.next_number() - 1)

    def begin(self, num_pending: int = 0) -> Transaction:
        """Begin a transaction, to be committed after the ``num_pending`` started just before it."""
        commit_number = self.next_number()
        for version in count(self.commit(commit_number - 1).version + 1 + num_pending):
            if folders.create_if_absent(
                self.spark, f"{self.root}/{_VERSION_CLAIMS_DIR}/{version}"
            ):
                return Transaction(self, commit_number + num_pending, version)

    @contextmanager
    def writing(self) -> Iterator[Transaction]:
        """Yield a new transaction and commit it if the block exits without an error."""
        txn = self.begin()
        yield txn
        txn.commit()

    def versions(self, table: str) -> list[int]:
        """Return the visible versions of a full-refresh table; empty until it is first written."""
        return self.last_commit().tables.get(table, [])

    def current_path(self, table: str) -> str:
        if not (versions := self.versions(table)):
            raise FileNotFoundError(f"no complete version of {table} under {self.root}")
        return self.path(table, versions[-1])

    def current(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a full-refresh table. Given a ``schema``, an unwritten table reads as empty."""
        if schema is None:
            return self.spark.read.parquet(self.current_path(table))
        return self.read(
            table,
            schema,
            [self.path(table, version) for version in self.versions(table)],
        )

    def partitions(
        self, table: str, schema: StructType, values: Iterable[str] | None = None
    ) -> DataFrame:
        """Read an incremental table. Given ``values``, list and read only those partitions."""
        last_commit = self.last_commit()
        if table not in last_commit.partitioned:
            return empty_frame(self.spark, schema)
        partition_col = last_commit.partitioned[table]
        relative_paths = (
            [table]
            if values is None
            else [partition_path(table, partition_col, v) for v in values]
        )
        paths = folders.filter_existing(
            self.spark, (f"{self.root}/{path}" for path in relative_paths)
        )

        def literal_sql(value: object, ddl: str) -> str | None:
            return (
                f"from_json({quote_literal(json.dumps(value))}, '{ddl}')"
                if value
                else None
            )

        abandoned_sql = literal_sql(last_commit.abandoned, "array<bigint>")
        replaced_sql = literal_sql(
            last_commit.replaced.get(table), "map<string, bigint>"
        )
        visibility_filter = row_visibility_sql(
            partition_col, str(last_commit.version), abandoned_sql, replaced_sql
        )
        if partition_col in schema.names:
            return self.read(table, schema, paths, visibility_filter)
        read_schema = StructType([*schema, StructField(partition_col, StringType())])
        return self.read(table, read_schema, paths, visibility_filter).drop(
            partition_col
        )

    def partition_values(self, table: str) -> list[str]:
        """List the non-null partition values that have a directory in an incremental table."""
        names = folders.child_names(self.spark, f"{self.root}/{table}")
        values = (name.partition("=")[2] for name in names)
        return [
            unquote(value) for value in values if value not in ("", _NULL_PARTITION)
        ]

    def added_paths(self, table: str, commit: Commit) -> list[str]:
        return [
            self.path(
                partition_path(table, commit.partitioned[table], value), commit.version
            )
            for value in commit.added.get(table, ())
        ]

    def read(
        self,
        table: str,
        schema: StructType,
        paths: Sequence[str],
        condition: str | None = None,
    ) -> DataFrame:
        """Read the given ``paths`` of ``table``. ``schema`` may include the ``version`` column."""
        if not paths:
            return empty_frame(self.spark, schema)
        versioned_fields = [
            *schema,
            *[StructField(VERSION_COL, LongType())] * (VERSION_COL not in schema.names),
        ]
        reader = self.spark.read.schema(StructType(versioned_fields))
        df = reader.option("basePath", f"{self.root}/{table}").parquet(*paths)
        return (df.filter(condition) if condition else df).selectExpr(*schema.names)


def open_store(spark: SparkSession, root: str | None, purpose: str) -> Store:
    """Open the store at ``root``, defaulting to a new one in the shared working directory."""
    return Store(spark, root or new_work_folder(spark, purpose))


def partition_path(table: str, partition_col: str, value: str) -> str:
    """Return a partition's path relative to the store root."""
    encoded = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
    return f"{table}/{partition_col}={encoded or _NULL_PARTITION}"


def row_visibility_sql(
    partition_col: str,
    version_sql: str,
    abandoned_sql: str | None,
    replaced_sql: str | None,
) -> str:
    """Build a partition filter for an incremental table's visible rows from a marker's fields."""
    min_version_sql = (
        f"coalesce({replaced_sql}[{_partition_value_sql(partition_col)}], 1)"
        if replaced_sql
        else "1"
    )
    in_range = f"{VERSION_COL} >= {min_version_sql} AND {VERSION_COL} <= {version_sql}"
    return (
        f"{in_range} AND NOT array_contains({abandoned_sql}, {VERSION_COL})"
        if abandoned_sql
        else in_range
    )


def _partition_value_sql(partition_col: str) -> str:
    return f"coalesce(string({partition_col}), '')"
