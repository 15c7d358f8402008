"""On-demand cleanup of a store's superseded folders.

An application deletes only the folders it wrote, so a long-running job cleans up after itself.
Folders left by earlier applications are reported for their owner to delete. Live folders and those
of an in-progress version are neither deleted nor reported. Each folder is deleted independently,
so an interrupted expiry does not affect readers and can be completed by rerunning it.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from poolscope.runtime import literal_frame
from poolscope.sources import folders
from poolscope.sources.store import VERSION_COL, Commit, Store, partition_path

log = logging.getLogger(__name__)

_FOLDERS_DDL = "table_name string, folder string"


def superseded_paths(store: Store, table: str) -> list[str]:
    """Return the folders of ``table`` that were replaced, or left by a job that never committed."""
    last_commit = store.last_commit()
    if table in last_commit.partitioned:
        replaced = _replaced_paths(store, last_commit, table).values()
        return sorted({*_abandoned_paths(store, last_commit, table)}.union(*replaced))
    versions = _stored_versions(store, table)
    unreferenced = sorted(set(versions) - set(last_commit.tables.get(table, ())))
    return [
        store.path(table, version)
        for version in unreferenced
        if version < last_commit.version
    ]


def list_superseded_folders(store: Store) -> DataFrame:
    """List the ``table_name`` and ``folder`` of each expiry candidate without deleting anything."""
    return literal_frame(
        store.spark, _collect_superseded(store, _all_tables(store)), _FOLDERS_DDL
    )


def count_stored_versions(store: Store, table: str) -> int:
    """Count the versions still in storage for a table that is written in full."""
    return len(_stored_versions(store, table))


def expire(store: Store, tables: Iterable[str] | None = None) -> DataFrame:
    """Expire the superseded folders of ``tables`` (all tables by default).

    Returns the ``table_name``, ``folder`` and ``removed`` flag for each one. Queries started before
    the last commit may still be reading these folders, so allow time for them to finish first.
    """
    tables = _all_tables(store) if tables is None else list(tables)
    report_rows = _collect_superseded(store, tables)
    for row in report_rows:
        row["removed"] = folders.delete_if_owned(store.spark, row["folder"])
    if remaining_count := sum(not row["removed"] for row in report_rows):
        log.warning(
            "%d superseded folders of earlier runs are left under %s",
            remaining_count,
            store.root,
        )
    _prune_commit_marker(store, tables)
    return literal_frame(store.spark, report_rows, f"{_FOLDERS_DDL}, removed boolean")


def _all_tables(store: Store) -> list[str]:
    last_commit = store.last_commit()
    return [*last_commit.tables, *last_commit.partitioned]


def _collect_superseded(store: Store, tables: list[str]) -> list[dict]:
    table_paths = (
        (table, path) for table in tables for path in superseded_paths(store, table)
    )
    return [{"table_name": table, "folder": path} for table, path in table_paths]


def _prune_commit_marker(store: Store, tables: list[str]) -> None:
    def find_cleaned_partitions(commit: Commit, table: str) -> list[str]:
        return [
            value
            for value, paths in _replaced_paths(store, commit, table).items()
            if not paths
        ]

    if any(find_cleaned_partitions(store.last_commit(), table) for table in tables):
        with store.writing() as version:
            for table in tables:
                version.forget_replacements(
                    table,
                    find_cleaned_partitions(store.commit(version.number - 1), table),
                )


def _stored_versions(store: Store, folder: str) -> list[int]:
    names = folders.child_names(store.spark, f"{store.root}/{folder}")
    return [
        int(name.partition("=")[2])
        for name in names
        if name.startswith(f"{VERSION_COL}=")
    ]


def _replaced_paths(store: Store, commit: Commit, table: str) -> dict[str, list[str]]:
    paths = {}
    for partition_value, replaced_at_version in commit.replaced.get(table, {}).items():
        folder = partition_path(table, commit.partitioned[table], partition_value)
        older_versions = (
            version
            for version in _stored_versions(store, folder)
            if version < replaced_at_version
        )
        paths[partition_value] = [
            store.path(folder, version) for version in older_versions
        ]
    return paths


def _abandoned_paths(store: Store, commit: Commit, table: str) -> list[str]:
    if not commit.abandoned:
        return []
    versions = ",".join(map(str, commit.abandoned))
    matched_paths = folders.matches(
        store.spark, f"{store.root}/{table}/*=*/{VERSION_COL}={{{versions}}}"
    )
    return ["/".join([store.root, *path.split("/")[-3:]]) for path in matched_paths]
