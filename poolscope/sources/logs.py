"""Narrow metadata tables that receive a few rows per commit and are read in full."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolscope.sources.store import VERSION_COL, Store, Transaction

MAX_VERSIONS = 24


@dataclass(frozen=True)
class LogTable:
    """A log table in a ``Store``. Rows are upserted by ``keys`` if set, and appended otherwise."""

    name: str
    ddl: str
    keys: tuple[str, ...] = ()

    @cached_property
    def _versioned(self) -> StructType:
        return StructType.fromDDL(f"{self.ddl}, {VERSION_COL} bigint")

    def exists(self, store: Store) -> bool:
        return bool(store.versions(self.name))

    def read(self, store: Store) -> DataFrame:
        return get_latest_records(store.current(self.name, self._versioned), self.keys)

    def add(self, txn: Transaction, df: DataFrame) -> None:
        """Append ``df``, compacting the log into one version once it reaches ``MAX_VERSIONS``."""
        store = txn.store
        df = df.selectExpr(*self._versioned.names[:-1])
        is_next_commit = txn.number == store.next_number()
        if is_next_commit and len(store.versions(self.name)) >= MAX_VERSIONS:
            new_df = df.withColumn(VERSION_COL, F.lit(txn.id))
            combined_df = store.current(self.name, self._versioned).union(new_df)
            txn.write(
                self.name, get_latest_records(combined_df, self.keys).hint("rebalance")
            )
        else:
            txn.extend(self.name, df)


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record per key (all rows if ``keys`` is empty), dropping ``version``."""
    columns = [name for name in df.columns if name != VERSION_COL]
    if not keys:
        return df.drop(VERSION_COL)
    value_cols_sql = ", ".join(name for name in columns if name not in keys)
    latest_df = df.groupBy(*keys).agg(
        F.expr(f"max_by(struct({value_cols_sql}), {VERSION_COL}) AS newest")
    )
    return latest_df.selectExpr(
        *(name if name in keys else f"newest.{name}" for name in columns)
    )
