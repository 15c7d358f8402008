"""Hourly per-venue job that builds one token's snapshot files from account dumps."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.json_text import extract_fields
from poolscope.functions.object_keys import run_stamp
from poolscope.operators import assembly
from poolscope.operators.assembly import POOL_IN_DUMP
from poolscope.operators.ticks import tick_array_count
from poolscope.runtime import materialize, union_all
from poolscope.sources import layouts, schemas
from poolscope.sources.landing import Dump, Landing, Run
from poolscope.sources.schemas import RAW_TABLES, RawTable
from poolscope.sources.tables import TableSource
from poolscope.venues import DEFAULT_PROGRAMS, ORCA, RAYDIUM, TIMESTAMP_COL, Programs

log = logging.getLogger(__name__)

POOLS_LEFT_OUT = "pools_left_out"

# The child account type each raw table is built from, in addition to the pool accounts.
_CHILD_KINDS = {
    schemas.ORCA_TICKS: layouts.ORCA_TICK_ARRAY,
    schemas.ORCA_POSITIONS: layouts.ORCA_POSITION,
    schemas.RAYDIUM_POOLS: layouts.RAYDIUM_BITMAP_EXTENSION,
    schemas.RAYDIUM_TICKS: layouts.RAYDIUM_TICK_ARRAY,
    schemas.RAYDIUM_PROTOCOL_POSITIONS: layouts.RAYDIUM_PROTOCOL_POSITION,
    schemas.RAYDIUM_POSITIONS: layouts.RAYDIUM_PERSONAL_POSITION,
}

# Per-venue metrics reported in the run summary.
_VAULT_AMOUNTS = {
    ORCA: {
        "amount_a": "token_vault_a_amount.amount",
        "amount_b": "token_vault_b_amount.amount",
    },
    RAYDIUM: {"balance_0": "tokenVault0.balance", "balance_1": "tokenVault1.balance"},
}
_COUNTED_RECORDS = {
    ORCA: {"positions": schemas.ORCA_POSITIONS},
    RAYDIUM: {
        "protocol_positions": schemas.RAYDIUM_PROTOCOL_POSITIONS,
        "personal_positions": schemas.RAYDIUM_POSITIONS,
    },
}


@dataclass
class TokenSnapshot:
    """Builds one token's records for the given ``tables`` of a single venue, across all dumps.

    ``dumps`` provides ``accounts`` and ``token_accounts``. Account data is scanned twice regardless
    of the number of tables: once for the pools and once for the accounts that reference them.

    A pool with a missing vault produces no pool or tick record. On Orca its positions are also
    dropped.
    """

    dumps: TableSource
    token: str
    tables: Sequence[RawTable]
    programs: Programs = DEFAULT_PROGRAMS
    compat: bool = False

    @property
    def venue(self) -> str:
        return self.tables[0].venue

    @cached_property
    def pools(self) -> DataFrame:
        pools_df = assembly.select_pools(
            self.dumps["accounts"], self.venue, self.token, self.programs
        )
        return materialize(pools_df, "pools")

    @cached_property
    def pools_with_vaults(self) -> DataFrame:
        with_vaults_df = assembly.attach_vaults(
            self.pools, self.dumps["token_accounts"]
        )
        return materialize(with_vaults_df, "vaults")

    @cached_property
    def children(self) -> DataFrame:
        parent_pools = self.pools_with_vaults if self.venue == ORCA else self.pools
        kinds = [_CHILD_KINDS[table] for table in self.tables if table in _CHILD_KINDS]
        children_df = assembly.pool_children(
            self.dumps["accounts"], parent_pools, kinds, self.programs
        )
        return (
            materialize(children_df, "children", partition_by=["kind"])
            if len(kinds) > 1
            else children_df
        )

    def pools_left_out(self) -> DataFrame:
        return self.pools.join(
            self.pools_with_vaults, POOL_IN_DUMP, "left_anti"
        ).select(*POOL_IN_DUMP, "vault_addresses")

    def records(self, table: RawTable) -> DataFrame:
        match table:
            case schemas.ORCA_POOLS:
                return assembly.orca_pool_records(self.pools_with_vaults, self.token)
            case schemas.ORCA_TICKS:
                return assembly.orca_tick_records(self.children, self.pools_with_vaults)
            case schemas.ORCA_POSITIONS:
                return assembly.orca_position_records(self.children)
            case schemas.RAYDIUM_POOLS:
                pools = self.pools_with_vaults
                return assembly.raydium_pool_records(self.children, pools, self.compat)
            case schemas.RAYDIUM_TICKS:
                pools = self.pools_with_vaults
                return assembly.raydium_tick_records(self.children, pools, self.compat)
            case _:
                return assembly.raydium_position_records(
                    self.children, _CHILD_KINDS[table]
                )


def dump_sizes(
    dumps: TableSource, venue: str, programs: Programs = DEFAULT_PROGRAMS
) -> DataFrame:
    """Return the row counts of each dump of ``venue``, with columns matching ``Dump``.

    Dumps are append-only, so row counts are enough to detect changes. When the tables are
    partitioned by owner and dump, the counts come from the file footers.
    """
    venue_accounts = dumps["accounts"].filter(F.col("owner") == programs[venue])
    tagged_rows = union_all(
        df.select(
            run_stamp(F.col(TIMESTAMP_COL)).alias("stamp"),
            F.lit(is_account).alias("is_account"),
        )
        for df, is_account in ((venue_accounts, True), (dumps["token_accounts"], False))
    )
    counts = F.expr(
        "array(count_if(is_account), count_if(NOT is_account)) AS input_rows"
    )
    sizes = tagged_rows.groupBy("stamp").agg(counts).filter("input_rows[0] > 0")
    return sizes.select(F.lit(venue).alias("venue"), "*")


def run_snapshot(
    dumps: TableSource,
    venue: str,
    token: str,
    landing: Landing,
    programs: Programs = DEFAULT_PROGRAMS,
    only_changed: bool = False,
    await_turn: Callable[[], object] | None = None,
) -> list[Run]:
    """Write ``token``'s records from every dump to ``landing`` and return the runs written.

    A rerun overwrites only the matching runs of the same token. With ``only_changed``, only dumps
    that are new or have grown since the last run are processed, e.g. those with late-arriving
    vaults. For a dump without matching pools, Orca writes nothing and Raydium writes empty outputs.
    The files written and the pools with a missing vault are recorded in the landing folder's log.
    See ``Landing.write`` for ``await_turn``.
    """
    sizes = dump_sizes(dumps, venue, programs)
    if only_changed:
        processed_runs = landing.current_runs().filter(F.col("token") == token)
        sizes = sizes.join(processed_runs, sizes.columns, "left_anti")
    pending_dumps = [Dump(*row) for row in sizes.collect()]
    if only_changed and not pending_dumps:
        return []
    stamps = [dump.stamp for dump in pending_dumps]
    if only_changed:
        is_pending = run_stamp(F.col(TIMESTAMP_COL)).isin(stamps)
        dumps = {
            name: dumps[name].filter(is_pending)
            for name in ("accounts", "token_accounts")
        }

    tables = [table for table in RAW_TABLES.values() if table.venue == venue]
    snapshot = TokenSnapshot(dumps, token, tables, programs)
    if venue == ORCA:
        stamps = snapshot.pools.agg(
            F.collect_set(run_stamp(F.col(TIMESTAMP_COL)))
        ).first()[0]
    records = {table: snapshot.records(table) for table in tables} if stamps else {}
    reports = {POOLS_LEFT_OUT: snapshot.pools_left_out()}
    runs = landing.write(
        token, records, stamps, reports, pending_dumps, await_turn=await_turn
    )
    log.info(
        "wrote %d %s snapshots of %s to %s", len(stamps), venue, token, landing.folder
    )
    return runs


def summarize_runs(landing: Landing, venue: str, runs: Sequence[Run]) -> DataFrame:
    """Summarize vault amounts and record counts per pool and dump from the files of ``runs``."""

    def read_records(table: RawTable) -> DataFrame:
        return landing.read(table, runs, typed=False)

    def read_fields(table: RawTable, **paths: str) -> DataFrame:
        return extract_fields(
            read_records(table),
            table.schema,
            {"pool": table.pool_path, TIMESTAMP_COL: TIMESTAMP_COL, **paths},
        )

    amount_paths = _VAULT_AMOUNTS[venue]
    tables_to_count = _COUNTED_RECORDS[venue]
    ticks = read_records(schemas.TICK_TABLES[venue])
    metric_dfs = [
        read_fields(schemas.POOL_TABLES[venue], **amount_paths),
        ticks.select(
            *POOL_IN_DUMP, tick_array_count(ticks, venue).alias("tick_arrays")
        ),
        *(
            read_fields(table).withColumn(name, F.lit(1))
            for name, table in tables_to_count.items()
        ),
    ]
    return (
        union_all(metric_dfs)
        .groupBy(*POOL_IN_DUMP)
        .agg(
            *(F.max(name).alias(name) for name in amount_paths),
            F.sum("tick_arrays").alias("tick_arrays"),
            *(F.count(name).alias(name) for name in tables_to_count),
        )
    )
