"""Incrementally maintained summaries that let a refresh avoid scanning the full history.

- Rules on the raw tables and staging views cover all snapshots, but their counts are additive.
  Each snapshot is profiled once, and a refresh sums the profiles of the visible snapshots.
- Orca ticks can take their spacing from a pool row in any snapshot. The spacing sources table has
  one row per pool, listing the latest snapshots that contain the pool and its spacing in each. This
  lets a refresh exclude snapshots that were withdrawn or have not been announced yet.
"""

from collections.abc import Callable, Collection, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from poolscope.functions.json_text import extract_fields
from poolscope.models import orca, raydium
from poolscope.models.catalog import STAGING, ModelTables
from poolscope.models.rules import NOT_NULL
from poolscope.operators.checks import TableProfile
from poolscope.operators.ticks import tick_array_count
from poolscope.runtime import union_all
from poolscope.sources.schemas import ORCA_POOLS, RAW_TABLES, RAYDIUM_POOLS, TICK_TABLES
from poolscope.sources.store import Store, Transaction
from poolscope.sources.tables import RawHistory, TableSource
from poolscope.venues import TIMESTAMP_COL

PROFILES = "snapshot_profiles"
SPACING_SOURCES = "spacing_suppliers"
MAX_SPACING_SOURCES = 24

_PROFILES_DDL = f"""raw_table string, {TIMESTAMP_COL} string, row_count bigint, staged_rows bigint,
    null_rows array<bigint>"""
# The pool may also appear in snapshots up to ``unlisted_until``, which were evicted from its list.
_SPACING_SOURCES_DDL = f"""pool string, suppliers array<struct<{TIMESTAMP_COL}: string, tick_spacing: int>>,
    unlisted_until string"""
_IS_UNDATED = f"isnull(try_cast({TIMESTAMP_COL} AS TIMESTAMP_NTZ))"
_STAGING_VIEW_BY_RAW_TABLE = {model.inputs[0]: name for name, model in STAGING.items()}
_STAGED_COLUMNS = {ORCA_POOLS: orca.POOL_COLUMNS, RAYDIUM_POOLS: raydium.POOL_COLUMNS}
_RULES = {name: NOT_NULL.get(name, ()) for name in (*RAW_TABLES, *STAGING)}
_RULE_INDEXES = range(
    max(
        len(_RULES[name] + _RULES[view])
        for name, view in _STAGING_VIEW_BY_RAW_TABLE.items()
    )
)


class SummarizedTables(ModelTables):
    """Models that read only the latest snapshot of ``raw`` and use summaries for the rest.

    Summaries are read from ``store``; without a store, all of ``raw`` is profiled on first use.
    ``only``, a DataFrame of ``venue`` and ``extraction_timestamp``, limits the visible snapshots.
    """

    def __init__(
        self,
        raw: TableSource,
        store: Store | None = None,
        only: DataFrame | None = None,
    ):
        super().__init__(raw)
        self.store = store
        self.only = only

    def raw_rows(self, name: str) -> DataFrame:
        if self.only is None:
            return self.raw[name]
        # A scalar subquery allows partition pruning regardless of the number of timestamps.
        venue_snapshots = self.only.filter(F.col("venue") == RAW_TABLES[name].venue)
        timestamps = venue_snapshots.agg(F.collect_set(TIMESTAMP_COL)).scalar()
        return self.raw[name].filter(F.array_contains(timestamps, F.col(TIMESTAMP_COL)))

    def latest_rows(self, name: str) -> DataFrame:
        timestamp = self._totals[name].latest if name in self._totals else None
        if isinstance(self.raw, RawHistory):
            return self.raw.snapshots(name, [timestamp] if timestamp else [])
        return self.raw[name].filter(F.col(TIMESTAMP_COL) == timestamp)

    def tick_spacings(self) -> DataFrame:
        if self.store is None:
            return super().tick_spacings()
        hidden_timestamps = (
            self._totals[ORCA_POOLS.name].hidden
            if ORCA_POOLS.name in self._totals
            else []
        )
        visible_sources = F.filter(
            "suppliers", lambda source: ~source[TIMESTAMP_COL].isin(hidden_timestamps)
        )
        pools = read_spacing_sources(self.store).withColumn(
            "newest", F.get(visible_sources, 0)
        )
        spacings = pools.filter("newest IS NOT NULL").select(
            "pool", "newest.tick_spacing"
        )
        unresolved_pools = pools.filter("newest IS NULL AND unlisted_until IS NOT NULL")
        if unresolved_pools.isEmpty():
            return spacings
        return spacings.union(
            super().tick_spacings().join(unresolved_pools, "pool", "left_semi")
        )

    def profiles(self) -> dict[str, TableProfile]:
        """Return the profile of each raw table and staging view across all visible snapshots."""
        profiles = {}
        for name, view in _STAGING_VIEW_BY_RAW_TABLE.items():
            totals = self._totals.get(name)
            row_count, staged_count, null_counts = (
                totals[1:4] if totals else (0, 0, [0] * len(_RULE_INDEXES))
            )
            profiles |= {
                name: TableProfile(row_count, null_counts),
                view: TableProfile(staged_count, null_counts[len(_RULES[name]) :]),
            }
        return profiles

    @cached_property
    def _totals(self) -> dict[str, Row]:
        """Each raw table's summed counts, latest snapshot with staged rows (for ticks, the latest
        with a tick array), and snapshots that are stored but not visible."""
        if self.store is None:
            profiles = snapshot_profiles({name: self.raw[name] for name in RAW_TABLES})
        else:
            profiles = read_profiles(self.store)
        is_visible = F.lit(True)
        if self.only is not None:
            snapshot_key = F.struct(
                F.substring_index("raw_table", "_", 1), TIMESTAMP_COL
            )
            is_visible = F.coalesce(
                snapshot_key.isin(self.only.select("venue", TIMESTAMP_COL)),
                F.lit(False),
            )
        is_candidate = f"is_shown AND staged_rows > 0 AND NOT {_IS_UNDATED}"
        totals = profiles.withColumn("is_shown", is_visible).groupBy("raw_table")
        totals = totals.agg(
            *map(F.expr, _profile_aggregates("is_shown")),
            F.expr(f"max({TIMESTAMP_COL}) FILTER (WHERE {is_candidate}) AS latest"),
            F.expr(
                f"collect_set({TIMESTAMP_COL}) FILTER (WHERE NOT is_shown) AS hidden"
            ),
        )
        return {row.raw_table: row for row in totals.collect()}


def read_profiles(store: Store) -> DataFrame:
    return store.current(PROFILES, StructType.fromDDL(_PROFILES_DDL))


def read_spacing_sources(store: Store) -> DataFrame:
    return store.current(SPACING_SOURCES, StructType.fromDDL(_SPACING_SOURCES_DDL))


def plan_summary_writes(
    transaction: Transaction, added: Mapping[str, DataFrame]
) -> list[Callable[[], None]]:
    """Return the write tasks that update a store's summaries with rows ``added`` to the raw tables.

    Existing summary entries for the snapshots that ``transaction`` replaces are discarded.
    """
    store = transaction.store
    replaced = {
        name: timestamps
        for name in RAW_TABLES
        if (timestamps := transaction.replaced(name))
    }

    def write_profiles() -> None:
        replaced_keys = [
            f"{name} {ts}" for name, timestamps in replaced.items() for ts in timestamps
        ]
        is_replaced = F.expr(
            f"concat(raw_table, ' ', coalesce({TIMESTAMP_COL}, ''))"
        ).isin(replaced_keys)
        retained_profiles = read_profiles(store).filter(~is_replaced)
        transaction.write(PROFILES, snapshot_profiles(added, retained_profiles))

    def write_spacing_sources() -> None:
        name = ORCA_POOLS.name
        merged = _merge_spacing_sources(
            read_spacing_sources(store), replaced.get(name, []), added.get(name)
        )
        transaction.write(SPACING_SOURCES, merged)

    changed = {*added, *replaced}
    return [write_profiles] * bool(changed) + [write_spacing_sources] * (
        ORCA_POOLS.name in changed
    )


def snapshot_profiles(
    raw: Mapping[str, DataFrame], *existing_profiles: DataFrame
) -> DataFrame:
    """Count raw rows, staged rows and nulls per raw table and snapshot, adding ``existing_profiles``.
    ``null_rows`` lists the violation counts for the table's rules, then for its staging view's.
    """

    def build_row_metrics(name: str) -> DataFrame:
        table, df = RAW_TABLES[name], raw[name]
        # Tick staging views have one row per tick array; the others have one per raw row.
        staged_count = (
            tick_array_count(df, table.venue)
            if table in TICK_TABLES.values()
            else F.lit(1)
        )
        raw_null_flags = {
            f"rule_{i}": F.col(column).isNull() for i, column in enumerate(_RULES[name])
        }
        paths = {
            column: column for column in (TIMESTAMP_COL, "staged", *raw_null_flags)
        }
        null_checks = list(raw_null_flags)
        for column in _RULES[_STAGING_VIEW_BY_RAW_TABLE[name]]:
            if column == TIMESTAMP_COL:
                null_checks.append(_IS_UNDATED)
            else:
                paths[column] = _STAGED_COLUMNS[table][column].path
                null_checks.append(
                    f"{_STAGED_COLUMNS[table][column].value_sql(column)} IS NULL"
                )
        return extract_fields(
            df.withColumns(raw_null_flags | {"staged": staged_count}),
            table.schema,
            paths,
        ).selectExpr(
            f"'{name}' AS raw_table",
            TIMESTAMP_COL,
            "1L AS row_count",
            "bigint(staged) AS staged_rows",
            f"array({', '.join(f'bigint({check})' for check in null_checks) or '0L'}) AS null_rows",
        )

    metrics = union_all([*map(build_row_metrics, raw), *existing_profiles])
    return metrics.groupBy("raw_table", TIMESTAMP_COL).agg(
        *map(F.expr, _profile_aggregates("true"))
    )


def _profile_aggregates(condition: str) -> list[str]:
    def sum_if_sql(count_expr: str) -> str:
        return f"coalesce(sum(if({condition}, {count_expr}, 0)), 0)"

    null_sums = ", ".join(sum_if_sql(f"get(null_rows, {i})") for i in _RULE_INDEXES)
    row_sums = (
        f"{sum_if_sql(name)} AS {name}" for name in ("row_count", "staged_rows")
    )
    return [*row_sums, f"array({null_sums}) AS null_rows"]


def _merge_spacing_sources(
    existing: DataFrame, removed_timestamps: Collection[str], pools: DataFrame | None
) -> DataFrame:
    """Drop ``removed_timestamps`` from ``existing`` and merge in spacings from the raw ``pools`` rows."""
    retained_sources = F.filter(
        "suppliers", lambda source: ~source[TIMESTAMP_COL].isin(removed_timestamps)
    )
    entries = [
        existing.select("pool", "unlisted_until", F.inline_outer(retained_sources))
    ]
    if pools is not None:
        paths = {name: column.path for name, column in orca.SPACING_COLUMNS.items()}
        entries.append(
            extract_fields(
                pools, ORCA_POOLS.schema, paths | {TIMESTAMP_COL: TIMESTAMP_COL}
            )
        )
    sorted_sources_sql = f"""filter(sort_array(found, false),
        supplier -> supplier.{TIMESTAMP_COL} > coalesce(unlisted_until, ''))"""
    return (
        union_all(entries)
        .groupBy("pool")
        .agg(
            F.expr(f"collect_set(struct({TIMESTAMP_COL}, tick_spacing)) AS found"),
            F.expr("max(unlisted_until) AS unlisted_until"),
        )
        .selectExpr("pool", "unlisted_until", f"{sorted_sources_sql} AS found")
        .selectExpr(
            "pool",
            f"slice(found, 1, {MAX_SPACING_SOURCES}) AS suppliers",
            f"coalesce(get(found, {MAX_SPACING_SOURCES}).{TIMESTAMP_COL}, unlisted_until) AS unlisted_until",
        )
    )
