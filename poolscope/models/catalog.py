"""Catalog of the 17 models, with their build functions and dependencies."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from poolscope.functions.sql_text import Steps
from poolscope.models import orca, raydium
from poolscope.operators.snapshots import latest_snapshot
from poolscope.operators.ticks import latest_tick_rows, live_or_too_wide_slots
from poolscope.sources.schemas import ORCA_POOLS, RAW_TABLES, TICK_TABLES
from poolscope.sources.tables import TableSource


@dataclass(frozen=True)
class Model:
    """A model definition.

    ``build`` takes the tables listed in ``inputs``. Output files are sorted by ``stored_order``.

    A staging model can also be expressed as a ``view`` over its typed raw table. Intermediate
    models read only the raw data they need (see ``ModelTables.inputs``), but still depend on the
    data quality checks of the staging models listed in ``staged_as``.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    staged_as: tuple[str, ...] = ()
    stored_order: tuple[str, ...] = ()
    view: Steps = ()

    @property
    def upstream(self) -> tuple[str, ...]:
        return self.inputs + self.staged_as


STAGING = {
    "stg_orca_pools_raw": Model(
        orca.staged_pools, ("orca_pools_raw",), view=orca.POOL_VIEW
    ),
    "stg_orca_pools_ticks_raw": Model(
        orca.staged_tick_arrays, ("orca_ticks_raw",), view=orca.TICK_ARRAY_VIEW
    ),
    "stg_orca_pools_position": Model(
        orca.staged_positions, ("orca_positions_raw",), view=orca.POSITION_VIEW
    ),
    "stg_raydium_pools_raw": Model(
        raydium.staged_pools, ("raydium_pools_raw",), view=raydium.POOL_VIEW
    ),
    "stg_raydium_pools_ticks": Model(
        raydium.staged_tick_arrays, ("raydium_ticks_raw",), view=raydium.TICK_ARRAY_VIEW
    ),
    "stg_raydium_pools_positions_raw": Model(
        raydium.staged_protocol_positions,
        ("raydium_pools_positions_raw",),
        view=raydium.PROTOCOL_POSITION_VIEW,
    ),
    "stg_raydium_personal_positions_raw": Model(
        raydium.staged_personal_positions,
        ("raydium_personal_position_raw",),
        view=raydium.PERSONAL_POSITION_VIEW,
    ),
}

INTERMEDIATE = {
    "int_orca_pool_metadata": Model(
        orca.staged_pools, ("orca_pools_raw",), ("stg_orca_pools_raw",)
    ),
    "int_orca_active_liquidity": Model(
        orca.live_ticks,
        ("orca_ticks_raw", "orca_pools_raw"),
        ("stg_orca_pools_ticks_raw", "stg_orca_pools_raw"),
    ),
    "int_raydium_pool_metadata": Model(
        raydium.pool_metadata, ("raydium_pools_raw",), ("stg_raydium_pools_raw",)
    ),
    "int_raydium_active_liquidity": Model(
        raydium.live_ticks, ("raydium_ticks_raw",), ("stg_raydium_pools_ticks",)
    ),
}

MARTS = {
    "orca_pools_metadata": Model(
        lambda metadata: metadata, ("int_orca_pool_metadata",)
    ),
    "orca_pools_tokens_amount": Model(orca.token_amounts, ("int_orca_pool_metadata",)),
    "orca_pools_liquidity_distribution": Model(
        orca.liquidity_distribution,
        ("int_orca_active_liquidity",),
        stored_order=("tick_index", "pool"),
    ),
    "raydium_pools_metadata": Model(
        lambda metadata: metadata, ("int_raydium_pool_metadata",)
    ),
    "raydium_pools_tokens_amount": Model(
        raydium.token_amounts, ("int_raydium_pool_metadata",)
    ),
    "raydium_pools_liquidity_distribution": Model(
        raydium.liquidity_distribution, ("int_raydium_active_liquidity",)
    ),
}

STORED = INTERMEDIATE | MARTS
MODELS = STAGING | STORED


class ModelTables(dict):
    """Raw tables and models by name. Unassigned entries are defined lazily on first access."""

    def __init__(self, raw: TableSource):
        super().__init__()
        self.raw = raw

    def __missing__(self, name: str) -> DataFrame:
        model = MODELS.get(name)
        self[name] = model.build(*self.inputs(name)) if model else self.raw_rows(name)
        return self[name]

    def inputs(self, model_name: str) -> list[DataFrame]:
        """Return a model's input DataFrames.

        An intermediate model gets the latest snapshot of its raw table. Tick tables are filtered to
        slots that are live or have overflowing values. Orca's tick model also gets tick spacings.
        """
        primary_input, *other_inputs = input_names = MODELS[model_name].inputs
        if model_name not in INTERMEDIATE:
            return [self[name] for name in input_names]
        latest_df = self.latest_rows(primary_input)
        table = RAW_TABLES[primary_input]
        if table in TICK_TABLES.values():
            latest_df = live_or_too_wide_slots(latest_df, table.venue)
        return [latest_df, *(self.tick_spacings() for _ in other_inputs)]

    def raw_rows(self, name: str) -> DataFrame:
        return self.raw[name]

    def latest_rows(self, name: str) -> DataFrame:
        """Return a raw table's latest snapshot; for tick tables, the latest with a tick array."""
        if RAW_TABLES[name] in TICK_TABLES.values():
            return latest_tick_rows(self[name], RAW_TABLES[name].venue)
        return latest_snapshot(self[name])

    def tick_spacings(self) -> DataFrame:
        return orca.tick_spacings(self[ORCA_POOLS.name])
