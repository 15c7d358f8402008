"""Flatten raw tick rows, each holding a whole pool, into tick arrays, slots and live ticks.

Unused slots make up nearly all of the raw history by size. These transformations therefore run in
the scan stage, so that only the few live slots are shuffled.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.functions.json_text import is_text, strict_from_json_sql
from poolscope.functions.numbers import parse_integer_sql, parse_status_sql
from poolscope.operators.snapshots import latest_snapshot_where, snapshot_time
from poolscope.venues import ORCA, RAYDIUM, TIMESTAMP_COL

# Identifies a slot. Duplicate raw rows produce duplicate keys.
SLOT_KEY = ["row_pool", "pool", TIMESTAMP_COL, "array_no", "slot_no"]


@dataclass(frozen=True)
class SlotFields:
    """Venue-specific field names of a tick slot."""

    net: str
    gross: str
    fee_outside_a: str
    fee_outside_b: str
    rewards: str
    stores_tick: bool

    @property
    def amounts(self) -> list[str]:
        return [self.net, self.gross, self.fee_outside_a, self.fee_outside_b]

    @property
    def ddl(self) -> str:
        amounts = ", ".join(f"{name}: string" for name in self.amounts)
        return f"struct<initialized: boolean, tick: int, {amounts}>"

    @property
    def unused_text(self) -> str:
        """The compact JSON of a slot that was never used."""
        slot = {"initialized": False, **({"tick": 0} if self.stores_tick else {})}
        slot |= dict.fromkeys(self.amounts, "0") | {self.rewards: ["0", "0", "0"]}
        return json.dumps(slot, separators=(",", ":"))


SLOT_FIELDS = {
    ORCA: SlotFields(
        net="liquidity_net",
        gross="liquidity_gross",
        fee_outside_a="fee_growth_outside_a",
        fee_outside_b="fee_growth_outside_b",
        rewards="reward_growths_outside",
        stores_tick=False,
    ),
    RAYDIUM: SlotFields(
        net="liquidityNet",
        gross="liquidityGross",
        fee_outside_a="feeGrowthOutside0X64",
        fee_outside_b="feeGrowthOutside1X64",
        rewards="rewardGrowthsOutsideX64",
        stores_tick=True,
    ),
}


def nullify_unused_slots_sql(json_sql: str, venue: str) -> str:
    """Build a SQL expression that replaces each unused slot in tick JSON with ``null``.

    The source arrays never contain nulls. The replacement preserves slot positions and reduces the
    JSON to about a tenth of its size. Unused slots serialized differently are parsed as usual.
    """
    return f"replace({json_sql}, '{SLOT_FIELDS[venue].unused_text}', 'null')"


def _array_list(ticks_raw: DataFrame, venue: str, with_slots: bool = True) -> Column:
    """Return a raw row's tick arrays as an array column, from typed input or a JSON string."""
    slots_ddl = f", ticks: array<{SLOT_FIELDS[venue].ddl}>" if with_slots else ""
    column = "tick_arrays" if venue == ORCA else "tickArrays"
    if not is_text(ticks_raw, column):
        if venue == ORCA:
            # Selecting a single field lets nested column pruning skip the slots.
            return F.col(column if with_slots else f"{column}.start_tick_index")
        return F.map_values(column)
    json_sql = nullify_unused_slots_sql(column, venue)
    if venue == ORCA:
        return F.expr(
            f"from_json({json_sql}, 'array<struct<start_tick_index: int{slots_ddl}>>')"
        )
    data_ddl = f"struct<poolId: string, startTickIndex: int{slots_ddl}>"
    map_sql = strict_from_json_sql(
        json_sql, f"map<string, struct<parsed: struct<data: {data_ddl}>>>"
    )
    return F.expr(f"map_values({map_sql})")


def tick_array_count(ticks_raw: DataFrame, venue: str) -> Column:
    """Count the tick arrays in a raw row. Null, empty or truncated collections count as 0."""
    return F.coalesce(
        F.array_size(_array_list(ticks_raw, venue, with_slots=False)), F.lit(0)
    )


def latest_tick_rows(ticks_raw: DataFrame, venue: str) -> DataFrame:
    """Return the raw rows of the latest snapshot that has a tick array, skipping empty runs."""
    return latest_snapshot_where(ticks_raw, tick_array_count(ticks_raw, venue) > 0)


def unnest_tick_arrays(ticks_raw: DataFrame, venue: str) -> DataFrame:
    """Explode raw rows into one row per tick array, keeping duplicates.

    ``row_pool`` is the pool of the raw row. ``pool`` is the pool the ticks are attributed to:
    ``row_pool`` on Orca, and the array's own ``poolId`` on Raydium ('' if missing).
    """
    arrays = ticks_raw.select(
        F.col("pool").alias("row_pool"),
        snapshot_time(),
        F.posexplode(_array_list(ticks_raw, venue)).alias("array_no", "item"),
    )
    if venue == ORCA:
        pool = "row_pool"
        start = "item.start_tick_index"
        slots = "item.ticks"
    else:
        pool = "coalesce(item.parsed.data.poolId, '')"
        start = "item.parsed.data.startTickIndex"
        slots = "item.parsed.data.ticks"
    return arrays.selectExpr(
        "row_pool",
        f"{pool} AS pool",
        TIMESTAMP_COL,
        "array_no",
        f"{start} AS start_tick",
        f"{slots} AS slots",
    )


def unnest_tick_slots(
    ticks_raw: DataFrame, venue: str, keep_empty: bool = False
) -> DataFrame:
    """Explode raw rows into one row per ``slot`` with a zero-based ``slot_no``, keeping duplicates.

    An unused ``slot`` may be null. With ``keep_empty``, an array without slots produces one row.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    arrays = unnest_tick_arrays(ticks_raw, venue)
    return arrays.select("*", explode("slots").alias("slot_no", "slot")).drop("slots")


def is_live(venue: str) -> Column:
    """Return whether ``slot`` is a live tick.

    Raydium accounts do not store ``initialized``, so gross liquidity is also checked there to keep
    ticks whose liquidity nets to zero.
    """
    fields = SLOT_FIELDS[venue]
    amounts = [
        f"slot.{name}" for name in [fields.net, *[fields.gross] * (venue == RAYDIUM)]
    ]
    conditions = (
        f"{amount} != '0' AND {parse_integer_sql(amount)} != 0" for amount in amounts
    )
    return F.expr(f"coalesce(slot.initialized OR {' OR '.join(conditions)}, false)")


def live_slots(
    ticks_raw: DataFrame, venue: str, mark_arrays: bool = False
) -> DataFrame:
    """Return the live slots with typed amounts, keeping duplicates.

    With ``mark_arrays``, every tick array produces at least one row, which may not be ``live``.
    This distinguishes a pool whose ticks were all emptied from a pool that was not fetched.
    """
    slots = unnest_tick_slots(ticks_raw, venue, mark_arrays).withColumn(
        "live", is_live(venue)
    )
    filtered = slots.filter(
        "live OR coalesce(slot_no, 0) = 0" if mark_arrays else "live"
    )
    return filtered.selectExpr(
        *_typed_slot(venue),
        f"slot.{SLOT_FIELDS[venue].fee_outside_a} AS fee_outside_a",
        f"slot.{SLOT_FIELDS[venue].fee_outside_b} AS fee_outside_b",
    )


def live_or_too_wide_slots(ticks_raw: DataFrame, venue: str) -> DataFrame:
    """Return the slots that are ``live`` or whose net or gross liquidity overflows when parsed.

    Overflowing values are kept as strings in ``wide_net`` or ``wide_gross``. The result covers
    everything a refresh needs from a snapshot for its tables and reports.
    """
    fields = SLOT_FIELDS[venue]
    paths = {"wide_net": f"slot.{fields.net}", "wide_gross": f"slot.{fields.gross}"}
    overflows = {
        name: f"{parse_status_sql(path)} = 'too_wide'" for name, path in paths.items()
    }
    slots = unnest_tick_slots(ticks_raw, venue).withColumn("live", is_live(venue))
    return slots.filter(" OR ".join(["live", *overflows.values()])).selectExpr(
        *_typed_slot(venue),
        *(
            f"if({overflows[name]}, {path}, NULL) AS {name}"
            for name, path in paths.items()
        ),
    )


def _typed_slot(venue: str) -> list[str]:
    fields = SLOT_FIELDS[venue]
    return [
        *SLOT_KEY,
        "live",
        "start_tick",
        f"bigint({'coalesce(slot.tick, 0)' if fields.stores_tick else 'NULL'}) AS tick_index",
        f"{parse_integer_sql(f'slot.{fields.net}')} AS liquidity_net",
        f"{parse_integer_sql(f'slot.{fields.gross}')} AS liquidity_gross",
    ]


def slot_tick_index() -> Column:
    """Derive the tick index, which Orca does not store, from the slot position and tick spacing."""
    return F.expr("start_tick + slot_no * CAST(tick_spacing AS BIGINT)")


def attach_tick_spacing(slots: DataFrame, spacings: DataFrame) -> DataFrame:
    """Add ``tick_spacing`` and ``tick_index`` to Orca slots. Both are null for an unknown pool."""
    return slots.join(spacings, "pool", "left").withColumn(
        "tick_index", slot_tick_index()
    )
