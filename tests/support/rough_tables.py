"""Generate small synthetic tables in which nearly every row is dirty or an edge case.

Values are sampled from narrow ranges to force ties and collisions. The data deliberately includes
malformed strings, missing keys, duplicate rows, and snapshots missing from individual tables.
"""

import json
import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from poolscope.sources.schemas import FEED_TABLE_SCHEMAS, RAW_TABLES
from poolscope.venues import EMPTY_KEY, TRACKED_MINT
from tests.support import records
from tests.support.account_bytes import (
    ACCOUNT_FIELDS,
    make_account,
    made_up_key,
    make_token_account,
)

# These timestamps span a date boundary, the 30-minute price matching tolerance, and the hour
# skipped by the North American daylight saving time transition.
TIMES = {
    "orca": [
        "2025-03-08 23:00:00",
        "2025-03-08 23:59:59.999999",
        "2025-03-09 00:00:00",
        "2025-03-09 02:15:00.250000",
        "2025-03-09 02:15:00.750000",
        "2025-03-09 04:00:00",
    ],
    "raydium": [
        "2025-03-08 22:30:00",
        "2025-03-08 23:30:00",
        "2025-03-09 01:45:00.500000",
        "2025-03-09 02:50:00",
        "2025-03-09 04:00:00",
    ],
}
LAST_EPOCH_SECOND = 1741492800
INVALID_INTEGERS = [
    None,
    "",
    "abc",
    "1.5",
    "1e3",
    " 12 ",
    "+5",
    "7\n",
    "-",
    "٣",
    "9" * 39,
]


def write_table(
    output_dir: Path, name: str, rows: list[dict], part: str | None = None
) -> None:
    """Write ``{name}.parquet`` as a single file, or add a part file under it if ``part`` is set."""
    if name in RAW_TABLES:
        schema = RAW_TABLES[name].text_schema
        rows = records.to_exported_rows(name, rows)
    else:
        schema = StructType.fromDDL(FEED_TABLE_SCHEMAS[name])
    path = Path(output_dir, f"{name}.parquet", *([f"{part}.parquet"] if part else []))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_empty_tables(output_dir: Path) -> str:
    for name in [*RAW_TABLES, *FEED_TABLE_SCHEMAS]:
        write_table(output_dir, name, [])
    return str(output_dir)


def write_dirty_tables(output_dir: Path, seed: int) -> str:
    generator = _DirtyDataGenerator(seed)
    for venue in TIMES:
        for i in range(7):
            generator.pool_history(venue, f"{venue}{i}", has_pool_rows=i > 0)
        generator.dumps(venue)
    generator.uploads()
    generator.arrivals()
    for name, rows in generator.tables.items():
        if not name.startswith("snapshot_"):
            rows = rows + generator.choices(rows, k=len(rows) // 4)
        write_table(output_dir, name, generator.sample(rows, len(rows)))
    return str(output_dir)


class _DirtyDataGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.tables: dict[str, list[dict]] = defaultdict(list)

    def sometimes(self, probability: float = 0.15) -> bool:
        return self.random() < probability

    def quantity(self, signed: bool = False):
        if self.sometimes(0.12):
            return self.choice(INVALID_INTEGERS)
        magnitude = self.choice(
            [0, 1, 2, 4, 100, "007", 2**63, 10**30 + self.randrange(3)]
        )
        return (
            f"-{magnitude}"
            if self.sometimes(0.5 if signed else 0.03)
            else str(magnitude)
        )

    def counter(self):
        if self.sometimes(0.04):
            return self.choice([*INVALID_INTEGERS, "-1", str(2**128)])
        boundary = self.choice([0, 0, 0, 2**64, 2**127])
        return str(
            (boundary + self.randrange(-(2**66), 2**66) * self.randrange(2)) % 2**128
        )

    def pair(self, generate_value) -> tuple:
        return generate_value(), generate_value()

    def without_some_keys(self, record: dict) -> dict:
        return {key: value for key, value in record.items() if not self.sometimes(0.04)}

    def pool_history(self, venue: str, pool: str, has_pool_rows: bool) -> None:
        spacing = self.choice([1, 60, 20_000])
        mints = self.choice(
            [(TRACKED_MINT, "m")] * 3 + [("m", TRACKED_MINT), ("m", "m")]
        )
        for snapshot_index, time in enumerate(TIMES[venue]):
            if has_pool_rows and not self.sometimes():
                self.tables[f"{venue}_pools_raw"].append(
                    self.state(venue, pool, time, spacing, mints)
                )
            if snapshot_index != 1 and not self.sometimes():
                self.tables[f"{venue}_ticks_raw"].append(
                    self.ticks(venue, pool, time, spacing)
                )
            if snapshot_index != 2 and not self.sometimes():
                self.positions(venue, pool, time, spacing)

    def state(
        self, venue: str, pool: str, time: str, spacing: int, mints: tuple
    ) -> dict:
        tick = self.randrange(-3, 4) * spacing + self.choice([0, 0, -1, 37])
        sqrt_price = (
            self.quantity()
            if self.sometimes()
            else str(int(1.0001 ** (tick / 2 + 0.2) * 2**64))
        )
        tick = None if self.sometimes(0.1) else tick
        common_fields = {
            "reserves": self.pair(self.quantity),
            "liquidity": self.quantity(),
        }
        rewards = [
            {
                "mint" if venue == "orca" else "tokenMint": self.choice(
                    [EMPTY_KEY, None, "r", "s"]
                ),
                "emissions_per_second_x64": self.quantity(),
                "emissionsPerSecondX64": self.quantity(),
                "openTime": str(LAST_EPOCH_SECOND + self.choice([-1, 0, 0, 1])),
                "endTime": str(LAST_EPOCH_SECOND + self.choice([0, 1, 2**64])),
            }
            for _ in range(3)
        ]
        if venue == "orca":
            return records.orca_pool(
                pool,
                time,
                **common_fields,
                tick_spacing=spacing,
                token_mint_a=mints[0],
                token_mint_b=mints[1],
                sqrt_price=sqrt_price,
                tick_current_index=tick,
                protocol_fee_owed_a=self.quantity(),
                fee_growth_global_a=self.counter(),
                fee_growth_global_b=self.counter(),
                reward_infos=None if self.sometimes() else rewards,
            )
        words = ["0", "1", "5", str(2**63), str(2**64 - 1), str(2**64), "-1", "x", None]
        bitmap = {"positiveTickArrayBitmap": [self.choices(words, k=3)]}
        extension = self.choice(
            [None, {"error": "made up"}, records.envelope("e", "Ext", bitmap)]
        )
        return records.raydium_pool(
            pool,
            time,
            **common_fields,
            extension=extension,
            tickSpacing=spacing,
            tokenMint0=mints[0],
            tokenMint1=mints[1],
            sqrtPriceX64=sqrt_price,
            tickCurrent=tick,
            feeGrowthGlobal0X64=self.counter(),
            feeGrowthGlobal1X64=self.counter(),
            swapInAmountToken0=self.quantity(),
            swapInAmountToken1=self.quantity(),
            totalFeesToken0=self.choice([None, "3", "5", str(2**64 - 1)]),
            rewardInfos=None if self.sometimes() else rewards,
            tickArrayBitmap=(
                None if self.sometimes() else self.choices(words, k=self.randrange(4))
            ),
        )

    def ticks(self, venue: str, pool: str, time: str, spacing: int) -> dict:
        def make_slot(tick: int) -> dict:
            if self.sometimes(0.3):
                return (
                    records.orca_slot() if venue == "orca" else records.raydium_slot()
                )
            slot_args = (
                self.quantity(True),
                self.quantity(),
                self.sometimes(0.5),
                self.pair(self.counter),
            )
            if venue == "orca":
                return self.without_some_keys(records.orca_slot(*slot_args))
            return self.without_some_keys(records.raydium_slot(tick, *slot_args))

        start_offsets = self.choice([[], [-3], [0, -3], [0, -3], [0, -3], [0, -2, 0]])
        if venue == "orca" and time == TIMES[venue][-2]:
            start_offsets = []
        arrays = [
            (
                s * spacing,
                (
                    None
                    if self.sometimes(0.08)
                    else [make_slot((s + i) * spacing) for i in range(3)]
                ),
            )
            for s in start_offsets
        ]
        if venue == "orca":
            row = records.orca_ticks(pool, time, *arrays)
            return row | {"tick_arrays": None} if self.sometimes(0.05) else row
        row = records.raydium_ticks(pool, time, *arrays)
        for tick_array in row["tickArrays"].values():
            if self.sometimes():
                del tick_array["parsed"]["data"]["poolId"]
            tick_array["parsed"] = self.without_some_keys(tick_array["parsed"])
        text = records.to_compact_json(row["tickArrays"])
        malformed_json = [
            None,
            "",
            text[:-1],
            text[: len(text) // 2],
            f"{text} x",
            f"{text},{text}",
        ]
        return (
            row | {"tickArrays": self.choice(malformed_json)}
            if self.sometimes()
            else row
        )

    def positions(self, venue: str, pool: str, time: str, spacing: int) -> None:
        seen_ranges = set()
        for i in range(8):
            if self.sometimes(0.25):
                continue
            lower = i % 4 - 3
            bounds = (
                lower * spacing,
                (lower + (1 if self.sometimes() else 2)) * spacing,
            )
            liquidity = self.quantity() if self.sometimes(0.5) else 2
            args = (
                pool,
                time,
                bounds,
                liquidity,
                self.pair(self.counter),
                self.pair(self.quantity),
            )
            if venue == "orca":
                self.tables["orca_positions_raw"].append(
                    records.orca_position(f"{pool}-{i}", *args)
                )
                continue
            row = records.raydium_position(f"{pool}-{i}", *args)
            if not self.sometimes():
                self.tables["raydium_personal_position_raw"].append(row)
            if (
                bounds not in seen_ranges
                and time != TIMES[venue][0]
                and not self.sometimes()
            ):
                seen_ranges.add(bounds)
                self.tables["raydium_pools_positions_raw"].append(row)

    def dumps(self, venue: str) -> None:
        mints = [TRACKED_MINT] * 8 + [made_up_key(f"mint {i}") for i in range(24)]
        for time in TIMES[venue][3:5]:
            rows = []
            for i in range(24):
                pool = made_up_key(f"{venue} pool {i}")
                vaults = [made_up_key(f"{pool} vault {side}") for side in range(2)]
                mint_vaults = list(zip(self.choices(mints, k=2), vaults))
                rows += self.pool_accounts(venue, pool, time, mint_vaults)
                self.tables["token_accounts"] += [
                    make_token_account(
                        vault,
                        time,
                        self.choice([0, 5, 1500, 2**64 - 1]),
                        self.randrange(5),
                    )
                    for vault in vaults
                    if not self.sometimes(0.1)
                ]
            self.tables["accounts"] += map(self.perhaps_spoiled, rows)
        if venue == "orca":
            self.tables["accounts"] += [
                make_account(kind, made_up_key(f"{kind} {i}"), TIMES[venue][0], self)
                for kind in ACCOUNT_FIELDS
                for i in range(4)
            ]

    def pool_accounts(
        self, venue: str, pool: str, time: str, mint_vaults: list[tuple]
    ) -> list[dict]:
        def make_child(kind: str, index: int, rng=self, **fields) -> dict:
            foreign_key = {"whirlpool" if venue == "orca" else "poolId": pool}
            return make_account(
                kind,
                made_up_key(f"{pool} {kind} {index}"),
                time,
                rng,
                **foreign_key,
                **fields,
            )

        def make_slots(start: int) -> list[dict]:
            random_fields = ("initialized", "liquidityGross")
            return [
                {
                    "tick": start + i // 2,
                    "liquidityNet": self.choice([0, 3, -(10**30), 2**127 - 1]),
                }
                | {name: self.randrange(3) for name in random_fields}
                for i in range(4)
            ]

        state = {
            "tickSpacing": 2,
            "liquidity": self.choice([0, 7, 7, 2**128 - 1, 2**128 - 2]),
        }
        sqrt_price = self.choice([0, 2**63, 2**64, 3 * 2**64, 2**100])
        for side, (mint, vault) in zip("AB" if venue == "orca" else "01", mint_vaults):
            state |= {f"tokenMint{side}": mint, f"tokenVault{side}": vault}
        start_ticks = self.sample(
            [-61560, -61440, -120, 0, 7, 120, 61320, 61440], self.randrange(5)
        )
        kind = "TickArray" if venue == "orca" else "TickArrayState"
        rows = [
            make_child(kind, s, None, startTickIndex=s, ticks=make_slots(s))
            for s in start_ticks
        ]
        if venue == "orca":
            rows.append(
                make_account(
                    "Whirlpool", pool, time, self, **state, sqrtPrice=sqrt_price
                )
            )
            kinds = ["Position"]
        else:
            rows.append(
                make_account(
                    "PoolState", pool, time, self, **state, sqrtPriceX64=sqrt_price
                )
            )
            kinds = [
                "PersonalPositionState",
                "ProtocolPositionState",
                "TickArrayBitmapExtension",
            ]
        return rows + [
            make_child(kind, n) for kind in kinds for n in range(self.randrange(3))
        ]

    def perhaps_spoiled(self, row: dict) -> dict:
        data = row["data"]
        corrupt_data = [
            None,
            b"",
            data[:7],
            data[:8],
            data[:-1],
            data + b"\1",
            bytes(8) + data[8:],
        ]
        if self.sometimes(0.03):
            return row | {"owner": row["owner"].upper()}
        return row | {"data": self.choice(corrupt_data)} if self.sometimes() else row

    def uploads(self) -> None:
        for name, table in RAW_TABLES.items():
            for hour, time in enumerate([*TIMES[table.venue], TIMES[table.venue][-1]]):
                rows = [
                    row | {"surplus": [1]}
                    for row in self.tables[name]
                    if row["extraction_timestamp"] == time
                    and not isinstance(row.get("tickArrays"), str)
                ]
                body = json.dumps(rows, indent=self.choice([None, 2]))
                key = (
                    f"{table.folder}/Tok3n_2025-03-09_0{hour}-00-00_{table.suffix}.json"
                )
                if self.sometimes(0.3):
                    corrupt = [
                        body[:-1],
                        body[: len(body) // 2],
                        f"{body}]",
                        f"{body[:-1]}, null]",
                    ]
                    body = self.choice(
                        [None, " ", "<html>", "{}", "null", "[1]", " [\n] ", *corrupt]
                    )
                if self.sometimes():
                    replacements = [
                        ("json", "JSON"),
                        ("Tok3n", "T0ken"),
                        ("03-09", "02-30"),
                        ("/", "//"),
                    ]
                    key = self.choice(
                        [key.replace(*pair) for pair in replacements]
                        + [f"{key}\n", f"x/{key}"]
                    )
                landed_at = datetime(2025, 3, 9) + timedelta(
                    minutes=self.randrange(600)
                )
                self.tables["snapshot_files"].append(
                    {"object_key": key, "landed_at": landed_at, "body": body}
                )

    def arrivals(self) -> None:
        snapshots = [
            (venue, time)
            for venue in TIMES
            for time in [*TIMES[venue], "2026-01-01 00:00:00"]
        ]
        for event_id, (venue, time) in enumerate(self.choices(snapshots, k=12)):
            arrived_at = datetime(2025, 3, 9, self.randrange(5))
            self.tables["snapshot_arrivals"].append(
                {
                    "event_id": event_id,
                    "venue": venue,
                    "extraction_timestamp": time,
                    "arrived_at": arrived_at,
                }
            )
