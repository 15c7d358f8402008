"""Row-by-row Python reference implementations of the jobs that have no SQL definition."""

import json
import re
from collections import defaultdict
from decimal import Decimal

from poolscope.venues import TRACKED_MINT, TIMESTAMP_COL
from tests.support.account_bytes import ACCOUNT_SIZES, decode_valid_accounts
from tests.support.compare import read_table_rows


def try_parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("-?[0-9]{1,38}", text) else None


def snake(value):
    """Recursively convert decoded field names to snake_case."""
    if isinstance(value, dict):
        return {
            re.sub("([A-Z])", r"_\1", name).lower(): snake(v)
            for name, v in value.items()
        }
    return list(map(snake, value)) if isinstance(value, list) else value


def build_raw_tables(data_dir: str) -> dict[str, list[dict]]:
    """Build the seven raw tables for the tracked mint from the account dumps in ``data_dir``."""
    accounts = read_table_rows(data_dir, "accounts")
    vaults = {
        (row["address"], row[TIMESTAMP_COL]): row
        for row in read_table_rows(data_dir, "token_accounts")
    }
    tables = defaultdict(list)

    def decode_exact_size(kind: str) -> list[dict]:
        return [
            row
            for row in decode_valid_accounts(accounts, kind)
            if len(row["data"]) == ACCOUNT_SIZES[kind]
        ]

    def filter_by_pool(rows: list[dict], pool: dict) -> list[dict]:
        def get_pool_address(row: dict) -> str:
            return row["fields"].get("whirlpool") or row["fields"]["poolId"]

        matches = [
            row
            for row in rows
            if (get_pool_address(row), row[TIMESTAMP_COL])
            == (pool["address"], pool[TIMESTAMP_COL])
        ]
        return sorted(
            matches,
            key=lambda row: (row["fields"].get("startTickIndex"), row["address"]),
        )

    def iter_tracked_pools(kind: str, sides: str):
        for pool in decode_exact_size(kind):
            if TRACKED_MINT in [pool["fields"][f"tokenMint{side}"] for side in sides]:
                yield pool, [
                    vaults.get((pool["fields"][f"tokenVault{s}"], pool[TIMESTAMP_COL]))
                    for s in sides
                ]

    def to_parsed_account(row: dict, kind: str) -> dict:
        parsed = {"name": kind, "data": row["fields"], "type": "account"}
        metadata = {"program": "raydium_amm_v3", "space": len(row["data"])}
        return {"address": row["address"], "parsed": parsed, **metadata}

    tick_arrays, positions = decode_valid_accounts(
        accounts, "TickArray"
    ), decode_exact_size("Position")
    for pool, pool_vaults in iter_tracked_pools("Whirlpool", "AB"):
        if not all(pool_vaults):
            continue
        state = snake(pool["fields"]) | {
            "pubkey": pool["address"],
            "token": TRACKED_MINT,
        }
        state["reward_last_updated_timestamp"] = Decimal(
            state["reward_last_updated_timestamp"]
        )
        record = {"whirlpool": state, TIMESTAMP_COL: pool[TIMESTAMP_COL]}
        for side, vault in zip("ab", pool_vaults):
            vault_fields = vault.keys() - {"address", "decimals", TIMESTAMP_COL}
            record[f"token_vault_{side}_amount"] = {
                name: vault[name] for name in vault_fields
            }
        tables["orca_pools_raw"].append(record)
        array_records = [
            snake(row["fields"]) | {"pubkey": row["address"]}
            for row in filter_by_pool(tick_arrays, pool)
        ]
        tables["orca_ticks_raw"].append(
            {
                "pool": pool["address"],
                "tick_arrays": array_records,
                TIMESTAMP_COL: pool[TIMESTAMP_COL],
            }
        )
        for row in filter_by_pool(positions, pool):
            fields = {
                n.replace("checkpoint", "ckpt"): v
                for n, v in snake(row["fields"]).items()
            }
            tables["orca_positions_raw"].append(
                fields | {"pubkey": row["address"], TIMESTAMP_COL: row[TIMESTAMP_COL]}
            )

    tick_arrays = decode_valid_accounts(accounts, "TickArrayState")
    extensions = decode_valid_accounts(accounts, "TickArrayBitmapExtension")
    positions = {
        "raydium_pools_positions_raw": decode_exact_size("ProtocolPositionState"),
        "raydium_personal_position_raw": decode_exact_size("PersonalPositionState"),
    }
    for pool, pool_vaults in iter_tracked_pools("PoolState", "01"):
        for name, rows in positions.items():
            tables[name] += [
                row["fields"] | {TIMESTAMP_COL: row[TIMESTAMP_COL]}
                for row in filter_by_pool(rows, pool)
            ]
        if not all(pool_vaults):
            continue
        state = pool["fields"]
        array_span = 60 * state["tickSpacing"]
        bitmap = sum(
            int(word) << 64 * i for i, word in enumerate(state["tickArrayBitmap"])
        )
        arrays_by_address = {}
        for row in filter_by_pool(tick_arrays, pool):
            array_index, offset = divmod(row["fields"]["startTickIndex"], array_span)
            if array_index not in range(-512, 512) or (
                offset == 0 and bitmap >> (array_index + 512) & 1
            ):
                arrays_by_address[row["address"]] = to_parsed_account(
                    row, "TickArrayState"
                )
        tables["raydium_ticks_raw"].append(
            {
                "pool": pool["address"],
                "tickArrays": arrays_by_address,
                TIMESTAMP_COL: pool[TIMESTAMP_COL],
            }
        )
        record = {
            "timestamp": pool[TIMESTAMP_COL],
            "pool": to_parsed_account(pool, "PoolState"),
            "extension": None,
            "currentTick": state["tickCurrent"],
            "tickSpacing": state["tickSpacing"],
            "currentArrayStart": state["tickCurrent"] // array_span * array_span,
            TIMESTAMP_COL: pool[TIMESTAMP_COL],
        }
        for row in filter_by_pool(extensions, pool)[:1]:
            record["extension"] = to_parsed_account(row, "TickArrayBitmapExtension") | {
                "error": None
            }
        for side, vault in enumerate(pool_vaults):
            record[f"tokenVault{side}"] = {
                "address": vault["address"],
                "balance": vault["amount"],
                "decimals": vault["decimals"],
                "amount": f"{Decimal(vault['amount']).scaleb(-vault['decimals']).normalize():f}",
            }
        tables["raydium_pools_raw"].append(record)
    return tables


def current_curves(tables: dict[str, list[dict]]) -> list[dict]:
    """Compute both venues' latest depth curves from typed raw rows, deduplicating tick rows."""
    spacings = {
        r["whirlpool"]["pubkey"]: r["whirlpool"]["tick_spacing"]
        for r in tables["orca_pools_raw"]
    }
    ticks = defaultdict(list)

    def get_latest_rows(table_name: str, column: str):
        timestamp = max(
            (row[TIMESTAMP_COL] for row in tables[table_name] if row.get(column)),
            default=None,
        )
        return {
            row["pool"]: row
            for row in tables[table_name]
            if row[TIMESTAMP_COL] == timestamp and row.get(column)
        }.values()

    for row in get_latest_rows("orca_ticks_raw", "tick_arrays"):
        for array in row["tick_arrays"] if row["pool"] in spacings else []:
            for slot_index, slot in enumerate(array["ticks"] or []):
                net = try_parse_int(slot.get("liquidity_net"))
                if slot.get("initialized") or net:
                    tick_index = (
                        array["start_tick_index"] + slot_index * spacings[row["pool"]]
                    )
                    ticks["orca", row["pool"]].append((tick_index, net is None, net))
    for row in get_latest_rows("raydium_ticks_raw", "tickArrays"):
        for account in row["tickArrays"].values():
            data = account["parsed"].get("data", {})
            for slot in data.get("ticks") or []:
                net = try_parse_int(slot.get("liquidityNet"))
                if (
                    slot.get("initialized")
                    or net
                    or try_parse_int(slot.get("liquidityGross"))
                ):
                    pool = data.get("poolId", "")
                    ticks["raydium", pool].append(
                        (slot.get("tick", 0), net is None, net)
                    )

    curves = []
    for (venue, pool), pool_ticks in ticks.items():
        total = None
        for tick_index, _, net in sorted(pool_ticks):
            total = total if net is None else (total or 0) + net
            curves.append(
                {
                    "venue": venue,
                    "pool": pool,
                    "tick_index": tick_index,
                    "active_liquidity": total,
                }
            )
    return curves


def uncollected_fees(data_dir: str) -> list[dict]:
    def try_parse_u128(text: str | None) -> int | None:
        is_valid = text and re.fullmatch("[0-9]{1,39}", text) and int(text) < 2**128
        return int(text) if is_valid else None

    def compute_fee(liquidity, owed, tick, bounds, counters) -> int | None:
        if owed is None or liquidity is None:
            return None
        if liquidity != 0:
            if tick is None or None in counters:
                return None
            global_growth, lower_outside, upper_outside, checkpoint = counters
            below = (
                lower_outside if tick >= bounds[0] else global_growth - lower_outside
            )
            above = upper_outside if tick < bounds[1] else global_growth - upper_outside
            owed += (
                liquidity
                * ((global_growth - below - above - checkpoint) % 2**128)
                // 2**64
            )
        return owed if 0 <= owed < 2**64 else None

    pool_states = {}
    growth_outside = defaultdict(list)
    for row in read_table_rows(data_dir, "orca_pools_raw"):
        state = json.loads(row["whirlpool"])
        growth = [state.get(f"fee_growth_global_{side}") for side in "ab"]
        pool_states["orca", state["pubkey"], row[TIMESTAMP_COL]] = (
            state["tick_current_index"],
            growth,
            state["tick_spacing"],
        )
    for row in read_table_rows(data_dir, "raydium_pools_raw"):
        pool = json.loads(row["pool"])
        state = pool["parsed"]["data"]
        growth = [state.get(f"feeGrowthGlobal{side}X64") for side in "01"]
        pool_states["raydium", pool["address"], row[TIMESTAMP_COL]] = (
            state["tickCurrent"],
            growth,
            None,
        )
    for pool, payload, timestamp in {
        tuple(row.values()) for row in read_table_rows(data_dir, "orca_ticks_raw")
    }:
        for array in (
            json.loads(payload or "[]")
            if ("orca", pool, timestamp) in pool_states
            else []
        ):
            for slot_index, slot in enumerate(array["ticks"] or []):
                if slot.get("initialized") or try_parse_int(slot.get("liquidity_net")):
                    tick_index = (
                        array["start_tick_index"]
                        + slot_index * pool_states["orca", pool, timestamp][2]
                    )
                    pair = [slot.get(f"fee_growth_outside_{side}") for side in "ab"]
                    growth_outside["orca", pool, timestamp, tick_index].append(pair)
    for _, payload, timestamp in {
        tuple(row.values()) for row in read_table_rows(data_dir, "raydium_ticks_raw")
    }:
        for account in (try_parse_json(payload) or {}).values():
            data = account["parsed"].get("data", {})
            for slot in data.get("ticks") or []:
                amounts = [
                    try_parse_int(slot.get(name))
                    for name in ("liquidityNet", "liquidityGross")
                ]
                if slot.get("initialized") or any(amounts):
                    pair = [slot.get(f"feeGrowthOutside{side}X64") for side in "01"]
                    growth_outside[
                        "raydium",
                        data.get("poolId", ""),
                        timestamp,
                        slot.get("tick", 0),
                    ].append(pair)

    position_columns = {
        (
            "orca",
            "orca_positions_raw",
        ): "pubkey whirlpool tick_lower_index tick_upper_index "
        "fee_growth_ckpt_a fee_growth_ckpt_b fee_owed_a fee_owed_b",
        (
            "raydium",
            "raydium_personal_position_raw",
        ): "nftMint poolId tickLowerIndex tickUpperIndex "
        "feeGrowthInside0LastX64 feeGrowthInside1LastX64 tokenFeesOwed0 tokenFeesOwed1",
    }
    results = {}
    for (venue, table), column_names in position_columns.items():
        rows = read_table_rows(data_dir, table)
        timestamp = max(row[TIMESTAMP_COL] for row in rows)
        for row in (row for row in rows if row[TIMESTAMP_COL] == timestamp):
            position_id, pool, lower, upper, *fee_values = (
                row[column] for column in column_names.split()
            )
            tick, growth, _ = pool_states.get(
                (venue, pool, timestamp), (None, [None, None], None)
            )
            boundary_matches = [
                growth_outside[venue, pool, timestamp, bound]
                for bound in (lower, upper)
            ]
            growth_pairs = [
                growth,
                *(
                    matches[0] if len(matches) == 1 else [None, None]
                    for matches in boundary_matches
                ),
                fee_values[:2],
            ]
            results[venue, position_id] = {
                "venue": venue,
                "position_id": position_id,
                "pool": pool,
            }
            for side_index, side in enumerate("ab"):
                counters = [try_parse_u128(pair[side_index]) for pair in growth_pairs]
                amounts = try_parse_int(row["liquidity"]), try_parse_int(
                    fee_values[2 + side_index]
                )
                results[venue, position_id][f"fees_{side}"] = compute_fee(
                    *amounts, tick, (lower, upper), counters
                )
    return list(results.values())


def try_parse_json(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def graph_pools(data_dir: str) -> list[tuple]:
    """Return (pool, mint A, mint B, liquidity, sqrt price) from each venue's latest pool snapshot."""
    accounts = read_table_rows(data_dir, "accounts")
    pools = []
    for kind, field_names in {
        "Whirlpool": ("tokenMintA", "tokenMintB", "liquidity", "sqrtPrice"),
        "PoolState": ("tokenMint0", "tokenMint1", "liquidity", "sqrtPriceX64"),
    }.items():
        rows = decode_valid_accounts(accounts, kind)
        timestamp = max(row[TIMESTAMP_COL] for row in rows)
        pools += [
            (r["address"], *map(r["fields"].get, field_names))
            for r in rows
            if r[TIMESTAMP_COL] == timestamp
        ]
    return pools


def connected_components(pools: list[tuple]) -> list[dict]:
    components = {mint: {mint} for pool in pools for mint in pool[1:3]}
    for _, mint_a, mint_b, liquidity, _ in pools:
        if int(liquidity):
            merged = components[mint_a] | components[mint_b]
            components |= dict.fromkeys(merged, merged)
    return [
        {"mint": m, "component": min(c), "component_size": len(c)}
        for m, c in components.items()
    ]


def routed_prices(pools: list[tuple], quote_mint: str) -> list[dict]:
    visited = {
        quote_mint: {"mint": quote_mint, "hops": 0, "via_pool": None, "price": 1.0}
    }
    routable_pools = [pool for pool in pools if int(pool[3]) and int(pool[4])]
    while True:
        frontier = {}
        for pool, mint_a, mint_b, _, sqrt_price in sorted(
            routable_pools, key=lambda pool: (-int(pool[3]), pool[0])
        ):
            rate = (int(sqrt_price) / 2**64) ** 2
            for mint, neighbor, factor in (
                (mint_a, mint_b, rate),
                (mint_b, mint_a, 1 / rate),
            ):
                if neighbor in visited and mint not in visited and mint not in frontier:
                    hops = visited[neighbor]["hops"] + 1
                    price = visited[neighbor]["price"] * factor
                    frontier[mint] = {
                        "mint": mint,
                        "hops": hops,
                        "via_pool": pool,
                        "price": price,
                    }
        if not frontier:
            return list(visited.values())
        visited |= frontier
