"""Pure-Python account serializer and deserializer that shares no code with the library."""

import hashlib
import random

BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
ORCA_PROGRAM = "orcaProgram23456789abcdefghijkmnopqrstuvwxy"
RAYDIUM_PROGRAM = "raydiumProgram23456789abcdefghijkmnopqrstuv"


def _fields_of_type(kind, names: str) -> dict:
    return dict.fromkeys(names.split(), kind)


# A field is 'key', 'bool', an integer type, (count, field), a dict of fields, or a padding length.
_RAYDIUM_RANGE = {
    "poolId": "key",
    **_fields_of_type("i32", "tickLowerIndex tickUpperIndex"),
    **_fields_of_type(
        "u128", "liquidity feeGrowthInside0LastX64 feeGrowthInside1LastX64"
    ),
    **_fields_of_type("u64", "tokenFeesOwed0 tokenFeesOwed1"),
}
_ORCA_REWARD = _fields_of_type("key", "mint vault authority") | _fields_of_type(
    "u128", "emissionsPerSecondX64 growthGlobalX64"
)
_RAYDIUM_REWARD = {
    "rewardState": "u8",
    **_fields_of_type("u64", "openTime endTime lastUpdateTime"),
    "emissionsPerSecondX64": "u128",
    **_fields_of_type("u64", "rewardTotalEmissioned rewardClaimed"),
    **_fields_of_type("key", "tokenMint tokenVault authority"),
    "rewardGrowthGlobalX64": "u128",
}
_ORCA_SLOT = {
    "initialized": "bool",
    "liquidityNet": "i128",
    **_fields_of_type("u128", "liquidityGross feeGrowthOutsideA feeGrowthOutsideB"),
    "rewardGrowthsOutside": (3, "u128"),
}
_RAYDIUM_SLOT = {
    "tick": "i32",
    "liquidityNet": "i128",
    **_fields_of_type(
        "u128", "liquidityGross feeGrowthOutside0X64 feeGrowthOutside1X64"
    ),
    "rewardGrowthsOutsideX64": (3, "u128"),
    "gap": 52,
}
ACCOUNT_FIELDS = {
    "Whirlpool": {
        "whirlpoolsConfig": "key",
        "whirlpoolBump": (1, "u8"),
        "tickSpacing": "u16",
        "tickSpacingSeed": (2, "u8"),
        **_fields_of_type("u16", "feeRate protocolFeeRate"),
        **_fields_of_type("u128", "liquidity sqrtPrice"),
        "tickCurrentIndex": "i32",
        **_fields_of_type("u64", "protocolFeeOwedA protocolFeeOwedB"),
        **_fields_of_type("key", "tokenMintA tokenVaultA"),
        "feeGrowthGlobalA": "u128",
        **_fields_of_type("key", "tokenMintB tokenVaultB"),
        "feeGrowthGlobalB": "u128",
        "rewardLastUpdatedTimestamp": "u64",
        "rewardInfos": (3, _ORCA_REWARD),
    },
    "Position": {
        **_fields_of_type("key", "whirlpool positionMint"),
        "liquidity": "u128",
        **_fields_of_type("i32", "tickLowerIndex tickUpperIndex"),
        "feeGrowthCheckpointA": "u128",
        "feeOwedA": "u64",
        "feeGrowthCheckpointB": "u128",
        "feeOwedB": "u64",
        "rewardInfos": (3, {"growthInsideCheckpoint": "u128", "amountOwed": "u64"}),
    },
    "TickArray": {
        "startTickIndex": "i32",
        "ticks": (88, _ORCA_SLOT),
        "whirlpool": "key",
    },
    "PositionBundle": {"position_bundle_mint": "key", "position_bitmap": (32, "u8")},
    "PoolState": {
        "bump": (1, "u8"),
        **_fields_of_type(
            "key", "ammConfig owner tokenMint0 tokenMint1 tokenVault0 tokenVault1"
        ),
        "observationKey": "key",
        **_fields_of_type("u8", "mintDecimals0 mintDecimals1"),
        "tickSpacing": "u16",
        **_fields_of_type("u128", "liquidity sqrtPriceX64"),
        "tickCurrent": "i32",
        **_fields_of_type("u16", "padding3 padding4"),
        **_fields_of_type("u128", "feeGrowthGlobal0X64 feeGrowthGlobal1X64"),
        **_fields_of_type("u64", "protocolFeesToken0 protocolFeesToken1"),
        **_fields_of_type("u128", "swapInAmountToken0 swapOutAmountToken1"),
        **_fields_of_type("u128", "swapInAmountToken1 swapOutAmountToken0"),
        "status": "u8",
        "padding": (7, "u8"),
        "rewardInfos": (3, _RAYDIUM_REWARD),
        "tickArrayBitmap": (16, "u64"),
        **_fields_of_type("u64", "totalFeesToken0 totalFeesClaimedToken0"),
        **_fields_of_type("u64", "totalFeesToken1 totalFeesClaimedToken1"),
        **_fields_of_type("u64", "fundFeesToken0 fundFeesToken1 openTime recentEpoch"),
        "padding1": (24, "u64"),
        "padding2": (32, "u64"),
    },
    "PersonalPositionState": {
        "gap": 1,
        "nftMint": "key",
        **_RAYDIUM_RANGE,
        "rewardInfos": (3, {"growthInsideLastX64": "u128", "rewardAmountOwed": "u64"}),
    },
    "ProtocolPositionState": {
        "gap": 1,
        **_RAYDIUM_RANGE,
        "rewardGrowthInside": (3, "u128"),
    },
    "TickArrayState": {
        "poolId": "key",
        "startTickIndex": "i32",
        "ticks": (60, _RAYDIUM_SLOT),
    },
    "TickArrayBitmapExtension": {
        "poolId": "key",
        **_fields_of_type(
            (14, (8, "u64")), "positiveTickArrayBitmap negativeTickArrayBitmap"
        ),
    },
}
ACCOUNT_SIZES = dict(
    zip(ACCOUNT_FIELDS, (653, 216, 9988, 72, 1544, 281, 225, 10240, 1832))
)
ACCOUNT_OWNERS = dict(zip(ACCOUNT_FIELDS, [ORCA_PROGRAM] * 4 + [RAYDIUM_PROGRAM] * 5))


def encode_pubkey(key_bytes: bytes) -> str:
    number, digits = int.from_bytes(key_bytes), ""
    while number:
        number, digit = divmod(number, 58)
        digits = BASE58_ALPHABET[digit] + digits
    return "1" * (len(key_bytes) - len(key_bytes.lstrip(b"\0"))) + digits


def decode_pubkey(pubkey: str) -> bytes:
    return sum(
        BASE58_ALPHABET.index(c) * 58**i for i, c in enumerate(reversed(pubkey))
    ).to_bytes(32)


def made_up_key(label: str) -> str:
    return encode_pubkey(hashlib.sha256(label.encode()).digest())


def tag(kind: str) -> bytes:
    return hashlib.sha256(b"account:" + kind.encode()).digest()[:8]


def pack(kind: str, rng: random.Random | None = None, **values) -> bytes:
    """Serialize an account from ``values``. Unset fields are zero, or fuzzed if given ``rng``."""
    return (tag(kind) + _pack(ACCOUNT_FIELDS[kind], values, rng)).ljust(
        ACCOUNT_SIZES[kind], b"\0"
    )


def make_account(kind: str, address: str, timestamp: str, rng=None, **values) -> dict:
    data = pack(kind, rng, **values)
    return {
        "address": address,
        "owner": ACCOUNT_OWNERS[kind],
        "data": data,
        "extraction_timestamp": timestamp,
    }


def make_token_account(
    address: str, timestamp: str, amount: int = 1, decimals: int = 0
) -> dict:
    return {
        "address": address,
        "mint": "mint",
        "owner": "owner",
        "amount": str(amount),
        "decimals": decimals,
        "extraction_timestamp": timestamp,
    }


def decode_valid_accounts(accounts: list[dict], kind: str) -> list[dict]:
    """Return the deduplicated, valid account rows of ``kind`` with decoded ``fields`` added."""
    deduped = {(row["address"], row["extraction_timestamp"]): row for row in accounts}
    return [
        row | {"fields": _unpack(ACCOUNT_FIELDS[kind], row["data"], 8)[0]}
        for row in deduped.values()
        if row["owner"] == ACCOUNT_OWNERS[kind]
        and len(row["data"] or b"") >= ACCOUNT_SIZES[kind]
        and row["data"].startswith(tag(kind))
    ]


def _field_size(field: str) -> int:
    return {"key": 32, "bool": 1}.get(field) or int(field[1:]) // 8


def _pack(field, value, rng: random.Random | None) -> bytes:
    if isinstance(field, dict):
        return b"".join(
            _pack(subfield, (value or {}).get(name), rng)
            for name, subfield in field.items()
        )
    if isinstance(field, tuple):
        items_by_index = dict(enumerate(value or []))
        return b"".join(
            _pack(field[1], items_by_index.get(i), rng) for i in range(field[0])
        )
    size = field if isinstance(field, int) else _field_size(field)
    if value is None:
        return _edge_case_bytes(size, rng) if rng else bytes(size)
    if field == "key":
        return decode_pubkey(value)
    return int(value).to_bytes(size, "little", signed=field[0] == "i")


def _edge_case_bytes(size: int, rng: random.Random) -> bytes:
    """Generate a sign, 64-bit or digit-count boundary value, or random bytes.

    Random bytes may be zero-padded at either end.
    """
    boundary = rng.choice([0, 2**63, 2**64, 2 ** (8 * size - 1), 10**19, 10**38])
    number = rng.choice([1, -1]) * boundary + rng.choice([-1, 0, 1])
    n_zeros = rng.randrange(size)
    return rng.choice(
        [
            (number % 256**size).to_bytes(size, "little"),
            rng.randbytes(size),
            bytes(n_zeros) + rng.randbytes(size - n_zeros),
            rng.randbytes(size - n_zeros) + bytes(n_zeros),
        ]
    )


def _unpack(field, data: bytes, offset: int):
    if isinstance(field, dict):
        record = {"initialized": False} if field is _RAYDIUM_SLOT else {}
        for name, subfield in field.items():
            if isinstance(subfield, int):
                offset += subfield
            else:
                record[name], offset = _unpack(subfield, data, offset)
        return record, offset
    if isinstance(field, tuple):
        items = []
        for _ in range(field[0]):
            item, offset = _unpack(field[1], data, offset)
            items.append(item)
        return items, offset
    end = offset + _field_size(field)
    if field == "key":
        return encode_pubkey(data[offset:end]), end
    number = int.from_bytes(data[offset:end], "little", signed=field[0] == "i")
    return (
        bool(number)
        if field == "bool"
        else number if end - offset <= 4 else str(number)
    ), end
