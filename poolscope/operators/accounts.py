"""Filter, classify and decode the accounts in a dump.

``accounts`` has ``address``, ``owner``, ``data`` and ``extraction_timestamp``. An account is
*valid* if its owner and discriminator match a layout and it is at least that layout's size. The
input contains duplicates, so operators deduplicate after selecting the rows and columns they need.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.functions.base58 import KEY_BYTES, decode_key, to_base58
from poolscope.functions.binary import Cursor, key_column, reverse_bytes_sql
from poolscope.sources.layouts import (
    LAYOUTS,
    POOL_LAYOUTS,
    DISCRIMINATOR_SIZE,
    AccountLayout,
    PoolLayout,
)
from poolscope.venues import DEFAULT_PROGRAMS, PROGRAM_LABELS, TIMESTAMP_COL, Programs


def key_at(offset: int) -> Column:
    """Return the 32-byte key at a zero-based offset in ``data``."""
    return F.substring("data", offset + 1, KEY_BYTES)


def has_key_at(offset: int, key: str) -> Column:
    key_bytes = decode_key(key)
    if key_bytes is None:
        raise ValueError(f"{key!r} is not a base58 key of {KEY_BYTES} bytes")
    return key_at(offset) == F.lit(key_bytes)


def is_valid_account(
    layout: AccountLayout, programs: Programs, exact_size: bool = False
) -> Column:
    """Check whether a row is a valid account of ``layout``; ``exact_size`` rejects oversized ones."""
    size_matches = f"length(data) {'=' if exact_size else '>='} {layout.size}"
    discriminator_matches = (
        f"substring(data, 1, {DISCRIMINATOR_SIZE}) = X'{layout.tag.hex()}'"
    )
    return (F.col("owner") == programs[layout.venue]) & F.expr(
        f"{size_matches} AND {discriminator_matches}"
    )


def token_side(layout: PoolLayout, token: str) -> Column:
    """Return which side of a pool holds ``token``: 'a', 'b', 'both' or null."""
    matches_a, matches_b = (
        has_key_at(layout.offset(mint), token) for mint in layout.mints
    )
    return (
        F.when(matches_a & matches_b, "both").when(matches_a, "a").when(matches_b, "b")
    )


def scan_program_accounts(
    accounts: DataFrame, program: str, size: int, offset: int, key: str
) -> DataFrame:
    """Return accounts owned by ``program`` with exactly ``size`` bytes and ``key`` at ``offset``."""
    matches_owner_and_size = (F.col("owner") == program) & (F.length("data") == size)
    return accounts.filter(matches_owner_and_size & has_key_at(offset, key)).distinct()


def lookup_accounts(addresses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join ``addresses`` to ``accounts`` on ``address`` within the same dump.

    Deduplication is left to the caller, since there are far fewer rows to shuffle after the join.
    """
    return addresses.join(accounts, ["address", TIMESTAMP_COL])


def pools_for_token(
    accounts: DataFrame, token: str, programs: Programs = DEFAULT_PROGRAMS
) -> DataFrame:
    """Find both venues' pools that trade ``token`` in one scan, matching on size and key offset.

    The discriminator is not checked, so a non-pool account with the same size and key also matches.
    """
    matches = [
        F.when(
            (F.col("owner") == programs[venue]) & (F.length("data") == layout.size),
            F.struct(
                F.lit(venue).alias("venue"), token_side(layout, token).alias("side")
            ),
        )
        for venue, layout in POOL_LAYOUTS.items()
    ]
    return (
        accounts.filter(F.col("owner").isin(*programs.values()))
        .withColumn("match", F.coalesce(*matches))
        .filter("match.side IS NOT NULL")
        .select("address", TIMESTAMP_COL, "match.*")
        .distinct()
    )


def inspect_accounts(
    accounts: DataFrame, programs: Programs = DEFAULT_PROGRAMS
) -> DataFrame:
    """Add the account type ``name``, ``program``, ``space`` and a rejection ``reason`` (null if valid)."""

    def match_account_type(venue: str) -> Column:
        branches = " ".join(
            f"WHEN X'{layout.tag.hex()}' THEN named_struct('name', '{layout.name}', "
            f"'program', '{PROGRAM_LABELS[venue]}', 'size', {layout.size})"
            for layout in LAYOUTS
            if layout.venue == venue
        )
        account_type = F.expr(
            f"CASE substring(data, 1, {DISCRIMINATOR_SIZE}) {branches} END"
        )
        return F.when(F.col("owner") == programs[venue], account_type)

    validation_error = F.expr(
        f"""CASE WHEN data IS NULL OR length(data) < {DISCRIMINATOR_SIZE} THEN 'no_tag'
            WHEN kind IS NULL THEN 'unknown_type'
            WHEN length(data) < kind.size THEN 'truncated' END"""
    )
    reason = F.when(
        F.col("owner").isin(*programs.values()), validation_error
    ).otherwise("unknown_program")
    return accounts.withColumn(
        "kind", F.coalesce(*map(match_account_type, programs))
    ).select(
        *accounts.columns,
        "kind.name",
        "kind.program",
        F.length("data").alias("space"),
        reason.alias("reason"),
    )


def classify_accounts(
    accounts: DataFrame, programs: Programs = DEFAULT_PROGRAMS
) -> DataFrame:
    """Return the type, program and size of each valid account."""
    return (
        inspect_accounts(
            accounts.filter(F.col("owner").isin(*programs.values())), programs
        )
        .filter("reason IS NULL")
        .selectExpr(
            "address", TIMESTAMP_COL, "name", "'account' AS type", "program", "space"
        )
        .distinct()
    )


def reject_accounts(
    accounts: DataFrame, programs: Programs = DEFAULT_PROGRAMS
) -> DataFrame:
    """Return each invalid account with its rejection reason and raw bytes."""
    return (
        inspect_accounts(accounts, programs)
        .filter("reason IS NOT NULL")
        .select("address", TIMESTAMP_COL, "owner", "reason", "space", "data")
        .distinct()
    )


def decode_fields(
    valid_accounts: DataFrame,
    layout: AccountLayout,
    passthrough_cols: Sequence[str],
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Select ``passthrough_cols``, then ``fields`` (default: all) decoded from ``data`` using ``layout``."""
    record = layout.record
    fields = fields or list(record.fields)
    base58_keys = [
        to_base58(key_at(offset)).alias(key_column(offset))
        for name in fields
        for offset in record.fields[name].key_offsets(layout.offset(name))
    ]
    cursor = Cursor("data", "mirror", layout.size, DISCRIMINATOR_SIZE)
    return (
        valid_accounts.select("*", *base58_keys)
        .withColumn(
            "mirror", F.expr(reverse_bytes_sql(f"substring(data, 1, {layout.size})"))
        )
        .selectExpr(
            *passthrough_cols,
            *(f"{record.read_field(name, cursor)} AS {name}" for name in fields),
        )
    )


def decode_accounts(
    accounts: DataFrame,
    layout: AccountLayout,
    programs: Programs = DEFAULT_PROGRAMS,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Decode the valid accounts of ``layout`` into one typed row per account and dump.

    Deduplication runs first, because raw bytes are cheaper to shuffle than decoded rows.
    """
    valid_accounts = (
        accounts.filter(is_valid_account(layout, programs))
        .selectExpr(
            f"address AS {layout.address_column}",
            TIMESTAMP_COL,
            f"substring(data, 1, {layout.size}) AS data",
        )
        .distinct()
    )
    return decode_fields(
        valid_accounts, layout, [layout.address_column, TIMESTAMP_COL], fields
    )
