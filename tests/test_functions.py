"""Tests for column expressions, using Python arithmetic as the reference."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from poolscope.functions import base58, bitmaps, counters, numbers
from poolscope.functions.json_text import records_sql, strict_from_json_sql
from poolscope.sources.schemas import RAYDIUM_POSITIONS
from tests.support.account_bytes import encode_pubkey


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression on each row, preserving input order."""

    def evaluate_column(column, ddl: str, rows: list) -> list:
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0] for row in spark.createDataFrame(rows, ddl).select(column).collect()
        ]

    return evaluate_column


@pytest.mark.parametrize(
    ("dtype", "cases"),
    [
        (
            numbers.WIDE_DECIMAL,
            {"-7": -7, "007": 7, "9" * 38: 10**38 - 1, "1" + "0" * 38: "too_wide"},
        ),
        (
            numbers.INT64,
            {str(-(2**63)): -(2**63), str(2**63): "too_wide", None: "missing"},
        ),
        (
            numbers.WIDE_DECIMAL,
            dict.fromkeys(
                ["", "abc", "1.5", "1e3", " 1", "1\n", "+1", "٣"], "malformed"
            ),
        ),
    ],
)
def test_parse_integer_accepts_only_well_formed_values_in_range(evaluate, dtype, cases):
    column = F.struct(
        numbers.parse_integer("t", dtype), F.expr(numbers.parse_status_sql("t", dtype))
    )
    expected = [
        (None, v) if isinstance(v, str) else (v, "valid") for v in cases.values()
    ]
    assert evaluate(column, "t string", list(cases)) == expected


def test_whole_tokens_returns_exact_decimal_strings(evaluate):
    cases = {
        ("1500000", 6): "1.5",
        ("5", 6): "0.000005",
        ("0", 6): "0",
        ("120", 0): "120",
        ("1000", 1): "100",
        (str(2**64 - 1), 19): "1.8446744073709551615",
    }
    column = numbers.whole_tokens(F.col("units"), F.col("decimals"))
    assert evaluate(column, "units string, decimals int", list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("compat", "starts"),
    [(False, [0, 60, -60, -60, -120]), (True, [0, 60, -120, -60, -180])],
)
def test_tick_array_start(evaluate, compat, starts):
    column = bitmaps.tick_array_start(F.col("tick"), F.lit(1), compat)
    assert evaluate(column, "tick int", [59, 60, -1, -60, -61]) == starts


def test_bitmap_decodes_to_start_ticks_centered_on_zero(evaluate):
    words = ["0"] * 7 + [str(2**63), "5"] + ["0"] * 7
    column = bitmaps.flagged_starts(F.col("words"), F.lit(10))
    rows = [words, None, [], ["x", None, "-1", str(2**64)]]
    assert evaluate(column, "words array<string>", rows) == [
        [-600, 0, 1200],
        [],
        [],
        [],
    ]


def test_counter_arithmetic_is_exact_over_full_u128_range(evaluate):
    rng = random.Random(5)

    def rand_uint(bits: int) -> int:
        boundary = rng.choice([0, 0, 2**64, 2**127, 10**38])
        return (
            boundary + rng.choice([1, -1]) * rng.getrandbits(rng.randint(1, bits))
        ) % 2**bits

    rows = [
        (
            rand_uint(128),
            rand_uint(128),
            rand_uint(rng.choice([8, 64, 126])) * rng.choice([1, 1, -1]),
            rand_uint(64),
        )
        for _ in range(3000)
    ]
    current, previous = (counters.counter_digits(F.col(name)) for name in "ab")
    owed, liquidity = map(numbers.parse_integer, ("owed", "liquidity"))
    delta = counters.wrapped_sum([(1, current), (-1, previous)])
    column = F.struct(
        counters.accrued_fees(owed, liquidity, delta),
        counters.growth_per_unit(delta),
    )
    string_rows = [tuple(map(str, row)) for row in rows]
    results = evaluate(
        column, "a string, b string, liquidity string, owed string", string_rows
    )
    for (a, b, liquidity, owed), (fees, per_unit) in zip(rows, results):
        growth = (a - b) % 2**128
        expected_fees = owed + liquidity * growth // 2**64
        assert fees == (expected_fees if 0 <= expected_fees < 2**64 else None)
        assert per_unit == (
            pytest.approx(growth / 2**64, 1e-15, 0) if growth < 2**127 else None
        )


PUBKEY_STRATEGY = st.binary(max_size=32).map(lambda suffix: suffix.rjust(32, b"\0"))


@given(st.lists(PUBKEY_STRATEGY | st.none()))
@hypothesis_settings(database=None, deadline=None)
def test_base58_matches_reference_encoder_and_round_trips(keys):
    encoded = base58._encode_batch(pa.array(keys, pa.binary())).to_pylist()
    assert encoded == [key and encode_pubkey(key) for key in keys]
    assert base58._decode_batch(pa.array(encoded, pa.string())).to_pylist() == keys


def test_base58_columns(evaluate):
    encoded = evaluate(
        base58.to_base58(F.col("key")), "key binary", [bytes(32), b"\xff" * 32]
    )
    assert encoded == ["1" * 32, "JEKNVnkbo3jma5nREBBJCDoXFVeKkD56V3xKrvRmWxFG"]
    invalid_keys = ["", "abc", "1" * 33, "z" * 44, "1" * 15 + "0" + "1" * 16, None]
    assert (
        evaluate(base58.from_base58(F.col("t")), "t string", invalid_keys) == [None] * 6
    )
    mixed_keys = [
        "1" * 31 + "2",
        "é" * 32,
        None,
        "1" * 30 + "2",
        encoded[1],
        f"{encoded[1]}\n",
        "z" * 99,
    ]
    expected = [bytes(31) + b"\1", None, None, None, b"\xff" * 32, None, None]
    assert evaluate(base58.from_base58(F.col("t")), "t string", mixed_keys) == expected


def test_strict_from_json_requires_single_complete_value(evaluate):
    # All inputs except the first two are deliberately invalid.
    json_strings = [
        '{"a": {"x": 1}}',
        " {}\n",
        '{"a": {"x": 1}',
        '{"a": {"x": 1},}',
        "{} x",
        "{},{}",
        "{}]",
    ]
    json_strings += ['{"a": {"x": 1,}, "b": {}}', "{'a': {}}", "[]", "null", "", None]
    size_col = F.size(F.expr(strict_from_json_sql("t", "map<string, struct<x: int>>")))
    assert evaluate(size_col, "t string", json_strings) == [1, 0] + [None] * 11


def test_records_must_all_be_objects(evaluate):
    json_strings = [
        '[{"x": 1, "more": 2}, {}]',
        "[]",
        "[{}, null]",
        "[{}, 1]",
        '["{}"]',
        "[[]]",
        "{}",
    ]
    size_col = F.size(F.expr(records_sql("t", "struct<x: int>")))
    assert evaluate(size_col, "t string", json_strings) == [2, 0] + [None] * 5
