"""Edge-case tests for reports, using small synthetic inputs and hand-calculated results."""

from datetime import UTC, date, datetime

import pytest

from poolscope.analytics import queries
from poolscope.sources.schemas import RAW_TABLES
from poolscope.venues import TRACKED_MINT, TIMESTAMP_COL
from tests.support.compare import collect_sorted_tuples
from tests.support.records import (
    T1,
    T2,
    T3,
    T4,
    envelope,
    orca_pool,
    orca_position,
    orca_slot,
    orca_ticks,
    raydium_pool,
    raydium_position,
    raydium_slot,
    raydium_ticks,
)
from tests.support.rough_tables import write_table

Q64_ONE = 2**64
# The sqrt price is 2 at this tick and 1/2 at its negative, within a relative error of 2e-5.
SQRT_PRICE_DOUBLING_TICKS = 13864


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that writes each input row twice and leaves other raw tables empty."""

    def run_query(query, **rows_by_table: list[dict]):
        for name in RAW_TABLES:
            write_table(tmp_path, name, rows_by_table.get(name, []) * 2)
        return query(spark, str(tmp_path))

    return run_query


def fee_growth_fields(growth_a: int, growth_b: int) -> dict[str, str]:
    return {
        "fee_growth_global_a": str(growth_a % 2**128),
        "fee_growth_global_b": str(growth_b % 2**128),
    }


def approx_rows(rows: list[tuple]) -> list:
    def approx_value(value):
        return (
            value if isinstance(value, str | bool) else pytest.approx(value, rel=1e-4)
        )

    return [tuple(map(approx_value, row)) for row in rows]


def test_swap_volume_skips_stale_readings_and_assigns_midnight_to_next_day(report):
    readings = {T1: "100", T2: "90", T3: "abc", T4: "130", "2025-05-02 00:00:00": "131"}
    rows = [
        raydium_pool("p", ts, swapInAmountToken0=value)
        for ts, value in readings.items()
    ]
    assert collect_sorted_tuples(
        report(queries.raydium_swap_volume, raydium_pools_raw=rows)
    ) == [
        ("p", date(2025, 5, 1), 30, 0, 0, 0, 4),
        ("p", date(2025, 5, 2), 1, 0, 0, 0, 1),
    ]


def test_reward_period_includes_open_time_and_excludes_end_time(report):
    now = int(datetime.fromisoformat(T2).replace(tzinfo=UTC).timestamp())
    raydium_rewards = [
        {
            "tokenMint": mint,
            "emissionsPerSecondX64": str(Q64_ONE),
            "openTime": start,
            "endTime": end,
        }
        for mint, start, end in [
            ("on", now, now + 1),
            ("over", 0, now),
            ("soon", now + 1, now + 2),
        ]
    ]
    rates = [
        ("m", Q64_ONE // 2),
        ("m", Q64_ONE),
        ("idle", 0),
        ("1" * 32, Q64_ONE),
        (None, Q64_ONE),
    ]
    orca_rewards = [
        {"mint": mint, "emissions_per_second_x64": str(rate)} for mint, rate in rates
    ]
    result_df = report(
        queries.reward_emissions,
        orca_pools_raw=[
            orca_pool(ts, ts, reward_infos=orca_rewards) for ts in (T1, T2)
        ],
        raydium_pools_raw=[raydium_pool("r", T2, rewardInfos=raydium_rewards)],
    )
    assert collect_sorted_tuples(result_df) == [
        ("orca", "m", 1, 129_600),
        ("raydium", "on", 1, 86_400),
    ]


def test_token_reserves_sum_beyond_64_bits_and_count_malformed_values(report):
    result_df = report(
        queries.token_reserves,
        orca_pools_raw=[orca_pool("p", T2, (2**63, "1e3")), orca_pool("gone", T1)],
        raydium_pools_raw=[raydium_pool("p", T1, (2**63, 5), tokenMint1=TRACKED_MINT)],
    )
    assert collect_sorted_tuples(result_df) == [
        (TRACKED_MINT, "all", 2, 2**64 + 5, 0),
        (TRACKED_MINT, "orca", 1, 2**63, 0),
        (TRACKED_MINT, "raydium", 1, 2**63 + 5, 0),
        ("mintB", "all", 1, None, 1),
        ("mintB", "orca", 1, None, 1),
    ]


def test_pools_rank_by_value_then_venue(report):
    reversed_mints = {"token_mint_a": "mintA", "token_mint_b": TRACKED_MINT}
    pools = [
        orca_pool("z", T1, (10, 40), sqrt_price=str(2 * Q64_ONE)),
        orca_pool(
            "flipped", T1, (10, 40), sqrt_price=str(2 * Q64_ONE), **reversed_mints
        ),
        orca_pool("unpriced", T1, sqrt_price="0"),
        orca_pool("foreign", T1, token_mint_a="mintA"),
    ]
    tied_pools = [raydium_pool("a", T1, (15, 5))]
    ranking_df = report(
        queries.pool_value_ranking, orca_pools_raw=pools, raydium_pools_raw=tied_pools
    )
    assert collect_sorted_tuples(ranking_df) == [
        ("orca", "flipped", "mintA", 4, 80, 1),
        ("orca", "z", "mintB", 4, 20, 2),
        ("raydium", "a", "mintB", 1, 20, 3),
    ]


def test_divergence_loss_starts_at_first_priced_snapshot(report):
    sqrt_prices = {T1: 0, T2: Q64_ONE, T3: 2 * Q64_ONE}
    bounds = (-SQRT_PRICE_DOUBLING_TICKS, SQRT_PRICE_DOUBLING_TICKS)
    position_snapshots = [
        ("old", T1),
        ("old", T2),
        ("old", T3),
        ("new", T3),
        ("closed", T2),
    ]
    result_df = report(
        queries.position_divergence_loss,
        orca_pools_raw=[
            orca_pool("p", ts, sqrt_price=str(sqrt_price))
            for ts, sqrt_price in sqrt_prices.items()
        ],
        orca_positions_raw=[
            orca_position(name, "p", ts, bounds) for name, ts in position_snapshots
        ],
    )
    # Holding half a unit of each token is worth 2.5 at a price of 4; the position has 1.5 of B.
    ratios = collect_sorted_tuples(
        result_df.selectExpr("position_id", "hour(since)", "value_ratio")
    )
    assert ratios == approx_rows([("new", 12, 1), ("old", 11, 0.6)])


def test_position_reconciliation_treats_null_totals_as_zero(report):
    protocol_totals = [
        ("equal", T1, 7),
        ("short", T1, 9),
        ("emptied", T1, 0),
        ("alone", T2, 1),
    ]
    personal_positions = [
        ("equal", 3),
        ("equal", 4),
        ("short", 8),
        ("short", "abc"),
        ("unlisted", 2),
    ]
    result_df = report(
        queries.reconcile_protocol_positions,
        raydium_pools_positions_raw=[
            raydium_position("", pool, ts, liquidity=total)
            for pool, ts, total in protocol_totals
        ],
        raydium_personal_position_raw=[
            raydium_position(str(amount), pool, T1, liquidity=amount)
            for pool, amount in personal_positions
        ],
    )
    assert collect_sorted_tuples(result_df.drop(TIMESTAMP_COL)) == [
        ("short", -8, 8, 9, 8, 2),
        ("unlisted", -8, 8, None, 2, 1),
    ]


def test_vault_reconciliation_tolerates_one_percent_shortfall(report):
    reserves = {"covered": (4951, 5000), "short": (5000, 4940), "unknown": (5000, None)}
    bounds = (-SQRT_PRICE_DOUBLING_TICKS, SQRT_PRICE_DOUBLING_TICKS)
    result_df = report(
        queries.reconcile_vault_reserves,
        orca_pools_raw=[
            orca_pool(pool, T1, balances) for pool, balances in reserves.items()
        ],
        orca_positions_raw=[
            orca_position(pool, pool, T1, bounds, 10_000) for pool in reserves
        ],
    )
    claims = collect_sorted_tuples(
        result_df, "pool", "status", "claimed_a", "claimed_b"
    )
    assert claims == approx_rows([(pool, pool, 5000, 5000) for pool in reserves])


def test_fee_yield_handles_counter_wraparound(report):
    fee_growth = {T1: 2**128 - Q64_ONE, T3: Q64_ONE}
    rows = [
        orca_pool("p", ts, (400, 600), liquidity="5", **fee_growth_fields(growth_a, 0))
        for ts, growth_a in fee_growth.items()
    ]
    result_df = report(queries.pool_fee_yield, orca_pools_raw=rows)
    assert collect_sorted_tuples(
        result_df, "hours", "fee_yield", "yearly_rate"
    ) == approx_rows([(2, 0.01, 43.8)])


def test_bitmap_audit_reports_flagged_arrays_that_were_not_fetched(report):
    bitmap_words = ["0"] * 7 + [str(2**63), "5", "abc"] + ["0"] * 6
    extension_bitmaps = {
        "positiveTickArrayBitmap": [["3"]],
        "negativeTickArrayBitmap": [[str(2**63)]],
    }
    extension = envelope("e", "TickArrayBitmapExtension", extension_bitmaps)
    pools = [
        raydium_pool(
            "p", T1, extension=extension, tickSpacing=10, tickArrayBitmap=bitmap_words
        ),
        raydium_pool("bare", T1),
        raydium_pool("p", T2, tickArrayBitmap=bitmap_words),
    ]
    ticks = [raydium_ticks("p", T1, (0, []), (600, []))]
    result_df = report(
        queries.audit_tick_bitmap, raydium_pools_raw=pools, raydium_ticks_raw=ticks
    )
    expected = [("bare", [], [], None), ("p", [-600, 0, 1200], [-600, 1200], 3)]
    assert collect_sorted_tuples(result_df.drop(TIMESTAMP_COL)) == expected


def test_swap_quotes_skip_empty_ranges_and_stop_when_liquidity_is_exhausted(report):
    net_by_tick = {
        -SQRT_PRICE_DOUBLING_TICKS: 4 * 10**6,
        0: -4 * 10**6,
        SQRT_PRICE_DOUBLING_TICKS: 10**30,
        2 * SQRT_PRICE_DOUBLING_TICKS: -(10**30),
    }
    slots = [raydium_slot(tick, net) for tick, net in net_by_tick.items()]
    result_df = report(
        queries.swap_quotes,
        raydium_pools_raw=[
            raydium_pool("p", T1),
            raydium_pool("dry", T1),
            raydium_pool("p", T2),
        ],
        raydium_ticks_raw=[
            raydium_ticks("p", T1, (0, slots)),
            raydium_ticks("p", T3, (0, [])),
        ],
    )
    assert collect_sorted_tuples(
        result_df.filter("size < 1e9").drop("venue")
    ) == approx_rows(
        [
            *(
                ("dry", side, size, 0, 0, False)
                for side in "ab"
                for size in (10**6, 10**8)
            ),
            ("p", "a", 10**6, 1e6, 8e5, True),
            ("p", "a", 10**8, 4e6, 2e6, False),
            ("p", "b", 10**6, 1e6, 2.5e5, True),
            ("p", "b", 10**8, 1e8, 2.5e7, True),
        ]
    )


def test_backtest_accrues_fees_in_range_skips_stale_states_and_rebalances_out_of_range(
    report,
):
    states = [(T1, 1, -1), (T2, 3, -2), (T3, 1, 1), (T4, 2, 9)]
    rows = [
        orca_pool(
            "p",
            ts,
            sqrt_price=str(sqrt_price * Q64_ONE),
            **fee_growth_fields(0, growth_b * Q64_ONE),
        )
        for ts, sqrt_price, growth_b in states
    ]
    result_df = report(
        queries.range_strategy_backtest, orca_pools_raw=[*rows, orca_pool("blank", T1)]
    )
    expected = []
    for width in (1, 5, 20):
        sqrt_upper = (1 + width / 100) ** 0.5
        liquidity = 1 / (2 - 2 / sqrt_upper)
        expected.append(
            (
                "orca",
                "p",
                width,
                1,
                2 * liquidity,
                liquidity * (sqrt_upper - 1 / sqrt_upper),
            )
        )
    assert collect_sorted_tuples(result_df) == approx_rows(expected)
