"""Compare the range strategy backtest with a sequential simulation over each pool's states."""

from collections import defaultdict

import pytest

from poolscope.analytics import queries
from poolscope.definitions import definition
from tests.support.compare import run_sql, collect_sorted_tuples


def counter(text: str | None) -> int | None:
    is_valid = text and text.isascii() and text.isdigit() and int(text) < 2**128
    return int(text) if is_valid else None


def simulate_rebalancing(states: list[tuple], width_pct: int) -> tuple:
    k = (1 + width_pct / 100) ** 0.5

    def unit_value(sqrt_price: float, centre: float) -> float:
        lower, upper = centre / k, centre * k
        clamped = min(max(sqrt_price, lower), upper)
        return (1 / clamped - 1 / upper) * sqrt_price * sqrt_price + (clamped - lower)

    (_, centre, prev_fee_growth), *remaining_states = sorted(states)
    last_sqrt_price = centre
    liquidity = 1 / unit_value(centre, centre)
    fees = 0
    rebalances = 0
    for _, sqrt_price, fee_growth in remaining_states:
        delta_a, delta_b = (
            (new - old) % 2**128 for new, old in zip(fee_growth, prev_fee_growth)
        )
        if max(delta_a, delta_b) >= 2**127:
            continue
        if centre / k <= sqrt_price <= centre * k:
            fees += liquidity * (delta_a * sqrt_price * sqrt_price + delta_b) / 2**64
        else:
            liquidity *= unit_value(sqrt_price, centre) / unit_value(
                sqrt_price, sqrt_price
            )
            centre, rebalances = sqrt_price, rebalances + 1
        last_sqrt_price, prev_fee_growth = sqrt_price, fee_growth
    return rebalances, fees, liquidity * unit_value(last_sqrt_price, centre)


def test_backtest_matches_sequential_simulation(spark, tables_dir):
    states_by_pool = defaultdict(list)
    for state in run_sql(definition("pool_states"), tables_dir).to_pylist():
        fee_growth = counter(state["growth_a"]), counter(state["growth_b"])
        if (state["sqrt_price"] or 0) > 0 and None not in fee_growth:
            sqrt_price = float(state["sqrt_price"]) / 2**64
            states_by_pool[state["venue"], state["pool"]].append(
                (state["ts"], sqrt_price, fee_growth)
            )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            queries.range_strategy_backtest(spark, tables_dir)
        )
    }
    assert actual == {
        (*pool_key, width_pct): pytest.approx(
            simulate_rebalancing(states, width_pct), rel=1e-9, abs=0
        )
        for pool_key, states in states_by_pool.items()
        for width_pct in (1, 5, 20)
    }
