"""Swap simulation and backtests of liquidity provision strategies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.functions.columns import let
from poolscope.functions.counters import counter_digits, growth_per_unit, wrapped_sum
from poolscope.functions.numbers import or_zero
from poolscope.functions.prices import sqrt_price_at_tick, unit_amounts, from_x64
from poolscope.models import unified
from poolscope.models.unified import POOL_KEY, STATE_KEY
from poolscope.operators.joins import join_summary
from poolscope.operators.running import running_sums, with_next_tick
from poolscope.operators.ticks import latest_tick_rows
from poolscope.runtime import materialize
from poolscope.sources.schemas import POOL_TABLES, TICK_TABLES
from poolscope.sources.tables import TableSource
from poolscope.venues import TIMESTAMP_COL, VENUES

TRADE_SIZES = (10**6, 10**8, 10**10)
RANGE_WIDTHS = (1, 5, 20)


def swap_quotes(
    raw: TableSource, token: str, sizes: Sequence[int] = TRADE_SIZES
) -> DataFrame:
    """Quote swaps, before fees, for each input ``side`` of every current pool of ``token``.

    Sizes are in base units of ``token``; inputs in the other mint are converted at the pool price.
    A swap traverses the depth curve until its input is consumed (``filled``) or liquidity runs out.
    Each segment's fill is derived from the cumulative cost of the preceding segments, so no loop is
    needed. Uses each venue's latest snapshot that contains both pools and tick arrays.
    """
    tick_source, pool_source = {}, {}
    for venue in VENUES:
        pool_table = POOL_TABLES[venue].name
        tick_table = TICK_TABLES[venue].name
        timestamps = raw[pool_table].agg(F.collect_set(TIMESTAMP_COL)).scalar()
        ticks = latest_tick_rows(
            raw[tick_table].filter(F.array_contains(timestamps, F.col(TIMESTAMP_COL))),
            venue,
        )
        tick_source |= {tick_table: ticks, pool_table: raw[pool_table]}
        pool_source[pool_table] = raw[pool_table].filter(
            F.col(TIMESTAMP_COL) == ticks.agg(F.max(TIMESTAMP_COL)).scalar()
        )

    sqrt_price = F.col("root")
    a_to_b = F.col("side") == "a"
    input_per_token = F.when(
        a_to_b, F.when(F.col("mint_a") != token, 1 / (sqrt_price * sqrt_price))
    ).otherwise(F.when(F.col("mint_b") != token, sqrt_price * sqrt_price))
    sides = (
        unified.pool_states(pool_source, "mint_a", "mint_b", "sqrt_price")
        .filter(
            (F.col("sqrt_price") > 0)
            & F.lit(token).isin(F.col("mint_a"), F.col("mint_b"))
        )
        .withColumn("root", from_x64("sqrt_price"))
        .withColumn("side", F.explode(F.lit(["a", "b"])))
        .select(
            *POOL_KEY,
            "side",
            "root",
            F.nvl(input_per_token, F.lit(1.0)).alias("per_token"),
        )
    )
    sides = materialize(sides, "sides")
    size = F.explode(F.lit(list(sizes)).cast("array<bigint>")).alias("size")

    # A swap increases 1 / sqrt_price (side A) or sqrt_price (side B) by segment_in / liquidity.
    requested_in = F.col("size") * F.col("per_token")
    entry = F.col("entry")
    segment_in = F.least(
        F.greatest(requested_in - F.col("cost_before"), F.lit(0.0)), "cost"
    )
    segment_out = segment_in / (entry * (entry + segment_in / F.col("liquidity")))
    totals = (
        _swap_segments(tick_source, sides)
        .select("*", size)
        .groupBy(*POOL_KEY, "side", "size")
        .agg(F.sum("cost").alias("capacity"), F.sum(segment_out).alias("amount_out"))
    )
    quotes = (
        sides.select("*", size)
        .join(totals, [*POOL_KEY, "side", "size"], "left")
        .fillna(0.0)
    )
    return quotes.select(
        *POOL_KEY,
        "side",
        "size",
        F.least(requested_in, "capacity").alias("amount_in"),
        "amount_out",
        (F.col("capacity") >= requested_in).alias("filled"),
    )


def range_strategy_backtest(
    raw: TableSource, widths: Sequence[int] = RANGE_WIDTHS
) -> DataFrame:
    """Backtest a range strategy for each pool and percentage width around the pool price.

    Returns the fees and final value of an initial investment of 1, in token B. The position accrues
    the pool's fee growth while the price is in range. When the price exits, the position's full
    value is rebalanced into a range centred on the new price. States whose fee counters have
    decreased are stale and are skipped. Each pool's states are collected and aggregated in one row,
    whose size is bounded by the length of the history.
    """
    counters = {side: counter_digits(F.col(f"fee_growth_{side}")) for side in "ab"}
    histories = (
        unified.pool_states(raw, "sqrt_price", "fee_growth_a", "fee_growth_b")
        .filter("sqrt_price > 0")
        .withColumns({**counters, "root": from_x64("sqrt_price")})
        .dropna(subset=list(counters))
        .groupBy(*POOL_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(TIMESTAMP_COL, "root", *counters))
            ).alias("states")
        )
        .withColumn("width_percent", F.explode(F.lit(list(widths))))
    )
    range_factor = F.sqrt(1 + F.col("width_percent") / 100)

    def value_per_liquidity(sqrt_price: Column, centre: Column) -> Column:
        amount_a, amount_b = unit_amounts(
            sqrt_price, centre / range_factor, centre * range_factor
        )
        return amount_a * sqrt_price * sqrt_price + amount_b

    def position_value(position: Column, sqrt_price: Column) -> Column:
        return position["liquidity"] * value_per_liquidity(
            sqrt_price, position["centre"]
        )

    def open_position(
        amount: Column, state: Column, fees: Column, rebalances: Column
    ) -> Column:
        return F.struct(
            state.alias("seen"),
            state["root"].alias("centre"),
            (amount / value_per_liquidity(state["root"], state["root"])).alias(
                "liquidity"
            ),
            fees.alias("fees"),
            rebalances.alias("rebalances"),
        )

    def update_position(position: Column, state: Column) -> Column:
        sqrt_price = state["root"]
        centre = position["centre"]
        fees = position["fees"]
        growth_a, growth_b = (
            let(
                wrapped_sum([(1, state[side]), (-1, position["seen"][side])]),
                growth_per_unit,
            )
            for side in counters
        )
        is_in_range = sqrt_price.between(centre / range_factor, centre * range_factor)

        def accrue_or_rebalance(fees_per_unit: Column) -> Column:
            with_fees = position.withField(
                "fees", fees + position["liquidity"] * fees_per_unit
            )
            return (
                F.when(fees_per_unit.isNull(), position)
                .when(is_in_range, with_fees.withField("seen", state))
                .otherwise(
                    open_position(
                        position_value(position, sqrt_price),
                        state,
                        fees,
                        position["rebalances"] + 1,
                    )
                )
            )

        return let(growth_a * sqrt_price * sqrt_price + growth_b, accrue_or_rebalance)

    def summarize_position(position: Column) -> Column:
        final_value = position_value(position, position["seen"]["root"]).alias(
            "final_value"
        )
        return F.array(
            F.struct(
                *(position[n].alias(n) for n in ("rebalances", "fees")), final_value
            )
        )

    initial_position = open_position(
        F.lit(1.0), F.col("states")[0], F.lit(0.0), F.lit(0).cast("bigint")
    )
    result = F.inline(
        F.aggregate("states", initial_position, update_position, summarize_position)
    )
    return histories.select(*POOL_KEY, "width_percent", result)


def _swap_segments(raw: TableSource, sides: DataFrame) -> DataFrame:
    """Return the depth curve segments with positive liquidity in each swap direction.

    Each row has the segment's ``liquidity``, the input needed to cross it (``cost``) and to reach
    it (``cost_before``), and the sqrt price at its ``entry``, inverted for side A.
    """
    deltas = unified.live_ticks(raw).groupBy(*STATE_KEY, "tick_index")
    deltas = deltas.agg(or_zero(F.sum("liquidity_net")).alias("net")).drop(
        TIMESTAMP_COL
    )
    curves = materialize(running_sums(deltas, POOL_KEY, {"liquidity": "net"}), "curves")
    sqrt_price = F.col("root")
    a_to_b = F.col("side") == "a"
    start = sqrt_price_at_tick("tick_index")
    end = sqrt_price_at_tick("next_tick")
    low = F.when(a_to_b, start).otherwise(F.greatest(start, sqrt_price))
    high = F.when(a_to_b, F.least(end, sqrt_price)).otherwise(end)
    liquidity = F.col("liquidity").cast("double")
    segments = (
        join_summary(with_next_tick(curves, POOL_KEY), sides, POOL_KEY)
        .filter((liquidity > 0) & F.col("next_tick").isNotNull() & (low < high))
        .select(
            *sides.columns,
            F.when(a_to_b, -F.col("tick_index"))
            .otherwise(F.col("tick_index"))
            .alias("tick_index"),
            liquidity.alias("liquidity"),
            (
                liquidity * (high - low) / F.when(a_to_b, low * high).otherwise(1.0)
            ).alias("cost"),
            F.when(a_to_b, 1 / high).otherwise(low).alias("entry"),
        )
    )
    # Add each cost in a separate row after its segment to get an exclusive running sum. Subtracting
    # it from an inclusive sum would lose precision when a small total precedes a large cost.
    exploded = segments.withColumn("added", F.explode(F.array(F.lit(0.0), "cost")))
    cumulative = running_sums(
        exploded, [*POOL_KEY, "side"], {"cost_before": "added"}, [F.asc("added")]
    )
    return cumulative.filter("added = 0")
