"""Token holdings, fees and activity of liquidity positions over time.

Positions can be heavily skewed by pool. Windows are therefore partitioned by position, pool-level
aggregates always use partial aggregation, and joins to pools are written so that adaptive query
execution (AQE) can broadcast them or split skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.functions.columns import window_by
from poolscope.functions.counters import accrued_fees, counter_digits, wrapped_sum
from poolscope.functions.prices import (
    in_range,
    sqrt_price_at_tick,
    unit_amounts,
    from_x64,
)
from poolscope.models import unified
from poolscope.models.unified import POOL_KEY, POSITION_KEY, STATE_KEY
from poolscope.operators.joins import join_summary
from poolscope.operators.snapshots import compare_snapshots, history_window
from poolscope.runtime import union_all
from poolscope.sources.tables import TableSource
from poolscope.venues import TIMESTAMP_COL

_RANGE = ("tick_lower", "tick_upper")


def position_token_amounts(raw: TableSource) -> DataFrame:
    """Compute each current position's token A and B amounts, in base units, at its pool's price."""
    latest_tables = unified.LatestPositionTables(raw)
    amounts_per_unit = _unit_amounts(from_x64("sqrt_price"))
    return (
        unified.positions(latest_tables, *_RANGE, "liquidity")
        .join(
            unified.pool_states(latest_tables, "current_tick", "sqrt_price"),
            STATE_KEY,
            "left",
        )
        .select(
            *POSITION_KEY,
            "pool",
            in_range().alias("in_range"),
            *(
                (F.col("liquidity") * amount).alias(f"amount_{side}")
                for side, amount in zip("ab", amounts_per_unit)
            ),
        )
    )


def position_uncollected_fees(raw: TableSource) -> DataFrame:
    """Compute each current position's exact uncollected fees, or null if they are indeterminate.

    Uncollected fees are the fees already owed, plus liquidity times the fee growth inside the
    position's range since its checkpoint. That growth is derived from the pool's global counter
    and the *outside* counters of the two boundary ticks.
    """
    latest_tables = unified.LatestPositionTables(raw)
    tick_counters = (
        unified.live_ticks(latest_tables)
        .groupBy(*STATE_KEY, "tick_index")
        .agg(
            F.expr(
                "if(count(*) = 1, first(struct(fee_outside_a AS a, fee_outside_b AS b)), NULL)"
            ).alias("outside")
        )
    )
    positions = unified.positions(
        latest_tables,
        *_RANGE,
        "liquidity",
        "checkpoint_a",
        "checkpoint_b",
        "owed_a",
        "owed_b",
    ).join(
        unified.pool_states(
            latest_tables, "current_tick", "fee_growth_a", "fee_growth_b"
        ),
        STATE_KEY,
        "left",
    )
    for bound in _RANGE:
        bound_counters = tick_counters.withColumnsRenamed(
            {"tick_index": bound, "outside": f"at_{bound}"}
        )
        positions = join_summary(positions, bound_counters, [*STATE_KEY, bound], "left")

    # Sign of each counter in the fee growth since the checkpoint. When a position is out of range,
    # the pool's counter cancels out and the crossed boundary tick's counter changes sign.
    signs = {
        "fee_growth_": in_range().cast("int"),
        "at_tick_lower.": F.expr("if(current_tick < tick_lower, 1, -1)"),
        "at_tick_upper.": F.expr("if(current_tick < tick_upper, -1, 1)"),
        "checkpoint_": F.lit(-1),
    }
    for side in "ab":
        digit_cols = {
            f"digits_{i}": counter_digits(F.col(prefix + side))
            for i, prefix in enumerate(signs)
        }
        fees = accrued_fees(F.col(f"owed_{side}"), F.col("liquidity"), F.col("growth"))
        positions = (
            positions.withColumns(digit_cols)
            .withColumn("growth", wrapped_sum(list(zip(signs.values(), digit_cols))))
            .withColumn(f"fees_{side}", fees)
        )
    return positions.select(*POSITION_KEY, "pool", "fees_a", "fees_b")


def position_time_in_range(raw: TableSource) -> DataFrame:
    """Count each position's in-range observations and find its longest out-of-range streak.

    Snapshots with no pool state use the last known tick. Ticks are forward-filled per pool and
    snapshot, so the positions need only an equi-join.
    """
    position_snapshots = unified.position_rows(raw).select(*STATE_KEY)
    last_known_tick = F.last("tick", ignorenulls=True).over(history_window(POOL_KEY))
    ticks = (
        union_all([position_snapshots, unified.pool_rows(raw, "current_tick")])
        .groupBy(*STATE_KEY)
        .agg(F.max("current_tick").alias("tick"))
        .select(*STATE_KEY, last_known_tick.alias("current_tick"))
        .filter("current_tick IS NOT NULL")
    )
    # Gaps and islands: each in-range observation starts a group that out-of-range ones extend.
    streak_id = F.count_if("inside").over(history_window(POSITION_KEY))
    return (
        unified.funded_positions(raw)
        .join(ticks, STATE_KEY)
        .withColumn("inside", in_range())
        .withColumn("stretch", streak_id)
        .groupBy(*POSITION_KEY, "stretch")
        .agg(F.count("*").alias("length"), F.count_if("inside").alias("inside"))
        .groupBy(*POSITION_KEY)
        .agg(
            F.sum("length").alias("observations"),
            F.sum("inside").alias("in_range"),
            F.expr("max(length - inside) AS longest_out"),
        )
    )


def position_change_events(raw: TableSource) -> DataFrame:
    """Derive opened, increased, decreased and closed events from each pool's successive snapshots.

    Only snapshots in which a pool has positions are compared, so a failed fetch does not produce
    false 'closed' events.
    """
    positions = unified.position_rows(raw, "liquidity")
    return (
        compare_snapshots(positions, POOL_KEY, ["position_id"], "liquidity")
        .selectExpr(
            *POOL_KEY,
            "position_id",
            TIMESTAMP_COL,
            """CASE WHEN NOT was_present THEN 'opened' WHEN NOT is_present THEN 'closed'
                WHEN liquidity_after > liquidity_before THEN 'increased'
                WHEN liquidity_after < liquidity_before THEN 'decreased' END AS event""",
            "liquidity_before",
            "liquidity_after",
        )
        .filter("event IS NOT NULL")
    )


def liquidity_concentration(raw: TableSource, top: int = 5) -> DataFrame:
    """Compute each pool's HHI and the share of current liquidity held by its ``top`` positions.

    Spark applies a rank limit in every task before the shuffle, so the window over a large pool
    receives only each task's ``top`` rows.
    """
    funded_positions = unified.funded_positions(raw, latest=True)
    liquidity = F.col("liquidity").cast("double")
    pool_totals = funded_positions.groupBy(*POOL_KEY).agg(
        F.count("*").alias("positions"),
        F.sum("liquidity").alias("total_liquidity"),
        F.sum(liquidity * liquidity).alias("squares"),
    )
    liquidity_window = window_by(POOL_KEY).orderBy(F.desc("liquidity"), "position_id")
    top_positions = (
        funded_positions.withColumn("place", F.row_number().over(liquidity_window))
        .filter(F.col("place") <= top)
        .groupBy(*POOL_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "position_id"))).alias(
                "ranked"
            ),
            F.sum("liquidity").alias("top_liquidity"),
        )
    )
    total = F.col("total_liquidity").cast("double")
    return pool_totals.join(top_positions, POOL_KEY).select(
        *POOL_KEY,
        "positions",
        "total_liquidity",
        F.col("ranked.position_id").alias("top_positions"),
        (F.col("top_liquidity") / total).alias("top_share"),
        F.least(F.col("squares") / (total * total), F.lit(1.0)).alias("hhi"),
    )


def position_divergence_loss(raw: TableSource) -> DataFrame:
    """Compare each current position's value with holding the tokens it had when first priced."""

    def join_prices(df: DataFrame, tables: TableSource) -> DataFrame:
        prices = unified.pool_states(tables, "sqrt_price").filter("sqrt_price > 0")
        return df.join(prices, STATE_KEY)

    initial_prices = (
        join_prices(unified.position_rows(raw), raw)
        .groupBy(*POSITION_KEY)
        .agg(
            F.min(TIMESTAMP_COL).alias("since"),
            F.min_by("sqrt_price", TIMESTAMP_COL).alias("first_sqrt_price"),
        )
    )
    current_sqrt_price = from_x64("sqrt_price")

    def mark_to_market(holdings_sqrt_price: Column) -> Column:
        amount_a, amount_b = _unit_amounts(holdings_sqrt_price)
        return amount_a * (current_sqrt_price * current_sqrt_price) + amount_b

    latest_tables = unified.LatestPositionTables(raw)
    value_ratio = F.try_divide(
        mark_to_market(current_sqrt_price), mark_to_market(from_x64("first_sqrt_price"))
    )
    return (
        join_prices(unified.funded_positions(latest_tables), latest_tables)
        .join(initial_prices, POSITION_KEY)
        .select(*POSITION_KEY, "pool", "since", value_ratio.alias("value_ratio"))
    )


def _unit_amounts(sqrt_price: Column) -> tuple[Column, Column]:
    return unit_amounts(
        sqrt_price, sqrt_price_at_tick("tick_lower"), sqrt_price_at_tick("tick_upper")
    )
