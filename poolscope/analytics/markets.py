"""Price, reserve, volume, fee and reward metrics derived from the pool states of both venues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.functions.columns import window_by
from poolscope.functions.counters import counter_digits, growth_per_unit, wrapped_sum
from poolscope.functions.numbers import or_zero, parse_integer
from poolscope.functions.prices import price, from_x64
from poolscope.functions.times import epoch_seconds, seconds_between, window_start
from poolscope.models import unified
from poolscope.models.unified import POOL_KEY, STATE_KEY
from poolscope.operators.running import global_rank
from poolscope.operators.snapshots import counter_increase, history_window
from poolscope.runtime import union_all
from poolscope.sources.tables import TableSource
from poolscope.venues import EMPTY_KEY, ORCA, RAYDIUM, TIMESTAMP_COL

SECONDS_PER_DAY = 86_400


def pool_value_ranking(raw: TableSource, token: str) -> DataFrame:
    """Rank the current pools of ``token`` by reserve value, in that token's base units."""
    is_token_a = F.col("mint_a") == token
    reserve_a, reserve_b = (F.col(f"reserve_{side}").cast("double") for side in "ab")
    b_per_a = price("sqrt_price")
    reserve_value = F.when(is_token_a, reserve_a + reserve_b / b_per_a).otherwise(
        reserve_b + reserve_a * b_per_a
    )
    fields = ("mint_a", "mint_b", "reserve_a", "reserve_b", "sqrt_price")
    pool_values = (
        unified.pool_states(raw, *fields, latest=True)
        .filter("sqrt_price > 0 AND reserve_a IS NOT NULL AND reserve_b IS NOT NULL")
        .filter(is_token_a | (F.col("mint_b") == token))
        .select(
            *POOL_KEY,
            F.when(is_token_a, F.col("mint_b"))
            .otherwise(F.col("mint_a"))
            .alias("other_mint"),
            b_per_a.alias("price"),
            reserve_value.alias("value"),
        )
    )
    return global_rank(
        pool_values, [F.desc("value"), F.asc("venue"), F.asc("pool")], "value_rank"
    )


def token_reserves(raw: TableSource) -> DataFrame:
    """Sum each token's current reserves in base units, per venue and overall (venue 'all')."""
    states = unified.pool_states(
        raw, "mint_a", "mint_b", "reserve_a", "reserve_b", latest=True
    )
    # A pool with the same mint on both sides contributes both reserves but is counted once.
    holdings = states.selectExpr(
        "venue",
        """stack(2, mint_a, reserve_a, true, mint_b, reserve_b, NOT mint_a <=> mint_b)
            AS (mint, reserve, is_new_pool)""",
    )
    return (
        holdings.withColumn("venue", F.explode(F.array("venue", F.lit("all"))))
        .groupBy("mint", "venue")
        .agg(
            F.count_if("is_new_pool").alias("pools"),
            F.sum("reserve").alias("reserve"),
            F.count_if(F.col("reserve").isNull()).alias("unreadable"),
        )
    )


def cross_venue_price_spread(
    raw: TableSource, max_minutes_apart: int = 30
) -> DataFrame:
    """Match each token pair's Orca price to the Raydium price nearest in time.

    A venue's quote comes from its most liquid pool, which each task preselects before the shuffle.
    Quotes from both venues then share one window partition per pair, which avoids a range join.
    """
    pair_key = ["mint_a", "mint_b"]
    liquidity_window = window_by([*pair_key, "venue", TIMESTAMP_COL]).orderBy(
        F.desc("liquidity"), "pool"
    )
    quotes = (
        unified.pool_rows(raw, *pair_key, "liquidity", "sqrt_price")
        .filter("liquidity > 0 AND sqrt_price > 0")
        .withColumn("place", F.row_number().over(liquidity_window))
        .filter("place = 1")
        .select(
            *pair_key,
            "venue",
            TIMESTAMP_COL,
            "pool",
            price("sqrt_price").alias("price"),
        )
    )

    def get_last_raydium_quote(sort_order: Column) -> Column:
        quote = F.when(
            F.col("venue") == RAYDIUM, F.struct(TIMESTAMP_COL, "pool", "price")
        )
        return F.last(quote, ignorenulls=True).over(
            window_by(pair_key).orderBy(sort_order)
        )

    lag_seconds = seconds_between(f"earlier.{TIMESTAMP_COL}", TIMESTAMP_COL)
    lead_seconds = seconds_between(TIMESTAMP_COL, f"later.{TIMESTAMP_COL}")
    nearest_quote = F.when(
        lag_seconds.isNull() | (lead_seconds < lag_seconds), F.col("later")
    ).otherwise(F.col("earlier"))
    return (
        quotes.withColumns(
            {
                "earlier": get_last_raydium_quote(F.asc(TIMESTAMP_COL)),
                "later": get_last_raydium_quote(F.desc(TIMESTAMP_COL)),
            }
        )
        .filter(
            (F.col("venue") == ORCA)
            & (F.least(lag_seconds, lead_seconds) <= max_minutes_apart * 60)
        )
        .withColumn("match", nearest_quote)
        .selectExpr(
            *pair_key,
            f"{TIMESTAMP_COL} AS orca_timestamp",
            f"match.{TIMESTAMP_COL} AS raydium_timestamp",
            "pool AS orca_pool",
            "match.pool AS raydium_pool",
            "price AS orca_price",
            "match.price AS raydium_price",
            "match.price / price AS price_ratio",
        )
    )


def price_candles(raw: TableSource, hours: int = 4) -> DataFrame:
    """Compute each pool's OHLC prices and realized volatility per tumbling window of ``hours``."""
    candle_key = [*POOL_KEY, "window_start"]
    previous_price = F.lag("price").over(history_window(candle_key))
    return (
        unified.pool_states(raw, "sqrt_price")
        .filter("sqrt_price > 0")
        .withColumns(
            {
                "price": price("sqrt_price"),
                "window_start": window_start(TIMESTAMP_COL, hours),
            }
        )
        .withColumn("move", F.log(F.col("price") / previous_price))
        .groupBy(*candle_key)
        .agg(
            F.min_by("price", TIMESTAMP_COL).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", TIMESTAMP_COL).alias("close"),
            F.count("*").alias("samples"),
            F.sqrt(or_zero(F.expr("sum(move * move)"))).alias("volatility"),
        )
    )


def raydium_swap_volume(raw: TableSource) -> DataFrame:
    """Compute daily volume and fees for each Raydium pool from its cumulative counters."""
    counters = {
        "volume_0": "swapped_in_a",
        "volume_1": "swapped_in_b",
        "fees_0": "total_fees_a",
        "fees_1": "total_fees_b",
    }
    return (
        unified.pool_states(raw, *counters.values(), venues=[RAYDIUM])
        .withColumns(
            {
                name: counter_increase(source_col, ["pool"])
                for name, source_col in counters.items()
            }
        )
        .groupBy("pool", F.col(TIMESTAMP_COL).cast("date").alias("day"))
        .agg(
            *(F.sum(name).alias(name) for name in counters),
            F.count("*").alias("snapshots"),
        )
    )


def with_fee_income(states: DataFrame) -> DataFrame:
    """Add ``previous_timestamp`` and the fees earned since then, ``fees_a`` and ``fees_b``.

    Fees are the increase in the pool's fee growth counter times the previous state's liquidity.
    """
    pool_window = history_window(POOL_KEY)
    counters = {
        f"counter_{side}": counter_digits(F.col(f"fee_growth_{side}")) for side in "ab"
    }

    def compute_growth_delta(side: str) -> Column:
        return wrapped_sum([(1, f"counter_{side}"), (-1, f"previous.counter_{side}")])

    def compute_fees(side: str) -> Column:
        return growth_per_unit(F.col(f"growth_{side}")) * F.col("previous.liquidity")

    return (
        states.withColumns(counters)
        .withColumn(
            "previous",
            F.lag(F.struct(TIMESTAMP_COL, "liquidity", *counters)).over(pool_window),
        )
        .withColumns({f"growth_{side}": compute_growth_delta(side) for side in "ab"})
        .select(
            *states.columns,
            F.col(f"previous.{TIMESTAMP_COL}").alias("previous_timestamp"),
            *(compute_fees(side).alias(f"fees_{side}") for side in "ab"),
        )
    )


def fee_share() -> Column:
    """Return the ratio of ``with_fee_income`` fees to reserves, both valued in token B."""
    fee_value = F.col("fees_a") * price("sqrt_price") + F.col("fees_b")
    reserve_value = F.col("reserve_a") * price("sqrt_price") + F.col("reserve_b")
    return F.when(
        (F.col("sqrt_price") > 0) & (reserve_value > 0), fee_value / reserve_value
    )


def pool_fee_income(raw: TableSource) -> DataFrame:
    """Estimate the fees that liquidity providers earned in each pool between snapshots."""
    states = unified.pool_states(raw, "liquidity", "fee_growth_a", "fee_growth_b")
    return (
        with_fee_income(states)
        .filter("previous_timestamp IS NOT NULL")
        .select(*STATE_KEY, "previous_timestamp", "fees_a", "fees_b")
    )


def pool_fee_yield(raw: TableSource) -> DataFrame:
    """Compute each pool's daily fee income as a share of its reserves, and the annualized rate.

    Intervals with a stale or unparseable value are excluded from both income and hours, so they do
    not dilute the rate.
    """
    fields = (
        "liquidity",
        "fee_growth_a",
        "fee_growth_b",
        "sqrt_price",
        "reserve_a",
        "reserve_b",
    )
    return (
        with_fee_income(unified.pool_states(raw, *fields))
        .filter("previous_timestamp IS NOT NULL")
        .withColumn("share", fee_share())
        .withColumn("seconds", seconds_between("previous_timestamp", TIMESTAMP_COL))
        .groupBy(*POOL_KEY, F.col(TIMESTAMP_COL).cast("date").alias("day"))
        .agg(
            F.expr(
                "double(sum(seconds) FILTER (WHERE share IS NOT NULL)) / 3600 AS hours"
            ),
            F.sum("share").alias("fee_yield"),
        )
        .withColumn("yearly_rate", F.expr("fee_yield / hours * 24 * 365"))
    )


def reward_emissions(raw: TableSource) -> DataFrame:
    """Sum current daily reward emissions in base units, per venue and reward token."""

    def explode_rewards(venue: str) -> DataFrame:
        states = unified.pool_states(raw, "rewards", latest=True, venues=[venue])
        return states.select(*STATE_KEY, F.inline("rewards"))

    snapshot_seconds = F.floor(epoch_seconds(TIMESTAMP_COL))
    is_active = (parse_integer("openTime") <= snapshot_seconds) & (
        snapshot_seconds < parse_integer("endTime")
    )
    orca_rewards = explode_rewards(ORCA).selectExpr(
        *POOL_KEY, "mint", "emissions_per_second_x64 AS rate"
    )
    raydium_rewards = (
        explode_rewards(RAYDIUM)
        .filter(is_active)
        .selectExpr(*POOL_KEY, "tokenMint AS mint", "emissionsPerSecondX64 AS rate")
    )
    rate = parse_integer("rate")
    return (
        union_all([orca_rewards, raydium_rewards])
        .filter((F.col("mint") != EMPTY_KEY) & (rate > 0))
        .groupBy("venue", F.col("mint").alias("reward_mint"))
        .agg(
            F.count_distinct("pool").alias("pools"),
            F.sum(from_x64(rate) * SECONDS_PER_DAY).alias("per_day"),
        )
    )
