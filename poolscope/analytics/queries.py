"""Report entry points, each taking a Spark session and the location of its input tables.

Reports that persist a table write it under ``target``, which defaults to a new directory in the
session's shared working directory.
"""

from pyspark.sql import DataFrame, SparkSession

from poolscope.analytics import (
    audits,
    markets,
    position_versions,
    positions,
    sketches,
    tokens,
    trading,
)
from poolscope.sources.store import open_store
from poolscope.sources.tables import ParquetTableSource, open_tables
from poolscope.venues import ORCA, RAYDIUM, get_venue_programs, get_tracked_token


def _current_pools(spark: SparkSession, source: str) -> DataFrame:
    return tokens.current_pools(
        ParquetTableSource(spark, source)["accounts"], get_venue_programs(spark)
    )


def swap_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Quote swaps of three sizes against each current pool, in both directions."""
    return trading.swap_quotes(open_tables(spark, source), get_tracked_token(spark))


def range_strategy_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Backtest fees and final value of a position tracking each pool's price, at three widths."""
    return trading.range_strategy_backtest(open_tables(spark, source))


def max_snapshot_time(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw table's latest snapshot time."""
    return audits.table_freshness(open_tables(spark, source))


def reconcile_ticks_with_positions(spark: SparkSession, source: str) -> DataFrame:
    """Return ticks whose stored liquidity differs from the positions they bound."""
    return audits.reconcile_ticks_with_positions(open_tables(spark, source))


def reconcile_pool_liquidity(spark: SparkSession, source: str) -> DataFrame:
    """Check that each depth curve ends at zero and matches the pool's reported liquidity."""
    return audits.reconcile_pool_liquidity(open_tables(spark, source))


def reconcile_protocol_positions(spark: SparkSession, source: str) -> DataFrame:
    """Return Raydium tick ranges where protocol and total personal position liquidity differ."""
    return audits.reconcile_protocol_positions(open_tables(spark, source))


def reconcile_vault_reserves(spark: SparkSession, source: str) -> DataFrame:
    """Check that each pool's vaults cover the tokens its current positions could withdraw."""
    return audits.reconcile_vault_reserves(open_tables(spark, source))


def tick_array_start(spark: SparkSession, source: str) -> DataFrame:
    """Compare the computed and stored start of each Raydium pool state's current tick array."""
    return audits.audit_array_starts(open_tables(spark, source))


def expand_tick_bitmap(spark: SparkSession, source: str) -> DataFrame:
    """Explode each Raydium pool state's bitmap into one row per flagged tick array."""
    return audits.expand_tick_bitmap(open_tables(spark, source))


def audit_tick_bitmap(spark: SparkSession, source: str) -> DataFrame:
    """Report tick arrays that are flagged in each Raydium pool's bitmap but were not fetched."""
    return audits.audit_tick_bitmap(open_tables(spark, source))


def snapshot_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count pools per snapshot, and tick arrays and positions per pool."""
    return audits.snapshot_counts(open_tables(spark, source))


def pool_snapshot_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps of consecutive runs in which a previously seen pool is missing."""
    return audits.pool_snapshot_gaps(open_tables(spark, source))


def pool_value_ranking(
    spark: SparkSession, source: str, token: str | None = None
) -> DataFrame:
    """Rank the token's current pools by reserve value."""
    return markets.pool_value_ranking(
        open_tables(spark, source), token or get_tracked_token(spark)
    )


def token_reserves(spark: SparkSession, source: str) -> DataFrame:
    """Sum each token's current reserves, per venue and overall."""
    return markets.token_reserves(open_tables(spark, source))


def cross_venue_price_spread(spark: SparkSession, source: str) -> DataFrame:
    """Match each token pair's Orca price to the Raydium price nearest in time."""
    return markets.cross_venue_price_spread(open_tables(spark, source))


def price_candles(spark: SparkSession, source: str) -> DataFrame:
    """Compute four-hour price candles and realized volatility for each pool."""
    return markets.price_candles(open_tables(spark, source))


def raydium_swap_volume(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily swap volume and fees for each Raydium pool."""
    return markets.raydium_swap_volume(open_tables(spark, source))


def pool_fee_income(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the fees that liquidity providers earned in each pool between snapshots."""
    return markets.pool_fee_income(open_tables(spark, source))


def pool_fee_yield(spark: SparkSession, source: str) -> DataFrame:
    """Compute each pool's daily fee income as a share of its reserves, and the annualized rate."""
    return markets.pool_fee_yield(open_tables(spark, source))


def reward_emissions(spark: SparkSession, source: str) -> DataFrame:
    """Sum current daily reward emissions per venue and reward token."""
    return markets.reward_emissions(open_tables(spark, source))


def position_token_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Compute each current position's token A and B amounts."""
    return positions.position_token_amounts(open_tables(spark, source))


def position_uncollected_fees(spark: SparkSession, source: str) -> DataFrame:
    """Compute each current position's exact uncollected fees."""
    return positions.position_uncollected_fees(open_tables(spark, source))


def position_time_in_range(spark: SparkSession, source: str) -> DataFrame:
    """Count each position's in-range observations and find its longest out-of-range streak."""
    return positions.position_time_in_range(open_tables(spark, source))


def position_change_events(spark: SparkSession, source: str) -> DataFrame:
    """Derive open, increase, decrease and close events for all positions."""
    return positions.position_change_events(open_tables(spark, source))


def liquidity_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each pool's current liquidity held by its five largest positions."""
    return positions.liquidity_concentration(open_tables(spark, source))


def position_divergence_loss(spark: SparkSession, source: str) -> DataFrame:
    """Compare each current position's value with holding its initial tokens."""
    return positions.position_divergence_loss(open_tables(spark, source))


def position_version_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge position snapshots into an SCD Type 2 table of versions with validity intervals."""
    store = open_store(spark, target, "position-versions")
    return position_versions.merge_position_snapshots(open_tables(spark, source), store)


def approx_distinct_positions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct position counts per venue, pool and day from stored mergeable sketches."""
    store = open_store(spark, target, "sketches")
    return sketches.approx_distinct_positions(open_tables(spark, source), store)


def approx_position_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail quantiles of position size and range width, per pool and venue."""
    return sketches.approx_position_quantiles(open_tables(spark, source))


def approx_popular_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the tick ranges most used by liquidity providers over the full history."""
    return sketches.popular_ranges(open_tables(spark, source))


def token_graph_components(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of tokens that can be swapped through any route of pools."""
    return tokens.token_graph_components(_current_pools(spark, source))


def token_prices_by_route(
    spark: SparkSession, source: str, token: str | None = None
) -> DataFrame:
    """Price every other token in terms of ``token`` along the shortest route of pools."""
    pools = _current_pools(spark, source)
    return tokens.token_prices_by_route(pools, token or get_tracked_token(spark))
