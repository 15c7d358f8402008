"""Data quality audits of the raw tables, which are fetched separately and can be inconsistent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.analytics.depth import position_bounds
from poolscope.analytics.positions import position_token_amounts
from poolscope.functions.bitmaps import count_set_bits, flagged_starts, tick_array_start
from poolscope.functions.json_text import extract_fields
from poolscope.functions.numbers import or_zero, parse_integer
from poolscope.models import orca, unified
from poolscope.models.unified import POOL_KEY, STATE_KEY
from poolscope.operators.joins import join_summary
from poolscope.operators.snapshots import (
    max_snapshot_time,
    number_snapshots,
    snapshot_time,
    history_window,
)
from poolscope.operators.ticks import tick_array_count, unnest_tick_arrays
from poolscope.runtime import broadcast_if_small, union_all
from poolscope.sources.schemas import (
    ORCA_POOLS,
    POOL_TABLES,
    POSITION_TABLES,
    RAW_TABLES,
    RAYDIUM_POOLS,
    RAYDIUM_POSITIONS,
    RAYDIUM_PROTOCOL_POSITIONS,
    RAYDIUM_TICKS,
    TICK_TABLES,
    RawTable,
)
from poolscope.sources.tables import TableSource
from poolscope.venues import ORCA, RAYDIUM, TIMESTAMP_COL

_RUN_KEY = ["venue", TIMESTAMP_COL]


def table_freshness(raw: TableSource) -> DataFrame:
    """Return each raw table's latest snapshot time; a lagging table indicates a missing file."""
    return union_all(
        max_snapshot_time(raw[name]).select(
            F.lit(name).alias("raw_table"), snapshot_time()
        )
        for name in RAW_TABLES
    )


def reconcile_ticks_with_positions(raw: TableSource) -> DataFrame:
    """Return ticks whose stored net or gross liquidity differs from the positions they bound.

    A pool is compared only if it has a tick row and positions were fetched for that snapshot.
    """
    stored = unified.live_ticks(raw).selectExpr(
        *STATE_KEY,
        "tick_index",
        "liquidity_net AS stored_net",
        "liquidity_gross AS stored_gross",
    )
    expected = position_bounds(
        unified.positions(raw, "tick_lower", "tick_upper", "liquidity")
    ).selectExpr(
        *STATE_KEY,
        "tick_index",
        "liquidity * sign AS expected_net",
        "liquidity AS expected_gross",
    )
    sum_cols = ("stored_net", "expected_net", "stored_gross", "expected_gross")
    mismatches = (
        union_all([stored, expected])
        .groupBy(*STATE_KEY, "tick_index")
        .agg(*(or_zero(F.sum(name)).alias(name) for name in sum_cols))
        .filter("stored_net != expected_net OR stored_gross != expected_gross")
    )
    comparable_states = (
        _filter_to_snapshots(
            unified.covered_pools(raw, TICK_TABLES), raw, POSITION_TABLES
        )
        .join(orca.tick_spacings(raw[ORCA_POOLS.name]), "pool", "left")
        .filter((F.col("venue") != ORCA) | F.col("tick_spacing").isNotNull())
    )
    return join_summary(mismatches, comparable_states, STATE_KEY, "left_semi")


def reconcile_pool_liquidity(raw: TableSource) -> DataFrame:
    """Check that each depth curve ends at 0 and matches the pool liquidity at the current tick."""
    states = unified.pool_states(raw, "current_tick", "liquidity")
    # An inner join, unlike a left join, lets AQE split the skewed tick partitions of a large pool.
    curves = (
        join_summary(unified.live_ticks(raw), states.drop("liquidity"), STATE_KEY)
        .groupBy(*STATE_KEY)
        .agg(
            F.expr(
                "sum(liquidity_net) FILTER (WHERE tick_index <= current_tick) AS at_price"
            ),
            F.sum("liquidity_net").alias("at_end"),
        )
    )
    liquidity_totals = states.join(curves, STATE_KEY, "left").selectExpr(
        *STATE_KEY,
        "liquidity AS stated_liquidity",
        "if(current_tick IS NULL, NULL, coalesce(at_price, 0)) AS curve_liquidity",
        "coalesce(at_end, 0) AS closing_liquidity",
    )
    return _filter_to_snapshots(liquidity_totals, raw, TICK_TABLES).selectExpr(
        "*",
        """CASE WHEN closing_liquidity != 0 THEN 'open_curve'
            WHEN stated_liquidity IS NULL OR curve_liquidity IS NULL THEN 'unknown'
            WHEN stated_liquidity != curve_liquidity THEN 'mismatch'
            ELSE 'ok' END AS status""",
    )


def reconcile_protocol_positions(raw: TableSource) -> DataFrame:
    """Return Raydium tick ranges where protocol and total personal position liquidity differ."""
    range_key = ["poolId", "tickLowerIndex", "tickUpperIndex"]

    def select_liquidity(
        table: RawTable, other_table: RawTable, alias: str, *id_cols: str
    ) -> DataFrame:
        other_snapshots = broadcast_if_small(
            raw[other_table.name].select(TIMESTAMP_COL).distinct()
        )
        return (
            raw[table.name]
            .join(other_snapshots, TIMESTAMP_COL, "left_semi")
            .select(
                *range_key,
                snapshot_time(),
                *id_cols,
                parse_integer("liquidity").alias(alias),
            )
            .distinct()
        )

    protocol = select_liquidity(
        RAYDIUM_PROTOCOL_POSITIONS, RAYDIUM_POSITIONS, "protocol_liquidity"
    )
    personal = select_liquidity(
        RAYDIUM_POSITIONS, RAYDIUM_PROTOCOL_POSITIONS, "personal_liquidity", "nftMint"
    )
    return (
        union_all([protocol, personal])
        .groupBy(*range_key, TIMESTAMP_COL)
        .agg(
            F.max("protocol_liquidity").alias("protocol_liquidity"),
            F.sum("personal_liquidity").alias("personal_liquidity"),
            F.count("nftMint").alias("personal_positions"),
        )
        .filter(or_zero("protocol_liquidity") != or_zero("personal_liquidity"))
    )


def reconcile_vault_reserves(raw: TableSource, tolerance: float = 0.01) -> DataFrame:
    """Check that each pool's vaults cover the tokens its current positions could withdraw.

    A pool is 'short' if a claim exceeds its reserve by more than the relative ``tolerance`` plus
    one base unit. Vaults also hold uncollected fees, so a surplus is normal.
    """
    claims = (
        position_token_amounts(raw)
        .groupBy(*POOL_KEY)
        .agg(
            F.count("*").alias("positions"),
            F.count_if(F.col("amount_a").isNull()).alias("unvalued"),
            *(F.sum(f"amount_{side}").alias(f"claimed_{side}") for side in "ab"),
        )
    )
    reserves = unified.pool_states(
        unified.LatestPositionTables(raw), "reserve_a", "reserve_b"
    )
    is_short_a, is_short_b = (
        F.col(f"claimed_{side}") > F.col(f"reserve_{side}") * (1 + tolerance) + 1
        for side in "ab"
    )
    is_short = is_short_a | is_short_b
    status = F.when(is_short, "short").when(
        ~is_short & (F.col("unvalued") == 0), "covered"
    )
    return claims.join(reserves.drop(TIMESTAMP_COL), POOL_KEY, "left").withColumn(
        "status", status.otherwise("unknown")
    )


def audit_array_starts(raw: TableSource) -> DataFrame:
    """Compare the computed and stored start of each Raydium pool state's current tick array."""
    field_paths = {
        "pool": RAYDIUM_POOLS.pool_path,
        TIMESTAMP_COL: TIMESTAMP_COL,
        "current_tick": "currentTick",
        "tick_spacing": "tickSpacing",
        "stored_start": "currentArrayStart",
    }
    expected_start = tick_array_start(F.col("current_tick"), F.col("tick_spacing"))
    return (
        extract_fields(raw[RAYDIUM_POOLS.name], RAYDIUM_POOLS.schema, field_paths)
        .distinct()
        .withColumns({TIMESTAMP_COL: snapshot_time(), "array_start": expected_start})
        .withColumn("agrees", F.col("array_start") == F.col("stored_start"))
    )


def expand_tick_bitmap(raw: TableSource) -> DataFrame:
    """Explode each Raydium pool state's bitmap into one ``start_tick`` row per flagged array."""
    return _bitmaps(raw).select(
        "pool", TIMESTAMP_COL, F.explode("flagged_starts").alias("start_tick")
    )


def audit_tick_bitmap(raw: TableSource) -> DataFrame:
    """Report each Raydium pool state's flagged, unfetched and bitmap extension tick arrays.

    The size of the collected lists is bounded by the number of bits in the bitmap.
    """
    fetched_arrays = (
        unnest_tick_arrays(raw[RAYDIUM_TICKS.name], RAYDIUM)
        .select("pool", TIMESTAMP_COL, "start_tick", F.lit(True).alias("fetched"))
        .distinct()
    )
    missing_start = F.when(F.col("fetched").isNull(), F.col("start_tick"))
    return (
        _filter_to_snapshots(_bitmaps(raw), raw, {RAYDIUM: RAYDIUM_TICKS})
        .select(
            "pool",
            TIMESTAMP_COL,
            "beyond_arrays",
            F.explode_outer("flagged_starts").alias("start_tick"),
        )
        .join(fetched_arrays, ["pool", TIMESTAMP_COL, "start_tick"], "left")
        .groupBy("pool", TIMESTAMP_COL)
        .agg(
            F.sort_array(F.collect_list("start_tick")).alias("flagged_starts"),
            F.sort_array(F.collect_list(missing_start)).alias("missing_starts"),
            F.max("beyond_arrays").alias("beyond_arrays"),
        )
    )


def snapshot_counts(raw: TableSource) -> DataFrame:
    """Count each table's records per pool and snapshot, and the pools in each snapshot."""
    pools = unified.pool_states(raw)
    tick_rows = union_all(
        raw[table.name].select(
            F.lit(venue).alias("venue"),
            "pool",
            snapshot_time(),
            tick_array_count(raw[table.name], venue).alias("arrays"),
        )
        for venue, table in TICK_TABLES.items()
    )
    protocol_ranges = raw[RAYDIUM_PROTOCOL_POSITIONS.name].select(
        F.lit(RAYDIUM).alias("venue"),
        F.col("poolId").alias("pool"),
        snapshot_time(),
        "tickLowerIndex",
        "tickUpperIndex",
    )
    input_dfs = [
        pools.withColumn("is_pool", F.lit(True)),
        tick_rows,
        unified.positions(raw),
        protocol_ranges.distinct(),
    ]
    counts_per_pool = (
        union_all(input_dfs)
        .groupBy(*_RUN_KEY, "pool")
        .agg(
            (F.count("is_pool") > 0).alias("has_pool_row"),
            (F.count("arrays") > 0).alias("has_tick_row"),
            or_zero(F.max("arrays")).cast("bigint").alias("tick_arrays"),
            F.count("position_id").alias("positions"),
            F.when(F.col("venue") == RAYDIUM, F.count("tickLowerIndex")).alias(
                "protocol_positions"
            ),
        )
    )
    counts_per_run = pools.groupBy(*_RUN_KEY).agg(F.count("*").alias("snapshot_pools"))
    return join_summary(counts_per_pool, counts_per_run, _RUN_KEY, "left").fillna(
        0, ["snapshot_pools"]
    )


def pool_snapshot_gaps(raw: TableSource) -> DataFrame:
    """Find gaps of consecutive venue runs in which a previously seen pool is missing."""
    venue_window = Window.partitionBy("venue")
    runs = number_snapshots(unified.distinct_snapshots(raw, POOL_TABLES)).withColumns(
        {
            "run_count": F.count("*").over(venue_window),
            "latest": F.max(TIMESTAMP_COL).over(venue_window),
        }
    )
    pool_window = history_window(POOL_KEY)
    next_seen_run = F.lead("run").over(pool_window)
    return (
        unified.pool_states(raw)
        .join(broadcast_if_small(runs), _RUN_KEY)
        .select(
            *POOL_KEY,
            F.col("next_timestamp").alias("first_missed"),
            F.coalesce(F.lead("previous_timestamp").over(pool_window), "latest").alias(
                "last_missed"
            ),
            (F.coalesce(next_seen_run - 1, "run_count") - F.col("run")).alias(
                "missed_runs"
            ),
            next_seen_run.isNull().alias("ongoing"),
        )
        .filter("missed_runs > 0")
    )


def _filter_to_snapshots(
    df: DataFrame, raw: TableSource, tables: dict[str, RawTable]
) -> DataFrame:
    """Keep rows whose snapshot exists in their venue's table in ``tables``."""
    runs = broadcast_if_small(unified.distinct_snapshots(raw, tables))
    return df.join(runs, _RUN_KEY, "left_semi").select(df.columns)


def _bitmaps(raw: TableSource) -> DataFrame:
    states = unified.pool_rows(
        raw, "tick_spacing", "bitmap", "bitmap_extension", venues=[RAYDIUM]
    )
    extension = F.col("bitmap_extension")
    extension_array_count = sum(
        count_set_bits(F.flatten(F.array_compact(extension[f"{side}TickArrayBitmap"])))
        for side in ("positive", "negative")
    )
    return states.select(
        *STATE_KEY,
        flagged_starts(F.col("bitmap"), F.col("tick_spacing")).alias("flagged_starts"),
        F.when(extension.isNotNull(), extension_array_count).alias("beyond_arrays"),
    ).distinct()
