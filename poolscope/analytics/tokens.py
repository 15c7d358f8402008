"""Token graph analytics, with mints as vertices and the pools of both venues as edges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.prices import price
from poolscope.operators.accounts import decode_accounts, is_valid_account
from poolscope.operators.graph import connected_components
from poolscope.operators.joins import join_summary
from poolscope.operators.snapshots import latest_snapshot_where
from poolscope.runtime import literal_frame, in_parallel, materialize, union_all
from poolscope.sources.layouts import POOL_LAYOUTS
from poolscope.venues import DEFAULT_PROGRAMS, ORCA, RAYDIUM, VENUES, Programs

_SQRT_PRICE_FIELDS = {ORCA: "sqrtPrice", RAYDIUM: "sqrtPriceX64"}
_LINK_BUCKETS = 64
_PRICE_DDL = "mint string, hops int, via_pool string, price double"


def current_pools(
    accounts: DataFrame, programs: Programs = DEFAULT_PROGRAMS
) -> DataFrame:
    """Return all pools, regardless of token, from each venue's latest snapshot containing pools.

    ``liquidity`` and ``sqrt_price`` are numeric strings because they can have 39 digits.
    """

    def decode_venue_pools(venue: str) -> DataFrame:
        layout = POOL_LAYOUTS[venue]
        program_accounts = accounts.filter(F.col("owner") == programs[venue])
        snapshot = latest_snapshot_where(
            program_accounts, is_valid_account(layout, programs)
        )
        fields = [*layout.mints, "liquidity", _SQRT_PRICE_FIELDS[venue]]
        pools = decode_accounts(snapshot, layout, programs, fields).select(
            "address", *fields
        )
        return pools.toDF("pool", "mint_a", "mint_b", "liquidity", "sqrt_price")

    return union_all(in_parallel(accounts.sparkSession, decode_venue_pools, VENUES))


def token_graph_components(pools: DataFrame) -> DataFrame:
    """Find connected components of mints over funded pools, each labelled by its smallest mint."""
    # Pools with zero liquidity emit a self-loop per mint so that every mint appears in the result.
    edges = pools.selectExpr(
        "stack(2, mint_a, if(liquidity = '0', mint_a, mint_b), mint_b, mint_b) AS (a, b)"
    )
    labels = connected_components(materialize(edges.distinct(), "links"))
    mint_labels = labels.withColumnRenamed("node", "mint")
    components = mint_labels.groupBy("label").agg(
        F.min("mint").alias("component"), F.count("*").alias("component_size")
    )
    return join_summary(mint_labels, components, ["label"]).drop("label")


def token_prices_by_route(pools: DataFrame, token: str) -> DataFrame:
    """Price every mint reachable from ``token`` in that token, using the route with fewest hops.

    Runs a breadth-first search and materializes each level. When several pools reach a mint, the
    most liquid one sets its price. Edges are bidirectional, so a level can only revisit itself or
    the previous level, and older levels need not be checked. Edges are partitioned into hash
    buckets by mint and each level reads only the frontier's buckets, which keeps the long tail of
    small levels cheap.
    """
    bucket = F.pmod(F.xxhash64("known"), F.lit(_LINK_BUCKETS))
    edges = (
        pools.filter("liquidity != '0' AND sqrt_price != '0'")
        .select(
            "pool",
            F.lpad("liquidity", 39, "0").alias("depth"),
            price("sqrt_price").alias("b_per_a"),
            F.expr(
                "stack(2, mint_b, mint_a, true, mint_a, mint_b, false) AS (known, mint, is_a)"
            ),
        )
        .withColumn("bucket", bucket)
    )
    edges = materialize(
        edges.hint("rebalance", "bucket"), "links", partition_by=["bucket"]
    )
    route_window = Window.partitionBy("mint").orderBy(
        "hops", F.desc("depth"), "via_pool"
    )
    seed_row = {"mint": token, "hops": 0, "price": 1.0}
    levels = [literal_frame(pools.sparkSession, [seed_row], _PRICE_DDL)]
    while True:
        frontier = levels[-1].selectExpr("mint AS known", "hops", "price")
        bucket_filter = F.array_contains(
            frontier.agg(F.collect_set(bucket)).scalar(), F.col("bucket")
        )
        candidates = (
            edges.filter(bucket_filter)
            .join(frontier, "known")
            .selectExpr(
                "mint",
                "hops + 1 AS hops",
                "pool AS via_pool",
                "if(is_a, price * b_per_a, price / b_per_a) AS price",
                "depth",
            )
        )
        # Exclude visited mints: their existing row ranks first (fewer hops) and has a null depth.
        newly_priced = (
            union_all([candidates, *levels[-2:]])
            .withColumn("place", F.row_number().over(route_window))
            .filter("place = 1 AND depth IS NOT NULL")
        )
        level = materialize(newly_priced.drop("place", "depth"), "level")
        if level.isEmpty():
            return union_all(levels)
        levels.append(level)
