"""Summary statistics over the position history: distinct counts, quantiles and frequent ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.models import unified
from poolscope.models.unified import POOL_KEY
from poolscope.runtime import union_all
from poolscope.sources.store import Store
from poolscope.sources.tables import TableSource
from poolscope.venues import TIMESTAMP_COL

POSITION_SKETCHES = "position_sketches"

# 2^14 registers give a standard error of 0.8 percent; small sets are stored sparsely.
SKETCH_PRECISION = 14
# The rank error of a quantile is at most 1 / 2000 of the group's row count.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_positions(raw: TableSource, store: Store) -> DataFrame:
    """Estimate distinct positions per venue, pool and day, with 'all' rollups for pool and day.

    Adds one HyperLogLog sketch per venue, pool and day to ``store``, then merges all stored
    sketches. New snapshots can therefore be loaded incrementally, and reloading is idempotent.
    """
    daily_sketches = (
        unified.position_rows(raw)
        .groupBy(
            "pool",
            "venue",
            F.col(TIMESTAMP_COL).cast("date").cast("string").alias("day"),
        )
        .agg(
            F.hll_sketch_agg(F.xxhash64("position_id"), SKETCH_PRECISION).alias(
                "sketch"
            )
        )
    )
    with store.writing() as version:
        version.add_partitions(POSITION_SKETCHES, daily_sketches, "day")
    return (
        store.partitions(POSITION_SKETCHES, daily_sketches.schema)
        .withColumn("pool", _explode_with_total("pool"))
        .withColumn("day", _explode_with_total("day"))
        .groupBy(*POOL_KEY, "day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("positions"))
    )


def approx_position_quantiles(raw: TableSource) -> DataFrame:
    """Estimate quantiles of position liquidity and range width per pool, with an 'all' rollup."""
    metrics = unified.funded_positions(raw).selectExpr(
        *POOL_KEY,
        "double(liquidity) AS liquidity",
        "double(tick_upper) - tick_lower AS width",
    )
    quantile_aggs = [
        F.percentile_approx(metric, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            metric
        )
        for metric in ("liquidity", "width")
    ]
    return (
        union_all(
            metrics.groupBy(pool.alias("pool"), "venue").agg(
                F.count("*").alias("n"), *quantile_aggs
            )
            for pool in (F.col("pool"), F.lit("all"))
        )
        .unpivot([*POOL_KEY, "n"], ["liquidity", "width"], "metric", "summary")
        .select(
            *POOL_KEY,
            "metric",
            "n",
            *(
                F.col("summary")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def popular_ranges(raw: TableSource, min_share: float = 0.0015) -> DataFrame:
    """Return the tick ranges that account for at least ``min_share`` of position observations.

    Counts are exact: deduplication already requires a shuffle, after which partial aggregation
    costs no more than a sketch would.
    """
    counts = (
        unified.positions(raw, "tick_lower", "tick_upper")
        .groupBy(*POOL_KEY, "tick_lower", "tick_upper")
        .agg(F.count("*").alias("observations"))
    )
    total = counts.agg(F.sum("observations")).scalar()
    return counts.filter(F.col("observations") >= total * min_share)


def _explode_with_total(column: str) -> Column:
    return F.explode(F.array(column, F.lit("all")))
