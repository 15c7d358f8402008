"""Joins between a large, possibly skewed table and an aggregate with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` that was just aggregated by the same ``keys``.

    Adaptive query execution (AQE) broadcasts the summary if it is small, and otherwise splits
    skewed partitions. Splitting requires both sides to come directly from a shuffle, but Spark
    would run the join in the same stage as the aggregation. The rebalance hint separates the two.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)
