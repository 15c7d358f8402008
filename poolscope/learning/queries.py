"""Entry points that train each model given a SparkSession and the location of the raw tables.

Models are saved under ``target``, by default a new folder in the session's shared working folder.
"""

from pyspark.sql import DataFrame, SparkSession

from poolscope.learning import anomalies, closing, styles, volume
from poolscope.sources.store import open_store
from poolscope.sources.tables import open_tables


def position_close_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a classifier to predict position closures, and score a held-out snapshot."""
    store = open_store(spark, target, "close-model")
    return closing.train_close_model(open_tables(spark, source), store)


def position_style_clusters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster the current positions into five styles by range width, size and placement."""
    store = open_store(spark, target, "styles")
    return styles.cluster_position_styles(open_tables(spark, source), store)


def swap_volume_forecast(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Model each Raydium pool's hourly swap volume, and forecast the held-out latest snapshot."""
    store = open_store(spark, target, "volume-model")
    return volume.train_volume_forecast(open_tables(spark, source), store)


def pool_anomaly_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rank pool snapshots by anomaly score, based on price, reserve, liquidity and fee changes."""
    store = open_store(spark, target, "anomaly-model")
    return anomalies.pool_anomaly_scores(open_tables(spark, source), store)
