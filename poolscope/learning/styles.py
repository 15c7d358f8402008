"""Cluster positions into liquidity provision styles by range width, size and placement."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.prices import clamp
from poolscope.learning.artifacts import MODEL
from poolscope.models import unified
from poolscope.models.unified import POSITION_KEY, STATE_KEY
from poolscope.runtime import literal_frame, materialize
from poolscope.sources.store import Store
from poolscope.sources.tables import TableSource

FEATURES = ["log_width", "log_liquidity", "placement"]
CENTRES = "cluster_centres"

_CENTRES_DDL = "cluster int, centre array<double>"


def style_features(raw: TableSource) -> DataFrame:
    """Compute ``FEATURES`` for each current funded position.

    ``placement`` is the current tick's relative location in the position's range, from 0 to 1.
    """
    latest_tables = unified.LatestPositionTables(raw)
    lower = F.col("tick_lower").cast("double")
    width = F.col("tick_upper") - lower
    return (
        unified.funded_positions(latest_tables)
        .join(unified.pool_states(latest_tables, "current_tick").dropna(), STATE_KEY)
        .select(
            *POSITION_KEY,
            F.log(width).alias("log_width"),
            F.log("liquidity").alias("log_liquidity"),
            clamp(
                (F.col("current_tick") - lower) / width, F.lit(0.0), F.lit(1.0)
            ).alias("placement"),
        )
    )


def cluster_position_styles(
    raw: TableSource, store: Store, styles: int = 5
) -> DataFrame:
    """Return each position's features and k-means ``cluster``; save the pipeline and centres."""
    positions = materialize(style_features(raw), "styles")
    # Spark's k-means needs two distinct points. If all points are identical, use a single cluster
    # at the origin of the scaled feature space.
    count, *varies = positions.agg(
        F.count("*"), *(F.min(n) < F.max(n) for n in FEATURES)
    ).first()
    if not count:
        return positions.withColumn("cluster", F.lit(0))
    if any(varies):
        cluster_stage = KMeans(k=styles, seed=1, tol=0.01, predictionCol="cluster")
    else:
        cluster_stage = SQLTransformer(statement="SELECT *, 0 AS cluster FROM __THIS__")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
            cluster_stage,
        ]
    ).fit(positions)
    centres = (
        model.stages[-1].clusterCenters() if any(varies) else [[0] * len(FEATURES)]
    )
    rows = [
        {"cluster": i, "centre": [*map(float, centre)]}
        for i, centre in enumerate(centres)
    ]
    with store.writing() as version:
        model.save(version.path(MODEL))
        version.write(CENTRES, literal_frame(store.spark, rows, _CENTRES_DDL))
    return model.transform(positions).select(*positions.columns, "cluster")
