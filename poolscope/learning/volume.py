"""Forecast each Raydium pool's hourly swap volume in token 0.

Volumes span many orders of magnitude, so the model works on ``ln(1 + rate)``. The baseline is each
pool's running mean, and a regression across all pools predicts the residual from recent history.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.functions.times import seconds_between
from poolscope.learning.artifacts import MODEL, QUALITY
from poolscope.models import unified
from poolscope.operators.snapshots import (
    counter_increase,
    max_snapshot_time,
    history_window,
)
from poolscope.runtime import literal_frame, materialize, union_all
from poolscope.sources.schemas import RAYDIUM_POOLS
from poolscope.sources.store import Store
from poolscope.sources.tables import TableSource
from poolscope.venues import RAYDIUM, TIMESTAMP_COL

MIN_HISTORY = 3
FEATURES = ["last_above_mean", "recent_above_mean", "busy_above_mean"]


def volume_history(raw: TableSource) -> DataFrame:
    """Compute ``last_rate`` per pool and snapshot, with ``FEATURES`` from current and past rates.

    ``actual`` is the pool's next rate and ``due`` its snapshot time; both are null until observed.
    """
    window = history_window(["pool"])
    hours = (
        seconds_between(F.lag(TIMESTAMP_COL).over(window), TIMESTAMP_COL).cast("double")
        / 3600
    )
    log_rate = F.log1p("last_rate")
    mean = F.avg(log_rate).over(window)
    nonzero_mean = F.coalesce(
        F.avg(F.when(log_rate > 0, log_rate)).over(window), F.lit(0.0)
    )
    return (
        unified.pool_states(raw, "swapped_in_a", venues=[RAYDIUM])
        .dropna()
        .select(
            "pool",
            TIMESTAMP_COL,
            (counter_increase("swapped_in_a", ["pool"]) / hours).alias("last_rate"),
        )
        .dropna()
        .withColumns(
            {
                "rates": F.count("*").over(window),
                "mean_level": mean,
                "last_above_mean": log_rate - mean,
                "recent_above_mean": F.avg(log_rate).over(window.rowsBetween(-2, 0))
                - mean,
                "busy_above_mean": nonzero_mean - mean,
                "actual": F.lead("last_rate").over(window),
                "due": F.lead(TIMESTAMP_COL).over(window),
            }
        )
        .filter(F.col("rates") >= MIN_HISTORY)
    )


def forecast(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Add ``predicted``, the next hourly rate, to the output of ``volume_history``."""
    predicted = F.expr("greatest(expm1(mean_level + prediction), 0D) AS predicted")
    return model.transform(history).select(*history.columns, predicted)


def train_volume_forecast(raw: TableSource, store: Store) -> DataFrame:
    """Fit a ridge regression, holding out the latest snapshot, and forecast that snapshot.

    The model is saved to ``store`` with its log RMSE and that of a naive last-value baseline.
    """
    latest_time = (
        max_snapshot_time(raw[RAYDIUM_POOLS.name]).scalar().cast("timestamp_ntz")
    )
    examples = materialize(
        volume_history(raw).withColumn("held_out", F.col("due") == latest_time),
        "examples",
    )
    training = examples.filter("NOT held_out").selectExpr(
        *FEATURES, "log1p(actual) - mean_level AS label"
    )
    # One all-zero example is a weak prior towards the mean, so training works on a short history.
    prior = literal_frame(store.spark, [{"label": 0}], "label double")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(regParam=0.5, solver="normal"),
        ]
    ).fit(union_all([training, prior]).fillna(0.0))

    predictions = forecast(model, examples.filter("held_out"))
    rmse_exprs = (
        f"sqrt(avg(pow(log1p({forecast_col}) - log1p(actual), 2))) AS {forecast_col}_log_rmse"
        for forecast_col in ("predicted", "last_rate")
    )
    with store.writing() as version:
        model.save(version.path(MODEL))
        version.write(QUALITY, predictions.selectExpr("count(*) AS pools", *rmse_exprs))
    return predictions.select("pool", "actual", "last_rate", "predicted")
