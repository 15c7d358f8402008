"""Predict the probability that a position is closed before its venue's next run."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.functions.prices import in_range
from poolscope.learning.artifacts import MODEL, QUALITY
from poolscope.models import unified
from poolscope.models.unified import POOL_KEY, POSITION_KEY, STATE_KEY
from poolscope.operators.snapshots import adjacent_snapshots, history_window
from poolscope.runtime import literal_frame, materialize, union_all
from poolscope.sources.schemas import POSITION_TABLES
from poolscope.sources.store import Store
from poolscope.sources.tables import TableSource
from poolscope.venues import TIMESTAMP_COL

# Each feature uses only the position's own snapshot and defaults to 0 when null.
FEATURES = {
    "out_of_range": "NOT inside",
    "emptied": "liquidity = 0",
    "emptied_out_of_range": "liquidity = 0 AND NOT inside",
    "price_unknown": "inside IS NULL",
    "log_width": "ln(CAST(tick_upper AS DOUBLE) - tick_lower)",
    "log_liquidity": "ln(liquidity)",
}


def position_features(raw: TableSource) -> DataFrame:
    """Compute ``FEATURES``, with one row per position and snapshot."""
    return (
        unified.positions(raw, "tick_lower", "tick_upper", "liquidity")
        .join(unified.pool_states(raw, "current_tick"), STATE_KEY, "left")
        .withColumn("inside", in_range())
        .selectExpr(
            *STATE_KEY,
            "position_id",
            *(
                f"coalesce(CAST({sql} AS DOUBLE), 0) AS {name}"
                for name, sql in FEATURES.items()
            ),
        )
    )


def labelled_positions(raw: TableSource) -> DataFrame:
    """Return features with the label ``closed``; ``held_out`` flags labels from the latest run.

    Positions whose entire pool is missing from the next run are excluded, since the fetch failed.
    """
    runs = adjacent_snapshots(
        unified.distinct_snapshots(raw, POSITION_TABLES), ["venue"]
    ).withColumn(
        "held_out",
        F.col("next_timestamp")
        == F.max(TIMESTAMP_COL).over(Window.partitionBy("venue")),
    )
    pools_in_next_run = adjacent_snapshots(unified.position_rows(raw), POOL_KEY).join(
        runs, ["venue", TIMESTAMP_COL, "next_timestamp"]
    )
    next_seen_at = F.lead(TIMESTAMP_COL).over(history_window(POSITION_KEY))
    return (
        position_features(raw)
        .withColumn("seen_again", next_seen_at)
        .join(
            pools_in_next_run.select(*STATE_KEY, "next_timestamp", "held_out"),
            STATE_KEY,
        )
        .withColumn("closed", F.expr("NOT seen_again <=> next_timestamp"))
        .drop("seen_again", "next_timestamp")
    )


def score_positions(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of closing to the output of ``position_features``."""
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(features).select(*features.columns, probability)


def train_close_model(raw: TableSource, store: Store) -> DataFrame:
    """Fit a logistic regression, holding out each venue's latest run; return the holdout scores.

    The model and its holdout metrics are saved to ``store``.
    """
    examples = materialize(labelled_positions(raw), "examples").withColumn(
        "label", F.col("closed").cast("double")
    )
    # One all-zero example per class acts as a weak prior, so training works on a short history.
    prior = literal_frame(store.spark, [{"label": 0}, {"label": 1}], "label double")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(regParam=1e-3, maxIter=25, tol=1e-5),
        ]
    ).fit(
        union_all([examples.filter("NOT held_out"), prior]).fillna(0.0, list(FEATURES))
    )

    with store.writing() as version:
        model.save(version.path(MODEL))
        # Reload the model to drop its training summary, which captures the session in every task
        # closure. A session that has created an ``Observation`` cannot be serialized.
        reloaded_model = PipelineModel.load(version.path(MODEL))
        predictions = score_positions(reloaded_model, examples.filter("held_out"))
        version.write(QUALITY, _evaluate_predictions(predictions))
    return predictions.select(*POSITION_KEY, "pool", "closed", "probability")


def _evaluate_predictions(predictions: DataFrame) -> DataFrame:
    counts = predictions.selectExpr(
        "count(*) AS positions", "count_if(closed) AS closed"
    ).first()
    auc = None
    if 0 < counts["closed"] < counts["positions"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            predictions
        )
    return literal_frame(
        predictions.sparkSession,
        [{**counts.asDict(), "area_under_roc": auc}],
        "positions bigint, closed bigint, area_under_roc double",
    )
