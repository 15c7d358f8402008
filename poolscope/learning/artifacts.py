"""Artifact names for a trained model and its evaluation metrics in a ``Store``."""

from pyspark.ml import PipelineModel

from poolscope.sources.store import Store

MODEL = "model"
QUALITY = "quality"


def load_model(store: Store) -> PipelineModel:
    """Load the model from the latest completed training run."""
    return PipelineModel.load(store.current_path(MODEL))
