"""Saved models as versioned folders: saving publishes a new current version, loading reads it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from ledgerframe.sources.versions import current_version, publish_version


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Saves ``model`` as the current model at ``path`` (earlier versions are kept) and returns its folder."""
    return publish_version(spark, path, model.save)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Loads the current model saved at ``path`` with :func:`save_model`."""
    folder = current_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(folder)


def has_model(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None
