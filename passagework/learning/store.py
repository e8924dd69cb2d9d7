"""Versioned storage for trained Spark ML models."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from passagework.sources.filesystem import CommitLog


class ModelStore:
    """Stores every version of a model, numbered from 1. A version is visible once fully saved."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._versions = CommitLog(spark, f"{path}/versions")

    def latest_version(self) -> int:
        """Return the latest version number, or 0 if no model has been saved."""
        return self._versions.last_number()

    def save(self, model: PipelineModel) -> int:
        """Save a new version and return its number."""
        model_dir = uuid.uuid4().hex
        version = self.latest_version() + 1
        model.save(f"{self._path}/{model_dir}")
        self._versions.add(version, model_dir)
        return version

    def load(self, version: int | None = None) -> PipelineModel:
        """Load the given version, defaulting to the latest."""
        if not (version := version or self.latest_version()):
            raise FileNotFoundError(f"no model at {self._path}")
        return PipelineModel.load(f"{self._path}/{self._versions.read(version)}")
