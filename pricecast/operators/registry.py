"""Numbered versions of a saved model, each with the metrics of its training run."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pricecast.operators.model import load_model
from pricecast.session import list_dir, path_exists

_PREFIX = "version_"
_TAKES_OVER = "takes_over"


class ModelRegistry:
    """Versions in folders ``version_<number>`` under one root.

    A version is complete once its metrics are written, which happens last, so
    that a run that broke off is passed over.  A number is never used twice.
    """

    def __init__(self, root: str, first: int = 1) -> None:
        self.root = root.rstrip("/")
        self.first = first

    def folder(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version}"

    def _numbers(self, spark: SparkSession) -> list[int]:
        names = [n.removeprefix(_PREFIX) for n in list_dir(spark, self.root) if n.startswith(_PREFIX)]
        return sorted(int(n) for n in names if n.isdigit())

    def publish(
        self, spark: SparkSession, model: PipelineModel, metrics: dict, takes_over: Mapping[int, int] | None = None
    ) -> int:
        """Save a model and its metrics as the next version and return its number.

        ``takes_over`` gives, for each partition of a topic, the offset from which
        on a running scoring job uses the version.
        """
        if takes_over is not None:
            metrics = {**metrics, _TAKES_OVER: {str(p): o for p, o in takes_over.items()}}
        version = max([self.first - 1, *self._numbers(spark)]) + 1
        model.write().save(f"{self.folder(version)}/model")
        report = spark.range(1).select(F.lit(json.dumps(metrics)).alias("value"))
        report.write.text(f"{self.folder(version)}/metrics")
        return version

    def versions(self, spark: SparkSession) -> list[int]:
        """The numbers of all complete versions, the newest last."""
        return [n for n in self._numbers(spark) if path_exists(spark, f"{self.folder(n)}/metrics/_SUCCESS")]

    def metrics(self, spark: SparkSession, version: int) -> dict:
        return json.loads(spark.read.text(f"{self.folder(version)}/metrics").first()[0])

    def takes_over(self, spark: SparkSession, version: int) -> dict[int, int]:
        """The offset of each partition from which on the version is used; empty if it was published without."""
        return {int(p): o for p, o in self.metrics(spark, version).get(_TAKES_OVER, {}).items()}

    def load(self, spark: SparkSession, version: int) -> PipelineModel:
        return load_model(spark, f"{self.folder(version)}/model")

    def newest(self, spark: SparkSession) -> PipelineModel:
        """The model of the highest complete version."""
        found = self.versions(spark)
        if not found:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return self.load(spark, found[-1])
