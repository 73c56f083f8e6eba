"""Scoring a stream with the newest model version, without a stop when one is published.

Before each micro-batch the job looks for versions that have been published meanwhile.  A
version comes with the offsets at which it takes over, so which version scores a record
depends on the record's position alone: micro-batches may be cut in any way and run
again, and the results stay the same.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators.model import model_features
from pricecast.operators.registry import ModelRegistry
from pricecast.operators.requests import complete
from pricecast.sources.offsets import is_reached
from pricecast.streaming.scoring import ScoringJob

log = logging.getLogger(__name__)


@dataclass
class NewestVersionJob(ScoringJob):
    """A scoring job whose results name the ``version`` that they come from.

    A record is scored by the highest version that takes over at its offset or before
    it, and by the lowest of all if none does.  Versions without a complete model are
    passed over, as are versions with other inputs than the first.  Make one with
    :func:`follow_registry`.
    """

    registry: ModelRegistry | None = None
    #: Per version the offsets at which it takes over; its model once it is needed.
    known: dict[int, dict[int, int]] = field(default_factory=dict)
    loaded: dict[int, PipelineModel] = field(default_factory=dict)
    passed_over: set[int] = field(default_factory=set)

    def refresh(self, spark: SparkSession) -> None:
        """Take note of versions published since the last look."""
        for version in self.registry.versions(spark):
            if version not in self.known and version not in self.passed_over:
                self.known[version] = self.registry.takes_over(spark, version)
                log.info("version %s takes over at %s", version, self.known[version])

    def version_of(self) -> Column:
        """The version that scores a record, by its partition and offset."""
        reached = [F.when(is_reached(self.known[v], False), v) for v in sorted(self.known, reverse=True)]
        return F.coalesce(*reached, F.lit(min(self.known))).cast("bigint")

    def _load(self, spark: SparkSession, versions: list[int]) -> bool:
        """Load the models of ``versions``; false if some had to be passed over."""
        for version in versions:
            if version not in self.loaded:
                self.loaded[version] = self.registry.load(spark, version)
        others = [v for v in versions if model_features(self.loaded[v]) != self.features]
        for version in others:
            log.warning("version %s has other inputs and is passed over", version)
            self.passed_over.add(version)
            del self.known[version]
        return not others

    def output_rows(self, decoded: DataFrame, model: PipelineModel | None = None) -> DataFrame:
        spark = decoded.sparkSession
        self.refresh(spark)
        while True:
            chosen = decoded.withColumn("_version", self.version_of())
            needed = [v for (v,) in chosen.filter(complete(self.features)).select("_version").distinct().collect()]
            needed = sorted(needed) or [min(self.known)]
            if self._load(spark, needed):
                break
        parts = [
            super(NewestVersionJob, self)
            .output_rows(chosen.filter(F.col("_version") == version), self.loaded[version])
            .withColumn("version", F.lit(version).cast("bigint"))
            for version in needed
        ]
        return reduce(DataFrame.unionByName, parts)


def follow_registry(spark: SparkSession, registry: ModelRegistry, sink: str, **options) -> NewestVersionJob:
    """A job that scores with the registry's versions; ``options`` are those of :class:`ScoringJob`."""
    found = registry.versions(spark)
    if not found:
        raise FileNotFoundError(f"no complete version under {registry.root}")
    return NewestVersionJob(model=registry.load(spark, found[0]), sink=sink, registry=registry, **options)
