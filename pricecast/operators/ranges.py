"""Ranges around predictions that hold the true value a stated share of the time.

The margin comes from rows that the model has not seen: the k-th smallest absolute
error among n of them covers the next one with a chance of k / (n + 1).
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators.ordering import with_sequence
from pricecast.session import path_exists

_SCHEMA = "margin double, n_set bigint, n_checked bigint, covered double"
#: Times out of ten that the true value lies within the range.
TENTHS = 9


@dataclass
class PredictionRange:
    """``margin`` on either side of a prediction, null with too few rows to set it.

    ``covered`` is the share of the ``n_checked`` checking rows that lie within it.
    """

    margin: float | None
    n_set: int
    n_checked: int
    covered: float | None


def measure_range(setting: DataFrame, checking: DataFrame, label: str, tenths: int = TENTHS) -> PredictionRange:
    """The range for scored rows of ``label`` and ``prediction``, and how well it does on others."""
    error = F.abs(F.col(label) - F.col("prediction")).alias("error")
    ranked = with_sequence(setting.select(error), ["error"], name="k")
    n_set = ranked.count()
    k = -(-tenths * (n_set + 1) // 10)
    margin = ranked.filter(F.col("k") == k).first()["error"] if 0 < k <= n_set else None
    within = F.avg((F.col("error") <= F.lit(margin)).cast("double"))
    n_checked, covered = checking.select(error).agg(F.count(F.lit(1)), within).first()
    return PredictionRange(margin, n_set, n_checked, covered)


def save_range(spark: SparkSession, found: PredictionRange, model_path: str) -> None:
    """Keep the range inside the saved model's folder, so that replacing the model drops it."""
    table = spark.createDataFrame([tuple(asdict(found).values())], _SCHEMA)
    table.coalesce(1).write.mode("overwrite").parquet(f"{model_path}/range")


def load_range(spark: SparkSession, model_path: str) -> PredictionRange | None:
    """The range saved with a model; ``None`` if it has none yet."""
    path = f"{model_path}/range"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    return PredictionRange(**spark.read.schema(_SCHEMA).parquet(path).first().asDict())


def with_range(scored: DataFrame, margin: float | None, prediction: str = "prediction") -> DataFrame:
    """Add ``low`` and ``high``, both null without a margin."""
    width = F.lit(margin).cast("double")
    return scored.withColumns({"low": F.col(prediction) - width, "high": F.col(prediction) + width})
