"""Random-forest price models with Spark ML.

A model is a ``PipelineModel`` of a ``VectorAssembler`` (the ordered feature
columns packed into ``features``) and a ``RandomForestRegressorModel``.  It is
saved as a directory and loaded straight from its URI, so batch jobs and
streams score with exactly the same stages.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators.metrics import regression_metrics
from pricecast.session import path_exists

_locks: dict[str, threading.RLock] = {}
_locks_guard = threading.Lock()


def path_lock(path: str) -> threading.RLock:
    """One reentrant lock per model path, so concurrent jobs fit a model once."""
    with _locks_guard:
        return _locks.setdefault(path, threading.RLock())


def assembler(features: Sequence[str], on_invalid: str = "error", output: str = "features"):
    """The stage that packs ``features`` into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid=on_invalid)


def assemble(
    df: DataFrame,
    features: Sequence[str],
    on_invalid: str = "error",
    keep: Sequence[str] = (),
    as_array: bool = True,
) -> DataFrame:
    """Pack ``features`` into ``features``, as a plain array by default.

    ``on_invalid`` is ``error`` (fail on a null or NaN feature) or ``skip``
    (drop such rows).
    """
    if on_invalid not in ("error", "skip"):
        raise ValueError("on_invalid must be 'error' or 'skip'")
    casted = df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
    packed = assembler(features, on_invalid).transform(casted)
    vec = vector_to_array(F.col("features")) if as_array else F.col("features")
    return packed.select(*keep, vec.alias("features"))


def forest(
    label: str,
    num_trees: int = 100,
    max_depth: int = 10,
    seed: int = 42,
    **params,
) -> RandomForestRegressor:
    """A random-forest regressor; unnamed settings keep Spark's defaults.

    Node ids are cached with the data between passes, which leaves the trees
    unchanged and saves sending every tree to every task on each pass.
    """
    params.setdefault("cacheNodeIds", True)
    return RandomForestRegressor(
        featuresCol="features",
        labelCol=label,
        predictionCol="prediction",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        **params,
    )


#: Training rows of one partition, and the least number of partitions.  Each partition adds
#: up and sends figures for all nodes of all trees, so many small ones cost more than their rows.
FIT_ROWS, FIT_PARTITIONS = 250_000, 8


def deal_out(df: DataFrame, part_rows: int = FIT_ROWS, least: int = FIT_PARTITIONS) -> DataFrame:
    """Rows in parts of about ``part_rows`` by their values, in a fixed order within each.

    A forest draws its samples partition by partition.  The number of parts
    follows the number of rows, so the fitted model depends on the rows alone,
    not on the number of cores or on how the input is stored.
    """
    partitions = max(least, -(-df.count() // part_rows))
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    num_trees: int = 100,
    max_depth: int = 10,
    seed: int = 42,
    on_invalid: str = "error",
    log_label: bool = False,
    **params,
) -> PipelineModel:
    """Fit assembler and forest as one pipeline on rows of ``features`` and ``label``.

    With ``log_label`` the forest learns the logarithm of the label plus its
    median, which keeps a few labels that are far too high from ruling whole
    leaves.  The saved pipeline turns predictions back into label units.
    """
    casted = df.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double"))
    if not log_label:
        stages = [assembler(features, on_invalid), forest(label, num_trees, max_depth, seed, **params)]
        return Pipeline(stages=stages).fit(casted)
    shift = float(casted.agg(F.percentile_approx(label, 0.5, 10_000)).first()[0] or 1.0)
    learner = forest("_log_label", num_trees, max_depth, seed, **params).setPredictionCol("_log_prediction")
    logged = casted.select(*features, F.log(F.col(label) + shift).alias("_log_label"))
    fitted = Pipeline(stages=[assembler(features, on_invalid), learner]).fit(logged)
    undo = SQLTransformer(statement=f"SELECT *, exp(_log_prediction) - {shift!r}D AS prediction FROM __THIS__")
    return PipelineModel([*fitted.stages, undo])


def model_features(model: PipelineModel) -> list[str]:
    """The input columns the model's assembler expects, in order."""
    for stage in model.stages:
        if isinstance(stage, VectorAssembler) or hasattr(stage, "getInputCols"):
            return list(stage.getInputCols())
    raise ValueError("model has no assembler stage")


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``prediction`` to every row; the internal vector is dropped.

    Feature columns are cast to double first, as the model was fitted on
    doubles.  ``keep`` selects the columns carried besides the prediction
    (all input columns by default).
    """
    features = model_features(model)
    carried = list(df.columns) if keep is None else list(keep)
    staged = df.select(
        *[F.col(c) for c in carried if c not in features],
        *[F.col(f).cast("double").alias(f) for f in features],
    )
    scored = model.transform(staged)
    return scored.select(*carried, "prediction")


def save_model(model: PipelineModel, path: str) -> str:
    """Write the fitted pipeline to ``path``, replacing what was there."""
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, *candidates: str) -> PipelineModel:
    """Load the first candidate path that holds a saved model."""
    for path in candidates:
        if path and path_exists(spark, f"{path.rstrip('/')}/metadata"):
            return PipelineModel.load(path)
    raise FileNotFoundError(f"no saved model at any of {list(candidates)}")


@dataclass
class TrainingResult:
    """A fitted model with its hold-out scores and metrics."""

    model: PipelineModel
    features: list[str]
    label: str
    test_scored: DataFrame
    metrics: DataFrame

    def preview(self, n: int = 10) -> DataFrame:
        """``n`` label and prediction pairs of the test rows."""
        return self.test_scored.select(self.label, "prediction").limit(n)


def train(
    train_rows: DataFrame,
    test_rows: DataFrame,
    features: Sequence[str],
    label: str,
    model_path: str | None = None,
    num_trees: int = 100,
    max_depth: int = 10,
    seed: int = 42,
    least_partitions: int = FIT_PARTITIONS,
    **params,
) -> TrainingResult:
    """Fit on ``train_rows``, score and evaluate ``test_rows``, save to ``model_path``.

    Only features and label are read, dealt out in a fixed way and persisted
    for the many passes the forest makes.  Every partition adds up figures for
    all nodes of all trees on each pass, so where many small models are fitted
    side by side, ``least_partitions`` of 1 does the least work.
    """
    columns = [F.col(c).cast("double").alias(c) for c in [*features, label]]
    cached = deal_out(train_rows.select(*columns), least=least_partitions).persist()
    try:
        model = fit_forest(cached, features, label, num_trees, max_depth, seed, **params)
    finally:
        cached.unpersist()
    if model_path:
        save_model(model, model_path)
    scored = score(model, test_rows)
    return TrainingResult(
        model=model,
        features=list(features),
        label=label,
        test_scored=scored,
        metrics=regression_metrics(scored, label, "prediction"),
    )
