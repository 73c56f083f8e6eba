"""Retraining the census model on labelled requests."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import model as ml
from pricecast.operators.metrics import regression_metrics
from pricecast.operators.registry import ModelRegistry
from pricecast.operators.requests import complete, decode_requests
from pricecast.plans.catalog import CENSUS_FEATURES, CENSUS_LABEL, FOREST_DEPTH, FOREST_SEED, FOREST_TREES
from pricecast.plans.models import census_model, census_sets
from pricecast.session import reliable_checkpoint, work_path
from pricecast.sources.tables import read_table

#: Requests before this time are learned from, later ones judge the models.
LEARN_UNTIL = datetime(2026, 6, 1, tzinfo=timezone.utc)

_METRICS = ("rmse", "mae", "r2")


def labelled_feedback(messages: DataFrame) -> DataFrame:
    """``timestamp``, inputs and label of the first complete request of every id.

    An id counts once, so that no request is both learned from and judged.  Messages are
    dealt out by their positions first: a topic may be stored in a few large blocks, each
    of which a single task would decode.
    """
    messages = messages.repartition("partition", "offset")
    carried = [("id", "bigint"), ("actual_price", "double")]
    decoded = decode_requests(messages, list(CENSUS_FEATURES), carried, key_name="district", dedupe=False)
    labelled = decoded.filter(complete(list(CENSUS_FEATURES)) & F.col("id").isNotNull() & F.col("actual_price").isNotNull())
    record = F.struct(
        "timestamp", "partition", "offset", *CENSUS_FEATURES, F.col("actual_price").alias(CENSUS_LABEL)
    )
    first = labelled.groupBy("id").agg(F.min(record).alias("first")).select("first.*")
    return first.select("timestamp", *CENSUS_FEATURES, CENSUS_LABEL)


def retrain_census_model(
    spark: SparkSession, tables_dir: str, root: str | None = None, until: datetime = LEARN_UNTIL
) -> DataFrame:
    """Fit a challenger with the requests before ``until`` and judge it and the current model on the rest.

    Both become versions of the registry at ``root``, the better one last, so that jobs
    that follow the registry use it next.  The current model's own folder stays as it is.
    """
    columns = [*CENSUS_FEATURES, CENSUS_LABEL]
    _, fit_rows, _ = census_sets(read_table(spark, tables_dir, "census_blocks"))
    feedback = reliable_checkpoint(labelled_feedback(read_table(spark, tables_dir, "census_requests")))
    learned, judged = (feedback.filter(c) for c in (F.col("timestamp") < until, F.col("timestamp") >= until))

    current = census_model(spark, tables_dir)
    n_fit, n_learned = fit_rows.count(), learned.count()
    both = fit_rows.select(*columns).unionByName(learned.select(*columns))
    result = ml.train(
        both, judged, list(CENSUS_FEATURES), CENSUS_LABEL,
        num_trees=FOREST_TREES, max_depth=FOREST_DEPTH, seed=FOREST_SEED,
    )
    measured = {
        "current": regression_metrics(ml.score(current, judged), CENSUS_LABEL, "prediction").first(),
        "challenger": result.metrics.first(),
    }
    errors = {name: found["rmse"] for name, found in measured.items()}
    better = measured["current"]["n"] > 0 and errors["challenger"] < errors["current"]
    kept = "challenger" if better else "current"

    models = {"current": current, "challenger": result.model}
    registry = ModelRegistry(root or work_path(spark, "registry", uuid.uuid4().hex))
    for name in sorted(models, key=lambda name: name == kept):
        registry.publish(spark, models[name], {m: measured[name][m] for m in _METRICS})
    sizes = {"current": n_fit, "challenger": n_fit + n_learned}
    return spark.createDataFrame(
        [(name, sizes[name], found["n"], *[found[m] for m in _METRICS], name == kept) for name, found in measured.items()],
        "model string, n_fit bigint, n_judged bigint, rmse double, mae double, r2 double, is_kept boolean",
    )
