"""Training a price model in one call from a folder of CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.hashing import split_bucket
from pricecast.operators import model as ml
from pricecast.operators.joins import join_on_keys
from pricecast.operators.prepare import normalize_columns, normalize_name, numeric_features, resolve_label, usable
from pricecast.operators.split import keyed_split, split_counts
from pricecast.plans.catalog import FOREST_DEPTH, FOREST_SEED, FOREST_TREES, SPLIT_SEED, TRAIN_BUCKETS
from pricecast.sources.files import read_csv

log = logging.getLogger(__name__)


def train_from_csv(
    spark: SparkSession, path: str, id_column: str, model_path: str, label: str = "price", **forest
) -> DataFrame:
    """Read CSV files with a header, train a forest on them and save it to ``model_path``, overwriting.

    Column names are repaired first.  The label is the column called ``label``, else
    the last one; features are all other numeric columns but ``id_column``, whose
    hash splits the rows, so that repeats of an id stay on one side.  ``forest`` takes
    other settings of :func:`pricecast.operators.model.train`.

    Returns one row: ``label_source`` (the label's name in the files, repaired),
    ``features``, the counts ``n_rows``, ``n_train`` and ``n_test``, and ``rmse``,
    ``mae`` and ``r2`` on the test rows.
    """
    table = normalize_columns(read_csv(spark, path))
    label_source = label if label in table.columns else table.columns[-1]
    table, key = resolve_label(table, label), normalize_name(id_column)
    if key not in table.columns:
        raise ValueError(f"no column {key!r} in {path}")
    features = numeric_features(table, label, exclude=[key])
    if not features or label not in numeric_features(table, "", exclude=features):
        raise ValueError(f"{path} needs numeric features and a numeric label; {label_source!r} is its label")
    ok = usable([*features, label])
    counts = split_counts(table, ok, split_bucket(key, SPLIT_SEED) < TRAIN_BUCKETS).drop("n_usable").first()
    train_rows, test_rows = keyed_split(table.filter(ok), key, SPLIT_SEED, TRAIN_BUCKETS)
    settings = {"num_trees": FOREST_TREES, "max_depth": FOREST_DEPTH, "seed": FOREST_SEED, "log_label": True, **forest}
    result = ml.train(train_rows, test_rows, features, label, model_path, **settings)
    for pair in result.preview(10).collect():
        log.info("test row: %s %s, prediction %s", label_source, pair[label], pair["prediction"])
    chosen = spark.range(1).select(
        F.lit(label_source).alias("label_source"),
        F.array(*map(F.lit, features)).alias("features"),
        *[F.lit(counts[c]).cast("bigint").alias(c) for c in ("n_rows", "n_train", "n_test")],
    )
    return join_on_keys(chosen, result.metrics.select("rmse", "mae", "r2"), [], right_rows=1)
