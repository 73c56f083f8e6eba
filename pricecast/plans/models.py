"""The saved listing and census models, shared by the jobs that score with them.

Each model lives in the session's work folder under a name derived from the
files of the table it was trained on.  A job that needs it loads the saved
copy (once per application); only when none exists is it trained.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from pricecast.operators import model as ml
from pricecast.operators.prepare import numeric_features, usable
from pricecast.operators.split import keyed_split
from pricecast.plans.catalog import (
    CENSUS_FEATURES,
    CENSUS_FIT_BUCKETS,
    CENSUS_ID,
    CENSUS_LABEL,
    FOREST_DEPTH,
    FOREST_SEED,
    FOREST_TREES,
    LISTING_ID,
    LISTING_LABEL,
    SPLIT_SEED,
    TRAIN_BUCKETS,
)
from pricecast.session import content_signature, work_path
from pricecast.sources.tables import read_table, table_path


_loaded: dict[tuple[str, str], PipelineModel] = {}


def _remember(spark: SparkSession, path: str, model: PipelineModel) -> PipelineModel:
    _loaded[(spark.sparkContext.applicationId, path)] = model
    return model


def _saved(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model saved at ``path``, loaded once per application."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _loaded:
        try:
            _loaded[key] = ml.load_model(spark, path)
        except FileNotFoundError:
            return None
    return _loaded[key]


def listing_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the listing model trained on this listing table is saved."""
    return work_path(spark, "models", f"listing-{content_signature(spark, table_path(tables_dir, 'listings'))}")


def census_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the census model trained on this census table is saved."""
    return work_path(spark, "models", f"census-{content_signature(spark, table_path(tables_dir, 'census_blocks'))}")


# ---------------------------------------------------------------- listings


def listing_features(listings: DataFrame) -> list[str]:
    """Numeric columns except the label and the id, in schema order."""
    return numeric_features(listings, LISTING_LABEL, exclude=[LISTING_ID])


def listing_sets(listings: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Usable listing rows split by the seeded hash of ``listing_id``."""
    features = listing_features(listings)
    rows = listings.filter(usable([*features, LISTING_LABEL]))
    train_rows, test_rows = keyed_split(rows, LISTING_ID, SPLIT_SEED, TRAIN_BUCKETS)
    return train_rows, test_rows, features


def train_listing(spark: SparkSession, tables_dir: str) -> ml.TrainingResult:
    """Fit the listing forest on the training side and save it."""
    listings = read_table(spark, tables_dir, "listings")
    train_rows, test_rows, features = listing_sets(listings)
    path = listing_model_path(spark, tables_dir)
    with ml.path_lock(path):
        result = ml.train(
            train_rows,
            test_rows,
            features,
            LISTING_LABEL,
            model_path=path,
            log_label=True,
            num_trees=FOREST_TREES,
            max_depth=FOREST_DEPTH,
            seed=FOREST_SEED,
        )
        _remember(spark, path, result.model)
    return result


def listing_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved listing model, trained first if none is saved yet."""
    path = listing_model_path(spark, tables_dir)
    with ml.path_lock(path):
        return _saved(spark, path) or train_listing(spark, tables_dir).model


# ------------------------------------------------------------------ census


def census_sets(census: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Usable training-set rows, and their fit and evaluation parts."""
    training_set, _ = keyed_split(census, CENSUS_ID, SPLIT_SEED, TRAIN_BUCKETS)
    rows = training_set.filter(usable([*CENSUS_FEATURES, CENSUS_LABEL]))
    fit_rows, eval_rows = keyed_split(rows, CENSUS_ID, SPLIT_SEED, CENSUS_FIT_BUCKETS)
    return rows, fit_rows, eval_rows


def streaming_set(census: DataFrame) -> DataFrame:
    """Census rows held back from training, for replay and batch scoring."""
    return keyed_split(census, CENSUS_ID, SPLIT_SEED, TRAIN_BUCKETS)[1]


def train_census(spark: SparkSession, tables_dir: str) -> tuple[ml.TrainingResult, DataFrame]:
    """Fit the census forest on the fit rows, evaluate the rest, save it."""
    census = read_table(spark, tables_dir, "census_blocks")
    rows, fit_rows, eval_rows = census_sets(census)
    path = census_model_path(spark, tables_dir)
    with ml.path_lock(path):
        result = ml.train(
            fit_rows,
            eval_rows,
            list(CENSUS_FEATURES),
            CENSUS_LABEL,
            model_path=path,
            num_trees=FOREST_TREES,
            max_depth=FOREST_DEPTH,
            seed=FOREST_SEED,
        )
        _remember(spark, path, result.model)
    return result, rows


def census_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved census model, trained first if none is saved yet."""
    path = census_model_path(spark, tables_dir)
    with ml.path_lock(path):
        return _saved(spark, path) or train_census(spark, tables_dir)[0].model
