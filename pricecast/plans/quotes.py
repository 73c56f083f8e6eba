"""Price ranges for listing requests."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.hashing import split_bucket
from pricecast.operators import model as ml
from pricecast.operators.ranges import PredictionRange, load_range, measure_range, save_range, with_range
from pricecast.operators.requests import complete, decode_requests
from pricecast.plans.catalog import LISTING_ID, LISTING_LABEL, SPLIT_SEED
from pricecast.plans.models import listing_model, listing_model_path, listing_sets
from pricecast.sources.tables import read_table

log = logging.getLogger(__name__)

#: Test rows in buckets below this one set the range, the others check it.
CHECK_BUCKETS = 90


def listing_price_range(spark: SparkSession, tables_dir: str) -> PredictionRange:
    """The range saved with the listing model, measured on its test rows first if there is none."""
    model, path = listing_model(spark, tables_dir), listing_model_path(spark, tables_dir)
    with ml.path_lock(path):
        found = load_range(spark, path)
        if found is None:
            _, test_rows, _ = listing_sets(read_table(spark, tables_dir, "listings"))
            scored = ml.score(model, test_rows, keep=[LISTING_ID, LISTING_LABEL])
            sets_range = split_bucket(LISTING_ID, SPLIT_SEED) < CHECK_BUCKETS
            found = measure_range(scored.filter(sets_range), scored.filter(~sets_range), LISTING_LABEL)
            save_range(spark, found, path)
            log.info("price range %s holds %s of %s checking rows", found.margin, found.covered, found.n_checked)
    return found


def quote_price_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A price range for every complete listing request that holds the true price nine times in ten."""
    model = listing_model(spark, tables_dir)
    features = ml.model_features(model)
    requests = decode_requests(read_table(spark, tables_dir, "listing_requests"), features, [], key_name="market")
    scored = ml.score(model, requests.filter(complete(features)), keep=["partition", "offset"])
    priced = with_range(scored, listing_price_range(spark, tables_dir).margin)
    return priced.select("partition", "offset", F.col("prediction").alias("predicted_price"), "low", "high")
