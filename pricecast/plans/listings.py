"""Jobs over the labelled listing table: splits, landing, publishing and the model."""

from __future__ import annotations

import logging
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecast.functions.hashing import split_bucket
from pricecast.operators import model as ml
from pricecast.operators import ordering
from pricecast.operators.joins import join_on_keys
from pricecast.operators.metrics import prediction_errors, regression_metrics
from pricecast.operators.prepare import usable
from pricecast.operators.publish import publish_table
from pricecast.operators.registry import ModelRegistry
from pricecast.operators.requests import is_finite
from pricecast.operators.similar import most_similar
from pricecast.operators.split import random_split, split_counts as count_split
from pricecast.plans.catalog import (
    FOREST_DEPTH,
    FOREST_SEED,
    FOREST_TREES,
    LISTING_FEATURES,
    LISTING_ID,
    LISTING_LABEL,
    SPLIT_SEED,
    TRAIN_BUCKETS,
)
from pricecast.plans.models import listing_features, listing_model, listing_sets, train_listing
from pricecast.session import content_signature, reliable_checkpoint, work_path
from pricecast.sources import files
from pricecast.sources.messages import mirror_layout, write_messages
from pricecast.sources.tables import read_table, table_path


log = logging.getLogger(__name__)


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def keyed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct listing id with its split bucket and side."""
    ids = _listings(spark, tables_dir).select(LISTING_ID).distinct()
    bucket = split_bucket(LISTING_ID, SPLIT_SEED)
    return ids.select(LISTING_ID, bucket.alias("bucket"), (bucket < TRAIN_BUCKETS).alias("is_train"))


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All, usable, training and test listing rows under the keyed split."""
    listings = _listings(spark, tables_dir)
    ok = usable([*listing_features(listings), LISTING_LABEL])
    return count_split(listings, ok, split_bucket(LISTING_ID, SPLIT_SEED) < TRAIN_BUCKETS)


def seeded_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of a seeded 80/20 sampling split of the usable listing rows."""
    listings = _listings(spark, tables_dir)
    features = listing_features(listings)
    rows = listings.select(*features, LISTING_LABEL).filter(usable([*features, LISTING_LABEL]))
    train_rows, test_rows = random_split(rows, (0.8, 0.2), SPLIT_SEED)
    sides = train_rows.select(F.lit(True).alias("t")).unionByName(test_rows.select(F.lit(False).alias("t")))
    return sides.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("t"), 1)).alias("n_train"),
        F.count(F.when(~F.col("t"), 1)).alias("n_test"),
    )


def assemble_features(spark: SparkSession, tables_dir: str, on_invalid: str = "skip") -> DataFrame:
    """The seven listing features packed in order, rows missing one skipped."""
    return ml.assemble(
        _listings(spark, tables_dir),
        LISTING_FEATURES,
        on_invalid=on_invalid,
        keep=[LISTING_ID, "listed_at"],
    )


def land_listing_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Land the listing table as CSV with a header (overwriting) and read it back."""
    listings = _listings(spark, tables_dir)
    target = path or work_path(
        spark, "landing", f"listings-{content_signature(spark, table_path(tables_dir, 'listings'))}"
    )
    files.write_csv(listings, target)
    return files.read_landed_csv(spark, target, listings.schema)


def publish_listing_requests(
    spark: SparkSession, tables_dir: str, sink: str | None = None, kafka_servers: str | None = None
) -> DataFrame:
    """Listing rows as labelled request messages in listing-time order, appended to a sink.

    With ``kafka_servers`` the sink is a topic name and the messages are
    returned as published; otherwise they go to a mirror folder and are read
    back from it.
    """
    messages = publish_table(
        _listings(spark, tables_dir), LISTING_FEATURES, LISTING_LABEL, ["listed_at", LISTING_ID]
    )
    if kafka_servers:
        write_messages(messages.select(F.col("value")), sink or "listing-requests", kafka_servers=kafka_servers)
        return messages
    target = sink or work_path(spark, "topics", "listing-requests", uuid.uuid4().hex)
    write_messages(mirror_layout(messages, "listing-requests", offset=F.col("id")), target)
    published = spark.read.parquet(target)
    return published.select(F.col("offset").alias("id"), F.col("value").cast("string").alias("value"))


def train_listing_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole listing training job: split counts, features and hold-out metrics.

    The model is saved (overwriting) where the scoring jobs load it from.
    """
    result = train_listing(spark, tables_dir)
    for pair in result.preview(10).collect():
        log.info("test row: %s %s, prediction %s", LISTING_LABEL, pair[LISTING_LABEL], pair["prediction"])
    counts = split_counts(spark, tables_dir).select("n_rows", "n_train", "n_test")
    features = F.array(*[F.lit(f) for f in result.features]).alias("features")
    metrics = result.metrics.select("rmse", "mae", "r2")
    return join_on_keys(counts.select("*", features), metrics, [], right_rows=1)


def _scored_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = _listings(spark, tables_dir)
    _, test_rows, _ = listing_sets(listings)
    model = listing_model(spark, tables_dir)
    return ml.score(model, test_rows, keep=[LISTING_ID, "listed_at", "market", LISTING_LABEL])


def holdout_error_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One signed error record per held-out listing row."""
    scored = _scored_test(spark, tables_dir).select(
        LISTING_ID,
        "listed_at",
        F.col(LISTING_LABEL).alias("actual_price"),
        F.col("prediction").alias("predicted_price"),
    )
    return prediction_errors(scored, keep=[LISTING_ID, "listed_at"])


def holdout_metrics_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE, MAE and R-squared per market."""
    return regression_metrics(_scored_test(spark, tables_dir), LISTING_LABEL, "prediction", by=["market"])


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the listing model, load it back, and score the test rows with both."""
    listings = _listings(spark, tables_dir)
    _, test_rows, features = listing_sets(listings)
    fitted = listing_model(spark, tables_dir)
    folder = work_path(spark, "round-trip", uuid.uuid4().hex)
    saved = ml.save_model(fitted, f"{folder}/listing")
    loaded = ml.load_model(spark, f"{folder}/missing", saved)
    before = ml.score(fitted, test_rows, keep=[LISTING_ID, "listed_at", *features])
    before = before.withColumnRenamed("prediction", "prediction_before")
    after = ml.score(loaded, before, keep=[LISTING_ID, "listed_at", "prediction_before"])
    return after.select(
        LISTING_ID, "listed_at", "prediction_before", F.col("prediction").alias("prediction_after")
    )


def batch_score_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every listing row with complete features using the saved model."""
    listings = _listings(spark, tables_dir)
    model = listing_model(spark, tables_dir)
    features = ml.model_features(model)
    rows = listings.filter(usable(features))
    return ml.score(model, rows, keep=[LISTING_ID, "listed_at"])


def model_registry(spark: SparkSession, tables_dir: str, root: str | None = None, first: int = 8) -> DataFrame:
    """Train the listing model as of the end of every month and keep each run as a numbered version.

    ``first`` is the number of the first version; earlier ones were retired.
    """
    registry = ModelRegistry(root or work_path(spark, "registry", uuid.uuid4().hex), first)
    listings = _listings(spark, tables_dir)
    month_end = F.date_trunc("month", "listed_at") + F.expr("INTERVAL 1 MONTH")
    rows = []
    for (until,) in listings.select(month_end.alias("until")).distinct().orderBy("until").collect():
        train_rows, test_rows, features = listing_sets(listings.filter(F.col("listed_at") < F.lit(until)))
        n_train, n_test = train_rows.count(), test_rows.count()
        if not n_train:
            continue
        result = ml.train(
            train_rows, test_rows, features, LISTING_LABEL, None, FOREST_TREES, FOREST_DEPTH, FOREST_SEED, log_label=True
        )
        metrics = result.metrics.select("rmse", "mae", "r2").first().asDict() if n_test else dict.fromkeys(("rmse", "mae", "r2"))
        version = registry.publish(spark, result.model, metrics)
        rows.append((version, f"version_{version}", until, n_train, n_test, *metrics.values()))
    newest = max((r[0] for r in rows), default=None)
    return spark.createDataFrame(
        [(*r, r[0] == newest) for r in rows],
        "version bigint, folder string, trained_until timestamp, n_train bigint, n_test bigint, "
        "rmse double, mae double, r2 double, is_newest boolean",
    )


def latest_listings(listings: DataFrame, features: list[str]) -> DataFrame:
    """One row per home: its id, market, ``features`` and price as of its latest listing."""
    columns = [LISTING_ID, "market", *features, LISTING_LABEL]
    return listings.groupBy(LISTING_ID).agg(F.max_by(F.struct(*columns), "listed_at").alias("home")).select("home.*")


def market_bargains(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` homes of every market priced furthest below what the listing model predicts.

    A home is described by its latest listing, even where that is incomplete.
    """
    listings = _listings(spark, tables_dir)
    features = listing_features(listings)
    offered = latest_listings(listings, features).filter(usable([*features, LISTING_LABEL]) & (F.col(LISTING_LABEL) > 0))
    scored = ml.score(listing_model(spark, tables_dir), offered, keep=[LISTING_ID, "market", LISTING_LABEL])
    priced = scored.filter("prediction > 0").withColumn("discount", 1 - F.col(LISTING_LABEL) / F.col("prediction"))
    order = Window.partitionBy("market").orderBy(F.desc("discount"), LISTING_ID)
    return priced.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select(
        "market", "rank", LISTING_ID, LISTING_LABEL, F.col("prediction").alias("predicted_price"), "discount"
    )


def comparable_homes(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """For every home without a price, the ``n`` most similar priced homes of its market.

    A home is described by its latest listing; it takes part when its features are
    finite.  Differences are measured in standard deviations of the priced homes.
    """
    listings = _listings(spark, tables_dir)
    features = list(LISTING_FEATURES)
    homes = latest_listings(listings, features).select(
        LISTING_ID, "market", *[F.col(c).cast("double").alias(c) for c in [*features, LISTING_LABEL]]
    )
    homes = reliable_checkpoint(homes.filter(reduce(and_, [is_finite(F.col(f)) for f in features])))
    has_price = is_finite(F.col(LISTING_LABEL)) & (F.col(LISTING_LABEL) > 0)
    priced = homes.filter(has_price)
    spread = priced.agg(*[F.struct(F.stddev_pop(f), F.avg(f)).alias(f) for f in features]).first().asDict()
    told_apart = [f for f in features if spread[f][0]]
    found = most_similar(
        homes.filter(~has_price),
        priced,
        "market",
        LISTING_ID,
        scales={f: spread[f][0] for f in told_apart},
        centres={f: spread[f][1] for f in told_apart},
        n=n,
    )
    return found.select(
        LISTING_ID,
        "rank",
        F.col(f"match.{LISTING_ID}").alias("comparable_id"),
        F.col(f"match.{LISTING_LABEL}").alias("comparable_price"),
        "distance",
    )


def relisting_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes of re-listed homes: one row per listing and later listing time.

    Exact copies of a listing row count once.  A home has few listings, so one
    window per ``listing_id`` finds the listing before each.
    """
    rows = _listings(spark, tables_dir).select(LISTING_ID, "market", "listed_at", LISTING_LABEL).distinct()
    order = Window.partitionBy(LISTING_ID).orderBy(
        *[F.col(c).asc_nulls_first() for c in ("listed_at", LISTING_LABEL, "market")]
    )
    pairs = rows.select(
        "*",
        F.lag("listed_at").over(order).alias("previous_listed_at"),
        F.lag(LISTING_LABEL).over(order).alias("previous_price"),
        F.row_number().over(order).alias("n"),
    ).filter("n > 1")
    change = F.col(LISTING_LABEL) - F.col("previous_price")
    return pairs.select(
        LISTING_ID,
        "market",
        "previous_listed_at",
        "listed_at",
        "previous_price",
        F.col(LISTING_LABEL).alias("price"),
        change.alias("change"),
        F.when(F.col("previous_price") != 0, change / F.col("previous_price") * 100).alias("change_percentage"),
    )


def fit_group_mean_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A constrained forest whose predictions are training group means.

    Without bootstrap and with every feature tried at every node, each leaf
    holds one (bedrooms, bathrooms) group, so a prediction is that group's
    mean training price.
    """
    listings = _listings(spark, tables_dir)
    train_rows, test_rows, _ = listing_sets(listings)
    pair = ["num_bedrooms", "num_bathrooms"]
    model = ml.fit_forest(
        train_rows,
        pair,
        LISTING_LABEL,
        num_trees=FOREST_TREES,
        max_depth=FOREST_DEPTH,
        seed=FOREST_SEED,
        bootstrap=False,
        featureSubsetStrategy="all",
    )
    scored = ml.score(model, test_rows.select(LISTING_ID, "listed_at", *pair, LISTING_LABEL))
    return scored.select(
        LISTING_ID,
        "listed_at",
        *[F.col(c).cast("int").alias(c) for c in pair],
        F.col(LISTING_LABEL).alias("actual_price"),
        "prediction",
    )


# What the jobs above return, stated in SQL for DuckDB over the same tables.
_USABLE = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})" for c in [*LISTING_FEATURES, LISTING_LABEL]
)
_BUCKET = (
    "CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(listing_id AS VARCHAR))), 1, 8)) "
    "AS BIGINT) % 100 AS INTEGER)"
)

KEYED_SPLIT_SQL = f"""
SELECT listing_id, {_BUCKET} AS bucket, {_BUCKET} < 80 AS is_train
FROM (SELECT DISTINCT listing_id FROM listings)"""

SPLIT_COUNTS_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE {_USABLE}) AS n_usable,
       count(*) FILTER (WHERE {_USABLE} AND {_BUCKET} < 80) AS n_train,
       count(*) FILTER (WHERE {_USABLE} AND {_BUCKET} >= 80) AS n_test
FROM listings"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT listing_id, listed_at, [{", ".join(f"CAST({c} AS DOUBLE)" for c in LISTING_FEATURES)}] AS features
FROM listings
WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in LISTING_FEATURES)}"""

LAND_LISTING_CSV_SQL = "SELECT * FROM listings"

FIT_GROUP_MEAN_FOREST_SQL = f"""
WITH u AS (SELECT *, {_BUCKET} AS b FROM listings WHERE {_USABLE}),
m AS (SELECT num_bedrooms, num_bathrooms, avg(house_price) AS prediction FROM u WHERE b < 80
      GROUP BY ALL)
SELECT listing_id, listed_at, num_bedrooms, num_bathrooms, house_price AS actual_price, m.prediction
FROM u JOIN m USING (num_bedrooms, num_bathrooms) WHERE b >= 80"""

RELISTING_PRICE_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT listing_id, market, listed_at, house_price FROM listings),
n AS (SELECT *, lag(listed_at) OVER w AS previous_listed_at, lag(house_price) OVER w AS previous_price,
             row_number() OVER w AS k
      FROM r WINDOW w AS (PARTITION BY listing_id ORDER BY listed_at, house_price NULLS FIRST, market))
SELECT listing_id, market, previous_listed_at, listed_at, previous_price, house_price AS price,
       house_price - previous_price AS change,
       CASE WHEN previous_price <> 0 THEN (house_price - previous_price) / previous_price * 100 END
         AS change_percentage
FROM n WHERE k > 1"""


_FINITE = " AND ".join(f"coalesce(isfinite(CAST({c} AS DOUBLE)), false)" for c in LISTING_FEATURES)
_SPREADS = ", ".join(f"stddev_pop({c}) AS {c}" for c in LISTING_FEATURES)
_DISTANCE = " + ".join(f"coalesce(abs(q.{c} - p.{c}) / nullif(s.{c}, 0), 0)" for c in LISTING_FEATURES)

COMPARABLE_HOMES_SQL = f"""
WITH h AS (SELECT *, coalesce(isfinite(house_price) AND house_price > 0, false) AS priced
           FROM (SELECT * FROM listings
                 QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY listed_at DESC) = 1)
           WHERE {_FINITE}),
s AS (SELECT {_SPREADS} FROM h WHERE priced),
d AS (SELECT q.listing_id, p.listing_id AS comparable_id, p.house_price AS comparable_price, {_DISTANCE} AS distance
      FROM h q JOIN h p ON q.market = p.market AND p.priced AND NOT q.priced CROSS JOIN s)
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY distance, comparable_id) AS rank,
       comparable_id, comparable_price, distance
FROM d QUALIFY rank <= 5"""
