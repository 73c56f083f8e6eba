"""Jobs over the prediction topic: the dashboard summary, feed and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions import formatting
from pricecast.operators import ordering, recent
from pricecast.operators.feed import kept_predictions
from pricecast.operators.joins import join_on_keys
from pricecast.plans import duckdb_sql as duck
from pricecast.plans.catalog import FEED_NAMES, FEED_ROWS, LISTING_FEATURES, RECENT_ROWS
from pricecast.sources.messages import ARRIVAL_ORDER, RECORD_KEY
from pricecast.sources.tables import read_table

TOPIC = "prediction_messages"


def kept(spark: SparkSession, tables_dir: str, dedupe: bool = True) -> DataFrame:
    """Kept prediction records (one JSON object each) with price and features.

    With ``dedupe`` off, mirror copies are left for the caller to handle.
    """
    return kept_predictions(read_table(spark, tables_dir, TOPIC), LISTING_FEATURES, FEED_NAMES, dedupe=dedupe)


def price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total kept records; average, maximum and minimum of the last 100."""
    return recent.price_summary(
        kept(spark, tables_dir, dedupe=False), ARRIVAL_ORDER, n=RECENT_ROWS, copies_of=RECORD_KEY
    )


def price_stats_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price summary per market key (no key is its own group)."""
    return recent.price_summary(
        kept(spark, tables_dir, dedupe=False), ARRIVAL_ORDER, n=RECENT_ROWS, by=["market"], copies_of=RECORD_KEY
    )


def prediction_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept record as a feed record with a gapless 1-based id."""
    numbered = ordering.with_sequence(kept(spark, tables_dir), ARRIVAL_ORDER, name="id")
    return numbered.select(
        "id", F.col("price").alias("prediction"), "features", F.col("epoch_ms").alias("timestamp")
    )


def newest_feed(kept_rows: DataFrame, n: int = FEED_ROWS) -> DataFrame:
    """The newest ``n`` feed records; an id is the total minus the rank, plus one.

    ``kept_rows`` may hold mirror copies; one narrow distinct, read by both
    the count and the newest rows, removes them.
    """
    rows = kept_rows.select(*ARRIVAL_ORDER, "price", "features", "epoch_ms").distinct()
    totals = rows.groupBy().agg(F.count(F.lit(1)).alias("_total"))
    top = ordering.latest(rows, ARRIVAL_ORDER, n, rank="rank")
    top = join_on_keys(top, totals, [], right_rows=1)
    return top.select(
        F.col("rank").cast("int").alias("rank"),
        (F.col("_total") - F.col("rank") + 1).cast("bigint").alias("id"),
        F.col("price").alias("prediction"),
        "features",
        F.col("epoch_ms").alias("timestamp"),
    )


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 newest feed records, rank 1 the newest."""
    return newest_feed(kept(spark, tables_dir, dedupe=False))


def latest_predictions_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 newest kept records of every market, with their per-market number."""
    rows = kept(spark, tables_dir, dedupe=False).select(
        "market", *ARRIVAL_ORDER, "price", "features", "epoch_ms"
    ).distinct()
    totals = rows.groupBy("market").agg(F.count(F.lit(1)).alias("_total"))
    top = ordering.latest(rows, ARRIVAL_ORDER, FEED_ROWS, by=["market"], rank="rank")
    top = join_on_keys(top, totals, ["market"])
    return top.select(
        "market",
        F.col("rank").cast("int").alias("rank"),
        (F.col("_total") - F.col("rank") + 1).cast("bigint").alias("seq"),
        F.col("price").alias("prediction"),
        "features",
        F.col("epoch_ms").alias("timestamp"),
    )


def rolling_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary as it stood after each kept record."""
    rows = kept(spark, tables_dir, dedupe=False).select(*ARRIVAL_ORDER, "price").distinct()
    numbered = ordering.with_sequence(rows, ARRIVAL_ORDER, name="id")
    rolled = ordering.rolling_stats(
        numbered.select("id", "price"),
        "id",
        "price",
        n=RECENT_ROWS,
        aggregates={"avg_price": "avg", "max_price": "max", "min_price": "min"},
    )
    return rolled.select("id", F.col("id").alias("total"), "avg_price", "max_price", "min_price")


def rolling_price_stats_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-market summary as it stood after each of that market's records."""
    rows = kept(spark, tables_dir, dedupe=False).select("market", *ARRIVAL_ORDER, "price").distinct()
    numbered = ordering.with_sequence(rows, ARRIVAL_ORDER, by=["market"], name="seq")
    rolled = ordering.rolling_stats(
        numbered.select("market", "seq", "price"),
        "seq",
        "price",
        n=RECENT_ROWS,
        by=["market"],
        aggregates={"avg_price": "avg", "max_price": "max", "min_price": "min"},
    )
    return rolled.select(
        "market", "seq", F.col("seq").alias("total"), "avg_price", "max_price", "min_price"
    )


def feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report text for the 50 newest feed records."""
    feed = latest_predictions(spark, tables_dir)
    return feed.select(
        "rank",
        "id",
        formatting.dollars(F.col("prediction")).alias("price_text"),
        F.concat(formatting.grouped_whole(F.col("features.square_footage")), F.lit(" sq ft")).alias(
            "area_text"
        ),
        F.concat(
            F.lit("Built "), formatting.round_half_up(F.col("features.year_built")).cast("string")
        ).alias("year_text"),
        formatting.time_of_day(F.col("timestamp")).alias("time_text"),
    )


# What the jobs above return, stated in SQL for DuckDB over the same tables.
_FEATURES = ["square_footage", "num_bedrooms", "num_bathrooms", "year_built", "lot_size",
             "garage_size", "neighborhood_quality"]
_NAMES = ["square_footage", "bedrooms", "bathrooms", "year_built", "lot_size", "garage", "neighborhood"]
_ZERO = "coalesce(CASE WHEN isnan({x}) THEN NULL ELSE {x} END, 0.0)"
_STRUCT = "struct_pack(" + ", ".join(
    f"{n} := " + _ZERO.format(x=duck.number(f)) for f, n in zip(_FEATURES, _NAMES)) + ")"

_KEPT = f"""
WITH r AS ({duck.records("prediction_messages", "market")}),
k AS (
  SELECT partition, "offset", "timestamp", market,
         {_ZERO.format(x=duck.number("prediction"))} AS price,
         {_STRUCT} AS features,
         CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) AS epoch_ms
  FROM r WHERE {duck.is_object()})
"""

PRICE_STATS_SQL = _KEPT + f"""
SELECT (SELECT count(*) FROM k) AS total,
       coalesce(avg(price), 0) AS avg_price, coalesce(max(price), 0) AS max_price,
       coalesce(min(price), 0) AS min_price
FROM (SELECT price FROM k ORDER BY {duck.NEWEST_FIRST} LIMIT 100)"""

PRICE_STATS_BY_MARKET_SQL = _KEPT + f"""
SELECT market, any_value(total) AS total, avg(price) AS avg_price, max(price) AS max_price,
       min(price) AS min_price
FROM (SELECT market, price, count(*) OVER (PARTITION BY market) AS total FROM k
      QUALIFY row_number() OVER (PARTITION BY market ORDER BY {duck.NEWEST_FIRST}) <= 100)
GROUP BY market"""

PREDICTION_FEED_SQL = _KEPT + f"""
SELECT row_number() OVER (ORDER BY {duck.OLDEST_FIRST}) AS id, price AS prediction, features,
       epoch_ms AS timestamp
FROM k"""

LATEST_PREDICTIONS_SQL = _KEPT + f"""
SELECT CAST(rank AS INTEGER) AS rank, id, prediction, features, timestamp FROM (
  SELECT row_number() OVER (ORDER BY {duck.NEWEST_FIRST}) AS rank,
         count(*) OVER () - row_number() OVER (ORDER BY {duck.NEWEST_FIRST}) + 1 AS id,
         price AS prediction, features, epoch_ms AS timestamp
  FROM k) WHERE rank <= 50"""

LATEST_PREDICTIONS_BY_MARKET_SQL = _KEPT + f"""
SELECT market, CAST(rank AS INTEGER) AS rank, seq, prediction, features, timestamp FROM (
  SELECT market, row_number() OVER (PARTITION BY market ORDER BY {duck.NEWEST_FIRST}) AS rank,
         row_number() OVER (PARTITION BY market ORDER BY {duck.OLDEST_FIRST}) AS seq,
         price AS prediction, features, epoch_ms AS timestamp
  FROM k) WHERE rank <= 50"""

ROLLING_PRICE_STATS_SQL = _KEPT + f"""
SELECT id, id AS total,
       avg(price) OVER w AS avg_price, max(price) OVER w AS max_price, min(price) OVER w AS min_price
FROM (SELECT row_number() OVER (ORDER BY {duck.OLDEST_FIRST}) AS id, price FROM k)
WINDOW w AS (ORDER BY id ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)"""

ROLLING_PRICE_STATS_BY_MARKET_SQL = _KEPT + f"""
SELECT market, seq, seq AS total,
       avg(price) OVER w AS avg_price, max(price) OVER w AS max_price, min(price) OVER w AS min_price
FROM (SELECT market, row_number() OVER (PARTITION BY market ORDER BY {duck.OLDEST_FIRST}) AS seq,
             price FROM k)
WINDOW w AS (PARTITION BY market ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)"""

FEED_REPORT_SQL = _KEPT + f"""
SELECT CAST(rank AS INTEGER) AS rank, id,
       '$' || format('{{:,}}', CAST(floor(prediction + 0.5) AS BIGINT)) AS price_text,
       format('{{:,}}', CAST(floor(features.square_footage + 0.5) AS BIGINT)) || ' sq ft' AS area_text,
       'Built ' || CAST(CAST(floor(features.year_built + 0.5) AS BIGINT) AS VARCHAR) AS year_text,
       CASE WHEN timestamp IS NULL OR timestamp = 0 THEN 'N/A'
            ELSE strftime(make_timestamp(timestamp * 1000), '%-I:%M:%S %p') END AS time_text
FROM (
  SELECT row_number() OVER (ORDER BY {duck.NEWEST_FIRST}) AS rank,
         count(*) OVER () - row_number() OVER (ORDER BY {duck.NEWEST_FIRST}) + 1 AS id,
         price AS prediction, features, epoch_ms AS timestamp
  FROM k) WHERE rank <= 50"""
