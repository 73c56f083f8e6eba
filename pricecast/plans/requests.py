"""Jobs over the request topics: decoding, numbering, replay and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.codec import encode_json, message_text
from pricecast.operators import ordering
from pricecast.operators.requests import (
    decode_requests,
    first_missing_reason,
    complete,
    validation_reasons,
)
from pricecast.plans import duckdb_sql as duck
from pricecast.plans.catalog import CENSUS_FEATURES, CENSUS_NON_NEGATIVE, LISTING_FEATURES
from pricecast.sources.messages import ARRIVAL_ORDER, distinct_records, key_text
from pricecast.sources.tables import read_table

LISTING_TOPIC = "listing_requests"
CENSUS_TOPIC = "census_requests"
CENSUS_EXTRA = (("id", "bigint"), ("actual_price", "double"))

#: How many census requests a replay or preview takes (0 means all).
HEAD_ROWS = 1000


def decode_listing_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing request record with its seven features as doubles."""
    decoded = decode_requests(read_table(spark, tables_dir, LISTING_TOPIC), LISTING_FEATURES)
    return decoded.select("partition", "offset", "timestamp", "market", *LISTING_FEATURES)


def decode_census_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every census request record: id, eight inputs and actual price."""
    decoded = decode_requests(
        read_table(spark, tables_dir, CENSUS_TOPIC), CENSUS_FEATURES, CENSUS_EXTRA, key_name="district"
    )
    return decoded.select("partition", "offset", "district", "id", *CENSUS_FEATURES, "actual_price")


def encode_prediction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded listing requests written back as one JSON text each, nulls omitted."""
    decoded = decode_listing_requests(spark, tables_dir)
    return decoded.select(
        "partition",
        "offset",
        encode_json(LISTING_FEATURES, LISTING_FEATURES).alias("value"),
    )


def _positions(spark: SparkSession, tables_dir: str, with_key: bool) -> DataFrame:
    msgs = read_table(spark, tables_dir, LISTING_TOPIC)
    cols = [*ARRIVAL_ORDER] + ([key_text("key").alias("market")] if with_key else [])
    return distinct_records(msgs.select(*cols))


def message_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing request record numbered 1.. in arrival order over all partitions."""
    numbered = ordering.with_sequence(_positions(spark, tables_dir, False), ARRIVAL_ORDER)
    return numbered.select("partition", "offset", "seq")


def message_sequence_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing request records numbered 1.. in arrival order within each market."""
    numbered = ordering.with_sequence(
        _positions(spark, tables_dir, True), ARRIVAL_ORDER, by=["market"]
    )
    return numbered.select("partition", "offset", "market", "seq")


def head_census_requests(spark: SparkSession, tables_dir: str, n: int | None = HEAD_ROWS) -> DataFrame:
    """The first ``n`` census request records in arrival order (0 or None: all)."""
    rows = read_table(spark, tables_dir, CENSUS_TOPIC).select(*ARRIVAL_ORDER, message_text("value").alias("value"))
    first = ordering.head(rows, ARRIVAL_ORDER, n, position="position", copies=True)
    return first.select("position", "partition", "offset", "timestamp", "value")


def skipped_request_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing requests that cannot be scored, with the first reason."""
    decoded = decode_requests(
        read_table(spark, tables_dir, LISTING_TOPIC), LISTING_FEATURES, with_text=True, dedupe=False
    )
    skipped = decoded.filter(~complete(LISTING_FEATURES)).select(
        "partition",
        "offset",
        "timestamp",
        first_missing_reason(LISTING_FEATURES).alias("reason"),
        F.col("text").alias("value"),
    )
    return distinct_records(skipped)


def rejected_census_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census requests that fail input validation, one reason per failing input."""
    decoded = decode_requests(
        read_table(spark, tables_dir, CENSUS_TOPIC), CENSUS_FEATURES, CENSUS_EXTRA, key_name="district", dedupe=False
    )
    reasons = validation_reasons(CENSUS_FEATURES, CENSUS_NON_NEGATIVE)
    rejected = decoded.select("partition", "offset", reasons.alias("reasons")).filter(F.size("reasons") > 0)
    return distinct_records(rejected)


# What the jobs above return, stated in SQL for DuckDB over the same tables.
_LISTING = ["square_footage", "num_bedrooms", "num_bathrooms", "year_built", "lot_size",
            "garage_size", "neighborhood_quality"]
_CENSUS = ["med_inc", "house_age", "ave_rooms", "ave_bedrms", "population", "ave_occup",
           "latitude", "longitude"]

_LISTING_DECODED = f"""
WITH r AS ({duck.records("listing_requests", "market")}),
d AS (SELECT partition, "offset", "timestamp", market, t, {duck.is_object()} AS is_object,
             {", ".join(duck.number(f) + " AS " + f for f in _LISTING)}
      FROM r)
"""

_CENSUS_DECODED = f"""
WITH r AS ({duck.records("census_requests", "district")}),
d AS (SELECT partition, "offset", "timestamp", district, t, {duck.is_object()} AS is_object,
             {duck.integer("id")} AS id,
             {", ".join(duck.number(f) + " AS " + f for f in _CENSUS)},
             {duck.number("actual_price")} AS actual_price
      FROM r)
"""

DECODE_LISTING_REQUESTS_SQL = _LISTING_DECODED + f"""
SELECT partition, "offset", "timestamp", market, {", ".join(_LISTING)} FROM d"""

DECODE_CENSUS_REQUESTS_SQL = _CENSUS_DECODED + f"""
SELECT partition, "offset", district, id, {", ".join(_CENSUS)}, actual_price FROM d"""

MESSAGE_SEQUENCE_SQL = f"""
SELECT partition, "offset", row_number() OVER (ORDER BY {duck.OLDEST_FIRST}) AS seq
FROM (SELECT DISTINCT partition, "offset", "timestamp" FROM listing_requests)"""

MESSAGE_SEQUENCE_BY_MARKET_SQL = f"""
SELECT partition, "offset", market,
       row_number() OVER (PARTITION BY market ORDER BY {duck.OLDEST_FIRST}) AS seq
FROM (SELECT DISTINCT partition, "offset", "timestamp", decode(key) AS market FROM listing_requests)"""

HEAD_CENSUS_REQUESTS_SQL = f"""
SELECT row_number() OVER (ORDER BY {duck.OLDEST_FIRST}) AS position, partition, "offset",
       "timestamp", value
FROM (SELECT DISTINCT partition, "offset", "timestamp", decode(value) AS value FROM census_requests)
ORDER BY position LIMIT 1000"""

_FIRST_MISSING = "CASE WHEN NOT coalesce(is_object, false) THEN 'not_object' " + " ".join(
    f"WHEN NOT coalesce({duck.finite(f)}, false) THEN 'missing:{f}'" for f in _LISTING) + " END"

SKIPPED_REQUEST_MESSAGES_SQL = _LISTING_DECODED + f"""
SELECT partition, "offset", "timestamp", {_FIRST_MISSING} AS reason, t AS value
FROM d WHERE {_FIRST_MISSING} IS NOT NULL"""

_REASONS = "CASE WHEN NOT coalesce(is_object, false) THEN ['not_object'] ELSE list_filter([" + ", ".join(
    f"CASE WHEN NOT coalesce({duck.finite(f)}, false) THEN 'missing:{f}'"
    + (f" WHEN {f} < 0 THEN 'negative:{f}'" if i < 6 else "") + " END"
    for i, f in enumerate(_CENSUS)) + "], lambda x: x IS NOT NULL) END"

REJECTED_CENSUS_REQUESTS_SQL = _CENSUS_DECODED + f"""
SELECT partition, "offset", reasons FROM (SELECT partition, "offset", {_REASONS} AS reasons FROM d)
WHERE len(reasons) > 0"""
