"""Jobs that watch the scoring service: its delay, and how its requests drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecast.operators.requests import complete, decode_requests, is_finite
from pricecast.plans.catalog import LISTING_FEATURES
from pricecast.plans.models import listing_sets
from pricecast.sources.tables import read_table

#: Offsets per block when records are matched with the ranges that hold them.
_OFFSET_BLOCK = 4096
#: Parts that a feature's values are cut into, to add up their shares in order.
_VALUE_PARTS = 200


def stream_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the scoring job: records read and scored, and their lag in seconds.

    Offset ranges are cut into blocks, so that records find their micro-batch
    by an equal key instead of a comparison with every range.
    """
    progress = read_table(spark, tables_dir, "scoring_progress").distinct()
    latest = progress.groupBy("batch_id").agg(F.max("processed_at").alias("processed_at"))
    ranges = progress.join(latest, ["batch_id", "processed_at"])
    blocks = ranges.withColumn(
        "block",
        F.explode(F.sequence(F.floor(F.col("first_offset") / _OFFSET_BLOCK), F.floor(F.col("last_offset") / _OFFSET_BLOCK))),
    ).filter("first_offset <= last_offset")
    records = decode_requests(read_table(spark, tables_dir, "listing_requests"), LISTING_FEATURES, dedupe=False).select(
        "partition", "offset", "timestamp", complete(LISTING_FEATURES).alias("scored")
    )
    read = (
        records.withColumn("block", F.floor(F.col("offset") / _OFFSET_BLOCK))
        .join(blocks, ["partition", "block"])
        .filter(F.col("offset").between(F.col("first_offset"), F.col("last_offset")))
        .select("batch_id", "processed_at", "partition", "offset", "timestamp", "scored")
        .distinct()
    )
    lag = F.when(F.col("scored"), (F.unix_micros("processed_at") - F.unix_micros("timestamp")) / 1e6)
    counted = read.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count(lag).alias("n_scored"),
        F.avg(lag).alias("avg_lag"),
        F.max(lag).alias("max_lag"),
    )
    return latest.join(counted, "batch_id", "left").select(
        "batch_id", "processed_at",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_read", "n_scored")], "avg_lag", "max_lag",
    )


def largest_share_gap(values: DataFrame) -> DataFrame:
    """Compare two samples of each ``feature`` in (``feature``, ``value``, ``is_request``) rows.

    Returns ``feature``, numbers and means of both samples, and ``drift``: the
    largest difference, over all values, between the shares of the samples up
    to it; null if a sample is empty.  Shares add up over parts of the values
    first, then within a part, so no feature is sorted in one task.
    """
    counts = values.groupBy("feature", "value").agg(
        F.count(F.when(~F.col("is_request"), 1)).alias("a"), F.count(F.when(F.col("is_request"), 1)).alias("b")
    )
    cuts = values.groupBy("feature").agg(
        F.percentile_approx("value", [i / _VALUE_PARTS for i in range(1, _VALUE_PARTS)], 10_000).alias("cuts"),
        F.count(F.when(~F.col("is_request"), 1)).alias("n_train"),
        F.count(F.when(F.col("is_request"), 1)).alias("n_requests"),
        F.avg(F.when(~F.col("is_request"), F.col("value"))).alias("mean_train"),
        F.avg(F.when(F.col("is_request"), F.col("value"))).alias("mean_requests"),
    )
    placed = counts.join(F.broadcast(cuts.select("feature", "cuts")), "feature").select(
        "feature", "value", "a", "b", F.size(F.filter("cuts", lambda c: c < F.col("value"))).alias("part")
    )
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("feature", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "feature", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("a", "b")]
    )
    inside = Window.partitionBy("feature", "part").orderBy("value")
    summed = placed.join(F.broadcast(parts), ["feature", "part"]).select(
        "feature", *[(F.col(f"{c}_before") + F.sum(c).over(inside)).alias(c) for c in ("a", "b")]
    )
    gap = F.abs(F.col("a") / F.nullif("n_train", F.lit(0)) - F.col("b") / F.nullif("n_requests", F.lit(0)))
    described = summed.join(F.broadcast(cuts.drop("cuts")), "feature")
    return described.groupBy("feature", "n_train", "n_requests", "mean_train", "mean_requests").agg(
        F.max(gap).alias("drift")
    )


def request_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do the requests to score still look like the data the listing model was trained on?"""
    train_rows, _, _ = listing_sets(read_table(spark, tables_dir, "listings"))
    requests = decode_requests(read_table(spark, tables_dir, "listing_requests"), LISTING_FEATURES)

    def long(rows: DataFrame, is_request: bool) -> DataFrame:
        pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in LISTING_FEATURES]
        return rows.select(F.inline(F.array(*pairs))).withColumn("is_request", F.lit(is_request))

    values = long(train_rows, False).union(long(requests, True).filter(is_finite(F.col("value"))))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, LISTING_FEATURES))).alias("feature"))
    found = names.join(largest_share_gap(values), "feature", "left")
    return found.select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_train", "n_requests")],
        "mean_train", "mean_requests", "drift",
    )
