"""Service monitoring and upload jobs against plain recomputations on small rows."""

import json
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.operators.requests import complete, decode_requests
from pricecast.plans import listings, operations, streams
from pricecast.plans.catalog import LISTING_FEATURES


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_latency_counts_each_record_once_per_batch(spark, tables):
    progress = spark.read.parquet(f"{tables}/scoring_progress.parquet").distinct().collect()
    records = decode_requests(spark.read.parquet(f"{tables}/listing_requests.parquet"), LISTING_FEATURES)
    records = records.select("partition", "offset", "timestamp", complete(LISTING_FEATURES).alias("ok")).collect()
    latest = defaultdict(lambda: None)
    for p in progress:
        latest[p.batch_id] = max(filter(None, (latest[p.batch_id], p.processed_at)))
    read = defaultdict(set)
    for p in progress:
        if p.processed_at == latest[p.batch_id]:
            read[p.batch_id] |= {r for r in records if r.partition == p.partition and p.first_offset <= r.offset <= p.last_offset}
    found = operations.stream_latency(spark, tables).collect()
    assert len(found) == len(latest)
    for row in found:
        lags = [(row.processed_at - r.timestamp).total_seconds() for r in read[row.batch_id] if r.ok]
        assert (row.processed_at, row.n_read, row.n_scored) == (latest[row.batch_id], len(read[row.batch_id]), len(lags))
        assert (row.avg_lag, row.max_lag) == ((pytest.approx(np.mean(lags)), pytest.approx(max(lags))) if lags else (None, None))


def test_share_gap_equals_its_definition(spark):
    rng = np.random.default_rng(0)
    samples = {"x": ([1, 2, 3], [2, 3, 4]), "far": ([1, 1], [5]), "same": ([3, 4], [4, 3]), "none": ([1], [])}
    samples["many"] = (rng.normal(size=900).round(2), rng.normal(0.3, 1, 700).round(2))
    rows = [(f, float(v), k == 1) for f, pair in samples.items() for k in (0, 1) for v in pair[k]]
    table = spark.createDataFrame(rows, "feature string, value double, is_request boolean")
    found = {r.feature: r.drift for r in operations.largest_share_gap(table).collect()}
    for feature, (a, b) in samples.items():
        points = np.union1d(a, b)
        gap = max(abs(np.mean(np.array(a) <= v) - np.mean(np.array(b) <= v)) for v in points) if len(b) else None
        assert found[feature] == (None if gap is None else pytest.approx(gap))


def test_drift_has_every_feature(spark, tables):
    rows = operations.request_feature_drift(spark, tables).collect()
    assert {r.feature for r in rows} == set(LISTING_FEATURES)
    assert all(0 <= r.drift <= 1 and r.n_train and r.n_requests for r in rows)


def test_bargains_are_ranked_within_markets(spark, tables):
    rows = listings.market_bargains(spark, tables).collect()
    homes = spark.read.parquet(f"{tables}/listings.parquet")
    newest = {r.listing_id: r.at for r in homes.groupBy("listing_id").agg(F.max("listed_at").alias("at")).collect()}
    prices = {(r.listing_id, r.listed_at): r.house_price for r in homes.collect()}
    by_market = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.market, r["rank"])):
        assert r.house_price == prices[r.listing_id, newest[r.listing_id]]
        assert r.discount == pytest.approx(1 - r.house_price / r.predicted_price)
        by_market[r.market].append(r)
    for ranked in by_market.values():
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 10
        assert ranked == sorted(ranked, key=lambda r: (-r.discount, r.listing_id))


# Uploaded lines made up for the test: several header styles, a headerless file, quoted cells and files that don't fit.
HEADER = "Square Footage,num.bedrooms,num-bathrooms,year_built,LOT_SIZE,garage_size,neighborhood_quality"
LINES = [
    ("a.csv", 1, "﻿id," + HEADER + ",note,price\r"),
    ("a.csv", 2, '7,1000,3,2,1990,0.5,1,8,"big, ""sunny""",250000\r'),
    ("a.csv", 3, ""),
    ("a.csv", 4, "8,1e3,NA,,1991"),
    ("b.csv", 1, "1500,4,3,2001,1.5,2,9,410000"),
    ("b.csv", 2, "1600,4,3,2002,1.5,2,9,420000"),
    ("c.csv", 1, HEADER + ",lot.size,price"),
    ("c.csv", 2, "1,2,3,4,5,6,7,8,9"),
    ("d.csv", 1, "med_inc,target"),
    ("e.csv", 2, "1,2"),
    ("f.csv", 1, "Lot.Size,Lot-Size"),
    ("f.csv", 2, "5,x"),
]


@pytest.fixture(scope="module")
def uploaded(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("uploads"))
    spark.createDataFrame(LINES, "file_name string, line_no int, line string").write.parquet(f"{folder}/upload_lines.parquet")
    return folder


def test_latency_of_a_run_comes_from_its_own_log(spark, tables, tmp_path):
    requests = spark.read.parquet(f"{tables}/listing_requests.parquet")
    requests.repartition(2, "partition").write.parquet(f"{tmp_path}/listing_requests.parquet")
    job = streams.listing_scoring_job(spark, tables, f"{tmp_path}/job")
    job.start(spark, f"{tmp_path}/listing_requests.parquet", f"{tmp_path}/ck", max_per_trigger=1).awaitTermination()
    spark.read.parquet(f"{job.progress}/*").write.parquet(f"{tmp_path}/scoring_progress.parquet")
    found = operations.stream_latency(spark, str(tmp_path)).collect()
    assert sum(r.n_read for r in found) == requests.select("partition", "offset").distinct().count()
    assert sum(r.n_scored for r in found) == spark.read.parquet(f"{job.sink}/*").count()
