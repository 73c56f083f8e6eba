"""Small hand-made inputs with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from pricecast.operators.feed import kept_predictions
from pricecast.operators.ordering import latest, rolling_stats, with_sequence
from pricecast.plans.catalog import FEED_NAMES, LISTING_FEATURES

T0 = dt.datetime(2026, 3, 1)


def _messages(spark, values):
    rows = [
        (None, v.encode() if v is not None else None, "t", 0, i, T0 + dt.timedelta(minutes=i), 0)
        for i, v in enumerate(values)
    ]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


def test_empty_object_feeds_zeros(spark):
    kept = kept_predictions(_messages(spark, ["{}", "null"]), LISTING_FEATURES, FEED_NAMES).collect()
    assert len(kept) == 1
    assert kept[0].price == 0.0 and all(v == 0.0 for v in kept[0].features)


def test_rolling_window_of_two(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 60.0)], "o int, v double")
    numbered = with_sequence(df, ["o"])
    out = rolling_stats(numbered, "seq", "v", n=2).orderBy("seq").collect()
    assert [(r.seq, r.avg) for r in out] == [(1, 10.0), (2, 15.0), (3, 40.0)]


def test_newest_fifty_of_150(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 151)], "o int, p double")
    top = latest(df, ["o"], 50).orderBy("rank").collect()
    assert [r.p for r in top] == [float(x) for x in range(150, 100, -1)]
    assert [r["rank"] for r in top] == list(range(1, 51))
    assert df.select(F.max("o")).first()[0] == 150
