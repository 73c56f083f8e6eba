import math
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pricecast.functions.codec import decode_json, encode_json
from pricecast.functions.formatting import format_report
from pricecast.operators.prepare import validate_features
from pricecast.operators.publish import publish_table
from pricecast.plans import census, listings
from pricecast.plans.catalog import CENSUS_FEATURES, LISTING_FEATURES
from pricecast.sources.messages import read_messages, run_for, write_message_stream


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def test_published_listings_parse_back_to_source_values(spark, sf001):
    published = listings.publish_listing_requests(spark, sf001)
    fields = [("id", "bigint"), *[(f, "double") for f in LISTING_FEATURES], ("actual_price", "double")]
    back = decode_json(published.withColumnRenamed("id", "position"), fields, keep=["position"])
    rows = back.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    assert all(r.id == r.position for r in rows)
    src = spark.read.parquet(f"{sf001}/listings.parquet").orderBy("listed_at", "listing_id").collect()
    assert len(src) == len(rows)
    for s, r in zip(src, rows):
        assert _same(s.house_price, r.actual_price)
        assert all(_same(None if s[f] is None else float(s[f]), r[f]) for f in LISTING_FEATURES)


def test_published_census_keeps_nan_tokens(spark, sf001):
    held = census.census_request_messages(spark.read.parquet(f"{sf001}/census_blocks.parquet"))
    n = held.count()
    assert sorted(r.id for r in held.collect()) == list(range(n))
    nan_rows = held.filter(F.col("value").contains("NaN")).collect()
    for r in nan_rows:
        assert '"NaN"' not in r.value


def test_publish_limit_takes_first_rows(spark):
    df = spark.createDataFrame([(i, float(i), None if i == 2 else float(i * 10)) for i in range(10)], "k int, a double, y double")
    out = publish_table(df, ["a"], "y", ["k"], limit=3).orderBy("id").collect()
    assert [r.id for r in out] == [0, 1, 2]
    assert out[2].value == '{"id":2,"a":2.0}'


def test_stream_writer_file_sink_restart_adds_no_duplicates(spark, sf001, scratch):
    table = pq.read_table(f"{sf001}/listing_requests.parquet")
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(topic, "a.parquet"))
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")

    def run():
        stream = read_messages(spark, topic, stream=True)
        decoded = decode_json(stream, [(f, "double") for f in LISTING_FEATURES], keep=["key", "partition", "offset"])
        out = decoded.select("key", "partition", "offset", encode_json(LISTING_FEATURES, LISTING_FEATURES).alias("value"))
        assert run_for(write_message_stream(out, sink, ck, trigger={"availableNow": True}), 120)

    run()
    pq.write_table(table.slice(half), os.path.join(topic, "b.parquet"))
    run()
    written = spark.read.parquet(sink)
    assert written.count() == table.num_rows
    source = spark.read.parquet(f"{sf001}/listing_requests.parquet")
    assert written.select("partition", "offset").distinct().count() == source.select("partition", "offset").distinct().count()


def test_validate_features_sides(spark, sf001):
    forms = spark.read.parquet(f"{sf001}/form_requests.parquet")
    accepted, rejected = validate_features(forms, CENSUS_FEATURES, CENSUS_FEATURES[:6], keep=["request_id"])
    assert accepted.count() + rejected.count() == forms.count()
    assert rejected.filter(F.size("reasons") == 0).count() == 0


def test_format_report(spark):
    df = spark.createDataFrame([(1234.5, 2417.4, 0)], "p double, a double, t bigint")
    r = format_report(df, money=["p"], times=["t"], whole={"a": " sq ft"}).first()
    assert (r.p_text, r.a_text, r.t_text) == ("$1,235", "2,417 sq ft", "N/A")
    assert format_report(df, money=["p"], decimals=2).first().p_text == "$1,234.50"


def test_stateless_stream_scoring_into_a_file_sink(spark, sf001, scratch):
    import pytest

    from pricecast.plans import streams
    from pricecast.plans.models import listing_model
    from pricecast.streaming.scoring import score_stream

    model = listing_model(spark, sf001)
    stream = read_messages(spark, f"{sf001}/listing_requests.parquet", stream=True)
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    assert run_for(write_message_stream(score_stream(stream, model), sink, ck, trigger={"availableNow": True}), 300)
    scored = streams.listing_predictions(spark.read.parquet(sink))
    # Without state a mirror's copies of a record are scored like any record.
    once = streams.score_listing_stream(spark, sf001)
    assert scored.distinct().count() == once.count()
    rows = read_messages(spark, f"{sf001}/listing_requests.parquet").join(once, ["partition", "offset"], "left_semi")
    assert scored.count() == rows.count()
    failing = write_message_stream(
        score_stream(read_messages(spark, f"{sf001}/listing_requests.parquet", stream=True), model, on_invalid="error"),
        os.path.join(scratch, "sink2"),
        os.path.join(scratch, "ck2"),
        trigger={"availableNow": True},
    )
    with pytest.raises(Exception):
        failing.awaitTermination()
