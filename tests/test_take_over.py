"""Starting a stream midway: offsets from a time, and backlog and stream together."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pricecast.plans import streams
from pricecast.sources.messages import MESSAGE_SCHEMA, kafka_options, read_messages

NOON = datetime(2026, 5, 1, 12, tzinfo=timezone.utc)


def _topic(spark, rows):
    """Records of (partition, offset, hours after noon)."""
    return spark.createDataFrame(
        [(None, b"{}", "t", p, o, NOON + timedelta(hours=h), 0) for p, o, h in rows], MESSAGE_SCHEMA
    )


def test_a_mirror_stream_starts_where_it_is_told(spark, scratch):
    def offsets(starting):
        name = f"seen_{len(os.listdir(scratch))}"
        checkpoint = f"{scratch}/{name}"
        stream = read_messages(spark, f"{scratch}/topic", stream=True, starting=starting, checkpoint=checkpoint)
        seen = []
        query = stream.writeStream.foreachBatch(
            lambda batch, _: seen.extend((r.partition, r.offset) for r in batch.collect())
        ).option("checkpointLocation", f"{checkpoint}/query").trigger(availableNow=True).start()
        query.awaitTermination()
        return checkpoint, sorted(seen)

    _topic(spark, [(0, 0, -1), (0, 1, 1), (1, 0, -1)]).write.parquet(f"{scratch}/topic")
    assert offsets("earliest")[1] == [(0, 0), (0, 1), (1, 0)]
    assert offsets(NOON)[1] == [(0, 1)]
    assert offsets({0: 1})[1] == [(0, 1), (1, 0)]
    checkpoint, seen = offsets("latest")
    assert seen == []
    # What arrives later is read, also by a query that is started again.
    _topic(spark, [(0, 2, -1), (2, 0, 0)]).write.mode("append").parquet(f"{scratch}/topic")
    again = read_messages(spark, f"{scratch}/topic", stream=True, starting="latest", checkpoint=checkpoint)
    seen = []
    again.writeStream.foreachBatch(lambda b, _: seen.extend((r.partition, r.offset) for r in b.collect())).option(
        "checkpointLocation", f"{checkpoint}/query"
    ).trigger(availableNow=True).start().awaitTermination()
    assert sorted(seen) == [(0, 2), (2, 0)]


def test_kafka_start_options():
    assert kafka_options("b:1", "t", {0: 5, 1: 7})["startingOffsets"] == '{"t": {"0": 5, "1": 7}}'
    assert kafka_options("b:1", "t", NOON)["startingTimestamp"] == str(int(NOON.timestamp() * 1000))
    assert kafka_options("b:1", "t", "earliest")["startingOffsets"] == "earliest"


def _results(table):
    columns = ["partition", "offset", "id", "actual_price", "predicted_price", "error", "error_percentage"]
    return sorted(map(str, table.select(*columns).collect()))


def test_backlog_and_stream_together_hold_every_result_once(spark, sf001):
    whole = _results(streams.score_census_stream(spark, sf001))
    records = spark.read.parquet(f"{sf001}/census_requests.parquet")
    first, last = records.agg(F.min("timestamp"), F.max("timestamp")).first()
    shares = []
    for start in (streams.TAKE_OVER_AT, first, last + timedelta(days=1)):
        found = streams.take_over_census_topic(spark, sf001, start)
        assert _results(found) == whole
        shares.append({r["source"] for r in found.select("source").distinct().collect()})
        late = found.filter("source = 'stream'").join(records, ["partition", "offset"]).filter(F.col("timestamp") < F.lit(start))
        if start == streams.TAKE_OVER_AT:
            assert late.count() > 0
    assert shares == [{"backlog", "stream"}, {"stream"}, {"backlog"}]
