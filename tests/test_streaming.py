"""Streams equal batches, across micro-batches, restarts and retried batches."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricecast.plans import streams
from pricecast.plans.models import listing_model
from pricecast.sources.messages import read_messages
from pricecast.streaming.scoring import ScoringJob, read_sink
from pricecast.streaming.summaries import error_summary, price_summary


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _split(table_file, folder, parts):
    """Copy a topic table into ``parts`` files in stored (arrival) order."""
    table = pq.read_table(table_file)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _stage(names, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for name in names[:upto]:
        target = os.path.join(folder, os.path.basename(name))
        if not os.path.exists(target):
            os.link(name, target)


def test_retried_batch_does_not_count_twice(spark, tables, scratch):
    state = streams.price_state(f"{scratch}/monitor")
    batch = streams.prediction_rows(read_messages(spark, f"{tables}/prediction_messages.parquet"), dedupe=True)
    state.update(batch, 0)
    state.update(batch, 0)
    assert price_summary(spark, state).first().total == batch.count()


def test_scoring_stream_restart_equals_batch_without_duplicates(spark, tables, scratch):
    names = _split(f"{tables}/listing_requests.parquet", f"{scratch}/all", 4)
    topic = f"{scratch}/topic"
    model = listing_model(spark, tables)
    job = ScoringJob(model=model, sink=f"{scratch}/sink", quarantine=f"{scratch}/skipped")
    _stage(names, topic, 2)
    job.start(spark, topic, f"{scratch}/ck", max_per_trigger=1).awaitTermination()
    _stage(names, topic, 4)
    job.start(spark, topic, f"{scratch}/ck", max_per_trigger=1).awaitTermination()
    out = streams.listing_predictions(read_sink(spark, job.sink))
    assert out.count() == out.select("partition", "offset").distinct().count()
    batch = job.output_rows(job.decode(read_messages(spark, f"{tables}/listing_requests.parquet")))
    assert out.count() == batch.count()
    joined = out.join(batch.withColumnRenamed("prediction", "b"), ["partition", "offset"])
    assert joined.filter(F.col("prediction") != F.col("b")).count() == 0
    skipped = spark.read.parquet(f"{scratch}/skipped/*")
    decoded = read_messages(spark, f"{tables}/listing_requests.parquet").select("partition", "offset").distinct()
    assert skipped.count() + out.count() == decoded.count()


def test_scoring_stream_error_mode_fails(spark, tables, scratch):
    job = ScoringJob(model=listing_model(spark, tables), sink=f"{scratch}/sink", on_invalid="error")
    q = job.start(spark, f"{tables}/listing_requests.parquet", f"{scratch}/ck")
    with pytest.raises(Exception):
        q.awaitTermination()


def test_census_replay_equals_batch_scoring(spark, tables):
    from pricecast.plans import census

    replay = streams.replay_census_streaming_set(spark, tables)
    batch = census.batch_score_census(spark, tables)

    def pairs(df):
        rows = df.select("actual_price", "predicted_price").collect()
        return sorted(((r.actual_price is None, r.actual_price or 0.0), r.predicted_price) for r in rows)

    assert replay.count() == batch.count()
    assert pairs(replay) == pairs(batch)
    assert replay.select("id").distinct().count() == replay.count()


def test_labelled_scoring_restart_and_side_output(spark, tables, scratch):
    names = _split(f"{tables}/census_requests.parquet", f"{scratch}/all", 3)
    topic = f"{scratch}/topic"
    job = streams.census_scoring_job(spark, tables, scratch)
    _stage(names, topic, 1)
    job.start(spark, topic, f"{scratch}/ck", max_per_trigger=1).awaitTermination()
    _stage(names, topic, 3)
    job.start(spark, topic, f"{scratch}/ck", max_per_trigger=1).awaitTermination()
    out = streams.census_results(read_sink(spark, job.sink))
    unbroken = streams.score_census_stream(spark, tables)
    assert out.count() == unbroken.count() == out.select("partition", "offset").distinct().count()
    rejected = spark.read.parquet(f"{scratch}/rejected/*")
    assert rejected.count() == results_rejected_count(spark, tables)
    with_actual = out.filter(F.col("actual_price").isNotNull() & (F.col("actual_price") != 0))
    assert with_actual.filter(
        F.abs(F.col("error") - (F.col("predicted_price") - F.col("actual_price"))) > 1e-9
    ).count() == 0


def results_rejected_count(spark, tables):
    from pricecast.plans import requests

    return requests.rejected_census_requests(spark, tables).count()


def _split_by_partition(table_file, folder):
    """One file per topic partition, so that records arrive far out of time order."""
    table = pq.read_table(table_file)
    os.makedirs(folder, exist_ok=True)
    names = []
    for number in sorted(set(table["partition"].to_pylist())):
        names.append(os.path.join(folder, f"partition-{number:03d}.parquet"))
        pq.write_table(table.filter(pc.equal(table["partition"], number)), names[-1])
    return names


def test_scored_and_skipped_records_are_all_records(spark, tables, scratch):
    names = _split_by_partition(f"{tables}/listing_requests.parquet", f"{scratch}/all")
    job = ScoringJob(model=listing_model(spark, tables), sink=f"{scratch}/sink", quarantine=f"{scratch}/skipped")
    for upto in (1, len(names)):
        _stage(names, f"{scratch}/topic", upto)
        job.start(spark, f"{scratch}/topic", f"{scratch}/ck", max_per_trigger=1).awaitTermination()
    records = read_messages(spark, f"{tables}/listing_requests.parquet").select("partition", "offset").distinct()
    taken = read_sink(spark, job.sink).select("partition", "offset").union(
        spark.read.parquet(f"{scratch}/skipped/*").select("partition", "offset")
    )
    assert taken.count() == records.count() == taken.distinct().count()


def test_monitor_state_stays_bounded(spark, tables, scratch):
    rows = streams.prediction_rows(read_messages(spark, f"{tables}/prediction_messages.parquet"), dedupe=True).persist()
    state = streams.price_state(f"{scratch}/ck")
    state.compact_every = 3
    for batch_id in range(14):
        state.update(rows.filter(F.col("offset") % 14 == batch_id), batch_id)
    assert len(os.listdir(state.folder.removeprefix("file:"))) <= 6
    assert price_summary(spark, state).first().total == rows.count()
