"""Results read once, models that change while a stream runs, and training from a path."""

import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pricecast.operators import model as ml
from pricecast.operators.registry import ModelRegistry
from pricecast.plans.training import train_from_csv
from pricecast.sources.messages import MESSAGE_SCHEMA, read_messages, write_messages
from pricecast.streaming.newest import follow_registry
from pricecast.streaming.results import results_once
from pricecast.streaming.scoring import read_sink

START = datetime(2026, 5, 1)


@pytest.fixture(scope="module")
def models(spark):
    """Two small models of the same inputs, whose predictions differ, and one of other inputs."""
    rows = spark.createDataFrame([(float(i), float(i % 7), 10.0 * i) for i in range(200)], "a double, b double, y double")
    fit = lambda features, factor: ml.fit_forest(rows.withColumn("y", F.col("y") * factor), features, "y", 3, 3)
    return fit(["a", "b"], 1), fit(["a", "b"], 2), fit(["a"], 3)


def _requests(spark, partition, offsets):
    rows = [
        (None, json.dumps({"a": o, "b": 1}).encode() if o % 5 else b"{}", "t", partition, o, START + timedelta(hours=o), 0)
        for o in offsets
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _rows(spark, job):
    values = [json.loads(r.value) for r in read_sink(spark, job.sink).collect()]
    return sorted((v["partition"], v["offset"], v.get("version"), v["prediction"]) for v in values)


def test_a_version_published_midway_scores_the_next_micro_batch(spark, scratch, models):
    registry = ModelRegistry(f"{scratch}/registry", first=9)
    registry.publish(spark, models[0], {})
    job = follow_registry(spark, registry, f"{scratch}/sink")
    topic = f"{scratch}/topic"
    write_messages(_requests(spark, 0, range(10)).union(_requests(spark, 1, range(10))), topic)
    query = job.start(spark, topic, f"{scratch}/ck", available_now=False)
    query.processAllAvailable()
    # Version 10 takes over at offset 12 of partition 0 only; a broken and an unfit one follow.
    assert registry.publish(spark, models[1], {"rmse": 1.0}, takes_over={0: 12}) == 10
    assert registry.takes_over(spark, 10) == {0: 12}
    os.makedirs(f"{scratch}/registry/version_11".replace("file:", ""))
    registry.publish(spark, models[2], {}, takes_over={0: 0, 1: 0})
    write_messages(_requests(spark, 0, range(10, 20)), topic)
    query.processAllAvailable()
    query.stop()
    # After a stop the job carries on from its checkpoint.
    write_messages(_requests(spark, 1, range(10, 15)).union(_requests(spark, 0, range(20, 23))), topic)
    again = follow_registry(spark, registry, f"{scratch}/sink")
    again.start(spark, topic, f"{scratch}/ck").awaitTermination()
    got = _rows(spark, job)
    assert [(p, o, v) for p, o, v, _ in got] == [
        (p, o, 10 if p == 0 and o >= 12 else 9) for p, n in ((0, 23), (1, 15)) for o in range(n) if o % 5
    ]
    inputs = spark.createDataFrame([(p, o, v, float(o), 1.0) for p, o, v, _ in got], "p int, o int, v int, a double, b double")
    for version, model in ((9, models[0]), (10, models[1])):
        scored = ml.score(model, inputs.filter(F.col("v") == version)).collect()
        assert {(r.p, r.o): r.prediction for r in scored} == {(p, o): x for p, o, v, x in got if v == version}


def test_a_registry_without_versions(spark, scratch):
    with pytest.raises(FileNotFoundError):
        follow_registry(spark, ModelRegistry(f"{scratch}/none"), f"{scratch}/sink")


def _results(spark, rows):
    """Result messages of (topic offset, source partition, source offset, prediction)."""
    values = [json.dumps({k: v for k, v in zip(("partition", "offset", "prediction"), r[1:]) if v is not None}) for r in rows]
    return spark.createDataFrame(
        [(None, v.encode(), "r", 0, r[0], START + timedelta(minutes=r[0]), 0) for r, v in zip(rows, values)], MESSAGE_SCHEMA
    )


def test_results_that_were_written_again_are_read_once(spark, scratch):
    first = [(0, 0, 5, 1.5), (1, 0, 6, 1.5), (2, 1, 5, 7.0)]
    again = [(3, 0, 5, 1.5), (4, 0, 6, 1.5), (5, None, 6, 9.0)]
    topic = f"{scratch}/results"
    write_messages(_results(spark, [*first, first[0]]), topic)  # the mirror landed one message twice
    write_messages(_results(spark, again), topic)
    fields = [("prediction", "double")]
    got = sorted(tuple(r) for r in results_once(read_messages(spark, topic), fields).collect())
    assert got == [(0, 5, 1.5, 2), (0, 6, 1.5, 2), (1, 5, 7.0, 1)]
    for within in (None, "1 day"):
        seen = []
        stream = results_once(read_messages(spark, topic, stream=True, max_per_trigger=1), fields, within)
        stream.writeStream.foreachBatch(lambda b, _: seen.extend(map(tuple, b.collect()))).option(
            "checkpointLocation", f"{scratch}/ck-{within}"
        ).trigger(availableNow=True).start().awaitTermination()
        assert sorted(seen) == [r[:3] for r in got]


def test_training_from_a_path(spark, scratch):
    lines = ["House-Id,Size, 2nd Size ,Note,Empty,Value"]
    lines += [f'{i},{i % 50},{"NaN" if i % 40 == 0 else i % 7},"a, b",,{i % 50 * 3 + 1}' for i in range(400)]
    os.makedirs(f"{scratch}/csv")
    for part, rows in enumerate((lines[1:250], lines[250:])):
        with open(f"{scratch}/csv/{part}.csv", "w") as file:
            file.write("\n".join([lines[0], *rows]))
    run = lambda: train_from_csv(spark, f"{scratch}/csv", "House-Id", f"{scratch}/model", num_trees=5).first()
    row = run()
    assert (row.label_source, row.features, row.n_rows) == ("Value", ["Size", "f_2nd_Size"], 400)
    assert row.n_train + row.n_test == 390 and row.r2 > 0.9
    assert ml.model_features(ml.load_model(spark, f"{scratch}/model")) == row.features
    assert run() == row  # saved over the first, with the same result
    with pytest.raises(ValueError):
        train_from_csv(spark, f"{scratch}/csv", "missing", f"{scratch}/model")
