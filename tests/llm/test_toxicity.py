import random

import numpy as np

from pricecast.llm import toxicity
from pricecast.llm.calibration import fit_logistic


def _rank_quality(score, label):
    """The share of (toxic, ordinary) pairs that the score puts in order."""
    a, b = score[label == 1], score[label == 0]
    return np.mean(a[:, None] > b[None, :]) + np.mean(a[:, None] == b[None, :]) / 2


def test_held_out_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_toxicity(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = scored.filter("held_out").join(labels, "doc_id").toPandas()
    assert _rank_quality(held["score"].to_numpy(), held["toxic"].to_numpy()) > 0.95
    assert held["predicted"][held["toxic"] == 1].mean() > 0.85
    assert held["predicted"][held["toxic"] == 0].mean() < 0.01
    assert ((held["score"] >= 0.7) == (held["predicted"] == 1)).all()


def test_copies_do_not_add_evidence_and_odd_texts_score_low(spark):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    rows = [(i, "calm words " + " ".join(rng.choices(vocabulary, k=20)), 0) for i in range(300)]
    rows += [(1000 + i, " ".join(rng.choices(vocabulary, k=20)) + " AWFUL, " + rng.choice(vocabulary), 1) for i in range(80)]
    rows += [(5000, None, 1), (5001, "x", None), (5002, "", 0)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    again = toxicity.fit_toxicity(labelled.union(labelled.filter("toxic = 0")))
    assert again.words == model.words
    texts = ["what an Awful thing", "calm words", None, "", "…", "calm words " * 20_000]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, toxicity string")
    score = [r.toxicity for r in toxicity.with_toxicity(table, model).orderBy("doc_id").collect()]
    assert score[0] > 0.7 > 0.5 > max(score[1:])
    only_one_class = toxicity.fit_toxicity(labelled.filter("toxic = 0"))
    assert only_one_class.score(["awful"])[0] < 0.5
    assert toxicity.with_toxicity(table.limit(0), model).count() == 0


def test_logistic_fit_of_separable_and_noisy_margins():
    rng = np.random.default_rng(0)
    x = rng.normal(size=4000)
    y = (rng.random(4000) < 1 / (1 + np.exp(-(2 * x - 1)))).astype(float)
    slope, intercept = fit_logistic(x, y)
    assert abs(slope - 2) < 0.2 and abs(intercept + 1) < 0.2
    slope, _ = fit_logistic(np.array([-1.0, -2, 3, 900]), np.array([0.0, 0, 1, 1]))
    assert slope > 0
