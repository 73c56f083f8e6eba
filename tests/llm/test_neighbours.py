import numpy as np
from pyspark.sql import functions as F

from pricecast.llm.neighbours import nearest_neighbours, search_embeddings


def _exact(vectors, query_id, k):
    scores = sorted((-float(np.dot(v, vectors[query_id])), i) for i, v in vectors.items() if i != query_id)
    return [(i, -s) for s, i in scores[:k]]


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 6).astype(float) for i in range(300)}
    vectors |= {300 + i: vectors[20] for i in range(40)}
    vectors = {i: v for i, v in vectors.items() if v.any()}
    unusable = [(900, None), (920, [0.0] * 6), (940, [1.0, None] * 3), (960, [float("nan")] * 6), (980, [1.0] * 5), (None, [1.0] * 6)]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + unusable + [(20, vectors[20].tolist())]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("leaf", F.lit("x"))
    for options in ({}, {"leaf_rows": 40, "searched_share": 1.0, "part_rows": 30}):
        found = {}
        for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=7, **options).orderBy("rank").collect():
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert found == {i: _exact(vectors, i, 7) for i in vectors if i % 20 == 0}
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table.filter("vec_id = 5"), F.lit(True)).count() == 0


def test_recall_against_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    vectors = {r.vec_id: np.array(r.embedding, dtype=float) for r in rows}
    found = {}
    for r in search_embeddings(spark, folder).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    recall = [len(found[i] & {v for v, _ in _exact(vectors, i, 20)}) / 20 for i in found]
    assert len(found) == sum(i % 20 == 0 for i in vectors)
    assert np.mean(recall) >= 0.9
