import math
import random
import re
from collections import Counter

import pytest

from pricecast.llm import lexical
from pricecast.llm.lexical import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(documents, items, k):
    held = [(d, _terms(t)) for d, t in documents]
    n, length = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    df = Counter(t for _, own in held for t in set(own))
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for _, x in items for t in _terms(x)}
    found = []
    for item, text in items:
        scores = []
        for doc, own in held:
            tf, m = Counter(own), 25 + 75 * len(own) * n // length
            score = sum(weight[t] * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in _terms(text))
            scores += [(-score, doc)] if score > 0 and doc is not None else []
        found += [(item, i, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def _rows(table):
    return sorted(tuple(r) for r in table.collect())


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "café", "x-ray", "NASA"]
    shares = [1 / (i + 1) for i in range(len(words))]
    documents = [(i, " ".join(rng.choices(words, shares, k=rng.randint(0, 80)))) for i in range(700)]
    documents += [(700 + i, documents[5][1]) for i in range(300)]  # copies, which tie
    documents += [(1000, None), (1001, "..."), (1002, "w1 " * 20_000), (None, "w50 w51"), (1003, "unheard")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for i in range(20)]
    return documents, [*items, (20, "nothing like it"), (21, documents[5][1]), (22, "")]


@pytest.mark.parametrize("pass_characters", [1_000_000, 700])
def test_equals_scoring_every_document(spark, corpus, monkeypatch, pass_characters):
    monkeypatch.setattr(lexical, "LEAF_ROWS", 8)
    documents, items = corpus
    table = spark.createDataFrame([(*d, 1) for d in documents], "doc_id bigint, text string, score int")
    queries = spark.createDataFrame([*items, items[0], (30, None)], "item_id bigint, text string")
    found = ranked_search(table.repartition(3), queries, k=10, pass_characters=pass_characters)
    assert _rows(found) == _expected(documents, items, 10)


def test_empty_tables(spark, corpus):
    documents = spark.createDataFrame(corpus[0][:5], "doc_id bigint, text string")
    queries = spark.createDataFrame(corpus[1][:5], "item_id bigint, text string")
    assert ranked_search(documents.limit(0), queries).count() == 0
    assert ranked_search(documents, queries.limit(0)).count() == 0
    assert ranked_search(documents, queries.limit(0)).columns == ranked_search(documents, queries).columns


def test_distant_balls_stay_closed(monkeypatch):
    """Documents without a query's terms lie in balls that a search never opens."""
    import numpy as np

    rows = lexical.SparseRows(np.arange(512), np.arange(512), np.repeat([0, 1], 256), np.full(512, 1000))
    tree = lexical.BallTree(rows, np.ones(2))
    opened = []
    dot = lexical.SparseRows.dot
    monkeypatch.setattr(lexical.SparseRows, "dot", lambda self, v: opened.append(len(self.ids)) or dot(self, v))
    query = np.array([7, 0])
    best = tree.search(query, tree.bounds(query[None, :].astype(float))[0], 3, 1)
    assert sorted(best, reverse=True) == [(7000, 0), (7000, -1), (7000, -2)]
    assert sum(opened) <= 256
