import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.llm import ranking, running
from pricecast.llm.conversations import prefix_tree
from pricecast.operators import ordering

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def _expected(conversations):
    """Nodes from the turns of every conversation, by plain dictionaries."""
    members, children = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[conversations[conv][:depth]].append(conv)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def below(prefix):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        parts = [below(c) for c in children[prefix]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    return {
        (m[0], len(p)): (
            members[p[:-1]][0] if p else None, len(m), len(children[p]), *below(p),
            hashlib.sha256(",".join(str(c) for c in m if conversations[c] == p).encode()).hexdigest(),
        )
        for p, m in members.items()
    }


def _nodes(table):
    return {(r[0], r[1]): tuple(r[2:]) for r in table.collect()}


def _turns(spark, conversations):
    rows = [(c, i, *turn, "kept out") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


# The chat turns in this file are made up.
@pytest.mark.parametrize("chunk", [500_000, 7])
def test_equals_a_tree_of_dictionaries(spark, monkeypatch, chunk):
    monkeypatch.setattr(ranking, "CHUNK", chunk)
    rng = random.Random(1)
    conversations = {
        c: tuple((rng.choice("ua"), rng.choice(["", "hi", "grüße", "no"])) for _ in range(rng.randint(1, 5)))
        for c in range(150)
    }
    conversations |= {c: conversations[3] for c in range(200, 260)}  # one conversation, many times
    conversations |= {300: tuple(("u", str(i)) for i in range(400))}  # a very long one
    nodes = prefix_tree(_turns(spark, conversations).repartition(4))
    assert _nodes(nodes) == _expected(conversations)


def test_odd_rows(spark):
    rows = [
        (1, 1, "u", "b", ""), (1, None, None, "a", ""), (1, 1, "u", "b", ""),  # null first, repeats stay
        (2, 5, "", "a", ""), (2, 6, "u", None, ""),
        (None, 1, "u", "lost", ""),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (7,), (7,), (None,)], "conv_id bigint")
    expected = _expected({1: (("", "a"), ("u", "b"), ("u", "b")), 2: (("", "a"), ("u", "")), 7: ()})
    assert _nodes(prefix_tree(turns, ids)) == expected


def test_without_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(turns).count() == 0
    only = prefix_tree(turns, spark.createDataFrame([(4,)], "conv_id bigint")).collect()
    assert [tuple(r)[:7] for r in only] == [(4, 0, None, 1, 0, 1, 0)]


def test_list_ranking_of_a_scattered_list(spark):
    order = np.random.default_rng(0).permutation(3000).tolist()
    links = spark.createDataFrame(list(zip(order, [*order[1:], -1])), "id bigint, next bigint")
    left = {r["id"]: r["left"] for r in ranking.links_to_end(links, ["id"]).collect()}
    assert left == {v: len(order) - 1 - i for i, v in enumerate(order)}


def test_few_rows_in_order_stay_in_few_ranges(spark, monkeypatch):
    stored = []
    for module in (running, ordering):
        real = module.reliable_checkpoint
        monkeypatch.setattr(module, "reliable_checkpoint", lambda rows, real=real: stored.append(real(rows)) or stored[-1])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        rows = spark.range(200).select("id", (F.col("id") % 3).alias("part"))
        summed = running.with_running_totals(rows, ["id"], {"total": F.col("id")}, by=["part"]).collect()
        numbered = ordering.with_sequence(rows, ["id"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.id: r.total for r in summed} == {i: sum(range(i % 3, i + 1, 3)) for i in range(200)}
    assert {r.id: r.seq for r in numbered} == {i: i + 1 for i in range(200)}
    assert [table.rdd.getNumPartitions() < 10 for table in stored] == [True, True]
