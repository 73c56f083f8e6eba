import random

import pytest

from pricecast.operators.ordering import head, latest, rolling_stats, with_sequence


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 3) + [f"k{i % 9}" for i in range(n - n // 3)]
    rnd.shuffle(keys)
    rows = []
    for i, k in enumerate(keys):
        # a third of all rows in one key; repeated times; a null key
        key = None if i % 50 == 0 else k
        rows.append((key, rnd.randint(0, 40), i % 3, i, float(rnd.randint(-50, 50))))
    return rows


SCHEMA = "k string, ts int, p int, o int, v double"
ORDER = ["ts", "p", "o"]


def _brute_seq(rows, by):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        g = r[0] if by else None
        groups.setdefault(g, []).append(r)
    return {(r[2], r[3]): i + 1 for g in groups.values() for i, r in enumerate(g)}


@pytest.mark.parametrize("ranges", [1, 3, 16])
@pytest.mark.parametrize("by", [False, True])
def test_sequence_matches_brute_force_for_any_range_count(spark, ranges, by):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    out = with_sequence(df, ORDER, by=["k"] if by else [], ranges=ranges).collect()
    assert {(r.p, r.o): r.seq for r in out} == _brute_seq(rows, by)


def test_rolling_stats_match_brute_force_across_blocks(spark):
    rows = _rows(400)
    df = spark.createDataFrame(rows, SCHEMA)
    numbered = with_sequence(df, ORDER, by=["k"])
    out = rolling_stats(numbered, "seq", "v", n=7, by=["k"], block_rows=10).collect()
    got = {(r.p, r.o): (r.avg, r.max, r.min) for r in out}
    groups = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        groups.setdefault(r[0], []).append(r)
    for g in groups.values():
        for i, r in enumerate(g):
            window = [x[4] for x in g[max(0, i - 6) : i + 1]]
            avg, mx, mn = got[(r[2], r[3])]
            assert avg == pytest.approx(sum(window) / len(window))
            assert (mx, mn) == (max(window), min(window))


def test_latest_and_head(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, SCHEMA)
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[3]))
    top = latest(df, ORDER, 5).orderBy("rank").collect()
    assert [(r.p, r.o) for r in top] == [(r[2], r[3]) for r in reversed(ordered[-5:])]
    first = head(df, ORDER, 4).orderBy("position").collect()
    assert [(r.p, r.o, r.position) for r in first] == [(r[2], r[3], i + 1) for i, r in enumerate(ordered[:4])]
    assert head(df, ORDER, 0).count() == len(rows)
    per_key = latest(df, ORDER, 3, by=["k"]).collect()
    for key in {r[0] for r in rows}:
        want = [(r[2], r[3]) for r in reversed([x for x in ordered if x[0] == key][-3:])]
        got = sorted([r for r in per_key if r.k == key], key=lambda r: r["rank"])
        assert [(r.p, r.o) for r in got] == want


def test_grouped_latest_reduces_before_the_shuffle(spark):
    df = spark.createDataFrame(_rows(100), SCHEMA)
    plan = latest(df, ORDER, 3, by=["k"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
