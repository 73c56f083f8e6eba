import random

import numpy as np
import xxhash

from pricecast.llm import simhash
from pricecast.llm.components import connected_components


def _reference_fingerprint(text):
    lowered = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = [w for w in lowered.translate({9: " ", 10: " "}).split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[a] < root[b] and linked(a, b):
                    root[b] = root[a]
                    changed = True
    return root


def test_fingerprint_follows_its_definition():
    for text in [None, "", " \n ", "One", "a b c", "a b c d e", "É É x Y\nz z z z z", "spam " * 50]:
        assert simhash.fingerprint(text) & (2**64 - 1) == _reference_fingerprint(text)


def test_shard_grouping_equals_brute_force():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    values = [int(c) ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 7))) for c in centres for _ in range(30)]
    values = np.unique(np.array(values, dtype=np.uint64))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    expected = _components(range(len(values)), lambda a, b: near[a, b])
    assert simhash.group_shard(values, 4).tolist() == [expected[i] for i in range(len(values))]


def test_components_of_chains_stars_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 60)]
    odd = [(7, 7), (None, 3), (200, None), (103, 104), (103, 104), (300, 299)]
    edges = spark.createDataFrame(chain + star + odd, "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    expected = {i: 0 for i in range(41)} | {100 + i: 100 for i in range(60)} | {299: 299, 300: 299}
    assert found == expected
    assert connected_components(edges.limit(0)).count() == 0


def test_groups_equal_brute_force_whatever_the_sharding(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for group in range(15):
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 300]))
        for copy in range(6):
            edited = list(words)
            if copy:
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            rows.append((len(rows) * 7 % 101, " ".join(edited), "x"))
    rows += [(500, None, "x"), (501, "", None), (502, " \t", "x"), (None, rows[0][1], "x"), rows[3]]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, simhash string")
    prints = {i: _reference_fingerprint(t) for i, t, _ in rows if i is not None}
    expected = _components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    for options in ({}, {"shared": 2}, {"limit": 5}):
        found = simhash.near_duplicate_groups(documents, **options).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == expected
        assert [r.component_id for r in found if r.doc_id is None] == [expected[rows[0][0]]]
    assert simhash.near_duplicate_groups(documents.limit(0)).count() == 0
