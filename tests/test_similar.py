"""The search for similar rows against a comparison of every pair."""

import random

import pytest

from pricecast.operators.similar import most_similar

SCALES = {"a": 2.0, "b": 0.5, "c": 30.0}
CENTRES = {"a": 5.0, "b": 0.0, "c": 100.0}
SCHEMA = "place string, id bigint, a double, b double, c double"


def _rows(count, first, rng):
    # Half of all rows lie in one place; whole numbers make ties, and a few values are far off.
    return [
        (
            rng.choice(["hot", "hot", "x", "y", None]),
            first + i,
            float(rng.randint(0, 9)),
            rng.choice([-0.5, 0.0, 0.5]),
            1e6 if rng.random() < 0.02 else float(rng.randint(50, 150)),
        )
        for i in range(count)
    ]


@pytest.mark.parametrize("block_rows", [3, 20, 1000])
def test_matches_equal_those_of_all_pairs(spark, block_rows):
    rng = random.Random(7)
    queries = [*_rows(60, 0, rng), ("nobody", 999, 1.0, 0.0, 100.0)]
    candidates = [*_rows(400, 1000, rng), ("few", 5000, 1.0, 0.0, 100.0)]
    queries.append(("few", 998, 2.0, 0.0, 100.0))
    found = most_similar(
        spark.createDataFrame(queries, SCHEMA), spark.createDataFrame(candidates, SCHEMA),
        "place", "id", SCALES, CENTRES, n=5, block_rows=block_rows,
    )
    expected = set()
    for place, key, *values in queries:
        near = sorted(
            (sum(abs(v - w) / s for v, w, s in zip(values, other[2:], SCALES.values())), other[1])
            for other in candidates
            if other[0] == place
        )
        expected |= {(key, rank, match, round(d, 9)) for rank, (d, match) in enumerate(near[:5], 1)}
    assert {(r.id, r.rank, r.match.id, round(r.distance, 9)) for r in found.collect()} == expected


def test_no_candidates_and_no_features(spark):
    some = spark.createDataFrame([("x", 1, 0.0, 0.0, 0.0)], SCHEMA)
    assert most_similar(some, some.filter("false"), "place", "id", SCALES, CENTRES).count() == 0
    (only,) = most_similar(some, some, "place", "id", {}, {}).collect()
    assert (only.rank, only.distance) == (1, 0.0)
