import random

import pytest

from pricecast.llm import mixing


def _shared_out(sizes, weights, most=3.0):
    """Targets by sharing out the excess again and again."""
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = sum(weights[s] for s in sizes if s not in capped)
        target = {s: most * sizes[s] if s in capped else left * weights[s] / free for s in sizes}
        above = {s for s in sizes if s not in capped and target[s] > most * sizes[s]}
        if not above:
            return target
        capped |= above


def _documents(spark):
    rng = random.Random(2)
    rows = []
    for source, n in [("a", 400), ("b", 40), ("B", 7), ("é", 90), (None, 30), ("empty", 3)]:
        for _ in range(n):
            size = 0 if source == "empty" else int(rng.lognormvariate(5, 1))
            rows.append((len(rows), source, size, "x"))
    rows += [(5000, "a", 0, None), (None, "a", 50, None), rows[0]]
    return rows, spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, target string")


def test_mix_meets_the_targets_with_whole_documents(spark):
    rows, documents = _documents(spark)
    weights = {r.source: r.weight for r in mixing.cycling_weights(documents).collect()}
    assert weights == {"B": 5, "a": 2, "b": 1, "empty": 5, "é": 2, None: 1}
    sizes = dict.fromkeys(weights, 0)
    for _, source, size, _ in rows:
        sizes[source] += size
    plan = mixing.mixing_plan(documents, mixing.cycling_weights(documents))
    found = mixing.with_copies(documents, plan).collect()
    assert len(found) == len(rows)
    targets, taken = _shared_out(sizes, weights), dict.fromkeys(weights, 0)
    for row in found:
        assert 0 <= row.copies <= 3 and row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        taken[row.source] += row.copies * row.size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.02 * target + 30
    again = mixing.with_copies(documents.repartition(3), plan).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_ranks_select_with_the_wanted_probabilities(spark):
    # Two equally large halves of one source differ only in their ids, so both give their share.
    rows = [(i, "s", 10) for i in range(4000)] + [(9000 + i, "t", 10) for i in range(1000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    weights = spark.createDataFrame([("s", 1.0), ("t", 1.0)], "source string, weight double")
    plan = mixing.mixing_plan(documents, weights)
    copies = {r.doc_id: r.copies for r in mixing.with_copies(documents, plan).collect()}
    assert sum(copies[i] for i in range(4000)) == 2500
    first = sum(copies[i] for i in range(2000))
    assert abs(first - sum(copies[i] for i in range(2000, 4000))) < 150
    assert {copies[9000 + i] for i in range(1000)} <= {2, 3}


def test_empty_tables_and_unknown_sources(spark):
    documents = spark.createDataFrame([(1, "a", 10), (2, "z", 10)], "doc_id bigint, source string, size bigint")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    plan = mixing.mixing_plan(documents, weights)
    assert {r.doc_id: r.copies for r in mixing.with_copies(documents, plan).collect()} == {1: 1, 2: 0}
    assert mixing.with_copies(documents.limit(0), mixing.mixing_plan(documents.limit(0), weights)).count() == 0


def test_rows_without_an_id_are_not_taken_for_a_missing_closing_document(spark):
    plan = spark.createDataFrame(
        [("a", 1, 0.5, -1.0, None, None, 20, 10.0)],
        "source string, whole int, share double, last_rank double, last_id bigint, closing_id bigint, "
        "source_size bigint, target double",
    )
    documents = spark.createDataFrame([(None, "a", 10), (1, "a", 10)], "doc_id bigint, source string, size bigint")
    assert [r["copies"] for r in mixing.with_copies(documents, plan).collect()] == [1, 1]
