import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricecast.llm import scoring
from pricecast.llm.recurrent import RecurrentModel
from pricecast.llm.text import words


def test_gradients_equal_differences():
    model, rng = RecurrentModel(20, 6), np.random.default_rng(0)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    tokens, start = rng.integers(0, 20, (3, 7)), rng.normal(size=(3, 6))

    def loss():
        state, before = start, []
        for column in tokens.T:
            before.append(state)
            state = np.where((column == 0)[:, None], 0, model._step(column, state)[0])
        return -model._log_probability(np.concatenate(before), tokens.T.reshape(-1))[0].mean()

    gradients, _ = model._backpropagate(tokens, start)
    for name, values in model.weights.items():
        at = (tokens[0, 2], 3) if name == "input" else (0,) * values.ndim
        values[at] += 1e-5
        above = loss()
        values[at] -= 2e-5
        assert gradients[name][at] == pytest.approx((above - loss()) / 2e-5, abs=1e-6)


def test_next_token_probabilities_sum_to_one_and_state_is_carried():
    model = RecurrentModel(7, 5)
    start = np.array([3, 6, 2] * 20)
    whole = np.exp(model.score([np.append(start, t) for t in range(7)]))
    assert whole.sum() == pytest.approx(np.exp(model.score([start])[0]), rel=1e-4)
    documents = [start, start[:1], np.zeros(0, int), start[:33]]
    assert model.score(documents, window=4) == pytest.approx([model.score([d])[0] for d in documents], rel=1e-5)


def test_scores_do_not_depend_on_groups_and_large_weights_do_not_overflow():
    model, rng = RecurrentModel(30, 5), np.random.default_rng(0)
    documents = [rng.integers(0, 30, n) for n in (9, 0, 40, 1, 17)]
    assert model.score(documents, together=2) == pytest.approx(model.score(documents), rel=1e-5)
    for name in ("class", "word"):
        model.weights[name] *= np.float32(3_000)
    following = np.exp([model.score([np.array([3, t])])[0] - model.score([np.array([3])])[0] for t in range(30)])
    assert following.sum() == pytest.approx(1, rel=1e-2)


def test_scores_of_all_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-5, None), (-10, ""), (-6, "the THE the qqqq " * 40), (-7, "x")], "doc_id bigint, text string")
    documents = documents.union(odd).union(odd.filter("doc_id = -7")).withColumn("score", F.lit("x"))
    texts = {r.doc_id: r.text for r in documents.collect()}
    counts = Counter()
    for i, text in texts.items():
        if i % 5:
            counts.update([*words(text), "\n"])
    counts.update(["x", "\n"])
    total = sum(counts.values())
    for frequent in (scoring.FREQUENT_WORDS, 1_200):
        found = scoring.score_texts(documents, F.col("doc_id") % 5 != 0, frequent_words=frequent, steps=600).collect()
        assert len(found) == len(texts) + 1
        held = model = 0.0
        for row in found:
            tokens = [*words(texts[row.doc_id]), "\n"]
            base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
            assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
            assert row.base_score == pytest.approx(base, rel=1e-9)
            if row.doc_id % 5 == 0:
                held, model = held + row.base_score, model + row.score
        assert model > held
    nothing = scoring.score_texts(documents.limit(1), F.lit(False)).first()
    assert nothing.n_known == 0 and nothing.score < 0
    assert scoring.score_texts(documents.limit(0), F.lit(True)).count() == 0


def test_mean_of_copies_keeps_what_only_one_of_them_met():
    start, texts = RecurrentModel(30, 5), [np.array([3, 4, 3, 4, 0] * 40), np.array([29, 28, 0] * 9)]
    copies = [RecurrentModel(30, 5) for _ in texts]
    total = sum(m.as_sum(m.read_through([t])) for m, t in zip(copies, texts))
    mean = RecurrentModel(30, 5)
    mean.take_mean(total)
    for token, taught in ((3, copies[0]), (29, copies[1]), (17, start)):
        assert mean.weights["input"][token] == pytest.approx(taught.weights["input"][token], abs=1e-6)
    expected = (200 * copies[0].weights["state"] + 27 * copies[1].weights["state"]) / 227
    assert mean.weights["state"] == pytest.approx(expected, abs=1e-6)


def test_word_order_is_learnt_from_texts_outside_the_first_sample(spark):
    rows = [(i, "one two three four five six seven eight " * 500) for i in range(120)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    for row in scoring.score_texts(documents, F.lit(True), steps=0).collect():
        assert row.score > 0.5 * row.base_score


def test_only_tokens_that_are_read_move_their_input_weights():
    first, second = np.array([3, 4, 0] * 60), np.array([5, 6, 0] * 60)
    short, long = RecurrentModel(30, 5), RecurrentModel(30, 5)
    short.read_through([first])
    long.read_through([first, second])
    assert (short.weights["input"][[3, 4, 17]] == long.weights["input"][[3, 4, 17]]).all()
    assert (short.weights["input"][5] != long.weights["input"][5]).any()


def test_frequent_tokens_are_weighed_against_few_others():
    model = RecurrentModel(3_002)
    sizes = np.diff(model.starts)
    assert sizes.sum() == 3_002 and sizes[0] == 1 and model.classes < 40
    assert (np.diff(sizes[:-1]) >= 0).all()


def test_tokens_are_the_words_of_every_text_and_its_end_mark():
    # Made up for the test: white space of all kinds, and characters that only look like it.
    texts = ["  The\t\nEND\x0b\x0c\rx ", "", None, " ", "a\x1cb c d İ ÄA", "z"]
    tokens, sizes = scoring._tokens(pa.array(texts))
    expected = [[*words(t), "\n"] for t in texts]
    assert tokens.to_pylist() == sum(expected, []) and sizes.tolist() == [len(e) for e in expected]
    tokens, sizes = scoring._tokens(pa.array([], pa.string()))
    assert len(sizes) == 0 and tokens.to_pylist() == []
