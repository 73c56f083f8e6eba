import hashlib

import numpy as np

from pricecast.llm import fingerprints as fp


def test_collision_rate_equals_generalised_jaccard():
    sampler = fp.WeightedSampler(components=20_000)
    rng = np.random.default_rng(4)
    terms = np.unique(rng.integers(0, 2**63, 40, dtype=np.uint64))
    for high in (2, 12):
        a, b = rng.integers(0, high, (2, len(terms)))
        expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
        found = fp.likeness(sampler.sample(terms[a > 0], a[a > 0]), sampler.sample(terms[b > 0], b[b > 0]))
        assert abs(found - expected) < 0.015


def test_long_texts_give_the_same_in_blocks(monkeypatch):
    text = " ".join(f"w{i % 700} x{i % 13}" for i in range(3000))
    whole = fp.WeightedSampler().fingerprint(text)
    monkeypatch.setattr(fp, "_BLOCK", 100)
    assert (fp.WeightedSampler().fingerprint(text) == whole).all()


def test_probe_follows_the_circular_order(spark):
    texts = {i * 3: f"text number {i} " * (i % 7) + "é🙂" * (i % 4) for i in range(50)} | {7: None, 8: ""}
    rows = [(i, t, "x") for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, cut string")
    order = sorted(texts, reverse=True)
    for ranges in (None, 1, 5):
        found = {r.doc_id: r for r in fp.probe_edits(documents, ranges).collect()}
        assert sorted(found, reverse=True) == order
        for doc_id, after in zip(order, order[1:] + order[:1]):
            text, following = texts[doc_id] or "", texts[after] or ""
            changed = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
            row, sampler = found[doc_id], fp.WeightedSampler()
            assert row.n_chars == len(text)
            assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
            assert row.fingerprint == fp.as_text(sampler.fingerprint(text))
            assert row.edited_fingerprint == fp.as_text(sampler.fingerprint(changed))
            assert row.near_next == fp.likeness(sampler.fingerprint(text), sampler.fingerprint(following))


def test_repeated_null_and_missing_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "x"), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = fp.probe_edits(documents).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "None", "None"]
    assert max(r.near_next for r in found if r.doc_id == 1) == 1.0
    assert fp.probe_edits(documents.limit(0)).count() == 0
    assert fp.probe_edits(documents.limit(1)).first().near_next == 1.0
    same = fp.with_fingerprint(documents).collect()
    assert same[0].fingerprint == same[1].fingerprint != same[2].fingerprint


def test_draws_shared_along_a_chain_of_edits_change_nothing():
    """Few different words, so that edits often take away or repeat what was drawn before."""
    rng = np.random.default_rng(2)
    words = np.array(["ab", "c", "def", "gh"])
    texts = [" ".join(words[rng.integers(0, len(words), n)]) for n in rng.integers(0, 60, 300)]
    sampler = fp.WeightedSampler()
    head = np.zeros(0, np.uint64), sampler.nothing()
    for text, following in zip(texts, texts[1:]):
        changed = fp.edited(text, following)
        own, of_changed, head = sampler.sample_edit(*map(fp.shingle_weights, (text, changed, following)), head)
        assert (own == sampler.fingerprint(text)).all()
        assert (of_changed == sampler.fingerprint(changed)).all()
