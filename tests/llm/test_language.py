import random

from pricecast.llm import language


def test_held_out_languages_are_predicted(spark, sf001):
    found = language.identify_languages(spark, sf001)
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = found.join(documents, "doc_id").collect()
    assert len(rows) == documents.count()
    held = [r for r in rows if r.held_out]
    assert sum(r.lang_pred == r.lang for r in held) / len(held) > 0.98
    assert sum(r.accepted for r in rows) / len(rows) > 0.98


def test_odd_texts(spark):
    rng = random.Random(1)
    alphabets = {"aa": "abcdeé ", "bb": "xyzwvß "}
    texts = {k: ["".join(rng.choice(v) for _ in range(rng.choice([8, 80, 400]))) for _ in range(60)] for k, v in alphabets.items()}
    model = language.fit_language(texts["aa"] + texts["bb"], ["aa"] * 60 + ["bb"] * 60)
    odd = [None, "", "123 …", "ABCDE", "xyz" * 100_000, "abc abc"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd)], "doc_id int, text string, language string")
    rows = [r.language for r in language.with_language(table, model).orderBy("doc_id").collect()]
    assert [r.name for r in rows] == ["und"] * 3 + ["aa", "bb", "aa"]
    assert [r.accepted for r in rows[:3]] == [False] * 3 and all(0 <= r.score <= 1 for r in rows)
    nothing = language.fit_language([], [])
    assert nothing.predict(["abc"], language.Subwords())[0] == ["und"]
    assert language.with_language(table.limit(0), model).count() == 0


def test_rare_languages_are_in_the_training_rows(spark):
    labelled = spark.range(60_000).selectExpr("id AS doc_id", "CASE WHEN id % 1000 = 0 THEN 'rare' WHEN id % 3 = 0 THEN 'b' ELSE 'a' END AS lang")
    found = dict(map(tuple, language._chosen_rows(labelled, 3_000).groupBy("lang").count().collect()))
    assert found["rare"] == 60 and sum(found.values()) in range(2_990, 3_001) and found["a"] > 1.7 * found["b"]
    assert language._chosen_rows(labelled.limit(0), 10).count() == 0


def test_all_of_a_long_text_is_learned(spark):
    """The telling letters come last, after a long beginning that both languages share."""
    same = "0 1 2 lorem ipsum " * 1_000
    rows = [(i, same + ("qu xo " if i % 2 else "fi ge ") * 3_000, "ab"[i % 2]) for i in range(40)]
    model = language.fit_on_documents(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.predict(["qu xo qu", "fi ge fi"], language.Subwords())[0] == ["b", "a"]


def test_counts_of_a_piece_equal_plain_counting():
    from collections import Counter

    import numpy as np

    subwords, text = language.Subwords(), "Ab, ba! ÄB ab"
    whole = language.text_pieces(text, 40, subwords, np.random.default_rng(0))
    features, counts = max(whole, key=lambda piece: piece[1].sum())
    words = ["ab", "ba", "äb", "ab"]
    expected = Counter(f" {w} "[i : i + n] for w in words for n in (1, 2, 3, 4) for i in range(len(w) + 3 - n))
    del expected[" "]
    assert counts.sum() == sum(expected.values()) and len(features) == len(expected)
