import re

import pytest

from pricecast.llm.contamination import PatternTable, with_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up documents and benchmark items.
PASSAGE = "the quick brown fox jumps over the lazy dog while twelve small birds sing"
ITEMS = [
    ("long", PASSAGE),
    ("other", "A house, which " + PASSAGE[:60] + " stands near the river"),
    ("short", "Größe ÉTÉ"),
    ("one", "zyx"),
    ("none", " ,;! "),
    ("null", None),
    (None, "nobody owns these three words"),
]
DOCUMENTS = [
    PASSAGE,
    PASSAGE.upper().replace(" ", " -- ") + "?",
    "x " * 3_000 + PASSAGE + " and then " + PASSAGE,
    PASSAGE.replace("lazy", "sleepy"),
    "grÖße ÉTÉ größe ÉTÉ zyx",
    "Größe\x00ÉTÉ zyxw ZYX",
    "and nobody owns these three words at all",
    "",
    None,
    "...",
]


def _windows(text, n=10):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return words, {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _expected(text):
    words, hit, items = _windows(text)[0], set(), set()
    for item, own in ITEMS:
        for window in _windows(own)[1]:
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    items.update([item] if item else [])
    return len(words), sorted(hit), sorted(items)


@pytest.mark.parametrize("pass_characters", [4_000_000, 60])
def test_equals_comparing_every_window(spark, pass_characters):
    benchmark = spark.createDataFrame([*ITEMS, ITEMS[0]], "item_id string, text string")
    # A repeated row, and a column that is called like one of the search's own.
    rows = [(i, text, "kept") for i, text in enumerate([*DOCUMENTS, DOCUMENTS[0]])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, items string")
    found = with_contamination(documents, benchmark, pass_characters=pass_characters).collect()
    assert len(found) == len(rows)
    for row in found:
        n_words, hit, items = _expected(row["text"])
        own = row["contamination"]
        spans = list(zip(own["starts"], own["ends"]))
        assert (own["n_words"], [w for a, b in spans for w in range(a, b)], own["items"]) == (n_words, hit, items)
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))
        assert row["items"] == "kept"


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    documents = spark.createDataFrame([(1, PASSAGE)], "doc_id bigint, text string")
    own = with_contamination(documents, none).first()["contamination"]
    assert (own["n_words"], own["starts"], own["items"]) == (len(PASSAGE.split()), [], [])
    assert with_contamination(documents.limit(0), none).count() == 0


def test_skips_over_text_without_pattern_parts():
    table = PatternTable([b" alpha beta gamma delta ", b" delta epsilon zeta eta theta "])
    assert table.skips.max() == table.width - 7
    assert (table.skips == table.skips.max()).mean() > 0.99
