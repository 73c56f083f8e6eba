"""Language identification with averaged hashed subword embeddings.

A text's features are the hashed character sequences of its words, word ends
included.  Their embeddings are averaged and a linear softmax gives the language
probabilities.  Both are trained by stochastic gradient descent in numpy.  A
temperature makes the probabilities honest on texts kept out of the training, and
texts whose best probability is unusually low for a right answer are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.text import fold
from pricecast.sources.tables import read_table

UNDETERMINED = "und"
#: Labelled texts that the model is trained on, at most.
TRAINING_ROWS = 8_000
#: Of these, rows that each language gets before the others are dealt out by size, if it has them.
LEAST_ROWS = 200
#: Random pieces that a training text is learned from, at most; each may be the whole text.
MOST_PIECES = 50
#: Gradient steps, the same number whatever the sample's size.
STEPS = 15_000
LEARNING_RATE = 2.0
NGRAMS = (1, 2, 3, 4)
BUCKETS = 1 << 16
DIMENSIONS = 16
#: Share of right answers that the rejection may cost.
REJECTED_SHARE = 0.001
_CHUNK = 1 << 18


def _letters() -> np.ndarray:
    """For every code point, the code point of its lower-case letter, or 0 for no letter."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


class Subwords:
    """Hashes the character sequences of texts into feature buckets."""

    def __init__(self) -> None:
        self.letters = _letters()

    def codes(self, text: str) -> np.ndarray:
        """Lower-cased letters with one 0 for every run of other characters, 0 at both ends."""
        raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        found = np.concatenate([[0], self.letters[raw], [0]]).astype(np.uint32)
        keep = np.ones(len(found), bool)
        keep[1:] = (found[1:] != 0) | (found[:-1] != 0)
        return found[keep]

    def buckets(self, codes: np.ndarray) -> np.ndarray:
        """The features of one text: sequences that don't run across a word end."""
        found = []
        value = np.zeros(len(codes), np.uint32)
        inside = np.ones(len(codes), bool)
        for n in range(1, max(NGRAMS) + 1):
            width = len(codes) - n + 1
            if width <= 0:
                break
            value = (value[:width] * np.uint32(0x01000193)) ^ codes[n - 1 :]
            if n > 2:
                inside = inside[:width] & (codes[n - 2 : len(codes) - 1] != 0)
            else:
                inside = inside[:width]
            mixed = (value ^ np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
            ok = inside if n > 1 else codes != 0
            found.append((mixed[ok] >> np.uint32(16)).astype(np.int32))
        return np.concatenate(found) if found else np.zeros(0, np.int32)


@dataclass
class LanguageModel:
    """Per-bucket language scores (embedding times output weights), bias and calibration."""

    languages: list[str]
    bucket_scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def predict(
        self, texts: Iterable[str | None], subwords: Subwords
    ) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its probability and whether it is certain enough, for each text.

        A null text and one without letters are undetermined, with probability
        0, and rejected.  Long texts are averaged piece by piece, as a whole.
        """
        names, best, accepted = [], [], []
        for text in texts:
            total, n = np.zeros(len(self.languages)), 0
            codes = subwords.codes(text) if text and self.languages else np.zeros(0, np.uint32)
            for at in range(0, len(codes), _CHUNK):
                features = subwords.buckets(codes[max(at - max(NGRAMS) + 1, 0) : at + _CHUNK])
                total += self.bucket_scores[features].sum(axis=0, dtype=np.float64)
                n += len(features)
            if not n:
                names.append(UNDETERMINED)
                best.append(0.0)
                accepted.append(False)
                continue
            p = _softmax((total / n + self.bias)[None, :] / self.temperature)[0]
            names.append(self.languages[int(p.argmax())])
            best.append(float(p.max()))
            accepted.append(bool(p.max() >= self.least))
        return names, np.array(best), np.array(accepted, bool)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def text_pieces(text: str, n: int, subwords: Subwords, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features of ``n`` random pieces of a text and how often each occurs.

    A piece has from a few letters to the whole text, so that short texts are learned
    as well.  Pieces without letters are left out.
    """
    codes, pieces = subwords.codes(text), []
    for _ in range(n if len(codes) > 2 else 0):
        size = int(len(codes) ** rng.uniform(0.4, 1.0)) + 3
        at = int(rng.integers(0, max(len(codes) - size, 0) + 1))
        counts = np.zeros(BUCKETS, np.int64)
        # A long piece is counted part by part, which keeps memory within bounds.
        for first in range(at, min(at + size, len(codes)), _CHUNK):
            part = codes[max(first - max(NGRAMS) + 1, at) : min(first + _CHUNK, at + size)]
            counts += np.bincount(subwords.buckets(part), minlength=BUCKETS)
        features = np.flatnonzero(counts)
        if len(features):
            pieces.append((features.astype(np.uint16), counts[features].astype(np.uint32)))
    return pieces


def pieces_each(texts: int) -> int:
    """Pieces of every text, so that all of them together are about one for each gradient step."""
    return min(MOST_PIECES, -(-STEPS // max(texts, 1)) + 1)


def fit_language(texts: Sequence[str], languages: Sequence[str], seed: int = 1) -> LanguageModel:
    """Train on labelled texts; see :func:`fit_pieces`."""
    subwords, rng = Subwords(), np.random.default_rng(seed)
    return fit_pieces([text_pieces(t, pieces_each(len(texts)), subwords, rng) for t in texts], languages, seed)


def fit_pieces(
    texts: Sequence[list[tuple[np.ndarray, np.ndarray]]], languages: Sequence[str], seed: int = 1
) -> LanguageModel:
    """Train on the pieces of labelled texts; one text in five is kept for the calibration.

    Texts without letters teach nothing; without any labelled text, every later text
    is undetermined.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages], dtype=int)
    usable = np.array([i for i, pieces in enumerate(texts) if pieces], dtype=int)
    if not len(usable):
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))

    embedding = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = np.zeros((DIMENSIONS, len(names)), np.float32)
    bias = np.zeros(len(names), np.float32)

    held, learned = usable[::5], np.setdiff1d(usable, usable[::5])
    learned = learned if len(learned) else held
    for step, i in enumerate(rng.choice(learned, STEPS)):
        rate = np.float32(LEARNING_RATE * (1 - step / STEPS))
        features, counts = texts[i][rng.integers(len(texts[i]))]
        share = (counts / counts.sum()).astype(np.float32)
        hidden = share @ embedding[features]
        error = _softmax((hidden @ output + bias)[None, :])[0]
        error[target[i]] -= 1
        embedding[features] -= rate * share[:, None] * (output @ error)[None, :]
        output -= rate * np.outer(hidden, error)
        bias -= rate * np.float32(0.1) * error

    model = LanguageModel(names, embedding @ output, bias)
    scores = []
    for i in held:
        features, counts = texts[i][0]
        scores.append(counts @ model.bucket_scores[features] / counts.sum() + bias)
    scores, right = np.array(scores, dtype=float), target[held]
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean() for t in grid]
    model.temperature = float(grid[int(np.argmin(loss))])
    p = _softmax(scores / model.temperature)
    correct = p.max(axis=1)[p.argmax(axis=1) == right]
    model.least = float(np.quantile(correct, REJECTED_SHARE)) if len(correct) else 0.0
    return model


def _chosen_rows(labelled: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` of (``doc_id``, ``lang``), by size of the language but with some of each.

    Within a language, those with the smallest hash of the id are taken.
    """
    sizes = labelled.groupBy("lang").count().toPandas().set_index("lang")["count"]
    least = sizes.clip(upper=min(LEAST_ROWS, rows // max(2 * len(sizes), 1)))
    others = sizes - least
    wanted = least + (others * min(1.0, (rows - least.sum()) / max(others.sum(), 1))).astype(int)
    wanted = wanted[wanted > 0]
    # The hash first cuts each language down to about what is wanted of it.
    below = (np.minimum(1.0, 1.1 * (wanted + 100) / sizes[wanted.index]) * (1 << 40)).astype("int64")
    limits = labelled.sparkSession.createDataFrame(list(zip(below.index, below.tolist())), "lang string, _below bigint")
    hashed = labelled.withColumn("_hash", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)))
    near = hashed.join(F.broadcast(limits), "lang").filter("_hash < _below").select("doc_id", "lang", "_hash").toPandas()
    near = near.sort_values(["_hash", "doc_id", "lang"])
    taken = near[near.groupby("lang").cumcount() < near["lang"].map(wanted)]
    return labelled.sparkSession.createDataFrame(
        list(zip(taken["doc_id"].tolist(), taken["lang"].tolist())), labelled.schema
    )


def fit_on_documents(documents: DataFrame, rows: int = TRAINING_ROWS, seed: int = 1) -> LanguageModel:
    """Train on at most ``rows`` rows of (``doc_id``, ``text``, ``lang``) with a language.

    The rows are chosen by language and a hash of the id.  Their whole texts are cut
    into random pieces and counted by tasks; only these counts reach the driver.
    """
    usable = documents.filter("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    chosen = _chosen_rows(usable.select("doc_id", "lang"), rows)
    n = pieces_each(chosen.count())

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = Subwords()
        for frame in frames:
            found = []
            for doc_id, lang, text in zip(frame["doc_id"], frame["lang"], frame["text"]):
                rng = np.random.default_rng([seed, abs(int(doc_id))])
                pieces = text_pieces(text, n, subwords, rng)
                found.append((doc_id, lang, [f.tobytes() for f, _ in pieces], [c.tobytes() for _, c in pieces]))
            yield pd.DataFrame(found, columns=["doc_id", "lang", "features", "counts"])

    labelled = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
    counted = labelled.mapInPandas(count, "doc_id bigint, lang string, features array<binary>, counts array<binary>").toPandas()
    counted = counted.sort_values(["doc_id", "lang"], kind="stable")
    texts = [
        [(np.frombuffer(f, np.uint16), np.frombuffer(c, np.uint32)) for f, c in zip(features, counts)]
        for features, counts in zip(counted["features"], counted["counts"])
    ]
    return fit_pieces(texts, counted["lang"].tolist(), seed)


def with_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``language``: a struct of ``name``, ``score`` (its probability) and ``accepted``.

    Other columns stay; one already named ``language`` is replaced.
    """

    @F.pandas_udf("name string, score double, accepted boolean")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        subwords = Subwords()
        for texts in batches:
            name, score, accepted = model.predict(texts, subwords)
            yield pd.DataFrame({"name": name, "score": score, "accepted": accepted})

    return documents.withColumn("language", language(F.col(text)))


#: Fold of five that is held out from training, to measure the predictions on.
HELD_OUT_FOLD = 0


def fit_on_learnable(spark: SparkSession, tables_dir: str) -> LanguageModel:
    """The model of the documents outside the held-out fold."""
    documents = read_table(spark, tables_dir, "documents")
    return fit_on_documents(documents.filter(fold(F.col("doc_id"), 5) != HELD_OUT_FOLD))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, how certain it is, and whether that is enough."""
    model = fit_on_learnable(spark, tables_dir)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_language(documents, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == HELD_OUT_FOLD).alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )
