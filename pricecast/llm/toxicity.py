"""Toxicity scores from class-conditional Kneser-Ney word models.

Two word models, one of toxic and one of ordinary labelled texts, are built on
Kneser-Ney continuation counts: a word counts once for every different word that
it follows, so copies and repeated lines add nothing.  Both back off to the shared
counts.  A text's score compares its log-likelihood per word under the two, turned
into a probability by a logistic fit on labelled texts the models have not seen.

Insults are rare, and the two classes also differ in harmless ways, such as the
languages and topics they happen to cover.  The discount therefore grows with
the shared counts: a class keeps mass of its own for a word only as far as the
word's odds of being in that class are above ``excess`` times those of all words,
and ``discount`` on top.  Everything else backs off to the shared distribution and
cancels out of the comparison.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.calibration import fit_logistic
from pricecast.llm.text import ascii_lower, fold, smallest_by_hash
from pricecast.sources.tables import read_table

#: Labelled texts that the models are fitted on, at most.
TRAINING_ROWS = 20_000
#: One in so many of them is kept for the logistic fit.
CALIBRATION_FOLDS = 5
_START = ""
_letters = re.compile(r"[^\W\d_]+").findall


def expressions(text: str | None) -> list[str]:
    """The lower-cased runs of letters of a text."""
    return _letters(ascii_lower(text)) if text else []


@dataclass
class ToxicityModel:
    """Log ratios (toxic to ordinary) of the words that a class prefers.

    Any other word has the ratio of the two backoff weights, ``unseen``.
    """

    unseen: float = 0.0
    words: dict[str, float] = field(default_factory=dict)
    scale: float = 1.0
    slope: float = 0.0
    intercept: float = 0.0

    def margin(self, text: str | None) -> float:
        """Log-likelihood ratio per word; a text without words counts as one unseen word."""
        found = expressions(text)
        if not found:
            return self.unseen
        ratio, unseen = self.words.get, self.unseen
        return sum([ratio(w, unseen) for w in found]) / len(found)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        margins = self.squash(np.array([self.margin(t) for t in texts], dtype=float))
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * margins + self.intercept, -35, 35)))

    def squash(self, margins: np.ndarray) -> np.ndarray:
        """Margins brought between -1 and 1, so that a few extreme texts don't rule the fit."""
        return margins / (self.scale + np.abs(margins))


def _distinct_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The different (word before, word, class) triples of each batch."""
    for frame in frames:
        seen: set[tuple[str, str, int]] = set()
        for text, toxic in zip(frame["text"], frame["toxic"]):
            found = expressions(text)
            seen.update(zip([_START, *found], found, [int(toxic)] * len(found)))
        yield pd.DataFrame(list(seen), columns=["before", "word", "toxic"])


def fit_toxicity(labelled: DataFrame, discount: float = 0.75, excess: float = 8.0) -> ToxicityModel:
    """Fit the two models on (``doc_id``, ``text``, ``toxic``) rows of bounded number.

    Spark counts the words; only those that a class prefers reach the driver.
    Rows with a null label or text are left out; with one class only, every
    text gets the share of label 1.
    """
    usable = labelled.filter("toxic IN (0, 1) AND text IS NOT NULL").select("doc_id", "text", "toxic")
    held = fold(F.concat(F.lit("calibration-"), F.col("doc_id").cast("string")), CALIBRATION_FOLDS) == 0
    pairs = usable.filter(~held).select("text", "toxic").mapInPandas(
        _distinct_pairs, "before string, word string, toxic int"
    )
    model = _fit_pairs(pairs, discount, excess)
    scored = usable.filter(held).select("toxic", _margins(model)("text").alias("margin")).toPandas()
    margins = scored["margin"].to_numpy(float)
    model.scale = float(np.median(np.abs(margins))) if margins.any() else 1.0
    model.slope, model.intercept = fit_logistic(model.squash(margins), scored["toxic"].to_numpy(float))
    return model


def _fit_pairs(pairs: DataFrame, discount: float, excess: float) -> ToxicityModel:
    # How many different words come before each word, per class.
    by_pair = pairs.groupBy("before", "word").agg(
        F.max((F.col("toxic") == 0).cast("double")).alias("n0"),
        F.max((F.col("toxic") == 1).cast("double")).alias("n1"),
    )
    words = by_pair.groupBy("word").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).persist()
    try:
        total = words.agg(F.sum("n0"), F.sum("n1")).first()
        if not total[0] or not total[1]:
            return ToxicityModel()
        shared = F.col("n0") + F.col("n1")
        usual = [excess * total[k] / (excess * total[k] + total[1 - k]) for k in (0, 1)]
        own = [F.greatest(F.col(f"n{k}") - discount - shared * usual[k], F.lit(0.0)) for k in (0, 1)]
        kept = words.select(
            "word", (shared / sum(total)).alias("shared"), own[0].alias("e0"), own[1].alias("e1")
        ).filter("e0 > 0 OR e1 > 0").toPandas()
    finally:
        words.unpersist()
    backoff = [1.0 - kept[f"e{k}"].sum() / total[k] for k in (0, 1)]
    ordinary, toxic = [kept[f"e{k}"] / total[k] + backoff[k] * kept["shared"] for k in (0, 1)]
    return ToxicityModel(
        unseen=float(np.log(backoff[1] / backoff[0])),
        words=dict(zip(kept["word"], np.log(toxic / ordinary).tolist())),
    )


def _margins(model: ToxicityModel):
    @F.pandas_udf("double")
    def margins(texts: pd.Series) -> pd.Series:
        return pd.Series([model.margin(t) for t in texts], dtype=float)

    return margins


def training_sample(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """At most ``rows`` labelled documents with their text, chosen by a hash of the id."""
    usable = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = smallest_by_hash(usable, "doc_id", rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability that the whole text is toxic.

    Null and empty texts get the score of a text with one unknown word.  Other
    columns stay; one already named ``toxicity`` is replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return documents.withColumn("toxicity", score(F.col(text)))


#: Texts scored at least this are toxic.
TOXIC_SCORE = 0.7
#: Fold of three that is held out from training, to measure the scores on.
HELD_OUT_FOLD = 1


def fit_on_labels(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The model of the labelled documents outside the held-out fold."""
    labels = read_table(spark, tables_dir, "labels")
    learnable = labels.filter(fold(F.col("doc_id"), 3) != HELD_OUT_FOLD)
    return fit_toxicity(training_sample(read_table(spark, tables_dir, "documents"), learnable))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic is every document, and which are toxic enough to leave out."""
    model = fit_on_labels(spark, tables_dir)
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_toxicity(documents, model).select(
        "doc_id",
        (fold(F.col("doc_id"), 3) == HELD_OUT_FOLD).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
