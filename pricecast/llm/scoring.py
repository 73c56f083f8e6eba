"""Language-model scores of whole documents.

A text is a sequence of words and one end mark.  A gated recurrent model predicts the
most frequent words, the end mark, and whether any other word comes; which other word
it is follows from its smoothed count in the training texts.  So every text has a full
probability, however rare its words.  The word counts alone give a base score to
compare with.

Counts and the recurrent model cover all training texts.  The model starts from a short
training on a sample; then each partition's copy of it reads all texts there in full, and
the mean of the copies is the model.  A bounded number of the most frequent words travels
to every task; the others, each of them rare, are looked up by a join.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.recurrent import END, RecurrentModel
from pricecast.llm.text import fold, smallest_by_hash
from pricecast.session import reliable_checkpoint
from pricecast.sources.tables import read_table

#: The end mark; no word holds white space.
END_MARK = "\n"
#: Words that the recurrent model predicts by themselves.
VOCABULARY = 3_000
#: Most frequent words whose counts travel to every task, at most.
FREQUENT_WORDS = 100_000
#: Texts that give the recurrent model its start, at most, each by a random passage.
TRAINING_ROWS = 3_000
PASSAGE = 8_000
STEPS = 1_500
#: Tokens that a copy of the model gathers before it reads them.
BLOCK = 1_000_000
_OTHER = 1


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words and the end mark of one text after another, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    found = lists.flatten()
    # White space at either end of a text leaves an empty word there.
    is_word = pc.not_equal(found, "").to_numpy(zero_copy_only=False)
    of_text = np.repeat(np.arange(len(texts)), lists.value_lengths())
    sizes = np.bincount(of_text[is_word], minlength=len(texts))
    places = np.insert(np.flatnonzero(is_word), np.cumsum(sizes), len(found))
    return pa.concat_arrays([found, pa.array([END_MARK], found.type)]).take(pa.array(places)), sizes + 1


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word, n = pc.value_counts(_tokens(batch["text"])[0]).flatten()
        yield pa.RecordBatch.from_arrays([word, n], ["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number in all texts; one end mark per text, null texts included."""
    return texts.select("text").mapInArrow(_count_batches, "word string, n bigint").groupBy("word").agg(
        F.sum("n").alias("n")
    )


def _most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """The words above the lowest count that at most ``most`` words exceed, most frequent first.

    Different counts are few, as each needs that many tokens, so they tell the
    driver where to cut before any word reaches it.
    """
    levels = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    inside = levels["n"][levels["count"].cumsum() <= most]
    above = counts.filter(F.col("n") >= int(inside.min())) if len(inside) else counts.limit(0)
    return above.toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def _places(tokens: pa.Array, known: pa.Array, other: int) -> np.ndarray:
    """Where each token stands in ``known``; ``other`` for those that don't."""
    return pc.index_in(tokens, value_set=known.cast(tokens.type)).fill_null(other).to_numpy()


def _sequences(texts: pa.Array, numbered: pa.Array) -> list[np.ndarray]:
    """The token numbers of each text."""
    tokens, sizes = _tokens(texts)
    return np.split(_places(tokens, numbered, _OTHER), np.cumsum(sizes)[:-1]) if len(texts) else []


def _blocks(batches: Iterator[pa.RecordBatch], numbered: pa.Array) -> Iterator[np.ndarray]:
    held, size = [], 0
    for batch in batches:
        for sequence in _sequences(batch["text"], numbered):
            held.append(sequence)
            size += len(sequence)
            if size >= BLOCK:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _learn_from_all(model: RecurrentModel, texts: DataFrame, numbered: pa.Array) -> None:
    """Let a copy of the model read all texts of each partition, and take the mean of the copies."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = copy.deepcopy(model)
        seen = mine.read_through(_blocks(batches, numbered))
        yield pa.RecordBatch.from_pydict({"learned": [mine.as_sum(seen).tobytes()]})

    copies = texts.select("text").mapInArrow(learn, "learned binary").rdd.map(lambda row: np.frombuffer(row.learned))
    # Enough levels that no task, nor the driver, adds up more than about eight copies.
    levels = max(2, math.ceil(math.log(max(copies.getNumPartitions(), 1), 8)))
    model.take_mean(copies.treeReduce(np.add, levels))


def _score_batches(model: RecurrentModel, frequent: pa.Array, numbers: np.ndarray, logs: np.ndarray, other_total: float):
    """Rows of partial sums per document: one for its known parts, one for each different rare word.

    A word's place in ``frequent`` is also its place in ``numbers`` and ``logs``, whose last entry
    is for all rare words.  The first row's word starts with a space, so it meets no word in the join.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            tokens, sizes = _tokens(batch["text"])
            places = _places(tokens, frequent, len(frequent))
            sequence, log, is_rare = numbers[places], logs[places], places == len(frequent)
            ends = np.cumsum(sizes)
            starts = ends - sizes
            within = np.where(sequence == _OTHER, log - other_total, 0.0)
            of_text = np.repeat(np.arange(len(sizes)), sizes)
            rare = pa.table({"text": of_text[is_rare], "word": tokens.filter(pa.array(is_rare))})
            rare = rare.group_by(["text", "word"], use_threads=False).aggregate([([], "count_all")])
            yield pa.RecordBatch.from_pydict(
                {
                    "row": batch["row"], "word": pa.array([f" {row}" for row in batch["row"].to_pylist()], tokens.type),
                    "n_here": np.zeros(len(sizes), np.int64), "doc_id": batch["doc_id"], "n_tokens": sizes.astype(np.int64),
                    "n_known": np.add.reduceat(~is_rare, starts, dtype=np.int64), "base": np.add.reduceat(log, starts),
                    "score": np.add.reduceat(within, starts) + model.score(np.split(sequence, ends[:-1])) / np.log(10),
                }
            )
            none = np.zeros(len(rare), np.int64)
            yield from pa.table(
                {
                    "row": batch["row"].take(rare["text"].combine_chunks()), "word": rare["word"], "n_here": rare["count_all"],
                    "doc_id": pa.nulls(len(rare), pa.int64()), "n_tokens": none, "n_known": none,
                    "base": none.astype(float), "score": none.astype(float),
                }
            ).to_batches(max_chunksize=100_000)

    return score


def score_texts(
    documents: DataFrame, is_training: Column, frequent_words: int = FREQUENT_WORDS,
    vocabulary: int = VOCABULARY, steps: int = STEPS,
) -> DataFrame:
    """Scores of every (``doc_id``, ``text``) row, learnt from those that ``is_training`` holds for.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``, the log10 probabilities of
    the whole text under the smoothed word counts and under the model.  A null
    or empty text is its end mark alone.  Repeated rows are scored each; with
    nothing to learn from, every word is equally unlikely.
    """
    learned = documents.filter(is_training).select("doc_id", "text")
    counts = reliable_checkpoint(word_counts(learned))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens, different = int(total[0]), int(total[1])
    top = _most_frequent(counts, frequent_words)

    # Numbers: the end mark, any other word, then the words the model predicts.
    top["log"] = np.log10(top["n"] + 0.5)
    predicted = [w for w in top["word"].head(vocabulary + 1) if w != END_MARK][:vocabulary]
    number = {w: i + 2 for i, w in enumerate(predicted)} | {END_MARK: END}
    # No word holds the space that stands for any other word.
    numbered = pa.array([END_MARK, " ", *predicted], pa.string())
    numbers = np.array([*(number.get(w, _OTHER) for w in top["word"]), _OTHER])
    logs = np.append(top["log"].to_numpy(dtype=float), 0.0)
    inside = top[top["word"].isin(list(number))]
    other_total = float(np.log10(tokens - inside["n"].sum() + 0.5 * (different - len(inside) + 1)))
    base_total = float(np.log10(tokens + 0.5 * (different + 1)))

    model = RecurrentModel(len(predicted) + 2)
    chosen = smallest_by_hash(learned.select("doc_id").filter("doc_id IS NOT NULL"), "doc_id", TRAINING_ROWS)
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1).cast("int") + 1
    sample = learned.join(F.broadcast(chosen), "doc_id").select("doc_id", F.substring("text", start, F.lit(PASSAGE)).alias("text"))
    texts = sample.orderBy("doc_id", "text").toArrow()["text"].combine_chunks()
    if len(texts):
        model.train(_sequences(texts, numbered), steps)
    if tokens:
        _learn_from_all(model, learned, numbered)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = rows.mapInArrow(
        _score_batches(model, pa.array(top["word"], pa.string()), numbers, logs, other_total),
        "row bigint, word string, n_here bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, score double",
    )
    rare = counts.join(F.broadcast(counts.sparkSession.createDataFrame(top[["word"]])), "word", "left_anti") if len(top) else counts
    seen = F.col("n").isNotNull()
    log_count = F.col("n_here") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    summed = (
        parts.join(rare, "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.sum(F.when(seen, F.col("n_here")).otherwise(0))).alias("n_known"),
            F.sum(F.col("base") + log_count).alias("base"),
            F.sum(F.col("score") + log_count).alias("score"),
        )
    )
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.lit(base_total)).alias("base_score"), "score",
    )


#: Fold of five that is held out from training, to compare the scores on.
HELD_OUT_FOLD = 1


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable is every document under a model of the others."""
    held_out = fold(F.col("doc_id"), 5) == HELD_OUT_FOLD
    scores = score_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
