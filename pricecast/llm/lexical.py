"""Ranked lexical search with exact scores, through ball trees over sparse documents.

A document is a sparse vector of saturated term frequencies, a query one of term
weights; the score is their inner product in whole numbers.  Each task puts its
documents into ball trees.  No document of a ball scores above the query's product with
the centre plus the query's length times the radius, so a search opens the most
promising ball first and stops once none can still reach the best scores found.
Rounding only ever raises these bounds, and leaves are scored in integers, so the
result is exact.

Vectors hold the terms of the queries only; other terms can't change a score.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecast.llm.terms import terms
from pricecast.session import reliable_checkpoint
from pricecast.sources.tables import read_table

NEAREST = 10
#: Documents of a ball that isn't split further.
LEAF_ROWS = 64
#: Numbers that the centres of one tree hold, at most; with many terms, trees take fewer documents.
TREE_NUMBERS = 4_000_000
#: Characters of query text that are searched for in one pass; more take more passes.
PASS_CHARACTERS = 1_000_000
#: One document in so many is searched first, to know a score that the best ones reach.
FIRST_SHARE = 16
_FOUND = "item_id bigint, doc_id bigint, score bigint"


@dataclass
class SparseRows:
    """Vectors one after another: the columns and values of row i begin at ``starts[i]``."""

    ids: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = np.diff(np.append(self.starts, len(self.columns)))[rows]
        starts = np.cumsum(lengths) - lengths
        cells = np.arange(lengths.sum()) + np.repeat(self.starts[rows] - starts, lengths)
        return SparseRows(self.ids[rows], starts, self.columns[cells], self.values[cells])

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """The inner product of every row with a vector, in the vector's type."""
        return np.add.reduceat(vector[self.columns] * self.values, self.starts)


class BallTree:
    """Balls of documents; lengths are taken after scaling each column by ``scale``."""

    def __init__(self, rows: SparseRows, scale: np.ndarray) -> None:
        self.scale = scale
        self.centres: list[np.ndarray] = []
        self.present: list[np.ndarray] = []
        self.radii: list[float] = []
        self.parts: list[SparseRows | tuple[int, int]] = []
        self._grow(rows, np.add.reduceat((scale[rows.columns] * rows.values) ** 2, rows.starts))

    def _distances(self, rows: SparseRows, squares: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Distances from a scaled point, rounded up."""
        own = float(point @ point)
        apart = squares - 2 * rows.dot(point * self.scale) + own
        return np.sqrt(np.maximum(apart, 0) + 1e-9 * (squares + own))

    def _grow(self, rows: SparseRows, squares: np.ndarray) -> int:
        node, width = len(self.parts), len(self.scale)
        centre = np.bincount(rows.columns, rows.values, width) * self.scale / len(rows.ids)
        far = self._distances(rows, squares, centre)
        self.centres.append(centre)
        self.present.append(centre > 0)
        self.radii.append(float(far.max()))
        self.parts.append(rows)
        if len(rows.ids) > LEAF_ROWS:
            # Part the documents between two that lie far from each other, half to each.
            one = self._distances(rows, squares, self._point(rows, int(far.argmax())))
            other = self._distances(rows, squares, self._point(rows, int(one.argmax())))
            order = np.argsort(one - other, kind="stable")
            halves = np.array_split(order, 2)
            self.parts[node] = tuple(self._grow(rows.take(half), squares[half]) for half in halves)
        return node

    def _point(self, rows: SparseRows, row: int) -> np.ndarray:
        one = rows.take(np.array([row]))
        return np.bincount(one.columns, one.values, len(self.scale)) * self.scale

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query (in scaled columns) and ball, a score that no document there exceeds."""
        lengths = np.sqrt(queries**2 @ np.array(self.present, dtype=float).T)
        return (queries @ np.array(self.centres).T + lengths * np.array(self.radii)) * (1 + 1e-9) + 1e-6

    def search(self, weights: np.ndarray, bounds: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """(Score, negative id) of the ``k`` best documents that score ``least`` or more."""
        queue, best = [(-bounds[0], 0)], []
        while queue and -queue[0][0] >= least:
            part = self.parts[heapq.heappop(queue)[1]]
            if isinstance(part, tuple):
                for child in part:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            scores = part.dot(weights)
            for row in np.flatnonzero(scores >= least).tolist():
                found = (int(scores[row]), -int(part.ids[row]))
                if len(best) < k:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)
            if len(best) == k:
                least = max(least, best[0][0])
        return best


@dataclass
class Queries:
    """Terms of all queries, numbered, and how often each query has each of them."""

    numbers: dict[bytes, int]
    items: list[int | None]
    counts: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]]) -> Queries:
        found: dict[int | None, Counter[bytes]] = {}
        for item, text in rows:
            found.setdefault(item, Counter()).update(terms(text))
        numbers = {term: i for i, term in enumerate(sorted(set().union(*found.values())))}
        counts = np.zeros((len(found), len(numbers)), np.int64)
        for row, own in zip(counts, found.values()):
            row[[numbers[t] for t in own]] = list(own.values())
        return cls(numbers, list(found), counts)


def _with_vector(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and the text's number of terms, its query terms' numbers and their counts."""

    @F.pandas_udf("n bigint, columns binary, counts binary")
    def vector(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            found = terms(text)
            held = [(numbers[t], n) for t, n in Counter(found).items() if t in numbers]
            columns, counts = np.array(sorted(held), np.uint32).reshape(-1, 2).T
            out.append((len(found), columns.tobytes(), counts.tobytes()))
        return pd.DataFrame(out, columns=["n", "columns", "counts"])

    return documents.select("doc_id", vector("text").alias("vector")).select("doc_id", "vector.*")


def _document_frequencies(vectors: DataFrame, width: int) -> np.ndarray:
    """In how many documents each query term occurs."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width, np.int64)
        for frame in frames:
            total += np.bincount(np.frombuffer(b"".join(frame["columns"]), np.uint32), minlength=width)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"column": held, "n": total[held]})

    found = vectors.select("columns").mapInPandas(count, "column bigint, n bigint").groupBy("column").agg(F.sum("n").alias("n"))
    frequencies = np.zeros(width, np.int64)
    for column, n in found.collect():
        frequencies[column] = n
    return frequencies


def _search_trees(
    queries: Queries, frequencies: np.ndarray, documents: int, length: int, k: int, least: dict[int | None, int]
):
    """Rank the documents of a partition for every query, tree by tree."""
    weights = np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequencies.tolist()], np.int64
    )
    weighted = queries.counts * weights
    # A column stretched for documents is shrunk for queries, so products stay as they are.
    # Stretching by weight and by spread made the tightest bounds on prose.
    share = (frequencies + 0.5) / (documents + 1)
    scale = np.sqrt(np.maximum(weights, 1) * np.sqrt(share * (1 - share)))
    scaled = weighted / scale
    tree_rows = LEAF_ROWS * max(4, TREE_NUMBERS // (2 * max(1, len(weights))))

    def rows_of(frame: pd.DataFrame) -> SparseRows:
        lengths = frame["columns"].str.len().to_numpy() // 4
        columns = np.frombuffer(b"".join(frame["columns"]), np.uint32).astype(np.int64)
        counts = np.frombuffer(b"".join(frame["counts"]), np.uint32).astype(np.int64)
        norm = 25 + 75 * frame["n"].to_numpy() * documents // length
        values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(norm, lengths))
        return SparseRows(frame["doc_id"].to_numpy(), np.cumsum(lengths) - lengths, columns, values)

    def rank(frame: pd.DataFrame) -> pd.DataFrame:
        tree = BallTree(rows_of(frame), scale)
        found = []
        for item, own, bounds in zip(queries.items, weighted, tree.bounds(scaled)):
            best = tree.search(own, bounds, k, least.get(item, 1))
            found += [(item, -negative, score) for score, negative in best]
        return pd.DataFrame(found, columns=["item_id", "doc_id", "score"]).astype({"item_id": "Int64"})

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for at in range(0, len(frame), tree_rows):
                held.append(frame.iloc[at : at + tree_rows])
                size += len(held[-1])
                if size >= tree_rows:
                    yield rank(pd.concat(held, ignore_index=True))
                    held, size = [], 0
        if held:
            yield rank(pd.concat(held, ignore_index=True))

    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search(documents: DataFrame, queries: Queries, k: int) -> DataFrame:
    vectors = reliable_checkpoint(_with_vector(documents, queries.numbers))
    n_documents, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequencies = _document_frequencies(vectors, len(queries.numbers))
    held = vectors.filter("doc_id IS NOT NULL AND length(columns) > 0")

    def ranked(rows: DataFrame, least: dict[int | None, int]) -> DataFrame:
        search = _search_trees(queries, frequencies, n_documents, max(length, 1), k, least)
        return _best(rows.mapInPandas(search, _FOUND), k)

    # The k-th best score among some documents is one that the k best of all reach.
    some = ranked(held.filter(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0), {})
    least = {item: score for item, score in some.filter(F.col("rank") == k).select("item_id", "score").collect()}
    return ranked(held, least)


def ranked_search(
    documents: DataFrame, items: DataFrame, k: int = NEAREST, pass_characters: int = PASS_CHARACTERS
) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``k`` best documents.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Only scores above 0 count; equal ones go by ascending ``doc_id``.  A null or empty
    text has no terms.  Documents without an id count for the term statistics but are
    not ranked, and repeated ones are ranked each.  Repeated items count once; the terms
    of different texts under one id are taken together.  Many items are searched for in
    several passes over the documents.
    """
    texts = items.select("item_id", "text").filter("text IS NOT NULL").distinct()
    size = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes, found = max(1, -(-size // pass_characters)), None
    for part in range(passes):
        rows = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).collect()
        queries = Queries.of([(r.item_id, r.text) for r in rows])
        if queries.numbers:
            best = _search(documents.select("doc_id", "text"), queries, k)
            found = best if found is None else found.union(best)
    if found is None:
        return texts.limit(0).selectExpr("item_id", "1 AS rank", "item_id AS doc_id", "item_id AS score")
    return found.select("item_id", "rank", "doc_id", "score")


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
