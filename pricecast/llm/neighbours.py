"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

Each tree splits a bounded sample of the vectors at the median of a random projection,
again and again; then every vector is sent to its leaf in every tree.  A query searches
all trees through one priority queue: the branch with the least distance across the
splits that part it from the query comes next, whichever tree it is in.  The vectors in the leaves found are
ranked exactly, by their inner product in double precision.

Equal vectors are searched once and stand for their smallest ids, which are the only
ones of them that a list of nearest neighbours can hold.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecast.llm.text import smallest_by_hash
from pricecast.session import reliable_checkpoint
from pricecast.sources.tables import read_table

NEAREST = 20
TREES = 8
#: Share of all leaves that a query looks at.  Directions without structure, in which most
#: vectors are about equally far, need this much for a recall above 0.9; real embeddings need less.
SEARCHED_SHARE = 0.12
#: Vectors that the splits are fitted on, at most.
SAMPLE_ROWS = 50_000
#: A node with fewer sampled vectors is a leaf.
LEAF_ROWS = 512
#: Leaves that a query looks at, at least.
SEARCHED_LEAVES = 32
#: Vectors of one leaf that are ranked together.
PART_ROWS = 20_000


@dataclass
class Forest:
    """Splits of all trees in one array; child -1 - k stands for leaf k."""

    roots: list[int]
    directions: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    @property
    def leaf_count(self) -> int:
        return len(self.offsets) + len(self.roots)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while (inner := np.flatnonzero(node >= 0)).size:
                at = node[inner]
                side = np.einsum("ij,ij->i", vectors[inner], self.directions[at]) > self.offsets[at]
                node[inner] = self.children[at, side.astype(int)]
            out[:, tree] = -1 - node
        return out

    def search(self, query: np.ndarray, count: int) -> list[int]:
        """The ``count`` leaves that are best to look at, over all trees."""
        margins = self.directions @ query - self.offsets if len(self.offsets) else self.offsets
        queue = [(0.0, root) for root in self.roots]
        heapq.heapify(queue)
        found: list[int] = []
        while queue and len(found) < count:
            far, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(margins[node])
                near, other = (1, 0) if margin > 0 else (0, 1)
                heapq.heappush(queue, (far + margin * margin, int(self.children[node, other])))
                node = int(self.children[node, near])
            found.append(-1 - node)
        return found


def fit_forest(sample: np.ndarray, trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 1) -> Forest:
    """Split the sampled vectors along differences of two random members, at the median."""
    rng = np.random.default_rng(seed)
    directions, offsets, children, leaves = [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf_rows:
            for _ in range(5):
                a, b = sample[rng.choice(rows, 2, replace=False)]
                length = np.linalg.norm(a - b)
                if length == 0:
                    continue
                direction = (a - b) / length
                projected = sample[rows] @ direction
                middle = float(np.median(projected))
                right = projected > middle
                if right.any():
                    node = len(offsets)
                    directions.append(direction)
                    offsets.append(middle)
                    children.append((0, 0))
                    children[node] = (grow(rows[~right]), grow(rows[right]))
                    return node
        leaves += 1
        return -leaves

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(
        roots, np.array(directions).reshape(-1, width), np.array(offsets), np.array(children, int).reshape(-1, 2)
    )


def usable_vectors(table: DataFrame) -> DataFrame:
    """(``vec_id``, ``embedding``) rows whose vector is whole, finite and not zero, as doubles.

    Where lengths differ, only vectors of the most common length are usable.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = table.filter("vec_id IS NOT NULL").select("vec_id", vector.alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = rows.filter(finite & F.exists("embedding", lambda x: x != 0))
    length = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    return rows.filter(F.size("embedding") == F.lit(length))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _rank_part(k: int):
    def rank(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` best members of a leaf for each of its queries; ties go to the smaller ids."""
        found = []
        if len(queries) and len(members):
            members = members.sort_values("first_id")
            vectors, ids = _matrix(members["embedding"]), members["ids"].to_numpy()
            for at in range(0, len(queries), 256):
                part = queries.iloc[at : at + 256]
                # One fixed order of additions, so a pair scores the same in every tree.
                scores = np.einsum("ij,kj->ik", _matrix(part["embedding"]), vectors)
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                for key, row, chosen in zip(part["vector_key"], scores, best):
                    own = [ids[i] for i in chosen]
                    found.append((key, np.concatenate(own), np.repeat(row[chosen], [len(x) for x in own])))
        return pd.DataFrame(found, columns=["vector_key", "ids", "scores"])

    return rank


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    k: int = NEAREST,
    searched_share: float = SEARCHED_SHARE,
    trees: int = TREES,
    leaf_rows: int = LEAF_ROWS,
    sample_rows: int = SAMPLE_ROWS,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest found.

    ``is_query`` is a condition on ``vec_id``.  Candidates are all usable rows
    (see :func:`usable_vectors`) but those with the query's own id; repeated
    rows count once.  Nearest is the largest inner product, ties go to the
    smaller id.
    """
    key = F.concat_ws("-", F.xxhash64("embedding"), F.hash("embedding"))
    usable = reliable_checkpoint(usable_vectors(table).distinct().withColumn("vector_key", key))
    sample = smallest_by_hash(usable.select("vec_id", "embedding"), "vec_id", sample_rows).toPandas()
    if sample.empty:
        return usable.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score")
    forest = fit_forest(_matrix(sample["embedding"]), trees, leaf_rows)
    searched = max(SEARCHED_LEAVES, math.ceil(searched_share * forest.leaf_count))

    # One row per different vector, with the ids that could be in a result.
    copy = F.row_number().over(Window.partitionBy("vector_key").orderBy("vec_id"))
    distinct = (
        usable.withColumn("copy", copy)
        .filter(F.col("copy") <= k + 1)
        .groupBy("vector_key")
        .agg(F.first("embedding").alias("embedding"), F.collect_set("vec_id").alias("ids"))
        .withColumn("first_id", F.array_min("ids"))
    )
    asked = usable.filter(is_query).groupBy("vector_key").agg(F.first("embedding").alias("embedding"))

    @F.pandas_udf("array<bigint>")
    def own_leaves(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(forest.leaves(_matrix(vectors))))

    @F.pandas_udf("array<bigint>")
    def searched_leaves(vectors: pd.Series) -> pd.Series:
        return pd.Series([np.array(forest.search(v, searched)) for v in _matrix(vectors)])

    # A crowded leaf is ranked in parts, each with all of the leaf's queries.  The forest
    # is fitted on a bounded sample, which bounds the number of leaves as well.
    indexed = reliable_checkpoint(distinct.withColumn("leaf", F.explode(own_leaves("embedding"))))
    parts = indexed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts"))
    parts = F.broadcast(reliable_checkpoint(parts))
    members = indexed.join(parts, "leaf").withColumn("part", F.pmod(F.hash("vector_key"), "parts"))
    queries = (
        asked.withColumn("leaf", F.explode(searched_leaves("embedding")))
        .join(parts, "leaf")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    found = (
        queries.toDF(*queries.columns)  # new column identities, as both sides come from one table
        .groupBy("leaf", "part")
        .cogroup(members.groupBy("leaf", "part"))
        .applyInPandas(_rank_part(k + 1), "vector_key string, ids array<bigint>, scores array<double>")
    )
    # The leaves' lists are merged as arrays; a vector found in several trees counts once.
    near = F.arrays_zip(F.transform("scores", lambda score: -score), "ids")
    merged = found.groupBy("vector_key").agg(F.flatten(F.collect_list(near)).alias("near"))
    first = F.slice(F.array_sort("near"), 1, (k + 1) * trees)
    best = F.slice(F.array_distinct(first), 1, k + 1)
    lists = merged.select("vector_key", F.inline(best)).toDF("vector_key", "far", "vec_id").select(
        "vector_key", "vec_id", (-F.col("far")).alias("score")
    )
    own = usable.filter(is_query).select("vector_key", F.col("vec_id").alias("query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        own.join(lists, "vector_key")
        .filter("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
