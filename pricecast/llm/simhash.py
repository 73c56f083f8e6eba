"""Near-duplicate groups by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority vote of the XXH64 values of a text's
word shingles.  Texts are linked when their fingerprints differ in few bits.

To find all links without comparing everything, fingerprints are dealt into
shards.  Cut into ``radius + shared`` blocks of bits, two linked fingerprints
agree in at least ``shared`` blocks, so each choice of that many blocks makes a
shard key and every link falls into some shard.  Each shard is searched with a
BK-tree: a node's children are keyed by their distance to it, and a search
follows only the keys within the radius.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.components import connected_components
from pricecast.llm.text import joined_words, shingle_bounds
from pricecast.operators.joins import join_on_keys
from pricecast.session import reliable_checkpoint
from pricecast.sources.tables import read_table

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BITS = 64
#: Fingerprints searched in one tree; a larger shard is cut into pairs of parts.
SHARD_LIMIT = 50_000
#: Nodes of a tree with at most this many fingerprints are compared directly.
LEAF = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words."""
    joined = joined_words(text)
    if not joined:
        return 0
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(*shingle_bounds(joined, shingle_words))], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def with_simhash(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """Add ``simhash``, the fingerprint of the whole text, as a bigint."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn("simhash", simhash(F.col(text)))


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


class BKTree:
    """Fingerprints in a tree whose children are keyed by their distance to the parent."""

    def __init__(self, values: np.ndarray, members: np.ndarray | None = None):
        members = np.arange(len(values)) if members is None else members
        self.values = values
        self.children: dict[int, BKTree] = {}
        if len(members) <= LEAF:
            self.members = members
            return
        self.members, rest = members[:1], members[1:]
        distance = _distance(values[rest], values[members[0]])
        order = np.argsort(distance, kind="stable")
        keys, starts = np.unique(distance[order], return_index=True)
        for key, group in zip(keys.tolist(), np.split(rest[order], starts[1:])):
            self.children[key] = BKTree(values, group)

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of queries (in ``values``) and of the members within the radius, in blocks."""
        own = self.values[self.members]
        rows = max(1, (1 << 20) // len(own))
        for at in range(0, len(queries), rows):
            block = queries[at : at + rows]
            query, member = np.nonzero(_distance(self.values[block][:, None], own[None, :]) <= radius)
            yield block[query], self.members[member]
        if self.children:
            distance = _distance(self.values[queries], own[0]).astype(np.int64)
            for key, child in self.children.items():
                near = queries[np.abs(distance - key) <= radius]
                if len(near):
                    yield from child.search(near, radius)


def group_shard(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of the first one reachable by links inside the shard."""
    root = np.arange(len(values))
    for a, b in BKTree(values).search(np.arange(len(values)), radius):
        a, b = root[a], root[b]
        while (apart := a != b).any():
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
            a, b = root[a], root[b]
    return root


def _shard_links(radius: int):
    def links(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sources, targets = [], []
            for members in frame["members"]:
                values = np.sort(np.asarray(members, dtype=np.int64))
                root = group_shard(values.view(np.uint64), radius)
                linked = root != np.arange(len(root))
                sources.append(values[linked])
                targets.append(values[root[linked]])
            if sources:
                yield pd.DataFrame({"src": np.concatenate(sources), "dst": np.concatenate(targets)})

    return links


def shard_masks(radius: int, shared: int) -> list[int]:
    """Bit masks of every choice of ``shared`` among ``radius + shared`` blocks, as signed integers."""
    edges = np.linspace(0, BITS, radius + shared + 1).round().astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(blocks, shared)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_links(
    fingerprints: DataFrame, radius: int = RADIUS, shared: int = 1, limit: int = SHARD_LIMIT
) -> DataFrame:
    """Edges (``src``, ``dst``) that connect the distinct ``simhash`` values within the radius.

    The edges connect what links connect, as one star per group and shard, not
    every pair.  More ``shared`` blocks give more and smaller shards: one suits
    up to about a billion fingerprints, two or three more than that.
    """
    shards = fingerprints.select(
        "simhash",
        F.posexplode(
            F.array(*[F.col("simhash").bitwiseAND(F.lit(m).cast("bigint")) for m in shard_masks(radius, shared)])
        ).alias("choice", "bits"),
    )
    sizes = shards.groupBy("choice", "bits").count().filter(F.col("count") > limit)
    large = reliable_checkpoint(
        sizes.select("choice", "bits", F.ceil(F.col("count") / limit).cast("int").alias("parts"))
    )
    found = large.count()
    if found:
        # Parts of a large shard meet in pairs, so every two members still share a tree.
        cut = join_on_keys(shards, large, ["choice", "bits"], how="left", right_rows=found)
        parts = F.coalesce("parts", F.lit(1))
        own = F.pmod(F.xxhash64("simhash"), parts).cast("int")
        cells = F.transform(
            F.sequence(F.lit(0), parts - 1), lambda p: F.least(p, own) * parts + F.greatest(p, own)
        )
        shards = cut.select("simhash", "choice", "bits", F.explode(cells).alias("cell"))
    else:
        shards = shards.withColumn("cell", F.lit(0))
    members = shards.groupBy("choice", "bits", "cell").agg(F.collect_list("simhash").alias("members"))
    return members.filter(F.size("members") > 1).select("members").mapInPandas(
        _shard_links(radius), "src bigint, dst bigint"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    shared: int = 1,
    limit: int = SHARD_LIMIT,
) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every row of (``doc_id``, ``text``).

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Texts without words share the fingerprint 0 and are linked like
    any others.  Repeated rows stay repeated; a null id never becomes a
    ``component_id`` unless its whole group has none.
    """
    prints = reliable_checkpoint(with_simhash(documents.select("doc_id", "text"), shingle_words).drop("text"))
    distinct = reliable_checkpoint(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    component = connected_components(fingerprint_links(distinct.select("simhash"), radius, shared, limit))
    rooted = distinct.join(component.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash")
    )
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.select("simhash", "component"), "simhash").join(smallest, "component").select(
        "doc_id", "simhash", "component_id"
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of each other but for small edits."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
