"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

Every run of a fixed number of consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern as a whole.  A document is searched for all of them
at once: a table over short blocks of text tells how far the search may skip before any
pattern can end there.  Where it can't skip, the block's bucket holds the patterns that
may occur, and comparing their text decides.

Texts are searched as their terms, parted by single spaces, so case, punctuation and
white space don't matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.terms import terms
from pricecast.session import reliable_checkpoint
from pricecast.sources.tables import read_table

WINDOW_WORDS = 10
#: Characters of benchmark text that are searched for in one pass; more take more passes.
PASS_CHARACTERS = 4_000_000
#: Bytes of documents searched at a time, and the stretch of them that one cursor walks.
_CHUNK, _STRETCH = 4 << 20, 512
#: Bits of the numbers that blocks are hashed to.
_SLOT_BITS = 20
_FOUND = "n_words bigint, starts array<int>, ends array<int>, items array<string>"


def _blocks(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


class PatternTable:
    """Skips and buckets for patterns, which are told apart by their first ``width`` bytes."""

    def __init__(self, patterns: list[bytes]) -> None:
        self.patterns = patterns
        self.lengths = np.array([len(p) for p in patterns])
        self.width = int(self.lengths.min())
        self.block = min(8, self.width)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        self.skips = np.full(1 << _SLOT_BITS, self.width - self.block + 1, np.int32)
        heads = np.zeros((len(patterns), self.width + 8), np.uint8)
        heads[:, : self.width] = np.frombuffer(b"".join(p[: self.width] for p in patterns), np.uint8).reshape(
            len(patterns), -1
        )
        for at in range(self.width - self.block + 1):
            numbers = heads[:, at : at + 8].copy().view("<u8")[:, 0]
            np.minimum.at(self.skips, self.slots(numbers), self.width - self.block - at)
        suffix = self.slots(numbers)
        self.order = np.argsort(suffix, kind="stable")
        self.buckets = np.searchsorted(suffix[self.order], np.arange((1 << _SLOT_BITS) + 1)).astype(np.int32)
        self.prefixes = heads[:, :8].copy().view("<u8")[:, 0] & self.mask

    def slots(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks & self.mask) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)

    def search(self, data: np.ndarray, text: bytes) -> Iterator[tuple[int, int]]:
        """Start and pattern number of every occurrence in ``text``; ``data`` is its bytes and eight more."""
        blocks, reach = _blocks(data), self.width - self.block
        # Cursors stand at a pattern's last block; all of them move on together.
        cursor = np.arange(reach, len(text) - self.block + 1, _STRETCH)
        stop = np.minimum(cursor + _STRETCH, len(text) - self.block + 1)
        while len(cursor):
            slot = self.slots(blocks[cursor])
            skip = self.skips[slot]
            if len(held := np.flatnonzero(skip == 0)):
                yield from self._compare(blocks, text, cursor[held] - reach, slot[held])
            cursor = cursor + np.maximum(skip, 1)
            inside = cursor < stop
            cursor, stop = cursor[inside], stop[inside]

    def _compare(self, blocks: np.ndarray, text: bytes, start: np.ndarray, slot: np.ndarray) -> Iterator[tuple[int, int]]:
        first, count = self.buckets[slot], self.buckets[slot + 1] - self.buckets[slot]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start, pattern = np.repeat(start, count), self.order[np.repeat(first, count) + within]
        likely = (blocks[start] & self.mask) == self.prefixes[pattern]
        for at, number in zip(start[likely].tolist(), pattern[likely].tolist()):
            if text.startswith(self.patterns[number], at):
                yield at, number


class BenchmarkSearch:
    """All windows of some benchmark items, ready to be looked for."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> None:
        owners: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            found = terms(text)
            for at in range(max(1, len(found) - window + 1) if found else 0):
                owner = owners[b" " + b" ".join(found[at : at + window]) + b" "]
                if item is not None:
                    owner.add(item)
        # Patterns of about one length share a table, as its shortest one bounds all skips.
        by_length: dict[int, list[bytes]] = defaultdict(list)
        for pattern in owners:
            by_length[min(len(pattern).bit_length(), 6)].append(pattern)
        self.tables = [PatternTable(patterns) for patterns in by_length.values()]
        self.owners = [[tuple(owners[p]) for p in table.patterns] for table in self.tables]

    def _in_chunk(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, tuple[str, ...]]]:
        """Text number, first and last space of each occurrence, and the items that hold it."""
        joined = b"\n".join(texts)
        data = np.frombuffer(joined + bytes(8), np.uint8)
        begins = np.cumsum([0, *[len(t) + 1 for t in texts[:-1]]])
        for table, owners in zip(self.tables, self.owners):
            found = np.array(list(table.search(data, joined)), dtype=np.int64).reshape(-1, 2)
            number = np.searchsorted(begins, found[:, 0], side="right") - 1
            begin = found[:, 0] - begins[number]
            end = begin + table.lengths[found[:, 1]] - 1
            yield from zip(number.tolist(), begin.tolist(), end.tolist(), [owners[p] for p in found[:, 1].tolist()])

    def passages(self, texts: list[bytes]) -> dict[int, tuple[list[int], list[int], set[str]]]:
        """For every text with a window in it: where words are hit (from, to), and the items."""
        hits, items = defaultdict(list), defaultdict(set)
        at = 0
        while at < len(texts):
            size, upto = 0, at
            while upto < len(texts) and (upto == at or size + len(texts[upto]) <= _CHUNK):
                size += len(texts[upto])
                upto += 1
            for number, begin, end, owners in self._in_chunk(texts[at:upto]):
                hits[at + number].append((begin, end))
                items[at + number].update(owners)
            at = upto
        found = {}
        for number, spans in hits.items():
            spaces = np.flatnonzero(np.frombuffer(texts[number], np.uint8) == 32)
            words = np.searchsorted(spaces, np.array(sorted(spans)))
            found[number] = (*merged(words), items[number])
        return found


def merged(spans: np.ndarray) -> tuple[list[int], list[int]]:
    """Sorted (from, to) spans as starts and ends, joined where they touch or overlap."""
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return spans[new, 0].tolist(), reach[np.append(new[1:] - 1, len(spans) - 1)].tolist()


def _searching(search: BenchmarkSearch, earlier: bool):
    """A column function of the texts and, with ``earlier``, of what was found in them before."""

    def find(texts: pd.Series, before: pd.DataFrame | None = None) -> pd.DataFrame:
        words = [terms(t) for t in texts]
        found = search.passages([b" " + b" ".join(w) + b" " for w in words])
        rows = []
        for i, own in enumerate(words):
            starts, ends, items = found.get(i, ([], [], set()))
            if before is not None and len(before["starts"].iat[i]):
                known = list(zip(before["starts"].iat[i], before["ends"].iat[i]))
                starts, ends = merged(np.array(sorted([*known, *zip(starts, ends)])))
                items = items.union(before["items"].iat[i])
            rows.append((len(own), starts, ends, sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    if earlier:

        @F.pandas_udf(_FOUND)
        def again(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
            return find(texts, before)

        return again

    @F.pandas_udf(_FOUND)
    def first(texts: pd.Series) -> pd.DataFrame:
        return find(texts)

    return first


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, pass_characters: int = PASS_CHARACTERS
) -> DataFrame:
    """Add ``contamination``: which words of ``text`` lie in a window of a benchmark item.

    The struct holds ``n_words``; ``starts`` and ``ends``, the word positions (from 0,
    the end not included) of every passage that windows cover without a gap; and
    ``items``, the ids, as texts, of the items with a window there, sorted.

    ``benchmark`` has ``item_id`` and ``text``.  Rows with one id are one item; windows
    of rows without an id are found, but name no item.  A null text has no words.
    Repeated documents are searched each; other columns stay as they are, but for one
    already called ``contamination``, which is replaced.  A large benchmark is searched
    for in several passes over the documents, each for a part of its items.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text IS NOT NULL").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // pass_characters))
    found, text = documents, F.col("text")
    for part in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        search = BenchmarkSearch([(r.item_id, r.text) for r in chosen], window)
        if part:
            found = reliable_checkpoint(found)
        inputs: list[Column] = [text, F.col("contamination")] if part else [text]
        found = found.withColumn("contamination", _searching(search, bool(part))(*inputs))
    return found


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_contamination(documents, read_table(spark, tables_dir, "benchmark"))
    total = lambda name: F.aggregate(f"contamination.{name}", F.lit(0).cast("bigint"), lambda a, x: a + x)
    n_hit = total("ends") - total("starts")
    return found.select(
        "doc_id",
        "contamination.n_words",
        n_hit.alias("n_hit"),
        F.size("contamination.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
