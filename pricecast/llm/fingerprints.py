"""Document fingerprints by consistent weighted sampling.

A text's terms are its five-word shingles, weighted by how often they occur.  Every
component of the fingerprint draws one (term, weight level) pair with gamma-distributed
random numbers that depend on the term alone, so two texts draw the same pair with a
probability equal to the generalised Jaccard similarity of their weights.  The share
of equal components estimates that similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.text import joined_words, shingle_bounds
from pricecast.sources.tables import read_table

SHINGLE_WORDS = 5
COMPONENTS = 64
#: Ranges of ids that texts are compared in, at most; their bounds are part of the plan.
MOST_RANGES = 4_096
_BLOCK = 1 << 13


def shingle_weights(text: str | None, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different shingles of a text and how often each occurs.

    A text with fewer words is one shingle; one without words has none.
    """
    joined = joined_words(text)
    digest = xxhash.xxh3_64_intdigest
    hashes = [digest(joined[a:b]) for a, b in zip(*shingle_bounds(joined, size))]
    return np.unique(np.array(hashes, np.uint64), return_counts=True)


@dataclass
class _Draw:
    """Per component the smallest value, its term and its weight level."""

    value: np.ndarray
    term: np.ndarray
    level: np.ndarray

    def least(self, other: _Draw) -> _Draw:
        own = (self.value < other.value) | ((self.value == other.value) & (self.term < other.term))
        pairs = ((self.value, other.value), (self.term, other.term), (self.level, other.level))
        return _Draw(*[np.where(own, x, y) for x, y in pairs])

    def digests(self) -> np.ndarray:
        drawn = self.term + self.level * np.uint64(0xA0761D6478BD642F)
        drawn = (drawn ^ (drawn >> np.uint64(31))) * np.uint64(0xE7037ED1A0B428DB)
        digest = ((drawn >> np.uint64(40)) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        return np.where(np.isinf(self.value), np.uint16(0), digest)


#: Terms and how often each occurs; terms drawn for and what they gave.
Weights = tuple[np.ndarray, np.ndarray]
Head = tuple[np.ndarray, _Draw]


class WeightedSampler:
    """Draws fingerprints of weighted terms."""

    def __init__(self, components: int = COMPONENTS, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.seeds = rng.integers(1, 1 << 63, components, dtype=np.uint64)
        # Gamma(2, 1) variates by their rank: 16 random bits choose one.
        draws = np.sort(rng.gamma(2.0, 1.0, (1 << 16, 64)), axis=0).mean(axis=1)
        self.gamma = draws.astype(np.float32)
        self.log_gamma = np.log(draws).astype(np.float32)

    def _lanes(self, terms: np.ndarray) -> np.ndarray:
        """Four 16-bit random numbers for each term and component."""
        z = terms[:, None] ^ self.seeds[None, :]
        for factor in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93):
            z *= np.uint64(factor)
            z ^= z >> np.uint64(32)
        return z.view(np.uint16).reshape(len(terms), len(self.seeds), 4)

    def _least(self, terms: np.ndarray, weights: np.ndarray) -> _Draw:
        """The winning term of each component; ties go to the smaller term."""
        width = len(self.seeds)
        best = _Draw(np.full(width, np.inf, np.float32), np.zeros(width, np.uint64), np.zeros(width, np.uint64))
        column = np.arange(width)
        for at in range(0, len(terms), _BLOCK):
            part, weight = terms[at : at + _BLOCK], weights[at : at + _BLOCK]
            lanes = self._lanes(part)
            r = self.gamma[lanes[..., 0]]
            beta = (lanes[..., 2] + np.float32(0.5)) * np.float32(1 / 65536)
            # For weight 1 the level is 0; only repeated terms need the logarithm.
            value = self.log_gamma[lanes[..., 1]] - r * (1 - beta)
            repeated = np.flatnonzero(weight > 1)
            level = np.zeros((len(repeated), width), np.float32)
            if len(repeated):
                r, beta = r[repeated], beta[repeated]
                level = np.floor(np.log(weight[repeated]).astype(np.float32)[:, None] / r + beta)
                value[repeated] -= r * level
            first = value.argmin(axis=0)
            levels = np.zeros(width, np.uint64)
            if len(repeated):
                where = np.searchsorted(repeated, first)
                own = (where < len(repeated)) & (repeated[np.minimum(where, len(repeated) - 1)] == first)
                levels[own] = level[where[own], column[own]].astype(np.uint64)
            best = best.least(_Draw(value[first, column], part[first], levels))
        return best

    def sample(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 16-bit digest per component; all 0 for no terms, never 0 otherwise."""
        return self._least(terms, weights).digests()

    def nothing(self) -> _Draw:
        """The draw from no terms."""
        return self._least(np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def sample_edit(self, own: Weights, changed: Weights, following: Weights, head: Head) -> tuple[np.ndarray, np.ndarray, Head]:
        """The fingerprints of a text and of its edited copy, whose new ending comes from the ``following`` text.

        Terms that several of the texts have at equal weight are drawn for once.
        ``head`` is what was drawn before for terms at the text's beginning; the same
        is returned for the following text.
        """
        _, in_own, in_changed = np.intersect1d(own[0], changed[0], assume_unique=True, return_indices=True)
        equal = own[1][in_own] == changed[1][in_changed]
        kept, new = np.zeros(len(own[0]), bool), np.ones(len(changed[0]), bool)
        kept[in_own[equal]], new[in_changed[equal]] = True, False
        drawn = np.isin(own[0], head[0], assume_unique=True)

        def least(weights: Weights, chosen: np.ndarray) -> _Draw:
            return self._least(weights[0][chosen], weights[1][chosen])

        both = least(own, kept & ~drawn)
        print_own = both.least(head[1]).least(least(own, ~kept & ~drawn))
        # A term that the edit took away only matters where it had been drawn.
        lost = own[0][drawn & ~kept]
        still = least(own, kept & drawn) if np.isin(head[1].term, lost).any() else head[1]
        fresh = changed[0][new], changed[1][new]
        _, in_fresh, in_following = np.intersect1d(fresh[0], following[0], assume_unique=True, return_indices=True)
        again = np.zeros(len(fresh[0]), bool)
        again[in_fresh[fresh[1][in_fresh] == following[1][in_following]]] = True
        next_head = fresh[0][again], least(fresh, again)
        print_changed = both.least(still).least(next_head[1]).least(least(fresh, ~again))
        return print_own.digests(), print_changed.digests(), next_head

    def fingerprint(self, text: str | None) -> np.ndarray:
        return self.sample(*shingle_weights(text))


def as_text(fingerprint: np.ndarray) -> str:
    """Four hexadecimal digits per component."""
    return fingerprint.astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal components: the estimated similarity, 0 to 1."""
    return float(np.mean(a == b))


def with_fingerprint(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` (see :func:`as_text`) of the whole text; a null text counts as empty.

    Other columns stay; one already named ``fingerprint`` is replaced.
    """

    @F.pandas_udf("string")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sampler = WeightedSampler()
        for texts in batches:
            yield pd.Series([as_text(sampler.fingerprint(t)) for t in texts], dtype=object)

    return documents.withColumn("fingerprint", fingerprint(F.col(text)))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many leading characters of ``following``."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


_PROBE_COLUMNS = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def _probe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare each row with its successor in the same range; the range's last row is only compared with.

    A row's own fingerprint is drawn together with that of its edited text, once
    its successor is known, so each result waits for one more row.
    """
    sampler = WeightedSampler()
    columns = [c.split()[0] for c in _PROBE_COLUMNS.split(", ")]
    none = np.zeros(0, np.uint64), sampler.nothing()
    before: tuple | None = None
    waiting: tuple | None = None
    head: Head = none
    rows: list[tuple] = []

    def finish(following: np.ndarray) -> None:
        fields, own = waiting
        rows.append((*fields, likeness(own, following)))

    for frame in frames:
        for cut, last, doc_id, text in zip(frame["cut"], frame["last"], frame["doc_id"], frame["text"]):
            text = text or ""
            weights = shingle_weights(text)
            if before is not None and before[0] == cut and not before[1]:
                _, _, previous_id, previous, known = before
                changed = edited(previous, text)
                own, of_changed, head = sampler.sample_edit(known, shingle_weights(changed), weights, head)
                if waiting:
                    finish(own)
                digest = hashlib.sha256(changed.encode("utf-8")).hexdigest()
                fields = (previous_id, len(previous), digest, as_text(own), as_text(of_changed), likeness(own, of_changed))
                waiting = (fields, own)
            else:
                if waiting:
                    finish(sampler.sample(*before[4]))
                waiting, head = None, none
            before = (cut, last, doc_id, text, weights)
        yield _probe_frame(rows, columns)
        rows = []
    if waiting:
        finish(sampler.sample(*before[4]))
        yield _probe_frame(rows, columns)


def _probe_frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    kinds = {"doc_id": "Int64", "n_chars": "int64", "near_edited": "float64", "near_next": "float64"}
    return pd.DataFrame(rows, columns=columns).astype(kinds)


def probe_edits(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one, for each (``doc_id``, ``text``).

    The edit takes its new ending from the next document in descending id order;
    the last is followed by the first, rows with one id follow each other, and
    null ids come last.  The order is cut into ranges of ids, and each range
    also gets the first document of the next one, so that the texts are
    shuffled once and no task orders the whole table.
    """
    n = ranges or min(4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), MOST_RANGES)
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    shares = [k / n for k in range(1, n)] or [0.5]
    bounds = documents.agg(F.percentile_approx(key, shares, 100 * n)).first()[0] or []
    # Cut 0 holds the smallest ids.
    cut = F.size(F.filter(F.array(*[F.lit(b).cast("bigint") for b in sorted(set(bounds))]), lambda b: b < key))
    placed = documents.select("doc_id", "text", key.alias("key"), cut.alias("cut"))
    heads = placed.groupBy("cut").agg(F.max("key").alias("key")).orderBy(F.desc("cut")).collect()
    cuts = [row["cut"] for row in heads]
    if not heads:
        return documents.sparkSession.createDataFrame([], _PROBE_COLUMNS)
    # The first document of each range also ends the range before it, in a circle.
    also = F.create_map(*[F.lit(v).cast("bigint") for k, row in enumerate(heads) for v in (row["key"], cuts[k - 1])])
    places = F.array(
        F.struct("cut", F.lit(False).alias("last")), F.struct(also[F.col("key")].cast("int").alias("cut"), F.lit(True).alias("last"))
    )
    dealt = placed.select("doc_id", "text", "key", F.explode(places).alias("place")).select(
        "doc_id", "text", "key", "place.*"
    )
    in_order = (
        dealt.filter("cut IS NOT NULL")
        .repartition(max(n // 4, 1), "cut")
        .sortWithinPartitions("cut", "last", F.desc("key"), "text")
    )
    return in_order.select("cut", "last", "doc_id", "text").mapInPandas(_probe, _PROBE_COLUMNS)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return probe_edits(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
