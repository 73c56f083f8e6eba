"""Shared text rules: words, lower-casing and folds.

A word is a run of characters other than the space and the control characters
tab to carriage return.  Only A-Z are lower-cased, so results do not depend on
a locale or a Unicode version.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
find_words = re.compile(WORD_PATTERN).findall


def _lower_bytes(text: str) -> bytes:
    # Bytes know only A-Z as upper case.
    return text.encode("utf-8", "surrogatepass").lower()


def ascii_lower(text: str) -> str:
    """``text`` with A-Z lower-cased and everything else unchanged."""
    return text.lower() if text.isascii() else _lower_bytes(text).decode("utf-8", "surrogatepass")


def words(text: str | None) -> list[str]:
    """The lower-cased words of a text; a null text has none."""
    return find_words(ascii_lower(text)) if text else []


def byte_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text in UTF-8, found faster than :func:`words`."""
    return _lower_bytes(text).split() if text else []


def joined_words(text: str | None) -> bytes:
    """The lower-cased words of a text in UTF-8, parted by single spaces."""
    return b" ".join(byte_words(text))


def shingle_bounds(joined: bytes, size: int) -> tuple[list[int], list[int]]:
    """Where every run of ``size`` words begins and ends; fewer words are one run, none are none."""
    if not joined:
        return [], []
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    ends = [*spaces.tolist(), len(joined)]
    return [0, *(spaces + 1).tolist()], ends[min(size, len(ends)) - 1 :]


def word_count(text: Column) -> Column:
    """The number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def fold(key: Column, folds: int) -> Column:
    """A stable fold 0 .. ``folds`` - 1: the CRC-32 of the key's text; 0 for null."""
    crc = F.crc32(key.cast("string").cast("binary"))
    return F.coalesce(crc % F.lit(folds), F.lit(0)).cast("int")


def smallest_by_hash(rows: DataFrame, key: str, n: int) -> DataFrame:
    """``n`` rows at most, those with the smallest hash of ``key``: a sample that reruns repeat.

    The hash first cuts the rows down to about ``n``, so that no more than that
    are gathered however many tasks there are.
    """
    hashed = rows.withColumn("_hash", F.pmod(F.xxhash64(key), F.lit(1 << 40)))
    share = min(1.0, 1.1 * (n + 100) / max(rows.count(), 1))
    near = hashed.filter(F.col("_hash") < int(share * (1 << 40)))
    return near.orderBy("_hash", *rows.columns).limit(n).drop("_hash")
