"""Seeded hash buckets for repeatable splits.

A key's bucket is the first eight hex digits of ``md5("<seed>:<key>")`` read
as an unsigned integer, modulo 100.  It depends only on the key, so every row
of a key lands on the same side whatever the partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(key: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    col = F.col(key) if isinstance(key, str) else key
    hexed = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string"))), 1, 8)
    return (F.conv(hexed, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
