"""Joins on keys that may be null, with a checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count a side may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    right_rows: int | None = None,
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join where equal keys match and null matches null.

    When ``right_rows`` (a count the caller has measured) is within
    ``row_limit``, the right side is broadcast; otherwise both sides are
    shuffled on the keys.  With no keys, both sides must be one-row
    summaries and are matched on a constant.
    """
    keys = list(keys)
    if not keys:
        left = left.withColumn("_one", F.lit(1))
        right = right.withColumn("_one", F.lit(1))
        keys = ["_one"]
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    if right_rows is not None and right_rows <= row_limit:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    out = out.drop(*[f"_r_{k}" for k in keys])
    if "_one" in out.columns:
        out = out.drop("_one")
    return out
