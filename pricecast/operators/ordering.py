"""Order, numbering and recency over tables of any size.

A window ordered over a whole table (``Window.orderBy`` with no partition)
moves every row to one task.  These operators avoid that:

* :func:`with_sequence` numbers rows gaplessly by cutting the order into
  sampled ranges, numbering inside each range and adding the counts of the
  ranges before it.  A hot key is cut like any other, because the ranges
  are taken over the key *and* the order.
* :func:`latest` and :func:`head` keep the first or last ``n`` rows (per key)
  with a partial top-``n`` on every map task before the shuffle.
* :func:`rolling_stats` computes trailing ``n``-row frames in blocks of
  consecutive rows, copying the ``n - 1`` rows before each block into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.joins import join_on_keys
from pricecast.session import reliable_checkpoint

#: Rows per block of a blocked rolling window.
ROLLING_BLOCK_ROWS = 1 << 16


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _desc(names: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in names]


def _asc(names: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in names]


def with_sequence(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    name: str = "seq",
    start: int = 1,
    ranges: int | None = None,
) -> DataFrame:
    """Add a gapless number ``name`` in ``order_by`` order, per ``by`` group.

    Rows that tie on ``order_by`` get consecutive numbers in an unspecified
    order, so use a unique order when it matters.  Rows are range partitioned
    on ``by + order_by`` and sorted inside each range; the position in the
    range plus the number of earlier rows of the same group in earlier
    ranges gives the number.  The positions are checkpointed so that the
    counts and the numbering see identical rows; the table of per-range
    offsets is broadcast within a checked bound.  Without ``ranges`` Spark
    cuts a small table into few ranges, whatever its shuffle partitions.
    """
    by, order = list(by), list(order_by)
    spark = df.sparkSession
    keys = by + order
    ranged = (
        df.repartitionByRange(*([ranges] if ranges else []), *_asc(keys))
        .sortWithinPartitions(*_asc(keys))
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    stats = ranged.groupBy("_range", *by).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    if by:
        # One row per range and group: its size is measured before broadcasting.
        stats = reliable_checkpoint(stats)
        rows = stats.count()
    else:
        # One row per range: bounded by the range count, recomputed exactly
        # from the checkpointed positions if lost.
        rows = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    joined = join_on_keys(ranged, stats, ["_range", *by], right_rows=rows)
    seq = F.col("_pos") - F.col("_first") + F.col("_before") + F.lit(start)
    return joined.withColumn(name, seq.cast("bigint")).drop("_range", "_pos", "_first", "_before")


def latest(
    df: DataFrame,
    order_by: Sequence[str],
    n: int = 50,
    by: Sequence[str] = (),
    rank: str = "rank",
    copies_of: Sequence[str] | None = None,
) -> DataFrame:
    """The newest ``n`` rows (per ``by`` group), ranked 1 for the newest.

    Each task keeps only its own newest ``n`` rows per group before the
    shuffle (a partial top-``n``), so a hot group sends at most ``n`` rows per
    task.  When the input may hold identical copies of a row, ``copies_of``
    names the columns that identify a row: all copies of the ``n`` newest
    distinct rows are kept by a dense rank, and only that small result is
    deduplicated, instead of deduplicating the whole input first.
    """
    by = list(by)
    newest_first = _desc(order_by)
    w = Window.partitionBy(*by).orderBy(*newest_first)
    if copies_of:
        kept = df.withColumn("_dense", F.dense_rank().over(w)).filter(F.col("_dense") <= n)
        df = kept.drop("_dense").distinct()
        return df.withColumn(rank, F.row_number().over(w))
    if not by:
        top = df.orderBy(*newest_first).limit(n)
        return top.withColumn(rank, F.row_number().over(Window.orderBy(*newest_first)))
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)


def head(
    df: DataFrame,
    order_by: Sequence[str],
    n: int | None = None,
    position: str = "position",
    copies: bool = False,
) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with a 1-based ``position``.

    ``n`` of ``None`` or 0 means all rows, numbered without gaps.  With
    ``copies``, identical rows count once; they are dropped from the first
    rows only, so the table itself is not shuffled.
    """
    if not n:
        return with_sequence(df.distinct() if copies else df, order_by, name=position)
    first = Window.orderBy(*_asc(order_by))
    if copies:
        top = df.withColumn("_dense", F.dense_rank().over(first)).filter(F.col("_dense") <= n)
        top = top.drop("_dense").distinct()
    else:
        top = df.orderBy(*_asc(order_by)).limit(n)
    numbered = top.withColumn(position, F.row_number().over(first).cast("bigint"))
    return numbered.filter(F.col(position) <= n)


def rolling_stats(
    df: DataFrame,
    seq: str,
    value: str,
    n: int = 100,
    by: Sequence[str] = (),
    aggregates: dict[str, str] | None = None,
    block_rows: int = ROLLING_BLOCK_ROWS,
) -> DataFrame:
    """Aggregates of ``value`` over each row and the ``n - 1`` rows before it.

    ``seq`` must number the rows of each group 1, 2, 3 ... without gaps (see
    :func:`with_sequence`).  Rows are cut into blocks of ``block_rows``
    consecutive numbers; the last ``n - 1`` rows of each block are copied
    into the next so every frame is complete inside one block.  Work per
    task is bounded by the block size, whatever the group sizes.
    """
    by = list(by)
    aggregates = aggregates or {"avg": "avg", "max": "max", "min": "min"}
    size = max(int(block_rows), n)
    block = F.floor((F.col(seq) - 1) / size)
    base = df.withColumn("_block", block).withColumn("_copy", F.lit(False))
    parts = base
    if n > 1:
        tail = ((F.col(seq) - 1) % size) >= (size - (n - 1))
        copies = base.filter(tail).withColumn("_block", F.col("_block") + 1).withColumn(
            "_copy", F.lit(True)
        )
        parts = base.unionByName(copies)
    frame = Window.partitionBy(*by, "_block").orderBy(seq).rowsBetween(-(n - 1), 0)
    funcs = {"avg": F.avg, "max": F.max, "min": F.min, "sum": F.sum, "count": F.count}
    out = parts
    for alias, fn in aggregates.items():
        out = out.withColumn(alias, funcs[fn](F.col(value)).over(frame))
    return out.filter(~F.col("_copy")).drop("_block", "_copy")
