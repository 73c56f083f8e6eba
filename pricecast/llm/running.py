"""Running totals over rows in order, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.session import reliable_checkpoint


def with_running_totals(
    rows: DataFrame, order_by: Sequence[str], totals: Mapping[str, Column], by: Sequence[str] = (), drop: Sequence[str] = ()
) -> DataFrame:
    """Add for each of ``totals`` its sum over the row and all rows before it in its ``by`` group.

    Rows are sorted into ranges by group and order, nulls first, so a group that holds
    most rows is spread like any other.  Only a range's first group can have begun in an
    earlier range: what it starts with is a table of one row per range at most, which is
    broadcast.  The number of ranges is left to Spark, so that a small table isn't cut
    into many.  Columns in ``drop`` serve the order only and are left out before anything
    is stored.
    """
    by, keys = list(by), [F.col(c).asc_nulls_first() for c in (*by, *order_by)]
    sorted_rows = (
        rows.select("*", *[value.alias(name) for name, value in totals.items()])
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop(*drop)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id())
    )
    placed = reliable_checkpoint(sorted_rows)
    in_range = placed.groupBy("_range", *by).agg(*[F.sum(name).alias(name) for name in totals])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = in_range.select(
        F.col("_range").alias("_r"), *[F.col(c).alias(f"_{c}") for c in by],
        *[F.sum(name).over(earlier).alias(f"_before_{name}") for name in totals],
    ).filter(F.col(f"_before_{next(iter(totals))}").isNotNull())
    same = F.col("_range") == F.col("_r")
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    upto = Window.partitionBy("_range", *by).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    inside = placed.select(
        *[c for c in placed.columns if c not in totals], *[F.sum(name).over(upto).alias(name) for name in totals]
    )
    names = [c for c in placed.columns if c not in totals and c not in ("_range", "_at")]
    return inside.join(F.broadcast(before), same, "left").select(
        *names, *[(F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name in totals]
    )
