"""Summaries over the most recent records: the dashboard and error monitors.

``total`` counts every record; the statistics cover only the newest ``n``.
Both are reduced on every task before any shuffle (a count and a partial
top-``n``), so a hot group is no bottleneck.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.joins import join_on_keys
from pricecast.operators.ordering import latest


def price_summary(
    kept: DataFrame,
    order_by: Sequence[str],
    price: str = "price",
    n: int = 100,
    by: Sequence[str] = (),
    copies_of: Sequence[str] | None = None,
) -> DataFrame:
    """``total``, and ``avg_price``, ``max_price``, ``min_price`` of the newest ``n``.

    Without groups the result is always one row, zeros on no input.  With
    groups there is one row per group that has records.  When the input may
    hold identical copies, ``copies_of`` names the columns identifying a
    record, and copies are removed by one distinct over the narrow columns
    needed, shared by the count and the newest rows.
    """
    by = list(by)
    cols = list(dict.fromkeys([*by, *order_by, *(copies_of or []), price]))
    rows = kept.select(*cols)
    if copies_of:
        # One narrow distinct feeds both the count and the newest rows; both
        # branches read the same shuffle, so the input is scanned and decoded once.
        rows = rows.distinct()
    totals = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("total"))
    recent = latest(rows, order_by, n, by=by, rank="_rank")
    stats = recent.groupBy(*by).agg(
        F.avg(price).alias("avg_price"),
        F.max(price).cast("double").alias("max_price"),
        F.min(price).cast("double").alias("min_price"),
    )
    out = join_on_keys(totals, stats, by, how="left")
    zero = F.lit(0.0)
    return out.select(
        *by,
        F.col("total").cast("bigint").alias("total"),
        F.coalesce(F.col("avg_price"), zero).alias("avg_price"),
        F.coalesce(F.col("max_price"), zero).alias("max_price"),
        F.coalesce(F.col("min_price"), zero).alias("min_price"),
    )


def error_summary(
    valid: DataFrame,
    order_by: Sequence[str],
    scaled_error: str = "scaled_error",
    n: int = 100,
    by: Sequence[str] = (),
    copies_of: Sequence[str] | None = None,
) -> DataFrame:
    """MAE, RMSE and sample count over the newest ``n`` scaled absolute errors.

    No row (per group) when there is no record.  ``copies_of`` as in
    :func:`price_summary`.
    """
    by = list(by)
    cols = list(dict.fromkeys([*by, *order_by, *(copies_of or []), scaled_error]))
    recent = latest(valid.select(*cols), order_by, n, by=by, rank="_rank", copies_of=copies_of)
    e = F.col(scaled_error)
    return recent.groupBy(*by).agg(
        F.avg(e).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.count(F.lit(1)).cast("bigint").alias("samples"),
    ).filter(F.col("samples") > 0)


def error_series(
    valid: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
    n: int = 100,
    copies_of: Sequence[str] | None = None,
) -> DataFrame:
    """The newest ``n`` records, oldest first, with a 0-based ``sample_index``."""
    cols = list(dict.fromkeys([*order_by, *(copies_of or []), *columns]))
    recent = latest(valid.select(*cols), order_by, n, rank="_rank", copies_of=copies_of)
    total = F.count(F.lit(1)).over(Window.partitionBy())
    return recent.select(
        (total - F.col("_rank")).cast("int").alias("sample_index"),
        *columns,
    )

