"""Summaries read from a monitor's state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.operators.joins import join_on_keys
from pricecast.streaming.monitors import RecentState


def _desc(order_by: Sequence[str]):
    return [F.col(c).desc() for c in order_by]


def price_summary(spark: SparkSession, state: RecentState, price: str = "price") -> DataFrame:
    """``total`` and the newest-``n`` ``avg_price``, ``max_price``, ``min_price``."""
    by = state.by
    current = state.current(spark)
    if current is None:
        if by:
            schema = ", ".join(f"{b} string" for b in by)
            return spark.createDataFrame(
                [], f"{schema}, total bigint, avg_price double, max_price double, min_price double"
            )
        return spark.createDataFrame(
            [(0, 0.0, 0.0, 0.0)], "total bigint, avg_price double, max_price double, min_price double"
        )
    totals, recent = current
    stats = recent.groupBy(*by).agg(
        F.avg(price).alias("avg_price"), F.max(price).alias("max_price"), F.min(price).alias("min_price")
    )
    out = join_on_keys(totals, stats, by, how="left")
    zero = F.lit(0.0)
    return out.select(
        *by,
        F.col("total").cast("bigint").alias("total"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("avg_price", "max_price", "min_price")],
    )


def newest_feed(spark: SparkSession, state: RecentState, rows: int = 50) -> DataFrame:
    """The newest ``rows`` feed records with rank and gapless id."""
    current = state.current(spark)
    schema = T.StructType(
        [
            T.StructField("rank", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("prediction", T.DoubleType()),
            T.StructField(
                "features",
                T.StructType(
                    [
                        T.StructField(n, T.DoubleType())
                        for n in ("square_footage", "bedrooms", "bathrooms", "year_built", "lot_size", "garage", "neighborhood")
                    ]
                ),
            ),
            T.StructField("timestamp", T.LongType()),
        ]
    )
    if current is None:
        return spark.createDataFrame([], schema)
    totals, recent = current
    ranked = recent.withColumn("rank", F.row_number().over(Window.orderBy(*_desc(state.order_by))))
    ranked = join_on_keys(ranked.filter(F.col("rank") <= rows), totals, [], right_rows=1)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        (F.col("total") - F.col("rank") + 1).cast("bigint").alias("id"),
        F.col("price").alias("prediction"),
        "features",
        F.col("epoch_ms").alias("timestamp"),
    )


def error_summary(spark: SparkSession, state: RecentState, scaled_error: str = "scaled_error") -> DataFrame:
    """MAE, RMSE and samples over the newest results (no row when there are none)."""
    by = state.by
    current = state.current(spark)
    cols = ", ".join(f"{b} string" for b in by)
    schema = (f"{cols}, " if cols else "") + "mae double, rmse double, samples bigint"
    if current is None:
        return spark.createDataFrame([], schema)
    _, recent = current
    e = F.col(scaled_error)
    return recent.groupBy(*by).agg(
        F.avg(e).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.count(F.lit(1)).cast("bigint").alias("samples"),
    ).filter(F.col("samples") > 0)


def error_series(spark: SparkSession, state: RecentState) -> DataFrame:
    """The newest results, oldest first, with a 0-based ``sample_index``."""
    current = state.current(spark)
    if current is None:
        return spark.createDataFrame(
            [], "sample_index int, id bigint, actual_k double, predicted_k double, abs_error_k double"
        )
    _, recent = current
    oldest_first = Window.orderBy(*[F.col(c) for c in state.order_by])
    return recent.select(
        (F.row_number().over(oldest_first) - 1).cast("int").alias("sample_index"),
        "id",
        "actual_k",
        "predicted_k",
        "abs_error_k",
    )
