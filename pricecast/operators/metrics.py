"""Prediction errors and regression metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def signed_error(actual: Column, predicted: Column) -> Column:
    """``predicted - actual``."""
    return predicted - actual


def error_percentage(actual: Column, predicted: Column) -> Column:
    """``(predicted - actual) / actual * 100``; null when actual is null or 0."""
    return F.when(actual != 0, (predicted - actual) / actual * F.lit(100.0))


def prediction_errors(
    df: DataFrame,
    actual: str = "actual_price",
    predicted: str = "predicted_price",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows with ``error`` and ``error_percentage``, signed and unrounded."""
    a, p = F.col(actual), F.col(predicted)
    return df.select(
        *keep,
        a.alias(actual),
        p.alias(predicted),
        signed_error(a, p).alias("error"),
        error_percentage(a, p).alias("error_percentage"),
    )


def regression_metrics(
    df: DataFrame,
    label: str,
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """``n``, RMSE, MAE and R-squared in one aggregation (per ``by`` group).

    R-squared is ``1 - SSE / SST`` with ``SST = n * var_pop(label)``; it is
    null when the labels do not vary, and all three are null on no rows.
    The aggregation is partial on every task, so hot groups cost nothing
    extra.
    """
    e = F.col(prediction) - F.col(label)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    sst = F.col("_var") * F.col("n")
    return agg.select(
        *by,
        F.col("n").cast("bigint").alias("n"),
        F.sqrt(F.col("_mse")).alias("rmse"),
        F.col("mae"),
        F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )
