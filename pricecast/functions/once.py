"""Evaluating an expensive column once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated once per row and never inlined.

    The value comes out of a one-element ``explode``.  A filter on it then
    stays above the generator instead of being pushed below a projection with
    the expression copied into it, which would evaluate it twice (or once
    per reference).
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
