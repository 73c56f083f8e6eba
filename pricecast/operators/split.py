"""Train/test splits: by a seeded hash of a key, or by seeded sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.hashing import split_bucket


def keyed_split(
    df: DataFrame, key: str, seed: int = 42, train_buckets: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Rows whose key's bucket is below ``train_buckets`` train; the rest test.

    Every row of a key lands on the same side, whatever the partitioning.
    """
    b = split_bucket(key, seed)
    return df.filter(b < train_buckets), df.filter(b >= train_buckets)


def random_split(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42
) -> list[DataFrame]:
    """Seeded sampling split; which rows land where may change with partitioning."""
    return df.randomSplit(list(weights), seed)


def split_counts(df: DataFrame, usable: F.Column, is_train: F.Column) -> DataFrame:
    """All, usable, training and test rows, counted in one aggregation."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(usable, 1)).alias("n_usable"),
        F.count(F.when(usable & is_train, 1)).alias("n_train"),
        F.count(F.when(usable & ~is_train, 1)).alias("n_test"),
    )
