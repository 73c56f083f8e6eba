"""The most similar rows of a group, found exactly without comparing every pair.

Candidates of a group are put in an order that keeps similar ones together (the bits of
their features interleaved) and cut into blocks of equal size, each known by the range
of its features.  A query is first compared with the block nearest to it, which bounds
how far its matches can lie, and then only with the blocks that reach into that bound.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.joins import join_on_keys
from pricecast.operators.ordering import with_sequence

#: Candidates in one block.
BLOCK_ROWS = 1_000
#: A feature is told apart within this many scales on either side of its centre.
_REACH = 4.0
#: Bounds are widened by this share, so that rounding never hides a match.
_SLACK = 1e-9


def _total(terms: list[Column]) -> Column:
    return reduce(add, terms, F.lit(0.0))


def _order_code(scales: Mapping[str, float], centres: Mapping[str, float]) -> Column:
    """The interleaved leading bits of all features as one bigint."""
    bits = min(8, 62 // max(len(scales), 1))
    steps = 1 << bits
    levels = [
        F.least(
            F.greatest(F.floor(((F.col(f) - centres[f]) / scale / _REACH + 1) * (steps / 2)), F.lit(0)), F.lit(steps - 1)
        ).cast("bigint")
        for f, scale in scales.items()
    ]
    places = [
        F.shiftleft(F.shiftright(level, bit).bitwiseAND(F.lit(1).cast("bigint")), bit * len(levels) + at)
        for bit in range(bits)
        for at, level in enumerate(levels)
    ]
    return reduce(add, places, F.lit(0).cast("bigint"))


def most_similar(
    queries: DataFrame,
    candidates: DataFrame,
    group: str,
    key: str,
    scales: Mapping[str, float],
    centres: Mapping[str, float],
    n: int = 5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The ``n`` candidates most like each query within its group, all if there are fewer.

    Both tables have the columns ``group``, ``key`` (unique in each) and the features,
    which are finite doubles; further columns of ``candidates`` are carried.  The
    distance is the sum of absolute differences, each divided by its feature's entry in
    ``scales``; ``centres`` only steers how candidates are cut into blocks.

    Returns ``key``, ``rank`` (ties by the candidate's key), the candidate's columns as
    ``match`` and ``distance``.
    """
    features = list(scales)
    ordered = with_sequence(candidates.withColumn("_code", _order_code(scales, centres)), ["_code", key], [group], "_n")
    members = ordered.select(
        F.col(group).alias("_member_group"),
        F.floor((F.col("_n") - 1) / block_rows).alias("_member_block"),
        F.struct(*candidates.columns).alias("match"),
    )
    ranges = members.groupBy(
        F.col("_member_group").alias(group), F.col("_member_block").alias("_block")
    ).agg(
        F.count(F.lit(1)).alias("_size"),
        *[F.min(f"match.{f}").alias(f"_low_{f}") for f in features],
        *[F.max(f"match.{f}").alias(f"_high_{f}") for f in features],
    )
    n_blocks = ranges.count()
    # No member of a block is nearer than the block's range of features.
    least = _total(
        [
            F.greatest(F.col(f"_low_{f}") - F.col(f), F.col(f) - F.col(f"_high_{f}"), F.lit(0.0)) / scale
            for f, scale in scales.items()
        ]
    )
    distance = _total([F.abs(F.col(f) - F.col(f"match.{f}")) / scale for f, scale in scales.items()])
    own = [group, key, *features]

    def compared(pairs: DataFrame) -> DataFrame:
        same = F.col(group).eqNullSafe(F.col("_member_group")) & (F.col("_block") == F.col("_member_block"))
        return pairs.join(members, same).withColumn("distance", distance)

    def first(rows: DataFrame, order: list[str]) -> DataFrame:
        ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(group, key).orderBy(*order)))
        return ranked.filter(F.col("rank") <= n)

    asked = queries.select(*own)
    nearest = (
        join_on_keys(asked, ranges, [group], right_rows=n_blocks)
        .groupBy(*own)
        .agg(F.min_by(F.when(F.col("_size") >= n, F.col("_block")), F.when(F.col("_size") >= n, least)).alias("_block"))
    )
    # Where no block holds n candidates, nothing bounds the search.
    within = first(compared(nearest.filter("_block IS NOT NULL")).select(*own, "distance"), ["distance"])
    bounded = within.groupBy(*own).agg(F.max("distance").alias("_within")).unionByName(
        nearest.filter("_block IS NULL").select(*own, F.lit(float("inf")).alias("_within"))
    )
    reach = F.col("_within") * (1 + _SLACK) + _SLACK
    near = join_on_keys(bounded, ranges, [group], right_rows=n_blocks).filter(least <= reach)
    found = compared(near.select(*own, "_within", "_block")).filter(F.col("distance") <= reach)
    return first(found.select(group, key, "match", "distance"), ["distance", f"match.{key}"]).select(
        key, "rank", "match", "distance"
    )
