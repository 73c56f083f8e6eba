"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  If the target is r times the source's size,
each document is taken floor(r) times for certain, and once more with probability
r - floor(r).  The extra copies are drawn by Pareto order sampling: documents are
ranked by their random odds divided by their inclusion odds, and the first ones in
that order are taken until the source has its words.  The random numbers are hashes
of the document ids, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecast.llm.text import word_count
from pricecast.session import reliable_checkpoint
from pricecast.sources.tables import read_table

#: A source gives at most this many times its own words.
MOST_COPIES = 3
#: Pieces that each source's rank order is cut into, to find where its words are reached.
PIECES = 1 << 14


def source_targets(sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size`` and ``weight``.

    The targets share the total of all sizes by weight.  None exceeds ``most``
    times its source's size; what a source can't give is shared again by
    weight among the others.  Sources are ordered by how soon they reach their
    limit, so one running sum tells which ones do.
    """
    limit = F.col("source_size") * F.lit(float(most))
    order = Window.orderBy(F.col("_limit") / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(after)
    return (
        sizes.withColumn("_limit", limit)
        .withColumn("_level", level)
        # The common level is the one at the first source that stays within its limit.
        .withColumn("_fits", F.when(F.col("_level") * F.col("weight") <= F.col("_limit"), F.col("_level")))
        .withColumn("_common", F.first("_fits", ignorenulls=True).over(everywhere))
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_common") * F.col("weight"), F.col("_limit"))))
        .drop("_limit", "_level", "_fits", "_common")
    )


def pareto_rank(uniform: Column, inclusion: Column) -> Column:
    """Random odds over inclusion odds, brought to 0 .. 1 without changing the order."""
    odds = uniform * (1 - inclusion)
    against = (1 - uniform) * inclusion
    return odds / (odds + against)


def _rank(seed: int) -> Column:
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return F.when((F.col("share") > 0) & (F.col("size") > 0), pareto_rank(uniform, F.col("share")))


def _of_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Add the columns of one row per source; null is a source like any other."""
    own = F.broadcast(per_source.withColumnRenamed("source", "_source"))
    return rows.join(own, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mixing_plan(sizes: DataFrame, weights: DataFrame, most: int = MOST_COPIES, seed: int = 1) -> DataFrame:
    """What to take from each source: one row for every ``source`` in ``weights``.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words) of every document,
    ``weights`` a positive ``weight`` per source.  Documents up to ``last_rank``
    and ``last_id`` in rank order are taken an extra time; of those left over,
    ``closing_id`` is the one that best fills what is still missing.
    """
    sizes = reliable_checkpoint(sizes.select("doc_id", "source", "size"))
    known = _of_source(weights, sizes.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumn(
        "source_size", F.coalesce("source_size", F.lit(0))
    )
    whole_size = F.col("whole") * F.col("source_size")
    targets = reliable_checkpoint(
        source_targets(known, most)
        .withColumn("ratio", F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)))
        .withColumn("whole", F.least(F.floor(F.col("ratio") + 1e-12), F.lit(most)).cast("int"))
        .withColumn("share", F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0)))
        .withColumn("rest", F.greatest(F.col("target") - whole_size, F.lit(0.0)))
        .drop("weight", "ratio")
    )
    ranked = _of_source(sizes, targets).withColumn("rank", _rank(seed)).filter("rank IS NOT NULL")
    ranked = ranked.select("doc_id", "source", "size", "rest", "rank", F.floor(F.col("rank") * PIECES).alias("piece"))

    # Words in rank order: first over pieces of the order, then inside the one piece
    # where the source has its words, so that no source is sorted in one task.
    pieces = ranked.groupBy("source", "rest", "piece").agg(F.sum("size").alias("n"))
    reached = (
        pieces.withColumn("upto", F.sum("n").over(Window.partitionBy("source").orderBy("piece")))
        .filter("upto > rest")
        .groupBy("source")
        .agg(F.min("piece").alias("last_piece"), F.min(F.col("upto") - F.col("n")).alias("before"))
    )
    running = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id"))
    inside = _of_source(ranked, reached).filter("piece = last_piece").withColumn("upto", running)
    fits = F.col("upto") <= F.col("rest")
    last = reliable_checkpoint(
        inside.groupBy("source").agg(
            F.coalesce(F.max(F.when(fits, F.col("rank"))), F.first("last_piece") / PIECES).alias("last_rank"),
            F.max_by(F.when(fits, F.col("doc_id")), F.when(fits, F.struct("rank", "doc_id"))).alias("last_id"),
            (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("upto"))), F.first("before"))).alias("missing"),
        )
    )
    off = F.abs(F.col("size") - F.col("missing"))
    closing = (
        _of_source(ranked, last)
        .filter(~_up_to_last() & (off < F.col("missing")))
        .groupBy("source")
        .agg(F.min_by("doc_id", F.struct(off, "rank", "doc_id")).alias("closing_id"))
    )
    return reliable_checkpoint(_of_source(_of_source(targets, last), closing).drop("rest", "missing"))


def _up_to_last() -> Column:
    tie = (F.col("rank") == F.col("last_rank")) & (F.col("doc_id") <= F.col("last_id"))
    return F.coalesce((F.col("rank") < F.col("last_rank")) | tie, F.lit(False))


def with_copies(documents: DataFrame, plan: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``copies``, how often the mix takes each row of (``doc_id``, ``source``, ``size``, ...).

    The plan has one row per source, so each document is decided where it is,
    without a shuffle.  ``source_size`` and ``target`` are added as well; other
    columns stay, those named like the plan's are replaced.  Rows with the same
    id, source and size are taken alike.  Sources that the plan doesn't know and
    documents without words are left out (0 copies).
    """
    added = ["whole", "share", "last_rank", "last_id", "closing_id", "source_size", "target", "rank", "copies"]
    placed = _of_source(documents.drop(*added), plan).withColumn("rank", _rank(seed))
    extra = F.col("rank").isNotNull() & (_up_to_last() | F.coalesce(F.col("doc_id") == F.col("closing_id"), F.lit(False)))
    copies = F.when(F.col("size") > 0, F.coalesce("whole", F.lit(0)) + extra.cast("int")).otherwise(0)
    return placed.withColumn("copies", copies).drop(*[c for c in added if c not in ("source_size", "target", "copies")])


def cycling_weights(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Weights given in turn to the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    return documents.select("source").distinct().withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    documents = read_table(spark, tables_dir, "documents")
    sizes = reliable_checkpoint(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    plan = mixing_plan(sizes, cycling_weights(documents))
    return with_copies(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
