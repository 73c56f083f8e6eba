"""List ranking: how many links follow each member of one long linked list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.session import reliable_checkpoint

#: Links that one task follows at a time.
CHUNK = 500_000


def _follow(ids: np.ndarray, following: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Follow links, each of so many steps, as long as they stay among ``ids``.

    Returns for every id where the chain leads out (-1 at the list's end), the
    number of steps until then, and whether no other id here leads to it.
    """
    order = np.argsort(ids)
    place = order[np.minimum(np.searchsorted(ids, following, sorter=order), len(ids) - 1)]
    inside = ids[place] == following
    to, steps = np.where(inside, place, np.arange(len(ids))), np.where(inside, lengths, 0)
    while (to[to] != to).any():
        steps += steps[to]
        to = to[to]
    first = np.ones(len(ids), bool)
    first[place[inside]] = False
    return following[to], steps + lengths[to], first


def _follow_frames(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held, size = [], 0

    def follow() -> pd.DataFrame:
        links = pd.concat(held)
        out, steps, first = _follow(*(links[c].to_numpy() for c in ("id", "next", "steps")))
        return pd.DataFrame({"id": links["id"], "next": out, "steps": steps, "is_first": first})

    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= CHUNK:
            yield follow()
            held, size = [], 0
    if size:
        yield follow()


def links_to_end(links: DataFrame, near: list[str]) -> DataFrame:
    """``id`` and ``left``, the number of links from it to the end of the list.

    ``links`` has ``id`` and ``next``, both 0 or more; the last ``next`` is -1.
    Sorting by the ``near`` columns should bring links together that follow each
    other: tasks first follow the chains among their own links.  What remains, one
    link for each chain, is ranked by pointer jumping: in every round each link
    learns where the one ahead of it leads, so its reach doubles.  Where no more chains
    remain than one task follows at a time, one does that instead of many rounds.
    """
    followed = "id bigint, next bigint, steps bigint, is_first boolean"
    chains = reliable_checkpoint(
        links.repartitionByRange(*near)
        .sortWithinPartitions(*near)
        .select("id", "next", (F.col("next") >= 0).cast("bigint").alias("steps"))
        .mapInPandas(_follow_frames, followed)
    )
    known = chains.filter("is_first").drop("is_first")
    if known.count() <= CHUNK:
        known = reliable_checkpoint(known.repartition(1).mapInPandas(_follow_frames, followed).drop("is_first"))
    while not known.filter("next >= 0").isEmpty():
        ahead = known.toDF("next", "onward", "more")
        moved = known.filter("next >= 0").join(ahead, "next").select(
            "id", F.col("onward").alias("next"), (F.col("steps") + F.col("more")).alias("steps")
        )
        known = reliable_checkpoint(known.filter("next < 0").union(moved))
    rest = known.select(F.col("id").alias("next"), F.col("steps").alias("more"))
    arrived = chains.filter("next < 0").select("id", F.col("steps").alias("left"))
    return arrived.union(
        chains.filter("next >= 0").join(rest, "next").select("id", (F.col("steps") + F.col("more")).alias("left"))
    )
