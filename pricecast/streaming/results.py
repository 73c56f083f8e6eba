"""Reading results once from a topic that holds some of them several times.

A micro-batch that is run again writes its results again: to a Kafka topic nothing can
be replaced.  Each result message names the partition and offset of the record that it
is about, so readers can keep one result for each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.codec import decode_json

_POSITION = ("partition", "offset")


def results_once(messages: DataFrame, fields: Sequence[tuple[str, str]], within: str | None = None) -> DataFrame:
    """One row for each source position in result messages: ``partition``, ``offset`` and ``fields``.

    ``fields`` lists names and types as for :func:`decode_json`.  Messages that name no
    position are left out.

    For a batch, the message written last counts, and ``n_messages`` tells how many
    there are for the position; mirror copies of one message count once.

    For a stream, the first message to arrive counts and later ones are dropped.  That
    takes a memory of all positions, unless ``within`` bounds the time, by the messages'
    timestamps, in which a result can come again (for instance ``"2 days"``).
    """
    results = decode_json(
        messages.withColumnsRenamed({c: f"_topic_{c}" for c in _POSITION}),
        [("partition", "bigint"), ("offset", "bigint"), *fields],
        keep=["timestamp", *[f"_topic_{c}" for c in _POSITION]],
        object_flag=None,
    ).filter("partition IS NOT NULL AND offset IS NOT NULL")
    results = results.withColumn("partition", F.col("partition").cast("int"))
    names = [name for name, _ in fields]
    if results.isStreaming:
        if within:
            return results.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(list(_POSITION)).select(
                *_POSITION, *names
            )
        return results.dropDuplicates(list(_POSITION)).select(*_POSITION, *names)
    # Copies of a message fall together first, so that they don't count.
    place = F.struct("timestamp", *[f"_topic_{c}" for c in _POSITION])
    single = results.groupBy(*_POSITION, place.alias("place")).agg(F.first(F.struct(*names)).alias("result"))
    return (
        single.groupBy(*_POSITION)
        .agg(F.max_by("result", "place").alias("result"), F.count(F.lit(1)).alias("n_messages"))
        .select(*_POSITION, "result.*", "n_messages")
    )
