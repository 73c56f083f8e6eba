"""Prediction messages as dashboard feed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.codec import decode_json
from pricecast.functions.formatting import epoch_millis
from pricecast.sources.messages import distinct_records, key_text


def _number_or_zero(c: Column) -> Column:
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def kept_predictions(
    messages: DataFrame,
    features: Sequence[str],
    feed_names: Sequence[str],
    prediction: str = "prediction",
    dedupe: bool = True,
) -> DataFrame:
    """One row per record whose value is one JSON object.

    ``price`` is the number under ``prediction`` (0 when missing or not a
    number); ``features`` is a struct of the feature numbers under their feed
    names, each 0 when missing.  ``market`` is the record key.
    """
    fields = [(f, "double") for f in features] + [(prediction, "double")]
    decoded = decode_json(
        messages,
        fields,
        keep=["partition", "offset", "timestamp", key_text("key").alias("market")],
    )
    if dedupe:
        decoded = distinct_records(decoded)
    decoded = decoded.filter(F.col("is_object"))
    return decoded.select(
        "partition",
        "offset",
        "timestamp",
        "market",
        _number_or_zero(F.col(prediction)).alias("price"),
        F.struct(*[_number_or_zero(F.col(f)).alias(n) for f, n in zip(features, feed_names)]).alias(
            "features"
        ),
        epoch_millis(F.col("timestamp")).alias("epoch_ms"),
    )
