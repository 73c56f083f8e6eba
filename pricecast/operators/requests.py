"""Scoring requests: decoding, completeness and validation reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.codec import decode_json
from pricecast.sources.messages import distinct_records, key_text


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False))


def decode_requests(
    messages: DataFrame,
    features: Sequence[str],
    extra: Sequence[tuple[str, str]] = (),
    key_name: str = "market",
    with_text: bool = False,
    dedupe: bool = True,
) -> DataFrame:
    """One row per record: position, key text, the decoded fields and ``is_object``.

    With ``dedupe`` off the caller removes repeated records itself (a stream
    does it with bounded state).
    """
    fields = [(f, "double") for f in features] + list(extra)
    decoded = decode_json(
        messages,
        fields,
        keep=["partition", "offset", "timestamp", key_text("key").alias(key_name)],
        text_col="text" if with_text else None,
    )
    return distinct_records(decoded) if dedupe else decoded


def complete(features: Sequence[str]) -> Column:
    """Whether the record is an object and every feature is a finite number."""
    cond = F.col("is_object")
    for f in features:
        cond = cond & is_finite(F.col(f))
    return cond


def first_missing_reason(features: Sequence[str]) -> Column:
    """``not_object``, else ``missing:<first feature that is not a finite number>``."""
    reason = F.lit(None).cast("string")
    for f in reversed(list(features)):
        reason = F.when(~is_finite(F.col(f)), F.lit(f"missing:{f}")).otherwise(reason)
    return F.when(~F.col("is_object"), F.lit("not_object")).otherwise(reason)


def validation_reasons(features: Sequence[str], non_negative: Sequence[str]) -> Column:
    """Every failing input, in input order: ``missing:NAME`` or ``negative:NAME``.

    A record that is not one JSON object gives ``["not_object"]``; a record
    that passes gives an empty array.
    """
    entries = []
    for f in features:
        c = F.col(f)
        entry = F.when(~is_finite(c), F.lit(f"missing:{f}"))
        if f in non_negative:
            entry = entry.when(c < 0, F.lit(f"negative:{f}"))
        entries.append(entry)
    return F.when(~F.col("is_object"), F.array(F.lit("not_object"))).otherwise(
        F.array_compact(F.array(*entries))
    )
