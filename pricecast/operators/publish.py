"""Turning table rows into request messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.codec import encode_json
from pricecast.operators.ordering import head, with_sequence


def publish_table(
    df: DataFrame,
    features: Sequence[str],
    label: str | None,
    order_by: Sequence[str],
    limit: int | None = None,
    label_name: str = "actual_price",
    start: int = 0,
) -> DataFrame:
    """One message per row, in ``order_by`` order: ``id`` and a JSON ``value``.

    ``id`` counts from ``start`` without gaps; the value holds the id, the
    features as doubles and the label renamed to ``label_name``, with null
    fields omitted and non-finite doubles as bare JSON tokens.  ``limit`` of
    ``None`` or 0 publishes every row; otherwise the first ``limit`` rows.
    """
    if limit:
        numbered = head(df, order_by, limit, position="id").withColumn("id", F.col("id") - 1 + start)
    else:
        numbered = with_sequence(df, order_by, name="id", start=start)
    cols = [F.col(f).cast("double").alias(f) for f in features]
    names = ["id", *features]
    if label:
        cols.append(F.col(label).cast("double").alias(label_name))
        names.append(label_name)
    shaped = numbered.select("id", *cols)
    doubles = [n for n in names if n != "id"]
    return shaped.select(F.col("id").cast("bigint").alias("id"), encode_json(names, doubles).alias("value"))
