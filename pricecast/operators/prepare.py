"""Preparing feature tables: names, label, features, types and validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.functions.numbers import is_blank, is_number_text, parse_number
from pricecast.functions.once import with_column_once


class NameCollision(ValueError):
    """Two columns repair to the same name."""


def normalize_name(name: str) -> str:
    """Trim, turn every ``.``, space and ``-`` into ``_``, prefix ``f_`` before a digit."""
    out = name.strip(" \t\n\v\f\r").replace(".", "_").replace(" ", "_").replace("-", "_")
    if out and out[0] in "0123456789":
        out = "f_" + out
    return out


def normalize_name_column(raw: Column) -> Column:
    """:func:`normalize_name` as a column expression (for names held as data)."""
    trimmed = F.regexp_replace(raw, r"^\s+|\s+\z", "")
    replaced = F.translate(trimmed, ". -", "___")
    return F.when(replaced.rlike("^[0-9]"), F.concat(F.lit("f_"), replaced)).otherwise(replaced)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_name` in one projection.

    Raises :class:`NameCollision` when two names repair to the same name.
    """
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise NameCollision(f"columns {seen[new]!r} and {raw!r} both become {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def resolve_label(df: DataFrame, label: str = "price") -> DataFrame:
    """Keep a column named exactly ``label``; otherwise rename the last column to it."""
    if label in df.columns:
        return df
    return df.withColumnRenamed(df.columns[-1], label)


def numeric_features(df: DataFrame, label: str, exclude: Iterable[str] = ()) -> list[str]:
    """Every numeric column but the label and ``exclude``, in schema order."""
    skip = {label, *exclude}
    return [
        f.name
        for f in df.schema.fields
        if f.name not in skip and isinstance(f.dataType, T.NumericType)
    ]


def conform_features(
    df: DataFrame,
    features: Sequence[str],
    rename: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``features`` (after ``rename``) as doubles.

    A missing column or one that is not numeric is an error.
    """
    rename = dict(rename or {})
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for feature in features:
        source = rename.get(feature, feature)
        if source not in types:
            raise ValueError(f"missing feature column {source!r}")
        if not isinstance(types[source], T.NumericType):
            raise ValueError(f"feature column {source!r} is {types[source].simpleString()}")
        cols.append(F.col(source).cast("double").alias(feature))
    return df.select(*keep, *cols)


def present(c: Column) -> Column:
    """Non-null and, for floating columns, not NaN."""
    return F.coalesce(c.isNotNull() & ~F.isnan(c), F.lit(False))


def usable(columns: Sequence[str]) -> Column:
    """Every one of ``columns`` is present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & present(F.col(c))
    return cond


def parse_inputs(df: DataFrame, inputs: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Text inputs parsed as strict numbers (null when not a number)."""
    return df.select(*keep, *[parse_number(F.col(c)).alias(c) for c in inputs])


def input_reasons(inputs: Sequence[str], non_negative: Sequence[str]) -> Column:
    """Per text input, in order: ``missing:``, ``not_numeric:`` or ``negative:`` NAME.

    An empty array means every input is a number within its bounds.
    """
    entries = []
    for c in inputs:
        text = F.col(c)
        entry = F.when(is_blank(text), F.lit(f"missing:{c}")).when(
            ~is_number_text(text), F.lit(f"not_numeric:{c}")
        )
        if c in non_negative:
            entry = entry.when(parse_number(text) < 0, F.lit(f"negative:{c}"))
        entries.append(entry)
    return F.array_compact(F.array(*entries))


def validate_features(
    df: DataFrame,
    required: Sequence[str],
    non_negative: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split rows of text inputs into accepted rows and rejected rows with reasons.

    Accepted rows carry ``keep`` and the ``required`` inputs parsed as
    doubles; rejected rows carry ``keep`` and ``reasons`` (one entry per
    failing input, see :func:`input_reasons`).  Every row lands on exactly
    one side.
    """
    checked = with_column_once(df, "_reasons", input_reasons(required, non_negative))
    parsed = parse_inputs(checked, required, keep=[*keep, "_reasons"])
    accepted = parsed.filter(F.size("_reasons") == 0).drop("_reasons")
    rejected = parsed.filter(F.size("_reasons") > 0).select(*keep, F.col("_reasons").alias("reasons"))
    return accepted, rejected
