"""Report formatting, fixed to US grouping and UTC.

Half-way values round up, as a dashboard's ``Math.round`` does: the value is
floored after adding one half, so 2.5 gives 3 and -2.5 gives -2.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def round_half_up(x: Column) -> Column:
    """``floor(x + 0.5)`` as a whole number."""
    return F.floor(x + F.lit(0.5))


def grouped_whole(x: Column) -> Column:
    """A whole number with comma thousands grouping, rounded half up."""
    return F.format_number(round_half_up(x), 0)


def dollars(x: Column) -> Column:
    """``$`` and the grouped whole amount; the sign follows the ``$``."""
    return F.concat(F.lit("$"), grouped_whole(x))


def dollars_cents(x: Column) -> Column:
    """``$`` and the amount rounded half up to cents, grouped: ``$234,560.00``."""
    return F.concat(F.lit("$"), F.format_number(F.round(x, 2), 2))


def time_of_day(epoch_millis: Column) -> Column:
    """UTC time of day as ``h:mm:ss AM``; ``N/A`` for a null or zero time."""
    secs = F.pmod(F.floor(epoch_millis / 1000), F.lit(86400))
    hour = (secs / 3600).cast("int")
    minute = ((secs % 3600) / 60).cast("int")
    second = (secs % 60).cast("int")
    hour12 = ((hour + 11) % 12) + 1
    text = F.concat(
        hour12.cast("string"),
        F.lit(":"),
        F.lpad(minute.cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad(second.cast("string"), 2, "0"),
        F.when(hour < 12, F.lit(" AM")).otherwise(F.lit(" PM")),
    )
    return F.when(epoch_millis.isNull() | (epoch_millis == 0), F.lit("N/A")).otherwise(text)


def epoch_millis(ts: Column) -> Column:
    """A timestamp as epoch milliseconds, rounded down."""
    return F.floor(F.unix_micros(ts) / 1000).cast("bigint")


def format_report(
    df: DataFrame,
    money: Sequence[str] = (),
    times: Sequence[str] = (),
    whole: Mapping[str, str] | None = None,
    decimals: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Report text columns next to ``keep``.

    ``money`` columns become ``<name>_text`` dollar amounts (whole dollars, or
    ``decimals`` places rounded half up), ``times`` columns (epoch
    milliseconds) become ``<name>_text`` times of day, and ``whole`` maps a
    column to a suffix for grouped whole numbers such as ``" sq ft"``.
    """
    cols = [F.col(c) for c in keep]
    for c in money:
        text = dollars(F.col(c)) if decimals == 0 else F.concat(
            F.lit("$"), F.format_number(F.round(F.col(c), decimals), decimals)
        )
        cols.append(text.alias(f"{c}_text"))
    for c, suffix in (whole or {}).items():
        cols.append(F.concat(grouped_whole(F.col(c)), F.lit(suffix)).alias(f"{c}_text"))
    for c in times:
        cols.append(time_of_day(F.col(c)).alias(f"{c}_text"))
    return df.select(*cols)
