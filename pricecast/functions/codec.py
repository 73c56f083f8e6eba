"""JSON message codec.

Decoding follows strict rules so that a message either yields a typed value
or a null, never a guess:

* a value counts as a message only when its text is one JSON object;
* a field is read only under exactly its name (case-sensitive);
* a double field takes JSON numbers (integers become doubles, the bare
  tokens ``NaN`` and ``Infinity`` become NaN and infinity); quoted text,
  booleans, objects, arrays and nulls give null;
* a bigint field takes JSON integers only.

Everything runs inside the JVM (``from_json``); no Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.functions.once import with_column_once

CORRUPT = "_corrupt_record"
_TEXT = "_msg_text"
_PARSED = "_msg_parsed"
_OBJECT = "_msg_is_object"
_TOKENS = "_msg_tokens"
_ANY_MAP = "map<string,string>"

_TYPES = {
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "long": T.LongType(),
    "string": T.StringType(),
}


def message_text(value: str | Column = "value") -> Column:
    """The message value as text; bytes are read as UTF-8."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def _schema(fields: Sequence[tuple[str, str]]) -> T.StructType:
    return T.StructType(
        [T.StructField(name, _TYPES[kind], True) for name, kind in fields]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )


def decode_json(
    df: DataFrame,
    fields: Sequence[tuple[str, str]],
    value: str = "value",
    keep: Iterable[str | Column] = (),
    object_flag: str | None = "is_object",
    text_col: str | None = None,
) -> DataFrame:
    """Parse the JSON text in ``value`` against ``fields`` and flatten it.

    ``fields`` lists ``(name, type)`` pairs with type ``double``, ``bigint``
    or ``string``.  Columns in ``keep`` are carried through.  When
    ``object_flag`` is given, a boolean column of that name tells whether
    the text was one JSON object; for anything else every field is null.
    When ``text_col`` is given the decoded text is kept under that name.
    Unknown keys are dropped.
    """
    keep = list(keep)
    staged = df.select(*keep, message_text(value).alias(_TEXT))
    text = F.col(_TEXT)
    # The parse is produced through a one-element explode.  Filters on the
    # decoded fields then stay above it: pushed below a plain projection they
    # would inline the parse once per field reference and parse every text
    # many times over.
    staged = with_column_once(
        staged, _PARSED, F.from_json(text, _schema(fields), {"columnNameOfCorruptRecord": CORRUPT})
    )
    parsed = F.col(_PARSED)
    # A clean parse proves an object.  A reported corruption is either a
    # non-object or an object with one badly typed field; the key listing
    # (and, for texts holding NaN tokens, a generic map parse) tells them apart.
    # The parser stops at the end of the first value: the text is that one value
    # only if, put into a list with a 0 after it, it makes a list of two.  A text that
    # closes this list itself does not also fit into an object with a field after it.
    inside = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"w":0}')), "w int")["w"] == 0
    one_value = F.size(
        F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", {"allowSingleQuotes": "false"})
    ) == 2
    one_value &= F.when(text.contains("]"), inside).otherwise(True)
    is_object = parsed.isNotNull() & F.coalesce(one_value, F.lit(False)) & (
        F.col(f"{_PARSED}.{CORRUPT}").isNull()
        | F.json_object_keys(text).isNotNull()
        | F.from_json(text, _ANY_MAP).isNotNull()
    )
    doubles = [name for name, kind in fields if kind == "double"]
    special = {n: F.isnan(F.col(f"{_PARSED}.{n}")) | (F.abs(F.col(f"{_PARSED}.{n}")) == float("inf")) for n in doubles}
    any_special = F.lit(False)
    for cond in special.values():
        any_special = any_special | cond
    # Spark also reads the quoted texts "NaN"/"Infinity" as numbers; only the
    # bare tokens are numbers.  The raw tokens are parsed only for the rare
    # rows holding such a value.
    staged = with_column_once(
        staged,
        "_msg_flags",
        F.struct(is_object.alias("o"), F.when(any_special, F.from_json(text, _ANY_MAP)).alias("t")),
    )
    staged = staged.select(
        "*", F.col("_msg_flags.o").alias(_OBJECT), F.col("_msg_flags.t").alias(_TOKENS)
    ).drop("_msg_flags")
    out = [F.col(c) for c in staged.columns if c not in (_TEXT, _PARSED, _OBJECT, _TOKENS)]
    for name, kind in fields:
        raw = F.col(f"{_PARSED}.{name}")
        if kind == "double":
            quoted_special = special[name] & ~F.col(_TOKENS)[name].startswith('"')
            raw = F.when(quoted_special, F.lit(None).cast("double")).otherwise(raw)
        out.append(F.when(F.col(_OBJECT), raw).alias(name))
    if object_flag:
        out.append(F.col(_OBJECT).alias(object_flag))
    if text_col:
        out.append(F.col(_TEXT).alias(text_col))
    return staged.select(*out)


def encode_json(columns: Sequence[str], double_columns: Sequence[str] = ()) -> Column:
    """One JSON object text per row holding ``columns``; null fields are omitted.

    Non-finite doubles in ``double_columns`` are written as the bare JSON
    tokens ``NaN``, ``Infinity`` and ``-Infinity`` that the decoder accepts.
    """
    text = F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    if double_columns:
        names = "|".join(re.escape(c) for c in double_columns)
        text = F.regexp_replace(text, f'("(?:{names})"):"(NaN|Infinity|-Infinity)"', "$1:$2")
    return text
