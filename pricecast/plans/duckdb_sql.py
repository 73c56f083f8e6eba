"""SQL fragments for DuckDB that state the message rules independently.

The jobs' SQL statements are written for DuckDB over the same tables, so
that tests can compare each Spark job with a second, plain SQL statement of
what it returns.  These helpers spell the JSON rules once: a value is a
message when it is one JSON object, a double field is a JSON number under
exactly its name, and a bigint field is a JSON integer.
"""

from __future__ import annotations

_NUMBER_TYPES = "('BIGINT','UBIGINT','DOUBLE','HUGEINT')"
_INTEGER_TYPES = "('BIGINT','UBIGINT','HUGEINT')"


def is_object(text: str = "t") -> str:
    return f"(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' ELSE false END)"


def number(name: str, text: str = "t") -> str:
    path = f"'$.\"{name}\"'"
    return (
        f"CASE WHEN {is_object(text)} THEN (CASE WHEN json_type({text}, {path}) IN {_NUMBER_TYPES} "
        f"THEN CAST(json_extract({text}, {path}) AS DOUBLE) END) END"
    )


def integer(name: str, text: str = "t") -> str:
    path = f"'$.\"{name}\"'"
    return (
        f"CASE WHEN {is_object(text)} THEN (CASE WHEN json_type({text}, {path}) IN {_INTEGER_TYPES} "
        f"THEN TRY_CAST(json_extract({text}, {path}) AS BIGINT) END) END"
    )


def finite(expr: str) -> str:
    return f"({expr} IS NOT NULL AND NOT isnan({expr}) AND NOT isinf({expr}))"


def records(table: str, key_alias: str = "k") -> str:
    """Distinct records of a topic table with text key and value."""
    return (
        f'SELECT DISTINCT partition, "offset", "timestamp", decode(key) AS {key_alias}, '
        f"decode(value) AS t FROM {table}"
    )


NEWEST_FIRST = '"timestamp" DESC, partition DESC, "offset" DESC'
OLDEST_FIRST = '"timestamp", partition, "offset"'
