"""Helpers for writing Spark SQL expressions safely."""

import math
import re
from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for `select` and `agg`."""
    return [
        expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or other punctuation."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Build a full-precision double literal. Infinities are supported."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def string(value: str | None) -> str:
    """Build a string literal. Dollar signs are escaped to prevent Spark's `${name}` variable substitution."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return (
        "'"
        + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match.group()):04x}", value)
        + "'"
    )


def timestamp(value: datetime) -> str:
    """Build a TIMESTAMP_NTZ literal. Like invoice timestamps, `value` must be timezone-naive."""
    if value.tzinfo is not None:
        raise ValueError(f"Expected a time without a zone, got {value.isoformat()}")
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. An empty input evaluates to true."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def case_when(cases: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs, evaluated in order."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def lookup(key: str, mapping: Mapping[int, str]) -> str:
    """Look up an expression by integer key, returning null if the key is not in `mapping`."""
    return (
        "map("
        + ", ".join(f"{map_key}, {value}" for map_key, value in mapping.items())
        + f")[{key}]"
    )
