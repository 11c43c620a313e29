"""Small helpers for writing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for ``groupBy``, ``agg`` and ``orderBy``."""
    return [F.expr(expression) for expression in expressions]


def text(value: str) -> str:
    """Quote and escape a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over the given strings."""
    return f"{expression} IN ({', '.join(map(text, values))})"


def map_lookup(expression: str, mapping: Mapping[str, str]) -> str:
    """Build a ``CASE`` that maps string keys to result expressions; null if no key matches."""
    branches = " ".join(
        f"WHEN {text(key)} THEN {result}" for key, result in mapping.items()
    )
    return f"CASE {expression} {branches} END"


def matches(expression: str, pattern: str) -> str:
    """Build a full-match regex predicate. Avoids ``$``, which also matches before a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{expression} RLIKE {text(anchored)}"


def pushdown_barrier(expression: str) -> str:
    """Mark an expression as nondeterministic to block predicate pushdown, without changing its value.

    Pushdown inlines every expression that a filter references, so expensive ones would be recomputed.
    """
    return f"IF(spark_partition_id() >= 0, {expression}, NULL)"


def floor_div(expression: str, divisor: int) -> str:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return f"((({expression}) - pmod({expression}, {divisor})) DIV {divisor})"


def ceil_div(expression: str, divisor: int) -> str:
    """Divide using exact integer arithmetic, rounding toward positive infinity."""
    return floor_div(f"({expression}) + {divisor - 1}", divisor)


def int_range(start: str, stop: str) -> str:
    """Build an array of the integers in ``[start, stop)``. Unlike plain ``sequence``, it never counts down."""
    return f"IF(({start}) < ({stop}), sequence({start}, ({stop}) - 1), array())"


def lower_hex(value: str) -> str:
    """Encode bytes as a lowercase hex string."""
    return f"lower(hex({value}))"


def ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
