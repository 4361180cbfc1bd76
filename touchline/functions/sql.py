"""Helpers for converting between Python values, SQL expression strings and columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that do not accept strings."""
    return [F.expr(expression) for expression in expressions]


def evaluate_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns via a generator, since Catalyst would inline a projection into downstream filters."""
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def literal(value: str | int | float) -> str:
    """Format a value as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def sql_literals(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated SQL literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def composite_key(*parts: str) -> str:
    """Build a SQL expression that combines non-null strings into one key, length-prefixed to avoid collisions."""
    return "concat(" + ", ".join(f"length({part}), ':', {part}" for part in parts) + ")"
