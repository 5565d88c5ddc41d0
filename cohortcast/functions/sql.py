"""Helpers for building expressions from SQL strings.

Every ``Column`` method call is a round trip to the JVM, which adds up to seconds on a 170-column table.
Wide projections and long formulas are therefore written as SQL strings and parsed once.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL array literal of escaped strings."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "array(" + ", ".join(f"'{value}'" for value in escaped) + ")"


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return an aliased column for each ``name="SQL expression"``, for use in ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]
