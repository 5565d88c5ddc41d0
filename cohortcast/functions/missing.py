"""Normalize missing values. Inputs may use null or NaN; jobs and their results always use null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from cohortcast.functions.sql import quoted


def nan_to_null(name: str) -> Column:
    """Replace NaN with null, preserving the column name."""
    return F.expr(f"nanvl({quoted(name)}, NULL) AS {quoted(name)}")


def nan_to_null_columns(schema: StructType) -> list[Column | str]:
    """Return all columns of the schema, replacing NaN with null in floating-point columns."""
    return [
        (
            nan_to_null(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType))
            else f.name
        )
        for f in schema
    ]


def nan_to_null_array(names: Iterable[str]) -> Column:
    """Combine numeric columns into an array of doubles, replacing NaN with null."""
    return F.expr(
        "array("
        + ", ".join(f"nanvl(double({quoted(name)}), NULL)" for name in names)
        + ")"
    )
