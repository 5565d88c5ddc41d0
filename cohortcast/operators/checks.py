"""Data quality checks that fail a job before bad data produces plausible but incorrect results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.missing import nan_to_null_columns
from cohortcast.functions.sql import aliased_exprs, quoted


class DataError(ValueError):
    """Raised when the data violates a constraint that the job relies on."""


def require_complete(df: DataFrame) -> None:
    """Raise ``DataError`` with per-column counts if any value is null or NaN."""
    null_count_exprs = aliased_exprs(
        **{name: f"count_if({quoted(name)} IS NULL)" for name in df.columns}
    )
    null_counts = (
        df.select(*nan_to_null_columns(df.schema))
        .agg(*null_count_exprs)
        .first()
        .asDict()
    )
    if any(null_counts.values()):
        raise DataError(
            "Missing values: "
            + ", ".join(f"{n} in {name}" for name, n in null_counts.items() if n)
        )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DataError`` with an example if any key is duplicated."""
    duplicate = df.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise DataError(f"Several rows share a key, for example {duplicate.asDict()}")
