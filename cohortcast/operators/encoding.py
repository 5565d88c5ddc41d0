"""Target encoding of categorical attributes: each category's pupil failure rate minus the rate of its group.

Every category is encoded, however rare. A rare category's encoding would leak a row's own label, so training rows
are assigned to folds and each is encoded using the other folds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs, quoted
from cohortcast.operators.joins import lookup_join
from cohortcast.schemas import LABEL, PUPIL_KEY

# Shrink each category's rate towards the group rate, as if it had this many extra rows at the group average.
_SMOOTHING_ROWS = 50

_N_FOLDS = 5
_FOLD_EXPRESSION = f"int(pmod(xxhash64({', '.join(PUPIL_KEY)}), {_N_FOLDS}))"


def fit_target_encoding(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Fit ``code`` and ``fold_codes`` per group, ``attribute`` and ``value`` on labelled rows. Null is its own category."""

    def build_encoding_sql(condition: str) -> str:
        residual_sum = (
            f"coalesce(sum({LABEL} - group_rate) FILTER (WHERE {condition}), 0D)"
        )
        return f"{residual_sum} / (count_if({condition}) + {_SMOOTHING_ROWS})"

    with_group_rate_df = lookup_join(
        df, df.groupBy(*keys).agg(*aliased_exprs(group_rate=f"avg({LABEL})")), keys
    )
    out_of_fold_sql = ", ".join(
        build_encoding_sql(f"fold != {fold}") for fold in range(_N_FOLDS)
    )
    return (
        with_group_rate_df.withColumn("fold", F.expr(_FOLD_EXPRESSION))
        .unpivot(
            [*keys, "fold", LABEL, "group_rate"], list(attributes), "attribute", "value"
        )
        .groupBy(*keys, "attribute", "value")
        .agg(
            *aliased_exprs(
                code=build_encoding_sql("true"), fold_codes=f"array({out_of_fold_sql})"
            )
        )
    )


def apply_target_encoding(
    df: DataFrame,
    encodings_df: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    *,
    out_of_fold: bool = False,
) -> DataFrame:
    """Add an ``<attribute>_code`` column for each attribute. Unseen categories are encoded as 0, the group average.

    Set ``out_of_fold`` for the rows that the encodings were fitted on, to prevent target leakage.
    """
    source_col, code_sql = (
        ("fold_codes", f"_code[{_FOLD_EXPRESSION}]")
        if out_of_fold
        else ("code", "_code")
    )
    # Each join copies rows column by column, so pack the columns that no join reads into a single struct.
    required_cols = {
        *keys,
        *attributes,
        *PUPIL_KEY,
        *(f"{name}_code" for name in attributes),
    }
    packed_cols = [name for name in df.columns if name not in required_cols]
    output_cols = dict.fromkeys([*df.columns, *(f"{name}_code" for name in attributes)])
    df = df.withColumn(
        "_carried", F.expr(f"struct({', '.join(map(quoted, packed_cols))})")
    ).drop(*packed_cols)
    for name in attributes:
        lookup_df = encodings_df.filter(F.col("attribute") == name).select(
            *keys, *aliased_exprs(**{name: "value"}, _code=source_col)
        )
        joined_df = lookup_join(df, lookup_df, [*keys, name])
        df = joined_df.withColumn(
            f"{name}_code", F.expr(f"coalesce({code_sql}, 0D)")
        ).drop("_code")
    return df.selectExpr(
        *(
            f"_carried.{quoted(name)}" if name in packed_cols else quoted(name)
            for name in output_cols
        )
    )
