"""Per-group correlation matrices using pairwise-complete observations.

One aggregate per column pair would require 11,628 expressions on the wide table. Instead, tasks compute partial
moments for bounded chunks of rows with a few matrix products, and Spark merges them by group and pair.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortcast.functions.missing import nan_to_null_array
from cohortcast.functions.sql import aliased_exprs, string_array_literal
from cohortcast.operators import moments
from cohortcast.settings import BLOCK_CELLS

# Pickle the moments module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(moments)

# Each chunk emits partial moments for every pair, so chunks span several blocks to keep the shuffle small.
_BLOCKS_PER_CHUNK = 8

_MOMENTS_SCHEMA = """
    a int, b int, n bigint, products double,
    origin_a double, origin_b double, offset_a double, offset_b double, squares_a double, squares_b double
"""


def compute_correlations(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the Pearson ``correlation`` and ``n_pairs`` per group and column pair (``feature_a`` < ``feature_b``).

    The correlation is null if either column is constant on the rows where both are present. With many small groups,
    call ``repartition_evenly`` first, so that each chunk holds whole groups rather than a few rows of each.
    """
    features = sorted(columns)
    max_rows = max(
        1, _BLOCKS_PER_CHUNK * BLOCK_CELLS.of(df.sparkSession) // len(features)
    )
    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(_MOMENTS_SCHEMA)]
    )
    compute_moments = partial(
        moments.partial_moments, max_rows=max_rows, schema=to_arrow_schema(schema)
    )
    moments_df = df.select(
        *keys, nan_to_null_array(features).alias("values")
    ).mapInArrow(compute_moments, schema)

    pair_keys = [*keys, "a", "b"]
    # Shift the chunk means to a common origin, taken from the column's values, before merging them.
    common_origin = {
        side: F.expr(f"min(if(n > 0, origin_{side}, NULL))") for side in "ab"
    }
    means = {
        f"mean_{side}": F.col(f"origin_{side}")
        - origin.over(Window.partitionBy(*pair_keys))
        + F.col(f"offset_{side}")
        for side, origin in common_origin.items()
    }

    def build_centred_sum(moment: str, x: str, y: str) -> str:
        return f"sum({moment} + n * mean_{x} * mean_{y}) - try_divide(sum(n * mean_{x}) * sum(n * mean_{y}), sum(n))"

    totals = aliased_exprs(
        n_pairs="sum(n)",
        products=build_centred_sum("products", "a", "b"),
        squares_a=build_centred_sum("squares_a", "a", "a"),
        squares_b=build_centred_sum("squares_b", "b", "b"),
    )
    pearson_sql = """CASE WHEN squares_a > 0 AND squares_b > 0
        THEN greatest(-1D, least(1D, products / sqrt(squares_a) / sqrt(squares_b)))
    END"""
    merged_df = (
        moments_df.withColumns(means)
        .groupBy(*pair_keys)
        .agg(*totals)
        .withColumn("correlation", F.expr(pearson_sql))
    )
    name_cols = aliased_exprs(
        feature_a=f"{string_array_literal(features)}[a]",
        feature_b=f"{string_array_literal(features)}[b]",
    )
    return merged_df.select(*keys, *name_cols, "n_pairs", "correlation")
