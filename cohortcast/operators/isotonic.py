"""Exact per-group isotonic regression of the label on the probability, for groups of any size.

Uses the pool adjacent violators algorithm (PAVA): each distinct probability starts as its own pool, and adjacent pools
are merged wherever the failure rate does not increase. The result is independent of merge order, so a large group is
split into ordered blocks. Each block is pooled by one task, and the few remaining pools are merged across blocks.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.grouping import add_row_number
from cohortcast.operators.joins import LookupTable
from cohortcast.operators.lineage import materialize_measuring
from cohortcast.schemas import IS_LABELLED, LABEL, PROBABILITY
from cohortcast.settings import BLOCK_CELLS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POOLS_TYPE = "array<struct<low: double, high: double, n: bigint, failed: bigint>>"
_CELLS_PER_POOL = 16
_FAN_IN = 32


def fit_isotonic(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the non-decreasing curve closest to the labels, for each group that has a labelled row with a probability.

    Returns ``keys``, ``n_fit``, ``n_fit_failed``, and the curve's breakpoints as the arrays ``knots`` and ``levels``.
    """
    points_df, metrics = materialize_measuring(
        df.filter(f"{IS_LABELLED} AND nanvl({PROBABILITY}, NULL) IS NOT NULL")
        .groupBy(*keys, PROBABILITY)
        .agg(*aliased_exprs(n="count(*)", failed=f"count_if({LABEL} = 1)")),
        n_points="count(*)",
    )
    pava_udf = F.arrow_udf(_pool_adjacent_violators, _POOLS_TYPE)
    pool_sql = f"array(struct({PROBABILITY} AS low, {PROBABILITY} AS high, n, failed))"
    blocks_df = add_row_number(points_df, keys, [PROBABILITY], "place").select(
        *keys, *aliased_exprs(block_no="place - 1", pools=pool_sql)
    )
    n_blocks = max(metrics["n_points"], 2)
    fan_in = max(BLOCK_CELLS.of(df.sparkSession) // _CELLS_PER_POOL, 2)
    while n_blocks > 1:
        merged_df = blocks_df.groupBy(
            *keys, *aliased_exprs(block_no=f"block_no DIV {fan_in}")
        ).agg(*aliased_exprs(pools="sort_array(flatten(collect_list(pools)))"))
        blocks_df = merged_df.withColumn("pools", pava_udf("pools"))
        n_blocks = -(-n_blocks // fan_in)
        fan_in = _FAN_IN
    curve_cols = aliased_exprs(
        n_fit="aggregate(pools.n, 0L, (total, n) -> total + n)",
        n_fit_failed="aggregate(pools.failed, 0L, (total, n) -> total + n)",
        knots="flatten(transform(pools, p -> array(p.low, p.high)))",
        levels="flatten(transform(pools, p -> array_repeat(p.failed / p.n, 2)))",
    )
    return blocks_df.select(*keys, *curve_cols)


def apply_isotonic(
    df: DataFrame, curves_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the calibrated probability as ``output_col``, plus the curve's columns other than ``knots`` and ``levels``.

    Values are linearly interpolated between knots, which are found by binary search, and clamped to the end values
    outside their range. The result is null if the curve or the probability is missing.
    """
    curve_lookup = LookupTable(
        curves_df, keys, most_knots="coalesce(max(size(knots)), 1)"
    )
    steps = ", ".join(
        str(2**power)
        for power in reversed(range(curve_lookup.measured["most_knots"].bit_length()))
    )
    probability = f"nanvl({PROBABILITY}, NULL)"
    knot_index_sql = f"aggregate(array({steps}), 0, (at, step) -> if(get(knots, at + step) <= {probability}, at + step, at))"
    delta_sql = f"({probability} - knots[_at]) / (knots[_at + 1] - knots[_at]) * (levels[_at + 1] - levels[_at])"
    calibrated_sql = f"""CASE
        WHEN {probability} > knots[_at] AND _at + 1 < size(knots) THEN least(levels[_at] + {delta_sql}, levels[_at + 1])
        WHEN {probability} IS NOT NULL THEN levels[_at]
    END"""
    indexed_df = curve_lookup.attach(df).withColumn("_at", F.expr(knot_index_sql))
    return indexed_df.withColumn(output_col, F.expr(calibrated_sql)).drop(
        "_at", "knots", "levels"
    )


def _pool_adjacent_violators(blocks: pa.Array) -> pa.Array:
    """Merge adjacent pools within each sorted block until their failure rates are strictly increasing."""
    pools = blocks.flatten()
    low, high, n, failed = (field.to_numpy() for field in pools.flatten())
    block_ids = np.repeat(np.arange(len(blocks)), blocks.value_lengths().to_numpy())
    while True:
        rates = failed / n
        run_starts = np.flatnonzero(
            np.r_[True, (block_ids[1:] != block_ids[:-1]) | (rates[1:] > rates[:-1])]
        )
        if len(run_starts) >= len(n):
            break
        block_ids = block_ids[run_starts]
        low = low[run_starts]
        high = np.maximum.reduceat(high, run_starts)
        n = np.add.reduceat(n, run_starts)
        failed = np.add.reduceat(failed, run_starts)
    offsets = pa.array(block_ids.searchsorted(np.arange(len(blocks) + 1)), pa.int32())
    return pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays([low, high, n, failed], fields=list(pools.type)),
    )
