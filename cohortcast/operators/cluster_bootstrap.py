"""Poisson cluster bootstrap, which resamples whole units (such as classes) whose members are not independent.

Each draw gives every unit a Poisson(1) weight. The weight is derived from a hash of the unit and the draw number, so
all draws are computed in one pass and task retries are deterministic. Tasks partially aggregate their units for each
draw before the shuffle, so skewed group sizes are safe.
"""

import math
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs, quoted
from cohortcast.operators.grouping import repartition_evenly

# The Poisson(1) CDF scaled to the 32-bit hash range: entry k is the number of hashes that map to a weight <= k.
_POISSON_CDF_THRESHOLDS = [
    round(2**32 * cdf)
    for cdf in accumulate(math.exp(-1) / math.factorial(k) for k in range(12))
]


def add_bootstrap_weights(
    units_df: DataFrame, id_cols: Sequence[str], n_draws: int, seed: int = 0
) -> DataFrame:
    """Return one row per unit and ``draw`` with its ``weight``. Draw 0 is the original sample, with all weights 1."""
    if n_draws < 1:
        raise ValueError("There must be at least one draw")
    # Serialize to JSON first: a multi-column hash skips nulls, so it cannot tell which column a value came from.
    unit_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.to_json(F.struct(*id_cols)))
    when_clauses = " ".join(
        f"WHEN _luck < {cutoff} THEN {weight}"
        for weight, cutoff in enumerate(_POISSON_CDF_THRESHOLDS)
    )
    return (
        units_df.withColumn("_unit", unit_hash)
        .withColumn("draw", F.expr(f"explode(sequence(0, {n_draws}))"))
        .withColumn("_luck", F.shiftrightunsigned(F.xxhash64("_unit", "draw"), 32))
        .withColumn(
            "weight",
            F.expr(
                f"CASE WHEN draw = 0 THEN 1 {when_clauses} ELSE {len(_POISSON_CDF_THRESHOLDS)} END"
            ),
        )
        .drop("_unit", "_luck")
    )


def resampled_sums(
    units_df: DataFrame,
    keys: Sequence[str],
    unit_keys: Sequence[str],
    n_draws: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute the weighted sum of every column not in ``keys`` or ``unit_keys``, per group and ``draw``."""
    sum_exprs = {
        name: f"sum(weight * {quoted(name)})"
        for name in units_df.columns
        if name not in (*keys, *unit_keys)
    }
    weighted_df = add_bootstrap_weights(
        repartition_evenly(units_df, keys), [*keys, *unit_keys], n_draws, seed
    )
    return weighted_df.groupBy(*keys, "draw").agg(*aliased_exprs(**sum_exprs))


def percentile_intervals(
    metrics_df: DataFrame, keys: Sequence[str], confidence_level: float = 0.95
) -> DataFrame:
    """Compute percentile intervals per group and metric as ``metric_name``, ``estimate``, ``low`` and ``high``.

    The input has one row per group and ``draw``, and one column per metric. The bounds are inverted-CDF quantiles of
    the non-null draws. Each group is collected into a single row that holds one value per metric and draw.
    """
    if not 0 < confidence_level < 1:
        raise ValueError(
            f"The coverage must lie between 0 and 1, not {confidence_level}"
        )
    tail = (1 - Decimal(str(confidence_level))) / 2
    metric_structs = ", ".join(f"""struct(
            '{name}' AS metric_name,
            max(if(draw = 0, {quoted(name)}, NULL)) AS estimate,
            sort_array(collect_list(if(draw > 0, {quoted(name)}, NULL))) AS drawn
        )""" for name in metrics_df.columns if name not in (*keys, "draw"))
    bound_sql = "get(drawn, int(ceil({:f}BD * size(drawn))) - 1)"
    return (
        metrics_df.groupBy(*keys)
        .agg(*aliased_exprs(figures=f"array({metric_structs})"))
        .select(*keys, F.inline("figures"))
        .select(
            *keys,
            "metric_name",
            "estimate",
            *aliased_exprs(low=bound_sql.format(tail), high=bound_sql.format(1 - tail)),
        )
    )
