"""L2-regularised logistic regression for many groups at once, each with one or more hyperparameter trials.

Spark ML fits one model per job, which does not scale to a model per cohort. Here each group is split into
blocks of bounded size. A single-block group is solved locally in one task. A larger group is warm-started from
the solution of its first block and then takes distributed Newton steps: each block computes a partial gradient
and Hessian, which are summed on the executors. Both paths reach the same optimum, and neither rows nor
coefficients are ever collected to the driver.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortcast.functions.sql import aliased_exprs, quoted, string_array_literal
from cohortcast.operators import newton
from cohortcast.operators.evaluation import class_counts
from cohortcast.operators.grouping import estimate_num_partitions
from cohortcast.operators.joins import LookupTable, join_on, lookup_join
from cohortcast.operators.lineage import materialize, materialize_pass
from cohortcast.operators.scaling import fit_scaler, build_scaler_arrays
from cohortcast.schemas import IS_LABELLED, LABEL
from cohortcast.settings import BLOCK_CELLS, NEWTON_STEPS

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(newton)

# Maximum number of partial sums merged at once. Groups with more blocks use tree aggregation.
_FAN_IN = 32

_SEARCH_STATE_TYPE = "struct<accepted: array<double>, objective: double, candidate: array<double>, converged: boolean>"
_TERMS_TYPE = (
    "array<struct<feature: string, centre: double, spread: double, weight: double>>"
)


class Trial(NamedTuple):
    """Hyperparameters for one fit.

    ``c`` is the inverse regularisation strength. If ``beta`` is set, each pass has weight 1 and the total weight of
    failures is ``beta`` times that of passes. Otherwise classes are balanced: each totals half the row count.
    """

    c: float = 1.0
    beta: float | None = None


def trial_array(trials: Sequence[Trial]) -> Column:
    """Convert trials to an array column of ``struct(c, beta)``."""
    structs = (
        f"struct(double({c}) AS c, double({beta or 'NULL'}) AS beta)"
        for c, beta in trials
    )
    return F.expr(f"array({', '.join(structs)})")


def fit_models(
    df: DataFrame,
    keys: Sequence[str],
    flags: Sequence[str],
    measures: Sequence[str],
    trials: Sequence[Trial] | DataFrame = (Trial(),),
    scaled_by: DataFrame | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Fit a model that predicts failure for each trial of each group that contains both classes.

    The features are the unscaled flags and the robust-scaled measures, with missing values imputed as 0. A scaler
    is fitted on ``df`` unless ``scaled_by`` gives the one already applied. The model minimises the weighted log
    loss plus the sum of squared weights divided by 2c. ``trials`` is either a sequence shared by all groups or a
    DataFrame of the groups to fit, each with its own ``trials`` array.

    ``df`` is scanned several times. Rows are assigned to blocks by a hash of all their columns, so they should be
    distinct. The result has ``keys``, ``n_passed``, ``n_failed``, a zero-based ``trial_no``, ``c``, ``beta``,
    ``pass_weight``, ``failure_weight``, ``objective``, ``converged``, and the ``intercept`` and ``terms`` that
    ``score`` applies to unscaled rows.
    """
    max_steps = max_steps or NEWTON_STEPS.of(df.sparkSession)
    features = [*flags, *measures]
    n_coefficients = len(features) + 1
    labelled_df = df.where(IS_LABELLED)
    scaler = fit_scaler(df, keys, measures) if scaled_by is None else scaled_by
    scaler_arrays = build_scaler_arrays(scaler, keys, measures).selectExpr(
        *keys,
        f"concat(array_repeat(0D, {len(flags)}), centres) AS centres",
        f"concat(array_repeat(1D, {len(flags)}), spreads) AS spreads",
    )
    trainable_groups = join_on(
        scaler_arrays,
        _get_trainable_groups(labelled_df, keys, trials, n_coefficients),
        keys,
    )
    metric_exprs = {
        "most_blocks": "coalesce(max(n_blocks), 0)",
        "n_rows": "coalesce(sum(n_passed + n_failed), 0)",
    }
    groups = LookupTable(trainable_groups, keys, **metric_exprs)

    blocks = _pack_blocks(
        labelled_df, groups, features, is_scaled=scaled_by is not None
    )
    if groups.measured["most_blocks"] <= 1:
        fits = _solve_first_blocks(blocks, groups, n_coefficients, max_steps)
    else:
        blocks = materialize(blocks)
        first_block_fits = materialize(
            _solve_first_blocks(blocks, groups, n_coefficients, max_steps)
        )
        distributed_fits = _run_distributed_newton(
            blocks,
            groups,
            _init_solver_states(groups, first_block_fits, n_coefficients),
            n_coefficients,
            max_steps,
        )
        fits = first_block_fits.where("n_blocks = 1").unionByName(distributed_fits)

    weights_sql = f"slice(search.accepted, 2, {len(features)})"
    return groups.attach(
        fits, "inner", ["n_passed", "n_failed", "centres", "spreads"]
    ).selectExpr(
        *keys,
        *(
            "n_passed",
            "n_failed",
            "trial_no",
            "trial.*",
            "search.objective",
            "search.converged",
        ),
        "search.accepted[0] AS intercept",
        f"CAST(arrays_zip({string_array_literal(features)}, centres, spreads, {weights_sql}) AS {_TERMS_TYPE}) AS terms",
    )


def _get_trainable_groups(
    labelled_df: DataFrame,
    keys: Sequence[str],
    trials: Sequence[Trial] | DataFrame,
    n_coefficients: int,
) -> DataFrame:
    groups = (
        labelled_df.groupBy(*keys)
        .agg(*class_counts())
        .where("n_passed > 0 AND n_failed > 0")
    )
    if isinstance(trials, DataFrame):
        groups = join_on(groups, trials.select(*keys, "trials"), keys)
    else:
        groups = groups.withColumn("trials", trial_array(trials))
    weighted_trials_sql = """transform(trials, t -> struct(
        t.c,
        t.beta,
        if(t.beta IS NULL, (n_passed + n_failed) / (2 * n_passed), 1D) AS pass_weight,
        if(t.beta IS NULL, (n_passed + n_failed) / (2 * n_failed), n_passed / n_failed * t.beta) AS failure_weight
    ))"""
    rows_per_block = max(1, BLOCK_CELLS.of(labelled_df.sparkSession) // n_coefficients)
    n_blocks_sql = f"ceil((n_passed + n_failed) / {rows_per_block})"
    return groups.select(
        *keys,
        "n_passed",
        "n_failed",
        *aliased_exprs(n_blocks=n_blocks_sql, trials=weighted_trials_sql),
    )


def _pack_blocks(
    labelled_df: DataFrame,
    groups: LookupTable,
    features: Sequence[str],
    is_scaled: bool,
) -> DataFrame:
    """Return one row per group and ``block_no``, with its rows serialised into a binary ``block`` column."""
    value_exprs = [f"nanvl(double({quoted(name)}), NULL)" for name in features]
    if not is_scaled:
        value_exprs = [
            f"({value} - centres[{i}]) / spreads[{i}]"
            for i, value in enumerate(value_exprs)
        ]
    cells_sql = f"array(double({LABEL}), {', '.join(f'coalesce({value}, 0D)' for value in value_exprs)})"
    required_columns = map(quoted, dict.fromkeys([*groups.keys, LABEL, *features]))
    hashed_df = labelled_df.selectExpr(*required_columns, "xxhash64(*) AS row_hash")
    joined_df = groups.attach(
        hashed_df,
        "inner",
        ["n_blocks"] if is_scaled else ["n_blocks", "centres", "spreads"],
    )
    vectors = joined_df.select(
        *groups.keys,
        *aliased_exprs(block_no="pmod(row_hash, n_blocks)", cells=cells_sql),
    )
    block_keys = [*groups.keys, "block_no"]
    schema = StructType([*vectors.select(*block_keys).schema]).add("block", "binary")
    # Fitting is CPU-intensive relative to its input size, so partitions must not be coalesced by size.
    n_partitions = estimate_num_partitions(
        labelled_df.sparkSession, groups.measured["n_rows"] * (len(features) + 1)
    )
    return (
        vectors.repartition(n_partitions, *block_keys)
        .groupBy(*block_keys)
        .applyInArrow(newton.pack_block, schema)
    )


def _solve_first_blocks(
    blocks: DataFrame, groups: LookupTable, n_coefficients: int, max_steps: int
) -> DataFrame:
    @F.pandas_udf(f"array<{_SEARCH_STATE_TYPE}>")
    def solve(block: pd.Series, trials: pd.Series) -> pd.Series:
        return newton.solve_blocks(block, trials, n_coefficients, max_steps)

    # With a non-outer explode, Spark would add a filter for empty arrays and evaluate the UDF twice.
    solver_states = F.posexplode_outer(solve("block", "trials")).alias(
        "trial_no", "search"
    )
    return (
        groups.attach(blocks.where("block_no = 0"), "inner", ["n_blocks", "trials"])
        .select(*groups.keys, "n_blocks", "trials", solver_states)
        .selectExpr(
            *groups.keys, "n_blocks", "trial_no", "trials[trial_no] AS trial", "search"
        )
    )


def _init_solver_states(
    groups: LookupTable, first_block_fits: DataFrame, n_coefficients: int
) -> DataFrame:
    """Warm-start each multi-block group and trial. Start from zero if the first block lacks one of the classes."""
    fit_keys = [*groups.keys, "trial_no"]
    fits = groups.rows.where("n_blocks > 1").selectExpr(
        *groups.keys, "n_blocks", "posexplode(trials) AS (trial_no, trial)"
    )
    warm_start_sql = (
        f"if(search.converged, search.accepted, array_repeat(0D, {n_coefficients}))"
    )
    initial_state = F.expr(
        f"CAST(struct({warm_start_sql}, double('Infinity'), {warm_start_sql}, false) AS {_SEARCH_STATE_TYPE})"
    )
    return materialize(
        join_on(
            fits, first_block_fits.select(*fit_keys, "search"), fit_keys, "left"
        ).withColumn("search", initial_state)
    )


def _run_distributed_newton(
    blocks: DataFrame,
    groups: LookupTable,
    fits: DataFrame,
    n_coefficients: int,
    max_steps: int,
) -> DataFrame:
    @F.pandas_udf("array<binary>")
    def compute_block_sums(block: pd.Series, active_fits: pd.Series) -> pd.Series:
        return newton.compute_block_sums(block, active_fits, n_coefficients).map(
            lambda partials: [sums.tobytes() for sums in partials]
        )

    take_newton_step = F.pandas_udf(newton.advance_searches, _SEARCH_STATE_TYPE)
    keys = groups.keys
    fit_keys = [*keys, "trial_no"]
    for _ in range(max_steps):
        unconverged_fits = fits.where("NOT search.converged")
        fits_by_group = unconverged_fits.groupBy(*keys).agg(
            *aliased_exprs(
                open_fits="collect_list(struct(trial_no, trial, search.candidate))"
            )
        )
        partial_sums = (
            lookup_join(blocks, fits_by_group, keys, "inner")
            .select(
                *keys,
                "block_no",
                "open_fits.trial_no",
                compute_block_sums("block", "open_fits").alias("sums"),
            )
            .select(*keys, "block_no", F.inline(F.arrays_zip("trial_no", "sums")))
        )
        fits_with_sums = join_on(
            _pre_aggregate_block_sums(
                partial_sums, fit_keys, groups.measured["most_blocks"]
            ),
            unconverged_fits,
            fit_keys,
        )
        updated_fits = fits_with_sums.withColumn(
            "search", take_newton_step("search", "trial.c", "parts")
        ).drop("parts")
        fits, metrics = materialize_pass(
            fits.where("search.converged").unionByName(updated_fits),
            n_open="count_if(NOT search.converged)",
        )
        if not metrics["n_open"]:
            break
    return fits


def _pre_aggregate_block_sums(
    partial_sums: DataFrame, fit_keys: Sequence[str], n_blocks: int
) -> DataFrame:
    """Tree-aggregate each fit's per-block ``sums`` into at most ``_FAN_IN`` ``parts`` with the same total."""
    add_parts = F.pandas_udf(newton.add_parts, "binary")
    parts = F.collect_list("sums").alias("parts")
    while n_blocks > _FAN_IN:
        grouped_sums = partial_sums.groupBy(
            *fit_keys, *aliased_exprs(block_no=f"block_no DIV {_FAN_IN}")
        ).agg(parts)
        partial_sums = grouped_sums.select(
            *fit_keys, "block_no", add_parts("parts").alias("sums")
        )
        n_blocks = math.ceil(n_blocks / _FAN_IN)
    return partial_sums.groupBy(*fit_keys).agg(parts)
