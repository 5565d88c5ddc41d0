"""Per-group confusion matrices and evaluation curves for scored rows.

The input needs a 0/1 label and a predicted probability. Unlabelled rows are ignored, and a missing probability
never predicts failure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.metrics import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    TOLERANCE,
    is_flagged,
)
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.grouping import get_latest_records, running_totals
from cohortcast.schemas import IS_LABELLED, LABEL, PROBABILITY

# Sweep thresholds are step * 0.02 for steps 0 to 50, computed in double precision.
LAST_STEP = 50
STEP_WIDTH = 0.02

_CLASS_COUNTS = {
    "n_passed": f"count_if({LABEL} = 0)",
    "n_failed": f"count_if({LABEL} = 1)",
}


def class_counts() -> list[Column]:
    """Return aggregate expressions for ``n_passed`` and ``n_failed``."""
    return aliased_exprs(**_CLASS_COUNTS)


def confusion_counts(threshold: Column | float = DEFAULT_THRESHOLD) -> list[Column]:
    """Return aggregate expressions for ``tn``, ``fp``, ``fn`` and ``tp``."""
    flagged = is_flagged(threshold=threshold)
    passed = F.expr(f"{LABEL} = 0")
    failed = F.expr(f"{LABEL} = 1")
    conditions = (
        passed & ~flagged,
        passed & flagged,
        failed & ~flagged,
        failed & flagged,
    )
    return [
        F.count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_COLUMNS, conditions)
    ]


def confusion_sums() -> list[Column]:
    """Return aggregate expressions that sum existing confusion counts."""
    return aliased_exprs(**{name: f"sum({name})" for name in CONFUSION_COLUMNS})


def sweep_thresholds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, ``step_no``, ``threshold`` and the confusion counts for each group at every threshold.

    To avoid replicating rows per threshold, each row is binned by the number of thresholds it exceeds. This gives
    at most 52 bins per group, and their cumulative sums are the counts at every threshold.
    """
    probability = f"coalesce(nanvl({PROBABILITY}, NULL), 0D)"
    nearest_step = f"int(rint(least(greatest({probability}, 0D), 1D) * {LAST_STEP}))"
    n_exceeded = f"{nearest_step} + int({probability} > {nearest_step} * {STEP_WIDTH}D)"
    histogram_df = (
        df.filter(IS_LABELLED)
        .groupBy(*keys, *aliased_exprs(n_exceeded=n_exceeded))
        .agg(*class_counts())
    )

    descending_window = Window.partitionBy(*keys).orderBy(F.desc("n_exceeded"))
    cumulative_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
    group_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each bin covers the steps at which it is the lowest-probability bin still flagged.
    # The highest bin also covers the steps above it, where no rows are flagged.
    step_ranges_df = histogram_df.select(
        *keys,
        "n_exceeded",
        F.lead("n_exceeded", 1, 0).over(descending_window).alias("first_step"),
        (F.row_number().over(descending_window) == 1).alias("is_highest"),
        *(
            F.sum(name).over(cumulative_window).alias(f"{name}_flagged")
            for name in _CLASS_COUNTS
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_all")
            for name in _CLASS_COUNTS
        ),
    )
    steps_df = step_ranges_df.filter("is_highest OR n_exceeded > 0").selectExpr(
        "*",
        f"explode(sequence(first_step, if(is_highest, {LAST_STEP}, n_exceeded - 1))) AS step_no",
    )
    fp, tp = (f"if(step_no < n_exceeded, {name}_flagged, 0)" for name in _CLASS_COUNTS)
    count_cols = aliased_exprs(
        tn=f"n_passed_all - {fp}", fp=fp, fn=f"n_failed_all - {tp}", tp=tp
    )
    return steps_df.select(
        *keys,
        "step_no",
        *aliased_exprs(threshold=f"step_no * {STEP_WIDTH}D"),
        *count_cols,
    )


def select_best_threshold(
    sweep_df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str] = ("step_no",)
) -> DataFrame:
    """Return the sweep row with the lowest ``score_pondere`` per group. Groups without failures are omitted.

    Ties are broken by the numeric expressions in ``tie_breakers``, lowest first.
    """
    min_score = F.min("score_pondere").over(Window.partitionBy(*keys))
    tied_df = (
        sweep_df.withColumn("_least", min_score)
        .filter(f"score_pondere <= _least + {TOLERANCE}")
        .drop("_least")
    )
    return get_latest_records(
        tied_df, keys, [F.expr(f"-({tie_breaker})") for tie_breaker in tie_breakers]
    )


def precision_recall_areas(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute average precision and the area under the precision-recall curve for each group with a failure.

    The curve starts at recall 0 and precision 1 and has a point for every distinct probability.
    """
    points_df = (
        df.filter(f"{IS_LABELLED} AND nanvl({PROBABILITY}, NULL) IS NOT NULL")
        .groupBy(*keys, PROBABILITY)
        .agg(*aliased_exprs(n="count(*)", failed=f"count_if({LABEL} = 1)"))
    )
    curve_df = running_totals(
        points_df,
        keys,
        [F.desc(PROBABILITY)],
        n_so_far=F.col("n"),
        failed_so_far=F.col("failed"),
    )
    precision = "(failed_so_far / n_so_far)"
    previous_precision = (
        "coalesce(try_divide(failed_so_far - failed, n_so_far - n), 1D)"
    )
    agg_exprs = aliased_exprs(
        n_rows="sum(n)",
        n_failed="sum(failed)",
        average_precision=f"try_divide(sum(failed * {precision}), sum(failed))",
        auc_precision_recall=f"try_divide(sum(failed * ({precision} + {previous_precision}) / 2), sum(failed))",
    )
    return curve_df.groupBy(*keys).agg(*agg_exprs).filter("n_failed > 0")
