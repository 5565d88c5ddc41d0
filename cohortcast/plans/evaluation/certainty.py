"""Confidence intervals for acceptance verdicts. A small cohort can pass or fail a check through sampling noise."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortcast.functions.metrics import (
    CONFUSION_COLUMNS,
    MIN_MCC,
    metrics,
    threshold_or_default,
    score1_limit,
)
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.bootstrap import bootstrap_intervals
from cohortcast.operators.cluster_bootstrap import percentile_intervals, resampled_sums
from cohortcast.operators.evaluation import confusion_counts, confusion_sums
from cohortcast.operators.joins import join_on
from cohortcast.operators.lineage import materialize
from cohortcast.operators.matching import with_pupil_rows
from cohortcast.plans.evaluation.fairness import BASELINES
from cohortcast.schemas import (
    IS_LABELLED,
    SUBJECT_COHORT_KEY,
    SUBJECT_ROW_KEY,
    VALIDATION_SCORES,
)
from cohortcast.settings import SHUFFLE_PARTITIONS
from cohortcast.sources.current import read_all_pupils, read_scores
from cohortcast.sources.workspace import Workspace

# For each attribute, the group whose miss rate is compared with the baseline group's.
COMPARED_GROUPS = {"sexe": "F", "ind_francophone": "0", "ind_ehdaa": "0"}

# With fewer classes than this, bootstrap samples vary too little to estimate between-class variance.
MIN_CLASSES = 5

_CLASS_KEY = ("annee", "organisme", "ecole", "groupe_repere")
_GAP_ATTRIBUTES = {f"gap_{attribute}": attribute for attribute in BASELINES}


def verdict_confidence_intervals(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    n_draws: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute 95% bootstrap intervals for each cohort's miss rate, MCC and fairness gaps in its validation year.

    ``is_clear`` is true if the acceptance limit (0 for a gap) lies outside the interval, meaning that sampling noise
    is unlikely to change the verdict. The intervals are appended to the ``verdict_intervals`` table.
    """
    cohort_counts = _compute_validation_counts(
        spark, tables_dir, work_dir, SUBJECT_COHORT_KEY
    )
    metric_specs = [
        ("score1", "miss_rate", "array(fn, tp)", "score1_limit"),
        ("mcc", "correlation", "array(tn, fp, fn, tp)", f"{MIN_MCC}D"),
        *((name, "miss_rate_gap", name, "0D") for name in _GAP_ATTRIBUTES),
    ]
    stack_args = ", ".join(
        f"'{name}', '{statistic}', {counts}, {limit}"
        for name, statistic, counts, limit in metric_specs
    )
    metric_counts = (
        # Resampling is CPU-heavy relative to its input size, so partitions must not be coalesced by size.
        cohort_counts.repartition(SHUFFLE_PARTITIONS.of(spark), *SUBJECT_COHORT_KEY)
        .withColumn("score1_limit", score1_limit("moment"))
        .selectExpr(
            *SUBJECT_COHORT_KEY,
            f"stack({len(metric_specs)}, {stack_args}) AS (metric_name, figure, counts, limit_value)",
        )
    )
    metric_key = [*SUBJECT_COHORT_KEY, "metric_name"]
    intervals = bootstrap_intervals(metric_counts, metric_key, n_draws, seed).select(
        *metric_key,
        "estimate",
        "limit_value",
        "low",
        "high",
        *aliased_exprs(is_clear="limit_value NOT BETWEEN low AND high"),
    )
    return Workspace.open(spark, work_dir).table("verdict_intervals").append(intervals)


def verdict_intervals_by_class(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    n_draws: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute 95% cluster bootstrap intervals for each cohort's miss rate, MCC and fairness gaps, resampling classes.

    Classmates share a teacher, so their prediction errors are often correlated, which makes the pupil-level intervals
    of ``verdict_confidence_intervals`` too narrow. The output has the same columns plus ``n_classes``, and ``is_clear``
    is never true with fewer than five classes. Pupils with an unknown class are treated as one class per school.
    The intervals are appended to the ``verdict_intervals_by_class`` table.
    """
    counts = _compute_validation_counts(
        spark, tables_dir, work_dir, [*SUBJECT_COHORT_KEY, *_CLASS_KEY]
    )
    gap_count_cols = aliased_exprs(
        **{f"{gap}_{i}": f"{gap}[{i}]" for gap in _GAP_ATTRIBUTES for i in range(4)}
    )
    class_counts = materialize(
        counts.select(
            *SUBJECT_COHORT_KEY, *_CLASS_KEY, *CONFUSION_COLUMNS, *gap_count_cols
        )
    )

    gap_template = "try_divide({0}_0, {0}_0 + {0}_1) - try_divide({0}_2, {0}_2 + {0}_3)"
    metric_cols = [
        *metrics("score1", "mcc"),
        *aliased_exprs(**{gap: gap_template.format(gap) for gap in _GAP_ATTRIBUTES}),
    ]
    resampled = resampled_sums(
        class_counts, SUBJECT_COHORT_KEY, _CLASS_KEY, n_draws, seed
    ).select(*SUBJECT_COHORT_KEY, "draw", *metric_cols)
    cohort_sizes = class_counts.groupBy(*SUBJECT_COHORT_KEY).agg(
        *aliased_exprs(n_classes="count(*)")
    )
    limit = f"CASE metric_name WHEN 'score1' THEN score1_limit WHEN 'mcc' THEN {MIN_MCC}D ELSE 0D END"
    is_clear = f"nvl2(low, n_classes >= {MIN_CLASSES} AND limit_value NOT BETWEEN low AND high, NULL)"
    intervals = (
        join_on(
            percentile_intervals(resampled, SUBJECT_COHORT_KEY),
            cohort_sizes,
            SUBJECT_COHORT_KEY,
        )
        .withColumn("score1_limit", score1_limit("moment"))
        .select(
            *SUBJECT_COHORT_KEY,
            "metric_name",
            "n_classes",
            "estimate",
            *aliased_exprs(limit_value=limit),
            "low",
            "high",
        )
        .select("*", *aliased_exprs(is_clear=is_clear))
    )
    return (
        Workspace.open(spark, work_dir)
        .table("verdict_intervals_by_class")
        .append(intervals)
    )


def _compute_validation_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None, keys: Sequence[str]
) -> DataFrame:
    """Return each group's validation-year confusion counts and the four counts needed for each fairness gap."""
    scores = read_scores(spark, tables_dir, work_dir, VALIDATION_SCORES).filter(
        IS_LABELLED
    )
    pupil_counts = scores.groupBy(*SUBJECT_ROW_KEY).agg(
        *confusion_counts(threshold_or_default())
    )
    attributes = read_all_pupils(spark, tables_dir, work_dir).select(
        *dict.fromkeys([*SUBJECT_ROW_KEY, *BASELINES])
    )
    gap_exprs = {
        gap: _gap_counts_sql(attribute) for gap, attribute in _GAP_ATTRIBUTES.items()
    }
    return (
        with_pupil_rows(pupil_counts, attributes, "left")
        .groupBy(*keys)
        .agg(*confusion_sums(), *aliased_exprs(**gap_exprs))
    )


def _gap_counts_sql(attribute: str) -> str:
    """Build a SQL array of false negative and true positive counts for the compared group, then the baseline."""
    sums = (
        f"sum(if(has_pupil AND string({attribute}) = '{group}', {count_col}, 0))"
        for group in (COMPARED_GROUPS[attribute], BASELINES[attribute])
        for count_col in ("fn", "tp")
    )
    return f"array({', '.join(sums)})"
