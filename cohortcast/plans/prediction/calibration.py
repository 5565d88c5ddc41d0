"""Calibrate risk scores into failure probabilities.

Training upweights the failure class to improve recall, which inflates every probability. At a client's 50% threshold,
far fewer than half of the flagged pupils actually fail. A calibration fitted on the validation year corrects this bias.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.grouping import get_latest_records
from cohortcast.operators.isotonic import apply_isotonic, fit_isotonic
from cohortcast.operators.joins import join_on
from cohortcast.operators.lineage import materialize_table
from cohortcast.schemas import (
    IS_LABELLED,
    LABEL,
    OFFICIAL_SCORES,
    PROBABILITY,
    SUBJECT_COHORT_KEY,
    SUBJECT_ROW_KEY,
    TARGET_SCORES,
    VALIDATION_SCORES,
)
from cohortcast.sources.batches import BatchTable
from cohortcast.sources.current import read_scores
from cohortcast.sources.official import PUBLISHED, WITHDRAWN
from cohortcast.sources.workspace import Workspace

CALIBRATED = "calibrated_probability"

_AS_OF_PREFIX = "as-of-release-"

_FAILURE_REASON_SQL = """CASE
    WHEN n_fit IS NULL THEN 'no validation score has a label'
    WHEN n_fit_failed = 0 THEN 'nobody failed in the validation year'
    WHEN n_fit_failed = n_fit THEN 'nobody passed in the validation year'
END"""


def calibrate_risk_scores(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit a calibration curve on each cohort's validation scores and apply it to the cohort's latest predictions.

    The original scores are not modified. The curves are stored for ``calibrate``, each cohort's Brier score before and
    after calibration is written to ``calibration/report``, and uncalibrated cohorts are quarantined with the reason.
    """
    workspace = Workspace.open(spark, work_dir)

    def read_latest_scores(score_type: str) -> DataFrame:
        return get_latest_records(
            read_scores(spark, tables_dir, work_dir, score_type),
            SUBJECT_ROW_KEY,
            ["scored_at", "score_id"],
        )

    batch_name = f"{_AS_OF_PREFIX}{workspace.official.release_no}"
    curves = _curves_table(workspace).append(
        fit_isotonic(read_latest_scores(VALIDATION_SCORES), SUBJECT_COHORT_KEY),
        batch_name,
    )
    calibrated = materialize_table(
        calibrate(read_latest_scores(TARGET_SCORES), workspace)
    )
    metric_exprs = aliased_exprs(
        n_scores="count(*)",
        n_labelled=f"count({PROBABILITY}) FILTER (WHERE {IS_LABELLED})",
        brier_before=f"avg(pow({PROBABILITY} - {LABEL}, 2))",
        brier_after=f"avg(pow({CALIBRATED} - {LABEL}, 2))",
    )
    cohort_metrics = calibrated.groupBy(*SUBJECT_COHORT_KEY).agg(*metric_exprs)
    with_fit_stats = join_on(
        cohort_metrics, curves.drop("knots", "levels"), SUBJECT_COHORT_KEY, "left"
    )
    report = workspace.table("calibration/report").append(
        with_fit_stats.withColumn("problem", F.expr(_FAILURE_REASON_SQL))
    )
    workspace.set_aside(
        "uncalibrated_cohorts",
        report.filter("problem IS NOT NULL").select(*SUBJECT_COHORT_KEY, "problem"),
    )
    return calibrated.select(
        "score_id", *SUBJECT_ROW_KEY, PROBABILITY, "n_fit", CALIBRATED
    )


def calibrate(scores: DataFrame, workspace: Workspace) -> DataFrame:
    """Add the calibrated probability from each cohort's stored curve, and the curve's sample size ``n_fit``.

    The result is null if the raw probability is missing or the curve was not fitted on both classes. A curve is valid
    only for the model it was fitted for, so trial scores are not calibrated. Neither is a cohort whose scores were
    replaced by training, promotion or a rollback, until it is recalibrated or those changes are reverted.
    """
    calibrated = apply_isotonic(
        scores, _read_current_curves(workspace), SUBJECT_COHORT_KEY, CALIBRATED
    )
    is_valid = F.expr(_FAILURE_REASON_SQL).isNull() & F.col("type_dataset").isin(
        *OFFICIAL_SCORES
    )
    masked = calibrated.withColumn(CALIBRATED, F.when(is_valid, F.col(CALIBRATED)))
    return masked.drop("n_fit_failed").fillna({"n_fit": 0})


def _read_current_curves(workspace: Workspace) -> DataFrame:
    """Read the latest calibration curves, excluding cohorts that have since received scores from another model."""
    table = _curves_table(workspace)
    curves = table.read_newest()
    name = table.batches.newest().name
    changes = workspace.official.changes(
        int(name.removeprefix(_AS_OF_PREFIX)) if name.startswith(_AS_OF_PREFIX) else 0,
        net=True,
    )
    replaced = changes.filter(
        F.col("type_dataset").isin(*OFFICIAL_SCORES)
        & ~F.col("origin").isin(PUBLISHED, WITHDRAWN)
    )
    return join_on(
        curves,
        replaced.select(*SUBJECT_COHORT_KEY).distinct(),
        SUBJECT_COHORT_KEY,
        "left_anti",
    )


def _curves_table(workspace: Workspace) -> BatchTable:
    return workspace.table("calibration/curves")
