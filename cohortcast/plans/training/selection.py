"""Per-cohort hyperparameter and threshold selection on a held-out validation year."""

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.metrics import DEFAULT_THRESHOLD, metrics
from cohortcast.operators.evaluation import select_best_threshold, sweep_thresholds
from cohortcast.operators.logistic import Trial
from cohortcast.operators.scoring import score
from cohortcast.schemas import COHORT_KEY, IS_LABELLED, TABLE_SCHEMAS, Subject
from cohortcast.sources.workspace import Workspace

# Strongest regularization first, so ties go to the earlier, simpler model.
PARAM_GRID = tuple(Trial(c, beta) for c in (0.1, 1.0, 10.0) for beta in (1.0, 1.5))

# Used when a cohort has too little history to hold out a validation year.
DEFAULT_PARAMS = Trial(c=1.0, beta=1.0)

TRIAL_KEY = (*COHORT_KEY, "trial_no")


def validate_trials(
    models: DataFrame, validation_df: DataFrame, subject: Subject
) -> DataFrame:
    """Return each trial's hyperparameters and best ``threshold``, with its confusion counts and ``score_pondere``.

    Only cohorts with both classes in their validation data are included. A small validation set often ties across a
    range of thresholds; the one nearest the default is chosen, as the edges would not generalize to another year.
    """
    trial_cols = [*TRIAL_KEY, "c", "beta", "failure_weight"]
    scored = score(
        validation_df.filter(IS_LABELLED), models, COHORT_KEY, subject.features
    )
    sweep = (
        sweep_thresholds(scored, trial_cols)
        .filter("tn + fp > 0")
        .select("*", *metrics("score_pondere"))
    )
    return select_best_threshold(
        sweep, trial_cols, [f"abs(threshold - {DEFAULT_THRESHOLD}D)", "step_no"]
    ).drop("step_no")


def select_best_trials(trial_results: DataFrame) -> DataFrame:
    """Return the best trial for each cohort from the output of ``validate_trials``."""
    return select_best_threshold(trial_results, COHORT_KEY, ["trial_no"])


def report_unconverged(
    workspace: Workspace, models: DataFrame, subject: Subject
) -> DataFrame:
    """Record and warn about stored ``models`` that hit the iteration limit. Return ``models`` unchanged."""
    unconverged = models.filter("NOT converged")
    if not unconverged.isEmpty():
        report_df = unconverged.drop("terms").select(
            F.lit(subject.code).alias("sujet"), F.to_json(F.struct("*"))
        )
        workspace.set_aside(
            "unconverged_fits", report_df.toDF("sujet", "fit"), subject.code
        )
        warnings.warn(
            f"Some fits did not converge; see {workspace.root}/set_aside/unconverged_fits",
            stacklevel=2,
        )
    return models


def to_stored_models(models: DataFrame, subject: Subject) -> DataFrame:
    """Convert cohort models and their ``threshold`` to the stored_models schema, adding a timestamp and model ID."""
    with_metadata = models.withColumns(
        {
            "sujet": F.lit(subject.code),
            "trained_at": F.current_timestamp(),
            "decision_threshold": F.col("threshold"),
        }
    )
    model_id = F.shiftrightunsigned(F.xxhash64("sujet", *COHORT_KEY, "trained_at"), 1)
    return with_metadata.withColumn("model_id", model_id).select(
        *TABLE_SCHEMAS["stored_models"].names
    )
