"""Per-cohort models, each trained on that cohort's deduplicated labelled history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions.metrics import CONFUSION_COLUMNS, metrics, prediction
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.evaluation import confusion_counts
from cohortcast.operators.grouping import add_row_number
from cohortcast.operators.joins import join_on
from cohortcast.operators.lineage import materialize
from cohortcast.operators.logistic import Trial, fit_models
from cohortcast.operators.scoring import score
from cohortcast.plans.preparation.splits import SUBSET_TEST, SUBSET_TRAIN, assign_splits
from cohortcast.plans.training.selection import (
    PARAM_GRID,
    TRIAL_KEY,
    select_best_trials,
    report_unconverged,
    validate_trials,
)
from cohortcast.schemas import (
    COHORT_KEY,
    GRADE_4,
    IS_HISTORY,
    IS_LABELLED,
    LABEL,
    PROBABILITY,
    ROW_KEY,
    Subject,
)
from cohortcast.sources.current import read_extracts
from cohortcast.sources.workspace import Workspace

# Multipliers of the failure class's balanced weight, in search order.
BETA_GRID = tuple(step / 4 for step in range(1, 13))


def read_labelled_history(
    workspace: Workspace, tables_dir: str, subject: Subject, *extra_cols: str
) -> DataFrame:
    """Read the row key, features and label of the deduplicated labelled history."""
    extracts = read_extracts(workspace.spark, tables_dir, workspace.root, subject)
    history = extracts.filter(f"{IS_HISTORY} AND {IS_LABELLED}")
    return materialize(
        history.select(*ROW_KEY, *subject.features, LABEL, *extra_cols).distinct()
    )


def fit_cohort_logistic(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    subject: Subject = GRADE_4,
) -> DataFrame:
    """Fit and save a regularised, class-balanced model for each cohort, and return its coefficients."""
    workspace = Workspace.open(spark, work_dir)
    fitted_models = fit_models(
        read_labelled_history(workspace, tables_dir, subject),
        COHORT_KEY,
        subject.flags,
        subject.measures,
    )
    models = workspace.table(f"balanced_models/{subject.code}").append(fitted_models)
    report_unconverged(workspace, models, subject)
    coefficients_sql = """inline(array_append(
        transform(terms, t -> struct(t.feature AS term_name, t.weight AS coefficient)),
        struct('intercept' AS term_name, intercept AS coefficient)
    ))"""
    return models.selectExpr("*", coefficients_sql).select(
        *COHORT_KEY,
        "term_name",
        *aliased_exprs(n_rows="n_passed + n_failed"),
        "coefficient",
        "objective",
    )


def tune_and_train_cohort_models(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    subject: Subject = GRADE_4,
) -> DataFrame:
    """Grid-search penalties, failure weights and thresholds on each cohort's validation year to select the best model.

    All trial scores, the selected models and their predictions are written under ``tuning/<subject>``.
    """
    workspace = Workspace.open(spark, work_dir)
    splits = assign_splits(read_labelled_history(workspace, tables_dir, subject))
    train_df, validation_df = (
        splits.filter(F.col("split_name") == name)
        for name in (SUBSET_TRAIN, SUBSET_TEST)
    )
    candidates = materialize(
        fit_models(train_df, COHORT_KEY, subject.flags, subject.measures, PARAM_GRID)
    )
    report_unconverged(workspace, candidates, subject)

    def append_to_table(name: str, df: DataFrame) -> DataFrame:
        return workspace.table(f"tuning/{subject.code}/{name}").append(df)

    trials = append_to_table(
        "trials", validate_trials(candidates, validation_df, subject)
    )
    model_params = candidates.select(
        *TRIAL_KEY, *aliased_exprs(n_fit="n_passed + n_failed"), "intercept", "terms"
    )
    models = append_to_table(
        "models", join_on(select_best_trials(trials), model_params, TRIAL_KEY)
    )
    scored_df = score(validation_df, models, COHORT_KEY, subject.features)
    predictions = append_to_table(
        "predictions",
        scored_df.select(*ROW_KEY, LABEL, PROBABILITY, prediction(F.col("threshold"))),
    )

    validation_years = predictions.select(
        *COHORT_KEY, F.col("annee").alias("validation_year")
    ).distinct()
    return join_on(models, validation_years, COHORT_KEY).select(
        *COHORT_KEY,
        "validation_year",
        "n_fit",
        *aliased_exprs(n_validation="tn + fp + fn + tp", n_failures="fn + tp"),
        *("c", "failure_weight", "threshold"),
        *CONFUSION_COLUMNS,
        "score_pondere",
    )


def tune_failure_weight(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    max_score1: float = 0.25,
    subject: Subject = GRADE_4,
) -> DataFrame:
    """Increase each cohort's failure class weight until the false negative rate is at most ``max_score1``.

    All weights are fitted in a single pass over the rows, each warm-started from the previous solution, which is
    far cheaper than one pass per weight. The attempts up to the first success (or all of them, if none succeeds)
    are written under ``failure_weight/<subject>``, along with the final attempt's model.
    """
    workspace = Workspace.open(spark, work_dir)
    history = read_labelled_history(workspace, tables_dir, subject)
    trials = [Trial(beta=beta) for beta in BETA_GRID]
    models = materialize(
        fit_models(history, COHORT_KEY, subject.flags, subject.measures, trials)
    )
    report_unconverged(workspace, models, subject)

    attempt_cols = [*TRIAL_KEY, "n_passed", "n_failed", "beta", "failure_weight"]
    first_success = F.expr("min(if(reached, trial_no, NULL))").over(
        Window.partitionBy(*COHORT_KEY)
    )
    attempts = workspace.table(f"failure_weight/{subject.code}/attempts").append(
        score(history.filter(f"{LABEL} = 1"), models, COHORT_KEY, subject.features)
        .groupBy(*attempt_cols)
        .agg(*confusion_counts())
        .select(*attempt_cols, *metrics("score1"))
        .withColumn("reached", F.col("score1") <= max_score1)
        .withColumn("last_trial_no", F.coalesce(first_success, F.lit(len(trials) - 1)))
        .filter("trial_no <= last_trial_no")
    )
    final_attempts = attempts.filter("trial_no = last_trial_no")
    workspace.table(f"failure_weight/{subject.code}/models").append(
        join_on(models, final_attempts, TRIAL_KEY, "left_semi")
    )
    return final_attempts.select(
        *COHORT_KEY,
        *aliased_exprs(base_weight="n_passed / n_failed", beta_final="beta"),
        "score1",
        "reached",
    )


def cross_validate_cohort_models(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    n_folds: int = 5,
    subject: Subject = GRADE_4,
) -> DataFrame:
    """Estimate each cohort's balanced accuracy by stratified cross-validation on its history.

    Within each class, rows are ordered by a hash of their key and assigned to folds round-robin. Each fold is
    scored by a class-balanced model whose scaler and weights are fitted only on the other folds. Cohorts with
    fewer than ``n_folds`` rows in either class are excluded.
    """
    workspace = Workspace.open(spark, work_dir)
    hash_order = [F.xxhash64(*ROW_KEY), *ROW_KEY]
    numbered_df = add_row_number(
        read_labelled_history(workspace, tables_dir, subject),
        [*COHORT_KEY, LABEL],
        hash_order,
        "place",
    )
    folds_df = materialize(
        numbered_df.withColumn(
            "fold_no", F.expr(f"int((place - 1) % {n_folds}) + 1")
        ).drop("place")
    )

    fold_key = [*COHORT_KEY, "fold_no"]
    train_df = folds_df.withColumn(
        "fold_no", F.expr(f"explode(array_remove(sequence(1, {n_folds}), fold_no))")
    )
    fitted_models = materialize(
        fit_models(train_df, fold_key, subject.flags, subject.measures)
    )
    models = report_unconverged(workspace, fitted_models, subject).select(
        *fold_key, "intercept", "terms"
    )
    cohort_window = Window.partitionBy(*COHORT_KEY)
    return (
        score(folds_df, models, fold_key, subject.features)
        .groupBy(*fold_key)
        .agg(*confusion_counts())
        .select(
            *fold_key,
            F.expr("sum(tn + fp)").over(cohort_window).alias("n_passed"),
            F.expr("sum(fn + tp)").over(cohort_window).alias("n_failed"),
            *CONFUSION_COLUMNS,
            *metrics("balanced_accuracy"),
        )
        .filter(f"least(n_passed, n_failed) >= {n_folds}")
        .withColumn(
            "balanced_accuracy_cv", F.avg("balanced_accuracy").over(cohort_window)
        )
    )
