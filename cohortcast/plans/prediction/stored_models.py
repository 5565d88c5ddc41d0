"""Read and apply each cohort's current model, which is stored with its scaler and threshold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.metrics import (
    CONFUSION_COLUMNS,
    DEFAULT_THRESHOLD,
    metrics,
    prediction,
)
from cohortcast.functions.missing import nan_to_null_array
from cohortcast.functions.sql import aliased_exprs, string_array_literal
from cohortcast.operators.concurrency import for_each_subject
from cohortcast.operators.evaluation import sweep_thresholds
from cohortcast.operators.grouping import get_latest_records, drop_duplicate_rows
from cohortcast.operators.joins import LookupTable, lookup_join
from cohortcast.operators.lineage import materialize
from cohortcast.operators.scoring import score
from cohortcast.plans.evaluation.thresholds import thresholds_table
from cohortcast.schemas import (
    COHORT_KEY,
    GRADE_4,
    IS_LABELLED,
    IS_TARGET,
    PREDICTION_FILE_SCHEMA,
    PROBABILITY,
    ROW_KEY,
    SUBJECT_COHORT_KEY,
    Subject,
)
from cohortcast.sources.current import read_extracts
from cohortcast.sources.datasets import PREDICTIONS
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace


def read_current_models(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    subject: Subject | None = None,
) -> DataFrame:
    """Read each cohort's official model from the workspace, falling back to the latest one in the input table.

    A model without a threshold uses the one that ``best_threshold`` stored in the workspace.
    """
    models = read_table(spark, tables_dir, "stored_models")
    if work_dir:
        models = _apply_workspace_overrides(models, Workspace(spark, work_dir))
    if subject:
        models = models.filter(F.col("sujet") == subject.code)
    return get_latest_records(models, SUBJECT_COHORT_KEY, ["trained_at", "model_id"])


def _apply_workspace_overrides(models: DataFrame, workspace: Workspace) -> DataFrame:
    models = workspace.official.over_stored_models(models)
    thresholds = thresholds_table(workspace)
    if not thresholds.exists():
        return models
    best_thresholds = thresholds.read_current(SUBJECT_COHORT_KEY).select(
        *SUBJECT_COHORT_KEY, "threshold"
    )
    coalesced = F.expr("coalesce(nanvl(decision_threshold, NULL), threshold)")
    return (
        lookup_join(models, best_thresholds, SUBJECT_COHORT_KEY)
        .withColumn("decision_threshold", coalesced)
        .drop("threshold")
    )


def prediction_column() -> Column:
    """Build the ``prediction`` column using the model's ``decision_threshold``, or the default if it is missing."""
    return prediction(
        F.expr(f"coalesce(nanvl(decision_threshold, NULL), {DEFAULT_THRESHOLD}D)")
    )


def predict(df: DataFrame, models: DataFrame, subject: Subject) -> DataFrame:
    """Return each row's key, ``model_id``, probability and prediction. The last three are null if no model matches."""
    scored = score(df, models, COHORT_KEY, subject.features, "left")
    prediction_expr = F.when(F.expr("model_id IS NOT NULL"), prediction_column()).alias(
        "prediction"
    )
    return scored.select(*ROW_KEY, "model_id", PROBABILITY, prediction_expr)


def predict_with_stored_models(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each cohort's target-year pupils with its current model, and write one CSV result per cohort.

    Cohorts without a model are quarantined, as are terms with an unknown feature, which do not contribute to a score.
    """
    workspace = Workspace.open(spark, work_dir)
    models = materialize(read_current_models(spark, tables_dir, work_dir))

    def predict_and_store(subject: Subject) -> DataFrame:
        subject_models = models.filter(F.col("sujet") == subject.code)
        terms = subject_models.select(
            *COHORT_KEY, "model_id", F.explode("terms.feature").alias("feature")
        )
        unknown_terms = terms.filter(
            f"array_contains({string_array_literal(subject.features)}, feature) IS NOT TRUE"
        )
        workspace.set_aside(f"unknown_terms/{subject.code}", unknown_terms)

        targets = read_extracts(spark, tables_dir, work_dir, subject).filter(IS_TARGET)
        # Duplicate rows get the same score, so deduplicate after scoring, when the rows are narrow.
        predictions = materialize(predict(targets, subject_models, subject).distinct())
        results = predictions.filter("model_id IS NOT NULL").select(
            *PREDICTION_FILE_SCHEMA.names
        )
        workspace.datasets.write(results, subject, PREDICTIONS)
        return predictions

    all_predictions = for_each_subject(spark, predict_and_store)
    workspace.set_aside(
        "cohorts_without_model",
        all_predictions.filter("model_id IS NULL").groupBy(*SUBJECT_COHORT_KEY).count(),
    )
    return all_predictions.filter("model_id IS NOT NULL")


def sweep_stored_models(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    subject: Subject = GRADE_4,
) -> DataFrame:
    """Score each cohort's labelled target-year rows, and compute confusion counts and metrics at 51 thresholds."""
    targets = read_extracts(spark, tables_dir, work_dir, subject).filter(
        f"{IS_TARGET} AND {IS_LABELLED}"
    )
    scored = score(
        targets,
        read_current_models(spark, tables_dir, work_dir, subject),
        COHORT_KEY,
        subject.features,
    )
    metric_exprs = metrics("score1", "score2", "score_pondere", "mcc")
    sweep = sweep_thresholds(scored, [*COHORT_KEY, "model_id"])
    return sweep.select(
        *COHORT_KEY,
        "step_no",
        "model_id",
        "threshold",
        *CONFUSION_COLUMNS,
        *metric_exprs,
    )


def scaler_apply_and_invert(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    subject: Subject = GRADE_4,
) -> DataFrame:
    """Scale and store the target rows for each model term, then inverse-transform the stored values back to marks.

    The output has one row per pupil row and term, since a model may list a measure twice with different scalings.
    """
    targets = (
        read_extracts(spark, tables_dir, work_dir, subject)
        .filter(IS_TARGET)
        .select(*ROW_KEY, *subject.measures)
    )
    cohorts = targets.select(*COHORT_KEY).distinct()
    measures_sql = string_array_literal(subject.measures)
    models = lookup_join(
        read_current_models(spark, tables_dir, work_dir, subject),
        cohorts,
        COHORT_KEY,
        "left_semi",
    )
    # One compact row per non-empty cohort can be broadcast, which avoids shuffling the exploded per-term rows.
    scaler_exprs = aliased_exprs(
        measure_nos=f"transform(terms, term -> int(array_position({measures_sql}, term.feature)))",
        centres="transform(terms, term -> nanvl(term.centre, NULL))",
        spreads="transform(terms, term -> if(term.spread = 0, 1D, nanvl(term.spread, NULL)))",
    )
    scaler_lookup = LookupTable(models.select(*COHORT_KEY, *scaler_exprs), COHORT_KEY)
    values = drop_duplicate_rows(targets, ROW_KEY).select(
        *ROW_KEY, nan_to_null_array(subject.measures).alias("values")
    )
    terms = scaler_lookup.attach(values, "inner").select(
        "*", F.posexplode("measure_nos").alias("place", "measure_no")
    )
    output_exprs = aliased_exprs(
        term_no="place + 1",
        feature=f"element_at({measures_sql}, measure_no)",
        scaled="(element_at(values, measure_no) - centres[place]) / spreads[place]",
    )
    table = Workspace.open(spark, work_dir).table(f"scaled_targets/{subject.code}")
    stored = table.append(
        terms.filter("measure_no > 0").select(*ROW_KEY, *output_exprs)
    )
    with_scaling = scaler_lookup.attach(stored, columns=["centres", "spreads"])
    return with_scaling.selectExpr(
        *stored.columns,
        "scaled * spreads[term_no - 1] + centres[term_no - 1] AS restored",
    )
