"""Ledger-driven training runs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.dates import minute_text
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.concurrency import for_each_subject
from cohortcast.operators.joins import join_on, lookup_join
from cohortcast.operators.lineage import materialize_measuring
from cohortcast.plans.ingestion.extracts import store_undelivered
from cohortcast.plans.ledger.launching import mark_launched
from cohortcast.plans.ledger.run_metrics import append_to_metrics_log
from cohortcast.plans.ledger.stages import (
    COMPLETE,
    DONE,
    FAILED,
    INGESTION,
    TRAINING,
    Stage,
    open_ledger,
    get_planned_cohorts,
)
from cohortcast.plans.preparation.cleaning import impute_extracts
from cohortcast.plans.training.inputs import current_extracts
from cohortcast.plans.training.releases import publish
from cohortcast.plans.training.updates import PLANNED, update_cohorts
from cohortcast.schemas import COHORT_KEY, LEDGER_COHORT_KEY, TO_LEDGER_NAMES, Subject
from cohortcast.sources import files
from cohortcast.sources.batches import STREAM_PREFIX
from cohortcast.sources.ledger_file import LEDGER_COLUMNS, LedgerFile
from cohortcast.sources.workspace import Workspace

# Callback that processes a subject's extracts for a set of cohorts and returns one row per cohort.
CohortProcessor = Callable[[Subject, DataFrame], DataFrame]


def run_plan_to_completion(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    ledger_csv: str | None = None,
) -> DataFrame:
    """Process the ledger: ingest pending cohorts, then train and predict for the eligible ones.

    Each stage processes its cohorts in one batch and then saves the ledger. A cohort with no extract or insufficient
    training data is marked as failed without blocking the others. After an interruption, the job resumes from the
    saved ledger and any completed training steps. Running it on a finished ledger is a no-op.

    Unlike the other training jobs, these runs include repeaters. Each run type retrains a cohort only if its data has
    changed since the last run of that type. A cohort's official model comes from its latest release, of any run type.
    """
    workspace = Workspace.open(spark, work_dir)
    open_ledger(workspace, tables_dir, ledger_csv)
    _ingest_pending(workspace, tables_dir)
    outcome_cols = [
        "in_est_fait",
        "in_code_sortie",
        "tp_est_fait",
        "tp_code_sortie",
        "n_predicted",
    ]
    return _train_eligible(workspace, tables_dir).select(
        "plan_order", *LEDGER_COHORT_KEY, *outcome_cols
    )


def _ingest_pending(workspace: Workspace, tables_dir: str) -> None:
    def ingest(subject: Subject, extracts: DataFrame) -> DataFrame:
        store_undelivered(
            workspace, tables_dir, subject, only=extracts.select(*COHORT_KEY).distinct()
        )
        return extracts.groupBy(*COHORT_KEY).agg(*aliased_exprs(n_ingested="count(*)"))

    plan, n_due = _launch_due_rows(workspace.ledger, INGESTION, INGESTION.is_pending)
    if n_due:
        ingestion_results = _process_due_cohorts(workspace, tables_dir, plan, ingest)
        _finish(
            workspace.ledger, INGESTION, ingestion_results, F.expr("n_ingested > 0")
        )


def _train_eligible(workspace: Workspace, tables_dir: str) -> DataFrame:
    def train(subject: Subject, extracts: DataFrame) -> DataFrame:
        imputed_df = impute_extracts(extracts, workspace, subject)
        return update_cohorts(
            workspace, PLANNED, subject, imputed_df, publish, keep_repeaters=True
        ).metrics

    is_ingested = F.col("in_code_sortie").eqNullSafe(COMPLETE)
    plan, n_due = _launch_due_rows(
        workspace.ledger, TRAINING, TRAINING.is_pending & is_ingested
    )
    if not n_due:
        return plan.withColumn("n_predicted", F.lit(None).cast("bigint"))
    training_results = _process_due_cohorts(workspace, tables_dir, plan, train)
    log_exprs = aliased_exprs(
        run_id="tp_id_serie",
        best_threshold="threshold",
        message_err="problem",
        penalty="'l2'",
    )
    append_to_metrics_log(
        workspace,
        training_results.filter("is_due").select("*", *log_exprs),
        _launch_token(workspace.ledger),
    )
    finished_plan = _finish(
        workspace.ledger, TRAINING, training_results, F.expr("n_predicted > 0")
    )
    return finished_plan.withColumn(
        "n_predicted", F.expr("if(is_due, n_predicted, NULL)")
    )


def _launch_token(ledger: LedgerFile) -> str:
    """Return an idempotency token for launching a stage.

    A stage is saved only on completion, so a restart reuses the same run IDs and does not duplicate log entries.
    """
    plan_snapshot = next(
        snapshot
        for snapshot in ledger.snapshots.complete()
        if not snapshot.name.startswith(STREAM_PREFIX)
    )
    return files.fingerprint_paths(ledger.spark, plan_snapshot.path)


def _launch_due_rows(
    ledger: LedgerFile, stage: Stage, is_due: Column
) -> tuple[DataFrame, int]:
    """Return the ledger with the stage marked as launched in rows matching ``is_due``, and the count of those rows."""
    launched_df = mark_launched(
        ledger.read().withColumn("is_due", is_due),
        stage,
        F.col("is_due"),
        _launch_token(ledger),
    )
    plan, observed_metrics = materialize_measuring(
        launched_df, n_due="count_if(is_due)"
    )
    return plan, observed_metrics["n_due"]


def _process_due_cohorts(
    workspace: Workspace, tables_dir: str, plan: DataFrame, processor: CohortProcessor
) -> DataFrame:
    """Run ``processor`` on the extracts of the due cohorts and join its results to their ledger rows."""
    cohorts = get_planned_cohorts(plan.filter("is_due"))

    def process_subject(subject: Subject) -> DataFrame:
        extracts = current_extracts(workspace, tables_dir, subject)
        return processor(
            subject,
            lookup_join(
                extracts,
                cohorts.filter(F.col("sujet") == subject.code),
                COHORT_KEY,
                "left_semi",
            ),
        )

    outcomes = for_each_subject(workspace.spark, process_subject)
    return lookup_join(
        plan, outcomes.withColumnsRenamed(TO_LEDGER_NAMES), LEDGER_COHORT_KEY
    )


def _finish(
    ledger: LedgerFile, stage: Stage, plan: DataFrame, succeeded: Column
) -> DataFrame:
    finished_plan = stage.update(
        plan,
        F.col("is_due"),
        est_fait=DONE,
        code_sortie=F.when(succeeded, COMPLETE).otherwise(FAILED),
        date_execution=minute_text(F.current_timestamp()),
    )
    stage_cols = [name for name in LEDGER_COLUMNS if name.startswith(stage.column(""))]
    outcomes = finished_plan.filter("is_due").select(
        "plan_order", F.struct(*stage_cols).alias("outcome")
    )

    def merge_outcomes(latest_ledger: DataFrame) -> DataFrame:
        """Update only this stage's columns, since other jobs may have saved the ledger while the stage ran."""
        updates = {
            name: F.expr(f"if(outcome IS NULL, {name}, outcome.{name})")
            for name in stage_cols
        }
        return join_on(latest_ledger, outcomes, ["plan_order"], "left").withColumns(
            updates
        )

    ledger.update(f"{stage.code}-finished", merge_outcomes)
    return finished_plan
