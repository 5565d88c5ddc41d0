"""Retrain a cohort and publish new official predictions whenever a delivery for it arrives."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.metrics import prediction
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.concurrency import for_each_subject, run_concurrently
from cohortcast.operators.joins import join_on, lookup_join
from cohortcast.operators.lineage import materialize_measuring
from cohortcast.plans.ingestion.extracts import (
    cohorts_ever_delivered,
    ingest_extracts,
    is_extract_of,
)
from cohortcast.plans.ingestion.validation import validate_rows
from cohortcast.plans.training.inputs import with_filled_labels
from cohortcast.plans.training.releases import publish
from cohortcast.plans.training.run import step_table
from cohortcast.plans.training.updates import OFFICIAL, update_cohorts
from cohortcast.schemas import (
    COHORT_KEY,
    IS_TARGET,
    PROBABILITY,
    ROW_KEY,
    SUBJECTS,
    TARGET_SCORES,
    Subject,
)
from cohortcast.sources.batches import IndexedTable
from cohortcast.sources.current import read_delivered, with_exam_marks
from cohortcast.sources.registry import DELIVERY_KEY
from cohortcast.sources.workspace import Workspace
from cohortcast.streaming.arrivals import Pace
from cohortcast.streaming.deliveries import consume_deliveries

_COUNTS = ("delivery_id", "n_invalid", "n_history", "n_history_failed")


def stream_deliveries_to_predictions(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    incoming_dir: str | None = None,
    download_dir: str | None = None,
    quoted_line_breaks: bool = False,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest and validate extracts as they arrive, retrain their cohorts, and return the current predictions.

    Watches ``incoming_dir`` or the ``incoming_lines`` table, like ``stream_ingest_deliveries``. A path's latest
    delivery supersedes earlier ones, even if it is rejected. Each batch reads only the datasets of the affected
    cohorts and retrains those whose valid rows changed. Their official predictions are fully overwritten, or withdrawn
    if the cohort has become empty or untrainable. ``n_invalid`` counts the cohort's quarantined rows, and
    ``n_history`` counts the observed labels that its model was trained on.
    """
    workspace = Workspace.open(spark, work_dir)
    stream_workspace = workspace.subfolder("streams/retraining")
    inbox = IndexedTable(
        stream_workspace.table("lines"),
        stream_workspace.table("delivery_index"),
        DELIVERY_KEY,
    )

    def retrain(subject: Subject, batch_df: DataFrame) -> None:
        # A delivery may span several batches, so re-ingest it with all lines received so far.
        lines = inbox.read_groups(
            batch_df.filter(is_extract_of(subject)).select(*DELIVERY_KEY).distinct()
        )
        if lines is None:
            return
        ingest_extracts(lines, subject, workspace, rejection_empties=True)
        affected_cohorts = cohorts_ever_delivered(
            workspace, subject, batch_df.select("file_path").distinct()
        )
        cohorts, metrics = materialize_measuring(affected_cohorts, n_cohorts="count(*)")
        if metrics["n_cohorts"]:
            rows = with_exam_marks(
                workspace, subject, read_delivered(workspace, subject, cohorts).rows
            )
            valid_rows = (
                validate_rows(workspace, subject, rows, cohorts)
                .filter("is_valid")
                .drop("faults", "is_valid")
            )
            extracts = with_filled_labels(
                valid_rows, workspace, tables_dir, subject, download_dir
            )
            update_cohorts(
                workspace, OFFICIAL, subject, extracts, publish, expected=cohorts
            )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        inbox.append_once(batch_name, lambda: batch_df)
        run_concurrently(
            spark, *(partial(retrain, subject, batch_df) for subject in SUBJECTS)
        )

    consume_deliveries(
        workspace,
        stream_workspace,
        tables_dir,
        incoming_dir,
        process_batch,
        pace,
        quoted_line_breaks,
    )
    return for_each_subject(spark, partial(_get_current_predictions, workspace))


def _get_current_predictions(workspace: Workspace, subject: Subject) -> DataFrame:
    scores = workspace.official.scores().filter(
        f"sujet = '{subject.code}' AND type_dataset = '{TARGET_SCORES}'"
    )
    validated = workspace.validated(subject)
    metrics_table = step_table(workspace, OFFICIAL, subject, "metrics")
    if (
        workspace.registry(subject.code).exists()
        and validated.exists()
        and metrics_table.exists()
    ):
        history_cols = aliased_exprs(
            n_history="n_passed + n_failed", n_history_failed="n_failed"
        )
        counts = join_on(
            metrics_table.read_current(COHORT_KEY).select(*COHORT_KEY, *history_cols),
            validated.groups(),
            COHORT_KEY,
        )
        delivery_ids = (
            read_delivered(workspace, subject)
            .rows.filter(IS_TARGET)
            .select(*ROW_KEY, "delivery_id")
        )
        enriched = lookup_join(
            join_on(scores, delivery_ids, ROW_KEY), counts, COHORT_KEY, "inner"
        )
    else:
        enriched = scores.limit(0).select(
            "*", *aliased_exprs(**dict.fromkeys(_COUNTS, "0L"))
        )
    return enriched.select(
        *ROW_KEY, *_COUNTS, PROBABILITY, "threshold", prediction(F.col("threshold"))
    )
