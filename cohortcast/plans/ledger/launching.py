"""Launch planned runs in waves to limit concurrency."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.names import dataset_name, experiment_name, run_id
from cohortcast.operators.grouping import running_totals
from cohortcast.operators.lineage import materialize
from cohortcast.plans.ledger.stages import (
    DONE,
    INGESTION,
    LAUNCHED,
    NOT_DONE,
    TRAINING,
    Stage,
    open_ledger,
)
from cohortcast.schemas import LEDGER_COHORT_KEY
from cohortcast.sources.datasets import RAW
from cohortcast.sources.ledger_file import LedgerFile
from cohortcast.sources.workspace import Workspace

DEFAULT_WAVE_SIZE = 10


def is_eligible_for_training() -> Column:
    """Check that training is pending and ingestion either completed successfully or has an unknown status."""
    ingestion_unknown = F.expr(
        f"coalesce(in_est_fait NOT IN ('{NOT_DONE}', '{DONE}'), true)"
    )
    return TRAINING.is_pending & (INGESTION.is_complete | ingestion_unknown)


def mark_launched(
    ledger: DataFrame, stage: Stage, condition: Column, token: str | None = None
) -> DataFrame:
    """Set the stage's experiment name and a new run ID on matching rows, and reset its previous outcome and checks.

    Launches with the same ``token`` produce the same run IDs.
    """
    updates = {
        "nom_experience": experiment_name(stage.code, LEDGER_COHORT_KEY),
        "id_serie": run_id(token or uuid.uuid4().hex, "plan_order"),
        "est_fait": NOT_DONE,
        "code_sortie": LAUNCHED,
        "est_verifie": NOT_DONE,
    }
    if stage is TRAINING:
        updates["est_verifie_par_assistant"] = ""
    return stage.update(ledger, condition, **updates)


def launch(
    ledger: DataFrame,
    stage: Stage,
    is_eligible: Column,
    cap: int = DEFAULT_WAVE_SIZE,
    first_wave_only: bool = False,
) -> DataFrame:
    """Launch each subject's eligible rows in plan order, at most ``cap`` per wave. Other rows get a null ``wave_no``."""
    if cap < 1:
        raise ValueError(f"A wave holds at least one run, not {cap}")
    queued = running_totals(
        ledger, ["sujet"], ["plan_order"], queue_no=is_eligible.cast("int")
    )
    should_launch = (
        is_eligible & (F.col("queue_no") <= cap) if first_wave_only else is_eligible
    )
    with_waves = queued.withColumn(
        "wave_no", F.when(should_launch, F.ceil(F.col("queue_no") / cap))
    ).drop("queue_no")
    return mark_launched(with_waves, stage, F.expr("wave_no IS NOT NULL"))


def _save_launches(
    ledger: LedgerFile,
    stage: Stage,
    is_eligible: Column,
    cap: int,
    first_wave_only: bool,
) -> DataFrame:
    snapshot_name = (
        "ingestions-launched" if stage is INGESTION else "trainings-launched"
    )
    return ledger.update(
        snapshot_name,
        lambda df: materialize(launch(df, stage, is_eligible, cap, first_wave_only)),
    )


def launch_ingest_runs(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    cap: int = DEFAULT_WAVE_SIZE,
    first_wave_only: bool = False,
    ledger_csv: str | None = None,
) -> DataFrame:
    """Launch pending ingestion runs and save the ledger."""
    ledger = open_ledger(Workspace.open(spark, work_dir), tables_dir, ledger_csv)
    return _save_launches(ledger, INGESTION, INGESTION.is_pending, cap, first_wave_only)


def launch_training_runs(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    cap: int = DEFAULT_WAVE_SIZE,
    first_wave_only: bool = False,
    ledger_csv: str | None = None,
) -> DataFrame:
    """Launch pending training runs not blocked by ingestion, save the ledger, and return it with input dataset names."""
    ledger = open_ledger(Workspace.open(spark, work_dir), tables_dir, ledger_csv)
    launched = _save_launches(
        ledger, TRAINING, is_eligible_for_training(), cap, first_wave_only
    )
    return launched.withColumn(
        "dataset_name",
        F.when(F.expr("wave_no IS NOT NULL"), dataset_name(LEDGER_COHORT_KEY, RAW)),
    )
