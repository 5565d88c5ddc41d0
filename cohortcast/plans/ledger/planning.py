"""Add planned runs to the run ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.names import dataset_name, experiment_name
from cohortcast.functions.sql import string_array_literal
from cohortcast.operators.grouping import add_row_number
from cohortcast.operators.joins import join_on
from cohortcast.operators.lineage import materialize
from cohortcast.plans.ledger.launching import DEFAULT_WAVE_SIZE
from cohortcast.plans.ledger.stages import (
    NOT_DONE,
    TRAINING,
    read_current_ledger,
    open_ledger,
    get_planned_cohorts,
)
from cohortcast.schemas import (
    LEDGER_COHORT_KEY,
    MOMENTS,
    SUBJECT_COHORT_KEY,
    SUBJECTS,
    TO_LEDGER_NAMES,
    YEAR_WITHOUT_EXAM,
)
from cohortcast.sources.datasets import RAW
from cohortcast.sources.ledger_file import LEDGER_COLUMNS
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace

_FLAGS = (
    "in_est_fait",
    "in_est_verifie",
    "tp_est_fait",
    "tp_est_verifie",
    "tp_est_verifie_par_assistant",
)


def get_configured_cohorts(config: DataFrame) -> DataFrame:
    """Return the cohorts for both subjects and all three moments of every configured client and year."""
    return (
        config.select("id_client", F.col("annee").alias("annee_prediction"))
        .distinct()
        .withColumn(
            "sujet",
            F.expr(
                f"explode({string_array_literal(subject.code for subject in SUBJECTS)})"
            ),
        )
        .withColumn("moment", F.expr(f"explode({string_array_literal(MOMENTS)})"))
        .select(*SUBJECT_COHORT_KEY)
    )


def extend_ledger(ledger: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Append a row flagged ``is_new`` for each cohort missing from the ledger, ordered after the existing rows."""
    missing = join_on(
        cohorts, get_planned_cohorts(ledger), SUBJECT_COHORT_KEY, "left_anti"
    ).withColumnsRenamed(TO_LEDGER_NAMES)
    max_plan_order = ledger.selectExpr("coalesce(max(plan_order), 0)").scalar()
    defaults = {
        name: F.lit(NOT_DONE if name in _FLAGS else "")
        for name in LEDGER_COLUMNS
        if name not in LEDGER_COHORT_KEY
    }
    defaults |= {"plan_order": max_plan_order + F.col("new_no"), "is_new": F.lit(True)}
    new_rows = (
        add_row_number(missing, [], LEDGER_COHORT_KEY, "new_no")
        .withColumns(defaults)
        .drop("new_no")
    )
    return ledger.withColumn("is_new", F.lit(False)).unionByName(new_rows)


def extend_ledger_from_config(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add a run for every configured client, year, subject and moment missing from the ledger, then save the ledger."""
    ledger = open_ledger(Workspace.open(spark, work_dir), tables_dir)
    configured_cohorts = get_configured_cohorts(
        read_table(spark, tables_dir, "client_config")
    )
    return ledger.update(
        "extended",
        lambda ledger_df: materialize(extend_ledger(ledger_df, configured_cohorts)),
    )


def plan_imputation_runs(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    cap: int = DEFAULT_WAVE_SIZE,
) -> DataFrame:
    """Queue a nested run to predict the year without an exam for each pending training run of a later year.

    A nested run reuses its parent run's dataset, so it needs no separate ingestion. Only the first ``cap`` runs per
    subject are flagged ``launch_now``.
    """
    parent_runs = read_current_ledger(spark, tables_dir, work_dir).filter(
        TRAINING.is_pending
    )
    parent_runs = parent_runs.filter(F.col("prediction_pour_annee") > YEAR_WITHOUT_EXAM)
    nested_cohort = [
        "sujet",
        "no_organisme",
        F.lit(YEAR_WITHOUT_EXAM),
        "prediction_numero",
    ]
    runs = parent_runs.select(
        "plan_order",
        *LEDGER_COHORT_KEY,
        experiment_name(TRAINING.code, nested_cohort).alias("experiment_name"),
        dataset_name(LEDGER_COHORT_KEY, RAW).alias("dataset_name"),
    )
    return add_row_number(runs, ["sujet"], ["plan_order"], "queue_no").withColumn(
        "launch_now", F.col("queue_no") <= cap
    )
