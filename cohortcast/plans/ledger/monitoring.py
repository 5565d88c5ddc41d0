"""Monitor launched runs using the status feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.dates import minute_text, seconds_between
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.grouping import get_latest_records
from cohortcast.operators.joins import join_on, lookup_join
from cohortcast.plans.ledger.stages import (
    CANCELLED,
    DONE,
    FINAL_STATUSES,
    INGESTION,
    NOT_DONE,
    STAGES,
    TRAINING,
    Stage,
    read_current_ledger,
    open_ledger,
)
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace

TIME_LIMIT_SECONDS = 7200


def is_final(status_col: str) -> Column:
    return F.coalesce(F.col(status_col).isin(*FINAL_STATUSES), F.lit(False))


def latest_statuses(events: DataFrame) -> DataFrame:
    """Return each run's latest event by event time, since events can arrive late and out of order."""
    return get_latest_records(
        events.select("run_id", "run_status", "event_at", "event_id"),
        ["run_id"],
        ["event_at", "event_id"],
    )


def apply_statuses(ledger: DataFrame, statuses: DataFrame, stage: Stage) -> DataFrame:
    """Apply final statuses from the latest events to all ledger rows that reference a monitored run of the stage."""
    run_id_col = stage.column("id_serie")
    status_to_code = F.create_map(
        *(F.lit(value) for pair in FINAL_STATUSES.items() for value in pair)
    )
    finished_runs = statuses.filter(is_final("run_status")).select(
        F.col("run_id").alias(run_id_col),
        status_to_code[F.col("run_status")].alias("end_code"),
        minute_text("event_at").alias("end_time"),
    )
    monitored_runs = ledger.filter(stage.is_watched).select(run_id_col).distinct()
    joined = lookup_join(
        ledger,
        join_on(finished_runs, monitored_runs, [run_id_col], "left_semi"),
        [run_id_col],
    )

    exit_code = F.col("end_code")
    should_retry = (exit_code == CANCELLED) & F.lit(stage.retries_cancelled)
    return stage.update(
        joined,
        exit_code.isNotNull(),
        est_fait=F.when(should_retry, NOT_DONE).otherwise(DONE),
        code_sortie=exit_code,
        date_execution=F.col("end_time"),
    ).drop("end_code", "end_time")


def _monitor(
    workspace: Workspace, tables_dir: str, stage: Stage, ledger_csv: str | None
) -> DataFrame:
    ledger = open_ledger(workspace, tables_dir, ledger_csv)
    statuses = latest_statuses(read_table(workspace.spark, tables_dir, "run_events"))
    ledger.update("monitored", lambda df: apply_statuses(df, statuses, stage))
    return ledger.read()


def monitor_ingest_runs(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    ledger_csv: str | None = None
) -> DataFrame:
    """Record the outcomes of launched ingestion runs in the ledger. Cancelled runs stay pending for retry."""
    return _monitor(Workspace.open(spark, work_dir), tables_dir, INGESTION, ledger_csv)


def monitor_training_runs(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    ledger_csv: str | None = None
) -> DataFrame:
    """Record the outcomes of launched training runs in the ledger. Cancelled runs are marked as done."""
    return _monitor(Workspace.open(spark, work_dir), tables_dir, TRAINING, ledger_csv)


def overdue_runs(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    limit_seconds: int = TIME_LIMIT_SECONDS
) -> DataFrame:
    """Return monitored runs that are still unfinished past the time limit, as of the latest event in the feed."""
    events = read_table(spark, tables_dir, "run_events")
    latest_event_at = events.select(F.max("event_at")).scalar()
    overdue = (
        events.groupBy("run_id")
        .agg(
            *aliased_exprs(
                started_at="min(event_at)",
                last_status="max_by(run_status, struct(event_at, event_id))",
            )
        )
        .withColumn("elapsed_seconds", seconds_between("started_at", latest_event_at))
        .filter(~is_final("last_status") & (F.col("elapsed_seconds") > limit_seconds))
    )
    stage_structs = [
        F.struct(
            F.lit(stage.code).alias("stage"),
            F.when(stage.is_watched, F.col(stage.column("id_serie"))).alias("run_id"),
        )
        for stage in STAGES
    ]
    monitored_runs = read_current_ledger(spark, tables_dir, work_dir).select(
        "plan_order", F.inline(F.array(*stage_structs))
    )
    return lookup_join(
        monitored_runs.filter("run_id IS NOT NULL"), overdue, ["run_id"], "inner"
    )
