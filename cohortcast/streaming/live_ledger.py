"""Live ledger updates for in-progress runs, written concurrently by the status stream and a launcher."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.concurrency import run_concurrently
from cohortcast.operators.joins import LookupTable, join_on
from cohortcast.operators.lineage import materialize
from cohortcast.plans.ledger.launching import mark_launched
from cohortcast.plans.ledger.monitoring import apply_statuses, latest_statuses
from cohortcast.plans.ledger.stages import (
    CANCELLED,
    INGESTION,
    STAGES,
    TRAINING,
    Stage,
    open_ledger,
)
from cohortcast.sources.batches import (
    STREAM_PREFIX,
    BatchTable,
    MergedTable,
    unique_name,
)
from cohortcast.sources.ledger_file import LEDGER_COLUMNS, LedgerFile
from cohortcast.sources.workspace import Workspace
from cohortcast.streaming.arrivals import Pace, follow, read_arrivals

# Stage fields that are set when the stage's run finishes.
_OUTCOME_FIELDS = ("est_fait", "code_sortie", "date_execution")


def stream_ledger_status(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Write a new ledger snapshot after each batch of status events, covering both ingestion and training runs.

    The stream's state is the latest event per run. It keeps an undo log of the values that run outcomes overwrote,
    and restores them before reapplying the statuses. A later event can therefore revert an outcome even if another
    writer saved the ledger in between, and stages that other jobs plan or launch in the meantime are preserved.
    """
    workspace = Workspace.open(spark, work_dir)
    ledger = open_ledger(workspace, tables_dir)
    stream_workspace = workspace.subfolder("streams/ledger_status")
    statuses = MergedTable(stream_workspace.table("statuses"), latest_statuses)
    undo_log = stream_workspace.table("overwritten")

    def save_ledger(snapshot_name: str) -> None:
        previous = next(
            (
                snapshot
                for snapshot in ledger.snapshots.complete()
                if snapshot.name.startswith(STREAM_PREFIX)
            ),
            None,
        )

        def reapply_statuses(ledger_df: DataFrame) -> DataFrame:
            if previous and undo_log.exists():
                ledger_df = _revert_run_outcomes(
                    ledger_df, undo_log.read_newest(previous.name)
                )
            updated = _apply_run_outcomes(ledger_df, statuses)
            undo_log.append(
                updated.filter("before != after").select(
                    "plan_order", "before", "after"
                ),
                snapshot_name,
            )
            return updated

        ledger.update(snapshot_name, reapply_statuses)

    def update_ledger(status_updates: DataFrame, batch_name: str) -> None:
        statuses.upsert(batch_name, lambda: status_updates)
        if not ledger.exists(batch_name):
            save_ledger(batch_name)

    follow(
        latest_statuses(read_arrivals(spark, tables_dir, "run_events", pace)),
        update_ledger,
        stream_workspace,
        pace,
    )
    if not ledger.snapshots.newest().name.startswith(STREAM_PREFIX):
        # There are no new events, but the ledger has changed and may reference runs whose events arrived earlier.
        save_ledger(unique_name(f"{STREAM_PREFIX}earlier-events"))
    return ledger.read()


def launch_beside_status_stream(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Launch new ingestions while the status feed is applied, then retry cancelled ones and launch due trainings.

    Both writers update the same ledger, and every interleaving produces the same rows. Retries and trainings wait
    until the feed is drained, because a later event can revert an outcome, so the job terminates and is meant to be
    run repeatedly. ``in_launched`` and ``tp_launched`` flag the stages launched by this or any earlier invocation of
    the job in this workspace.
    """
    if pace.interval:
        raise ValueError(
            "This job acts on the end of the feed, so it cannot keep running"
        )
    workspace = Workspace.open(spark, work_dir)
    ledger = open_ledger(workspace, tables_dir)
    launches = workspace.table("launches")
    run_concurrently(
        spark,
        lambda: stream_ledger_status(spark, tables_dir, workspace.root, pace=pace),
        lambda: _launch_due_stages(ledger, launches, {INGESTION: INGESTION.is_new}),
    )
    is_cancelled = INGESTION.is_pending & F.col(
        INGESTION.column("code_sortie")
    ).eqNullSafe(CANCELLED)
    _launch_due_stages(
        ledger,
        launches,
        {INGESTION: is_cancelled, TRAINING: TRAINING.is_new & INGESTION.is_complete},
    )

    ledger_df = ledger.read()
    launched_runs = LookupTable(
        launches.read().select("run_id", F.lit(True).alias("is_own")), ["run_id"]
    )
    for stage in STAGES:
        joined = launched_runs.attach(
            ledger_df.withColumn("run_id", F.col(stage.column("id_serie")))
        )
        ledger_df = joined.select(
            *ledger_df.columns,
            F.col("is_own").isNotNull().alias(stage.column("launched")),
        )
    return ledger_df


def _launch_due_stages(
    ledger: LedgerFile, launches: BatchTable, due_conditions: dict[Stage, Column]
) -> None:
    """Launch the stages that are due. New run ids are logged first, but only count once committed to the ledger."""

    def launch_all(ledger_df: DataFrame) -> DataFrame:
        launched = ledger_df.withColumn("before", _stage_outcomes())
        for stage, is_due in due_conditions.items():
            launched = mark_launched(launched, stage, is_due)
        new_run_ids = F.array_except(
            _stage_outcomes()["id_serie"], F.col("before.id_serie")
        )
        launches.append(
            launched.select("plan_order", F.explode(new_run_ids).alias("run_id"))
        )
        return launched

    if (
        not launches.exists()
        or not ledger.read()
        .filter(F.array_contains(F.array(*due_conditions.values()), True))
        .isEmpty()
    ):
        ledger.update("launched", launch_all)


def _stage_outcomes() -> Column:
    """Return an array with one struct per stage, holding its run id and outcome fields."""
    fields = ("id_serie", *_OUTCOME_FIELDS)
    return F.array(
        *(
            F.struct(*(F.col(stage.column(name)).alias(name) for name in fields))
            for stage in STAGES
        )
    )


def _apply_run_outcomes(ledger_df: DataFrame, statuses: MergedTable) -> DataFrame:
    """Apply the latest statuses to the ledger, recording each row's ``_stage_outcomes`` in ``before`` and ``after``."""
    updated = materialize(ledger_df.withColumn("before", _stage_outcomes()))
    run_ids = F.array(
        *(F.when(stage.is_watched, F.col(stage.column("id_serie"))) for stage in STAGES)
    )
    monitored_runs = updated.select(
        F.explode(F.array_compact(run_ids)).alias("run_id")
    ).distinct()
    run_statuses = materialize(statuses.read(only=monitored_runs))
    for stage in STAGES:
        updated = apply_statuses(updated, run_statuses, stage)
    return updated.withColumn("after", _stage_outcomes())


def _revert_run_outcomes(ledger_df: DataFrame, undo_log: DataFrame) -> DataFrame:
    """Restore the values that the stream overwrote, for stages that have not been modified since."""
    restored = join_on(ledger_df, undo_log, ["plan_order"], "left")
    for index, stage in enumerate(STAGES):
        previous_values = {
            name: F.col("before")[index][name] for name in _OUTCOME_FIELDS
        }
        restored = stage.update(
            restored,
            _stage_outcomes()[index] == F.col("after")[index],
            **previous_values,
        )
    return restored.select(*LEDGER_COLUMNS)
