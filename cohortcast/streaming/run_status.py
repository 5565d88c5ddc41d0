"""Monitor the status feed for runs that exceed the time limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.dates import seconds_between
from cohortcast.functions.sql import aliased_exprs
from cohortcast.plans.ledger.monitoring import TIME_LIMIT_SECONDS, is_final
from cohortcast.sources.batches import MergedTable
from cohortcast.sources.workspace import Workspace
from cohortcast.streaming.arrivals import Pace, first_arrivals, follow, read_arrivals


def stream_run_timeouts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    limit_seconds: int = TIME_LIMIT_SECONDS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track every run and flag those that exceed the time limit, using the latest event time as the current time.

    After each batch, the latest snapshot of ``streams/run_timeouts/alerts`` has one row per ``timed_out`` run. A run
    can time out without emitting any events, so unfinished runs are re-evaluated in every batch.
    """
    stream_workspace = Workspace.open(spark, work_dir).subfolder("streams/run_timeouts")
    runs = MergedTable(stream_workspace.table("runs"), _merge_runs)
    monitored_runs = stream_workspace.table("watched")
    alerts = stream_workspace.table("alerts")

    def update_alerts(events: DataFrame, batch_name: str) -> None:
        runs.upsert(batch_name, lambda: _events_to_runs(events))

        def get_runs_to_monitor() -> DataFrame:
            run_ids = events.select("run_id")
            if monitored_runs.exists():
                run_ids = run_ids.union(monitored_runs.read_newest().select("run_id"))
            # Also keep the run with the latest event: it provides the current time when a batch has only late events.
            evaluated = _judge(runs.read(only=run_ids.distinct()), limit_seconds)
            return evaluated.filter(
                "timed_out OR ended_at IS NULL OR last_event.event_at = now"
            )

        snapshot = monitored_runs.append_once(batch_name, get_runs_to_monitor)
        alerts.append_once(
            batch_name, lambda: snapshot.filter("timed_out").drop("last_event")
        )

    events = read_arrivals(spark, tables_dir, "run_events", pace).drop("details")
    follow(first_arrivals(events), update_alerts, stream_workspace, pace)
    return _judge(runs.read(), limit_seconds).drop("last_event", "now")


def _events_to_runs(events: DataFrame) -> DataFrame:
    return events.select(
        "run_id",
        *aliased_exprs(
            n_events="1L",
            started_at="event_at",
            last_event="struct(event_at, event_id, run_status)",
        ),
        F.when(is_final("run_status"), F.col("event_at")).alias("ended_at"),
    )


def _merge_runs(parts: DataFrame) -> DataFrame:
    agg_exprs = aliased_exprs(
        n_events="sum(n_events)",
        started_at="min(started_at)",
        ended_at="min(ended_at)",
        last_event="max(last_event)",
    )
    return parts.groupBy("run_id").agg(*agg_exprs)


def _judge(runs: DataFrame, limit_seconds: int) -> DataFrame:
    return (
        runs.withColumn("now", runs.select(F.max("last_event.event_at")).scalar())
        .withColumn("last_status", F.col("last_event.run_status"))
        .withColumn(
            "elapsed_seconds",
            seconds_between("started_at", F.coalesce("ended_at", "now")),
        )
        .withColumn("timed_out", F.col("elapsed_seconds") > limit_seconds)
    )
