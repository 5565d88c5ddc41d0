"""Alerts for runs that stop reporting to the unbounded status feed.

State is kept only for in-progress runs. The watermark tracks the feed's event time and each run has an event-time
timeout, so a run that never reports again still triggers its alert and is then evicted from state.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.grouping import get_latest_records
from cohortcast.operators.lineage import materialize
from cohortcast.plans.ledger.monitoring import TIME_LIMIT_SECONDS
from cohortcast.plans.ledger.stages import FINAL_STATUSES
from cohortcast.sources.workspace import Workspace
from cohortcast.streaming import run_watch
from cohortcast.streaming.arrivals import Pace, follow, read_arrivals, read_state

cloudpickle.register_pickle_by_value(run_watch)

LATENESS_SECONDS = 600

# All of a run's events in a batch go to a single task, so the batch size must not scale with the cluster.
_BATCH_BYTES = 256 * 2**20

# A call into Python costs far more than evaluating a run, so runs are hashed into buckets that share a call and state.
# Existing checkpoints depend on this value.
_NUM_STATE_BUCKETS = 1024


def stream_silent_run_alerts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    silence_seconds: int = TIME_LIMIT_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Alert when an unfinished run stops reporting, and when an event exceeds the allowed lateness.

    Files must land in the order in which their events arrived. An event is 'late' if it is more than
    ``lateness_seconds`` behind its run or behind earlier batches. An on-time event is 'silent' if its status is not
    final and its run's next on-time event, or the feed's current time, is more than ``silence_seconds`` later.

    After each batch, finalised alerts are appended to ``streams/silent_runs/alerts``, and the counts of late events
    and of runs still in state to ``log``. The result also includes provisional alerts for gaps that already exceed
    the limit but that an on-time event could still fill.
    """
    stream_workspace = Workspace.open(spark, work_dir).subfolder("streams/silent_runs")
    alerts = stream_workspace.table("alerts")
    log = stream_workspace.table("log")
    monitor = run_watch.RunMonitor(
        silence_seconds * 10**6, lateness_seconds * 10**6, frozenset(FINAL_STATUSES)
    )

    def write_batch(findings: DataFrame, batch_name: str) -> None:
        alerts.append_once(
            batch_name, lambda: _to_alerts(findings.where("alert_kind IS NOT NULL"))
        )
        log.append_once(
            batch_name,
            lambda: _build_log_entry(
                findings, log.read_newest() if log.exists() else None
            ),
        )

    events = _with_watermark(
        read_arrivals(spark, tables_dir, "run_events", pace, _BATCH_BYTES),
        lateness_seconds,
    )
    bucketed = events.withColumn(
        "bundle", F.pmod(F.xxhash64("run_id"), F.lit(_NUM_STATE_BUCKETS))
    )
    findings_stream = bucketed.groupBy("bundle").applyInPandasWithState(
        monitor.follow,
        run_watch.FINDINGS_SCHEMA,
        run_watch.STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    follow(findings_stream, write_batch, stream_workspace, pace)

    alerts_df = alerts.read()
    progress = (
        log.read_newest()
        .selectExpr("n_remembered", "unix_micros(feed_time) now")
        .first()
    )
    if progress.n_remembered:
        buffered = read_state(stream_workspace).select(
            "key.run_id", F.inline("value.events")
        )
        overdue = buffered.where(
            F.col("is_waiting") & (F.col("at") < progress.now - monitor.silence)
        )
        alerts_df = alerts_df.unionByName(
            materialize(_to_alerts(overdue.withColumn("alert_kind", F.lit("silent"))))
        )
    # A duplicate that arrives after its run was evicted is flagged as late, even if the original already raised an alert.
    return get_latest_records(alerts_df, ["event_id"], ["alert_kind"])


def _with_watermark(events: DataFrame, lateness_seconds: int) -> DataFrame:
    """Define a watermark on ``event_at`` without dropping late events.

    Spark drops rows whose event-time column is behind the watermark before a stateful function can count them. To
    avoid this, the event-time metadata is moved to a far-future constant column after the watermark is defined.
    """
    watermarked = events.withWatermark("event_at", f"{lateness_seconds} seconds")
    sentinel_time = F.to_timestamp(F.lit("2200-01-01")).alias(
        "never_late", metadata=watermarked.schema["event_at"].metadata
    )
    return watermarked.select(
        "run_id",
        "event_id",
        "run_status",
        F.unix_micros("event_at").alias("at"),
        sentinel_time,
    )


def _to_alerts(findings: DataFrame) -> DataFrame:
    return findings.select(
        "event_id",
        "run_id",
        "run_status",
        F.timestamp_micros("at").alias("event_at"),
        "alert_kind",
    )


def _build_log_entry(
    findings: DataFrame, previous_entry: DataFrame | None
) -> DataFrame:
    rows = findings.select(
        "alert_kind",
        *aliased_exprs(n_remembered="state_change", feed_time="timestamp_micros(at)"),
    )
    if previous_entry is not None:
        rows = rows.unionByName(
            previous_entry.select("n_remembered", "feed_time"), allowMissingColumns=True
        )
    return rows.agg(
        *aliased_exprs(
            n_late="count_if(alert_kind = 'late')",
            n_silent="count_if(alert_kind = 'silent')",
            n_remembered="coalesce(sum(n_remembered), 0)",
            feed_time="max(feed_time)",
        )
    )
