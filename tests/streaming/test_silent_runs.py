"""Test run inactivity alerts on a synthetic status feed delivered in multiple batches."""

import random
from datetime import UTC, datetime, timedelta

from cohortcast.jobs import get_reference_sql
from cohortcast.streaming import stream_silent_run_alerts
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import append_file


def make_event(event_id, run_id, status, offset_seconds):
    event_time = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds)
    return {
        "event_id": event_id,
        "run_id": run_id,
        "run_status": status,
        "event_at": event_time,
    }


def make_events_in_arrival_order():
    """Generate events, some duplicated, with gaps at and one microsecond beyond the timeout and lateness limits."""
    rng, arrivals = random.Random(9), []
    gaps = [
        0,
        1,
        300,
        6800,
        7200,
        7200.000001,
        7500,
        20_000,
        -1,
        -400,
        -600,
        -600.000001,
        -90_000,
    ]
    for run_id in range(60):
        max_time = rng.choice([0, 7200, 30_000])
        for event_index in range(rng.randint(1, 14)):
            event_time = max_time + rng.choice(gaps if event_index else [0])
            event_id = len(arrivals)
            max_time, status = max(max_time, event_time), rng.choice(
                ["Running", "Running", "Completed", "completed", None]
            )
            arrivals += [
                (
                    max_time,
                    event_id,
                    make_event(event_id, str(run_id), status, event_time),
                )
            ] * rng.choice([1, 1, 2])
    return [
        row
        for max_time, _, row in sorted(arrivals, key=lambda arrival: arrival[:2])
        if max_time < 60_000
    ]


def test_alerts_are_evaluated_per_run_with_bounded_state_row_count(spark, tables, work):
    rows = [
        make_event(
            3 * run_id + step, str(run_id), status, run_id + step * (7199 + run_id % 4)
        )
        for run_id in range(4000)
        for step, status in enumerate(
            ["Queued", "Running", "Completed" if run_id % 3 else "Running"]
        )
    ]
    append_file(tables, "run_events", rows)
    alerts_df = stream_silent_run_alerts(spark, tables, work)
    assert_same_rows(
        alerts_df, run_sql(tables, get_reference_sql(stream_silent_run_alerts))
    )
    state_df = (
        spark.read.format("statestore")
        .option("batchId", 0)
        .load(f"{work}/streams/silent_runs/progress")
    )
    assert state_df.count() <= 1024
