"""Streaming jobs that process new files as they land in an input table's folder.

By default a job processes the available data and returns; given a ``Pace`` with an interval, it runs continuously.
Restarting with the same ``work_dir`` resumes from the checkpoint. Only the silent-run alerts use a watermark; the
other jobs accept arbitrarily late rows. Replaying a micro-batch is idempotent.
"""

from cohortcast.streaming.deliveries import stream_ingest_deliveries
from cohortcast.streaming.live_ledger import (
    launch_beside_status_stream,
    stream_ledger_status,
)
from cohortcast.streaming.retraining import stream_deliveries_to_predictions
from cohortcast.streaming.run_status import stream_run_timeouts
from cohortcast.streaming.scores import (
    stream_publish_scores,
    stream_score_arriving_pupils,
)
from cohortcast.streaming.silent_runs import stream_silent_run_alerts

__all__ = [
    "launch_beside_status_stream",
    "stream_deliveries_to_predictions",
    "stream_ingest_deliveries",
    "stream_ledger_status",
    "stream_publish_scores",
    "stream_run_timeouts",
    "stream_score_arriving_pupils",
    "stream_silent_run_alerts",
]
