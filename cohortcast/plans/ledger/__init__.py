"""Jobs for the ledger, which tracks planned ingestion and training runs and their outcomes."""

from cohortcast.plans.ledger.edits import merge_edited_ledger
from cohortcast.plans.ledger.history import ledger_change_history
from cohortcast.plans.ledger.launching import launch_ingest_runs, launch_training_runs
from cohortcast.plans.ledger.monitoring import (
    monitor_ingest_runs,
    monitor_training_runs,
    overdue_runs,
)
from cohortcast.plans.ledger.planning import (
    extend_ledger_from_config,
    plan_imputation_runs,
)

__all__ = [
    "extend_ledger_from_config",
    "launch_ingest_runs",
    "launch_training_runs",
    "ledger_change_history",
    "merge_edited_ledger",
    "monitor_ingest_runs",
    "monitor_training_runs",
    "overdue_runs",
    "plan_imputation_runs",
]
