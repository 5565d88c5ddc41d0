"""Test concurrent writes to the same ledger from a launcher and the status stream."""

import shutil
from datetime import UTC, datetime

from cohortcast import streaming
from cohortcast.plans.ledger.launching import mark_launched
from cohortcast.plans.ledger.stages import INGESTION, open_ledger
from cohortcast.sources.workspace import Workspace
from tests.support.compare import to_sorted_rows
from tests.support.tables import append_file


def make_plan_row(plan_order, run_id=None):
    cohort = {
        "sujet": "ERE4P",
        "no_organisme": "001",
        "prediction_pour_annee": "2021",
        "prediction_numero": "0",
    }
    return {
        **cohort,
        "plan_order": plan_order,
        "in_nom_experience": run_id and "IN",
        "in_id_serie": run_id,
    }


def make_event(event_id, run_id, status):
    event_time = datetime(2024, 1, event_id, tzinfo=UTC)
    return {
        "event_id": event_id,
        "run_id": run_id,
        "run_status": status,
        "event_at": event_time,
    }


def test_concurrent_writes_from_same_snapshot_do_not_lose_updates(spark, tables, work):
    append_file(tables, "run_ledger", [make_plan_row(1, "running"), make_plan_row(2)])
    append_file(tables, "run_events", [make_event(1, "running", "Completed")])
    ledger = open_ledger(Workspace(spark, work), tables)
    seen_exit_codes = []

    def launch_with_write_conflict(ledger_df):
        seen_exit_codes.append(
            ledger_df.filter("plan_order = 1").first().in_code_sortie
        )
        if len(seen_exit_codes) == 1:
            streaming.stream_ledger_status(spark, tables, work)
        return mark_launched(ledger_df, INGESTION, INGESTION.is_new)

    ledger.update("launched", launch_with_write_conflict)
    assert seen_exit_codes == [None, "Complete"]
    assert to_sorted_rows(ledger.read().select("plan_order", "in_code_sortie")) == [
        (1, "Complete"),
        (2, "0"),
    ]

    # The launcher also saved the terminal status, but a later event must still revert it.
    append_file(tables, "run_events", [make_event(2, "running", "Running")])
    resumed_df = streaming.stream_ledger_status(spark, tables, work)
    assert to_sorted_rows(
        resumed_df.select("plan_order", "in_est_fait", "in_code_sortie")
    ) == [(1, None, None), (2, "0", "0")]
