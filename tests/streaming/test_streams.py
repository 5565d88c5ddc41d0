"""Test streaming jobs with out-of-order input, multiple micro-batches and mid-batch interruptions."""

import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest

from cohortcast import streaming
from cohortcast.plans import ledger
from cohortcast.schemas import TABLE_SCHEMAS
from tests.support.compare import to_sorted_rows
from tests.support.tables import append_file


def test_csv_files_are_ingested_incrementally_from_landing_directory(
    spark, tmp_path, tables, work
):
    def write_incoming_file(path, text):
        file = tmp_path / "incoming" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)

    def run_ingestion():
        return to_sorted_rows(
            streaming.stream_ingest_deliveries(
                spark, tables, work, incoming_dir=str(tmp_path / "incoming")
            )
        )

    write_incoming_file("delivery=1/a_raw.csv", "id,name\n1,old\n")
    write_incoming_file("delivery=1/b_raw.csv.tmp", "id\n")
    assert run_ingestion() == [("a_raw.csv", 1, 1, 2, 1, 0, 0)]
    write_incoming_file("delivery=2/a_raw.csv", "id\n1\n\n2\n")
    assert run_ingestion() == [("a_raw.csv", 2, 2, 1, 2, 0, 1)]


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_returns_no_rows_for_empty_source_directory(spark, tables, name):
    for table in TABLE_SCHEMAS:
        Path(tables, f"{table}.parquet").mkdir(parents=True)
    assert getattr(streaming, name)(spark, tables).isEmpty()


def test_status_stream_preserves_ledger_rows_added_by_other_jobs(spark, tables, work):
    def make_completed_event(event_id, run_id):
        return {
            "event_id": event_id,
            "run_id": run_id,
            "run_status": "Completed",
            "event_at": datetime.now(UTC),
        }

    cohort = {
        "sujet": "ERE4P",
        "no_organisme": "001",
        "prediction_pour_annee": "2021",
        "prediction_numero": "0",
    }
    append_file(
        tables,
        "run_ledger",
        [
            {
                **cohort,
                "plan_order": 1,
                "in_nom_experience": "IN",
                "in_id_serie": "first",
            }
        ],
    )
    append_file(tables, "client_config", [{"id_client": "007", "annee": "2022"}])
    append_file(tables, "run_events", [make_completed_event(1, "first")])
    streaming.stream_ledger_status(spark, tables, work)
    ledger.extend_ledger_from_config(spark, tables, work)
    new_run_id = (
        ledger.launch_ingest_runs(spark, tables, work)
        .filter("wave_no = 1")
        .first()
        .in_id_serie
    )
    append_file(tables, "run_events", [make_completed_event(2, new_run_id)])

    updated_df = streaming.stream_ledger_status(spark, tables, work)
    assert updated_df.count() == 7
    assert {
        row.in_id_serie
        for row in updated_df.filter("in_code_sortie = 'Complete'").collect()
    } == {"first", new_run_id}
