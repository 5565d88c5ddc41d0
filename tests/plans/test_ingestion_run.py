"""Test validated datasets and the reports and scalers derived from them, using synthetic deliveries."""

from pathlib import Path

import pandas as pd
import pytest

from cohortcast.jobs import JOBS, get_reference_sql
from cohortcast.plans import ingestion, preparation, profiling
from cohortcast.plans.preparation.yearly_scalers import YearlyScalers
from cohortcast.schemas import GRADE_4
from cohortcast.sources.workspace import Workspace
from tests.support.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.support.session import sample_tables_dir
from tests.support.tables import append_file, make_incoming_lines, make_pupil

MARK_COLUMN = "resultat_final_3e_ecrire"
MARK_FEATURE_FILTER = f"feature = '{MARK_COLUMN}'"


def make_pupils_with_marks(year, *marks, **columns):
    return [
        make_pupil(f"{year}-{i}", year, **{MARK_COLUMN: mark}, **columns)
        for i, mark in enumerate(marks)
    ]


def test_redelivery_overwrites_report_and_scalers_for_its_cohort_only(
    spark, empty_tables, work
):
    def run_ingestion():
        report = profiling.ingest_validate_and_report(spark, empty_tables, work).where(
            MARK_FEATURE_FILTER
        )
        return to_sorted_rows(
            report.drop("sujet", "annee_prediction", "moment", "feature")
        )

    superseded_rows = make_pupils_with_marks("2018", 77.0)
    latest_rows = make_pupils_with_marks("2018", 10.0, 50.0, 52.0, 54.0, 56.0, None)
    wrong_client_rows = make_pupils_with_marks("2018", 30.0, id_client="008")
    rows = [
        *superseded_rows,
        *latest_rows,
        *make_pupils_with_marks("2019", 9999.0),
        *make_pupils_with_marks("2021", 100.0),
        *wrong_client_rows,
    ]
    other_client_lines = make_incoming_lines(
        1, make_pupils_with_marks("2018", 20.0, 30.0, id_client="008"), "008"
    )
    append_file(
        empty_tables,
        "incoming_lines",
        [*make_incoming_lines(2, rows), *other_client_lines],
    )
    unchanged = (
        "008",
        "2018",
        2,
        0,
        2,
        30.0,
        30.0,
        30.0,
        30.0,
        30.0,
        30.0,
        0,
        30.0,
        1.0,
    )
    assert run_ingestion() == [
        ("007", "2018", 6, 0, 5, 44.4, 50.0, 52.0, 54.0, 50.0, 56.0, 1, 52.0, 46.0),
        ("007", "2019", 0, 1, 0, None, None, None, None, None, None, 0, 52.0, 46.0),
        (
            "007",
            "2021",
            1,
            0,
            1,
            100.0,
            100.0,
            100.0,
            100.0,
            100.0,
            100.0,
            0,
            53.0,
            90.0,
        ),
        unchanged,
    ]
    boxplots = profiling.feature_boxplots(spark, empty_tables, work).where(
        f"{MARK_FEATURE_FILTER} AND id_client = '007'"
    )
    assert to_sorted_rows(boxplots.select("annee", "n_values")) == [
        ("2018", 5),
        ("2021", 1),
    ]

    append_file(
        empty_tables,
        "incoming_lines",
        make_incoming_lines(
            3, [*make_pupils_with_marks("2021", 60.0), *wrong_client_rows]
        ),
    )
    assert (
        run_ingestion()
        == run_ingestion()
        == [("007", "2021", 1, 0, 1, *[60.0] * 6, 0, 60.0, 1.0), unchanged]
    )
    workspace = Workspace(spark, work)
    scalers = (
        YearlyScalers(workspace, GRADE_4).scalers.read().where(MARK_FEATURE_FILTER)
    )
    assert to_sorted_rows(scalers.select("id_client", "annee", "centre")) == [
        ("007", "2021", 60.0),
        ("008", "2018", 30.0),
    ]
    assert workspace.table("ingestion_report/ERE4P/rows").batches.newest().number == 2


def test_quarantined_rows_are_excluded_from_scalers_and_reports(
    spark, empty_tables, work
):
    append_file(
        empty_tables, "pupils_g4", make_pupils_with_marks("2019", 45.0, 55.0, 9999.0)
    )
    ingestion.validate_extracts(spark, empty_tables, work)
    assert (
        preparation.scaler_fit(spark, empty_tables, work)
        .where(MARK_FEATURE_FILTER)
        .first()
        .spread
        == 10
    )
    means = profiling.feature_means_by_year(spark, empty_tables, work, subject=GRADE_4)
    assert means.where(MARK_FEATURE_FILTER).first().mean_value == 50


@pytest.mark.parametrize("name", profiling.__all__)
def test_every_report_accepts_work_dir(name):
    assert "work_dir" in JOBS[name].__annotations__


def test_incremental_scaler_update_skips_prior_years_and_matches_full_fit(
    spark, tables, work
):
    def write_year_partitions(pdf):
        for year, year_pdf in pdf.groupby("annee"):
            partition_dir = Path(tables, f"pupils_g4.parquet/annee={year}")
            partition_dir.mkdir(parents=True)
            year_pdf.drop(columns="annee").to_parquet(
                partition_dir / "rows.parquet", index=False
            )

    pupils = pd.read_parquet(f"{sample_tables_dir('sf0.001')}/pupils_g4.parquet")
    write_year_partitions(pupils[pupils.annee != "2021"])
    preparation.update_scalers_by_year(spark, tables, work)
    for path in Path(tables).rglob("rows.parquet"):
        path.write_text("made unreadable for the test")
    write_year_partitions(pupils[pupils.annee == "2021"])
    updated = preparation.update_scalers_by_year(spark, tables, work, year="2021")
    assert_same_rows(
        updated,
        run_sql(
            sample_tables_dir("sf0.001"),
            get_reference_sql(preparation.update_scalers_by_year),
        ),
    )
