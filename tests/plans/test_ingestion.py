"""Test ingestion from real directories. All deliveries, including malformed lines, are synthetic."""

import os

from cohortcast.plans import ingestion
from cohortcast.plans.ingestion.validation import read_validated
from cohortcast.schemas import GRADE_4
from cohortcast.sources.workspace import Workspace
from tests.support.compare import to_sorted_rows
from tests.support.tables import append_file, format_csv_line, make_pupil

HEADER = ",".join(GRADE_4.columns)


def make_csv_record(fiche, **columns):
    return format_csv_line(make_pupil(fiche, "2021", **columns), GRADE_4.columns)


def write_delivery(path, *lines, mtime=1_700_000_000):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    os.utime(path, (mtime, mtime))


def test_validation_splits_valid_and_invalid_rows_idempotently(spark, tables, work):
    exam = {"note_passage_examen_ecriture": 60.0, "resultat_examen": 60.0}
    invalid = make_pupil(
        "faulty", "2023", 1.0, nb_retards_3e=-1.0, nb_absences_motivees_3e=-2.0, **exam
    )
    append_file(
        tables,
        "pupils_g4",
        [
            invalid,
            invalid,
            make_pupil("valid", "2022", 0.0, resultat_final_3e_lire=100.0, **exam),
        ],
    )
    append_file(tables, "pupils_g6", [])
    for _ in range(2):
        ingestion.validate_extracts(spark, tables, work)

    valid, invalid = (
        read_validated(Workspace(spark, work), GRADE_4, outcome)
        for outcome in ("valid", "faulty")
    )
    assert valid.columns == GRADE_4.columns and to_sorted_rows(
        valid.select("fiche")
    ) == [("valid",)]
    assert to_sorted_rows(invalid.selectExpr("inline(faults)")) == [
        ("after_target", "annee"),
        ("label_conflict", "ind_echec_ecriture_examen"),
        ("negative_count", "nb_absences_motivees_3e,nb_retards_3e"),
    ]
