"""The smallest sample tables, extended with edge cases that real input may contain.

All data added here is synthetic, including the deliberately malformed CSV lines.
"""

import random
from datetime import UTC, datetime, timedelta
from math import nan
from pathlib import Path

from cohortcast.schemas import (
    GRADE_4,
    GRADE_6,
    LABEL,
    PREDICTION_FILE_SCHEMA,
    PROBABILITY,
    ROW_KEY,
    TABLE_SCHEMAS,
    Subject,
)
from tests.support.tables import (
    append_file,
    format_csv_line,
    make_pupil,
    read_rows,
    shuffle_and_split,
)

EDGE_CASE_CLIENT_IDS = ("", "É/ 7%", "007")

# 02:30 on this date does not exist in Montreal local time because of the DST transition.
_DST_TRANSITION = datetime(2024, 3, 10, 2, 30, 59, 999_999, tzinfo=UTC)


def write_edge_case_tables(sample_dir: str, tables_dir: Path) -> None:
    """Add edge cases to the sample tables and write each table as three files of shuffled rows."""
    tables = {name: read_rows(sample_dir, name) for name in TABLE_SCHEMAS}
    rng = random.Random(11)
    for subject in (GRADE_4, GRADE_6):
        pupils = _make_pupils(subject, rng)
        tables[subject.table] += (
            pupils + pupils[::2] + [pupils[-1]] * (len(tables[subject.table]) // 2)
        )
        tables["risk_scores"] += _scores(subject, pupils, rng)
        tables["exam_results"] += _make_exam_results(subject, pupils, rng)
        tables["stored_models"] += _models(subject)
        tables["incoming_lines"] += _deliveries(subject)
        tables["download_lines"] += _make_downloads(subject, pupils)
    tables["client_config"] += _make_configuration()
    tables["run_ledger"] += _make_ledger(rng)
    tables["run_events"] += _make_events()
    tables["run_metrics"] += _make_metrics()

    for name in (
        "risk_scores",
        "exam_results",
        "stored_models",
        "run_ledger",
        "run_events",
        "run_metrics",
    ):
        for row_id, row in enumerate(tables[name]):
            row.setdefault(TABLE_SCHEMAS[name].names[0], row_id)
    for name in ("exam_results", "run_events", "run_metrics"):
        tables[name] += [tables[name][-1]] * (len(tables[name]) // 2)
    for name, rows in tables.items():
        for part in shuffle_and_split(rows, 3):
            append_file(tables_dir, name, part)


def _make_pupils(subject: Subject, rng: random.Random) -> list[dict]:
    marks = [None, nan, -0.1, 0.0, 59.0, 59.5, 73.0, 73.5, 100.0, 100.1]
    rows_by_key = {}
    for client, moment in zip(EDGE_CASE_CLIENT_IDS, "212"):
        for _ in range(110):
            row = make_pupil(
                str(rng.randrange(70)),
                rng.choice(["2018", "2019", "2020", "2021", "2022", "2022", "2023"]),
                rng.choice([0.0, 0.0, 1.0, 1.0, None, nan]),
                subject,
                id_client=client,
                moment=moment,
                ecole=rng.choice([None, "", "01"]),
                groupe_repere=rng.choice([None, "01", 'a,"b"']),
                sexe=rng.choice([None, "", "M", "m", "F"]),
                ind_ehdaa=rng.randrange(2),
            )
            # The second-term mark is always missing, and one client is also missing the first-term mark.
            row[subject.writing_marks[0]] = rng.choice(marks)
            row[subject.writing_marks[1]] = rng.choice(marks if client else [None, nan])
            row[subject.writing_marks[2]] = rng.choice([None, nan])
            unset_measures = [name for name in subject.measures if name not in row]
            row[unset_measures[0]] = 0.1
            row[unset_measures[1]] = rng.gauss(5000, 1)
            row[unset_measures[2]] = rng.gauss(0, 0.01)
            rows_by_key[tuple(row[name] for name in ROW_KEY)] = row
    return [
        make_pupil("1", "2023", 1.0, subject, id_client="only-later-years"),
        make_pupil("1", "2022", 1.0, subject, id_client="no-history"),
        make_pupil("1", "2021", 0.0, subject, id_client="one-class"),
        make_pupil("2", "2022", 0.0, subject, id_client="one-class"),
        *rows_by_key.values(),
        make_pupil("copied", "2021", 1.0, subject, moment="2"),
    ]


def _scores(subject: Subject, pupils: list[dict], rng: random.Random) -> list[dict]:
    probabilities = [None, nan, 0.0, 0.02, 0.06, 0.5, 0.7, 35 * 0.02, 0.82, 0.94, 1.0]
    return [
        {
            **{name: row.get(name) for name in ROW_KEY},
            "moment": rng.choice([row["moment"], row["moment"], "0", "1"]),
            "sujet": subject.code,
            "type_dataset": rng.choice(
                ["Test", "Prediction", "Prediction", "StagingPrediction", "test"]
            ),
            LABEL: rng.choice([0.0, 1.0, 1.0, None, nan]),
            PROBABILITY: rng.choice(probabilities),
            "scored_at": datetime(2023, 6, 30, 23, 59, tzinfo=UTC)
            + timedelta(minutes=rng.randrange(3)),
        }
        for row in rng.choices(pupils, k=700) + [pupils[5]] * 300
    ]


def _make_exam_results(
    subject: Subject, pupils: list[dict], rng: random.Random
) -> list[dict]:
    return [
        {
            **{name: row[name] for name in ("organisme", "fiche", "annee")},
            "sujet": subject.code,
            "note_passage_examen_ecriture": rng.choice([60.0, 60.0, 60.0, None, nan]),
            "resultat_examen": rng.choice([20.0, 59.5, 60.0, None, nan]),
            "marked_at": _DST_TRANSITION + timedelta(days=rng.randrange(2)),
        }
        for row in rng.choices(pupils, k=400)
    ]


def _models(subject: Subject) -> list[dict]:
    def make_term(feature, centre=60.0, spread=50.0, weight=-1.5) -> dict:
        return {
            "feature": feature,
            "centre": centre,
            "spread": spread,
            "weight": weight,
        }

    mark_col = subject.writing_marks[0]
    edge_case_terms = [
        None,
        make_term(None),
        make_term(mark_col),
        make_term(mark_col, centre=70.0, weight=1.5),
        make_term(mark_col, spread=0.0, weight=0.013),
        *(
            make_term(mark_col, **{field: missing})
            for field in ("centre", "spread", "weight")
            for missing in (None, nan)
        ),
        *(
            make_term(name)
            for name in (
                mark_col.upper(),
                LABEL,
                subject.exam_mark,
                "ind_ehdaa",
                "age_30_septembre",
            )
        ),
    ]
    models = [
        ("", "2", [], None),
        ("É/ 7%", "1", [make_term(mark_col, weight=0.0)], 0.0),
        ("007", "2", [make_term(mark_col)], 0.2),
    ]
    return [
        {
            **{
                "sujet": subject.code,
                "id_client": client,
                "annee_prediction": "2022",
                "moment": moment,
            },
            **{
                "trained_at": _DST_TRANSITION,
                "intercept": 0.0,
                "decision_threshold": threshold,
                "terms": terms,
            },
        }
        for client, moment, terms, threshold in [
            *models,
            ("007", "2", edge_case_terms, nan),
        ]
    ]


def _deliveries(subject: Subject) -> list[dict]:
    def make_record(**overrides) -> str:
        return format_csv_line(
            {**make_pupil("0001", "2021", 1.0, subject), **overrides}, subject.columns
        )

    header = ",".join(subject.columns)
    mark_col = subject.writing_marks[0]
    records = [
        *(
            make_record(**{mark_col: text})
            for text in (
                "NaN",
                "nan",
                "1e3",
                " 12",
                "12.",
                ".5",
                "1,5",
                "-0.50",
                "１２",
                "7 ",
            )
        ),
        *(
            make_record(age_30_septembre=text)
            for text in ("", "NaN", "9.0", "09", "-9", "9" * 18, "9" * 19)
        ),
        *(
            make_record(ecole=text)
            for text in ("NaN", " ", '"', ",", 'É "x", y' * 3000)
        ),
        make_record(fiche=""),
        make_record().replace("007", '"007"'),
        make_record() + ",",
        make_record()[:40],
        "",
        header,
    ]
    path = f"in coming/{subject.code}_007_2022_0_raw.csv"
    files = [
        (path, [header, *records[:5], make_record(fiche="gone")]),
        (path, [header.replace("fiche,annee", "annee,fiche"), *records[3:8]]),
        (path, [header, *records, *[make_record()] * 150]),
        (
            f"_other/{subject.code}_007_2022_0_raw.csv",
            [header, make_record(id_client="stray")],
        ),
        (f"{subject.code}_raw.csv", [header, make_record(id_client="unnamed")]),
        (f"x/{subject.code}_008_2022_0_raw.csv", ["", "one field", "two,fields"]),
        (
            f"x/{subject.code}_009_2022_0_raw.csv",
            [f'{mark_col},"{mark_col}",', "1,x,01", "y,z,"],
        ),
        (f"x/{subject.code}_010_2022_0_raw.CSV", [header, make_record()]),
        (f"x/{subject.code.lower()}_011_2022_0_raw.csv", [header]),
    ]
    return [
        {
            "delivery_id": delivery_id,
            "file_path": path,
            "delivered_at": _DST_TRANSITION,
            "line_no": line_no,
            "line_text": text,
        }
        for delivery_id, (path, lines) in enumerate(files, start=len(subject.columns))
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_downloads(subject: Subject, pupils: list[dict]) -> list[dict]:
    predictions = ["0.0", "1.0", "1", "", "1.0", "1e0"]
    records = [
        format_csv_line(
            {**row, "prediction": predictions[index % 6], PROBABILITY: "0.25"},
            PREDICTION_FILE_SCHEMA.names,
        )
        for index, row in enumerate(pupils)
        if row["id_client"]
    ]
    file_name = f"{subject.code}_logit_007_2020_2_prediction.csv"
    files = {
        f"d/é +1/azureml/run/{file_name}": [
            *records[:150],
            "",
            records[0][:-12],
            records[0] + ",more",
        ],
        f"d/.hidden/azureml/{file_name}": [
            ",".join(PREDICTION_FILE_SCHEMA.names),
            *records[100:170],
        ],
        f"azureml/{file_name}": records[170:],
        f"d/AzureML/{file_name}": records[170:],
        f"d/azureml/{file_name}.bak": records[170:],
    }
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_configuration() -> list[dict]:
    midnight = datetime(2024, 1, 15, tzinfo=UTC)
    return [
        {
            "id_client": "007",
            "annee": "2022",
            "cut_off_prediction": 70,
            "score_fnr": 2**62,
        },
        {
            "id_client": "007",
            "annee": "2022",
            "cut_off_prediction": 82,
            "date_prevu_3e_prediction": _DST_TRANSITION,
        },
        {"id_client": "", "annee": "2022", "cut_off_prediction": -5, "score_fnr": -1},
        {"id_client": "É/ 7%", "annee": "2023", "date_prevu_3e_prediction": midnight},
        {
            "id_client": "z",
            "annee": "2023",
            "date_prevu_1ere_prediction": midnight + timedelta(seconds=1),
        },
    ]


def _make_ledger(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(120):
        row = {
            "sujet": rng.choice([GRADE_4.code, GRADE_6.code]),
            "no_organisme": rng.choice(
                [
                    *EDGE_CASE_CLIENT_IDS,
                    "7",
                    "no-history",
                    "one-class",
                    "only-later-years",
                ]
            ),
            "prediction_pour_annee": "2022",
            "prediction_numero": rng.choice("012"),
            "tp_est_verifie_par_assistant": rng.choice(
                [None, "", " ", '""', "\\", 'a,"b"\nc', "null", "#"]
            ),
        }
        for stage in ("in", "tp"):
            row[f"{stage}_est_fait"] = rng.choice(
                [None, "", "0", "1", "1", "1.0", " 1"]
            )
            row[f"{stage}_code_sortie"] = rng.choice(
                [None, "", "Complete", "Complete", "complete", "Annulé"]
            )
            row[f"{stage}_nom_experience"] = rng.choice([None, "", "named", "named"])
            row[f"{stage}_id_serie"] = rng.choice(
                [None, "", *(f"run-{run_no}" for run_no in range(9))]
            )
        rows.append(row)
    return rows


def _make_events() -> list[dict]:
    statuses_by_run = {
        "": ["Completed"],
        "run-0": ["Running", "Completed"],
        "run-1": ["Completed", None],
        "run-2": ["Running", "completed"],
        "run-3": ["Failed", "Canceled"],
        "run-4": ["Completed", "Running"],
        "run-5": [None],
        "RUN-6": ["Completed"],
        "run-7": ["Queued", "Failed"],
    }
    return [
        {"run_id": run_id, "run_status": status, "event_at": _DST_TRANSITION}
        for run_id, statuses in statuses_by_run.items()
        for status in statuses
    ] + [
        {
            "run_id": "run-0",
            "run_status": "Queued",
            "event_at": _DST_TRANSITION - timedelta(seconds=7200.9),
        },
        {
            "run_id": "run-7",
            "run_status": "Queued",
            "event_at": _DST_TRANSITION - timedelta(seconds=7201),
        },
    ]


def _make_metrics() -> list[dict]:
    parent_by_run = {f"step-{depth}": f"step-{depth - 1}" for depth in range(1, 21)}
    parent_by_run |= {"self": "self", "a": "b", "b": "c", "c": "a", "below-cycle": "a"}
    rows = [
        (run_id, parent_id, "bACCURACY_CV", len(run_id) / 20)
        for run_id, parent_id in parent_by_run.items()
    ]
    rows += [
        ("step-3", "step-2", "bACCURACY_CV", nan),
        ("moved", "a", "C", 1.0),
        ("moved", None, "c", 2.0),
    ]
    rows += [
        ("run-0", None, "score1", 0.35),
        ("run-0", None, "matthewCC", 0.15),
        ("run-1", None, "matthewCC", 0.9),
    ]
    rows += [("run-1", None, "score1", 0.1), ("run-1", None, "score1", nan)]
    return [
        {
            "run_id": run_id,
            "parent_run_id": parent_id,
            "metric_name": name,
            "num_value": value,
            "logged_at": _DST_TRANSITION,
        }
        for run_id, parent_id, name, value in rows
    ]
