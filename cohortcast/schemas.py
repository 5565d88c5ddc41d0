"""Schemas, column names and keys shared by the jobs.

A *subject* (``sujet``) is one of the two exams. A *cohort* is the scope of one model: a client (a school
board), the prediction year, and the moment of that school year (0 at its start, 1 and 2 after the terms). A
cohort's extract contains *history* rows from earlier years and *target* rows from the prediction year.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COHORT_KEY = ("id_client", "annee_prediction", "moment")
SUBJECT_COHORT_KEY = ("sujet", *COHORT_KEY)
SCORE_SET_KEY = (*SUBJECT_COHORT_KEY, "type_dataset")
PUPIL_KEY = ("organisme", "fiche")
ROW_KEY = (*COHORT_KEY, *PUPIL_KEY, "ecole", "groupe_repere", "annee", "sexe")
SUBJECT_ROW_KEY = ("sujet", *ROW_KEY)
SCORE_KEY = (*SUBJECT_ROW_KEY, "type_dataset")
MOMENTS = ("0", "1", "2")

LABEL = "ind_echec_ecriture_examen"
ORIGINAL_LABEL = "ind_echec_ecriture_examen_original"
PASS_MARK = "note_passage_examen_ecriture"
PROBABILITY = "prediction_probabilite"

IS_HISTORY = "annee < annee_prediction"
IS_TARGET = "annee = annee_prediction"
IS_LABELLED = f"{LABEL} IN (0, 1)"

# Values of type_dataset: validation-year and target-year scores, either official or staged by trial runs.
VALIDATION_SCORES = "Test"
TARGET_SCORES = "Prediction"
STAGED_VALIDATION_SCORES = "StagingTest"
STAGED_TARGET_SCORES = "StagingPrediction"
OFFICIAL_SCORES = (VALIDATION_SCORES, TARGET_SCORES)
PROMOTIONS = {
    STAGED_VALIDATION_SCORES: VALIDATION_SCORES,
    STAGED_TARGET_SCORES: TARGET_SCORES,
}

# No exam was held in this school year, so its labels have to be imputed by a model.
YEAR_WITHOUT_EXAM = "2020"


class Cohort(NamedTuple):
    client: str
    year: str
    moment: str


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


def _long_fields(*names: str) -> list[StructField]:
    return _fields(LongType(), *names)


def _double_fields(*names: str) -> list[StructField]:
    return _fields(DoubleType(), *names)


def _timestamp_fields(*names: str) -> list[StructField]:
    return _fields(TimestampType(), *names)


# Integer columns that hold counts. Every other integer column in an extract is a binary flag.
_INTEGER_MEASURES = ("age_30_septembre", "nb_annees_redoublees")


@dataclass(frozen=True)
class Subject:
    """An exam to predict, with the schema of its extracts."""

    code: str
    table: str
    schema: StructType
    exam_mark: str
    writing_marks: tuple[
        str, str, str
    ]  # column with the latest writing mark at each moment

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def flags(self) -> list[str]:
        """Binary feature columns, which are never scaled."""
        return [
            f.name
            for f in self.schema
            if f.dataType == LongType() and f.name not in _INTEGER_MEASURES
        ]

    @property
    def measures(self) -> list[str]:
        """Numeric feature columns: marks and counts available before the exam."""
        excluded_cols = {*self.flags, LABEL, PASS_MARK, self.exam_mark}
        return [
            f.name
            for f in self.schema
            if f.dataType != StringType() and f.name not in excluded_cols
        ]

    @property
    def features(self) -> list[str]:
        return [*self.flags, *self.measures]


# Column name components for marks and counts, in extract column order.
_FINAL_SKILLS = ("communiquer", "lire", "ecrire", "resoudre", "raisonner")
_TERM_SKILLS = ("ecrire", "lire", "communiquer", "raisonner", "resoudre")
_GRADE_4_TERM_SKILLS = ("ecriture", "lire", "communiquer", "raisonner", "resoudre")
_SECOND_LANGUAGE = (
    "communiquer_langue_seconde",
    "lire_langue_seconde",
    "ecrire_langue_seconde",
)
_ATTENDANCE = ("absences_motivees", "absences_non_motivees", "retards")
_SUPPORT = ("plan_intervention", "ehdaa", "mesure_aide")

_BACKGROUND = (
    "scolarite_pere",
    "scolarite_mere",
    "lieu_naissance",
    "categorie_linguistique",
    "statut_generation",
)

# Categorical pupil attributes in the grade-6 extract.
GRADE_6_ATTRIBUTES = ("sexe", *_BACKGROUND)


def _final_mark_fields(grade: str) -> list[StructField]:
    return _double_fields(
        *(f"res_final{grade}_{skill}" for skill in _FINAL_SKILLS + _SECOND_LANGUAGE)
    )


def _term_mark_fields(grade: str, terms: str) -> list[StructField]:
    skills = _TERM_SKILLS + _SECOND_LANGUAGE
    return _double_fields(
        *(f"res{grade}_etape_{term}_{skill}" for skill in skills for term in terms)
    )


def _attendance_and_support_fields(grade: str, terms: str) -> list[StructField]:
    return [
        *_double_fields(
            *(
                f"nb_{kind}{grade}_etape_{term}"
                for term in terms
                for kind in _ATTENDANCE
            )
        ),
        *_long_fields(*(f"ind_{kind}{grade}" for kind in _SUPPORT)),
    ]


GRADE_4 = Subject(
    code="ERE4P",
    table="pupils_g4",
    schema=StructType(
        [
            *_string_fields(
                *COHORT_KEY, *PUPIL_KEY, "annee", "ecole", "sexe", "groupe_repere"
            ),
            *_long_fields(
                "age_30_septembre",
                "ind_francophone",
                "ind_ehdaa",
                "ind_plan_intervention",
            ),
            *_double_fields(*(f"resultat_final_3e_{skill}" for skill in _FINAL_SKILLS)),
            *_double_fields(*(f"nb_{kind}_3e" for kind in _ATTENDANCE), LABEL),
            *_double_fields(
                *(
                    f"resultat_{skill}_etape_1_4e_annee"
                    for skill in _GRADE_4_TERM_SKILLS
                )
            ),
            *_double_fields(
                *(
                    f"resultat_{skill}_etape_2_4e_annee"
                    for skill in _GRADE_4_TERM_SKILLS
                )
            ),
            *_double_fields(PASS_MARK, "resultat_examen"),
        ]
    ),
    exam_mark="resultat_examen",
    writing_marks=(
        "resultat_final_3e_ecrire",
        "resultat_ecriture_etape_1_4e_annee",
        "resultat_ecriture_etape_2_4e_annee",
    ),
)

GRADE_6 = Subject(
    code="ERE6P",
    table="pupils_g6",
    schema=StructType(
        [
            *_string_fields(*COHORT_KEY, *PUPIL_KEY, "annee", "sexe", "groupe_repere"),
            *_long_fields("age_30_septembre", "ind_francophone"),
            *_long_fields(
                "ind_doubleur_annee_precedente", "ind_doubleur_annee_courante"
            ),
            *_long_fields("nb_annees_redoublees", "ind_redoublement"),
            *_long_fields("repondant_pere", "repondant_mere", "repondant_tuteur"),
            *_long_fields(
                "interdiction_pere", "interdiction_mere", "interdiction_tuteur"
            ),
            *_long_fields("deces_pere", "deces_mere"),
            *_string_fields(*_BACKGROUND, "ecole"),
            *_term_mark_fields("", terms="12"),
            *_attendance_and_support_fields("", terms="12"),
            *_double_fields("imse_rang_decile", "nb_ecoles_frequentees"),
            *_final_mark_fields("_5e"),
            *_term_mark_fields("_5e", terms="123"),
            *_attendance_and_support_fields("_5e", terms="123"),
            *_double_fields("imse_rang_decile_5e", "nb_ecoles_frequentees_5e"),
            *_final_mark_fields("_4e"),
            *_term_mark_fields("_4e", terms="123"),
            *_attendance_and_support_fields("_4e", terms="123"),
            *_double_fields("res_examen_4e"),
            *_final_mark_fields("_3e"),
            *_attendance_and_support_fields("_3e", terms="123"),
            *_double_fields(PASS_MARK, "res_examen", LABEL),
        ]
    ),
    exam_mark="res_examen",
    writing_marks=("res_final_5e_ecrire", "res_etape_1_ecrire", "res_etape_2_ecrire"),
)

SUBJECTS = (GRADE_4, GRADE_6)

# Schema of a prediction result file.
PREDICTION_FILE_SCHEMA = StructType(
    [*_string_fields(*ROW_KEY), *_double_fields("prediction", PROBABILITY)]
)

# Schema of a stored label dataset.
LABEL_DATASET_SCHEMA = StructType(
    [*_string_fields(*ROW_KEY, "split_name"), *_double_fields(LABEL)]
)

# Columns with the planned prediction date for each moment.
PLANNED_DATES = (
    "date_prevu_1ere_prediction",
    "date_prevu_2e_prediction",
    "date_prevu_3e_prediction",
)

# Ledger column names for subject, client, year and moment, and the fields recorded for each of its two stages.
LEDGER_COHORT_KEY = (
    "sujet",
    "no_organisme",
    "prediction_pour_annee",
    "prediction_numero",
)
TO_LEDGER_NAMES = dict(zip(SUBJECT_COHORT_KEY, LEDGER_COHORT_KEY))
_STAGE_FIELDS = (
    "nom_experience",
    "est_fait",
    "code_sortie",
    "est_verifie",
    "id_serie",
    "date_execution",
)

_MODEL_TERM_SCHEMA = StructType(
    [*_string_fields("feature"), *_double_fields("centre", "spread", "weight")]
)

TABLE_SCHEMAS = {
    GRADE_4.table: GRADE_4.schema,
    GRADE_6.table: GRADE_6.schema,
    "risk_scores": StructType(
        [
            *_long_fields("score_id"),
            *_string_fields(*SUBJECT_ROW_KEY, "type_dataset"),
            *_double_fields(LABEL, PROBABILITY),
            *_timestamp_fields("scored_at"),
        ]
    ),
    "exam_results": StructType(
        [
            *_long_fields("result_id"),
            *_string_fields("sujet", *PUPIL_KEY, "annee"),
            *_double_fields(PASS_MARK, "resultat_examen"),
            *_timestamp_fields("marked_at"),
        ]
    ),
    "incoming_lines": StructType(
        [
            *_long_fields("delivery_id"),
            *_string_fields("file_path"),
            *_timestamp_fields("delivered_at"),
            *_long_fields("line_no"),
            *_string_fields("line_text"),
        ]
    ),
    "download_lines": StructType(
        [
            *_string_fields("file_path"),
            *_long_fields("line_no"),
            *_string_fields("line_text"),
        ]
    ),
    "client_config": StructType(
        [
            *_string_fields("id_client", "annee"),
            *_long_fields("cut_off_prediction", "score_fnr", "score_tpe"),
            *_timestamp_fields(*PLANNED_DATES),
        ]
    ),
    "stored_models": StructType(
        [
            *_long_fields("model_id"),
            *_string_fields(*SUBJECT_COHORT_KEY),
            *_timestamp_fields("trained_at"),
            *_double_fields("intercept", "decision_threshold"),
            *_fields(ArrayType(_MODEL_TERM_SCHEMA), "terms"),
        ]
    ),
    "run_ledger": StructType(
        [
            *_long_fields("plan_order"),
            *_string_fields(*LEDGER_COHORT_KEY),
            *_string_fields(
                *(
                    f"{stage}_{field}"
                    for stage in ("in", "tp")
                    for field in _STAGE_FIELDS
                )
            ),
            *_string_fields("tp_est_verifie_par_assistant"),
        ]
    ),
    "run_events": StructType(
        [
            *_long_fields("event_id"),
            *_string_fields("run_id", "run_status"),
            *_timestamp_fields("event_at"),
            *_string_fields("details"),
        ]
    ),
    "run_metrics": StructType(
        [
            *_long_fields("metric_id"),
            *_string_fields("run_id", "parent_run_id", "metric_name"),
            *_double_fields("num_value"),
            *_string_fields("text_value"),
            *_timestamp_fields("logged_at"),
        ]
    ),
    "baseline_metrics": StructType(
        [
            *_long_fields("baseline_id"),
            *_string_fields(*SUBJECT_COHORT_KEY, "validation_year"),
            *_double_fields("score1", "mcc"),
            *_timestamp_fields("logged_at"),
        ]
    ),
}
