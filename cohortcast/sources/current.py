"""Current extracts and scores: the input tables, overlaid with job outputs stored in a workspace.

This is how one stage's output becomes the next stage's input. Without a ``work_dir``, only the input table is read.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.missing import nan_to_null_columns
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.grouping import get_latest_records
from cohortcast.operators.joins import LookupTable, join_on, lookup_join
from cohortcast.operators.lineage import materialize_table
from cohortcast.schemas import (
    COHORT_KEY,
    LABEL,
    PASS_MARK,
    PUPIL_KEY,
    ROW_KEY,
    SUBJECTS,
    TABLE_SCHEMAS,
    Subject,
)
from cohortcast.sources import files
from cohortcast.sources.tables import read_table, table_path
from cohortcast.sources.workspace import Workspace

DATASET_VERSION = "dataset_name || ':' || version_no"


class DeliveredData(NamedTuple):
    """The cohorts in the current deliveries, and their rows with ``dataset_version`` and ``delivery_id``."""

    cohorts: LookupTable
    rows: DataFrame


def read_delivered(
    workspace: Workspace, subject: Subject, cohorts: DataFrame | None = None
) -> DeliveredData:
    """Read the latest registered deliveries, optionally filtered to ``cohorts``, without scanning other versions.

    Records are deduplicated by row key, keeping the last line of the latest delivery. Ingestion already flags
    duplicates within a delivery, so only cohorts that span multiple paths need a shuffle here.
    """
    registry = workspace.registry(subject.code)
    cohort_versions = registry.current_versions().select("*", F.inline("cohorts"))
    if cohorts is not None:
        cohort_versions = join_on(
            cohort_versions, cohorts.select(*COHORT_KEY), COHORT_KEY, "left_semi"
        )
    path_counts = LookupTable(
        cohort_versions.groupBy(*COHORT_KEY).agg(*aliased_exprs(n_paths="count(*)")),
        COHORT_KEY,
        n="count_if(n_paths > 1)",
    )

    def read_matching_records(versions: DataFrame, condition: str) -> DataFrame:
        return path_counts.attach(
            registry.read_versions(versions).filter("NOT is_repeat"), "inner"
        ).filter(condition)

    df = read_matching_records(cohort_versions, "n_paths = 1")
    if path_counts.measured["n"]:
        multi_path_df = read_matching_records(
            path_counts.attach(cohort_versions).filter("n_paths > 1"), "n_paths > 1"
        )
        df = df.unionByName(
            get_latest_records(multi_path_df, ROW_KEY, ["delivery_id", "line_no"])
        )
    return DeliveredData(
        path_counts,
        df.select(
            *subject.columns,
            *aliased_exprs(dataset_version=DATASET_VERSION),
            "delivery_id",
        ),
    )


def read_versioned_extracts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None,
    subject: Subject,
    *,
    exam_marks: bool = True,
    quarantined_too: bool = False,
    read_often: bool = False,
) -> DataFrame:
    """Read the subject's pupil rows with their ``dataset_version``, which is null for rows from the input table.

    Delivered records replace all input rows of their cohorts. Rows that failed validation of the same version are
    excluded unless ``quarantined_too`` is set. If ``exam_marks`` is set, merged marks override the original ones.
    """
    df = read_table(spark, tables_dir, subject.table).withColumn(
        "dataset_version", F.lit(None).cast("string")
    )
    if not work_dir:
        return df
    workspace = Workspace(spark, work_dir)
    if workspace.registry(subject.code).exists():
        delivered = read_delivered(workspace, subject)
        df = delivered.cohorts.attach(df, "left_anti").unionByName(
            delivered.rows.drop("delivery_id")
        )
    if not quarantined_too and (validated := workspace.validated(subject)).exists():
        invalid_keys = (
            validated.read().filter("NOT is_valid").select(*ROW_KEY, "dataset_version")
        )
        df = lookup_join(df, invalid_keys, invalid_keys.columns, "left_anti")
    return with_exam_marks(workspace, subject, df, read_often) if exam_marks else df


def with_exam_marks(
    workspace: Workspace, subject: Subject, df: DataFrame, read_often: bool = False
) -> DataFrame:
    """Apply the workspace's merged exam marks, and the labels derived from them, to ``df``.

    If ``read_often`` is set and the marks are too large to broadcast, the result is materialized to shuffle only once.
    """
    if not workspace.exam_marks.exists():
        return df
    marks = workspace.exam_marks.read_newest().filter(F.col("sujet") == subject.code)
    marks_lookup = LookupTable(marks.drop("sujet"), [*PUPIL_KEY, "annee"])
    replacements = {
        LABEL: "outcome",
        subject.exam_mark: "new_exam_mark",
        PASS_MARK: "new_pass_mark",
    }
    updated_columns = {old: F.coalesce(new, old) for old, new in replacements.items()}
    updated_df = (
        marks_lookup.attach(df).withColumns(updated_columns).select(*df.columns)
    )
    return (
        materialize_table(updated_df)
        if read_often and not marks_lookup.is_small
        else updated_df
    )


def read_extracts(
    spark: SparkSession, tables_dir: str, work_dir: str | None, subject: Subject
) -> DataFrame:
    """Return ``read_versioned_extracts`` without the ``dataset_version`` column."""
    return read_versioned_extracts(spark, tables_dir, work_dir, subject).drop(
        "dataset_version"
    )


def read_all_pupils(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    exam_marks: bool = True,
) -> DataFrame:
    """Union the extracts of both subjects under a common schema, converting NaN to null.

    The columns are ``sujet``, the row key, the label, ``exam_mark``, ``pass_mark``, the writing marks ``mark_0`` to
    ``mark_2`` for the three moments, and the first-language and special-needs flags.
    """
    extracts = []
    for subject in SUBJECTS:
        mark_columns = {
            LABEL: LABEL,
            "exam_mark": subject.exam_mark,
            "pass_mark": PASS_MARK,
        }
        mark_columns |= {
            f"mark_{moment}": column
            for moment, column in enumerate(subject.writing_marks)
        }
        extracts.append(
            read_versioned_extracts(
                spark, tables_dir, work_dir, subject, exam_marks=exam_marks
            ).selectExpr(
                f"'{subject.code}' AS sujet",
                *ROW_KEY,
                *(
                    f"nanvl({column}, NULL) AS {name}"
                    for name, column in mark_columns.items()
                ),
                "ind_francophone",
                "ind_ehdaa",
            )
        )
    return reduce(DataFrame.unionByName, extracts)


def extracts_fingerprint(workspace: Workspace, tables_dir: str) -> str:
    """Return a fingerprint that changes whenever the extracts may have changed."""
    workspace_paths = (
        f"{workspace.root}/{name}" for name in ("registry", "validation", "exam_marks")
    )
    paths = [
        *(table_path(tables_dir, subject.table) for subject in SUBJECTS),
        *workspace_paths,
    ]
    return files.fingerprint_paths(
        workspace.spark,
        *(path for path in paths if files.exists(workspace.spark, path)),
    )


def read_scores(
    spark: SparkSession, tables_dir: str, work_dir: str | None, *dataset_types: str
) -> DataFrame:
    """Read the score log with NaN converted to null, optionally filtered by ``type_dataset``.

    The workspace's official results replace every logged score set they cover, so scores from two models are never
    evaluated as one set. Only scores from training have a ``threshold``.
    """
    scores = normalize_logged_scores(read_table(spark, tables_dir, "risk_scores"))
    if work_dir:
        scores = Workspace(spark, work_dir).official.over_logged_scores(scores)
    return (
        scores.filter(F.col("type_dataset").isin(*dataset_types))
        if dataset_types
        else scores
    )


def normalize_logged_scores(logged_scores: DataFrame) -> DataFrame:
    """Convert rows of the risk_scores table to the ``read_scores`` schema."""
    return logged_scores.select(
        *nan_to_null_columns(TABLE_SCHEMAS["risk_scores"]),
        F.lit(None).cast("double").alias("threshold"),
    )


def scores_fingerprint(workspace: Workspace, tables_dir: str) -> str:
    """Return a fingerprint that changes whenever the scores may have changed."""
    return f"{files.fingerprint_paths(workspace.spark, table_path(tables_dir, 'risk_scores'))}-{workspace.official.release_no}"
