"""Validate extracts for out-of-range or inconsistent values. Missing values never violate a rule."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.concurrency import for_each_subject
from cohortcast.operators.joins import join_on
from cohortcast.schemas import COHORT_KEY, LABEL, PASS_MARK, Cohort, Subject
from cohortcast.sources.current import read_versioned_extracts
from cohortcast.sources.datasets import in_cohort
from cohortcast.sources.workspace import Workspace

# Matches the current grade's per-term mark and count columns, capturing the term number.
_CURRENT_TERM_PATTERN = re.compile(
    r"resultat_.+_etape_(\d)_4e_annee|res_etape_(\d)_.+|nb_\D+_etape_(\d)"
)


def validate_extracts(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    cohort: Cohort | None = None,
) -> DataFrame:
    """Count the distinct rows that violate each rule, for one or all cohorts, and split valid from invalid rows.

    Downstream jobs in the workspace exclude the invalid rows. The raw datasets are not modified.
    """
    workspace = Workspace.open(spark, work_dir)

    def validate_subject(subject: Subject) -> DataFrame:
        extracts = read_versioned_extracts(
            spark, tables_dir, work_dir, subject, quarantined_too=True
        )
        validated = validate_rows(
            workspace, subject, extracts.filter(in_cohort(cohort)).distinct()
        )
        return workspace.validated(subject).groups(
            only=validated.select(*COHORT_KEY).distinct()
        )

    return for_each_subject(spark, validate_subject)


def validate_rows(
    workspace: Workspace,
    subject: Subject,
    df: DataFrame,
    cohorts: DataFrame | None = None,
) -> DataFrame:
    """Add ``faults`` and ``is_valid`` to distinct, versioned rows, store them with per-cohort counts, and return them.

    Overwrites previous validation results for the cohorts in ``df``, or for all ``cohorts`` if provided.
    """
    rules = _build_rules(subject)
    violation_aggs = {
        f"n_{rule}": f"count_if(array_contains(faults.rule, '{rule}'))"
        for rule in rules
    }

    def count_violations(results: DataFrame) -> DataFrame:
        counts = results.groupBy(*COHORT_KEY).agg(
            *aliased_exprs(
                n_rows="count(*)", **violation_aggs, n_invalid="count_if(NOT is_valid)"
            )
        )
        return (
            counts
            if cohorts is None
            else join_on(
                cohorts.select(*COHORT_KEY), counts, COHORT_KEY, "left"
            ).fillna(0)
        )

    with_faults = df.select(
        *subject.columns, "dataset_version", *aliased_exprs(faults=_faults_sql(rules))
    )
    validated = with_faults.withColumn("is_valid", F.size("faults") == 0)
    return workspace.validated(subject).replace(
        validated, count_violations, subfolder_by="is_valid"
    )


def read_validated(workspace: Workspace, subject: Subject, outcome: str) -> DataFrame:
    """Read the 'valid' or 'faulty' rows from each cohort's latest validation. Faulty rows list failed rules and columns."""
    df = workspace.validated(subject).read()
    if outcome == "valid":
        return df.filter("is_valid").select(*subject.columns)
    return df.filter("NOT is_valid").select(*subject.columns, "faults")


def _build_rules(subject: Subject) -> dict[str, dict[str, str]]:
    """Return the SQL conditions that detect violations, keyed by rule and then by column."""
    value_sql = {name: f"nanvl({name}, NULL)" for name in subject.columns}
    mark_cols = [
        name for name in subject.columns if name.startswith("res") or name == PASS_MARK
    ]
    term_by_col = {
        name: match[match.lastindex]
        for name in subject.columns
        if (match := _CURRENT_TERM_PATTERN.fullmatch(name))
    }
    return {
        "bad_mark": {
            name: f"{value_sql[name]} NOT BETWEEN 0 AND 100" for name in mark_cols
        },
        "negative_count": {
            name: f"{name} < 0" for name in subject.columns if name.startswith("nb_")
        },
        "label_conflict": {
            LABEL: f"{LABEL} = int({value_sql[subject.exam_mark]} >= {value_sql[PASS_MARK]})"
        },
        "after_target": {"annee": "annee > annee_prediction"},
        "future_term": {
            name: f"moment < '{term}' AND {value_sql[name]} IS NOT NULL"
            for name, term in term_by_col.items()
        },
    }


def _faults_sql(rules: dict[str, dict[str, str]]) -> str:
    entries = []
    for rule, conditions in rules.items():
        columns = ", ".join(
            f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        entries.append(
            f"struct('{rule}' AS rule, concat_ws(',', {columns}) AS columns)"
        )
    return f"filter(array({', '.join(entries)}), fault -> fault.columns != '')"
