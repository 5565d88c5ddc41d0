"""The first step of training: drop pupils who repeat the grade, and impute labels for the year without an exam."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.names import file_name
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.concurrency import run_concurrently
from cohortcast.operators.grouping import drop_duplicate_rows
from cohortcast.operators.joins import LookupTable, join_on
from cohortcast.operators.lineage import materialize_table
from cohortcast.plans.ingestion.downloads import read_result_lines, split_result_lines
from cohortcast.schemas import (
    COHORT_KEY,
    GRADE_4,
    GRADE_6,
    IS_HISTORY,
    LABEL,
    ORIGINAL_LABEL,
    PREDICTION_FILE_SCHEMA,
    PUPIL_KEY,
    ROW_KEY,
    YEAR_WITHOUT_EXAM,
    Subject,
)
from cohortcast.sources.batches import BatchTable
from cohortcast.sources.current import read_extracts
from cohortcast.sources.datasets import CLEANED
from cohortcast.sources.workspace import Workspace

REPEATS_THIS_YEAR = "ind_doubleur_annee_courante"
_PUPIL_YEAR_KEY = ("id_client", *PUPIL_KEY, "annee")
_NEEDS_LABEL = f"{IS_HISTORY} AND annee = '{YEAR_WITHOUT_EXAM}' AND {LABEL} IS NULL"


def remove_repeaters(df: DataFrame) -> DataFrame:
    """Return the deduplicated rows of pupils who are in the grade for the first time.

    Grade-6 extracts flag repeaters. Grade-4 repeaters can only be detected by having rows in multiple years of a cohort.
    If the repeater table is too large to broadcast, rows are prefiltered by key hash so only candidates are shuffled.
    """
    if REPEATS_THIS_YEAR in df.columns:
        return drop_duplicate_rows(df.filter(f"NOT {REPEATS_THIS_YEAR} <=> 1"), ROW_KEY)
    join_keys = [*COHORT_KEY, *PUPIL_KEY]
    year_sql = "try_cast(annee AS int)"
    year_ranges = df.groupBy(*join_keys).agg(
        *aliased_exprs(first_year=f"min({year_sql})", last_year=f"max({year_sql})")
    )
    repeaters = LookupTable(
        year_ranges.filter("first_year < last_year").drop("last_year"), join_keys
    )
    deduplicated = drop_duplicate_rows(df, ROW_KEY)

    def filter_to_first_year(input_df: DataFrame) -> DataFrame:
        return (
            repeaters.attach(input_df)
            .filter(f"first_year IS NULL OR {year_sql} = first_year")
            .drop("first_year")
        )

    if repeaters.is_small:
        return filter_to_first_year(deduplicated)
    pupil_hash = F.xxhash64(*join_keys).alias("_pupil_hash")
    hash_lookup = LookupTable(repeaters.rows.select(pupil_hash), ["_pupil_hash"])
    if not hash_lookup.is_small:
        return filter_to_first_year(deduplicated)
    hashed = deduplicated.select("*", pupil_hash)
    candidates = materialize_table(hash_lookup.attach(hashed, "left_semi"))
    return (
        hash_lookup.attach(hashed, "left_anti")
        .unionByName(filter_to_first_year(candidates))
        .drop("_pupil_hash")
    )


def parse_downloaded_labels(result_lines: DataFrame, subject: Subject) -> DataFrame:
    """Parse one ``prediction`` per client, pupil and year from the subject's result files. Conflicts resolve to 1 (fail)."""
    records, _ = split_result_lines(
        result_lines.filter(file_name("file_path").startswith(f"{subject.code}_"))
    )
    parsed = records.select(
        *aliased_exprs(
            **{
                name: f"fields[{i}]"
                for i, name in enumerate(PREDICTION_FILE_SCHEMA.names)
            }
        )
    )
    valid_predictions = parsed.filter("prediction IN ('0.0', '1.0')")
    return valid_predictions.groupBy(*_PUPIL_YEAR_KEY).agg(
        *aliased_exprs(prediction="max(double(prediction))")
    )


def imputation_table(workspace: Workspace, subject: Subject) -> BatchTable:
    """Return the table of nested-run predictions for the year without an exam. Each batch overwrites its cohorts."""
    return workspace.table(f"imputation/{subject.code}")


def with_observed_labels(df: DataFrame) -> DataFrame:
    """Add the original label and an ``imputed`` flag, which is false until ``impute_labels`` fills the label."""
    observed_label = F.expr(f"nanvl({LABEL}, NULL)")
    return df.withColumns(
        {LABEL: observed_label, ORIGINAL_LABEL: observed_label, "imputed": F.lit(False)}
    )


def impute_labels(
    df: DataFrame, predictions: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Fill missing history labels for the year without an exam with the ``prediction`` matched on ``join_keys``.

    Known labels and target rows are never modified. If the predictions are too large to broadcast, only the rows that
    need a label are shuffled, and the join is materialized so that rereading the result does not repeat the shuffle.
    """
    can_impute = f"({_NEEDS_LABEL} AND prediction IS NOT NULL)"
    updates = {
        "imputed": F.expr(f"imputed OR {can_impute}"),
        LABEL: F.expr(f"if({can_impute}, prediction, {LABEL})"),
    }
    prediction_lookup = LookupTable(
        predictions.select(*join_keys, "prediction"), join_keys
    )

    def fill_labels(input_df: DataFrame) -> DataFrame:
        return (
            prediction_lookup.attach(input_df).withColumns(updates).drop("prediction")
        )

    if prediction_lookup.is_small:
        return fill_labels(df)
    skip_imputation = F.expr(f"({_NEEDS_LABEL}) IS FALSE")
    return df.filter(skip_imputation).unionByName(
        materialize_table(fill_labels(df.filter(~skip_imputation)))
    )


def impute_extracts(
    df: DataFrame,
    workspace: Workspace,
    subject: Subject,
    downloaded_labels: DataFrame | None = None,
) -> DataFrame:
    """Impute labels from the workspace's nested runs, falling back to the output of ``parse_downloaded_labels``."""
    df = with_observed_labels(df)
    if (nested_run_table := imputation_table(workspace, subject)).exists():
        df = impute_labels(df, nested_run_table.read_current(COHORT_KEY), ROW_KEY)
    return (
        df
        if downloaded_labels is None
        else impute_labels(df, downloaded_labels, _PUPIL_YEAR_KEY)
    )


def find_clients_without_results(
    cleaned: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return the clients that have labels to impute but no predictions, with their count of missing labels."""
    unlabelled_counts = (
        cleaned.filter(_NEEDS_LABEL)
        .groupBy("id_client")
        .agg(*aliased_exprs(n_unlabelled="count(*)"))
    )
    return join_on(
        unlabelled_counts,
        predictions.select("id_client").distinct(),
        ["id_client"],
        "left_anti",
    )


def _clean_and_store(
    workspace: Workspace, tables_dir: str, subject: Subject, download_dir: str | None
) -> DataFrame:
    spark = workspace.spark
    predictions = parse_downloaded_labels(
        read_result_lines(spark, tables_dir, download_dir), subject
    )
    non_repeaters = remove_repeaters(
        read_extracts(spark, tables_dir, workspace.root, subject)
    )
    cleaned = materialize_table(
        impute_extracts(non_repeaters, workspace, subject, predictions)
    )
    unmatched_clients = find_clients_without_results(cleaned, predictions)
    run_concurrently(
        spark,
        lambda: workspace.datasets.write(cleaned, subject, CLEANED),
        lambda: workspace.set_aside(
            f"clients_without_results/{subject.code}", unmatched_clients
        ),
    )
    return cleaned.select(*ROW_KEY, ORIGINAL_LABEL, LABEL, "imputed")


def remove_repeaters_impute_grade4(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    download_dir: str | None = None,
) -> DataFrame:
    """Store each grade-4 cohort with repeaters removed and 2020 labels imputed. Return the original and final labels."""
    return _clean_and_store(
        Workspace.open(spark, work_dir), tables_dir, GRADE_4, download_dir
    )


def remove_repeaters_impute_grade6(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    download_dir: str | None = None,
) -> DataFrame:
    """Store each grade-6 cohort with repeaters removed and 2020 labels imputed. Return the original and final labels."""
    return _clean_and_store(
        Workspace.open(spark, work_dir), tables_dir, GRADE_6, download_dir
    )
