"""Time-based cohort splits by school year, so a model is always evaluated on a year after its training data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.missing import nan_to_null
from cohortcast.functions.names import dataset_name
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.concurrency import for_each_subject
from cohortcast.operators.grouping import repartition_bounded, drop_duplicate_rows
from cohortcast.operators.joins import LookupTable
from cohortcast.operators.lineage import materialize_table
from cohortcast.schemas import (
    COHORT_KEY,
    GRADE_4,
    IS_HISTORY,
    IS_LABELLED,
    IS_TARGET,
    LABEL,
    ROW_KEY,
    Subject,
)
from cohortcast.sources.current import read_extracts
from cohortcast.sources.datasets import RAW, RAW_SPLITS
from cohortcast.sources.workspace import Workspace

TRAIN = "train"
TEST = "test"
SUBSET_TRAIN = "subset_train"
SUBSET_TEST = "subset_test"

_SAMPLING_RESOLUTION = 1_000_000


def split_names(target_year_expr: str = "annee_prediction") -> Column:
    """Return the splits a row belongs to, based on ``annee``, the target year and the numeric ``validation_year``.

    ``train`` is a cohort's history and ``test`` is its target year. For hyperparameter tuning, the history is further
    split into ``subset_test`` (the validation year) and ``subset_train`` (earlier years). Rows after the target year
    belong to no split.
    """
    return F.expr(f"""CASE
        WHEN annee = {target_year_expr} THEN array('{TEST}')
        WHEN annee > {target_year_expr} THEN array()
        WHEN try_cast(annee AS int) < validation_year THEN array('{TRAIN}', '{SUBSET_TRAIN}')
        WHEN try_cast(annee AS int) = validation_year THEN array('{TRAIN}', '{SUBSET_TEST}')
        ELSE array('{TRAIN}')
    END""")


def get_validation_years(df: DataFrame) -> LookupTable:
    """Return each cohort's ``validation_year``: the latest labelled year in its history."""
    labelled_history = df.filter(f"{IS_HISTORY} AND {IS_LABELLED}")
    latest_year = aliased_exprs(validation_year="max(try_cast(annee AS int))")
    return LookupTable(
        labelled_history.groupBy(*COHORT_KEY).agg(*latest_year), COHORT_KEY
    )


def assign_splits(
    df: DataFrame, validation_years: LookupTable | None = None
) -> DataFrame:
    """Explode each row into one row per split. ``validation_years`` is computed from ``df`` if not provided."""
    with_validation_year = (validation_years or get_validation_years(df)).attach(df)
    return with_validation_year.withColumn("split_name", F.explode(split_names())).drop(
        "validation_year"
    )


def split_cohort_datasets(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each cohort's four raw splits as separate datasets and return the split assignments."""
    store = Workspace.open(spark, work_dir).datasets

    def split_and_write(subject: Subject) -> DataFrame:
        deduped_df = materialize_table(
            drop_duplicate_rows(
                read_extracts(spark, tables_dir, work_dir, subject), ROW_KEY
            )
        )
        store.write(
            assign_splits(repartition_bounded(deduped_df, COHORT_KEY, ROW_KEY)),
            subject,
            RAW_SPLITS,
            is_gathered=True,
        )
        return assign_splits(deduped_df).select(*ROW_KEY, "split_name")

    assignments = for_each_subject(spark, split_and_write)
    return assignments.withColumn(
        "dataset_name", dataset_name(["sujet", *COHORT_KEY, "split_name"], RAW)
    )


def sample_reduced_datasets(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    share: float = 0.2,
    subject: Subject = GRADE_4,
) -> DataFrame:
    """Write a sample of each cohort's train and test rows for quick experiments, and list the sampled rows.

    Sampling hashes the row key, so it is deterministic and independent of the other rows in the table.
    """
    is_sampled = (
        F.pmod(F.xxhash64(*ROW_KEY), F.lit(_SAMPLING_RESOLUTION))
        < share * _SAMPLING_RESOLUTION
    )
    sample_df = (
        read_extracts(spark, tables_dir, work_dir, subject)
        .filter(F.expr(f"{IS_HISTORY} OR {IS_TARGET}") & is_sampled)
        .distinct()
        .withColumn("split_name", F.expr(f"if({IS_HISTORY}, '{TRAIN}', '{TEST}')"))
    )
    sample_table = Workspace.open(spark, work_dir).table(f"reduced/{subject.code}")
    return sample_table.append(sample_df, subfolder_by="split_name").select(
        *ROW_KEY, "split_name", nan_to_null(LABEL)
    )
