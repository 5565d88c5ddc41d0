"""Fit scalers on the history rows of the current extracts, without deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators.scaling import (
    FULL_RANGE,
    QUARTILE_RANGE,
    fit_scaler,
    fit_scaler_approx,
)
from cohortcast.schemas import COHORT_KEY, GRADE_4, GRADE_6, IS_HISTORY, Subject
from cohortcast.sources.current import read_extracts
from cohortcast.sources.workspace import Workspace

_QUARTILE_RENAMES = {"low": "q25", "high": "q75"}


def _fit_and_store(
    workspace: Workspace,
    tables_dir: str,
    subject: Subject,
    quantile_range: Sequence[float],
) -> DataFrame:
    history = read_extracts(
        workspace.spark, tables_dir, workspace.root, subject
    ).filter(IS_HISTORY)
    scalers = fit_scaler(history, COHORT_KEY, subject.measures, quantile_range)
    return workspace.table(f"scalers/{subject.code}").append(scalers)


def scaler_fit(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and store the default scaler for every grade-4 cohort, using each measure's median and full range."""
    return _fit_and_store(
        Workspace.open(spark, work_dir), tables_dir, GRADE_4, FULL_RANGE
    ).drop("low", "high")


def scaler_fit_quartiles_wide(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    quantile_range: Sequence[float] = QUARTILE_RANGE,
) -> DataFrame:
    """Fit and store exact scalers for the 128 measures of every grade-6 cohort, using the interquartile range by default.

    ``q25`` and ``q75`` hold the values at the lower and upper bounds of ``quantile_range``.
    """
    scalers = _fit_and_store(
        Workspace.open(spark, work_dir), tables_dir, GRADE_6, quantile_range
    )
    return scalers.withColumnsRenamed(_QUARTILE_RENAMES)


def scaler_fit_approx(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit grade-6 scalers across all clients in a single scan, using approximate quartiles for speed."""
    history = read_extracts(spark, tables_dir, work_dir, GRADE_6).filter(IS_HISTORY)
    scalers = fit_scaler_approx(
        history, ["annee_prediction", "moment"], GRADE_6.measures
    )
    return scalers.withColumnsRenamed(_QUARTILE_RENAMES)
