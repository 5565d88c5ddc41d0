"""Scalers updated incrementally by school year, using stored value counts instead of rescanning the rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.joins import join_on, lookup_join
from cohortcast.operators.lineage import materialize
from cohortcast.operators.quantiles import count_values, compress_counts
from cohortcast.operators.scaling import fit_scaler_from_counts
from cohortcast.schemas import COHORT_KEY, GRADE_4, Subject
from cohortcast.sources.current import read_extracts
from cohortcast.sources.workspace import Workspace

COHORT_YEAR_KEY = (*COHORT_KEY, "annee")


class YearlyScalers:
    """Value counts (``counts``) and cumulative scalers (``scalers``) for each cohort and year.

    If ``rank_error`` is set, new counts are compressed to a bounded size before they are written.
    """

    def __init__(
        self, workspace: Workspace, subject: Subject, rank_error: float | None = None
    ):
        self.counts = workspace.grouped_table(
            f"yearly_scalers/{subject.code}/counts", COHORT_YEAR_KEY
        )
        self.scalers = workspace.grouped_table(
            f"yearly_scalers/{subject.code}/scalers", COHORT_KEY
        )
        self._measures = subject.measures
        self._rank_error = rank_error

    def update(
        self, df: DataFrame, years: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert counts for ``years``, the distinct cohort years covering ``df``, and return the refitted scalers.

        A cohort's other years are retained unless the cohort is in ``replacing``. Only their stored counts are read.
        """
        affected_years = years.select(*COHORT_YEAR_KEY, F.lit(True).alias("is_present"))
        if replacing is not None and self.counts.exists():
            removed_years = join_on(
                self.counts.groups(only=replacing),
                years.select(*COHORT_YEAR_KEY),
                COHORT_YEAR_KEY,
                "left_anti",
            )
            affected_years = affected_years.unionByName(
                removed_years.withColumn("is_present", F.lit(False))
            )
        affected_years = materialize(affected_years)
        new_counts = count_values(df, COHORT_YEAR_KEY, self._measures)
        if self._rank_error is not None:
            new_counts = compress_counts(
                new_counts, [*COHORT_YEAR_KEY, "feature"], self._rank_error
            )
        self.counts.replace(new_counts, lambda _: affected_years)

        cohorts = affected_years.select(*COHORT_KEY).distinct()
        cutoff_years = (
            self.counts.groups(only=cohorts)
            .filter("is_present")
            .select(*COHORT_YEAR_KEY)
        )
        counts = self.counts.read(only=cohorts).withColumnRenamed("annee", "counted_in")
        counts_to_cutoff = lookup_join(
            counts, cutoff_years, COHORT_KEY, "inner"
        ).filter("counted_in <= annee")
        return self.scalers.replace(
            fit_scaler_from_counts(counts_to_cutoff, COHORT_YEAR_KEY), lambda _: cohorts
        )


def update_scalers_by_year(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    subject: Subject = GRADE_4,
    year: str | None = None,
    rank_error: float | None = None,
) -> DataFrame:
    """Update each cohort's scalers with one school year, or all years, and return every year's cumulative scaler.

    Only the requested year's rows are read, but the median and range exactly match a fit on all rows.
    High-cardinality measures make the stored counts large. Set ``rank_error`` (e.g. 0.01) to bound their size: the
    range stays exact, and the median's rank may be too high by up to that fraction of the values.
    """
    workspace = Workspace.open(spark, work_dir)
    extracts = read_extracts(spark, tables_dir, work_dir, subject)
    yearly_scalers = YearlyScalers(workspace, subject, rank_error)
    if year is not None:
        extracts = extracts.filter(F.col("annee") == year)
    yearly_scalers.update(extracts, extracts.select(*COHORT_YEAR_KEY).distinct())
    return yearly_scalers.scalers.read().drop("low", "high")
