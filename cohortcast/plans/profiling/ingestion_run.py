"""End-to-end ingestion: turns delivered files into validated datasets, a profiling report and scalers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs, string_array_literal
from cohortcast.operators.concurrency import for_each_subject
from cohortcast.operators.joins import join_on, lookup_join
from cohortcast.operators.lineage import materialize, materialize_measuring
from cohortcast.operators.quantiles import compute_quantiles_from_counts
from cohortcast.plans.ingestion.deliveries import read_deliveries
from cohortcast.plans.ingestion.extracts import cohorts_ever_delivered, ingest_extracts
from cohortcast.plans.ingestion.validation import validate_rows
from cohortcast.plans.preparation.yearly_scalers import COHORT_YEAR_KEY, YearlyScalers
from cohortcast.plans.profiling.distributions import IQR_FENCES, QUARTILES
from cohortcast.schemas import COHORT_KEY, Cohort, Subject
from cohortcast.sources.current import DATASET_VERSION, read_delivered
from cohortcast.sources.datasets import in_cohort
from cohortcast.sources.workspace import Workspace

_FEATURE_KEY = (*COHORT_YEAR_KEY, "feature")


def ingest_validate_and_report(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    incoming_dir: str | None = None,
    cohort: Cohort | None = None,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Ingest and validate the extracts of one or all cohorts, and profile each measure by school year.

    The latest delivery for a path replaces earlier ones, even if it is rejected. Invalid rows are quarantined and
    excluded from both the statistics and downstream jobs in the workspace. The mean and box plot cover a single year;
    ``centre`` and ``spread`` come from the cumulative scaler through that year. The report is written, with each
    dataset's version, to ``ingestion_report/<subject>``. Only cohorts with a new version are revalidated and profiled.
    """
    workspace = Workspace.open(spark, work_dir)
    lines = read_deliveries(spark, tables_dir, incoming_dir, quoted_line_breaks)

    def ingest_and_report(subject: Subject) -> DataFrame:
        ingest_extracts(lines, subject, workspace, cohort, rejection_empties=True)
        report = workspace.grouped_table(f"ingestion_report/{subject.code}", COHORT_KEY)
        versions = _get_dataset_versions(workspace, subject).filter(in_cohort(cohort))
        unreported_df = (
            join_on(versions, report.groups(), versions.columns, "left_anti")
            if report.exists()
            else versions
        )
        pending_df, observed_metrics = materialize_measuring(
            unreported_df, n_cohorts="count(*)"
        )
        if observed_metrics["n_cohorts"] or not report.exists():
            report.replace(
                _validate_and_profile(
                    workspace, subject, pending_df.select(*COHORT_KEY)
                ),
                lambda _: pending_df,
            )
        return report.read().filter(in_cohort(cohort))

    return for_each_subject(spark, ingest_and_report)


def _get_dataset_versions(workspace: Workspace, subject: Subject) -> DataFrame:
    """Return the current dataset versions containing each cohort ever delivered, or null if there are none."""
    version_cohorts = (
        workspace.registry(subject.code)
        .current_versions()
        .select("*", F.inline("cohorts"))
    )
    version_exprs = aliased_exprs(
        dataset_version=f"array_join(sort_array(collect_list({DATASET_VERSION})), ' ')"
    )
    return join_on(
        cohorts_ever_delivered(workspace, subject),
        version_cohorts.groupBy(*COHORT_KEY).agg(*version_exprs),
        COHORT_KEY,
        "left",
    )


def _validate_and_profile(
    workspace: Workspace, subject: Subject, cohorts: DataFrame
) -> DataFrame:
    validated_df = validate_rows(
        workspace, subject, read_delivered(workspace, subject, cohorts).rows, cohorts
    )
    count_exprs = aliased_exprs(
        n_rows="count_if(is_valid)", n_invalid="count_if(NOT is_valid)"
    )
    years = materialize(validated_df.groupBy(*COHORT_YEAR_KEY).agg(*count_exprs))
    yearly_scalers = YearlyScalers(workspace, subject)
    scalers = yearly_scalers.update(
        validated_df.filter("is_valid"), years, replacing=cohorts
    ).select(*_FEATURE_KEY, "centre", "spread")

    measure_exprs = aliased_exprs(
        feature=f"explode({string_array_literal(subject.measures)})"
    )
    year_features = years.select(
        *COHORT_YEAR_KEY, *measure_exprs, "n_rows", "n_invalid"
    )
    profile_df = join_on(
        year_features,
        _compute_box_plot_stats(yearly_scalers.counts.read(only=cohorts)),
        _FEATURE_KEY,
        "left",
    )
    return join_on(profile_df, scalers, _FEATURE_KEY, "left").fillna(
        0, ["n_values", "n_outliers"]
    )


def _compute_box_plot_stats(counts: DataFrame) -> DataFrame:
    is_within_fences = f"value BETWEEN {IQR_FENCES['low']} AND {IQR_FENCES['high']}"
    stat_exprs = aliased_exprs(
        n_values="sum(n)",
        mean_value="try_divide(sum(value * n), sum(n))",
        **{name: f"max({name})" for name in QUARTILES},
        whisker_low="min(if(is_inside, value, NULL))",
        whisker_high="max(if(is_inside, value, NULL))",
        n_outliers="sum(if(is_inside, 0, n))",
    )
    with_quartiles = lookup_join(
        counts,
        compute_quantiles_from_counts(counts, _FEATURE_KEY, QUARTILES).drop("n_values"),
        _FEATURE_KEY,
    )
    return (
        with_quartiles.withColumn("is_inside", F.expr(is_within_fences))
        .groupBy(*_FEATURE_KEY)
        .agg(*stat_exprs)
    )
