"""Feature and label distributions, correlations and year-over-year drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.missing import nan_to_null
from cohortcast.functions.sql import aliased_exprs, string_array_literal
from cohortcast.operators.correlation import compute_correlations
from cohortcast.operators.evaluation import class_counts
from cohortcast.operators.grouping import repartition_evenly
from cohortcast.operators.joins import lookup_join
from cohortcast.operators.quantiles import compare_with_limits, compute_exact_quantiles
from cohortcast.schemas import (
    COHORT_KEY,
    GRADE_4,
    GRADE_6,
    GRADE_6_ATTRIBUTES,
    IS_HISTORY,
    IS_TARGET,
    LABEL,
    SUBJECT_COHORT_KEY,
    Subject,
)
from cohortcast.sources.current import read_all_pupils, read_extracts

_COHORT_YEAR_KEY = (*COHORT_KEY, "annee")

# Box plot quartiles, and outlier fences 1.5 * IQR below Q1 and above Q3.
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
IQR_FENCES = {"low": "q25 - 1.5D * (q75 - q25)", "high": "q75 + 1.5D * (q75 - q25)"}


def feature_means_by_year(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    subject: Subject = GRADE_6,
) -> DataFrame:
    """Compute the non-missing count and mean of each feature, by cohort and school year."""
    value_exprs = (f"nanvl(double({feature}), NULL)" for feature in subject.features)
    totals_sql = ", ".join(
        f"struct(count({expr}) AS n, sum({expr}) AS total)" for expr in value_exprs
    )
    stat_exprs = aliased_exprs(
        feature=f"{string_array_literal(subject.features)}[feature_no]",
        n_rows="n_rows",
        n_values="own.n",
        mean_value="try_divide(own.total, own.n)",
    )
    return (
        read_extracts(spark, tables_dir, work_dir, subject)
        .groupBy(*_COHORT_YEAR_KEY)
        .agg(*aliased_exprs(n_rows="count(*)", totals=f"array({totals_sql})"))
        .select(
            *_COHORT_YEAR_KEY,
            "n_rows",
            F.posexplode("totals").alias("feature_no", "own"),
        )
        .select(*_COHORT_YEAR_KEY, *stat_exprs)
    )


def feature_boxplots(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    subject: Subject = GRADE_4,
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each measure, by cohort and school year."""
    pupils = read_extracts(spark, tables_dir, work_dir, subject)
    quartiles = compute_exact_quantiles(
        pupils, _COHORT_YEAR_KEY, subject.measures, QUARTILES
    )
    with_fences = quartiles.select("*", *aliased_exprs(**IQR_FENCES))
    whisker_exprs = aliased_exprs(
        whisker_low="least_inside",
        whisker_high="greatest_inside",
        n_outliers="n_below + n_above",
    )
    stats_df = compare_with_limits(
        pupils, with_fences, _COHORT_YEAR_KEY, subject.measures
    ).filter("n_values > 0")
    return stats_df.select(
        *_COHORT_YEAR_KEY, "feature", "n_values", *QUARTILES, *whisker_exprs
    )


def target_year_drift(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    subject: Subject = GRADE_4,
) -> DataFrame:
    """Compute each measure's drift between the target year and the history used to fit the cohort's scaler.

    ``median_shift`` is normalised by the historical range; ``n_below`` and ``n_above`` count values outside it.
    """
    pupils = read_extracts(spark, tables_dir, work_dir, subject)
    periods = pupils.filter(f"{IS_HISTORY} OR {IS_TARGET}").withColumn(
        "is_target", F.expr(IS_TARGET)
    )
    quantiles = {"low": 0, "median": 0.5, "high": 1}
    period_stats_template = "max(struct(n_values, low, median, high)) FILTER (WHERE {})"
    drift_exprs = aliased_exprs(
        n_history="history.n_values",
        n_target="target.n_values",
        median_shift="(target.median - history.median) / coalesce(nullif(history.high - history.low, 0), 1)",
    )
    ranges = (
        compute_exact_quantiles(
            periods, [*COHORT_KEY, "is_target"], subject.measures, quantiles
        )
        .groupBy(*COHORT_KEY, "feature_no", "feature")
        .agg(
            *aliased_exprs(
                history=period_stats_template.format("NOT is_target"),
                target=period_stats_template.format("is_target"),
            )
        )
        .select(
            *COHORT_KEY,
            "feature_no",
            "feature",
            "history.low",
            "history.high",
            *drift_exprs,
        )
    )
    return (
        compare_with_limits(
            pupils.filter(IS_TARGET), ranges, COHORT_KEY, subject.measures
        )
        .filter("n_history > 0 AND n_target > 0")
        .select(
            *COHORT_KEY,
            "feature",
            "n_history",
            "n_target",
            "median_shift",
            "n_below",
            "n_above",
        )
    )


def feature_correlation_matrix(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    subject: Subject = GRADE_4,
) -> DataFrame:
    """Compute pairwise correlations of all features and the label over each cohort's history."""
    columns = [*subject.features, LABEL]
    history = (
        read_extracts(spark, tables_dir, work_dir, subject)
        .filter(IS_HISTORY)
        .select(*COHORT_KEY, *columns)
    )
    return compute_correlations(
        repartition_evenly(history, COHORT_KEY), COHORT_KEY, columns
    )


def feature_correlation_wide(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    subject: Subject = GRADE_6,
) -> DataFrame:
    """Compute pairwise feature and label correlations over all clients' history, to find redundant columns."""
    history = read_extracts(spark, tables_dir, work_dir, subject).filter(IS_HISTORY)
    return compute_correlations(history, ["moment"], [*subject.features, LABEL])


def category_value_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the frequency and failure rate of each grade-6 categorical attribute value, by cohort."""
    pupils = read_extracts(spark, tables_dir, work_dir, GRADE_6).select(
        *COHORT_KEY, nan_to_null(LABEL), *GRADE_6_ATTRIBUTES
    )
    group_cols = [*COHORT_KEY, "attribute_name", "attribute_value"]
    counts = (
        pupils.unpivot(
            [*COHORT_KEY, LABEL],
            GRADE_6_ATTRIBUTES,
            "attribute_name",
            "attribute_value",
        )
        .groupBy(*group_cols)
        .agg(*aliased_exprs(n_rows="count(*)", failure_rate=f"avg({LABEL})"))
    )
    with_cohort_size = lookup_join(
        counts,
        pupils.groupBy(*COHORT_KEY).agg(*aliased_exprs(n_cohort="count(*)")),
        COHORT_KEY,
    )
    return with_cohort_size.select(
        *group_cols,
        "n_rows",
        *aliased_exprs(row_share="n_rows / n_cohort"),
        "failure_rate",
    )


def failure_rates_and_class_weights(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute each cohort's history, validation and target failure rates, and its balanced class weight."""
    yearly_counts = (
        read_all_pupils(spark, tables_dir, work_dir)
        .groupBy(*SUBJECT_COHORT_KEY, "annee")
        .agg(*class_counts())
        .withColumn("n", F.expr("n_passed + n_failed"))
    )
    total_exprs = aliased_exprs(
        n_history=f"sum(if({IS_HISTORY}, n, 0))",
        n_history_failed=f"sum(if({IS_HISTORY}, n_failed, 0))",
        validation=f"max(struct(annee, n, n_failed)) FILTER (WHERE {IS_HISTORY} AND n > 0)",
        n_target=f"sum(if({IS_TARGET}, n, 0))",
        n_target_failed=f"sum(if({IS_TARGET}, n_failed, 0))",
    )
    rate_exprs = aliased_exprs(
        history_rate="try_divide(n_history_failed, n_history)",
        base_weight="try_divide(n_history - n_history_failed, n_history_failed)",
        validation_year="validation.annee",
        n_validation_failed="coalesce(validation.n_failed, 0)",
        validation_rate="try_divide(validation.n_failed, validation.n)",
        n_target_failed="n_target_failed",
        target_rate="try_divide(n_target_failed, n_target)",
    )
    cohort_totals = yearly_counts.groupBy(*SUBJECT_COHORT_KEY).agg(*total_exprs)
    return cohort_totals.select(
        *SUBJECT_COHORT_KEY, "n_history", "n_history_failed", *rate_exprs
    )
