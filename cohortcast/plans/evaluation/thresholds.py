"""Select the probability threshold above which a pupil is flagged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.metrics import CONFUSION_COLUMNS, is_within, metrics
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.evaluation import (
    select_best_threshold,
    confusion_sums,
    sweep_thresholds,
)
from cohortcast.plans.clients.configuration import read_config, with_settings
from cohortcast.plans.evaluation.quality import acceptance_checks
from cohortcast.schemas import (
    PROBABILITY,
    SCORE_SET_KEY,
    SUBJECT_COHORT_KEY,
    TARGET_SCORES,
    VALIDATION_SCORES,
)
from cohortcast.sources.batches import BatchTable
from cohortcast.sources.current import read_scores
from cohortcast.sources.workspace import Workspace

# Acceptable range for each band, as (metric, lower bound, upper bound).
GREEN_BANDS = {
    "ratio": ("ratio_pred_real", 1.0, 1.5),
    "score1": ("score1", 0.05, 0.3),
    "score2": ("score2", 0.05, 0.3),
    "fpr": ("fpr", 0.05, 0.3),
    "balanced": ("balanced_accuracy", 0.7, 1.0),
    "mcc": ("mcc", 0.3, 1.0),
}

FLAG_PERCENTAGES = range(5, 51, 5)


def thresholds_table(workspace: Workspace) -> BatchTable:
    return workspace.table("thresholds")


def threshold_sweep(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute all quality metrics for every score set at each of the 51 thresholds from 0 to 1."""
    return sweep_thresholds(
        read_scores(spark, tables_dir, work_dir), SCORE_SET_KEY
    ).select("*", *metrics())


def best_threshold(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Select the threshold with the lowest validation-year weighted score per cohort and store it for prediction."""
    sweep = sweep_thresholds(
        read_scores(spark, tables_dir, work_dir, VALIDATION_SCORES), SUBJECT_COHORT_KEY
    )
    candidates = sweep.select(
        *SUBJECT_COHORT_KEY,
        "step_no",
        "threshold",
        *metrics("score1", "score2", "score_pondere"),
    )
    return thresholds_table(Workspace.open(spark, work_dir)).append(
        select_best_threshold(candidates, SUBJECT_COHORT_KEY)
    )


def sweep_green_bands(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Per score set, count the thresholds at which each metric is in its green band, and report where all of them are."""
    in_band = {
        f"in_{band}": is_within(*band_spec) for band, band_spec in GREEN_BANDS.items()
    }
    is_green = " AND ".join(in_band)
    summary_aggs = aliased_exprs(
        **{f"n_{band}": f"int(count_if(in_{band}))" for band in GREEN_BANDS},
        n_green=f"int(count_if({is_green}))",
        first_green_step=f"min(step_no) FILTER (WHERE {is_green})",
        last_green_step=f"max(step_no) FILTER (WHERE {is_green})",
        min_balanced="min(balanced_accuracy)",
        max_balanced="max(balanced_accuracy)",
        max_mcc="max(mcc)",
    )
    with_both_labels = threshold_sweep(spark, tables_dir, work_dir).filter(
        "tn + fp > 0 AND fn + tp > 0"
    )
    return (
        with_both_labels.withColumns(in_band).groupBy(*SCORE_SET_KEY).agg(*summary_aggs)
    )


def threshold_for_client_targets(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the highest threshold that meets each client's miss rate target, and check it against the flag rate target."""
    scores = read_scores(spark, tables_dir, work_dir, VALIDATION_SCORES)
    sweep = sweep_thresholds(scores, SUBJECT_COHORT_KEY).filter("fn + tp > 0")
    target_cols = ["score_fnr", "score_tpe"]
    # Compare percentages with exact arithmetic so that a rate equal to its target passes.
    step_struct = "struct(step_no, threshold, fn AS n_missed, fp + tp AS n_flagged)"
    highest_step = f"max({step_struct}) FILTER (WHERE 100 * fn <= score_fnr * CAST(fn + tp AS decimal(18)))"
    meets_both = "coalesce(100 * step.n_flagged <= score_tpe * CAST(n_rows AS decimal(18)), false)"
    return (
        with_settings(sweep, read_config(spark, tables_dir), target_cols)
        .groupBy(
            *SUBJECT_COHORT_KEY,
            *aliased_exprs(n_rows="tn + fp + fn + tp", n_failed="fn + tp"),
            *target_cols,
        )
        .agg(*aliased_exprs(step=highest_step))
        .select(
            *SUBJECT_COHORT_KEY,
            "n_rows",
            "n_failed",
            *target_cols,
            "step.*",
            *aliased_exprs(meets_both=meets_both),
        )
    )


def validation_vs_target_year(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backtest thresholds by selecting them on the validation year and evaluating them on the target year."""
    metric_names = ("score1", "score2", "score_pondere", "mcc")
    suffixes = {VALIDATION_SCORES: "", TARGET_SCORES: "_predict"}
    scores = read_scores(spark, tables_dir, work_dir, *suffixes)
    sweep = sweep_thresholds(scores, SCORE_SET_KEY).select("*", *metrics(*metric_names))
    pivot_exprs = {
        metric + suffix: f"max({metric}) FILTER (WHERE type_dataset = '{dataset_type}')"
        for dataset_type, suffix in suffixes.items()
        for metric in metric_names
    }
    pivoted = sweep.groupBy(*SUBJECT_COHORT_KEY, "step_no").agg(
        *aliased_exprs(**pivot_exprs)
    )
    return select_best_threshold(
        pivoted.filter("score1_predict IS NOT NULL"), SUBJECT_COHORT_KEY
    )


def pooled_threshold_sweep(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate each threshold across all clients, reporting pooled errors and the number of cohorts that would pass."""
    sweep = sweep_thresholds(
        read_scores(spark, tables_dir, work_dir, VALIDATION_SCORES), SUBJECT_COHORT_KEY
    )
    group_keys = ["sujet", "moment", "step_no", "threshold"]
    return (
        sweep.select("*", *metrics("score1", "mcc"))
        .withColumns(acceptance_checks())
        .groupBy(*group_keys)
        .agg(
            *confusion_sums(),
            *aliased_exprs(
                n_cohorts="count(*)", n_accepted="count_if(score1_ok AND mcc_ok)"
            ),
        )
        .select(
            *group_keys,
            *CONFUSION_COLUMNS,
            *metrics("score1", "mcc"),
            "n_cohorts",
            "n_accepted",
        )
    )


def flag_rate_cutoffs_approx(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the thresholds that would flag 5%, 10%, ..., 50% of pupils across all clients."""
    group_keys = ["sujet", "annee_prediction", "moment"]
    quantiles = F.percentile_approx(
        PROBABILITY, [1 - percent / 100 for percent in FLAG_PERCENTAGES]
    )
    return (
        read_scores(spark, tables_dir, work_dir, TARGET_SCORES)
        .groupBy(*group_keys)
        .agg(F.count(PROBABILITY).alias("n_scores"), quantiles.alias("cutoff"))
        .withColumn("flag_pct", F.lit(list(FLAG_PERCENTAGES)))
        .select(*group_keys, "n_scores", F.inline(F.arrays_zip("flag_pct", "cutoff")))
        .select(*group_keys, "flag_pct", "n_scores", "cutoff")
    )
