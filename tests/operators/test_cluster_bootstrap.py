"""Test the cluster bootstrap, which resamples whole classes, against NumPy using the same weights."""

import math

import numpy as np
import pytest

from cohortcast.functions.metrics import CONFUSION_COLUMNS, metrics
from cohortcast.operators.bootstrap import correlation, miss_rate
from cohortcast.operators.cluster_bootstrap import (
    percentile_intervals,
    resampled_sums,
    add_bootstrap_weights,
)
from cohortcast.plans import evaluation
from cohortcast.schemas import LABEL, PROBABILITY, SUBJECT_COHORT_KEY
from tests.support.compare import assert_same_rows
from tests.support.tables import append_file, make_logged_score


def test_intervals_match_numpy_with_same_weights(spark):
    counts = np.random.default_rng(3).integers(0, 9, (200, 4))
    n_draws = 500
    group_slices = {"large": slice(0, 197), None: slice(197, 200)}
    rows = [
        (group, unit, *counts[unit].tolist())
        for group, indices in group_slices.items()
        for unit in range(200)[indices]
    ]
    units_df = spark.createDataFrame(
        rows, f"team string, unit int, {' bigint, '.join(CONFUSION_COLUMNS)} bigint"
    )
    weighted_df = add_bootstrap_weights(
        units_df.repartition(3), ["team", "unit"], n_draws, seed=7
    ).orderBy("draw", "unit")
    weights = (
        weighted_df.select("weight")
        .toArrow()["weight"]
        .to_numpy()
        .reshape(n_draws + 1, -1)
    )

    poisson_pmf = [math.exp(-1) / math.factorial(weight) for weight in range(5)]
    assert np.bincount(weights[1:].ravel())[:5] / weights[1:].size == pytest.approx(
        poisson_pmf, abs=0.006
    )
    assert np.abs(np.corrcoef(weights[1:].T) - np.eye(200)).max() < 0.25

    replicates_df = resampled_sums(
        units_df, ["team"], ["unit"], n_draws, seed=7
    ).select("team", "draw", *metrics("score1", "mcc"))
    actual = {
        (team, name): bounds
        for team, name, *bounds in percentile_intervals(
            replicates_df, ["team"]
        ).collect()
    }
    for group, indices in group_slices.items():
        tn, fp, fn, tp = (weights[:, indices] @ counts[indices]).astype(float).T
        with np.errstate(invalid="ignore"):
            expected_metrics = {
                "score1": miss_rate(fn, tp),
                "mcc": correlation(tn, fp, fn, tp),
            }
        for name, values in expected_metrics.items():
            bounds = np.nanquantile(values[1:], [0.025, 0.975], method="inverted_cdf")
            assert actual[group, name] == pytest.approx([values[0], *bounds])


def test_errors_clustered_by_class_make_verdict_inconclusive(spark, empty_tables):
    def make_failure(i, client, class_id, is_false_negative):
        outcome = {LABEL: 1.0, PROBABILITY: 0.1 if is_false_negative else 0.9}
        return make_logged_score(
            i, str(i), "Test", id_client=client, groupe_repere=class_id, **outcome
        )

    clustered_scores = [
        make_failure(i, "ten", str(i % 10), i % 10 < 3) for i in range(400)
    ]
    append_file(
        empty_tables,
        "risk_scores",
        clustered_scores + [make_failure(i, "one", None, False) for i in range(40)],
    )

    def collect_verdicts(job):
        df = job(spark, empty_tables).filter("metric_name = 'score1'")
        return dict(df.select("id_client", "is_clear").collect())

    assert collect_verdicts(evaluation.verdict_confidence_intervals) == {
        "ten": True,
        "one": True,
    }
    assert collect_verdicts(evaluation.verdict_intervals_by_class) == {
        "ten": False,
        "one": False,
    }


def test_estimates_match_pupil_level_and_resampling_is_deterministic(
    spark, strained, awkward_tables, empty_tables
):
    by_class_df = evaluation.verdict_intervals_by_class(
        spark, awkward_tables, n_draws=50
    )
    by_pupil_df = evaluation.verdict_confidence_intervals(
        spark, awkward_tables, n_draws=1
    )
    common_cols = [*SUBJECT_COHORT_KEY, "metric_name", "estimate", "limit_value"]
    assert_same_rows(by_class_df.select(common_cols), by_pupil_df.select(common_cols))
    assert_same_rows(
        evaluation.verdict_intervals_by_class(strained, awkward_tables, n_draws=50),
        by_class_df,
    )
    assert evaluation.verdict_intervals_by_class(spark, empty_tables).isEmpty()
