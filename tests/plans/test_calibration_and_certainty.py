"""Test calibration against a reference isotonic regression, and confidence intervals against a row-level bootstrap."""

import numpy as np
import pandas as pd
import pytest
from cohortcast.operators.bootstrap import bootstrap_intervals
from cohortcast.operators.isotonic import apply_isotonic, fit_isotonic
from cohortcast.plans import prediction
from cohortcast.schemas import LABEL, PROBABILITY, SUBJECT_COHORT_KEY

COHORT_KEYS = list(SUBJECT_COHORT_KEY)


def reference_isotonic_calibration(train_pdf, probabilities):
    """Calibrate with the isotonic max-min formula: at each point, max over starts of the min mean over ends."""
    points = train_pdf.groupby(PROBABILITY)[LABEL].agg(["sum", "count"])
    cum_failed, cum_count = (
        np.r_[0, points[name].cumsum()] for name in ("sum", "count")
    )
    levels = np.zeros(len(points))
    for start in range(len(points)):
        means = (cum_failed[start + 1 :] - cum_failed[start]) / (
            cum_count[start + 1 :] - cum_count[start]
        )
        levels[start:] = np.maximum(
            levels[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return np.where(
        np.isnan(probabilities), np.nan, np.interp(probabilities, points.index, levels)
    )


def test_isotonic_regression_is_exact_for_multi_block_group(strained):
    rng = np.random.default_rng(2)
    train_pdf = pd.DataFrame({"key": rng.choice(["hot"] * 20 + ["small"], 4000)})
    train_pdf[PROBABILITY] = rng.random(4000).round(4)
    train_pdf[LABEL] = 1.0 * (rng.random(4000) < train_pdf[PROBABILITY] ** 3)
    test_pdf = pd.concat(
        [
            train_pdf[:300],
            train_pdf[:300].assign(**{PROBABILITY: np.linspace(-0.1, 1.1, 300)}),
        ]
    )
    curves = fit_isotonic(strained.createDataFrame(train_pdf), ["key"])
    calibrated = apply_isotonic(
        strained.createDataFrame(test_pdf), curves, ["key"], "value"
    )
    for key, group in calibrated.toPandas().groupby("key"):
        np.testing.assert_allclose(
            group.value,
            reference_isotonic_calibration(
                train_pdf[train_pdf.key == key], group[PROBABILITY]
            ),
            atol=1e-12,
        )


def test_intervals_match_row_level_poisson_bootstrap(spark):
    def compute_reference_metric(name, weights, cell_ids):
        n0, n1, n2, n3 = (weights[:, cell_ids == i].sum(axis=1) for i in range(4))
        if name == "correlation":
            p_failed, p_flagged, p_joint = (
                count / weights.sum(axis=1) for count in (n2 + n3, n1 + n3, n3)
            )
            std_product = np.sqrt(
                p_failed * (1 - p_failed) * p_flagged * (1 - p_flagged)
            )
            return np.where(
                std_product > 0, (p_joint - p_failed * p_flagged) / std_product, 0
            )
        return n0 / (n0 + n1) - (n2 / (n2 + n3) if name == "miss_rate_gap" else 0)

    cell_counts = [[30, 12, 5, 14], [3, 1, 1, 2], [1, 0, 0, 1], [150, 40, 9, 21]]
    cases = [
        (name, counts)
        for counts in cell_counts
        for name in ("correlation", "miss_rate_gap")
    ]
    cases += [("miss_rate", counts[2:]) for counts in cell_counts]
    df = spark.createDataFrame(
        [*cases, ("miss_rate", [0, 0])], "figure string, counts array<bigint>"
    )
    *intervals, undefined = bootstrap_intervals(df, ["figure", "counts"]).collect()
    assert undefined[2:] == (None, None, None)
    for row in intervals:
        cell_ids = np.repeat(np.arange(len(row.counts)), row.counts)
        with np.errstate(invalid="ignore", divide="ignore"):
            draws = compute_reference_metric(
                row.figure,
                np.random.default_rng(1).poisson(1, (20_000, len(cell_ids))),
                cell_ids,
            )
        assert row.estimate == pytest.approx(
            compute_reference_metric(row.figure, np.ones((1, len(cell_ids))), cell_ids)[
                0
            ]
        )
        for bound, quantiles in ((row.low, [0.005, 0.06]), (row.high, [0.94, 0.995])):
            lower, upper = np.nanquantile(draws, quantiles)
            assert lower - 1e-9 <= bound <= upper + 1e-9

    subset_df = df.where("figure = 'correlation'").repartition(3)
    assert all(
        row in intervals
        for row in bootstrap_intervals(subset_df, ["figure", "counts"]).collect()
    )
    assert not all(
        row in intervals
        for row in bootstrap_intervals(
            subset_df, ["figure", "counts"], seed=1
        ).collect()
    )
