"""The training jobs, against plain NumPy where the model is unique and by held-out accuracy where it is not."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from cohortcast.operators.encoding import apply_target_encoding
from cohortcast.plans import training
from cohortcast.plans.prediction import predict_with_stored_models
from cohortcast.plans.training.pooled_models import POOL_KEY, predict_pooled
from cohortcast.plans.training.selection import PARAM_GRID
from cohortcast.schemas import (
    COHORT_KEY,
    GRADE_4,
    GRADE_6,
    GRADE_6_ATTRIBUTES,
    IS_TARGET,
    LABEL,
    PROBABILITY,
    PUPIL_KEY,
    ROW_KEY,
)
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace
from tests.support import by_hand
from tests.support.session import sample_tables_dir, started_together

BY_COHORT = list(COHORT_KEY)
BY_SUBJECT_COHORT = ["sujet", *COHORT_KEY]
BY_ROW = list(ROW_KEY)


@pytest.fixture(scope="module")
def workspaces(spark, tmp_path_factory):
    return Workspace(spark, str(tmp_path_factory.mktemp("training")))


@pytest.fixture(scope="module")
def result_of(spark, workspaces):
    """The result of a job on the sample tables. Each job works in the subfolder of its name."""

    def run(job):
        stores = job is not training.cross_validate_cohort_models
        work_dir = [workspaces.subfolder(job.__name__).root] if stores else []
        return job(spark, sample_tables_dir("sf0.01"), *work_dir).toArrow().to_pandas()

    tested_elsewhere = (
        "run_plan_to_completion",
        "compare_model_methods",
        "predict_with_chosen_method",
    )
    jobs = [
        getattr(training, name)
        for name in training.__all__
        if name not in tested_elsewhere
    ]
    with started_together({job: partial(run, job) for job in jobs}) as running:
        yield lambda job: running[job].result()


@pytest.fixture(scope="module")
def grade_4():
    return by_hand.read_distinct_pupils(sample_tables_dir("sf0.01"), GRADE_4)


@pytest.fixture(scope="module")
def grade_6():
    return by_hand.read_distinct_pupils(sample_tables_dir("sf0.01"), GRADE_6)


@pytest.fixture(scope="module")
def first_timers(grade_4, grade_6):
    subjects = {"ERE4P": grade_4, "ERE6P": grade_6}
    return pd.concat(
        drop_repeaters(rows).assign(sujet=code) for code, rows in subjects.items()
    )


def drop_repeaters(rows):
    if "ind_doubleur_annee_courante" in rows:
        return rows[rows.ind_doubleur_annee_courante != 1]
    return rows[
        rows.annee == rows.groupby([*COHORT_KEY, *PUPIL_KEY]).annee.transform("min")
    ]


def select_validation_and_target_rows(first_timers):
    """The rows that get a score in cohorts with both labels before their validation year, by kind of score."""
    scored = []
    for _, rows in first_timers.groupby(BY_SUBJECT_COHORT):
        history = by_hand.filter_labelled_history(rows)
        year = max(set(history.annee) - {"2020"}, default="")
        if history[history.annee < year][LABEL].nunique() == 2:
            scored.append(rows[rows.annee == year].assign(type_dataset="Test"))
            scored.append(
                rows[rows.annee == rows.annee_prediction].assign(
                    type_dataset="Prediction"
                )
            )
    return pd.concat(scored)


def get_groups_with_both_labels(rows, keys):
    return {
        key: group for key, group in rows.groupby(keys) if group[LABEL].nunique() == 2
    }


def filter_to_groups(rows, keys, groups):
    return rows[pd.MultiIndex.from_frame(rows[keys]).isin(list(groups))]


def build_grade_4_design_matrix(rows, fit_rows):
    return by_hand.build_design_matrix(rows, fit_rows, GRADE_4.flags, GRADE_4.measures)


def join_expected_rows(result, expected_rows):
    """The result beside the pupil rows that it must cover exactly."""
    keys = [name for name in ("sujet", *ROW_KEY, "type_dataset") if name in result]
    both = result.merge(
        expected_rows, on=keys, suffixes=("", "_given"), validate="one_to_one"
    )
    assert len(both) == len(result) == len(expected_rows)
    assert both[PROBABILITY].between(0, 1).all()
    return both


def test_cohort_models_are_the_optimum(result_of, grade_4):
    cohorts = get_groups_with_both_labels(
        by_hand.filter_labelled_history(grade_4), BY_COHORT
    )
    fitted = result_of(training.fit_cohort_logistic).groupby(BY_COHORT)
    assert set(fitted.groups) == set(cohorts)
    for cohort, terms in fitted:
        rows = cohorts[cohort]
        problem = (
            build_grade_4_design_matrix(rows, rows),
            rows[LABEL].to_numpy(),
            by_hand.balanced_weights(rows[LABEL].to_numpy()),
        )
        optimum = by_hand.fit_logistic_regression(*problem)
        expected = dict(zip(["intercept", *GRADE_4.features], optimum))
        assert dict(zip(terms.term_name, terms.coefficient)) == pytest.approx(
            expected, abs=1e-8
        )
        assert list(terms.objective) == pytest.approx(
            [by_hand.logistic_objective(*problem, optimum)] * 23, rel=1e-10
        )
        assert set(terms.n_rows) == {len(rows)}


def test_pooled_probabilities_are_those_of_the_optimum(result_of, grade_4):
    pools = get_groups_with_both_labels(
        by_hand.filter_labelled_history(grade_4), list(POOL_KEY)
    )
    targets = filter_to_groups(
        grade_4.query("annee == annee_prediction"), list(POOL_KEY), pools
    )
    for pool, scored in join_expected_rows(
        result_of(training.fit_pooled_logistic), targets
    ).groupby(list(POOL_KEY)):
        rows = pools[pool]
        labels = pools[pool][LABEL].to_numpy()
        optimum = by_hand.fit_logistic_regression(
            build_grade_4_design_matrix(rows, rows),
            labels,
            by_hand.balanced_weights(labels),
        )
        expected = by_hand.probabilities(
            build_grade_4_design_matrix(scored, rows), optimum
        )
        np.testing.assert_allclose(scored[PROBABILITY], expected, atol=1e-9)
        assert set(scored.n_fit) == {len(rows)}


def test_the_failure_weight_stops_rising_at_the_first_success(
    result_of, workspaces, grade_4
):
    cohorts = get_groups_with_both_labels(
        by_hand.filter_labelled_history(grade_4), BY_COHORT
    )
    tuned = result_of(training.tune_failure_weight).set_index(BY_COHORT)
    assert set(tuned.index) == set(cohorts)
    for cohort, rows in cohorts.items():
        inputs = build_grade_4_design_matrix(rows, rows)
        labels = rows[LABEL].to_numpy()
        base_weight = 1 / labels.mean() - 1
        for beta in np.arange(1, 13) / 4:
            optimum = by_hand.fit_logistic_regression(
                inputs, labels, np.where(labels, base_weight * beta, 1)
            )
            missed = (by_hand.probabilities(inputs[labels == 1], optimum) <= 0.5).mean()
            if missed <= 0.25:
                break
        expected = [base_weight, beta, missed, float(missed <= 0.25)]
        assert list(tuned.loc[cohort].astype(float)) == pytest.approx(expected)
    attempts = workspaces.table(
        "tune_failure_weight/failure_weight/ERE4P/attempts"
    ).read()
    assert attempts.count() == 4 * tuned.beta_final.sum()


def test_cross_validation_uses_even_folds_and_beats_chance(result_of, grade_4):
    folds = (
        result_of(training.cross_validate_cohort_models)
        .eval("passed = tn + fp")
        .eval("failed = fn + tp")
    )
    totals = (
        by_hand.filter_labelled_history(grade_4)
        .groupby(BY_COHORT)[LABEL]
        .value_counts()
        .unstack(fill_value=0)
    )
    assert set(folds.groupby(BY_COHORT).groups) == set(
        totals[totals.min(axis=1) >= 5].index
    )
    for cohort, own in folds.groupby(BY_COHORT):
        assert sorted(own.fold_no) == [1, 2, 3, 4, 5]
        for label, sizes, total in [
            (0, own.passed, own.n_passed),
            (1, own.failed, own.n_failed),
        ]:
            assert {sizes.sum()} == set(total) == {
                totals.loc[cohort, label]
            } and np.ptp(sizes) <= 1
        np.testing.assert_allclose(
            own.balanced_accuracy_cv,
            (own.tp / own.failed + own.tn / own.passed).mean() / 2,
        )
    assert (
        folds.tp.sum() / folds.failed.sum() + folds.tn.sum() / folds.passed.sum()
    ) / 2 >= 0.70


def test_tuning_keeps_the_best_of_all_settings_and_thresholds(
    result_of, workspaces, grade_4
):
    tuned = result_of(training.tune_and_train_cohort_models).set_index(BY_COHORT)
    expected = {}
    for cohort, rows in by_hand.filter_labelled_history(grade_4).groupby(BY_COHORT):
        fit = rows[rows.annee < rows.annee.max()]
        held_out = rows[rows.annee == rows.annee.max()]
        if fit[LABEL].nunique() == held_out[LABEL].nunique() == 2:
            labels, scores = fit[LABEL].to_numpy(), []
            fit_inputs = build_grade_4_design_matrix(fit, fit)
            held_out_inputs = build_grade_4_design_matrix(held_out, fit)
            for c, beta in PARAM_GRID:
                weights = np.where(labels, beta * (1 / labels.mean() - 1), 1)
                risks = by_hand.probabilities(
                    held_out_inputs,
                    by_hand.fit_logistic_regression(fit_inputs, labels, weights, c),
                )
                flagged = risks[:, None] > np.arange(51) * 0.02
                scores.append(
                    (3 * (1 - flagged[held_out[LABEL] == 1].mean(axis=0))) ** 2
                    + flagged.mean(axis=0) ** 2
                )
            expected[cohort] = [
                rows.annee.max(),
                len(fit),
                len(held_out),
                held_out[LABEL].sum(),
                np.min(scores),
            ]
    assert set(tuned.index) == set(expected)
    for cohort, row in tuned[
        ["validation_year", "n_fit", "n_validation", "n_failures", "score_pondere"]
    ].iterrows():
        assert list(row) == pytest.approx(expected[cohort])
    assert by_hand.matthews_corrcoef(*tuned[["tn", "fp", "fn", "tp"]].sum()) >= 0.15
    assert tuned.fn.sum() / tuned.n_failures.sum() <= 0.40

    stored = workspaces.subfolder("tune_and_train_cohort_models/tuning/ERE4P")
    assert stored.table("trials").read().count() == len(tuned) * len(PARAM_GRID)
    assert (
        stored.table("predictions").read().where("prediction = 1").count()
        == tuned.fp.sum() + tuned.tp.sum()
    )


@pytest.mark.parametrize("grade", [4, 6])
def test_training_predicts_the_target_year_well(result_of, grade, grade_4, grade_6):
    kept = drop_repeaters(grade_4 if grade == 4 else grade_6)
    trainable = get_groups_with_both_labels(
        by_hand.filter_labelled_history(kept), BY_COHORT
    )
    targets = filter_to_groups(
        kept.query("annee == annee_prediction"), BY_COHORT, trainable
    )
    predicted = join_expected_rows(
        result_of(getattr(training, f"train_and_predict_grade{grade}")), targets
    )

    assert (predicted.groupby(BY_COHORT).threshold.nunique() == 1).all()
    assert predicted.threshold.isin(np.arange(51) * 0.02).all()
    assert (
        predicted.prediction == (predicted[PROBABILITY] > predicted.threshold)
    ).all()
    known = predicted.dropna(subset=LABEL)
    assert by_hand.roc_auc(known[LABEL], known[PROBABILITY]) >= 0.70
    assert known[LABEL].corr(known.prediction) >= 0.15


def test_the_pooled_grade_6_model_ranks_well_and_can_be_reloaded(
    spark, result_of, workspaces, grade_6
):
    pools = get_groups_with_both_labels(
        by_hand.filter_labelled_history(grade_6), list(POOL_KEY)
    )
    targets = filter_to_groups(
        grade_6.query("annee == annee_prediction"), list(POOL_KEY), pools
    )
    result = result_of(training.train_pooled_grade6_model)
    known = join_expected_rows(result, targets).dropna(subset=LABEL)
    assert by_hand.roc_auc(known[LABEL], known[PROBABILITY]) >= 0.70

    stored = workspaces.subfolder("train_pooled_grade6_model/pooled/ERE6P")
    models = stored.table("models").read()
    rows = read_table(spark, sample_tables_dir("sf0.01"), GRADE_6.table).where(
        IS_TARGET
    )
    coded = apply_target_encoding(
        rows, stored.table("codes").read(), POOL_KEY, GRADE_6_ATTRIBUTES
    )
    again = predict_pooled(
        coded, models, [term.feature for term in models.first().terms]
    )
    both = join_expected_rows(again.toArrow().to_pandas(), result)
    assert (both[PROBABILITY] == both[f"{PROBABILITY}_given"]).all()


def assert_min_roc_auc(scored):
    known = scored.dropna(subset=LABEL)
    assert by_hand.roc_auc(known[LABEL], known[PROBABILITY]) >= 0.70
