"""Test saving, reloading and comparing Spark ML models."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.ml import Pipeline

from cohortcast.operators.scoring import score_with_spark_model
from cohortcast.plans import prediction, training
from cohortcast.plans.training.methods import METHODS, fit_method, load_model
from cohortcast.schemas import (
    GRADE_4,
    IS_LABELLED,
    LABEL,
    PROBABILITY,
    ROW_KEY,
    SUBJECTS,
)
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace
from tests.support import by_hand
from tests.support.compare import to_sorted_rows
from tests.support.session import sample_tables_dir
from tests.support.tables import append_file, make_cohort_rows


@pytest.fixture(scope="module")
def compared(spark, tmp_path_factory):
    work_dir = str(tmp_path_factory.mktemp("methods"))
    return (
        work_dir,
        training.compare_model_methods(
            spark, sample_tables_dir("sf0.01"), work_dir
        ).toPandas(),
    )


@pytest.mark.parametrize("subject", SUBJECTS, ids=lambda subject: subject.code)
def test_comparison_sweeps_both_methods_on_latest_year_and_selects_best(
    compared, subject
):
    work_dir, sweep = compared
    history = by_hand.filter_labelled_history(
        by_hand.read_distinct_pupils(sample_tables_dir("sf0.01"), subject)
    )
    for moment, pupils in history.groupby("moment"):
        group_sweep = sweep[
            (sweep.sujet == subject.code) & (sweep.moment == moment)
        ].sort_values(["method", "step_no"])
        year = pupils.annee[pupils.annee != "2020"].max()
        expected = (
            year,
            (pupils.annee < year).sum(),
            (pupils.annee == year).sum(),
            pupils[pupils.annee == year][LABEL].sum(),
        )
        assert set(
            zip(
                group_sweep.validation_year,
                group_sweep.n_fit,
                group_sweep.n_validation,
                group_sweep.n_failed,
            )
        ) == {expected}
        assert list(group_sweep.index[group_sweep.is_chosen]) == [
            group_sweep.score_pondere.idxmin()
        ]
        for method in METHODS:
            steps = group_sweep[group_sweep.method == method]
            assert (
                list(steps.step_no) == list(range(51))
                and steps.mcc[steps.score_pondere.idxmin()] >= 0.15
            )
            assert all(
                steps[column].is_monotonic_decreasing and steps[column].iloc[-1] == 0
                for column in ("tp", "fp")
            )
            assert (
                len(
                    list(
                        Path(work_dir).glob(
                            f"model_methods/*/*/{subject.code}_{method}_{moment}/stages"
                        )
                    )
                )
                == 1
            )


@pytest.mark.parametrize("method", [None, "trees"])
def test_stored_models_score_new_pupils_without_training(spark, compared, method):
    work_dir, sweep = compared
    with patch.object(Pipeline, "fit", side_effect=AssertionError):
        scored = training.predict_with_chosen_method(
            spark, sample_tables_dir("sf0.01"), work_dir, method=method
        ).toPandas()
    selection_cols = ["sujet", "moment", "method", "threshold"]
    eligible = sweep[sweep.method == method] if method else sweep[sweep.is_chosen]
    best = eligible.sort_values(["score_pondere", "step_no"]).drop_duplicates(
        selection_cols[:2]
    )
    assert set(scored[selection_cols].itertuples(index=False)) == set(
        best[selection_cols].itertuples(index=False)
    )
    for subject in SUBJECTS:
        targets = by_hand.read_distinct_pupils(
            sample_tables_dir("sf0.01"), subject
        ).query("annee == annee_prediction")
        subject_scores = scored[scored.sujet == subject.code].merge(
            targets, on=list(ROW_KEY), validate="one_to_one"
        )
        labelled = subject_scores.dropna(subset=LABEL)
        assert (
            len(subject_scores) == len(targets)
            and by_hand.roc_auc(labelled[LABEL], labelled[PROBABILITY]) >= 0.70
        )


@pytest.mark.parametrize("method", METHODS)
def test_reloaded_model_returns_same_probabilities(spark, work, method):
    df = read_table(spark, sample_tables_dir("sf0.001"), GRADE_4.table)
    model = fit_method(
        df.where(f"{IS_LABELLED} AND moment = '0'"), GRADE_4.features, method
    )
    model.save(f"{work}/model")
    before, after = (
        to_sorted_rows(
            score_with_spark_model(df, scoring_model).select(*ROW_KEY, PROBABILITY)
        )
        for scoring_model in (model, load_model(Workspace(spark, work), "model"))
    )
    assert before == after and all(0 <= row[-1] <= 1 for row in after)


def test_no_model_is_trained_for_group_without_prior_year(spark, empty_tables, work):
    append_file(
        empty_tables,
        "pupils_g4",
        make_cohort_rows("007", years=("2019", "2020", "2022")),
    )
    assert training.compare_model_methods(spark, empty_tables, work).isEmpty()
    assert training.predict_with_chosen_method(spark, empty_tables, work).isEmpty()
    assert training.stage_chosen_method(spark, empty_tables, work).isEmpty()
