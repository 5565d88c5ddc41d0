"""Test release rollbacks and counts maintained from the change feed."""

from datetime import UTC, datetime

import pytest

from cohortcast.plans import prediction
from cohortcast.plans.prediction.stored_models import read_current_models
from cohortcast.schemas import PROBABILITY, SUBJECT_COHORT_KEY, Cohort
from cohortcast.sources.current import read_scores
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace
from tests.support.compare import to_sorted_rows
from tests.support.stops import stopped_before
from tests.support.tables import append_file, make_logged_score


@pytest.fixture
def official(spark, work):
    return Workspace(spark, work).official


@pytest.fixture
def log(spark, tmp_path_factory):
    """Return a factory that builds a score log from ``(score_id, fiche, probability)`` tuples."""

    def make_score_log(*scores, **columns):
        log_dir = tmp_path_factory.mktemp("log")
        rows = [
            make_logged_score(score_id, fiche, **{PROBABILITY: probability}, **columns)
            for score_id, fiche, probability in scores
        ]
        append_file(log_dir, "risk_scores", rows)
        return read_scores(spark, str(log_dir), None)

    return make_score_log


def get_official_score_ids(official):
    return dict(official.scores().select("fiche", "score_id").collect())


def test_rollback_preserves_later_changes_and_persists_after_replay(
    spark, tables, work, official, log
):
    official.publish("good", log((1, "a", 0.1), (2, "b", 0.2), (3, "c", 0.3)))
    bad_scores = log((4, "a", 0.9), (5, "b", 0.9), (6, "new", 0.9))
    official.publish("bad", bad_scores)
    official.publish("mended", log((7, "b", 0.25)))

    for _ in range(2):
        report = prediction.roll_back_release(spark, tables, work, release_no=2)
        outcomes = to_sorted_rows(
            report.select("fiche", "released_score_id", "score_id", "is_rolled_back")
        )
        assert outcomes == [
            ("a", 4, 1, True),
            ("b", 5, 7, False),
            ("new", 6, None, True),
        ]
    official.publish("replayed", bad_scores)
    assert get_official_score_ids(official) == {"a": 1, "b": 7, "c": 3}
    changes = official.changes(after=3).select("release_no", "fiche", "change_kind")
    assert to_sorted_rows(changes) == [(4, "a", "update"), (4, "new", "delete")]

    prediction.roll_back_release(spark, tables, work, release_no=3)
    prediction.roll_back_release(spark, tables, work, release_no=2)
    assert to_sorted_rows(official.scores()) == to_sorted_rows(official.scores(as_of=1))
    with pytest.raises(ValueError, match="no release 9"):
        prediction.roll_back_release(spark, tables, work, release_no=9)


def test_withdrawal_rollback_skips_pupils_withdrawn_again_later(
    spark, tables, work, official, log
):
    official.publish("first", log((1, "a", 0.1), (2, "b", 0.2)))
    official.withdraw("all", lambda scores: scores)
    official.publish("second", log((3, "b", 0.3)))
    official.withdraw("all", lambda scores: scores)
    prediction.roll_back_release(spark, tables, work, release_no=2)
    assert get_official_score_ids(official) == {"a": 1}


def test_rollback_restores_cohort_model_and_scores(
    spark, empty_tables, work, official, log, tmp_path
):
    def publish_model(model_id, probabilities):
        scores = log(
            *(
                (10 * model_id + i, fiche, p)
                for i, (fiche, p) in enumerate(probabilities.items())
            )
        )
        cohorts = scores.select(*SUBJECT_COHORT_KEY).distinct()
        model = {
            "model_id": model_id,
            "intercept": float(model_id),
            "trained_at": datetime(2022, 9, model_id, tzinfo=UTC),
        }
        append_file(
            tmp_path / str(model_id),
            "stored_models",
            [cohorts.first().asDict() | model | {"terms": []}],
        )
        models = read_table(spark, str(tmp_path / str(model_id)), "stored_models")
        official.replace_cohorts(f"trained-{model_id}", cohorts, scores, models)

    def roll_back_and_get_state(**options):
        prediction.roll_back_release(spark, empty_tables, work, **options)
        return read_current_models(
            spark, empty_tables, work
        ).first().intercept, get_official_score_ids(official)

    publish_model(1, {"a": 0.1, "b": 0.1})
    publish_model(2, {"a": 0.2, "b": 0.2})
    publish_model(3, {"a": 0.3, "b": 0.2})
    assert roll_back_and_get_state(release_no=2) == (3, {"a": 30, "b": 21})
    assert roll_back_and_get_state(cohort=Cohort("another client", "2022", "0")) == (
        3,
        {"a": 30, "b": 21},
    )
    assert roll_back_and_get_state(cohort=Cohort("007", "2022", "0")) == (
        2,
        {"a": 20, "b": 21},
    )
    assert roll_back_and_get_state(release_no=2) == (1, {"a": 10, "b": 11})


def test_school_counts_reflect_inserts_updates_deletes_and_rollbacks(
    spark, tables, work, official, log
):
    def refresh_counts():
        refreshed = prediction.refresh_school_risk_counts(spark, tables, work)
        return to_sorted_rows(refreshed.select("ecole", "n_predicted", "n_at_risk"))

    assert refresh_counts() == []
    official.publish(
        "first",
        log((1, "a", 0.9), (2, "b", 0.5), ecole="north").union(log((3, "c", None))),
    )
    assert refresh_counts() == refresh_counts() == [("north", 2, 1), (None, 1, 0)]
    official.publish("second", log((4, "b", 0.6), ecole="north"))
    official.withdraw("left", lambda scores: scores.filter("fiche = 'c'"))
    with stopped_before("/school_risk_counts"):
        refresh_counts()
    assert refresh_counts() == [("north", 2, 2)]
    prediction.roll_back_release(spark, tables, work, release_no=2)
    assert refresh_counts() == [("north", 2, 1)]
