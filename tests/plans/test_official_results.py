"""Test that each pupil has one official result, regardless of which jobs wrote to the workspace or how often."""

from datetime import UTC, datetime

import pytest

from cohortcast.plans import prediction
from cohortcast.schemas import PROBABILITY
from cohortcast.sources.workspace import Workspace
from tests.support.compare import to_sorted_rows
from tests.support.stops import stopped_before
from tests.support.tables import append_file, make_logged_score, make_pupil

IS_PREDICTION = "type_dataset = 'Prediction'"


def score(score_id, fiche, probability, dataset_type="Prediction", year=2022):
    return make_logged_score(
        score_id,
        fiche,
        dataset_type,
        scored_at=datetime(year, 9, 1, tzinfo=UTC),
        **{PROBABILITY: probability}
    )


def replay_changes(changes):
    state = {}
    for change in sorted(changes, key=lambda row: row.release_no):
        assert state.pop(change.fiche, None) == change.old_probability
        if change.change_kind != "delete":
            state[change.fiche] = change.new_probability
    return state


def test_change_feed_reconstructs_every_release_and_ignores_stale_scores(
    spark, empty_tables, work
):
    def run_change_feed():
        changes = prediction.official_results_change_feed(
            spark, empty_tables, work
        ).collect()
        return sorted(changes, key=lambda row: (row.release_no, row.fiche))

    repeater = [make_pupil("r", "2021"), make_pupil("r", "2022")]
    append_file(
        empty_tables,
        "pupils_g4",
        [make_pupil("a", "2022"), make_pupil("b", "2022"), *repeater],
    )
    staged = [
        score(4, "a", 0.4, "StagingPrediction", 2020),
        score(5, "gone", 0.5, "StagingPrediction"),
    ]
    append_file(
        empty_tables,
        "risk_scores",
        [score(1, "a", 0.1), score(2, "b", 0.2), score(3, "r", 0.3), *staged],
    )
    changes = run_change_feed()
    official = Workspace(spark, work).official
    assert [(row.release_no, row.fiche, row.change_kind) for row in changes] == [
        *((1, fiche, "insert") for fiche in "abr"),
        *(
            (2, "a", "update"),
            (2, "gone", "insert"),
            (3, "gone", "delete"),
            (3, "r", "delete"),
        ),
    ]
    for release_no in range(4):
        stored = dict(
            official.scores(as_of=release_no).select("fiche", PROBABILITY).collect()
        )
        assert stored == replay_changes(
            row for row in changes if row.release_no <= release_no
        )
    net_changes = prediction.net_result_changes(spark, empty_tables, work, after=1)
    assert to_sorted_rows(
        net_changes.select("fiche", "old_score_id", "new_score_id")
    ) == [("a", 1, 4), ("r", 3, None)]
    with pytest.raises(ValueError, match="the newest is 3"):
        prediction.net_result_changes(spark, empty_tables, work, up_to=4)

    stale_scores = [
        score(6, "r", 0.6, year=2021),
        score(7, "r", 0.7, "StagingPrediction", 2021),
    ]
    append_file(
        empty_tables,
        "risk_scores",
        [*stale_scores, score(8, "a", 0.8, year=2021), score(9, "b", 0.9, year=2023)],
    )
    with stopped_before("/official"):
        run_change_feed()
    assert (
        official.release_no == 3 and official.scores().filter("score_id = 9").isEmpty()
    )
    assert [
        (row.release_no, row.new_score_id) for row in run_change_feed()[len(changes) :]
    ] == [(4, 9)]
