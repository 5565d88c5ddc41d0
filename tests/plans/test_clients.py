import pytest

from cohortcast.plans import clients
from tests.support.compare import to_sorted_rows
from tests.support.tables import append_file


def test_predictions_due_requires_client_config(spark, tables):
    with pytest.raises(FileNotFoundError, match="client configuration"):
        clients.predictions_due(spark, tables)


@pytest.mark.parametrize(
    "as_of, states",
    [
        ("2021-12-15", ["done", "due", "upcoming"]),
        ("2021-12-15T00:30+01:00", ["done", "upcoming", "upcoming"]),
        ("2022-07-01", []),
    ],
)
def test_due_state_depends_on_as_of_time(spark, tables, as_of, states):
    append_file(tables, "client_config", [{"id_client": "007", "annee": "2021"}])
    cohort = {
        "sujet": "ERE4P",
        "no_organisme": "007",
        "prediction_pour_annee": "2021",
        "prediction_numero": "0",
    }
    append_file(
        tables,
        "run_ledger",
        [{**cohort, "tp_est_fait": "1", "tp_code_sortie": "Complete"}],
    )
    due = clients.predictions_due(spark, tables, as_of=as_of).filter("sujet = 'ERE4P'")
    assert [
        state for _, state in to_sorted_rows(due.select("moment", "due_state"))
    ] == states
