from datetime import UTC, datetime

from cohortcast.plans import prediction
from cohortcast.settings import BROADCAST_BYTES
from tests.support.compare import to_sorted_rows
from tests.support.tables import append_file, make_pupil

MARK_COLUMN = "resultat_final_3e_ecrire"


def test_models_for_empty_cohorts_do_not_force_sort_of_scaled_rows(
    spark, tables, work, capsys
):
    terms = [
        {"feature": name, "centre": 60.0, "spread": 20.0, "weight": 1.0}
        for name in ("retired", MARK_COLUMN)
    ]
    base_model = {
        "sujet": "ERE4P",
        "annee_prediction": "2022",
        "moment": "0",
        "trained_at": datetime.now(UTC),
    }
    models = [
        {**base_model, "model_id": n, "id_client": f"{n:03d}", "terms": terms}
        for n in range(100)
    ]
    append_file(tables, "stored_models", models)
    append_file(
        tables, "pupils_g4", [make_pupil("1", "2022", **{MARK_COLUMN: 70.0})] * 2
    )
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 2000)
    restored_df = prediction.scaler_apply_and_invert(session, tables, work)
    restored_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert to_sorted_rows(
        restored_df.select("term_no", "feature", "scaled", "restored")
    ) == [(2, MARK_COLUMN, 0.5, 70.0)]
