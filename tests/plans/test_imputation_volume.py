"""Test label imputation when the predictions exceed the broadcast limit."""

from cohortcast.plans.preparation.cleaning import impute_labels, with_observed_labels
from cohortcast.schemas import LABEL
from tests.support.compare import assert_same_rows, to_sorted_rows


def build_imputed_labels(session):
    cases = [
        ("2020", "2022", None),
        ("2020", "2022", 0.0),
        ("2019", "2022", None),
        ("2020", "2020", None),
    ]
    cases += [(None, "2022", None), ("2020", "2022", None)]
    schema = f"fiche int, annee string, annee_prediction string, {LABEL} double"
    df = session.createDataFrame(
        [(fiche, *case) for fiche, case in enumerate(cases)], schema
    )
    predictions = session.createDataFrame(
        [(fiche, 1.0) for fiche in range(5)], "fiche int, prediction double"
    )
    return impute_labels(with_observed_labels(df), predictions, ["fiche"])


def test_reading_imputed_rows_requires_no_shuffle(spark, strained, capsys):
    imputed_df = build_imputed_labels(strained)
    imputed_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert to_sorted_rows(imputed_df.filter("imputed").select("fiche", LABEL)) == [
        (0, 1.0)
    ]
    assert_same_rows(imputed_df, build_imputed_labels(spark))
