import pytest

from cohortcast.operators.encoding import apply_target_encoding, fit_target_encoding
from cohortcast.operators.lineage import materialize
from cohortcast.operators.logistic import fit_models
from cohortcast.operators.scoring import score
from cohortcast.schemas import LABEL, PROBABILITY


@pytest.fixture(scope="module")
def rows(spark):
    """Return training data where 10% of pupils fail, plus all of the 0.5% with the rare birthplace."""
    return spark.range(4000, numPartitions=2).selectExpr(
        "0 AS pool",
        "'007' AS organisme",
        "string(id) AS fiche",
        "string(id) AS unique",
        "if(id % 200 = 1, 'rare', NULL) AS place",
        f"double(id % 200 = 1 OR id % 10 = 0) AS {LABEL}",
    )


@pytest.fixture(scope="module")
def codes(rows):
    return materialize(fit_target_encoding(rows, ["pool"], ["place", "unique"]))


def test_rare_predictive_category_increases_probability(spark, rows, codes):
    encoded_df = apply_target_encoding(
        rows, codes, ["pool"], ["place"], out_of_fold=True
    )
    models = fit_models(encoded_df, ["pool"], [], ["place_code"])
    test_df = spark.createDataFrame(
        [(0, "rare"), (0, None), (0, "unseen")], "pool int, place string"
    )
    scored_df = score(
        apply_target_encoding(test_df, codes, ["pool"], ["place"]),
        models,
        ["pool"],
        ["place_code"],
    )
    risks = dict(scored_df.select("place", PROBABILITY).collect())
    assert risks["rare"] > 0.9 and risks["unseen"] == pytest.approx(
        risks[None], abs=0.05
    )


def test_out_of_fold_encoding_prevents_target_leakage(rows, codes):
    assert codes.filter("attribute = 'unique' AND code != 0").count() == 4000
    assert (
        apply_target_encoding(rows, codes, ["pool"], ["unique"], out_of_fold=True)
        .filter("unique_code != 0")
        .isEmpty()
    )
