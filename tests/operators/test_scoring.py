import math

import pytest

from cohortcast.operators.scoring import score
from cohortcast.schemas import PROBABILITY
from cohortcast.settings import BROADCAST_BYTES

TERMS_TYPE = (
    "array<struct<feature: string, centre: double, spread: double, weight: double>>"
)
MODELS_SCHEMA = f"name string, intercept double, terms {TERMS_TYPE}"


def approx_probability(log_odds):
    return pytest.approx(1 / (1 + math.exp(-log_odds)), rel=1e-12)


def test_wide_model_is_compact_enough_to_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, 5000)
    features = [f"mark_{i}" for i in range(150)]
    df = session.range(1).selectExpr(
        *(f"id + {i}D AS {name}" for i, name in enumerate(features))
    )
    models = session.createDataFrame(
        [("wide", -1.0, [(name, 1 / 3, 1e4 / 7, 1 / 9) for name in features])],
        MODELS_SCHEMA,
    )
    scored = score(df, models, [], features)
    scored.explain()
    assert "_salt" not in capsys.readouterr().out
    assert scored.first()[PROBABILITY] == approx_probability(
        -1 + sum((i - 1 / 3) / (1e4 / 7) / 9 for i in range(150))
    )


def test_score_handles_repeated_unordered_incomplete_and_missing_terms(spark):
    df = spark.createDataFrame(
        [(3.0, 5.0, float("nan"))], "a double, b double, c double"
    )
    models = [
        ("repeated", 0.5, [("b", 1.0, 8.0, 1.0), *[("a", 1.0, 0.0, -0.25)] * 5]),
        (
            "incomplete",
            0.5,
            [
                ("gone", 0.0, 1.0, 1.0),
                ("c", 0.0, 1.0, 1.0),
                ("a", None, 1.0, 1.0),
                None,
            ],
        ),
        ("empty", 0.5, []),
        ("absent", 0.5, None),
    ]
    scored = score(
        df, spark.createDataFrame(models, MODELS_SCHEMA), [], ["a", "b", "c"]
    )
    assert scored.columns == ["a", "b", "c", "name", PROBABILITY]
    expected = {
        "repeated": approx_probability(-1.5),
        "incomplete": approx_probability(0.5),
        "empty": approx_probability(0.5),
        "absent": None,
    }
    assert dict(scored.select("name", PROBABILITY).collect()) == expected
