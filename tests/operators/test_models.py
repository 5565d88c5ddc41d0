import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from cohortcast.operators.encoding import apply_target_encoding, fit_target_encoding
from cohortcast.operators.evaluation import sweep_thresholds
from cohortcast.operators.lineage import materialize
from cohortcast.operators.logistic import Trial, fit_models
from cohortcast.operators.scoring import (
    score,
    score_with_python_model,
    score_with_spark_model,
)
from cohortcast.schemas import LABEL, PROBABILITY
from tests.support import by_hand

FLAGS = ["flag"]
MEASURES = ["mark", "absences", "empty"]


@pytest.fixture(scope="module")
def pupils() -> pd.DataFrame:
    """Generate four groups: large (45 blocks under tiny limits), small, separable by mark, and single-class."""
    rng = np.random.default_rng(5)
    group = np.repeat(["large", "small", "separable", "one class"], [9000, 60, 10, 10])
    mark = rng.integers(30, 100, len(group)).astype(float)
    failed = mark < np.select(
        [group == "separable", group == "one class"],
        [60, 0],
        rng.normal(50, 12, len(group)),
    )
    return pd.DataFrame(
        {
            "id": range(len(group)),
            "group": group,
            "flag": rng.integers(0, 2, len(group)),
            "mark": mark,
            "absences": np.where(
                rng.random(len(group)) < 0.3, np.nan, rng.poisson(4, len(group))
            ),
            "empty": np.nan,
            LABEL: failed.astype(float),
        }
    )


@pytest.mark.parametrize(
    "session", ["spark", "strained"], ids=["in one block", "across blocks"]
)
def test_fit_converges_to_optimum_for_each_group_and_trial(request, session, pupils):
    df = request.getfixturevalue(session).createDataFrame(pa.table(pupils))
    trials = [Trial(), Trial(c=10, beta=0.5)]
    models = materialize(fit_models(df, ["group"], FLAGS, MEASURES, trials))
    scored = score(df, models, ["group"], FLAGS + MEASURES).toArrow().to_pandas()

    assert scored.converged.all()
    assert set(scored.group) == {"large", "small", "separable"}
    for (_, trial_no), trial_pdf in scored.groupby(["group", "trial_no"]):
        (c, beta), labels = trials[trial_no], trial_pdf[LABEL].to_numpy()
        weights = (
            np.where(labels, beta * (1 / labels.mean() - 1), 1)
            if beta
            else by_hand.balanced_weights(labels)
        )
        inputs = by_hand.build_design_matrix(trial_pdf, trial_pdf, FLAGS, MEASURES)
        expected = by_hand.probabilities(
            inputs, by_hand.fit_logistic_regression(inputs, labels, weights, c)
        )
        np.testing.assert_allclose(trial_pdf[PROBABILITY], expected, atol=1e-9)


def test_fit_reports_non_convergence_at_max_steps(spark, pupils):
    models = fit_models(
        spark.createDataFrame(pa.table(pupils)), [], FLAGS, MEASURES, max_steps=2
    )
    assert [model.converged for model in models.collect()] == [False]


def test_threshold_sweep_supports_spark_ml_model(spark, pupils):
    df = spark.createDataFrame(pa.table(pupils))
    stages = [
        VectorAssembler(inputCols=["mark"], outputCol="features"),
        LogisticRegression(labelCol=LABEL, maxIter=5),
    ]
    scored = score_with_spark_model(df, Pipeline(stages=stages).fit(df))
    scored_pdf = scored.toArrow().to_pandas()
    sweep = sorted(sweep_thresholds(scored, []).collect())
    assert [row.threshold for row in sweep] == list(np.arange(51) * 0.02)
    for row in sweep:
        confusion_cells = 2 * scored_pdf[LABEL].astype(int) + (
            scored_pdf[PROBABILITY] > row.threshold
        )
        assert [row.tn, row.fp, row.fn, row.tp] == list(
            np.bincount(confusion_cells, minlength=4)
        )


def test_python_model_receives_named_features(spark):
    class StubModel:
        def predict_proba(self, features):
            return np.column_stack([features.mark / 100, 1 - features.mark / 100])

    df = spark.createDataFrame([("a", 75.0), ("b", None)], "fiche string, mark double")
    assert sorted(score_with_python_model(df, StubModel(), ["mark"]).collect()) == [
        ("a", 75, 0.25),
        ("b", None, None),
    ]


def test_target_encoding_assigns_smoothed_value_to_each_category(spark):
    history = [("often fails", 1.0)] * 50 + [(None, 0.0)] * 49 + [("rare", 0.0)]
    train_df = spark.createDataFrame(history, f"place string, {LABEL} double")
    encodings = fit_target_encoding(
        train_df.selectExpr("*", "'007' AS organisme", "place AS fiche"), [], ["place"]
    )
    test_df = spark.createDataFrame(
        zip(["often fails", None, "rare", "unseen", ""]), "place string"
    )
    encoded = dict(apply_target_encoding(test_df, encodings, [], ["place"]).collect())
    assert encoded == pytest.approx(
        {
            "often fails": 0.25,
            None: -0.5 * 49 / 99,
            "rare": -0.5 / 51,
            "unseen": 0,
            "": 0,
        }
    )
