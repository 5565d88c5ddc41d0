"""Predict failure probabilities from a table of models or a single externally fitted model."""

from collections.abc import Sequence
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.missing import nan_to_null_array
from cohortcast.functions.sql import aliased_exprs, string_array_literal
from cohortcast.operators.joins import LookupTable
from cohortcast.schemas import PROBABILITY

# Maximum number of model terms to inline. Spark generates code for an inlined sum but interprets aggregate().
_MAX_INLINE_TERMS = 200


class Classifier(Protocol):
    def predict_proba(self, features: pd.DataFrame) -> np.ndarray: ...


def score(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Score each row with every model matching its ``keys``, adding the probability and the model's other columns.

    A model has an ``intercept`` and ``terms``. Each term adds ``weight * (value - centre) / spread`` to the log
    odds, with a spread of 0 treated as 1. Terms with a missing value or a feature not in ``features`` are ignored.
    With ``how="left"``, rows without a matching model are kept with a null probability.
    """
    # Resolve feature names to indices once per model rather than once per row.
    resolved_terms = f"""filter(
        transform(terms, t -> named_struct(
            'at', int(array_position({string_array_literal(features)}, t.feature)) - 1,
            'centre', nanvl(t.centre, NULL),
            'spread', if(t.spread = 0, 1D, nanvl(t.spread, NULL)),
            'weight', nanvl(t.weight, NULL)
        )),
        t -> t.at >= 0
    )"""
    n_inline = min(len(features), _MAX_INLINE_TERMS)
    term_arrays = {
        f"_{field}": f"slice(terms.{field}, 1, {n_inline})"
        for field in ("at", "centre", "spread", "weight")
    }
    term_arrays["_other_terms"] = f"filter(terms, (t, place) -> place >= {n_inline})"
    lookup = LookupTable(
        models.withColumn("terms", F.expr(resolved_terms))
        .select("*", *aliased_exprs(**term_arrays))
        .drop("terms"),
        keys,
    )

    inline_terms = (
        f"coalesce(get(_weight, {i}) * (get(_values, get(_at, {i})) - get(_centre, {i})) / get(_spread, {i}), 0D)"
        for i in range(n_inline)
    )
    # aggregate() also stops codegen from fusing the whole sum into one method, which would be too large for the JVM.
    remaining_sum = """aggregate(
        _other_terms, 0D, (z, t) -> z + coalesce(t.weight * (_values[t.at] - t.centre) / t.spread, 0D)
    )"""
    log_odds = " + ".join(["intercept", *inline_terms, remaining_sum])
    joined = lookup.attach(df.withColumn("_values", nan_to_null_array(features)), how)
    scored = joined.withColumn(PROBABILITY, F.expr(f"1 / (1 + exp(-({log_odds})))"))
    return scored.drop("_values", "intercept", *term_arrays)


def score_with_spark_model(
    df: DataFrame, model: Transformer, probability_col: str = "probability"
) -> DataFrame:
    """Add the class 1 probability from a fitted Spark ML classifier, for use in evaluation."""
    scored = _strip_training_summaries(model.copy(), df.sparkSession).transform(df)
    return scored.select(
        *df.columns, vector_to_array(F.col(probability_col))[1].alias(PROBABILITY)
    )


def score_with_python_model(
    df: DataFrame, model: Classifier, features: Sequence[str]
) -> DataFrame:
    """Add the class 1 probability from a scikit-learn-style classifier, applied in batches by a pandas UDF."""

    @F.pandas_udf("double")
    def predict_probability(batch: pd.DataFrame) -> pd.Series:
        return pd.Series(model.predict_proba(batch)[:, 1])

    return df.withColumn(PROBABILITY, predict_probability(F.struct(*features)))


def _strip_training_summaries(model: Transformer, spark: SparkSession) -> Transformer:
    """Remove training summaries: they reference the session, which is not serializable once it has observations."""
    if isinstance(model, PipelineModel):
        return PipelineModel(
            [_strip_training_summaries(stage, spark) for stage in model.stages]
        )
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(getattr(spark._jvm, "scala.Option").empty())
    return model
