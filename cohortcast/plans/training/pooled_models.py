"""Pooled models trained across all clients, so that clients with no history also get predictions."""

from pyspark.sql import DataFrame, SparkSession

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.encoding import apply_target_encoding, fit_target_encoding
from cohortcast.operators.lineage import materialize_table
from cohortcast.operators.logistic import fit_models
from cohortcast.operators.scoring import score
from cohortcast.plans.training.cohort_models import read_labelled_history
from cohortcast.plans.training.selection import report_unconverged
from cohortcast.schemas import (
    GRADE_4,
    GRADE_6,
    GRADE_6_ATTRIBUTES,
    IS_TARGET,
    PROBABILITY,
    ROW_KEY,
)
from cohortcast.sources.current import read_extracts
from cohortcast.sources.workspace import Workspace

POOL_KEY = ("annee_prediction", "moment")


def predict_pooled(
    targets: DataFrame, models: DataFrame, feature_cols: list[str]
) -> DataFrame:
    """Score the targets and return distinct rows of row key, pooled model training row count and probability."""
    scored = score(targets, models, POOL_KEY, feature_cols)
    return scored.select(
        *ROW_KEY, *aliased_exprs(n_fit="n_passed + n_failed"), PROBABILITY
    ).distinct()


def fit_pooled_logistic(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and store one grade-4 model per year and moment across all clients, and score all target pupils."""
    workspace = Workspace.open(spark, work_dir)
    fitted = fit_models(
        read_labelled_history(workspace, tables_dir, GRADE_4),
        POOL_KEY,
        GRADE_4.flags,
        GRADE_4.measures,
    )
    models = report_unconverged(
        workspace,
        workspace.table(f"pooled/{GRADE_4.code}/models").append(fitted),
        GRADE_4,
    )
    targets = read_extracts(spark, tables_dir, work_dir, GRADE_4).filter(IS_TARGET)
    return predict_pooled(targets, models, GRADE_4.features)


def train_pooled_grade6_model(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit one grade-6 model per year and moment on all numeric and categorical features, and score all target pupils.

    The models and target encodings are written to storage, and scoring uses the stored copies.
    """
    workspace = Workspace.open(spark, work_dir)
    categorical_cols = GRADE_6_ATTRIBUTES
    non_key_cols = [name for name in categorical_cols if name not in ROW_KEY]
    history = read_labelled_history(workspace, tables_dir, GRADE_6, *non_key_cols)
    encodings = workspace.table(f"pooled/{GRADE_6.code}/codes").append(
        fit_target_encoding(history, POOL_KEY, categorical_cols)
    )

    cols_to_scale = [*GRADE_6.measures, *(f"{name}_code" for name in categorical_cols)]
    encoded = materialize_table(
        apply_target_encoding(
            history, encodings, POOL_KEY, categorical_cols, out_of_fold=True
        )
    )
    fitted = fit_models(encoded, POOL_KEY, GRADE_6.flags, cols_to_scale)
    models = report_unconverged(
        workspace,
        workspace.table(f"pooled/{GRADE_6.code}/models").append(fitted),
        GRADE_6,
    )

    extracts = read_extracts(spark, tables_dir, work_dir, GRADE_6)
    targets = extracts.filter(IS_TARGET).select(
        *ROW_KEY, *GRADE_6.features, *non_key_cols
    )
    return predict_pooled(
        apply_target_encoding(targets, encodings, POOL_KEY, categorical_cols),
        models,
        [*GRADE_6.flags, *cols_to_scale],
    )
