"""Model selection between logistic regression and random forest per subject and moment, pooled across clients.

Each model is a Spark ML pipeline that includes its own preprocessing, so a saved model can score raw extracts.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions.metrics import metrics, prediction
from cohortcast.functions.missing import nan_to_null
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.concurrency import for_each_subject, run_concurrently
from cohortcast.operators.evaluation import select_best_threshold, sweep_thresholds
from cohortcast.operators.joins import join_on, lookup_join, filter_to_groups
from cohortcast.operators.lineage import materialize, materialize_table
from cohortcast.operators.scoring import score_with_spark_model
from cohortcast.schemas import (
    IS_HISTORY,
    IS_LABELLED,
    IS_TARGET,
    LABEL,
    PROBABILITY,
    PROMOTIONS,
    ROW_KEY,
    SCORE_KEY,
    STAGED_TARGET_SCORES,
    STAGED_VALIDATION_SCORES,
    SUBJECT_COHORT_KEY,
    SUBJECT_ROW_KEY,
    YEAR_WITHOUT_EXAM,
    Subject,
)
from cohortcast.settings import SHUFFLE_PARTITIONS
from cohortcast.sources.batches import BatchTable, unique_name
from cohortcast.sources.current import read_extracts
from cohortcast.sources.workspace import Workspace

# The simpler method is listed first and is preferred in a tie.
METHODS = ("logit", "trees")

_MODEL_KEY = ("moment", "method")


def compare_model_methods(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit, save and reload both model types per subject and moment, then sweep thresholds on the latest year.

    Models are trained on the preceding years with balanced class weights. ``is_chosen`` marks the method and threshold
    with the lowest ``score_pondere``. ``model_methods/<subject>/choices`` records every saved model with its best
    threshold. A group is skipped if its training or validation set is missing a class.
    """
    workspace = Workspace.open(spark, work_dir)
    return for_each_subject(spark, partial(_run_comparison, workspace, tables_dir))


def predict_with_chosen_method(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    method: str | None = None,
) -> DataFrame:
    """Score each target pupil with the saved model selected for its moment, or with the model for ``method``.

    Training runs only if the workspace has no model comparison for the subject yet.
    """
    scored_df = _score_with_selected_models(
        Workspace.open(spark, work_dir), tables_dir, method, lambda _: F.expr(IS_TARGET)
    )
    return scored_df.drop(LABEL).distinct().select("*", prediction(F.col("threshold")))


def stage_chosen_method(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    method: str | None = None,
) -> DataFrame:
    """Stage scores from the selected saved models, or from the models for ``method``, alongside the official scores.

    To avoid data leakage, only cohorts whose target year is after the model's validation year are included: the other
    cohorts' target pupils were used to train or select the model. Previously staged scores of the included cohorts
    are replaced with the validation and target year scores, which are returned. Use ``staging_regression_check`` to
    preview the changes and ``promote_staging_scores`` to make them official. Staging the same scores again is a no-op.
    """

    def is_held_out(validation_year: str) -> Column:
        is_validation = (F.col("annee") == validation_year) & F.expr(IS_LABELLED)
        return (F.col("annee_prediction") > validation_year) & (
            F.expr(IS_TARGET) | is_validation
        )

    workspace = Workspace.open(spark, work_dir)
    metadata_exprs = aliased_exprs(
        type_dataset=f"if({IS_TARGET}, '{STAGED_TARGET_SCORES}', '{STAGED_VALIDATION_SCORES}')",
        scored_at="now()",
        score_id=f"shiftrightunsigned(xxhash64({', '.join(SUBJECT_ROW_KEY)}, now()), 1)",
    )
    scores = materialize_table(
        _score_with_selected_models(workspace, tables_dir, method, is_held_out).select(
            "*", *metadata_exprs
        )
    )
    official = workspace.official
    cohorts = materialize(scores.select(*SUBJECT_COHORT_KEY).distinct())
    stored_scores = official.scores(
        official.stage("chosen-method-staged", cohorts, scores)
    )
    staged_scores = filter_to_groups(
        stored_scores.filter(F.col("type_dataset").isin(*PROMOTIONS)), cohorts
    )
    return staged_scores.select(
        *SCORE_KEY, LABEL, PROBABILITY, "threshold", prediction(F.col("threshold"))
    )


def _score_with_selected_models(
    workspace: Workspace,
    tables_dir: str,
    method: str | None,
    build_filter: Callable[[str], Column],
) -> DataFrame:
    """Score the rows matching ``build_filter(validation_year)`` for each model, without deduplicating them."""
    if method not in (None, *METHODS):
        raise ValueError(f"The method must be one of {METHODS}, not {method}")

    def predict(subject: Subject) -> DataFrame:
        if not choices_table(workspace, subject).exists():
            _run_comparison(workspace, tables_dir, subject)
        choices = choices_table(workspace, subject).read_newest()
        extracts = read_extracts(
            workspace.spark, tables_dir, workspace.root, subject
        ).withColumn(LABEL, nan_to_null(LABEL))
        scored_dfs = [
            extracts.limit(0).select(
                *ROW_KEY,
                LABEL,
                *aliased_exprs(method="''", **{PROBABILITY: "0D"}, threshold="0D"),
            )
        ]
        for choice in choices.filter(
            F.col("method") == method if method else "is_chosen"
        ).collect():
            input_df = extracts.filter(
                (F.col("moment") == choice.moment)
                & build_filter(choice.validation_year)
            )
            scored_df = score_with_spark_model(
                input_df, load_model(workspace, choice.stored_at)
            )
            with_metadata = scored_df.withColumns(
                {"method": F.lit(choice.method), "threshold": F.lit(choice.threshold)}
            )
            scored_dfs.append(with_metadata.select(*scored_dfs[0].columns))
        return reduce(DataFrame.union, scored_dfs)

    return for_each_subject(workspace.spark, predict)


def choices_table(workspace: Workspace, subject: Subject) -> BatchTable:
    """Return the model selection table, which holds one snapshot per comparison.

    Each snapshot is written after its models, so it never references a partially saved model.
    """
    return workspace.table(f"model_methods/{subject.code}/choices")


def load_model(workspace: Workspace, model_path: str) -> PipelineModel:
    return (
        PipelineModel.read()
        .session(workspace.spark)
        .load(f"{workspace.root}/{model_path}")
    )


def fit_method(train_df: DataFrame, features: list[str], method: str) -> PipelineModel:
    """Fit a pipeline with mean imputation on labelled rows. Features with only missing values are excluded."""
    count_exprs = aliased_exprs(
        **{name: f"count(nanvl(double({name}), NULL))" for name in features}
    )
    stats = train_df.agg(F.avg(LABEL).alias("failure_rate"), *count_exprs).first()
    input_cols = [name for name in features if stats[name]]
    imputed_cols = [f"{name}_filled" for name in input_cols]
    stages = [
        Imputer(inputCols=input_cols, outputCols=imputed_cols),
        VectorAssembler(inputCols=imputed_cols, outputCol="features"),
    ]
    class_weight = F.when(F.col(LABEL) == 1, 0.5 / stats.failure_rate).otherwise(
        0.5 / (1 - stats.failure_rate)
    )
    return Pipeline(stages=[*stages, _build_classifier(method)]).fit(
        train_df.withColumn("weight", class_weight)
    )


def _build_classifier(method: str) -> Estimator:
    column_params = {"labelCol": LABEL, "weightCol": "weight"}
    if method == "logit":
        return LogisticRegression(regParam=0.05, tol=1e-4, **column_params)
    return RandomForestClassifier(
        numTrees=40, maxDepth=6, minInstancesPerNode=5, seed=0, **column_params
    )


def _run_comparison(
    workspace: Workspace, tables_dir: str, subject: Subject
) -> DataFrame:
    spark = workspace.spark
    models_dir = f"model_methods/{subject.code}/{unique_name('models')}"
    extracts = read_extracts(spark, tables_dir, workspace.root, subject).filter(
        f"{IS_HISTORY} AND {IS_LABELLED}"
    )
    partitioned_df = extracts.select(*ROW_KEY, *subject.features, LABEL).repartition(
        SHUFFLE_PARTITIONS.of(spark), *ROW_KEY
    )
    # Sort because random forest sampling depends on row order. This also lets scans skip other moments and years.
    history = materialize_table(
        partitioned_df.dropDuplicates(list(ROW_KEY)).sortWithinPartitions(
            "moment", "annee", *ROW_KEY
        )
    )
    groups = materialize(_get_trainable_groups(history))

    def fit_and_validate(group: Row, method: str) -> DataFrame:
        group_df = history.filter(F.col("moment") == group.moment)
        year = F.col("annee")
        model_path = f"{models_dir}/{subject.code}_{method}_{group.moment}"
        model = fit_method(
            group_df.filter(year < group.validation_year), subject.features, method
        )
        model.write().session(spark).save(f"{workspace.root}/{model_path}")
        scored_df = score_with_spark_model(
            group_df.filter(year == group.validation_year),
            load_model(workspace, model_path),
        )
        return materialize(
            scored_df.select(
                "moment", F.lit(method), F.lit(model_path), LABEL, PROBABILITY
            )
        )

    # Safe to collect: there is at most one group per moment.
    fit_tasks = [
        partial(fit_and_validate, group, method)
        for group in groups.collect()
        for method in METHODS
    ]
    empty_df = history.limit(0).select(
        "moment",
        *aliased_exprs(method="''", stored_at="''"),
        LABEL,
        *aliased_exprs(**{PROBABILITY: "0D"}),
    )
    scores = reduce(DataFrame.union, run_concurrently(spark, *fit_tasks), empty_df)
    counts = sweep_thresholds(scores, [*_MODEL_KEY, "stored_at"])
    sweep_df = materialize(
        lookup_join(counts, groups, ["moment"]).select(
            "*", *metrics("score_pondere", "mcc")
        )
    )

    selected_df = select_best_threshold(
        sweep_df, ["moment"], [f"int(method != '{METHODS[0]}')", "step_no"]
    )
    unselected_df = join_on(
        select_best_threshold(sweep_df, _MODEL_KEY),
        selected_df.select(*_MODEL_KEY),
        _MODEL_KEY,
        "left_anti",
    )
    best_thresholds = selected_df.withColumn("is_chosen", F.lit(True)).unionByName(
        unselected_df.withColumn("is_chosen", F.lit(False))
    )
    step_key = [*_MODEL_KEY, "step_no"]
    flagged_df = join_on(
        sweep_df,
        choices_table(workspace, subject)
        .append(best_thresholds)
        .select(*step_key, "is_chosen"),
        step_key,
        "left",
    )
    result_cols = ("threshold", "tp", "fp", "score_pondere", "mcc", "is_chosen")
    return flagged_df.fillna({"is_chosen": False}).select(
        *step_key, *groups.columns[1:], *result_cols
    )


def _get_trainable_groups(history: DataFrame) -> DataFrame:
    """Return the moments whose training and validation sets each contain both classes, with their row counts."""
    yearly_counts = history.groupBy("moment", "annee").agg(
        *aliased_exprs(n="count(*)", failed=f"count_if({LABEL} = 1)")
    )
    latest_exam_year = F.expr(f"max(nullif(annee, '{YEAR_WITHOUT_EXAM}'))").over(
        Window.partitionBy("moment")
    )
    count_exprs = aliased_exprs(
        n_fit="sum(if(annee < validation_year, n, 0))",
        n_validation="sum(if(annee = validation_year, n, 0))",
        n_failed="sum(if(annee = validation_year, failed, 0))",
        n_fit_failed="sum(if(annee < validation_year, failed, 0))",
    )
    groups = (
        yearly_counts.withColumn("validation_year", latest_exam_year)
        .groupBy("moment", "validation_year")
        .agg(*count_exprs)
    )
    has_both_classes = "n_fit_failed BETWEEN 1 AND n_fit - 1 AND n_failed BETWEEN 1 AND n_validation - 1"
    return groups.filter(has_both_classes).drop("n_fit_failed")
