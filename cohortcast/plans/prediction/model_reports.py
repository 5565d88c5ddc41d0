"""Reports on the weights of the current models. Features are scaled, so weight magnitudes are comparable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.plans.prediction.stored_models import read_current_models
from cohortcast.schemas import SUBJECT_COHORT_KEY


def _rank_terms(models: DataFrame) -> DataFrame:
    """Drop terms missing a feature or weight, and sort the rest by descending absolute weight, then stored order."""
    ranked_terms_sql = """sort_array(filter(
        transform(terms, (t, place) -> struct(-abs(t.weight) AS lightness, place, t.feature, t.spread, t.weight)),
        t -> t.feature IS NOT NULL AND nanvl(t.weight, NULL) IS NOT NULL
    ))"""
    return models.select(
        *SUBJECT_COHORT_KEY, "model_id", *aliased_exprs(terms=ranked_terms_sql)
    )


def feature_importance(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank the features of each cohort's model by their share of its total absolute weight.

    ``weight_per_unit`` is the change in log odds per unscaled unit, such as one mark or one day of absence.
    """
    terms = _rank_terms(read_current_models(spark, tables_dir, work_dir)).select(
        *SUBJECT_COHORT_KEY,
        "model_id",
        "terms",
        *aliased_exprs(
            total_weight="aggregate(terms, 0D, (total, t) -> total + abs(t.weight))"
        ),
    )
    return terms.select(
        "*", F.posexplode("terms").alias("position", "term")
    ).selectExpr(
        *SUBJECT_COHORT_KEY,
        "position + 1 AS importance_rank",
        "model_id",
        "term.feature",
        "term.weight",
        "try_divide(abs(term.weight), total_weight) AS importance",
        "term.weight / if(term.spread = 0, 1D, nanvl(term.spread, NULL)) AS weight_per_unit",
    )


def model_sanity_checks(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the top feature of each cohort's model, and whether higher writing marks always lower the risk."""
    writing_weights_sql = "filter(terms, t -> t.feature RLIKE 'ecrire|ecriture').weight"
    check_exprs = aliased_exprs(
        n_terms="size(terms)",
        top_feature="get(terms, 0).feature",
        top_weight="get(terms, 0).weight",
        n_writing="size(writing)",
        n_writing_not_negative="size(filter(writing, weight -> weight >= 0))",
        writing_all_negative="array_max(writing) < 0",
    )
    models = _rank_terms(read_current_models(spark, tables_dir, work_dir))
    return models.withColumn("writing", F.expr(writing_weights_sql)).select(
        *SUBJECT_COHORT_KEY, "model_id", *check_exprs
    )
