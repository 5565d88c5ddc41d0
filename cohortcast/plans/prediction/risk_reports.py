"""Aggregate reports on at-risk pupils, used for support planning."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions.metrics import is_flagged
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.grouping import get_latest_records
from cohortcast.schemas import (
    MOMENTS,
    PROBABILITY,
    PUPIL_KEY,
    SUBJECT_COHORT_KEY,
    SUBJECT_ROW_KEY,
    TARGET_SCORES,
)
from cohortcast.sources.current import read_scores


def school_risk_rollup(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the percentage of pupils flagged by their latest score, at class, school and client level."""
    scores = read_scores(spark, tables_dir, work_dir, TARGET_SCORES)
    scores = scores.select(*SUBJECT_ROW_KEY, PROBABILITY, "scored_at", "score_id")
    client_key = list(SUBJECT_COHORT_KEY)
    school_key = [*client_key, "organisme", "ecole"]
    class_key = [*school_key, "groupe_repere"]
    aggregations = {
        "n_rows": "count(*)",
        "n_at_risk": "count_if(at_risk)",
        "pct_at_risk": "count_if(at_risk) * 100 / count(*)",
        "mean_probability": f"avg({PROBABILITY})",
    }
    level_sql = """CASE
        WHEN grouping(ecole) = 1 THEN 'client' WHEN grouping(groupe_repere) = 1 THEN 'school' ELSE 'class'
    END"""
    return (
        get_latest_records(scores, SUBJECT_ROW_KEY, ["scored_at", "score_id"])
        .withColumn("at_risk", is_flagged())
        .groupingSets([client_key, school_key, class_key], *class_key)
        .agg(*aliased_exprs(level_name=level_sql, **aggregations))
        .select(
            *client_key,
            "level_name",
            "organisme",
            "ecole",
            "groupe_repere",
            *aggregations,
        )
    )


def risk_change_between_moments(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the pupils who enter, leave or stay on the at-risk list between consecutive moments of the year.

    Two moments are compared only if both have scores. Each pupil is counted once, regardless of school or class.
    """
    client_year_key = ["sujet", "id_client", "annee_prediction"]
    state_exprs = {f"state_{moment}": f"""coalesce(
            max_by(state, struct(scored_at, score_id)) FILTER (WHERE moment = '{moment}'), 'absent'
        )""" for moment in MOMENTS}
    transitions_sql = ", ".join(
        f"struct('{earlier}' AS from_moment, state_{earlier} AS from_state, state_{later} AS to_state)"
        for earlier, later in pairwise(MOMENTS)
    )
    counts = (
        read_scores(spark, tables_dir, work_dir, TARGET_SCORES)
        .withColumn("state", F.when(is_flagged(), "at_risk").otherwise("clear"))
        .groupBy(*client_year_key, *PUPIL_KEY)
        .agg(*aliased_exprs(**state_exprs))
        .selectExpr(*client_year_key, f"inline(array({transitions_sql}))")
        .filter("from_state != 'absent' OR to_state != 'absent'")
        .groupBy(*client_year_key, "from_moment", "from_state", "to_state")
        .agg(*aliased_exprs(n_pupils="count(*)"))
    )
    pair_window = Window.partitionBy(*client_year_key, "from_moment")
    has_earlier, has_later = (
        F.expr(f"bool_or({side}_state != 'absent')").over(pair_window)
        for side in ("from", "to")
    )
    return (
        counts.withColumn("has_both", has_earlier & has_later)
        .filter("has_both")
        .drop("has_both")
    )
