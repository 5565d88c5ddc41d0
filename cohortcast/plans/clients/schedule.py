"""Track predictions against their scheduled dates."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.dates import minute_text, school_year, utc_date
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.joins import join_on
from cohortcast.plans.clients.configuration import read_config, with_settings
from cohortcast.plans.ledger.planning import get_configured_cohorts
from cohortcast.plans.ledger.stages import (
    TRAINING,
    read_current_ledger,
    get_planned_cohorts,
)
from cohortcast.schemas import PLANNED_DATES, SUBJECT_COHORT_KEY, TARGET_SCORES
from cohortcast.sources.current import read_scores
from cohortcast.sources.database import DatabaseTable


def _planned_at() -> Column:
    return F.expr(f"array({', '.join(PLANNED_DATES)})[int(moment)]")


def predictions_due(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    as_of: str | None = None,
    store: DatabaseTable | None = None,
) -> DataFrame:
    """Classify each configured client's predictions for the school year at ``as_of`` as done, due or upcoming.

    ``as_of`` is an ISO date or timestamp, in UTC unless it specifies a time zone, and defaults to now. The job fails
    if the configuration is missing, since an empty result would suggest that nothing is due.
    """
    as_of_time = datetime.fromisoformat(as_of) if as_of else datetime.now(UTC)
    as_of_col = F.lit(as_of_time.replace(tzinfo=as_of_time.tzinfo or UTC))
    config = read_config(spark, tables_dir, store, required=True)
    config = config.filter(F.col("annee") == school_year(as_of_col).cast("string"))
    planned = with_settings(get_configured_cohorts(config), config, PLANNED_DATES)

    trained = read_current_ledger(spark, tables_dir, work_dir).filter(
        TRAINING.is_complete
    )
    completed = get_planned_cohorts(trained).withColumn("is_done", F.lit(True))
    due_state = (
        F.when(F.col("is_done"), "done")
        .when(_planned_at() <= as_of_col, "due")
        .otherwise("upcoming")
    )
    return join_on(planned, completed, SUBJECT_COHORT_KEY, "left").select(
        *SUBJECT_COHORT_KEY,
        _planned_at().alias("planned_at"),
        due_state.alias("due_state"),
    )


def prediction_punctuality(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Classify predictions as live (scored in their target year) or backtests, and report days late for live ones."""
    scores = read_scores(spark, tables_dir, work_dir, TARGET_SCORES)
    first_scored = scores.groupBy(*SUBJECT_COHORT_KEY).agg(
        *aliased_exprs(first_at="min(scored_at)")
    )
    with_dates = with_settings(
        first_scored, read_config(spark, tables_dir), PLANNED_DATES
    ).withColumns(
        {
            "first_scored": minute_text("first_at"),
            "school_year": school_year("first_at"),
            "planned_on": utc_date(_planned_at()),
        }
    )
    is_live = F.expr("school_year = int(annee_prediction)")
    days_late = F.when(is_live, F.datediff(utc_date("first_at"), "planned_on"))
    return with_dates.select(
        *SUBJECT_COHORT_KEY,
        "first_scored",
        "school_year",
        is_live.alias("is_live"),
        "planned_on",
        days_late.alias("days_late"),
    )
