"""Streaming jobs that score incoming pupil rows and publish incoming scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.metrics import threshold_or_default, prediction
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.grouping import get_latest_records
from cohortcast.operators.joins import join_on
from cohortcast.operators.lineage import materialize
from cohortcast.plans.prediction.stored_models import read_current_models, predict
from cohortcast.schemas import (
    COHORT_KEY,
    GRADE_4,
    IS_TARGET,
    PROBABILITY,
    ROW_KEY,
    SCORE_KEY,
    Subject,
)
from cohortcast.sources.batches import IndexedTable, MergedTable
from cohortcast.sources.current import normalize_logged_scores
from cohortcast.sources.workspace import Workspace
from cohortcast.streaming.arrivals import Pace, follow, read_arrivals


def stream_score_arriving_pupils(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    subject: Subject = GRADE_4,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score each target row once, on first arrival, using its cohort's model as of job start.

    A pupil whose cohort has no model is recorded without a score. The stream is stateless: rows are deduplicated
    against the row keys in the results table, reading only the files that contain the batch's cohorts.
    """
    stream_workspace = Workspace.open(spark, work_dir).subfolder(
        f"streams/arriving_pupils/{subject.code}"
    )
    results = IndexedTable(
        stream_workspace.table("results"),
        stream_workspace.table("cohort_index"),
        COHORT_KEY,
    )
    models = materialize(read_current_models(spark, tables_dir, work_dir, subject))

    def score_new_pupils(pupils: DataFrame) -> DataFrame:
        scored = get_latest_records(
            predict(pupils, models, subject), ROW_KEY, [PROBABILITY]
        )
        existing = results.read_groups(pupils.select(*COHORT_KEY).distinct())
        return (
            scored
            if existing is None
            else join_on(scored, existing.select(*ROW_KEY), ROW_KEY, "left_anti")
        )

    def append_results(pupils: DataFrame, batch_name: str) -> None:
        results.append_once(batch_name, lambda: score_new_pupils(pupils))

    targets = read_arrivals(spark, tables_dir, subject.table, pace).filter(IS_TARGET)
    follow(
        targets.select(*ROW_KEY, *subject.features),
        append_results,
        stream_workspace,
        pace,
    )
    return results.read()


def stream_publish_scores(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Publish incoming scores to the official results, and return each pupil's current risk.

    An older score is counted but never overwrites a newer one. All state lives in tables, so the stream is stateless.
    """
    workspace = Workspace.open(spark, work_dir)
    stream_workspace = workspace.subfolder("streams/published_scores")
    counts = MergedTable(stream_workspace.table("counts"), _add_counts)

    def publish_batch(scores: DataFrame, batch_name: str) -> None:
        workspace.official.publish(batch_name, scores)
        counts.upsert(batch_name, lambda: scores.withColumn("n_scores", F.lit(1)))

    follow(
        normalize_logged_scores(read_arrivals(spark, tables_dir, "risk_scores", pace)),
        publish_batch,
        stream_workspace,
        pace,
    )
    current_scores = join_on(workspace.official.scores(), counts.read(), SCORE_KEY)
    return current_scores.select(
        *SCORE_KEY,
        "score_id",
        "scored_at",
        PROBABILITY,
        prediction(threshold_or_default()),
        "n_scores",
    )


def _add_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*SCORE_KEY).agg(*aliased_exprs(n_scores="sum(n_scores)"))
