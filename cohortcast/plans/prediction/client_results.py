"""Current-state client result tables, which exclude withdrawn predictions.

The ``results/`` table keeps the full publication history. These tables have the same columns but hold only official
results. They are refreshed incrementally from the change feed: a cohort is rewritten only when its scores change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.concurrency import for_each_subject
from cohortcast.operators.joins import join_on, filter_to_groups
from cohortcast.operators.lineage import materialize_measuring, materialize_table
from cohortcast.plans.prediction.publishing import OLD_GRADE_4_NAMES, scores_as_results
from cohortcast.schemas import (
    COHORT_KEY,
    OFFICIAL_SCORES,
    PROBABILITY,
    ROW_KEY,
    Subject,
)
from cohortcast.sources.batches import GroupedTable
from cohortcast.sources.current import extracts_fingerprint
from cohortcast.sources.workspace import Workspace


def refresh_client_results(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refresh the client result tables to the latest release and return their predictions.

    Each cohort whose official scores were added, replaced, withdrawn or rolled back is fully overwritten, or emptied
    if no scores remain. Pupil columns come from the extracts at write time. A score with no matching pupil row is
    counted in its cohort's ``n_unmatched`` and retried once the extracts change. All cohorts of a subject are
    committed atomically, and nothing is written if there are no changes.
    """
    workspace = Workspace.open(spark, work_dir)
    release_no = workspace.official.release_no
    fingerprint = extracts_fingerprint(workspace, tables_dir)
    canonical_names = {
        legacy_name: name for name, legacy_name in OLD_GRADE_4_NAMES.items()
    }

    def refresh_subject(subject: Subject) -> DataFrame:
        _refresh(workspace, tables_dir, subject, release_no, fingerprint)
        results = (
            client_results_table(workspace, subject)
            .read()
            .withColumnsRenamed(canonical_names)
        )
        return results.select(*ROW_KEY, "type_dataset", "prediction", PROBABILITY)

    return for_each_subject(spark, refresh_subject)


def client_results_table(workspace: Workspace, subject: Subject) -> GroupedTable:
    """Return the subject's table. Per-cohort metadata: ``n_rows``, ``n_unmatched``, source ``release_no`` and ``extracts``."""
    return workspace.grouped_table(f"client_results/{subject.code}", COHORT_KEY)


def _refresh(
    workspace: Workspace,
    tables_dir: str,
    subject: Subject,
    release_no: int,
    fingerprint: str,
) -> None:
    """Rewrite stale cohorts. The high-water mark is committed with the rows, so an interrupted run skips no changes."""
    official = workspace.official
    table = client_results_table(workspace, subject)
    is_in_scope = (F.col("sujet") == subject.code) & F.col("type_dataset").isin(
        *OFFICIAL_SCORES
    )
    scores = official.scores(release_no).filter(is_in_scope)
    stale_keys = scores.select(*COHORT_KEY)
    if table.exists():
        metadata, high_water_mark = materialize_measuring(
            table.groups(), release_no="coalesce(max(release_no), 0)"
        )
        changes = official.changes(
            high_water_mark["release_no"], release_no, net=True
        ).filter(is_in_scope)
        retry_cohorts = metadata.filter(
            (F.col("n_unmatched") > 0) & (F.col("extracts") != fingerprint)
        )
        stale_keys = changes.select(*COHORT_KEY).union(
            retry_cohorts.select(*COHORT_KEY)
        )
    stale_cohorts, stats = materialize_measuring(
        stale_keys.distinct(), n_cohorts="count(*)"
    )
    if table.exists() and not stats["n_cohorts"]:
        return
    scores_to_write = materialize_table(filter_to_groups(scores, stale_cohorts))

    def build_metadata(written_rows: DataFrame) -> DataFrame:
        counts = stale_cohorts
        for name, df in {"n_scores": scores_to_write, "n_rows": written_rows}.items():
            counts = join_on(
                counts,
                df.groupBy(*COHORT_KEY).agg(F.count("*").alias(name)),
                COHORT_KEY,
                "left",
            )
        metadata_exprs = aliased_exprs(
            n_unmatched="n_scores - n_rows",
            release_no=str(release_no),
            extracts=f"'{fingerprint}'",
        )
        return counts.fillna(0).select(*COHORT_KEY, "n_rows", *metadata_exprs)

    table.replace(
        scores_as_results(scores_to_write, workspace, tables_dir, subject),
        build_metadata,
    )
