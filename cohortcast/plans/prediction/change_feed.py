"""Per-release change feed of the official results, for downstream consumers that maintain a replica."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.metrics import DEFAULT_THRESHOLD, is_flagged
from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.joins import join_on
from cohortcast.plans.preparation.cleaning import REPEATS_THIS_YEAR, remove_repeaters
from cohortcast.schemas import (
    OFFICIAL_SCORES,
    PROBABILITY,
    PROMOTIONS,
    ROW_KEY,
    SCORE_KEY,
    SUBJECT_COHORT_KEY,
    SUBJECT_ROW_KEY,
    SUBJECTS,
    TARGET_SCORES,
)
from cohortcast.sources.current import read_extracts, read_scores
from cohortcast.sources.workspace import Workspace

_SCHOOL_KEY = (*SUBJECT_COHORT_KEY, "ecole")
_AS_OF_PREFIX = "as-of-release-"


def official_results_change_feed(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the official results and return the inserts, updates and deletes of every release to date.

    Creates three releases: one publishes the logged scores, one promotes the logged trial scores, and one withdraws
    the scores of repeaters and of pupils missing from the extracts. Replaying the changes up to a release reconstructs
    the results as of that release. Idempotent: rerunning on the same input adds no changes.
    """
    workspace = Workspace.open(spark, work_dir)
    official = workspace.official
    non_repeater_keys = _read_non_repeater_keys(workspace, tables_dir)
    official.publish(
        "published", read_scores(spark, tables_dir, None, *OFFICIAL_SCORES)
    )
    official.promote("promoted", read_scores(spark, tables_dir, None, *PROMOTIONS))
    official.withdraw(
        "withdrawn",
        lambda scores: join_on(scores, non_repeater_keys, SUBJECT_ROW_KEY, "left_anti"),
    )
    return _to_change_feed(official.changes())


def net_result_changes(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    after: int = 0,
    up_to: int | None = None,
) -> DataFrame:
    """Return the official scores that differ between two releases, each with the last release that changed it.

    Applying these rows to a snapshot as of release ``after`` yields the snapshot as of ``up_to``, which defaults to
    the latest release. Reads only the releases in that range and writes nothing.
    """
    official = Workspace.open(spark, work_dir).official
    latest_release_no = official.release_no
    up_to = latest_release_no if up_to is None else up_to
    if not 0 <= after <= up_to <= latest_release_no:
        raise ValueError(
            f"There are no releases from {after} to {up_to}; the newest is {latest_release_no}"
        )
    return _to_change_feed(official.changes(after, up_to, net=True))


def refresh_school_risk_counts(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update each school's counts of scored and at-risk pupils to the latest release.

    Reads only the stored counts and subsequent changes: each change subtracts its old score from the counts and adds
    its new one. Schools without predictions are omitted. Each snapshot of ``school_risk_counts`` is named after its
    release, so an interrupted or repeated run never double-counts a change.
    """
    workspace = Workspace.open(spark, work_dir)
    official = workspace.official
    counts_table = workspace.table("school_risk_counts")
    last_batch = counts_table.batches.newest()
    latest_release_no = official.release_no

    def compute_updated_counts() -> DataFrame:
        changes = official.changes(
            int(last_batch.name.removeprefix(_AS_OF_PREFIX)) if last_batch else 0,
            latest_release_no,
        )
        deltas = changes.filter(F.col("type_dataset") == TARGET_SCORES).select(
            *_SCHOOL_KEY,
            *aliased_exprs(
                n_predicted="bigint(new IS NOT NULL) - bigint(old IS NOT NULL)"
            ),
            (_at_risk_indicator("new") - _at_risk_indicator("old")).alias("n_at_risk"),
        )
        partial_counts = (
            deltas.unionByName(counts_table.read_batches([last_batch]))
            if last_batch
            else deltas
        )
        sum_exprs = aliased_exprs(
            n_predicted="sum(n_predicted)", n_at_risk="sum(n_at_risk)"
        )
        return (
            partial_counts.groupBy(*_SCHOOL_KEY)
            .agg(*sum_exprs)
            .filter("n_predicted > 0")
        )

    return counts_table.append_once(
        f"{_AS_OF_PREFIX}{latest_release_no}", compute_updated_counts
    )


def _at_risk_indicator(score_col: str) -> Column:
    threshold = F.coalesce(f"{score_col}.threshold", F.lit(DEFAULT_THRESHOLD))
    return is_flagged(f"{score_col}.{PROBABILITY}", threshold).cast("bigint")


def _read_non_repeater_keys(workspace: Workspace, tables_dir: str) -> DataFrame:
    key_dfs = []
    for subject in SUBJECTS:
        df = read_extracts(workspace.spark, tables_dir, workspace.root, subject)
        non_repeaters = remove_repeaters(
            df.select(
                *(name for name in (*ROW_KEY, REPEATS_THIS_YEAR) if name in df.columns)
            )
        )
        key_dfs.append(
            non_repeaters.select(F.lit(subject.code).alias("sujet"), *ROW_KEY)
        )
    return reduce(DataFrame.union, key_dfs)


def _to_change_feed(changes: DataFrame) -> DataFrame:
    value_exprs = aliased_exprs(
        old_score_id="old.score_id",
        new_score_id="new.score_id",
        old_probability=f"old.{PROBABILITY}",
        new_probability=f"new.{PROBABILITY}",
    )
    official_changes = changes.filter(F.col("type_dataset").isin(*OFFICIAL_SCORES))
    return official_changes.select(
        "release_no", *SCORE_KEY, "change_kind", *value_exprs
    )
