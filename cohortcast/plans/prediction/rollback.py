"""Roll back a release of the official results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.joins import join_on
from cohortcast.schemas import OFFICIAL_SCORES, PROBABILITY, SCORE_KEY, Cohort
from cohortcast.sources.datasets import in_cohort
from cohortcast.sources.workspace import Workspace

_ROLLBACK_PREFIX = "rollback-of-"


def roll_back_release(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    release_no: int | None = None,
    cohort: Cohort | None = None,
) -> DataFrame:
    """Restore the official scores and models that a release replaced, for all cohorts or a single one.

    Defaults to the latest release that is not itself a rollback. The rollback is committed as a new release, so the
    change feed propagates it to every replica. Later changes are preserved, the operation is idempotent, and
    publishing or promoting the same scores again does not reinstate them.

    Returns every official score that the release changed, along with the current score of its pupil row.
    ``is_rolled_back`` indicates whether the current score matches the one from before the release.
    """
    official = Workspace.open(spark, work_dir).official
    if release_no is None:
        candidates = (
            release.number
            for release in official.releases.complete()
            if not release.name.startswith(_ROLLBACK_PREFIX)
        )
        release_no = next(candidates, 0)
    if not 1 <= release_no <= official.release_no:
        raise ValueError(
            f"There is no release {release_no}; the newest is {official.release_no}"
        )
    latest_no = official.roll_back(
        f"{_ROLLBACK_PREFIX}{release_no}", release_no, in_cohort(cohort)
    )

    is_in_scope = in_cohort(cohort) & F.col("type_dataset").isin(*OFFICIAL_SCORES)
    release_changes = official.changes(release_no - 1, release_no).filter(is_in_scope)
    later_changes = official.changes(release_no, latest_no, net=True).select(
        *SCORE_KEY, *aliased_exprs(later="new", has_changed="true")
    )
    output_exprs = aliased_exprs(
        released_score_id="new.score_id",
        score_id="held.score_id",
        **{PROBABILITY: f"held.{PROBABILITY}"},
        is_rolled_back="held <=> old",
    )
    joined = join_on(
        release_changes, later_changes.filter(is_in_scope), SCORE_KEY, "left"
    )
    return joined.select(
        "*", *aliased_exprs(held="if(has_changed, later, new)")
    ).select(*SCORE_KEY, "change_kind", *output_exprs)
