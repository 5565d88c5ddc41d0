"""Merge manual edits to a copy of the ledger with concurrent updates from jobs."""

from pyspark.sql import DataFrame, SparkSession

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.lineage import materialize
from cohortcast.operators.merging import merge_edits
from cohortcast.plans.ledger.stages import STAGES, open_ledger
from cohortcast.sources.ledger_file import LEDGER_COLUMNS, read_edited_ledger
from cohortcast.sources.workspace import Workspace

# A stage's columns describe a single run, so they are merged as a unit and always come from one writer.
STAGE_COLUMNS = {
    stage.code: [name for name in LEDGER_COLUMNS if name.startswith(stage.column(""))]
    for stage in STAGES
}


def merge_edited_ledger(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    ledger_csv: str | None = None,
    based_on: int = 1,
) -> DataFrame:
    """Three-way merge a manually edited CSV copy into the ledger, preserving concurrent updates from jobs.

    ``based_on`` is the number of the snapshot that ``ledger_csv`` was copied from. Rows are matched by ``plan_order``,
    and their ingestion and training stages are merged independently. A conflict occurs when both sides changed the same
    stage, or one changed a row that the other deleted or reassigned to another cohort. The job's version then wins, and
    the edit is saved to ``set_aside/refused_edits``. If a job commits during the merge, the merge is retried on its snapshot.

    Returns the new ledger. ``taken`` and ``conflicts`` list the stages (or ``row``) whose edits were applied or rejected.
    """
    if not ledger_csv:
        raise ValueError("Name the edited copy as ledger_csv")
    workspace = Workspace.open(spark, work_dir)
    ledger = open_ledger(workspace, tables_dir)
    base = ledger.read_number(based_on)
    edited = read_edited_ledger(spark, ledger_csv)
    attempts = []

    def merge(current: DataFrame) -> DataFrame:
        attempts.append(
            materialize(
                merge_edits(base, current, edited, ["plan_order"], STAGE_COLUMNS)
            )
        )
        return _flatten_outcomes(attempts[-1].filter("merged IS NOT NULL"), "merged")

    merged = ledger.update("edits-merged", merge)
    workspace.set_aside(
        "refused_edits",
        _flatten_outcomes(attempts[-1].filter("size(conflicts) > 0"), "edited"),
    )
    return merged


def _flatten_outcomes(outcomes: DataFrame, row: str) -> DataFrame:
    outcome_cols = aliased_exprs(
        taken="array_join(taken, ',')", conflicts="array_join(conflicts, ',')"
    )
    return outcomes.select("plan_order", f"{row}.*", *outcome_cols)
