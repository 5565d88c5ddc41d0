"""Audit trail of ledger changes made by jobs, the status feed and users."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.functions.sql import aliased_exprs
from cohortcast.operators.joins import lookup_join
from cohortcast.plans.ledger.stages import open_ledger
from cohortcast.schemas import LEDGER_COHORT_KEY
from cohortcast.sources.ledger_file import LEDGER_COLUMNS
from cohortcast.sources.workspace import Workspace

_FIELDS = [name for name in LEDGER_COLUMNS if name != "plan_order"]


def ledger_change_history(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    *,
    after: int = 1,
    up_to: int | None = None,
) -> DataFrame:
    """Return the field-level changes in each ledger snapshot, with the writer and the old and new values.

    Covers snapshots from ``after`` (exclusive, default: the first) to ``up_to`` (inclusive, default: the latest). Earlier
    and later snapshots are not read. ``written_by`` is the name the snapshot was saved under. Rows are keyed by
    ``plan_order``, and ``change_kind`` is 'added', 'changed' or 'removed'. Nulls and empty strings are distinct.
    Replaying the changes in order on snapshot ``after`` reproduces snapshot ``up_to``.
    """
    ledger = open_ledger(Workspace.open(spark, work_dir), tables_dir)
    recent_snapshots = list(
        takewhile(
            lambda snapshot: snapshot.number >= after, ledger.snapshots.complete()
        )
    )
    snapshots = [
        snapshot
        for snapshot in reversed(recent_snapshots)
        if up_to is None or snapshot.number <= up_to
    ]
    if (
        not snapshots
        or snapshots[0].number != after
        or up_to not in (None, snapshots[-1].number)
    ):
        raise ValueError(
            f"There are no snapshots from {after} to {up_to or 'the newest'} in {ledger.snapshots.path}"
        )

    snapshot_metadata = [
        (step, snapshot.number, snapshot.name)
        for step, snapshot in enumerate(snapshots)
    ]
    steps = spark.createDataFrame(
        snapshot_metadata, "step int, snapshot_no int, written_by string"
    )
    snapshot_rows = lookup_join(
        ledger.read_snapshots(snapshots), steps, ["snapshot_no"]
    )
    changes = lookup_join(
        _diff_snapshots(snapshot_rows, len(snapshots) - 1), steps, ["step"]
    )

    field_structs = ", ".join(
        f"struct('{f}' AS column_name, old.{f} AS old_value, new.{f} AS new_value)"
        for f in _FIELDS
    )
    cohort_cols = aliased_exprs(
        **{name: f"coalesce(new, old).{name}" for name in LEDGER_COHORT_KEY}
    )
    change_kind = aliased_exprs(
        change_kind="CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    )
    unpivot_expr = F.expr(f"inline(array({field_structs}))")
    unpivoted = changes.select(
        "snapshot_no",
        "written_by",
        "plan_order",
        *cohort_cols,
        *change_kind,
        unpivot_expr,
    )
    return unpivoted.filter("NOT old_value <=> new_value")


def _diff_snapshots(df: DataFrame, last_step: int) -> DataFrame:
    """Return ``plan_order``, ``step``, ``old`` and ``new`` for rows added, changed or removed since the previous step.

    A row appears at most once per snapshot, so window partition size is bounded by the number of snapshots.
    """
    window = Window.partitionBy("plan_order").orderBy("step")
    step = F.col("step")
    versions = df.select(
        "plan_order", "step", F.struct(*_FIELDS).alias("own")
    ).withColumns(
        {
            "before": F.when(
                F.lag("step").over(window) == step - 1, F.lag("own").over(window)
            ),
            "kept": F.when(F.lead("step").over(window) == step + 1, F.col("own")),
        }
    )
    upsert_fields = "step, before AS old, own AS new"
    delete_fields = "step + 1 AS step, own AS old, kept AS new"
    changes = versions.selectExpr(
        "plan_order", f"inline(array(struct({upsert_fields}), struct({delete_fields})))"
    )
    return changes.filter(step.between(1, last_step)).filter("NOT old <=> new")
