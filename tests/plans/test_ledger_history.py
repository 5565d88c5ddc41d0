"""Test the ledger change history against a reference diff of synthetic snapshots."""

import random

import pytest

from cohortcast.plans.ledger import ledger_change_history
from cohortcast.sources.ledger_file import LEDGER_COLUMNS, LEDGER_SCHEMA
from cohortcast.sources.workspace import Workspace
from tests.support.stops import stopped_before


def reference_changes(snapshot_no, before, after):
    for plan_order in before.keys() | after.keys():
        change_kind = (
            "added"
            if plan_order not in before
            else "changed" if plan_order in after else "removed"
        )
        for column in LEDGER_COLUMNS[1:]:
            old, new = (
                snapshot.get(plan_order, {}).get(column) for snapshot in (before, after)
            )
            if old != new:
                yield snapshot_no, f"writer-{snapshot_no}", plan_order, str(
                    plan_order
                ), change_kind, column, old, new


def test_history_lists_every_change_with_its_writer(spark, tables, work):
    rng = random.Random(4)
    ledger = Workspace(spark, work).ledger
    snapshots = {}
    for snapshot_no in range(1, 6):
        plan_orders = rng.sample(range(12), 0 if snapshot_no == 3 else 9)
        exit_codes = [None, "", "Complete", 'given up,\n"by hand"']
        snapshots[snapshot_no] = {
            plan_order: {
                "plan_order": plan_order,
                "no_organisme": str(plan_order),
                "in_code_sortie": rng.choice(exit_codes),
            }
            for plan_order in plan_orders
        }
        df = spark.createDataFrame(list(snapshots[snapshot_no].values()), LEDGER_SCHEMA)
        if snapshot_no == 2:
            with stopped_before("/ledger"):
                ledger.save(df.limit(1), "never-claimed")
        ledger.save(df, f"writer-{snapshot_no}")

    for options, snapshot_numbers in (
        ({}, (2, 3, 4, 5)),
        ({"after": 3, "up_to": 4}, (4,)),
        ({"after": 5}, ()),
    ):
        history = ledger_change_history(spark, tables, work, **options)
        actual = history.drop(
            "sujet", "prediction_pour_annee", "prediction_numero"
        ).collect()
        expected = [
            change
            for n in snapshot_numbers
            for change in reference_changes(n, snapshots[n - 1], snapshots[n])
        ]
        assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    with pytest.raises(ValueError, match="from 1 to 6"):
        ledger_change_history(spark, tables, work, up_to=6)
