"""Test merging of manual edits against a reference three-way merge, for every combination of changes."""

import csv
from itertools import product

import pytest
from pyspark.sql import functions as F

from cohortcast.operators.merging import merge_edits
from cohortcast.plans.ledger import edits, merge_edited_ledger
from cohortcast.plans.ledger.stages import TRAINING, open_ledger
from cohortcast.sources.ledger_file import LEDGER_COLUMNS
from cohortcast.sources.workspace import Workspace
from tests.support.compare import to_sorted_rows
from tests.support.tables import append_file

COLUMN_GROUPS = {"left": ["a", "b"], "right": ["c"]}
COLUMNS = ("owner", "a", "b", "c")


def reference_three_way_merge(base, stored, edited):
    def project_versions(columns):
        return [
            row and [row[column] or "" for column in columns]
            for row in (base, stored, edited)
        ]

    owners = project_versions(["owner"])
    merged, applied, conflicts = stored, [], []
    for group, columns in (
        COLUMN_GROUPS if owners[0] == owners[1] == owners[2] else {"row": COLUMNS}
    ).items():
        base_values, stored_values, edited_values = project_versions(columns)
        if edited_values in (base_values, stored_values):
            continue
        if base_values != stored_values:
            conflicts.append(group)
        else:
            applied.append(group)
            merged = (
                edited
                if group == "row"
                else merged | {column: edited[column] for column in columns}
            )
    return merged, applied, conflicts


def test_merge_matches_reference_for_all_change_combinations(spark):
    values = [
        ("x", None, "0", 0),
        ("x", "", "0", 0),
        ("x", "1", "0", 0),
        ("x", None, "1", 1),
        ("x", None, "0", 2),
    ]
    rows = [
        None,
        *(
            dict(zip(COLUMNS, row))
            for row in [*values, ("y", None, "0", 0), (None,) * 4]
        ),
    ]
    cases = list(product(rows, repeat=3))[1:]
    schema = "id int, owner string, a string, b string, c int"
    version_dfs = [
        spark.createDataFrame(
            [{"id": case_id, **row} for case_id, row in enumerate(version_rows) if row],
            schema,
        )
        for version_rows in zip(*cases)
    ]
    actual = [
        row.asDict(recursive=True)
        for row in merge_edits(*version_dfs, ["id"], COLUMN_GROUPS)
        .orderBy("id")
        .collect()
    ]
    assert [(row["merged"], row["taken"], row["conflicts"]) for row in actual] == [
        reference_three_way_merge(*c) for c in cases
    ]


def test_merge_preserves_manual_edits_and_concurrent_job_updates(
    spark, tables, work, tmp_path, monkeypatch
):
    cohort = {
        "sujet": "ERE4P",
        "no_organisme": "007",
        "prediction_pour_annee": "2022",
        "prediction_numero": "0",
    }
    planned = {
        order: {"plan_order": order, **cohort, "tp_code_sortie": "0", "in_id_serie": ""}
        for order in range(7)
    }
    append_file(tables, "run_ledger", [planned[order] for order in range(6)])
    workspace = Workspace(spark, work)
    ledger = open_ledger(workspace, tables)

    def mark_complete(*orders):
        ledger.update(
            "ended",
            lambda df: TRAINING.update(
                df, F.col("plan_order").isin(*orders), code_sortie="ok"
            ),
        )

    def merge_with_concurrent_write(*args):
        monkeypatch.undo()
        mark_complete(0)
        return merge_edits(*args)

    name_edit = {"in_nom_experience": 'second "try",\nby hand'}
    edited_rows = [
        planned[0],
        planned[1] | name_edit,
        planned[2] | {"tp_code_sortie": "Annulé"},
        planned[5],
        planned[6],
    ]
    with (tmp_path / "copy.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [
                LEDGER_COLUMNS,
                *([row.get(name) for name in LEDGER_COLUMNS] for row in edited_rows),
            ]
        )
    mark_complete(1, 2, 3)
    monkeypatch.setattr(edits, "merge_edits", merge_with_concurrent_write)

    merged = merge_edited_ledger(
        spark, tables, work, ledger_csv=str(tmp_path / "copy.csv")
    )
    assert to_sorted_rows(
        merged.select(
            "plan_order", "in_nom_experience", "tp_code_sortie", "taken", "conflicts"
        )
    ) == [
        (0, None, "ok", "", ""),
        (1, name_edit["in_nom_experience"], "ok", "IN", ""),
        (2, None, "ok", "", "TP"),
        (3, None, "ok", "", "row"),
        (5, None, "0", "", ""),
        (6, None, "0", "row", ""),
    ]
    rejected_df = workspace.table("set_aside/refused_edits").read_newest()
    assert to_sorted_rows(rejected_df.select("plan_order", "tp_code_sortie")) == [
        (2, "Annulé"),
        (3, None),
    ]

    merge_edited_ledger(spark, tables, work, ledger_csv=str(tmp_path / "copy.csv"))
    assert to_sorted_rows(ledger.read()) == to_sorted_rows(
        merged.select(*LEDGER_COLUMNS)
    )
    with pytest.raises(FileNotFoundError, match="no snapshot 9"):
        merge_edited_ledger(
            spark, tables, work, ledger_csv=str(tmp_path / "copy.csv"), based_on=9
        )
