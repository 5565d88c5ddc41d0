"""Test concurrent table writes, versioned releases and file pruning for superseded versions."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from cohortcast.sources import change_logs
from cohortcast.sources.batches import GroupedTable
from cohortcast.sources.change_logs import ChangeLog
from cohortcast.sources.commits import TransactionalFolder
from cohortcast.sources.registry import DatasetRegistry
from tests.support.compare import to_sorted_rows
from tests.support.stops import stopped_before


def values(spark, columns, rows):
    values_sql = ", ".join(str(tuple(row)).replace("None", "NULL") for row in rows)
    return spark.sql(
        f"SELECT * FROM VALUES {values_sql} AS listed({columns})"
    ).coalesce(1)


def test_concurrent_writers_do_not_lose_updates(spark, work):
    def increment_count(base, batch):
        count = int(Path(base.path, "count").read_text()) if base else 0
        Path(batch.path).mkdir(parents=True)
        Path(batch.path, "count").write_text(str(count + 1))

    folder = TransactionalFolder(spark, work, shelf_size=16)
    with stopped_before("/work"):
        folder.commit("stopped", increment_count)
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda n: folder.commit(f"writer-{n % 2}", increment_count), range(40)
            )
        )
    counts = [
        (batch.number, int(Path(batch.path, "count").read_text()))
        for batch in folder.complete()
    ]
    assert counts == [(n, n) for n in range(40, 0, -1)]
    assert len(list(Path(work).rglob("count"))) > 41, "the writers never met"


@pytest.mark.parametrize("small_share", [0, 100])
def test_all_releases_stay_readable_and_latest_read_skips_old_files(
    spark, work, monkeypatch, small_share
):
    monkeypatch.setattr(change_logs, "_SMALL_SHARE", small_share)
    releases = TransactionalFolder(spark, work)
    rng = random.Random(4)
    snapshots = [{}]
    log = ChangeLog(
        releases, "letters", StructType.fromDDL("key string, old int, new int"), ["key"]
    )
    for version in range(1, 8):
        updates = {
            key: rng.choice([version, version, None])
            for key in rng.sample(["a", "b", "c", "d", None], 3)
        }
        changes_df = values(
            spark,
            "key, old, new",
            [(key, snapshots[-1].get(key), value) for key, value in updates.items()],
        )
        typed_df = changes_df.selectExpr("key", "int(old)", "int(new)")
        releases.commit("letters", lambda _, release: log.write(release, typed_df))
        snapshots.append(
            {key: value for key, value in (snapshots[-1] | updates).items() if value}
        )

    for version in (0, 2, 4, 5, 7):
        assert (
            dict(
                log.entries(version)
                .filter("new IS NOT NULL")
                .select("key", "new")
                .collect()
            )
            == snapshots[version]
        )
    net_changes = {
        row.key: (row.old, row.new) for row in log.net_changes(2, 6).collect()
    }
    before_after = {
        key: (snapshots[2].get(key), snapshots[6].get(key))
        for key in snapshots[2] | snapshots[6]
    }
    assert net_changes == {
        key: pair for key, pair in before_after.items() if pair[0] != pair[1]
    }
    assert min(int(Path(file).parts[-4][:8]) for file in log.entries().inputFiles()) > 3


def test_replace_overwrites_whole_groups_and_deletes_empty_ones(spark, work):
    table = GroupedTable(spark, work, ["key"])

    def replace_groups(keys, *rows):
        table.replace(
            values(spark, "key, n", rows),
            lambda _: values(spark, "key, note", zip(keys, keys)),
        )

    replace_groups("ab", ("a", 1), ("b", 2))
    replace_groups("bc", ("b", 3), ("c", 4))
    replace_groups("ac", ("c", 5))
    with stopped_before("/groups"):
        replace_groups("b", ("b", 6))
    assert to_sorted_rows(table.read()) == [("b", 3), ("c", 5)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "00000002-rows",
        "00000003-rows",
    }


def test_read_skips_superseded_version_files_after_redeliveries(spark, work):
    registry = DatasetRegistry(spark, work)
    for rows in [
        [("a", "a", 0, "a0"), ("b", "b", 0, "b0")],
        *([("a", "a", n, f"a{n}")] for n in range(1, 11)),
    ]:
        delivery_df = values(spark, "dataset_name, file_path, delivery_id, text", rows)
        registry.register(delivery_df.drop("text"), delivery_df.drop("dataset_name"))
    current_df = registry.read_versions(registry.current_versions())
    assert to_sorted_rows(current_df.select("text", "version_no")) == [
        ("a10", 11),
        ("b0", 1),
    ]
    assert to_sorted_rows(
        spark.read.parquet(*current_df.inputFiles()).select("text")
    ) == [("a10",), ("b0",)]
