from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortcast.schemas import GRADE_4, Cohort
from cohortcast.sources import files
from cohortcast.sources.batches import (
    BatchFolder,
    BatchTable,
    IndexedTable,
    MergedTable,
)
from cohortcast.sources.datasets import RAW, DatasetStore
from cohortcast.sources.ledger_file import LEDGER_SCHEMA, LedgerFile
from cohortcast.sources.registry import DatasetRegistry
from tests.support.compare import assert_same_rows, to_sorted_rows


def counts(spark, *rows):
    return spark.createDataFrame(rows, "key string, n long")


def inject_failure(df):
    return df.filter("raise_error('executor lost') IS NULL")


def test_batch_table_supports_log_snapshot_and_latest_per_group_reads(spark, work):
    table = BatchTable(spark, work)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(counts(spark, ("a", 1), ("a", 2), ("b", 3)))
    table.append(counts(spark, ("a", 4)))
    assert to_sorted_rows(table.read()) == [("a", 1), ("a", 2), ("a", 4), ("b", 3)]
    assert to_sorted_rows(table.read_newest()) == [("a", 4)]
    assert to_sorted_rows(table.read_current(["key"])) == [("a", 4), ("b", 3)]


def test_partitioned_batches_are_read_together(spark, work):
    table = BatchTable(spark, work)
    table.append(counts(spark), subfolder_by="key")
    assert table.read().columns == ["key", "n"]
    table.append(counts(spark, ("a", 1), ("b", 2)), subfolder_by="key")
    table.append(counts(spark, ("a", 3)), subfolder_by="key")
    assert to_sorted_rows(table.read_current(["key"])) == [("a", 3), ("b", 2)]


def test_batches_are_read_across_shard_directories(spark, work):
    table = BatchTable(spark, work)
    table.batches = BatchFolder(spark, work, shelf_size=2)
    for n, key in enumerate("abab"):
        table.append(counts(spark, (key, n)).coalesce(1))
    assert [batch.number for batch in table.batches.complete()] == [4, 3, 2, 1]
    assert to_sorted_rows(BatchTable(spark, work).read_current(["key"])) == [
        ("a", 2),
        ("b", 3),
    ]


def test_new_micro_batch_lists_only_latest_shard_directory(spark, work, monkeypatch):
    folder = BatchFolder(spark, work, shelf_size=10)
    for name in ["planned", *(f"batch-{n}" for n in range(33)), "launched"]:
        path = Path(folder.next_batch(name).path)
        path.mkdir(parents=True)
        (path / "_SUCCESS").touch()
    assert [
        folder.newest(name).number for name in ("planned", "batch-9", "batch-32", None)
    ] == [1, 11, 34, 35]

    listed_paths = set()
    child_names = files.child_names
    monkeypatch.setattr(
        files,
        "child_names",
        lambda session, path: listed_paths.add(path) or child_names(session, path),
    )
    assert (
        folder.newest("batch-33") is None and folder.next_batch("batch-33").number == 36
    )
    assert listed_paths == {work, f"{work}/shelf-00000003"}


def test_read_groups_scans_only_matching_batches(spark, work):
    table = IndexedTable(
        BatchTable(spark, f"{work}/log"), BatchTable(spark, f"{work}/index"), ["key"]
    )
    keys_df = counts(spark, ("a", 0), (None, 0)).select("key")
    assert table.read_groups(keys_df) is None
    table.append_once("first", lambda: counts(spark, ("b", 1)))
    assert table.read_groups(keys_df) is None
    table.append_once("second", lambda: counts(spark, ("a", 2), ("b", 3), (None, 4)))
    matched_df = table.read_groups(keys_df)
    assert to_sorted_rows(matched_df.select("n")) == [(2,), (4,)]
    assert {Path(file).parent.name for file in matched_df.inputFiles()} == {
        "00000002-second"
    }


def test_append_once_is_atomic_and_idempotent(spark, work):
    table = BatchTable(spark, work)
    with pytest.raises(PySparkException):
        table.append_once("step", lambda: inject_failure(counts(spark, ("a", 1))))
    assert not table.exists()
    table.append_once("step", lambda: counts(spark, ("a", 2)))
    assert (
        to_sorted_rows(table.append_once("step", pytest.fail))
        == to_sorted_rows(table.read())
        == [("a", 2)]
    )


def test_upserts_remain_idempotent_after_compaction(spark, work):
    table = MergedTable(
        BatchTable(spark, work),
        lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
        2,
    )
    for name in ["first", "second", "third", "first", "fourth"]:
        table.upsert(name, lambda: counts(spark, ("a", 1), ("a", 1), (name, 1)))
    assert to_sorted_rows(
        table.read(only=counts(spark, ("a", 0), ("first", 0)).select("key"))
    ) == [("a", 8), ("first", 1)]
    assert {Path(file).parent.name[9:] for file in table.read().inputFiles()} == {
        "merged",
        "fourth",
    }


def test_datasets_are_overwritten_and_read_per_cohort(spark, work):
    def make_extracts(*rows):
        schema = (
            "id_client string, annee_prediction string, moment string, fiche string"
        )
        return spark.createDataFrame(
            [(client, "2022", "0", fiche) for client, fiche in rows], schema
        )

    store = DatasetStore(spark, work)
    store.write(
        make_extracts(("007", "01"), ("7", "02"), ("", "03"), ("../É*", "04")),
        GRADE_4,
        RAW,
    )
    store.write(make_extracts(("7", "05")), GRADE_4, RAW)
    with pytest.raises(PySparkException):
        store.write(inject_failure(make_extracts(("7", "06"))), GRADE_4, RAW)
    current_df = store.read_all(GRADE_4, RAW, make_extracts().schema)
    assert to_sorted_rows(current_df.select("fiche")) == [
        ("01",),
        ("03",),
        ("04",),
        ("05",),
    ]
    assert len(current_df.inputFiles()) == 4
    for client, fiche in [("007", "01"), ("7", "05"), ("", "03"), ("../É*", "04")]:
        cohort_df = store.read(GRADE_4, RAW, Cohort(client, "2022", "0"))
        assert to_sorted_rows(cohort_df) == [(client, "2022", "0", fiche)]
        assert len(cohort_df.inputFiles()) == 1
    with pytest.raises(FileNotFoundError):
        store.read(GRADE_4, RAW, Cohort("007", "2022", "1"))


def test_dataset_versions_are_sequential_and_immutable(spark, work):
    registry = DatasetRegistry(spark, work)

    def register(*rows):
        delivery_df = spark.createDataFrame(
            rows, "file_path string, delivery_id long, text string"
        )
        registry.register(
            delivery_df.drop("text").withColumn("dataset_name", F.lit("pupils")),
            delivery_df,
        )

    register(("a/pupils.csv", 20, "second"), ("b/pupils.csv", 10, "first"))
    register(("b/pupils.csv", 10, "changed"), ("a/pupils.csv", 30, "third"))
    catalogue_df = registry.catalogue().select("version_no", "delivery_id", "is_latest")
    assert to_sorted_rows(catalogue_df) == [
        (1, 10, False),
        (2, 20, False),
        (3, 30, True),
    ]
    assert [
        to_sorted_rows(registry.read("pupils", version)) for version in (1, None)
    ] == [[("first",)], [("third",)]]
    with pytest.raises(LookupError):
        registry.read("pupils", 4)


def test_ledger_round_trips_exactly_and_survives_failed_save(spark, work):
    texts = [
        None,
        "",
        " ",
        "007",
        '"',
        '""',
        "\\",
        'a,"b"',
        "two\nlines",
        "two\r\nlines",
        "Annulé",
        "null",
        "#",
    ]
    ledger_df = spark.createDataFrame(
        [(order, *[text] * 17) for order, text in enumerate(texts)], LEDGER_SCHEMA
    )
    ledger_file = LedgerFile(spark, work)
    ledger_file.save(ledger_df.coalesce(1), "whole")
    with pytest.raises(PySparkException):
        ledger_file.save(inject_failure(ledger_df), "stopped")
    assert_same_rows(ledger_file.read(), ledger_df)
